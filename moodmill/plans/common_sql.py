"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

HAS_KEYWORD = "(contains(text, 'happy') OR contains(text, 'sad'))"
KEYWORD_LABEL = "contains(lower(text), 'happy')::INTEGER"
TEXT_WITHOUT_KEYWORDS = "replace(replace(lower(text), 'happy', ''), 'sad', '')"
LABEL_COUNTS = (
    "count(*) FILTER (label = 1) AS happy, count(*) FILTER (label = 0) AS sad"
)
TOKEN_PATTERN = r"[\p{L}\p{N}'']+|[^\t-\r ]"
WEIGHT = "round(ln((n_positive + 1) / (n_negative + 1)), 9)::DECIMAL(18, 9)"

DISTINCT_TWEETS = "distinct_tweets AS (SELECT DISTINCT tweet_id, text FROM tweets)"

KEYWORD_ROWS = f"keyword_rows AS (SELECT *, {KEYWORD_LABEL} AS label FROM tweets WHERE {HAS_KEYWORD})"

KEYWORD_MENTIONS = f"""{KEYWORD_ROWS},
mentions AS (SELECT * FROM keyword_rows JOIN topics ON contains(lower(text), lower(topic)))"""

BRANCHES = """branches AS (
    SELECT 'happy' AS branch, tweet_id, text FROM tweets WHERE contains(text, 'happy')
    UNION ALL
    SELECT 'sad', tweet_id, text FROM tweets WHERE contains(text, 'sad'))"""

BALANCED_BRANCHES = f"""{BRANCHES},
balanced AS (
    SELECT * FROM branches
    QUALIFY row_number() OVER (PARTITION BY branch ORDER BY tweet_id)
        <= (SELECT least(count(*) FILTER (branch = 'happy'), count(*) FILTER (branch = 'sad')) FROM branches))"""


def space_tokens(text: str) -> str:
    """Return a SQL expression that splits ``text`` on spaces into a list of tokens."""
    return f"""CASE WHEN {text} = '' THEN [''] WHEN rtrim({text}, ' ') = '' THEN []
        ELSE string_split(rtrim({text}, ' '), ' ') END"""


def assign_split(key: str) -> str:
    """Return a SQL expression that hashes ``key`` into a 70/30 train/validation split."""
    return f"CASE WHEN md5('42:' || {key}) < 'b3333333' THEN 'train' ELSE 'valid' END"


def csv_records(table: str) -> str:
    """Return a ``records`` CTE that parses each CSV line in ``table`` into a list of fields, ``f``."""
    return rf"""records AS (
    SELECT *, [
        nullif(CASE WHEN starts_with(raw, '"')
            THEN replace(regexp_extract(raw, '^"((?:\\"|[^"])*)', 1), '\"', '"') ELSE raw END, '')
        FOR raw IN regexp_extract_all(',' || line, ',((?:"(?:\\"|[^"])*)?[^,]*)', 1)] AS f
    FROM {table})"""


def normal_tokens(source: str, key: str) -> str:
    """Return a query for each key's normalized tokens, with ``pos``, ``normal`` and ``negated`` columns."""
    return rf"""
    WITH lists AS (SELECT {key}, regexp_extract_all(text, '{TOKEN_PATTERN}') AS tokens FROM {source}),
    tokens AS (SELECT {key}, generate_subscripts(tokens, 1) - 1 AS pos, lower(unnest(tokens)) AS token FROM lists),
    clauses AS (
        SELECT *, count(*) FILTER (token IN ('.', ',', '!', '?', ';', ':'))
            OVER (PARTITION BY {key} ORDER BY pos) AS clause
        FROM tokens)
    SELECT {key}, pos::INTEGER AS pos, regexp_replace(token, '\P{{L}}', '', 'g') AS normal,
        count(*) FILTER (token = 'not' OR ends_with(token, 'n''t')) OVER (
            PARTITION BY {key}, clause ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) % 2 = 1 AS negated
    FROM clauses QUALIFY normal <> ''"""


def word_features(source: str, key: str) -> str:
    """Return a query for each key's unigram features, with ``pos`` and ``feature`` columns."""
    return f"SELECT {key}, pos, if(negated, 'not_', '') || normal AS feature FROM ({normal_tokens(source, key)})"


def word_ngrams(words_table: str, key: str) -> str:
    """Return a query for the distinct bigrams and trigrams in each key's `word_features`."""
    return f"""
    SELECT DISTINCT {key}, unnest(list_distinct([pair, triple])) AS feature FROM (
        SELECT {key}, feature || ' ' || lead(feature) OVER text AS pair,
            pair || ' ' || lead(feature, 2) OVER text AS triple
        FROM {words_table} WINDOW text AS (PARTITION BY {key} ORDER BY pos))"""


def labeller_ctes(corpus: str = "polarity_corpus", learn_from: str = "true") -> str:
    """Return the CTEs that fit feature ``weights`` on the corpus ``sentences`` matching the ``learn_from`` predicate."""
    return f"""sentences AS MATERIALIZED (
    SELECT train_id, train_text AS text, (train_sentiment = 'positive')::INTEGER AS label,
        {assign_split("train_id")} AS split
    FROM {corpus} WHERE train_text IS NOT NULL AND train_sentiment IN ('positive', 'negative')),
sentence_words AS MATERIALIZED ({word_features("sentences", "train_id")}),
sentence_features AS (
    SELECT DISTINCT train_id, label, split, feature FROM sentence_words JOIN sentences USING (train_id)),
evidence AS (
    SELECT * FROM sentence_features
    UNION ALL
    SELECT train_id, 1 - label, split, if(starts_with(feature, 'not_'), feature[5:], 'not_' || feature)
    FROM sentence_features),
counts AS (
    SELECT feature, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative
    FROM evidence WHERE {learn_from} GROUP BY feature),
weights AS (SELECT *, {WEIGHT} AS weight FROM counts)"""


def scoring_ctes(
    source: str = "distinct_tweets", key: str = "tweet_id", with_runs: bool = False
) -> str:
    """Return the CTEs that extract ``features`` from each key's text and compute ``scores`` using ``weights``."""
    ngram_union = f"UNION {word_ngrams('words', key)}" if with_runs else ""
    return f"""words AS MATERIALIZED ({word_features(source, key)}),
features AS (SELECT DISTINCT {key}, feature FROM words {ngram_union}),
sums AS (
    SELECT {key}, sum(weight) AS total, count(*) AS known FROM features JOIN weights USING (feature) GROUP BY {key}),
scores AS (
    SELECT {key},
        CASE WHEN text IS NOT NULL THEN coalesce(total, 0)::DECIMAL(18, 9) END AS score,
        CASE WHEN score > 0 THEN 'positive' WHEN score <= 0 THEN 'negative' END AS sentiment,
        CASE WHEN text IS NOT NULL THEN coalesce(known, 0)::INTEGER END AS known_features
    FROM {source} LEFT JOIN sums USING ({key}))"""


KEYWORD_EXAMPLES = f"""{BALANCED_BRANCHES},
examples AS (SELECT branch, tweet_id, {KEYWORD_LABEL} AS label, {space_tokens(TEXT_WITHOUT_KEYWORDS)} AS tokens FROM balanced)"""

SCORED_TWEETS = f"{DISTINCT_TWEETS}, {labeller_ctes()}, {scoring_ctes()}"
