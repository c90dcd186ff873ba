"""DuckDB SQL equivalents of the plans in `moodmill.plans.labeller`."""

from moodmill.plans.common_sql import (
    DISTINCT_TWEETS,
    HAS_KEYWORD,
    KEYWORD_LABEL,
    KEYWORD_ROWS,
    SCORED_TWEETS,
    WEIGHT,
    csv_records,
    labeller_ctes,
    scoring_ctes,
    space_tokens,
    assign_split,
    word_ngrams,
)

_NGRAM_COUNTS = f"""{labeller_ctes()},
runs AS ({word_ngrams("sentence_words", "train_id")}),
recurring AS (
    SELECT * FROM counts WHERE n_positive + n_negative >= 2
    UNION ALL
    SELECT feature, count(*) FILTER (label = 1), count(*) FILTER (label = 0)
    FROM runs JOIN sentences USING (train_id) GROUP BY feature HAVING count(*) >= 2)"""

_EQUALIZED_WEIGHT = """ln((n_positive + 1) / (n_negative + 1))
    + coalesce(ln(nullif(sum(n_negative) OVER (), 0) / nullif(sum(n_positive) OVER (), 0)), 0)"""

_HOLDOUT_PREDICTIONS = f"""{labeller_ctes(learn_from="split = 'train'")}, {scoring_ctes("sentences", "train_id")},
predictions AS (SELECT split, label, (score > 0)::INTEGER AS prediction FROM sentences JOIN scores USING (train_id))"""


def _most_informative(counts: str) -> str:
    return f"""
    WITH cells AS (
        SELECT *, n_positive::DOUBLE AS a, n_negative::DOUBLE AS b, sum(a) OVER () AS p, sum(b) OVER () AS n,
            p - a AS c, n - b AS d, p + n AS t
        FROM {counts})
    SELECT feature, n_positive, n_negative,
        ((if(a > 0, a * ln(a * t / ((a + b) * p)), 0) + if(b > 0, b * ln(b * t / ((a + b) * n)), 0))
        + (if(c > 0, c * ln(c * t / ((c + d) * p)), 0) + if(d > 0, d * ln(d * t / ((c + d) * n)), 0))) / t
        AS information
    FROM cells ORDER BY information DESC, feature LIMIT 1000"""


CORPUS_LABEL_REPORT = """
SELECT CASE WHEN train_text IS NULL THEN 'no_text' WHEN train_sentiment IS NULL THEN 'no_label'
        WHEN train_sentiment IN ('positive', 'negative') THEN train_sentiment ELSE 'other_label' END AS status,
    count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share, min(train_id) AS first_train_id
FROM polarity_corpus GROUP BY status
"""

QUARANTINE_LABEL_FAILURES = """
SELECT train_id,
    CASE WHEN train_text IS NOT NULL THEN contains(lower(train_sentiment), 'positive')::INTEGER END AS label,
    CASE WHEN train_text IS NULL THEN 'null_text' WHEN train_sentiment IS NULL THEN 'null_sentiment' END AS error
FROM polarity_corpus
"""

FIT_POLARITY_WEIGHTS = f"WITH {labeller_ctes()} SELECT * FROM weights"

FIT_NGRAM_WEIGHTS = f"""
WITH {_NGRAM_COUNTS}
SELECT feature, len(string_split(feature, ' '))::INTEGER AS n_words, n_positive, n_negative,
    {_EQUALIZED_WEIGHT} AS weight
FROM recurring
"""

SELECT_INFORMATIVE_FEATURES = (
    f"WITH {labeller_ctes()} SELECT * FROM ({_most_informative('counts')})"
)

WEAK_LABEL_JOB = f"""
WITH {csv_records("corpus_lines")},
corpus AS (SELECT line_id AS train_id, f[1] AS train_text, f[2] AS train_sentiment FROM records WHERE len(f) = 2),
{DISTINCT_TWEETS}, {labeller_ctes("corpus")}, {scoring_ctes()}
SELECT tweet_id, text, CASE WHEN text IS NOT NULL THEN [sentiment] END AS final_sentiment
FROM tweets JOIN scores USING (tweet_id)
"""

SCORE_TWEET_POLARITY = f"WITH {SCORED_TWEETS} SELECT * FROM scores"

SCORE_WITH_SELECTED_NGRAMS = f"""
WITH {DISTINCT_TWEETS},
weights AS (
    WITH {_NGRAM_COUNTS}
    SELECT feature, round({_EQUALIZED_WEIGHT}, 9)::DECIMAL(18, 9) AS weight FROM ({_most_informative("recurring")})),
{scoring_ctes(with_runs=True)}
SELECT * FROM scores
"""

EXPLAIN_TWEET_POLARITY = f"""
WITH {SCORED_TWEETS}
SELECT tweet_id, row_number() OVER (PARTITION BY tweet_id ORDER BY abs(weight) DESC, feature)::INTEGER AS rank_no,
    feature, weight
FROM features JOIN weights USING (feature) WHERE weight <> 0 QUALIFY rank_no <= 3
"""

MODEL_TRAINING_SET = f"""
WITH {SCORED_TWEETS}
SELECT tweet_id, (score > 0)::INTEGER AS label, {space_tokens("text")} AS tokens
FROM tweets JOIN scores USING (tweet_id) WHERE text IS NOT NULL
"""

LABEL_OUTCOME_COUNTS = f"""
WITH {SCORED_TWEETS}
SELECT count(*) AS messages, count(*) - count(text) AS failures, count(text) AS successes,
    count(*) FILTER (score > 0) AS happy, count(*) FILTER (score <= 0) AS sad,
    count(*) FILTER (score = 0) AS zero_scores
FROM tweets JOIN scores USING (tweet_id)
"""

SAVE_PREDICTION_PAIRS = f"""
WITH {SCORED_TWEETS}, {KEYWORD_ROWS}
SELECT {assign_split("tweet_id")} AS split, printf('(%d.0,%d.0)', label, (score > 0)::INTEGER) AS line, count(*) AS n_lines
FROM keyword_rows JOIN scores USING (tweet_id) GROUP BY ALL
"""

LABELLER_HOLDOUT_REPORT = f"""
WITH {_HOLDOUT_PREDICTIONS}
SELECT side AS split,
    count(*) FILTER (label = 1) AS happy_total, count(*) FILTER (label = 1 AND prediction = 1) AS happy_correct,
    happy_correct / nullif(happy_total, 0) AS happy_accuracy,
    count(*) FILTER (label = 0) AS sad_total, count(*) FILTER (label = 0 AND prediction = 0) AS sad_correct,
    sad_correct / nullif(sad_total, 0) AS sad_accuracy,
    count(*) FILTER (label <> prediction) AS errors, errors / nullif(count(label), 0) AS error_rate
FROM (VALUES ('train'), ('valid'), ('all')) AS sides(side) LEFT JOIN predictions ON side IN (predictions.split, 'all')
GROUP BY side
"""

LABELLER_CROSS_VALIDATION = f"""
WITH {labeller_ctes()},
folds AS (SELECT unnest([0, 1, 2, 3, 4]) AS fold),
fold_weights AS (
    SELECT fold, feature, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
        {WEIGHT} AS weight
    FROM evidence JOIN folds ON (train_id % 5 + 5) % 5 <> fold GROUP BY fold, feature),
verdicts AS (
    SELECT fold, (coalesce(sum(weight), 0) > 0)::INTEGER <> label AS wrong
    FROM (SELECT train_id, label, (train_id % 5 + 5) % 5 AS fold FROM sentences)
    LEFT JOIN sentence_features USING (train_id, label) LEFT JOIN fold_weights USING (fold, feature)
    GROUP BY train_id, fold, label)
SELECT fold::INTEGER AS fold, count(wrong) AS tested, count(*) FILTER (wrong) AS errors,
    errors / nullif(tested, 0) AS error_rate
FROM folds LEFT JOIN verdicts USING (fold) GROUP BY fold
"""

LABELLER_MIN_COUNT_SWEEP = f"""
WITH {labeller_ctes(learn_from="split = 'train'")}
""" + "UNION ALL".join(
    f"""
SELECT {min_count} AS min_count,
    (SELECT count(*) FROM weights WHERE n_positive + n_negative >= {min_count}) AS n_features,
    count(*) AS tested, count(*) FILTER ((coalesce(score, 0) > 0)::INTEGER <> label) AS errors,
    errors / nullif(tested, 0) AS error_rate
FROM sentences LEFT JOIN (
    SELECT train_id, sum(weight) AS score FROM sentence_features JOIN weights USING (feature)
    WHERE n_positive + n_negative >= {min_count} GROUP BY train_id) USING (train_id)
WHERE split = 'valid'
""" for min_count in (1, 2, 5, 20)
)

KEYWORD_RULE_ACCURACY = f"""
WITH {labeller_ctes()}
SELECT label, count(*) AS total, count(*) FILTER (label = {KEYWORD_LABEL}) AS correct, correct / total AS accuracy
FROM sentences WHERE {HAS_KEYWORD} GROUP BY label
"""

LABELLER_KEYWORD_AGREEMENT = f"""
WITH {SCORED_TWEETS}, {KEYWORD_ROWS},
cells(keyword_label, label, sentiment) AS (
    VALUES ('happy', 1, 'positive'), ('happy', 1, 'negative'), ('sad', 0, 'positive'), ('sad', 0, 'negative'))
SELECT keyword_label, sentiment, count(tweet_id) AS n_rows,
    n_rows / nullif(sum(n_rows) OVER (PARTITION BY keyword_label), 0) AS label_share
FROM cells LEFT JOIN (keyword_rows JOIN scores USING (tweet_id)) USING (label, sentiment)
GROUP BY keyword_label, sentiment
"""

LABELLER_UNKNOWN_FEATURES = f"""
WITH {SCORED_TWEETS}
SELECT row_number() OVER (ORDER BY count(*) DESC, feature)::INTEGER AS rank_no, feature, count(*) AS n_tweets,
    count(*) / (SELECT count(text) FROM distinct_tweets) AS tweet_share
FROM features ANTI JOIN weights USING (feature) GROUP BY feature QUALIFY rank_no <= 100
"""
