"""DuckDB SQL equivalents of the queries in `moodmill.plans.features`."""

from moodmill.plans.common_sql import DISTINCT_TWEETS, KEYWORD_EXAMPLES, space_tokens


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value}) * {factor}::UBIGINT % 4294967296::UBIGINT)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} | (({value}) >> {32 - bits}))"


_MIXED_BLOCK = _multiply_uint32(
    _rotate_left_uint32(_multiply_uint32("block", 0xCC9E2D51), 15), 0x1B873593
)
_NEXT_STATE = _multiply_uint32(
    f"{_multiply_uint32(_rotate_left_uint32(f'xor(state, {_MIXED_BLOCK})', 13), 5)} + {0xE6546B64}::UBIGINT",
    1,
)

# DuckDB has no built-in Murmur3, so ``vocabulary`` computes the hash in SQL for each token in the ``tokens`` table.
_VOCABULARY = f"""
token_bytes AS (
    SELECT token, count(*) AS occurrences,
        [('0x' || pair)::UBIGINT FOR pair IN regexp_extract_all(hex(encode(token)), '..')] AS b
    FROM tokens GROUP BY token),
token_blocks AS (
    SELECT *, [b[i] + 256 * (b[i + 1] + 256 * (b[i + 2] + 256 * b[i + 3])) FOR i IN range(1, len(b) - 2, 4)]
        || [if(x > 127, x + 4294967040::UBIGINT, x) FOR x IN b[len(b) - len(b) % 4 + 1:]] AS blocks
    FROM token_bytes),
folded AS (
    SELECT *, xor(list_reduce(blocks, lambda state, block: {_NEXT_STATE}, 42::UBIGINT), len(b)::UBIGINT) AS h0
    FROM token_blocks),
mixed_once AS (SELECT *, {_multiply_uint32("xor(h0, h0 >> 16)", 0x85EBCA6B)} AS h1 FROM folded),
mixed_twice AS (SELECT *, {_multiply_uint32("xor(h1, h1 >> 13)", 0xC2B2AE35)} AS h2 FROM mixed_once),
vocabulary AS (
    SELECT token, occurrences, (xor(h2, h2 >> 16)::BIGINT + 2147483648) % 4294967296 - 2147483648 AS hash
    FROM mixed_twice)"""

_RAW_TOKENS = f"tokens AS (SELECT unnest({space_tokens('text')}) AS token FROM tweets)"


def _bucket(width: int | str) -> str:
    return f"((hash % {width} + {width}) % {width})::INTEGER"


HASHED_TERM_COUNTS = f"""
WITH {DISTINCT_TWEETS},
tokens AS (SELECT tweet_id, unnest({space_tokens("text")}) AS token FROM distinct_tweets), {_VOCABULARY}
SELECT tweet_id, {_bucket(2000)} AS bucket, count(*) AS term_count
FROM tokens JOIN vocabulary USING (token) GROUP BY ALL
"""

LABELLED_VECTORS = f"""
WITH {KEYWORD_EXAMPLES},
tokens AS (SELECT tweet_id, unnest(tokens) AS token FROM (SELECT DISTINCT tweet_id, tokens FROM examples)),
{_VOCABULARY},
counts AS (
    SELECT tweet_id, {_bucket(3000)} AS bucket, count(*)::DOUBLE AS n
    FROM tokens JOIN vocabulary USING (token) GROUP BY ALL),
vectors AS (
    SELECT tweet_id, list(bucket ORDER BY bucket) AS buckets, list(n ORDER BY bucket) AS term_counts
    FROM counts GROUP BY tweet_id)
SELECT branch, tweet_id, label::DOUBLE AS label, 3000 AS width,
    coalesce(buckets, []) AS buckets, coalesce(term_counts, []) AS term_counts
FROM examples LEFT JOIN vectors USING (tweet_id)
"""

HASH_COLLISIONS_BY_WIDTH = f"""
WITH {_RAW_TOKENS}, {_VOCABULARY},
widths AS (SELECT unnest([1000, 2000, 3000, 30000, 300000]) AS width),
buckets AS (
    SELECT width, count(*) AS n, sum(occurrences) AS total, max(occurrences) AS commonest
    FROM (SELECT *, unnest((SELECT list(width) FROM widths)) AS width FROM vocabulary)
    GROUP BY width, {_bucket("width")})
SELECT width, coalesce(sum(n), 0)::BIGINT AS distinct_tokens, count(n) AS used_buckets,
    coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS colliding_tokens, coalesce(max(n), 0) AS fullest_bucket,
    sum(total - commonest) / sum(total) AS shadowed_share
FROM widths LEFT JOIN buckets USING (width) GROUP BY width
"""

BUCKET_TOP_WORDS = f"""
WITH {_RAW_TOKENS}, {_VOCABULARY}
SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY occurrences DESC, token)::INTEGER AS rank_no,
    token, occurrences, occurrences / sum(occurrences) OVER (PARTITION BY bucket) AS bucket_share
FROM (SELECT *, {_bucket(2000)} AS bucket FROM vocabulary) QUALIFY rank_no <= 3
"""

CLASS_WORD_COUNTS = f"""
WITH {KEYWORD_EXAMPLES},
numbered AS (SELECT *, row_number() OVER () AS example FROM examples),
tokens AS (SELECT example, label, unnest(tokens) AS token FROM numbered)
SELECT token, count(*) FILTER (label = 1) AS happy_occurrences, count(*) FILTER (label = 0) AS sad_occurrences,
    count(DISTINCT example) FILTER (label = 1) AS happy_examples,
    count(DISTINCT example) FILTER (label = 0) AS sad_examples
FROM tokens GROUP BY token
"""
