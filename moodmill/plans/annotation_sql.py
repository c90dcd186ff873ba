"""DuckDB SQL equivalents of the queries in `moodmill.plans.annotation`."""

from moodmill.plans.common_sql import DISTINCT_TWEETS, TOKEN_PATTERN, normal_tokens

ASSEMBLE_DOCUMENTS = rf"""
WITH {DISTINCT_TWEETS}
SELECT tweet_id, trim(regexp_replace(text, '[\t-\r ]+', ' ', 'g'), ' ') AS document,
    CASE WHEN text IS NOT NULL THEN 0 END AS begin_offset, (length(document) - 1)::INTEGER AS end_offset
FROM distinct_tweets
"""

TOKENIZE_TWEETS = f"""
WITH {DISTINCT_TWEETS},
lists AS (SELECT tweet_id, regexp_extract_all(text, '{TOKEN_PATTERN}') AS tokens FROM distinct_tweets)
SELECT tweet_id, (generate_subscripts(tokens, 1) - 1)::INTEGER AS pos, unnest(tokens) AS token FROM lists
"""

NORMALIZE_TOKENS = f"WITH {DISTINCT_TWEETS} SELECT * FROM ({normal_tokens('distinct_tweets', 'tweet_id')})"
