"""DuckDB SQL equivalents of the queries in `moodmill.plans.keywords`."""

from moodmill.plans.common_sql import (
    BALANCED_BRANCHES,
    BRANCHES,
    HAS_KEYWORD,
    KEYWORD_EXAMPLES,
    KEYWORD_LABEL,
    assign_split,
)

KEYWORD_COUNTS = """
SELECT count(*) AS analysed,
    count(*) FILTER (contains(text, 'happy')) AS happy_matches,
    count(*) FILTER (contains(text, 'sad')) AS sad_matches,
    count(*) FILTER (contains(text, 'happy') AND contains(text, 'sad')) AS both_matches,
    least(happy_matches, sad_matches) AS branch_size
FROM tweets
"""

PREVIEW_BRANCHES = f"""
WITH {BRANCHES}
SELECT branch, row_number() OVER (PARTITION BY branch ORDER BY tweet_id)::INTEGER AS row_no, tweet_id, text
FROM branches QUALIFY row_no <= 20
"""

BALANCE_BRANCHES = f"WITH {BALANCED_BRANCHES} SELECT * FROM balanced"

BALANCE_DAY_COVERAGE = f"""
WITH {BALANCED_BRANCHES},
days AS (SELECT DISTINCT tweet_id, make_timestamp(epoch_us(created_at))::DATE AS utc_day FROM tweets),
stages AS (SELECT *, false AS is_kept FROM branches UNION ALL SELECT *, true FROM balanced)
SELECT branch, utc_day, count(*) FILTER (NOT is_kept) AS available, count(*) FILTER (is_kept) AS kept,
    kept / available AS kept_share
FROM stages JOIN days USING (tweet_id) GROUP BY branch, utc_day
"""

KEYWORD_TRAINING_SET = f"WITH {KEYWORD_EXAMPLES} SELECT * FROM examples"

LABEL_BY_CUSTOM_KEYWORDS = """
SELECT DISTINCT tweet_id, contains(text, ':)')::INTEGER AS label,
    replace(replace(lower(text), ':)', ''), ':(', '') AS scrubbed
FROM tweets WHERE contains(text, ':)') OR contains(text, ':(')
"""

KEYWORD_LABEL_AUDIT = "UNION ALL".join(rf"""
SELECT '{word}' AS branch,
    count(*) FILTER (member) AS n_rows,
    count(*) FILTER (contains(text, 'happy') AND contains(text, 'sad')) AS in_both,
    count(*) FILTER (member AND contains(lower(text), 'happy')) AS labelled_happy,
    count(*) FILTER (member AND contains(lower(text), 'not {word}')) AS negated,
    count(*) FILTER (member AND NOT regexp_matches(' ' || text || ' ', '\PL{word}\PL')) AS inside_word_only,
    count(*) FILTER (NOT member AND contains(lower(text), '{word}')) AS missed_by_case
FROM (SELECT text, contains(text, '{word}') AS member FROM tweets)
""" for word in ("happy", "sad"))

TRAIN_VALID_SPLIT = f"SELECT tweet_id, {assign_split('tweet_id')} AS split, count(*) AS copies FROM tweets GROUP BY ALL"

SPLIT_LABEL_BALANCE = f"""
WITH {KEYWORD_EXAMPLES},
sides AS (SELECT *, {assign_split("tweet_id")} AS split FROM examples)
SELECT split, branch, label, count(*) AS examples, count(DISTINCT tweet_id) AS n_tweets,
    count(*) / sum(count(*)) OVER (PARTITION BY split) AS split_share
FROM sides GROUP BY split, branch, label
"""

UPSERT_LABELLED_TWEETS = f"""
WITH versions AS (
    SELECT tweet_id, text, delivery_id, received_at FROM tweet_feed
    UNION ALL
    SELECT tweet_id, text, NULL, NULL FROM tweets)
SELECT tweet_id, text, CASE WHEN {HAS_KEYWORD} THEN {KEYWORD_LABEL} END AS label, delivery_id
FROM versions
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at DESC NULLS LAST, delivery_id DESC) = 1
"""
