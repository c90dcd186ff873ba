"""DuckDB SQL equivalents of the plans in `moodmill.plans.loading`."""

from moodmill.plans.common_sql import csv_records

CHECKED_LINES = f"""{csv_records("tweet_lines")},
typed AS (
    SELECT *, [CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN try_cast(x AS BIGINT) END FOR x IN f] AS n
    FROM records),
checked AS (
    SELECT *, CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN len(f) < 7 THEN 'too_few_fields'
        WHEN len(f) > 7 THEN 'too_many_fields'
        WHEN f[1] IS NOT NULL AND n[1] IS NULL THEN 'bad_tweet_id'
        WHEN f[2] IS NOT NULL AND n[2] IS NULL THEN 'bad_user_id'
        WHEN f[4] IS NOT NULL AND n[4] IS NULL OR f[5] IS NOT NULL AND n[5] IS NULL THEN 'bad_geo'
        WHEN f[7] IS NOT NULL AND n[7] IS NULL THEN 'bad_place_id'
        ELSE 'ok' END AS verdict
    FROM typed)"""

LOAD_TWEETS_STRICT = f"""
WITH {CHECKED_LINES}
SELECT n[1] AS tweet_id, n[2] AS user_id, f[3] AS text, n[4] AS geo_lat, n[5] AS geo_long,
    f[6] AS place_full_name, n[7] AS place_id
FROM checked WHERE verdict = 'ok'
"""

LOAD_TWEET_TEXTS = f"WITH {CHECKED_LINES} SELECT n[1] AS tweet_id, f[3] AS text FROM checked WHERE n[1] IS NOT NULL"

MALFORMED_LINE_REPORT = f"""
WITH {CHECKED_LINES}
SELECT file_name, verdict, count(*) AS n_lines, count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS file_share,
    min(line_id) AS first_line_id
FROM checked GROUP BY file_name, verdict
"""

LOAD_RAW_EXPORT = f"""
WITH {csv_records("export_lines")}
SELECT f[1] AS c0, f[2] AS c1, f[3] AS c2, f[4] AS c3, f[5] AS c4, f[6] AS c5, f[7] AS c6, f[8] AS c7
FROM records WHERE len(f) = 8
"""

LOAD_LABELLED_CORPUS = f"""
WITH {csv_records("corpus_lines")}
SELECT f[1] AS train_text, f[2] AS train_sentiment FROM records WHERE len(f) = 2
"""
