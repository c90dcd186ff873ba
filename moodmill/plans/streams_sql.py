"""DuckDB SQL equivalents of the output tables of `moodmill.plans.streams`."""

from moodmill.plans.common_sql import (
    HAS_KEYWORD,
    KEYWORD_LABEL,
    LABEL_COUNTS,
    TEXT_WITHOUT_KEYWORDS,
    labeller_ctes,
    scoring_ctes,
    space_tokens,
)
from moodmill.plans.labeller_sql import FIT_POLARITY_WEIGHTS
from moodmill.plans.loading_sql import CHECKED_LINES

_KEYWORD_DELIVERIES = f"deliveries AS (SELECT *, {KEYWORD_LABEL} AS label FROM tweet_feed WHERE {HAS_KEYWORD})"

STREAM_LOAD_TWEET_FILES = f"""
WITH {CHECKED_LINES}
SELECT file_name, count(*) FILTER (verdict = 'ok') AS kept, count(*) FILTER (verdict <> 'ok') AS dropped,
    count(*) FILTER (verdict = 'ok' AND contains(f[3], 'happy')) AS happy_matches,
    count(*) FILTER (verdict = 'ok' AND contains(f[3], 'sad')) AS sad_matches
FROM checked WHERE verdict <> 'blank' GROUP BY file_name
"""

STREAM_KEYWORD_EXAMPLES = f"""
WITH {_KEYWORD_DELIVERIES}
SELECT DISTINCT tweet_id, text, label, {space_tokens(TEXT_WITHOUT_KEYWORDS)} AS tokens FROM deliveries
"""

STREAM_TOPIC_HOURLY_POLARITY = f"""
WITH {_KEYWORD_DELIVERIES},
timely AS (
    SELECT DISTINCT topic, date_trunc('hour', make_timestamp(epoch_us(created_at))) AS hour_start, tweet_id, label
    FROM deliveries JOIN topics ON contains(lower(text), lower(topic))
    WHERE abs(epoch_us(received_at) - epoch_us(created_at)) <= 3600000000)
SELECT topic, hour_start, {LABEL_COUNTS}, 100 * happy / count(*) AS happy_pct FROM timely GROUP BY topic, hour_start
"""

STREAM_SCORE_POLARITY = f"""
WITH {labeller_ctes()}, {scoring_ctes("tweet_feed", "delivery_id")}
SELECT delivery_id, tweet_id, score, sentiment FROM tweet_feed JOIN scores USING (delivery_id)
"""

STREAM_UPDATE_WEIGHTS = FIT_POLARITY_WEIGHTS

STREAM_AUTHOR_ATTITUDE = f"""
WITH {_KEYWORD_DELIVERIES}
SELECT user_id,
    count(DISTINCT tweet_id) FILTER (label = 1) AS happy, count(DISTINCT tweet_id) FILTER (label = 0) AS sad,
    last(if(label = 1, 'happy', 'sad') ORDER BY received_at, delivery_id) AS last_label,
    make_timestamp(epoch_us(max(received_at))) AS last_received_at
FROM deliveries WHERE user_id IS NOT NULL GROUP BY user_id
"""
