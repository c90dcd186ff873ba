"""DuckDB SQL equivalents of the plans in `moodmill.plans.topics`."""

from moodmill.plans.common_sql import (
    KEYWORD_MENTIONS,
    KEYWORD_ROWS,
    LABEL_COUNTS,
    SCORED_TWEETS,
    TEXT_WITHOUT_KEYWORDS,
)

TOPIC_CHART_JOB = f"""
WITH {KEYWORD_MENTIONS},
shares AS (SELECT topic, {LABEL_COUNTS}, 100 * happy / count(*) AS happy_pct FROM mentions GROUP BY topic),
bars AS (
    SELECT topic, 'happy' AS series, happy AS n_rows, happy_pct AS pct, 0 AS y0, happy_pct AS y1 FROM shares
    UNION ALL
    SELECT topic, 'sad', sad, 100 * sad / (happy + sad), happy_pct, 100 FROM shares)
SELECT *, min(y0) OVER () AS axis_min, max(y1) OVER () AS axis_max FROM bars
"""

TOPIC_POLARITY_BY_LABELLER = f"""
WITH {SCORED_TWEETS},
labelled AS (SELECT text, (score > 0)::INTEGER AS label FROM tweets JOIN scores USING (tweet_id))
SELECT topic, {LABEL_COUNTS}, 100 * happy / count(*) AS happy_pct, 100 * sad / count(*) AS sad_pct
FROM labelled JOIN topics ON contains(lower(text), lower(topic)) GROUP BY topic
"""

AUTHOR_TOPIC_ATTITUDE = f"""
WITH {KEYWORD_MENTIONS}
SELECT user_id, topic, {LABEL_COUNTS},
    CASE WHEN happy > sad THEN 'positive' WHEN sad > happy THEN 'negative' ELSE 'tied' END AS attitude
FROM mentions WHERE user_id IS NOT NULL GROUP BY user_id, topic
"""

TOPIC_DAILY_POLARITY = f"""
WITH {KEYWORD_MENTIONS},
days AS (
    SELECT topic, make_timestamp(epoch_us(created_at))::DATE AS utc_day, {LABEL_COUNTS}
    FROM mentions WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT *, 100 * happy / (happy + sad) AS happy_pct,
    100 * sum(happy) OVER week / sum(happy + sad) OVER week AS week_happy_pct
FROM days WINDOW week AS (PARTITION BY topic ORDER BY utc_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

TOPIC_TELLING_WORDS = f"""
WITH {KEYWORD_MENTIONS},
tokens AS (
    SELECT topic, if(label = 1, 'happy', 'sad') AS label,
        unnest(list_distinct(string_split({TEXT_WITHOUT_KEYWORDS}, ' '))) AS token
    FROM mentions),
ratios AS (
    SELECT topic, label, token, count(*) AS own_rows,
        (sum(count(*)) OVER (PARTITION BY topic, token) - count(*))::BIGINT AS other_rows,
        (own_rows + 1) / (other_rows + 1) AS ratio
    FROM tokens WHERE token <> '' GROUP BY topic, label, token)
SELECT topic, label, row_number() OVER (PARTITION BY topic, label ORDER BY ratio DESC, token)::INTEGER AS rank_no,
    token, own_rows, other_rows, ratio
FROM ratios QUALIFY rank_no <= 10
"""

PLACE_POLARITY_STACK = f"""
WITH {KEYWORD_MENTIONS},
nets AS (
    SELECT place_id, topic, sum(2 * label - 1)::BIGINT AS net FROM mentions WHERE place_id IS NOT NULL GROUP BY ALL),
bars AS (
    SELECT *, if(net >= 0, sum(greatest(net, 0)) OVER place - net, sum(least(net, 0)) OVER place)::BIGINT AS y0,
        y0 + abs(net) AS y1
    FROM nets WINDOW place AS (PARTITION BY place_id ORDER BY topic))
SELECT *, min(y0) OVER () AS axis_min, max(y1) OVER () AS axis_max FROM bars
"""

GEO_CELL_POLARITY = f"""
WITH {KEYWORD_ROWS}
SELECT (5 * floor(geo_lat / 5))::BIGINT AS cell_lat, (5 * floor(geo_long / 5))::BIGINT AS cell_long, {LABEL_COUNTS},
    count(DISTINCT user_id) AS authors, 100 * happy / count(*) AS happy_pct
FROM keyword_rows WHERE geo_lat BETWEEN -90 AND 90 AND geo_long BETWEEN -180 AND 180 GROUP BY cell_lat, cell_long
"""
