import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodmill.operators.lookup import BROADCAST_BYTES_SETTING, Lookup
from moodmill.operators.topics import topic_mentions
from moodmill.sources.tables import read_table
from tests import brute_force
from tests.comparison import collect_sorted_rows
from tests.tables import TOPICS


@pytest.fixture
def table(spark):
    return spark.range(0, 3000, 2).select(
        F.col("id").cast("string").alias("key"), (-F.col("id")).alias("value")
    )


@pytest.mark.parametrize(("budget", "fits"), [(10**6, True), (500, False), (0, False)])
def test_lookup_result_is_independent_of_broadcast_threshold(
    spark, configure, table, budget, fits
):
    configure(BROADCAST_BYTES_SETTING, budget)
    lookup = Lookup(table, "key")
    input_rows = [(row_id, [str(row_id), "2", "unknown"]) for row_id in range(3000)] + [
        (-1, []),
        (-2, None),
    ]
    joined = lookup.join(
        spark.createDataFrame(input_rows, "row int, keys array<string>"),
        F.col("keys"),
        ["row"],
    )

    values_by_key = dict(collect_sorted_rows(table))
    expected = [
        (row_id, key, values_by_key.get(key))
        for row_id, keys in input_rows
        for key in keys or [None]
    ]
    assert lookup.fits_broadcast == fits
    assert Counter(
        collect_sorted_rows(joined.select("row", "key", "value"))
    ) == Counter(expected)


def test_hot_and_missing_keys_do_not_cause_partition_skew(spark, configure, table):
    configure(BROADCAST_BYTES_SETTING, 500)
    configure("spark.sql.adaptive.enabled", False)
    join_key = F.expr(
        "CASE id % 4 WHEN 0 THEN '2' WHEN 1 THEN 'unknown' WHEN 2 THEN string(id) END"
    )
    joined = Lookup(table, "key").join(
        spark.range(40_000, numPartitions=8), F.array(join_key), ["id"]
    )
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 5000


@pytest.mark.parametrize(("max_inline", "budget"), [(100, 10**6), (2, 10**6), (2, 200)])
def test_topic_mentions_match_across_inline_and_join_strategies(
    spark, configure, awkward_dir, max_inline, budget
):
    configure(BROADCAST_BYTES_SETTING, budget)
    names = [*TOPICS, "", "RAIN", "rain.", "天気"]
    topics = spark.createDataFrame([(name,) for name in names], "topic string")
    mentions = topic_mentions(
        read_table(spark, awkward_dir, "tweets"), topics, max_inline
    )

    tweets = brute_force.read_rows(awkward_dir, "tweets")
    expected = [
        (row["tweet_id"], name)
        for row in tweets
        for name in names
        if brute_force.mentions(row["text"], name)
    ]
    assert collect_sorted_rows(mentions.select("tweet_id", "topic")) == sorted(expected)


def test_large_topic_list_matches_at_end_of_long_text(spark):
    text = (
        "".join(random.Random(2).choices(string.ascii_letters, k=300_000)) + " topic 99"
    )
    topics = spark.range(500).select(F.concat(F.lit("Topic "), "id").alias("topic"))
    mentions = topic_mentions(spark.createDataFrame([(text,)], "text string"), topics)
    assert collect_sorted_rows(mentions.select("topic")) == [
        ("Topic 9",),
        ("Topic 99",),
    ]
