"""Streaming aggregations for hourly topic counts and author profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from moodmill.functions.keywords import HAPPY, label_name
from moodmill.functions.numbers import HOUR_MICROS, utc_hour
from moodmill.operators.keyword_labels import keyword_rows
from moodmill.operators.polarity_reports import label_counts, label_percentage
from moodmill.operators.topics import topic_mentions
from moodmill.sources.stored_tables import AppendTable, KeyedTable
from moodmill.streaming.repeats import drop_local_duplicates
from moodmill.streaming.sinks import append_to, upsert_into

HOURLY_KEY = ("topic", "hour_start")
PROFILE_KEY = ("user_id",)


def count_topics_hourly(
    feed: DataFrame,
    topics: DataFrame,
    counts: KeyedTable,
    tolerance_hours: int = 1,
    in_order: bool = True,
) -> DataStreamWriter:
    """Upsert distinct happy and sad tweet counts per topic and event-time hour, for on-time deliveries.

    With ``in_order``, the feed must be ordered by ``received_at``. On-time deliveries are then out of
    event-time order by at most twice the tolerance, so a watermark can evict old state without data
    loss. For any other ordering, pass False to retain the state for every hour.
    """
    on_time = keyword_rows(feed.filter(_is_within_tolerance(tolerance_hours)))
    hour_start = utc_hour("created_at").alias("hour_start")
    mentions = topic_mentions(on_time, topics).select(
        "topic", hour_start, "tweet_id", "label"
    )
    locally_deduped = drop_local_duplicates(mentions)
    if in_order:
        locally_deduped = locally_deduped.withWatermark(
            "hour_start", f"{2 * tolerance_hours + 1} hours"
        )
    hourly_counts = locally_deduped.distinct().groupBy(*HOURLY_KEY).agg(*label_counts())
    return upsert_into(hourly_counts.select("*", label_percentage(HAPPY)), counts)


def set_aside_untimely(
    feed: DataFrame, side_table: AppendTable, tolerance_hours: int = 1
) -> DataStreamWriter:
    """Append deliveries outside the time tolerance of `count_topics_hourly` to a side table, unchanged."""
    return append_to(feed.filter(~_is_within_tolerance(tolerance_hours)), side_table)


def profile_authors(feed: DataFrame, profiles: KeyedTable) -> DataStreamWriter:
    """Upsert each author's distinct happy and sad tweet counts and latest label, regardless of arrival order.

    Deduplication state is stored separately and partitioned by tweet, so the aggregation state
    is one small row of counters even for a very active author.
    """
    labelled = keyword_rows(feed.filter(F.col("user_id").isNotNull()))
    distinct_tweets = drop_local_duplicates(
        labelled.select("user_id", "tweet_id", "label")
    ).distinct()
    arrivals = labelled.select(
        "user_id", F.struct("received_at", "delivery_id", "label").alias("arrival")
    )
    totals = (
        distinct_tweets.unionByName(arrivals, allowMissingColumns=True)
        .groupBy(*PROFILE_KEY)
        .agg(*label_counts(), F.max("arrival").alias("last"))
    )
    latest_cols = {
        "last_label": label_name(F.col("last.label")),
        "last_received_at": F.col("last.received_at"),
    }
    return upsert_into(totals.withColumns(latest_cols).drop("last"), profiles)


def _is_within_tolerance(tolerance_hours: int) -> Column:
    """Check that ``created_at`` and ``received_at`` are non-null and differ by at most the tolerance."""
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    return F.coalesce(F.abs(delay) <= tolerance_hours * HOUR_MICROS, F.lit(False))
