"""A table of keyword-labelled tweets, upserted from a change feed of new, edited and withheld tweets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.keywords import (
    DEFAULT_KEYWORDS,
    Keywords,
    optional_keyword_label,
)
from moodmill.operators.messages import distinct_tweets
from moodmill.sources.scratch import materialize
from moodmill.sources.stored_tables import KeyedTable


class LabelledTweetStore:
    """Stores one row per tweet with its latest ``text``, ``label`` and delivery metadata.

    Deliveries take precedence over archive rows and are ranked by latest ``received_at``, then
    highest ``delivery_id``. Merges are therefore idempotent and independent of batch order.
    """

    def __init__(
        self, spark: SparkSession, path: str, keywords: Keywords = DEFAULT_KEYWORDS
    ):
        self._table = KeyedTable(spark, path, key=("tweet_id",))
        self._keywords = keywords

    def create(self, archive: DataFrame) -> None:
        """Initialize the table with the deduplicated archive tweets."""
        null_delivery_cols = {
            "received_at": F.lit(None).cast("timestamp"),
            "delivery_id": F.lit(None).cast("long"),
        }
        self._table.create(
            self._labelled(distinct_tweets(archive).withColumns(null_delivery_cols))
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert the latest delivery per tweet, skipping any that are not newer than the stored row."""
        ordering_key = F.struct("received_at", "delivery_id")
        latest_deliveries = deliveries.groupBy("tweet_id").agg(
            F.max(ordering_key).alias("arrival"),
            F.max_by("text", ordering_key).alias("text"),
        )
        # Predicate pushdown lets the scan skip the archive files.
        stored_deliveries = (
            self.read()
            .filter(F.col("delivery_id").isNotNull())
            .select("tweet_id", ordering_key.alias("stored"))
        )
        is_newer = F.col("stored").isNull() | (F.col("arrival") > F.col("stored"))
        newer_deliveries = latest_deliveries.join(
            stored_deliveries, "tweet_id", "left"
        ).filter(is_newer)
        changes = materialize(
            self._labelled(newer_deliveries.select("tweet_id", "text", "arrival.*"))
        )
        if not changes.isEmpty():
            self._table.upsert(changes, self._table.next_version())

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._table.read()

    def _labelled(self, tweets: DataFrame) -> DataFrame:
        label = optional_keyword_label("text", self._keywords)
        return tweets.select(
            "tweet_id", "text", label.alias("label"), "delivery_id", "received_at"
        )
