"""Select, deduplicate and count messages, and quarantine those that cannot be labelled."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_text(
    df: DataFrame, text_col: str = "text", id_col: str = "tweet_id"
) -> DataFrame:
    """Project the input to the ``tweet_id`` and ``text`` columns that the other operators expect."""
    return df.select(F.col(id_col).alias("tweet_id"), F.col(text_col).alias("text"))


def distinct_tweets(tweets: DataFrame) -> DataFrame:
    """Return ``tweet_id`` and ``text``, deduplicated by id. Rows with the same id must be exact duplicates.

    The result is partitioned by id, so later grouping or ranking within a tweet needs no shuffle.
    """
    return select_text(tweets).dropDuplicates(["tweet_id"])


def count_messages(messages: DataFrame) -> DataFrame:
    """Return one row with the message count as ``analysed``, including messages without text."""
    return messages.agg(F.count("*").alias("analysed"))


def flag_failures(df: DataFrame, required_cols: Mapping[str, str]) -> DataFrame:
    """Add an ``error`` column with the reason mapped to the first null column in ``required_cols``."""
    reasons = [
        F.when(F.col(column).isNull(), reason)
        for column, reason in required_cols.items()
    ]
    return df.withColumn("error", F.coalesce(*reasons))


def quarantine_failures(
    df: DataFrame, required_cols: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows and failed rows. Failed rows keep their values and gain an ``error``."""
    flagged_df = flag_failures(df, required_cols)
    return flagged_df.filter(F.col("error").isNull()).drop("error"), flagged_df.filter(
        F.col("error").isNotNull()
    )


def failure_counts(flagged_df: DataFrame) -> DataFrame:
    """Return one row counting the ``messages``, ``failures`` and ``successes`` in the `flag_failures` output."""
    return flagged_df.agg(
        F.count("*").alias("messages"),
        F.count("error").alias("failures"),
        F.count_if(F.col("error").isNull()).alias("successes"),
    )
