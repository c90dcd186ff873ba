"""Load and validate the raw CSV files archived in the line tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.jobs.loading import load_dump
from moodmill.operators.summaries import share_of
from moodmill.sources import csv_files
from moodmill.sources.line_archive import restore_files
from moodmill.sources.scratch import scratch_path, stage_table
from moodmill.sources.tables import read_table, repartition_to_cores


def load_tweets_strict(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Load the dump into a persisted, typed table, validating every field and quarantining malformed lines."""
    output_dir = output_path or scratch_path(spark, "strict-load")
    return load_dump(
        spark,
        restore_files(spark, data_dir, "tweet_lines"),
        f"{output_dir}/tweets",
        f"{output_dir}/quarantine",
    )


def load_tweet_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only tweet IDs and text from the dump, so malformed values in other fields do not drop a record."""
    return csv_files.read_tweet_texts(
        spark, restore_files(spark, data_dir, "tweet_lines")
    )


def load_tweet_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tweet ID, user ID and text with Spark's CSV reader, which drops a line only if one of these is malformed.

    Unlike the other loaders, it parses a text field truncated right after its opening quote as a literal quote.
    """
    tweets = csv_files.read_tweets_csv(
        spark, restore_files(spark, data_dir, "tweet_lines")
    )
    # Stage the result; otherwise column pruning would let a later query on fewer columns return more rows.
    return stage_table(tweets.select("tweet_id", "user_id", "text"))


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line count, share and first line ID for each dump file and strict validation status."""
    validated_df = csv_files.validate_lines(
        repartition_to_cores(read_table(spark, data_dir, "tweet_lines"))
    )
    counts = validated_df.groupBy("file_name", "verdict").agg(
        F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )
    file_share = share_of("n_lines", "file_name").alias("file_share")
    return counts.select("file_name", "verdict", "n_lines", file_share, "first_line_id")


def load_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the untyped export's records that have the expected field count, as positional string columns."""
    return csv_files.read_raw_csv(
        spark, restore_files(spark, data_dir, "export_lines"), csv_files.EXPORT_WIDTH
    )


def load_labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled sentences as the labeller's training table, leaving the labels unchanged."""
    return csv_files.read_labeled_csv(
        spark, restore_files(spark, data_dir, "corpus_lines")
    )
