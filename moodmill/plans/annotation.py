"""The labeller's text preprocessing stages applied to deduplicated tweets, for inspection and downstream use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators import annotation
from moodmill.operators.arrays import POSITION_COL, explode_elements
from moodmill.operators.messages import distinct_tweets
from moodmill.sources.tables import read_table


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet with normalized whitespace and the offsets of its first and last characters."""
    return annotation.assemble_document(_read_distinct_tweets(spark, data_dir)).select(
        "tweet_id",
        F.col("document.result").alias("document"),
        F.col("document.begin").alias("begin_offset"),
        F.col("document.end").alias("end_offset"),
    )


def tokenize_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token (a word or other non-whitespace character) with its position in the tweet."""
    tokens = explode_elements(
        annotation.tokenize(_read_distinct_tweets(spark, data_dir), "text"),
        "token",
        "token",
        ["tweet_id"],
    )
    return tokens.withColumnRenamed(POSITION_COL, "pos")


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token containing letters, with its lowercase, letters-only form and a negation flag."""
    normalized = annotation.normalize_tokens(
        annotation.tokenize(_read_distinct_tweets(spark, data_dir), "text")
    )
    tokens = explode_elements(
        normalized, F.arrays_zip("normal", "negated"), "token", ["tweet_id"]
    )
    return tokens.select(
        "tweet_id", F.col(POSITION_COL).alias("pos"), "token.*"
    ).filter(F.col("normal") != "")


def _read_distinct_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_tweets(read_table(spark, data_dir, "tweets"))
