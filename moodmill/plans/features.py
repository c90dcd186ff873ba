"""Hashed bag-of-words features, with reports for sizing and interpreting them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.text import split_on_space
from moodmill.operators import features
from moodmill.operators.keyword_labels import keyword_examples
from moodmill.operators.messages import distinct_tweets
from moodmill.sources.tables import read_table


def hashed_term_counts(
    spark: SparkSession, data_dir: str, width: int = 2000
) -> DataFrame:
    """Hash each distinct tweet's tokens into ``width`` buckets and return the term count per non-empty bucket."""
    tweets = distinct_tweets(read_table(spark, data_dir, "tweets"))
    return features.hashed_term_counts(
        _with_raw_tokens(tweets), width, distinct_keys=True
    )


def labelled_vectors(
    spark: SparkSession, data_dir: str, width: int = 3000
) -> DataFrame:
    """Return the keyword examples as the labelled sparse vectors used for training, unpacked into arrays."""
    vectors = features.labeled_vectors(
        keyword_examples(read_table(spark, data_dir, "tweets")), width
    )
    return features.unpack_vectors(
        vectors.select("branch", "tweet_id", "label", "features")
    )


def hash_collisions_by_width(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[int] = (1000, 2000, 3000, 30000, 300000),
) -> DataFrame:
    """Report token hash collisions for each vector width, to help choose a width without training."""
    return features.hash_collisions(
        _with_raw_tokens(read_table(spark, data_dir, "tweets")), widths
    )


def bucket_top_words(
    spark: SparkSession, data_dir: str, width: int = 2000
) -> DataFrame:
    """Return each bucket's three most frequent words and their share of the bucket, for model interpretation."""
    top_tokens = features.bucket_top_tokens(
        _with_raw_tokens(read_table(spark, data_dir, "tweets")), width
    )
    share = F.col("occurrences") / F.col("bucket_occurrences")
    return top_tokens.select(
        "bucket", "rank_no", "token", "occurrences", share.alias("bucket_share")
    )


def class_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unhashed vocabulary of the keyword training set, with each token's frequency per class."""
    return features.class_token_counts(
        keyword_examples(read_table(spark, data_dir, "tweets"))
    )


def _with_raw_tokens(tweets: DataFrame) -> DataFrame:
    return tweets.withColumn("tokens", split_on_space("text"))
