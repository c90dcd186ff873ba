"""Fast approximate aggregations for queries that do not need exact results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moodmill.operators import sketches
from moodmill.operators.keyword_labels import keyword_rows
from moodmill.operators.labeller import Labeller
from moodmill.operators.topics import topic_mentions
from moodmill.sources.tables import read_table, repartition_to_cores


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct token count overall and per keyword branch, to size the hashed feature vector."""
    return sketches.vocabulary_size(
        repartition_to_cores(read_table(spark, data_dir, "tweets"))
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with a frequency of at least 0.2% in happy or in sad tweets, without counting the full vocabulary."""
    return sketches.frequent_words(keyword_rows(read_table(spark, data_dir, "tweets")))


def approx_topic_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct happy and sad authors per topic, a metric that one high-volume account cannot inflate."""
    labelled = keyword_rows(read_table(spark, data_dir, "tweets"))
    return sketches.topic_authors(
        topic_mentions(labelled, read_table(spark, data_dir, "topics"))
    )


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of the labeller's scores over all tweets, to show how confident its labels are."""
    labeller = Labeller.fit(
        repartition_to_cores(read_table(spark, data_dir, "polarity_corpus"))
    )
    texts = repartition_to_cores(read_table(spark, data_dir, "tweets").select("text"))
    return sketches.score_quantiles(labeller.with_scores(texts), percents)
