"""Sentiment reports by topic, author, day and place."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.text import sentiment_to_label
from moodmill.operators import charts, polarity_reports
from moodmill.operators.keyword_labels import keyword_rows
from moodmill.operators.labeller import Labeller
from moodmill.operators.topics import topic_mentions
from moodmill.sources.tables import read_table, repartition_to_cores


def topic_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stacked bar chart data for each topic's keyword-based happy and sad percentages, on a shared axis."""
    labelled = keyword_rows(read_table(spark, data_dir, "tweets"))
    return charts.topic_chart(
        polarity_reports.topic_polarity_share(
            labelled, read_table(spark, data_dir, "topics")
        )
    )


def topic_polarity_by_labeller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's happy and sad percentages from labeller predictions, including tweets without keywords."""
    labeller = Labeller.fit(
        repartition_to_cores(read_table(spark, data_dir, "polarity_corpus"))
    )
    texts = repartition_to_cores(read_table(spark, data_dir, "tweets").select("text"))
    mentions = topic_mentions(
        texts, read_table(spark, data_dir, "topics"), annotate=labeller.annotate
    )
    return polarity_reports.polarity_share(
        mentions.withColumn("label", sentiment_to_label("result_sentiment"))
    )


def author_topic_attitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each author's sentiment on each topic they mention as positive, negative or tied."""
    return polarity_reports.author_attitudes(_keyword_mentions(spark, data_dir))


def topic_daily_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's daily happy percentage, plus a rolling seven-day percentage to smooth low-volume days."""
    return polarity_reports.daily_polarity(_keyword_mentions(spark, data_dir))


def topic_telling_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive words for each topic and label (happy or sad)."""
    return polarity_reports.top_distinctive_words(_keyword_mentions(spark, data_dir))


def place_polarity_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build diverging bar chart data per place, stacking net-positive topics above zero and net-negative ones below."""
    net_polarity = polarity_reports.place_net_polarity(
        _keyword_mentions(spark, data_dir)
    )
    return charts.with_axis_limits(
        charts.diverging_stack(net_polarity, "place_id", "topic", "net")
    )


def geo_cell_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the happy percentage of geotagged tweets per five-degree grid cell."""
    return polarity_reports.grid_polarity(
        keyword_rows(read_table(spark, data_dir, "tweets"))
    )


def _keyword_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_mentions(
        keyword_rows(read_table(spark, data_dir, "tweets")),
        read_table(spark, data_dir, "topics"),
    )
