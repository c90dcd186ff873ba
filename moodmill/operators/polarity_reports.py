"""Sentiment polarity reports by topic, author, date and location.

Every report reads rows with a 0/1 ``label``, whether it came from keywords, the labeller or a
classifier. Inputs named ``mentions`` also have the ``topic`` column added by `topic_mentions`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.keywords import HAPPY, LABELS, SAD, tokenize_without_keywords
from moodmill.functions.numbers import floor_to, percentage, utc_day
from moodmill.functions.text import NEGATIVE, POSITIVE
from moodmill.operators.evaluation import count_predicted
from moodmill.operators.summaries import top_per_group
from moodmill.operators.topics import topic_mentions


def label_counts(label_col: str = "label") -> list[Column]:
    """Return the ``happy`` and ``sad`` aggregate expressions, which count the rows with each label."""
    return [
        F.count_if(F.col(label_col) == label).alias(name)
        for name, label in LABELS.items()
    ]


def label_percentage(name: str) -> Column:
    """Return ``<name>_pct``, the given label's percentage of the `label_counts` total."""
    return percentage(F.col(name), F.col(HAPPY) + F.col(SAD)).alias(f"{name}_pct")


def polarity_share(mentions: DataFrame, label_col: str = "label") -> DataFrame:
    """Return ``happy`` and ``sad`` counts and percentages for each mentioned topic."""
    counts = mentions.groupBy("topic").agg(*label_counts(label_col))
    return counts.select("*", label_percentage(HAPPY), label_percentage(SAD))


def topic_polarity_share(
    df: DataFrame, topics: DataFrame, label_col: str = "label"
) -> DataFrame:
    """Compute `polarity_share` for labelled texts. A text counts towards every topic that it mentions."""
    return polarity_share(topic_mentions(df, topics), label_col)


def predicted_share(classified_mentions: DataFrame) -> DataFrame:
    """Return each topic's happy percentage by ``prediction``, and by ``keyword_label`` where it is not null."""
    predicted_happy = count_predicted(F.col("prediction") == LABELS[HAPPY])
    return classified_mentions.groupBy("topic").agg(
        F.count("*").alias("mentions"),
        predicted_happy.alias("predicted_happy"),
        percentage(predicted_happy, F.count("*")).alias("happy_pct"),
        percentage(F.sum("keyword_label"), F.count("keyword_label")).alias(
            "keyword_happy_pct"
        ),
    )


def author_attitudes(mentions: DataFrame) -> DataFrame:
    """Return label counts and an ``attitude`` (positive, negative or tied) per non-null author and topic."""
    counts = (
        mentions.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "topic")
        .agg(*label_counts())
    )
    net = F.col(HAPPY) - F.col(SAD)
    return counts.withColumn(
        "attitude", F.when(net > 0, POSITIVE).when(net < 0, NEGATIVE).otherwise("tied")
    )


def daily_polarity(mentions: DataFrame) -> DataFrame:
    """Return label counts per topic and UTC day, with the daily and rolling 7-day happy percentages."""
    dated_df = mentions.filter(F.col("created_at").isNotNull())
    counts = dated_df.groupBy("topic", utc_day("created_at").alias("utc_day")).agg(
        *label_counts()
    )
    week_window = (
        Window.partitionBy("topic").orderBy(F.unix_date("utc_day")).rangeBetween(-6, 0)
    )
    happy = F.sum(HAPPY).over(week_window)
    sad = F.sum(SAD).over(week_window)
    return counts.select(
        "*",
        label_percentage(HAPPY),
        percentage(happy, happy + sad).alias("week_happy_pct"),
    )


def place_net_polarity(mentions: DataFrame) -> DataFrame:
    """Return ``net``, the happy count minus the sad count, per non-null place and topic."""
    counts = (
        mentions.filter(F.col("place_id").isNotNull())
        .groupBy("place_id", "topic")
        .agg(*label_counts())
    )
    return counts.select("place_id", "topic", (F.col(HAPPY) - F.col(SAD)).alias("net"))


def grid_polarity(df: DataFrame, degrees: int = 5) -> DataFrame:
    """Return label counts, distinct authors and happy percentage per grid cell, for rows with valid coordinates."""
    latitude = F.col("geo_lat")
    longitude = F.col("geo_long")
    return (
        df.filter(latitude.between(-90, 90) & longitude.between(-180, 180))
        .groupBy(
            floor_to(latitude, degrees).alias("cell_lat"),
            floor_to(longitude, degrees).alias("cell_long"),
        )
        .agg(*label_counts(), F.count_distinct("user_id").alias("authors"))
        .select("*", label_percentage(HAPPY))
    )


def top_distinctive_words(mentions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` words per topic and label, by smoothed document frequency ratio to the other label."""
    tokens = mentions.select(
        "topic",
        "label",
        F.explode(F.array_distinct(tokenize_without_keywords("text"))).alias("token"),
    )
    counts = tokens.groupBy("topic", "token").agg(*label_counts())
    label_structs = [
        F.struct(
            F.lit(label).alias("label"),
            F.col(label).alias("own_rows"),
            F.col(other_label).alias("other_rows"),
        )
        for label, other_label in ((HAPPY, SAD), (SAD, HAPPY))
    ]
    ratios = (
        counts.select("topic", "token", F.inline(F.array(*label_structs)))
        .filter(F.col("own_rows") > 0)
        .withColumn("ratio", (F.col("own_rows") + 1) / (F.col("other_rows") + 1))
    )
    top_words = top_per_group(ratios, ["topic", "label"], [F.desc("ratio"), "token"], k)
    return top_words.select(
        "topic", "label", "rank_no", "token", "own_rows", "other_rows", "ratio"
    )
