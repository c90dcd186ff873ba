"""Check that only texts with rare features are shuffled when the weights exceed the broadcast threshold."""

import re

import pytest
from pyspark.sql import functions as F

from moodmill.operators.labeller import WEIGHT_TYPE, Labeller
from moodmill.operators.lookup import BROADCAST_BYTES_SETTING
from tests.comparison import collect_sorted_rows

N_TWEETS = 30_000
RARE_WORD = "concat('x', translate(string(id), '0123456789', 'abcdefghij'))"


@pytest.fixture
def weights(spark):
    """Synthetic weights for common words (including a tie and a zero) and rare words of lower, equal or higher magnitude."""
    common = [("good", 2.0), ("bad", -2.0), ("day", 0.0), ("fine", 1.0), ("so", 0.5)]
    rare = spark.range(0, N_TWEETS, 100).selectExpr(RARE_WORD, "double(id % 7 - 3)")
    all_weights = spark.createDataFrame(common, "feature string, weight double").union(
        rare
    )
    return all_weights.withColumn("weight", F.col("weight").cast(WEIGHT_TYPE))


@pytest.fixture
def tweets(spark):
    """Synthetic tweets where one in fifty contains a unique word; half of those words are out of vocabulary."""
    base_text_expr = "get(array('so good so bad fine', 'fine day', 'bad unheard', 'good', 'so fine', '', NULL), int(id % 7))"
    text_expr = f"if(id % 50 = 0, concat_ws(' ', {base_text_expr}, {RARE_WORD}), {base_text_expr})"
    return spark.range(N_TWEETS, numPartitions=4).selectExpr(
        "nullif(id, 0) AS tweet_id", f"{text_expr} AS text"
    )


def collect_with_shuffle_count(df, capsys) -> tuple[list, float]:
    """Return the DataFrame's sorted rows and the total number of rows shuffled in its executed plan."""
    rows = collect_sorted_rows(df)
    df.explain("formatted")
    stage_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", capsys.readouterr().out
    )
    return rows, sum(map(float, stage_row_counts))


def test_explanations_match_full_broadcast_and_shuffle_few_rows(
    configure, capsys, weights, tweets
):
    expected = collect_sorted_rows(Labeller(weights).explain(tweets))
    configure(BROADCAST_BYTES_SETTING, 1000)
    actual, n_shuffled = collect_with_shuffle_count(
        Labeller(weights).explain(tweets), capsys
    )
    assert actual == expected
    assert 0 < n_shuffled < N_TWEETS / 5
    configure(BROADCAST_BYTES_SETTING, 0)
    assert collect_sorted_rows(Labeller(weights).explain(tweets)) == expected


def test_scores_match_full_broadcast_and_shuffle_few_rows(
    configure, capsys, weights, tweets
):
    tweets_with_duplicates = tweets.union(tweets.filter("tweet_id < 500"))
    expected = collect_sorted_rows(
        Labeller(weights).with_scores(tweets_with_duplicates)
    )
    configure(BROADCAST_BYTES_SETTING, 1000)
    actual, n_shuffled = collect_with_shuffle_count(
        Labeller(weights).with_scores(tweets_with_duplicates), capsys
    )
    assert actual == expected
    assert 0 < n_shuffled < N_TWEETS / 5
    configure(BROADCAST_BYTES_SETTING, 0)
    assert (
        collect_sorted_rows(Labeller(weights).with_scores(tweets_with_duplicates))
        == expected
    )
