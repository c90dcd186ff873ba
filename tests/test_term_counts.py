"""Hashed term counts are computed per row, without a shuffle, when tweet IDs are unique."""

from moodmill.operators.features import hashed_term_counts
from moodmill.plans import features
from tests.comparison import collect_sorted_rows

SCHEMA = "tweet_id long, tokens array<string>"


def test_plan_has_no_aggregate_sort_or_shuffle_after_explode(
    spark, awkward_dir, capsys
):
    features.hashed_term_counts(spark, awkward_dir).explain()
    plan_after_explode, explode_node, _ = capsys.readouterr().out.partition("Generate")
    assert explode_node
    assert not any(
        node in plan_after_explode for node in ("Aggregate", "Sort", "Exchange")
    )


def test_per_row_counts_match_grouped_counts(spark):
    many_tokens = [str(i % 70_001) for i in range(200_000)]
    rows = [
        (1, list("abracadabra")),
        (2, []),
        (3, None),
        (4, ["", None, ""]),
        (None, ["a"]),
        (5, many_tokens),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    for n_buckets in (1, 3, 50_000):
        per_row_df, grouped_df = (
            hashed_term_counts(df, n_buckets, distinct_keys=distinct)
            for distinct in (True, False)
        )
        assert per_row_df.dtypes == grouped_df.dtypes
        assert collect_sorted_rows(per_row_df) == collect_sorted_rows(grouped_df)


def test_sums_counts_for_duplicate_keys(spark):
    df = spark.createDataFrame([(1, ["a", "a"]), (1, ["a"])], SCHEMA)
    assert collect_sorted_rows(hashed_term_counts(df)) == [(1, 1170, 3)]
