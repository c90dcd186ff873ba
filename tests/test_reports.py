import pytest

from moodmill.operators.charts import diverging_stack, error_chart, with_axis_limits
from moodmill.operators.evaluation import (
    class_accuracy,
    error_rate,
    evaluation_report,
    split_errors,
    threshold_report,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture
def predictions(spark):
    train = [(1, 1)] * 3 + [(1, 0)] + [(0, 0)] * 2 + [(0, 1)] * 2
    rows = [("train", *pair) for pair in train] + [("valid", 1, 1), ("valid", 1, 0)]
    return spark.createDataFrame(rows, "split string, label int, prediction int")


def test_report_groups_by_split_and_returns_null_for_empty_class(predictions):
    report = evaluation_report(predictions, topic="tea", analysed=12)
    assert report.dtypes[:3] == [
        ("split", "string"),
        ("topic", "string"),
        ("analysed", "bigint"),
    ]
    assert report.collect() == [
        ("train", "tea", 12, 4, 3, 0.75, 4, 2, 0.5, 3, 0.375),
        ("valid", "tea", 12, 2, 1, 0.5, 0, 0, None, 1, 0.5),
        ("all", "tea", 12, 6, 4, 4 / 6, 4, 2, 0.5, 4, 0.4),
    ]


def test_accuracy_and_error_by_group(predictions):
    assert collect_sorted_rows(class_accuracy(predictions, "split")) == [
        ("train", 0, 4, 2, 0.5),
        ("train", 1, 4, 3, 0.75),
        ("valid", 1, 2, 1, 0.5),
    ]
    assert collect_sorted_rows(error_rate(predictions, "split")) == [
        ("train", 8, 3, 0.375),
        ("valid", 2, 1, 0.5),
    ]
    assert collect_sorted_rows(split_errors(predictions)) == [(10, 8, 0.375, 0.5)]


def test_diverging_stack_places_positives_above_and_negatives_below_zero(spark):
    series = {"a": [3, 2], "b": [3, -2, -1, 0, 4]}
    rows = [
        (category, index, value)
        for category, values in series.items()
        for index, value in enumerate(values)
    ]
    bars = spark.createDataFrame(rows, "category string, series int, value long")
    stacked = collect_sorted_rows(
        with_axis_limits(diverging_stack(bars, "category", "series", "value"))
    )
    assert [row[3:5] for row in stacked] == [
        (0, 3),
        (3, 5),
        (0, 3),
        (-2, 0),
        (-3, -2),
        (3, 3),
        (3, 7),
    ]
    assert {row[5:] for row in stacked} == {(-3, 7)}


def test_error_chart_builds_stacked_and_diverging_bars(spark):
    rows = [(1, 0.25, 0.5), (2, 0.25, 0.0), (3, None, None)]
    chart = error_chart(
        spark.createDataFrame(rows, "size int, train_error double, valid_error double")
    )
    bars = {row[:3]: row[3:] for row in collect_sorted_rows(chart)}
    assert (
        bars[1, "train", "stacked"] == bars[1, "train", "diverging"] == (0.25, 0, 0.25)
    )
    assert bars[1, "valid", "stacked"] == (0.5, 0.25, 0.75)
    assert bars[1, "valid", "diverging"] == (0.5, -0.5, 0)
    assert bars[2, "valid", "diverging"] == (0, 0, 0)
    assert [bar for key, bar in bars.items() if key[0] == 3] == [(None, None, None)] * 4


def test_thresholds_are_exclusive_and_auc_gives_ties_half_credit(spark):
    scored = spark.createDataFrame(
        [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.2)], "label int, probability double"
    )
    assert collect_sorted_rows(threshold_report(scored, [10, 50])) == [
        (10, 2, 2, 1, 2, 0, 0, 2, 0.5, 0.875),
        (50, 2, 1, 0.5, 2, 2, 1, 1, 0.25, 0.875),
    ]
    assert collect_sorted_rows(threshold_report(scored.filter("label = 1"), [50])) == [
        (50, 2, 1, 0.5, 0, 0, None, 1, 0.5, None)
    ]
    assert collect_sorted_rows(threshold_report(scored.limit(0), [50])) == [
        (50, 0, 0, None, 0, 0, None, 0, None, None)
    ]
