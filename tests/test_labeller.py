from decimal import Decimal

import pytest

from moodmill.operators.annotation import (
    assemble_document,
    finish_annotations,
    normalize_tokens,
    tokenize,
)
from moodmill.operators.labeller import (
    Labeller,
    fit_polarity,
    score_polarity,
    weak_label,
)
from moodmill.operators.messages import (
    failure_counts,
    flag_failures,
    quarantine_failures,
)
from moodmill.plans.labeller import LABELLER_OPTIONS, labeller_option_sweep
from moodmill.sources.tables import read_table
from tests import brute_force
from tests.comparison import collect_sorted_rows


@pytest.fixture
def corpus(spark):
    sentences = {
        "good fun": "positive",
        "Good good day": "positive",
        "not good": "negative",
        "bad day": "negative",
    }
    ignored = {"bad": "Positive", "good": None, None: "negative"}
    return spark.createDataFrame(
        [*sentences.items(), *ignored.items()],
        "train_text string, train_sentiment string",
    )


def test_polarity_scores_match_hand_computed_values(spark, corpus):
    expected = {
        "good day": (Decimal("1.386294361"), "positive", 2),
        "not good": (Decimal("-2.079441542"), "negative", 2),
        "not good, fun": (Decimal("-1.386294361"), "negative", 3),
        "isn't bad": (Decimal("0.693147181"), "positive", 1),
        "not bad": (0, "negative", 2),
        "zzz 123": (0, "negative", 0),
        "": (0, "negative", 0),
        None: (None, None, None),
    }
    tweets = spark.createDataFrame(
        list(enumerate(expected)) * 3, "tweet_id long, text string"
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(score_polarity(tweets, fit_polarity(corpus)))
    ] == list(expected.values())


def test_weak_label_accepts_custom_text_column_and_preserves_other_columns(
    spark, corpus
):
    rows = [("good", "a"), ("good", "a"), ("bad", "b"), (None, "c")]
    messages = spark.createDataFrame(rows, "body string, token string")
    labelled = weak_label(messages, corpus, text_col="body")
    assert labelled.columns == ["body", "token", "final_sentiment"]
    assert collect_sorted_rows(labelled) == [
        (None, "c", None),
        ("bad", "b", ["negative"]),
        *[("good", "a", ["positive"])] * 2,
    ]


def test_annotation_stages_chain_and_finisher_drops_intermediate_columns(spark, corpus):
    texts = spark.createDataFrame([(" Isn't\t bad! ",)], "text string")
    annotated = (
        texts.transform(assemble_document)
        .transform(tokenize)
        .transform(normalize_tokens)
    )
    row = annotated.first()
    assert (row.document, row.token) == ((0, 9, "Isn't bad!"), ["Isn't", "bad", "!"])
    assert (row.normal, row.negated[:2]) == (["isnt", "bad", ""], [False, True])
    assert collect_sorted_rows(
        finish_annotations(Labeller.fit(corpus).annotate(annotated))
    ) == [(row.text, ["positive"])]


@pytest.mark.parametrize(
    "options", [(1, 3, None), (2, 1, None), (1, 1, 25), (3, 2, 60)]
)
def test_fit_polarity_matches_reference_implementation(spark, awkward_dir, options):
    weights = fit_polarity(read_table(spark, awkward_dir, "polarity_corpus"), *options)
    expected = brute_force.fit_weights(
        brute_force.read_rows(awkward_dir, "polarity_corpus"), *options
    )
    assert dict(collect_sorted_rows(weights.select("feature", "weight"))) == expected


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_option_sweep_reports_held_out_errors(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sentences = brute_force.usable_sentences(
        brute_force.read_rows(data_dir, "polarity_corpus")
    )
    train = [
        row for row in sentences if brute_force.assign_split(row["train_id"]) == "train"
    ]
    valid = [
        row for row in sentences if brute_force.assign_split(row["train_id"]) == "valid"
    ]

    report = {row[:3]: row for row in labeller_option_sweep(spark, data_dir).collect()}
    assert set(report) == set(LABELLER_OPTIONS)
    for options, result in report.items():
        errors = brute_force.count_errors(
            valid, brute_force.fit_weights(train, *options), result.max_n
        )
        assert (result.examples, result.train_examples) == (len(sentences), len(train))
        assert result.valid_error == pytest.approx(errors / len(valid))


def test_failed_rows_are_quarantined_with_original_values_and_reason(corpus):
    errors_by_column = {"train_text": "null_text", "train_sentiment": "null_sentiment"}
    valid_df, failed_df = quarantine_failures(corpus, errors_by_column)
    assert collect_sorted_rows(failed_df) == [
        (None, "negative", "null_text"),
        ("good", None, "null_sentiment"),
    ]
    assert collect_sorted_rows(
        valid_df.unionByName(failed_df.drop("error"))
    ) == collect_sorted_rows(corpus)
    assert collect_sorted_rows(
        failure_counts(flag_failures(corpus, errors_by_column))
    ) == [(7, 2, 5)]
