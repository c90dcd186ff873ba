import json
import math
import random
import subprocess
import sys
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from moodmill.functions.keywords import Keywords
from moodmill.jobs.classification import train_and_save
from moodmill.operators.arrays import expand_copies
from moodmill.operators.boosting import (
    Ensemble,
    TreeSettings,
    UntrainableError,
    fit_and_predict,
    iter_ensembles,
    predict_labels,
    staged_predictions,
    train_gbt,
)
from moodmill.operators.classifier import KeywordClassifier
from moodmill.operators.evaluation import split_errors
from moodmill.operators.features import labeled_vectors
from moodmill.operators.splitting import train_valid_split
from moodmill.operators.trials import run_trials, trial_errors
from moodmill.operators.tuning import early_stopping, parameter_sweep, tune_classifier
from moodmill.sources.scratch import materialize
from tests.comparison import collect_sorted_rows

SETTINGS = TreeSettings(width=64, max_depth=2, n_trees=5)


@pytest.fixture(scope="module")
def examples(spark):
    """Examples with two predictive words per class, noise tokens, 10% label noise and one empty token list."""
    rng = random.Random(5)
    rows = [(0, 1, [])]
    for tweet_id in range(1, 600):
        label = rng.randrange(2)
        tokens = [
            rng.choice([["bad", "awful"], ["good", "fun"]][label]),
            *rng.choices("abcdefg", k=3),
        ]
        rows.append((tweet_id, label ^ (rng.random() < 0.1), tokens))
    return materialize(
        train_valid_split(
            spark.createDataFrame(
                rows, "tweet_id long, label int, tokens array<string>"
            )
        )
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_gbt(examples.filter("split = 'train'"), SETTINGS)


@pytest.fixture
def fits(monkeypatch) -> list[tuple[int, int]]:
    """Record the tree count and row count of each Spark estimator fit."""
    calls = []
    for estimator, get_n_trees in (
        (GBTClassifier, GBTClassifier.getMaxIter),
        (DecisionTreeRegressor, lambda _: 1),
    ):

        def spy_fit(self, df, original_fit=estimator.fit, get_n_trees=get_n_trees):
            calls.append((get_n_trees(self), df.count()))
            return original_fit(self, df)

        monkeypatch.setattr(estimator, "fit", spy_fit)
    return calls


def get_tree_structure(model) -> str:
    return model.toDebugString.partition("\n")[2]


def test_model_has_requested_shape_and_low_validation_error(model, examples):
    assert (
        model.numFeatures,
        model.getNumTrees,
        max(tree.depth for tree in model.trees),
    ) == (64, 5, 2)
    assert trial_errors(model, examples).first().valid_error < 0.2


def test_prediction_is_null_only_for_null_tokens(spark, model):
    df = spark.createDataFrame(
        [(None,), ([],), (["good"],), (["bad"],)], "tokens array<string>"
    )
    null_pred, empty_pred, good_pred, bad_pred = (
        row.prediction for row in predict_labels(model, df).collect()
    )
    assert (null_pred, good_pred, bad_pred) == (None, 1, 0)
    assert empty_pred in (0, 1)


@pytest.mark.parametrize(
    ("condition", "message"), [("false", "is empty"), ("label = 1", "one class")]
)
def test_training_rejects_empty_or_single_class_input(examples, condition, message):
    with pytest.raises(UntrainableError, match=message):
        train_gbt(examples.filter(condition), SETTINGS)


def test_trees_are_independent_of_row_order(model, examples):
    shuffled_df = (
        examples.filter("split = 'train'")
        .repartition(3)
        .sortWithinPartitions(F.desc("tweet_id"))
    )
    assert get_tree_structure(train_gbt(shuffled_df, SETTINGS)) == get_tree_structure(
        model
    )


def test_trees_are_independent_of_core_count(spark, sample_dir, tmp_path):
    """The examples span three tasks. The single-core fit runs in a separate Spark session."""
    cli_args = [
        "train",
        f"{sample_dir}/tweets.parquet",
        str(tmp_path / "one-core"),
        "--trees",
        "3",
    ]
    script = (
        "import sys; from pyspark.sql import SparkSession; from moodmill.cli import main; "
        "SparkSession.builder.master('local[1]').config('spark.ui.enabled', False).getOrCreate(); main(sys.argv[1:])"
    )
    subprocess.run(
        [sys.executable, "-c", script, *cli_args],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=600,
    )
    train_and_save(
        spark.read.parquet(cli_args[1]),
        str(tmp_path / "all-cores"),
        TreeSettings(n_trees=3),
    )
    one_core, all_cores = (
        KeywordClassifier.load(spark, str(tmp_path / name)).model
        for name in ("one-core", "all-cores")
    )
    assert get_tree_structure(one_core) == get_tree_structure(all_cores)


def test_max_train_rows_does_not_limit_prediction_or_evaluation(examples, fits):
    # Sort by label and make one key a third of the rows, so that taking the first N rows or sampling by key would fail.
    hot_df = (
        examples.filter("tweet_id = 1")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(300))))
        .drop("copy")
    )
    skewed_df = examples.union(hot_df).orderBy("label")
    predictions_df = fit_and_predict(skewed_df, replace(SETTINGS, max_train_rows=200))
    ((_, n_train_rows),) = fits
    assert 150 < n_train_rows <= 200
    assert predictions_df.filter("prediction IS NOT NULL").count() == 900
    errors = split_errors(predictions_df).first()
    assert (errors.examples, errors.train_examples) == (
        900,
        skewed_df.filter("split = 'train'").count(),
    )
    assert errors.valid_error < 0.2


def test_expand_copies_spreads_hot_key_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [("hot", 40_001), ("pair", 2), ("single", 1)], "text string, copies long"
    )
    expanded_df = expand_copies(counts_df, tasks=4)
    assert collect_sorted_rows(
        expanded_df.groupBy("text").count()
    ) == collect_sorted_rows(counts_df)
    assert (
        max(
            size
            for _, size in expanded_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 20_000
    )


def test_truncated_ensemble_matches_fit_with_fewer_trees(spark, model, examples):
    smaller_model = train_gbt(
        examples.filter("split = 'train'"), replace(SETTINGS, n_trees=2)
    )
    assert get_tree_structure(Ensemble.of(model).first(spark, 2)) == get_tree_structure(
        smaller_model
    )


@pytest.mark.parametrize("n_trees", [1, 3, 5])
def test_staged_predictions_match_truncated_ensemble(spark, model, examples, n_trees):
    expected = (
        Ensemble.of(model)
        .first(spark, n_trees)
        .transform(labeled_vectors(examples, SETTINGS.width))
        .collect()
    )
    staged = (
        staged_predictions(model, examples, [1, 3, 5])
        .filter(F.col("n_trees") == n_trees)
        .collect()
    )
    assert [row.prediction for row in staged] == [row.prediction for row in expected]
    assert [row.log_loss for row in staged] == pytest.approx(
        [-math.log(r.probability[int(r.label)]) for r in expected]
    )


def test_incremental_boosting_matches_single_fit(spark, model, examples):
    *_, (ensemble, _) = iter_ensembles(examples, SETTINGS)
    vectors_df = labeled_vectors(examples, SETTINGS.width)
    actual = [
        row.probability[1]
        for row in ensemble.first(spark, 5).transform(vectors_df).collect()
    ]
    expected = [row.probability[1] for row in model.transform(vectors_df).collect()]
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("min_gain", [1e-9, 0.0005, 0.002, 0.5])
def test_early_stopping_stops_at_first_tree_below_min_gain(examples, fits, min_gain):
    report_df, best_model, _ = early_stopping(
        examples, replace(SETTINGS, max_depth=1, n_trees=20), min_gain
    )
    steps = report_df.collect()
    gains = [before.valid_loss - after.valid_loss for before, after in pairwise(steps)]
    assert [(step.n_trees, step.examples) for step in steps] == [
        (n, 600) for n in range(1, len(steps) + 1)
    ]
    assert all(gain >= min_gain for gain in gains[:-1])
    assert gains[-1] < min_gain or len(steps) == 20
    assert sum(n_trees for n_trees, _ in fits) == len(steps)

    (best_step,) = (step for step in steps if step.kept)
    assert best_step == min(steps, key=lambda step: step.valid_loss)
    assert best_model.getNumTrees == best_step.n_trees
    assert trial_errors(best_model, examples).first().valid_error == pytest.approx(
        best_step.valid_error
    )


def test_early_stopping_reports_but_discards_tree_that_increases_loss(examples):
    flipped_df = examples.withColumn(
        "label", F.expr("if(split = 'valid', 1 - label, label)")
    )
    report_df, best_model, _ = early_stopping(flipped_df, SETTINGS)
    first, second = report_df.collect()
    assert first.valid_loss < second.valid_loss
    assert (first.kept, second.kept, best_model.getNumTrees) == (True, False, 1)


def test_early_stopping_requires_validation_split(examples):
    with pytest.raises(UntrainableError, match="validation set is empty"):
        early_stopping(examples.filter("split = 'train'"), SETTINGS)


def test_tuning_returns_smallest_model_with_lowest_error(examples):
    report_df, best_model, _ = tune_classifier(
        examples, {"width": (2, 64), "max_depth": (1, 2), "n_trees": (2, 4)}
    )
    rows = report_df.collect()
    best = min(
        rows, key=lambda row: (row.valid_error, row.n_trees, row.max_depth, row.width)
    )
    assert len({row[:3] for row in rows}) == 8
    assert [row for row in rows if row.is_best] == [best]
    assert (
        best_model.numFeatures,
        best_model.getMaxDepth(),
        best_model.getNumTrees,
    ) == best[:3]
    assert trial_errors(best_model, examples).first().valid_error == best.valid_error


def test_sweep_returns_null_errors_for_empty_split(examples):
    def get_errors(split):
        return parameter_sweep(
            examples.filter(F.col("split") == split), {"n_trees": [1]}, SETTINGS
        ).first()[-2:]

    assert get_errors("valid") == (None, None)
    assert get_errors("train")[0] is not None and get_errors("train")[1] is None


def test_save_and_load_preserve_settings_keywords_and_predictions(
    spark, model, tmp_path
):
    settings = replace(SETTINGS, n_trees=3, tasks=5, max_train_rows=9000)
    classifier = KeywordClassifier(
        Ensemble.of(model).first(spark, 3), settings, Keywords(":)", ":(")
    )
    classifier.save(spark, str(tmp_path))
    texts_df = spark.createDataFrame(
        [("GOOD:(",), ("bad:) a",), ("fun",), (None,)], "text string"
    )

    expected = [
        (None, None, None),
        ("GOOD:(", 0, 1),
        ("bad:) a", 1, 0),
        ("fun", None, 1),
    ]
    assert (
        collect_sorted_rows(
            KeywordClassifier.load(spark, str(tmp_path)).classify(texts_df)
        )
        == expected
    )
    assert collect_sorted_rows(classifier.classify(texts_df)) == expected
    saved_settings = json.loads(
        next((tmp_path / "settings").glob("part-*")).read_text()
    )
    assert (
        saved_settings["width"],
        saved_settings["max_depth"],
        saved_settings["n_trees"],
    ) == (64, 2, 3)
    assert KeywordClassifier.load(spark, str(tmp_path)).settings == settings


def test_trials_preserve_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "sweep")
    try:
        results = run_trials(
            spark, lambda trial: (trial, sc.getLocalProperty("owner")), range(20)
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [(trial, "sweep") for trial in range(20)]
