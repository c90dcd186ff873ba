"""Hyperparameter tuning for the classifier: parameter sweeps, grid search and early stopping.

Examples have ``tokens``, ``label`` and ``split`` columns. They are scanned repeatedly, so materialize them first.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import asdict, replace
from itertools import product
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.operators.boosting import (
    DEFAULT_TREE_SETTINGS,
    Ensemble,
    TreeSettings,
    UntrainableError,
    staged_predictions_by_model,
    iter_ensembles,
    staged_predictions,
)
from moodmill.operators.evaluation import split_error, split_errors
from moodmill.operators.messages import count_messages
from moodmill.operators.splitting import TRAIN, VALID, in_split, train_valid_split
from moodmill.operators.summaries import stack_rows
from moodmill.operators.trials import fit_if_possible, run_trials, trial_errors
from moodmill.sources.scratch import materialize

Grid = Mapping[str, Sequence]


class TuningResult(NamedTuple):
    """A tuning report, the selected model (None if no model could be trained) and its settings."""

    report: DataFrame
    model: GBTClassificationModel | None
    settings: TreeSettings


def parameter_sweep(
    examples: DataFrame, grid: Grid, base: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Return `split_errors` for every parameter combination. Grid keys are `TreeSettings` field names."""
    return _run_grid_search(examples, grid, base)[0]


def depth_sweep(
    examples: DataFrame,
    depths: Sequence[int],
    base: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Return errors per ``max_depth``, with ``gap`` (validation minus training error) to measure overfitting."""
    return _with_generalization_gap(
        parameter_sweep(examples, {"max_depth": depths}, base)
    )


def split_ratio_sweep(
    examples: DataFrame,
    percents: Sequence[int],
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    key: str = "tweet_id",
) -> DataFrame:
    """Return errors per ``train_pct``, re-splitting each time. Smaller training sets are subsets of larger ones."""

    def run_trial(percent: int) -> DataFrame:
        split_df = train_valid_split(examples, key, weights=(percent, 100 - percent))
        return trial_errors(
            fit_if_possible(split_df.filter(in_split(TRAIN)), settings),
            split_df,
            train_pct=percent,
        )

    return stack_rows(run_trials(examples.sparkSession, run_trial, percents))


def one_at_a_time_sweep(
    examples: DataFrame,
    variations: Grid,
    base: TreeSettings = DEFAULT_TREE_SETTINGS,
    train_pct: int = 70,
    key: str = "tweet_id",
) -> DataFrame:
    """Return errors and ``gap`` for the baseline and for each variation, changing one parameter at a time.

    Keys of ``variations`` can be ``train_pct`` or `TreeSettings` field names. This function splits the examples
    by ``key``. A configuration with an empty or single-class training set is reported with null errors.
    """
    baseline = {"train_pct": train_pct, **asdict(base)}
    tree_counts = defaultdict(set)
    for params in [
        baseline,
        *(
            baseline | {name: value}
            for name, values in variations.items()
            for value in values
        ),
    ]:
        shared_settings = TreeSettings(
            **{name: params[name] for name in asdict(base) if name != "n_trees"}
        )
        tree_counts[params["train_pct"], shared_settings].add(params["n_trees"])

    def run_trial(config: tuple[int, TreeSettings]) -> DataFrame:
        percent = config[0]
        settings = replace(config[1], n_trees=max(tree_counts[config]))
        split_df = train_valid_split(examples, key, weights=(percent, 100 - percent))
        model = fit_if_possible(
            split_df.filter(in_split(TRAIN)), settings, allow_one_class=False
        )
        return _errors_by_tree_count(
            model,
            split_df,
            tree_counts[config],
            variations,
            train_pct=percent,
            **asdict(settings)
        )

    return _with_generalization_gap(
        stack_rows(run_trials(examples.sparkSession, run_trial, tree_counts))
    )


def tune_classifier(
    examples: DataFrame, grid: Grid, base: TreeSettings = DEFAULT_TREE_SETTINGS
) -> TuningResult:
    """Run a grid search and flag the lowest validation error as ``is_best``; ties go to the smaller model.

    If there is no training data, the errors are null and no model is selected.
    """
    errors, models = _run_grid_search(examples, grid, base)
    size_params = [name for name in ("n_trees", "max_depth", "width") if name in grid]
    report = materialize(
        errors.withColumn("is_best", _is_first_row("valid_error", *size_params, *grid))
    )
    best = replace(base, **report.filter("is_best").select(*grid).first().asDict())
    full_model = next(
        model
        for settings, model in models.items()
        if replace(settings, n_trees=best.n_trees) == best
    )
    return TuningResult(
        report,
        full_model
        and Ensemble.of(full_model).first(examples.sparkSession, best.n_trees),
        best,
    )


def iteration_sweep(
    examples: DataFrame, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Return errors per iteration of one fit. ``is_best`` flags the earliest with the lowest validation error."""
    errors = parameter_sweep(
        examples, {"n_trees": range(1, settings.n_trees + 1)}, settings
    )
    return errors.withColumn(
        "is_best", _is_first_row("valid_error", "n_trees")
    ).orderBy("n_trees")


def early_stopping(
    examples: DataFrame,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    min_delta: float = 0.001,
) -> TuningResult:
    """Add trees until validation log loss improves by less than ``min_delta`` or ``n_trees`` is reached.

    Each tree is fitted once. The report has one row per iteration, and ``kept`` flags the lowest loss.
    """
    spark = examples.sparkSession
    if examples.filter(in_split(VALID)).isEmpty():
        raise UntrainableError("cannot stop early: the validation set is empty")

    history = []
    with closing(iter_ensembles(examples, settings)) as ensembles:
        for n_trees, (ensemble, predictions) in enumerate(ensembles, 1):
            history.append(
                predictions.agg(
                    F.lit(n_trees), F.avg("log_loss").alias("loss"), split_error(VALID)
                ).first()
            )
            if n_trees > 1 and history[-2].loss - history[-1].loss < min_delta:
                break

    best_n_trees = min(history, key=lambda step: step.loss)[0]
    report = spark.createDataFrame(
        history, "n_trees int, valid_loss double, valid_error double"
    ).select(
        "n_trees",
        count_messages(examples).scalar().alias("examples"),
        "valid_loss",
        "valid_error",
        (F.col("n_trees") == best_n_trees).alias("kept"),
    )
    return TuningResult(
        report,
        ensemble.first(spark, best_n_trees),
        replace(settings, n_trees=best_n_trees),
    )


def _run_grid_search(
    examples: DataFrame, grid: Grid, base: TreeSettings
) -> tuple[DataFrame, dict[TreeSettings, GBTClassificationModel | None]]:
    """Return errors per combination and the fitted models. Combinations differing only in ``n_trees`` share a fit."""
    candidates = [
        replace(base, **dict(zip(grid, values))) for values in product(*grid.values())
    ]
    tree_counts = {settings.n_trees for settings in candidates}
    fit_settings = list(
        dict.fromkeys(
            replace(settings, n_trees=max(tree_counts)) for settings in candidates
        )
    )
    train_df = examples.filter(in_split(TRAIN))
    models = dict(
        zip(
            fit_settings,
            run_trials(
                train_df.sparkSession,
                lambda settings: fit_if_possible(train_df, settings),
                fit_settings,
            ),
        )
    )
    if None not in models.values():
        return _evaluate_models(models, examples, tree_counts, grid), models
    reports = (
        _errors_by_tree_count(model, examples, tree_counts, grid, **asdict(settings))
        for settings, model in models.items()
    )
    return stack_rows(reports), models


def _evaluate_models(
    models: Mapping[TreeSettings, GBTClassificationModel],
    examples: DataFrame,
    tree_counts: set[int],
    param_names: Iterable[str],
) -> DataFrame:
    """Compute the equivalent of `_errors_by_tree_count` for each model, in order, in one pass over the examples."""
    if len(tree_counts) == 1:
        # As in `trial_errors`, examples with null tokens are counted but excluded from evaluation.
        examples = examples.withColumn(
            "label", F.when(F.col("tokens").isNotNull(), F.col("label"))
        )
    errors = split_errors(
        staged_predictions_by_model(
            list(models.values()), examples, sorted(tree_counts)
        ),
        "model_no",
        "n_trees",
    )

    def build_param_col(name: str) -> Column:
        return F.lit([getattr(settings, name) for settings in models])[
            F.col("model_no")
        ].alias(name)

    param_cols = [
        F.col(name) if name == "n_trees" else build_param_col(name)
        for name in param_names
    ]
    return errors.orderBy("model_no", "n_trees").select(
        *param_cols, *errors.columns[2:]
    )


def _errors_by_tree_count(
    model: GBTClassificationModel | None,
    examples: DataFrame,
    tree_counts: set[int],
    param_names: Iterable[str],
    **params: object
) -> DataFrame:
    """Return one row per tree count, with the parameters in ``param_names`` followed by the `split_errors` columns."""
    if model is None or len(tree_counts) == 1:
        errors = trial_errors(model, examples).withColumn(
            "n_trees", F.explode(F.lit(sorted(tree_counts)))
        )
    else:
        errors = split_errors(
            staged_predictions(model, examples, sorted(tree_counts)), "n_trees"
        )
    param_cols = [
        F.col(name) if name == "n_trees" else F.lit(params[name]).alias(name)
        for name in param_names
    ]
    return errors.select(
        *param_cols, *(name for name in errors.columns if name != "n_trees")
    )


def _with_generalization_gap(errors: DataFrame) -> DataFrame:
    return errors.withColumn("gap", F.col("valid_error") - F.col("train_error"))


def _is_first_row(*order_by: str) -> Column:
    """Flag the first row in ascending order, nulls last. The window is unpartitioned, so use only on small reports."""
    return (
        F.row_number().over(
            Window.orderBy(*(F.asc_nulls_last(name) for name in order_by))
        )
        == 1
    )
