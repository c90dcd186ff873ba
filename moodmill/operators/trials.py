"""Helpers for classifier experiments: fit models concurrently and continue when one cannot be trained."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators.boosting import (
    TreeSettings,
    UntrainableError,
    predict_labels,
    train_gbt,
)
from moodmill.operators.evaluation import split_errors
from moodmill.operators.sparse_trees import FITS_AT_ONCE_PROPERTY

CONCURRENT_FITS_SETTING = "spark.moodmill.concurrentFits"
DEFAULT_CONCURRENT_FITS = 8

Case = TypeVar("Case")
Outcome = TypeVar("Outcome")


def run_trials(
    spark: SparkSession, trial: Callable[[Case], Outcome], cases: Iterable[Case]
) -> list[Outcome]:
    """Return the result of ``trial`` for each case, running up to ``spark.moodmill.concurrentFits`` concurrently.

    Each fit is distributed but runs as a long sequence of short jobs. Running fits concurrently keeps
    the cluster busy, so each uses only its share of the cores. The threads inherit the caller's job
    group, so cancelling that group cancels their jobs.
    """
    cases, max_workers = list(cases), int(
        spark.conf.get(CONCURRENT_FITS_SETTING, str(DEFAULT_CONCURRENT_FITS))
    )

    def run_trial(case: Case) -> Outcome:
        spark.sparkContext.setLocalProperty(
            FITS_AT_ONCE_PROPERTY, str(min(max_workers, len(cases)))
        )
        return trial(case)

    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_trial), case)
            for case in cases
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def fit_if_possible(
    train_df: DataFrame, settings: TreeSettings, allow_one_class: bool = True
) -> GBTClassificationModel | None:
    """Fit a GBT model on all of ``train_df``, or return None if it cannot be trained."""
    try:
        return train_gbt(train_df, settings, allow_one_class)
    except UntrainableError:
        return None


def predict_if_fitted(
    model: GBTClassificationModel | None, rows: DataFrame
) -> DataFrame:
    """Apply `predict_labels`, or add null predictions if ``model`` is None."""
    return (
        rows.withColumn("prediction", F.lit(None).cast("double"))
        if model is None
        else predict_labels(model, rows)
    )


def trial_errors(
    model: GBTClassificationModel | None, examples: DataFrame, **params: object
) -> DataFrame:
    """Return one row with the trial's ``params`` followed by its `split_errors`, which are null without a model."""
    errors = split_errors(predict_if_fitted(model, examples))
    return errors.select(
        *(F.lit(value).alias(name) for name, value in params.items()), "*"
    )
