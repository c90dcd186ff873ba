"""Experiments that compare classifiers to choose hyperparameters, dataset sizes and label sources."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.jobs.sentiment import TUNING_PARAM_VALUES, run_model_tuning
from moodmill.operators import comparisons, tuning
from moodmill.operators.boosting import (
    DEEP_TREE_SETTINGS,
    DEFAULT_TREE_SETTINGS,
    TreeSettings,
)
from moodmill.operators.charts import error_chart
from moodmill.operators.classifier import KeywordClassifier
from moodmill.operators.keyword_labels import keyword_examples
from moodmill.operators.labeller import Labeller, model_examples
from moodmill.operators.messages import select_text
from moodmill.operators.splitting import train_valid_split
from moodmill.operators.tuning import Grid
from moodmill.sources.line_archive import restore_files
from moodmill.sources.scratch import scratch_path, stage_table
from moodmill.sources.tables import read_table, repartition_to_cores

LabelSource = Literal["keywords", "labeller"]

LONG_RUN = TreeSettings(n_trees=30)
DEFAULT_GRID = {"width": (2000, 3000), "max_depth": (4, 7), "n_trees": (10, 25)}


def model_tuning_job(
    spark: SparkSession,
    data_dir: str,
    changes: Grid = TUNING_PARAM_VALUES,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Report the model-labelled job's error and overfitting across split ratios, tree counts and tree depths."""
    export_path = restore_files(spark, data_dir, "export_lines")
    corpus_path = restore_files(spark, data_dir, "corpus_lines")
    return run_model_tuning(spark, export_path, corpus_path, changes, settings)


def depth_sweep(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (2, 4, 7, 10),
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    labels: LabelSource = "keywords",
) -> DataFrame:
    """Report training error, validation error and overfitting for each tree depth."""
    return tuning.depth_sweep(_examples(spark, data_dir, labels), depths, settings)


def width_sweep(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[int] = (500, 2000, 3000),
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    labels: LabelSource = "keywords",
) -> DataFrame:
    """Report classifier errors for each hashed feature vector size."""
    return tuning.parameter_sweep(
        _examples(spark, data_dir, labels), {"width": widths}, settings
    )


def split_ratio_sweep(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (50, 70, 90),
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    labels: LabelSource = "keywords",
) -> DataFrame:
    """Report classifier errors for each training split percentage."""
    return tuning.split_ratio_sweep(
        _examples(spark, data_dir, labels), percents, settings
    )


def iteration_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = LONG_RUN,
    labels: LabelSource = "keywords",
) -> DataFrame:
    """Report errors after each boosting iteration and flag the best stopping point."""
    return tuning.iteration_sweep(_examples(spark, data_dir, labels), settings)


def early_stopped_boosting(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = LONG_RUN,
    model_path: str | None = None,
) -> DataFrame:
    """Train with early stopping on validation loss, save the best model and report each iteration."""
    return _save_best_model(
        spark,
        tuning.early_stopping(_examples(spark, data_dir, "keywords"), settings),
        model_path,
    )


def tune_classifier(
    spark: SparkSession,
    data_dir: str,
    grid: Grid = DEFAULT_GRID,
    model_path: str | None = None,
) -> DataFrame:
    """Grid search over vector size, tree depth and tree count, save the best model and report every combination."""
    return _save_best_model(
        spark,
        tuning.tune_classifier(_examples(spark, data_dir, "keywords"), grid),
        model_path,
    )


def error_chart_job(
    spark: SparkSession,
    data_dir: str,
    thirtieths: Sequence[int] = (1, 10, 20, 30),
    settings: TreeSettings = DEEP_TREE_SETTINGS,
) -> DataFrame:
    """Build the learning curve (training and validation error by sample size) as stacked and diverging bars."""
    fractions = [numerator / 30 for numerator in thirtieths]
    curve = comparisons.learning_curve(
        read_table(spark, data_dir, "tweets"), fractions, settings
    )
    thirtieths_col = F.round(F.col("fraction") * 30).cast("int").alias("thirtieths")
    return error_chart(curve).select(
        thirtieths_col,
        "split",
        "chart",
        "analysed",
        "examples",
        "error_rate",
        "y0",
        "y1",
    )


def per_topic_classifiers(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEEP_TREE_SETTINGS
) -> DataFrame:
    """Train a separate keyword classifier on each topic's tweets and report its errors."""
    tweets = read_table(spark, data_dir, "tweets")
    topics = read_table(spark, data_dir, "topics")
    return comparisons.per_topic_errors(tweets, topics, settings)


def compare_label_sources(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Compare the labeller with trees trained on hand, labeller or keyword labels, using hand labels as ground truth."""
    corpus = repartition_to_cores(read_table(spark, data_dir, "polarity_corpus"))
    return comparisons.compare_label_sources(
        read_table(spark, data_dir, "tweets"), corpus, settings
    )


def _save_best_model(
    spark: SparkSession, chosen: tuning.TuningResult, model_path: str | None
) -> DataFrame:
    if chosen.model is not None:
        KeywordClassifier(chosen.model, chosen.settings).save(
            spark, model_path or scratch_path(spark, "classifier")
        )
    return chosen.report


def _examples(spark: SparkSession, data_dir: str, labels: LabelSource) -> DataFrame:
    """Build train/validation examples: class-balanced tweets for ``keywords``, or all labelled tweets for ``labeller``.

    The examples are staged with their labels and tokens because every fit and evaluation reads them.
    """
    tweets = read_table(spark, data_dir, "tweets")
    if labels == "keywords":
        return stage_table(train_valid_split(keyword_examples(tweets)).drop("text"))
    if labels == "labeller":
        labeller = Labeller.fit(
            repartition_to_cores(read_table(spark, data_dir, "polarity_corpus"))
        )
        return stage_table(
            train_valid_split(
                model_examples(repartition_to_cores(select_text(tweets)), labeller)
            ).drop("text")
        )
    raise ValueError(f"labels must be 'keywords' or 'labeller', not {labels!r}")
