"""Accuracy and error metrics for DataFrames with ``split``, ``label`` and ``prediction`` columns.

Errors are measured against the ``label`` column. If the labels come from keywords or the labeller,
a low error means agreement with that source, not with a human annotator. Ratios over zero rows
are null, as are the errors for rows that have no prediction.
"""

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.keywords import LABELS
from moodmill.operators.splitting import TRAIN, VALID, in_split
from moodmill.operators.summaries import summary_rows
from moodmill.sources.scratch import materialize

ALL = "all"


def is_wrong() -> Column:
    """Return a boolean column that is true where the prediction differs from the label."""
    return F.col("label") != F.col("prediction")


def count_predicted(condition: Column, among: Column | bool = True) -> Column:
    """Count rows matching both ``among`` and ``condition``; null if any row matching ``among`` has no prediction."""
    return F.when(
        F.count_if(F.lit(among) & F.col("prediction").isNull()) == 0,
        F.count_if(F.lit(among) & condition),
    )


def split_error(split: str) -> Column:
    """Return an aggregate expression for the split's error rate, aliased as ``<split>_error``."""
    return F.avg(F.when(in_split(split), is_wrong().cast("int"))).alias(
        f"{split}_error"
    )


def class_counts(predictions: DataFrame, *by: str) -> DataFrame:
    """Count the ``total`` and ``correct`` rows for each observed ``label``, overall or per group."""
    return predictions.groupBy(*by, "label").agg(
        F.count("*").alias("total"), F.count_if(~is_wrong()).alias("correct")
    )


def class_accuracy(predictions: DataFrame, *by: str) -> DataFrame:
    """Return `class_counts` with each class's ``accuracy`` (recall)."""
    return class_counts(predictions, *by).withColumn(
        "accuracy", F.try_divide("correct", "total")
    )


def error_rate(predictions: DataFrame, *by: str) -> DataFrame:
    """Compute the ``tested`` and ``errors`` counts and the ``error_rate``, overall or per group."""
    counts = predictions.groupBy(*by).agg(
        F.count("*").alias("tested"), count_predicted(is_wrong()).alias("errors")
    )
    return counts.withColumn("error_rate", F.try_divide("errors", "tested"))


def split_errors(predictions: DataFrame, *by: str) -> DataFrame:
    """Compute ``examples``, ``train_examples``, ``train_error`` and ``valid_error``, overall or per group."""
    return predictions.groupBy(*by).agg(
        F.count("*").alias("examples"),
        F.count_if(in_split(TRAIN)).alias("train_examples"),
        split_error(TRAIN),
        split_error(VALID),
    )


def validation_breakdown(predictions: DataFrame, by: str) -> DataFrame:
    """Report each group's total, happy and validation example counts, and its validation errors."""
    counts = predictions.groupBy(by).agg(
        F.count("*").alias("examples"),
        F.count_if(F.col("label") == 1).alias("happy_examples"),
        F.count_if(in_split(VALID)).alias("valid_examples"),
        count_predicted(is_wrong(), among=in_split(VALID)).alias("valid_errors"),
    )
    return counts.withColumn(
        "valid_error", F.try_divide("valid_errors", "valid_examples")
    )


def class_metrics(
    row_filter: Column | bool = True, wrong: Column | None = None
) -> dict[str, Column]:
    """Build aggregates over the filtered rows: per-class total, correct and accuracy, plus error count and rate."""
    row_filter = F.lit(row_filter)
    wrong = is_wrong() if wrong is None else wrong
    metrics = {}
    for name, label in LABELS.items():
        in_class = row_filter & (F.col("label") == label)
        total = F.count_if(in_class)
        correct = F.count_if(in_class & ~wrong)
        metrics[f"{name}_total"] = total
        metrics[f"{name}_correct"] = correct
        metrics[f"{name}_accuracy"] = F.try_divide(correct, total)
    errors = F.count_if(row_filter & wrong)
    return metrics | {
        "errors": errors,
        "error_rate": F.try_divide(errors, F.count_if(row_filter)),
    }


def accuracy_by(predictions: DataFrame, group_col: Column | str) -> DataFrame:
    """Compute `class_metrics` for each group."""
    return predictions.groupBy(group_col).agg(
        *(metric.alias(name) for name, metric in class_metrics().items())
    )


def threshold_report(scored: DataFrame, threshold_pcts: Sequence[int]) -> DataFrame:
    """Report ROC AUC and `class_metrics` per ``threshold_pct``, predicting 1 when ``probability`` is above it."""
    scored = materialize(scored.select("label", "probability"))
    rows = [
        {
            "threshold_pct": pct,
            **class_metrics(
                wrong=(F.col("probability") > pct / 100) != (F.col("label") == 1)
            ),
        }
        for pct in threshold_pcts
    ]
    return summary_rows(scored, rows).withColumn(
        "auc", F.lit(compute_roc_auc(scored)).cast("double")
    )


def compute_roc_auc(scored: DataFrame) -> float | None:
    """Compute the area under the ROC curve from ``probability``, counting tied positive-negative pairs as half.

    The result is exact and uses a distributed sort of the distinct probabilities. Return None if a class is missing.
    """
    if scored.select("label").distinct().count() < len(LABELS):
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(scored)


def evaluation_report(predictions: DataFrame, **tags: Column | str | int) -> DataFrame:
    """Report per-class counts and accuracy, and overall error, in three rows: ``train``, ``valid`` and ``all``.

    Each tag becomes a constant column after ``split``. A tag can be a string, an integer count
    or an aggregate over all predictions.
    """
    tags = {
        name: F.lit(tag).cast("long") if isinstance(tag, int) else tag
        for name, tag in tags.items()
    }

    def build_row(split: str, row_filter: Column) -> dict[str, Column | str]:
        return {"split": split, **tags, **class_metrics(row_filter)}

    return summary_rows(
        predictions,
        [
            build_row(TRAIN, in_split(TRAIN)),
            build_row(VALID, in_split(VALID)),
            build_row(ALL, F.lit(True)),
        ],
    )
