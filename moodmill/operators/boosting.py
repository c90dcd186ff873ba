"""Gradient-boosted trees on hashed token counts, as ``pyspark.ml`` models.

Spark's trainer stores and scans every bucket of every example, so it is only used for training sets whose dense
form fits in ``spark.moodmill.denseFitBytes``. Larger ones are fitted with the same algorithm in `sparse_trees`.

Examples are rows with ``tokens`` and a 0/1 ``label``. Fitting reads them more than once, so
materialize examples that are expensive to compute.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators.arrays import expand_copies
from moodmill.operators.features import (
    with_token_buckets,
    labeled_vectors,
    with_token_hashes,
)
from moodmill.operators.sparse_trees import fit_boosted_trees
from moodmill.operators.splitting import TRAIN, VALID, in_split
from moodmill.operators.tree_margins import tree_margins
from moodmill.sources.scratch import materialize, stage_table
from moodmill.sources.tree_models import (
    Node,
    build_model_from_nodes,
    build_model_from_trees,
)

DENSE_FIT_BYTES_CONF_KEY = "spark.moodmill.denseFitBytes"
DEFAULT_DENSE_FIT_BYTES = 96 * 1024 * 1024

# Spark's trainer stores an example as one int per bucket, regardless of its token count.
_BYTES_PER_BUCKET = 4
_MIN_TASK_BYTES = 8 * 1024 * 1024
_MAX_TASK_BYTES = 512 * 1024 * 1024
_SAMPLE_HASH_RANGE = 2**40


class UntrainableError(ValueError):
    """Raised when the examples cannot produce a meaningful classifier."""


@dataclass(frozen=True)
class TreeSettings:
    """Hashed feature vector width and ensemble hyperparameters. The loss is always log loss.

    A dense fit runs in ``tasks`` tasks: fewer if each would hold under 8 MB of examples, more if
    over 512 MB. Partitioning breaks ties between equally good splits, so it is configured explicitly rather than
    derived from the cluster size. A sparse fit produces the same trees for any partitioning and uses all cores.

    ``max_train_rows`` caps the number of training examples. They are sampled by hash; counts,
    predictions and errors still cover every example.
    """

    width: int = 2000
    max_depth: int = 7
    n_trees: int = 25
    learning_rate: float = 0.1
    seed: int = 42
    tasks: int = 8
    max_train_rows: int | None = None


@dataclass(frozen=True)
class Ensemble:
    """Trees with their weights, and a fitted model whose parameters they share."""

    origin: GBTClassificationModel
    trees: Sequence[DecisionTreeRegressionModel]
    weights: Sequence[float]

    @classmethod
    def of(cls, model: GBTClassificationModel) -> "Ensemble":
        return cls(model, model.trees, model.treeWeights)

    def first(self, spark: SparkSession, n_trees: int) -> GBTClassificationModel:
        """Return the model truncated to its first ``n_trees`` trees, as if training had stopped there."""
        if n_trees == self.origin.getNumTrees:
            return self.origin
        return build_model_from_trees(
            spark, self.origin, self.trees[:n_trees], self.weights[:n_trees]
        )


# The default ensemble, and the larger one used by the keyword job and the experiments that reproduce it.
DEFAULT_TREE_SETTINGS = TreeSettings()
DEEP_TREE_SETTINGS = TreeSettings(width=3000, max_depth=10, n_trees=30)


def train_gbt(
    examples: DataFrame,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    allow_one_class: bool = False,
) -> GBTClassificationModel:
    """Train a GBT classifier on all examples. Raises `UntrainableError` if they are empty or have only one class."""
    rows, n_rows = _prepare_training_data(examples, settings, allow_one_class)
    if _fits_dense_budget(rows.sparkSession, n_rows, settings):
        return _build_estimator(settings).fit(
            _prepare_dense_partitions(rows, n_rows, settings)
        )
    with closing(_fit_sparse_trees(rows, n_rows, settings)) as trees:
        fitted_trees = list(islice(trees, settings.n_trees))
    return build_model_from_nodes(
        rows.sparkSession, _build_estimator(settings), settings.width, fitted_trees
    )


def iter_ensembles(
    examples: DataFrame, settings: TreeSettings
) -> Iterator[tuple[Ensemble, DataFrame]]:
    """Lazily fit and yield ensembles of 1 to ``n_trees`` trees on the ``train`` split.

    Each comes with its ``prediction`` and ``log_loss`` on the ``valid`` split. Close the generator to free cached data.
    """
    rows, n_rows = _prepare_training_data(
        examples.filter(in_split(TRAIN)), settings, allow_one_class=False
    )
    valid = labeled_vectors(examples.filter(in_split(VALID)), settings.width).select(
        "split", "label", "features"
    )
    if _fits_dense_budget(rows.sparkSession, n_rows, settings):
        yield from _iter_dense_ensembles(
            _prepare_dense_partitions(rows, n_rows, settings), valid, settings
        )
    else:
        yield from _iter_sparse_ensembles(rows, n_rows, valid, settings)


def predict_labels(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction``: 1.0 or 0.0, or null where ``tokens`` is null. Supports streaming DataFrames."""
    is_positive = F.col("_margin") > 0
    if model.isDefined(model.thresholds):
        negative_threshold, positive_threshold = model.getThresholds()
        is_positive = (
            negative_threshold * F.exp(2 * F.col("_margin")) > positive_threshold
        )
    prediction = F.when(F.col("tokens").isNotNull(), is_positive.cast("double"))
    return _with_margin(model, rows).select(
        *rows.columns, prediction.alias("prediction")
    )


def predict_probabilities(
    model: GBTClassificationModel, examples: DataFrame
) -> DataFrame:
    """Add ``probability``, the predicted probability of label 1."""
    probability = 1 / (1 + F.exp(-2 * F.col("_margin")))
    return _with_margin(model, examples).select(
        *examples.columns, probability.alias("probability")
    )


def fit_and_predict(
    examples: DataFrame, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Train on the ``train`` split and add ``prediction`` to the examples of both splits."""
    return predict_labels(
        train_gbt(examples.filter(in_split(TRAIN)), settings), examples
    )


def staged_predictions(
    model: GBTClassificationModel, examples: DataFrame, tree_counts: Sequence[int]
) -> DataFrame:
    """Return each example's ``split`` and ``label``, with ``prediction`` and ``log_loss`` after ``n_trees`` trees.

    Boosting never modifies earlier trees, so every ensemble size in ``tree_counts`` is evaluated without refitting.
    """
    return staged_predictions_by_model([model], examples, tree_counts).drop("model_no")


def staged_predictions_by_model(
    models: Sequence[GBTClassificationModel],
    examples: DataFrame,
    tree_counts: Sequence[int],
) -> DataFrame:
    """Return `staged_predictions` for each model, keyed by 0-based ``model_no``. Examples are read and hashed once."""
    margins = F.concat(
        *(tree_margins(model, "hashes", tree_counts) for model in models)
    )
    stages = with_token_hashes(examples).select(
        "split", "label", F.posexplode_outer(margins).alias("stage", "margin")
    )
    model_no = (F.col("stage") / len(tree_counts)).cast("int").alias("model_no")
    n_trees = F.lit(list(tree_counts))[F.col("stage") % len(tree_counts)].alias(
        "n_trees"
    )
    return _with_prediction_and_loss(
        stages.select(model_no, "split", "label", n_trees, "margin")
    )


def describe_trees(spark: SparkSession, model: GBTClassificationModel) -> DataFrame:
    """Return ``tree_no``, ``depth``, ``leaves`` and ``nodes`` for each tree, in training order."""
    tree_stats = [
        (tree_no, tree.depth, (tree.numNodes + 1) // 2, tree.numNodes)
        for tree_no, tree in enumerate(model.trees, 1)
    ]
    return spark.createDataFrame(
        tree_stats, "tree_no int, depth int, leaves int, nodes int"
    )


def bucket_importances(
    spark: SparkSession, model: GBTClassificationModel | None
) -> DataFrame:
    """Return each ``bucket`` with its ``importance``: its fraction of total split gain, 0 if no tree splits on it."""
    importances = enumerate(
        model.featureImportances.toArray().tolist() if model else []
    )
    return spark.createDataFrame(importances, "bucket int, importance double")


def _iter_dense_ensembles(
    train: DataFrame, valid: DataFrame, settings: TreeSettings
) -> Iterator[tuple[Ensemble, DataFrame]]:
    """Fit each additional tree as a regression on the current loss gradient, since Spark's trainer cannot resume."""
    train, valid = (rows.withColumn("margin", F.lit(0.0)) for rows in (train, valid))
    regressor = DecisionTreeRegressor(
        labelCol="residual", maxDepth=settings.max_depth, seed=settings.seed
    )
    sign = 2 * F.col("label") - 1

    def update_margin(rows: DataFrame) -> DataFrame:
        margin = F.col("margin") + ensemble.weights[-1] * F.col("prediction")
        return materialize(
            ensemble.trees[-1]
            .transform(rows)
            .withColumn("margin", margin)
            .drop("prediction")
        )

    ensemble = Ensemble.of(_build_estimator(settings).setMaxIter(1).fit(train))
    while True:
        valid = update_margin(valid)
        yield ensemble, _with_prediction_and_loss(valid)
        if len(ensemble.trees) == settings.n_trees:
            return
        train = update_margin(train)
        tree = regressor.fit(
            train.withColumn(
                "residual", 4 * sign / (1 + F.exp(2 * sign * F.col("margin")))
            )
        )
        ensemble = Ensemble(
            ensemble.origin,
            [*ensemble.trees, tree],
            [*ensemble.weights, settings.learning_rate],
        )


def _iter_sparse_ensembles(
    rows: DataFrame, n_rows: int, valid: DataFrame, settings: TreeSettings
) -> Iterator[tuple[Ensemble, DataFrame]]:
    """Stage the validation vectors once and score them with each full ensemble, to avoid a write after every tree."""
    valid, fitted_trees = stage_table(valid), []
    with closing(_fit_sparse_trees(rows, n_rows, settings)) as trees:
        for tree in islice(trees, settings.n_trees):
            fitted_trees.append(tree)
            model = build_model_from_nodes(
                rows.sparkSession,
                _build_estimator(settings).setMaxIter(len(fitted_trees)),
                settings.width,
                fitted_trees,
            )
            margins = model.transform(valid).select(
                *valid.columns, vector_to_array("rawPrediction")[1].alias("margin")
            )
            yield Ensemble.of(model), _with_prediction_and_loss(margins)


def _with_margin(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    margin = tree_margins(model, "_buckets", [model.getNumTrees])[0]
    return with_token_buckets(rows, model.numFeatures, "_buckets").withColumn(
        "_margin", margin
    )


def _with_prediction_and_loss(rows: DataFrame) -> DataFrame:
    # The model's probability of label 1 is the logistic function of twice the margin.
    log_odds_of_label = 2 * F.col("margin") * (2 * F.col("label") - 1)
    prediction = (F.col("margin") > 0).cast("double")
    return rows.withColumns(
        {"prediction": prediction, "log_loss": F.log1p(F.exp(-log_odds_of_label))}
    )


def _build_estimator(settings: TreeSettings) -> GBTClassifier:
    return GBTClassifier(
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        seed=settings.seed,
    )


def _prepare_training_data(
    examples: DataFrame, settings: TreeSettings, allow_one_class: bool
) -> tuple[DataFrame, int]:
    """Validate the examples, downsample them if needed, and return the training rows and their count."""
    rows = examples.select("label", "tokens")
    valid_label_count = F.count_if(F.col("label").cast("double").isin(0, 1))
    n_rows, n_valid_labels, labels = rows.agg(
        F.count("*"), valid_label_count, F.collect_set("label")
    ).first()
    if n_valid_labels < n_rows:
        raise ValueError("cannot train a classifier: labels must be 0 or 1")
    row_counts, fraction = _counted(rows), 1.0
    while settings.max_train_rows is not None and n_rows > settings.max_train_rows:
        fraction *= 0.99 * settings.max_train_rows / n_rows
        sampled_counts = materialize(
            _downsample_copies(row_counts, fraction, settings.seed)
        )
        n_rows, labels = sampled_counts.agg(
            F.zeroifnull(F.sum("copies")), F.collect_set("label")
        ).first()
        rows = expand_copies(sampled_counts, settings.tasks)
    if not labels:
        raise UntrainableError("cannot train a classifier: the training set is empty")
    if len(labels) == 1 and not allow_one_class:
        raise UntrainableError(
            f"cannot train a classifier: the training set has one class, label {labels[0]}"
        )
    return rows, n_rows


def _fits_dense_budget(
    spark: SparkSession, n_rows: int, settings: TreeSettings
) -> bool:
    max_bytes = int(
        spark.conf.get(DENSE_FIT_BYTES_CONF_KEY, str(DEFAULT_DENSE_FIT_BYTES))
    )
    return n_rows * settings.width * _BYTES_PER_BUCKET <= max_bytes


def _fit_sparse_trees(
    rows: DataFrame, n_rows: int, settings: TreeSettings
) -> Iterator[tuple[list[Node], float]]:
    return fit_boosted_trees(
        with_token_buckets(rows, settings.width),
        n_rows,
        settings.max_depth,
        settings.learning_rate,
    )


def _prepare_dense_partitions(
    rows: DataFrame, n_rows: int, settings: TreeSettings
) -> DataFrame:
    """Vectorize the examples for Spark's trainer, in balanced partitions sized for its dense representation.

    Row order breaks ties between equally good splits, so rows are sorted by content hash for determinism.
    """
    dense_bytes = n_rows * settings.width * _BYTES_PER_BUCKET
    tasks = max(
        math.ceil(dense_bytes / _MAX_TASK_BYTES),
        min(settings.tasks, math.ceil(dense_bytes / _MIN_TASK_BYTES)),
    )
    sorted_df = expand_copies(_counted(rows), tasks).sortWithinPartitions(
        F.xxhash64(*rows.columns)
    )
    # The trainer pairs rows with their residuals by position, so a partition that is reread
    # after an executor failure must have the same row order.
    return materialize(labeled_vectors(sorted_df, settings.width).drop("tokens"))


def _counted(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def _downsample_copies(row_counts: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Scale each example's ``copies`` by ``fraction``, rounding up or down based on a hash of its content."""
    rounding_offset = (
        F.pmod(F.xxhash64(F.lit(seed), "label", "tokens"), F.lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
    )
    return row_counts.withColumn(
        "copies", F.floor(F.col("copies") * fraction + rounding_offset)
    ).filter(F.col("copies") > 0)
