"""Build a gradient-boosted model from fitted trees using Spark ML's model persistence format."""

import json
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.sources.scratch import scratch_path

_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass
class Node:
    """A regression tree node with target statistics (count, sum, sum of squares) and, if not a leaf, a split.

    A tree is a list of nodes with the root first; ``left`` and ``right`` are indices into that list.
    """

    size: int
    total: float
    squares: float
    bucket: int = -1
    threshold: float = 0.0
    gain: float = -1.0
    left: int = -1
    right: int = -1

    @property
    def mean(self) -> float:
        return self.total / self.size


def build_model_from_nodes(
    spark: SparkSession,
    estimator: GBTClassifier,
    n_features: int,
    trees: Sequence[tuple[Sequence[Node], float]],
) -> GBTClassificationModel:
    """Build a model with the parameters of ``estimator`` from trees given as ``(nodes, weight)`` pairs."""
    path = scratch_path(spark, "model")
    params = {param.name: value for param, value in estimator.extractParamMap().items()}

    def metadata_json(kind: str, param_map: dict, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{kind}",
            "timestamp": int(time.time() * 1000),
            "uid": estimator.uid,
        }
        return json.dumps(
            header
            | {
                "sparkVersion": spark.version,
                "paramMap": param_map,
                "defaultParamMap": {},
            }
            | extra
        )

    def write_parquet(name: str, rows: list[dict], schema: str) -> None:
        spark.createDataFrame(pa.Table.from_pylist(rows), schema).coalesce(
            1
        ).write.parquet(f"{path}/{name}")

    model_meta = metadata_json(
        "classification.GBTClassificationModel",
        params,
        numFeatures=n_features,
        numTrees=len(trees),
    )
    spark.range(1, numPartitions=1).select(F.lit(model_meta)).write.text(
        f"{path}/metadata"
    )
    tree_meta = metadata_json(
        "regression.DecisionTreeRegressionModel",
        {name: params[name] for name in ("maxDepth", "seed")},
    )
    tree_rows, node_rows = [], []
    for tree_id, (nodes, weight) in enumerate(trees):
        tree_rows.append(
            {"treeID": tree_id, "metadata": tree_meta, "weights": float(weight)}
        )
        node_rows.extend(
            {"treeID": tree_id, "nodeData": _serialize_node(i, node)}
            for i, node in enumerate(nodes)
        )
    write_parquet(
        "treesMetadata", tree_rows, "treeID int, metadata string, weights double"
    )
    write_parquet("data", node_rows, _NODE_SCHEMA)
    return GBTClassificationModel.load(path)


def build_model_from_trees(
    spark: SparkSession,
    model: GBTClassificationModel,
    trees: Sequence[DecisionTreeRegressionModel],
    weights: Sequence[float],
) -> GBTClassificationModel:
    """Build a model from ``trees`` with the parameters of ``model``. Spark has no public constructor for this."""
    staging_dir = scratch_path(spark, "model-parts")
    model_dir = scratch_path(spark, "model")
    model.save(f"{staging_dir}/model")
    metadata = json.loads(
        spark.read.text(f"{staging_dir}/model/metadata").first().value
    )
    metadata["numTrees"] = metadata["paramMap"]["maxIter"] = len(trees)
    spark.range(1, numPartitions=1).select(F.lit(json.dumps(metadata))).write.text(
        f"{model_dir}/metadata"
    )

    # treesMetadata has one row per tree: its ID, parameters and weight.
    template = spark.read.parquet(f"{staging_dir}/model/treesMetadata")
    id_col, _, weight_col = template.columns
    trees_df = (
        template.limit(1)
        .drop(id_col, weight_col)
        .select("*", F.posexplode(F.lit(list(weights))).alias(id_col, weight_col))
    )
    trees_df.select(*template.columns).write.parquet(f"{model_dir}/treesMetadata")

    node_schema = (
        spark.read.parquet(f"{staging_dir}/model/data").schema["nodeData"].dataType
    )
    node_dfs = []
    for tree_id, tree in enumerate(trees):
        tree.save(f"{staging_dir}/{tree_id}")
        tree_nodes = spark.read.schema(node_schema).parquet(
            f"{staging_dir}/{tree_id}/data"
        )
        node_dfs.append(
            tree_nodes.select(
                F.lit(tree_id).alias("treeID"), F.struct("*").alias("nodeData")
            )
        )
    reduce(DataFrame.union, node_dfs).write.parquet(f"{model_dir}/data")
    return GBTClassificationModel.load(model_dir)


def _serialize_node(node_id: int, node: Node) -> dict:
    thresholds = [node.threshold] if node.bucket >= 0 else []
    return {
        "id": node_id,
        "prediction": node.mean,
        "impurity": max(node.squares / node.size - node.mean**2, 0.0),
        "impurityStats": [float(node.size), node.total, node.squares],
        "rawCount": node.size,
        "gain": node.gain,
        "leftChild": node.left,
        "rightChild": node.right,
        "split": {
            "featureIndex": node.bucket,
            "leftCategoriesOrThreshold": thresholds,
            "numCategories": -1,
        },
    }
