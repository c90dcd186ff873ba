"""Vectorized batch inference for boosted trees over hashed token buckets.

Spark's ``transform`` needs a vector object per row and an extra pass for each per-tree prediction. Here all
rows in a batch traverse all trees together, one level at a time. Boosted trees reuse the same few split
conditions many times, so each is evaluated once and stored as a bitmask with one bit per row.
"""

import math
import re
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_COUNTS = 2**20
_WORD_BITS = 64
_NODE_LINE = re.compile(
    r"^ +(Tree|If|Else|Predict:) (?:\(feature (\d+) <= )?([^\s)]+)", re.MULTILINE
)

# Per tree: ``roots`` and ``weights``. Per node: two ``children`` and a split condition index (``question``) or
# leaf value (``vote``). Leaves point to themselves. A condition holds if its ``bucket`` count exceeds ``threshold``.
Forest = dict[str, np.ndarray]


def tree_margins(
    model: GBTClassificationModel, buckets: Column | str, tree_counts: Sequence[int]
) -> Column:
    """Return the margin of the first n trees for each n in ``tree_counts``. A positive margin predicts label 1.

    ``buckets`` are taken modulo ``numFeatures``, so full hashes can be reused across models of different dimensions.
    """
    forest = _parse_forest(model)
    n_features = model.numFeatures
    last_tree_ids = np.array(tree_counts) - 1

    @F.arrow_udf("array<double>")
    def compute_margins(batch: pa.Array) -> pa.Array:
        margins = (
            _compute_tree_votes(forest, batch, n_features)
            .cumsum(axis=1)
            .take(last_tree_ids, axis=1)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(last_tree_ids), margins.ravel()
        )

    return compute_margins(buckets)


def _parse_forest(model: GBTClassificationModel) -> Forest:
    """Parse the model's nodes from ``toDebugString``, which lists them depth first and at full precision."""
    roots = []
    children = []
    condition_ids = []
    leaf_values = []
    conditions = {}
    stack = []
    for line_type, bucket, value in _NODE_LINE.findall(model.toDebugString):
        node_id = len(children)
        if line_type == "Tree":
            roots.append(node_id)
        elif line_type == "Else":
            stack.pop().append(node_id)
        elif line_type == "If":
            children.append([node_id + 1])
            condition_ids.append(
                conditions.setdefault(
                    (int(bucket), math.floor(float(value))), len(conditions)
                )
            )
            leaf_values.append(0.0)
            stack.append(children[-1])
        else:
            children.append([node_id, node_id])
            condition_ids.append(0)
            leaf_values.append(float(value))
    fields = {
        "roots": roots,
        "weights": model.treeWeights,
        "children": children,
        "question": condition_ids,
        "vote": leaf_values,
    }
    fields["bucket"], fields["threshold"] = (
        np.array(list(conditions), np.int32).reshape(-1, 2).T
    )
    return {name: np.array(field) for name, field in fields.items()}


def _compute_tree_votes(forest: Forest, batch: pa.Array, n_features: int) -> np.ndarray:
    """Return each tree's weighted prediction for each row. Only buckets used in a split are counted separately."""
    used_buckets, condition_slots = np.unique(forest["bucket"], return_inverse=True)
    bucket_slots = np.full(used_buckets.max(initial=0) + 2, len(used_buckets))
    bucket_slots[used_buckets] = np.arange(len(used_buckets))
    target_rows = _MAX_COUNTS // (1 + len(condition_slots) + len(forest["roots"]))
    chunk_size = _WORD_BITS * (min(target_rows, len(batch)) // _WORD_BITS + 1)
    counts = np.zeros((len(used_buckets) + 1) * chunk_size, np.int32)
    predictions = np.empty((len(batch), len(forest["roots"])))
    for start in range(0, len(batch), chunk_size):
        chunk = batch.slice(start, chunk_size)
        row_ids = np.arange(len(chunk)).repeat(chunk.value_lengths())
        flat_indices = row_ids + chunk_size * bucket_slots.take(
            chunk.flatten().to_numpy() % n_features, mode="clip"
        )
        np.add.at(counts, flat_indices, np.int32(1))
        condition_masks = np.packbits(
            counts.reshape(-1, chunk_size)[condition_slots]
            > forest["threshold"][:, None],
            axis=1,
        )
        leaves = _find_leaves(forest, condition_masks.view(np.uint64))
        predictions[start : start + chunk_size] = (
            forest["vote"][leaves].T[: len(chunk)] * forest["weights"]
        )
        counts[flat_indices] = 0
    return predictions


def _find_leaves(forest: Forest, condition_masks: np.ndarray) -> np.ndarray:
    """Return the leaf index for each tree and row. ``condition_masks`` has one bit per row for each split condition."""
    roots = forest["roots"]
    children = forest["children"]
    nodes = roots
    node_masks = ~np.zeros((len(roots), condition_masks.shape[1]), np.uint64)
    row_nodes = roots[:, None].repeat(condition_masks.shape[1] * _WORD_BITS, axis=1)
    while (is_split := children[nodes, 0] != nodes).any():
        nodes = nodes[is_split]
        node_masks = node_masks[is_split]
        right_masks = node_masks & condition_masks[forest["question"][nodes]]
        goes_right = np.zeros((len(roots), condition_masks.shape[1]), np.uint64)
        tree_ids, tree_starts = np.unique(
            roots.searchsorted(nodes, "right") - 1, return_index=True
        )
        goes_right[tree_ids] = np.bitwise_or.reduceat(right_masks, tree_starts)
        row_nodes = children.ravel()[
            2 * row_nodes + np.unpackbits(goes_right.view(np.uint8), axis=1)
        ]
        nodes, node_masks = children[nodes].ravel(), np.hstack(
            [node_masks ^ right_masks, right_masks]
        ).reshape(2 * len(nodes), -1)
    return row_nodes
