"""Boost regression trees on sparse vectors of counts, at a cost that follows the counts present and not the width.

The method is that of ``GBTClassifier``: the first tree fits the labels, each later one the gradient of
the log loss, and a node takes the split that lowers the variance most. Examples stay on the executors,
in cached blocks. Each level of a tree is one aggregation over all of them, whose size is bounded by the
model: totals per node and *cell*, a bucket together with one of its counts. Examples too few to fill a
second task have no totals to exchange, so all levels of their tree take one job.

Residuals are added up as whole numbers, so the trees do not depend on the order or layout of the rows.
"""

import gc
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from moodmill.sources.scratch import materialize
from moodmill.sources.tree_models import Node

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A thread's local property: how many fits, its own included, share the cluster.
FITS_AT_ONCE_PROPERTY = "moodmill.fitsAtOnce"

_BLOCK_SCHEMA = "signs binary, cells array<long>, starts binary, rows binary"
_BLOCK_ROWS = 2**15
_MIN_TASK_ROWS = 300_000
_MAX_TASK_ROWS = 4_000_000
_TASKS_PER_SHARED_CORE = 1.5
_ROW_BITS = 16
_COUNT_BITS = 32
_MAX_PASS_CELLS = 2**21
_FAN_IN = 24
_TREES_PER_CHECKPOINT = 10

# ``signs``, ``margins`` and ``residuals`` by row; ``rows[starts[i]:starts[i + 1]]`` are those in cell ``cells[i]``.
Block = dict[str, np.ndarray]
# Ascending keys, and for each the number of rows and the sum of their residuals.
Histogram = tuple[np.ndarray, np.ndarray]
# The n-th split of a tree takes the rows of one group that are in a range of cells to the new group n.
GroupSplit = tuple[int, int, int]
# Gives the tally of all blocks, from a function that tallies some of them.
HistogramAggregator = Callable[[Callable[[Iterable[Block]], Histogram]], Histogram]


def fit_boosted_trees(
    examples: DataFrame, n_rows: int, max_depth: int, learning_rate: float
) -> Iterator[tuple[list[Node], float]]:
    """One tree after another with its weight. Close it to free the cached blocks.

    Each of the ``n_rows`` examples has a ``label`` and the ``buckets`` of its tokens.
    """
    packed = materialize(
        examples.select(F.col("label").cast("double"), "buckets").mapInArrow(
            _pack_blocks, _BLOCK_SCHEMA
        )
    )
    cells = np.sort(
        packed.select(F.explode("cells")).distinct().toArrow().column(0).to_numpy()
    )
    # A residual is at most 4, so at this scale the squares of all of them add up within 63 bits.
    scale = 2.0 ** min(40, 58 - n_rows.bit_length())
    blocks = _repartition_blocks(packed, n_rows).map(
        partial(_unpack_block, cells, scale)
    )
    cached = []
    try:
        for index in count():
            # Every level reads the cache, and a serialized one would be decompressed each time.
            cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if index and index % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            if not index:
                root = _add_up(blocks, partial(_build_root_histogram, len(cells) + 1))
            weight = learning_rate if index else 1.0
            nodes, moves, values, root = _run(
                partial(_grow_tree, root, cells, scale, max_depth, weight), blocks
            )
            if index:
                cached.pop(0).unpersist()
            yield [Node(**node) for node in nodes], weight
            blocks = blocks.map(partial(_apply_tree, moves, values))
    finally:
        for each in cached:
            each.unpersist()


def _repartition_blocks(packed: DataFrame, n_rows: int) -> RDD:
    """The blocks dealt out in turn, over this fit's share of the cores if there are enough rows to keep them busy.

    Every task has a fixed cost at every level. Shares overlap, as a fit leaves its cores idle between levels.
    """
    context = packed.sparkSession.sparkContext
    share = _TASKS_PER_SHARED_CORE / int(
        context.getLocalProperty(FITS_AT_ONCE_PROPERTY) or 1
    )
    cores = min(
        context.defaultParallelism,
        max(2, math.ceil(context.defaultParallelism * share)),
    )
    tasks = min(
        math.ceil(n_rows / _MIN_TASK_ROWS),
        cores * math.ceil(n_rows / (cores * _MAX_TASK_ROWS)),
    )
    return (
        packed.rdd.zipWithIndex()
        .map(lambda pair: pair[::-1])
        .partitionBy(tasks, int)
        .values()
    )


def _run(grow: Callable[[HistogramAggregator], tuple], blocks: RDD) -> tuple:
    """Grow a tree with a job for each level or, if one task holds all the blocks anyway, beside them."""
    if blocks.getNumPartitions() > 1:
        return grow(partial(_add_up, blocks))
    return blocks.glom().map(lambda own: grow(lambda tally: tally(own))).collect()[0]


def _grow_tree(
    root: Histogram,
    cells: np.ndarray,
    scale: float,
    max_depth: int,
    weight: float,
    add_up: HistogramAggregator,
) -> tuple[list[dict], list[GroupSplit], np.ndarray, Histogram]:
    """A tree on the residuals: its nodes, its splits as moves, each group's weighted value and the next tree's root."""
    buckets = cells >> _COUNT_BITS
    counts = cells % 2**_COUNT_BITS
    stride = len(cells) + 1
    nodes, moves, leaves = [], [], {}

    def add_leaf(group: int, totals: np.ndarray) -> int:
        leaves[group] = len(nodes)
        nodes.append({"size": int(totals[0]), "total": float(totals[1] / scale)})
        return leaves[group]

    add_leaf(0, root[1][:, -1])
    level = {0: (root[0], root[1].copy())}
    for depth in range(1, max_depth + 1):
        halves = []
        for group, tally in level.items():
            if (best := _find_best_split(tally, buckets)) is None:
                continue
            cell, gain, left, right = best
            moves.append(
                (group, cell, int(buckets.searchsorted(buckets[cell], "right")))
            )
            below = (
                counts[cell - 1] if cell and buckets[cell - 1] == buckets[cell] else 0
            )
            node = nodes[leaves[group]]
            node.update(
                bucket=int(buckets[cell]),
                threshold=int(below + counts[cell]) / 2,
                gain=gain / scale**2,
            )
            node.update(left=add_leaf(group, left), right=add_leaf(len(moves), right))
            halves.append(
                (group, len(moves), tally)
                if left[0] < right[0]
                else (len(moves), group, tally)
            )
        if depth == max_depth or not halves:
            break
        # Only the smaller half of a split is counted; the larger is what remains of their parent.
        counted = _compute_group_histograms(
            add_up, stride, moves, [smaller for smaller, _, _ in halves]
        )
        level = {}
        for (smaller, larger, (keys, totals)), part in zip(halves, counted):
            totals[:, keys.searchsorted(part[0])] -= part[1]
            level[smaller], level[larger] = part, (
                keys[totals[0] > 0],
                totals.compress(totals[0] > 0, axis=1),
            )

    places = [leaves[group] for group in range(len(leaves))]
    values = weight * np.array(
        [nodes[place]["total"] / nodes[place]["size"] for place in places]
    )
    keys, totals = add_up(partial(_build_next_root_histogram, moves, values, stride))
    squares = dict(zip(places, totals[1, stride:]))
    for place, node in reversed(list(enumerate(nodes))):
        if place not in squares:
            squares[place] = squares[node["left"]] + squares[node["right"]]
        node["squares"] = float(squares[place] / scale)
    return nodes, moves, values, (keys[:stride], totals[:, :stride])


def _find_best_split(
    tally: Histogram, buckets: np.ndarray
) -> tuple[int, float, np.ndarray, np.ndarray] | None:
    """The first cell that goes right, the fall in variance, and the totals of both sides. Ties go to the lowest cell."""
    keys, whole = tally[0][:-1], tally[1][:, -1]
    if len(keys) == 0:
        return None
    own = buckets[keys]
    # Running sums may wrap around; their differences within a bucket are still exact.
    running = tally[1].cumsum(axis=1)
    ends = np.flatnonzero(np.append(own[1:] != own[:-1], True))
    right = (
        running[:, ends].repeat(np.diff(ends, prepend=-1), axis=1)
        - (running - tally[1])[:, :-1]
    )
    # Measured from the node's mean, so that equal residuals give a gain of exactly 0.
    mean, rest = divmod(whole[1], whole[0])
    surplus = (right[1] - right[0] * mean) - right[0] * (rest / whole[0])
    pairs = right[0] * (float(whole[0]) - right[0])
    gains = np.divide(surplus**2, pairs, out=np.zeros(len(keys)), where=pairs > 0)
    best = gains.argmax()
    if gains[best] == 0:
        return None
    cell = (
        keys[best - 1] + 1
        if best and own[best - 1] == own[best]
        else buckets.searchsorted(own[best])
    )
    return int(cell), float(gains[best]), whole - right[:, best], right[:, best]


def _add_up(blocks: RDD, tally: Callable[[Iterable[Block]], Histogram]) -> Histogram:
    parts = blocks.mapPartitions(partial(_aggregate_partition, tally))
    depth = math.ceil(math.log(blocks.getNumPartitions(), _FAN_IN))
    return (
        _merge_histograms(*parts.collect())
        if depth <= 1
        else parts.treeReduce(_merge_histograms, depth)
    )


def _aggregate_partition(
    tally: Callable[[Iterable[Block]], Histogram], blocks: Iterable[Block]
) -> list[Histogram]:
    # A worker collects garbage after every task, and searching its imported libraries takes as long as a tally.
    if gc.get_freeze_count() < len(gc.get_objects()):
        gc.freeze()
    return [tally(blocks)]


def _compute_group_histograms(
    add_up: HistogramAggregator,
    stride: int,
    moves: Sequence[GroupSplit],
    groups: Sequence[int],
) -> Iterator[Histogram]:
    """Each group's totals by cell. Those of the whole group come last, under the key ``stride - 1``."""
    per_pass = max(1, _MAX_PASS_CELLS // stride)
    for first in range(0, len(groups), per_pass):
        some = groups[first : first + per_pass]
        keys, totals = add_up(partial(_build_histogram, moves, some, stride))
        bounds = keys.searchsorted(np.arange(len(some) + 1) * stride)
        yield from (
            (keys[low:high] % stride, totals[:, low:high])
            for low, high in zip(bounds, bounds[1:])
        )


def _build_histogram(
    moves: Sequence[GroupSplit],
    groups: Sequence[int],
    stride: int,
    blocks: Iterable[Block],
) -> Histogram:
    totals = np.zeros((2, len(groups) * stride), np.int64)
    offsets = np.full(len(moves) + 1, -1)
    offsets[groups] = np.arange(len(groups)) * stride
    for block in blocks:
        offset = offsets.take(_assign_groups(block, moves))
        wanted = offset >= 0
        entries = np.flatnonzero(
            _of_rows(wanted.view(np.uint8), block["rows"]).view(bool)
        )
        members = np.flatnonzero(wanted)
        rows = np.concatenate([block["rows"].take(entries), members])
        sizes = np.append(np.diff(entries.searchsorted(block["starts"])), len(members))
        keys = offset.take(rows) + np.append(block["cells"], stride - 1).repeat(sizes)
        np.add.at(totals[0], keys, 1)
        # An unpickled array has its own copy of its type, for which ``add.at`` takes a far slower loop.
        np.add.at(totals[1], keys, block["residuals"].view(np.int64).take(rows))
    return _to_sparse_histogram(totals)


def _build_root_histogram(stride: int, blocks: Iterable[Block]) -> Histogram:
    """The totals of all rows by cell. A cell's rows lie together, so each is the sum of one run."""
    totals = np.zeros((2, stride), np.int64)
    for block in blocks:
        residuals = block["residuals"]
        starts = block["starts"]
        totals[:, block["cells"]] += np.diff(starts), np.add.reduceat(
            _of_rows(residuals, block["rows"]), starts[:-1]
        )
        totals[:, -1] += len(residuals), residuals.sum()
    return _to_sparse_histogram(totals)


def _build_next_root_histogram(
    moves: Sequence[GroupSplit],
    values: np.ndarray,
    stride: int,
    blocks: Iterable[Block],
) -> Histogram:
    """The next tree's root and, from the key ``stride`` on, the squared residuals in each leaf of this tree.

    A model stores its nodes' squares, but no split depends on them, so they are never added up by cell.
    """
    totals = np.zeros((2, stride + len(values)), np.int64)

    def advance(block: Block) -> Block:
        groups = _assign_groups(block, moves)
        residuals = block["residuals"]
        np.add.at(totals[0, stride:], groups, 1)
        np.add.at(
            totals[1, stride:],
            groups,
            np.rint(residuals * (residuals / block["scale"])).astype(np.int64),
        )
        return _update_margins(block, values.take(groups))

    keys, root = _build_root_histogram(stride, map(advance, blocks))
    totals[:, keys] = root
    return _to_sparse_histogram(totals)


def _merge_histograms(*tallies: Histogram) -> Histogram:
    totals = np.zeros(
        (2, max(keys.max(initial=0) for keys, _ in tallies) + 1), np.int64
    )
    for keys, parts in tallies:
        for total, part in zip(totals, parts):
            total[keys] += part
    return _to_sparse_histogram(totals)


def _to_sparse_histogram(totals: np.ndarray) -> Histogram:
    keys = np.flatnonzero(totals[0] > 0)
    return keys.astype(np.int32), totals.take(keys, axis=1)


def _of_rows(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``values[rows]`` within a block. Arrow reads the narrow row numbers as they are, where NumPy widens them all."""
    return pc.take(values, rows, boundscheck=False).to_numpy()


def _assign_groups(block: Block, moves: Sequence[GroupSplit]) -> np.ndarray:
    """The group of each row. A split touches only the rows that hold its bucket."""
    groups = np.zeros(len(block["signs"]), np.int32)
    targets = np.zeros(len(moves) + 1, np.int32)
    parts = np.array(moves, np.int32).reshape(-1, 3)
    sources = parts[:, 0]
    ranges = block["starts"][block["cells"].searchsorted(parts[:, 1:])]
    for level in _batch_splits_by_level(moves):
        rows = np.concatenate(
            [block["rows"][low:high] for low, high in ranges[level].tolist()]
        )
        own = _of_rows(groups, rows)
        moved = np.flatnonzero(
            own == sources[level].repeat(ranges[level, 1] - ranges[level, 0])
        )
        targets[sources[level]] = np.arange(level.start, level.stop) + 1
        groups[rows.take(moved)] = targets.take(own.take(moved))
    return groups


def _batch_splits_by_level(moves: Sequence[GroupSplit]) -> Iterator[slice]:
    """The runs of moves that touch no group twice, and so can be made at once."""
    first, touched = 0, set()
    for place, (source, _, _) in enumerate(moves):
        if source in touched:
            yield slice(first, place)
            first, touched = place, set()
        touched.update((source, place + 1))
    if moves:
        yield slice(first, len(moves))


def _apply_tree(moves: Sequence[GroupSplit], values: np.ndarray, block: Block) -> Block:
    return _update_margins(block, values.take(_assign_groups(block, moves)))


def _update_margins(block: Block, votes: np.ndarray) -> Block:
    margins = block["margins"] + votes
    gradient = 4 * block["signs"] / (1 + np.exp(2 * block["signs"] * margins))
    return block | {
        "margins": margins,
        "residuals": np.rint(gradient * block["scale"]).astype(np.int64),
    }


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn rows that list their tokens' buckets into blocks whose cells list their rows."""
    waiting, room = [], _BLOCK_ROWS
    for batch in batches:
        while len(batch) >= room:
            yield _pack_block(pa.Table.from_batches([*waiting, batch.slice(0, room)]))
            batch = batch.slice(room)
            waiting = []
            room = _BLOCK_ROWS
        waiting.append(batch)
        room -= len(batch)
    if room < _BLOCK_ROWS:
        yield _pack_block(pa.Table.from_batches(waiting))


def _pack_block(examples: pa.Table) -> pa.RecordBatch:
    buckets = examples["buckets"].combine_chunks()
    tokens = _downcast(buckets.flatten().to_numpy().astype(np.int64) << _ROW_BITS)
    owners = np.arange(len(examples), dtype=np.uint16).repeat(buckets.value_lengths())
    pairs, low = np.unique(tokens | owners, return_counts=True)
    high = _downcast(pairs >> _ROW_BITS)
    low = _downcast(low)
    rows = pairs.astype(np.uint16)
    order = np.lexsort([low, high])
    high = high[order]
    low = low[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    starts = np.flatnonzero(is_first)
    return pa.record_batch(
        {
            "signs": [(2 * examples["label"].to_numpy() - 1).astype(np.int8).tobytes()],
            "cells": pa.array(
                [high[starts].astype(np.int64) << _COUNT_BITS | low[starts]],
                pa.list_(pa.int64()),
            ),
            "starts": [np.append(starts, len(rows)).astype(np.int64).tobytes()],
            "rows": [rows[order].tobytes()],
        }
    )


def _downcast(numbers: np.ndarray) -> np.ndarray:
    """The numbers in the smallest type that holds them, which sorts fastest."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _unpack_block(cells: np.ndarray, scale: float, packed: Row) -> Block:
    signs = np.frombuffer(packed.signs, np.int8)
    return {
        "signs": signs,
        "margins": np.zeros(len(signs)),
        "residuals": (signs * scale).astype(np.int64),
        "scale": np.array(scale),
        "cells": cells.searchsorted(packed.cells),
        "starts": np.frombuffer(packed.starts, np.int64),
        "rows": np.frombuffer(packed.rows, np.uint16),
    }
