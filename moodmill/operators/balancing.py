"""Downsample classes to equal size, either exactly or approximately by sampling.

``orderBy(...).limit(n)`` sends all ``n`` rows through one task, as does a window partitioned by class.
This module locates the cutoff with histograms of the id instead. Rows before the cutoff are selected
with a plain filter, and only the few rows in the cutoff bin are sorted.
"""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.hashing import is_sampled
from moodmill.operators.summaries import stack_rows
from moodmill.sources.scratch import materialize

MAX_SORTED_ROWS = 100_000

_BIN_BITS = 12
_BINS_PER_LOG_UNIT = 512


class _Bin(NamedTuple):
    low: int
    high: int
    size: int


def union_classes(*class_dfs: DataFrame) -> DataFrame:
    """Union the rows of all classes without deduplicating."""
    return stack_rows(class_dfs)


def take_first(
    df: DataFrame, n: int, order_by: Sequence[str], max_sorted: int = MAX_SORTED_ROWS
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, for arbitrarily large ``n``. The result is unordered.

    The first sort column must be a non-null integer; the others are tiebreakers. No single
    task sorts more than ``max_sorted`` rows on its own.
    """
    bins = _collect_histograms(
        df, F.lit(True), order_by[0], _log_scale_bin(order_by[0])
    )[True]
    if n <= 0:
        return df.limit(0)
    if n >= _total_bin_size(bins):
        return df
    before_cutoff, boundary_df = _split_at_cutoff(df, n, order_by, bins, max_sorted)
    return union_classes(df.filter(before_cutoff), boundary_df)


def balance_classes(
    df: DataFrame,
    class_col: str,
    classes: Sequence[Hashable],
    order_by: Sequence[str],
    max_sorted: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Downsample each of the ``classes`` to the size of the smallest, keeping its first rows as in `take_first`.

    If any class is empty, the result is empty.
    """
    histograms = _collect_histograms(
        df, F.col(class_col), order_by[0], _log_scale_bin(order_by[0])
    )
    n = min(_total_bin_size(histograms[label]) for label in classes)
    if n == 0:
        return df.limit(0)

    keep_filter, boundary_dfs = F.lit(False), []
    for label in classes:
        class_filter = F.col(class_col) == label
        if _total_bin_size(histograms[label]) > n:
            before_cutoff, boundary_df = _split_at_cutoff(
                df.filter(class_filter), n, order_by, histograms[label], max_sorted
            )
            class_filter &= before_cutoff
            boundary_dfs.append(boundary_df)
        keep_filter |= class_filter
    return union_classes(df.filter(keep_filter), *boundary_dfs)


def sample_classes(
    df: DataFrame,
    class_col: str,
    classes: Sequence[Hashable],
    id_col: str,
    seed: int | str = "balance",
) -> DataFrame:
    """Deterministically sample each class to about the size of the smallest (kept in full), deduplicated by id.

    Ids are sampled uniformly within a class, so unlike `balance_classes` this is not biased towards early rows.
    """
    counts = [F.count_if(F.col(class_col) == label) for label in classes]
    sizes = df.select(id_col, class_col).distinct().agg(*counts).first()
    if min(sizes) == 0:
        return df.limit(0)
    keep_filter = F.lit(False)
    for label, size in zip(classes, sizes):
        keep_filter |= (F.col(class_col) == label) & is_sampled(
            F.col(id_col), min(sizes) / size, seed
        )
    return df.filter(keep_filter).dropDuplicates([id_col])


def _split_at_cutoff(
    df: DataFrame, n: int, order_by: Sequence[str], bins: list[_Bin], max_sorted: int
) -> tuple[Column, DataFrame]:
    """Split the first ``n`` rows into a predicate for those before the cutoff bin and a DataFrame of the rest."""
    sort_key = F.col(order_by[0])
    for cutoff_bin in sorted(bins):
        if n <= cutoff_bin.size:
            break
        n -= cutoff_bin.size
    bin_df = df.filter(sort_key.between(cutoff_bin.low, cutoff_bin.high))

    if cutoff_bin.size <= max_sorted:
        # The coalesce stops later projections from being pushed between sort and limit, which would add two shuffles.
        return sort_key < cutoff_bin.low, bin_df.orderBy(*order_by).limit(n).coalesce(1)
    if cutoff_bin.low == cutoff_bin.high:
        return sort_key < cutoff_bin.low, _take_first_tied(
            bin_df, n, order_by, max_sorted
        )
    shift = max((cutoff_bin.high - cutoff_bin.low).bit_length() - _BIN_BITS, 0)
    sub_bins = _collect_histograms(
        bin_df, F.lit(True), order_by[0], F.shiftright(sort_key, shift)
    )[True]
    return _split_at_cutoff(bin_df, n, order_by, sub_bins, max_sorted)


def _take_first_tied(
    df: DataFrame, n: int, order_by: Sequence[str], max_sorted: int
) -> DataFrame:
    """Return the first ``n`` rows of one heavily skewed id, using a distributed sort and the resulting positions."""
    # Using the source partition as the final tiebreaker lets even identical rows spread over many tasks.
    sorted_df = df.withColumn("_source", F.spark_partition_id()).orderBy(
        *order_by, "_source"
    )
    indexed_df = materialize(
        sorted_df.select(*df.columns, F.monotonically_increasing_id().alias("_place"))
    )
    return take_first(indexed_df, n, ["_place"], max_sorted).drop("_place")


def _log_scale_bin(sort_col: str) -> Column:
    """Compute a log-scale bin index. No initial pass for the range is needed, and 45,000 bins cover all integers."""
    value = F.col(sort_col).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)


def _collect_histograms(
    df: DataFrame, group_expr: Column, sort_col: str, bin_expr: Column
) -> dict[Hashable, list[_Bin]]:
    bin_stats = df.groupBy(group_expr.alias("group"), bin_expr).agg(
        F.min(sort_col), F.max(sort_col), F.count("*")
    )
    histograms = defaultdict(list)
    for group_key, _, *stats in bin_stats.collect():
        histograms[group_key].append(_Bin(*stats))
    return histograms


def _total_bin_size(bins: list[_Bin]) -> int:
    return sum(b.size for b in bins)
