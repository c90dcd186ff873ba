"""Aggregation and ranking helpers for reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def summary_rows(df: DataFrame, row_specs: Iterable[Mapping[str, object]]) -> DataFrame:
    """Compute a report with a fixed set of rows in a single pass.

    Each spec defines one output row, mapping column names to aggregates or constants. Unlike
    ``groupBy``, this emits a row even if no input rows match it.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return df.agg(F.array(*structs).alias("report")).select(F.inline("report"))


def stack_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def sum_where(value: Column | str, condition: Column | bool = True) -> Column:
    """Sum ``value`` over the rows that match ``condition``, or return 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(F.lit(condition), value)), F.lit(0))


def share_of(count_col: str, *group_cols: str) -> Column:
    """Divide a row's count by its group total. Intended for aggregated tables with few rows per group."""
    return F.try_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(*group_cols))
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark applies the limit within each task before the shuffle, so a task emits at most
    ``k`` rows per group regardless of the group's size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)
