"""Explode arrays and counts into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION_COL = "_position"

_CHUNKS_PER_TASK = 8


def explode_all(
    df: DataFrame, array: Column | str, output_col: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep_cols``, `POSITION_COL` and ``output_col`` per element. Empty or null arrays give one null element.

    The array is computed in a separate projection so that lambdas in it do not disable whole-stage
    codegen for the explode and all downstream operators.
    """
    array = F.col(array) if isinstance(array, str) else array
    return df.select(*keep_cols, array.alias("_array")).select(
        *keep_cols, F.posexplode_outer("_array").alias(POSITION_COL, output_col)
    )


def explode_elements(
    df: DataFrame, array: Column | str, output_col: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply `explode_all` and drop rows whose element is null.

    This avoids a plain explode, for which Spark adds an empty-array filter that evaluates the array again.
    """
    return explode_all(df, array, output_col, keep_cols).filter(
        F.col(output_col).isNotNull()
    )


def expand_copies(row_counts: DataFrame, tasks: int) -> DataFrame:
    """Replicate each distinct row ``copies`` times, distributed evenly over ``tasks`` partitions.

    Copies are shuffled as salted chunks with counts, so a heavily duplicated row is expanded by all tasks.
    A copy's partition depends only on its content, not on the input order.
    """
    columns = [name for name in row_counts.columns if name != "copies"]
    n_chunks = F.least("copies", F.lit(_CHUNKS_PER_TASK * tasks))
    chunks = row_counts.withColumn(
        "_portion", F.explode(F.sequence(F.lit(0), n_chunks - 1))
    )
    chunk_size = F.call_function(
        "div", F.col("copies") + F.col("_portion"), n_chunks
    ).cast("int")
    repartitioned = chunks.repartition(tasks, *columns, "_portion")
    return repartitioned.select(
        *columns, F.explode(F.array_repeat(F.lit(True), chunk_size))
    ).select(*columns)
