"""Restore raw files from an archive table that stores one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.sources.scratch import scratch_path
from moodmill.sources.tables import read_table, repartition_to_cores

BYTE_ORDER_MARK = "\ufeff"


def preserve_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Prepend a blank line, which is not parsed as a record, to each ``line`` starting with a byte order mark (BOM).

    Readers strip the BOM from the first line of a file, and any line may come first in a restored part file.
    """
    line = F.col("line")
    padded_line = F.when(
        line.startswith(BYTE_ORDER_MARK), F.concat(F.lit("\n"), line)
    ).otherwise(line)
    return lines.withColumn("line", padded_line)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the column ``line`` as text files, unchanged. Fails if the path exists."""
    lines.select("line").write.text(path)


def restore_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write every line of an archive table to a new directory in shared scratch storage and return its path.

    Each line is an independent record, so lines are not grouped by source file, which would force
    a very large file through a single task.
    """
    path = scratch_path(spark, table)
    write_lines(
        preserve_byte_order_marks(
            repartition_to_cores(read_table(spark, data_dir, table))
        ),
        path,
    )
    return path
