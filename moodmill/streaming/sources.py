"""Streaming sources that watch a landing directory or replay recorded tables for backfills and dry runs."""

import math
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from moodmill.operators.lookup import Lookup
from moodmill.sources.files import find_files, set_modification_time
from moodmill.sources.line_archive import preserve_byte_order_marks

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 1000


class Replay(NamedTuple):
    """A table replayed as a stream, and whether the file system supports preserving the requested batch order."""

    rows: DataFrame
    in_order: bool


def watch_lines(
    spark: SparkSession, path: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream ``file_name`` and ``line`` from text files as they arrive in a directory."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path)
    escaped_name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    return lines.select(
        F.url_decode(escaped_name).alias("file_name"), F.col("value").alias("line")
    )


def replay_table(
    df: DataFrame, path: str, order_by: Sequence[str], n_batches: int = REPLAY_BATCHES
) -> Replay:
    """Write a table to a new directory and stream it back in order, in roughly ``n_batches`` or more batches.

    End ``order_by`` with a unique column so that ties can still be partitioned across files.
    """
    spark = df.sparkSession
    n_files = max(n_batches, int(spark.conf.get("spark.sql.shuffle.partitions")))
    df.repartitionByRange(n_files, *order_by).write.parquet(path)
    files = sorted(
        find_files(spark, path, "part-*"),
        key=lambda file: int(file.rsplit("/", 1)[1].split("-")[1]),
    )
    # The file source processes files by modification time, oldest first.
    base_time = int(time.time()) - len(files)
    in_order = all(
        set_modification_time(spark, file, (base_time + index) * 1000)
        for index, file in enumerate(files)
    )
    return Replay(
        _build_stream_reader(spark, len(files), n_batches)
        .schema(df.schema)
        .parquet(path),
        in_order,
    )


def replay_line_archive(
    lines: DataFrame, path: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Restore an archive of raw files as text in a new directory, and stream it like `watch_lines`.

    Each file is restored as a partition directory, so a large file can be written by multiple tasks.
    The partition value is a hash of the file name, because some file systems reject certain names.
    """
    spark = lines.sparkSession
    file_key = F.concat(F.lit("x"), F.sha2("file_name", 256)).alias("file")
    name_lookup = Lookup(
        lines.select("file_name").distinct().select(file_key, "file_name"), "file"
    )
    keyed_lines = preserve_byte_order_marks(lines).select(file_key, "line")
    keyed_lines.hint("rebalance", "file").write.partitionBy("file").text(path)
    n_files = len(find_files(spark, path, "*/part-*"))
    if n_files == 0:
        # Write an empty file to trigger a batch, so that a job on an empty archive still creates its tables.
        lines.select("line").write.text(f"{path}/file=x")
    raw_stream = (
        _build_stream_reader(spark, n_files, n_batches)
        .option("recursiveFileLookup", True)
        .text(path)
    )
    partition_value = F.regexp_extract(
        "_metadata.file_path", "file=(x[0-9a-f]*)/[^/]*$", 1
    )
    line_stream = raw_stream.select(
        F.col("value").alias("line"), partition_value.alias("folder")
    )
    return name_lookup.join(line_stream, F.array("folder"), ["line"]).select(
        "file_name", "line"
    )


def _build_stream_reader(
    spark: SparkSession, n_files: int, n_batches: int
) -> DataStreamReader:
    files_per_batch = min(max(1, math.ceil(n_files / n_batches)), MAX_FILES_PER_BATCH)
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
