"""Store intermediate results in the shared directory configured by ``spark.checkpoint.dir``."""

import atexit
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which is shared by all executors.

    In local mode, defaults to a temporary directory that is deleted on process exit. On a cluster
    the setting is required, because a temporary directory would not be shared between nodes.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        scratch_dir = _get_temp_dir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the scratch directory so that it survives executor loss."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def stage_table(df: DataFrame, *partition_by: str) -> DataFrame:
    """Like `materialize`, but write Parquet to allow column pruning, file skipping and partition pruning."""
    path = scratch_path(df.sparkSession, "table")
    # Rebalance to avoid small files while still splitting large partitions across tasks.
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="moodmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
