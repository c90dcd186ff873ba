"""File system operations that Spark's readers and writers do not provide. None of them deletes files."""

import re

from pyspark.sql import SparkSession


def find_files(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``directory`` that match a glob pattern, or an empty list if it does not exist."""
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", directory)
    fs, path = _resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def require_paths_absent(spark: SparkSession, *locations: str) -> None:
    """Raise ``FileExistsError`` if any output path already exists, so a long-running job fails fast."""
    for location in locations:
        fs, path = _resolve_hadoop_path(spark, location)
        if fs.exists(path):
            raise FileExistsError(f"{location} already exists")


def set_modification_time(
    spark: SparkSession, file_path: str, epoch_millis: int
) -> bool:
    """Set a file's modification time and return whether it took effect; object stores ignore the request."""
    fs, path = _resolve_hadoop_path(spark, file_path)
    fs.setTimes(path, epoch_millis, -1)
    return fs.getFileStatus(path).getModificationTime() == epoch_millis


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
