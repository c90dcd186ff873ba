"""Read and write (label, prediction) pairs, stored in one directory per split."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.sources.csv_files import read_lines

LINE_FORMATS = {"tuple": "(%s,%s)", "csv": "%s,%s"}
SPLITS = ("train", "valid")


def write_predictions(
    predictions: DataFrame,
    path: str,
    fmt: str = "tuple",
    splits: Sequence[str] = SPLITS,
) -> None:
    """Write ``<path>/<split>`` with one line per row: ``(1.0,0.0)`` as a tuple, ``1.0,0.0`` as CSV.

    Creates a directory for every split, including empty ones, and fails if it already exists. The
    input is scanned once per split, so materialize predictions that are expensive to compute.
    """
    if fmt not in LINE_FORMATS:
        raise ValueError(f"fmt must be one of {sorted(LINE_FORMATS)}, not {fmt!r}")
    line = F.format_string(
        LINE_FORMATS[fmt],
        F.col("label").cast("double"),
        F.col("prediction").cast("double"),
    )
    for split in splits:
        predictions.filter(F.col("split") == split).select(line).write.text(
            f"{path}/{split}"
        )


def read_prediction_lines(
    spark: SparkSession, path: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Read the raw output of `write_predictions` as ``split`` and ``line`` columns."""
    split_dfs = [
        read_lines(spark, f"{path}/{split}").select(F.lit(split).alias("split"), "line")
        for split in splits
    ]
    return reduce(DataFrame.unionByName, split_dfs)


def read_predictions(
    spark: SparkSession, path: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Parse saved predictions in either format into ``split``, ``label`` and ``prediction`` columns."""
    pair = F.split(F.btrim("line", F.lit("()")), ",").cast("array<double>")
    lines = read_prediction_lines(spark, path, splits)
    return lines.select("split", pair[0].alias("label"), pair[1].alias("prediction"))
