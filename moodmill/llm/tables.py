"""Read corpus tables from a data directory, each stored as ``<data_dir>/<name>.parquet``.

``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic``; ``benchmark`` has ``item_id`` and
``text``; ``pages`` has ``page_id``, ``url`` and ``html``.
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, including any extra columns, which the filters pass through."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
