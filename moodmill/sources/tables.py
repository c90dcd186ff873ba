"""Read the Parquet tables in a data directory, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_TWEET_COLUMNS = (
    "tweet_id bigint, user_id bigint, text string, geo_lat bigint, geo_long bigint, "
    "place_full_name string, place_id bigint, created_at timestamp"
)
_LINE_COLUMNS = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "tweets": _TWEET_COLUMNS,
    "tweet_feed": f"delivery_id bigint, received_at timestamp, {_TWEET_COLUMNS}",
    "polarity_corpus": "train_id bigint, train_text string, train_sentiment string",
    "topics": "topic string",
    "tweet_lines": _LINE_COLUMNS,
    "export_lines": _LINE_COLUMNS,
    "corpus_lines": _LINE_COLUMNS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a file scan to the default parallelism if it has fewer than half that many partitions.

    The shuffle only pays off before expensive per-row work. Large inputs are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() < n_cores else df
