"""Load a CSV tweet dump into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.sources.csv_files import (
    OK,
    TWEET_SCHEMA,
    validate_lines,
    get_valid_records,
    read_lines,
    get_rejected_lines,
)
from moodmill.sources.files import require_paths_absent
from moodmill.sources.line_archive import write_lines
from moodmill.sources.scratch import stage_table


def load_dump(
    spark: SparkSession,
    dump_path: str,
    table_path: str,
    quarantine_path: str,
    schema: StructType = TWEET_SCHEMA,
) -> DataFrame:
    """Write records matching the schema to a Parquet table and return it. Quarantine rejected lines as text."""
    require_paths_absent(spark, table_path, quarantine_path)
    validated = validate_lines(read_lines(spark, dump_path), schema)
    # Parse once and stage either the record or the raw line, so each output reads only the column it needs.
    is_valid = F.col("verdict") == OK
    staged_cols = {
        "record": F.when(is_valid, validated.record),
        "line": F.when(~is_valid, validated.line),
    }
    validated = stage_table(validated.withColumns(staged_cols))
    records = get_valid_records(validated)
    records.write.parquet(table_path)
    write_lines(get_rejected_lines(validated), quarantine_path)
    return spark.read.schema(records.schema).parquet(table_path)
