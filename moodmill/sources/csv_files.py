"""Readers for headerless CSV files with one record per line.

Fields are comma-separated and not trimmed, and an empty field is null. A field that starts with a
quote extends to the closing quote, or to the end of a truncated line; inside it, ``\\"`` is an
escaped quote. A line containing only spaces is not a record.

Spark's CSV reader validates only the columns that a query reads, infers the column count of an
untyped file from its first line, and misparses lines truncated right after a quote or a backslash.
The validating readers here therefore read lines as text and split them with a single regex.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

OK = "ok"
BLANK = "blank"

# A field's "verdict" metadata is the status for lines where it fails to parse; the default is "bad_<field name>".
TWEET_SCHEMA = StructType(
    [
        StructField("tweet_id", LongType()),
        StructField("user_id", LongType()),
        StructField("text", StringType()),
        StructField("geo_lat", LongType(), metadata={"verdict": "bad_geo"}),
        StructField("geo_long", LongType(), metadata={"verdict": "bad_geo"}),
        StructField("place_full_name", StringType()),
        StructField("place_id", LongType()),
    ]
)
CORPUS_COLUMNS = ("train_text", "train_sentiment")
# An untyped export has eight fields; its text is the fifth.
EXPORT_WIDTH = 8
EXPORT_TEXT_FIELD = 4

# Matches a comma and the following field. A quoted field is captured with its opening quote only.
_FIELD = r',("(?:[^"\\]++|\\"?+)*+|[^,]*+)[^,]*+'
_INTEGER = r"\A[+-]?[0-9]+\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the physical lines of the files under ``path`` into a ``line`` column."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def validate_lines(lines: DataFrame, schema: StructType = TWEET_SCHEMA) -> DataFrame:
    """Add each line's typed ``record`` and its ``verdict``: ``ok``, or the first validation failure."""
    raw_df = _with_raw_fields(lines, schema.names)
    typed_cols = [
        _cast_field(F.col("raw")[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    status = (
        F.when(_is_blank(), BLANK)
        .when(F.col("n_fields") < len(schema), "too_few_fields")
        .when(F.col("n_fields") > len(schema), "too_many_fields")
    )
    for field in schema:
        cast_failed = (
            F.col("raw")[field.name].isNotNull() & F.col("record")[field.name].isNull()
        )
        status = status.when(
            cast_failed, field.metadata.get("verdict", f"bad_{field.name}")
        )
    records = _with_pushdown_barrier(raw_df, "record", F.struct(*typed_cols))
    return records.select(
        *lines.columns, "record", status.otherwise(OK).alias("verdict")
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the typed records of the lines that passed `validate_lines`."""
    return validated_df.filter(F.col("verdict") == OK).select("record.*")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed `validate_lines`, unchanged. Blank lines are neither valid nor rejected."""
    return validated_df.filter(~F.col("verdict").isin(OK, BLANK)).select("line")


def read_tweets_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = TWEET_SCHEMA,
    strict: bool = False,
) -> DataFrame:
    """Read typed records and drop the malformed ones.

    By default a line is dropped only if a column read by the downstream query is malformed.
    With ``strict`` every field is validated, so the rows returned do not depend on column pruning.
    """
    if strict:
        return get_valid_records(validate_lines(read_lines(spark, path), schema))
    return spark.read.schema(schema).option("mode", "DROPMALFORMED").csv(path)


def read_tweet_texts(
    spark: SparkSession, path: str, schema: StructType = TWEET_SCHEMA
) -> DataFrame:
    """Read ``tweet_id`` and ``text`` from every line with a valid ID, even if other fields are malformed."""
    raw_df = _with_raw_fields(
        read_lines(spark, path), schema.names, wanted=("tweet_id", "text")
    )
    tweet_id = _cast_field(F.col("raw.tweet_id"), schema["tweet_id"].dataType)
    return raw_df.select(tweet_id.alias("tweet_id"), "raw.text").filter(
        F.col("tweet_id").isNotNull()
    )


def read_raw_csv(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read records with exactly ``width`` fields as string columns ``c0``, ``c1`` and so on."""
    raw_df = _with_raw_fields(
        read_lines(spark, path), [f"c{index}" for index in range(width)]
    )
    return raw_df.filter((F.col("n_fields") == width) & ~_is_blank()).select("raw.*")


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the two-field records of a labelled corpus. Labels are neither validated nor normalized."""
    return read_raw_csv(spark, path, len(CORPUS_COLUMNS)).toDF(*CORPUS_COLUMNS)


def _with_raw_fields(
    lines: DataFrame, field_names: Sequence[str], wanted: Sequence[str] | None = None
) -> DataFrame:
    """Add ``n_fields`` and ``raw``, a struct of the line's fields as strings, null where missing."""
    fields_df = _with_pushdown_barrier(
        lines,
        "fields",
        F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(_FIELD)),
    )
    raw_cols = [
        _unquote(F.get("fields", field_names.index(name))).alias(name)
        for name in wanted or field_names
    ]
    return _with_pushdown_barrier(fields_df, "raw", F.struct(*raw_cols)).withColumn(
        "n_fields", F.size("fields")
    )


def _with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator, so predicate pushdown does not duplicate ``value`` into filters on it."""
    return df.withColumn(name, F.explode(F.array(value)))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(F.substr(field, F.lit(2)), F.lit('\\"'), F.lit('"'))
    return (
        F.when(field.isin("", '"'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(field: Column, data_type: DataType) -> Column:
    converted = field.try_cast(data_type)
    return (
        F.when(field.rlike(_INTEGER), converted)
        if isinstance(data_type, IntegralType)
        else converted
    )


def _is_blank() -> Column:
    return F.trim("line") == ""
