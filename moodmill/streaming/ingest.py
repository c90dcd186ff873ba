"""Ingest dump files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from moodmill.functions.keywords import DEFAULT_KEYWORDS, Keywords, contains
from moodmill.sources.csv_files import BLANK, OK, validate_lines, get_valid_records
from moodmill.sources.stored_tables import AppendTable
from moodmill.streaming.sinks import batch_writer


def load_files(
    lines: DataFrame,
    tweets: AppendTable,
    counts: AppendTable,
    keywords: Keywords = DEFAULT_KEYWORDS,
) -> DataStreamWriter:
    """Append records matching the tweet schema to ``tweets``, and each batch's per-file counts to ``counts``.

    Counts are aggregated on read, so the stream keeps no state for processed files.
    """
    is_valid = F.col("verdict") == OK
    agg_exprs = [
        F.count_if(is_valid).alias("kept"),
        F.count_if(~is_valid).alias("dropped"),
    ] + [
        F.count_if(is_valid & contains("record.text", keyword)).alias(f"{name}_matches")
        for name, keyword in keywords.branches.items()
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tweets.append(get_valid_records(batch_df), batch_id)
        counts.append(batch_df.groupBy("file_name").agg(*agg_exprs), batch_id)

    # Counts are written last, so a batch committed to `counts` is present in both tables.
    return batch_writer(
        validate_lines(lines).filter(F.col("verdict") != BLANK).drop("line"),
        counts,
        write_batch,
    )


def file_counts(counts: AppendTable) -> DataFrame:
    """Return cumulative counts of kept, dropped and keyword-matching lines per file."""
    batch_counts = counts.read()
    totals = [
        F.sum(name).alias(name) for name in batch_counts.columns if name != "file_name"
    ]
    return batch_counts.groupBy("file_name").agg(*totals)
