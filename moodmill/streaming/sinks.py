"""Write streams to stored tables, and run the writers as a scheduled job.

Writes are idempotent: a table commits each batch ID once, so retrying a batch after a failure is safe.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from moodmill.sources.stored_tables import AppendTable, KeyedTable, StoredTable


def append_to(stream: DataFrame, table: AppendTable) -> DataStreamWriter:
    """Return a writer that appends each micro-batch to the table."""
    return batch_writer(stream, table, table.append)


def upsert_into(agg_stream: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts the groups updated by each micro-batch."""
    return batch_writer(agg_stream, table, table.upsert).outputMode("update")


def batch_writer(
    stream: DataFrame, table: StoredTable, write_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``write_fn(batch_df, batch_id)`` for each batch not yet committed to the table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # Force evaluation, because Spark commits a batch's state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_fn(batch_df, batch_id)

    return stream.writeStream.option(
        "checkpointLocation", table.checkpoint
    ).foreachBatch(process_batch)


def run_available_now(*writers: DataStreamWriter) -> None:
    """Process all available input, then stop. If one query fails, the others are stopped."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
