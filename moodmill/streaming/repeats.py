"""Map-side deduplication for streams with an unbounded number of duplicates per row."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def drop_local_duplicates(stream: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow record batch, without a shuffle or state.

    Apply this before a streaming ``distinct``, which, unlike the batch operator, has no map-side
    aggregation. Otherwise every duplicate of a hot key is shuffled to the one task that owns its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)
