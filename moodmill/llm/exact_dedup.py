"""Exact deduplication using a hash-bucketed content index with cuckoo filters.

Texts are duplicates if they are identical after removing ASCII whitespace. Texts are bucketed by digest.
Each bucket stores its content and a cuckoo filter of the indexed digests. A filter miss means the digest
is new; a hit is verified against the stored content; a filter that overflows is rebuilt at twice the size
from the stored digests.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodmill.llm.arrays import iter_text_chunks
from moodmill.llm.corpus import (
    compute_num_groups,
    semi_join_docs,
    salted_join,
    select_texts,
    with_text_hash,
)
from moodmill.llm.cuckoo import CuckooFilter
from moodmill.sources.scratch import stage_table

BUCKET_BYTES = 2 << 20

_WHITESPACE = b" \t\n\x0b\x0c\r"
_ENTRY_OVERHEAD_BYTES = 400
_COMBINER_BUFFER_BYTES = 16 << 20

# A bucket is stored as one row per indexed digest, plus one row containing only the serialized filter.
_STATE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "digest": pa.binary(),
        "content": pa.binary(),
        "keep_id": pa.int64(),
        "keep_chars": pa.int64(),
        "group_size": pa.int64(),
        "filter": pa.binary(),
    }
)


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Group exact duplicates and flag the row to keep in each group.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``text_hash``.

    The text with the most code points is kept, with ties broken by smallest id (nulls last). ``digest`` is
    the SHA-256 of the text with whitespace removed. Null, empty and blank texts form one group. Identical
    rows all count toward ``group_size``, and exactly one row per group is ``kept``. Texts are compared in
    full regardless of length, other columns are ignored, and empty input produces empty output.
    """
    row_digests = _materialize_row_digests(docs, id_col, text_col)
    total_bytes = (
        row_digests.agg(F.sum(F.col("n_bytes") + _ENTRY_OVERHEAD_BYTES)).first()[0] or 0
    )
    index = DigestIndex.empty(
        docs.sparkSession,
        compute_num_groups(docs.sparkSession, total_bytes, bucket_bytes),
    )
    joined = salted_join(
        row_digests, index.insert(docs, id_col, text_col).groups(), "digest", "doc_id"
    )
    longest_first = Window.partitionBy("digest", "doc_id").orderBy(
        F.desc("n_chars"), "text_hash"
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (
        F.row_number().over(longest_first) == 1
    )
    return joined.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest", "text_hash"
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` flags as kept, with all their columns."""
    return semi_join_docs(
        docs,
        find_exact_duplicates(docs, id_col, text_col).where("kept"),
        id_col,
        text_col,
        once=True,
    )


@dataclass(frozen=True)
class DigestIndex:
    """An incremental deduplication index. Updates are lazy and return a new index; call `save` to reuse one.

    A task holds one bucket in memory at a time, so choose ``buckets`` for the expected final corpus size.
    """

    state: DataFrame
    buckets: int

    @classmethod
    def empty(cls, spark: SparkSession, n_buckets: int) -> "DigestIndex":
        return cls(spark.createDataFrame(_STATE_SCHEMA.empty_table()), n_buckets)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        return cls(
            spark.read.parquet(f"{path}/state"),
            spark.read.parquet(f"{path}/layout").first().buckets,
        )

    def save(self, path: str) -> "DigestIndex":
        """Write the index to a new directory and return the reloaded index."""
        spark = self.state.sparkSession
        self.state.write.parquet(f"{path}/state")
        spark.range(1).select(F.lit(self.buckets).alias("buckets")).write.parquet(
            f"{path}/layout"
        )
        return self.load(spark, path)

    def groups(self) -> DataFrame:
        """Return each indexed ``digest`` with its current canonical id (``keep_id``) and row count (``group_size``)."""
        return self.state.where(F.col("digest").isNotNull()).select(
            "digest", "keep_id", "group_size"
        )

    def insert(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> "DigestIndex":
        """Return a new index with these documents added."""
        return DigestIndex(
            _update_bucket_state(
                self.state, self._entries(docs, id_col, text_col), _Bucket.insert
            ),
            self.buckets,
        )

    def delete(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> "DigestIndex":
        """Return a new index without these texts, however often they were inserted. Unindexed texts are ignored."""
        return DigestIndex(
            _update_bucket_state(
                self.state, self._entries(docs, id_col, text_col), _Bucket.delete
            ),
            self.buckets,
        )

    def lookup(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return one row per input row: ``doc_id``, ``known`` (its text is indexed), ``keep_id`` and ``text_hash``.

        Only filter hits are compared against the stored content.
        """
        filters = self.state.where(F.col("filter").isNotNull())
        hits = _update_bucket_state(
            filters, self._entries(docs, id_col, text_col), _Bucket.probe
        ).select("digest", "content")
        matches = self.state.join(hits, ["digest", "content"], "left_semi").select(
            "digest", "keep_id", "group_size"
        )
        joined = salted_join(
            _materialize_row_digests(docs, id_col, text_col),
            matches,
            "digest",
            "doc_id",
            "left",
        )
        return joined.select(
            "doc_id",
            F.col("group_size").isNotNull().alias("known"),
            "keep_id",
            "text_hash",
        )

    def _entries(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Convert documents to index entries, combining duplicates map-side to limit bucket skew."""
        n_buckets = self.buckets

        def combine_duplicates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches, _COMBINER_BUFFER_BYTES):
                combiner = _Bucket()
                for doc_id, text in zip(
                    chunk["doc_id"].to_pylist(), chunk["text"].to_pylist()
                ):
                    combiner.insert(_build_entry(doc_id, text, n_buckets))
                yield pa.RecordBatch.from_pylist(
                    list(combiner.entries.values()), _STATE_SCHEMA
                )

        return select_texts(docs, id_col, text_col).mapInArrow(
            combine_duplicates, from_arrow_schema(_STATE_SCHEMA)
        )


class _Bucket:
    """A cuckoo filter and its index entries, keyed by digest."""

    def __init__(self):
        self.filter = CuckooFilter()
        self.entries: dict[bytes, dict] = {}

    def restore(self, row: dict) -> None:
        if row["filter"] is None:
            self.entries[row["digest"]] = row
        else:
            self.filter = CuckooFilter.from_bytes(row["filter"])

    def probe(self, entry: dict) -> None:
        """Store the entry only if its digest is a filter hit."""
        if entry["digest"] in self.filter:
            self.entries[entry["digest"]] = entry

    def insert(self, entry: dict) -> None:
        existing = self._verified_hit(entry)
        if existing is None:
            self.entries[entry["digest"]] = entry
            if not self.filter.add(entry["digest"]):
                self.filter = CuckooFilter.holding(self.entries, 2 * self.filter.nests)
        else:
            canonical = min(
                existing,
                entry,
                key=lambda row: (
                    -row["keep_chars"],
                    row["keep_id"] is None,
                    row["keep_id"] or 0,
                ),
            )
            self.entries[entry["digest"]] = canonical | {
                "group_size": existing["group_size"] + entry["group_size"]
            }

    def delete(self, entry: dict) -> None:
        if self._verified_hit(entry) is not None:
            self.filter.remove(entry["digest"])
            del self.entries[entry["digest"]]

    def to_batch(self, bucket_id: int) -> pa.RecordBatch:
        rows = [
            *self.entries.values(),
            {"bucket": bucket_id, "filter": self.filter.to_bytes()},
        ]
        return pa.RecordBatch.from_pylist(rows, _STATE_SCHEMA)

    def _verified_hit(self, entry: dict) -> dict | None:
        if entry["digest"] not in self.filter:
            return None
        existing = self.entries.get(entry["digest"])
        if existing is not None and existing["content"] != entry["content"]:
            raise ValueError(
                f"the index is damaged: digest {entry['digest'].hex()} is stored with other content"
            )
        return existing


def _build_entry(doc_id: int | None, text: bytes, n_buckets: int) -> dict:
    content = text.translate(None, _WHITESPACE)
    digest = hashlib.sha256(content).digest()
    return {
        "bucket": int.from_bytes(digest[:8], "big") % n_buckets,
        "digest": digest,
        "content": content,
        "keep_id": doc_id,
        "keep_chars": _count_code_points(text),
        "group_size": 1,
    }


def _count_code_points(text: bytes) -> int:
    return len(text.decode(errors="replace"))


def _materialize_row_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Materialize each row's digest, character count and byte count, without its text."""

    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            texts = chunk["text"].to_pylist()
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "digest": [
                        hashlib.sha256(text.translate(None, _WHITESPACE)).digest()
                        for text in texts
                    ],
                    "n_chars": list(map(_count_code_points, texts)),
                    "n_bytes": list(map(len, texts)),
                }
            )

    schema = "doc_id long, text_hash long, digest binary, n_chars long, n_bytes long"
    return stage_table(
        with_text_hash(select_texts(docs, id_col, text_col)).mapInArrow(
            compute_digests, schema
        )
    )


def _update_bucket_state(
    state: DataFrame, entries: DataFrame, update_fn: Callable[[_Bucket, dict], None]
) -> DataFrame:
    """Restore each bucket, apply ``update_fn`` to each of its incoming entries, and return the new state.

    Rows are streamed, so a task holds only one bucket's distinct texts in memory, regardless of the duplicate count.
    """

    def update_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for bucket_id, bucket_rows in groupby(rows, itemgetter("bucket")):
            bucket = _Bucket()
            for row in bucket_rows:
                (update_fn if row.pop("is_new") else _Bucket.restore)(bucket, row)
            yield bucket.to_batch(bucket_id)

    combined = state.withColumn("is_new", F.lit(False)).unionByName(
        entries.withColumn("is_new", F.lit(True))
    )
    sorted_rows = combined.repartition("bucket").sortWithinPartitions(
        "bucket", "is_new"
    )
    return sorted_rows.mapInArrow(update_buckets, from_arrow_schema(_STATE_SCHEMA))
