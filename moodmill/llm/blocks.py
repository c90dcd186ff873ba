"""Partition a corpus into blocks of a few megabytes, and exchange small records between tasks.

Duplicate detection makes several passes over the texts and shuffles up to one record per word between passes. The
texts are shuffled into blocks once, and Spark reuses that shuffle for each pass. Row order within a block is
deterministic, so a record can reference a text by block and offset, and offsets are stable across task retries.
Records with the same destination are batched into one Spark row, a message. Messages hold fewer records as the corpus
grows, so each must cost no more than a plain row: it has no header, and Python touches only those worth compressing.
"""

from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.arrays import (
    byte_lengths,
    split_bytes,
    concat_bytes,
    mix_hashes,
    sizes_to_offsets,
    find_run_starts,
)
from moodmill.llm.corpus import (
    compute_num_groups,
    salted_join,
    select_texts,
    with_text_hash,
)
from moodmill.sources.scratch import stage_table

BLOCK_BYTES = 4 << 20
MESSAGE_SCHEMA = "receiver int, sender int, kind tinyint, compressed boolean, numbers binary, strings binary"
MAX_ID = np.iinfo(np.int64).max

_MIN_COMPRESSION_BYTES = 256
_ROW_OVERHEAD_BYTES = 64
_FINGERPRINTS_PER_SHARD = 1_000_000


class RecordCodec:
    """Serialises one record type to and from messages. Types in the same exchange need distinct ``kind`` values.

    ``numbers`` maps numeric fields to NumPy types. ``string`` optionally names a variable-length binary field.
    """

    def __init__(self, kind: int, string: str | None = None, **numbers: type):
        self._kind = kind
        self._string = string
        self._numbers = list(numbers)
        self._dtype = np.dtype(
            [*numbers.items(), *([("length", np.int32)] if string else [])]
        )

    def pack(self, sender: int, receivers: np.ndarray, **columns) -> pa.Table:
        """Pack records into one message per receiver, preserving their order."""
        order = np.argsort(receivers, kind="stable")
        bounds = np.append(find_run_starts(receivers[order]), len(order))
        records = np.empty(len(order), self._dtype)
        for name in self._numbers:
            records[name] = columns[name][order]
        strings = split_bytes(b"", np.zeros_like(bounds))
        if self._string:
            sorted_strings = pa.array(columns[self._string], pa.binary()).take(order)
            records["length"] = byte_lengths(sorted_strings)
            strings = split_bytes(
                concat_bytes(sorted_strings),
                sizes_to_offsets(records["length"])[bounds],
            )
        numbers = split_bytes(records.tobytes(), bounds * records.itemsize)

        should_compress = pa.array(
            byte_lengths(numbers) + byte_lengths(strings) >= _MIN_COMPRESSION_BYTES
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.table(
            {
                "receiver": receivers[order[bounds[:-1]]].astype(np.int32),
                "sender": np.full(len(should_compress), sender, np.int32),
                "kind": np.full(len(should_compress), self._kind, np.int8),
                "compressed": should_compress,
                "numbers": _recode_masked(numbers, should_compress, compress),
                "strings": (
                    _recode_masked(strings, should_compress, compress)
                    if self._string
                    else strings
                ),
            }
        )

    def unpack(self, parcels: pa.Table) -> pa.Table:
        """Unpack the records of this kind, adding a ``sender`` column and sorting by it."""
        messages = parcels.filter(pc.equal(parcels["kind"], self._kind)).sort_by(
            "sender"
        )
        is_compressed = messages["compressed"].combine_chunks()
        decompress = zstandard.ZstdDecompressor().decompress
        numbers = _recode_masked(
            messages["numbers"].combine_chunks(), is_compressed, decompress
        )
        records = np.frombuffer(concat_bytes(numbers), self._dtype)
        columns = {name: records[name].copy() for name in self._numbers}
        if self._string:
            strings = _recode_masked(
                messages["strings"].combine_chunks(), is_compressed, decompress
            )
            columns[self._string] = split_bytes(
                concat_bytes(strings), sizes_to_offsets(records["length"])
            )
        senders = np.repeat(
            messages["sender"].to_numpy(), byte_lengths(numbers) // records.itemsize
        )
        return pa.table(columns | {"sender": senders})


def _recode_masked(
    payloads: pa.Array, mask: pa.Array, recode: Callable[[bytes], bytes]
) -> pa.Array:
    return pc.replace_with_mask(
        payloads,
        mask,
        pa.array(map(recode, payloads.filter(mask).to_pylist()), payloads.type),
    )


def numpy_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def exchange_messages(
    parcels: DataFrame, handler: Callable[[int, pa.Table], pa.Table]
) -> DataFrame:
    """Group messages by receiver, apply ``handler`` to each group, and return the messages it produces."""
    return parcels.groupBy("receiver").applyInArrow(
        lambda key, group: handler(key[0].as_py(), group), MESSAGE_SCHEMA
    )


class Block:
    """One block's rows inside a task.

    ``order`` is each row's id as a sort key, with nulls last. ``copied`` flags rows whose text has an exact duplicate,
    and ``later_copy`` flags those that have a duplicate with a smaller id.
    """

    def __init__(self, number: int, rows: pa.Table):
        duplicate_markers = rows.filter(rows["text"].is_null()).to_pylist()
        later_copy_by_key = {
            (row["doc_id"], row["text_hash"]): row["later_copy"]
            for row in duplicate_markers
        }
        rows = rows.filter(rows["text"].is_valid()).sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.number = number
        self.ids, self.text_hashes, self.texts = (
            rows[c].combine_chunks() for c in ("doc_id", "text_hash", "text")
        )
        self.order = self.ids.fill_null(MAX_ID).to_numpy()
        keys = list(zip(self.ids.to_pylist(), self.text_hashes.to_pylist()))
        self.copied = np.array([key in later_copy_by_key for key in keys], bool)
        self.later_copy = np.array(
            [later_copy_by_key.get(key, False) for key in keys], bool
        )


class FingerprintedBlock(Protocol):
    fingerprints: np.ndarray


Parsed = TypeVar("Parsed", bound=FingerprintedBlock)


class TextBlocks:
    """A corpus hash-partitioned into blocks by id and text, so that duplicates are spread across blocks.

    ``docs`` is read more than once and must be deterministic.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_col: str,
        text_col: str,
        block_bytes: int = BLOCK_BYTES,
    ):
        texts = with_text_hash(select_texts(docs, id_col, text_col))
        digest = F.unhex(F.sha2("text", 256))
        size = F.length("text") + _ROW_OVERHEAD_BYTES
        metadata = stage_table(
            texts.select(
                "doc_id", "text_hash", digest.alias("digest"), size.alias("size")
            )
        )
        self.n_bytes = metadata.agg(F.sum("size")).first()[0] or 0

        groups = metadata.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
        later_copy = ~F.col("doc_id").eqNullSafe(F.col("first_id"))
        duplicates = salted_join(
            metadata, groups.filter(F.col("copies") > 1), "digest", "doc_id"
        )
        duplicate_markers = stage_table(
            duplicates.select("doc_id", "text_hash", later_copy.alias("later_copy"))
        )

        self._spark = docs.sparkSession
        block_id = F.pmod(
            F.xxhash64("doc_id", "text_hash"),
            F.lit(compute_num_groups(self._spark, self.n_bytes, block_bytes)),
        )
        self._rows = texts.unionByName(
            duplicate_markers, allowMissingColumns=True
        ).withColumn("block", block_id.cast("int"))

    def receive(
        self,
        parcels: DataFrame,
        handler: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``handler`` to each block and the messages sent to it."""
        cogrouped = self._grouped().cogroup(parcels.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda key, rows, messages: handler(Block(key[0].as_py(), rows), messages),
            schema,
        )

    def with_counts(
        self,
        parse: Callable[[Block], Parsed],
        handler: Callable[[Parsed, np.ndarray], pa.Table],
        schema: str,
        bytes_per_fingerprint: float,
    ) -> DataFrame:
        """Apply ``handler`` to each parsed block and the corpus-wide counts of its fingerprints.

        Blocks pre-aggregate their counts and send only the shard and 32 bits of each fingerprint. Collisions inflate
        about one count in 4,000, by the same amount in every block. Counts are never underestimated.
        """
        num_shards = compute_num_groups(
            self._spark, self.n_bytes / bytes_per_fingerprint, _FINGERPRINTS_PER_SHARD
        )

        def send_local_counts(key, rows):
            block_id = key[0].as_py()
            keys, counts = np.unique(
                _build_shard_keys(
                    parse(Block(block_id, rows)).fingerprints, num_shards
                ),
                return_counts=True,
            )
            return _COUNT_CODEC.pack(
                block_id,
                keys >> 32,
                key=keys.astype(np.uint32),
                count=counts.astype(np.uint32),
            )

        def apply_global_counts(block: Block, replies: pa.Table) -> pa.Table:
            parsed = parse(block)
            key_indices = np.unique(
                _build_shard_keys(parsed.fingerprints, num_shards), return_inverse=True
            )[1]
            return handler(
                parsed, _TOTAL_CODEC.unpack(replies)["total"].to_numpy()[key_indices]
            )

        return self.receive(
            exchange_messages(
                self._grouped().applyInArrow(send_local_counts, MESSAGE_SCHEMA), _add_up
            ),
            apply_global_counts,
            schema,
        )

    def _grouped(self):
        # Assign fresh column ids, or Spark cannot cogroup a DataFrame with one derived from it.
        return self._rows.toDF(*self._rows.columns).groupBy("block")


_COUNT_CODEC = RecordCodec(0, key=np.uint32, count=np.uint32)
_TOTAL_CODEC = RecordCodec(0, total=np.uint32)


def _build_shard_keys(fingerprints: np.ndarray, num_shards: int) -> np.ndarray:
    """Return a key per fingerprint, with its shard in the high bits and a 32-bit hash in the low bits."""
    return (mix_hashes(fingerprints) % np.uint64(num_shards << 32)).view(np.int64)


def _add_up(shard: int, parcels: pa.Table) -> pa.Table:
    """Reply to each partial count with its key's total. Replies keep request order, so they can omit the keys."""
    block_ids, keys, counts = numpy_columns(
        _COUNT_CODEC.unpack(parcels), "sender", "key", "count"
    )
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.minimum(np.bincount(key_indices, counts), np.iinfo(np.uint32).max)
    return _TOTAL_CODEC.pack(
        shard, block_ids, total=totals[key_indices].astype(np.uint32)
    )
