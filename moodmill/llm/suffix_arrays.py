"""Remove long duplicate byte substrings using size-tiered suffix arrays.

1. Each window of ``length`` bytes selects a content-defined anchor: the start of its minimizer (the substring with
   the smallest hash). Identical windows select the same anchor, so only the suffixes at anchors need to be indexed,
   each with its left context.
2. A corpus-wide count filters out anchors whose minimizer occurs only once. The rest are sharded by minimizer.
3. Each shard processes its suffixes in batches. A batch is sorted into a suffix array and merge-scanned against the
   existing levels for long matches. It then becomes a new level, and levels of equal size are merged.
4. The matches are sent back to their source blocks, where they are removed from the texts.

An anchor in a passage shared by many texts is a hot key that would overload its shard. Its windows go into a second
index as 128-bit digests instead, which spreads them across all shards and finds the same matches.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from moodmill.llm.arrays import (
    slice_by_size,
    byte_lengths,
    interval_mask,
    hash_all,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    find_true_runs,
    rolling_hashes,
    rolling_min,
)
from moodmill.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    Block,
    RecordCodec,
    TextBlocks,
    exchange_messages,
    numpy_columns,
)
from moodmill.llm.corpus import compute_num_groups

_BYTE_SYMBOLS = hash_all([bytes([byte]) for byte in range(256)])
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_DIGEST_BYTES = 16
_DIGEST_BATCH_SIZE = 400_000
_WINDOW_BATCH_SIZE = 500_000

# ``context`` holds consecutive windows starting at block offset ``start``; ``lead`` is their anchor's offset in it.
_SUFFIX_CODEC = RecordCodec(0, "context", start=np.int64, lead=np.int32)
_DIGEST_CODEC = RecordCodec(1, "context", start=np.int64, lead=np.int32)
_SPAN_CODEC = RecordCodec(2, start=np.int64, stop=np.int64)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    batch_bytes: int = 512 << 10,
    crowd: int = 1000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets (start
    inclusive, stop exclusive) and the ``kept`` bytes, which may not be valid UTF-8. All occurrences are removed,
    including overlapping ones and those within a single text; matches never cross text boundaries. Null texts are
    treated as empty, and long texts are searched in full. Each row is a separate text, so duplicate rows match each
    other and ids may be duplicated or null. Other columns are ignored, and empty input produces empty output.

    ``block_bytes``, ``batch_bytes`` and ``crowd`` (the maximum occurrences of one anchor sent to a single shard)
    limit per-task memory and do not affect the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    prefix_length = max(length // 3, 1)
    blocks = TextBlocks(docs, id_col, text_col, block_bytes)
    num_shards = compute_num_groups(docs.sparkSession, blocks.n_bytes, 2 * block_bytes)

    def find_duplicate_spans(shard_id: int, messages: pa.Table) -> pa.Table:
        spans = [
            np.column_stack(
                numpy_columns(_SPAN_CODEC.unpack(messages), "sender", "start", "stop")
            )
        ]
        for codec, index in (
            (_SUFFIX_CODEC, TieredSuffixIndex(length, prefix_length)),
            (_DIGEST_CODEC, TieredSuffixIndex(_DIGEST_BYTES)),
        ):
            suffixes, batch_size = codec.unpack(messages), max(
                batch_bytes // index.length, 1
            )
            for offset in range(0, len(suffixes), batch_size):
                spans += [
                    runs + (0, 0, length - 1)
                    for runs in index.add(suffixes[offset : offset + batch_size])
                ]
        block_ids, starts, stops = np.concatenate(spans).T
        return _SPAN_CODEC.pack(shard_id, block_ids, start=starts, stop=stops)

    suffix_messages = blocks.with_counts(
        lambda block: _Anchors(block, length, prefix_length),
        lambda anchors, counts: pa.concat_tables(
            anchors.parcels(counts, crowd, num_shards)
        ),
        MESSAGE_SCHEMA,
        bytes_per_fingerprint=(length - prefix_length + 2) / 2,
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    return blocks.receive(
        exchange_messages(suffix_messages, find_duplicate_spans),
        lambda block, messages: _remove_spans(block, messages, length),
        schema,
    )


class TieredSuffixIndex:
    """Suffix arrays of 1, 2, 4, ... batches, at most one of each size, over suffixes truncated to ``length`` bytes.

    Two suffixes can belong to identical windows only if they share their first ``prefix_length`` bytes.
    """

    def __init__(self, length: int, prefix_length: int | None = None):
        self.length = length
        self.levels: list[tuple[int, np.ndarray]] = []
        self._head = prefix_length or length
        self._reach = length - self._head
        numeric_fields = [
            ("block", np.int32),
            ("anchor", np.int64),
            ("lead", np.int32),
            ("windows", np.int32),
        ]
        self._dtype = np.dtype(
            [
                ("suffix", f"S{length}"),
                ("before", f"S{max(self._reach, 1)}"),
                *numeric_fields,
            ]
        )

    def add(self, contexts: pa.Table) -> list[np.ndarray]:
        """Index a batch and return the runs of duplicate window starts found, as (block, start, stop) rows."""
        batch = self._suffix_array(contexts)
        prefixes = self._heads(batch)
        candidates = reduce(
            _merge_suffix_arrays,
            (self._scan(level, prefixes) for _, level in self.levels),
            batch,
        )
        num_batches = 1
        while self.levels and self.levels[-1][0] == num_batches:
            batch = _merge_suffix_arrays(self.levels.pop()[1], batch)
            num_batches = 2 * num_batches
        self.levels.append((num_batches, batch))
        return list(self._long_matches(candidates))

    def _suffix_array(self, contexts: pa.Table) -> np.ndarray:
        block_ids, starts, anchor_offsets = numpy_columns(
            contexts, "sender", "start", "lead"
        )
        anchored_texts = list(
            zip(contexts["context"].to_pylist(), anchor_offsets.tolist())
        )
        rows = np.empty(len(anchored_texts), self._dtype)
        rows["suffix"] = [text[offset:] for text, offset in anchored_texts]
        rows["before"] = [text[:offset][::-1] for text, offset in anchored_texts]
        rows["block"], rows["anchor"], rows["lead"] = (
            block_ids,
            starts + anchor_offsets,
            anchor_offsets,
        )
        rows["windows"] = byte_lengths(contexts["context"]) - self.length + 1
        return rows[np.argsort(rows["suffix"])]

    def _heads(self, rows: np.ndarray) -> np.ndarray:
        return rows["suffix"].astype(f"S{self._head}")

    def _scan(self, level: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """Return the suffixes in a level that start with one of the sorted ``prefixes``."""
        level_prefixes = self._heads(level)
        return level[
            interval_mask(
                level_prefixes.searchsorted(prefixes),
                level_prefixes.searchsorted(prefixes, "right"),
                len(level),
            )
        ]

    def _long_matches(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        group_starts = find_run_starts(self._heads(rows))
        group_sizes = np.diff(group_starts, append=len(rows))
        group_starts = group_starts[group_sizes > 1]
        group_sizes = group_sizes[group_sizes > 1]
        for batch_slice in slice_by_size(
            group_sizes * (self._reach + 1), _WINDOW_BATCH_SIZE
        ):
            yield self._repeated_windows(
                rows[concat_ranges(group_starts[batch_slice], group_sizes[batch_slice])]
            )

    def _repeated_windows(self, rows: np.ndarray) -> np.ndarray:
        """Find duplicate windows among sorted suffixes without comparing all pairs.

        A window that starts ``k`` bytes before its anchor is keyed by two intervals: the range of reversed left
        contexts that share those ``k`` bytes, and the range of suffixes that share its remaining bytes.
        """
        left_lengths = np.arange(self._reach, -1, -1)
        context_order = np.argsort(rows["before"])
        right_ranks = np.cumsum(
            _common_prefix_lengths(rows["suffix"])[:, None]
            < self.length - left_lengths,
            axis=0,
        )
        left_ranks = np.empty_like(right_ranks)
        left_ranks[context_order] = np.cumsum(
            _common_prefix_lengths(rows["before"][context_order])[:, None]
            < left_lengths,
            axis=0,
        )
        window_offsets = rows["lead"][:, None] - left_lengths
        is_valid = (window_offsets >= 0) & (window_offsets < rows["windows"][:, None])
        window_keys = (
            (right_ranks * (len(rows) + 1) + left_ranks) * len(left_lengths)
            + left_lengths
        )[is_valid]
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        # The padding column prevents a run from continuing into the next row.
        is_duplicate = np.zeros((len(rows), len(left_lengths) + 1), bool)
        is_duplicate[:, :-1][is_valid] = counts[inverse] > 1
        row, column = np.divmod(
            find_true_runs(is_duplicate.ravel()), len(left_lengths) + 1
        )
        return np.column_stack(
            (rows["block"][row[:, 0]], rows["anchor"][row] - self._reach + column)
        )


def _merge_suffix_arrays(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.insert(first, first["suffix"].searchsorted(second["suffix"]), second)


def _common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each fixed-width string and its predecessor."""
    byte_matrix = np.ascontiguousarray(strings).view(np.uint8).reshape(len(strings), -1)
    mismatches = byte_matrix[1:] != byte_matrix[:-1]
    return np.concatenate(
        (
            [0],
            np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), byte_matrix.shape[1]
            ),
        )
    )


class _Anchors:
    """A block's anchors, each with the run of windows that selected it. Later copies of a text are skipped."""

    def __init__(self, block: Block, length: int, prefix_length: int):
        texts = block.texts.to_pylist()
        self._number = block.number
        self._length = length
        self._bytes = b"".join(texts)
        anchor_arrays = [np.empty((4, 0), np.int64)]
        for text, offset, is_later_copy in zip(
            texts, sizes_to_offsets(byte_lengths(block.texts)), block.later_copy
        ):
            if len(text) >= length and not is_later_copy:
                hashes = rolling_hashes(
                    _BYTE_SYMBOLS[np.frombuffer(text, np.uint8)], prefix_length
                )
                sort_keys = hashes & ~_POSITION_MASK | np.arange(
                    len(hashes), dtype=np.uint64
                )
                minimizers = rolling_min(sort_keys, length - prefix_length + 1)
                starts = find_run_starts(minimizers)
                anchors = (minimizers[starts] & _POSITION_MASK).view(np.int64)
                window_counts = np.diff(starts, append=len(minimizers))
                anchor_arrays.append(
                    np.array(
                        [
                            offset + starts,
                            anchors - starts,
                            window_counts,
                            hashes[anchors].view(np.int64),
                        ]
                    )
                )
        self._starts, self._leads, self._windows, fingerprints = np.concatenate(
            anchor_arrays, axis=1
        )
        self.fingerprints = fingerprints.view(np.uint64)

    def parcels(
        self, counts: np.ndarray, crowd: int, num_shards: int
    ) -> Iterator[pa.Table]:
        use_suffix_index = (counts > 1) & (counts <= crowd)
        starts = self._starts[use_suffix_index]
        stops = starts + self._windows[use_suffix_index] + self._length - 1
        contexts = [
            self._bytes[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        shard_ids = self.fingerprints[use_suffix_index] % np.uint64(num_shards)
        yield _SUFFIX_CODEC.pack(
            self._number,
            shard_ids,
            start=starts,
            lead=self._leads[use_suffix_index],
            context=contexts,
        )

        starts, window_counts = (
            self._starts[counts > crowd],
            self._windows[counts > crowd],
        )
        for batch_slice in slice_by_size(window_counts, _DIGEST_BATCH_SIZE):
            yield from self._digest_parcels(
                concat_ranges(starts[batch_slice], window_counts[batch_slice]),
                num_shards,
            )

    def _digest_parcels(
        self, starts: np.ndarray, num_shards: int
    ) -> Iterator[pa.Table]:
        """Emit one digest per distinct window. Duplicates within the block are reported directly as spans."""
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(self._bytes[start : start + self._length])
                for start in starts.tolist()
            ]
        )
        unique_digests, first_indices, inverse, counts = np.unique(
            np.frombuffer(digests, f"V{_DIGEST_BYTES}"), True, True, True
        )
        shard_ids = unique_digests.view(np.uint64)[::2] % np.uint64(num_shards)
        anchor_offsets = np.zeros(len(first_indices), np.int32)
        yield _DIGEST_CODEC.pack(
            self._number,
            shard_ids,
            start=starts[first_indices],
            lead=anchor_offsets,
            context=unique_digests.tolist(),
        )
        duplicate_starts = starts[counts[inverse] > 1]
        spans = find_true_runs(
            interval_mask(
                duplicate_starts, duplicate_starts + self._length, len(self._bytes)
            )
        )
        yield _SPAN_CODEC.pack(
            self._number,
            np.full(len(spans), self._number % num_shards),
            start=spans[:, 0],
            stop=spans[:, 1],
        )


def _remove_spans(block: Block, messages: pa.Table, length: int) -> pa.Table:
    sizes = byte_lengths(block.texts)
    offsets = sizes_to_offsets(sizes)
    removal_mask = interval_mask(
        *numpy_columns(_SPAN_CODEC.unpack(messages), "start", "stop"), offsets[-1]
    )
    removal_mask |= np.repeat(block.copied & (sizes >= length), sizes)
    spans, kept_bytes = [], []
    for text, offset in zip(block.texts.to_pylist(), offsets):
        text_mask = removal_mask[offset : offset + len(text)]
        spans.append(
            [
                {"start": start, "stop": stop}
                for start, stop in find_true_runs(text_mask).tolist()
            ]
            if text_mask.any()
            else []
        )
        kept_bytes.append(
            np.frombuffer(text, np.uint8)[~text_mask].tobytes() if spans[-1] else text
        )
    span_lists = pa.array(
        spans, pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    )
    return pa.table(
        {
            "doc_id": block.ids,
            "n_bytes": sizes,
            "spans": span_lists,
            "kept": pa.array(kept_bytes, pa.binary()),
        }
    )
