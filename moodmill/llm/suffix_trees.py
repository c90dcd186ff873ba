"""Remove word sequences that occur in an earlier document, using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine, but the subtree under a prefix can be built from only the
suffixes that start with that prefix (Mansour, Allam, Skiadopoulos and Kalnis, VLDB 2011).

1. Each suffix's prefix is extended word by word until few enough suffixes share it. Prefixes are hash-partitioned
   into groups that fit in a task's memory.
2. A corpus-wide anchor count filters out suffixes that cannot be duplicates; they would be shallow leaves.
3. Each group's subtrees are built top-down to a depth equal to the window length. An internal node at that depth
   is a repeated window, and its leaves are the occurrences.
4. Occurrences after a node's earliest document are sent back to their source blocks and merged into maximal repeats.

Each block first builds a tree of its own suffixes and shuffles only each node's earliest leaves, so that a passage
found in most documents does not skew its group.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.arrays import (
    EncodedWords,
    interval_mask,
    hash_all,
    mix_hashes,
    sizes_to_offsets,
    find_segment_indices,
    find_run_starts,
    split_words,
    iter_text_chunks,
    rolling_hashes,
    rolling_min,
    valid_window_starts,
)
from moodmill.llm.bit_filter import BitFilter
from moodmill.llm.blocks import (
    BLOCK_BYTES,
    MAX_ID,
    MESSAGE_SCHEMA,
    Block,
    RecordCodec,
    TextBlocks,
    exchange_messages,
    numpy_columns,
)
from moodmill.llm.corpus import compute_num_groups, select_texts

_BYTES_PER_WORD = 6
_SAMPLES_PER_GROUP = 64
_MIN_FREQUENT_SAMPLES = 16

# ``start`` is a word offset in the source block; ``order`` is the id of the document at that offset.
_SUFFIX_CODEC = RecordCodec(0, "words", start=np.int32, order=np.int64)
_REPEAT_CODEC = RecordCodec(1, start=np.int32)


def remove_repeated_words(
    docs: DataFrame,
    window: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    group_suffixes: int = 400_000,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal ``repeats`` as word offsets
    (start inclusive, stop exclusive) and ``kept_text``, the remaining words joined by single spaces. Words are
    split on ASCII whitespace and compared byte for byte. Null and blank texts have no words; long texts are searched
    in full. Repeats within one text or between rows with the same id are kept, and null ids sort last. Other
    columns are ignored, and empty input produces empty output.

    ``block_bytes`` and ``group_suffixes`` limit per-task memory and do not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    blocks = TextBlocks(docs, id_col, text_col, block_bytes)
    num_groups = compute_num_groups(
        docs.sparkSession, blocks.n_bytes / _BYTES_PER_WORD, group_suffixes
    )
    frequent_prefixes = estimate_frequent_prefixes(
        select_texts(docs, id_col, text_col), window, group_suffixes
    )

    def find_repeats(group_id: int, messages: pa.Table) -> pa.Table:
        suffixes = _SUFFIX_CODEC.unpack(messages)
        symbols = EncodedWords(suffixes["words"].combine_chunks()).codes.reshape(
            -1, window
        )
        is_repeat = SuffixTree(symbols).later_leaves(suffixes["order"].to_numpy())
        repeats = suffixes.select(["start", "sender"]).filter(is_repeat)
        block_ids, starts = numpy_columns(
            pa.concat_tables([repeats, _REPEAT_CODEC.unpack(messages)]),
            "sender",
            "start",
        )
        return _REPEAT_CODEC.pack(group_id, block_ids, start=starts)

    suffix_messages = blocks.with_counts(
        lambda block: _Suffixes(block, window),
        lambda suffixes, counts: pa.concat_tables(
            suffixes.parcels(counts, frequent_prefixes, num_groups)
        ),
        MESSAGE_SCHEMA,
        bytes_per_fingerprint=_BYTES_PER_WORD * (window // 2 + 2) / 2,
    )
    spans_type = "array<struct<start: long, stop: long>>"
    schema = f"doc_id long, n_words long, n_removed long, repeats {spans_type}, kept_text binary"
    deduplicated_df = blocks.receive(
        exchange_messages(suffix_messages, find_repeats),
        lambda block, messages: _remove_repeats(block, messages, window),
        schema,
    )
    return deduplicated_df.withColumn("kept_text", F.col("kept_text").cast("string"))


class SuffixTree:
    """A depth-limited suffix tree built from a symbol matrix with one truncated suffix per row.

    The tree is built top-down: each node's leaves are split by their next symbol, children with a single leaf are
    pruned, and the rest become the internal nodes of the next level. Only the deepest level is stored: ``leaves``
    holds the indices of the suffixes under it, and ``nodes`` holds the parent node of each.
    """

    def __init__(self, symbols: np.ndarray):
        alphabet_size = int(symbols.max(initial=0)) + 1
        self.leaves = np.arange(len(symbols))
        self.nodes = np.zeros(len(symbols), np.int64)
        for depth in range(symbols.shape[1]):
            edges = self.nodes * alphabet_size + symbols[self.leaves, depth]
            _, children, leaf_counts = np.unique(
                edges, return_inverse=True, return_counts=True
            )
            is_internal = leaf_counts[children] > 1
            self.leaves = self.leaves[is_internal]
            self.nodes = children[is_internal]

    def later_leaves(self, order: np.ndarray) -> np.ndarray:
        """Return a mask of the suffixes that share a deepest-level node with a suffix of smaller ``order``."""
        min_order = np.full(len(order), MAX_ID)
        np.minimum.at(min_order, self.nodes, order[self.leaves])
        is_later = np.zeros(len(order), bool)
        is_later[self.leaves] = order[self.leaves] > min_order[self.nodes]
        return is_later


def estimate_frequent_prefixes(
    texts: DataFrame, window: int, group_suffixes: int
) -> BitFilter:
    """Return a filter of the prefixes shared by at least ``group_suffixes / 4`` suffixes.

    These prefixes must be extended by another word. Frequencies are estimated from a sample of suffixes, which
    affects only partitioning, never which matches are found.
    """

    def sample_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words, offsets = split_words(chunk["text"])
            starts = valid_window_starts(offsets, window)
            sample_size = min(
                math.ceil(len(starts) * _SAMPLES_PER_GROUP / group_suffixes),
                len(starts),
            )
            starts = np.random.default_rng(len(starts)).choice(
                starts, sample_size, replace=False
            )
            prefix_hashes = [np.zeros(sample_size, np.uint64)]
            for depth in range(window):
                prefix_hashes.append(
                    mix_hashes(
                        prefix_hashes[-1]
                        + hash_all(words.take(starts + depth).to_pylist())
                    )
                )
            yield pa.record_batch(
                {"prefix": np.concatenate(prefix_hashes[1:]).view(np.int64)}
            )

    prefix_counts_df = (
        texts.select("text")
        .mapInArrow(sample_prefixes, "prefix long")
        .groupBy("prefix")
        .count()
    )
    return BitFilter(
        prefix_counts_df.filter(F.col("count") >= _MIN_FREQUENT_SAMPLES),
        "prefix",
        log_bits=26,
    )


def hash_shortest_rare_prefixes(
    hashes: np.ndarray, starts: np.ndarray, window: int, frequent_prefixes: BitFilter
) -> np.ndarray:
    """Hash the shortest infrequent prefix of the suffix at each start, falling back to the full window."""
    is_frequent = frequent_prefixes.tester()
    prefix_hashes = np.zeros(len(starts), np.uint64)
    active_indices = np.arange(len(starts))
    for depth in range(window):
        prefix_hashes[active_indices] = mix_hashes(
            prefix_hashes[active_indices] + hashes[starts[active_indices] + depth]
        )
        active_indices = active_indices[is_frequent(prefix_hashes[active_indices])]
    return prefix_hashes


class _Suffixes:
    """A block's suffixes of at least ``window`` words, grouped into runs that share an anchor.

    A window's anchor is the minimum hash of its half-length n-grams, so identical windows have the same anchor.
    Later copies of a text are skipped.
    """

    def __init__(self, block: Block, window: int):
        self._block = block
        self._window = window
        self._words = EncodedWords(block.texts)
        self._hashes = self._words.hashes()
        starts = valid_window_starts(self._words.offsets, window)
        self._starts = starts[
            ~np.repeat(block.later_copy, np.diff(self._words.offsets))[starts]
        ]
        anchors = rolling_min(
            rolling_hashes(self._hashes, window - window // 2), window // 2 + 1
        )[self._starts]
        # Also split runs at text boundaries, where the start offsets jump.
        run_starts = np.union1d(
            find_run_starts(anchors),
            find_run_starts(find_segment_indices(self._starts, self._words.offsets)),
        )
        self.fingerprints = anchors[run_starts]
        self._run_sizes = np.diff(run_starts, append=len(anchors))

    def parcels(
        self, counts: np.ndarray, frequent_prefixes: BitFilter, num_groups: int
    ) -> Iterator[pa.Table]:
        block_id = self._block.number
        words = self._words
        window = self._window
        starts = self._starts[np.repeat(counts > 1, self._run_sizes)]
        order = self._block.order[find_segment_indices(starts, words.offsets)]
        is_repeat = SuffixTree(
            sliding_window_view(np.pad(words.codes, (0, window)), window)[starts]
        ).later_leaves(order)
        yield _REPEAT_CODEC.pack(
            block_id,
            np.full(is_repeat.sum(), block_id % num_groups),
            start=starts[is_repeat],
        )

        starts = starts[~is_repeat]
        order = order[~is_repeat]
        decoded_words = words.vocabulary.take(words.codes)
        joined_text = _join_words(decoded_words, np.array([0, len(decoded_words)]))[
            0
        ].as_py()
        byte_offsets = sizes_to_offsets(pc.binary_length(decoded_words).to_numpy() + 1)
        spans = zip(
            byte_offsets[starts].tolist(), (byte_offsets[starts + window] - 1).tolist()
        )
        group_ids = hash_shortest_rare_prefixes(
            self._hashes, starts, window, frequent_prefixes
        ) % np.uint64(num_groups)
        yield _SUFFIX_CODEC.pack(
            block_id,
            group_ids,
            start=starts,
            order=order,
            words=[joined_text[start:stop] for start, stop in spans],
        )


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the words between each pair of consecutive offsets with single spaces."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, words), pa.scalar(b" ", words.type)
    )


def _remove_repeats(block: Block, messages: pa.Table, window: int) -> pa.Table:
    words, offsets = split_words(block.texts)
    word_counts = np.diff(offsets)
    starts = _REPEAT_CODEC.unpack(messages)["start"].to_numpy()
    removal_mask = interval_mask(starts, starts + window, len(words))
    removal_mask |= np.repeat(block.later_copy & (word_counts >= window), word_counts)

    removed_indices = np.flatnonzero(removal_mask)
    doc_indices = find_segment_indices(removed_indices, offsets)
    run_starts = find_run_starts(
        removed_indices + doc_indices - np.arange(len(removed_indices))
    )
    span_starts = removed_indices[run_starts] - offsets[doc_indices[run_starts]]
    span_stops = span_starts + np.diff(run_starts, append=len(removed_indices))
    spans = pa.StructArray.from_arrays([span_starts, span_stops], ["start", "stop"])
    removed_offsets = removed_indices.searchsorted(offsets)
    kept_texts = _join_words(
        words.filter(pa.array(~removal_mask)), offsets - removed_offsets
    )
    return pa.table(
        {
            "doc_id": block.ids,
            "n_words": word_counts,
            "n_removed": np.diff(removed_offsets),
            "repeats": pa.ListArray.from_arrays(
                removed_indices[run_starts].searchsorted(offsets).astype(np.int32),
                spans,
            ),
            "kept_text": kept_texts.cast(pa.binary()),
        }
    )
