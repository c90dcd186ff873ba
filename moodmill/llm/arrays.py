"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices whose item sizes sum to roughly ``target_size``. Individual items are never split."""
    start_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    for start, stop in pairwise(
        [*find_run_starts(start_offsets // target_size).tolist(), len(sizes)]
    ):
        yield slice(start, stop)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with roughly ``target_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["text"]), target_bytes):
            yield batch[row_slice]
            release_memory()


def release_memory() -> None:
    """Release unused Arrow memory. Spark reuses Python workers, which would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def split_bytes(data: bytes | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Return the bytes between consecutive offsets as a zero-copy binary array."""
    int32_offsets = pa.array(offsets).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, int32_offsets.buffers()[1], pa.py_buffer(data)],
    )


def concat_bytes(segments: pa.Array) -> pa.Buffer:
    list_array = pa.ListArray.from_arrays([0, len(segments)], segments)
    return pc.binary_join(list_array, pa.scalar(b"", segments.type))[0].as_buffer()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def expand_codes(
    values: np.ndarray, sizes: np.ndarray, codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each code ``c`` to its ``sizes[c]`` entries in ``values`` and remap ``offsets`` to the expanded array."""
    code_sizes = sizes[codes]
    return (
        values[concat_ranges(sizes_to_offsets(sizes)[codes], code_sizes)],
        sizes_to_offsets(code_sizes)[offsets],
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any interval ``[start, stop)``."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, stops, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return a matrix with one ``(start, stop)`` row per maximal run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values so any subset of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_ODD_MULTIPLIER)
    return values ^ (values >> np.uint64(29))


def rolling_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` 64-bit symbols in O(log window_size) passes."""
    if len(symbols) < window_size:
        return symbols[:0]
    hashes, current_size = symbols, 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = (
            hashes[:-step]
            * np.uint64(xxhash.xxh3_64_intdigest(b"", seed=current_size) | 1)
            + hashes[step:]
        )
        current_size += step
    return mix_hashes(hashes)


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    if len(values) < window_size:
        return values[:0]
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def hash_all(items: list[bytes] | list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def find_segment_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the last offset at or before each position."""
    return offsets.searchsorted(positions, "right") - 1


def valid_window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start positions of all windows of ``window_size`` items that fit between consecutive offsets."""
    return concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )


def split_words(
    texts: pa.Array, lower_ascii: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and each text's offset into them."""
    strings = texts.cast(pa.large_binary()).view(pa.large_string())
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(strings) if lower_ascii else strings
    )
    words = word_lists.flatten().view(pa.large_binary())
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    return words.filter(pa.array(is_non_empty)), offsets - np.searchsorted(
        np.flatnonzero(~is_non_empty), offsets
    )


def dictionary_encode_segments(
    texts: list[bytes], start_mask_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before bytes flagged by ``start_mask_fn`` and dictionary-encode the segments to avoid repeated work.

    Returns the distinct segments, the dictionary index of each occurrence, and each text's offset into those indices.
    """
    data = b"".join(texts)
    text_offsets = sizes_to_offsets(list(map(len, texts)))
    is_start = np.append(start_mask_fn(np.frombuffer(data, np.uint8)), True)
    # Clear the flag on each text's last byte, since it may be based on lookahead into the next text.
    is_start[text_offsets - 1] = False
    is_start[text_offsets] = True
    segment_offsets = np.flatnonzero(is_start)
    encoded = split_bytes(data, segment_offsets).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        segment_offsets.searchsorted(text_offsets),
    )


class EncodedWords:
    """Flattened, dictionary-encoded words from binary texts split on ASCII whitespace.

    ``codes`` holds each word's index in ``vocabulary``; text ``i`` maps to ``codes[offsets[i]:offsets[i + 1]]``.
    """

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        words, self.offsets = split_words(texts, lower_ascii)
        encoded = words.dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_all(self.vocabulary.to_pylist())[self.codes]
