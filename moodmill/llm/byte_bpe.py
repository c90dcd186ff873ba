"""Byte-level BPE as SQL, run by DuckDB inside each Spark task.

A word is stored as one row per token position. A recursive query joins these rows to the merge table and merges
each word's leftmost lowest-rank pair until no mergeable pairs remain. Decoding joins ids to their bytes and
aggregates them in order.
"""

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.arrays import (
    slice_by_size,
    byte_lengths,
    split_bytes,
    dictionary_encode_segments,
    expand_codes,
    concat_bytes,
    sizes_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from moodmill.llm.corpus import select_texts

# The pre-tokenization pattern that byte-level rank files expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORD = regex.compile(SPLIT_PATTERN)
_CONTRACTED_BYTES = 256 << 10
_DECODED_TOKENS = 300_000
_CACHED_WORDS = 400_000
_SEGMENT_BYTES = 512

# Each row also stores the next token. A merge drops the pair's left row, writes the merged token to its right
# row, and updates next_token in the preceding row. A token's id is its rank.
CONTRACT_PAIRS = """
WITH RECURSIVE state(word, pos, token, next_token, done) AS (
    SELECT word, pos, token, next_token, false FROM letters
    UNION ALL
    SELECT word,
           CASE WHEN pos > spot THEN pos - 1 ELSE pos END,
           CASE WHEN pos = spot + 1 THEN merged ELSE token END,
           CASE WHEN pos = spot - 1 THEN merged ELSE next_token END,
           spot IS NULL
    FROM state LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS spot
        FROM (
            SELECT word, min(rank * 4294967296 + pos) AS best
            FROM state JOIN merges USING (token, next_token)
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT done AND pos IS DISTINCT FROM spot
)
SELECT word, token FROM state WHERE done ORDER BY word, pos
"""

JOIN_PIECES = """
SELECT text, unhex(string_agg(piece, '' ORDER BY pos)) AS bytes, count(*) AS known
FROM tokens JOIN pieces USING (token)
GROUP BY text
"""


def encode(
    docs: DataFrame,
    ranks_path: str | Path,
    id_col: str = "doc_id",
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each input row, plus the ``decoded`` bytes if ``round_trip`` is set.

    Each match of `SPLIT_PATTERN` is encoded separately, with no special tokens. Null and empty texts produce no ids,
    and long texts and words are never truncated. Rows are encoded independently, so document ids may be duplicated
    or null. Other columns are ignored, and empty input produces empty output. No shuffle is required.

    The pattern's letter and number classes follow the Unicode version of the ``regex`` package.
    """
    ranks = read_ranks(ranks_path)
    merges = build_merge_table(ranks)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _connect_duckdb() as database:
            encoder = Encoder(database, ranks, merges)
            decoder = Decoder(database, ranks)
            for chunk in iter_text_chunks(batches):
                ids = encoder.encode(
                    text.decode(errors="replace") for text in chunk["text"].to_pylist()
                )
                decoded = {"decoded": decoder.decode(ids)} if round_trip else {}
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "ids": ids, **decoded}
                )

    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    return select_texts(docs, id_col, text_col).mapInArrow(encode_partition, schema)


def decode(
    encoded: DataFrame,
    ranks_path: str | Path,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes for each input row. The bytes may not be valid UTF-8.

    A null or empty list decodes to empty bytes. A list containing a null or out-of-vocabulary id decodes to null.
    """
    ranks = read_ranks(ranks_path)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _connect_duckdb() as database:
            decoder = Decoder(database, ranks)
            for batch in batches:
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "decoded": decoder.decode(batch["ids"])}
                )

    ids = F.coalesce(F.col(ids_col).cast("array<int>"), F.array())
    token_lists = encoded.select(
        F.col(id_col).cast("long").alias("doc_id"), ids.alias("ids")
    )
    return token_lists.mapInArrow(decode_partition, "doc_id long, decoded binary")


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Return every token pair whose concatenation is also a token, with the merged token's rank."""
    pairs = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return pa.table(
        list(np.array(pairs, np.int32).reshape(-1, 3).T.copy()),
        ["token", "next_token", "rank"],
    )


def _connect_duckdb() -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection that uses only the task's one core and never spills to disk."""
    return duckdb.connect(config={"threads": 1, "temp_directory": ""})


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag the spaces guaranteed to start a pattern match: those before a byte that cannot start whitespace."""
    next_byte = np.roll(data, -1)
    return (
        (data == ord(" "))
        & (next_byte > ord(" "))
        & (next_byte != 0xC2)
        & ((next_byte < 0xE1) | (next_byte > 0xE3))
    )


def _pretokenize(segments: pa.Array) -> tuple[list[str], np.ndarray]:
    """Return the words of all segments and the word count of each segment.

    A segment that starts at a guaranteed word boundary is scanned in the same regex call as the previous one.
    """
    data = concat_bytes(segments)
    lengths = byte_lengths(segments)
    starts = sizes_to_offsets(lengths)[:-1]
    starts_at_boundary = _find_word_boundaries(np.frombuffer(data, np.uint8))[
        starts
    ] & (lengths > 1)
    runs = split_bytes(
        data, np.concatenate(([0], starts[~starts_at_boundary], [len(data)]))
    ).to_pylist()
    words = list(
        chain.from_iterable(
            _WORD.findall(run.decode(), concurrent=False) for run in runs
        )
    )
    word_starts = sizes_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
    segment_starts = sizes_to_offsets(
        pc.utf8_length(segments.cast(pa.string())).to_numpy()
    )
    return words, np.diff(word_starts.searchsorted(segment_starts))


class Encoder:
    """Encodes texts, using a bounded cache to avoid re-encoding repeated words."""

    def __init__(
        self,
        database: duckdb.DuckDBPyConnection,
        ranks: dict[bytes, int],
        merges: pa.Table,
    ):
        self._database = database
        self._ranks = ranks
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._token_bytes = {rank: len(token) for token, rank in ranks.items()}
        database.from_arrow(merges).create("merges")
        self._forget()

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        if len(self._numbers) > _CACHED_WORDS or len(self._tokens) > 16 * _CACHED_WORDS:
            self._forget()
        num_cached = len(self._numbers)
        segments, codes, offsets = dictionary_encode_segments(
            [text.encode() for text in texts], _find_word_boundaries
        )
        words, word_counts = _pretokenize(segments)
        word_ids = np.fromiter(
            map(self._numbers.__getitem__, words), np.int32, len(words)
        )
        self._remember(
            [word.encode() for word in islice(self._numbers, num_cached, None)]
        )
        word_ids, offsets = expand_codes(word_ids, word_counts, codes, offsets)
        ids, offsets = expand_codes(self._tokens, self._sizes, word_ids, offsets)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _forget(self) -> None:
        """Clear the cache. ``_tokens`` stores the words in order, with ``_sizes[n]`` tokens for word ``n``."""
        self._numbers: dict[str, int] = defaultdict(count().__next__)
        self._tokens = np.empty(0, np.int32)
        self._sizes = np.empty(0, np.int64)

    def _remember(self, words: list[bytes]) -> None:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        # A word in the vocabulary becomes a single token, even if no sequence of merges would produce it.
        word_ranks = np.fromiter(
            (self._ranks.get(word, -1) for word in words), np.int32, len(words)
        )
        parts = [(np.flatnonzero(word_ranks >= 0), word_ranks[word_ranks >= 0])]
        short_indices = np.flatnonzero((word_ranks < 0) & (lengths <= _SEGMENT_BYTES))
        for batch in slice_by_size(lengths[short_indices], _CONTRACTED_BYTES):
            word_indices, tokens = self._contract(
                [words[index] for index in short_indices[batch].tolist()]
            )
            parts.append((short_indices[batch][word_indices], tokens))
        for index in np.flatnonzero((word_ranks < 0) & (lengths > _SEGMENT_BYTES)):
            tokens = self._contract_long(words[index])
            parts.append((np.full(len(tokens), index), tokens))
        word_indices, tokens = map(np.concatenate, zip(*parts))
        token_counts = np.bincount(word_indices, minlength=len(words))
        self._sizes = np.concatenate((self._sizes, token_counts))
        self._tokens = np.concatenate(
            (self._tokens, tokens[np.argsort(word_indices, kind="stable")])
        )

    def _contract(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to ``words`` and return parallel arrays of word indices and tokens, in order."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        tokens = self._byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[np.cumsum(lengths) - 1] = -1
        initial_state = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "pos": concat_ranges(np.zeros_like(lengths), lengths).astype(np.int32),
            "token": tokens,
            "next_token": next_tokens,
        }
        result = (
            self._database.register("letters", pa.table(initial_state))
            .execute(CONTRACT_PAIRS)
            .fetchnumpy()
        )
        return result["word"], result["token"]

    def _contract_long(self, word: bytes) -> np.ndarray:
        """Encode a long word in segments, since the query's cost is quadratic in word length.

        Two encodings that overlap by a whole token can be spliced into the encoding of the combined text. Each segment
        therefore starts a few tokens back, and the overlap doubles until its first token matches the existing one.
        """
        tokens: list[int] = []
        segment_cache: dict[bytes, list[int]] = {}
        for offset in range(0, len(word), _SEGMENT_BYTES):
            overlap = 4
            while True:
                splice_at = max(len(tokens) - overlap, 0)
                segment = word[
                    offset
                    - sum(map(self._token_bytes.get, tokens[splice_at:])) : offset
                    + _SEGMENT_BYTES
                ]
                if segment not in segment_cache:
                    segment_cache[segment] = self._contract([segment])[1].tolist()
                if splice_at == 0 or segment_cache[segment][0] == tokens[splice_at]:
                    break
                overlap *= 2
            tokens[splice_at:] = segment_cache[segment]
        return np.array(tokens, np.int32)


class Decoder:
    """Decodes lists of token ids into bytes."""

    def __init__(self, database: duckdb.DuckDBPyConnection, ranks: dict[bytes, int]):
        self._database = database
        pieces = {
            "token": pa.array(ranks.values(), pa.int32()),
            "piece": [token.hex() for token in ranks],
        }
        database.from_arrow(pa.table(pieces)).create("pieces")

    def decode(self, ids: pa.ListArray) -> pa.Array:
        lengths = pc.list_value_length(ids).to_numpy()
        decoded = [None if length else b"" for length in lengths]
        for batch in slice_by_size(lengths, _DECODED_TOKENS):
            text_indices = np.repeat(
                np.arange(batch.start, batch.stop, dtype=np.int32), lengths[batch]
            )
            tokens = {
                "text": text_indices,
                "pos": np.arange(len(text_indices), dtype=np.int32),
                "token": ids[batch].flatten(),
            }
            self._database.register("tokens", pa.table(tokens))
            for text_index, text_bytes, num_known in self._database.execute(
                JOIN_PIECES
            ).fetchall():
                if num_known == lengths[text_index]:
                    decoded[text_index] = text_bytes
        return pa.array(decoded, pa.binary())
