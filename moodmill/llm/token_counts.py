"""Compute exact token counts for every prefix of a text with a SentencePiece BPE model.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, encoded in isolation,
yields the same two pieces. The last piece of a prefix is therefore the unique piece ending there that is compatible
with the last piece of the preceding prefix, and ``count[end] = count[end - len(piece)] + 1``. One pass of this
recurrence gives the count for every prefix, so truncation and token budget queries become lookups.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.arrays import (
    byte_lengths,
    dictionary_encode_segments,
    expand_codes,
    concat_bytes,
    sizes_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from moodmill.llm.corpus import select_texts

_SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000
_PAIR_CACHE_SIZE = 400_000


def prefix_token_counts(
    docs: DataFrame,
    model_path: str | Path,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``n_bytes``, ``n_tokens`` and ``prefix_steps``.

    ``prefix_steps`` is delta-encoded with one signed byte per code point: the change in token count when that code
    point is appended to the prefix. Query it with `tokens_in_prefix` and `longest_prefix_within`. No special tokens
    are added, and their names in a text are treated as plain text. Null and empty texts have no tokens; long texts
    are counted in full. Rows are processed independently, so ids may be duplicated or null. Other columns are
    ignored, and empty input produces empty output.
    """
    scores = read_piece_scores(model_path)

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(scores)
        for chunk in iter_text_chunks(batches):
            deltas = counter.steps(
                [text.decode(errors="replace") for text in chunk["text"].to_pylist()]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": byte_lengths(chunk["text"]),
                    "n_tokens": [
                        np.frombuffer(text_deltas, np.int8).sum()
                        for text_deltas in deltas
                    ],
                    "prefix_steps": deltas,
                }
            )

    schema = "doc_id long, n_bytes long, n_tokens long, prefix_steps binary"
    return select_texts(docs, id_col, text_col).mapInArrow(count_tokens, schema)


def tokens_in_prefix(prefix_steps: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``n_chars`` code points, or null if either input is null."""
    return _query_prefix_counts(
        prefix_steps,
        n_chars,
        lambda counts, length: counts[min(max(length, 0), len(counts) - 1)],
    )


def longest_prefix_within(prefix_steps: Column | str, budget: Column | int) -> Column:
    """Return the length, in code points, of the longest prefix with at most ``budget`` tokens.

    A longer prefix can have fewer tokens, so the result may extend past the first prefix that exceeds the budget.
    Returns null if either input is null.
    """
    return _query_prefix_counts(
        prefix_steps,
        budget,
        lambda counts, max_tokens: np.flatnonzero(counts <= max(max_tokens, 0))[-1],
    )


def _query_prefix_counts(
    prefix_steps: Column | str, argument: Column | int, query_fn
) -> Column:
    @F.arrow_udf("long")
    def query_batch(encoded_counts: pa.Array, arguments: pa.Array) -> pa.Array:
        pairs = zip(encoded_counts.to_pylist(), arguments.to_pylist())
        return pa.array(
            [
                (
                    None
                    if None in pair
                    else query_fn(_decode_prefix_counts(pair[0]), pair[1])
                )
                for pair in pairs
            ],
            pa.int64(),
        )

    return query_batch(prefix_steps, F.lit(argument).cast("long"))


def _decode_prefix_counts(deltas: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(b"\0" + deltas, np.int8), dtype=np.int64)


def read_piece_scores(model_path: str | Path) -> dict[str, float]:
    """Return the merge priority of each non-special piece, with space markers replaced by spaces.

    The model must be BPE with byte fallback, apply no normalisation, and have no piece that spans two words.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): model.get_score(
            piece_id
        )
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    }
    probe = " Unbelievably  ﬁne\t\U000e0041 tokenisation "
    actual_counts = _decode_prefix_counts(
        PrefixCounter(scores).steps([probe])[0]
    ).tolist()
    expected_counts = [len(model.encode(probe[:end])) for end in range(len(probe) + 1)]
    if actual_counts != expected_counts or any(
        " " in piece.lstrip(" ") for piece in scores
    ):
        raise ValueError(
            f"{model_path} is not a word-bound BPE model with byte fallback and no normalisation"
        )
    return scores


class PrefixCounter:
    """Evaluate the prefix count recurrence once per distinct word, vectorised across words.

    A symbol is the code point of a single character, or an id above the Unicode range for a longer piece.
    """

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        # Build a trie of the pieces, with one symbol per node. The empty string is the start-of-word sentinel.
        self._nodes = sorted(
            {""} | {piece[:end] for piece in scores for end in range(2, len(piece) + 1)}
        )
        symbols = {
            node: _NUM_CODE_POINTS + index for index, node in enumerate(self._nodes)
        }
        edges = (
            symbols.get(node[:-1], ord(node[0])) * _NUM_CODE_POINTS + ord(node[-1])
            for node in self._nodes[1:]
        )
        self._edges = pd.Index([-1, *edges])
        self._is_piece = np.zeros(_NUM_CODE_POINTS + len(self._nodes), bool)
        self._is_piece[[symbols.get(piece, ord(piece[0])) for piece in scores]] = True
        self._can_follow: dict[int, bool] = {}
        self._histories: dict[int, list[tuple[float, str, str]] | None] = {}

    def steps(self, texts: list[str]) -> list[bytes]:
        """Return each text's token count deltas as one signed byte per code point."""
        prefixed_texts = [
            (" " + text.replace(_SPACE_MARKER, " ")).encode() for text in texts
        ]
        words, codes, offsets = dictionary_encode_segments(
            prefixed_texts, lambda data: (data == 32) & (np.roll(data, 1) != 32)
        )
        word_lengths = pc.utf8_length(words.cast(pa.string())).to_numpy()
        code_points = np.frombuffer(
            str(concat_bytes(words), "utf-8").encode("utf-32-le"), np.int32
        ).astype(np.int64)
        deltas, offsets = expand_codes(
            self._solve(code_points, word_lengths), word_lengths, codes, offsets
        )
        # Add the delta of the model's dummy prefix space to that of the text's first code point.
        space_offsets = offsets[:-1][np.diff(offsets) > 1]
        deltas[space_offsets + 1] += deltas[space_offsets]
        return [deltas[start + 1 : stop].tobytes() for start, stop in pairwise(offsets)]

    def _solve(self, code_points: np.ndarray, word_lengths: np.ndarray) -> np.ndarray:
        """Compute the token count deltas of the words concatenated in ``code_points``."""
        word_starts = sizes_to_offsets(word_lengths)[:-1]
        candidates = self._pieces_within(
            code_points, concat_ranges(0 * word_starts, word_lengths)
        )
        candidate_offsets = candidates[0].searchsorted(
            np.arange(word_lengths.max() + 1)
        )
        # Unless a longer piece is compatible, a prefix ends in a single character: one token, or one per UTF-8 byte.
        last_symbols = code_points.copy()
        counts = np.where(
            self._is_piece[code_points],
            1,
            1 + sum(code_points >= limit for limit in (0x80, 0x800, 0x10000)),
        )
        cursors = word_starts
        active_lengths = word_lengths
        for position in range(1, word_lengths.max()):
            cursors = cursors[active_lengths > position] + 1
            active_lengths = active_lengths[active_lengths > position]
            counts[cursors] += counts[cursors - 1]
            _, ends, lengths, pieces = candidates[
                :, candidate_offsets[position] : candidate_offsets[position + 1]
            ]
            prev_ends = ends - lengths
            is_first_piece = lengths > position
            is_valid = self._fits(
                np.where(is_first_piece, _NUM_CODE_POINTS, last_symbols[prev_ends]),
                pieces,
            )
            last_symbols[ends[is_valid]], counts[ends[is_valid]] = (
                pieces[is_valid],
                counts[prev_ends[is_valid]] * ~is_first_piece[is_valid] + 1,
            )
        deltas = np.diff(counts, prepend=0)
        deltas[word_starts] = counts[word_starts]
        return deltas.astype(np.int8)

    def _pieces_within(
        self, code_points: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Find all multi-character pieces within each word.

        ``positions`` holds each code point's zero-based position in its word. Returns one column per match, as
        (end position in the word, end index in ``code_points``, length, symbol), sorted by end position.
        """
        has_next = np.append(positions[1:] > 0, False)
        matches = []
        ends = np.flatnonzero(has_next)
        nodes = code_points[has_next]
        while not matches or len(ends):
            children = self._edges.get_indexer(
                nodes * _NUM_CODE_POINTS + code_points[ends + 1]
            )
            ends = ends[children >= 0] + 1
            nodes = children[children >= 0] + _NUM_CODE_POINTS
            match_indices = np.flatnonzero(self._is_piece[nodes])
            lengths = np.full(len(match_indices), len(matches) + 2)
            matches.append(
                np.array(
                    [
                        positions[ends[match_indices]],
                        ends[match_indices],
                        lengths,
                        nodes[match_indices],
                    ],
                    np.int32,
                )
            )
            ends, nodes = ends[has_next[ends]], nodes[has_next[ends]]
        matches = np.concatenate(matches, axis=1)
        return matches.take(
            np.argsort(
                matches[0].astype(np.min_scalar_type(positions.max())), kind="stable"
            ),
            axis=1,
        )

    def _fits(self, left_symbols: np.ndarray, right_symbols: np.ndarray) -> np.ndarray:
        if len(self._can_follow) > _PAIR_CACHE_SIZE:
            self._can_follow, self._histories = {}, {}
        inverse, pairs = pd.factorize(left_symbols << 32 | right_symbols)
        cache, pairs = self._can_follow, pairs.tolist()
        cache.update(
            (pair, self._stay_apart(*divmod(pair, 1 << 32)))
            for pair in pairs
            if pair not in cache
        )
        return np.fromiter(map(cache.__getitem__, pairs), bool, len(pairs))[inverse]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two symbols are unchanged when encoded together: no cross-boundary merge takes priority."""
        left_history = self._history(left)
        right_history = self._history(right)
        if right_history is None or left == _NUM_CODE_POINTS:
            return right_history is not None
        i = j = 0
        while True:
            (left_score, _, left_edge), (right_score, right_edge, _) = (
                left_history[i],
                right_history[j],
            )
            if (
                left_score
                < self._scores.get(left_edge + right_edge, -math.inf)
                >= right_score
            ):
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, symbol: int) -> list[tuple[float, str, str]] | None:
        """Return a symbol's BPE merge history, or None if its characters do not merge into that single symbol.

        Merges are applied highest score first, with ties going to the leftmost. Each entry holds the merge score
        and the first and last parts before that merge. The final entry has score ``-inf`` because no merge remains.
        """
        if symbol not in self._histories:
            parts = list(
                chr(symbol)
                if symbol < _NUM_CODE_POINTS
                else self._nodes[symbol - _NUM_CODE_POINTS]
            )
            history = []
            while parts:
                merge_scores = [
                    self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)
                ]
                history.append(
                    (max(merge_scores, default=-math.inf), parts[0], parts[-1])
                )
                if history[-1][0] == -math.inf:
                    break
                merge_index = merge_scores.index(history[-1][0])
                parts[merge_index : merge_index + 2] = [
                    parts[merge_index] + parts[merge_index + 1]
                ]
            self._histories[symbol] = history if len(parts) == 1 else None
        return self._histories[symbol]
