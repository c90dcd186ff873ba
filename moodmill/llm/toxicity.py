"""Toxicity scores from a bidirectional GRU with attention pooling, trained on labelled documents.

The network scores overlapping windows of words, and a document's score is the maximum over its windows. Each word
is represented by a whole-word feature and by character n-grams, which generalize to unseen spellings. Each input
combines a learned embedding with the feature's log-odds in the training documents. Labels are document-level, so
training alternates between selecting each document's highest-scoring window and fitting the network to those windows.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.llm import gru
from moodmill.llm.arrays import (
    EncodedWords,
    slice_by_size,
    byte_lengths,
    hash_all,
    sizes_to_offsets,
    concat_ranges,
    release_memory,
    rolling_hashes,
)
from moodmill.llm.corpus import sample_by_hash, select_texts, encode_utf8
from moodmill.sources.scratch import stage_table

THRESHOLD = 0.5

_GRAM_BYTES = (5, 7)
_PUNCTUATION = string.punctuation + "«»‘’“”„…¡¿"
_BYTE_SYMBOLS = hash_all([bytes([byte]) for byte in range(256)])
_CHUNK_BYTES = 512 << 10
_WINDOW_BATCH_SIZE = 192
_ROW_OVERHEAD_BYTES = 256
_WINDOWS_PER_REPETITION = 10
_MIN_DOCUMENTS = 2
_PRIOR_DOCUMENTS = 6


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters. ``sample_bytes`` caps the training text, half per class; it does not limit scoring.

    ``odds_noise`` adds Gaussian noise to the log-odds during training, to avoid overfitting a small set of windows.
    """

    sample_bytes: int = 16 << 20
    window: int = 128
    stride: int = 96
    embedding: int = 4
    hidden: int = 8
    passes: int = 3
    steps_per_pass: int = 80
    batch: int = 64
    learning_rate: float = 0.02
    embedding_rate: float = 0.01
    odds_noise: float = 0.4
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "stride must be from 1 to the window's length, or words would go unread"
            )


class ToxicityModel:
    """A toxicity classifier. Train it on DataFrames with `fit`, or on in-memory examples with `from_texts`."""

    def __init__(
        self,
        settings: ToxicitySettings,
        keys: np.ndarray,
        counts: np.ndarray,
        toxic_share: float,
    ):
        """``counts`` holds the clean and toxic document frequencies of each feature in ``keys``."""
        self.settings = settings
        self.toxic_share = toxic_share
        self.weights: gru.Weights | None = None
        self._keys = pd.Index(keys)
        # The last row is shared by all out-of-vocabulary features.
        self._embeddings = np.zeros((len(keys) + 1, settings.embedding), np.float32)
        self._odds = _log_odds(counts)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> "ToxicityModel":
        """Train on a hash-based sample of whole documents labelled 0 or 1 in ``labels``.

        Null ids, null labels and blank texts are ignored, and an id with both labels is treated as toxic. Texts are
        deduplicated. If either class has no examples, every non-blank text scores the smoothed fraction of
        toxic labels, which is 0 if there are none.
        """
        label = F.col(label_col).cast("int")
        valid_labels = labels.where(label.isin(0, 1)).select(
            F.col(id_col).cast("long").alias("doc_id"), label.alias("label")
        )
        texts = select_texts(docs, id_col, text_col).withColumn(
            "text_hash", F.xxhash64("text", F.lit(settings.seed))
        )
        sizes = texts.select(
            "doc_id",
            "text_hash",
            (F.length("text") + _ROW_OVERHEAD_BYTES).alias("size"),
        )
        labelled = stage_table(
            sizes.join(
                valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")),
                "doc_id",
            )
        )
        n_toxic, n_total = labelled.agg(
            F.count_if(F.col("label") == 1), F.count("*")
        ).first()

        sample_keys = _sample_class_texts(
            labelled, 0, settings.sample_bytes // 2
        ).union(_sample_class_texts(labelled, 1, settings.sample_bytes // 2))
        sample = texts.join(F.broadcast(sample_keys), ["doc_id", "text_hash"])
        model = cls.from_texts(
            *_collect_texts_by_class(sample), n_toxic / (n_total + 1), settings
        )
        release_memory()
        return model

    @classmethod
    def from_texts(
        cls,
        clean: pa.Array,
        toxic: pa.Array,
        toxic_share: float,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Train on the given texts. ``toxic_share`` is the fraction of toxic documents in the target corpus."""
        texts_by_class = [
            texts.filter(pc.match_substring_regex(texts, r"[^ \t-\r]"))
            for texts in (clean, toxic)
        ]
        keys, counts = _count_features(texts_by_class)
        model = cls(settings, keys, counts, toxic_share)
        if all(map(len, texts_by_class)):
            model._train(texts_by_class, counts)
        return model

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, without truncating it. Null and blank texts score 0."""

        @F.arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.score_texts(texts))

        return score_batch(
            _sanitize_utf8(encode_utf8(F.col(text) if isinstance(text, str) else text))
        )

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        scores = np.zeros(len(texts))
        for chunk in slice_by_size(byte_lengths(texts), _CHUNK_BYTES):
            encoded = _Reading(texts[chunk])
            text_indices, starts, stops = encoded.windows(self.settings)
            if self.weights is None:
                probabilities = np.full(len(text_indices), self.toxic_share)
            else:
                # Correct for the class prior, since the network was trained on balanced batches.
                prior = math.log(self.toxic_share / (1 - self.toxic_share))
                probabilities = gru.sigmoid(
                    self._logits(encoded, starts, stops, self._odds).astype(float)
                    + prior
                )
            np.maximum.at(scores[chunk], text_indices, probabilities)
            release_memory()
        return scores

    def _train(self, texts_by_class: list[pa.Array], counts: np.ndarray) -> None:
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        self.weights = gru.init_weights(
            2 * settings.embedding + 2, settings.hidden, rng
        )
        optimiser = gru.Adam(self.weights)
        # Leave-one-out log-odds avoid target leakage: a training document is encoded as if it were unseen.
        log_odds = [_log_odds(counts, held_out) for held_out in ((1, 0), (0, 1))]
        for pass_index in range(settings.passes):
            top_windows = [
                pa.array(list(self._worst_windows(*args, pass_index > 0)))
                for args in zip(texts_by_class, log_odds)
            ]
            top_windows = [
                self._with_stutters(*args, rng) for args in zip(top_windows, log_odds)
            ]
            for step in range(settings.steps_per_pass):
                lr_scale = (
                    1 - (pass_index + step / settings.steps_per_pass) / settings.passes
                )
                batch = [
                    _Reading(
                        windows.take(
                            rng.integers(len(windows), size=settings.batch // 2)
                        )
                    )
                    for windows in top_windows
                ]
                optimiser.step(
                    self._learn(batch, log_odds, lr_scale, rng),
                    lr_scale * settings.learning_rate,
                )

    def _worst_windows(
        self, texts: pa.Array, log_odds: np.ndarray, is_trained: bool
    ) -> Iterator[bytes]:
        """Yield each text's highest-scoring window. Before training, windows are ranked by their words' log-odds."""
        for chunk in slice_by_size(byte_lengths(texts), _CHUNK_BYTES):
            encoded = _Reading(texts[chunk])
            words, (text_indices, starts, stops) = encoded.words, encoded.windows(
                self.settings
            )
            if is_trained:
                window_scores = self._logits(encoded, starts, stops, log_odds)
            else:
                word_scores = (
                    self._inputs(encoded, self._rows(encoded), log_odds)[:, :2]
                    .max(axis=1)
                    .clip(0)
                    ** 4
                )
                prefix_sums = np.concatenate(
                    ([0], np.cumsum(word_scores[words.codes], dtype=float))
                )
                window_scores = prefix_sums[stops] - prefix_sums[starts]
            for top_index in pd.Series(window_scores).groupby(text_indices).idxmax():
                yield b" ".join(
                    words.vocabulary.take(
                        words.codes[starts[top_index] : stops[top_index]]
                    ).to_pylist()
                )

    def _with_stutters(
        self, windows: pa.Array, log_odds: np.ndarray, rng: np.random.Generator
    ) -> pa.Array:
        """Augment with repeats of each sampled window's highest log-odds word. Repetition preserves a word's class."""
        encoded = _Reading(
            windows.take(
                rng.integers(
                    len(windows), size=len(windows) // _WINDOWS_PER_REPETITION + 1
                )
            )
        )
        words = encoded.words
        word_scores = log_odds[self._rows(encoded)[0]]
        top_codes = [
            max(words.codes[start:stop], key=word_scores.__getitem__)
            for start, stop in pairwise(words.offsets)
        ]
        repeats = rng.integers(self.settings.window, size=len(top_codes)) + 1
        synthetic_windows = [
            b" ".join([word] * count)
            for word, count in zip(
                words.vocabulary.take(top_codes).to_pylist(), repeats
            )
        ]
        return pa.concat_arrays([windows, pa.array(synthetic_windows)])

    def _learn(
        self,
        batch: list["_Reading"],
        log_odds: list[np.ndarray],
        lr_scale: float,
        rng: np.random.Generator,
    ) -> gru.Weights:
        """Update the embeddings on a batch of clean and toxic windows, and return the network's gradients."""
        rows = [self._rows(encoded) for encoded in batch]
        grids = [
            encoded.grid(*encoded.windows(self.settings)[1:], self.settings.window)
            for encoded in batch
        ]
        inputs = np.concatenate(
            [
                self._inputs(*args)[grid]
                for *args, grid in zip(batch, rows, log_odds, grids)
            ],
            axis=1,
        )
        inputs[..., :2] += rng.normal(
            0, self.settings.odds_noise, inputs[..., :2].shape
        )
        logits, backward = gru.run(
            self.weights, inputs.swapaxes(1, 2), np.concatenate(grids, axis=1) >= 0
        )
        labels = np.repeat(np.float32([0, 1]), len(logits) // 2)
        gradients, d_inputs = backward((gru.sigmoid(logits) - labels) / len(logits))
        updates = np.split(
            -lr_scale * self.settings.embedding_rate * d_inputs[:, 2:].swapaxes(0, 1),
            2,
            axis=2,
        )
        for encoded, (word_rows, gram_rows), grid, update in zip(
            batch, rows, grids, updates
        ):
            by_word = np.array(
                [
                    np.bincount(grid.ravel() + 1, channel.ravel())[1:]
                    for channel in update
                ],
                np.float32,
            )
            for column, word_update, gram_update in zip(
                self._embeddings.T, *np.split(by_word, 2)
            ):
                np.add.at(column, word_rows, word_update)
                by_byte = np.repeat(gram_update / encoded.sizes, encoded.sizes).astype(
                    np.float32
                )
                np.add.at(column, gram_rows.ravel(), np.tile(by_byte, len(gram_rows)))
        self._embeddings[-1] = 0
        return gradients

    def _logits(
        self,
        encoded: "_Reading",
        starts: np.ndarray,
        stops: np.ndarray,
        log_odds: np.ndarray,
    ) -> np.ndarray:
        inputs = self._inputs(encoded, self._rows(encoded), log_odds)
        logits = np.empty(len(starts), np.float32)
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            grid = encoded.grid(starts[batch], stops[batch], self.settings.window)
            logits[batch] = gru.run(
                self.weights, inputs.take(grid, axis=0).swapaxes(1, 2), grid >= 0
            )[0]
        return logits

    def _rows(self, encoded: "_Reading") -> tuple[np.ndarray, np.ndarray]:
        gram_rows = self._keys.get_indexer(encoded.gram_keys.ravel()).reshape(
            encoded.gram_keys.shape
        )
        return self._keys.get_indexer(encoded.word_keys), gram_rows

    def _inputs(
        self,
        encoded: "_Reading",
        rows: tuple[np.ndarray, np.ndarray],
        log_odds: np.ndarray,
    ) -> np.ndarray:
        """Build the input vector for each distinct word, followed by a zero row for padding."""
        word_rows, gram_rows = rows
        word_offsets = sizes_to_offsets(encoded.sizes)[:-1]
        gram_embeddings = (
            np.add.reduceat(
                self._embeddings.take(gram_rows, axis=0).sum(axis=0), word_offsets
            )
            / encoded.sizes[:, None]
        )
        max_gram_log_odds = np.maximum.reduceat(
            log_odds[gram_rows].max(axis=0), word_offsets
        )
        inputs = np.column_stack(
            (
                log_odds[word_rows],
                max_gram_log_odds,
                self._embeddings[word_rows],
                gram_embeddings,
            )
        )
        return np.pad(inputs.astype(np.float32), ((0, 1), (0, 0)))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5) for each input row.

    Null and blank texts score 0, and long texts are not truncated. Rows are scored independently, so ids may be
    duplicated or null. Other columns are ignored, and empty input gives empty output. No shuffle is needed.
    """
    scored = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), model.score(text_col).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Keep the rows that `score_toxicity` predicts as 0, preserving all columns."""
    return docs.where(model.score(text_col) < THRESHOLD)


class _Reading:
    """The words of some texts, and the features of each distinct word in lower case without punctuation.

    ``gram_keys`` has a column for each of a word's ``sizes`` bytes, boundary marks included, and a row per n-gram
    length. It holds 0 where an n-gram would run past the word's end.
    """

    def __init__(self, texts: pa.Array):
        self.words = EncodedWords(texts)
        normalized = pc.utf8_lower(
            pc.utf8_trim(self.words.vocabulary.cast(pa.string()), _PUNCTUATION)
        )
        padded = pc.binary_join_element_wise(" ", normalized, " ", "").cast(pa.binary())
        word_bytes = padded.to_pylist()
        self.sizes = byte_lengths(padded)
        self.word_keys = hash_all(word_bytes)
        symbols = _BYTE_SYMBOLS[
            np.frombuffer(b"".join(word_bytes) + bytes(max(_GRAM_BYTES)), np.uint8)
        ]
        remaining_bytes = np.repeat(np.cumsum(self.sizes), self.sizes) - np.arange(
            self.sizes.sum()
        )
        self.gram_keys = np.array(
            [
                rolling_hashes(symbols, size)[: len(remaining_bytes)]
                * (remaining_bytes >= size)
                for size in _GRAM_BYTES
            ]
        )

    def features(self) -> Iterator[np.ndarray]:
        """Yield the distinct feature keys of each text."""
        word_offsets = sizes_to_offsets(self.sizes)
        for start, stop in pairwise(self.words.offsets):
            codes = pd.unique(self.words.codes[start:stop])
            grams = self.gram_keys[
                :, concat_ranges(word_offsets[codes], self.sizes[codes])
            ]
            yield pd.unique(np.concatenate((self.word_keys[codes], grams[grams > 0])))

    def windows(
        self, settings: ToxicitySettings
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and stop of every window. A text's last window ends at its last word."""
        offsets = self.words.offsets
        lengths = np.diff(self.words.offsets)
        max_starts = np.maximum(lengths - settings.window, 0)
        counts = np.where(lengths > 0, 1 - -max_starts // settings.stride, 0)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = offsets[text_indices] + np.minimum(
            concat_ranges(0 * counts, counts) * settings.stride,
            max_starts[text_indices],
        )
        return (
            text_indices,
            starts,
            np.minimum(starts + settings.window, offsets[text_indices + 1]),
        )

    def grid(
        self, starts: np.ndarray, stops: np.ndarray, window_size: int
    ) -> np.ndarray:
        """Return a matrix of word codes with one window per column, padded with -1."""
        positions = starts + np.arange(window_size)[:, None]
        return np.where(
            positions < stops, self.words.codes.take(positions, mode="clip"), -1
        )


def _sanitize_utf8(text: Column) -> Column:
    return F.make_valid_utf8(text.cast("string"))


def _sample_class_texts(labelled: DataFrame, label: int, max_bytes: int) -> DataFrame:
    """Sample distinct texts of one class in ascending hash order, up to a total of ``max_bytes``."""
    eligible = labelled.where((F.col("label") == label) & (F.col("size") <= max_bytes))
    deduplicated = eligible.groupBy("text_hash", "label", "size").agg(
        F.min("doc_id").alias("doc_id")
    )
    candidates = sample_by_hash(
        deduplicated, "text_hash", max_bytes // _ROW_OVERHEAD_BYTES, eligible.count()
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("label").orderBy("text_hash")
    )
    return (
        candidates.withColumn("spent", cumulative_size)
        .where(F.col("spent") <= max_bytes)
        .select("doc_id", "text_hash", "label")
    )


def _collect_texts_by_class(sample: DataFrame) -> list[pa.Array]:
    """Collect the distinct clean and toxic texts of the size-limited sample, sorted for a deterministic order."""
    staged = stage_table(
        sample.select("label", _sanitize_utf8(F.col("text")).alias("text")).distinct()
    )
    texts_by_class = (
        staged.where(F.col("label") == label).toArrow()["text"] for label in (0, 1)
    )
    return [texts.combine_chunks().sort() for texts in texts_by_class]


def _count_features(texts_by_class: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that meet the minimum document frequency, with their document counts per class."""
    keys = np.empty(0, np.uint64)
    counts = np.empty((0, 2), np.int32)
    for label, texts in enumerate(texts_by_class):
        for chunk in slice_by_size(byte_lengths(texts), _CHUNK_BYTES):
            chunk_keys, doc_counts = np.unique(
                np.concatenate(list(_Reading(texts[chunk]).features())),
                return_counts=True,
            )
            new_keys = chunk_keys[
                keys.searchsorted(chunk_keys) == keys.searchsorted(chunk_keys, "right")
            ]
            insert_positions = keys.searchsorted(new_keys)
            keys = np.insert(keys, insert_positions, new_keys)
            counts = np.insert(counts, insert_positions, 0, axis=0)
            counts[keys.searchsorted(chunk_keys), label] += doc_counts
    is_frequent = counts.sum(axis=1) >= _MIN_DOCUMENTS
    return keys[is_frequent], counts[is_frequent]


def _log_odds(counts: np.ndarray, held_out: tuple[int, int] = (0, 0)) -> np.ndarray:
    """Compute each feature's toxicity log-odds ratio, smoothed towards 0, with a trailing 0 for unknown features."""
    class_priors = (counts.sum(axis=0) + 1) / (counts.sum() + 2)
    counts = (counts - held_out).clip(0)
    clean, toxic = np.log(counts / class_priors + _PRIOR_DOCUMENTS).T
    return np.append(
        np.where(counts.sum(axis=1) >= _MIN_DOCUMENTS, toxic - clean, 0), 0
    ).astype(np.float32)
