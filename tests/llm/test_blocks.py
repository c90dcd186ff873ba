from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from moodmill.llm.arrays import EncodedWords, rolling_hashes, rolling_min
from moodmill.llm.blocks import RecordCodec, TextBlocks
from tests.llm.corpora import documents, make_rows_with_duplicates


@pytest.mark.parametrize(
    ("n_records", "n_receivers"), [(0, 3), (500, 2), (500, 60), (500, 10**6)]
)
def test_codec_routes_records_in_order_for_any_batch_size(n_records, n_receivers):
    note_codec = RecordCodec(0, "note", number=np.int64)
    other_codec = RecordCodec(1, number=np.int8)
    numbers = np.arange(n_records)
    receivers = numbers * 7919 % n_receivers
    texts = [b"\0x" * (number % 20) for number in numbers]
    packed = [
        note_codec.pack(sender, receivers, number=numbers, note=texts)
        for sender in (9, 4)
    ]
    packed = pa.concat_tables([*packed, other_codec.pack(4, receivers, number=numbers)])
    assert note_codec.unpack(
        packed.filter(packed["receiver"].to_numpy() == 0)
    ).to_pylist() == [
        {"number": number, "note": texts[number], "sender": sender}
        for sender in (4, 9)
        for number in numbers[receivers == 0]
    ]


def test_blocks_get_global_counts_and_duplicates_are_spread_across_blocks(spark):
    rows = make_rows_with_duplicates(0) + [
        (-i, "a much copied text " * 30) for i in range(1, 201)
    ]

    def parse(block):
        words = EncodedWords(block.texts)
        return SimpleNamespace(block=block, words=words, fingerprints=words.hashes())

    def build_counts_table(parsed, counts):
        words = parsed.words.vocabulary.take(parsed.words.codes).cast(pa.string())
        duplicate_counts = np.full(len(words), parsed.block.later_copy.sum())
        return pa.table(
            {
                "word": words,
                "total": counts.astype(np.int64),
                "copies": duplicate_counts,
            }
        )

    blocks = TextBlocks(documents(spark, rows), "doc_id", "text", block_bytes=10_000)
    actual = blocks.with_counts(
        parse, build_counts_table, "word string, total long, copies long", 6
    ).collect()
    word_counts = Counter(word for _, text in rows for word in text.split())
    assert len(actual) == word_counts.total() and all(
        row.total == word_counts[row.word] for row in actual
    )
    assert 0 < max(row.copies for row in actual) < 30


@pytest.mark.parametrize("width", [1, 2, 5, 13, 200, 201])
def test_rolling_hashes_and_min_match_brute_force(width):
    symbols = np.random.default_rng(0).choice(
        np.random.default_rng(1).integers(2**64, size=3, dtype=np.uint64), 200
    )
    windows = [
        tuple(symbols[start : start + width])
        for start in range(len(symbols) - width + 1)
    ]
    hashes = rolling_hashes(symbols, width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert rolling_min(symbols, width).tolist() == list(map(min, windows))
