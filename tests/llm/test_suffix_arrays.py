import random

import numpy as np
import pyarrow as pa
import pytest

from moodmill.llm.suffix_arrays import TieredSuffixIndex, remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    prose,
    make_rows_with_duplicates,
)


@pytest.mark.parametrize(
    ("length", "layout"),
    [
        (400, {}),
        (100, {"block_bytes": 8000, "batch_bytes": 700, "crowd": 6}),
        (7, {"batch_bytes": 2000, "crowd": 40}),
        (1, {}),
    ],
)
def test_matches_brute_force_regardless_of_partitioning(spark, length, layout):
    rows = make_rows_with_duplicates(length) + edge_case_rows()
    actual = remove_repeated_bytes(documents(spark, rows), length, **layout).collect()
    assert to_multiset(actual) == to_multiset(brute_force.repeated_bytes(rows, length))


def test_match_must_reach_min_length_within_one_document(spark):
    rows = list(
        enumerate(
            [
                "<0123456789>",
                "[0123456789]",
                "(abcdefghi)",
                "{abcdefghi}",
                "01234",
                "56789",
            ],
            1,
        )
    )
    actual = {
        row.doc_id: row.kept
        for row in remove_repeated_bytes(documents(spark, rows), 10).collect()
    }
    assert actual == {
        1: b"<>",
        2: b"[]",
        3: b"(abcdefghi)",
        4: b"{abcdefghi}",
        5: b"01234",
        6: b"56789",
    }


def test_removes_duplicate_passage_at_end_of_very_long_document(spark):
    rng = random.Random(0)
    prefix = prose(rng, 800_000)
    passage = prose(rng, 100)
    actual = remove_repeated_bytes(
        documents(spark, [(1, f"{prefix}!{passage}"), (2, passage)])
    ).collect()
    assert {row.doc_id: row.kept for row in actual} == {
        1: f"{prefix}!".encode(),
        2: b"",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_equal_size_levels_merge_and_remain_searchable():
    def make_batch(start, text):
        return pa.table(
            {"sender": [0], "start": [start], "lead": [0], "context": [text]}
        )

    index = TieredSuffixIndex(4)
    for i in range(11):
        assert index.add(make_batch(10 * i, b"%04d" % (7919 * i % 10_000))) == []
    assert [size for size, _ in index.levels] == [8, 2, 1]
    assert all(
        (level["suffix"][:-1] <= level["suffix"][1:]).all() for _, level in index.levels
    )
    assert sorted(np.concatenate(index.add(make_batch(500, b"7919"))).tolist()) == [
        [0, 10, 11],
        [0, 500, 501],
    ]
    assert [size for size, _ in index.levels] == [8, 4]
