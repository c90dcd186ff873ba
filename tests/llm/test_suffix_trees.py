import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from moodmill.llm.arrays import EncodedWords, valid_window_starts
from moodmill.llm.corpus import select_texts
from moodmill.llm.suffix_trees import (
    SuffixTree,
    estimate_frequent_prefixes,
    remove_repeated_words,
    hash_shortest_rare_prefixes,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    prose,
    make_rows_with_duplicates,
)


@pytest.mark.parametrize(
    ("window", "layout"),
    [
        (13, {}),
        (4, {"block_bytes": 8000, "group_suffixes": 200}),
        (1, {"group_suffixes": 900}),
    ],
)
def test_matches_brute_force_regardless_of_partitioning(spark, window, layout):
    rows = make_rows_with_duplicates(window) + edge_case_rows()
    actual = remove_repeated_words(documents(spark, rows), window, **layout).collect()
    assert to_multiset(actual) == to_multiset(brute_force.repeated_words(rows, window))


def test_earliest_document_keeps_all_occurrences_of_duplicate_passage(spark):
    rows = [(2, "x a b c y A b c"), (1, "a b c - a b c"), (3, "b\tc\ny z")]
    actual = {
        row.doc_id: row.kept_text
        for row in remove_repeated_words(documents(spark, rows), 3).collect()
    }
    assert actual == {1: "a b c - a b c", 2: "x y A b c", 3: "z"}


def test_removes_duplicate_passage_at_end_of_very_long_document(spark):
    rng = random.Random(0)
    prefix = prose(rng, 800_000)
    passage = prose(rng, 60)
    actual = remove_repeated_words(
        documents(spark, [(2, f"{prefix} {passage}"), (1, passage)])
    ).collect()
    assert {row.doc_id: row.kept_text for row in actual} == {1: passage, 2: prefix}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_words(documents(spark, [])).collect() == []


def test_suffixes_share_node_only_when_equal_to_full_depth():
    tree = SuffixTree(np.array([[1, 2, 3], [1, 2, 4], [1, 2, 3], [0, 2, 3], [1, 2, 3]]))
    assert tree.leaves.tolist() == [0, 2, 4]
    assert tree.later_leaves(np.array([7, 1, 5, 1, 5])).tolist() == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_prefixes_are_extended_until_suffix_groups_fit_size_limit(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"of the {prose(rng, 1)}" for _ in range(100)) for _ in range(100)
    ]
    frequent_prefixes = estimate_frequent_prefixes(
        select_texts(documents(spark, list(enumerate(texts)))), 13, group_suffixes=1000
    )
    words = EncodedWords(pa.array(texts))
    prefix_hashes = hash_shortest_rare_prefixes(
        words.hashes(), valid_window_starts(words.offsets, 13), 13, frequent_prefixes
    )
    group_sizes = Counter(prefix_hashes.tolist())
    assert max(group_sizes.values()) < 1000
    assert len(group_sizes) < len(prefix_hashes) / 3
