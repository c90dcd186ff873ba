import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm.components import connected_components
from moodmill.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from moodmill.llm.set_trie import SetTrie
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    documents,
    apply_random_edits,
    edge_case_rows,
    prose,
    make_rows_with_duplicates,
)


def collect_components(spark, rows, *args, **kwargs):
    groups_df = group_near_duplicates(documents(spark, rows), *args, **kwargs)
    return to_multiset(
        groups_df.select(
            "doc_id", "n_shingles", "component_id", "component_size"
        ).collect()
    )


def test_matches_brute_force(spark):
    rng = random.Random(0)
    long_text = prose(rng, 200_000)
    rows = (
        make_rows_with_duplicates(1, 150)
        + edge_case_rows()
        + [(20, long_text), (21, apply_random_edits(rng, long_text, 50))]
    )
    assert collect_components(spark, rows, 4, 0.85) == to_multiset(
        brute_force.near_duplicate_groups(rows, 4, 0.85)
    )


def test_tiling_candidate_groups_preserves_components(spark):
    rng = random.Random(2)
    texts = [prose(rng, 60)]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(1, 7)))
    rows = list(enumerate(texts))
    actual = collect_components(
        spark, rows, 2, 0.8, block_bytes=9000, tile_shingles=150
    )
    assert actual == to_multiset(brute_force.near_duplicate_groups(rows, 2, 0.8))


def test_direct_links_are_counted_once_across_candidate_groups_and_tiles(spark):
    rows = make_rows_with_duplicates(3, 150) + edge_case_rows()
    actual = group_near_duplicates(
        documents(spark, rows), 3, 0.5, tile_shingles=400, count_links=True
    ).collect()
    shingle_sets = [brute_force.shingles(text, 3) for _, text in rows]
    link_counts = [
        sum(0 < len(a | b) <= 2 * len(a & b) for b in shingle_sets if b is not a)
        for a in shingle_sets
    ]
    assert to_multiset((row.doc_id, row.n_links) for row in actual) == to_multiset(
        zip((doc_id for doc_id, _ in rows), link_counts)
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("A", 17)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    assert collect_components(spark, rows, 1, 0.85) == to_multiset(
        [(1, 20, 1, 2), (2, 17, 1, 2), (3, 100, 3, 1), (4, 84, 4, 1)]
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(random.Random(0), 200)
    docs_df = documents(
        spark,
        [
            (None, text),
            (5, text + " x"),
            (5, text + " x"),
            (7, text),
            (8, None),
            (9, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [5, 8, 9]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        group_near_duplicates(documents(spark, []), threshold=0)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2))),
    st.sampled_from([0.3, 0.6, 0.8, 1]),
)
def test_trie_grouping_matches_pairwise_comparison(set_specs, threshold):
    trie = SetTrie(Fraction(str(threshold)))
    for set_id, (shared, n_unique) in enumerate(set_specs):
        trie.link(set_id, np.array(sorted(shared)), len(shared) + n_unique)
    sets = [
        shared | {(set_id, i) for i in range(n_unique)}
        for set_id, (shared, n_unique) in enumerate(set_specs)
    ]
    component_ids = dict(trie.links())
    assert [
        component_ids.get(set_id, set_id) for set_id in range(len(sets))
    ] == brute_force.linked_groups(sets, threshold)


def test_trie_avoids_all_pairs_comparison_of_near_duplicates():
    rng = np.random.default_rng(0)
    trie = SetTrie(Fraction(4, 5))
    for set_id in range(3000):
        trie.link(set_id, np.sort(rng.choice(200, 196, replace=False)), 200)
    assert len(trie.links()) == 2999
    assert trie.nodes_compared < 3000 * 50


def test_connected_components_on_chain_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(100, leaf) for leaf in range(101, 140)]
        + [(200, 200)]
    )
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    component_ids = {row.node: row.component for row in components_df.collect()}
    assert len(component_ids) == 102
    assert [
        len({component_ids[node] for node in nodes})
        for nodes in (range(61), range(100, 140), component_ids)
    ] == [1, 1, 3]
