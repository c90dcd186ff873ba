import random
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodmill.llm.queries import PIECE_MODEL
from moodmill.llm.token_counts import (
    PrefixCounter,
    longest_prefix_within,
    prefix_token_counts,
    read_piece_scores,
    tokens_in_prefix,
)
from moodmill.llm.vocabularies import vocabulary_path
from tests.llm.corpora import to_multiset, documents, edge_case_rows, prose

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "\r",
    "\n",
    *"▁ the ing a aaaa == ------- ); <s> <0x41> 語 𝔘".split(),
]


@pytest.fixture(scope="module")
def count():
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(vocabulary_path(PIECE_MODEL))
    )
    return lambda text: len(model.encode(text))


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(read_piece_scores(vocabulary_path(PIECE_MODEL)))


def test_token_counts_match_sentencepiece(spark, count):
    rows = edge_case_rows() + [
        (20, prose(random.Random(0), 400_000)),
        (21, "x" * 100_000),
        (22, " " * 10_000),
    ]
    actual = (
        prefix_token_counts(documents(spark, rows), vocabulary_path(PIECE_MODEL))
        .drop("prefix_steps")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, len((text or "").encode()), count(text or "")) for doc_id, text in rows
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_token_counts_match_sentencepiece_for_every_prefix(counter, count, text):
    deltas = np.frombuffer(counter.steps([text])[0], np.int8).tolist()
    assert list(accumulate(deltas)) == [
        count(text[: end + 1]) for end in range(len(text))
    ]


def test_saved_table_supports_truncation_and_token_budget_queries(
    spark, count, tmp_path
):
    text = "International  cooperation, naïvely 😀!"
    counts = [count(text[:end]) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = prefix_token_counts(
        documents(spark, [(1, text)]), vocabulary_path(PIECE_MODEL)
    )
    counts_df.write.parquet(str(tmp_path / "table"))

    limits = [None, -1, *range(len(text) + 3)]
    limits_df = spark.read.parquet(str(tmp_path / "table")).withColumn(
        "limit", F.explode(F.lit(limits))
    )
    query_fns = (tokens_in_prefix, longest_prefix_within)
    result_df = limits_df.select(
        "limit",
        *(query_fn("prefix_steps", limits_df["limit"]) for query_fn in query_fns),
    )
    expected = [
        (
            n,
            count(text[:n]),
            max(end for end, n_tokens in enumerate(counts) if n_tokens <= n),
        )
        for n in limits[2:]
    ]
    assert to_multiset(result_df.collect()) == to_multiset(
        [(None, None, None), (-1, 0, 0), *expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        prefix_token_counts(
            documents(spark, []), vocabulary_path(PIECE_MODEL)
        ).collect()
        == []
    )
