"""Check that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from moodmill.operators.sketches import frequent_words, score_quantiles
from moodmill.plans import estimates
from tests import brute_force
from tests.comparison import collect_sorted_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tweets(data_dir) -> list[dict]:
    return [
        row
        for row in brute_force.read_rows(data_dir, "tweets")
        if row["text"] is not None
    ]


def group_by_label(tweets: list[dict]) -> dict[str, list[dict]]:
    return {
        name: [row for row in tweets if brute_force.keyword_label(row["text"]) == label]
        for name, label in (("happy", 1), ("sad", 0))
    }


def approx_count(exact_count: int):
    return pytest.approx(exact_count, abs=max(2, 0.05 * exact_count))


def test_vocabulary_size(spark, data_dir, tweets):
    expected = []
    for scope, keyword in (("all", ""), ("happy", "happy"), ("sad", "sad")):
        texts = [row["text"] for row in tweets if keyword in row["text"]]
        tokens = [token for text in texts for token in brute_force.space_tokens(text)]
        expected.append(
            (scope, len(texts), len(tokens), approx_count(len(set(tokens))))
        )
    assert (
        collect_sorted_rows(estimates.approx_vocabulary_size(spark, data_dir))
        == expected
    )


def test_frequent_words(spark, data_dir, tweets):
    report = estimates.approx_frequent_words(spark, data_dir).collect()
    for label, rows in group_by_label(tweets).items():
        counts = Counter(
            token
            for row in rows
            for token in brute_force.keyword_tokens(row["text"])
            if token
        )
        total = counts.total()
        estimates_by_token = {row.token: row for row in report if row.label == label}
        assert {
            token for token, count in counts.items() if count >= 0.002 * total
        } <= set(estimates_by_token)
        for token, row in estimates_by_token.items():
            assert counts[token] >= 0.001 * total
            assert (row.occurrences, row.label_tokens) == (
                pytest.approx(counts[token], abs=0.001 * total),
                total,
            )


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    text = F.expr(
        "CASE WHEN id % 500 = 0 THEN 'common' WHEN id % 1010 = 1 THEN 'rare' ELSE string(id) END"
    )
    df = spark.range(500_000).select(text.alias("text"), F.lit(1).alias("label"))
    assert collect_sorted_rows(frequent_words(df)) == [
        ("happy", "common", pytest.approx(1000, abs=200), 500_000)
    ]


def test_topic_authors(spark, data_dir, tweets):
    authors = defaultdict(list)
    for (topic,) in map(dict.values, brute_force.read_rows(data_dir, "topics")):
        for label, rows in group_by_label(tweets).items():
            for row in rows:
                if brute_force.mentions(row["text"], topic):
                    authors[topic, label].append(row["user_id"])
    expected = [
        (*key, len(ids), approx_count(len(set(ids) - {None})))
        for key, ids in sorted(authors.items())
    ]
    assert (
        collect_sorted_rows(estimates.approx_topic_authors(spark, data_dir)) == expected
    )


def test_score_quantiles(spark, data_dir, tweets):
    corpus = brute_force.read_rows(data_dir, "polarity_corpus")
    weights = brute_force.fit_weights(corpus) if corpus else {}
    scores = sorted(brute_force.score(row["text"], weights) for row in tweets)
    report = collect_sorted_rows(estimates.approx_score_quantiles(spark, data_dir))
    assert [(pct, n) for pct, _, n in report] == [
        (pct, len(scores)) for pct in (1, 10, 25, 50, 75, 90, 99)
    ]
    for pct, score, n in report:
        assert score in (scores or [None])
        tolerance = 0.005 * n + 1
        assert (
            bisect_left(scores, score) + 1 - tolerance
            <= n * pct / 100
            <= bisect_right(scores, score) + tolerance
        )


def test_score_quantiles_count_all_duplicate_scores(spark):
    rows = [(Decimal(-1), 100_000), (Decimal(2), 250_001), (Decimal(3), 1), (None, 9)]
    score_counts = spark.createDataFrame(rows, "score decimal(18,9), copies int")
    scores = score_counts.select(
        F.explode(F.array_repeat("score", "copies")).alias("score")
    )
    assert collect_sorted_rows(score_quantiles(scores, [25, 30, 100])) == [
        (25, -1, 350_002),
        (30, 2, 350_002),
        (100, 3, 350_002),
    ]
