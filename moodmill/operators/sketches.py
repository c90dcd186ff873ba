"""Approximate aggregations. Each task emits a fixed-size sketch, so raw words and authors are not shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.keywords import (
    DEFAULT_KEYWORDS,
    Keywords,
    contains,
    tokenize_without_keywords,
    label_name,
)
from moodmill.functions.text import split_on_space
from moodmill.operators.arrays import POSITION_COL, explode_all
from moodmill.operators.summaries import sum_where, summary_rows

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A frequent-items sketch with n slots undercounts by at most 3.5 / n of all occurrences.
_SLOTS_PER_FREQUENT_WORD = 20
_QUANTILE_ACCURACY = 10_000


def vocabulary_size(
    tweets: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return exact row and token counts and approximate distinct tokens, overall and per keyword branch.

    Each token is added to one sketch, keyed by the branches its text matches. Sketches are then merged per scope.
    """
    branch_flags = {
        name: contains("text", keyword) for name, keyword in keywords.branches.items()
    }
    texts = (
        tweets.filter(F.col("text").isNotNull())
        .select("text")
        .withColumns(branch_flags)
    )
    partial_aggs = (
        explode_all(texts, split_on_space("text"), "token", list(branch_flags))
        .groupBy(*branch_flags)
        .agg(
            F.count_if(F.coalesce(POSITION_COL, F.lit(0)) == 0).alias("n_rows"),
            F.count("token").alias("n_tokens"),
            _distinct_sketch("token").alias("sketch"),
        )
    )

    def summarize_scope(scope: str, in_scope: Column) -> dict[str, Column | str]:
        return {
            "scope": scope,
            "n_rows": sum_where("n_rows", in_scope),
            "n_tokens": sum_where("n_tokens", in_scope),
            "distinct_tokens": F.hll_sketch_estimate(
                F.hll_union_agg(F.when(in_scope, F.col("sketch")))
            ),
        }

    return summary_rows(
        partial_aggs,
        [
            summarize_scope("all", F.lit(True)),
            *(summarize_scope(name, F.col(name)) for name in branch_flags),
        ],
    )


def frequent_words(df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every word that makes up at least ``min_share`` of a label's tokens after keyword removal.

    Words below half that share are never returned. The count error is less than a fifth of
    ``min_share`` times the label's token count.
    """
    max_words = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(_SLOTS_PER_FREQUENT_WORD / min_share)
    words = df.select(
        "label", F.explode(tokenize_without_keywords("text")).alias("token")
    )
    top_k_df = words.groupBy("label").agg(
        F.count("*").alias("label_tokens"),
        F.call_function(
            "approx_top_k", F.col("token"), F.lit(max_words), F.lit(max_items_tracked)
        ).alias("top"),
    )
    candidates = top_k_df.select(
        label_name(F.col("label")).alias("label"),
        F.inline("top").alias("token", "occurrences"),
        "label_tokens",
    )
    return candidates.filter(
        F.col("occurrences") >= 0.75 * min_share * F.col("label_tokens")
    )


def topic_authors(mentions: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct author count per topic and label."""
    return mentions.groupBy("topic", label_name(F.col("label")).alias("label")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(_distinct_sketch("user_id")).alias("authors"),
    )


def score_quantiles(scores: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return an observed ``score`` for each percentile ``pct``, with a rank error of at most 0.01%. Ignores nulls."""
    quantiles = F.percentile_approx(
        "score", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    n_scored = F.count("score")
    row_specs = [
        {"pct": pct, "score": quantiles[index], "n_scored": n_scored}
        for index, pct in enumerate(percentiles)
    ]
    return summary_rows(scores, row_specs)


def _distinct_sketch(column: str) -> Column:
    # Values are hashed first, because the sketch would skip the empty string.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _REGISTER_BITS
    )
