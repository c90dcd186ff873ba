"""Find topic mentions in text using case-insensitive substring matching."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.text import fold_case
from moodmill.operators.lookup import Lookup

# Above roughly this many topics, searching each text for every topic costs more than a join.
MAX_INLINE_TOPICS = 64

_ANCHOR_BYTES = 4


def topic_mentions(
    df: DataFrame,
    topics: DataFrame,
    max_inline: int = MAX_INLINE_TOPICS,
    annotate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each row once per ``topic`` that its ``text`` mentions, keeping the spelling from ``topics``.

    Up to ``max_inline`` topics are inlined into the search expression, avoiding a join. Longer lists
    are joined on an anchor, each topic's least common byte n-gram across all topics. The anchor acts
    as a blocking key, so a text is only compared with candidate topics.

    ``annotate`` adds columns that are expensive to compute. It is only applied to rows that mention a topic.
    """
    patterns = topics.select("topic", fold_case("topic").alias("_needle"))
    inline_patterns = patterns.take(max_inline + 1)
    normalized_df = df.withColumn("_folded", fold_case("text"))
    if len(inline_patterns) > max_inline:
        mentions = _join_on_anchors(normalized_df, patterns).select(
            *df.columns, "topic"
        )
        return annotate(mentions) if annotate else mentions

    match_exprs = [
        F.when(F.col("_folded").contains(pattern), topic)
        for topic, pattern in inline_patterns
    ]
    matched_topics = F.array(*match_exprs).cast("array<string>")
    if annotate:
        # Wrap the search in a generator so that predicate pushdown does not evaluate it twice.
        matches_df = normalized_df.select(
            *df.columns, F.explode(F.array(matched_topics)).alias("topic")
        )
        matches_df = annotate(matches_df.filter(F.array_max("topic").isNotNull()))
    else:
        matches_df = normalized_df.select(*df.columns, matched_topics.alias("topic"))
    other_cols = [name for name in matches_df.columns if name != "topic"]
    return matches_df.select(
        *other_cols, F.explode_outer("topic").alias("topic")
    ).filter(F.col("topic").isNotNull())


def _join_on_anchors(normalized_df: DataFrame, patterns: DataFrame) -> DataFrame:
    pattern = F.col("_needle").cast("binary")
    last_start = F.greatest(F.length(pattern) - _ANCHOR_BYTES + 1, F.lit(1))
    pattern_ngrams = F.transform(
        F.sequence(F.lit(1), last_start),
        lambda start: _encode_byte_slice(pattern, start, _ANCHOR_BYTES),
    )
    ngrams_df = patterns.withColumn(
        "_anchor", F.explode(F.array_distinct(pattern_ngrams))
    )
    rarest_ngram = F.min_by("_anchor", F.struct("count", "_anchor")).alias("_anchor")
    ngram_counts = ngrams_df.join(ngrams_df.groupBy("_anchor").count(), "_anchor")
    anchor_lookup = Lookup(
        ngram_counts.groupBy(*patterns.columns).agg(rarest_ngram), "_anchor"
    )
    anchor_sizes = anchor_lookup.table.agg(
        F.collect_set(F.length(F.unhex("_anchor")))
    ).first()[0]

    def extract_ngrams(text: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) + 1)
        ngrams_by_size = [
            F.transform(starts, lambda start: _encode_byte_slice(text, start, size))
            for size in anchor_sizes
        ]
        return F.array_distinct(F.concat(*ngrams_by_size))

    anchors = F.transform(F.array(F.col("_folded").cast("binary")), extract_ngrams)[0]
    return anchor_lookup.join(normalized_df, anchors, normalized_df.columns).filter(
        F.contains("_folded", "_needle")
    )


def _encode_byte_slice(binary_col: Column, start: Column | int, size: int) -> Column:
    """Hex-encode a byte slice. Slicing strings or deduplicating byte arrays would take quadratic time."""
    return F.hex(F.substring(binary_col, start, size))
