"""A negation-aware Naive Bayes labeller whose model is a table of feature weights.

It follows Narayanan, Arora and Bhatia, "Fast and accurate sentiment classification using an
enhanced Naive Bayes model" (2013): a feature counts once per text, and a word seen in one class is
also evidence for its negated form in the other. Fitting is a grouped count and scoring can be a
join, so the vocabulary never has to fit on one machine.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.annotation import NEGATION_PREFIX, text_features
from moodmill.functions.hashing import is_sampled
from moodmill.functions.text import (
    NEGATIVE,
    POSITIVE,
    sentiment_to_label,
    split_on_space,
)
from moodmill.operators.annotation import finish_annotations
from moodmill.operators.arrays import POSITION_COL, explode_elements
from moodmill.operators.lookup import SAMPLE_FRACTION, Lookup
from moodmill.operators.row_sums import RowSums, add_up
from moodmill.operators.summaries import top_per_group
from moodmill.sources.scratch import stage_table

# Weights have nine decimal places and are summed as fixed-point integers (billionths), so sums are exact in any order.
WEIGHT_TYPE = "decimal(18,9)"
_WEIGHT_RESOLUTION = Decimal("1e-9")
_HALF_BITS = 18


def prepare_labelled_corpus(corpus: DataFrame) -> DataFrame:
    """Filter to rows with non-null text and a positive or negative sentiment, adding ``text`` and a 0/1 ``label``."""
    is_usable = F.col("train_text").isNotNull() & F.col("train_sentiment").isin(
        POSITIVE, NEGATIVE
    )
    label = sentiment_to_label("train_sentiment")
    return corpus.filter(is_usable).withColumns(
        {"text": F.col("train_text"), "label": label}
    )


def count_features(
    sentences: DataFrame, max_n: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_positive`` and ``n_negative`` per ``feature`` in `prepare_labelled_corpus` output, batch or streaming.

    A unigram and its negated form have swapped class counts, so both are aggregated under the base word
    and expanded afterwards. Longer n-grams count only towards their own class.
    """
    feature = F.col("feature")
    is_unigram = ~feature.contains(" ")
    is_negated = is_unigram & feature.startswith(NEGATION_PREFIX)
    base_feature = F.when(
        is_negated, F.substr(feature, F.lit(len(NEGATION_PREFIX) + 1))
    ).otherwise(feature)

    occurrences = explode_elements(
        sentences, text_features("text", max_n), "feature", [*by, "label"]
    ).select(
        *by,
        base_feature.alias("feature"),
        ((F.col("label") == 1) != is_negated).alias("positive"),
    )
    counts = occurrences.groupBy(*by, "feature").agg(
        F.count_if("positive").alias("n_positive"),
        F.count_if(~F.col("positive")).alias("n_negative"),
    )
    base_row = F.struct("feature", "n_positive", "n_negative")
    negated_row = F.struct(
        F.concat(F.lit(NEGATION_PREFIX), feature).alias("feature"),
        F.col("n_negative").alias("n_positive"),
        F.col("n_positive").alias("n_negative"),
    )
    return counts.select(
        *by,
        F.inline(
            F.when(is_unigram, F.array(base_row, negated_row)).otherwise(
                F.array(base_row)
            )
        ),
    )


def total_feature_count() -> Column:
    """Return a feature's total count across both classes."""
    return F.col("n_positive") + F.col("n_negative")


def log_odds(n_positive: Column, n_negative: Column) -> Column:
    """Compute a feature's log-odds weight from its class counts, with Laplace (add-one) smoothing."""
    return F.log((n_positive + 1) / (n_negative + 1))


def billionths(weight: Column) -> Column:
    """Round a weight to nine decimal places and convert it to a fixed-point integer in billionths."""
    return (weight.cast(WEIGHT_TYPE) * int(1 / _WEIGHT_RESOLUTION)).cast("long")


def with_feature_weights(counts: DataFrame, equalize: bool = False) -> DataFrame:
    """Add each feature's ``weight`` at full precision.

    With ``equalize`` the weights are also corrected for imbalance in the total counts per class. Unigrams
    alone cannot cause an imbalance, since each has a negated form counted in the other class.
    """
    weight = log_odds(F.col("n_positive"), F.col("n_negative"))
    if equalize:
        pos_total, neg_total = _class_totals(counts)
        weight += F.when(
            (pos_total > 0) & (neg_total > 0), F.log(F.try_divide(neg_total, pos_total))
        ).otherwise(0.0)
    return counts.withColumn("weight", weight)


def select_top_features(counts: DataFrame, k: int) -> DataFrame:
    """Select the top ``k`` features by mutual ``information`` with the class, in nats, breaking ties by feature."""
    pos_total, neg_total = _class_totals(counts)
    with_totals = counts.withColumns({"_positive": pos_total, "_negative": neg_total})
    scored = with_totals.select(
        *counts.columns, _mutual_information().alias("information")
    )
    return scored.orderBy(F.desc("information"), "feature").limit(k)


def fit_polarity(
    corpus: DataFrame, max_n: int = 1, min_count: int = 1, top_k: int | None = None
) -> DataFrame:
    """Learn ``feature``, ``n_positive``, ``n_negative`` and ``weight`` from ``train_text`` and ``train_sentiment``.

    ``max_n`` sets the maximum n-gram length, ``min_count`` drops rarer features and ``top_k``
    keeps only the most informative. Without those options the corpus may be a streaming DataFrame.
    """
    counts = count_features(prepare_labelled_corpus(corpus), max_n).filter(
        total_feature_count() >= min_count
    )
    if top_k is not None:
        counts = select_top_features(counts, top_k).drop("information")
    weights = with_feature_weights(counts, equalize=max_n > 1 or top_k is not None)
    return weights.withColumn("weight", F.col("weight").cast(WEIGHT_TYPE))


class Labeller:
    """Scores texts using weights from `fit_polarity`. ``max_n`` must match the value used for fitting."""

    def __init__(self, weights: DataFrame, max_n: int = 1):
        self._weights = Lookup(
            weights.select("feature", billionths(F.col("weight")).alias("billionths")),
            "feature",
        )
        self._max_n = max_n

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        max_n: int = 1,
        min_count: int = 1,
        top_k: int | None = None,
    ) -> "Labeller":
        """Fit a labeller on the corpus."""
        return cls(fit_polarity(corpus, max_n, min_count, top_k), max_n)

    def score(
        self,
        df: DataFrame,
        key_cols: Sequence[str] = ("tweet_id",),
        text_col: str = "text",
    ) -> DataFrame:
        """Return one row per key with its ``copies``, ``score``, ``sentiment`` and ``known_features``.

        Rows with the same key must have the same text. Weights are aggregated map-side, so only
        keys and partial sums are shuffled. Only a score above 0 is positive, so a text with only
        out-of-vocabulary words is negative. Null text yields nulls.
        """
        group_cols = [*key_cols, "_has_text"]
        has_text = F.col("_has_text")
        texts = df.withColumn("_has_text", F.col(text_col).isNotNull())
        features = self._weights.join(
            texts, text_features(text_col, self._max_n), group_cols
        )
        sums = features.groupBy(*group_cols).agg(
            F.count_if(F.coalesce(POSITION_COL, F.lit(0)) == 0).alias("copies"),
            F.count("billionths").alias("known"),
            # Sum the high and low bits separately to avoid overflow, even with a trillion duplicates of a text.
            F.sum(F.shiftright("billionths", _HALF_BITS)).alias("high"),
            F.sum(F.pmod("billionths", F.lit(2**_HALF_BITS))).alias("low"),
        )
        total = F.when(
            has_text,
            F.expr(
                f"coalesce(shiftleft(high div copies, {_HALF_BITS}) + low div copies, 0)"
            ),
        )
        return sums.select(
            *key_cols,
            "copies",
            _billionths_to_weight(total).alias("score"),
            _verdict(total).alias("sentiment"),
            F.when(has_text, F.expr("int(known div copies)")).alias("known_features"),
        )

    def with_scores(
        self, df: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add the score of ``text_col`` to every row, or null if the text is null. No id column is required.

        If the weights fit the broadcast budget, they are summed within each row, with no join or shuffle.
        Otherwise common features are still summed that way, and only rows with a rare feature are shuffled.
        """
        features = text_features(text_col, self._max_n)
        if self._weights.fits_broadcast:
            summed = self._row_sums.add(df, features, "_total")
        else:
            summed = self._sums_of_many(df, features)
        score = F.when(
            F.col(text_col).isNotNull(), _billionths_to_weight(F.col("_total"))
        )
        return summed.withColumn(score_col, score).drop("_total")

    def annotate(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``result_sentiment``, the sentiment predicted from the `with_scores` score, to every row."""
        scored = self.with_scores(df, text_col, "result_sentiment")
        return scored.withColumn(
            "result_sentiment", _verdict(F.col("result_sentiment"))
        )

    def explain(self, tweets: DataFrame, k: int = 3) -> DataFrame:
        """Return each tweet's top ``k`` features by absolute weight. Tweet ids must be unique."""
        features = text_features("text", self._max_n)
        if self._weights.fits_broadcast:
            top_features = _top_features_by_weight(
                self._weights.join(tweets, features, ["tweet_id"]), k
            )
        else:
            top_features = self._heaviest_of_many(tweets, features, k)
        return top_features.select(
            "tweet_id",
            "rank_no",
            "feature",
            _billionths_to_weight(F.col("billionths")).alias("weight"),
        )

    def _sums_of_many(self, df: DataFrame, features: Column) -> DataFrame:
        """Add ``_total`` when the weights exceed the broadcast budget. Rare-feature sums are joined back on a row id."""
        common_weights = self._weights.common_entries(
            df.sample(SAMPLE_FRACTION, seed=0), features
        )
        keep_cols = [*df.columns, F.monotonically_increasing_id().alias("_row")]
        staged = _reduce_common(
            df, features, keep_cols, common_weights, "billionths", add_up
        )
        pending = staged.filter("_pending")
        rare_weights = self._weights.join_rare(
            pending, "_features", ["_row"], common_weights
        ).filter(F.col("billionths") != 0)
        with_rare_sums = pending.join(
            rare_weights.groupBy("_row").agg(F.sum("billionths").alias("_rare")),
            "_row",
            "left",
        )
        combined = staged.filter(~F.col("_pending")).unionByName(
            with_rare_sums, allowMissingColumns=True
        )
        return combined.select(
            *df.columns, (F.col("_reduced") + F.zeroifnull("_rare")).alias("_total")
        )

    def _heaviest_of_many(
        self, tweets: DataFrame, features: Column, k: int
    ) -> DataFrame:
        """Compute `_top_features_by_weight` when the weights exceed the broadcast budget.

        Only tweets with a rare feature are shuffled.
        """
        # Sample by id so that Spark can push the filter below an upstream deduplication on id.
        sample = tweets.filter(
            is_sampled(F.col("tweet_id"), SAMPLE_FRACTION, seed="common")
        )
        common_weights = self._weights.common_entries(sample, features)
        ranked_weights = common_weights.withColumn(
            "_rank", F.row_number().over(Window.orderBy(*_weight_sort_order()))
        )
        staged = _reduce_common(
            tweets,
            features,
            ["tweet_id"],
            ranked_weights,
            "_rank",
            lambda ranks: F.slice(F.sort_array(ranks), 1, max(k, 0)),
        )

        def get_top_common_features(df: DataFrame) -> DataFrame:
            ranks = explode_elements(
                df, F.col("_reduced").cast("array<int>"), "_rank", ["tweet_id"]
            )
            joined = ranks.join(F.broadcast(ranked_weights), "_rank").filter(
                F.col("billionths") != 0
            )
            return joined.select(
                "tweet_id",
                "feature",
                "billionths",
                (F.col(POSITION_COL) + 1).alias("rank_no"),
            )

        pending = staged.filter("_pending")
        rare_weights = self._weights.join_rare(
            pending, "_features", ["tweet_id"], common_weights
        ).drop(POSITION_COL)
        reranked = _top_features_by_weight(
            get_top_common_features(pending).drop("rank_no").unionByName(rare_weights),
            k,
        )
        return get_top_common_features(staged.filter(~F.col("_pending"))).unionByName(
            reranked
        )

    @cached_property
    def _row_sums(self) -> RowSums:
        return RowSums(self._weights, "billionths")


def score_polarity(tweets: DataFrame, weights: DataFrame, max_n: int = 1) -> DataFrame:
    """Compute ``score``, ``sentiment`` and ``known_features`` for each distinct ``tweet_id``."""
    return Labeller(weights, max_n).score(tweets).drop("copies")


def weak_label(
    messages: DataFrame, corpus: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Fit a labeller on the corpus and add its prediction for ``text_col`` to each message as ``final_sentiment``."""
    return finish_annotations(
        Labeller.fit(corpus).annotate(messages, text_col), ["result_sentiment"]
    )


def model_examples(messages: DataFrame, labeller: Labeller) -> DataFrame:
    """Return messages with non-null ``text``, adding the labeller's predicted ``label`` and the raw ``tokens``."""
    annotated = labeller.annotate(messages.filter(F.col("text").isNotNull()))
    labelled = annotated.withColumn(
        "label", sentiment_to_label("result_sentiment")
    ).drop("result_sentiment")
    return labelled.withColumn("tokens", split_on_space("text"))


def _reduce_common(
    df: DataFrame,
    features: Column,
    keep_cols: Sequence[Column | str],
    common_weights: DataFrame,
    value_col: str,
    reduce_fn: Callable[[Column], Column],
) -> DataFrame:
    """Stage ``keep_cols`` with ``_reduced``, the result of ``reduce_fn`` on the values of each row's common features.

    Rows that have any other features are flagged ``_pending``, and ``_features`` is stored only for those rows.
    """
    lookup = Lookup(
        common_weights.select("feature", F.zeroifnull(value_col).alias(value_col)),
        "feature",
    )
    with_values = RowSums(lookup, value_col).values(
        df.withColumn("_features", features), F.col("_features"), "_known"
    )
    is_pending = F.col("_features").isNotNull() & (
        F.size("_known") < F.size("_features")
    )
    pending_cols = [
        is_pending.alias("_pending"),
        F.when(is_pending, F.col("_features")).alias("_features"),
    ]
    return stage_table(
        with_values.select(
            *keep_cols, reduce_fn(F.col("_known")).alias("_reduced"), *pending_cols
        )
    )


def _top_features_by_weight(features: DataFrame, k: int) -> DataFrame:
    """Return each tweet's top ``k`` features by absolute weight, ranked in ``rank_no``."""
    return top_per_group(
        features.filter(F.col("billionths") != 0), ["tweet_id"], _weight_sort_order(), k
    )


def _weight_sort_order() -> list[Column | str]:
    return [F.abs("billionths").desc_nulls_last(), "feature"]


def _verdict(score: Column) -> Column:
    return F.when(score > 0, POSITIVE).when(score <= 0, NEGATIVE)


def _billionths_to_weight(scaled_weight: Column) -> Column:
    return (scaled_weight.cast("decimal(18,0)") * F.lit(_WEIGHT_RESOLUTION)).cast(
        WEIGHT_TYPE
    )


def _class_totals(counts: DataFrame) -> tuple[Column, Column]:
    totals = counts.agg(
        F.array(F.sum("n_positive"), F.sum("n_negative")).cast("array<double>")
    ).scalar()
    return totals[0], totals[1]


def _mutual_information() -> Column:
    """Compute mutual information from the contingency table [[n_positive, n_negative], [other positives, other negatives]].

    Every cell differs from its expected count by the table's determinant divided by its total, so
    ``log1p`` keeps tiny values accurate. Cells are summed in pairs so that swapped counts tie exactly.
    """
    pos_total = F.col("_positive")
    neg_total = F.col("_negative")
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    determinant = n_positive * neg_total - n_negative * pos_total

    def cell_term(count: Column, deviation: Column, marginal_product: Column) -> Column:
        return F.when(
            count > 0, count * F.log1p(F.try_divide(deviation, marginal_product))
        ).otherwise(0.0)

    def row_term(pos: Column, neg: Column, deviation: Column) -> Column:
        return cell_term(pos, deviation, (pos + neg) * pos_total) + cell_term(
            neg, -deviation, (pos + neg) * neg_total
        )

    present_term = row_term(n_positive, n_negative, determinant)
    absent_term = row_term(pos_total - n_positive, neg_total - n_negative, -determinant)
    return (present_term + absent_term) / (pos_total + neg_total)
