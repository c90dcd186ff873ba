"""Labeller diagnostics: corpus quality, error against hand labels and vocabulary coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.annotation import text_features
from moodmill.functions.keywords import (
    DEFAULT_KEYWORDS,
    LABELS,
    Keywords,
    has_keyword,
    keyword_label,
)
from moodmill.functions.text import NEGATIVE, POSITIVE, sentiment_to_label
from moodmill.operators.arrays import explode_elements
from moodmill.operators.evaluation import split_errors
from moodmill.operators.keyword_labels import keyword_rows
from moodmill.operators.labeller import (
    Labeller,
    billionths,
    count_features,
    prepare_labelled_corpus,
    log_odds,
    total_feature_count,
)
from moodmill.operators.lookup import Lookup
from moodmill.operators.messages import distinct_tweets
from moodmill.operators.splitting import TRAIN, VALID, in_split, train_valid_split
from moodmill.operators.summaries import share_of, stack_rows, sum_where, summary_rows
from moodmill.operators.trials import run_trials


def corpus_label_report(corpus: DataFrame) -> DataFrame:
    """Count corpus rows by ``status``: their class, or the reason the labeller excludes them."""
    sentiment = F.col("train_sentiment")
    status = (
        F.when(F.col("train_text").isNull(), "no_text")
        .when(sentiment.isNull(), "no_label")
        .when(sentiment.isin(POSITIVE, NEGATIVE), sentiment)
        .otherwise("other_label")
    )
    counts = corpus.groupBy(status.alias("status")).agg(
        F.count("*").alias("n_rows"), F.min("train_id").alias("first_train_id")
    )
    return counts.select(
        "status", "n_rows", share_of("n_rows").alias("row_share"), "first_train_id"
    )


def split_corpus(corpus: DataFrame) -> DataFrame:
    """Split the usable sentences 70/30 into training and validation sets by ``train_id``."""
    return train_valid_split(prepare_labelled_corpus(corpus), "train_id")


def holdout_predictions(
    corpus: DataFrame, max_n: int = 1, min_count: int = 1, top_k: int | None = None
) -> DataFrame:
    """Fit a labeller on the training split and return ``split``, ``label`` and ``prediction`` for each sentence."""
    sentences = split_corpus(corpus)
    labeller = Labeller.fit(sentences.filter(in_split(TRAIN)), max_n, min_count, top_k)
    scores = labeller.score(sentences, ["train_id", "split", "label"])
    return scores.select(
        "train_id",
        "split",
        "label",
        sentiment_to_label("sentiment").alias("prediction"),
    )


def cross_validate(corpus: DataFrame, n_folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation and return the error per fold. A row's fold is its id modulo ``n_folds``.

    Counts are additive, so features are counted once per fold and each fold's model sums the other folds' counts.
    """
    fold = F.col("fold")
    sentences = prepare_labelled_corpus(corpus).withColumn(
        "fold", F.pmod("train_id", F.lit(n_folds)).cast("int")
    )
    out_of_fold_weights = [
        billionths(
            log_odds(
                sum_where("n_positive", fold != i), sum_where("n_negative", fold != i)
            )
        )
        for i in range(n_folds)
    ]
    weights = (
        count_features(sentences, by=["fold"])
        .groupBy("feature")
        .agg(F.array(*out_of_fold_weights).alias("by_fold"))
    )

    group_cols = ["train_id", "fold", "label"]
    features = Lookup(weights, "feature").join(
        sentences, text_features("text"), group_cols
    )
    scores = features.groupBy(*group_cols).agg(
        sum_where(F.get("by_fold", fold)).alias("score")
    )
    return summary_rows(
        scores,
        [
            {"fold": i, **_error_aggregates(F.col("score"), fold == i)}
            for i in range(n_folds)
        ],
    )


def min_count_sweep(
    corpus: DataFrame, min_counts: Sequence[int] = (1, 2, 5, 20)
) -> DataFrame:
    """Report model size and validation error when features seen fewer than ``min_count`` times are dropped.

    Dropping a feature does not change the other weights, so all thresholds share one fit and one join.
    """
    sentences = split_corpus(corpus)
    weight = billionths(log_odds(F.col("n_positive"), F.col("n_negative")))
    counts = count_features(sentences.filter(in_split(TRAIN)))
    weights = Lookup(
        counts.select(
            "feature", weight.alias("billionths"), total_feature_count().alias("seen")
        ),
        "feature",
    )
    count_filters = [F.col("seen") >= min_count for min_count in min_counts]

    features = weights.join(
        sentences.filter(in_split(VALID)), text_features("text"), ["train_id", "label"]
    )
    scores = features.groupBy("train_id", "label").agg(
        F.array(*(sum_where("billionths", cond) for cond in count_filters)).alias(
            "scores"
        )
    )
    model_sizes = weights.table.agg(
        *(F.count_if(cond) for cond in count_filters)
    ).first()
    return summary_rows(
        scores,
        [
            {
                "min_count": min_count,
                "n_features": F.lit(size).cast("long"),
                **_error_aggregates(F.col("scores")[index]),
            }
            for index, (min_count, size) in enumerate(zip(min_counts, model_sizes))
        ],
    )


def option_sweep(
    corpus: DataFrame, param_grid: Sequence[tuple[int, int, int | None]]
) -> DataFrame:
    """Compute training and validation error for each ``(max_n, min_count, top_k)`` tuple, using the same split."""

    def run_trial(params: tuple[int, int, int | None]) -> DataFrame:
        param_cols = [
            F.lit(value).cast("int").alias(name)
            for name, value in zip(("max_n", "min_count", "top_k"), params)
        ]
        return split_errors(holdout_predictions(corpus, *params)).select(
            *param_cols, "*"
        )

    return stack_rows(run_trials(corpus.sparkSession, run_trial, param_grid))


def keyword_rule_predictions(
    corpus: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return the hand-labelled sentences that contain a keyword, with their keyword label as the ``prediction``."""
    sentences = prepare_labelled_corpus(corpus).filter(has_keyword("text", keywords))
    return sentences.withColumn("prediction", keyword_label("text", keywords))


def outcome_counts(scores: DataFrame) -> DataFrame:
    """Summarise `Labeller.score` output as one row of message counts by outcome. Zero scores also count as sad."""
    score = F.col("score")
    return scores.agg(
        sum_where("copies").alias("messages"),
        sum_where("copies", score.isNull()).alias("failures"),
        sum_where("copies", score.isNotNull()).alias("successes"),
        sum_where("copies", score > 0).alias("happy"),
        sum_where("copies", score <= 0).alias("sad"),
        sum_where("copies", score == 0).alias("zero_scores"),
    )


def keyword_agreement(tweets: DataFrame, labeller: Labeller) -> DataFrame:
    """Return the confusion matrix of keyword labels against the labeller's predictions, always as four rows."""

    def build_row(name: str, sentiment: str) -> dict[str, Column | str]:
        in_class = F.col("label") == LABELS[name]
        n_rows = sum_where("copies", in_class & (F.col("sentiment") == sentiment))
        share = F.try_divide(n_rows, sum_where("copies", in_class))
        return {
            "keyword_label": name,
            "sentiment": sentiment,
            "n_rows": n_rows,
            "label_share": share,
        }

    scores = labeller.score(keyword_rows(tweets), ["tweet_id", "label"])
    return summary_rows(
        scores,
        [
            build_row(name, sentiment)
            for name in LABELS
            for sentiment in (POSITIVE, NEGATIVE)
        ],
    )


def unknown_features(tweets: DataFrame, weights: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` out-of-vocabulary features by tweet count, with the share of tweets that contain each."""
    texts = distinct_tweets(tweets.filter(F.col("text").isNotNull()))
    features = explode_elements(texts, text_features("text"), "feature")
    # Aggregating first leaves one row per feature on both sides, so common words cannot skew the join.
    counts = features.groupBy("feature").agg(F.count("*").alias("n_tweets"))
    sort_order = [F.desc("n_tweets"), "feature"]
    top_features = (
        counts.join(weights, "feature", "left_anti").orderBy(*sort_order).limit(k)
    )
    return top_features.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank_no"),
        "feature",
        "n_tweets",
        (F.col("n_tweets") / texts.agg(F.count("*")).scalar()).alias("tweet_share"),
    )


def _error_aggregates(
    score: Column, row_filter: Column | bool = True
) -> dict[str, Column]:
    n_tested = F.count_if(F.lit(row_filter))
    errors = F.count_if(F.lit(row_filter) & ((score > 0) != (F.col("label") == 1)))
    return {
        "tested": n_tested,
        "errors": errors,
        "error_rate": F.try_divide(errors, n_tested),
    }
