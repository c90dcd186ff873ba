"""Train, evaluate and apply gradient-boosted tree classifiers."""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.keywords import keyword_tokens, optional_keyword_label
from moodmill.functions.text import split_on_space
from moodmill.jobs.classification import backtest, classify_archive, train_and_save
from moodmill.jobs.sentiment import run_keyword_job, run_model_job, save_failed_records
from moodmill.operators.boosting import (
    DEEP_TREE_SETTINGS,
    DEFAULT_TREE_SETTINGS,
    TreeSettings,
    bucket_importances,
    fit_and_predict,
    predict_probabilities,
    train_gbt,
)
from moodmill.operators.evaluation import threshold_report, validation_breakdown
from moodmill.operators.features import bucket_top_tokens
from moodmill.operators.keyword_labels import keyword_examples, split_keyword_examples
from moodmill.operators.labeller_checks import split_corpus
from moodmill.operators.polarity_reports import predicted_share
from moodmill.operators.splitting import TRAIN, VALID, in_split
from moodmill.operators.topics import topic_mentions
from moodmill.operators.trials import fit_if_possible, predict_if_fitted
from moodmill.sources.line_archive import restore_files
from moodmill.sources.scratch import materialize, scratch_path
from moodmill.sources.tables import read_table, repartition_to_cores

BACKTEST_CUT_OFF = datetime(2024, 3, 9, tzinfo=timezone.utc)


def keyword_sentiment_job(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = DEEP_TREE_SETTINGS,
    output_path: str | None = None,
) -> DataFrame:
    """Run the keyword job end to end on the tweet dump: label, balance, train, save predictions and report."""
    dump_path = restore_files(spark, data_dir, "tweet_lines")
    return run_keyword_job(
        spark,
        dump_path,
        output_path or scratch_path(spark, "keyword-job"),
        settings=settings,
    )


def model_sentiment_job(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    failures_path: str | None = None,
) -> DataFrame:
    """Run the model-labelled job end to end on the export and corpus files: fit, label, train and report."""
    export_path = restore_files(spark, data_dir, "export_lines")
    corpus_path = restore_files(spark, data_dir, "corpus_lines")
    return run_model_job(
        spark, export_path, corpus_path, settings=settings, failures_path=failures_path
    )


def model_job_failed_records(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Save the export records that the model-labelled job cannot label, with all fields and the failure reason."""
    export_path = restore_files(spark, data_dir, "export_lines")
    return save_failed_records(
        spark, export_path, output_path or scratch_path(spark, "failed-records")
    )


def classifier_backtest_job(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    cut_off: datetime = BACKTEST_CUT_OFF,
) -> DataFrame:
    """Report the keyword classifier's daily accuracy on tweets posted after its training data, to detect drift."""
    return backtest(read_table(spark, data_dir, "tweets"), cut_off, settings).drop(
        "errors"
    )


def classifier_threshold_report(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    percents: Sequence[int] = range(5, 100, 5),
) -> DataFrame:
    """Report the trade-off in validation accuracy between happy and sad tweets across decision thresholds."""
    examples = split_keyword_examples(read_table(spark, data_dir, "tweets"))
    model = train_gbt(examples.filter(in_split(TRAIN)), settings)
    return threshold_report(
        predict_probabilities(model, examples.filter(in_split(VALID))), percents
    ).drop("errors")


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    model_path: str | None = None,
) -> DataFrame:
    """Train the keyword classifier, save it for later scoring and return a summary of its trees."""
    tweets = read_table(spark, data_dir, "tweets")
    return train_and_save(
        tweets, model_path or scratch_path(spark, "classifier"), settings
    )


def predict_example_labels(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Return the keyword classifier's prediction with each example's label and split, for error analysis."""
    predictions = fit_and_predict(
        split_keyword_examples(read_table(spark, data_dir, "tweets")), settings
    )
    return (
        predictions.groupBy("branch", "tweet_id", "label", "split", "prediction")
        .agg(F.count("*").alias("copies"))
        .select(
            "branch",
            "tweet_id",
            "copies",
            F.col("label").cast("double"),
            "split",
            "prediction",
        )
    )


def classify_all_tweets(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    output_path: str | None = None,
) -> DataFrame:
    """Save and return a prediction for every distinct tweet, including those without a keyword."""
    tweets = repartition_to_cores(read_table(spark, data_dir, "tweets"))
    return classify_archive(
        tweets, output_path or scratch_path(spark, "classified-tweets"), settings
    )


def corpus_trained_classifier(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Train a classifier directly on the hand-labelled corpus and return a prediction for each sentence."""
    examples = split_corpus(read_table(spark, data_dir, "polarity_corpus")).withColumn(
        "tokens", split_on_space("text")
    )
    return fit_and_predict(examples, settings).select(
        "train_id", "label", "split", F.col("prediction").cast("int")
    )


def bucket_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Return each hash bucket's feature importance in the keyword classifier, with its most frequent token."""
    examples = materialize(
        keyword_examples(read_table(spark, data_dir, "tweets")).select(
            "label", "tokens"
        )
    )
    importances = bucket_importances(spark, fit_if_possible(examples, settings))
    top_tokens = bucket_top_tokens(examples, settings.width, k=1).select(
        "bucket",
        F.col("bucket_occurrences").alias("occurrences"),
        F.col("token").alias("top_token"),
    )
    return top_tokens.join(importances, "bucket")


def topic_error_report(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Report a single keyword classifier's validation error by topic, to find topics where it is unreliable."""
    examples = split_keyword_examples(read_table(spark, data_dir, "tweets"))
    predict = partial(
        predict_if_fitted, fit_if_possible(examples.filter(in_split(TRAIN)), settings)
    )
    mentions = topic_mentions(
        examples, read_table(spark, data_dir, "topics"), annotate=predict
    )
    return validation_breakdown(mentions, "topic")


def topic_polarity_by_classifier(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Compare each topic's predicted happy percentage over all its tweets with the percentage from keyword labels."""
    tweets = read_table(spark, data_dir, "tweets")
    model = fit_if_possible(
        materialize(keyword_examples(tweets).select("label", "tokens")), settings
    )

    def classify(texts: DataFrame) -> DataFrame:
        derived_cols = {
            "keyword_label": optional_keyword_label("text"),
            "tokens": keyword_tokens("text"),
        }
        return predict_if_fitted(model, texts.withColumns(derived_cols))

    topics = read_table(spark, data_dir, "topics")
    return predicted_share(
        topic_mentions(
            repartition_to_cores(tweets.select("text")), topics, annotate=classify
        )
    )
