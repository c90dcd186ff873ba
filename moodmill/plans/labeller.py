"""Fit the Naive Bayes labeller on the hand-labelled corpus, evaluate it and apply it to the tweets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.annotation import feature_length
from moodmill.functions.text import sentiment_to_label
from moodmill.jobs.sentiment import run_labelling_job
from moodmill.operators import labeller, labeller_checks
from moodmill.operators.evaluation import class_accuracy, evaluation_report
from moodmill.operators.keyword_labels import keyword_rows
from moodmill.operators.labeller import Labeller
from moodmill.operators.messages import (
    distinct_tweets,
    quarantine_failures,
    select_text,
)
from moodmill.operators.splitting import train_valid_split
from moodmill.sources.line_archive import restore_files
from moodmill.sources.predictions import read_prediction_lines, write_predictions
from moodmill.sources.scratch import materialize, scratch_path
from moodmill.sources.tables import read_table, repartition_to_cores

LABEL_FAILURES = {"train_text": "null_text", "train_sentiment": "null_sentiment"}
# (max_n, min_count, top_k)
LABELLER_OPTIONS = ((1, 1, None), (1, 1, 1000), (3, 2, None), (3, 2, 1000))


def corpus_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the corpus's class balance and invalid rows by reason, as a data quality check before training."""
    return labeller_checks.corpus_label_report(
        read_table(spark, data_dir, "polarity_corpus")
    )


def quarantine_label_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 0/1 label for each valid corpus row and an error reason for each invalid row."""
    valid_df, invalid_df = quarantine_failures(
        read_table(spark, data_dir, "polarity_corpus"), LABEL_FAILURES
    )
    labelled = valid_df.select(
        "train_id", sentiment_to_label("train_sentiment").alias("label")
    )
    return labelled.unionByName(
        invalid_df.select("train_id", "error"), allowMissingColumns=True
    )


def fit_polarity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the labeller and return each word feature's per-class counts and weight."""
    return labeller.fit_polarity(_read_corpus(spark, data_dir))


def fit_ngram_weights(
    spark: SparkSession, data_dir: str, max_n: int = 3, min_count: int = 2
) -> DataFrame:
    """Compute full-precision n-gram weights, dropping features with a count below ``min_count``."""
    counts = labeller.count_features(
        labeller.prepare_labelled_corpus(_read_corpus(spark, data_dir)), max_n
    )
    weights = labeller.with_feature_weights(
        counts.filter(labeller.total_feature_count() >= min_count), equalize=True
    )
    return weights.select(
        "feature",
        feature_length("feature").alias("n_words"),
        "n_positive",
        "n_negative",
        "weight",
    )


def select_informative_features(
    spark: SparkSession, data_dir: str, k: int = 1000
) -> DataFrame:
    """Select the top ``k`` features by mutual information with the class, to reduce model size."""
    return labeller.select_top_features(
        labeller.count_features(
            labeller.prepare_labelled_corpus(_read_corpus(spark, data_dir))
        ),
        k,
    )


def weak_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a labeller on the corpus CSV files and return every tweet with its predicted sentiment."""
    return run_labelling_job(
        _read_texts(spark, data_dir), restore_files(spark, data_dir, "corpus_lines")
    )


def score_tweet_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct tweet's score, predicted sentiment and in-vocabulary feature count."""
    return labeller.score_polarity(
        _read_texts(spark, data_dir), fit_polarity_weights(spark, data_dir)
    )


def score_with_selected_ngrams(
    spark: SparkSession,
    data_dir: str,
    max_n: int = 3,
    min_count: int = 2,
    top_k: int = 1000,
) -> DataFrame:
    """Score tweets like `score_tweet_polarity`, using the ``top_k`` most informative n-grams that meet ``min_count``."""
    weights = labeller.fit_polarity(
        _read_corpus(spark, data_dir), max_n, min_count, top_k
    )
    return labeller.score_polarity(_read_texts(spark, data_dir), weights, max_n)


def explain_tweet_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features by absolute weight for each distinct tweet."""
    return Labeller.fit(_read_corpus(spark, data_dir)).explain(
        distinct_tweets(read_table(spark, data_dir, "tweets"))
    )


def model_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training example (predicted label and raw tokens) from every tweet with non-null text."""
    return labeller.model_examples(
        _read_texts(spark, data_dir), Labeller.fit(_read_corpus(spark, data_dir))
    ).drop("text")


def label_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets by labelling outcome: failed, happy, sad, and ties (zero scores) that default to sad."""
    return labeller_checks.outcome_counts(
        Labeller.fit(_read_corpus(spark, data_dir)).score(_read_texts(spark, data_dir))
    )


def save_prediction_pairs(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write (label, prediction) pairs for keyword tweets, one directory per split, and count the written lines."""
    annotated = Labeller.fit(_read_corpus(spark, data_dir)).annotate(
        keyword_rows(_read_texts(spark, data_dir))
    )
    prediction = sentiment_to_label("result_sentiment").alias("prediction")
    pairs = train_valid_split(annotated).select("split", "label", prediction)
    path = output_path or scratch_path(spark, "prediction-pairs")
    write_predictions(materialize(pairs), path)
    return (
        read_prediction_lines(spark, path)
        .groupBy("split", "line")
        .agg(F.count("*").alias("n_lines"))
    )


def labeller_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the labeller's per-class accuracy and error rate against hand labels on a 70/30 corpus split."""
    return evaluation_report(
        labeller_checks.holdout_predictions(_read_corpus(spark, data_dir))
    )


def labeller_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and report the error per fold, to show the variance between splits."""
    return labeller_checks.cross_validate(_read_corpus(spark, data_dir))


def labeller_min_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model size and validation error across minimum feature count thresholds."""
    return labeller_checks.min_count_sweep(_read_corpus(spark, data_dir))


def labeller_option_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate n-gram and feature selection options on held-out sentences."""
    return labeller_checks.option_sweep(_read_corpus(spark, data_dir), LABELLER_OPTIONS)


def keyword_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the keyword labelling heuristic by computing its per-class accuracy against hand labels."""
    return class_accuracy(
        labeller_checks.keyword_rule_predictions(
            read_table(spark, data_dir, "polarity_corpus")
        )
    )


def labeller_keyword_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between keyword labels and labeller predictions on the same tweets."""
    return labeller_checks.keyword_agreement(
        _read_texts(spark, data_dir), Labeller.fit(_read_corpus(spark, data_dir))
    )


def labeller_unknown_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent out-of-vocabulary tweet features, to show where more labelling would help."""
    weights = fit_polarity_weights(spark, data_dir)
    return labeller_checks.unknown_features(
        read_table(spark, data_dir, "tweets"), weights
    )


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(read_table(spark, data_dir, "polarity_corpus"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(select_text(read_table(spark, data_dir, "tweets")))
