"""Train the keyword classifier on an archive, then save it, run batch inference or backtest it on later tweets."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.keywords import DEFAULT_KEYWORDS, Keywords
from moodmill.functions.numbers import utc_day
from moodmill.operators.boosting import (
    DEFAULT_TREE_SETTINGS,
    TreeSettings,
    describe_trees,
    predict_labels,
    train_gbt,
)
from moodmill.operators.classifier import KeywordClassifier
from moodmill.operators.evaluation import accuracy_by, split_errors
from moodmill.operators.keyword_labels import (
    keyword_examples,
    keyword_rows,
    split_keyword_examples,
)
from moodmill.operators.messages import select_text
from moodmill.operators.splitting import TRAIN, in_split
from moodmill.sources.files import require_paths_absent
from moodmill.sources.scratch import materialize


def train_and_save(
    tweets: DataFrame,
    model_path: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    keywords: Keywords = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Train on 70% of the keyword examples and save the `KeywordClassifier`.

    Returns a summary of each tree's structure with the ``examples`` count and the model's ``valid_error``,
    all computed from the reloaded model.
    """
    spark = tweets.sparkSession
    require_paths_absent(spark, model_path)
    examples = split_keyword_examples(tweets, keywords)
    model = train_gbt(examples.filter(in_split(TRAIN)), settings)
    KeywordClassifier(model, settings, keywords).save(spark, model_path)

    loaded_model = KeywordClassifier.load(spark, model_path).model
    metrics = (
        split_errors(predict_labels(loaded_model, examples))
        .select(F.struct("examples", "valid_error"))
        .scalar()
    )
    return describe_trees(spark, loaded_model).withColumns(
        {name: metrics[name] for name in ("examples", "valid_error")}
    )


def classify_archive(
    tweets: DataFrame,
    output_path: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    keywords: Keywords = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Train on 70% of the keyword examples, classify every distinct tweet and write the result as Parquet.

    ``trained_on`` flags tweets in the training set, so the rest can be used for evaluation.
    """
    require_paths_absent(tweets.sparkSession, output_path)
    train_examples = split_keyword_examples(tweets, keywords).filter(in_split(TRAIN))
    classifier = KeywordClassifier(
        train_gbt(train_examples, settings), settings, keywords
    )

    train_ids = (
        train_examples.select("tweet_id").distinct().withColumn("seen", F.lit(True))
    )
    # Deduplicate after prediction to avoid shuffling the text column.
    classified = (
        classifier.classify(select_text(tweets))
        .drop("text")
        .dropDuplicates(["tweet_id"])
    )
    predictions = classified.join(train_ids, "tweet_id", "left")
    trained_on = F.col("seen").isNotNull().alias("trained_on")
    result = predictions.select("tweet_id", "keyword_label", trained_on, "prediction")
    result.write.parquet(output_path)
    return tweets.sparkSession.read.schema(result.schema).parquet(output_path)


def backtest(
    tweets: DataFrame,
    cutoff: datetime,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    keywords: Keywords = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Train on tweets posted before ``cutoff`` and report accuracy per UTC day on the remaining keyword tweets.

    Test tweets are excluded from class balancing and training. Tweets with a null timestamp are ignored.
    """
    if cutoff.tzinfo is None:
        raise ValueError("the cut-off needs a time zone")
    is_before_cutoff = F.col("created_at") < F.lit(cutoff)
    examples = materialize(
        keyword_examples(tweets.filter(is_before_cutoff), keywords).select(
            "label", "tokens"
        )
    )
    classifier = KeywordClassifier(train_gbt(examples, settings), settings, keywords)

    test_predictions = classifier.classify(
        keyword_rows(tweets.filter(~is_before_cutoff), keywords)
    )
    daily_accuracy = accuracy_by(
        test_predictions, utc_day("created_at").alias("utc_day")
    )
    return daily_accuracy.select(
        "utc_day",
        F.lit(examples.count()).cast("long").alias("train_examples"),
        *daily_accuracy.columns[1:]
    )
