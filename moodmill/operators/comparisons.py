"""Compare classifiers trained on different sample sizes, topics and label sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.hashing import is_sampled
from moodmill.functions.keywords import (
    DEFAULT_KEYWORDS,
    Keywords,
    has_keyword,
    keyword_text,
    keyword_tokens,
)
from moodmill.functions.text import sentiment_to_label, split_on_space
from moodmill.operators.boosting import (
    DEEP_TREE_SETTINGS,
    DEFAULT_TREE_SETTINGS,
    TreeSettings,
)
from moodmill.operators.evaluation import error_rate
from moodmill.operators.keyword_labels import (
    keyword_counts,
    keyword_examples,
    split_keyword_examples,
)
from moodmill.operators.labeller import Labeller, model_examples
from moodmill.operators.labeller_checks import split_corpus
from moodmill.operators.messages import select_text
from moodmill.operators.splitting import TRAIN, VALID, in_split
from moodmill.operators.summaries import stack_rows
from moodmill.operators.topics import topic_mentions
from moodmill.operators.trials import (
    fit_if_possible,
    predict_if_fitted,
    run_trials,
    trial_errors,
)
from moodmill.sources.scratch import materialize, stage_table


def learning_curve(
    tweets: DataFrame,
    fractions: Sequence[float],
    settings: TreeSettings = DEEP_TREE_SETTINGS,
    keywords: Keywords = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Compute the keyword classifier's error rates on nested samples of the tweets, one row per ``fraction``.

    Each sample is balanced, split and fitted independently. Error rates are null if either split is
    empty or the training set has only one class.
    """
    sample_filters = {
        fraction: is_sampled(F.col("tweet_id"), fraction, seed="sample")
        for fraction in fractions
    }
    sample_sizes = dict(
        zip(
            sample_filters,
            tweets.agg(*(F.count_if(cond) for cond in sample_filters.values())).first(),
        )
    )
    keyword_tweets = stage_table(
        select_text(tweets).filter(has_keyword("text", keywords))
    )

    def run_trial(fraction: float) -> DataFrame:
        tags = {
            "fraction": float(fraction),
            "analysed": F.lit(sample_sizes[fraction]).cast("long"),
        }
        return _run_keyword_trial(
            keyword_tweets.filter(sample_filters[fraction]), settings, keywords, **tags
        )

    return stack_rows(run_trials(tweets.sparkSession, run_trial, sample_filters))


def per_topic_errors(
    tweets: DataFrame,
    topics: DataFrame,
    settings: TreeSettings = DEEP_TREE_SETTINGS,
    keywords: Keywords = DEFAULT_KEYWORDS,
    min_examples: int = 200,
) -> DataFrame:
    """Train a separate keyword classifier on each topic's tweets and return its error rates.

    A topic with too few examples, an empty split or a single class gets null error rates without blocking the others.
    The tweets are scanned once into a partitioned staging table, and each fit reads only its own partition.
    """
    spark = tweets.sparkSession
    # Mentions without a keyword are only counted, so their text is not stored.
    # Partition by hash so that any topic yields a valid directory name.
    staging_cols = {
        "text": keyword_text("text", keywords),
        "folder": F.xxhash64("topic"),
    }
    mentions = stage_table(
        topic_mentions(select_text(tweets), topics).withColumns(staging_cols), "folder"
    )
    counts = keyword_counts(mentions, keywords, by=["topic"])
    topic_sizes = materialize(
        counts.select("topic", "analysed", (2 * F.col("branch_size")).alias("examples"))
    )

    def run_trial(topic: str) -> tuple:
        topic_tweets = mentions.filter(
            (F.col("folder") == F.xxhash64(F.lit(topic))) & (F.col("topic") == topic)
        )
        errors = _run_keyword_trial(topic_tweets, settings, keywords).first()
        return topic, errors.train_error, errors.valid_error

    eligible_topics = (
        topic_sizes.filter(F.col("examples") >= min_examples)
        .orderBy(F.desc("examples"))
        .collect()
    )
    results = run_trials(spark, run_trial, [row.topic for row in eligible_topics])
    errors = spark.createDataFrame(
        results, "topic string, train_error double, valid_error double"
    )
    all_topics = (
        topics.select("topic")
        .join(topic_sizes, "topic", "left")
        .fillna(0, ["analysed", "examples"])
    )
    return all_topics.join(errors, "topic", "left")


def compare_label_sources(
    tweets: DataFrame,
    corpus: DataFrame,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    keywords: Keywords = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Evaluate the labeller, and a tree model trained on each label source, against held-out hand labels.

    A source with no examples still gets a row, with null errors.
    """
    sentences = split_corpus(corpus)
    train = sentences.filter(in_split(TRAIN))
    valid = sentences.filter(in_split(VALID))
    labeller = Labeller.fit(train)
    raw_tokens = split_on_space("text")
    scrubbed_tokens = keyword_tokens("text", keywords)
    examples_and_tokens = {
        "labeller_trees": (model_examples(tweets.select("text"), labeller), raw_tokens),
        "keyword_trees": (keyword_examples(tweets, keywords), scrubbed_tokens),
        "corpus_trees": (train.withColumn("tokens", raw_tokens), raw_tokens),
    }

    def run_trial(approach: str) -> DataFrame:
        examples, tokens = examples_and_tokens[approach]
        model = fit_if_possible(
            materialize(examples.select("label", "tokens")), settings
        )
        return predict_if_fitted(model, valid.withColumn("tokens", tokens))

    labeller_scores = labeller.score(valid, ["train_id", "label"])
    predictions = {
        "labeller": labeller_scores.withColumn(
            "prediction", sentiment_to_label("sentiment")
        )
    }
    predictions.update(
        zip(
            examples_and_tokens,
            run_trials(tweets.sparkSession, run_trial, examples_and_tokens),
        )
    )
    return stack_rows(
        error_rate(df).select(F.lit(name).alias("approach"), "*")
        for name, df in predictions.items()
    )


def _run_keyword_trial(
    tweets: DataFrame, settings: TreeSettings, keywords: Keywords, **tags: object
) -> DataFrame:
    examples = split_keyword_examples(tweets, keywords)
    has_holdout = not examples.filter(in_split(VALID)).isEmpty()
    model = (
        fit_if_possible(
            examples.filter(in_split(TRAIN)), settings, allow_one_class=False
        )
        if has_holdout
        else None
    )
    return trial_errors(model, examples, **tags).drop("train_examples")
