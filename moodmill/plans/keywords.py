"""Keyword labels: counts, previews, balancing, splits and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.keywords import LABELS, Keywords, remove_keywords
from moodmill.jobs.labelled_store import LabelledTweetStore
from moodmill.operators import keyword_labels, splitting
from moodmill.operators.balancing import sample_classes
from moodmill.operators.messages import select_text
from moodmill.operators.summaries import share_of, top_per_group
from moodmill.sources.scratch import scratch_path
from moodmill.sources.tables import read_table

EMOTICONS = Keywords(happy=":)", sad=":(")


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets containing each keyword, which determines the maximum size of a balanced training set."""
    return keyword_labels.keyword_counts(_read_texts(spark, data_dir))


def preview_branches(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return a deterministic preview of the first ``n`` tweets by id in each keyword branch."""
    branches = keyword_labels.keyword_branches(_read_texts(spark, data_dir))
    return top_per_group(branches, ["branch"], ["tweet_id"], n, "row_no").select(
        "branch", "row_no", "tweet_id", "text"
    )


def balance_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the branches to equal size, keeping the lowest ids, so that neither keyword dominates training."""
    return keyword_labels.balanced_branches(_read_texts(spark, data_dir))


def balance_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of tweets retained by balancing, per branch and day.

    Days covered by only one branch cause the model to learn dates rather than sentiment.
    """
    return keyword_labels.daily_balance_counts(read_table(spark, data_dir, "tweets"))


def sample_balanced_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample roughly equal numbers of distinct tweets per label, evenly over time rather than earliest first."""
    labelled = keyword_labels.keyword_rows(_read_texts(spark, data_dir))
    return sample_classes(labelled, "label", list(LABELS.values()), "tweet_id").select(
        "tweet_id", "label", "text"
    )


def keyword_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels and tokens for the balanced branches, with the keywords removed to prevent label leakage."""
    return keyword_labels.keyword_examples(_read_texts(spark, data_dir)).drop("text")


def label_by_custom_keywords(
    spark: SparkSession, data_dir: str, keywords: Keywords = EMOTICONS
) -> DataFrame:
    """Label each distinct tweet containing either of the given keywords, and remove them from its text."""
    labelled = keyword_labels.keyword_rows(
        _read_texts(spark, data_dir), keywords
    ).distinct()
    return labelled.select(
        "tweet_id", "label", remove_keywords("text", keywords).alias("scrubbed")
    )


def keyword_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sources of label noise: both keywords, negation, substring-only matches and case mismatches."""
    return keyword_labels.audit_keyword_labels(_read_texts(spark, data_dir))


def train_valid_split(
    spark: SparkSession,
    data_dir: str,
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = 42,
) -> DataFrame:
    """Return the split and row count for each tweet id. The split is reproducible on any system with MD5."""
    tweet_counts = (
        _read_texts(spark, data_dir)
        .groupBy("tweet_id")
        .agg(F.count("*").alias("copies"))
    )
    return splitting.train_valid_split(tweet_counts, "tweet_id", weights, seed).select(
        "tweet_id", "split", "copies"
    )


def split_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count examples by split, branch and label to show the class imbalance remaining after branch balancing."""
    examples = splitting.train_valid_split(
        keyword_labels.keyword_examples(_read_texts(spark, data_dir))
    )
    counts = examples.groupBy("split", "branch", "label").agg(
        F.count("*").alias("examples"), F.count_distinct("tweet_id").alias("n_tweets")
    )
    return counts.withColumn("split_share", share_of("examples", "split"))


def upsert_labelled_tweets(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return the labelled tweet store after upserting the feed's new, edited and withheld tweets in two batches."""
    store = LabelledTweetStore(
        spark, output_path or scratch_path(spark, "labelled-tweets")
    )
    store.create(_read_texts(spark, data_dir))
    feed = read_table(spark, data_dir, "tweet_feed")
    received_micros = F.unix_micros("received_at")
    median_micros = feed.agg(F.percentile_approx(received_micros, 0.5)).first()[0]
    store.merge(feed.filter(received_micros <= median_micros))
    store.merge(feed.filter(received_micros > median_micros))
    return store.read().select("tweet_id", "text", "label", "delivery_id")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_text(read_table(spark, data_dir, "tweets"))
