"""Run each streaming job over a replay of its recorded input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.operators.boosting import DEFAULT_TREE_SETTINGS, TreeSettings
from moodmill.operators.classifier import KeywordClassifier
from moodmill.operators.labeller import Labeller, fit_polarity
from moodmill.sources.scratch import scratch_path
from moodmill.sources.stored_tables import AppendTable, KeyedTable
from moodmill.sources.tables import read_table, repartition_to_cores
from moodmill.streaming import ingest, labelling, reports
from moodmill.streaming.sinks import run_available_now
from moodmill.streaming.sources import Replay, replay_line_archive, replay_table


def stream_load_tweet_files(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Ingest dump files into a typed table as they arrive, and count valid, rejected and keyword lines per file."""
    output_dir = output_path or scratch_path(spark, "file-stream")
    lines = replay_line_archive(
        read_table(spark, data_dir, "tweet_lines"), scratch_path(spark, "inbox")
    )
    tweets = AppendTable(spark, f"{output_dir}/tweets")
    counts = AppendTable(spark, f"{output_dir}/counts")
    run_available_now(ingest.load_files(lines, tweets, counts))
    return ingest.file_counts(counts)


def stream_keyword_examples(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Append keyword training examples from the feed, deduplicating redeliveries of the same tweet version."""
    output_dir = output_path or scratch_path(spark, "example-stream")
    examples = AppendTable(spark, f"{output_dir}/examples")
    run_available_now(
        labelling.collect_keyword_examples(_replay_feed(spark, data_dir).rows, examples)
    )
    return examples.read()


def stream_topic_hourly_polarity(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Maintain happy and sad counts per topic and event-time hour, quarantining deliveries that are too late or early."""
    output_dir = output_path or scratch_path(spark, "hourly-stream")
    feed = _replay_feed(spark, data_dir)
    topics = read_table(spark, data_dir, "topics")
    counts = KeyedTable(spark, f"{output_dir}/counts", reports.HOURLY_KEY)
    run_available_now(
        reports.count_topics_hourly(feed.rows, topics, counts, in_order=feed.in_order),
        reports.set_aside_untimely(
            feed.rows, AppendTable(spark, f"{output_dir}/untimely")
        ),
    )
    return counts.read()


def stream_score_polarity(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Fit and save the labeller's weights, then use them to score each delivery as positive or negative."""
    output_dir = output_path or scratch_path(spark, "score-stream")
    fit_polarity(
        repartition_to_cores(read_table(spark, data_dir, "polarity_corpus"))
    ).write.parquet(f"{output_dir}/weights")
    labeller = Labeller(spark.read.parquet(f"{output_dir}/weights"))
    scores = AppendTable(spark, f"{output_dir}/scores")
    run_available_now(
        labelling.score_deliveries(_replay_feed(spark, data_dir).rows, labeller, scores)
    )
    return scores.read()


def stream_classify_tweets(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    output_path: str | None = None,
) -> DataFrame:
    """Train and save boosted trees on the archived tweets, then classify each delivery as happy or sad."""
    output_dir = output_path or scratch_path(spark, "classify-stream")
    KeywordClassifier.fit(read_table(spark, data_dir, "tweets"), settings).save(
        spark, f"{output_dir}/model"
    )
    predictions = AppendTable(spark, f"{output_dir}/predictions")
    feed = _replay_feed(spark, data_dir).rows
    run_available_now(
        labelling.classify_deliveries(feed, f"{output_dir}/model", predictions)
    )
    return predictions.read()


def stream_update_weights(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Incrementally update the labeller's stored weights as labelled sentences arrive, without a full refit."""
    output_dir = output_path or scratch_path(spark, "weight-stream")
    corpus = replay_table(
        read_table(spark, data_dir, "polarity_corpus"),
        scratch_path(spark, "inbox"),
        ["train_id"],
    )
    weights = KeyedTable(spark, f"{output_dir}/weights", labelling.WEIGHT_KEY)
    run_available_now(labelling.update_weights(corpus.rows, weights))
    return weights.read()


def stream_author_attitude(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Maintain a profile per author with running happy and sad tweet counts and the latest label."""
    output_dir = output_path or scratch_path(spark, "author-stream")
    profiles = KeyedTable(spark, f"{output_dir}/profiles", reports.PROFILE_KEY)
    run_available_now(
        reports.profile_authors(_replay_feed(spark, data_dir).rows, profiles)
    )
    return profiles.read()


def _replay_feed(spark: SparkSession, data_dir: str) -> Replay:
    feed = read_table(spark, data_dir, "tweet_feed")
    return replay_table(
        feed, scratch_path(spark, "inbox"), ["received_at", "delivery_id"]
    )
