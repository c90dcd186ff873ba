"""Streaming jobs produce correct output across restarts, failures and out-of-order input."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from moodmill.cli import main
from moodmill.operators.boosting import TreeSettings
from moodmill.operators.classifier import KeywordClassifier
from moodmill.operators.labeller import Labeller
from moodmill.operators.lookup import BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
from moodmill.operators.topics import MAX_INLINE_TOPICS
from moodmill.plans import loading_sql, streams, streams_sql
from moodmill.sources.stored_tables import AppendTable, KeyedTable
from moodmill.sources.tables import SCHEMAS, read_table
from moodmill.streaming import labelling, reports
from moodmill.streaming.repeats import drop_local_duplicates
from moodmill.streaming.sinks import run_available_now
from moodmill.streaming.sources import replay_table
from tests import brute_force
from tests.comparison import assert_matches_sql, collect_sorted_rows, sql_rows
from tests.tables import TOPICS, write_table, write_tables


def crash_after_next_write(monkeypatch, table_class) -> None:
    """Inject one failure between the table write and the checkpoint commit, forcing a micro-batch replay."""
    method_name = "upsert" if table_class is KeyedTable else "append"
    original_write = getattr(table_class, method_name)

    def write_then_fail(table, df, version):
        monkeypatch.setattr(table_class, method_name, original_write)
        original_write(table, df, version)
        raise RuntimeError("power cut")

    monkeypatch.setattr(table_class, method_name, write_then_fail)


@pytest.fixture
def run_in_three_parts(spark, tmp_path, monkeypatch):
    """Return a runner that writes three input files, restarts the job for each, and fails once on the second."""

    def run(table_name: str, rows: list[dict], sink, job) -> None:
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        stream_df = spark.readStream.schema(SCHEMAS[table_name]).parquet(str(input_dir))
        for i in range(3):
            write_table(
                input_dir / f"{i}.parquet",
                table_name,
                rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3],
            )
            if i == 1:
                crash_after_next_write(monkeypatch, type(sink))
                with pytest.raises(StreamingQueryException, match="power cut"):
                    run_available_now(job(stream_df, sink))
            run_available_now(job(stream_df, sink))

    return run


@pytest.fixture
def feed(awkward_dir) -> list[dict]:
    return brute_force.read_rows(awkward_dir, "tweet_feed")


def test_keyword_examples(spark, tmp_path, awkward_dir, feed, run_in_three_parts):
    table = AppendTable(spark, str(tmp_path / "table"))
    run_in_three_parts("tweet_feed", feed, table, labelling.collect_keyword_examples)
    assert_matches_sql(table.read(), awkward_dir, streams_sql.STREAM_KEYWORD_EXAMPLES)


def test_scores(spark, tmp_path, awkward_dir, feed, run_in_three_parts):
    table = AppendTable(spark, str(tmp_path / "table"))
    labeller = Labeller.fit(read_table(spark, awkward_dir, "polarity_corpus"))
    run_in_three_parts(
        "tweet_feed",
        feed,
        table,
        lambda df, sink: labelling.score_deliveries(df, labeller, sink),
    )
    assert_matches_sql(table.read(), awkward_dir, streams_sql.STREAM_SCORE_POLARITY)


def test_predictions(spark, tmp_path, awkward_dir, feed, run_in_three_parts):
    table = AppendTable(spark, str(tmp_path / "table"))
    model_path = str(tmp_path / "model")
    classifier = KeywordClassifier.fit(
        read_table(spark, awkward_dir, "tweets"), TreeSettings(100, 3, 2)
    )
    classifier.save(spark, model_path)
    run_in_three_parts(
        "tweet_feed",
        feed,
        table,
        lambda df, sink: labelling.classify_deliveries(df, model_path, sink),
    )
    expected_df = classifier.classify(read_table(spark, awkward_dir, "tweet_feed"))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        expected_df.select(table.read().columns)
    )


def test_author_profiles(spark, tmp_path, awkward_dir, feed, run_in_three_parts):
    table = KeyedTable(spark, str(tmp_path / "table"), reports.PROFILE_KEY)
    run_in_three_parts("tweet_feed", feed, table, reports.profile_authors)
    assert_matches_sql(table.read(), awkward_dir, streams_sql.STREAM_AUTHOR_ATTITUDE)


def test_weights(spark, tmp_path, awkward_dir, run_in_three_parts):
    table = KeyedTable(
        spark, str(tmp_path / "table"), labelling.WEIGHT_KEY, compact_after=2
    )
    corpus = brute_force.read_rows(awkward_dir, "polarity_corpus")
    run_in_three_parts("polarity_corpus", corpus, table, labelling.update_weights)
    assert_matches_sql(table.read(), awkward_dir, streams_sql.STREAM_UPDATE_WEIGHTS)


@pytest.mark.parametrize("in_order", [True, False])
def test_hourly_counts(
    spark, tmp_path, awkward_dir, feed, run_in_three_parts, in_order
):
    def job(stream_df, sink):
        return reports.count_topics_hourly(
            stream_df, read_table(spark, awkward_dir, "topics"), sink, in_order=in_order
        )

    table = KeyedTable(spark, str(tmp_path / "table"), reports.HOURLY_KEY)
    feed.sort(key=lambda row: row["received_at"], reverse=not in_order)
    run_in_three_parts("tweet_feed", feed, table, job)
    assert_matches_sql(
        table.read(), awkward_dir, streams_sql.STREAM_TOPIC_HOURLY_POLARITY
    )


def test_hourly_counts_for_many_topics_are_independent_of_broadcast_threshold(
    spark, configure, tmp_path, awkward_dir
):
    topic_names = [
        *TOPICS,
        *(f"the topic {i}" for i in range(MAX_INLINE_TOPICS + 1 - len(TOPICS))),
    ]
    feed = brute_force.read_rows(awkward_dir, "tweet_feed")
    data_dir = write_tables(
        tmp_path, tweet_feed=feed, topics=[{"topic": name} for name in topic_names]
    )
    for threshold_bytes in (DEFAULT_BROADCAST_BYTES, 2000):
        configure(BROADCAST_BYTES_SETTING, threshold_bytes)
        counts_df = streams.stream_topic_hourly_polarity(spark, data_dir)
        assert not counts_df.isEmpty()
        assert_matches_sql(
            counts_df, data_dir, streams_sql.STREAM_TOPIC_HOURLY_POLARITY
        )


def test_quarantines_deliveries_with_null_or_out_of_range_event_time(
    spark, tmp_path, feed, run_in_three_parts
):
    table = AppendTable(spark, str(tmp_path / "table"))
    run_in_three_parts("tweet_feed", feed, table, reports.set_aside_untimely)
    assert collect_sorted_rows(table.read().select("delivery_id", "text")) == sorted(
        (row["delivery_id"], row["text"])
        for row in feed
        if row["created_at"] is None
        or abs(row["received_at"] - row["created_at"]) > timedelta(hours=1)
    )


def test_new_dump_files_are_ingested_exactly_once(spark, tmp_path, sample_dir):
    input_dir = tmp_path / "inbox"
    store_dir = str(tmp_path / "store")
    input_dir.mkdir()
    lines = brute_force.read_rows(sample_dir, "tweet_lines")
    for run_index, name in enumerate(sorted({row["file_name"] for row in lines})):
        content = "\n".join(row["line"] for row in lines if row["file_name"] == name)
        (input_dir / f"{name} +50%").write_text(content, encoding="utf-8")
        main(
            [
                "ingest",
                str(input_dir),
                store_dir,
                "--output",
                f"{tmp_path}/counts-{run_index}",
            ]
        )

    expected = [
        (f"{name} +50%", *rest)
        for name, *rest in sql_rows(sample_dir, streams_sql.STREAM_LOAD_TWEET_FILES)
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/counts-{run_index}"))
        == expected
    )
    assert_matches_sql(
        AppendTable(spark, f"{store_dir}/tweets").read(),
        sample_dir,
        loading_sql.LOAD_TWEETS_STRICT,
    )


def test_drop_local_duplicates_deduplicates_within_each_partition(spark):
    df = spark.range(9000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, -1, id) AS id", "string(NULL) AS text"
    )
    assert collect_sorted_rows(drop_local_duplicates(df)) == [
        (-1, None),
        *collect_sorted_rows(df.distinct()),
    ]


def test_replay_table_emits_ordered_micro_batches(spark, tmp_path):
    batches = []
    stream_df, in_order = replay_table(
        spark.range(500).repartition(5), str(tmp_path / "inbox"), ["id"]
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    run_available_now(
        writer.foreachBatch(
            lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
        )
    )
    assert in_order and len(batches) == 3
    assert sum(batches, []) == [(key,) for key in range(500)]
