from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from moodmill.jobs.labelled_store import LabelledTweetStore
from moodmill.sources import stored_tables
from moodmill.sources.scratch import CHECKPOINT_SETTING, get_scratch_dir
from moodmill.sources.stored_tables import AppendTable, KeyedTable
from tests.comparison import collect_sorted_rows
from tests.tables import START

FEED_SCHEMA = "delivery_id long, received_at timestamp, tweet_id long, text string"
LATER = START + timedelta(seconds=1)
BATCHES = [
    [
        (9, START, 1, "sad at first"),
        (4, START, 3, "new and sad"),
        (1, START, 2, "happy, soon withheld"),
    ],
    [
        (2, LATER, 1, "HAPPY, not sad"),
        (5, START, 3, "tied, higher id"),
        (3, LATER, 2, None),
    ],
]
EXPECTED_MERGED_ROWS = [
    (1, "HAPPY, not sad", 1, 2),
    (2, None, None, 3),
    (3, "tied, higher id", None, 5),
    (4, "sad", 0, None),
]


@pytest.fixture
def store(spark, tmp_path) -> LabelledTweetStore:
    store = LabelledTweetStore(spark, str(tmp_path / "store"))
    initial_rows = [(1, "old"), (2, "happy"), (4, "sad"), (4, "sad")]
    store.create(spark.createDataFrame(initial_rows, "tweet_id long, text string"))
    return store


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merge_is_order_independent_and_replays_write_nothing(
    spark, store, tmp_path, order
):
    batches = [spark.createDataFrame(BATCHES[index], FEED_SCHEMA) for index in order]
    for batch_df in batches:
        store.merge(batch_df)
    dirs_before_replay = sorted((tmp_path / "store").iterdir())
    for batch_df in batches:
        store.merge(batch_df)
    assert collect_sorted_rows(store.read().drop("received_at")) == EXPECTED_MERGED_ROWS
    assert sorted((tmp_path / "store").iterdir()) == dirs_before_replay


def test_partial_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), key=("id",))
    table.create(spark.range(4).withColumn("value", F.lit("old")))
    updates_df = spark.range(2, 6).withColumn("value", F.lit("new"))
    # Simulate a writer crashing mid-commit by writing data files without a _SUCCESS marker.
    writer = updates_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{tmp_path}/batch-000000000-0")
    with pytest.raises(Exception, match="disk full"):
        table.upsert(
            updates_df.withColumn(
                "value", F.expr("if(id < 5, value, raise_error('disk full'))")
            ),
            0,
        )
    assert collect_sorted_rows(table.read()) == [(key, "old") for key in range(4)]

    table.upsert(updates_df, table.next_version())
    assert collect_sorted_rows(table.read()) == [
        (key, "old" if key < 2 else "new") for key in range(6)
    ]


def test_compaction_preserves_data_and_reduces_files_read(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), key=("id",), compact_after=2)
    expected = {}
    for version in range(5):
        table.upsert(
            spark.range(version, version + 3).withColumn("value", F.lit(version)),
            version,
        )
        expected |= dict.fromkeys(range(version, version + 3), version)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    input_dirs = {
        file.split("/")[-2].rsplit("-", 1)[0] for file in table.read().inputFiles()
    }
    assert input_dirs == {"snapshot-000000004", "batch-000000004"}


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "my table-1"))
    with pytest.raises(FileNotFoundError):
        table.read()
    for version in (0, 0, 1):
        table.append(spark.range(2), version)
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,), (1,)]


def test_upsert_does_not_list_previous_batches(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), key=("id",))
    table.upsert(spark.range(1), 0)
    with monkeypatch.context() as patch:
        patch.setattr(stored_tables, "find_files", None)
        assert not table.holds(1)
        table.upsert(spark.range(2), 1)
    assert table.holds(1) and collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_shared_checkpoint_dir_is_required_except_in_local_mode():
    def make_session(master, conf):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_scratch_dir(make_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    assert Path(get_scratch_dir(make_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_dir(make_session("yarn", {}))
