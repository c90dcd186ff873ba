"""Check that query results are unaffected by repeated executor loss."""

import threading
from contextlib import contextmanager

import pytest

from moodmill.operators.balancing import take_first
from moodmill.operators.boosting import TreeSettings
from moodmill.operators.lookup import BROADCAST_BYTES_SETTING
from moodmill.plans import classifier, labeller, labeller_sql
from tests.comparison import assert_matches_sql, collect_sorted_rows


@contextmanager
def losing_executors(spark, every_seconds: float = 0.5, times: int = 20):
    """Simulate the loss of every executor by periodically dropping all shuffle output and cached partitions."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_executor_state() -> None:
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=drop_executor_state)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize("budget", [10**8, 2000])
def test_labelling_recovers_from_executor_loss(spark, configure, sample_dir, budget):
    configure(BROADCAST_BYTES_SETTING, budget)
    with losing_executors(spark):
        assert_matches_sql(
            labeller.weak_label_job(spark, sample_dir),
            sample_dir,
            labeller_sql.WEAK_LABEL_JOB,
        )


def test_take_first_with_duplicates_recovers_from_executor_loss(spark):
    df = spark.range(60_000).selectExpr("7 AS id", "id % 3 AS text").repartition(5)
    with losing_executors(spark):
        counts = collect_sorted_rows(
            take_first(df, 30_000, ["id", "text"], max_sorted=100)
            .groupBy("text")
            .count()
        )
    assert counts == [(0, 20_000), (1, 10_000)]


def test_training_recovers_from_executor_loss(spark, sample_dir):
    # Use more than ten trees because the trainer checkpoints its residuals every ten trees.
    settings = TreeSettings(width=200, max_depth=2, n_trees=14)
    expected = collect_sorted_rows(
        classifier.predict_example_labels(spark, sample_dir, settings)
    )
    with losing_executors(spark):
        assert (
            collect_sorted_rows(
                classifier.predict_example_labels(spark, sample_dir, settings)
            )
            == expected
        )
