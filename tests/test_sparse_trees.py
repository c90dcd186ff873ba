"""Large training sets use the sparse trainer, which must produce the same trees as Spark ML."""

import gc
import pickle
import random
import time
import timeit
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Row

from moodmill.operators import sparse_trees
from moodmill.operators.boosting import (
    DENSE_FIT_BYTES_CONF_KEY,
    Ensemble,
    TreeSettings,
    predict_labels,
    train_gbt,
)
from moodmill.operators.classifier import KeywordClassifier
from moodmill.operators.features import labeled_vectors
from moodmill.operators.splitting import train_valid_split
from moodmill.operators.trials import run_trials
from moodmill.operators.tuning import early_stopping
from moodmill.sources.scratch import materialize
from tests.test_recovery import losing_executors

SETTINGS = TreeSettings(width=64, max_depth=3, n_trees=4)


@pytest.fixture(scope="module")
def examples(spark):
    """Return synthetic examples whose token counts correlate with the label, plus two without tokens."""
    rng = random.Random(3)
    rows = [(0, 1, []), (1, 0, None)]
    for tweet_id in range(2, 3000):
        tokens = rng.choices("abcdefgh", k=rng.randrange(4, 12))
        tokens = [
            token
            for token in sorted(set(tokens))
            for _ in range(min(tokens.count(token), 3))
        ]
        signal = (
            tokens.count("a")
            - tokens.count("b")
            + (tokens.count("c") > 1)
            - 0.5 * ("d" in tokens)
        )
        rows.append((tweet_id, int(signal + rng.gauss(0, 2) > 0), tokens))
    return materialize(
        train_valid_split(
            spark.createDataFrame(
                rows, "tweet_id long, label int, tokens array<string>"
            )
        )
    )


@pytest.fixture
def no_dense_fits(monkeypatch):
    for estimator in (GBTClassifier, DecisionTreeRegressor):
        monkeypatch.setattr(
            estimator, "fit", lambda *_: pytest.fail("the examples were made dense")
        )


def get_tree_structure(model) -> list[str]:
    return model.toDebugString.splitlines()[1:]


def splits(model) -> list[str]:
    return [line for line in get_tree_structure(model) if "Predict" not in line]


def predict_probabilities(model, examples) -> list[float]:
    return [
        row.probability[1]
        for row in model.transform(
            labeled_vectors(examples, model.numFeatures)
        ).collect()
    ]


def test_large_training_set_uses_all_rows_without_densifying(spark, no_dense_fits):
    train_df = spark.range(70_000, numPartitions=2).selectExpr(
        "int(id % 2 = 0 OR id = 69999) AS label",
        "array(CASE WHEN id = 69999 THEN 'rare' WHEN id % 2 = 0 THEN 'good' ELSE 'bad' END, 'day') AS tokens",
    )
    model = train_gbt(train_df, TreeSettings(max_depth=2, n_trees=2))
    assert (
        predict_labels(model, train_df).filter("prediction = label").count() == 70_000
    )


def test_trees_and_feature_importances_match_spark_ml(examples, configure):
    dense = train_gbt(examples, SETTINGS)
    configure(DENSE_FIT_BYTES_CONF_KEY, 0)
    sparse = train_gbt(examples, SETTINGS)
    assert splits(sparse) == splits(dense)
    assert predict_probabilities(sparse, examples) == pytest.approx(
        predict_probabilities(dense, examples), abs=1e-9
    )
    assert sparse.featureImportances.toArray() == pytest.approx(
        dense.featureImportances.toArray(), abs=1e-9
    )


def test_sparse_fit_counts_repeated_tokens_without_building_vectors(
    spark, configure, monkeypatch
):
    configure(DENSE_FIT_BYTES_CONF_KEY, 0)
    train_df = spark.range(600).selectExpr(
        "int(id >= 300) AS label", "array_repeat('ha', int(id)) AS tokens"
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            CountVectorizerModel,
            "transform",
            lambda *_: pytest.fail("vectors were built"),
        )
        model = train_gbt(train_df, replace(SETTINGS, n_trees=1))
    assert "<= 299.5" in model.toDebugString
    assert predict_labels(model, train_df).filter("prediction = label").count() == 600


def test_node_impurity_matches_dense_fit_when_tasks_return_only_counts_and_sums(
    spark, examples, configure, monkeypatch, tmp_path
):
    def fit_and_get_node_stats(name: str) -> list[float]:
        train_gbt(examples, SETTINGS).save(str(tmp_path / name))
        nodes = (
            spark.read.parquet(str(tmp_path / name / "data"))
            .orderBy("treeID", "nodeData.id")
            .select("nodeData.*")
        )
        return [
            value
            for node in nodes.collect()
            for value in (node.impurity, *node.impurityStats)
        ]

    def aggregate_spy(*args, original=sparse_trees._add_up):
        keys, totals = original(*args)
        stat_counts.add(len(totals))
        return keys, totals

    expected = fit_and_get_node_stats("dense")
    stat_counts = set()
    configure(DENSE_FIT_BYTES_CONF_KEY, 0)
    for name, value in {
        "_BLOCK_ROWS": 500,
        "_MIN_TASK_ROWS": 1000,
        "_add_up": aggregate_spy,
    }.items():
        monkeypatch.setattr(sparse_trees, name, value)
    assert fit_and_get_node_stats("sparse") == pytest.approx(expected, abs=1e-6)
    assert stat_counts == {2}


def test_histogram_build_is_not_slower_for_unpickled_blocks():
    def time_histogram_build(block: sparse_trees.Block) -> float:
        timer = timeit.Timer(
            lambda: sparse_trees._build_histogram([], [0], 3, [block]),
            timer=time.thread_time,
        )
        return min(timer.repeat(repeat=20, number=20))

    fresh_block = {
        "signs": np.ones(4000, np.int8),
        "residuals": np.arange(4000, dtype=np.int64),
        "cells": np.arange(2),
        "starts": np.arange(3) * 4000,
        "rows": np.tile(np.arange(4000, dtype=np.uint16), 2),
    }
    assert time_histogram_build(
        pickle.loads(pickle.dumps(fresh_block))
    ) < 2.5 * time_histogram_build(fresh_block)


def test_workers_freeze_library_objects_to_exclude_them_from_gc(spark):
    def probe_gc_freeze(_) -> sparse_trees.Histogram:
        return np.arange(1), np.array(
            [[1], [len(gc.get_objects()) < gc.get_freeze_count()]]
        )

    _, ((n_tasks,), (n_frozen,)) = sparse_trees._add_up(
        spark.sparkContext.parallelize([0, 1], 2), probe_gc_freeze
    )
    assert n_tasks == n_frozen == 2


def test_trees_are_independent_of_partitioning_and_block_size(
    examples, configure, monkeypatch
):
    configure(DENSE_FIT_BYTES_CONF_KEY, 0)
    settings = replace(SETTINGS, n_trees=2)
    expected = get_tree_structure(train_gbt(examples, settings))
    for name, value in {
        "_BLOCK_ROWS": 170,
        "_MIN_TASK_ROWS": 400,
        "_FAN_IN": 2,
        "_MAX_PASS_CELLS": 1,
    }.items():
        monkeypatch.setattr(sparse_trees, name, value)
    assert get_tree_structure(train_gbt(examples.repartition(3), settings)) == expected


def test_fit_unpersists_rdds_and_is_unaffected_by_executor_loss(
    spark, examples, configure
):
    configure(DENSE_FIT_BYTES_CONF_KEY, 0)
    settings = replace(SETTINGS, max_depth=2, n_trees=12)
    cached_rdd_ids = set(spark._jsc.getPersistentRDDs())
    expected = get_tree_structure(train_gbt(examples, settings))
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids
    with losing_executors(spark, times=8):
        assert get_tree_structure(train_gbt(examples, settings)) == expected


def test_multi_partition_fit_is_unaffected_by_executor_loss(
    spark, examples, configure, monkeypatch
):
    configure(DENSE_FIT_BYTES_CONF_KEY, 0)
    settings = replace(SETTINGS, max_depth=2, n_trees=12)
    expected = get_tree_structure(train_gbt(examples, settings))
    for name, value in {"_BLOCK_ROWS": 500, "_MIN_TASK_ROWS": 1000}.items():
        monkeypatch.setattr(sparse_trees, name, value)
    with losing_executors(spark, times=8):
        assert get_tree_structure(train_gbt(examples, settings)) == expected


def test_single_partition_job_count_is_independent_of_tree_depth(
    examples, configure, monkeypatch
):
    def collect_spy(rdd, original=RDD.collect):
        jobs_by_depth[depth] += 1
        return original(rdd)

    configure(DENSE_FIT_BYTES_CONF_KEY, 0)
    monkeypatch.setattr(RDD, "collect", collect_spy)
    jobs_by_depth = {2: 0, 8: 0}
    for depth in jobs_by_depth:
        assert (
            train_gbt(examples, replace(SETTINGS, max_depth=depth)).trees[0].depth
            == depth
        )
    assert jobs_by_depth[8] == jobs_by_depth[2] > 0


@pytest.mark.parametrize("condition", ["label = 1", "tweet_id < 2"])
def test_single_class_or_empty_tokens_produce_single_node_trees(
    examples, configure, condition
):
    configure(DENSE_FIT_BYTES_CONF_KEY, 0)
    model = train_gbt(examples.filter(condition), SETTINGS, allow_one_class=True)
    assert [tree.numNodes for tree in model.trees] == [1] * SETTINGS.n_trees


@pytest.mark.parametrize("label", ["label * 2", "nullif(label, 0)"])
def test_rejects_non_binary_labels(examples, configure, label):
    configure(DENSE_FIT_BYTES_CONF_KEY, 0)
    with pytest.raises(ValueError, match="labels must be 0 or 1"):
        train_gbt(examples.selectExpr(f"{label} AS label", "tokens"), SETTINGS)


def test_model_can_be_truncated_saved_and_loaded(spark, examples, configure, tmp_path):
    configure(DENSE_FIT_BYTES_CONF_KEY, 0)
    settings = replace(SETTINGS, n_trees=2)
    KeywordClassifier(
        Ensemble.of(train_gbt(examples, SETTINGS)).first(spark, 2), settings
    ).save(spark, str(tmp_path))
    loaded_model = KeywordClassifier.load(spark, str(tmp_path)).model
    assert (
        loaded_model.numFeatures,
        loaded_model.getMaxDepth(),
        loaded_model.getNumTrees,
    ) == (64, 3, 2)
    assert get_tree_structure(loaded_model) == get_tree_structure(
        train_gbt(examples, settings)
    )


@pytest.mark.parametrize("min_gain", [-1, 0.5])
def test_sparse_early_stopping_matches_dense(
    spark, examples, configure, request, min_gain
):
    dense = early_stopping(examples, SETTINGS, min_gain)
    configure(DENSE_FIT_BYTES_CONF_KEY, 0)
    request.getfixturevalue("no_dense_fits")
    cached_rdd_ids = set(spark._jsc.getPersistentRDDs())
    sparse = early_stopping(examples, SETTINGS, min_gain)
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids
    expected = [pytest.approx(tuple(step)) for step in dense.report.collect()]
    assert [tuple(step) for step in sparse.report.collect()] == expected
    assert (sparse.settings, splits(sparse.model)) == (
        dense.settings,
        splits(dense.model),
    )


def test_concurrent_fits_share_cores_and_produce_identical_trees(
    spark, examples, configure, monkeypatch
):
    def aggregate_spy(blocks, histogram_fn, original=sparse_trees._add_up):
        partition_counts.append(blocks.getNumPartitions())
        return original(blocks, histogram_fn)

    def fit(_) -> list[str]:
        return get_tree_structure(train_gbt(examples, replace(SETTINGS, n_trees=1)))

    partition_counts = []
    configure(DENSE_FIT_BYTES_CONF_KEY, 0)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    for name, value in {
        "_BLOCK_ROWS": 100,
        "_MIN_TASK_ROWS": 100,
        "_add_up": aggregate_spy,
    }.items():
        monkeypatch.setattr(sparse_trees, name, value)
    assert run_trials(spark, fit, range(3)) == [fit(None)] * 3
    assert (partition_counts[0], partition_counts[-1]) == (4, 8)


def test_blocks_are_cached_deserialized_with_disk_fallback(
    examples, configure, monkeypatch
):
    def aggregate_spy(blocks, histogram_fn, original=sparse_trees._add_up):
        storage_levels.append(blocks.getStorageLevel())
        return original(blocks, histogram_fn)

    storage_levels = []
    configure(DENSE_FIT_BYTES_CONF_KEY, 0)
    monkeypatch.setattr(sparse_trees, "_add_up", aggregate_spy)
    train_gbt(examples, replace(SETTINGS, n_trees=1))
    assert {(level.deserialized, level.useDisk) for level in storage_levels} == {
        (True, True)
    }


def make_packed_block(buckets: list[list[int]]) -> Row:
    examples = pa.table(
        {
            "label": [1.0] * len(buckets),
            "buckets": pa.array(buckets, pa.list_(pa.int32())),
        }
    )
    return Row(**sparse_trees._pack_block(examples).to_pylist()[0])


@pytest.mark.parametrize("bucket", [0, 499, 2**16 - 1, 2**16, 2**31 - 1])
def test_pack_block_preserves_large_bucket_indices_and_counts(bucket):
    block = make_packed_block(
        [[bucket] * 70_000, [], [bucket], [bucket] * 256, [bucket]]
    )
    assert block.cells == [bucket * 2**32 + count for count in (1, 256, 70_000)]
    assert np.frombuffer(block.starts, np.int64).tolist() == [0, 2, 3, 4]
    assert np.frombuffer(block.rows, np.uint16).tolist() == [2, 4, 3, 0]


def test_leaf_assignment_uses_one_lookup_per_level(monkeypatch):
    def lookup_spy(values, row_indices):
        lookups.append(len(row_indices))
        return values[row_indices]

    packed = make_packed_block(
        [[bit for bit in range(6) if row >> bit & 1] for row in range(64)]
    )
    split_rules = [(group, bit, bit + 1) for bit in range(6) for group in range(2**bit)]
    lookups = []
    monkeypatch.setattr(sparse_trees, "_of_rows", lookup_spy)
    groups = sparse_trees._assign_groups(
        sparse_trees._unpack_block(np.array(packed.cells), 1.0, packed), split_rules
    )
    assert (groups.tolist(), len(lookups)) == (list(range(64)), 6)
