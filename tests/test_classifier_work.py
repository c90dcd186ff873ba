"""Test that classifier queries avoid redundant tokenization and scoring, which output checks cannot detect."""

from dataclasses import replace

import pytest

from moodmill.operators import trials
from moodmill.operators.boosting import TreeSettings
from moodmill.operators.tuning import parameter_sweep
from moodmill.plans import classifier, tuning
from tests.tables import write_tables

TINY_SETTINGS = TreeSettings(width=64, max_depth=2, n_trees=2)


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write a synthetic dataset with 20 tweets per distinct text."""
    texts = ["happy good rain train tea", "happy good", "sad bad rain", "sad bad"]
    tweets = [{"tweet_id": key, "text": text} for key, text in enumerate(texts * 20)]
    return write_tables(
        tmp_path,
        tweets=tweets,
        topics=[{"topic": topic} for topic in ("rain", "train", "tea")],
    )


@pytest.fixture
def scored(monkeypatch) -> list:
    """Record the DataFrame passed to each `trials.predict_labels` call."""
    input_dfs = []

    def spy_predict(model, df, original_predict=trials.predict_labels):
        input_dfs.append(df)
        return original_predict(model, df)

    monkeypatch.setattr(trials, "predict_labels", spy_predict)
    return input_dfs


def test_sweep_does_not_retokenize_for_each_fit(spark, data_dir, scored, capsys):
    report_df = tuning.split_ratio_sweep(spark, data_dir, (50, 90), TINY_SETTINGS)
    assert [(row.examples, row.train_error) for row in report_df.collect()] == [
        (80, 0),
        (80, 0),
    ]
    for df in scored:
        df.explain()
    assert len(scored) == 2 and "split(" not in capsys.readouterr().out


def test_tweet_with_multiple_topics_is_scored_once(spark, data_dir, scored):
    report_df = classifier.topic_polarity_by_classifier(spark, data_dir, TINY_SETTINGS)
    assert sorted(row[:3] for row in report_df.collect()) == [
        ("rain", 40, 20),
        ("tea", 20, 20),
        ("train", 20, 20),
    ]
    assert [df.count() for df in scored] == [40]


def test_topic_error_report_skips_scoring_examples_without_topic(
    spark, data_dir, scored
):
    report_df = classifier.topic_error_report(spark, data_dir, TINY_SETTINGS).select(
        "topic", "examples", "valid_errors"
    )
    assert sorted(report_df.collect()) == [
        ("rain", 40, 0),
        ("tea", 20, 0),
        ("train", 20, 0),
    ]
    assert [df.count() for df in scored] == [40]


@pytest.mark.parametrize("lengths", [[2], [1, 2]])
def test_sweep_evaluates_all_models_in_one_pass(spark, capsys, lengths):
    examples_df = spark.range(200, numPartitions=1).selectExpr(
        "if(id % 4 = 0, 'valid', 'train') AS split",
        "int(id % 7 + id % 5 > 4) AS label",
        f"if(id > 2 OR {len(lengths) > 1}, array('a' || id % 7, 'b' || id % 5), NULL) AS tokens",
    )
    report_df = parameter_sweep(
        examples_df, {"width": [61, 5], "n_trees": lengths}, TINY_SETTINGS
    )
    report_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1

    def run_trial(**params: int):
        model = trials.fit_if_possible(
            examples_df.filter("split = 'train'"), replace(TINY_SETTINGS, **params)
        )
        return trials.trial_errors(model, examples_df, **params).first()

    assert report_df.collect() == [
        run_trial(width=width, n_trees=n_trees)
        for width in (61, 5)
        for n_trees in lengths
    ]
