"""End-to-end tests for the full-size jobs and the CLI."""

from collections import Counter
from inspect import signature

import pytest
import regex

from moodmill.catalog import all_queries
from moodmill.cli import main
from moodmill.jobs.sentiment import run_keyword_job
from moodmill.operators.boosting import TreeSettings
from moodmill.plans.classifier import model_sentiment_job
from moodmill.plans.tuning import model_tuning_job
from moodmill.sources.line_archive import restore_files
from tests import brute_force
from tests.comparison import collect_sorted_rows
from tests.tables import write_tables

TINY_TREE_ARGS = ["--width", "32", "--max-depth", "1", "--trees", "1"]


def records(data_dir: str, table_name: str) -> list[list]:
    return [
        brute_force.csv_fields(row["line"])
        for row in brute_force.read_rows(data_dir, table_name)
    ]


def test_keyword_job_report_matches_saved_predictions(spark, sample_dir, tmp_path):
    tweets = [
        {"tweet_id": int(fields[0]), "text": (fields + [None, None])[2]}
        for fields in records(sample_dir, "tweet_lines")
        if regex.fullmatch("[+-]?[0-9]+", fields[0] or "") and int(fields[0]) < 2**63
    ]
    examples = brute_force.keyword_examples(tweets)
    match_counts = [
        sum(keyword in (tweet["text"] or "") for tweet in tweets)
        for keyword in ("happy", "sad")
    ]

    report = run_keyword_job(
        spark, restore_files(spark, sample_dir, "tweet_lines"), str(tmp_path)
    )
    train, valid, overall = report.collect()
    for row in (train, valid):
        saved_counts = Counter(
            line
            for part in (tmp_path / row.split).glob("part-*")
            for line in part.read_text().split()
        )
        label_counts = Counter(
            example["label"] for example in examples if example["split"] == row.split
        )
        assert (row.happy_total, row.sad_total, saved_counts.total()) == (
            label_counts[1],
            label_counts[0],
            label_counts.total(),
        )
        assert (row.happy_correct, row.sad_correct) == (
            saved_counts["(1.0,1.0)"],
            saved_counts["(0.0,0.0)"],
        )
        assert row.errors == saved_counts["(1.0,0.0)"] + saved_counts["(0.0,1.0)"]
    assert overall[:6] == (
        "all",
        "pizza",
        len(tweets),
        *match_counts,
        sum(example["label"] for example in examples),
    )
    assert train.error_rate < valid.error_rate < 0.38


def test_model_job_learns_weak_labels(spark, sample_dir):
    sentences = [
        fields for fields in records(sample_dir, "corpus_lines") if len(fields) == 2
    ]
    weights = brute_force.fit_weights(
        [{"train_text": text, "train_sentiment": label} for text, label in sentences]
    )
    texts = [
        fields[4] for fields in records(sample_dir, "export_lines") if len(fields) == 8
    ]
    weak_labels = [
        brute_force.score(text, weights) > 0 for text in texts if text is not None
    ]

    train, valid, overall = model_sentiment_job(spark, sample_dir).collect()
    assert overall[:5] == (
        "all",
        len(texts),
        texts.count(None),
        len(weak_labels),
        sum(weak_labels),
    )
    assert (overall.happy_total, overall.sad_total) == (
        weak_labels.count(True),
        weak_labels.count(False),
    )
    assert (train.happy_total + train.sad_total) / len(weak_labels) == pytest.approx(
        0.7, abs=0.05
    )
    assert valid.error_rate < 0.27


def test_tuning_job_varies_one_hyperparameter_at_a_time(spark, sample_dir):
    baseline = TreeSettings(width=500, max_depth=3, n_trees=3)
    sweep_values = {"train_pct": (0, 90), "n_trees": (1, 4), "max_depth": (1,)}
    results = {
        row[:3]: row
        for row in model_tuning_job(spark, sample_dir, sweep_values, baseline).collect()
    }
    assert set(results) == {
        (70, 3, 3),
        (0, 3, 3),
        (90, 3, 3),
        (70, 1, 3),
        (70, 4, 3),
        (70, 3, 1),
    }

    train, valid, overall = model_sentiment_job(spark, sample_dir, baseline).collect()
    generalization_gap = valid.error_rate - train.error_rate
    baseline_metrics = (
        train.happy_total + train.sad_total,
        train.error_rate,
        valid.error_rate,
        generalization_gap,
    )
    assert results[70, 3, 3][5:] == pytest.approx(baseline_metrics)
    assert {row[3:5] for row in results.values()} == {
        (overall.successes, overall.labelled_happy)
    }
    assert results[0, 3, 3][5:] == (0, None, None, None)
    assert results[70, 3, 1].train_error > results[70, 3, 3].train_error
    assert results[90, 3, 3].train_examples == pytest.approx(
        0.9 * overall.successes, rel=0.05
    )


@pytest.mark.parametrize("n_records", [0, 30])
def test_tuning_job_returns_null_metrics_with_fewer_than_two_classes(
    spark, tmp_path, n_records
):
    lines = [
        {"line_id": i, "file_name": "a", "line": f"{i},,,,unknown words,,,"}
        for i in range(n_records)
    ]
    results = collect_sorted_rows(
        model_tuning_job(spark, write_tables(tmp_path, export_lines=lines))
    )
    assert [(*row[3:5], *row[6:]) for row in results] == [
        (n_records, 0, None, None, None)
    ] * 8


@pytest.mark.parametrize(
    ("name", "argument", "stored"),
    [
        ("keyword_sentiment_job", "output_path", "valid"),
        ("model_sentiment_job", "failures_path", "_SUCCESS"),
        ("model_job_failed_records", "output_path", "_SUCCESS"),
        ("train_boosted_trees", "model_path", "trees"),
        ("classify_all_tweets", "output_path", "_SUCCESS"),
        ("save_prediction_pairs", "output_path", "train"),
        ("upsert_labelled_tweets", "output_path", "snapshot-*"),
        ("load_tweets_strict", "output_path", "quarantine"),
        ("stream_keyword_examples", "output_path", "examples"),
    ],
)
def test_queries_write_to_configured_output_path(
    spark, small_dir, tmp_path, name, argument, stored
):
    query = all_queries()[name]
    settings_kwargs = (
        {"settings": TreeSettings(32, 1, 1)}
        if "settings" in signature(query).parameters
        else {}
    )
    query(spark, small_dir, **{argument: str(tmp_path / "out")}, **settings_kwargs)
    assert list((tmp_path / "out").glob(stored))


def test_cli_loads_trains_and_classifies_end_to_end(spark, tmp_path, capsys):
    (
        dump_path,
        predictions_path,
        table_path,
        quarantine_path,
        model_path,
        classified_path,
    ) = (str(tmp_path / name) for name in "abcdef")
    lines = [f"{i},1,{['cold tea :(', 'warm tea :)'][i % 2]},,,," for i in range(60)]
    (tmp_path / "a").write_text("\n".join([*lines, "cut off"]))
    keyword_args = ["--happy", ":)", "--sad", ":("]

    main(
        [
            "keyword-job",
            dump_path,
            predictions_path,
            "--topic",
            "teatime",
            *keyword_args,
            *TINY_TREE_ARGS,
        ]
    )
    assert "teatime" in capsys.readouterr().out
    main(["load", dump_path, table_path, quarantine_path])
    main(["train", table_path, model_path, *keyword_args, *TINY_TREE_ARGS])
    main(["classify", table_path, model_path, "--output", classified_path])
    assert (
        collect_sorted_rows(
            spark.read.parquet(classified_path).select("keyword_label", "prediction")
        )
        == [(0, 0)] * 30 + [(1, 1)] * 30
    )
    with pytest.raises(SystemExit, match="training set is empty"):
        main(["train", table_path, str(tmp_path / "unused")])
    with pytest.raises(SystemExit, match="already exists"):
        main(["keyword-job", dump_path, predictions_path])


def test_cli_labeller_commands(spark, tmp_path):
    (
        corpus_path,
        export_path,
        table_path,
        labelled_path,
        report_path,
        failures_path,
        tuning_path,
    ) = (str(tmp_path / name) for name in "abcdefg")
    (tmp_path / "a").write_text("warm,positive\ncold,negative\n")
    (tmp_path / "b").write_text(
        "".join(f"{['cold', 'warm', ''][i % 3]},{i}\n" for i in range(60))
    )
    spark.createDataFrame([("not cold",)], "body string").write.parquet(table_path)

    main(
        [
            "label",
            table_path,
            corpus_path,
            "--text-col",
            "body",
            "--output",
            labelled_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(labelled_path)) == [
        ("not cold", ["positive"])
    ]
    options = ["--fields", "2", "--text-field", "0", *TINY_TREE_ARGS]
    main(
        [
            "model-job",
            export_path,
            corpus_path,
            "--output",
            report_path,
            "--failures",
            failures_path,
            *options,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(report_path))[0] == (
        "all",
        60,
        20,
        40,
        20,
        20,
        20,
        1,
        20,
        20,
        1,
        0,
        0,
    )
    assert set(collect_sorted_rows(spark.read.parquet(failures_path))) == {
        (None, str(i), "null_text") for i in range(2, 60, 3)
    }
    main(["model-tuning", export_path, corpus_path, "--output", tuning_path, *options])
    assert (
        collect_sorted_rows(
            spark.read.parquet(tuning_path).select("examples", "valid_error")
        )
        == [(40, 0)] * 8
    )


def test_cli_backtest_respects_start_date(spark, small_dir, capsys):
    main(
        [
            "backtest",
            f"{small_dir}/tweets.parquet",
            "2024-03-12",
            "--max-train-rows",
            "100",
            *TINY_TREE_ARGS,
        ]
    )
    stdout = capsys.readouterr().out
    assert "2024-03-12" in stdout and "2024-03-11" not in stdout


def test_cli_lists_and_runs_queries_by_name(spark, small_dir, capsys):
    main(["list"])
    assert "keyword_counts: How many tweets" in capsys.readouterr().out
    main(["query", "keyword_counts", small_dir])
    assert "happy_matches" in capsys.readouterr().out
