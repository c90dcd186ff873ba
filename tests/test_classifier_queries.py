"""Test classifier queries: deterministic output against a Python reference, and predictions by held-out accuracy.

Small ensembles keep these tests fast; `test_jobs` trains the full-sized ones.
"""

from collections import Counter
from datetime import date, timedelta
from statistics import mean

import pytest

from moodmill.operators.boosting import TreeSettings, UntrainableError
from moodmill.operators.classifier import KeywordClassifier
from moodmill.plans import classifier, streams, tuning
from moodmill.sources.tables import read_table
from tests import brute_force
from tests.comparison import collect_sorted_rows
from tests.tables import write_tables

SMALL_SETTINGS = TreeSettings(width=500, max_depth=4, n_trees=4)
MAX_ERROR_RATE = 0.43


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tweets(data_dir) -> list[dict]:
    return brute_force.read_rows(data_dir, "tweets")


@pytest.fixture
def topics(data_dir) -> list[str]:
    return sorted(row["topic"] for row in brute_force.read_rows(data_dir, "topics"))


@pytest.fixture
def sizes(sample_dir) -> tuple[int, int]:
    examples = brute_force.keyword_examples(brute_force.read_rows(sample_dir, "tweets"))
    return len(examples), sum(example["split"] == "train" for example in examples)


def filter_by_topic(rows: list[dict], topic: str) -> list[dict]:
    return [row for row in rows if brute_force.mentions(row["text"], topic)]


def mean_class_error(rows) -> float:
    return mean(
        mean(row.prediction != label for row in rows if row.keyword_label == label)
        for label in (0, 1)
    )


def test_every_example_gets_one_prediction(spark, data_dir, tweets):
    counts = Counter(
        (e["branch"], e["tweet_id"], e["label"], e["split"])
        for e in brute_force.keyword_examples(tweets)
    )
    result = classifier.predict_example_labels(
        spark, data_dir, SMALL_SETTINGS
    ).collect()
    assert sorted(
        (r.branch, r.tweet_id, r.label, r.split, r.copies) for r in result
    ) == sorted((*key, count) for key, count in counts.items())
    assert {row.prediction for row in result} <= {0, 1}


def test_every_distinct_tweet_is_classified(spark, data_dir, sample_dir, tweets):
    train_ids = {
        example["tweet_id"]
        for example in brute_force.keyword_examples(tweets)
        if example["split"] == "train"
    }
    text_by_id = {row["tweet_id"]: row["text"] for row in tweets}
    result = classifier.classify_all_tweets(spark, data_dir, SMALL_SETTINGS).collect()
    assert sorted((*row[:3], row.prediction is None) for row in result) == [
        (key, brute_force.keyword_label(text), key in train_ids, text is None)
        for key, text in sorted(text_by_id.items())
    ]
    if data_dir == sample_dir:
        assert (
            mean_class_error([row for row in result if not row.trained_on])
            < MAX_ERROR_RATE
        )


def test_every_delivery_is_classified(spark, data_dir, sample_dir):
    result = streams.stream_classify_tweets(spark, data_dir, SMALL_SETTINGS).collect()
    assert sorted((*row[:3], row.prediction is None) for row in result) == sorted(
        (
            row["delivery_id"],
            row["tweet_id"],
            brute_force.keyword_label(row["text"]),
            row["text"] is None,
        )
        for row in brute_force.read_rows(data_dir, "tweet_feed")
    )
    if data_dir == sample_dir:
        assert mean_class_error(result) < MAX_ERROR_RATE


def test_classifier_learns_from_hand_labeled_corpus(spark, data_dir, sample_dir):
    result = collect_sorted_rows(
        classifier.corpus_trained_classifier(spark, data_dir, SMALL_SETTINGS)
    )
    assert [row[:3] for row in result] == sorted(
        (
            row["train_id"],
            row["train_sentiment"] == "positive",
            brute_force.assign_split(row["train_id"]),
        )
        for row in brute_force.usable_sentences(
            brute_force.read_rows(data_dir, "polarity_corpus")
        )
    )
    if data_dir == sample_dir:
        assert (
            mean(
                label != prediction
                for _, label, split, prediction in result
                if split == "valid"
            )
            < MAX_ERROR_RATE
        )


def test_errors_are_broken_down_by_topic(spark, data_dir, tweets, topics):
    examples = brute_force.keyword_examples(tweets)
    result = collect_sorted_rows(
        classifier.topic_error_report(spark, data_dir, SMALL_SETTINGS)
    )
    assert [row[:4] for row in result] == [
        (
            topic,
            len(matches),
            sum(e["label"] for e in matches),
            sum(e["split"] == "valid" for e in matches),
        )
        for topic in topics
        if (matches := filter_by_topic(examples, topic))
    ]
    assert all(
        rate == (errors / n_valid if n_valid else None)
        for *_, n_valid, errors, rate in result
    )

    predictions = classifier.predict_example_labels(
        spark, data_dir, SMALL_SETTINGS
    ).collect()
    prediction_by_id = {row.tweet_id: row.prediction for row in predictions}
    misclassified = [
        e
        for e in examples
        if e["split"] == "valid" and e["label"] != prediction_by_id[e["tweet_id"]]
    ]
    assert [row[4] for row in result] == [
        len(filter_by_topic(misclassified, row[0])) for row in result
    ]
    assert set(prediction_by_id.values()) == {0, 1}


def test_topic_polarity_reports_predicted_and_keyword_percentages(
    spark, data_dir, tweets, topics
):
    result = collect_sorted_rows(
        classifier.topic_polarity_by_classifier(spark, data_dir, SMALL_SETTINGS)
    )
    assert [row[0] for row in result] == [
        topic for topic in topics if filter_by_topic(tweets, topic)
    ]
    df = read_table(spark, data_dir, "tweets")
    happy_rows = (
        KeywordClassifier.fit(df, SMALL_SETTINGS)
        .classify(df)
        .filter("prediction = 1")
        .toArrow()
        .to_pylist()
    )
    assert 0 < len(happy_rows) < sum(row["text"] is not None for row in tweets)
    for topic, mentions, predicted_happy, happy_pct, keyword_pct in result:
        assert predicted_happy == len(filter_by_topic(happy_rows, topic))
        labels = [
            brute_force.keyword_label(row["text"])
            for row in filter_by_topic(tweets, topic)
        ]
        assert (mentions, happy_pct) == (
            len(labels),
            pytest.approx(100 * predicted_happy / mentions),
        )
        assert keyword_pct == pytest.approx(
            100 * mean(label for label in labels if label is not None)
        )


def test_trains_one_classifier_per_topic_with_enough_examples(
    spark, data_dir, tweets, topics
):
    by_topic = {topic: filter_by_topic(tweets, topic) for topic in topics}
    result = collect_sorted_rows(
        tuning.per_topic_classifiers(spark, data_dir, SMALL_SETTINGS)
    )
    assert [row[:3] for row in result] == [
        (t, len(by_topic[t]), len(brute_force.keyword_examples(by_topic[t])))
        for t in topics
    ]
    assert all(
        (train is None) == (valid is None) == (n_examples < 200)
        for _, _, n_examples, train, valid in result
    )


def test_single_class_topic_does_not_block_other_topics(spark, tmp_path):
    texts = ["tea happy sad"] * 150 + ["rain happy good", "rain sad bad"] * 150
    data_dir = write_tables(
        tmp_path,
        tweets=[{"tweet_id": key, "text": text} for key, text in enumerate(texts)],
        topics=[{"topic": topic} for topic in ("tea", "rain", "kite")],
    )
    assert collect_sorted_rows(
        tuning.per_topic_classifiers(spark, data_dir, SMALL_SETTINGS)
    ) == [
        ("kite", 0, 0, None, None),
        ("rain", 300, 300, 0, 0),
        ("tea", 150, 300, None, None),
    ]


def test_summary_lists_saved_trees_in_order(spark, sample_dir, sizes):
    result = classifier.train_boosted_trees(spark, sample_dir, SMALL_SETTINGS).collect()
    assert [row.tree_no for row in result] == [1, 2, 3, 4]
    assert all(
        row.depth < row.leaves <= 2**row.depth <= 16 and row.nodes == 2 * row.leaves - 1
        for row in result
    )
    assert all(
        row.examples == sizes[0] and row.valid_error < MAX_ERROR_RATE for row in result
    )


def test_most_important_bucket_maps_to_predictive_token(spark, tmp_path):
    texts = ["a sunny day happy", "a day sad", "sad"] * 20
    data_dir = write_tables(
        tmp_path,
        tweets=[{"tweet_id": key, "text": text} for key, text in enumerate(texts)],
    )
    result = collect_sorted_rows(
        classifier.bucket_importance(spark, data_dir, SMALL_SETTINGS).drop("bucket")
    )
    assert [row[:2] for row in result] == [
        (10, ""),
        (20, "sunny"),
        (30, "a"),
        (30, "day"),
    ]
    assert [row[2] for row in result] == pytest.approx([0, 1, 0, 0], abs=1e-9)


def test_sweeps_return_one_row_per_setting_on_same_examples(spark, sample_dir, sizes):
    shallow, deep = tuning.depth_sweep(
        spark, sample_dir, (1, 5), SMALL_SETTINGS
    ).collect()
    assert (shallow[:3], deep[:3]) == ((1, *sizes), (5, *sizes))
    assert deep.train_error < shallow.train_error
    assert deep.gap == deep.valid_error - deep.train_error

    narrow, wide = tuning.width_sweep(
        spark, sample_dir, (3, 500), SMALL_SETTINGS
    ).collect()
    assert (narrow[:3], wide[:3]) == ((3, *sizes), (500, *sizes))
    assert wide.valid_error < min(narrow.valid_error, MAX_ERROR_RATE)

    even_split, default_split = tuning.split_ratio_sweep(
        spark, sample_dir, (50, 70), SMALL_SETTINGS
    ).collect()
    assert even_split[:3] == (50, sizes[0], pytest.approx(sizes[0] / 2, rel=0.1))
    assert default_split == (70, *wide[1:])

    steps = tuning.iteration_sweep(spark, sample_dir, SMALL_SETTINGS).collect()
    assert steps[-1][:-1] == (4, *wide[1:])
    assert [step for step in steps if step.is_best] == [
        min(steps, key=lambda step: step.valid_error)
    ]


def test_sweeps_support_labeller_as_label_source(spark, sample_dir):
    tweet_ids = [
        row["tweet_id"]
        for row in brute_force.read_rows(sample_dir, "tweets")
        if row["text"] is not None
    ]
    (row,) = tuning.depth_sweep(
        spark, sample_dir, [4], SMALL_SETTINGS, labels="labeller"
    ).collect()
    assert row[:3] == (
        4,
        len(tweet_ids),
        sum(brute_force.assign_split(key) == "train" for key in tweet_ids),
    )
    assert row.valid_error < MAX_ERROR_RATE
    with pytest.raises(ValueError, match="labels must be"):
        tuning.width_sweep(spark, sample_dir, labels="emoji")


def test_backtest_detects_concept_drift(spark, tmp_path):
    cutoff = classifier.BACKTEST_CUT_OFF
    epsilon = timedelta(microseconds=1)
    events = [("sun happy", -epsilon), ("rain sad", -epsilon)] * 10 + [
        ("sun happy", -epsilon)
    ] * 5
    events += [
        ("sun happy", 0 * epsilon),
        ("rain sad", timedelta(1) - epsilon),
        ("no keyword", timedelta(1)),
    ]
    events += [("rain happy", timedelta(2))] * 90 + [("sun happy", timedelta(2))] * 10
    tweets = [
        {"tweet_id": -key, "text": text, "created_at": cutoff + offset}
        for key, (text, offset) in enumerate(events)
    ]
    data_dir = write_tables(
        tmp_path, tweets=[*tweets, {"tweet_id": 1, "text": "undated sad"}]
    )
    assert collect_sorted_rows(
        classifier.classifier_backtest_job(spark, data_dir, SMALL_SETTINGS)
    ) == [
        (date(2024, 3, 9), 20, 1, 1, 1, 1, 1, 1, 0),
        (date(2024, 3, 11), 20, 100, 10, 0.1, 0, 0, None, 0.9),
    ]
    assert (
        collect_sorted_rows(
            classifier.classifier_backtest_job(
                spark, data_dir, SMALL_SETTINGS, cutoff + timedelta(3)
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="time zone"):
        classifier.classifier_backtest_job(
            spark, data_dir, SMALL_SETTINGS, cutoff.replace(tzinfo=None)
        )


def test_50_percent_threshold_matches_default_predictions(spark, data_dir):
    report = collect_sorted_rows(
        classifier.classifier_threshold_report(spark, data_dir, SMALL_SETTINGS)
    )
    confusion = Counter()
    for row in (
        classifier.predict_example_labels(spark, data_dir, SMALL_SETTINGS)
        .filter("split = 'valid'")
        .collect()
    ):
        confusion[row.label, row.prediction] += row.copies
    thresholds, happy_totals, happy_correct, _, sad_totals, sad_correct, *_ = map(
        list, zip(*report)
    )
    assert thresholds == list(range(5, 100, 5))
    assert set(zip(happy_totals, sad_totals)) == {
        (confusion[1, 1] + confusion[1, 0], confusion[0, 0] + confusion[0, 1])
    }
    assert (happy_correct[9], sad_correct[9]) == (confusion[1, 1], confusion[0, 0])
    assert (happy_correct, sad_correct) == (
        sorted(happy_correct, reverse=True),
        sorted(sad_correct),
    )


def test_tuning_and_early_stopping_save_best_model(spark, sample_dir, tmp_path):
    grid = {"max_depth": (1, 3), "n_trees": (1, 3)}
    best = (
        tuning.tune_classifier(spark, sample_dir, grid, str(tmp_path / "tuned"))
        .filter("is_best")
        .first()
    )
    assert collect_sorted_rows(
        spark.read.json(str(tmp_path / "tuned/settings")).select(*grid)
    ) == [best[:2]]

    best_step = (
        tuning.early_stopped_boosting(
            spark, sample_dir, SMALL_SETTINGS, str(tmp_path / "early")
        )
        .filter("kept")
        .first()
    )
    assert (
        spark.read.json(str(tmp_path / "early/settings")).first().n_trees
        == best_step.n_trees
    )


def test_learning_curve_spans_empty_to_full_dataset(spark, data_dir, tweets):
    bars = tuning.error_chart_job(
        spark, data_dir, (0, 10, 30), SMALL_SETTINGS
    ).collect()
    assert Counter(bar.thirtieths for bar in bars) == {0: 4, 10: 4, 30: 4}
    empty, partial, full = sorted(
        {(bar.analysed, bar.examples, bar.error_rate is None) for bar in bars}
    )
    assert empty == (0, 0, True)
    assert 0 < partial[0] < len(tweets)
    assert full == (len(tweets), len(brute_force.keyword_examples(tweets)), False)


def test_label_sources_are_evaluated_on_same_validation_set(spark, sample_dir):
    sentences = brute_force.usable_sentences(
        brute_force.read_rows(sample_dir, "polarity_corpus")
    )
    valid_rows = [
        row for row in sentences if brute_force.assign_split(row["train_id"]) == "valid"
    ]
    weights = brute_force.fit_weights(
        [row for row in sentences if row not in valid_rows]
    )

    result = {
        row.approach: row
        for row in tuning.compare_label_sources(
            spark, sample_dir, SMALL_SETTINGS
        ).collect()
    }
    assert set(result) == {
        "labeller",
        "corpus_trees",
        "labeller_trees",
        "keyword_trees",
    }
    assert all(
        row.tested == len(valid_rows) and row.error_rate < MAX_ERROR_RATE
        for row in result.values()
    )
    assert result["labeller"].errors == brute_force.count_errors(valid_rows, weights)


@pytest.mark.parametrize(
    "query",
    [
        classifier.keyword_sentiment_job,
        classifier.model_sentiment_job,
        classifier.train_boosted_trees,
        classifier.predict_example_labels,
        classifier.classify_all_tweets,
        classifier.corpus_trained_classifier,
        classifier.classifier_backtest_job,
        classifier.classifier_threshold_report,
        tuning.early_stopped_boosting,
    ],
)
def test_empty_tables_raise_untrainable_error(spark, empty_dir, query):
    with pytest.raises(UntrainableError, match="is empty"):
        query(spark, empty_dir)


def test_experiments_on_empty_tables_report_zero_examples_and_null_errors(
    spark, empty_dir
):
    assert collect_sorted_rows(tuning.depth_sweep(spark, empty_dir, [2])) == [
        (2, 0, 0, None, None, None)
    ]
    assert collect_sorted_rows(tuning.split_ratio_sweep(spark, empty_dir, [50])) == [
        (50, 0, 0, None, None)
    ]
    assert {
        bar[3:] for bar in collect_sorted_rows(tuning.error_chart_job(spark, empty_dir))
    } == {(0, 0, None, None, None)}
    assert collect_sorted_rows(tuning.per_topic_classifiers(spark, empty_dir)) == []


@pytest.fixture(params=[[], ["happy rain", "rain"]], ids=["no tweets", "no sad tweet"])
def untrainable_dir(request, tmp_path) -> str:
    tweets = [{"tweet_id": key, "text": text} for key, text in enumerate(request.param)]
    return write_tables(tmp_path, tweets=tweets, topics=[{"topic": "rain"}])


def test_tuning_without_examples_reports_all_settings_and_saves_no_model(
    spark, untrainable_dir, tmp_path
):
    steps = collect_sorted_rows(tuning.iteration_sweep(spark, untrainable_dir))
    assert steps == [(n, 0, 0, None, None, n == 1) for n in range(1, 31)]
    grid_results = collect_sorted_rows(
        tuning.tune_classifier(
            spark, untrainable_dir, model_path=str(tmp_path / "model")
        )
    )
    assert [row[3:] for row in grid_results] == [
        (0, 0, None, None, index == 0) for index in range(8)
    ]
    assert not (tmp_path / "model").exists()


def test_reports_without_examples_have_no_predictions(spark, untrainable_dir):
    assert (
        collect_sorted_rows(classifier.bucket_importance(spark, untrainable_dir)) == []
    )
    assert (
        collect_sorted_rows(classifier.topic_error_report(spark, untrainable_dir)) == []
    )
    expected = (
        [("rain", 2, None, None, 100)]
        if brute_force.read_rows(untrainable_dir, "tweets")
        else []
    )
    assert (
        collect_sorted_rows(
            classifier.topic_polarity_by_classifier(spark, untrainable_dir)
        )
        == expected
    )
    comparison = collect_sorted_rows(
        tuning.compare_label_sources(spark, untrainable_dir, SMALL_SETTINGS)
    )
    assert [row[1:] for row in comparison] == [(0, 0, None)] * 4


def test_label_source_without_examples_has_null_errors(spark, tmp_path):
    samples = [("warm", "positive"), ("cold", "negative")] * 20
    corpus = [
        {"train_id": key, "train_text": text, "train_sentiment": label}
        for key, (text, label) in enumerate(samples)
    ]
    n_valid = sum(brute_force.assign_split(key) == "valid" for key in range(40))
    assert collect_sorted_rows(
        tuning.compare_label_sources(
            spark, write_tables(tmp_path, polarity_corpus=corpus), SMALL_SETTINGS
        )
    ) == [
        ("corpus_trees", n_valid, 0, 0),
        ("keyword_trees", n_valid, None, None),
        ("labeller", n_valid, 0, 0),
        ("labeller_trees", n_valid, None, None),
    ]


def test_experiments_on_single_class_predict_that_class(spark, tmp_path):
    tweets = [{"tweet_id": key, "text": "rain happy sad"} for key in range(20)]
    data_dir = write_tables(tmp_path, tweets=tweets, topics=[{"topic": "rain"}])
    assert {
        row[3:5]
        for row in collect_sorted_rows(
            tuning.iteration_sweep(spark, data_dir, SMALL_SETTINGS)
        )
    } == {(0, 0)}
    assert {
        row[3:5]
        for row in collect_sorted_rows(
            tuning.tune_classifier(spark, data_dir, {"n_trees": (1, 2)})
        )
    } == {(0, 0)}
    assert [
        row[1:]
        for row in collect_sorted_rows(
            classifier.bucket_importance(spark, data_dir, SMALL_SETTINGS)
        )
    ] == [(40, "rain", 0)]
    assert [
        row[-2:]
        for row in collect_sorted_rows(
            classifier.topic_error_report(spark, data_dir, SMALL_SETTINGS)
        )
    ] == [(0, 0)]
    assert collect_sorted_rows(
        classifier.topic_polarity_by_classifier(spark, data_dir, SMALL_SETTINGS)
    ) == [("rain", 20, 20, 100, 100)]
    assert (
        len(
            collect_sorted_rows(
                tuning.compare_label_sources(spark, data_dir, SMALL_SETTINGS)
            )
        )
        == 4
    )


def test_examples_without_tokens_get_predictions(spark, tmp_path):
    tweets = [
        {"tweet_id": key, "text": ["happy ", "sad "][key % 2]} for key in range(40)
    ]
    data_dir = write_tables(tmp_path, tweets=tweets)
    predictions = [
        row.prediction
        for row in classifier.predict_example_labels(
            spark, data_dir, SMALL_SETTINGS
        ).collect()
    ]
    assert predictions in ([0] * 40, [1] * 40)
    assert {
        row[1:4]
        for row in classifier.train_boosted_trees(
            spark, data_dir, SMALL_SETTINGS
        ).collect()
    } == {(0, 1, 1)}
    assert (
        collect_sorted_rows(
            classifier.bucket_importance(spark, data_dir, SMALL_SETTINGS)
        )
        == []
    )
