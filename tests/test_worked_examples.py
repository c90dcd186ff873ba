"""Check reports against hand-calculated results on small synthetic datasets."""

from datetime import date, datetime, timezone

import pytest

from moodmill.plans import features, keywords, labeller, topics
from tests.comparison import collect_sorted_rows
from tests.tables import write_tables


def make_tweets(columns: str, *rows: tuple) -> list[dict]:
    return [
        {"tweet_id": tweet_id, **dict(zip(columns.split(), row))}
        for tweet_id, row in enumerate(rows)
    ]


def make_tweets_from_texts(*texts: str | None) -> list[dict]:
    return make_tweets("text", *zip(texts))


def make_training_corpus(*rows: tuple) -> list[dict]:
    return [
        dict(zip(("train_id", "train_text", "train_sentiment"), row)) for row in rows
    ]


def make_late_evening_timestamp(day: int) -> datetime:
    return datetime(2024, 3, day, 23, 30, tzinfo=timezone.utc)


def test_keyword_label_audit(spark, tmp_path):
    happy_texts = ["happy", "Not happy", "unhappy", "unhappy, happy", "happy sad"]
    tweets = make_tweets_from_texts(*happy_texts, "HAPPY sad", "crusade", "SAD", None)
    assert collect_sorted_rows(
        keywords.keyword_label_audit(spark, write_tables(tmp_path, tweets=tweets))
    ) == [
        ("happy", 5, 1, 5, 1, 1, 1),
        ("sad", 3, 1, 2, 0, 1, 1),
    ]


def test_hash_collisions_by_width(spark, tmp_path):
    # With 2,000 buckets, "a", "b" and "c" do not collide; with one bucket, they all do.
    data_dir = write_tables(
        tmp_path, tweets=make_tweets_from_texts("a a a b", "b c", None)
    )
    assert collect_sorted_rows(
        features.hash_collisions_by_width(spark, data_dir, (1, 2000))
    ) == [
        (1, 3, 1, 3, 3, 0.5),
        (2000, 3, 3, 0, 1, 0),
    ]


def test_topic_daily_polarity(spark, tmp_path):
    rows = [("tea happy", make_late_evening_timestamp(1))] * 3 + [
        ("TEA sad", make_late_evening_timestamp(7)),
        ("tea happy", make_late_evening_timestamp(8)),
        ("tea sad", None),
    ]
    data_dir = write_tables(
        tmp_path,
        tweets=make_tweets("text created_at", *rows),
        topics=[{"topic": "Tea"}],
    )
    assert collect_sorted_rows(topics.topic_daily_polarity(spark, data_dir)) == [
        ("Tea", date(2024, 3, 1), 3, 0, 100, 100),
        ("Tea", date(2024, 3, 7), 0, 1, 0, 75),
        ("Tea", date(2024, 3, 8), 1, 0, 100, 50),
    ]


def test_topic_telling_words(spark, tmp_path):
    tweets = make_tweets_from_texts(
        "tea warm warm happy", "tea Warm happy", "tea cold sad", "coffee cold happy"
    )
    data_dir = write_tables(tmp_path, tweets=tweets, topics=[{"topic": "tea"}])
    assert collect_sorted_rows(topics.topic_telling_words(spark, data_dir)) == [
        ("tea", "happy", 1, "warm", 2, 0, 3),
        ("tea", "happy", 2, "tea", 2, 1, 1.5),
        ("tea", "sad", 1, "cold", 1, 0, 2),
        ("tea", "sad", 2, "tea", 1, 2, pytest.approx(2 / 3)),
    ]


def test_geo_cell_polarity(spark, tmp_path):
    valid_rows = [("happy", 1, -1, 4), ("happy", 1, -5, 0), ("happy", 2, -2, 3)]
    valid_rows += [("sad", None, -3, 1), ("sad", 3, 90, -180)]
    excluded_rows = [("happy", 4, 91, 0), ("happy", 4, None, 0), ("calm", 4, 0, 0)]
    data_dir = write_tables(
        tmp_path,
        tweets=make_tweets(
            "text user_id geo_lat geo_long", *valid_rows, *excluded_rows
        ),
    )
    assert collect_sorted_rows(topics.geo_cell_polarity(spark, data_dir)) == [
        (-5, 0, 3, 1, 2, 75),
        (90, -180, 0, 1, 1, 0),
    ]


def test_labeller_cross_validation(spark, tmp_path):
    # "fine" appears in only one fold, so it is out of vocabulary when that fold is held out and is predicted negative.
    corpus = make_training_corpus(
        (0, "good", "positive"),
        (1, "good", "positive"),
        (6, "fine", "positive"),
        (-3, "not good", "negative"),
        (3, "good", "neutral"),
    )
    assert collect_sorted_rows(
        labeller.labeller_cross_validation(
            spark, write_tables(tmp_path, polarity_corpus=corpus)
        )
    ) == [
        (0, 1, 0, 0),
        (1, 2, 1, 0.5),
        (2, 1, 0, 0),
        (3, 0, 0, None),
        (4, 0, 0, None),
    ]


def test_balance_day_coverage(spark, tmp_path):
    rows = [
        ("happy", make_late_evening_timestamp(day)) for day in (1, 2, 2, 2, 2, 3)
    ] + [("sad", make_late_evening_timestamp(3)), ("sad", None)]
    data_dir = write_tables(tmp_path, tweets=make_tweets("text created_at", *rows))
    assert collect_sorted_rows(keywords.balance_day_coverage(spark, data_dir)) == [
        ("happy", date(2024, 3, 1), 1, 1, 1),
        ("happy", date(2024, 3, 2), 4, 1, 0.25),
        ("happy", date(2024, 3, 3), 1, 0, 0),
        ("sad", None, 1, 1, 1),
        ("sad", date(2024, 3, 3), 1, 1, 1),
    ]


def test_keyword_rule_accuracy(spark, tmp_path):
    corpus = make_training_corpus(
        (0, "happy", "positive"),
        (1, "never sad", "positive"),
        (2, "not happy", "negative"),
        *((train_id, "sad", "negative") for train_id in (3, 4, 5)),
        (6, "dull", "negative"),
        (7, "happy", None),
    )
    data_dir = write_tables(tmp_path, polarity_corpus=corpus)
    assert collect_sorted_rows(labeller.keyword_rule_accuracy(spark, data_dir)) == [
        (0, 4, 3, 0.75),
        (1, 2, 1, 0.5),
    ]
