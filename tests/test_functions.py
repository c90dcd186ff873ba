import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from moodmill.functions.annotation import (
    negation_flags,
    normal_forms,
    text_features,
    word_features,
    tokenize_words,
)
from moodmill.functions.hashing import is_sampled, token_bucket
from moodmill.functions.keywords import (
    Keywords,
    keyword_tokens,
    optional_keyword_label,
    remove_keywords,
)
from moodmill.functions.numbers import utc_day, utc_hour
from moodmill.functions.text import sentiment_to_label, split_on_space
from tests import brute_force
from tests.tables import TEXT_PIECES, random_text


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function and maps each input text to its result."""

    def evaluate(column_fn, texts):
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(df.select("text", column_fn("text")).collect())

    return evaluate


def test_split_on_space_drops_only_trailing_empty_tokens(apply):
    expected = {
        "a b": ["a", "b"],
        " a  b  ": ["", "a", "", "b"],
        "": [""],
        "   ": [],
        " \n": ["", "\n"],
        "a\tb\xa0c ": ["a\tb\xa0c"],
        None: None,
    }
    assert apply(split_on_space, expected) == expected


def test_keyword_filter_is_case_sensitive_but_the_label_is_not(apply):
    expected = {
        "HAPPY only": None,
        "HAPPY but sad": 1,
        "not happy": 1,
        "crusade": 0,
        "neither": None,
        None: None,
    }
    assert apply(optional_keyword_label, expected) == expected


def test_keywords_are_removed_sequentially(apply):
    expected = {
        "So happy today": ["so", "", "today"],
        "happy and sad": ["", "and"],
        "unhappy crusade": ["un", "crue"],
        "happy": [""],
        "sahappyd sad": [],
        "hasadppy": ["happy"],
    }
    assert apply(keyword_tokens, expected) == expected


def test_custom_keywords_match_literally_and_allow_uppercase(apply):
    keywords = Keywords(":D", ".*")
    assert apply(
        lambda text: optional_keyword_label(text, keywords), ["A :D", "a.*", "ab"]
    ) == {
        "A :D": 1,
        "a.*": 0,
        "ab": None,
    }
    assert apply(lambda text: remove_keywords(text, keywords), ["A :D b.*c"]) == {
        "A :D b.*c": "a  bc"
    }


def test_label_is_1_only_when_sentiment_contains_positive(apply):
    expected = {
        "positive": 1,
        " Positive": 1,
        "negative": 0,
        "neutral": 0,
        "1": 0,
        "": 0,
    }
    assert apply(sentiment_to_label, [*expected, None]) == expected | {None: None}
    assert apply(lambda text: sentiment_to_label(F.array(text)), expected) == expected


def test_token_buckets_are_stable(apply):
    assert apply(lambda token: token_bucket(token, 2000), ["", "a", "day", "café"]) == {
        "": 1372,
        "a": 1170,
        "day": 1605,
        "café": 1972,
    }
    assert apply(lambda token: token_bucket(token, 3000), ["", "love"]) == {
        "": 372,
        "love": 2240,
    }


def test_negation_toggles_at_cues_and_resets_at_clause_boundaries(apply):
    expected = {
        "isn't bad, ok": ["isnt", "not_bad", "ok"],
        "NOT not good": ["not", "not_not", "good"],
        "don’t go, cannot stay": ["don", "t", "go", "cannot", "stay"],
        "not-good 4u": ["not", "not_good", "not_u"],
        "123 !!": [],
    }
    assert apply(word_features, expected) == expected


def test_features_match_reference_implementation(apply):
    rng = random.Random(1)
    fragments = TEXT_PIECES + [
        "İ",
        "İstanbul",
        "ΟΔΟΣ",
        "Σ",
        "Α",
        "’",
        "ǅ",
        "Ⅷ",
        "𝒳",
        "\x00",
        "$1",
    ]
    texts = ["", " ", *(random_text(rng, fragments) for _ in range(3000))]

    def build_annotations(text):
        tokens = tokenize_words(text)
        return F.struct(
            normal_forms(tokens),
            negation_flags(tokens),
            word_features(text),
            text_features(text, 3),
        )

    for text, (normalized_tokens, flags, words, features) in apply(
        build_annotations, texts
    ).items():
        assert list(
            zip(normalized_tokens, flags, strict=True)
        ) == brute_force.normal_tokens(text)
        assert words == brute_force.word_features(text)
        assert sorted(features) == sorted(brute_force.text_features(text, 3))


def test_long_clause_is_not_truncated(apply):
    text = "not " + "é word " * 100_000 + "last"
    assert apply(text_features, [text])[text] == [
        "not",
        "not_é",
        "not_word",
        "not_last",
    ]


def test_samples_are_nested_within_a_seed_and_independent_across_seeds(spark):
    in_small, in_large, in_other = (
        is_sampled(F.col("id"), fraction, seed)
        for fraction, seed in [(0.2, 1), (0.5, 1), (0.5, 2)]
    )
    conditions = [
        in_small,
        in_small & ~in_large,
        in_large & in_other,
        is_sampled(F.col("id"), 0, 1),
        is_sampled(F.col("id"), 1, 1),
    ]
    fractions = (
        spark.range(20_000)
        .agg(*(F.avg(condition.cast("int")) for condition in conditions))
        .first()
    )
    assert list(fractions) == [
        pytest.approx(0.2, abs=0.02),
        0,
        pytest.approx(0.25, abs=0.02),
        0,
        1,
    ]


def test_utc_periods_ignore_session_time_zone(apply):
    def truncate_to_utc_periods(col_name):
        timestamp = F.col(col_name).cast("timestamp")
        return F.struct(utc_day(timestamp), F.unix_seconds(utc_hour(timestamp)))

    expected = {
        "1970-01-01 23:59:59Z": (date(1970, 1, 1), 23 * 3600),
        "1969-12-31 23:30:00Z": (date(1969, 12, 31), -3600),
    }
    assert apply(truncate_to_utc_periods, expected) == expected
