import random
import string

import numpy as np
import pyarrow as pa
import pytest

from moodmill.llm import gru
from moodmill.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    drop_toxic,
    score_toxicity,
)
from tests.llm.corpora import to_multiset, documents, edge_case_rows, prose

# Insults made up for these tests.
INSULTS = ["blockheaded", "muttonbrain", "gormless"]
FAST_SETTINGS = ToxicitySettings(window=32, stride=24, passes=2, steps_per_pass=60)


def insulting(rng: random.Random, n_words: int) -> str:
    """Generate prose with three insults. Half the time, each insult gets a random, likely unique suffix."""
    suffix_len = rng.choice((0, 4))
    insults = [
        insult + "".join(rng.choices(string.ascii_letters, k=suffix_len))
        for insult in rng.choices(INSULTS, k=3)
    ]
    words = prose(rng, n_words).split() + insults
    return " ".join(rng.sample(words, len(words)))


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").selectExpr(
        "*", "'other' AS text", "7 AS label"
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, (prose if doc_id % 4 else insulting)(rng, rng.randint(5, 150)))
        for doc_id in range(100, 500)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + [
        (100, 0),
        (None, 1),
        (4, None),
        (1, 1),
        (999, 1),
    ]
    return documents(spark, rows + edge_case_rows()), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(training):
    return ToxicityModel.fit(*training, FAST_SETTINGS)


def test_generalizes_to_unseen_texts_and_spellings(spark, model):
    rng = random.Random(1)
    texts = [insulting(rng, 80) for _ in range(50)] + [
        prose(rng, 300) for _ in range(50)
    ]
    scored_rows = sorted(
        score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert [row.predicted for row in scored_rows] == [1] * 50 + [0] * 50


def test_scores_every_window_of_long_text(spark, model):
    rng = random.Random(2)
    clean = prose(rng, 150_001)
    toxic = " ".join(INSULTS)
    texts = [f"{toxic} {clean}", f"{clean} {toxic} {clean}", f"{clean} {toxic}", clean]
    scored_rows = sorted(
        score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert [row.predicted for row in scored_rows] == [1, 1, 1, 0]


def test_repeating_a_word_does_not_change_its_class(model):
    words = INSULTS + prose(random.Random(3), 300).split()
    scores = model.score_texts(pa.array([f"{word} " * 50 for word in words]))
    assert (scores >= 0.5).tolist() == [word in INSULTS for word in words]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = documents(spark, edge_case_rows() + [(4, " ".join(INSULTS))] * 2)
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.score for row in scored_rows if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(row[:2] for row in filtered_df.collect()) == to_multiset(
        edge_case_rows()
    )


def test_model_is_independent_of_row_order(training, model):
    refit_model = ToxicityModel.fit(
        training[0].repartition(5), training[1].repartition(2), FAST_SETTINGS
    )
    assert all(
        np.array_equal(refit_model.weights[name], weights)
        for name, weights in model.weights.items()
    )


def test_training_sample_respects_byte_limit(training, monkeypatch):
    monkeypatch.setattr(
        ToxicityModel, "from_texts", lambda clean, toxic, *_: (clean, toxic)
    )
    for texts in ToxicityModel.fit(*training, ToxicitySettings(sample_bytes=20_000)):
        assert 4000 < sum(len(text.encode()) for text in texts.to_pylist()) <= 10_000


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1), (3, 1)], 0.75)]
)
def test_score_falls_back_to_toxic_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, "c")])
    model = ToxicityModel.fit(docs_df, make_labels_df(spark, labels))
    assert {row.score for row in score_toxicity(docs_df, model).collect()} == {score}


def test_trains_on_two_minimal_examples(spark):
    docs_df = documents(spark, [(1, "a"), (2, "!")])
    scored_df = score_toxicity(
        docs_df,
        ToxicityModel.fit(
            docs_df, make_labels_df(spark, [(1, 0), (2, 1)]), FAST_SETTINGS
        ),
    )
    assert all(0 < row.score < 1 for row in scored_df.collect())


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        score_toxicity(
            docs_df, ToxicityModel.fit(docs_df, make_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_rejects_stride_larger_than_window():
    with pytest.raises(ValueError, match="stride"):
        ToxicitySettings(window=32)


def test_padding_does_not_change_logits():
    rng = np.random.default_rng(0)
    weights = gru.init_weights(3, 4, rng)
    inputs = rng.normal(size=(50, 3, 1))
    mask = np.arange(50)[:, None] < 6
    assert gru.run(weights, inputs, mask)[0] == pytest.approx(
        gru.run(weights, inputs[:6], mask[:6])[0]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=param.shape)
        for name, param in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_logits = rng.normal(size=4)
    gradients, d_inputs = gru.run(weights, inputs, mask)[1](d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            outputs = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                outputs.append(gru.run(weights, inputs, mask)[0] @ d_logits)
            assert gradient[index] == pytest.approx(
                (outputs[0] - outputs[1]) / 2e-6, abs=1e-6
            )
