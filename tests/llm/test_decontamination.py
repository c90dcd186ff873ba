import random

import pytest

from moodmill.llm.decontamination import detect_contamination, drop_contaminated
from tests.llm.corpora import to_multiset, documents, edge_case_rows, prose

# Synthetic benchmark questions written for these tests.
WORD_PROBLEM = (
    "Maria cycles 12 km to visit Omar every morning. Omar then walks 3 km with Maria along the river before lunch. "
    "How far does Maria travel in 5 days?"
)
SHORT_QUESTION = "Which planet spins sideways?"
SEQUENCE_QUESTION = "Continue: 2, 3, 5, 7, 11, 13, 17, 19, 23"


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, WORD_PROBLEM),
        (1, WORD_PROBLEM),
        (2, SHORT_QUESTION),
        (3, SEQUENCE_QUESTION),
        (4, None),
        (5, ""),
        (6, "Why not?"),
    ]
    items.append((None, "an item that has no id"))
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "0 AS doc_id", "0 AS template"
    )


def test_detects_contamination_variants_and_ignores_near_misses(spark, benchmark):
    rng = random.Random(0)
    variant = (
        WORD_PROBLEM.replace("Maria", "Li")
        .replace("Omar", "Björn")
        .replace("km", "miles")
        .replace("12", "7.5")
    )
    cases = {
        "verbatim": (WORD_PROBLEM, 1, False),
        "lower case without punctuation": (
            WORD_PROBLEM.lower().replace(".", "").replace(" ", "\n "),
            1,
            False,
        ),
        "upper case": (WORD_PROBLEM.upper(), 1, False),
        "new numbers, names and units": (
            variant.replace("5 days", "two weeks"),
            1,
            True,
        ),
        "a word added": (WORD_PROBLEM.replace("then", "then slowly"), 1, False),
        "at the end of a very long text": (
            f"{prose(rng, 600_000)} {WORD_PROBLEM}",
            1,
            False,
        ),
        "short item": (SHORT_QUESTION, 2, False),
        "item of numbers": (SEQUENCE_QUESTION, 3, False),
        "roles mixed up": (
            variant.replace("with Li", "with Ada").replace("does Li", "does Björn"),
            None,
            None,
        ),
        "two people made one": (variant.replace("Björn", "Li"), None, None),
        "a few words only": (
            "walks 3 km with Maria along the river before",
            None,
            None,
        ),
        "other numbers alone": (
            "Continue: 1, 4, 9, 16, 25, 36, 49, 64, 81",
            None,
            None,
        ),
        "too short to tell": ("Why not?", None, None),
    }
    rows = [
        (doc_id, f"{prose(rng, 30)} {text} {prose(rng, 5)}")
        for doc_id, (text, *_) in enumerate(cases.values())
    ]
    actual = sorted(detect_contamination(documents(spark, rows), benchmark).collect())
    detections = [
        (row.contaminated, row.n_items, row.item_id, row.reparameterised)
        for row in actual
    ]
    assert dict(zip(cases, detections)) == {
        name: (item_id is not None, int(item_id is not None), item_id, reparameterised)
        for name, (_, item_id, reparameterised) in cases.items()
    }
    assert (actual[0].coverage, actual[-1].coverage) == (1, 0)


def test_detects_reparameterised_questions_with_many_template_slots(spark):
    # Synthetic questions and near misses written for this test.
    questions = [
        "Convert 5 feet 3 inches to cm",
        "Add 4 kg 4 g and 9 kg",
        "The train covers 300 km without stopping",
    ]
    cases = {
        "Convert 5 feet 3 inches to cm": (0, False),
        "Convert 6 feet 2 inches to cm": (0, True),
        "convert 6 yards 2 feet to mm": (0, True),
        "Add 7 lb 7 oz and 2 lb": (1, True),
        "Add 7 lb 8 oz and 2 lb": (None, None),
        "The Train Covers 80 Miles Without Stopping": (2, True),
        "The Harbour Run 26 Miles Course Map": (None, None),
        "Height 6 feet 2 inches 188 cm": (None, None),
    }
    benchmark_df = spark.createDataFrame(
        list(enumerate(questions)), "item_id long, text string"
    )
    actual = sorted(
        detect_contamination(
            documents(spark, list(enumerate(cases))), benchmark_df
        ).collect()
    )
    assert (
        dict(zip(cases, ((row.item_id, row.reparameterised) for row in actual)))
        == cases
    )


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark, benchmark):
    contaminated_rows = [
        (4, WORD_PROBLEM),
        (4, WORD_PROBLEM),
        (None, SHORT_QUESTION),
        (30, "an item that has no id"),
        (31, f"{SHORT_QUESTION} {WORD_PROBLEM}"),
    ]
    docs_df = documents(spark, edge_case_rows() + contaminated_rows)
    actual = (
        detect_contamination(docs_df, benchmark)
        .filter("contaminated")
        .select("doc_id", "n_items", "item_id")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        [(4, 1, 1), (4, 1, 1), (None, 1, 2), (30, 1, None), (31, 2, 1)]
    )
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(row[:2] for row in clean_df.collect()) == to_multiset(
        edge_case_rows()
    )


def test_very_long_item_matches_with_full_coverage(spark):
    item_text = prose(random.Random(0), 30_000)
    benchmark_df = spark.createDataFrame([(1, item_text)], "item_id long, text string")
    assert (
        detect_contamination(
            documents(spark, [(1, f"before {item_text} after")]), benchmark_df
        )
        .first()
        .coverage
        == 1
    )


def test_empty_tables(spark, benchmark):
    assert detect_contamination(documents(spark, []), benchmark).collect() == []
    assert (
        not detect_contamination(
            documents(spark, [(1, WORD_PROBLEM)]), benchmark.limit(0)
        )
        .first()
        .contaminated
    )
