"""Small synthetic test corpora, with helpers to load and compare them."""

import random
from collections import Counter

SYLLABLES = "ka lo mi ren tu sha vö né pri dol ex qua zi".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = "block digest text_hash size kept score label ids bucket set_key count _salt _key toxic".split()


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = prose(rng, rng.randint(0, 2)).split()
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, duplicate rows and IDs, mixed scripts, control characters and repetitive text."""
    rng = random.Random(1)
    passage = prose(rng, 90)
    other_passage = prose(rng, 90)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, passage),
        (None, "only " + other_passage),
        (4, passage),
        (4, passage),
        (4, other_passage + " again"),
        (-5, "one"),
        (6, "ONE"),
        (7, "o n e"),
        (8, "a" * 900),
        (9, "ab " * 400),
        (10, "nul\x00inside \x00\x00 " * 60),
        (
            11,
            "日本語のテキスト 😀 naïve café   İSTANBUL ǅ <s> </s> ▁▁ it's <|endoftext|>",
        ),
        (2**62, passage.replace(" ", "\n")),
    ]


def make_rows_with_duplicates(seed: int, n_docs: int = 80) -> list[tuple]:
    """Generate rows with exact and near duplicates and shared passages, one of which is in a third of the rows."""
    rng = random.Random(seed)
    passages = [prose(rng, rng.randint(5, 120)) for _ in range(6)]
    texts = []
    for _ in range(n_docs):
        if texts and rng.random() < 0.35:
            texts.append(
                apply_random_edits(rng, rng.choice(texts), rng.choice((0, 1, 2, 4, 8)))
            )
        else:
            shared = [passages[0]] * (rng.random() < 0.4) + rng.sample(
                passages, rng.randint(0, 2)
            )
            texts.append(
                " ".join(
                    part
                    for passage in [*shared, ""]
                    for part in (prose(rng, rng.randint(1, 60)), passage)
                )
            )
    return list(zip(rng.sample(range(100, 10_000), n_docs), texts))


def documents(spark, rows, n_partitions: int = 3):
    """Create a DataFrame of ``doc_id`` and ``text``, plus columns whose names collide with internal ones."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        n_partitions
    )
    return docs.selectExpr("*", *(f"'{name}' AS {name}" for name in CLASHING_COLUMNS))


def to_multiset(rows) -> Counter:
    """Return the rows as a multiset, converting lists and nested rows to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, rows))
