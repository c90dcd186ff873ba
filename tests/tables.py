"""Helpers for writing small test datasets. All rows are synthetic, and much of the text is deliberately malformed."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from moodmill.sources.tables import SCHEMAS

START = datetime(2024, 2, 27, 23, 30, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

TOPICS = [
    "rain",
    "train",
    "Café",
    "a.m.",
    "50% off",
    "wi-fi (free)",
    "ПОГОДА",
    "x",
    "nowhere at all",
]
TEXT_PIECES = [
    *"happy happy happy sad sad HAPPY Sad unhappy crusade sahappyd :) :( ::)( good good bad great awful fun".split(),
    *"not not NOT isn't DON'T don’t knot not2 n't 'not' cannot not_good 4u ½ 123 ' X".split(),
    *'. , ! ? ; : ... - _ " \\ # é é 天気 😊 👍🏽 ß'.split(),
    *"rain TRAIN CAFÉ a.m. aXmY погода".split(),
    "50% off",
    "wi-fi (free)",
]
TEXT_SEPARATORS = [" "] * 8 + ["", "  ", "\t", "\n", "\r\n", "\x0b", "\xa0"]
EDGE_TEXTS = [
    None,
    "",
    " ",
    "  ",
    "\t",
    " \n",
    "happy",
    "sad",
    "happy sad",
    "sad \n",
    "sahappyd sad",
    "not",
    "not not",
]


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the named table's schema. Missing columns are null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per table and return the directory path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def random_text(
    rng: random.Random, vocabulary=TEXT_PIECES, length: int | None = None
) -> str:
    return "".join(
        rng.choice(vocabulary) + rng.choice(TEXT_SEPARATORS)
        for _ in range(length or rng.randint(1, 12))
    )


def write_edge_case_tables(data_dir: Path) -> str:
    """Write tables with nulls, duplicates, ties, extreme IDs, a very long text and a hot key (a third of tweets)."""
    rng = random.Random(7)
    texts = (
        EDGE_TEXTS
        + [random_text(rng, length=4000)]
        + [random_text(rng) for _ in range(300)]
    )
    ids = [
        -(2**63),
        2**63 - 1,
        0,
        *rng.sample(range(-500, -1), 50),
        *rng.sample(range(2, 5000), len(texts) - 53),
    ]
    rng.shuffle(texts)
    tweets = [_make_tweet(rng, tweet_id, text) for tweet_id, text in zip(ids, texts)]
    tweets += (
        rng.choices(tweets, k=30)
        + [_make_tweet(rng, 1, "so happy, it's not bad rain")] * 170
    )
    rng.shuffle(tweets)

    sentiments = ["positive", "negative"] * 6 + [
        None,
        "",
        "neutral",
        "1",
        "Positive",
        " positive",
    ]
    sentences = [
        (text, rng.choice(sentiments))
        for text in EDGE_TEXTS * 2 + [random_text(rng) for _ in range(200)]
    ]
    dump_rows = [
        [
            _number(rng),
            _number(rng),
            text,
            _number(rng),
            _number(rng),
            "a, b",
            _number(rng),
        ]
        for text in texts
    ]
    return write_tables(
        data_dir,
        tweets=tweets,
        tweet_feed=[
            _make_delivery(rng, delivery_id, tweets)
            for delivery_id in rng.sample(range(-200, 900), 400)
        ],
        polarity_corpus=[
            {"train_id": index - 40, "train_text": text, "train_sentiment": sentiment}
            for index, (text, sentiment) in enumerate(sentences)
        ],
        topics=[{"topic": topic} for topic in TOPICS],
        tweet_lines=_make_lines(rng, dump_rows),
        export_lines=_make_lines(
            rng,
            [["1", "noon", None, " ann ", text, "0", "web", None] for text in texts],
        ),
        corpus_lines=_make_lines(rng, sentences),
    )


def _make_tweet(rng: random.Random, tweet_id: int, text: str | None) -> dict:
    return {
        "tweet_id": tweet_id,
        "user_id": rng.choice([None, 1, 1, 1, 2, 3, -4, rng.randrange(99)]),
        "text": text,
        "geo_lat": rng.choice([None, -91, -90, -5, -1, 0, 4, 90, 999]),
        "geo_long": rng.choice([None, -181, -180, -1, 0, 5, 180]),
        "place_id": rng.choice([None, 1, 1, 2, 3]),
        "created_at": rng.choice(
            [None]
            + [START + timedelta(d, 1800 * rng.randrange(4)) for d in (0, 1, 6, 7, 15)]
        ),
    }


def _make_delivery(rng: random.Random, delivery_id: int, tweets: list[dict]) -> dict:
    tweet = rng.choice(
        [
            rng.choice(tweets),
            _make_tweet(rng, rng.randrange(6000, 6100), random_text(rng)),
        ]
    )
    hour = timedelta(hours=1)
    epsilon = timedelta(microseconds=1)
    delay = rng.choice(
        [
            0 * hour,
            0 * hour,
            hour / 2,
            hour,
            -hour,
            hour + epsilon,
            -hour - epsilon,
            70 * hour,
        ]
    )
    text = rng.choice([tweet["text"]] * 4 + [None, random_text(rng)])
    return tweet | {
        "delivery_id": delivery_id,
        "received_at": (tweet["created_at"] or START) + delay,
        "text": text,
    }


def _number(rng: random.Random) -> str | None:
    edge_cases = [
        None,
        "+7",
        "-0",
        "007",
        " 7",
        "7 ",
        "1.5",
        "1e3",
        "0x1f",
        "٧",
        "-",
        str(2**63),
        str(-(2**63)),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.2 else str(rng.randrange(300))


def _make_lines(rng: random.Random, records) -> list[dict]:
    def format_csv_field(value: str | None) -> str:
        skip_quoting = value is None or (
            "," not in value and not value.startswith('"') and rng.random() < 0.7
        )
        return (
            (value or "")
            if skip_quoting
            else '"' + value.replace("\\", "").replace('"', '\\"') + '"'
        )

    lines = [
        "",
        "  ",
        "\t",
        "#",
        ",",
        '"',
        '1,2,"',
        '1,2,"cut \\',
        "tweet_id,user_id,text,a,b,c,d",
    ]
    for record in records:
        line = ",".join(map(format_csv_field, record))
        line = rng.choice(
            [line] * 8 + [line[: rng.randrange(len(line))], line + ",extra"]
        )
        lines += line.replace("\r", "").split("\n") * rng.choice([1] * 9 + [2])
    file_names = ["a.csv", "a.csv", "_b c+%20.csv", "дамп/1", ""]
    return [
        {"line_id": index, "file_name": rng.choice(file_names), "line": line}
        for index, line in enumerate(lines)
    ]
