from collections import Counter
from itertools import product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.jobs import loading
from moodmill.jobs.loading import load_dump
from moodmill.plans.loading import (
    load_labelled_corpus,
    load_raw_export,
    load_tweet_authors,
)
from moodmill.plans.streams import stream_load_tweet_files
from moodmill.sources.csv_files import (
    validate_lines,
    read_lines,
    read_raw_csv,
    read_tweet_texts,
    read_tweets_csv,
)
from moodmill.sources.predictions import (
    read_prediction_lines,
    read_predictions,
    write_predictions,
)
from tests import brute_force
from tests.comparison import collect_sorted_rows
from tests.tables import write_tables

# Synthetic test data. Each malformed line has a different defect.
VALID_LINES = [
    "1,10,so happy today,42,-71,Boston,7",
    "6,15,,1,2,Rome,3",
    '7,16,"sad, \\"so\\"",1,2,"Rome, IT",3',
]
MALFORMED_LINES = [
    "2,11,sad decimal geo,42.36,-71.06,Boston,7",
    "3,12,happy hex place,42,-71,Boston,67b98f17fdcf20be",
    "4,13,short sad row",
    "5,14,long happy row,1,2,Rome,3,extra",
    "tweet_id,user_id,text,geo_lat,geo_long,place_full_name,place_id",
]


@pytest.fixture
def dump(tmp_path) -> str:
    (tmp_path / "dump.csv").write_text("\n".join([*MALFORMED_LINES, "", *VALID_LINES]))
    return str(tmp_path / "dump.csv")


def test_default_read_validates_only_selected_columns(spark, dump):
    tweets = read_tweets_csv(spark, dump)
    assert [row[0] for row in collect_sorted_rows(tweets)] == [1, 6, 7]
    assert [
        row[0] for row in collect_sorted_rows(tweets.select("tweet_id", "text"))
    ] == [1, 2, 3, 4, 5, 6, 7]
    assert len(collect_sorted_rows(tweets.select("text"))) == 8


def test_strict_read_is_unaffected_by_column_pruning(spark, dump):
    tweets = read_tweets_csv(spark, dump, strict=True)
    assert collect_sorted_rows(tweets) == collect_sorted_rows(
        read_tweets_csv(spark, dump)
    )
    assert collect_sorted_rows(tweets.select("text")) == [
        (None,),
        ('sad, "so"',),
        ("so happy today",),
    ]
    assert tweets.count() == 3


def test_read_tweet_texts_requires_only_a_valid_id(spark, dump):
    texts = read_tweet_texts(spark, dump)
    assert collect_sorted_rows(texts) == collect_sorted_rows(
        read_tweets_csv(spark, dump).select("tweet_id", "text")
    )
    assert texts.count() == 7


def test_load_tweet_authors_ignores_malformed_trailing_fields(spark, tmp_path):
    lines = [
        *VALID_LINES,
        *MALFORMED_LINES,
        "",
        "8,ann,a name for an id,,,,",
        ",17,no id,,,,",
        VALID_LINES[0],
    ]
    archive_rows = [
        {"line_id": index, "file_name": "a.csv", "line": line}
        for index, line in enumerate(lines)
    ]
    authors = load_tweet_authors(
        spark, write_tables(tmp_path, tweet_lines=archive_rows)
    )
    assert collect_sorted_rows(authors.select("tweet_id", "user_id")) == [
        (None, 17),
        (1, 10),
        *((n, n + 9) for n in range(1, 8)),
    ]
    assert authors.count() == 9


def test_validate_lines_accepts_custom_schema(spark):
    lines = spark.createDataFrame(
        [("1,4.5",), ("1,x",), ("3000000000,1",)], "line string"
    )
    validated = validate_lines(
        lines, StructType().add("id", "integer").add("rating", "double")
    )
    assert collect_sorted_rows(validated.select("verdict", "record.rating")) == [
        ("bad_id", 1.0),
        ("bad_rating", None),
        ("ok", 4.5),
    ]


def test_read_raw_csv_matches_reference_parser_on_all_short_lines(spark, tmp_path):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\\ ', repeat=length)
    ]
    fields_by_line = {
        line: fields
        for line in lines
        if (fields := brute_force.csv_fields(line)) is not None
    }
    (tmp_path / "lines.csv").write_text("\n".join(fields_by_line))
    for n_fields in (1, 2, 3):
        expected = [
            tuple(fields)
            for line, fields in fields_by_line.items()
            if len(fields) == n_fields and line.strip(" ")
        ]
        assert Counter(
            collect_sorted_rows(read_raw_csv(spark, str(tmp_path), n_fields))
        ) == Counter(expected)


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    (tmp_path / "long.csv").write_text('"' + 'a, \\"b\\" ' * 100_000 + '",end')
    assert collect_sorted_rows(read_raw_csv(spark, str(tmp_path), 2)) == [
        ('a, "b" ' * 100_000, "end")
    ]


def test_load_dump_writes_valid_rows_and_quarantines_malformed_lines_unchanged(
    spark, dump, tmp_path
):
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    assert collect_sorted_rows(
        load_dump(spark, dump, table_path, quarantine_path)
    ) == collect_sorted_rows(read_tweets_csv(spark, dump))
    assert spark.read.parquet(table_path).count() == len(VALID_LINES)
    assert collect_sorted_rows(read_lines(spark, quarantine_path)) == [
        (line,) for line in MALFORMED_LINES
    ]


@pytest.mark.parametrize(("fmt", "line"), [("tuple", "(1.0,0.0)"), ("csv", "1.0,0.0")])
def test_predictions_round_trip(spark, tmp_path, fmt, line):
    predictions = spark.createDataFrame(
        [("train", 1, 0.0)] * 2, "split string, label int, prediction double"
    )
    write_predictions(predictions, str(tmp_path), fmt)
    assert (
        collect_sorted_rows(read_prediction_lines(spark, str(tmp_path)))
        == [("train", line)] * 2
    )
    assert collect_sorted_rows(
        read_predictions(spark, str(tmp_path))
    ) == collect_sorted_rows(predictions)
    assert (tmp_path / "valid").is_dir()
    with pytest.raises(AnalysisException, match="already exists"):
        write_predictions(predictions, str(tmp_path), fmt)


def make_archive_rows(line: str, n_rows: int, file_name: str = "a.csv") -> list[dict]:
    return [
        {"line_id": line_id, "file_name": file_name, "line": line}
        for line_id in range(n_rows)
    ]


@pytest.mark.parametrize("split_bytes", [64, 2**20])
def test_byte_order_mark_is_preserved_regardless_of_line_position(
    spark, configure, tmp_path, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    data_dir = write_tables(
        tmp_path,
        corpus_lines=make_archive_rows("\ufeffgood,positive", 40),
        export_lines=make_archive_rows("\ufeff1,,,,text,,,", 40),
        tweet_lines=make_archive_rows("\ufeff1,2,happy,,,,", 40),
    )
    assert (
        collect_sorted_rows(load_labelled_corpus(spark, data_dir))
        == [("\ufeffgood", "positive")] * 40
    )
    assert (
        collect_sorted_rows(load_raw_export(spark, data_dir).select("c0"))
        == [("\ufeff1",)] * 40
    )
    assert collect_sorted_rows(stream_load_tweet_files(spark, data_dir)) == [
        ("a.csv", 0, 40, 0, 0)
    ]


def test_streaming_load_handles_long_file_names(spark, tmp_path):
    file_names = ["n" * 200, "имя" * 1000]
    data_dir = write_tables(
        tmp_path,
        tweet_lines=[
            row
            for name in file_names
            for row in make_archive_rows("1,2,sad,,,,", 2, name)
        ],
    )
    assert collect_sorted_rows(stream_load_tweet_files(spark, data_dir)) == [
        (name, 2, 0, 0, 2) for name in file_names
    ]


def test_load_dump_reads_each_line_once(spark, dump, tmp_path, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(lambda line: read_count.add(1) or line).asNondeterministic()
    lines = read_lines(spark, dump).select(count_reads_udf("line").alias("line"))
    monkeypatch.setattr(loading, "read_lines", lambda *_: lines)
    load_dump(spark, dump, str(tmp_path / "table"), str(tmp_path / "quarantine"))
    assert read_count.value == read_lines(spark, dump).count()
