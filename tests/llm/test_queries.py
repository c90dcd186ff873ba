"""Test the built-in queries on the sample tables against SQL, tokenizer library and pure Python references."""

import hashlib
import zlib
from statistics import mean

import duckdb
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from moodmill.llm import byte_bpe, queries, queries_sql
from moodmill.llm.__main__ import main
from moodmill.llm.tables import read_table
from moodmill.llm.vocabularies import vocabulary_path
from tests.brute_force import read_rows
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, documents
from tests.test_recovery import losing_executors

LICENCE_LINES = {
    "All rights reserved.": "proprietary",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "Released under the MIT License.": "mit",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def read_document_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
    }


@pytest.mark.parametrize("name", ["exact_dedup", "substring_dedup", "jaccard_groups"])
def test_query_matches_reference_sql_under_executor_loss(spark, sample_dir, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    with losing_executors(spark):
        actual = getattr(queries, name)(spark, sample_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by("doc_id").to_pylist() == expected.sort_by("doc_id").to_pylist()
    )


def test_jaccard_groups_counts_direct_links_per_document(spark, tmp_path):
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(words[start : start + 103]) for start in (0, 6, 12, 12)] + [
        "quite another text",
        None,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sorted(queries.jaccard_groups(spark, str(tmp_path)).collect())
    assert [(row.component_id, row.n_links) for row in actual] == [
        (0, 1),
        (0, 3),
        (0, 2),
        (0, 2),
        (4, 0),
        (5, 0),
    ]


def test_suffix_array_dedup_matches_brute_force_under_executor_loss(spark, small_dir):
    expected = brute_force.repeated_bytes(
        list(read_document_texts(small_dir).items()), 400
    )
    with losing_executors(spark):
        actual = queries.suffix_array_dedup(spark, small_dir).collect()
    assert to_multiset(actual) == to_multiset(
        (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, n_bytes, spans, kept_bytes in expected
    )


@pytest.mark.parametrize("query", [queries.suffix_array_dedup, queries.substring_dedup])
def test_text_shuffle_is_reused_across_three_passes(spark, small_dir, capsys, query):
    result_df = query(spark, small_dir)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (
        final_plan.count("struct<doc_id:bigint,text:string>"),
        final_plan.count("ReusedExchange"),
    ) == (1, 2)


def test_bpe_round_trip(spark, sample_dir):
    ranks = byte_bpe.read_ranks(vocabulary_path(queries.BYTE_RANKS))
    reference = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = [
        (doc_id, text, reference.encode_ordinary(text))
        for doc_id, text in read_document_texts(sample_dir).items()
    ]
    assert to_multiset(
        queries.bpe_round_trip(spark, sample_dir).collect()
    ) == to_multiset(
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()),
            sha256(text.encode()),
        )
        for doc_id, text, ids in encoded
    )


def test_token_counts(spark, sample_dir):
    reference = sentencepiece.SentencePieceProcessor(
        model_file=str(vocabulary_path(queries.PIECE_MODEL))
    )
    expected = [
        (doc_id, len(text.encode()), len(reference.encode(text)))
        for doc_id, text in read_document_texts(sample_dir).items()
    ]
    assert to_multiset(
        queries.token_counts(spark, sample_dir).collect()
    ) == to_multiset((*row, row[-1] > 4096) for row in expected)


def test_contamination_flags_all_full_matches_and_requires_shingle_overlap(
    spark, sample_dir
):
    texts = read_document_texts(sample_dir)
    items = [row["text"] for row in read_rows(sample_dir, "benchmark")]
    item_shingles = set().union(*(brute_force.shingles(item, 8) for item in items))
    full_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    overlap_ids = {
        doc_id
        for doc_id, text in texts.items()
        if brute_force.shingles(text, 8) & item_shingles
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir).collect()
        if row.contaminated
    }
    assert full_match_ids and full_match_ids <= flagged_ids <= overlap_ids


def test_licence_scan_finds_all_licence_lines_without_false_positives(
    spark, sample_dir
):
    assert {
        row.doc_id: row.families
        for row in queries.licence_scan(spark, sample_dir).collect()
    } == {
        doc_id: ",".join(
            sorted(family for line, family in LICENCE_LINES.items() if line in text)
        )
        for doc_id, text in read_document_texts(sample_dir).items()
    }


def test_toxicity_is_accurate_on_held_out_documents(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")}
    scored = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scored)
    held_out = [row for row in scored if row.held_out]
    positive_rates = [
        mean(row.predicted for row in held_out if labels.get(row.doc_id) == label)
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.85


def test_held_out_labels_languages_and_sources_do_not_leak_into_scores(
    spark, small_dir, tmp_path
):
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    read_table(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, small_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original, altered = (
        to_multiset(queries.toxicity_scores(spark, data_dir).collect())
        for data_dir in (small_dir, str(tmp_path))
    )
    assert original == altered


def test_cli_writes_output_and_refuses_to_overwrite(spark, small_dir, tmp_path):
    args = ["page_main_text", small_dir, str(tmp_path / "articles")]
    main(args)
    articles_df = spark.read.parquet(args[-1])
    assert articles_df.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    assert articles_df.filter("n_chars > 0").count() == len(
        read_rows(small_dir, "pages")
    )
    with pytest.raises(FileExistsError):
        main(args)
