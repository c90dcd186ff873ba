import hashlib
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from moodmill.llm.cuckoo import CuckooFilter
from moodmill.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    prose,
    make_rows_with_duplicates,
)


def digests(numbers) -> list[bytes]:
    return [hashlib.sha256(b"%d" % number).digest() for number in numbers]


def test_matches_brute_force(spark):
    long_text = prose(random.Random(0), 600_000)
    rows = (
        make_rows_with_duplicates(0)
        + edge_case_rows()
        + [(20, long_text + "a"), (21, long_text + "b"), (22, long_text + " a")]
    )
    actual = find_exact_duplicates(
        documents(spark, rows), bucket_bytes=500_000
    ).collect()
    assert to_multiset((*row[:3], row.digest) for row in actual) == to_multiset(
        brute_force.exact_duplicate_groups(rows)
    )
    assert to_multiset(row.digest for row in actual if row.kept) == to_multiset(
        {row.digest for row in actual}
    )
    assert all(row.doc_id == row.keep_id for row in actual if row.kept)


def test_keeps_one_row_per_group_by_longest_text_then_lowest_id(spark):
    rows = [(1, "ab"), (3, "a b"), (3, "a b"), (4, "a\tb"), (None, "a\nb")]
    rows += [(5, "a\xa0b"), (6, "AB"), (7, None), (8, "")]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (3, "a b"),
        (5, "a\xa0b"),
        (6, "AB"),
        (7, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_skewed_duplicate_group_is_spread_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'the same', string(id)) AS text"
    )
    actual = (
        find_exact_duplicates(docs_df)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (actual.group_size == 10_000).sum() == 10_000 and actual.kept.sum() == 20_001
    assert actual.task.value_counts().max() < 6000


def test_saved_index_reflects_inserts_and_deletes(spark, tmp_path):
    def make_docs(doc_ids, template="text {}"):
        return documents(
            spark, [(doc_id, template.format(doc_id % 1000)) for doc_id in doc_ids]
        )

    index = (
        DigestIndex.empty(spark, 2)
        .insert(make_docs(range(600)))
        .save(str(tmp_path / "first"))
    )
    index = index.delete(make_docs([*range(100), 900])).insert(
        make_docs(range(1050, 1150), "text  {}")
    )
    index.save(str(tmp_path / "second"))

    actual = (
        DigestIndex.load(spark, str(tmp_path / "second"))
        .lookup(make_docs(range(1000)))
        .collect()
    )
    keep_ids = {doc_id: doc_id + 1000 * (doc_id < 150) for doc_id in range(50, 600)}
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (doc_id, doc_id in keep_ids, keep_ids.get(doc_id)) for doc_id in range(1000)
    )
    assert to_multiset(row.group_size for row in index.groups().collect()) == {
        1: 500,
        2: 50,
    }


def test_digest_match_is_verified_against_stored_content(spark):
    docs_df = documents(spark, [(1, "text")])
    state_df = DigestIndex.empty(spark, 1).insert(docs_df).state
    # Deliberately corrupt the index so the stored content no longer matches its digest.
    corrupt_index = DigestIndex(
        spark.createDataFrame(
            state_df.withColumn("content", F.lit(b"other")).toArrow()
        ),
        1,
    )
    assert not corrupt_index.lookup(docs_df).first().known
    with pytest.raises(PythonException, match="damaged"):
        corrupt_index.insert(docs_df).groups().collect()


def test_full_cuckoo_filter_reports_overflow_and_is_resized():
    inserted = digests(range(5000))
    assert not all(map(CuckooFilter(16).add, inserted))
    resized_filter = CuckooFilter.from_bytes(
        CuckooFilter.holding(inserted, 16).to_bytes()
    )
    assert resized_filter.nests == 2048
    assert all(digest in resized_filter for digest in inserted)
    assert sum(digest in resized_filter for digest in digests(range(5000, 55_000))) < 25


def test_cuckoo_filter_remove_preserves_other_digests():
    inserted = digests(range(3500))
    cuckoo_filter = CuckooFilter.holding(inserted, 1024)
    for digest in inserted[::2]:
        cuckoo_filter.remove(digest)
    assert all(digest in cuckoo_filter for digest in inserted[1::2])
    assert sum(digest in cuckoo_filter for digest in inserted[::2]) < 5
