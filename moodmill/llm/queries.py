"""Predefined queries that each apply one corpus operator to a full table in a data directory.

Where an operator returns full texts or token lists, its query returns their SHA-256 digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm import byte_bpe
from moodmill.llm.decontamination import detect_contamination
from moodmill.llm.exact_dedup import find_exact_duplicates
from moodmill.llm.html_extraction import MainTextModel, extract_main_text
from moodmill.llm.jaccard_join import group_near_duplicates
from moodmill.llm.licences import LicenceModel, scan_licences
from moodmill.llm.page_layouts import generate_pages
from moodmill.llm.suffix_arrays import remove_repeated_bytes
from moodmill.llm.suffix_trees import remove_repeated_words
from moodmill.llm.tables import read_table
from moodmill.llm.token_counts import prefix_token_counts
from moodmill.llm.toxicity import ToxicityModel, score_toxicity
from moodmill.llm.vocabularies import vocabulary_path

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning the token count and a digest of each result."""
    docs = read_table(spark, data_dir, "documents")
    return byte_bpe.encode(
        docs, vocabulary_path(BYTE_RANKS, tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = prefix_token_counts(docs, vocabulary_path(PIECE_MODEL, tokenizer_dir))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the canonical copy."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once, and summarise the result per document."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document, and summarise the result per document."""
    deduplicated = remove_repeated_words(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (Jaccard similarity >= 0.85 on 4-word shingles)."""
    docs = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(
        docs, shingle_words=4, threshold=0.85, count_links=True
    )
    return groups.select(
        "doc_id", "n_shingles", "component_id", "component_size", "n_links"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark item with the highest coverage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark).drop("text_hash")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page with a tree ensemble trained on synthetic pages."""
    return extract_main_text(
        read_table(spark, data_dir, "pages"), MainTextModel.fit(generate_pages(spark))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a neural network trained without the labels of the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, ToxicityModel.fit(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence families and its counts of template-confirmed and unconfirmed findings."""
    docs = read_table(spark, data_dir, "documents")
    n_confirmed = F.size(
        F.filter("findings", lambda finding: finding["confirmed"])
    ).cast("long")
    return scan_licences(docs, LicenceModel.fit(docs)).select(
        "doc_id",
        "family",
        "probability",
        F.array_join("families", ",").alias("families"),
        n_confirmed.alias("n_confirmed"),
        (F.size("findings") - n_confirmed).alias("n_unconfirmed"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of the training split, excluding the 20% of documents held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
