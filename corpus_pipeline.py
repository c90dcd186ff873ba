"""Prepare training tokens from raw documents: remove toxic, duplicate and contaminated documents, then tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory containing ``labels`` and ``benchmark``. The four filter stages preserve all input columns. Null texts are
treated as empty, long texts are not truncated, ids may be duplicated or null, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm import byte_bpe
from moodmill.llm.decontamination import drop_contaminated
from moodmill.llm.exact_dedup import drop_exact_duplicates
from moodmill.llm.jaccard_join import drop_near_duplicates
from moodmill.llm.queries import BYTE_RANKS, training_labels
from moodmill.llm.tables import read_table
from moodmill.llm.toxicity import ToxicityModel, drop_toxic
from moodmill.llm.vocabularies import vocabulary_path
from moodmill.sources.scratch import stage_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop those it flags. Null and blank texts are kept."""
    return drop_toxic(docs, ToxicityModel.fit(docs, training_labels(spark, sf_dir)))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the lowest id. Blank texts count as equal."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, Jaccard 0.8). Null and blank texts are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and blank texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, token ``ids``, ``n_tokens`` and the decoded text's SHA-256."""
    encoded = byte_bpe.encode(docs, vocabulary_path(BYTE_RANKS), round_trip=True)
    n_tokens = F.size("ids").cast("long")
    decoded_sha256 = F.sha2("decoded", 256)
    return encoded.select(
        "doc_id",
        "ids",
        n_tokens.alias("n_tokens"),
        decoded_sha256.alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_copies),
    ("decontamination", without_leaks),
    ("byte_bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir))
    return docs
