"""DataFrame transformations shared by the corpus operators."""

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.sources.scratch import stage_table

_NUM_SALTS = 1024


def encode_utf8(text: Column) -> Column:
    """Cast text to binary, treating null as empty."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def select_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Select only ``doc_id`` and binary ``text``, so that input columns cannot collide with intermediate ones."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        encode_utf8(F.col(text_col)).alias("text"),
    )


def with_text_hash(texts: DataFrame) -> DataFrame:
    """Add ``text_hash`` to distinguish rows with duplicate or null ids."""
    return texts.withColumn("text_hash", F.xxhash64("text"))


def semi_join_docs(
    docs: DataFrame,
    selected: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    once: bool = False,
) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` and ``text_hash`` are in ``selected``, keeping all columns.

    Null ids match each other. With ``once``, rows are deduplicated on id and text, keeping an arbitrary one.
    """
    key_col, row_num_col = (f"_{name}_{uuid.uuid4().hex}" for name in ("key", "copy"))
    keyed = docs.withColumn(
        key_col,
        F.concat_ws(
            ":", F.col(id_col).cast("long"), F.xxhash64(encode_utf8(F.col(text_col)))
        ),
    )
    selected_keys = selected.select(
        F.concat_ws(":", "doc_id", "text_hash").alias(key_col)
    ).distinct()
    if once:
        # Spark drops duplicates within each task before the shuffle, and the join reuses that shuffle.
        numbered = keyed.withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        return (
            numbered.filter(F.col(row_num_col) == 1)
            .join(selected_keys, key_col)
            .drop(key_col, row_num_col)
        )
    # Stage the keys: adaptive query execution splits a skewed join only if both sides come straight from a shuffle.
    return keyed.join(stage_table(selected_keys), key_col, "left_semi").drop(key_col)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``key``, to ``lookup``, which has one row per key.

    Rows are salted by the ``salt_by`` column. Each lookup row is replicated only for the salts its key uses,
    so rare keys do not fan out. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def sample_by_hash(
    df: DataFrame, hash_col: str, sample_size: int, total: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows out of about ``total``, taking the smallest 64-bit hashes.

    A pre-filter keeps about twice the sample size, so the input to the single-task sort does not grow with the table.
    """
    max_hash = min(2**64 * 2 * sample_size // max(total, 1), 2**64 - 1) - 2**63
    return (
        df.filter(F.col(hash_col) <= max_hash)
        .distinct()
        .orderBy(hash_col)
        .limit(sample_size)
    )


def compute_num_groups(spark: SparkSession, total: float, group_size: int) -> int:
    """Return the number of groups of ``group_size`` needed to hold ``total``, with at least one per core."""
    return max(math.ceil(total / group_size), spark.sparkContext.defaultParallelism)
