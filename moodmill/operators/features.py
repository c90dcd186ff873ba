"""Hashed bag-of-words features, and reports that map hash buckets back to tokens.

Every operator reads an array column ``tokens``.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.hashing import token_bucket, token_hash
from moodmill.functions.keywords import LABELS
from moodmill.operators.arrays import explode_elements
from moodmill.operators.summaries import sum_where, summary_rows, top_per_group


def hashed_term_counts(
    df: DataFrame,
    width: int = 2000,
    key_cols: Sequence[str] = ("tweet_id",),
    distinct_keys: bool = False,
) -> DataFrame:
    """Return term frequencies in long format: one ``term_count`` per key and non-empty ``bucket``.

    Counts are summed across rows with the same key. With ``distinct_keys`` the caller guarantees unique keys, so
    terms are counted within each row and a task holds one row's counts in memory instead of its entire output.
    """
    if distinct_keys:
        buckets = F.transform(
            F.array_compact("tokens"), lambda token: token_bucket(token, width)
        )
        return _count_bucket_terms(
            df.select(*key_cols, F.sort_array(buckets).alias("_buckets")), key_cols
        )
    tokens = explode_elements(df, "tokens", "token", key_cols)
    return tokens.groupBy(*key_cols, token_bucket("token", width).alias("bucket")).agg(
        F.count("*").alias("term_count")
    )


def with_token_buckets(
    df: DataFrame, width: int = 2000, output_col: str = "buckets"
) -> DataFrame:
    """Add each token's bucket, in order, as counted by `with_hashed_vectors`. Null ``tokens`` yields an empty array."""
    buckets = F.transform(
        F.coalesce("tokens", F.array()), lambda token: token_bucket(token, width)
    )
    return df.withColumn(output_col, buckets)


def with_token_hashes(df: DataFrame) -> DataFrame:
    """Add ``hashes``, which modulo any width match `with_token_buckets`. Null ``tokens`` yields an empty array."""
    return df.withColumn(
        "hashes", F.transform(F.coalesce("tokens", F.array()), token_hash)
    )


def with_hashed_vectors(df: DataFrame, width: int = 2000) -> DataFrame:
    """Add ``features``, a sparse vector of token counts per bucket, without a shuffle. Null ``tokens`` yields zeros."""
    buckets = F.transform(
        F.coalesce("tokens", F.array()),
        lambda token: token_bucket(token, width).cast("string"),
    )
    vectorizer = _get_bucket_vectorizer(df.sparkSession, width).copy()
    return vectorizer.transform(df.withColumn("_buckets", buckets)).drop("_buckets")


def labeled_vectors(examples: DataFrame, width: int = 2000) -> DataFrame:
    """Prepare examples for ``pyspark.ml`` estimators, with a double ``label`` and a ``features`` vector."""
    return with_hashed_vectors(examples, width).withColumn(
        "label", F.col("label").cast("double")
    )


def unpack_vectors(vectors: DataFrame) -> DataFrame:
    """Replace sparse ``features`` with plain columns: ``width``, ascending ``buckets`` and their ``term_counts``."""
    vector_struct = F.unwrap_udt("features")
    columns = {
        "width": vector_struct["size"],
        "buckets": vector_struct["indices"],
        "term_counts": vector_struct["values"],
    }
    return vectors.withColumns(columns).drop("features")


def token_counts(df: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``token``."""
    return (
        explode_elements(df, "tokens", "token")
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
    )


def class_token_counts(examples: DataFrame) -> DataFrame:
    """Compute the occurrence count and document frequency of each ``token`` per class."""
    # In a sorted array a token differs from its successor once per example, which avoids a distinct count.
    sorted_tokens = examples.select("label", F.sort_array("tokens").alias("token"))
    with_successors = sorted_tokens.withColumn(
        "successor", F.slice("token", 2, F.size("token"))
    )
    tokens = with_successors.select(
        "label", F.inline(F.arrays_zip("token", "successor"))
    )
    is_last = ~F.col("token").eqNullSafe(F.col("successor"))
    class_filters = {name: F.col("label") == label for name, label in LABELS.items()}
    return tokens.groupBy("token").agg(
        *(
            F.count_if(in_class).alias(f"{name}_occurrences")
            for name, in_class in class_filters.items()
        ),
        *(
            F.count_if(in_class & is_last).alias(f"{name}_examples")
            for name, in_class in class_filters.items()
        ),
    )


def bucket_top_tokens(df: DataFrame, width: int = 2000, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent tokens per non-empty bucket, with the bucket's total as ``bucket_occurrences``."""
    counts = token_counts(df).withColumn("bucket", token_bucket("token", width))
    totals = counts.groupBy("bucket").agg(
        F.sum("occurrences").alias("bucket_occurrences")
    )
    return top_per_group(counts, ["bucket"], [F.desc("occurrences"), "token"], k).join(
        totals, "bucket"
    )


def hash_collisions(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Report hash collision statistics, one row per width.

    ``shadowed_share`` is the fraction of all occurrences that do not belong to the most frequent token
    in their bucket. Tokens are counted once, and only the vocabulary is hashed for each width.
    """
    vocabulary = token_counts(df).withColumn(
        "width", F.explode(F.lit(sorted(set(widths))))
    )
    buckets = vocabulary.groupBy("width", token_bucket("token", F.col("width"))).agg(
        F.count("*").alias("tokens"),
        F.sum("occurrences").alias("occurrences"),
        F.max("occurrences").alias("commonest"),
    )

    def build_row(width: int) -> dict[str, Column | int]:
        width_filter = F.col("width") == width
        n_tokens = F.col("tokens")
        shadowed_occurrences = sum_where(
            F.col("occurrences") - F.col("commonest"), width_filter
        )
        return {
            "width": width,
            "distinct_tokens": sum_where(n_tokens, width_filter),
            "used_buckets": F.count_if(width_filter),
            "colliding_tokens": sum_where(n_tokens, width_filter & (n_tokens > 1)),
            "fullest_bucket": F.coalesce(
                F.max(F.when(width_filter, n_tokens)), F.lit(0)
            ),
            "shadowed_share": F.try_divide(
                shadowed_occurrences, sum_where("occurrences", width_filter)
            ),
        }

    return summary_rows(buckets, [build_row(width) for width in widths])


def _count_bucket_terms(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Run-length encode the sorted ``_buckets`` array into rows of ``bucket`` and ``term_count``."""

    def get_run_end(bucket: Column, index: Column) -> Column:
        return F.when(~bucket.eqNullSafe(F.get("_buckets", index + 1)), index + 1)

    def encode_run(end: Column, run_index: Column) -> Column:
        length = end - F.coalesce(F.get("_ends", run_index - 1), F.lit(0))
        return F.struct(
            F.get("_buckets", end - 1).alias("bucket"),
            length.cast("long").alias("term_count"),
        )

    with_run_ends = df.withColumn(
        "_ends", F.array_compact(F.transform("_buckets", get_run_end))
    )
    return explode_elements(
        with_run_ends, F.transform("_ends", encode_run), "_run", key_cols
    ).select(*key_cols, "_run.*")


@lru_cache(maxsize=16)
def _get_bucket_vectorizer(spark: SparkSession, width: int) -> CountVectorizerModel:
    """Return a vectorizer whose vocabulary is the bucket ids. Cached per session, as it lives in that session's JVM."""
    return CountVectorizerModel.from_vocabulary(
        [str(bucket) for bucket in range(width)], "_buckets", "features"
    )
