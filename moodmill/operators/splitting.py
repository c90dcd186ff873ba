"""Deterministic training and validation splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.hashing import is_sampled

TRAIN = "train"
VALID = "valid"


def train_valid_split(
    df: DataFrame,
    key: Column | str = "tweet_id",
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = 42,
) -> DataFrame:
    """Add a ``split`` column set to ``train`` or ``valid``, approximately in proportion to ``weights``.

    A row's split depends only on its key and the seed, so duplicates cannot leak into validation
    and assignments stay stable when other rows are added, removed or reordered.
    """
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(f"weights must not be negative or both zero, got {weights}")
    key = F.col(key) if isinstance(key, str) else key
    return df.withColumn(
        "split",
        F.when(is_sampled(key, weights[0] / sum(weights), seed), TRAIN).otherwise(
            VALID
        ),
    )


def in_split(split: str) -> Column:
    """Return a predicate that matches rows in the given split."""
    return F.col("split") == split
