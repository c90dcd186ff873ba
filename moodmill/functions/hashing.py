"""Feature hashing for tokens and deterministic sampling for rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAMPLE_HASH_DIGITS = 8
_SAMPLE_HASH_RANGE = 16**_SAMPLE_HASH_DIGITS


def token_hash(token: Column | str) -> Column:
    """Return the hash that determines a token's bucket for any vector width."""
    return F.hash(token)


def token_bucket(token: Column | str, width: Column | int) -> Column:
    """Return the token's index in a count vector: its Murmur3 hash (seed 42) modulo ``width``.

    ``pyspark.ml.feature.HashingTF`` hashes a token's trailing bytes differently, so its buckets
    are not interchangeable with these.
    """
    return F.pmod(token_hash(token), F.lit(width))


def is_sampled(key: Column, fraction: float, seed: int | str) -> Column:
    """Return true for the given ``fraction`` of keys, selected by the MD5 of ``seed:key``.

    The result depends only on the key and seed, so it is reproducible across retries, partitionings
    and systems. Keys sampled at one fraction are also sampled at every higher fraction.
    """
    if fraction >= 1:
        return F.lit(True)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return digest < f"{int(fraction * _SAMPLE_HASH_RANGE):0{_SAMPLE_HASH_DIGITS}x}"


def text_digest(text: Column | str) -> Column:
    """Return the text's 32-byte SHA-256 digest, for use as a fixed-size shuffle or state key."""
    return F.unhex(F.sha2(text, 256))
