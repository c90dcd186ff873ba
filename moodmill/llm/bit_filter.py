"""A fixed-size Bloom filter over a hash column, small enough to send to every task regardless of row count."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class BitFilter:
    """Single-hash Bloom filter of ``2 ** log_bits`` bits. No false negatives; false positives increase as it fills."""

    def __init__(self, rows: DataFrame, hash_col: str, log_bits: int):
        self._bits = 1 << log_bits
        bit_positions = rows.select(
            F.pmod(hash_col, F.lit(self._bits)).cast("int").alias("slot")
        )
        bitmap_words = (
            bit_positions.groupBy(F.shiftright("slot", 6))
            .agg(F.expr("bit_or(shiftleft(1L, slot % 64))"))
            .toArrow()
        )
        self._indices, self._words = (
            column.to_numpy() for column in bitmap_words.columns
        )

    def tester(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a vectorized membership test that flags unsigned 64-bit hashes that may be in the filter."""
        bitmap = np.zeros(self._bits // 64, np.int64)
        bitmap[self._indices] = self._words

        def might_contain(hashes: np.ndarray) -> np.ndarray:
            bit_positions = hashes.view(np.int64) & (self._bits - 1)
            return (bitmap[bit_positions >> 6] >> (bit_positions & 63) & 1).astype(bool)

        return might_contain
