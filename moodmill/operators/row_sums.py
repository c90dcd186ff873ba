"""Sum the lookup values of each row's keys map-side, avoiding the shuffle needed to regroup after a join."""

import numpy as np
from pyspark.ml.feature import CountVectorizer, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.operators.lookup import Lookup


class RowSums:
    """A broadcastable `Lookup`, represented as a vocabulary and a vector of its integer values."""

    def __init__(self, lookup: Lookup, value_col: str):
        if not lookup.fits_broadcast:
            raise ValueError("the table is too large to send to every task")
        entries = lookup.table.select(F.array(lookup.key).alias("_keys"), value_col)
        self._indexer = CountVectorizer(
            inputCol="_keys", outputCol="_found", vocabSize=2**31 - 1
        ).fit(entries)
        indexed = (
            self._indexer.transform(entries)
            .select(F.unwrap_udt("_found")["indices"][0], value_col)
            .toArrow()
        )
        indices, values = (column.to_numpy() for column in indexed.columns)
        self._is_empty = len(values) == 0
        scaling_vector = Vectors.dense(np.bincount(indices, values))
        self._scaler = ElementwiseProduct(
            scalingVec=scaling_vector, inputCol="_found", outputCol="_values"
        )

    def add(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        """Add ``output_col``, the sum of the lookup values for ``keys``. Exact below 2^53, and 0 for a null array."""
        return self.values(df, keys, output_col).withColumn(
            output_col, add_up(F.col(output_col))
        )

    def values(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        """Add ``output_col``, an unordered array of each distinct matched key's value times its count in ``keys``."""
        if self._is_empty:
            return df.withColumn(output_col, F.array().cast("array<double>"))
        vectorized_df = self._indexer.transform(
            df.withColumn("_keys", F.coalesce(keys, F.array()))
        )
        return self._scaler.transform(vectorized_df).select(
            *df.columns, F.unwrap_udt("_values")["values"].alias(output_col)
        )


def add_up(values: Column) -> Column:
    """Sum an array of integer values produced by `RowSums.values`."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x).cast("long")
