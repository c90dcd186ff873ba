"""Skew-aware joins against a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.operators.arrays import explode_all, explode_elements
from moodmill.sources.scratch import materialize, stage_table

BROADCAST_BYTES_SETTING = "spark.moodmill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
SAMPLE_FRACTION = 0.01

_ROW_OVERHEAD_BYTES = 64
_MAX_HOT_KEYS = 100_000


class Lookup:
    """A lookup table for joins on a string or binary ``key``. Columns of other types must be small.

    The table is materialized once and broadcast if its estimated size fits within
    ``spark.moodmill.broadcastBytes``. Otherwise only the entries for hot keys are broadcast, to
    avoid skew, and the remaining keys use a shuffle join. Streams cannot be sampled for hot keys,
    so they fall back to a regular join when the table is too large to broadcast.
    """

    def __init__(self, table: DataFrame, key: str):
        self.table = materialize(table)
        self.key = key
        self._budget = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        var_length_cols = [
            name for name, dtype in table.dtypes if dtype in ("string", "binary")
        ]
        self._row_bytes = sum(
            (F.zeroifnull(F.octet_length(name)) for name in var_length_cols),
            _ROW_OVERHEAD_BYTES,
        )
        self.fits_broadcast = (
            self.table.agg(F.sum(self._row_bytes)).first()[0] or 0
        ) <= self._budget

    def join(self, df: DataFrame, keys: Column, keep_cols: Sequence[str]) -> DataFrame:
        """Explode the ``keys`` array with `explode_all` and left join the result to the lookup table."""
        if self.fits_broadcast:
            return explode_all(df, keys, self.key, keep_cols).join(
                F.broadcast(self.table), self.key, "left"
            )
        if df.isStreaming:
            return explode_all(df, keys, self.key, keep_cols).join(
                self.table, self.key, "left"
            )

        # Stage the input: the sample and both joins read it, and the keys may be expensive to compute.
        staged_df = stage_table(df.select(*keep_cols, keys.alias("_keys")))
        hot_entries = self.common_entries(
            staged_df.sample(SAMPLE_FRACTION, seed=0), "_keys"
        )
        exploded_df = explode_all(staged_df, "_keys", self.key, keep_cols)
        is_null_key = F.col(self.key).isNull()
        hot_df = (
            exploded_df.join(F.broadcast(hot_entries), self.key, "left")
            .filter(F.col("_common") | is_null_key)
            .drop("_common")
        )
        return hot_df.unionByName(
            self.join_rare(staged_df, "_keys", keep_cols, hot_entries)
        )

    def join_rare(
        self,
        df: DataFrame,
        keys: Column | str,
        keep_cols: Sequence[str],
        hot_entries: DataFrame,
    ) -> DataFrame:
        """Return the `join` output for keys not covered by `common_entries`, using a sort-merge join."""
        rare_df = explode_elements(df, keys, self.key, keep_cols).join(
            F.broadcast(hot_entries), self.key, "left_anti"
        )
        return rare_df.join(self.table.hint("merge"), self.key, "left")

    def common_entries(self, sample_df: DataFrame, keys: Column | str) -> DataFrame:
        """Return entries for the sample's most frequent keys, matched or not, up to the broadcast size limit.

        The sample only determines which join strategy a row uses; it never affects the join result.
        """
        by_frequency = [F.desc("_demand"), self.key]
        key_counts = (
            explode_elements(sample_df, keys, self.key)
            .groupBy(self.key)
            .agg(F.count("*").alias("_demand"))
        )
        entries = (
            key_counts.orderBy(*by_frequency)
            .limit(_MAX_HOT_KEYS)
            .join(self.table, self.key, "left")
        )
        sizes = entries.groupBy(self.key, "_demand").agg(
            F.sum(self._row_bytes).alias("_bytes")
        )
        cumulative_sizes = sizes.withColumn(
            "_bytes", F.sum("_bytes").over(Window.orderBy(*by_frequency))
        )
        hot_keys = cumulative_sizes.filter(F.col("_bytes") <= self._budget).select(
            self.key, F.lit(True).alias("_common")
        )
        return materialize(hot_keys.join(self.table, self.key, "left"))
