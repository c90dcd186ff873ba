"""Incremental Parquet tables with atomic batch commits that tolerate writer failures.

Each write goes to a new directory and is committed only once Spark writes its ``_SUCCESS`` marker.
Nothing is overwritten or deleted, so readers never see partial batches. A table supports one writer
at a time, and all batches must have the same schema.
"""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.sources.files import find_files

_BATCH = "batch"
_SNAPSHOT = "snapshot"


class StoredTable:
    """Base class for tables stored as versioned directories under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._schema: StructType | None = None
        self._highest: dict[str, int] = {}

    @property
    def checkpoint(self) -> str:
        """Checkpoint location of the stream writing to this table. Its batch IDs are the table's versions."""
        return f"{self._path}/_checkpoint"

    def holds(self, version: int) -> bool:
        """Return whether the batch with this version has been committed."""
        return self._holds(_BATCH, version)

    def _holds(self, kind: str, version: int) -> bool:
        return version <= self._highest_begun(kind) and bool(
            self._complete(kind, version)
        )

    def _highest_begun(self, kind: str) -> int:
        """Return the version high-water mark, cached to avoid repeated listings in long-running streams."""
        if kind not in self._highest:
            self._highest[kind] = max(self._complete(kind), default=-1)
        return self._highest[kind]

    def _complete(self, kind: str, version: int | None = None) -> dict[int, str]:
        """Return committed directories of this kind keyed by version, optionally filtered to one version."""
        version_glob = "*" if version is None else f"{version:09d}"
        markers = find_files(
            self._spark, self._path, f"{kind}-{version_glob}-*/_SUCCESS"
        )
        paths = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return {int(path.split("-")[-2]): path for path in paths}

    def _write_once(self, rows: DataFrame, kind: str, version: int) -> None:
        if not self._holds(kind, version):
            self._highest[kind] = max(self._highest[kind], version)
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(f"{self._path}/{kind}-{version:09d}-{uuid.uuid4().hex}")
            self._schema = rows.schema

    def _scan(self, *paths: str) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"nothing has been written to {self._path}")
        self._schema = self._schema or self._spark.read.parquet(paths[0]).schema
        return self._spark.read.schema(self._schema).parquet(*paths)


class AppendTable(StoredTable):
    """An append-only table that commits each batch version exactly once."""

    def append(self, rows: DataFrame, version: int) -> None:
        """Append the rows unless this version is already committed."""
        self._write_once(rows, _BATCH, version)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._scan(*self._complete(_BATCH).values())


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, taken from the latest batch containing that key.

    An upsert writes only changed rows, so its cost scales with batch size rather than table size.
    Every ``compact_after`` batches, the table is compacted into a snapshot, which keeps reads fast
    and supersedes all directories with a lower version. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 32,
    ):
        super().__init__(spark, path)
        self._key = list(key)
        self._compact_after = compact_after

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot unless it already exists."""
        self._write_once(rows, _SNAPSHOT, 0)

    def next_version(self) -> int:
        """Return the version following the latest committed batch."""
        return max(self._complete(_BATCH), default=-1) + 1

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert the rows unless this version is already committed. Keys must be unique within the batch."""
        self._write_once(rows, _BATCH, version)
        if version + 1 - max(self._highest_begun(_SNAPSHOT), 0) >= self._compact_after:
            self._write_once(self.read(), _SNAPSHOT, self.next_version())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshots = self._complete(_SNAPSHOT)
        base_version = max(snapshots, default=0)
        batches = {
            version: path
            for version, path in self._complete(_BATCH).items()
            if version >= base_version
        }
        if not snapshots:
            return self._latest_rows(batches)
        snapshot = self._scan(snapshots[base_version])
        return self._overlay(snapshot, batches) if batches else snapshot

    def _latest_rows(self, batches: dict[int, str]) -> DataFrame:
        if len(batches) <= 1:
            return self._scan(*batches.values())
        batch_dfs = [
            self._scan(path).withColumn("_version", F.lit(version))
            for version, path in batches.items()
        ]
        latest = F.max_by(F.struct(*self._schema.names), "_version").alias("_row")
        return (
            reduce(DataFrame.unionByName, batch_dfs)
            .groupBy(*self._key)
            .agg(latest)
            .select("_row.*")
        )

    def _overlay(self, snapshot: DataFrame, batches: dict[int, str]) -> DataFrame:
        changed_keys = self._scan(*batches.values()).select(*self._key)
        # When keys increase over time, most snapshot rows are below the minimum changed key and can skip the join.
        min_changed_key = changed_keys.agg(F.min(self._key[0])).first()[0]
        if min_changed_key is None:
            return snapshot
        below_min_key = F.col(self._key[0]) < min_changed_key
        unmatched_df = snapshot.filter(~below_min_key).join(
            changed_keys, self._key, "left_anti"
        )
        return (
            snapshot.filter(below_min_key)
            .unionByName(unmatched_df)
            .unionByName(self._latest_rows(batches))
        )
