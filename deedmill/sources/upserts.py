"""A merge-on-read Parquet table that supports upserts without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deedmill.operators.ranking import latest
from deedmill.sources.tables import ParquetTable
from deedmill.workspace import hadoop_path

COMPACT_AFTER = 32


@dataclass(frozen=True)
class UpsertTable:
    """A versioned table with non-null `keys`, where reads return the latest row for each key.

    `snapshots/version=N` holds the full table and `changes/version=N` only inserted and updated
    rows, so the cost of an upsert scales with its size, not the table's. A version is committed once
    Spark writes its `_SUCCESS` marker, so an interrupted write leaves the table unchanged.
    Concurrent writers are not supported. Versions older than the latest snapshot are no longer read.
    """

    path: str
    keys: Sequence[str]

    def exists(self, spark: SparkSession) -> bool:
        return self.next_version(spark) > 0

    def next_version(self, spark: SparkSession) -> int:
        return max(self._versions(spark, "*"), default=-1) + 1

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        change_versions = self._versions(spark, "changes")
        if snapshot_versions := self._versions(spark, "snapshots"):
            base_kind, base_version = "snapshots", snapshot_versions[-1]
        elif change_versions:
            base_kind, base_version = "changes", change_versions[0]
        else:
            raise FileNotFoundError(f"no table at {self.path}")
        base = spark.read.parquet(self._folder(base_kind, base_version))
        change_paths = [
            self._folder("changes", n) for n in change_versions if n > base_version
        ]
        if not change_paths:
            return base
        reader = spark.read.schema(base.schema).option(
            "basePath", f"{self.path}/changes"
        )
        changes = reader.parquet(*change_paths)
        unchanged = base.join(changes.select(*self.keys), list(self.keys), "left_anti")
        latest_changes = latest(changes, self.keys, ["version"])
        return latest_changes.select(base.columns).unionByName(unchanged)

    def replace(self, df: DataFrame) -> int:
        """Replace the table with a new snapshot of `df`, which must have one row per key."""
        version = self.next_version(df.sparkSession)
        return ParquetTable(self._folder("snapshots", version)).write(df)

    def upsert(self, df: DataFrame, version: int | None = None) -> int:
        """Insert or update the rows of `df`, which must have one row per key.

        Streaming queries pass their batch ID as `version`, making batch replays idempotent.
        """
        if version is None:
            version = self.next_version(df.sparkSession)
        return ParquetTable(self._folder("changes", version)).write(df)

    def compact(self, spark: SparkSession, force: bool = False) -> None:
        """Compact changes into a snapshot when enough accumulate to slow reads, or if forced."""
        snapshot_version = max(self._versions(spark, "snapshots"), default=-1)
        pending_versions = [
            n for n in self._versions(spark, "changes") if n > snapshot_version
        ]
        if pending_versions and (force or len(pending_versions) >= COMPACT_AFTER):
            ParquetTable(self._folder("snapshots", pending_versions[-1])).write(
                self.read(spark)
            )

    def _folder(self, kind: str, version: int | str) -> str:
        return f"{self.path}/{kind}/version={version}"

    def _versions(self, spark: SparkSession, kind: str) -> list[int]:
        filesystem, pattern = hadoop_path(spark, f"{self._folder(kind, '*')}/_SUCCESS")
        folders = (
            marker.getPath().getParent().getName()
            for marker in filesystem.globStatus(pattern)
        )
        return sorted(int(name.removeprefix("version=")) for name in folders)
