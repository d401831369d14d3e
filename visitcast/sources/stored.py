"""Incrementally updated Parquet tables that stay consistent if a job is interrupted."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitcast.functions.sql import literal_list, quoted
from visitcast.sources.files import Folder, Journal
from visitcast.sources.tables import materialise

PartitionValue = str | date


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List partition values from the `column=value` directories under `path`."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in Folder(spark, path).names()
        if name.startswith(prefix)
    ]


class PartitionedTable:
    """A table partitioned by a single column, such as a date, and updated by overwriting whole partitions."""

    def __init__(self, spark: SparkSession, path: str, column: str) -> None:
        self.spark = spark
        self.path = path
        self.column = column
        self._journal = Journal(spark, path)
        self._journal_lock = Lock()

    def finished(self) -> set[str]:
        """Return the committed partition values as strings. A committed partition may be empty."""
        return set(self._journal.latest().get("finished", ()))

    def unfinished(
        self, partitions: Collection[PartitionValue]
    ) -> list[PartitionValue]:
        """Return the uncommitted values in `partitions`, sorted."""
        committed = self.finished()
        return sorted(value for value in set(partitions) if str(value) not in committed)

    def stamp(self, value: PartitionValue) -> str | None:
        """Return the writer-supplied stamp for a committed partition, if any."""
        return (
            self._journal.latest().get("stamps", {}).get(str(value))
            if str(value) in self.finished()
            else None
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[PartitionValue],
        stamp: str | None = None,
    ) -> None:
        """Overwrite `partitions` with `rows`, leaving other partitions unchanged.

        Every row must belong to one of `partitions`. Threads may overwrite disjoint partitions concurrently.
        A committed partition stays readable until its replacement rows are fully materialized.
        """
        targets = set(map(str, partitions))
        if self.finished() & targets:
            rows = materialise(rows)
        with self._journal_lock:
            if (committed := self.finished()) & targets:
                self._journal.append(
                    {**self._journal.latest(), "finished": sorted(committed - targets)}
                )
        existing = targets.intersection(
            list_partition_values(self.spark, self.path, self.column)
        )
        old_files = {
            folder: Folder(self.spark, folder).names()
            for folder in map(self._folder_of, existing)
        }

        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.column).parquet(self.path)

        # Dynamic overwrite skips partitions with no new rows, so truncate those explicitly.
        for folder, filenames in old_files.items():
            if Folder(self.spark, folder).names() == filenames:
                rows.drop(self.column).limit(0).write.mode("overwrite").parquet(folder)
        with self._journal_lock:
            stamps = self._journal.latest().get("stamps", {}) | dict.fromkeys(
                targets, stamp
            )
            stamps = {
                partition: value
                for partition, value in stamps.items()
                if value is not None
            }
            committed = sorted(self.finished() | targets)
            self._journal.append(
                {
                    "finished": committed,
                    "stamps": stamps,
                    "schema": rows.schema.jsonValue(),
                }
            )

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the committed partitions, optionally restricted to `partitions`."""
        state = self._journal.latest()
        if not state:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        selected = set(state["finished"])
        if partitions is not None:
            selected &= set(map(str, partitions))
        schema = StructType.fromJson(state["schema"])
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .where(
                f"string({quoted(self.column)}) IN ({literal_list(sorted(selected))})"
                if selected
                else "false"
            )
            .selectExpr(*map(quoted, schema.names))
        )

    def _folder_of(self, value: str) -> str:
        return f"{self.path}/{self.column}={value}"


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Each upsert writes only the changed rows to a new `version=` directory, and reads return the latest
    version of each key. Versions are compacted once their count exceeds `max_versions`. Cleanup of
    directories no longer referenced by the journal is left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_versions: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_versions = max_versions
        self._journal = Journal(spark, path)

    def exists(self) -> bool:
        return bool(self._journal.latest())

    def notes(self) -> dict[str, Any]:
        """Return the metadata committed with the latest upsert."""
        return self._journal.latest().get("notes", {})

    def upsert(
        self,
        rows: DataFrame,
        deleted_keys: DataFrame | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert `rows`, delete `deleted_keys` and record `notes` in one atomic commit."""
        changes_df = rows.selectExpr("*", "false AS is_deleted")
        if deleted_keys is not None:
            tombstones_df = deleted_keys.selectExpr(*self.keys, "true AS is_deleted")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        versions = self._journal.latest().get("versions", [])
        versions.append(max(versions, default=-1) + 1)
        self._commit(changes_df, versions, notes)
        if len(versions) > self.max_versions:
            self._fold(versions, notes)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later upserts."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return (
            self._latest_changes(self._journal.latest()["versions"])
            .where("NOT is_deleted")
            .drop("is_deleted")
        )

    def _latest_changes(self, versions: Sequence[int]) -> DataFrame:
        schema = StructType.fromJson(self._journal.latest()["schema"])
        latest_expr = (
            f"max_by(struct({', '.join(map(quoted, schema.names))}), version) AS latest"
        )
        reader = self.spark.read.schema(schema.add("version", "long")).option(
            "basePath", self.path
        )
        changes_df = reader.parquet(*map(self._folder_of, versions))
        if len(versions) == 1:
            return changes_df.drop("version")
        return (
            changes_df.groupBy(*self.keys).agg(F.expr(latest_expr)).select("latest.*")
        )

    def _fold(self, versions: Sequence[int], notes: Mapping[str, Any] | None) -> None:
        """Compact versions. To keep upserts cheap, rewrite the base only once the deltas reach its size."""
        base_size, *delta_sizes = (
            Folder(self.spark, self._folder_of(version)).size() for version in versions
        )
        if sum(delta_sizes) < base_size:
            self._commit(
                self._latest_changes(versions[1:]),
                [versions[0], versions[-1] + 1],
                notes,
            )
        else:
            self._commit(
                self._latest_changes(versions).where("NOT is_deleted"),
                [versions[-1] + 1],
                notes,
            )

    def _commit(
        self,
        changes_df: DataFrame,
        versions: Sequence[int],
        notes: Mapping[str, Any] | None,
    ) -> None:
        changes_df.write.mode("overwrite").parquet(self._folder_of(versions[-1]))
        self._journal.append(
            {
                "versions": versions,
                "schema": changes_df.schema.jsonValue(),
                "notes": notes or {},
            }
        )

    def _folder_of(self, version: int) -> str:
        return f"{self.path}/version={version}"
