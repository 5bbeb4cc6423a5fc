"""Versioned, crash-safe Parquet tables that support upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from placegraph import schemas
from placegraph.operators.relational import first_per_key
from placegraph.schemas import Schema
from placegraph.sources import folders, frames


@dataclass(frozen=True)
class KeyedTable:
    """A versioned, merge-on-read table with one row per key.

    Plain Parquet cannot be overwritten while it is being read, so every write goes to a new
    directory that becomes visible only once committed. `full/version=<n>` holds a full snapshot
    and `changes/version=<n>` holds a subsequent changeset. Writing an existing version is a no-op,
    which makes batch retries idempotent. Directories older than the latest snapshot are never read
    again and may be expired.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]
    max_pending_changes: int = 16

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been written."""
        return max(self._versions("full") | self._versions("changes"), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version `before`."""
        snapshots = self._versions("full", before)
        if not snapshots:
            return frames.create_empty_df(self.spark, self.schema)
        snapshot_df = self._scan("full", [snapshots[max(snapshots)]], self.schema)
        pending_paths = [
            path
            for n, path in self._versions("changes", before).items()
            if n > max(snapshots)
        ]
        if not pending_paths:
            return snapshot_df
        change_schema = {**self.schema, "deleted": "boolean", "version": "bigint"}
        changes_df = self._scan("changes", pending_paths, change_schema)
        return self._apply(
            snapshot_df, first_per_key(changes_df, self.keys, [desc("version")])
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `df`. Intended for loads that affect most keys."""
        version = self._unwritten(version)
        if version is not None:
            self._write("full", version, frames.conform_to_schema(df, self.schema))

    def upsert(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Upsert a changeset with at most one row per key. Intended for small, frequent batches.

        A row whose optional `deleted` column is true is a tombstone that deletes its key.
        """
        version = self._unwritten(version)
        if version is None:
            return
        changes_df = frames.conform_to_schema(
            changes_df, {**self.schema, "deleted": "boolean"}
        )
        snapshots = self._versions("full")
        pending_versions = [
            n for n in self._versions("changes") if snapshots and n > max(snapshots)
        ]
        if snapshots and len(pending_versions) < self.max_pending_changes:
            self._write("changes", version, changes_df)
        else:
            self._write("full", version, self._apply(self.read(), changes_df))

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        upserts_df = changes_df.filter(~col("deleted").eqNullSafe(True)).select(
            *self.schema
        )
        return upserts_df.unionByName(
            base_df.join(changes_df, list(self.keys), "left_anti")
        )

    def _unwritten(self, version: int | None) -> int | None:
        """Return the version to write (the next one by default), or None if already written."""
        latest_version = self.version()
        if version is None:
            return 0 if latest_version is None else latest_version + 1
        return version if latest_version is None or version > latest_version else None

    def _versions(self, kind: str, before: int | None = None) -> dict[int, str]:
        versions = folders.list_committed_versions(self.spark, f"{self.path}/{kind}")
        return {n: path for n, path in versions.items() if before is None or n < before}

    def _scan(self, kind: str, paths: list[str], schema: Schema) -> DataFrame:
        reader = self.spark.read.option("basePath", f"{self.path}/{kind}")
        return reader.schema(schemas.to_ddl(schema)).parquet(*paths).select(*schema)

    def _write(self, kind: str, version: int, df: DataFrame) -> None:
        path = folders.new_version_path(self.spark, f"{self.path}/{kind}", version)
        folders.writer_with_success_marker(df).parquet(path)
