"""Dated Bronze snapshots stored as JSON Lines, which is splittable, unlike a single JSON array."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placegraph import schemas
from placegraph.operators import snapshots
from placegraph.schemas import Schema
from placegraph.sources import folders, frames


@dataclass(frozen=True)
class BronzeTable:
    """One dataset's snapshots, partitioned as `version=<n>/snapshot_date=<day>`.

    Each write stores the affected date partitions in a new version, and each date is read from the
    latest committed version containing it, so an interrupted write loses no data. The table is not
    partitioned by town, as that would create millions of small files. A small index lists the
    snapshots so they can be selected without a full table scan.
    """

    spark: SparkSession
    path: str
    schema: Schema

    def is_empty(self) -> bool:
        return not self._day_folders()

    def index(self) -> DataFrame:
        """Return the `town_id` and `snapshot_date` of every stored snapshot."""
        versions = folders.list_committed_versions(self.spark, self.path)
        if not versions:
            return frames.create_empty_df(self.spark, schemas.SNAPSHOT)
        reader = self.spark.read.schema(schemas.to_ddl(schemas.SNAPSHOT))
        index_paths = folders.list_committed_versions(self.spark, f"{self.path}/index")
        return reader.parquet(index_paths[max(versions)])

    def read(self, dates_df: DataFrame | None = None) -> DataFrame:
        """Read all partitions, or only those whose `snapshot_date` appears in `dates_df`."""
        partition_paths = self._day_folders()
        if partition_paths and dates_df is not None:
            days = {
                str(day)
                for (day,) in dates_df.select("snapshot_date").distinct().collect()
            }
            partition_paths = {
                day: folder for day, folder in partition_paths.items() if day in days
            }
        if not partition_paths:
            return frames.create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(schemas.to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.json(list(partition_paths.values()), mode="FAILFAST").select(
            *self.schema
        )

    def write(self, df: DataFrame, snapshot_keys: DataFrame) -> None:
        """Upsert whole snapshots by town and date, leaving other snapshots unchanged.

        Args:
            df: the snapshot records to write.
            snapshot_keys: the `town_id` and `snapshot_date` of each snapshot in `df`.
        """
        version = (
            max(folders.list_committed_versions(self.spark, self.path), default=0) + 1
        )
        index = self.index().union(snapshot_keys.select(*schemas.SNAPSHOT)).distinct()
        index_path = folders.new_version_path(self.spark, f"{self.path}/index", version)
        folders.writer_with_success_marker(index).parquet(index_path)

        merged_df = snapshots.replace(
            self.read(snapshot_keys),
            frames.conform_to_schema(df, self.schema),
            snapshot_keys,
        )
        writer = folders.writer_with_success_marker(merged_df).partitionBy(
            "snapshot_date"
        )
        writer.json(folders.new_version_path(self.spark, self.path, version))

    def _day_folders(self) -> dict[str, str]:
        partition_paths = {}
        for folder in folders.list_committed_versions(self.spark, self.path).values():
            for name in folders.glob_paths(self.spark, folder, "snapshot_date=*"):
                partition_paths[name.removeprefix("snapshot_date=")] = (
                    f"{folder}/{name}"
                )
        return partition_paths
