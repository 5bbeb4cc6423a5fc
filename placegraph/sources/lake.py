"""Storage layout of the data lake and its downstream serving stores."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placegraph import schemas
from placegraph.errors import MissingDataError
from placegraph.schemas import Schema
from placegraph.sources import folders, frames
from placegraph.sources.bronze import BronzeTable
from placegraph.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

_PARQUET_OPTIONS = {"format": "parquet", "compression": "snappy"}


@dataclass(frozen=True)
class Lake:
    """Access to Bronze JSON, Silver and Gold Parquet, graph JSON datasets and job reports.

    A full overwrite goes to a new `version=<n>` directory, and reads use the latest committed
    version. A failed write therefore leaves the table unchanged.
    """

    spark: SparkSession
    root: str

    def bronze(self, dataset: str) -> BronzeTable:
        return BronzeTable(
            self.spark, f"{self.root}/bronze/{dataset}", schemas.BRONZE[dataset]
        )

    def has_silver(self, dataset: str) -> bool:
        """Return whether the table directory exists. Reads raise until a write has committed."""
        return bool(folders.glob_paths(self.spark, f"{self.root}/silver", dataset))

    def read_silver(self, dataset: str) -> DataFrame:
        return self._read(
            f"silver/{dataset}", schemas.SILVER[dataset], "parquet", "clean"
        )

    def write_silver(self, dataset: str, df: DataFrame) -> int:
        return self._write_parquet(
            f"silver/{dataset}", df.select(*schemas.SILVER[dataset])
        )

    def read_gold(self, name: str) -> DataFrame:
        return self._read(f"gold/{name}", schemas.GOLD[name], "parquet", "transform")

    def write_gold(self, name: str, df: DataFrame) -> int:
        return self._write_parquet(f"gold/{name}", df.select(*schemas.GOLD[name]))

    def read_gold_dates(self, name: str) -> DataFrame:
        """Read a Gold table partitioned by `snapshot_date`."""
        schema = schemas.GOLD[name]
        reader = self.spark.read.schema(schemas.to_ddl(schema))
        return reader.parquet(f"{self.root}/gold/{name}").select(*schema)

    def write_gold_dates(self, name: str, df: DataFrame) -> int:
        """Overwrite only the `snapshot_date` partitions present in `df`."""
        output_df = df.select(*schemas.GOLD[name])
        return self._write_parts(f"gold/{name}", output_df, ["snapshot_date"])

    def read_graph(self, name: str) -> DataFrame:
        return self._read(
            f"gold/graph/{name}", schemas.GRAPH[name], "json", "transform"
        )

    def write_graph(self, name: str, df: DataFrame) -> int:
        """Write a node or edge dataset, keeping null properties as explicit JSON nulls."""
        output_df = df.select(*schemas.GRAPH[name])
        return self._write(
            f"gold/graph/{name}", output_df, format="json", ignoreNullFields=False
        )

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a job report, such as rejected records, and return the persisted table."""
        self._write_parquet(f"reports/{name}", df)
        return self.spark.read.schema(df.schema).parquet(
            self._current(f"reports/{name}")
        )

    def read_report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._current(f"reports/{name}"))

    def extend_report(
        self, name: str, df: DataFrame, partition_cols: Sequence[str]
    ) -> None:
        """Overwrite only the report partitions present in `df`."""
        self._write_parts(f"reports/{name}", df, partition_cols)

    def _current(self, table: str, error_hint: str = "") -> str:
        table_dir = f"{self.root}/{table}"
        if not (versions := folders.list_committed_versions(self.spark, table_dir)):
            raise MissingDataError(f"No complete {table} at {table_dir}. {error_hint}")
        return versions[max(versions)]

    def _read(
        self, table: str, schema: Schema, file_format: str, phase: str
    ) -> DataFrame:
        path = self._current(table, f"Run the {phase} phase first.")
        return self.spark.read.load(
            path, file_format, schemas.to_ddl(schema), mode="FAILFAST"
        )

    def _write_parquet(self, table: str, df: DataFrame) -> int:
        return self._write(table, df, **_PARQUET_OPTIONS)

    def _write(self, table: str, df: DataFrame, **options: str | bool) -> int:
        table_dir = f"{self.root}/{table}"
        version = (
            max(folders.list_committed_versions(self.spark, table_dir), default=0) + 1
        )
        return self._save(
            folders.new_version_path(self.spark, table_dir, version), df, **options
        )

    def _write_parts(
        self, table: str, df: DataFrame, partition_cols: Sequence[str]
    ) -> int:
        """Overwrite partitions dynamically. Spark stages them and commits once all tasks finish."""
        options = {
            "partitionBy": list(partition_cols),
            "partitionOverwriteMode": "dynamic",
            **_PARQUET_OPTIONS,
        }
        rebalanced_df = df.hint("rebalance", *partition_cols)
        return self._save(
            f"{self.root}/{table}", rebalanced_df, mode="overwrite", **options
        )

    def _save(self, path: str, df: DataFrame, **options: object) -> int:
        count = frames.write_and_count(df, lambda writer: writer.save(path, **options))
        log.info("Wrote %d rows to %s", count, path)
        return count


@dataclass(frozen=True)
class ServingStores:
    """The serving layer: one document collection per dataset, plus graph node and edge tables."""

    spark: SparkSession
    root: str

    def documents(self, dataset: str) -> KeyedTable:
        path = f"{self.root}/documents/{dataset}"
        return KeyedTable(self.spark, path, schemas.SILVER[dataset], ["id"])

    @property
    def nodes(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/graph/nodes", schemas.NODES, ["label", "id"]
        )

    @property
    def edges(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/graph/edges", schemas.EDGES, [*schemas.EDGES]
        )
