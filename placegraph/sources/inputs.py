"""Readers for the input tables, stored as one `<name>.parquet` file or directory per table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from placegraph import schemas
from placegraph.errors import MissingDataError
from placegraph.operators import snapshots
from placegraph.sources import folders, frames
from placegraph.sources.lake import Lake

# By default, a stream processes its backlog in micro-batches of about this size.
_BYTES_PER_BATCH = 8 << 30


class InputsWithLake(NamedTuple):
    """An input folder and a lake whose ingested snapshots are included in Bronze reads."""

    inputs: str
    lake: str


InputLocation = str | InputsWithLake


class InputTables:
    def __init__(self, spark: SparkSession, location: InputLocation) -> None:
        self.spark = spark
        self.root, self._lake = (
            location if isinstance(location, InputsWithLake) else (location, None)
        )

    def exists(self, name: str) -> bool:
        return bool(folders.glob_paths(self.spark, self.root, f"{name}.parquet"))

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        self._require(name)
        reader = self.spark.read.schema(schemas.to_ddl(schemas.INPUTS[name]))
        return reader.parquet(f"{self.root}/{name}.parquet")

    def bronze(self, dataset: str) -> DataFrame:
        """Read a dataset's snapshots. Ingested ones override inputs for the same town and date."""
        ingested_table = self._lake and Lake(self.spark, self._lake).bronze(dataset)
        if not ingested_table or ingested_table.is_empty():
            return self.read(f"bronze_{dataset}")
        input_df = self.bronze_if_any(dataset)
        ingested_df = snapshots.assign_record_numbers(input_df, ingested_table.read())
        return snapshots.replace(input_df, ingested_df, ingested_table.index()).select(
            *input_df.columns
        )

    def bronze_if_any(self, dataset: str) -> DataFrame:
        """Read the input snapshots, or return an empty DataFrame for a feed-only deployment."""
        name = f"bronze_{dataset}"
        if self.exists(name):
            return self.read(name)
        return frames.create_empty_df(self.spark, schemas.INPUTS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        self._require(name)
        reader = self.spark.readStream.schema(schemas.to_ddl(schemas.INPUTS[name]))
        if files_per_batch is None:
            reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
        else:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # File streams require a literal path to be a directory; a glob can also match a file.
        return reader.parquet(f"{folders.escape_glob(self.root)}/{{{name}}}.parquet")

    def _require(self, name: str) -> None:
        if not self.exists(name):
            raise MissingDataError(f"There is no table {name} in {self.root}.")
