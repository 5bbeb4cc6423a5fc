"""Append-only tables written by streams."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from placegraph import schemas
from placegraph.schemas import Schema
from placegraph.sources import folders, frames


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table partitioned by `period` and batch, by default as `day=<date>/batch=<n>`.

    A retried batch overwrites its own partitions instead of duplicating rows. Readers list only
    the periods they need, and old periods can be expired individually.
    """

    spark: SparkSession
    path: str
    schema: Schema
    period: str = "day"
    period_type: str = "date"

    def append(self, df: DataFrame, period: Column, batch_id: int) -> None:
        batch_df = df.select(
            *self.schema, period.alias(self.period), lit(batch_id).alias("batch")
        )
        writer = batch_df.hint("rebalance", self.period).write.partitionBy(
            self.period, "batch"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def read(self, periods: Iterable[date | int] | None = None) -> DataFrame:
        """Read the given periods (all by default), including the period and `batch` columns."""
        schema = {**self.schema, self.period: self.period_type, "batch": "bigint"}
        partitions = set(folders.glob_paths(self.spark, self.path, f"{self.period}=*"))
        if periods is not None:
            partitions &= {f"{self.period}={period}" for period in periods}
        if not partitions:
            return frames.create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schemas.to_ddl(schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*(f"{self.path}/{name}" for name in sorted(partitions)))
