"""Base class and micro-batch deduplication for streaming jobs.

Data may arrive out of order and arbitrarily late, so no watermark could safely evict state. Jobs
therefore keep their state in tables rather than in executor memory. Each micro-batch reads the
table state prior to its batch ID and writes a version under that ID, so replaying it after a
restart is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    sha1,
    struct,
    to_json,
    unhex,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from placegraph.functions.clock import HOUR
from placegraph.schemas import Schema
from placegraph.sources.batch_log import BatchLog
from placegraph.sources.keyed_table import KeyedTable
from placegraph.workspace import releases_stages, stage_with_metrics


class StreamingJob(ABC):
    """Base class for jobs that store their checkpoint and tables under one `root` directory."""

    source: ClassVar[str]  # Name of the input table

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current state of the job's main output table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute" (default: `availableNow`)."""
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        return (
            stream_df.writeStream.foreachBatch(releases_stages(self.apply))
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _table(self, name: str, schema: Schema, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, keys)

    def _log(self, name: str, schema: Schema) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/{name}", schema)

    def _delivery_log(self) -> BatchLog:
        """Return the log of seen key hashes for `deduplicate_batch`, partitioned by epoch hour."""
        return BatchLog(
            self.spark, f"{self.root}/seen", {"key": "binary"}, "hour", "bigint"
        )


def deduplicate_batch(
    batch_df: DataFrame,
    batch_id: int,
    seen_log: BatchLog,
    keys: Sequence[str],
    event_time_col: str,
) -> DataFrame:
    """Return distinct rows whose `keys` are not in an earlier batch, and log them in `seen_log`.

    Nulls compare equal. Duplicates share an event time, so only the hourly partitions covered by
    the batch are scanned.
    """
    epoch_hour = floor(unix_micros(event_time_col) / HOUR)
    # Use epoch microseconds because JSON would truncate timestamps to milliseconds.
    key_cols = (
        unix_micros(key).alias(key) if dtype == "timestamp" else key
        for key, dtype in batch_df.select(*keys).dtypes
    )
    keyed_df = batch_df.withColumn("key", unhex(sha1(to_json(struct(*key_cols)))))
    distinct_df, metrics = stage_with_metrics(
        keyed_df.distinct(), hours=collect_set(epoch_hour)
    )
    seen_df = seen_log.read(metrics["hours"]).filter(col("batch") < batch_id)
    unseen_df = distinct_df.join(seen_df, "key", "left_anti")
    seen_log.append(unseen_df, epoch_hour, batch_id)
    return unseen_df.drop("key")
