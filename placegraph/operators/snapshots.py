"""Snapshot selection and metadata. A snapshot holds all of one town's records on one date."""

from collections.abc import Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    datediff,
    explode,
    lag,
    lead,
    lit,
    max_by,
    zeroifnull,
)

from placegraph.operators.relational import lookup_join, with_running_totals, union_all
from placegraph.workspace import stage, stage_with_metrics

SNAPSHOT_KEY = ["town_id", "snapshot_date"]


class SnapshotRange(NamedTuple):
    """The range of snapshot dates per town.

    `towns` holds each town's `oldest` and `newest` date and its `newest_rows` count. `dates` maps
    each bound ("oldest" or "newest") to its distinct dates across all towns.
    """

    towns: DataFrame
    dates: Mapping[str, Collection[date]]

    def keys(self, bound: str) -> DataFrame:
        return self.towns.select("town_id", col(bound).alias("snapshot_date"))


def compute_snapshot_range(bronze: DataFrame) -> SnapshotRange:
    """Compute each town's snapshot range in one scan, for jobs that select snapshots repeatedly."""
    row_counts = bronze.groupBy(*SNAPSHOT_KEY).count()
    town_ranges = row_counts.groupBy("town_id").agg(
        F.min("snapshot_date").alias("oldest"),
        F.max("snapshot_date").alias("newest"),
        max_by("count", "snapshot_date").alias("newest_rows"),
    )
    date_metrics = {bound: collect_set(bound) for bound in ("oldest", "newest")}
    return SnapshotRange(*stage_with_metrics(town_ranges, **date_metrics))


def newest(bronze: DataFrame, span: SnapshotRange | None = None) -> DataFrame:
    """Return each town's latest snapshot. IDs found only in earlier snapshots are excluded."""
    if span:
        return filter_to_snapshots(bronze, span.keys("newest"), span.dates["newest"])
    return filter_to_snapshots(
        bronze, _aggregate_date_per_town(bronze, F.max("snapshot_date"))
    )


def oldest(bronze: DataFrame, span: SnapshotRange | None = None) -> DataFrame:
    """Return each town's earliest snapshot."""
    if span:
        return filter_to_snapshots(bronze, span.keys("oldest"), span.dates["oldest"])
    return filter_to_snapshots(
        bronze, _aggregate_date_per_town(bronze, F.min("snapshot_date"))
    )


def _aggregate_date_per_town(bronze: DataFrame, date_agg: Column) -> DataFrame:
    return bronze.groupBy("town_id").agg(date_agg.alias("snapshot_date"))


def filter_to_snapshots(
    bronze: DataFrame, snapshot_keys: DataFrame, dates: Collection[date] | None = None
) -> DataFrame:
    """Return the rows that match `snapshot_keys` on all of its columns.

    Uses a semi join because a window partitioned by town would put each town in a single task.
    The few selected dates are also pushed down to the scan to prune the rest of the history.
    Callers that have already staged `snapshot_keys` should pass those `dates`.
    """
    if dates is None:
        snapshot_keys, metrics = stage_with_metrics(
            snapshot_keys, dates=collect_set("snapshot_date")
        )
        dates = metrics["dates"]
    pruned = bronze.filter(col("snapshot_date").isin(sorted(dates)))
    matched = lookup_join(pruned, snapshot_keys, snapshot_keys.columns, "left_semi")
    return matched.select(*bronze.columns)


def replace(
    existing: DataFrame, incoming: DataFrame, replaced_keys: DataFrame
) -> DataFrame:
    """Drop the snapshots in `replaced_keys` from `existing` and append the `incoming` rows."""
    return union_all(
        [lookup_join(existing, replaced_keys, SNAPSHOT_KEY, "left_anti"), incoming]
    )


def assign_record_numbers(existing: DataFrame, ingested: DataFrame) -> DataFrame:
    """Replace each ingested row's `position` with a `record_no` above the maximum in `existing`.

    Numbers increase by date, town and position. Each snapshot is allocated a range, which avoids
    sorting the rows.
    """
    max_record_no = existing.agg(zeroifnull(F.max("record_no"))).first()[0]
    ranges = with_running_totals(
        ingested.groupBy(*SNAPSHOT_KEY)
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
        .withColumn("highest", lit(max_record_no)),
        ["highest"],
        ["snapshot_date", "town_id"],
        {"end": col("last") - col("first") + 1},
    )
    offset = (col("highest") + col("end") - col("last")).alias("offset")
    return (
        lookup_join(ingested, ranges.select(*SNAPSHOT_KEY, offset), SNAPSHOT_KEY)
        .withColumn("record_no", col("position") + col("offset"))
        .drop("position", "offset")
    )


def build_snapshot_sequence(bronze: DataFrame) -> DataFrame:
    """Return one row per snapshot, with its town's `previous_date` and `next_date`."""
    town_window = Window.partitionBy("town_id").orderBy("snapshot_date")
    return stage(
        bronze.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn("previous_date", lag("snapshot_date").over(town_window))
        .withColumn("next_date", lead("snapshot_date").over(town_window))
    )


def compute_freshness(bronze: Mapping[str, DataFrame], towns: DataFrame) -> DataFrame:
    """Report snapshot counts and the latest snapshot's size and staleness per town and dataset."""
    row_keys = union_all(
        df.select(lit(dataset).alias("dataset"), *SNAPSHOT_KEY)
        for dataset, df in bronze.items()
    )
    town_stats = (
        row_keys.groupBy("dataset", *SNAPSHOT_KEY)
        .count()
        .groupBy("town_id", "dataset")
        .agg(
            count("*").alias("snapshots"),
            F.sum("count").alias("total_rows"),
            F.max("snapshot_date").alias("newest_date"),
            max_by("count", "snapshot_date").alias("newest_rows"),
        )
    )
    latest_dates = row_keys.groupBy("dataset").agg(
        F.max("snapshot_date").alias("latest_date")
    )
    expected_keys = towns.select("town_id", explode(lit(list(bronze))).alias("dataset"))
    return (
        expected_keys.join(town_stats, ["town_id", "dataset"], "left")
        .join(broadcast(latest_dates), "dataset", "left")  # Only one row per dataset
        .select(
            "town_id",
            "dataset",
            zeroifnull("snapshots").alias("snapshots"),
            zeroifnull("total_rows").alias("total_rows"),
            "newest_date",
            zeroifnull("newest_rows").alias("newest_rows"),
            datediff("latest_date", "newest_date").alias("days_behind"),
        )
    )
