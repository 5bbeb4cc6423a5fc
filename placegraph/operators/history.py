"""Change tracking across snapshots.

All windows run over cleaned rows, which have at most one row per id and date. Window size is
therefore bounded by the number of dates, regardless of duplicates in the raw data.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from placegraph import schemas
from placegraph.operators import cleaning, snapshots
from placegraph.operators.relational import lookup_join, union_all
from placegraph.operators.snapshots import SNAPSHOT_KEY
from placegraph.workspace import stage

_BY_DATE = ["snapshot_date"]


def compute_upsert_counts(
    bronze: Mapping[str, DataFrame], towns: DataFrame
) -> DataFrame:
    """Count the outcomes of upserting snapshots in date order, per dataset and as daily totals."""
    outcomes = ("inserted", "modified", "unchanged")

    def classify_upserts(dataset: str, raw: DataFrame) -> DataFrame:
        document = col("document")
        stored = col("stored")
        outcome = (
            when(stored.isNull(), "inserted")
            .when(stored != document, "modified")
            .otherwise("unchanged")
        )
        classified = (
            cleaning.clean(raw, dataset, towns, within=_BY_DATE)
            .select(
                "id",
                "snapshot_date",
                struct(*schemas.SILVER[dataset]).alias("document"),
            )
            .withColumn("stored", lag(document).over(_snapshot_window("id")))
            .select("snapshot_date", outcome.alias("outcome"))
        )
        all_dates = raw.select("snapshot_date")
        return union_all([classified, all_dates]).withColumn("collection", lit(dataset))

    return (
        union_all(classify_upserts(dataset, raw) for dataset, raw in bronze.items())
        .groupingSets(
            [["collection", "snapshot_date"], _BY_DATE], "collection", "snapshot_date"
        )
        .agg(*(count_if(col("outcome") == name).alias(name) for name in outcomes))
        .fillna({"collection": "total"})
        .withColumn("affected", col("inserted") + col("modified"))
    )


def build_change_feed(
    bronze: DataFrame, dataset: str, towns: DataFrame | None = None
) -> DataFrame:
    """Return the ids added, removed or changed between consecutive snapshots of each town."""
    window = _snapshot_window("town_id", "id")
    date = col("snapshot_date")
    current = col("document")
    previous = col("before")
    changed_columns = array_compact(
        array(
            *(
                when(~current[name].eqNullSafe(previous[name]), name)
                for name in sorted(schemas.SILVER[dataset])
            )
        )
    )
    empty_array = array().cast("array<string>")

    def build_event(
        date_col: str, previous_date_col: str, change_type: str, columns: Column
    ) -> Column:
        return struct(
            col(date_col).alias("snapshot_date"),
            "id",
            col(previous_date_col).alias("previous_date"),
            lit(change_type).alias("change"),
            columns.alias("changed_columns"),
        )

    in_previous = col("last_listed").eqNullSafe(col("previous_date"))
    upsert_event = when(
        ~in_previous,
        build_event("snapshot_date", "previous_date", "added", empty_array),
    ).when(
        current != previous,
        build_event("snapshot_date", "previous_date", "changed", changed_columns),
    )
    in_next = col("next_listed").eqNullSafe(col("next_date"))
    delete_event = when(
        ~in_next, build_event("next_date", "snapshot_date", "removed", empty_array)
    )
    records = (
        cleaning.clean(bronze, dataset, towns, within=SNAPSHOT_KEY)
        .select(*SNAPSHOT_KEY, "id", struct(*schemas.SILVER[dataset]).alias("document"))
        .withColumns(
            {
                "before": lag(current).over(window),
                "last_listed": lag(date).over(window),
                "next_listed": lead(date).over(window),
            }
        )
    )
    return (
        lookup_join(records, snapshots.build_snapshot_sequence(bronze), SNAPSHOT_KEY)
        .select("town_id", inline(array(upsert_event, delete_event)))
        .filter(col("change").isNotNull())
    )


def venue_versions(bronze: DataFrame, towns: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of venues, with each version valid until the next one starts.

    A venue missing from a snapshot keeps its version. Reverting to old values creates a new one.
    """
    window = _snapshot_window("id")
    details = struct(*schemas.VENUE_DETAILS)
    return (
        cleaning.clean(bronze, "venues", towns, within=_BY_DATE)
        .withColumn("is_new", ~details.eqNullSafe(lag(details).over(window)))
        .filter("is_new")
        .select(
            "id",
            row_number().over(window).alias("version"),
            col("snapshot_date").alias("valid_from"),
            lead("snapshot_date").over(window).alias("valid_to"),
            *schemas.VENUE_DETAILS,
        )
    )


def extract_seat_readings(bronze: DataFrame) -> DataFrame:
    """Return each show's reported `seats` per date, excluding zeros imputed during cleaning."""
    reported_seats = cleaning.typed_value("shows", "remaining_seats").alias("seats")
    return (
        cleaning.clean(bronze, "shows", within=_BY_DATE, keep=[reported_seats])
        .filter(col("seats") >= 0)
        .select("id", "snapshot_date", "seats")
    )


def compute_seat_sales(readings: DataFrame) -> DataFrame:
    """Compute each show's seats sold and released between readings, and its first sold-out date."""
    decrease, zero = col("drop"), lit(0)
    return (
        readings.withColumn(
            "drop", lag("seats").over(_snapshot_window("id")) - col("seats")
        )
        .groupBy("id")
        .agg(
            count("*").alias("readings"),
            min_by("seats", "snapshot_date").alias("first_seats"),
            max_by("seats", "snapshot_date").alias("last_seats"),
            F.sum(greatest(decrease, zero)).alias("sold"),
            F.sum(greatest(-decrease, zero)).alias("released"),
            F.min(when(col("seats") == 0, col("snapshot_date"))).alias("sold_out_on"),
        )
    )


def find_shifted_parking_ids(bronze: DataFrame, towns: DataFrame) -> DataFrame:
    """Find parkings whose id changed since the previous snapshot, matched on name and coordinates.

    Parking ids are list positions. When they shift, an upsert by id overwrites another parking,
    whose name is returned as `overwrites_name`.
    """
    natural_key = ["name", "lat", "lon"]
    cleaned = cleaning.clean(bronze, "parkings", towns, within=SNAPSHOT_KEY)
    sequenced = lookup_join(
        cleaned, snapshots.build_snapshot_sequence(bronze), SNAPSHOT_KEY
    )
    parkings = stage(sequenced.select(*SNAPSHOT_KEY, "next_date", "id", *natural_key))
    current = parkings.select(*SNAPSHOT_KEY, *natural_key, "id")
    previous = parkings.filter(col("next_date").isNotNull()).select(
        "town_id", col("next_date").alias("snapshot_date"), *natural_key, "id"
    )

    def get_single_or_null(column: str) -> Column:
        return when(count(column) == 1, F.max(column)).alias(column)

    overwritten = previous.select(
        *SNAPSHOT_KEY, "id", col("name").alias("overwrites_name")
    )
    return (
        union_all([current, previous.withColumnRenamed("id", "previous_id")])
        .groupBy(*SNAPSHOT_KEY, *natural_key)
        .agg(get_single_or_null("id"), get_single_or_null("previous_id"))
        .filter(col("id") != col("previous_id"))
        .join(overwritten, [*SNAPSHOT_KEY, "id"], "left")
        .select(*SNAPSHOT_KEY, "id", "previous_id", "name", "overwrites_name")
    )


def _snapshot_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("snapshot_date")
