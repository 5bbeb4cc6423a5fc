"""Transport access metrics for venues and their shows.

Metrics are aggregated per venue before joining to shows. This avoids a shows-by-POIs fan-out at
venues with many shows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from placegraph.domain import POI_DATASETS, WALKING_RADIUS_M
from placegraph.functions import geo
from placegraph.operators import calendar
from placegraph.operators.proximity import to_points, near_pairs, union_pois
from placegraph.operators.relational import lookup_join
from placegraph.operators.spatial import radius_join
from placegraph.workspace import stage

COVERAGE_RADII_M = (100, 250, 500, 1000)


def _value_if_kind(kind: str, column: str) -> Column:
    return when(col("kind") == kind, col(column))


def summarise_venue_transport(
    venues: DataFrame,
    transport: Mapping[str, DataFrame],
    radius_m: float = WALKING_RADIUS_M,
) -> DataFrame:
    """Return every venue, keyed by `venue_id`, with its POI counts by kind within `radius_m`.

    Also includes `parking_places` and `cheapest_rate` within the radius, and `stop_walk_minutes`
    to the nearest bus stop.
    """
    pairs = near_pairs(
        venues, union_pois(transport, ["capacity", "hourly_rate"]), radius_m
    )
    summary = pairs.groupBy("venue_id").agg(
        *(
            count_if(col("kind") == kind).alias(name)
            for kind, name in POI_DATASETS.items()
        ),
        F.sum(_value_if_kind("parking", "capacity")).alias("parking_places"),
        F.min(_value_if_kind("parking", "hourly_rate")).alias("cheapest_rate"),
        F.min(_value_if_kind("bus_stop", "walk_minutes")).alias("stop_walk_minutes"),
    )
    return (
        venues.withColumnRenamed("id", "venue_id")
        .join(summary, "venue_id", "left")
        .fillna(0, [*POI_DATASETS.values(), "parking_places"])
    )


def build_access_guide(shows: DataFrame, venue_transport: DataFrame) -> DataFrame:
    """Enrich each show with its venue's location and metrics from `summarise_venue_transport`.

    The added columns are null if the venue is unknown.
    """
    summary = venue_transport.select(
        "venue_id",
        *(col(name).alias(f"venue_{name}") for name in ("name", "lat", "lon")),
        *POI_DATASETS.values(),
        "parking_places",
        "cheapest_rate",
        "stop_walk_minutes",
    )
    guide = lookup_join(
        shows.select("id", "title", "venue_id"), summary, ["venue_id"], "left"
    )
    return guide.select("id", "title", *summary.columns)


def assess_step_free_access(
    shows: DataFrame,
    venues: DataFrame,
    parkings: DataFrame,
    bus_stops: DataFrame,
    radius_m: float = WALKING_RADIUS_M,
) -> DataFrame:
    """Return each show's first failed step-free access check, or its nearest accessible POI."""
    accessible_pois = {
        "parkings": parkings.filter(col("pmr_spots") > 0),
        "bus_stops": bus_stops.filter("pmr_accessible"),
    }
    by_distance = struct(
        geo.to_millimetres(col("distance_m")), "kind", "poi_id", "distance_m"
    )
    nearest_pois = (
        near_pairs(venues, union_pois(accessible_pois), radius_m)
        .groupBy("venue_id")
        .agg(F.min(by_distance).alias("arrival"))
    )
    venue_access = venues.select(
        col("id").alias("venue_id"),
        col("pmr_accessible").eqNullSafe(True).alias("step_free"),
    ).join(nearest_pois, "venue_id", "left")
    status = (
        when(~col("pmr_accessible").eqNullSafe(True), "show_not_accessible")
        .when(col("step_free").isNull(), "venue_unknown")
        .when(~col("step_free"), "venue_not_accessible")
        .when(col("arrival").isNull(), "no_arrival_point")
        .otherwise("accessible")
    )
    arrival = when(status == "accessible", col("arrival"))
    return lookup_join(shows, venue_access, ["venue_id"], "left").select(
        "id",
        "venue_id",
        status.alias("status"),
        arrival["kind"].alias("arrival_kind"),
        arrival["poi_id"].alias("arrival_id"),
        arrival["distance_m"].alias("distance_m"),
    )


def count_shows_per_venue(shows: DataFrame) -> DataFrame:
    return shows.groupBy("venue_id").agg(count("*").alias("shows"))


def compute_coverage(
    shows: DataFrame,
    venues: DataFrame,
    pois: DataFrame,
    radii_m: Sequence[int] = COVERAGE_RADII_M,
) -> DataFrame:
    """Count covered venues and shows at uncovered venues by town, POI kind and radius.

    A single spatial join at the largest radius is reused for all radii.
    """
    buckets = [(kind, radius) for kind in POI_DATASETS for radius in radii_m]
    poi_counts = (
        count_if((col("kind") == kind) & (col("distance_m") <= radius))
        for kind, radius in buckets
    )
    counts_per_venue = (
        near_pairs(venues, pois, max(radii_m))
        .groupBy("venue_id")
        .agg(array(*poi_counts).alias("in_range"))
    )
    bucket_structs = (
        struct(
            lit(kind).alias("kind"),
            lit(radius).alias("radius_m"),
            zeroifnull(col("in_range")[index]).alias("pairs"),
        )
        for index, (kind, radius) in enumerate(buckets)
    )
    is_covered = col("pairs") > 0
    return (
        venues.select(col("id").alias("venue_id"), "town_id")
        .join(counts_per_venue, "venue_id", "left")
        .join(count_shows_per_venue(shows), "venue_id", "left")
        .select("town_id", "shows", inline(array(*bucket_structs)))
        .groupBy("town_id", "kind", "radius_m")
        .agg(
            count("*").alias("venues"),
            F.sum("pairs").alias("pairs"),
            count_if(is_covered).alias("covered_venues"),
            zeroifnull(F.sum(when(~is_covered, col("shows")))).alias("uncovered_shows"),
        )
    )


def estimate_parking_demand(
    shows: DataFrame,
    venues: DataFrame,
    parkings: DataFrame,
    radius_m: float = WALKING_RADIUS_M,
) -> DataFrame:
    """Estimate daily visitors per car park, allocating each venue's audience by parking capacity.

    A performance's audience is the venue capacity minus the show's remaining seats.
    """
    venue_capacity = venues.select(
        col("id").alias("venue_id"), col("capacity").cast("bigint")
    )
    audience = greatest(col("capacity") - col("remaining_seats"), lit(0))
    daily_audience = (
        calendar.expand_performances(lookup_join(shows, venue_capacity, ["venue_id"]))
        .groupBy("venue_id", "day")
        .agg(count("*").alias("performances"), F.sum(audience).alias("audience"))
    )
    parking_points = to_points(
        parkings.filter(col("capacity") > 0), "parking_id", ["capacity"]
    )
    pairs = stage(radius_join(to_points(venues, "venue_id"), parking_points, radius_m))
    parking_capacity = pairs.groupBy("venue_id").agg(
        F.sum("capacity").alias("places_in_range")
    )
    visitors = F.sum(col("audience") * (col("capacity") / col("places_in_range")))
    return (
        daily_audience.join(parking_capacity, "venue_id")
        .join(pairs, "venue_id")
        .groupBy("parking_id", "day")
        .agg(
            F.sum("performances").alias("performances"),
            visitors.alias("visitors"),
            (visitors / F.max("capacity")).alias("visitors_per_place"),
        )
    )
