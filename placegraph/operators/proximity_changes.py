"""Incremental updates to stored venue-POI pairs, avoiding a full recompute."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from placegraph.domain import WALKING_RADIUS_M
from placegraph.operators.proximity import PAIR_KEY, to_points, union_pois
from placegraph.operators.relational import lookup_join
from placegraph.operators.spatial import radius_join
from placegraph.workspace import stage

_VENUE_KEY = ["venue_id"]
_POI_KEY = ["kind", "poi_id"]


def compute_pair_changes(
    stored_pairs: DataFrame,
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    radius_m: float = WALKING_RADIUS_M,
) -> DataFrame:
    """Return the additions and removals that update `stored_pairs` from `before` to `after`.

    A pair can only change if its venue or POI was added, moved or removed, so distances are
    recomputed only for those places. `cause` is "venue" or "poi" if that place exists in only one
    snapshot, and "moved" otherwise.
    """
    venues = _detect_location_changes(
        to_points(before["venues"], "venue_id"),
        to_points(after["venues"], "venue_id"),
        _VENUE_KEY,
    ).withColumnRenamed("movement", "venue_movement")
    pois = _detect_location_changes(
        union_pois(before), union_pois(after), _POI_KEY
    ).withColumnRenamed("movement", "poi_movement")
    venue_changed = col("venue_movement").isNotNull()
    poi_changed = col("poi_movement").isNotNull()
    changed_venues = venues.filter(venue_changed)
    changed_pois = pois.filter(poi_changed)

    recomputed = radius_join(changed_venues, pois, radius_m).unionByName(
        radius_join(changed_pois, venues.filter(~venue_changed), radius_m)
    )
    affected = lookup_join(
        stored_pairs, changed_venues.drop("lat", "lon"), _VENUE_KEY, "left"
    )
    affected = lookup_join(affected, changed_pois.drop("lat", "lon"), _POI_KEY, "left")
    affected = affected.filter(venue_changed | poi_changed)

    cause = (
        when(col("venue_movement") == "one_sided", "venue")
        .when(col("poi_movement") == "one_sided", "poi")
        .otherwise("moved")
        .alias("cause")
    )
    return (
        recomputed.select(*PAIR_KEY, cause, lit("added").alias("change"))
        .unionByName(affected.select(*PAIR_KEY, cause, lit("removed").alias("change")))
        .groupBy(*PAIR_KEY, "cause")
        .agg(F.min("change").alias("change"), count("*").alias("sides"))
        .filter(col("sides") == 1)
        .select(*PAIR_KEY, "change", "cause")
    )


def _detect_location_changes(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return places in either snapshot with new coordinates and `movement` (null if unchanged)."""
    previous = before.withColumnsRenamed({"lat": "old_lat", "lon": "old_lon"})
    has_moved = (col("lat") != col("old_lat")) | (col("lon") != col("old_lon"))
    movement = (
        when(has_moved.isNull(), "one_sided").when(has_moved, "moved").alias("movement")
    )
    return stage(after.join(previous, key, "full").select(*key, "lat", "lon", movement))
