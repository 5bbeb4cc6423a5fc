"""Show and arrival point recommendations for visitors."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    lower,
    posexplode,
    trim,
    when,
)

from placegraph.domain import WALKING_RADIUS_M
from placegraph.functions import geo, text
from placegraph.operators import calendar
from placegraph.operators.proximity import near_pairs, union_pois
from placegraph.operators.relational import (
    first_per_key,
    lookup_join,
    top_n_per_key,
    union_all,
)

# Arrival POI kind for each travel mode.
ARRIVAL_KINDS = {"car": "parking", "bike": "bike_station", "bus": "bus_stop"}
ON_FOOT = "venue"

# Join key between candidates and visitor preferences. Budget is filtered separately.
_PREFERENCE_KEY = ["town_id", "category", "arrival_kind", "step_free"]
_RANKING_ORDER = ["walk_minutes", "price", "show_id"]


def recommend_shows(
    visitors: DataFrame,
    tables: Mapping[str, DataFrame],
    top_n: int = 3,
    radius_m: float = WALKING_RADIUS_M,
) -> DataFrame:
    """Recommend up to `top_n` shows per visitor, each with an arrival point and walking time.

    `visitors` has `visitor_id`, `town_id`, `tastes` (categories, favourite first), `budget`
    (unlimited if null or NaN), `travel_mode` and `step_free` (whether step-free access is needed).
    The modes car, bike and bus (trimmed, case-insensitive) arrive at a POI; any other mode arrives
    at the venue on foot. A show qualifies if it runs in the visitor's town during the festival,
    has seats within budget, and is reachable by that mode. Results are ranked by category
    preference, then walking time, then price.

    To avoid joining every visitor to every show, candidates are pruned to the top `top_n` per
    preference key and price, since no others can be selected. These are joined to the distinct
    preference profiles, which many visitors share.
    """
    candidates = _build_candidates(tables, radius_m)
    shortlist = top_n_per_key(
        candidates, [*_PREFERENCE_KEY, "price"], _RANKING_ORDER, top_n
    ).drop("rank")

    profile_key = [*_PREFERENCE_KEY, "budget"]
    arrival_kind = text.look_up(lower(trim("travel_mode")), ARRIVAL_KINDS)
    profiles = visitors.select(
        "visitor_id",
        "town_id",
        least("budget", lit(math.inf)).alias("budget"),
        col("step_free").eqNullSafe(True).alias("step_free"),
        coalesce(arrival_kind, lit(ON_FOOT)).alias("arrival_kind"),
        posexplode(array_distinct("tastes")).alias("preference", "category"),
    )
    affordable = (
        profiles.select(*profile_key)
        .distinct()
        .join(shortlist, _PREFERENCE_KEY)
        .filter(col("price") <= col("budget"))
    )
    top_matches = top_n_per_key(affordable, profile_key, _RANKING_ORDER, top_n).drop(
        "rank"
    )
    ranked = top_n_per_key(
        lookup_join(profiles, top_matches, profile_key),
        ["visitor_id"],
        ["preference", *_RANKING_ORDER],
        top_n,
    )
    show_columns = ("show_id", "title", "category", "price", "venue_id")
    return ranked.select(
        "visitor_id",
        "rank",
        *show_columns,
        "arrival_kind",
        "arrival_id",
        "walk_minutes"
    )


def _build_candidates(tables: Mapping[str, DataFrame], radius_m: float) -> DataFrame:
    """Join each bookable show to its nearest arrival point per kind and step-free requirement."""
    pois = union_pois(tables, ["pmr_spots", "pmr_accessible"])
    is_parking = col("kind") == "parking"
    poi_accessible = when(is_parking, col("pmr_spots") > 0).otherwise(
        col("pmr_accessible")
    )
    venues = tables["venues"].select(
        col("id").alias("venue_id"),
        "town_id",
        col("pmr_accessible").alias("level_entrance"),
    )
    on_foot_arrivals = venues.select(
        "venue_id", col("venue_id").alias("poi_id")
    ).withColumns(
        {"kind": lit(ON_FOOT), "pmr_accessible": lit(True), "walk_minutes": lit(0.0)}
    )
    arrivals = union_all(
        [near_pairs(tables["venues"], pois, radius_m), on_foot_arrivals]
    )
    eligible = (
        lookup_join(arrivals, venues, ["venue_id"])
        .withColumn("step_free", explode(lit([False, True])))
        .filter(~col("step_free") | (poi_accessible & col("level_entrance")))
    )
    nearest_arrivals = first_per_key(
        eligible,
        ["venue_id", "kind", "step_free"],
        [geo.to_millimetres(col("distance_m")), "poi_id"],
    ).select(
        "venue_id",
        "town_id",
        "step_free",
        col("kind").alias("arrival_kind"),
        col("poi_id").alias("arrival_id"),
        ceil("walk_minutes").cast("int").alias("walk_minutes"),
    )
    bookable_shows = (
        calendar.get_show_runs(tables["shows"])
        .filter((col("remaining_seats") > 0) & (col("price_min") >= 0))
        .withColumnsRenamed({"id": "show_id", "price_min": "price"})
        .select("show_id", "title", "category", "price", "venue_id", "pmr_accessible")
    )
    candidates = lookup_join(bookable_shows, nearest_arrivals, ["venue_id"])
    return candidates.filter(~col("step_free") | col("pmr_accessible"))
