"""Analysis of the walking, bus and bike networks that connect venues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)

from placegraph.domain import WALKING_M_PER_MINUTE, WALKING_RADIUS_M
from placegraph.operators import bus_lines, networks
from placegraph.operators.clusters import chained_clusters
from placegraph.operators.proximity import to_points, find_venue_neighbours
from placegraph.operators.relational import (
    first_per_key,
    lookup_join,
    with_running_totals,
)
from placegraph.operators.spatial import radius_join
from placegraph.workspace import stage


def select_main_venues(venues: DataFrame) -> DataFrame:
    """Return each town's highest-capacity venue as `main_venue_id`, breaking ties by lowest id."""
    largest = first_per_key(venues, ["town_id"], [desc("capacity"), "id"])
    return largest.select("town_id", col("id").alias("main_venue_id"))


def assign_districts(
    venues: DataFrame, radius_m: float = WALKING_RADIUS_M
) -> DataFrame:
    """Assign each venue to a district: its connected component under walks within `radius_m`."""
    members = stage(
        chained_clusters(venues.select("id", "capacity", "lat", "lon"), radius_m)
    )
    totals = members.groupBy("component").agg(
        F.min("id").alias("district_id"),
        count("*").alias("district_venues"),
        F.sum("capacity").alias("district_capacity"),
    )
    return lookup_join(members, totals, ["component"]).select(
        col("id").alias("venue_id"), *totals.drop("component").columns
    )


def find_shortest_walks(
    venues: DataFrame,
    radius_m: float = WALKING_RADIUS_M,
    m_per_minute: float = WALKING_M_PER_MINUTE,
) -> DataFrame:
    """Return each venue's shortest walking time from any main venue, and its predecessor."""
    edges = (
        find_venue_neighbours(venues, radius_m, m_per_minute)
        .filter(col("venue_a") != col("venue_b"))
        .select("venue_a", "venue_b", "walk_minutes")
        .toDF("source", "target", "cost")
    )
    starts = select_main_venues(venues).select(col("main_venue_id").alias("node"))
    walks = networks.shortest_paths(starts, edges).withColumnsRenamed(
        {"node": "venue_id", "cost": "walk_minutes", "previous": "previous_id"}
    )
    return venues.select(col("id").alias("venue_id")).join(walks, "venue_id", "left")


def count_min_bus_rides(
    venues: DataFrame, stops: DataFrame, radius_m: float = WALKING_RADIUS_M
) -> DataFrame:
    """Return the minimum bus `rides` to each venue from its town's main venue; null if unreachable.

    Lines and stops form a bipartite graph in which a transfer costs one ride. This avoids
    generating every pair of lines at a large interchange.
    """

    def build_node(line: Column, stop: Column) -> Column:
        return struct("line_town_id", line.alias("line"), stop.alias("stop_id"))

    def build_edge(source: Column, target: Column, cost: int) -> Column:
        return struct(
            source.alias("source"), target.alias("target"), lit(cost).alias("cost")
        )

    null_string = lit(None).cast("string")
    line = build_node(col("line"), null_string)
    stop = build_node(null_string, col("id"))
    interchanges = bus_lines.calls(stops.filter(array_size("lines") > 1))
    transfers = interchanges.select(
        inline(array(build_edge(line, stop, 0), build_edge(stop, line, 1)))
    )

    venue_towns = venues.select(col("id").alias("venue_id"), "town_id")
    with_main_venue = lookup_join(
        venue_towns, select_main_venues(venues), ["town_id"]
    ).drop("town_id")
    venue_lines = stage(
        bus_lines.lines_near_venues(venues, stops, radius_m)
        .join(with_main_venue, "venue_id")
        .select("venue_id", "main_venue_id", line.alias("node"))
    )
    is_main = col("venue_id") == col("main_venue_id")
    reached = networks.shortest_paths(
        venue_lines.filter(is_main), transfers, by=["main_venue_id"]
    )
    min_rides = (
        lookup_join(venue_lines, reached, ["main_venue_id", "node"])
        .groupBy("venue_id")
        .agg((F.min("cost") + 1).cast("int").alias("rides"))
    )
    return with_main_venue.join(min_rides, "venue_id", "left").withColumn(
        "rides", when(is_main, 0).otherwise(col("rides"))
    )


def select_new_station_sites(
    venues: DataFrame, stations: DataFrame, radius_m: float = WALKING_RADIUS_M
) -> DataFrame:
    """Rank new bike station sites per town, using a greedy set cover of the unserved venues."""
    served = radius_join(
        to_points(venues, "id"), stations.select("lat", "lon"), radius_m
    )
    unserved = venues.join(served.select("id").distinct(), "id", "left_anti")
    covers = radius_join(
        to_points(unserved, "target", [col("town_id").alias("target_town")]),
        to_points(venues, "source", ["town_id"]),
        radius_m,
    ).filter(col("town_id") == col("target_town"))
    sites = stage(
        networks.greedy_cover(covers).join(
            venues.select(col("id").alias("source"), "town_id"), "source"
        )
    )
    ranked_sites = with_running_totals(
        sites,
        ["town_id"],
        [desc("gain"), "source"],
        {"pick": lit(1), "served": col("gain")},
    )
    unserved_counts = sites.groupBy("town_id").agg(F.sum("gain").alias("needed"))
    return lookup_join(ranked_sites, unserved_counts, ["town_id"]).select(
        "town_id",
        col("pick").cast("int"),
        col("source").alias("site_venue_id"),
        col("gain").alias("newly_served"),
        (col("needed") - col("served")).alias("still_unserved"),
    )
