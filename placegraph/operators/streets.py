"""Build a walking network from a raw street extract and compute shortest routes along it."""

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)

from placegraph.domain import WALKING_M_PER_MINUTE, WALKING_RADIUS_M
from placegraph.functions import geo
from placegraph.operators import networks
from placegraph.operators.nearest import nearest_per_kind
from placegraph.operators.proximity import PAIR_KEY, near_pairs
from placegraph.operators.relational import first_per_key, lookup_join, union_all
from placegraph.operators.spatial import radius_join
from placegraph.workspace import releases_stages, stage, stage_with_count

# Pickle this module by value so executors can run the tile search without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WALKABLE = "walkable"

_ENDPOINT_COLUMNS = ("from_junction", "to_junction")
_AREAS_PER_DEGREE = 10
_INVALID_AREA = -1
_TILE_KEY = ["x", "y", "z"]
_CUBE_M = 1_500.0
_TILINGS = ((8, 1), (8, 8), (1, 1))  # (tile size, margin), in grid cells
_SNAP_RADIUS_M = 200.0
_EDGES_PER_TASK = 1_000_000


class StreetNetwork(NamedTuple):
    """Walkable `junctions` and undirected `segments`, each with its component's ID and size."""

    junctions: DataFrame
    segments: DataFrame


def validate_segments(segments: DataFrame, junctions: DataFrame) -> DataFrame:
    """Deduplicate segments and set `status` to the first failed check, or walkable if all pass.

    `area` is the ID of the grid cell in which a walkable segment starts.
    """
    has_valid_coords = col("lat").between(-90, 90) & col("lon").between(-180, 180)
    grid_row, grid_col = (
        floor((col(axis) + 180) * _AREAS_PER_DEGREE) for axis in ("lat", "lon")
    )
    area = when(
        has_valid_coords, grid_row * 360 * _AREAS_PER_DEGREE + grid_col
    ).otherwise(_INVALID_AREA)
    junction_areas = junctions.select("junction_id", area)
    enriched = segments.distinct()
    for endpoint in _ENDPOINT_COLUMNS:
        enriched = lookup_join(
            enriched,
            junction_areas.toDF(endpoint, f"{endpoint}_area"),
            [endpoint],
            "left",
        )
    from_area, to_area = (col(f"{endpoint}_area") for endpoint in _ENDPOINT_COLUMNS)
    status = (
        when(from_area.isNull() | to_area.isNull(), "unknown_end")
        .when(
            (from_area == _INVALID_AREA) | (to_area == _INVALID_AREA), "bad_coordinates"
        )
        .when(
            ~col("length_m").between(0, sys.float_info.max).eqNullSafe(True),
            "bad_length",
        )
        .when(col("highway") == "motorway", "motorway")
        .when(col("from_junction") == col("to_junction"), "loop")
        .otherwise(WALKABLE)
    )
    return enriched.select(
        *segments.columns, status.alias("status"), from_area.alias("area")
    )


def build_walking_network(
    walkable_segments: DataFrame,
    junctions: DataFrame,
    edges_per_task: int = _EDGES_PER_TASK,
) -> StreetNetwork:
    """Group validated segments into connected components, labelled by their minimum junction ID.

    Streets link nearby junctions, so each task first finds the local components (`piece`) of one
    spatial partition. Only those that share a junction across partitions need a global merge.
    """
    edges = walkable_segments.withColumnsRenamed(
        dict(zip(_ENDPOINT_COLUMNS, ("source", "target")))
    )
    edges = networks.with_local_components(edges, "area", edges_per_task).drop("area")
    segments = stage(
        edges.withColumnsRenamed(dict(zip(("source", "target"), _ENDPOINT_COLUMNS)))
    )
    endpoints = segments.select(
        explode(array(*_ENDPOINT_COLUMNS)).alias("junction_id"), "piece"
    )
    on_border = (F.min("piece") != F.max("piece")).alias("on_border")
    labels = stage(
        endpoints.groupBy("junction_id").agg(F.min("piece").alias("piece"), on_border)
    )
    border_junctions = stage(
        labels.filter("on_border").select("junction_id", col("piece").alias("source"))
    )
    border_edges = endpoints.join(border_junctions, "junction_id").select(
        "source", col("piece").alias("target")
    )
    local_components = stage(
        segments.groupBy("piece")
        .agg(F.sum("length_m").alias("length_m"))
        .join(labels.groupBy("piece").count(), "piece", "left")
        .join(
            networks.connected_components(border_edges).toDF("piece", "component"),
            "piece",
            "left",
        )
        .withColumn("component", coalesce("component", "piece"))
    )
    components = local_components.groupBy("component").agg(
        F.min("piece").alias("component_id"),
        F.sum("count").alias("component_junctions"),
        F.sum("length_m").alias("component_length_m"),
    )
    local_components = lookup_join(
        local_components.select("piece", "component"), components, ["component"]
    )
    local_components = stage(local_components.drop("component"))
    network_tables = junctions.join(labels.drop("on_border"), "junction_id"), segments
    return StreetNetwork(
        *(df.join(local_components, "piece").drop("piece") for df in network_tables)
    )


@releases_stages
def route_pairs(
    venues: DataFrame,
    pois: DataFrame,
    network: StreetNetwork,
    radius_m: float = WALKING_RADIUS_M,
    m_per_minute: float = WALKING_M_PER_MINUTE,
) -> DataFrame:
    """Compute the walking route for each venue-POI pair within `radius_m` in a straight line.

    Both ends snap to their nearest junction, and the snap distances count towards the length.
    `route` is the shortest path between those junctions, with no length limit. `status` is
    "routed", or "disconnected" if no path exists, in which case the route columns are null.
    """
    places = union_all(df.select("lat", "lon") for df in (venues, pois)).distinct()
    snapped_places = _snap_to_junctions(places, network.junctions)
    snapped_venues = venues.join(snapped_places, ["lat", "lon"]).select(
        "id", "approach"
    )
    snapped_pois = pois.join(snapped_places, ["lat", "lon"]).select(
        "kind", "poi_id", "approach"
    )
    pairs = near_pairs(venues, pois, radius_m)
    pairs = lookup_join(
        pairs, snapped_venues.toDF("venue_id", "first"), ["venue_id"], "left"
    )
    pairs = lookup_join(
        pairs, snapped_pois.toDF("kind", "poi_id", "last"), ["kind", "poi_id"], "left"
    )
    pairs = stage(
        pairs.withColumns(
            {"origin": col("first.junction_id"), "node": col("last.junction_id")}
        )
    )

    is_connected = col("first.component_id") == col("last.component_id")
    routes = shortest_routes(
        pairs.filter(is_connected).select("origin", "node").distinct(), network
    )
    route_m = col("first.distance_m") + col("cost") + col("last.distance_m")
    return lookup_join(pairs, routes, ["origin", "node"], "left").select(
        *PAIR_KEY,
        when(is_connected, "routed").otherwise("disconnected").alias("status"),
        col("distance_m").alias("straight_m"),
        route_m.alias("route_m"),
        geo.walk_minutes(route_m, m_per_minute).alias("walk_minutes"),
        col("path").alias("route"),
    )


@releases_stages
def _snap_to_junctions(places: DataFrame, junctions: DataFrame) -> DataFrame:
    """Return each `lat` and `lon` with an `approach` struct of its nearest junction and distance.

    One radius join matches places near a street. The rest fall back to an unbounded
    nearest-neighbour search.
    """
    places = stage(places.withColumn("venue_id", struct("lat", "lon")))
    junction_key = struct("junction_id", "component_id").alias("poi_id")
    junctions = junctions.select(
        lit("junction").alias("kind"), junction_key, "lat", "lon"
    )
    distance_mm = geo.to_millimetres(col("distance_m"))
    candidates = radius_join(places, junctions.drop("kind"), _SNAP_RADIUS_M)
    # Exclude junctions exactly at the radius: after rounding they could tie with one just outside.
    candidates = candidates.filter(
        distance_mm < geo.to_millimetres(lit(_SNAP_RADIUS_M))
    )
    matches = [stage(first_per_key(candidates, ["venue_id"], [distance_mm, "poi_id"]))]
    unmatched, unmatched_count = stage_with_count(
        places.join(matches[0], "venue_id", "left_anti")
    )
    if unmatched_count:
        matches.append(nearest_per_kind(unmatched, junctions, count=1))
    approach = struct("poi_id.*", "distance_m").alias("approach")
    return stage(union_all(matches).select("venue_id.*", approach))


@releases_stages
def shortest_routes(
    goals: DataFrame, network: StreetNetwork, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Find a shortest `path` and its `cost` for each (`origin`, `node`) junction pair in `goals`.

    Most routes are found within one task, using the edges of the tile around their origin. The
    search stops when it would have to leave the tile's margin, so its results are exact.
    Unresolved pairs are retried with a wider margin, then with a smaller tile in case theirs
    exceeded `edges_per_task`. Any that remain fall back to an iterative distributed search.
    """
    street_edges = network.segments.select(*_ENDPOINT_COLUMNS, "length_m").toDF(
        "source", "target", "cost"
    )
    coords = geo.cartesian_m(col("lat"), col("lon"))
    junction_cells = network.junctions.select(
        "junction_id", *(floor(coords[axis] / _CUBE_M) for axis in _TILE_KEY)
    )
    edges = stage(
        networks.symmetrise_edges(street_edges).join(
            junction_cells.toDF("source", *_TILE_KEY), "source"
        )
    )
    goals = stage(goals.join(junction_cells.toDF("origin", *_TILE_KEY), "origin"))
    routes = []
    for tile_size, margin in _TILINGS:
        routes.append(
            stage(_find_routes_by_tile(goals, edges, tile_size, margin, edges_per_task))
        )
        goals, unresolved_count = stage_with_count(
            goals.join(routes[-1], ["origin", "node"], "left_anti")
        )
        if not unresolved_count:
            return union_all(routes)
    goals = goals.select("origin", "node")
    start_nodes = goals.select("origin", col("origin").alias("node"))
    path_tree = networks.shortest_paths(start_nodes, edges, ["origin"], goals)
    return union_all([*routes, networks.trace_paths(path_tree, goals, ["origin"])])


def _find_routes_by_tile(
    goals: DataFrame, edges: DataFrame, tile_size: int, margin: int, edges_per_task: int
) -> DataFrame:
    """Search each tile containing an origin, using the edges that start in it or its margin.

    A tile is a block of grid cells. Tiles with more than `edges_per_task` edges are skipped.
    """
    goals = _assign_tiles(goals, tile_size, 0)
    edges = _assign_tiles(edges, tile_size, margin)
    tiles = stage(goals.select(*_TILE_KEY).distinct())
    edge_counts = edges.groupBy(*_TILE_KEY).count().join(tiles, _TILE_KEY, "left_semi")
    eligible_tiles = stage(
        edge_counts.filter(col("count") <= edges_per_task).select(*_TILE_KEY)
    )
    tile_edges = edges.join(eligible_tiles, _TILE_KEY, "left_semi").select(
        *_TILE_KEY, "source", "target", "cost"
    )
    tile_goals = goals.join(eligible_tiles, _TILE_KEY, "left_semi").select(
        *_TILE_KEY, "origin", "node"
    )
    return (
        stage(tile_goals)
        .groupBy(*_TILE_KEY)
        .cogroup(tile_edges.groupBy(*_TILE_KEY))
        .applyInArrow(
            _search_tile, "origin long, node long, cost double, path array<long>"
        )
    )


def _assign_tiles(df: DataFrame, tile_size: int, margin: int) -> DataFrame:
    """Explode each row's grid cell into every tile that contains it, margins included."""
    for axis in _TILE_KEY:
        first_tile, last_tile = (
            floor((col(axis) + offset) / tile_size) for offset in (-margin, margin)
        )
        df = df.withColumn(axis, explode(sequence(first_tile, last_tile)))
    return df


def _search_tile(goals: pa.Table, edges: pa.Table) -> pa.Table:
    adjacency = defaultdict(list)
    goals_by_origin = defaultdict(set)
    for source, *edge in zip(
        *(edges[name].to_pylist() for name in ("source", "target", "cost"))
    ):
        adjacency[source].append(edge)
    for origin, node in zip(goals["origin"].to_pylist(), goals["node"].to_pylist()):
        goals_by_origin[origin].add(node)
    routes = [
        route
        for origin in goals_by_origin
        for route in _dijkstra(adjacency, origin, goals_by_origin[origin])
    ]
    id_type = pa.int64()
    fields = {
        "origin": id_type,
        "node": id_type,
        "cost": pa.float64(),
        "path": pa.list_(id_type),
    }
    return pa.Table.from_struct_array(pa.array(routes, pa.struct(fields)))


def _dijkstra(
    adjacency: dict[int, list], origin: int, goals: set[int]
) -> Iterator[tuple]:
    """Yield shortest routes to `goals`, stopping at the first settled node not in `adjacency`."""
    predecessors, queue = {}, [(0.0, origin, origin)]
    while queue and goals:
        cost, node, predecessor = heapq.heappop(queue)
        if node in predecessors:
            continue
        predecessors[node] = predecessor
        if node in goals:
            goals.remove(node)
            path = [node]
            while path[-1] != origin:
                path.append(predecessors[path[-1]])
            yield origin, node, cost, path[::-1]
        if node not in adjacency:
            return
        for target, edge_cost in adjacency[node]:
            if target not in predecessors:
                heapq.heappush(queue, (cost + edge_cost, target, node))
