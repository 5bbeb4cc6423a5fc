"""Exact k-nearest-neighbour search without a distance limit.

Origins and targets are indexed in a hierarchy of cubes whose root contains the whole Earth. At
each level, an origin cube prunes the target cubes that cannot contain one of its neighbours. This
leaves only a few candidates per origin, even when its neighbours are in a large city on another
continent. This is the dual-tree method of Gray and Moore ("'N-Body' Problems in Statistical
Learning", 2000), with a join per level.
Only origins paired with dense cubes, and their candidate targets, descend to the deepest levels.
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from placegraph.functions import geo
from placegraph.operators.relational import lookup_join, top_n_per_key, union_all
from placegraph.workspace import stage, stage_with_count

_AXES = ("x", "y", "z")
_GRID_BITS = 24  # a cube with a side of 2^24 m contains the Earth
_BITS_PER_LEVEL = 2  # each level divides the side length by four
_LEAF_LEVELS = (7, 9, 10)  # side lengths of 1,024 m, 64 m and 16 m
_MAX_TARGETS_PER_LEAF = 256

# Ranking compares distances at millimetre precision, so the pruning tolerance must exceed 1 mm.
_TIE_TOLERANCE_M = 0.01


def nearest_per_kind(
    origins: DataFrame, targets: DataFrame, count: int = 3
) -> DataFrame:
    """Return each origin's `count` nearest targets per kind, with `rank` and `distance_m`.

    Origins have `venue_id`, `lat` and `lon`; targets have `kind`, `poi_id`, `lat` and `lon`.
    Distances are compared at millimetre precision, with ties broken by `poi_id`.
    """
    position = geo.cartesian_m(col("lat"), col("lon"))
    origins = origins.withColumns(position)
    # Only the first `count` targets of a kind at the same coordinates can appear in the result.
    targets = top_n_per_key(targets, ["kind", "lat", "lon"], ["poi_id"], count)
    # Co-locate nearby targets so map-side aggregation reduces a cube to one row before the shuffle.
    targets = stage(targets.drop("rank").repartitionByRange("lat", "lon")).withColumns(
        position
    )

    pairs, distances = None, []
    for previous_depth, depth in pairwise((0, *_LEAF_LEVELS)):
        levels = range(previous_depth + 1, depth + 1)
        leaf_id = _cube_id(lit(depth))
        cubes = _summarise_cubes(origins, [], levels), _summarise_cubes(
            targets, ["kind"], levels
        )
        should_refine = col("crowded") & lit(depth != _LEAF_LEVELS[-1])
        pairs, refine_count = stage_with_count(
            _find_candidate_leaves(pairs, *cubes, levels, count), should_refine
        )
        origins = origins.withColumn("origins", leaf_id)
        targets = targets.withColumn("targets", leaf_id)
        distances.append(
            _compute_distances(origins, targets, pairs.filter(~should_refine))
        )
        if not refine_count:
            break
        pairs = stage(pairs.filter(should_refine).drop("crowded"))
        origins = stage(
            lookup_join(origins, pairs, ["origins"], "left_semi").drop("origins")
        )
        targets = lookup_join(targets, pairs, ["kind", "targets"], "left_semi")
        targets = stage(targets.drop("targets"))
    order_by = [geo.to_millimetres(col("distance_m")), "poi_id"]
    ranked = top_n_per_key(union_all(distances), ["venue_id", "kind"], order_by, count)
    return ranked.select("venue_id", "kind", "rank", "poi_id", "distance_m")


def _compute_distances(
    origins: DataFrame, targets: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compute the distance from each origin to every target in its candidate leaves."""
    targets_by_leaf = targets.select(
        "kind", "targets", "poi_id", struct("lat", "lon").alias("poi")
    )
    distance = geo.haversine_m(col("lat"), col("lon"), col("poi.lat"), col("poi.lon"))
    candidates = lookup_join(
        lookup_join(origins, pairs, ["origins"]), targets_by_leaf, ["kind", "targets"]
    )
    return candidates.select("venue_id", "kind", "poi_id", distance.alias("distance_m"))


def _find_candidate_leaves(
    pairs: DataFrame | None,
    origin_cubes: DataFrame,
    target_cubes: DataFrame,
    levels: range,
    count: int,
) -> DataFrame:
    """Pair each origin leaf with the target leaves it must search, per `kind`.

    `crowded` is true if any of those target leaves exceeds `_MAX_TARGETS_PER_LEAF`. `pairs` is the
    result for the parent level, or None to start from the root.
    """
    a = col("origins_cube")
    b = col("targets_cube")
    gaps = [
        (a[f"low_{n}"] - b[f"high_{n}"], b[f"low_{n}"] - a[f"high_{n}"]) for n in _AXES
    ]
    pair_cols = [
        a["id"].alias("origins"),
        b["id"].alias("targets"),
        b["points"].alias("points"),
        sqrt(sum(greatest(*gap, lit(0.0)) ** 2 for gap in gaps)).alias("closest"),
        sqrt(sum(least(*gap) ** 2 for gap in gaps)).alias("farthest"),
    ]

    # Every origin in a cube has at least `count` targets within `bound`, so prune cubes beyond it.
    # Window partitions stay small: they hold only children of the cubes kept at the parent level.
    running_window = Window.partitionBy("kind", "origins").orderBy("farthest")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_enough_targets = F.sum("points").over(running_window) >= count
    bound = F.min(when(col("enough"), col("farthest")).otherwise(math.inf)).over(
        full_window
    )

    def get_children(cubes: DataFrame, side: str, level: int) -> DataFrame:
        renamed = cubes.withColumnsRenamed({"parent": side, "cube": f"{side}_cube"})
        return renamed.filter(col("level") == level).drop("level")

    if pairs is None:
        root_cubes = (
            get_children(target_cubes, "targets", 1)
            .select("kind", "targets")
            .distinct()
        )
        pairs = root_cubes.withColumn("origins", col("targets"))
    for level in levels:
        pairs = lookup_join(
            pairs, get_children(target_cubes, "targets", level), ["kind", "targets"]
        )
        pairs = (
            pairs.join(get_children(origin_cubes, "origins", level), "origins")
            .select("kind", *pair_cols)
            .withColumn("enough", has_enough_targets)
            .withColumn("bound", bound)
            .filter(col("closest") <= col("bound") + _TIE_TOLERANCE_M)
            .select("kind", "origins", "targets", "points")
        )
    has_dense_leaf = (
        F.max("points").over(Window.partitionBy("kind", "origins"))
        > _MAX_TARGETS_PER_LEAF
    )
    return pairs.select("kind", "origins", "targets", has_dense_leaf.alias("crowded"))


def _cube_id(level: Column) -> Column:
    """Return the id of the cube containing a point at `level`. The root (level 0) has id 0."""
    side_m = F.pow(2.0, _GRID_BITS - _BITS_PER_LEVEL * level)
    x, y, z = (floor((col(axis) + 2 ** (_GRID_BITS - 1)) / side_m) for axis in _AXES)
    cubes_per_axis = 2 ** (_BITS_PER_LEVEL * _LEAF_LEVELS[-1])
    return (x * cubes_per_axis + y) * cubes_per_axis + z


def _summarise_cubes(
    points: DataFrame, group_cols: list[str], levels: range
) -> DataFrame:
    """Compute the point count and bounding box of each non-empty cube at the given levels."""
    level = col("level")
    bounds = [
        aggregate(axis).alias(f"{name}_{axis}")
        for name, aggregate in (("low", F.min), ("high", F.max))
        for axis in _AXES
    ]
    return stage(
        points.withColumn("level", explode(lit(list(levels))))
        .withColumns({"parent": _cube_id(level - 1), "id": _cube_id(level)})
        .groupBy(*group_cols, "level", "parent", "id")
        .agg(struct("id", F.count("*").alias("points"), *bounds).alias("cube"))
        .sortWithinPartitions("level")
    )
