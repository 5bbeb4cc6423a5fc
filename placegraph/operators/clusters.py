"""Single-linkage clustering of points within a radius, without generating every nearby pair.

All points in a small grid cell are within the radius of each other, so cells are linked instead of
points. One sample point per cell finds most links, which is enough to fully connect dense areas.
Point-to-point distances are computed only between cells that remain in different components, and
only for points within the radius of the other cell's bounding box.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, sqrt, struct

from placegraph.functions import geo
from placegraph.operators.networks import connected_components
from placegraph.operators.relational import lookup_join, salted_join
from placegraph.operators.spatial import clique_cell_id, radius_join
from placegraph.workspace import releases_stages, stage

_AXES = ("x", "y", "z")
_ENDPOINT_COLUMNS = ("source", "target")
_TOLERANCE_M = 0.01
_POINTS_PER_SLICE = 2_000


@releases_stages
def chained_clusters(points: DataFrame, radius_m: float) -> DataFrame:
    """Add a `component` column that identifies the cluster of each point (`lat`, `lon`)."""
    lat, lon = col("lat"), col("lon")
    points_with_cell = points.withColumn("cell", clique_cell_id(lat, lon, radius_m))
    distinct_points = points_with_cell.select("cell", lat, lon).distinct()
    distinct_points = stage(distinct_points.withColumns(geo.cartesian_m(lat, lon)))
    low, high = (
        struct(*(agg_func(a).alias(a) for a in _AXES)) for agg_func in (F.min, F.max)
    )
    cells = stage(
        distinct_points.groupBy("cell").agg(
            struct(low.alias("low"), high.alias("high")).alias("box"),
            F.min(struct(lat, lon)).alias("sample"),
        )
    )
    # A cell is under one radius across, so samples of linked cells are under three radii apart.
    samples = (
        cells.select(
            col("cell").alias(endpoint), col("box").alias(f"{endpoint}_box"), "sample.*"
        )
        for endpoint in _ENDPOINT_COLUMNS
    )
    source_box = col("source_box")
    target_box = col("target_box")
    candidate_pairs = stage(
        radius_join(*samples, 3 * radius_m + _TOLERANCE_M).filter(
            (col("source") < col("target"))
            & (
                _box_distance(source_box["low"], source_box["high"], target_box)
                <= radius_m + _TOLERANCE_M
            )
        )
    )
    cell_components = stage(
        connected_components(
            candidate_pairs.filter(col("distance_m") <= radius_m).select(
                *_ENDPOINT_COLUMNS
            )
        )
    )

    for endpoint in _ENDPOINT_COLUMNS:
        candidate_pairs = _with_component(
            candidate_pairs, endpoint, cell_components, f"{endpoint}_group"
        )
    unresolved_pairs = stage(
        candidate_pairs.filter(col("source_group") != col("target_group"))
    )
    position = struct(*_AXES)
    sources, targets = (
        lookup_join(
            distinct_points.withColumnRenamed("cell", endpoint),
            unresolved_pairs,
            [endpoint],
        )
        .filter(_box_distance(position, position, other_box) <= radius_m + _TOLERANCE_M)
        .select(
            *_ENDPOINT_COLUMNS,
            f"{endpoint}_group",
            struct(lat, lon).alias(f"{endpoint}_point"),
        )
        for endpoint, other_box in zip(
            _ENDPOINT_COLUMNS, (target_box, source_box), strict=True
        )
    )
    coordinates = (
        col(f"{endpoint}_point.{axis}")
        for endpoint in _ENDPOINT_COLUMNS
        for axis in ("lat", "lon")
    )
    component_edges = (
        salted_join(sources, targets, _ENDPOINT_COLUMNS, _POINTS_PER_SLICE)
        .filter(geo.haversine_m(*coordinates) <= radius_m)
        .select("source_group", "target_group")
    )
    points_with_group = _with_component(
        points_with_cell, "cell", cell_components, "group"
    )
    clusters = _with_component(
        points_with_group,
        "group",
        connected_components(component_edges.toDF(*_ENDPOINT_COLUMNS)),
        "component",
    )
    return clusters.select(*points.columns, "component")


def _box_distance(low: Column, high: Column, box: Column) -> Column:
    """Return the Euclidean distance between two boxes, a lower bound on great-circle distance."""
    gaps = (
        greatest(low[a] - box["high"][a], box["low"][a] - high[a], lit(0.0))
        for a in _AXES
    )
    return sqrt(sum(gap * gap for gap in gaps))


def _with_component(
    df: DataFrame, node_column: str, components: DataFrame, output_column: str
) -> DataFrame:
    """Add the component of each row's node. An isolated node is its own component."""
    joined_df = lookup_join(
        df, components.toDF(node_column, output_column), [node_column], "left"
    )
    return joined_df.withColumn(output_column, coalesce(output_column, node_column))
