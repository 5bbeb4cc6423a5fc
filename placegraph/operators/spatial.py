"""Spatial joins, expressed as equi-joins on grid cells followed by an exact filter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    concat_ws,
    explode,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    struct,
)

from placegraph.functions import geo
from placegraph.operators.relational import lookup_join, salted_join

# Larger cells mean fewer copies of each origin but more candidate pairs to check. At three radii
# an origin probes 4.6 cells on average.
_CELL_SIZE_IN_RADII = 3
_ROUNDING_TOLERANCE_M = 0.001
_TARGETS_PER_SLICE = 2_000

_MIN_BOX_DEGREES = 1e-6


def radius_join(
    origins: DataFrame,
    targets: DataFrame,
    radius_m: float,
    targets_per_slice: int = _TARGETS_PER_SLICE,
) -> DataFrame:
    """Return all origin-target pairs at most `radius_m` apart, anywhere on Earth.

    Both inputs need `lat` and `lon`. Their other columns must have distinct names and are
    returned with `distance_m`. Points with null coordinates never match.

    Points are indexed in a 3D Cartesian grid. Each target belongs to one cell and each origin
    probes every cell within its radius, so each pair is found exactly once. A chord is never
    longer than its arc, so no pair is missed. Skewed cells are salted across several tasks.
    """
    if radius_m < 0:
        raise ValueError(f"The radius must not be negative, got {radius_m}.")
    buffer_m = radius_m + _ROUNDING_TOLERANCE_M
    cell_size = _CELL_SIZE_IN_RADII * buffer_m
    lat, lon = col("lat"), col("lon")
    axes = {f"_cell_{axis}": coord for axis, coord in geo.cartesian_m(lat, lon).items()}

    indexed_targets = targets.withColumns(
        {cell_col: floor(coord / cell_size) for cell_col, coord in axes.items()}
    ).withColumnsRenamed({"lat": "_lat", "lon": "_lon"})
    probes = origins
    for cell_col, coord in axes.items():
        cell_range = sequence(
            floor((coord - buffer_m) / cell_size), floor((coord + buffer_m) / cell_size)
        )
        probes = probes.withColumn(cell_col, explode(cell_range))

    return (
        salted_join(probes, indexed_targets, list(axes), targets_per_slice)
        .withColumn("distance_m", geo.haversine_m(lat, lon, col("_lat"), col("_lon")))
        .filter(col("distance_m") <= radius_m)
        .drop(*axes, "lat", "lon", "_lat", "_lon")
    )


def clique_cell_id(lat: Column, lon: Column, radius_m: float) -> Column:
    """Return a point's cell ID in a grid where any two points in a cell are within `radius_m`."""
    cell_size = (
        max(radius_m, _ROUNDING_TOLERANCE_M) / 2
    )  # Cell diagonal is 0.87 of the radius
    coords = geo.cartesian_m(lat, lon).values()
    return concat_ws(":", *(floor(coord / cell_size) for coord in coords))


def bounding_box_join(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each point (`lat`, `lon`) to every box that contains it, with inclusive bounds.

    Boxes have `lat_min`, `lat_max`, `lon_min` and `lon_max`, and may be any size. Each is indexed
    in a grid whose cell size is its extent rounded up to a power of two, so it covers at most
    four cells. Each point probes one cell per grid resolution in use.
    """
    bounds = ("lat_min", "lat_max", "lon_min", "lon_max")
    side_lengths = (
        F.abs(col(f"{axis}_max") - col(f"{axis}_min")) for axis in ("lat", "lon")
    )
    extent = greatest(*side_lengths, lit(_MIN_BOX_DEGREES))
    sized_boxes = boxes.withColumn("_size", F.pow(2, ceil(log2(extent))))
    cell_sizes = sized_boxes.agg(
        collect_set("_size")
    ).scalar()  # At most 30 powers of two

    def to_cell_index(coord_col: str) -> Column:
        return floor(col(coord_col) / col("_size"))

    indexed_boxes = sized_boxes.withColumn(
        "_row", explode(sequence(to_cell_index("lat_min"), to_cell_index("lat_max")))
    ).withColumn(
        "_column", explode(sequence(to_cell_index("lon_min"), to_cell_index("lon_max")))
    )
    probes = (
        points.withColumn("_sizes", cell_sizes)
        .withColumn("_size", explode("_sizes"))
        .withColumns({"_row": to_cell_index("lat"), "_column": to_cell_index("lon")})
    )
    return (
        lookup_join(probes, indexed_boxes, ["_size", "_row", "_column"])
        .filter(geo.in_bounding_box(col("lat"), col("lon"), struct(*bounds)))
        .select(*boxes.drop(*bounds).columns, *points.columns)
    )
