"""Geospatial functions for coordinates in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, coalesce, cos, floor, lit, radians, sin, sqrt

from placegraph.domain import WALKING_M_PER_MINUTE

EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance in metres."""
    hav_lat = sin(radians(lat_b - lat_a) / 2) ** 2
    hav_lon = sin(radians(lon_b - lon_a) / 2) ** 2
    hav_angle = hav_lat + cos(radians(lat_a)) * cos(radians(lat_b)) * hav_lon
    # Rounding can push `hav_angle` just above 1 for antipodal points; abs avoids a NaN from sqrt.
    return 2 * EARTH_RADIUS_M * atan2(sqrt(hav_angle), sqrt(F.abs(1 - hav_angle)))


def cartesian_m(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred Cartesian coordinates (x, y, z) in metres.

    Grids on these coordinates avoid the antimeridian discontinuity and the polar singularities.
    """
    lat_rad, lon_rad = radians(lat), radians(lon)
    r_xy = EARTH_RADIUS_M * cos(lat_rad)
    return {
        "x": r_xy * cos(lon_rad),
        "y": r_xy * sin(lon_rad),
        "z": EARTH_RADIUS_M * sin(lat_rad),
    }


def in_bounding_box(lat: Column, lon: Column, bbox: Column) -> Column:
    """Check whether a point is within `bbox` (inclusive). False for null, NaN or a missing box."""
    is_inside = lat.between(bbox["lat_min"], bbox["lat_max"]) & lon.between(
        bbox["lon_min"], bbox["lon_max"]
    )
    return coalesce(is_inside, lit(False))


def walk_minutes(
    distance_m: Column, m_per_minute: float = WALKING_M_PER_MINUTE
) -> Column:
    if m_per_minute <= 0:
        raise ValueError(f"The walking speed must be positive, got {m_per_minute}.")
    return distance_m / m_per_minute


def to_millimetres(distance_m: Column) -> Column:
    """Round to whole millimetres so floating-point error does not break ties when ranking."""
    return floor(distance_m * 1000 + 0.5)
