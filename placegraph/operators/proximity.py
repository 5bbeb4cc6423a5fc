"""Find the POIs and other venues within walking distance of each venue."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    when,
)

from placegraph.domain import POI_DATASETS, WALKING_M_PER_MINUTE, WALKING_RADIUS_M
from placegraph.functions import geo
from placegraph.operators.relational import union_all
from placegraph.operators.spatial import radius_join

PAIR_KEY = ["venue_id", "kind", "poi_id"]


def to_points(
    places: DataFrame, id_column: str, extra_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Select `id` (aliased to `id_column`), `extra_columns`, `lat` and `lon` from a clean table."""
    return places.select(col("id").alias(id_column), *extra_columns, "lat", "lon")


def union_pois(
    tables: Mapping[str, DataFrame], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Union the clean transport POI tables into `kind`, `poi_id`, `lat` and `lon`.

    Any `extra_columns` are included, and are null for POI kinds that lack them.
    """
    pois = union_all(
        tables[dataset].withColumn("kind", lit(kind))
        for kind, dataset in POI_DATASETS.items()
        if dataset in tables
    )
    return pois.select("kind", col("id").alias("poi_id"), *extra_columns, "lat", "lon")


def near_pairs(
    venues: DataFrame,
    pois: DataFrame,
    radius_m: float = WALKING_RADIUS_M,
    m_per_minute: float = WALKING_M_PER_MINUTE,
) -> DataFrame:
    """Return all venue-POI pairs within the radius, with `distance_m` and `walk_minutes`."""
    pairs = radius_join(to_points(venues, "venue_id"), pois, radius_m)
    return pairs.withColumn(
        "walk_minutes", geo.walk_minutes(col("distance_m"), m_per_minute)
    )


def collect_nearby_ids(venues: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per venue, with a sorted array of nearby POI ids for each kind."""
    kind_by_column = {
        f"nearby_{dataset}": kind for kind, dataset in POI_DATASETS.items()
    }
    nearby = pairs.groupBy("venue_id").agg(
        *(
            collect_list(when(col("kind") == kind, col("poi_id"))).alias(name)
            for name, kind in kind_by_column.items()
        )
    )
    return (
        venues.select(col("id").alias("venue_id"))
        .join(nearby, "venue_id", "left")
        .withColumns(
            {name: coalesce(sort_array(name), array()) for name in kind_by_column}
        )
    )


def find_venue_neighbours(
    venues: DataFrame,
    radius_m: float = WALKING_RADIUS_M,
    m_per_minute: float = WALKING_M_PER_MINUTE,
) -> DataFrame:
    """Return venue pairs within the radius, including both directions and self-pairs."""
    pairs = radius_join(
        to_points(venues, "venue_a"), to_points(venues, "venue_b"), radius_m
    )
    return pairs.withColumn(
        "walk_minutes", geo.walk_minutes(col("distance_m"), m_per_minute)
    )


def build_walk_edges(
    venues: DataFrame,
    radius_m: float = WALKING_RADIUS_M,
    m_per_minute: float = WALKING_M_PER_MINUTE,
) -> DataFrame:
    """Return one undirected edge per venue pair within the radius, with `venue_a` < `venue_b`."""
    pairs = find_venue_neighbours(venues, radius_m, m_per_minute)
    return pairs.filter(col("venue_a") < col("venue_b"))
