"""Spatial proximity and routing queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from placegraph import schemas
from placegraph.domain import WALKING_M_PER_MINUTE, WALKING_RADIUS_M
from placegraph.jobs import maintenance
from placegraph.operators import (
    bus_lines,
    density,
    duplicates,
    mobility,
    proximity,
    snapshots,
    streets,
)
from placegraph.operators.nearest import nearest_per_kind
from placegraph.operators.relational import union_all
from placegraph.plans.festival import FestivalData, create_scratch_lake
from placegraph.sources.inputs import InputTables, InputLocation
from placegraph.workspace import run_concurrently, releases_stages, new_scratch_path


@releases_stages
def radius_join(
    spark: SparkSession,
    data_dir: InputLocation,
    radius_m: float = WALKING_RADIUS_M,
    m_per_minute: float = WALKING_M_PER_MINUTE,
) -> DataFrame:
    """Join each venue to every parking, bike station and bus stop within walking range."""
    return FestivalData(spark, data_dir).near_pairs(
        radius_m=radius_m, m_per_minute=m_per_minute
    )


@releases_stages
def venue_proximity(
    spark: SparkSession, data_dir: InputLocation, radius_m: float = WALKING_RADIUS_M
) -> DataFrame:
    """Collect the parking, bike station and bus stop IDs within walking range of each venue."""
    festival = FestivalData(spark, data_dir)
    pairs = festival.near_pairs(radius_m=radius_m)
    return proximity.collect_nearby_ids(festival.venues(), pairs)


@releases_stages
def proximity_refresh(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Store pairs from the earliest snapshots, refresh to the latest, and return the changes."""

    def load_places(
        snapshot_selector: Callable[[DataFrame], DataFrame],
    ) -> dict[str, DataFrame]:
        return FestivalData(spark, data_dir, snapshot_selector).places()

    old_places, new_places = run_concurrently(
        spark, [snapshots.oldest, snapshots.newest], load_places
    ).values()
    table = maintenance.pair_table(spark, new_scratch_path(spark, "pairs"))
    maintenance.rebuild_pairs(table, old_places)
    return maintenance.refresh_pairs(table, old_places, new_places)


@releases_stages
def nearest_pois(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Find each venue's three nearest parkings, bike stations and bus stops, at any distance."""
    places = FestivalData(spark, data_dir).places()
    venues = proximity.to_points(places["venues"], "venue_id")
    return nearest_per_kind(venues, proximity.union_pois(places))


@releases_stages
def venue_walk_links(
    spark: SparkSession,
    data_dir: InputLocation,
    radius_m: float = WALKING_RADIUS_M,
    m_per_minute: float = WALKING_M_PER_MINUTE,
) -> DataFrame:
    """Return the pairs of venues within walking range of each other."""
    return proximity.build_walk_edges(
        FestivalData(spark, data_dir).venues(), radius_m, m_per_minute
    )


@releases_stages
def venue_bus_lines(
    spark: SparkSession,
    data_dir: InputLocation,
    radius_m: float = WALKING_RADIUS_M,
) -> DataFrame:
    """Return the bus lines that serve each venue, with the best stop on each line."""
    venues, stops = (
        FestivalData(spark, data_dir).places(["venues", "bus_stops"]).values()
    )
    return bus_lines.lines_near_venues(venues, stops, radius_m)


@releases_stages
def duplicate_venues(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Find near-duplicate venue records that likely refer to the same place."""
    return duplicates.find_near_duplicates(FestivalData(spark, data_dir).venues())


@releases_stages
def map_density(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Count shows, venues and transport POIs per grid cell at three zoom levels."""
    return density.count_by_cell(FestivalData(spark, data_dir).tables())


@releases_stages
def walkable_districts(
    spark: SparkSession,
    data_dir: InputLocation,
    radius_m: float = WALKING_RADIUS_M,
) -> DataFrame:
    """Group venues into districts: connected components of venues linked by short walks."""
    return mobility.assign_districts(FestivalData(spark, data_dir).venues(), radius_m)


@releases_stages
def venue_walk_times(
    spark: SparkSession,
    data_dir: InputLocation,
    radius_m: float = WALKING_RADIUS_M,
    m_per_minute: float = WALKING_M_PER_MINUTE,
) -> DataFrame:
    """Find the shortest walk to every venue from a town's main venue."""
    venues = FestivalData(spark, data_dir).venues()
    return mobility.find_shortest_walks(venues, radius_m, m_per_minute)


@releases_stages
def bus_transfers(
    spark: SparkSession,
    data_dir: InputLocation,
    radius_m: float = WALKING_RADIUS_M,
) -> DataFrame:
    """Count the fewest bus rides needed to reach each venue from its town's main venue."""
    venues, stops = (
        FestivalData(spark, data_dir).places(["venues", "bus_stops"]).values()
    )
    return mobility.count_min_bus_rides(venues, stops, radius_m)


@releases_stages
def station_siting(
    spark: SparkSession,
    data_dir: InputLocation,
    radius_m: float = WALKING_RADIUS_M,
) -> DataFrame:
    """Greedily select new bike station sites until every venue has a station in range."""
    venues, stations = (
        FestivalData(spark, data_dir).places(["venues", "bike_stations"]).values()
    )
    return mobility.select_new_station_sites(venues, stations, radius_m)


@releases_stages
def street_network(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Store the walking network and return each segment's component or quarantine reason."""
    lake = create_scratch_lake(spark)
    quarantined = maintenance.build_street_network(InputTables(spark, data_dir), lake)
    walkable = lake.read_gold("walkable_segments").withColumn(
        "status", lit(streets.WALKABLE)
    )
    segments = union_all([walkable, quarantined])
    return segments.select("segment_id", "status", *schemas.STREET_COMPONENT)


@releases_stages
def street_routes(
    spark: SparkSession,
    data_dir: InputLocation,
    radius_m: float = WALKING_RADIUS_M,
    m_per_minute: float = WALKING_M_PER_MINUTE,
) -> DataFrame:
    """Find the shortest walk along streets from each venue to each transport POI in range."""
    festival = FestivalData(spark, data_dir)
    lake = create_scratch_lake(spark)
    maintenance.build_street_network(festival.inputs, lake)
    network = maintenance.read_street_network(lake)
    places = festival.places()
    pois = proximity.union_pois(places)
    return streets.route_pairs(places["venues"], pois, network, radius_m, m_per_minute)
