"""Queries on landed feeds: source discovery, validation and ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placegraph import schemas
from placegraph.jobs.ingest import OnFailure, ingest
from placegraph.operators import batches, bus_lines, discovery, feeds, profiles
from placegraph.operators.relational import repartition_small_scan
from placegraph.operators.snapshots import SNAPSHOT_KEY
from placegraph.plans.festival import create_scratch_lake
from placegraph.sources import frames
from placegraph.sources.inputs import InputTables, InputLocation
from placegraph.workspace import releases_stages


@releases_stages
def batch_validate(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Classify each landed batch as failed, empty, non_object or ok."""
    payloads = InputTables(spark, data_dir).read("feed_payloads")
    return batches.validate_batches(batches.select_effective_pages(payloads)).drop(
        "reason"
    )


@releases_stages
def ingest_shows(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Ingest paginated agenda responses into Bronze show snapshots."""
    return _ingest_and_read(spark, data_dir, "shows")


@releases_stages
def ingest_venues(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Ingest map service responses into Bronze venue snapshots."""
    return _ingest_and_read(spark, data_dir, "venues")


@releases_stages
def ingest_parkings(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Ingest GeoJSON files into Bronze parking snapshots."""
    return _ingest_and_read(spark, data_dir, "parkings")


@releases_stages
def ingest_bike_stations(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Ingest bike-share station lists into Bronze station snapshots."""
    return _ingest_and_read(spark, data_dir, "bike_stations")


@releases_stages
def ingest_bus_stops(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Ingest GTFS archives into Bronze bus stop snapshots."""
    return _ingest_and_read(spark, data_dir, "bus_stops")


def _ingest_and_read(
    spark: SparkSession, data_dir: InputLocation, feed: str
) -> DataFrame:
    """Ingest one feed without fallback and read it back with its normalised schema."""
    lake = create_scratch_lake(spark)
    ingest(InputTables(spark, data_dir), lake, [feed], OnFailure.SKIP)
    return frames.conform_to_schema(lake.bronze(feed).read(), schemas.NORMALISED[feed])


@releases_stages
def source_fallback(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Run a full ingest and return the log of batch outcomes: live, fallback or rejected."""
    return ingest(InputTables(spark, data_dir), create_scratch_lake(spark))


@releases_stages
def gtfs_zip_scan(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Audit each readable GTFS archive, reporting the stop fields ingest reads and any errors."""
    inputs = InputTables(spark, data_dir)
    archives = inputs.read("feed_payloads").filter(col("feed") == batches.ARCHIVE_FEED)
    return feeds.audit_bus_stops(repartition_small_scan(archives), inputs.read("towns"))


@releases_stages
def gtfs_stop_lines(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Derive each ingested bus stop's lines and trip count from its archive's timetable."""
    inputs = InputTables(spark, data_dir)
    payloads = inputs.read("feed_payloads")
    towns = inputs.read("towns")
    stops, archives = feeds.get_latest_ingested_archives(payloads, towns, SNAPSHOT_KEY)
    return bus_lines.lines_from_timetables(
        stops.select(*SNAPSHOT_KEY, "id", "payload_id", "stop_id").distinct(), archives
    ).select(*SNAPSHOT_KEY, "id", "lines", "trips")


@releases_stages
def catalog_pick_geojson(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Select the parking file to download from each open-data catalog response."""
    return discovery.extract_parking_urls(
        InputTables(spark, data_dir).read("feed_payloads")
    )


@releases_stages
def catalog_pick_gtfs(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Select the GTFS archive to download from each transit catalog search response."""
    return discovery.extract_transit_urls(
        InputTables(spark, data_dir).read("feed_payloads")
    )


@releases_stages
def osm_tag_filter(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Find each town's candidate venues in a raw OpenStreetMap extract."""
    inputs = InputTables(spark, data_dir)
    return discovery.find_candidate_venues(
        inputs.read("map_elements"), inputs.read("towns")
    )


@releases_stages
def feed_schema_profile(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Profile the fields and JSON types observed in each feed."""
    return profiles.profile_feed_fields(
        InputTables(spark, data_dir).read("feed_payloads")
    )
