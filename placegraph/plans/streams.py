"""Queries that run a streaming job from scratch until it has processed all available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from placegraph.plans.festival import FestivalData
from placegraph.sources.inputs import InputLocation
from placegraph.streaming.feeds import CurrentStations, EnrichedShows
from placegraph.streaming.graph import GraphLoader
from placegraph.streaming.requests import RequestMetrics
from placegraph.streaming.runner import StreamingJob
from placegraph.streaming.stations import (
    HourlyAvailability,
    StationReportingGaps,
    VenueBikeAvailability,
)
from placegraph.workspace import releases_stages, new_scratch_path

# Factories that create each job under a root folder, with the static tables it needs.
STREAMS: dict[str, Callable[[FestivalData, str], StreamingJob]] = {
    "stations": lambda data, root: CurrentStations(data.spark, root, data.towns),
    "shows": lambda data, root: EnrichedShows(data.spark, root, data.venues()),
    "graph": lambda data, root: GraphLoader(data.spark, root),
    "station_hours": lambda data, root: HourlyAvailability(data.spark, root),
    "venue_bikes": lambda data, root: VenueBikeAvailability(
        data.spark, root, data.station_pairs()
    ),
    "silences": lambda data, root: StationReportingGaps(data.spark, root),
    "requests": lambda data, root: RequestMetrics(data.spark, root),
}


@releases_stages
def stream_ingest_stations(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Maintain the current bike station table from incoming payloads."""
    return _run_stream(spark, data_dir, "stations")


@releases_stages
def stream_shows_enriched(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Clean, enrich and upsert shows as their Bronze records arrive."""
    return _run_stream(spark, data_dir, "shows")


@releases_stages
def stream_graph_load(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Load incoming graph files and return their edges, linked or pending on missing nodes."""
    return _run_stream(spark, data_dir, "graph")


@releases_stages
def stream_station_hourly(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Aggregate bike availability per town and hour, separating out late-arriving polls."""
    return _run_stream(spark, data_dir, "station_hours")


@releases_stages
def stream_venue_bikes(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Track currently available bikes and stands within walking distance of each venue."""
    return _run_stream(spark, data_dir, "venue_bikes")


@releases_stages
def stream_station_silences(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Detect bike station reporting gaps longer than three hours."""
    return _run_stream(spark, data_dir, "silences")


@releases_stages
def stream_request_metrics(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Aggregate request volume, server errors and latency over sliding 15-minute windows."""
    return _run_stream(spark, data_dir, "requests")


def _run_stream(spark: SparkSession, data_dir: InputLocation, name: str) -> DataFrame:
    festival = FestivalData(spark, data_dir)
    job = STREAMS[name](festival, new_scratch_path(spark, name))
    return job.catch_up(festival.inputs.stream(job.source))
