"""Queries on the bike station polls and on the service's request log."""

from pyspark.sql import DataFrame, SparkSession

from placegraph.operators import calendar, requests, stations
from placegraph.plans.festival import FestivalData
from placegraph.sources.inputs import InputTables, InputLocation
from placegraph.workspace import releases_stages, stage


@releases_stages
def station_outages(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Detect intervals in which a bike station had no bikes or no free stands."""
    return stations.detect_outages(
        stations.deduplicate_valid_polls(
            InputTables(spark, data_dir).read("station_polls")
        )
    )


@releases_stages
def bikes_at_show_end(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Return bike availability near the venue at the end of each performance."""
    festival = FestivalData(spark, data_dir)
    shows = stage(festival.shows().select(*calendar.SCHEDULE_FIELDS))
    performances = calendar.expand_performances(shows).dropna(subset=["ends_at"])
    readings = stations.deduplicate_valid_polls(festival.inputs.read("station_polls"))
    return stations.get_bikes_at_performance_end(
        performances, stage(festival.station_pairs()), readings
    )


@releases_stages
def request_count(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Compute the service's request counter for each hour."""
    return requests.count_hourly_requests(_read_user_requests(spark, data_dir))


@releases_stages
def request_duration_histogram(
    spark: SparkSession, data_dir: InputLocation
) -> DataFrame:
    """Build a cumulative histogram of request durations per method and path."""
    return requests.build_duration_histogram(_read_user_requests(spark, data_dir))


@releases_stages
def request_latency_quantiles(
    spark: SparkSession, data_dir: InputLocation
) -> DataFrame:
    """Estimate median and tail latency per day and route."""
    return requests.compute_latency_quantiles(_read_user_requests(spark, data_dir))


@releases_stages
def frequent_paths(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Find paths that account for at least 0.2% of requests."""
    return requests.find_frequent_paths(_read_user_requests(spark, data_dir))


def _read_user_requests(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    return requests.get_user_requests(InputTables(spark, data_dir).read("api_requests"))
