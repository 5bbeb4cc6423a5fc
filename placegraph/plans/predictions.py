"""Queries that train a model and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegraph.models import bike_availability, categories, segments, sellouts
from placegraph.operators import access, history, stations
from placegraph.plans.festival import FestivalData
from placegraph.sources.inputs import InputTables, InputLocation
from placegraph.workspace import releases_stages


@releases_stages
def category_classifier(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Predict categories for unlabelled shows and for a 20% holdout of the labelled ones."""
    shows = FestivalData(spark, data_dir).shows(keep=["description", "record_no"])
    return categories.predict_categories(shows)


@releases_stages
def bike_forecast(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Return forecast and actual bike counts per reading on the last day, training on prior days."""
    readings = stations.deduplicate_valid_polls(
        InputTables(spark, data_dir).read("station_polls")
    )
    return bike_availability.backtest_last_day(readings)


@releases_stages
def sellout_risk(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Predict each show's risk of selling out by the last snapshot, as of three days earlier."""
    bronze = InputTables(spark, data_dir).bronze("shows")
    last_date = bronze.agg(F.max("snapshot_date")).scalar()
    return sellouts.predict_sellout_risk(
        history.extract_seat_readings(bronze), last_date
    )


@releases_stages
def venue_segments(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Cluster venues into five segments by capacity, show count and nearby transport."""
    festival = FestivalData(spark, data_dir)
    places = festival.places()
    return segments.segment_venues(
        access.summarise_venue_transport(places["venues"], places), festival.shows()
    )
