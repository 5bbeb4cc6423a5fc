"""Queries across all snapshot dates."""

from pyspark.sql import DataFrame, SparkSession

from placegraph.jobs import maintenance, replay
from placegraph.operators import history
from placegraph.plans.festival import FestivalData, create_scratch_lake
from placegraph.sources.inputs import InputTables, InputLocation
from placegraph.workspace import releases_stages, new_scratch_path


@releases_stages
def upsert_replace(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Upsert show snapshots in date order and return the collection with load and change dates."""
    collection = replay.DatedCollection(
        spark, new_scratch_path(spark, "documents"), "shows"
    )
    replay.replay_snapshots(InputTables(spark, data_dir).bronze("shows"), collection)
    return collection.documents.read()


@releases_stages
def upsert_counts(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Count the inserted, modified and unchanged documents in each daily load."""
    festival = FestivalData(spark, data_dir)
    return history.compute_upsert_counts(festival.bronze(), festival.towns)


@releases_stages
def show_changes(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Build a change feed of the shows added, removed or changed in each snapshot."""
    return history.build_change_feed(
        InputTables(spark, data_dir).bronze("shows"), "shows"
    )


@releases_stages
def venue_history(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Build the Gold SCD Type 2 table of venue versions and their validity periods."""
    lake = create_scratch_lake(spark)
    maintenance.build_venue_history(InputTables(spark, data_dir), lake)
    return lake.read_gold("venue_history")


@releases_stages
def shows_enriched_backfill(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Backfill enriched shows for every snapshot date, using venue versions as of that date."""
    inputs = InputTables(spark, data_dir)
    lake = create_scratch_lake(spark)
    maintenance.build_venue_history(inputs, lake)
    maintenance.backfill_enriched_shows(inputs, lake)
    return lake.read_gold_dates("shows_enriched_by_date")


@releases_stages
def seat_sales(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Infer each show's ticket sales and sell-out date from its remaining seat counts."""
    return history.compute_seat_sales(
        history.extract_seat_readings(InputTables(spark, data_dir).bronze("shows"))
    )


@releases_stages
def parking_id_drift(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Find parkings whose ID shifted between snapshots, and the record each would overwrite."""
    inputs = InputTables(spark, data_dir)
    return history.find_shifted_parking_ids(
        inputs.bronze("parkings"), inputs.read("towns")
    )
