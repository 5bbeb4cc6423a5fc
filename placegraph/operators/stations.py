"""Bike station polls: valid readings, outages, and bike availability when performances end."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from placegraph.functions import clock
from placegraph.operators.relational import lookup_join

_OUTAGE_BLOCK = 10 * clock.MINUTE
_READING_TTL = 2 * clock.HOUR


def is_valid_poll() -> Column:
    """Check that a poll has a positive capacity and a bike count between zero and that capacity."""
    capacity = col("bike_stands")
    return ((capacity > 0) & col("available_bikes").between(0, capacity)).eqNullSafe(
        True
    )


def deduplicate_valid_polls(polls: DataFrame) -> DataFrame:
    """Keep the valid poll with the highest `poll_id` for each station and timestamp."""
    return (
        polls.filter(is_valid_poll())
        .groupBy("station_id", "polled_at")
        .agg(
            max_by("bike_stands", "poll_id").alias("bike_stands"),
            max_by("available_bikes", "poll_id").alias("available_bikes"),
        )
    )


def detect_outages(
    station_readings: DataFrame, block_duration: int = _OUTAGE_BLOCK
) -> DataFrame:
    """Find maximal runs of consecutive readings in which a station stayed empty or stayed full.

    Uses two gaps-and-islands passes, the first within short time blocks. Only a block's first and
    last runs can cross its boundaries, so only those are merged in a single task per station,
    regardless of polling frequency.
    """
    bikes = col("available_bikes")
    state = when(bikes == 0, "empty").when(bikes == col("bike_stands"), "full")
    single_reading_runs = station_readings.select(
        "station_id",
        clock.floor_to("polled_at", block_duration).alias("block"),
        state.otherwise("normal").alias("state"),
        col("polled_at").alias("started_at"),
        col("polled_at").alias("last_seen_at"),
        lit(None).cast("timestamp").alias("ended_at"),
        lit(1).alias("readings"),
    )
    is_interior = (col("run") > 1) & col("ended_at").isNotNull()
    block_runs = _merge_adjacent_runs(single_reading_runs).withColumn(
        "block", when(is_interior, col("block"))
    )
    return (
        _merge_adjacent_runs(block_runs)
        .filter(col("state") != "normal")
        .select(
            "station_id", "started_at", "state", "last_seen_at", "ended_at", "readings"
        )
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Within each block, merge every open-ended run with the next one if their states match."""
    block_window = Window.partitionBy("station_id", "block").orderBy("started_at")
    continues_run = lag("ended_at").over(block_window).isNull() & col(
        "state"
    ).eqNullSafe(lag("state").over(block_window))
    return (
        runs.withColumns(
            {
                "starts_run": ~continues_run,
                "ended_at": coalesce("ended_at", lead("started_at").over(block_window)),
            }
        )
        .withColumn("run", count_if("starts_run").over(block_window))
        .groupBy("station_id", "block", "run", "state")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            max_by("ended_at", "started_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
        )
    )


def get_bikes_at_performance_end(
    performances: DataFrame, station_pairs: DataFrame, station_readings: DataFrame
) -> DataFrame:
    """Return the bikes available at each performance's nearby stations as of its end time.

    `station_pairs` maps each `venue_id` to its `station_id`s. Readings expire after two hours.

    Performances end on whole minutes, so the as-of join needs only each station's last reading
    per minute and one lookup per distinct venue and end time. Both sides are bounded by the time
    range rather than the input volume.
    """
    minute_readings = station_readings.groupBy(
        "station_id", clock.ceil_to("polled_at", clock.MINUTE).alias("minute")
    ).agg(
        F.max("polled_at").alias("polled_at"),
        max_by("available_bikes", "polled_at").alias("bikes"),
    )
    first_period = clock.floor_to("polled_at", _READING_TTL)
    periods = array(first_period, clock.add_micros(first_period, _READING_TTL))
    readings_by_period = minute_readings.withColumn("period", explode(periods))

    venue_end_key = ["venue_id", "ends_at"]
    availability = (
        performances.select(*venue_end_key)
        .distinct()
        .join(station_pairs, "venue_id")
        .withColumn("period", clock.floor_to("ends_at", _READING_TTL))
        .join(readings_by_period, ["station_id", "period"])
        .filter(clock.elapsed_micros("polled_at", "ends_at").between(0, _READING_TTL))
        .groupBy(*venue_end_key, "station_id")
        .agg(max_by("bikes", "polled_at").alias("bikes"))
        .groupBy(*venue_end_key)
        .agg(count("*").alias("reporting"), F.sum("bikes").alias("bikes"))
    )
    station_counts = station_pairs.groupBy("venue_id").agg(count("*").alias("stations"))
    performances_with_stations = lookup_join(performances, station_counts, ["venue_id"])
    return (
        lookup_join(performances_with_stations, availability, venue_end_key, "left")
        .select("show_id", "day", *venue_end_key, "stations", "reporting", "bikes")
        .fillna({"reporting": 0})
    )
