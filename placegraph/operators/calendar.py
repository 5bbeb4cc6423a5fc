"""Expansion of show schedules into individual festival performances."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from placegraph.domain import FESTIVAL_END, FESTIVAL_START
from placegraph.functions import clock, text
from placegraph.operators.relational import lookup_join
from placegraph.workspace import stage

SCHEDULE_FIELDS = (
    "id",
    "venue_id",
    "date_start",
    "date_end",
    "time_start",
    "duration_minutes",
)
PERFORMANCE_COLUMNS = ("show_id", "day", "town_id", "venue_id", "starts_at", "ends_at")


def get_show_runs(
    shows: DataFrame, start: date = FESTIVAL_START, end: date = FESTIVAL_END
) -> DataFrame:
    """Return the shows that overlap a date range, with `first_day` and `last_day` clipped to it.

    If a show's end date is null or before its start date, it runs on the start date only.
    """
    return shows.withColumns(
        {
            "first_day": greatest("date_start", lit(start)),
            "last_day": least(greatest("date_start", "date_end"), lit(end)),
        }
    ).filter(col("first_day") <= col("last_day"))


def explode_run_days(show_runs: DataFrame) -> DataFrame:
    """Explode each show run into one row per `day`."""
    days = sequence(unix_date("first_day"), unix_date("last_day"))
    exploded = show_runs.withColumn("day", explode(days))
    return exploded.withColumn("day", date_from_unix_date("day"))


def expand_performances(
    shows: DataFrame, start: date = FESTIVAL_START, end: date = FESTIVAL_END
) -> DataFrame:
    """Expand shows into one row per `show_id` and performance `day`, keeping the other columns.

    Times are UTC. `starts_at` requires a parsable time; `ends_at` also needs a positive duration.
    """
    minute = col("minute")
    duration = when(col("duration_minutes") > 0, col("duration_minutes").cast("bigint"))
    scheduled = shows.withColumn("minute", text.parse_minute_of_day(col("time_start")))
    return (
        explode_run_days(get_show_runs(scheduled, start, end))
        .withColumns(
            {
                "starts_at": clock.timestamp_at_minute("day", minute),
                "ends_at": clock.timestamp_at_minute("day", minute + duration),
            }
        )
        .withColumnRenamed("id", "show_id")
        .drop("first_day", "last_day", "minute")
    )


def get_timed_performances(
    shows: DataFrame,
    venues: DataFrame,
    start: date = FESTIVAL_START,
    end: date = FESTIVAL_END,
) -> DataFrame:
    """Return the performances at known venues that have both a start and an end time."""
    matched = lookup_join(
        shows, venues.select(col("id").alias("venue_id")), ["venue_id"], "semi"
    )
    return expand_performances(matched, start, end).filter(col("ends_at").isNotNull())


def find_double_bookings(
    performances: DataFrame, end: date = FESTIVAL_END
) -> DataFrame:
    """Return performances that overlap others at the same venue, with the count in `clashes`.

    A sweep line avoids a pairwise self-join: a performance overlaps those that start before it
    ends, minus those that end by the time it starts. Both are running counts over the venue's
    distinct minutes, so partition size is bounded by the festival length, even for busy venues.
    """
    period_end = clock.timestamp_at_minute(lit(end), lit(24 * 60))
    performances = stage(
        performances.select(
            "show_id", "day", "venue_id", "starts_at", "ends_at"
        ).withColumn("freed_at", least("ends_at", period_end))
    )
    running_window = Window.partitionBy("venue_id").orderBy("moment")
    num_starts, num_ends = (
        count_if(col("edge") == edge) for edge in ("starts_at", "freed_at")
    )
    running_counts = (
        performances.unpivot("venue_id", ["starts_at", "freed_at"], "edge", "moment")
        .groupBy("venue_id", "moment")
        .agg(
            F.sum(num_starts).over(running_window).alias("started_by"),
            (F.sum(num_starts).over(running_window) - num_starts).alias(
                "started_before"
            ),
            F.sum(num_ends).over(running_window).alias("ended_by"),
        )
    )
    at_start = running_counts.drop("started_before").withColumnRenamed(
        "moment", "starts_at"
    )
    at_end = running_counts.drop("started_by", "ended_by").withColumnRenamed(
        "moment", "freed_at"
    )
    with_counts = lookup_join(performances, at_start, ["venue_id", "starts_at"])
    with_counts = lookup_join(with_counts, at_end, ["venue_id", "freed_at"])
    return with_counts.select(
        *performances.drop("freed_at").columns,
        (col("started_before") - col("ended_by") - 1).alias("clashes"),
        (col("started_by") - col("ended_by") - 1).alias("running_at_start"),
    ).filter(col("clashes") > 0)
