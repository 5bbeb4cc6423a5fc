"""Walking itineraries between performances.

B can follow A if it is on the same day, has seats, and starts no earlier than A's end plus the
walking time between their venues, rounded up to whole minutes. To avoid a self-join, performances
are aggregated into one timetable per venue and day. Timetable size is bounded by the 1,440 minutes
in a day, regardless of how many shows the venue has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_compact,
    array_max,
    array_size,
    ceil,
    col,
    collect_list,
    inline,
    least,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from placegraph.functions import clock
from placegraph.operators.relational import lookup_join, top_n_per_key, union_all
from placegraph.workspace import run_concurrently, stage, stage_with_count

_VENUE_DAY_KEY = ["venue_id", "day"]
_STEPS_PER_STAGE = 4


def find_next_shows(
    performances: DataFrame, neighbours: DataFrame, count: int = 3
) -> DataFrame:
    """Return the `count` earliest shows that can follow each performance, nearest first on ties."""
    slots = stage(_to_minutes_of_day(performances))
    available = top_n_per_key(
        slots.filter("has_seats"), [*_VENUE_DAY_KEY, "start"], ["show_id"], count
    )
    timetables = available.groupBy(col("venue_id").alias("other_venue"), "day").agg(
        sort_array(collect_list(struct("start", "show_id"))).alias("timetable")
    )

    end_key = [*_VENUE_DAY_KEY, "end"]
    reachable = F.filter(
        "timetable", lambda slot: slot["start"] >= col("end") + col("walk")
    )
    candidates = (
        slots.select(*end_key)
        .distinct()
        .join(_get_walk_times(neighbours), "venue_id")
        .join(timetables, ["other_venue", "day"])
        .select(*end_key, "other_venue", "walk", inline(F.slice(reachable, 1, count)))
    )
    next_shows = top_n_per_key(
        candidates, end_key, ["start", "walk", "show_id"], count
    ).select(
        *end_key,
        "rank",
        col("show_id").alias("next_show_id"),
        col("other_venue").alias("next_venue_id"),
        clock.timestamp_at_minute("day", col("start")).alias("next_starts_at"),
        col("walk").alias("walk_minutes"),
    )
    return lookup_join(slots, next_shows, end_key).select(
        "show_id", "day", *next_shows.drop(*end_key).columns
    )


def find_longest_itineraries(
    performances: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return the longest itinerary's length and next show, from each performance with seats.

    Iterates backwards, adding one show per step. Each venue-day keeps the `slots` that can start
    an itinerary of the current length and appends a deadline: the latest departure time to reach
    such a slot nearby. The number of deadlines a performance meets is how many shows can follow it.
    """
    inputs = {
        "slots": _to_minutes_of_day(performances).filter("has_seats"),
        "walks": _get_walk_times(neighbours),
    }
    slots, walks = run_concurrently(
        performances.sparkSession, inputs, lambda name: stage(inputs[name])
    ).values()

    # Keep the earliest-ending performance per start time: it allows every connection the others do.
    active = (
        slots.groupBy(*_VENUE_DAY_KEY, "start")
        .agg(F.min(struct("start", "end", "show_id")).alias("slot"))
        .groupBy(*_VENUE_DAY_KEY)
        .agg(collect_list("slot").alias("slots"))
        .withColumn(
            "deadlines", array().cast("array<struct<leave_by: int, show_id: string>>")
        )
    )
    has_slots = array_size("slots") > 0
    finished, active_count = [], 1
    while active_count:
        for _ in range(_STEPS_PER_STAGE):
            active = _extend_itineraries(active, walks)
        venue_days, active_count = stage_with_count(active, has_slots)
        finished.append(venue_days.filter(~has_slots).drop("slots"))
        active = venue_days.filter(has_slots)

    met_deadlines = F.filter(
        "deadlines", lambda deadline: deadline["leave_by"] >= col("end")
    )
    return (
        lookup_join(slots, union_all(finished), _VENUE_DAY_KEY)
        .withColumn("met", met_deadlines)
        .select(
            "show_id",
            "day",
            (array_size("met") + 1).alias("most_shows"),
            try_element_at("met", lit(-1))["show_id"].alias("next_show_id"),
        )
    )


def _extend_itineraries(venue_days: DataFrame, walks: DataFrame) -> DataFrame:
    """Propagate each venue-day's latest slot to nearby venues and keep slots that can reach one."""
    latest_slot = array_max("slots")
    leave_by = (latest_slot["start"] - col("walk")).alias("leave_by")
    candidate = when(
        latest_slot.isNotNull(),
        struct(leave_by, latest_slot["show_id"].alias("show_id")),
    )
    is_same_venue = col("other_venue") == col("venue_id")
    deadline = col("deadline")
    return (
        venue_days.join(walks, "venue_id")
        .select(
            col("other_venue").alias("venue_id"),
            "day",
            candidate.alias("offer"),
            when(is_same_venue, struct("slots", "deadlines")).alias("own"),
        )
        .groupBy(*_VENUE_DAY_KEY)
        .agg(F.max("offer").alias("deadline"), any_value("own", True).alias("own"))
        .filter(col("own").isNotNull())
        .select(
            *_VENUE_DAY_KEY,
            F.filter(
                "own.slots", lambda slot: slot["end"] <= deadline["leave_by"]
            ).alias("slots"),
            array_compact(array_append("own.deadlines", deadline)).alias("deadlines"),
        )
    )


def _to_minutes_of_day(performances: DataFrame) -> DataFrame:
    """Convert timestamps to `start` and `end` minutes since midnight, capped at end of day."""

    def to_minute_of_day(timestamp_col: str) -> Column:
        since_midnight = clock.elapsed_micros(
            clock.timestamp_at_minute("day", lit(0)), timestamp_col
        )
        return (least(since_midnight, lit(clock.DAY)) / clock.MINUTE).cast("int")

    return performances.select(
        "show_id",
        *_VENUE_DAY_KEY,
        to_minute_of_day("starts_at").alias("start"),
        to_minute_of_day("ends_at").alias("end"),
        (col("remaining_seats") > 0).alias("has_seats"),
    )


def _get_walk_times(neighbours: DataFrame) -> DataFrame:
    return neighbours.select(
        col("venue_a").alias("venue_id"),
        col("venue_b").alias("other_venue"),
        ceil("walk_minutes").cast("int").alias("walk"),
    )
