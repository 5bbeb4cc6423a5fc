"""Live views of the bike station poll stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lead,
    try_divide,
    when,
)

from placegraph import schemas
from placegraph.functions import clock
from placegraph.operators import merge
from placegraph.operators.stations import is_valid_poll
from placegraph.streaming.runner import StreamingJob, deduplicate_batch
from placegraph.workspace import stage

ALLOWED_LATENESS = 2 * clock.HOUR
INACTIVITY_THRESHOLD = 3 * clock.HOUR

_POLLS_SCHEMA = schemas.INPUTS["station_polls"]


class HourlyAvailability(StreamingJob):
    """Aggregate poll counts and mean fill rate per town and hour. Late polls go to `late_polls`."""

    source = "station_polls"

    _KEY = {"town_id": "bigint", "hour_start": "timestamp"}
    _COUNTS = ("valid_polls", "invalid_polls", "late_polls", "empty_polls")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = {
            **self._KEY,
            **dict.fromkeys(self._COUNTS, "bigint"),
            "fill_sum": "double",
        }
        self.hours = self._table("hours", schema, [*self._KEY])
        self.late_polls = self._log("late_polls", _POLLS_SCHEMA)
        self._seen = self._delivery_log()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        polls_df = deduplicate_batch(
            batch_df, batch_id, self._seen, ["poll_id"], "polled_at"
        )
        is_late = clock.elapsed_micros("polled_at", "received_at") > ALLOWED_LATENESS
        self.late_polls.append(
            polls_df.filter(is_late), clock.utc_day("polled_at"), batch_id
        )

        is_valid = ~is_late & is_valid_poll()
        bikes = col("available_bikes")
        hour_start = clock.floor_to("polled_at", clock.HOUR).alias("hour_start")
        batch_agg_df = polls_df.groupBy("town_id", hour_start).agg(
            count_if(is_valid).alias("valid_polls"),
            count_if(~is_late & ~is_valid).alias("invalid_polls"),
            count_if(is_late).alias("late_polls"),
            count_if(is_valid & (bikes == 0)).alias("empty_polls"),
            F.sum(when(is_valid, bikes / col("bike_stands"))).alias("fill_sum"),
        )
        merge_funcs = dict.fromkeys([*self._COUNTS, "fill_sum"], F.sum)
        totals_df = merge.merge_aggregates(
            self.hours.read(before=batch_id), batch_agg_df, self.hours.keys, merge_funcs
        )
        self.hours.upsert(totals_df, batch_id)

    def result(self) -> DataFrame:
        mean_fill = try_divide("fill_sum", "valid_polls").alias("mean_fill")
        return self.hours.read().select(*self._KEY, *self._COUNTS, mean_fill)


class VenueBikeAvailability(StreamingJob):
    """Aggregate bikes and free stands per venue from each nearby station's latest valid poll.

    `pairs` maps each `venue_id` to the `station_id`s within walking distance.
    """

    source = "station_polls"

    _BOARD = {
        "venue_id": "string",
        "stations": "bigint",
        "bikes": "bigint",
        "free_stands": "bigint",
        "oldest_polled_at": "timestamp",
    }

    def __init__(self, spark: SparkSession, root: str, pairs: DataFrame) -> None:
        super().__init__(spark, root)
        self.pairs = stage(pairs.select("venue_id", "station_id"))
        self.stations = self._table("stations", _POLLS_SCHEMA, ["station_id"])
        self.board = self._table("board", self._BOARD, ["venue_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = merge.filter_newer_rows(
            self.stations.read(before=batch_id),
            batch_df.filter(is_valid_poll()),
            self.stations.keys,
            [desc("polled_at"), desc("poll_id")],
        )
        staged_updates_df = stage(updates_df)
        self.stations.upsert(staged_updates_df, batch_id)

        affected_pairs_df = self.pairs.join(
            staged_updates_df, "station_id", "left_semi"
        )
        availability_df = (
            self.pairs.join(affected_pairs_df, "venue_id", "left_semi")
            .join(self.stations.read(before=batch_id + 1), "station_id")
            .groupBy("venue_id")
            .agg(
                count("*").alias("stations"),
                F.sum("available_bikes").alias("bikes"),
                F.sum(col("bike_stands") - col("available_bikes")).alias("free_stands"),
                F.min("polled_at").alias("oldest_polled_at"),
            )
        )
        self.board.upsert(availability_df, batch_id)

    def result(self) -> DataFrame:
        return self.board.read()


class StationReportingGaps(StreamingJob):
    """Detect gaps of more than three hours in each station's reporting.

    State is stored as activity sessions per station rather than raw polls. A late poll can extend,
    merge or create sessions, and the stored gaps between them are updated accordingly. An open gap
    has a null `resumed_at` and is measured against the stream's latest poll.
    """

    source = "station_polls"

    _SILENCES = {
        "station_id": "string",
        "silent_from": "timestamp",
        "resumed_at": "timestamp",
    }

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        session_schema = {**self._SILENCES, "active_from": "timestamp"}
        self.silences = self._table(
            "silences", self._SILENCES, ["station_id", "silent_from"]
        )
        self._spells = self._table(
            "spells", session_schema, ["station_id", "active_from"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A gap cannot fit inside one time bucket, so only its first and last polls are needed.
        buckets_df = batch_df.groupBy(
            "station_id", clock.floor_to("polled_at", INACTIVITY_THRESHOLD)
        ).agg(
            F.min("polled_at").alias("active_from"),
            F.max("polled_at").alias("silent_from"),
        )
        activity_df = stage(
            buckets_df.select("station_id", "active_from", "silent_from")
        )
        resumed_at = col("resumed_at")
        may_change = resumed_at.isNull() | (
            resumed_at >= activity_df.agg(F.min("active_from")).scalar()
        )

        existing_sessions_df = self._spells.read(before=batch_id).filter(may_change)
        existing_sessions_df = existing_sessions_df.join(
            activity_df, "station_id", "left_semi"
        )
        merged_df = _merge_sessions(
            existing_sessions_df.drop("resumed_at").unionByName(activity_df)
        )
        self._spells.upsert(
            merge.compute_changeset(existing_sessions_df, merged_df, self._spells.keys),
            batch_id,
        )

        sessions_df = self._spells.read(before=batch_id + 1).filter(may_change)
        max_event_time = sessions_df.agg(F.max("silent_from")).scalar()
        gaps_df = sessions_df.filter(
            clock.elapsed_micros("silent_from", coalesce(resumed_at, max_event_time))
            > INACTIVITY_THRESHOLD
        )
        existing_gaps_df = self.silences.read(before=batch_id).filter(may_change)
        self.silences.upsert(
            merge.compute_changeset(existing_gaps_df, gaps_df, self.silences.keys),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.silences.read()


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each station's sessions not separated by a gap, and add the next session's start."""
    station_window = Window.partitionBy("station_id").orderBy("active_from")
    preceding_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_micros = clock.elapsed_micros(
        F.max("silent_from").over(preceding_window), "active_from"
    )
    return (
        sessions_df.withColumn("after_silence", idle_micros > INACTIVITY_THRESHOLD)
        .withColumn("spell", count_if("after_silence").over(station_window))
        .groupBy("station_id", "spell")
        .agg(
            F.min("active_from").alias("active_from"),
            F.max("silent_from").alias("silent_from"),
        )
        .withColumn("resumed_at", lead("active_from").over(station_window))
    )
