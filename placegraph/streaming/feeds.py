"""Streaming jobs that upsert incoming records into the station and show tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from placegraph import schemas
from placegraph.functions.clock import utc_day
from placegraph.operators import batches, cleaning, enrichment, feeds, merge
from placegraph.streaming.runner import StreamingJob
from placegraph.workspace import stage

_STATIONS_SCHEMA = {
    "id": "string",
    "town_id": "bigint",
    "run_at": "timestamp",
    "name": "string",
    "lat": "double",
    "lon": "double",
    "capacity": "int",
    "available_bikes": "int",
    "available_docks": "int",
    "network": "string",
}
_REJECTED_SCHEMA = {
    "payload_id": "bigint",
    "town_id": "bigint",
    "run_at": "timestamp",
    "reason": "string",
}


class CurrentStations(StreamingJob):
    """Maintain each bike station's state from its latest valid payload in the stream.

    Payloads that failed, are empty or contain non-object elements are logged to `refused`.
    """

    source = "feed_payloads"

    def __init__(self, spark: SparkSession, root: str, towns: DataFrame) -> None:
        super().__init__(spark, root)
        self.towns = towns
        provenance_schema = {"payload_id": "bigint", "position": "int"}
        self.stations = self._table(
            "stations", {**_STATIONS_SCHEMA, **provenance_schema}, ["id"]
        )
        self.refused = self._log("refused", _REJECTED_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        payloads_df = batch_df.filter(col("feed") == "bike_stations")
        validated_df = stage(batches.validate_payloads(payloads_df))
        rejected_df = validated_df.filter(col("verdict") != "ok")
        self.refused.append(rejected_df, utc_day("run_at"), batch_id)

        accepted_df = payloads_df.join(rejected_df, "payload_id", "left_anti")
        updates_df = merge.filter_newer_rows(
            self.stations.read(before=batch_id),
            feeds.normalise_bike_stations(accepted_df, self.towns),
            self.stations.keys,
            [desc("run_at"), desc("payload_id"), "position"],
        )
        self.stations.upsert(updates_df, batch_id)

    def result(self) -> DataFrame:
        return self.stations.read().select(*_STATIONS_SCHEMA)


class EnrichedShows(StreamingJob):
    """Maintain each show's latest valid Bronze record, enriched with venue details."""

    source = "bronze_shows"

    def __init__(self, spark: SparkSession, root: str, venues: DataFrame) -> None:
        super().__init__(spark, root)
        self.venues = stage(venues.select("id", *schemas.VENUE_DETAILS))
        schema = {**schemas.GOLD["shows_enriched_live"], "record_no": "bigint"}
        self.shows = self._table("shows_enriched", schema, ["id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = cleaning.get_valid_records(
            batch_df, "shows", keep=["snapshot_date", "record_no"]
        )
        existing_df = self.shows.read(before=batch_id).select(*valid_df.columns)
        updates_df = merge.filter_newer_rows(
            existing_df, valid_df, ["id"], [desc("snapshot_date"), "record_no"]
        )
        self.shows.upsert(enrichment.with_venue(updates_df, self.venues), batch_id)

    def result(self) -> DataFrame:
        return self.shows.read().drop("record_no")
