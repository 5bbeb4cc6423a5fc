"""Normalise the five feeds into flat records.

Every normaliser takes validated payloads and the towns, and returns one row per record with its
lineage: payload, batch and 1-based `position` in that batch. A value of the wrong type becomes
null and never fails the batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    max_by,
    nullifzero,
    posexplode,
    try_subtract,
    when,
)

from placegraph import schemas
from placegraph.functions import text
from placegraph.functions.clock import utc_day
from placegraph.functions.json_values import Json, raw_boolean, raw_text, quote_literals
from placegraph.operators.batches import (
    ARCHIVE_FEED,
    BATCH_KEY,
    RECORD_LIST_KEYS,
    is_http_success,
    with_feed_records,
)
from placegraph.operators.cleaning import is_within_town_bounds, with_town
from placegraph.operators.relational import lookup_join, repartition_small_scan
from placegraph.schemas import Schema
from placegraph.sources import gtfs
from placegraph.workspace import stage

_LINEAGE_COLUMNS = ("payload_id", "town_id", "run_at", "position")

# Explicit record schemas. Fields are variants wherever the JSON type matters. The others are read
# as raw strings, which preserves the exact digits of numbers.
_SHOW_SCHEMA: Schema = dict.fromkeys(schemas.RAW["shows"], "string")
_MAP_ELEMENT_SCHEMA: Schema = {
    "id": "string",
    "lat": "variant",
    "lon": "variant",
    "center": "variant",
    "tags": "variant",
}
_FEATURE_SCHEMA: Schema = {"geometry": "variant", "properties": "variant"}
_STATION_SCHEMA: Schema = {
    "number": "variant",
    "name": "string",
    "position": "variant",
    "bike_stands": "string",
    "available_bikes": "string",
}
STOP_FIELDS = ("stop_id", "stop_name", "stop_lat", "stop_lon", "wheelchair_boarding")


def _explode_records(
    payloads: DataFrame, feed: str, record_schema: Schema
) -> DataFrame:
    """Explode each body into one row per record, with its `position`, `texts` and `variants`."""
    text_fields = {
        name: data_type
        for name, data_type in record_schema.items()
        if data_type == "string"
    }
    arrays = []
    if text_fields:
        list_key = RECORD_LIST_KEYS.get(feed)
        array_ddl = schemas.to_array_ddl(text_fields)
        body = quote_literals(col("body"))
        parsed = from_json(
            body, f"struct<{list_key}: {array_ddl}>" if list_key else array_ddl
        )
        arrays.append((parsed[list_key] if list_key else parsed).alias("texts"))
    if variant_fields := {
        name: data_type
        for name, data_type in record_schema.items()
        if name not in text_fields
    }:
        payloads = payloads.withColumn("feed", lit(feed))
        payloads = with_feed_records(payloads, schemas.to_struct_ddl(variant_fields))
        arrays.append(col("records").alias("variants"))
    return payloads.select(
        "*", posexplode(arrays_zip(*arrays)).alias("index", "record")
    ).select("*", "record.*", (col("index") + 1).alias("position"))


def _text_field(field: str) -> Column:
    return raw_text(col("texts")[field])


def _variant(field: str) -> Json:
    return Json(col("variants")[field])


def normalise_shows(pages: DataFrame, towns: DataFrame | None) -> DataFrame:
    """Flatten show listing pages, offsetting positions by each page's `records_before`."""
    fields = [
        (
            raw_boolean(col("texts")[name])
            if data_type == "boolean"
            else _text_field(name)
        ).alias(name)
        for name, data_type in schemas.RAW["shows"].items()
    ]
    return (
        _explode_records(pages, "shows", _SHOW_SCHEMA)
        .withColumn("position", col("records_before") + col("position"))
        .select(*_LINEAGE_COLUMNS, *fields)
    )


def normalise_venues(payloads: DataFrame, towns: DataFrame) -> DataFrame:
    """Flatten map elements that have an id, a name and coordinates. Ways use their centre."""

    def get_tag(key: str) -> Column:
        return _variant("tags")[key].cast("string")

    def get_coordinate(axis: str) -> Column:
        element_coordinate = nullifzero(_variant(axis).number())
        return coalesce(element_coordinate, _variant("center")[axis].number()).alias(
            axis
        )

    def get_contact(key: str) -> Column:
        return coalesce(text.non_empty(get_tag(key)), get_tag(f"contact:{key}")).alias(
            key
        )

    capacity = coalesce(text.non_empty(get_tag("capacity")), lit("0"))
    is_accessible = coalesce(get_tag("wheelchair").isin("yes", "limited"), lit(False))
    return (
        _explode_records(with_town(payloads, towns), "venues", _MAP_ELEMENT_SCHEMA)
        .select(
            *_LINEAGE_COLUMNS,
            concat(lit("osm_"), _text_field("id")).alias("id"),
            text.non_empty(text.strip(get_tag("name"))).alias("name"),
            coalesce(get_tag("addr:street"), lit("")).alias("address"),
            coalesce(get_tag("addr:city"), "town.name").alias("city"),
            coalesce(get_tag("addr:postcode"), "town.postal_code").alias("postal_code"),
            get_coordinate("lat"),
            get_coordinate("lon"),
            coalesce(get_tag("amenity"), lit("theatre")).alias("type"),
            text.parse_integer(capacity).alias("capacity"),
            is_accessible.alias("pmr_accessible"),
            lit(0).alias("pmr_spots"),
            get_contact("phone"),
            get_contact("website"),
        )
        .dropna(subset=["id", "name", "lat", "lon"])
    )


def normalise_parkings(payloads: DataFrame, towns: DataFrame | None) -> DataFrame:
    """Flatten GeoJSON features, whose property names vary by publisher. No records are dropped."""
    first_truthy = _variant("properties").first_truthy
    coordinates = _variant("geometry")["coordinates"]
    parkings = _explode_records(payloads, "parkings", _FEATURE_SCHEMA).select(
        *_LINEAGE_COLUMNS,
        text.numbered_id("parking", col("town_id"), col("position")).alias("id"),
        coalesce(first_truthy("nom", "name", "NOM"), lit("")).alias("name"),
        coalesce(first_truthy("adresse", "ADRESSE"), lit("")).alias("address"),
        coordinates[1].number().alias("lat"),
        coordinates[0].number().alias("lon"),
        coalesce(first_truthy("nb_places", "CAPACITE"), lit("0")).alias("capacity"),
        coalesce(first_truthy("nb_pmr", "PMR"), lit("0")).alias("pmr_spots"),
        coalesce(first_truthy("tarif_h", "TARIF_H"), lit("0")).alias("hourly_rate_eur"),
        first_truthy("ouvert_24h", "H24").isNotNull().alias("open_24h"),
        coalesce(first_truthy("gestionnaire", "GESTIONNAIRE"), lit("")).alias(
            "operator"
        ),
        first_truthy("recharge_electrique").isNotNull().alias("electric_charging"),
    )
    return parkings.withColumns(
        {
            "capacity": text.parse_integer(col("capacity")),
            "pmr_spots": text.parse_integer(col("pmr_spots")),
            "hourly_rate_eur": text.parse_number(col("hourly_rate_eur")),
        }
    )


def normalise_bike_stations(payloads: DataFrame, towns: DataFrame) -> DataFrame:
    """Flatten all bike-share stations. Available docks are stands minus bikes, even if negative."""

    def parse_count(name: str) -> Column:
        return text.parse_integer(coalesce(_text_field(name), lit("0")))

    station_number = coalesce(_variant("number").big_integer(), "position")
    return (
        _explode_records(with_town(payloads, towns), "bike_stations", _STATION_SCHEMA)
        .withColumns(
            {
                "capacity": parse_count("bike_stands"),
                "bikes": parse_count("available_bikes"),
            }
        )
        .select(
            *_LINEAGE_COLUMNS,
            text.numbered_id("velo", col("town_id"), station_number).alias("id"),
            coalesce(_text_field("name"), lit("")).alias("name"),
            _variant("position")["lat"].number().alias("lat"),
            _variant("position")["lng"].number().alias("lon"),
            "capacity",
            col("bikes").alias("available_bikes"),
            try_subtract("capacity", "bikes").alias("available_docks"),
            lit(False).alias("pmr_accessible"),
            col("town.bike_network").alias("network"),
        )
    )


def _parse_stops_with_coordinates(payloads: DataFrame, towns: DataFrame) -> DataFrame:
    def parse_coordinate(name: str) -> Column:
        return text.parse_number(coalesce(text.non_empty(col(name)), lit("0")))

    archives = payloads.select("payload_id", "town_id", "run_at", "content")
    stops = with_town(gtfs.read_member(archives, "stops.txt", STOP_FIELDS), towns)
    return stops.withColumns(
        {"lat": parse_coordinate("stop_lat"), "lon": parse_coordinate("stop_lon")}
    )


def audit_bus_stops(payloads: DataFrame, towns: DataFrame) -> DataFrame:
    """Return every raw stop's `STOP_FIELDS`, with its first failed check, if any, as `finding`."""
    stops = stage(_parse_stops_with_coordinates(payloads, towns))
    join_keys = ["payload_id", "stop_id"]
    first_positions = stops.groupBy(*join_keys).agg(
        F.min("position").alias("first_position")
    )
    finding = (
        when(col("lat").isNull() | col("lon").isNull(), "bad_coordinates")
        .when(~is_within_town_bounds(), "outside_town")
        .when(col("position") > col("first_position"), "repeated_id")
    )
    return lookup_join(stops, first_positions, join_keys).select(
        "payload_id", "position", *STOP_FIELDS, finding.alias("finding")
    )


def normalise_bus_stops(payloads: DataFrame, towns: DataFrame) -> DataFrame:
    """Extract the stops within the town's bounds from each GTFS archive, leaving `lines` empty."""
    return (
        _parse_stops_with_coordinates(payloads, towns)
        .filter(is_within_town_bounds())
        .select(
            "stop_id",
            *_LINEAGE_COLUMNS,
            concat_ws("_", lit("bus"), "town_id", "stop_id").alias("id"),
            text.strip(col("stop_name")).alias("name"),
            "lat",
            "lon",
            array().cast("array<string>").alias("lines"),
            (col("wheelchair_boarding") == "1").alias("pmr_accessible"),
            lit(False).alias("shelter"),
            lit(False).alias("real_time_display"),
        )
    )


@dataclass(frozen=True)
class Normaliser:
    """A feed's normaliser, whether it can drop records, and whether it reads the towns."""

    normalise: Callable[[DataFrame, DataFrame], DataFrame]
    drops_records: bool = False
    reads_towns: bool = True


NORMALISERS = {
    "shows": Normaliser(normalise_shows, reads_towns=False),
    "venues": Normaliser(normalise_venues, drops_records=True),
    "parkings": Normaliser(normalise_parkings, reads_towns=False),
    "bike_stations": Normaliser(normalise_bike_stations),
    "bus_stops": Normaliser(normalise_bus_stops, drops_records=True),
}


def normalise_batches(
    feed: str,
    payloads: DataFrame,
    pages: DataFrame,
    valid_batches: DataFrame,
    towns: DataFrame | None,
) -> DataFrame:
    """Normalise a feed's `valid_batches`, setting `snapshot_date` to the UTC date of each run.

    Bodies are joined on the unique `payload_id`, so a large town does not cause data skew.
    """
    feed_filter = col("feed") == feed
    batch_pages = lookup_join(
        pages.filter(feed_filter), valid_batches, BATCH_KEY, "left_semi"
    )
    offsets = batch_pages.select("payload_id", "records_before")
    batch_payloads = repartition_small_scan(payloads.filter(feed_filter)).join(
        offsets, "payload_id"
    )
    normalised_df = NORMALISERS[feed].normalise(batch_payloads, towns)
    return normalised_df.withColumns(
        {"feed": lit(feed), "snapshot_date": utc_day("run_at")}
    )


def get_latest_ingested_archives(
    payloads: DataFrame, towns: DataFrame, group_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the stops and payload of the latest archive that yields stops, per town or snapshot.

    An archive that yields stops is valid if it is its batch's last attempt and the request
    succeeded, so it only needs to be read once.
    """
    archives = repartition_small_scan(payloads.filter(col("feed") == ARCHIVE_FEED))
    last_attempts = stage(
        archives.groupBy(*BATCH_KEY).agg(F.max("payload_id").alias("payload_id"))
    )
    successful_archives = archives.filter(is_http_success()).join(
        last_attempts, "payload_id", "left_semi"
    )
    stops = stage(
        normalise_bus_stops(successful_archives, towns).withColumn(
            "snapshot_date", utc_day("run_at")
        )
    )
    latest_payload_ids = stage(
        stops.groupBy(*group_keys).agg(
            max_by("payload_id", "run_at").alias("payload_id")
        )
    )
    return tuple(
        df.join(latest_payload_ids, "payload_id", "left_semi")
        for df in (stops, archives)
    )
