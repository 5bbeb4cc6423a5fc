"""Discover data to ingest: download URLs in catalog responses and venues in map extracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    forall,
    get,
    lit,
    lower,
    nullifzero,
    transform,
    try_element_at,
    when,
)

from placegraph.functions import text
from placegraph.functions.json_values import Json, with_records
from placegraph.operators.batches import is_http_success
from placegraph.operators.spatial import bounding_box_join

# The tags that make a map element a candidate venue: (element kinds, key, values).
VENUE_TAGS = (
    (("node", "way"), "amenity", ("theatre", "arts_centre")),
    (("node",), "amenity", ("cinema",)),
    (("way",), "building", ("civic",)),
)


def extract_parking_urls(payloads: DataFrame) -> DataFrame:
    """Extract the URL of the first GeoJSON or JSON resource in each open-data catalog response."""
    responses = _parse_responses(payloads, "parking_catalog", "resources")
    return _select_resource_url(
        responses, col("records"), lit(False), ("geojson", "json"), ("url", "latest")
    )


def extract_transit_urls(payloads: DataFrame) -> DataFrame:
    """Extract the URL of the first dataset's first GTFS resource in each transit catalog search."""
    return _select_resource_url(
        _parse_responses(payloads, "transit_catalog", None),
        Json(get("records", 0)).entries_under("resources"),
        array_size("records") == 0,
        ("gtfs",),
        ("original_url", "url"),
    )


def _parse_responses(payloads: DataFrame, feed: str, list_key: str | None) -> DataFrame:
    body = when(is_http_success(), col("body"))
    return with_records(payloads.filter(col("feed") == feed), body, list_key)


def _select_resource_url(
    responses: DataFrame,
    entries: Column,
    has_no_dataset: Column,
    formats: Sequence[str],
    url_keys: Sequence[str],
) -> DataFrame:
    """Select the first resource that matches one of `formats`, even if it has no URL."""

    def get_text_field(resource: Column, key: str) -> Column:
        return text.non_empty(Json(resource)[key].text())

    raw_resources = col("listed")
    resources = col("resources")
    all_objects = forall(raw_resources, lambda resource: Json(resource).is_object())
    format_matches = transform(
        resources,
        lambda resource: lower(get_text_field(resource, "format")).isin(*formats),
    )
    selected_resource = try_element_at(resources, "position")
    status = (
        when(has_no_dataset, "no_dataset")
        .when(resources.isNull(), "failed")
        .when(col("position").isNull(), "no_resource")
        .when(col("url").isNull(), "no_url")
        .otherwise("ok")
    )
    return (
        responses.withColumn("listed", entries)
        .withColumn("resources", when(all_objects, raw_resources))
        .withColumn(
            "position", nullifzero(array_position(format_matches, True)).cast("int")
        )
        .withColumn(
            "url",
            coalesce(*(get_text_field(selected_resource, key) for key in url_keys)),
        )
        .select("payload_id", "town_id", "position", "url", status.alias("status"))
    )


def find_candidate_venues(elements: DataFrame, towns: DataFrame) -> DataFrame:
    """Return map elements with a venue tag, one row per town whose bounding box contains them."""
    kind = col("kind")

    def get_tag(key: str) -> Column:
        return try_element_at("tags", lit(key))

    def get_coordinate(axis: str) -> Column:
        return (
            when(kind == "node", col(axis)).otherwise(col("center")[axis]).alias(axis)
        )

    is_venue = lit(False)
    for kinds, key, values in VENUE_TAGS:
        is_venue |= kind.isin(*kinds) & get_tag(key).isin(*values)
    venues = elements.filter(is_venue).select(
        "kind",
        "element_id",
        get_coordinate("lat"),
        get_coordinate("lon"),
        get_tag("name").alias("name"),
        get_tag("amenity").alias("amenity"),
    )
    town_bounds = towns.select("town_id", "lat_min", "lat_max", "lon_min", "lon_max")
    return bounding_box_join(venues.distinct(), town_bounds)
