"""Validation of landed feed batches. A batch is one download run of one feed for one town."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    count_if,
    forall,
    isnotnull,
    lit,
    min_by,
    nullif,
    when,
    zeroifnull,
)

from placegraph.domain import DATASETS
from placegraph.functions.json_values import Json, with_records
from placegraph.functions.text import look_up
from placegraph.operators.relational import repartition_small_scan, union_all
from placegraph.sources import gtfs
from placegraph.workspace import stage

BATCH_KEY = ["town_id", "feed", "run_at"]

PAGINATED_FEED = "shows"
ARCHIVE_FEED = "bus_stops"
JSON_FEEDS = ("shows", "venues", "parkings", "bike_stations")

# JSON key of the records in each feed's response. Bike stations use a top-level array.
RECORD_LIST_KEYS = {"shows": "events", "venues": "elements", "parkings": "features"}


def is_http_success() -> Column:
    """Return whether the payload has a 2xx HTTP status."""
    return coalesce(col("http_status").between(200, 299), lit(False))


def with_feed_records(payloads: DataFrame, record_type: str) -> DataFrame:
    """Add the parsed response (`answer`) and its `records` (null if the feed's shape is wrong)."""
    return with_records(
        payloads, col("body"), look_up(col("feed"), RECORD_LIST_KEYS), record_type
    )


def select_effective_pages(
    payloads: DataFrame, feeds: Sequence[str] = DATASETS
) -> DataFrame:
    """Select the latest attempt for each page, up to and including the batch's final page.

    Each row has the page's `records`, `all_objects`, `problem` and `records_before` offset.
    Bodies are summarised map-side, so only these small values are shuffled.
    """
    attempts = payloads.filter(col("feed").isin(*feeds)).withColumn(
        "page_no", when(col("feed") == PAGINATED_FEED, col("page_no"))
    )
    # Deduplicate retries using only their keys, to avoid parsing superseded bodies.
    latest_id = F.max("payload_id").over(Window.partitionBy(*BATCH_KEY, "page_no"))
    superseded = stage(
        attempts.select("payload_id", latest_id.alias("last_try")).filter(
            "payload_id < last_try"
        )
    )

    def get_latest_attempts(*feed_names: str) -> DataFrame:
        feed_attempts = repartition_small_scan(
            attempts.filter(col("feed").isin(*feed_names))
        )
        return feed_attempts.join(superseded, "payload_id", "left_anti")

    summaries = []
    if json_feeds := [feed for feed in feeds if feed in JSON_FEEDS]:
        summaries.append(_summarise_json_payloads(get_latest_attempts(*json_feeds)))
    if ARCHIVE_FEED in feeds:
        summaries.append(_summarise_archive_payloads(get_latest_attempts(ARCHIVE_FEED)))
    pages = union_all(summaries)

    # Window partitions stay small: one summary row per page of a single sequential download.
    preceding_pages = (
        Window.partitionBy(*BATCH_KEY)
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_last_page = col("records_before") + col("records") >= col("promised")
    return (
        pages.withColumn(
            "records_before", zeroifnull(F.sum("records").over(preceding_pages))
        )
        .withColumn("past_the_end", count_if(is_last_page).over(preceding_pages) > 0)
        .filter(~col("past_the_end"))
        .drop("promised", "past_the_end")
    )


def validate_batches(pages: DataFrame) -> DataFrame:
    """Return each batch's `verdict` (failed, empty, non_object or ok), `records` and `reason`."""
    failed_page = when(col("problem").isNotNull(), zeroifnull("page_no"))
    totals = pages.groupBy(*BATCH_KEY).agg(
        min_by("problem", failed_page).alias("problem"),
        F.sum("records").alias("records"),
        bool_and("all_objects").alias("all_objects"),
    )
    return totals.select(*BATCH_KEY, *_validation_columns())


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Validate each JSON payload independently, including retries."""
    return _summarise_json_payloads(payloads).select(
        "payload_id", *BATCH_KEY, *_validation_columns()
    )


def _validation_columns() -> list[Column]:
    has_error = col("problem").isNotNull()
    status = (
        when(has_error, "failed")
        .when(col("records") == 0, "empty")
        .when(~col("all_objects"), "non_object")
        .otherwise("ok")
    )
    return [
        status.alias("verdict"),
        when(~has_error, col("records")).alias("records"),
        coalesce("problem", nullif(status, lit("ok"))).alias("reason"),
    ]


def _summarise_json_payloads(payloads: DataFrame) -> DataFrame:
    response = Json.parsed(col("answer"))
    records = col("records")
    error = (
        when(~is_http_success(), "http_error")
        .when(col("answer").isNull(), "unparsable")
        .when(records.isNull(), "wrong_shape")
    )
    # Expect more records only if the page has both a pagination cursor and a total.
    expected_total = when(response["after"].is_filled(), response["total"].number())
    return with_feed_records(payloads, "struct<>").select(
        "payload_id",
        *BATCH_KEY,
        "page_no",
        error.alias("problem"),
        array_size(records).cast("bigint").alias("records"),
        forall(records, isnotnull).alias("all_objects"),
        zeroifnull(expected_total).alias("promised"),
    )


def _summarise_archive_payloads(payloads: DataFrame) -> DataFrame:
    archives = payloads.select(
        "payload_id", *BATCH_KEY, "page_no", "http_status", "content"
    )
    return gtfs.count_rows(archives, "stops.txt").select(
        "payload_id",
        *BATCH_KEY,
        "page_no",
        when(~is_http_success(), "http_error")
        .otherwise(col("problem"))
        .alias("problem"),
        "records",
        lit(True).alias("all_objects"),
        lit(0.0).alias("promised"),
    )
