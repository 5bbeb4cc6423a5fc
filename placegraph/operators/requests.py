"""Service metrics derived from the request log."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from placegraph.functions import clock
from placegraph.workspace import stage

METRICS_PATH = "/metrics"

# Upper bounds of the duration histogram's buckets, in seconds.
DURATION_BUCKET_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.1,
    0.25,
    0.5,
    1.0,
    2.5,
    5.0,
    math.inf,
)

FIXED_ROUTES = ("/", "/health", "/docs", "/events", "/venues")
ITEM_ROUTES = ("/events/", "/venues/")

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_QUANTILE_ACCURACY = 10_000  # relative rank error is at most 1 / accuracy


def get_user_requests(request_log: DataFrame) -> DataFrame:
    """Deduplicate redelivered log records and exclude metrics scrapes."""
    return request_log.filter(col("path") != METRICS_PATH).distinct()


def finite_duration() -> Column:
    """Return `duration_ms` if finite, otherwise null (e.g. for truncated or corrupt log lines)."""
    return when(F.abs("duration_ms") < math.inf, col("duration_ms"))


def count_hourly_requests(requests: DataFrame) -> DataFrame:
    """Count requests per UTC hour, with the running total at the end of each hour."""
    # The window is unpartitioned, but it processes only one row per hour regardless of traffic.
    window = Window.orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        requests.groupBy(clock.floor_to("logged_at", clock.HOUR).alias("hour_start"))
        .agg(count("*").alias("requests"))
        .withColumn("running_total", F.sum("requests").over(window))
    )


def build_duration_histogram(requests: DataFrame) -> DataFrame:
    """Build a cumulative duration histogram per method and path, with its count and sum."""
    duration = col("duration_ms")
    buckets = (
        struct(
            lit("+Inf" if bound == math.inf else str(bound)).alias("le"),
            count_if(duration <= bound * 1000).alias("bucket_count"),
        )
        for bound in DURATION_BUCKET_BOUNDS
    )
    return (
        requests.filter(finite_duration().isNotNull())
        .groupBy("method", "path")
        .agg(
            array(*buckets).alias("buckets"),
            count("*").alias("request_count"),
            (F.sum(duration) / 1000).alias("sum_seconds"),
        )
        .select("method", "path", inline("buckets"), "request_count", "sum_seconds")
    )


def route_template(path: Column) -> Column:
    """Map a path to its route template, so ids and probes do not inflate metric cardinality."""
    route = when(path.isin(*FIXED_ROUTES), path)
    for prefix in ITEM_ROUTES:
        route = route.when(path.startswith(prefix), f"{prefix}*")
    return route.otherwise("other")


def compute_latency_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate median and tail latency per UTC day and route with mergeable fixed-size sketches."""
    estimates = percentile_approx(
        "duration_ms", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        requests.filter(finite_duration().isNotNull())
        .groupBy(
            clock.utc_day("logged_at").alias("day"),
            route_template(col("path")).alias("route"),
        )
        .agg(
            count("*").alias("requests"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_paths(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the paths that account for at least `min_share` of all requests, with exact counts.

    Counts are partially aggregated before the shuffle, so frequent paths cause no skew and no
    sketch is needed.
    """
    path_counts = stage(requests.groupBy("path").agg(count("*").alias("requests")))
    total = path_counts.agg(F.sum("requests")).scalar()
    return path_counts.filter(col("requests") / total >= min_share)
