"""Ingest raw feed payloads into dated Bronze snapshots."""

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time
from enum import StrEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when, zeroifnull

from placegraph.domain import DATASETS
from placegraph.errors import FeedFailedError
from placegraph.functions.clock import utc_day
from placegraph.operators import batches, snapshots
from placegraph.operators.batches import BATCH_KEY
from placegraph.operators.feeds import NORMALISERS, normalise_batches
from placegraph.operators.relational import lookup_join, union_all
from placegraph.sources.frames import conform_to_schema
from placegraph.sources.inputs import InputTables
from placegraph.sources.lake import Lake
from placegraph.workspace import run_concurrently, releases_stages, stage

log = logging.getLogger(__name__)

_DAY_KEY = ["town_id", "feed", "snapshot_date"]


class OnFailure(StrEnum):
    """Policy for handling a batch that could not be downloaded or parsed."""

    FALL_BACK = "fall-back"
    SKIP = "skip"
    ERROR = "error"


@releases_stages
def ingest(
    inputs: InputTables,
    lake: Lake,
    feeds: Sequence[str] = DATASETS,
    on_failure: OnFailure = OnFailure.FALL_BACK,
    since: date | None = None,
    spans: Mapping[str, snapshots.SnapshotRange] | None = None,
) -> DataFrame:
    """Write the latest usable batch per town, feed and day as that day's snapshot.

    A failed batch falls back to the town's entire latest stored snapshot, so live and stored rows
    are never mixed. A batch with no rows is rejected and overwrites nothing. If `since` is set,
    runs before that UTC date are skipped. Pass `spans` to reuse a precomputed `get_input_spans`
    result for the feeds.

    Returns the batch log, which is also added to the `ingest_batches` report. Each batch has a
    `verdict`, a `reason` (unless ingested live), an `origin` (live, fallback, or null if
    rejected), a `row_count`, and a `written` flag marking the batch selected for its day.
    """
    spark = inputs.spark
    payloads_df = inputs.read("feed_payloads")
    towns_df = (
        inputs.read("towns")
        if any(NORMALISERS[feed].reads_towns for feed in feeds)
        else None
    )
    if since is not None:
        payloads_df = payloads_df.filter(
            col("run_at") >= datetime.combine(since, time.min, UTC)
        )
    pages_df = stage(batches.select_effective_pages(payloads_df, feeds))
    validation_df = stage(batches.validate_batches(pages_df))
    if on_failure is OnFailure.ERROR:
        _require_no_failure(validation_df)

    # Validation already shows whether a batch has rows, unless its normaliser drops records.
    valid_df = validation_df.filter(col("verdict") == "ok")
    filtered_dfs = run_concurrently(
        spark,
        [feed for feed in feeds if NORMALISERS[feed].drops_records],
        lambda feed: stage(
            normalise_batches(feed, payloads_df, pages_df, valid_df, towns_df)
        ),
    )
    fallbacks = (
        (spans or get_input_spans(inputs, feeds))
        if on_failure is OnFailure.FALL_BACK
        else {}
    )
    batch_log_df = stage(
        _resolve_batch_outcomes(validation_df, filtered_dfs, fallbacks)
    )

    def write_snapshots(feed: str) -> None:
        bronze = lake.bronze(feed)
        selected_df = batch_log_df.filter((col("feed") == feed) & col("written"))
        live_df = selected_df.filter(col("origin") == "live")
        if feed in filtered_dfs:
            dfs = [lookup_join(filtered_dfs[feed], live_df, BATCH_KEY, "left_semi")]
        else:
            dfs = [normalise_batches(feed, payloads_df, pages_df, live_df, towns_df)]
        if feed in fallbacks:
            latest_df = snapshots.newest(inputs.bronze_if_any(feed), fallbacks[feed])
            dfs.append(
                _copy_to_snapshot_dates(
                    latest_df, selected_df.filter(col("origin") == "fallback")
                )
            )
        bronze.write(
            union_all(conform_to_schema(df, bronze.schema) for df in dfs), selected_df
        )

    run_concurrently(spark, feeds, write_snapshots)
    lake.extend_report("ingest_batches", batch_log_df, ["snapshot_date", "feed"])
    _log_failed_batches(batch_log_df)
    return batch_log_df


def get_input_spans(
    inputs: InputTables, feeds: Sequence[str] = DATASETS
) -> dict[str, snapshots.SnapshotRange]:
    """Return the snapshot range of each feed's Bronze input, used to select fallback snapshots."""
    return run_concurrently(
        inputs.spark,
        feeds,
        lambda feed: snapshots.compute_snapshot_range(inputs.bronze_if_any(feed)),
    )


def daily_summary(
    batch_log_df: DataFrame, lake: Lake, feeds: Sequence[str] = DATASETS
) -> DataFrame:
    """Summarise batch counts, snapshot origin and stored row count per town, feed and day."""
    bronze_df = union_all(
        lake.bronze(feed)
        .read(batch_log_df)
        .withColumn("feed", lit(feed))
        .select(*_DAY_KEY)
        for feed in feeds
    )
    daily_df = batch_log_df.groupBy(*_DAY_KEY).agg(
        F.count("*").alias("batches"),
        count_if(col("origin").isNull()).alias("rejected_batches"),
        F.max(when(col("written"), col("origin"))).alias("origin"),
    )
    row_count = zeroifnull(when(col("origin").isNotNull(), col("count")))
    return (
        daily_df.join(bronze_df.groupBy(*_DAY_KEY).count(), _DAY_KEY, "left")
        .select(*daily_df.columns, row_count.alias("row_count"))
        .fillna({"origin": "none"})
    )


def _resolve_batch_outcomes(
    validation_df: DataFrame,
    filtered_dfs: Mapping[str, DataFrame],
    fallbacks: Mapping[str, snapshots.SnapshotRange],
) -> DataFrame:
    verdict = col("verdict")
    count_dfs = [
        validation_df.filter(
            (verdict == "ok") & ~col("feed").isin(*filtered_dfs)
        ).select(*BATCH_KEY, col("records").alias("count")),
        *(df.groupBy(*BATCH_KEY).count() for df in filtered_dfs.values()),
    ]
    if fallbacks:
        fallback_counts_df = union_all(
            span.towns.withColumn("feed", lit(feed)) for feed, span in fallbacks.items()
        ).select("town_id", "feed", col("newest_rows").alias("count"))
        failed_df = validation_df.filter(verdict == "failed").select(*BATCH_KEY)
        count_dfs.append(failed_df.join(fallback_counts_df, ["town_id", "feed"]))

    has_rows = col("count").isNotNull()
    latest_usable_run = F.max(when(has_rows, col("run_at"))).over(
        Window.partitionBy(*_DAY_KEY)
    )
    return (
        validation_df.join(union_all(count_dfs), BATCH_KEY, "left")
        .withColumn("snapshot_date", utc_day("run_at"))
        .select(
            *BATCH_KEY,
            "snapshot_date",
            "verdict",
            coalesce("reason", when(~has_rows, "no_usable_record")).alias("reason"),
            when(has_rows, when(verdict == "ok", "live").otherwise("fallback")).alias(
                "origin"
            ),
            zeroifnull("count").alias("row_count"),
            col("run_at").eqNullSafe(latest_usable_run).alias("written"),
        )
    )


def _copy_to_snapshot_dates(snapshot_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Copy each town's snapshot to its dates in `dates_df`, preserving values and record order."""
    records_df = snapshot_df.drop("snapshot_date").withColumnRenamed(
        "record_no", "position"
    )
    return lookup_join(
        records_df, dates_df.select(*snapshots.SNAPSHOT_KEY), ["town_id"]
    )


def _require_no_failure(validation_df: DataFrame) -> None:
    failure = (
        validation_df.filter(col("verdict") == "failed").orderBy(*BATCH_KEY).first()
    )
    if failure:
        raise FeedFailedError(
            f"The {failure.feed} batch of town {failure.town_id} at {failure.run_at} failed "
            f"({failure.reason}) and fallback is off. Nothing was written."
        )


def _log_failed_batches(batch_log_df: DataFrame) -> None:
    grouped_failures = batch_log_df.filter(col("reason").isNotNull()).groupBy(
        "feed", "origin", "reason"
    )
    for feed, origin, reason, count in grouped_failures.count().collect():
        outcome = "fell back to stored rows" if origin else "were rejected"
        log.warning("%d %s batches %s: %s", count, feed, outcome, reason)
