"""Load dated snapshots into a document collection, regardless of arrival order.

Each collection also keeps a narrow `sightings` table with one observation per id and date: the
selected record's number and a digest of its values. It tracks which input has been processed, and
lets a late-arriving snapshot be merged into an id's history without replaying later snapshots.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, sha1, struct, to_json, unhex, when

from placegraph import schemas
from placegraph.operators import cleaning
from placegraph.operators.relational import first_per_key, union_all
from placegraph.sources.keyed_table import KeyedTable
from placegraph.workspace import releases_stages, stage_by_date, stage_with_count

log = logging.getLogger(__name__)

_OBSERVATION_KEY = ["id", "snapshot_date"]
_OBSERVATION_SCHEMA = {
    "id": "string",
    "snapshot_date": "date",
    "record_no": "bigint",
    "digest": "binary",
}


@dataclass(frozen=True)
class DatedCollection:
    """A collection of cleaned documents with `first_loaded` and `last_changed` audit columns."""

    spark: SparkSession
    root: str
    dataset: str

    @property
    def documents(self) -> KeyedTable:
        schema = {
            **schemas.SILVER[self.dataset],
            "first_loaded": "date",
            "last_changed": "date",
        }
        return KeyedTable(
            self.spark, f"{self.root}/{self.dataset}/documents", schema, ["id"]
        )

    @property
    def sightings(self) -> KeyedTable:
        path = f"{self.root}/{self.dataset}/sightings"
        return KeyedTable(self.spark, path, _OBSERVATION_SCHEMA, _OBSERVATION_KEY)


@releases_stages
def replay_snapshots(
    bronze: DataFrame, collection: DatedCollection, towns: DataFrame | None = None
) -> None:
    """Clean and upsert each snapshot, replacing the whole document on a match.

    The result is the same as loading all rows received so far in one run, in ascending date order.
    Only changed documents are written. To recover from an interruption, rerun with the same input.
    """
    pending, count = stage_with_count(
        _find_unprocessed_records(bronze, collection, towns)
    )
    if not count:
        return
    changes, dates = stage_by_date(
        _compute_changes(pending, collection), "snapshot_date"
    )
    for snapshot_date in dates:
        collection.documents.upsert(
            changes.filter(col("snapshot_date") == snapshot_date)
        )
        log.info("Upserted the %s of %s", collection.dataset, snapshot_date)
    collection.sightings.upsert(pending)


def _find_unprocessed_records(
    bronze: DataFrame, collection: DatedCollection, towns: DataFrame | None
) -> DataFrame:
    """Return the cleaned `document` per id and date, unless it or an earlier record was loaded."""
    dataset = collection.dataset
    cleaned = cleaning.clean(
        bronze, dataset, towns, within=["snapshot_date"], keep=["record_no"]
    )
    seen = collection.sightings.read().select(
        *_OBSERVATION_KEY, col("record_no").alias("seen_no")
    )
    document = struct(*schemas.SILVER[dataset])
    return (
        cleaned.join(seen, _OBSERVATION_KEY, "left")
        .filter(col("seen_no").isNull() | (col("record_no") < col("seen_no")))
        .withColumn("digest", unhex(sha1(to_json(document))))
        .select(*_OBSERVATION_SCHEMA, document.alias("document"))
    )


def _compute_changes(pending: DataFrame, collection: DatedCollection) -> DataFrame:
    """Return a row for each date an id changes, on or after that id's latest processed date."""
    processed = collection.sightings.read().join(pending, "id", "left_semi")
    observations = union_all([pending, processed]).repartition("id")
    is_processed = col("document").isNull()
    snapshot_date = col("snapshot_date")
    high_watermark = F.max(when(is_processed, snapshot_date)).over(
        Window.partitionBy("id")
    )
    history = first_per_key(
        observations.withColumn("newest_so_far", high_watermark),
        _OBSERVATION_KEY,
        ["record_no"],
    )

    history_window = Window.partitionBy("id").orderBy("snapshot_date")
    digest_changed = ~col("digest").eqNullSafe(lag("digest").over(history_window))
    audit_dates = struct(
        F.min(snapshot_date).over(history_window).alias("first_loaded"),
        F.max(when(col("differs"), snapshot_date))
        .over(history_window)
        .alias("last_changed"),
    )
    stored = collection.documents.read().select(
        "id",
        struct(*schemas.SILVER[collection.dataset]).alias("stored"),
        struct("first_loaded", "last_changed").alias("stored_dates"),
    )
    is_new_version = col("differs") & ~(
        snapshot_date <= col("newest_so_far")
    ).eqNullSafe(True)
    is_correction = (snapshot_date == col("newest_so_far")) & (
        (col("document") != col("stored")) | (col("dates") != col("stored_dates"))
    )
    return (
        history.withColumn("differs", digest_changed)
        .withColumn("dates", audit_dates)
        .join(stored, "id", "left")
        .filter(is_new_version | is_correction)
        .withColumn("document", coalesce("document", "stored"))
        .select("snapshot_date", "document.*", "dates.*")
    )
