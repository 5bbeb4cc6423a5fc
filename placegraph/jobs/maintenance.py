"""Jobs outside the daily run: exports, history, backfills, street network and proximity pairs."""

from collections.abc import Collection, Mapping
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placegraph import schemas
from placegraph.domain import DATASETS, WALKING_RADIUS_M
from placegraph.operators import cleaning, enrichment, history, proximity, streets
from placegraph.operators.proximity import PAIR_KEY
from placegraph.operators.proximity_changes import compute_pair_changes
from placegraph.sources import exports
from placegraph.sources.inputs import InputTables, InputsWithLake
from placegraph.sources.keyed_table import KeyedTable
from placegraph.sources.lake import Lake
from placegraph.workspace import run_concurrently, releases_stages, stage


def export_silver(lake: Lake, root: str) -> dict[tuple[str, str], DataFrame]:
    """Export every Silver table to `<root>/<format>/<dataset>` and read each export back."""

    def export_table(target: tuple[str, str]) -> DataFrame:
        file_format, dataset = target
        schema = schemas.SILVER[dataset]
        path = f"{root}/{file_format}/{dataset}"
        exports.write_export(lake.read_silver(dataset), schema, path, file_format)
        return exports.read_export(lake.spark, schema, path, file_format)

    return run_concurrently(
        lake.spark, product(exports.FORMATS, DATASETS), export_table
    )


@releases_stages
def build_venue_history(inputs: InputTables, lake: Lake) -> int:
    """Overwrite the Gold venue history table using all input and ingested snapshots."""
    versions = history.venue_versions(
        _read_bronze(inputs, lake, "venues"), inputs.read("towns")
    )
    return lake.write_gold("venue_history", versions)


@releases_stages
def backfill_enriched_shows(
    inputs: InputTables, lake: Lake, dates: Collection[date] | None = None
) -> int:
    """Rebuild enriched shows for `dates` (default: all) from the stored venue history."""
    bronze = _read_bronze(inputs, lake, "shows")
    if dates is not None:
        bronze = bronze.filter(col("snapshot_date").isin(*dates))
    shows = cleaning.clean(bronze, "shows", within=["snapshot_date"])
    enriched = enrichment.with_venue_as_of(shows, lake.read_gold("venue_history"))
    return lake.write_gold_dates("shows_enriched_by_date", enriched)


def _read_bronze(inputs: InputTables, lake: Lake, dataset: str) -> DataFrame:
    return InputTables(inputs.spark, InputsWithLake(inputs.root, lake.root)).bronze(
        dataset
    )


@releases_stages
def build_street_network(inputs: InputTables, lake: Lake) -> DataFrame:
    """Overwrite the Gold walkable segment and junction tables; return the quarantined segments."""
    junctions = inputs.read("street_junctions")
    segments = stage(
        streets.validate_segments(inputs.read("street_segments"), junctions)
    )
    is_walkable = col("status") == streets.WALKABLE
    network = streets.build_walking_network(segments.filter(is_walkable), junctions)
    lake.write_gold("walkable_junctions", network.junctions)
    lake.write_gold("walkable_segments", network.segments)
    return lake.write_report(
        "quarantine/street_segments", segments.filter(~is_walkable).drop("area")
    )


def read_street_network(lake: Lake) -> streets.StreetNetwork:
    tables = (
        lake.read_gold(f"walkable_{field}") for field in streets.StreetNetwork._fields
    )
    return streets.StreetNetwork(*tables)


def pair_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of venue-POI pairs within walking distance."""
    return KeyedTable(spark, path, dict.fromkeys(PAIR_KEY, "string"), PAIR_KEY)


@releases_stages
def rebuild_pairs(
    table: KeyedTable,
    places: Mapping[str, DataFrame],
    radius_m: float = WALKING_RADIUS_M,
) -> None:
    """Recompute all proximity pairs from the cleaned `places` and overwrite the table."""
    pois = proximity.union_pois(places)
    table.replace(proximity.near_pairs(places["venues"], pois, radius_m))


@releases_stages
def refresh_pairs(
    table: KeyedTable,
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    radius_m: float = WALKING_RADIUS_M,
) -> DataFrame:
    """Incrementally update stored pairs from snapshot `before` to `after`; return the changes."""
    changes = stage(compute_pair_changes(table.read(), before, after, radius_m))
    table.upsert(changes.withColumn("deleted", col("change") == "removed"))
    return changes
