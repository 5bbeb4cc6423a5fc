"""Queries that run a batch job in a scratch lake and report on its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from placegraph import schemas
from placegraph.domain import DATASETS, WALKING_RADIUS_M
from placegraph.jobs import clean, ingest, load, maintenance, run, transform
from placegraph.operators import snapshots
from placegraph.operators.relational import union_all
from placegraph.plans.festival import create_scratch_lake
from placegraph.sources import frames
from placegraph.sources.inputs import InputTables, InputLocation
from placegraph.sources.lake import Lake, ServingStores
from placegraph.workspace import run_concurrently, releases_stages, new_scratch_path


@releases_stages
def full_run(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Run ingest, clean, transform and load, then count the rows of every layer and dataset."""
    inputs = InputTables(spark, data_dir)
    lake = create_scratch_lake(spark)
    stores = ServingStores(spark, f"{lake.root}/stores")
    run.run_phases(inputs, lake, stores)
    return run.layer_counts(inputs, lake, stores)


@releases_stages
def ingest_job(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Ingest all five feeds with fallback, and report the source of each daily snapshot."""
    lake = create_scratch_lake(spark)
    return ingest.daily_summary(ingest.ingest(InputTables(spark, data_dir), lake), lake)


@releases_stages
def clean_job(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Write the five Silver tables and reconcile row counts with the input for each town."""
    inputs = InputTables(spark, data_dir)
    lake = create_scratch_lake(spark)
    raw = clean.newest_snapshots(inputs, lake)
    clean.write_silver(raw, inputs, lake)
    return clean.account(raw, inputs, lake)


@releases_stages
def transform_job(
    spark: SparkSession, data_dir: InputLocation, radius_m: float = WALKING_RADIUS_M
) -> DataFrame:
    """Write enriched shows and the nine graph datasets, and count their rows and distinct ids."""
    lake = create_scratch_lake(spark)
    clean.clean(InputTables(spark, data_dir), lake)
    transform.transform(lake, radius_m)

    def summarise_dataset(name: str, df: DataFrame, id_column: str) -> DataFrame:
        return df.agg(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            count_distinct(id_column).alias("distinct_ids"),
        )

    graph_counts = (
        summarise_dataset(name, lake.read_graph(name), "id" if "id" in schema else "to")
        for name, schema in schemas.GRAPH.items()
    )
    enriched_counts = summarise_dataset(
        "shows_enriched", lake.read_gold("shows_enriched"), "venue_id"
    )
    return union_all([enriched_counts, *graph_counts])


@releases_stages
def load_job(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Load each town's earliest snapshots, then its latest, and report on the second load."""
    inputs = InputTables(spark, data_dir)
    stores = ServingStores(spark, new_scratch_path(spark, "stores"))
    snapshot_ranges = run_concurrently(
        spark,
        DATASETS,
        lambda name: snapshots.compute_snapshot_range(inputs.bronze(name)),
    )

    def build_lake(
        select_snapshots: Callable[[DataFrame, snapshots.SnapshotRange], DataFrame],
    ) -> Lake:
        lake = create_scratch_lake(spark)
        raw = run_concurrently(
            spark,
            DATASETS,
            lambda name: select_snapshots(inputs.bronze(name), snapshot_ranges[name]),
        )
        clean.write_silver(raw, inputs, lake)
        transform.build_graph(lake)
        return lake

    earliest_lake, latest_lake = run_concurrently(
        spark, [snapshots.oldest, snapshots.newest], build_lake
    ).values()
    load.load(earliest_lake, stores)
    return frames.create_report_df(spark, load.load(latest_lake, stores), load.REPORT)


@releases_stages
def shows_enriched(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Build the Gold shows table with venue name, address, location, accessibility and capacity."""
    lake = create_scratch_lake(spark)
    clean.clean(InputTables(spark, data_dir), lake, ["shows", "venues"])
    transform.enrich_shows(lake)
    return lake.read_gold("shows_enriched")


@releases_stages
def table_export(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Export the Silver tables as JSON and CSV, then read back their main columns."""
    lake = create_scratch_lake(spark)
    clean.clean(InputTables(spark, data_dir), lake)
    exported_tables = maintenance.export_silver(lake, f"{lake.root}/exports")
    return union_all(
        df.withColumnRenamed("title", "name").withColumns(
            {"format": lit(file_format), "dataset": lit(dataset)}
        )
        for (file_format, dataset), df in exported_tables.items()
    ).select(
        "format",
        "dataset",
        "id",
        "name",
        "address",
        "lat",
        "lon",
        "pmr_accessible",
        "lines",
    )
