"""Import exported node and edge files into a persistent store, regardless of arrival order.

The result is the same as applying all records by export date, file id and position, with nodes
before edges on each date. To support this, each property tracks its source record, and each edge
tracks the dates on which an endpoint was missing. Merges are idempotent, and a file is marked as
imported only after all merges complete, so an interrupted import can safely be rerun.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    get,
    least,
    lit,
    map_from_arrays,
    rank,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
)

from placegraph import schemas
from placegraph.functions.json_values import Json
from placegraph.operators import graph_files
from placegraph.operators.graph import EDGE_KEY, NODE_KEY
from placegraph.operators.relational import lookup_join, union_all
from placegraph.schemas import Schema
from placegraph.sources import graph_folders
from placegraph.sources.keyed_table import KeyedTable
from placegraph.workspace import (
    run_concurrently,
    releases_stages,
    stage_by_date,
    stage_with_metrics,
)

log = logging.getLogger(__name__)

# A property value and its source record. For each property name, a node stores the latest value
# that matches the corresponding column's type and the latest value that does not.
_PROPERTY_VALUE: Schema = {
    "name": "string",
    "export_date": "date",
    "file_id": "bigint",
    "position": "int",
    "fits": "boolean",
    "value": "string",
}
_NODES: Schema = {
    "label": "string",
    "id": "string",
    "first_loaded": "date",
    "given": schemas.to_array_ddl(_PROPERTY_VALUE),
}
_EDGES: Schema = {**schemas.EDGES, "first_loaded": "date", "dangling_on": "array<date>"}


@dataclass(frozen=True)
class GraphStore:
    """Tables of the imported graph, stored under one root directory."""

    spark: SparkSession
    root: str

    @property
    def node_table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/nodes", _NODES, NODE_KEY)

    @property
    def edge_table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/edges", _EDGES, EDGE_KEY)

    @property
    def imported_files(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.root}/files",
            graph_files.FILE_SCHEMA,
            [*graph_files.FILE_SCHEMA],
        )

    @property
    def skipped(self) -> KeyedTable:
        """Table of skipped records and their reasons. Position 0 denotes an entire file."""
        keys = [*graph_files.FILE_SCHEMA, "position"]
        return KeyedTable(
            self.spark, f"{self.root}/skipped", graph_files.ERROR_SCHEMA, keys
        )

    def typed_nodes(self) -> DataFrame:
        """Return nodes with the latest type-compatible value of each known property as a column."""
        valid_props = F.filter("given", lambda prop: prop["fits"])
        props_map = map_from_arrays(valid_props["name"], valid_props["value"]).alias(
            "known"
        )
        columns = (
            Json(try_parse_json(col("known")[name])).cast(data_type).alias(name)
            for name, data_type in schemas.IMPORTED_NODES.items()
            if name not in NODE_KEY
        )
        return (
            self.node_table.read()
            .select(*NODE_KEY, props_map)
            .select(*NODE_KEY, *columns)
        )

    def nodes(self) -> DataFrame:
        """Return nodes with all their `properties` as a JSON object, plus `property_names`."""

        def is_latest(prop: Column, index: Column) -> Column:
            return ~prop["name"].eqNullSafe(get("given", index + 1)["name"])

        def to_json_pair(prop: Column) -> Column:
            quoted_name = regexp_replace(to_json(array(prop["name"])), r"\A\[|\]\z", "")
            return concat(quoted_name, lit(":"), prop["value"])

        latest_props = F.filter("given", is_latest)
        properties = concat(
            lit("{"), array_join(transform(latest_props, to_json_pair), ","), lit("}")
        )
        return self.node_table.read().select(
            *NODE_KEY,
            properties.alias("properties"),
            latest_props["name"].alias("property_names"),
        )

    def edges(self) -> DataFrame:
        """Return edges exported on a date when both endpoints existed, with the first such date."""
        return (
            self.edge_table.read()
            .filter(col("first_loaded").isNotNull())
            .drop("dangling_on")
        )


@releases_stages
def import_folder(folder: str, store: GraphStore) -> int:
    """Import the node and edge files under `folder`; see `graph_folders` for the layout."""
    return import_files(
        graph_folders.read(store.spark, folder), store, date_by_date=False
    )


@releases_stages
def import_files(files: DataFrame, store: GraphStore, date_by_date: bool = True) -> int:
    """Import all unprocessed files, regardless of export date, and return their count.

    With `date_by_date`, a table version is written for each export date, which scans the store
    once per date. Otherwise all dates are merged in a single pass. The final state is the same.
    """
    manifest = store.imported_files
    parsers = {"nodes": graph_files.node_values, "edges": graph_files.edge_records}
    pending_df, counts = stage_with_metrics(
        files.join(manifest.read(), list(manifest.keys), "left_anti"),
        files=count("*"),
        **{kind: count_if(col("file_name").startswith(kind)) for kind in parsers},
    )
    parsed = run_concurrently(
        store.spark,
        [kind for kind in parsers if counts[kind]],
        lambda kind: stage_by_date(parsers[kind](pending_df), "export_date"),
    )

    def get_valid_records(kind: str, start: date, end: date) -> DataFrame:
        records_df = (
            parsed[kind][0] if kind in parsed else parsers[kind](pending_df.limit(0))
        )
        return graph_files.filter_valid_records(records_df).filter(
            col("export_date").between(start, end)
        )

    days = sorted({day for _, export_dates in parsed.values() for day in export_dates})
    date_ranges = (
        [(days[0], days[-1])]
        if days and not date_by_date
        else [(day, day) for day in days]
    )
    for date_range in date_ranges:
        if "nodes" in parsed:
            _merge_nodes(get_valid_records("nodes", *date_range), store.node_table)
        if "edges" in parsed or store.edge_table.version() is not None:
            _merge_edges(get_valid_records("edges", *date_range), store)
        log.info("Merged the files exported from %s to %s", *date_range)
    if parsed:
        errors_df = graph_files.get_load_errors(
            *(records_df for records_df, _ in parsed.values())
        )
        store.skipped.upsert(errors_df.fillna({"position": 0}))
    if counts["files"]:
        manifest.upsert(pending_df)
    return counts["files"]


def _merge_nodes(records_df: DataFrame, table: KeyedTable) -> None:
    incoming_df = records_df.groupBy(*NODE_KEY).agg(
        F.min("export_date").alias("first_loaded")
    )
    existing_df = table.read().join(incoming_df, NODE_KEY, "left_semi")
    # Only a few records remain per node, so shuffle them whole and explode after repartitioning.
    nodes_df = union_all(
        [existing_df, incoming_df, _latest_properties(records_df)]
    ).repartition(*NODE_KEY)
    props_df = nodes_df.select(
        *NODE_KEY, "first_loaded", explode_outer("given").alias("one")
    )
    first_loaded = F.min("first_loaded").alias("first_loaded")
    merged_df = (
        props_df.groupBy(*NODE_KEY, "one.name", "one.fits")
        .agg(first_loaded, F.max("one").alias("last"))
        .groupBy(*NODE_KEY)
        .agg(first_loaded, sort_array(collect_list("last")).alias("given"))
    )
    table.upsert(merged_df)


def _latest_properties(records_df: DataFrame) -> DataFrame:
    """Return `given` from the latest record per node, property names and `fits` flags.

    Spark also drops older records map-side, so a heavily repeated node does not cause skew.
    """
    order_cols = ("export_date", "file_id", "position")
    window = Window.partitionBy(*NODE_KEY, "name", "fits").orderBy(
        *map(desc, order_cols)
    )

    def add_lineage(prop: Column) -> Column:
        return struct(
            *(
                name if name in order_cols else prop[name].alias(name)
                for name in _PROPERTY_VALUE
            )
        )

    properties = transform(arrays_zip("name", "fits", "value"), add_lineage)
    return (
        records_df.select(
            *NODE_KEY, *order_cols, "given.name", "given.fits", "given.value"
        )
        .withColumn("rank", rank().over(window))
        .filter(col("rank") == 1)
        .select(*NODE_KEY, properties.alias("given"))
    )


def _merge_edges(records_df: DataFrame, store: GraphStore) -> None:
    """Validate incoming and previously dangling edges against stored nodes and upsert changes."""
    table = store.edge_table
    incoming_df = records_df.select(*EDGE_KEY, "export_date").dropna()
    edge_dates_df = incoming_df.groupBy(*EDGE_KEY).agg(
        collect_set("export_date").alias("offered_on")
    )
    needs_validation = col("offered_on").isNotNull() | (size("dangling_on") > 0)
    edges_df = (
        table.read().join(edge_dates_df, EDGE_KEY, "full").filter(needs_validation)
    )
    node_ids_df = store.node_table.read().groupBy("id").agg(F.min("first_loaded"))
    for side in ("from", "to"):
        edges_df = lookup_join(
            edges_df,
            node_ids_df.toDF(f"{side}_id", f"{side}_since"),
            [f"{side}_id"],
            "left",
        )

    def has_endpoints(day: Column) -> Column:
        return ((col("from_since") <= day) & (col("to_since") <= day)).eqNullSafe(True)

    date_arrays = (coalesce(name, array()) for name in ("dangling_on", "offered_on"))
    export_dates = sort_array(array_union(*date_arrays))
    new_state = struct(
        least("first_loaded", array_min(F.filter(export_dates, has_endpoints))).alias(
            "first_loaded"
        ),
        F.filter(export_dates, lambda day: ~has_endpoints(day)).alias("dangling_on"),
    )
    table.upsert(
        edges_df.withColumn("checked", new_state)
        .filter(col("checked") != struct("first_loaded", "dangling_on"))
        .select(*EDGE_KEY, "checked.*")
    )
