"""Load Silver tables into the document collections and graph datasets into the graph store."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, struct, when, zeroifnull

from placegraph import schemas
from placegraph.domain import DATASETS, EDGE_SETS, NODE_SETS
from placegraph.operators import graph, merge
from placegraph.operators.relational import union_all
from placegraph.schemas import Schema
from placegraph.sources.keyed_table import KeyedTable
from placegraph.sources.lake import Lake, ServingStores
from placegraph.workspace import (
    run_concurrently,
    releases_stages,
    stage,
    stage_with_count,
)

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """Row counts from loading one collection, node label or edge type."""

    store: str
    dataset: str
    submitted: int
    inserted: int
    modified: int
    stored: int


REPORT: Schema = {
    name: "string" if kind is str else "bigint"
    for name, kind in LoadCounts.__annotations__.items()
}


@releases_stages
def load(lake: Lake, stores: ServingStores, dry_run: bool = False) -> list[LoadCounts]:
    """Replace documents by id, then patch nodes, then insert edges whose endpoints both exist.

    Every step is idempotent, so an interrupted load can be rerun. A dry run reports the same
    counts without writing anything. Only inserted and modified rows are written.
    """
    silver = {dataset: lake.read_silver(dataset) for dataset in DATASETS}
    nodes = union_all(lake.read_graph(node_set.name) for node_set in NODE_SETS)
    edges = union_all(lake.read_graph(edge_set.name) for edge_set in EDGE_SETS).toDF(
        *schemas.EDGES
    )

    def load_documents(dataset: str) -> LoadCounts:
        table = stores.documents(dataset)
        filters = {dataset: lit(True)}
        replaced = merge.replace_rows(table.read(), silver[dataset], table.keys)
        return _write_changes(replaced, table, "documents", filters, dry_run)[0]

    report = list(run_concurrently(lake.spark, DATASETS, load_documents).values())

    patched = merge.patch_rows(stores.nodes.read(), nodes, graph.NODE_KEY)
    label_filters = {
        node_set.label: col("label") == node_set.label for node_set in NODE_SETS
    }
    report += _write_changes(
        patched, stores.nodes, "graph_nodes", label_filters, dry_run
    )

    known_nodes = (
        union_all([stores.nodes.read(), nodes]) if dry_run else stores.nodes.read()
    )
    report += _load_edges(edges, known_nodes, stores.edges, dry_run)

    for counts in report:
        log.info("%s %s", "Would load" if dry_run else "Loaded", counts)
    return report


def _load_edges(
    edges: DataFrame, nodes: DataFrame, table: KeyedTable, dry_run: bool
) -> list[LoadCounts]:
    """Insert edges, diffing against the table first so only new edges need an endpoint lookup."""
    type_filters = {
        edge_set.type: col("type") == edge_set.type for edge_set in EDGE_SETS
    }
    is_existing = ~col("outcome").eqNullSafe("inserted")
    count_exprs = [
        struct(
            zeroifnull(F.sum(when(type_filter, col("times_given")))).alias("offered"),
            count_if(type_filter & is_existing).alias("stored"),
        ).alias(name)
        for name, type_filter in type_filters.items()
    ]

    def select_new_edges(df: DataFrame) -> DataFrame:
        return df.filter(merge.is_changed()).select(*table.keys)

    merged = merge.insert_distinct_rows(table.read(), edges)
    if dry_run:
        new_edges, metrics = select_new_edges(merged), merged.agg(*count_exprs).first()
    else:
        observation = Observation()
        new_edges = stage(select_new_edges(merged.observe(observation, *count_exprs)))
        metrics = observation.get
    inserts = graph.drop_dangling_edges(new_edges, nodes).withColumn(
        "outcome", lit("inserted")
    )
    return [
        counts._replace(
            submitted=metrics[counts.dataset]["offered"],  # Includes dangling edges
            stored=metrics[counts.dataset]["stored"] + counts.inserted,
        )
        for counts in _write_changes(
            inserts, table, "graph_edges", type_filters, dry_run
        )
    ]


def _write_changes(
    merged: DataFrame,
    table: KeyedTable,
    store: str,
    filters: Mapping[str, Column],
    dry_run: bool,
) -> list[LoadCounts]:
    """Write changed rows and count the merge outcomes for each named filter in the same pass."""
    outcome = col("outcome")
    is_new_table = table.version() is None
    conditions = (
        outcome.isNotNull(),
        outcome == "inserted",
        outcome == "modified",
        lit(True),
    )
    count_exprs = [
        array(*(count_if(row_filter & condition) for condition in conditions)).alias(
            name
        )
        for name, row_filter in filters.items()
    ]
    if dry_run:
        counts = merged.agg(*count_exprs).first()
    else:
        observation = Observation()
        observed = merged.observe(observation, *count_exprs)
        if is_new_table:
            table.replace(observed)
        else:
            changes, change_count = stage_with_count(
                observed.filter(merge.is_changed())
            )
            if change_count:
                table.upsert(changes)
        counts = observation.get
    return [LoadCounts(store, name, *counts[name]) for name in filters]
