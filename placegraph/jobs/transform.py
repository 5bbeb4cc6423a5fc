"""Transform Silver tables into the enriched shows table and the property graph."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from placegraph import schemas
from placegraph.domain import (
    DATASETS,
    EDGE_SETS,
    NODE_SETS,
    SHOW_EDGES,
    WALKING_RADIUS_M,
    EdgeSet,
    NodeSet,
)
from placegraph.operators import enrichment, graph, proximity
from placegraph.sources import frames
from placegraph.sources.lake import Lake
from placegraph.workspace import run_concurrently, releases_stages, stage

log = logging.getLogger(__name__)


def transform(lake: Lake, radius_m: float = WALKING_RADIUS_M) -> dict[str, int]:
    """Overwrite the Gold graph and enriched shows datasets and return their row counts."""
    steps = [partial(build_graph, lake, radius_m)]
    if lake.has_silver("shows") and lake.has_silver("venues"):
        steps.append(lambda: {"shows_enriched": enrich_shows(lake)})
    else:
        log.warning(
            "Shows are not enriched: Silver shows or venues are missing in %s",
            lake.root,
        )
    results = run_concurrently(lake.spark, steps, lambda step: step())
    return {
        name: row_count
        for counts in results.values()
        for name, row_count in counts.items()
    }


def enrich_shows(lake: Lake) -> int:
    """Overwrite the Gold table of shows joined to venues. Raises if either is not in Silver."""
    enriched = enrichment.with_venue(
        lake.read_silver("shows"), lake.read_silver("venues")
    )
    return lake.write_gold("shows_enriched", enriched)


@releases_stages
def build_graph(lake: Lake, radius_m: float = WALKING_RADIUS_M) -> dict[str, int]:
    """Overwrite the five node and four edge datasets, including empty ones."""
    silver = {dataset: _silver_or_empty(lake, dataset) for dataset in DATASETS}
    pairs = proximity.near_pairs(
        silver["venues"], proximity.union_pois(silver), radius_m
    )
    proximity_edges = stage(graph.build_proximity_edges(pairs))

    def build_dataset(spec: NodeSet | EdgeSet) -> DataFrame:
        if isinstance(spec, NodeSet):
            return graph.build_node_set(silver[spec.dataset], spec)
        if spec is SHOW_EDGES:
            return graph.build_show_edges(silver["shows"])
        return proximity_edges.filter(col("type") == spec.type)

    def write_dataset(name: str) -> int:
        df = build_dataset(specs[name]).withColumnsRenamed(
            {"from_id": "from", "to_id": "to"}
        )
        return lake.write_graph(name, df)

    specs = {spec.name: spec for spec in (*EDGE_SETS, *NODE_SETS)}
    return run_concurrently(lake.spark, specs, write_dataset)


def _silver_or_empty(lake: Lake, dataset: str) -> DataFrame:
    if lake.has_silver(dataset):
        return lake.read_silver(dataset)
    log.warning(
        "Silver %s is missing in %s; the graph is built without it", dataset, lake.root
    )
    return frames.create_empty_df(lake.spark, schemas.SILVER[dataset])
