"""Iterative graph algorithms over edge tables with the columns `source` and `target`.

The algorithms run to completion with no step limit, and collect a component into one task only if
it is known to be small. State is staged regularly, so losing an executor costs a few steps at most.
"""

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from placegraph.operators.relational import first_per_key, lookup_join, union_all
from placegraph.workspace import RollingStage, releases_stages, stage, stage_with_count

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAMPING = 0.85
BASE_SCORE = 0.15

_STEPS_PER_STAGE = 4
_EDGES_PER_TASK = 500_000


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, in a single pass over the edges."""
    forward = struct("source", "target")
    backward = struct(col("target").alias("source"), col("source").alias("target"))
    other_cols = edges.drop("source", "target").columns
    return edges.select(inline(array(forward, backward)), *other_cols)


@releases_stages
def connected_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` that has an edge to another node with its connected `component`.

    Edges are hash-partitioned into buckets of bounded size, regardless of degree skew. Each node
    is contracted into the lowest-hash node it is connected to in any bucket, and the process
    repeats on the contracted graph with a new hash. The graph shrinks by a constant factor each
    time, so even a long chain takes O(log n) steps (based on Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    endpoints = col("source"), col("target")
    contractions, checkpoint = [], RollingStage()
    for step in count():
        undirected = least(*endpoints).alias("source"), greatest(*endpoints).alias(
            "target"
        )
        edges, edge_count = checkpoint.advance(
            edges.filter(endpoints[0] != endpoints[1]).select(*undirected).distinct()
        )
        bucket_count = edge_count // edges_per_task + 1
        ranks = (
            struct(xxhash64(lit(step), node), node.alias("id")) for node in endpoints
        )
        node_type = edges.schema["source"].dataType.simpleString()
        contraction = (
            edges.withColumn("share", pmod(xxhash64(*endpoints), lit(bucket_count)))
            .repartition("share")
            .sortWithinPartitions(
                "share"
            )  # sort before adding the much wider rank columns
            .select("share", *endpoints, *map(to_json, ranks))
            .toDF("share", "source", "target", "source_rank", "target_rank")
            .groupBy("share")
            .applyInArrow(
                _find_component_roots,
                f"node {node_type}, component {node_type}, rank string",
            )
        )
        contractions.append(
            stage(first_per_key(contraction, ["node"], ["rank"]).drop("rank"))
        )
        if bucket_count == 1:
            break
        edges = _relabel_edges(edges, contractions[-1])

    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = lookup_join(
            contraction, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = labels.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _find_component_roots(edges: pa.Table) -> pa.Table:
    """Map each node to the lowest-ranked node in its connected component within `edges`."""
    nodes, ranks = (
        pa.concat_arrays(
            edges[f"source{suffix}"].chunks + edges[f"target{suffix}"].chunks
        )
        for suffix in ("", "_rank")
    )
    node_indices = pc.rank(ranks, tiebreaker="dense").to_numpy().astype(np.int64) - 1
    first_rows = np.unique(node_indices, return_index=True)[1]
    roots = first_rows[
        union_sets(np.arange(len(first_rows)), *np.split(node_indices, 2))
    ]
    columns = nodes.take(first_rows), nodes.take(roots), ranks.take(roots)
    return pa.table(list(columns), names=["node", "component", "rank"])


def with_local_components(
    edges: DataFrame, partition_col: str, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Add a `piece` column: the smallest node in each edge's partition-local component.

    Edges are range-partitioned by `partition_col`. Local components that share a node belong to
    the same global component, so the better the column co-locates neighbours, the less merging
    remains.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            partition = pa.Table.from_batches(batches)
            nodes, *endpoints = _index_nodes(partition)
            roots = union_sets(np.arange(len(nodes)), *endpoints)
            yield from partition.append_column(
                "piece", nodes.take(roots[endpoints[0]])
            ).to_batches()

    partitioned = edges.repartitionByRange(
        edges.count() // edges_per_task + 1, partition_col, "source", "target"
    )
    node_type = edges.schema["source"].dataType.simpleString()
    return partitioned.mapInArrow(
        label_partition, f"{edges.schema.toDDL()}, piece {node_type}"
    )


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes and each edge's source and target index into them."""
    endpoints = pa.chunked_array(edges["source"].chunks + edges["target"].chunks)
    nodes = endpoints.unique().sort()
    return nodes, *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the given pairs, mapping each element directly to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


@releases_stages
def shortest_paths(
    starts: DataFrame,
    edges: DataFrame,
    by: Sequence[str] = (),
    goals: DataFrame | None = None,
) -> DataFrame:
    """Return the minimum `cost` to every reachable `node`, and the `previous` node on its path.

    Args:
        starts: the `node`s at which paths begin, with zero cost.
        edges: directed edges with a non-negative `cost`.
        by: columns of `starts` that identify independent searches.
        goals: the destination `node`s of each search. Once all are reached, costlier paths are
            pruned, so results are exact only for the goals and the paths to them.

    Each hop joins only the frontier (the nodes whose cost just improved), and searches with an
    empty frontier leave the working set. A node changes its predecessor only for a strictly lower
    cost, so zero-cost edges cannot create predecessor cycles.
    """
    by = list(by)
    edge_cost = col("cost").alias("step")
    edges = stage(edges.select(col("source").alias("node"), "target", edge_cost))
    null_node = lit(None).cast(starts.schema["node"].dataType)
    initial_state = {"cost": lit(0.0), "improved": lit(True), "previous": null_node}
    relaxation = {"cost": col("cost") + col("step"), "previous": col("node")}
    checkpoint, finished = RollingStage(), []
    reached = starts.select(*by, "node").withColumns(initial_state)
    for hop in count(1):
        frontier = reached.filter("improved")
        if goals is not None:
            frontier = _prune_frontier(frontier, reached, goals, by)
        if by and hop % _STEPS_PER_STAGE == 0:
            active_searches = stage(frontier.select(*by).distinct())
            finished.append(stage(reached.join(active_searches, by, "left_anti")))
            reached = reached.join(active_searches, by, "left_semi")
        candidates = lookup_join(frontier, edges, ["node"]).withColumns(relaxation)
        candidates = candidates.select(*by, col("target").alias("node"), *initial_state)
        reached, improved_count = checkpoint.advance(
            candidates.unionByName(reached.withColumn("improved", lit(False)))
            .groupBy(*by, "node")
            .agg(F.min(struct(*initial_state)).alias("best"))
            .select(*by, "node", "best.*"),
            col("improved"),
        )
        if not improved_count:
            break
    return union_all([*finished, reached]).drop("improved")


def _prune_frontier(
    frontier: DataFrame, reached: DataFrame, goals: DataFrame, by: list[str]
) -> DataFrame:
    max_goal_cost = when(F.count("cost") == F.count("*"), F.max("cost")).alias("bound")
    bounds = goals.join(reached, [*by, "node"], "left").groupBy(*by).agg(max_goal_cost)
    should_prune = (col("cost") >= col("bound")).eqNullSafe(True)
    return lookup_join(frontier, bounds, by).filter(~should_prune).drop("bound")


@releases_stages
def trace_paths(reached: DataFrame, goals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each goal's `cost` and `path`, reconstructed from `shortest_paths` predecessors."""
    predecessors = reached.select(
        *by, col("node").alias("previous"), col("previous").alias("before")
    )
    checkpoint = RollingStage()
    has_previous = col("previous").isNotNull()
    extended_path = when(
        has_previous, array_prepend("path", col("previous"))
    ).otherwise(col("path"))
    paths = goals.join(reached, [*by, "node"]).withColumn("path", array("node"))
    while True:
        paths, unfinished_count = checkpoint.advance(paths, has_previous)
        if not unfinished_count:
            return paths.drop("previous")
        paths = lookup_join(paths, predecessors, [*by, "previous"], "left")
        paths = paths.withColumns(
            {"path": extended_path, "previous": col("before")}
        ).drop("before")


@releases_stages
def page_rank(
    links: DataFrame, iterations: int = 20, links_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Compute the PageRank `score` of each linked `node` over a fixed number of iterations.

    Scores start at 1, and `share` is the fraction of its source's score that a link contributes.
    Every node must have an incoming link, as it does in an undirected graph.

    Components are independent. Those that fit in one task run all iterations locally; only larger
    ones need a shuffle per iteration.
    """
    # Numeric ids join faster than strings. Staging keeps them stable across task retries.
    nodes = links.select(col("source").alias("node")).distinct()
    nodes = stage(nodes.withColumn("number", monotonically_increasing_id()))
    links, link_count = stage_with_count(
        _relabel_edges(links.select("source", "target", "share"), nodes)
    )
    components = connected_components(links).toDF("source", "component")
    links = lookup_join(links, components, ["source"], "left")
    links = stage(links.withColumn("component", coalesce("component", "source")))
    large_components, large_count = stage_with_count(
        links.groupBy("component").count().filter(col("count") > links_per_task)
    )
    scores = (
        links.join(large_components, "component", "left_anti")
        .groupBy(pmod(xxhash64("component"), lit(link_count // links_per_task + 1)))
        .applyInArrow(
            lambda bucket: _local_pagerank(bucket, iterations),
            "number long, score double",
        )
    )
    if large_count:
        remaining_links = stage(
            links.join(large_components, "component", "left_semi").drop("component")
        )
        scores = scores.unionByName(_rank_by_joins(remaining_links, iterations))
    return nodes.join(scores, "number").drop("number")


def _local_pagerank(links: pa.Table, iterations: int) -> pa.Table:
    nodes, sources, targets = _index_nodes(links)
    scores = np.ones(len(nodes))
    weights = links["share"].to_numpy()
    for _ in range(iterations):
        scores = BASE_SCORE + DAMPING * np.bincount(
            targets, scores[sources] * weights, len(nodes)
        )
    return pa.table({"number": nodes, "score": scores})


def _rank_by_joins(links: DataFrame, iterations: int) -> DataFrame:
    scores = links.select("source").distinct().withColumn("score", lit(1.0))
    score = BASE_SCORE + DAMPING * F.sum(col("score") * col("share"))
    checkpoint = RollingStage()
    for iteration in range(1, iterations + 1):
        contributions = lookup_join(links, scores, ["source"])
        scores = contributions.groupBy("target").agg(score).toDF("source", "score")
        if iteration % _STEPS_PER_STAGE == 0:
            scores, _ = checkpoint.advance(scores)
    return scores.toDF("number", "score")


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge. `labels` has two columns: the old and the new label."""
    for endpoint in ("source", "target"):
        edges = lookup_join(edges, labels.toDF(endpoint, "label"), [endpoint])
        edges = edges.drop(endpoint).withColumnRenamed("label", endpoint)
    return edges


@releases_stages
def greedy_cover(
    covers: DataFrame, covers_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Return the `source`s selected by a greedy set cover of all `target`s, each with its `gain`.

    Each step selects the source covering the most uncovered targets, breaking ties by lowest id.
    Sorting the result by descending gain and then id gives the selection order.

    Components of the cover graph are independent. Those that fit in one task are solved locally,
    regardless of chain length; only larger ones need distributed passes.
    """
    covers, edge_count = stage_with_count(covers.select("source", "target"))
    source, target = (
        struct(lit(side).alias("side"), col(side).alias("id")).alias(side)
        for side in ("source", "target")
    )
    components = connected_components(covers.select(source, target))
    sources = components.filter(col("node.side") == "source").select(
        "node.id", "component"
    )
    covers = stage(lookup_join(covers, sources.toDF("source", "component"), ["source"]))
    large_components, large_count = stage_with_count(
        covers.groupBy("component").count().filter(col("count") > covers_per_task)
    )
    selections = (
        covers.join(large_components, "component", "left_anti")
        .groupBy(pmod(xxhash64("component"), lit(edge_count // covers_per_task + 1)))
        .applyInArrow(
            _local_greedy_cover,
            f"{covers.select('source').schema.toDDL()}, gain bigint",
        )
    )
    if large_count:
        selections = selections.unionByName(
            _cover_in_passes(covers.join(large_components, "component", "left_semi"))
        )
    return selections


def _local_greedy_cover(covers: pa.Table) -> pa.Table:
    targets_by_source = defaultdict(set)
    for source, target in zip(
        covers["source"].to_pylist(), covers["target"].to_pylist()
    ):
        targets_by_source[source].add(target)
    heap = sorted(
        (-len(uncovered), source) for source, uncovered in targets_by_source.items()
    )
    covered, gains = set(), {}
    while heap:
        negated_gain, source = heapq.heappop(heap)
        uncovered = targets_by_source[source] = targets_by_source[source] - covered
        if len(uncovered) == -negated_gain:
            gains[source] = len(uncovered)
            covered |= uncovered
        elif uncovered:
            heapq.heappush(heap, (-len(uncovered), source))
    return pa.table(
        {"source": pa.array(gains, covers["source"].type), "gain": [*gains.values()]}
    )


def _cover_in_passes(covers: DataFrame) -> DataFrame:
    """Run greedy set cover in passes, selecting every source that ranks first for all its targets.

    Gains never increase, so the sequential algorithm would select it with the same gain.
    """
    selections, checkpoint = [], RollingStage()
    covers, edge_count = checkpoint.advance(covers.select("source", "target"))
    while edge_count or not selections:
        gains = covers.groupBy("source").agg(F.count("*").alias("gain"))
        best_source = F.min(struct((-col("gain")).alias("loss"), "source", "gain"))
        best_per_target = stage(
            lookup_join(covers, gains, ["source"])
            .groupBy("target")
            .agg(
                best_source["source"].alias("source"), best_source["gain"].alias("gain")
            )
        )
        selected = (
            best_per_target.groupBy("source", "gain")
            .count()
            .filter(col("count") == col("gain"))
        )
        selections.append(selected.drop("count"))
        uncovered = lookup_join(best_per_target, selected, ["source"], "left_anti")
        covers, edge_count = checkpoint.advance(
            lookup_join(covers, uncovered, ["target"], "left_semi")
        )
    return union_all(selections)
