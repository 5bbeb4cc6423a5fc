"""Link matching members within lists without materializing all matching pairs.

Each task processes whole lists and tracks linked members with union-find. It skips pairs that are
already connected, stops scanning a list once its remaining members are connected, and emits at
most one edge per member. The edges have the same connected components as the full match graph.

A list too large for one task is split into partitions, and its most central member (the hub) is
replicated to each. Members linked to the hub are resolved in the first pass. A second pass compares
only the unresolved members with all partitions, so a list of near-duplicates takes linear time.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from placegraph.llm.arrays import (
    run_offsets,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from placegraph.operators.networks import union_sets
from placegraph.workspace import stage, stage_with_count

# Takes a record batch and returns a vectorized match predicate over pairs of row indices.
Matcher = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# Within a (list, part, batch) cell, the hub and each probe are compared with all later members.
_HUB, _PROBE, _TARGET = range(3)


def link_members(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Return edges (`source`, `target`) that connect the matching members of each list.

    `members` must have numeric `list` and `node` ids, the node's `centrality`, its `load` (the
    fraction of one task's capacity it uses, at most 1) and any columns the matcher reads.
    """
    hub = F.max(struct("centrality", "node"))["node"].alias("hub")
    oversized_lists = stage(
        members.groupBy("list")
        .agg(_partition_count().alias("parts"), hub)
        .filter(col("parts") > 1)
    )
    is_hub = col("node").eqNullSafe(col("hub"))
    assigned_partition = array(zeroifnull(_hash_partition_id("parts")))
    first_pass_cells = members.join(oversized_lists, "list", "left").select(
        *members.columns,
        explode(
            when(is_hub, _all_partition_ids("parts")).otherwise(assigned_partition)
        ).alias("part"),
        lit(0).alias("batch"),
        when(is_hub, _HUB).otherwise(_PROBE).alias("role"),
    )
    edges, unresolved_count = stage_with_count(
        _merge(first_pass_cells, matcher), col("left_over")
    )
    if unresolved_count:
        unresolved = members.join(
            edges.filter("left_over"), ["list", "node"], "left_semi"
        )
        edges = edges.union(
            _merge(
                _second_pass_cells(members, stage(unresolved), oversized_lists), matcher
            )
        )
    return edges.select(col("node").alias("source"), col("root").alias("target"))


def _partition_count() -> Column:
    return ceil(F.sum("load"))


def _hash_partition_id(count_col: str) -> Column:
    return pmod(xxhash64("node"), col(count_col))


def _all_partition_ids(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _second_pass_cells(
    members: DataFrame, unresolved: DataFrame, oversized_lists: DataFrame
) -> DataFrame:
    """Pair each batch of a list's unresolved members with every partition of that list."""
    batch_counts = unresolved.groupBy("list").agg(_partition_count().alias("batches"))
    grid_sizes = stage(batch_counts.join(oversized_lists, "list"))
    probes = unresolved.join(grid_sizes, "list").select(
        *members.columns,
        explode(_all_partition_ids("parts")).alias("part"),
        _hash_partition_id("batches").alias("batch"),
        lit(_PROBE).alias("role"),
    )
    targets = members.join(grid_sizes, "list").select(
        *members.columns,
        _hash_partition_id("parts").alias("part"),
        explode(_all_partition_ids("batches")).alias("batch"),
        lit(_TARGET).alias("role"),
    )
    return probes.unionByName(targets)


def _merge(cells: DataFrame, matcher: Matcher) -> DataFrame:
    return (
        cells.repartition("list", "part", "batch")
        .sortWithinPartitions(
            "list", "part", "batch", "role", desc("centrality"), "node"
        )
        .mapInArrow(
            partial(_merge_cells, matcher),
            "list long, node long, root long, left_over boolean",
        )
    )


def _cell_offsets(rows: pa.RecordBatch) -> np.ndarray:
    key_offsets = [
        run_offsets(rows[name].to_numpy()) for name in ("list", "part", "batch")
    ]
    return np.unique(np.concatenate(key_offsets))


def _align_batches_to_cells(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no cell spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_cell_start = int(_cell_offsets(rows)[-2])
        pending = [rows[last_cell_start:]]
        if last_cell_start:
            yield rows[:last_cell_start]
    yield from pending


def _merge_cells(
    matcher: Matcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _align_batches_to_cells(batches):
        match_pairs = matcher(rows)
        cell_offsets = _cell_offsets(rows)
        roles = rows["role"].to_numpy()
        nodes, node_indices = np.unique(rows["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))

        # Vectorized across cells: each iteration processes one probe per active cell.
        probes, ends = cell_offsets[:-1], cell_offsets[1:]
        while (active := (probes + 1 < ends) & (roles[probes] != _TARGET)).any():
            probes, ends = probes[active], ends[active]
            pair_counts = ends - probes - 1
            left = np.repeat(probes, pair_counts)
            right = concat_ranges(probes + 1, pair_counts)
            disconnected = roots[node_indices[left]] != roots[node_indices[right]]
            left = left[disconnected]
            right = right[disconnected]
            matched = match_pairs(left, right)
            roots = union_sets(
                roots, node_indices[left[matched]], node_indices[right[matched]]
            )
            has_disconnected = np.logical_or.reduceat(
                disconnected, lengths_to_offsets(pair_counts)[:-1]
            )
            probes = probes[has_disconnected] + 1
            ends = ends[has_disconnected]

        row_roots = roots[node_indices]
        cell_starts = cell_offsets[parent_indices(cell_offsets)]
        is_unresolved = (roles[cell_starts] == _HUB) & (
            row_roots != row_roots[cell_starts]
        )
        edge_columns = {"root": nodes[row_roots], "left_over": is_unresolved}
        edges = pa.record_batch(
            {"list": rows["list"], "node": rows["node"], **edge_columns}
        )
        yield edges.filter(is_unresolved | (row_roots != node_indices))
