"""Tests for graph algorithms on inputs that need many iterations or could produce cycles."""

import pytest

from placegraph.operators import networks
from tests.support.tables import create_dataframe, values

EDGE_SCHEMA = {"source": "int", "target": "int", "cost": "double"}
NODE_SCHEMA = {"node": "int"}


def test_connected_components_on_long_chains(spark):
    chain_edges = [(n, n + 1) for n in range(3000) if n != 1000] + [(5000, 5000)]
    components_df = networks.connected_components(
        create_dataframe(spark, EDGE_SCHEMA, chain_edges).drop("cost")
    )
    assert values(components_df.groupBy("component").count(), "count") == [
        (1001,),
        (2000,),
    ]


def test_shortest_paths_prefer_lower_cost_over_fewer_hops(spark):
    edges_df = create_dataframe(
        spark, EDGE_SCHEMA, [(n, n + 1, 1.0) for n in range(13)] + [(0, 12, 50.0)]
    )
    paths_df = networks.shortest_paths(
        create_dataframe(spark, NODE_SCHEMA, [(0,), (99,)]), edges_df
    )
    expected = {(0, 0, None), (99, 0, None)} | {(n, n, n - 1) for n in range(1, 14)}
    assert set(values(paths_df, "node", "cost", "previous")) == expected


def test_zero_cost_edges_do_not_create_predecessor_cycles(spark):
    edges_df = networks.symmetrise_edges(
        create_dataframe(spark, EDGE_SCHEMA, [(9, 3, 0.0), (3, 1, 0.0), (1, 2, 0.0)])
    )
    paths_df = networks.shortest_paths(
        create_dataframe(spark, NODE_SCHEMA, [(9,)]), edges_df
    )
    assert dict(values(paths_df, "node", "previous")) == {9: None, 3: 9, 1: 3, 2: 1}


def test_searches_that_converge_early_keep_their_results(spark):
    edges_df = create_dataframe(spark, EDGE_SCHEMA, [(n, n + 1, 1.0) for n in range(6)])
    sources_df = create_dataframe(
        spark, {"search": "int", "node": "int"}, [(0, 0), (5, 5)]
    )
    paths_df = networks.shortest_paths(sources_df, edges_df, by=["search"])
    expected = [(source, n, n - source) for source in (0, 5) for n in range(source, 7)]
    assert values(paths_df, "search", "node", "cost") == expected


@pytest.mark.parametrize("covers_per_task", [2, 100])
def test_greedy_cover_selects_highest_marginal_gain_first(spark, covers_per_task):
    coverage = {1: (10, 11, 12), 2: (12, 13, 14), 3: (14, 15, 16), 4: (20,), 5: (20,)}
    edges_df = create_dataframe(
        spark,
        EDGE_SCHEMA,
        [(site, target) for site in coverage for target in coverage[site]],
    )
    selected_df = networks.greedy_cover(edges_df, covers_per_task)
    assert dict(values(selected_df, "source", "gain")) == {1: 3, 3: 3, 2: 1, 4: 1}


def test_greedy_cover_handles_long_chain_without_distributed_iteration(
    spark, monkeypatch
):
    monkeypatch.delattr(networks, "_cover_in_passes")
    chain_edges = [
        (n, m) for n in range(3000) for m in (n - 1, n, n + 1) if 0 <= m < 3000
    ]
    selected_df = networks.greedy_cover(
        create_dataframe(spark, EDGE_SCHEMA, chain_edges)
    )
    assert dict(values(selected_df, "source", "gain")) == dict.fromkeys(
        range(1, 3000, 3), 3
    )
