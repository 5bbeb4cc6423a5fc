"""Check that task-local and join-based PageRank produce the same scores."""

from collections import Counter

import pytest

from placegraph.operators import networks
from tests.support.tables import create_dataframe, values


@pytest.mark.parametrize("links_per_task, joined", [(100, []), (6, [18])])
def test_page_rank_uses_joins_only_for_large_components(
    spark, monkeypatch, links_per_task, joined
):
    undirected_edges = [(n, n + 1) for n in range(9)] + [(20, 21), (20, 22), (30, 31)]
    edges = [*undirected_edges, *((b, a) for a, b in undirected_edges), (40, 40)]
    degrees = Counter(a for a, _ in edges)
    expected = dict.fromkeys(degrees, 1.0)
    for _ in range(5):
        expected = {
            node: 0.15
            + 0.85 * sum(expected[a] / degrees[a] for a, b in edges if b == node)
            for node in degrees
        }
    link_counts = []
    original_rank_by_joins = networks._rank_by_joins

    def spy_rank_by_joins(links_df, iterations):
        link_counts.append(links_df.count())
        return original_rank_by_joins(links_df, iterations)

    monkeypatch.setattr(networks, "_rank_by_joins", spy_rank_by_joins)
    schema = {"source": "int", "target": "int", "share": "double"}
    links_df = create_dataframe(
        spark, schema, [(a, b, 1 / degrees[a]) for a, b in edges]
    )
    scores_df = networks.page_rank(links_df, 5, links_per_task)
    assert dict(values(scores_df, "node", "score")) == pytest.approx(expected)
    assert link_counts == joined
