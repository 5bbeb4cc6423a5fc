"""Compare iterative and fuzzy queries with single-machine reference implementations."""

import json
import unicodedata
from functools import cache

import pytest

from placegraph.plans import graph, places
from tests.support.brute_force import build_undirected_adjacency
from tests.support.tables import rows, values


@pytest.fixture(scope="session")
def walks(database):
    links = database.rows("venue_walk_links")
    return build_undirected_adjacency(
        values(links, "venue_a", "venue_b", "walk_minutes")
    )


def test_node_properties_round_trip_through_json(spark, data_dir, database):
    expected = {}
    for node in database.rows("graph_nodes"):
        key = node.pop("label"), node.pop("id")
        properties = {name: value for name, value in node.items() if value is not None}
        expected[key] = json.loads(json.dumps(properties, default=str))
    documents = values(graph.node_props(spark, data_dir), "label", "id", "props")
    assert {
        (label, node_id): json.loads(props) for label, node_id, props in documents
    } == expected
