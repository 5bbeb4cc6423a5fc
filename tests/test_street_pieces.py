"""Test that street components are computed locally and only boundary edges need the global search."""

import random

from placegraph import schemas
from placegraph.operators import networks, streets
from tests.support.tables import create_dataframe, values


def test_global_connected_components_receives_only_boundary_edges(spark, monkeypatch):
    ids = random.Random(1).sample(range(10_000), 600)
    points = [
        {"junction_id": junction_id, "lat": n / 50, "lon": 5.0}
        for n, junction_id in enumerate(ids)
    ]
    segment_rows = [(n, ids[n], ids[n + 1], 2.0) for n in range(599) if n != 249]
    junctions_df = create_dataframe(spark, schemas.INPUTS["street_junctions"], points)
    segments_df = create_dataframe(
        spark, schemas.INPUTS["street_segments"], segment_rows
    )
    edge_counts = []
    original_connected_components = networks.connected_components

    def spy_connected_components(edges_df):
        edge_counts.append(edges_df.count())
        return original_connected_components(edges_df)

    monkeypatch.setattr(networks, "connected_components", spy_connected_components)
    network = streets.build_walking_network(
        streets.validate_segments(segments_df, junctions_df), junctions_df, 100
    )
    south_component = (min(ids[:250]), 250, 498.0)
    north_component = (min(ids[250:]), 350, 698.0)
    actual = values(network.segments, "segment_id", *schemas.STREET_COMPONENT)
    assert sorted(actual) == [
        (n, *(south_component if n < 249 else north_component))
        for n, *_ in segment_rows
    ]
    expected = {
        junction_id: (south_component if n < 250 else north_component)[0]
        for n, junction_id in enumerate(ids)
    }
    assert dict(values(network.junctions, "junction_id", "component_id")) == expected
    assert 0 < sum(edge_counts) < len(segment_rows) / 4
