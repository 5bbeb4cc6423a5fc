"""Test the walking network and its routes against reference graph algorithms."""

import math
from collections import defaultdict
from itertools import pairwise

import pytest

from placegraph import schemas
from placegraph.operators import streets
from placegraph.plans import places
from tests.support.brute_force import distance_m, shortest_path_costs
from tests.support.tables import assert_same_rows, create_dataframe, rows, values


@pytest.fixture(scope="module")
def junctions(database):
    return {row["junction_id"]: row for row in database.rows("street_junctions")}


@pytest.fixture(scope="module")
def segments(database, junctions):
    def classify_segment(segment):
        endpoints = [
            junctions.get(segment[column])
            for column in ("from_junction", "to_junction")
        ]
        if None in endpoints:
            return "unknown_end"
        for axis, limit in (("lat", 90), ("lon", 180)):
            if not all(
                endpoint[axis] is not None and abs(endpoint[axis]) <= limit
                for endpoint in endpoints
            ):
                return "bad_coordinates"
        if segment["length_m"] is None or not 0 <= segment["length_m"] < math.inf:
            return "bad_length"
        if segment["highway"] == "motorway":
            return "motorway"
        return "loop" if endpoints[0] is endpoints[1] else "walkable"

    segments_by_id = {
        row["segment_id"]: row for row in database.rows("street_segments")
    }
    return [row | {"status": classify_segment(row)} for row in segments_by_id.values()]


@pytest.fixture(scope="module")
def links(segments):
    adjacency = defaultdict(dict)
    for row in segments:
        if row["status"] == "walkable":
            a, b = row["from_junction"], row["to_junction"]
            adjacency[a][b] = adjacency[b][a] = min(
                row["length_m"], adjacency[a].get(b, math.inf)
            )
    return adjacency


def test_street_network_assigns_segment_status_and_component(
    spark, data_dir, segments, links
):
    component_by_junction, sizes, lengths = {}, {}, defaultdict(float)
    for junction in sorted(links):
        if junction not in component_by_junction:
            members = shortest_path_costs(links, [junction])
            component_by_junction |= dict.fromkeys(members, junction)
            sizes[junction] = len(members)
    component_by_segment = {
        row["segment_id"]: component_by_junction[row["from_junction"]]
        for row in segments
        if row["status"] == "walkable"
    }
    for row in segments:
        if row["segment_id"] in component_by_segment:
            lengths[component_by_segment[row["segment_id"]]] += row["length_m"]

    def build_expected_row(segment):
        component_id = component_by_segment.get(segment["segment_id"])
        fields = zip(
            schemas.STREET_COMPONENT,
            (component_id, sizes.get(component_id), lengths.get(component_id)),
        )
        return {
            "segment_id": segment["segment_id"],
            "status": segment["status"],
            **dict(fields),
        }

    assert_same_rows(
        places.street_network(spark, data_dir), list(map(build_expected_row, segments))
    )


def test_routes_match_unbounded_shortest_path_search(
    spark, data_dir, database, junctions, links
):
    def find_nearest_junction(place):
        candidates = [
            n for n in links if abs(junctions[n]["lat"] - place["lat"]) < 0.2
        ] or links
        return min((round(distance_m(place, junctions[n]), 3), n) for n in candidates)

    nearest_junctions = {
        (row["kind"], row["id"]): find_nearest_junction(row)
        for row in database.rows("places")
    }
    routes = rows(places.street_routes(spark, data_dir))
    costs = {}
    key_columns = ("venue_id", "kind", "poi_id")
    assert values(routes, *key_columns) == values(
        database.rows("radius_join"), *key_columns
    )
    assert {row["status"] for row in routes} == {"routed", "disconnected"}
    assert any((row["route_m"] or 0) > 2500 for row in routes)
    for row in routes:
        first_leg_m, start = nearest_junctions["venue", row["venue_id"]]
        last_leg_m, end = nearest_junctions[row["kind"], row["poi_id"]]
        if start not in costs:
            costs[start] = shortest_path_costs(links, [start])
        if (path_length_m := costs[start].get(end)) is None:
            assert (row["status"], row["route_m"], row["route"]) == (
                "disconnected",
                None,
                None,
            )
        else:
            assert row["route_m"] == pytest.approx(
                first_leg_m + path_length_m + last_leg_m, abs=0.002
            )
            assert (row["route"][0], row["route"][-1]) == (start, end)
            assert sum(links[a][b] for a, b in pairwise(row["route"])) == pytest.approx(
                path_length_m
            )


@pytest.mark.parametrize("edges_per_task", [1, 1000])
def test_shortest_routes_can_pass_through_distant_junctions(spark, edges_per_task):
    points = [
        (1, 0.0, 0.0),
        (2, 0.0, 0.002),
        (3, 0.004, 0.001),
        (4, 0.0, -0.002),
        (5, 3.0, 0.0),
    ]
    edges = [
        (1, 3, 460.0),
        (2, 3, 470.0),
        (1, 2, 1500.0),
        (1, 5, 9.0),
        (5, 4, 9.0),
        (1, 4, 99.0),
    ]
    network = streets.StreetNetwork(
        create_dataframe(
            spark, {"junction_id": "bigint", "lat": "double", "lon": "double"}, points
        ),
        create_dataframe(
            spark, schemas.INPUTS["street_segments"], [(0, *edge) for edge in edges]
        ),
    )
    route_requests_df = create_dataframe(
        spark, {"origin": "bigint", "node": "bigint"}, [(2, 1), (1, 4), (1, 1)]
    )
    routes_df = streets.shortest_routes(route_requests_df, network, edges_per_task)
    assert values(routes_df, "path", "cost") == [
        ([1, 5, 4], 18),
        ([1], 0),
        ([2, 3, 1], 930),
    ]
