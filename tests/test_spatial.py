"""Test grid-based spatial joins against brute-force results, focusing on grid edge cases."""

import random

import pytest

from placegraph.operators.clusters import chained_clusters
from placegraph.operators.nearest import nearest_per_kind
from placegraph.operators.spatial import radius_join, bounding_box_join
from tests.support.brute_force import (
    distance_m,
    group_records,
    shortest_path_costs,
    build_undirected_adjacency,
)
from tests.support.session import executed_plan
from tests.support.tables import create_dataframe, rows, values

VENUE_SCHEMA = {"venue_id": "string", "lat": "double", "lon": "double"}
POI_SCHEMA = {"kind": "string", "poi_id": "string", "lat": "double", "lon": "double"}

# Both poles, the antimeridian, the intersection of the equator and prime meridian, and a typical location.
CENTRES = ((90, 0), (-90, 0), (-17, 180), (0, 0), (44, 5))


def generate_random_points(seed, count, centres=CENTRES, spread=0.01):
    rng = random.Random(seed)
    points = []
    for n in range(count):
        lat, lon = rng.choice(centres)
        lon += rng.uniform(-180, 180) if abs(lat) == 90 else rng.gauss(0, spread)
        lat = max(-90.0, min(90.0, lat + rng.gauss(0, spread)))
        attributes = {
            "venue_id": f"v{n}",
            "poi_id": f"p{seed}_{n}",
            "kind": rng.choice("ab"),
        }
        points.append(attributes | {"lat": lat, "lon": (lon + 180) % 360 - 180})
    return points


@pytest.mark.parametrize("radius_m", [5, 500, 100_000, 21_000_000])
@pytest.mark.parametrize("per_slice", [3, 1000])
def test_radius_join_finds_each_pair_once(spark, radius_m, per_slice):
    venues = generate_random_points(1, 100)
    pois = generate_random_points(2, 150)
    origins_df = create_dataframe(spark, VENUE_SCHEMA, venues)
    targets_df = create_dataframe(spark, POI_SCHEMA, pois)
    pairs_df = radius_join(origins_df, targets_df, radius_m, per_slice)
    expected = [
        (v["venue_id"], p["poi_id"])
        for v in venues
        for p in pois
        if distance_m(v, p) <= radius_m
    ]
    assert values(pairs_df, "venue_id", "poi_id") == sorted(expected, key=repr)


def test_zero_radius_matches_identical_points_and_skips_missing_coordinates(spark):
    venues_df = create_dataframe(
        spark,
        VENUE_SCHEMA,
        [("v", 1.0, 2.0), ("w", None, 2.0), ("x", float("nan"), 2.0)],
    )
    pois_df = create_dataframe(
        spark, POI_SCHEMA, [("a", "p", 1.0, 2.0), ("a", "q", 1.0, 2.00001), ("a", "r")]
    )
    pairs_df = radius_join(venues_df, pois_df, 0)
    assert values(pairs_df, "venue_id", "poi_id", "distance_m") == [("v", "p", 0.0)]
    plan = executed_plan(pairs_df)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    with pytest.raises(ValueError, match="negative"):
        radius_join(venues_df, pois_df, -1)


@pytest.mark.parametrize("crowd", [0, 1200])
def test_nearest_per_kind_matches_brute_force(spark, crowd):
    venues = generate_random_points(3, 60) + [
        {"venue_id": "antipode", "lat": -44.0, "lon": -175.0}
    ]
    pois = generate_random_points(4, 40, CENTRES[2:]) + generate_random_points(
        5, 30, spread=20
    )
    pois += generate_random_points(6, crowd, CENTRES[4:], spread=0.0005)
    pois += [
        {"kind": "stacked", "poi_id": f"s{n}", "lat": 44.0, "lon": 5.0}
        for n in range(12)
    ]
    pois += [
        {"kind": "scarce", "poi_id": f"r{n}", "lat": n * 50.0, "lon": 9.0}
        for n in range(2)
    ]

    expected = []
    for venue in venues:
        for kind in {poi["kind"] for poi in pois}:
            candidates = (poi for poi in pois if poi["kind"] == kind)
            by_distance = sorted(
                (round(distance_m(venue, poi), 3), poi["poi_id"]) for poi in candidates
            )
            ranked = enumerate((poi_id for _, poi_id in by_distance[:3]), 1)
            expected += [
                (venue["venue_id"], kind, rank, poi_id) for rank, poi_id in ranked
            ]
    nearest_df = nearest_per_kind(
        create_dataframe(spark, VENUE_SCHEMA, venues),
        create_dataframe(spark, POI_SCHEMA, pois),
    )
    assert values(nearest_df, "venue_id", "kind", "rank", "poi_id") == sorted(
        expected, key=repr
    )


def test_bounding_box_join_handles_mixed_box_sizes(spark):
    bounds_schema = dict.fromkeys(
        ("lat_min", "lat_max", "lon_min", "lon_max"), "double"
    )
    boxes = [
        ("world", -90.0, 90.0, -180.0, 180.0),
        ("town", -0.02, 0.02, -0.02, 0.02),
        ("dot", 0.02, 0.02, 0.02, 0.02),
        ("inside out", 60.0, -60.0, 60.0, -60.0),
    ]
    points_df = create_dataframe(
        spark,
        VENUE_SCHEMA,
        [("corner", 0.02, 0.02), ("far", 50.0, 9.0), ("lost", None, 0.0)],
    )
    joined_df = bounding_box_join(
        points_df, create_dataframe(spark, {"box": "string"} | bounds_schema, boxes)
    )
    assert values(joined_df, "venue_id", "box") == [
        ("corner", "dot"),
        ("corner", "town"),
        ("corner", "world"),
        ("far", "world"),
    ]


def test_clusters_match_brute_force_connected_components(spark):
    rng = random.Random(5)
    spreads = [0.0005] * 150 + [0.04] * 250
    points = [
        (n, rng.uniform(-s, s), rng.uniform(-s, s)) for n, s in enumerate(spreads)
    ]
    points_df = create_dataframe(
        spark, {"id": "int", "lat": "double", "lon": "double"}, points
    )
    clustered_points = rows(chained_clusters(points_df, 500))
    nearby_pairs = (
        (a, b)
        for a in clustered_points
        for b in clustered_points
        if distance_m(a, b) <= 500
    )
    adjacency = build_undirected_adjacency(
        (a["id"], b["id"], 1) for a, b in nearby_pairs
    )
    clusters = group_records(
        clustered_points, lambda point: point["component"]
    ).values()
    assert len(clusters) > 10
    for members in clusters:
        assert {point["id"] for point in members} == shortest_path_costs(
            adjacency, [members[0]["id"]]
        ).keys()
