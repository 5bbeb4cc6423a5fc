"""Test that snapping a place to a nearby junction avoids the unbounded nearest-neighbour search."""

from placegraph import schemas
from placegraph.operators import nearest, streets
from tests.support.tables import create_dataframe, values

POINT_SCHEMA = {"lat": "double", "lon": "double"}
POI_SCHEMA = {"kind": "string", "poi_id": "string", **POINT_SCHEMA}


def test_unbounded_search_runs_only_for_places_far_from_streets(spark, monkeypatch):
    points = [(1, 1, 0.0, 0.0), (2, 1, 0.0, 0.001), (3, 1, 0.0, 0.001)]
    network = streets.StreetNetwork(
        create_dataframe(
            spark,
            {"junction_id": "bigint", "component_id": "bigint", **POINT_SCHEMA},
            points,
        ),
        create_dataframe(
            spark, schemas.INPUTS["street_segments"], [(1, 1, 3, 90.0), (2, 3, 2, 0.0)]
        ),
    )
    venues_df = create_dataframe(
        spark, {"id": "string", **POINT_SCHEMA}, [("v", 0.0001, 0.0)]
    )
    pois_df = create_dataframe(
        spark, POI_SCHEMA, [("stop", "close", 0.0, 0.0011), ("stop", "far", 0.0, 0.004)]
    )
    searched_longitudes = []

    def spy_nearest_per_kind(origins_df, targets_df, count):
        searched_longitudes.extend(values(origins_df, "lon"))
        return nearest.nearest_per_kind(origins_df, targets_df, count)

    monkeypatch.setattr(streets, "nearest_per_kind", spy_nearest_per_kind)
    routes_df = streets.route_pairs(venues_df, pois_df, network)
    assert values(routes_df, "poi_id", "route") == [
        ("close", [1, 3, 2]),
        ("far", [1, 3, 2]),
    ]
    assert searched_longitudes == [(0.004,)]
