import math
from datetime import date

from placegraph import schemas
from placegraph.operators.recommendations import recommend_shows
from tests.support.tables import create_dataframe, values

VISITOR_SCHEMA = {
    "visitor_id": "string",
    "town_id": "bigint",
    "tastes": "array<string>",
    "budget": "int",
    "travel_mode": "string",
    "step_free": "boolean",
}


def test_recommendations_respect_preferences_budget_and_mobility(spark):
    def make_place(place_id, metres_north, **overrides):
        return {
            "id": place_id,
            "town_id": 1,
            "lat": metres_north / 111_195,
            "lon": 0.0,
        } | overrides

    def make_show(show_id, venue_id, category, price, **overrides):
        defaults = {
            "date_start": date(2026, 7, 9),
            "remaining_seats": 5,
            "pmr_accessible": True,
        }
        fields = {
            "id": show_id,
            "venue_id": venue_id,
            "category": category,
            "price_min": price,
        }
        return defaults | fields | overrides

    records_by_table = {
        "venues": [
            make_place("level", 0, pmr_accessible=True),
            make_place("stairs", 300),
        ],
        "parkings": [
            make_place("near", 290, pmr_spots=0),
            make_place("wide", -400, pmr_spots=2),
        ],
        "bike_stations": [],
        "bus_stops": [make_place("stop", -450, pmr_accessible=False)],
        "shows": [
            make_show("ballet", "level", "Danse", 10.0),
            make_show("tango", "stairs", "Danse", 10.5),
            make_show("jazz", "level", "Musique", 0.0),
            make_show("balcony", "level", "Musique", 1.0, pmr_accessible=None),
            make_show("full", "level", "Danse", 1.0, remaining_seats=0),
            make_show("over", "level", "Danse", 1.0, date_start=date(2026, 6, 1)),
        ],
    }
    # Synthetic visitor profiles.
    visitors = [
        ("rich", 1, ["Danse", "Musique", "Danse"], 50, "car", None),
        ("thrifty", 1, ["Danse"], 10, "bus", False),
        ("wheels", 1, ["Musique", "Danse"], 50, "car", True),
        ("no station", 1, ["Danse"], 50, "bike", False),
        ("no ramp", 1, ["Danse"], 50, "bus", True),
        ("no taste", 1, None, 50, "car", False),
        ("elsewhere", 2, ["Danse"], 50, "car", False),
    ]
    tables = {
        name: create_dataframe(spark, schemas.SILVER[name], records)
        for name, records in records_by_table.items()
    }
    result_df = recommend_shows(
        create_dataframe(spark, VISITOR_SCHEMA, visitors), tables
    )
    assert values(
        result_df, "visitor_id", "rank", "show_id", "arrival_id", "walk_minutes"
    ) == [
        ("rich", 1, "tango", "near", 1),
        ("rich", 2, "ballet", "near", 4),
        ("rich", 3, "jazz", "near", 4),
        ("thrifty", 1, "ballet", "stop", 6),
        ("wheels", 1, "jazz", "wide", 5),
        ("wheels", 2, "ballet", "wide", 5),
    ]
