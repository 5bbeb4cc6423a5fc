import math
from datetime import date

import pytest

from placegraph import schemas
from placegraph.operators import cleaning, snapshots
from tests.support.tables import create_dataframe, values

TOWN = (1, "Ville", "01000", "Pedal", 10.0, 11.0, 20.0, 21.0)
VALID_RECORD = {
    "town_id": 1,
    "snapshot_date": date(2026, 7, 1),
    "id": "a",
    "name": "Place",
    "lat": 10.5,
    "lon": 20.5,
    "title": "Show",
    "venue_id": "v",
    "date_start": "2026-07-05",
}


@pytest.fixture
def towns(spark):
    return create_dataframe(spark, schemas.INPUTS["towns"], [TOWN])


def bronze(spark, dataset, *overrides):
    records = [
        VALID_RECORD | {"record_no": n} | override
        for n, override in enumerate(overrides, 1)
    ]
    return create_dataframe(spark, schemas.INPUTS[f"bronze_{dataset}"], records)


def test_deduplication_keeps_first_valid_record(spark):
    raw_df = bronze(
        spark, "shows", {"title": " "}, {"title": " First "}, {"title": "Second"}
    )
    assert values(cleaning.clean(raw_df, "shows"), "title") == [("First",)]
    rejected = values(
        cleaning.get_rejected_records(raw_df, "shows"),
        "record_no",
        "reason",
        "kept_record_no",
    )
    assert rejected == [(1, "blank_name", None), (3, "duplicate", 2)]


def test_ids_match_exactly_and_allow_empty_strings(spark):
    raw_df = bronze(
        spark, "shows", *({"id": show_id} for show_id in ("a", "A", "a ", "", None))
    )
    assert {
        show_id for (show_id,) in values(cleaning.clean(raw_df, "shows"), "id")
    } == {"a", "A", "a ", ""}


def test_prices_and_seats_default_to_zero_but_duration_stays_null(spark):
    clean_df = cleaning.clean(bronze(spark, "shows", {"price_max": "NaN"}), "shows")
    columns = ("price_min", "price_max", "remaining_seats", "duration_minutes")
    assert values(clean_df, *columns) == [(0.0, 0.0, 0, None)]


def test_rejects_places_outside_town_bounding_box(spark, towns):
    corner = {"lat": 10.0, "lon": 21.0}
    invalid = ({"lat": 11.000001}, {"lon": math.nan}, {"town_id": 2}, {"lat": None})
    rejected_df = cleaning.get_rejected_records(
        bronze(spark, "bus_stops", corner, *invalid), "bus_stops", towns
    )
    reasons = dict(values(rejected_df, "record_no", "reason"))
    assert reasons == {
        2: "outside_box",
        3: "outside_box",
        4: "outside_box",
        5: "no_coordinates",
    }


def test_city_and_postal_code_default_to_town_only_when_null(spark, towns):
    raw_df = bronze(spark, "venues", {"city": ""}, {"id": "b", "postal_code": ""})
    clean_df = cleaning.clean(raw_df, "venues", towns)
    assert values(clean_df, "id", "city", "postal_code") == [
        ("a", "", "01000"),
        ("b", "Ville", ""),
    ]


def test_parking_rate_uses_first_non_null_field(spark, towns):
    both_rates = {"id": "b", "hourly_rate": "free", "hourly_rate_eur": "2"}
    raw_df = bronze(spark, "parkings", {"hourly_rate_eur": "1.5"}, both_rates)
    clean_df = cleaning.clean(raw_df, "parkings", towns)
    assert values(clean_df, "id", "hourly_rate") == [("a", 1.5), ("b", 0.0)]


def test_docks_are_derived_only_when_missing(spark, towns):
    counts = {"capacity": "18", "available_bikes": "4"}
    raw_df = bronze(
        spark,
        "bike_stations",
        counts,
        counts | {"id": "b", "available_docks": "n/a"},
        counts | {"id": "c", "capacity": "-2147483648"},
    )
    docks = values(
        cleaning.clean(raw_df, "bike_stations", towns), "id", "available_docks"
    )
    assert docks == [("a", 14), ("b", None), ("c", None)]


def test_selects_latest_snapshot_per_town(spark):
    later_record = {"id": "b", "snapshot_date": date(2026, 7, 3)}
    raw_df = bronze(spark, "shows", {}, later_record, {"id": "c", "town_id": 2})
    assert values(snapshots.newest(raw_df), "id") == [("b",), ("c",)]
