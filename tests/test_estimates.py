"""Tests for the exact guarantees and error bounds of approximate queries and models."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import product
from operator import itemgetter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from placegraph.domain import CATEGORY_WEIGHTS
from placegraph.models import bike_availability, categories, segments, sellouts
from placegraph.operators import history, stations
from placegraph.plans import predictions, telemetry
from placegraph.sources.inputs import InputTables
from tests.support.brute_force import group_records
from tests.support.tables import (
    assert_same_rows,
    create_dataframe,
    rows,
    sample_dir,
    values,
)

SHOW_TEXT_SCHEMA = {
    "id": "string",
    "record_no": "bigint",
    "category": "string",
    "title": "string",
}


@pytest.fixture(scope="module")
def realistic_dir():
    """Return the realistic sample directory, since accuracy tests need data with learnable signal."""
    return sample_dir("sf0.01")


def test_latency_quantiles_are_within_rank_error_bound(spark, data_dir, database):
    def get_day_and_route(request):
        path = request["path"]
        if path[:8] in ("/events/", "/venues/"):
            path = path[:8] + "*"
        elif path not in ("/", "/health", "/docs", "/events", "/venues"):
            path = "other"
        return request["logged_at"].date(), path

    timed_requests = (
        row for row in database.rows("user_requests") if row["duration_ms"] is not None
    )
    groups = group_records(timed_requests, get_day_and_route)
    result = rows(telemetry.request_latency_quantiles(spark, data_dir))
    assert sorted(values(result, "day", "route")) == sorted(groups)
    for row in result:
        durations = sorted(
            request["duration_ms"] for request in groups[row["day"], row["route"]]
        )
        assert row["requests"] == len(durations)
        for column, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            ranks = (
                n for n, duration in enumerate(durations, 1) if duration == row[column]
            )
            rank_error = min(abs(rank - quantile * len(durations)) for rank in ranks)
            assert rank_error <= 0.002 * len(durations) + 1


def test_classifier_predicts_known_category_for_all_non_training_shows(
    spark, data_dir, database
):
    checked_shows = database.rows("checked_shows")
    latest_valid = (
        row for row in checked_shows if row["is_newest"] and not row["reason"]
    )
    expected, texts = [], {}
    for show_id, records in group_records(latest_valid, itemgetter("id")).items():
        show = min(records, key=itemgetter("record_no"))
        category, texts[show_id] = show["clean"]["category"], (
            show["title"],
            show["description"],
        )
        if category not in CATEGORY_WEIGHTS:
            expected.append((show_id, "unlabelled", category))
        elif show["record_no"] % 5 == 0:
            expected.append((show_id, "held_out", category))
    result = rows(predictions.category_classifier(spark, data_dir))
    assert values(result, "id", "role", "category") == sorted(expected, key=repr)
    assert all(row["predicted"] in CATEGORY_WEIGHTS for row in result)
    assert all(0 <= row["confidence"] <= 1 for row in result)
    for same_text_rows in group_records(result, lambda row: texts[row["id"]]).values():
        assert len(set(values(same_text_rows, "predicted", "confidence"))) == 1


def test_classifier_beats_majority_class_baseline_on_held_out_shows(
    spark, realistic_dir
):
    result_df = predictions.category_classifier(spark, realistic_dir)
    held_out = rows(result_df.filter("role = 'held_out'"))
    baseline_accuracy = max(
        Counter(row["category"] for row in held_out).values()
    ) / len(held_out)
    assert (
        mean(row["predicted"] == row["category"] for row in held_out)
        >= baseline_accuracy + 0.15
    )


def test_classifier_handles_some_or_all_classes_missing_from_training(spark):
    shows = [
        ("a", 1, "Performance", "mime"),
        ("b", 2, "Musique", "piano"),
        ("c", 3, None, "Mime!"),
        ("d", 5, "Danse", "piano"),
    ]
    shows_df = create_dataframe(spark, SHOW_TEXT_SCHEMA, shows).withColumn(
        "description", lit(None).cast("string")
    )
    predicted_df = categories.predict_categories(shows_df)
    assert values(predicted_df, "id", "predicted") == [
        ("c", "Performance"),
        ("d", "Musique"),
    ]
    fallback_df = categories.predict_categories(shows_df.filter("id > 'b'"))
    assert values(fallback_df, "id", "predicted") == [
        ("c", "Théâtre"),
        ("d", "Théâtre"),
    ]


def test_classifier_does_not_truncate_large_vocabulary(spark):
    words = ["".join(letters) for letters in product("abcdefghijk", repeat=5)]
    shows = [
        *((f"common {n}", 1, "Théâtre", " ".join(words)) for n in range(3)),
        ("rare", 2, "Danse", "pirouette"),
        ("asked", 3, None, "pirouette"),
    ]
    shows_df = create_dataframe(spark, SHOW_TEXT_SCHEMA, shows).withColumn(
        "description", lit("")
    )
    assert values(categories.predict_categories(shows_df), "predicted") == [("Danse",)]


def test_forecast_covers_last_day(spark, data_dir, database):
    readings = database.rows("station_readings")
    cutoff = datetime.fromordinal(max(row["polled_at"] for row in readings).toordinal())
    train_by_station = group_records(
        (row for row in readings if row["polled_at"] < cutoff), itemgetter("station_id")
    )
    held_out = [
        row
        for row in readings
        if row["polled_at"] >= cutoff and row["station_id"] in train_by_station
    ]
    baselines = {
        station_id: float(mean(r["available_bikes"] for r in group))
        for station_id, group in train_by_station.items()
    }

    result = rows(predictions.bike_forecast(spark, data_dir))
    key = itemgetter("station_id", "polled_at")
    predicted = {key(row): row.pop("predicted") for row in result}
    assert all(0 <= predicted[key(row)] <= row["bike_stands"] for row in held_out)
    expected = [
        {"station_id": row["station_id"], "polled_at": row["polled_at"]}
        | {"actual": row["available_bikes"], "baseline": baselines[row["station_id"]]}
        for row in held_out
    ]
    assert_same_rows(result, expected)


def test_forecast_beats_station_mean_baseline(spark, realistic_dir):
    result = rows(predictions.bike_forecast(spark, realistic_dir))
    forecast_mae, baseline_mae = (
        mean(abs(row[column] - row["actual"]) for row in result)
        for column in ("predicted", "baseline")
    )
    assert forecast_mae <= 0.5 * baseline_mae


def test_forecast_has_no_data_leakage_from_target_day(spark, small_dir):
    readings_df = stations.deduplicate_valid_polls(
        InputTables(spark, small_dir).read("station_polls")
    )
    is_before_cutoff = col("polled_at") < lit("2026-07-12T00:00:00Z").cast("timestamp")
    masked_df = readings_df.withColumn(
        "available_bikes", is_before_cutoff.cast("int") * col("available_bikes")
    )
    assert_same_rows(
        bike_availability.backtest_last_day(masked_df).drop("actual"),
        bike_availability.backtest_last_day(readings_df).drop("actual"),
    )


def test_sellout_risk_covers_shows_with_seats_at_cutoff(spark, data_dir, database):
    target_date = max(row["snapshot_date"] for row in database.rows("bronze_shows"))
    seats = {
        (row["id"], row["snapshot_date"]): row["seats"]
        for row in database.rows("dated_shows")
        if row["seats"] is not None and row["seats"] >= 0
    }
    expected = [
        {"id": show_id, "seats": remaining_seats}
        | {
            "sold_out": (
                seats[show_id, target_date] == 0
                if (show_id, target_date) in seats
                else None
            )
        }
        for (show_id, day), remaining_seats in seats.items()
        if day == target_date - timedelta(days=3) and remaining_seats > 0
    ]
    result = rows(predictions.sellout_risk(spark, data_dir))
    assert all(0 <= row.pop("risk") <= 1 for row in result)
    assert_same_rows(result, expected)


def test_sellout_risk_meets_auc_and_brier_score_thresholds(spark, realistic_dir):
    result = rows(predictions.sellout_risk(spark, realistic_dir).dropna())
    risk, sold_out = (
        np.array([row[name] for row in result]) for name in ("risk", "sold_out")
    )
    roc_auc = (np.sign(risk[sold_out, None] - risk[~sold_out]).mean() + 1) / 2
    assert roc_auc >= 0.9
    assert np.mean((risk - sold_out) ** 2) <= 0.7 * np.var(sold_out)


def test_sellout_risk_has_no_data_leakage_after_cutoff(spark, small_dir):
    readings_df = history.extract_seat_readings(
        InputTables(spark, small_dir).bronze("shows")
    )
    is_known_at_cutoff = col("snapshot_date") <= "2026-07-07"
    masked_df = readings_df.withColumn(
        "seats", is_known_at_cutoff.cast("int") * col("seats")
    )
    target_date = lit("2026-07-10").cast("date")
    assert_same_rows(
        sellouts.predict_sellout_risk(masked_df, target_date).drop("sold_out"),
        sellouts.predict_sellout_risk(readings_df, target_date).drop("sold_out"),
    )
