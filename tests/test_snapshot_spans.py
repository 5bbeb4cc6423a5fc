"""Test snapshot selection using a reusable date range computed in one pass over the history."""

from datetime import date, datetime

import pytest

from placegraph import schemas
from placegraph.jobs import ingest, run
from placegraph.operators import snapshots
from placegraph.sources.inputs import InputTables
from placegraph.sources.lake import Lake
from tests.support.tables import create_dataframe, values, write_tables

HISTORY_SCHEMA = {"town_id": "bigint", "snapshot_date": "date", "id": "string"}
FIRST, LAST = date(2026, 7, 1), date(2026, 7, 2)
EDGE_CASE_ROWS = [
    (1, FIRST, "a"),
    (1, LAST, "b"),
    (1, LAST, "b"),
    (1, LAST, None),
    (1, None, "c"),
    (2, FIRST, "d"),
    (3, None, "e"),
    (None, LAST, "f"),
]


@pytest.mark.parametrize("history", [EDGE_CASE_ROWS, []])
@pytest.mark.parametrize("choose", [snapshots.newest, snapshots.oldest])
def test_precomputed_snapshot_range_selects_same_rows(spark, choose, history):
    bronze_df = create_dataframe(spark, HISTORY_SCHEMA, history)
    selected_df = choose(bronze_df, snapshots.compute_snapshot_range(bronze_df))
    assert values(selected_df, *HISTORY_SCHEMA) == values(
        choose(bronze_df), *HISTORY_SCHEMA
    )


def test_fallback_counts_duplicate_rows_and_ignores_null_keys(spark, tmp_path):
    noon = datetime(2026, 7, 11, 12)
    body = '{"features": [{}]}'
    runs = [(town_id, noon, 503) for town_id in (1, 2, 3, 4, None)]
    runs += [
        (5, noon, 200),
        (6, None, 200),
        (1, None, 503),
        (None, noon.replace(hour=13), 200),
    ]
    payloads = [
        dict(
            zip(
                schemas.INPUTS["feed_payloads"],
                (n, town_id, "parkings", run_at, 1, status, body),
            )
        )
        for n, (town_id, run_at, status) in enumerate(runs)
    ]
    bronze_rows = [
        dict(zip(HISTORY_SCHEMA, row), record_no=n)
        for n, row in enumerate(EDGE_CASE_ROWS)
    ]
    input_dir = write_tables(
        tmp_path / "inputs", feed_payloads=payloads, bronze_parkings=bronze_rows
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    log_df = ingest.ingest(InputTables(spark, input_dir), lake, ["parkings"])
    assert log_df.count() == len(runs)
    ingested = values(
        log_df.filter("origin IS NOT NULL"), "town_id", "origin", "row_count"
    )
    assert ingested == [(1, "fallback", 3), (2, "fallback", 1), (5, "live", 1)]
    assert values(lake.bronze("parkings").read(), "town_id") == [
        (1,),
        (1,),
        (1,),
        (2,),
        (5,),
    ]
