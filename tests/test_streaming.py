"""Test that streaming results are independent of input order, batching, restarts and replays."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from placegraph import schemas
from placegraph.plans.festival import FestivalData
from placegraph.plans.streams import STREAMS
from placegraph.sources.batch_log import BatchLog
from placegraph.sources.inputs import InputTables
from placegraph.streaming.graph import GraphLoader
from placegraph.streaming.stations import HourlyAvailability, StationReportingGaps
from tests.support.hostile import generate_fuzzed_tables
from tests.support.tables import (
    create_arrow_table,
    assert_same_rows,
    create_dataframe,
    values,
    write_tables,
)

MIDNIGHT = datetime(2026, 7, 6)


@pytest.fixture(scope="module")
def tables():
    return generate_fuzzed_tables(2)


@pytest.fixture(scope="module")
def festival(spark, tables, tmp_path_factory):
    return FestivalData(spark, write_tables(tmp_path_factory.mktemp("whole"), **tables))


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_match_single_batch_after_crash_recovery(
    spark, festival, tables, tmp_path, name
):
    baseline_job = STREAMS[name](festival, str(tmp_path / "whole"))
    source = baseline_job.source
    baseline_job.catch_up(festival.inputs.stream(source))

    records = random.Random(0).sample(tables[source], len(tables[source]))
    landing_dir = tmp_path / f"{source}.parquet"
    landing_dir.mkdir()
    for part in range(3):
        table = create_arrow_table(schemas.INPUTS[source], records[part::3])
        pq.write_table(table, landing_dir / f"{part}.parquet")
    stream_df = InputTables(spark, str(tmp_path)).stream(source, files_per_batch=1)

    failing_job = STREAMS[name](festival, str(tmp_path / "split"))
    original_apply = failing_job.apply

    def apply_then_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped before the checkpoint recorded the batch")

    failing_job.apply = apply_then_crash
    with pytest.raises(StreamingQueryException, match="stopped before"):
        failing_job.catch_up(stream_df)
    min(
        tmp_path.glob("split/*/changes/version=1/_SUCCESS")
    ).unlink()  # Simulate one interrupted write

    restarted_job = STREAMS[name](festival, str(tmp_path / "split"))
    assert not baseline_job.result().isEmpty()
    assert_same_rows(restarted_job.catch_up(stream_df), baseline_job.result())
    for attribute, log in vars(baseline_job).items():
        if isinstance(log, BatchLog):
            replayed_df = getattr(restarted_job, attribute).read()
            assert not replayed_df.isEmpty()
            assert_same_rows(replayed_df.drop("batch"), log.read().drop("batch"))


def create_polls_df(spark, *records):
    """Create a station polls DataFrame from (station ID, hour polled, hour received) tuples."""
    return create_dataframe(
        spark,
        schemas.INPUTS["station_polls"],
        [
            (
                n,
                station_id,
                1,
                *(MIDNIGHT + timedelta(hours=hour) for hour in hours),
                4,
                1,
            )
            for n, (station_id, *hours) in enumerate(records)
        ],
    )


def test_late_polls_split_and_remove_reporting_gaps(spark, tmp_path):
    job = StationReportingGaps(spark, str(tmp_path))

    def apply_and_get_gaps(batch_id, *polls):
        job.apply(
            create_polls_df(
                spark, *((station_id, hour, 23) for station_id, hour in polls)
            ),
            batch_id,
        )
        gaps = values(job.result(), "station_id", "silent_from", "resumed_at")
        return {
            (station_id, start.hour, end and end.hour)
            for station_id, start, end in gaps
        }

    assert apply_and_get_gaps(0, ("a", 1), ("a", 11), ("b", 8)) == {("a", 1, 11)}
    assert apply_and_get_gaps(1, ("a", 5), ("a", 12)) == {
        ("a", 1, 5),
        ("a", 5, 11),
        ("b", 8, None),
    }
    assert apply_and_get_gaps(2) == {("a", 1, 5), ("a", 5, 11), ("b", 8, None)}
    assert apply_and_get_gaps(3, ("a", 8), ("b", 9)) == {("a", 1, 5)}


def test_only_polls_delayed_over_two_hours_are_logged_as_late(spark, tmp_path):
    job = HourlyAvailability(spark, str(tmp_path))
    job.apply(create_polls_df(spark, ("on time", 1, 3), ("late", 1, 3.01)), 0)
    assert values(job.late_polls.read(), "station_id") == [("late",)]
    assert values(job.result(), "valid_polls", "late_polls", "mean_fill") == [
        (1, 1, 0.25)
    ]


def test_edge_stays_pending_until_both_nodes_exist(spark, tmp_path):
    job = GraphLoader(spark, str(tmp_path))
    batches = [
        ("edges_x.json", '[{"from": "a", "to": "b", "type": "T"}]', ("pending", 1)),
        ("nodes_events.json", '[{"id": "a", "title": "Kept"}]', ("pending", 1)),
        (
            "nodes_events.json",
            '[{"id": "b"}, {"id": "a", "title": null}]',
            ("linked", 1),
        ),
        ("edges_x.json", '[{"from": "a", "to": "b", "type": "T"}]', ("linked", 2)),
    ]
    for batch_id, (file_name, body, expected) in enumerate(batches):
        file_record = (batch_id, 1, MIDNIGHT.date(), file_name, body)
        job.apply(
            create_dataframe(spark, schemas.INPUTS["graph_files"], [file_record]),
            batch_id,
        )
        assert values(job.result(), "status", "times_given") == [expected]
    assert values(job.nodes.read(), "id", "title") == [("a", "Kept"), ("b", None)]
