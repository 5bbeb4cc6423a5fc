"""Tests for batch job reruns, recovery after interruption, and missing input."""

import json
import re
from collections import Counter
from datetime import date, datetime
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count_distinct, date_add, lit

from placegraph import cli, schemas
from placegraph.domain import NODE_SETS
from placegraph.jobs import graph_import, ingest, load, maintenance, replay, transform
from placegraph.operators import snapshots
from placegraph.operators.proximity import PAIR_KEY
from placegraph.plans.festival import FestivalData
from placegraph.plans.graph import graph_folder_import
from placegraph.session import overridden
from placegraph.sources.inputs import InputTables
from placegraph.sources.lake import Lake
from tests.support.session import executed_plan
from tests.support.tables import (
    DuckDBDatabase,
    assert_same_rows,
    rows,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return InputTables(spark, small_dir)


@pytest.fixture(scope="module")
def expected(small_dir):
    return DuckDBDatabase(small_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def test_ingest_is_idempotent_and_reports_fallbacks_and_rejections(
    spark, lake, tmp_path
):
    def make_payload(payload_id, town_id, hour, status, body):
        run_at = datetime(2026, 7, 11, hour)
        row = (payload_id, town_id, "bike_stations", run_at, 1, status, body)
        return dict(zip(schemas.INPUTS["feed_payloads"], row))

    existing_row = {
        "record_no": 1,
        "town_id": 2,
        "snapshot_date": date(2026, 7, 1),
        "capacity": "n/a",
    }
    input_dir = write_tables(
        tmp_path / "inputs",
        towns=[],
        bronze_bike_stations=[existing_row],
        feed_payloads=[
            make_payload(1, 1, 6, 200, '[{"bike_stands": 9}]'),
            make_payload(2, 1, 7, 200, "[]"),
            make_payload(3, 1, 8, 200, "<html>"),
            make_payload(4, 2, 6, 200, "[{}, {}]"),
            make_payload(5, 2, 7, 503, None),
        ],
    )
    input_tables = InputTables(spark, input_dir)
    for _ in range(2):
        assert ingest.ingest(
            input_tables, lake, ["bike_stations"], since=date(2026, 7, 12)
        ).isEmpty()
        log_df = ingest.ingest(
            input_tables, lake, ["bike_stations"], since=date(2026, 7, 11)
        )
        assert values(log_df, "town_id", "reason", "origin", "written") == [
            (1, "empty", None, False),
            (1, "unparsable", None, False),
            (1, None, "live", True),
            (2, "http_error", "fallback", True),
            (2, None, "live", False),
        ]
        bronze_df = lake.bronze("bike_stations").read()
        assert values(bronze_df, "town_id", "capacity") == [(1, "9"), (2, "n/a")]


def test_out_of_order_incremental_replay_matches_full_replay(
    spark, inputs, expected, tmp_path
):
    bronze_df = inputs.bronze("shows")
    collection = replay.DatedCollection(spark, str(tmp_path), "shows")
    is_late = "pmod(xxhash64(record_no), 2) = 0"
    for batch_df in (bronze_df.filter(f"NOT {is_late}"), bronze_df.filter(is_late)):
        replay.replay_snapshots(batch_df, collection)
    assert_same_rows(collection.documents.read(), expected.table("upsert_replace"))

    (
        tmp_path / "shows/sightings/changes/version=1/_SUCCESS"
    ).unlink()  # Simulate an interrupted write
    replay.replay_snapshots(bronze_df, collection)
    assert_same_rows(collection.documents.read(), expected.table("upsert_replace"))
    version = collection.documents.version()
    replay.replay_snapshots(bronze_df, collection)
    assert collection.documents.version() == version


def test_late_arriving_graph_files_are_imported(spark, inputs, expected, tmp_path):
    files_df = inputs.read("graph_files")
    store = graph_import.GraphStore(spark, str(tmp_path))
    initial_df = files_df.filter("pmod(xxhash64(file_id), 2) = 0")
    counts = [
        graph_import.import_files(df, store) for df in (initial_df, files_df, files_df)
    ]
    assert counts == [initial_df.count(), files_df.count() - initial_df.count(), 0]
    assert_same_rows(store.typed_nodes(), expected.table("merge_nodes"))
    assert_same_rows(store.edges(), expected.table("merge_edges"))

    null_id_rows = [row for row in expected.rows("exported_nodes") if row["id"] is None]
    skipped_df = store.skipped.read().filter("problem = 'no_id'")
    assert values(skipped_df, "file_id", "position") == values(
        null_id_rows, "file_id", "position"
    )


def test_folder_import_keeps_latest_non_null_value_per_property(
    spark, data_dir, database
):
    files_by_id = {row["file_id"]: row for row in database.rows("graph_files")}
    labels = {node_set.stem: node_set.label for node_set in NODE_SETS}
    nodes = {}
    sort_key = itemgetter("export_date", "file_id", "position")
    for row in sorted(database.rows("exported_nodes"), key=sort_key):
        file = files_by_id[row["file_id"]]
        stem = file["file_name"].removeprefix("nodes_").removesuffix(".json")
        record = json.loads(file["body"])[row["position"] - 1] | {
            "id": None,
            "label": None,
        }
        updates = {name: value for name, value in record.items() if value is not None}
        if row["id"] is not None:
            nodes.setdefault((labels.get(stem, stem.title()), row["id"]), {}).update(
                updates
            )
    edges = database.rows("merge_edges")
    out_degrees, in_degrees = (
        Counter(edge[column] for edge in edges) for column in ("from_id", "to_id")
    )

    result = graph_folder_import(spark, data_dir).collect()
    assert len(result) == len(nodes)
    for label, node_id, properties, names, *degrees in result:
        assert (json.loads(properties), names) == (
            nodes[label, node_id],
            sorted(nodes[label, node_id]),
        )
        assert degrees == [out_degrees[node_id], in_degrees[node_id]]


def test_cli_imports_manually_created_export_folder(spark, tmp_path):
    exports = [
        (
            "2025-07-02/nodes_taxi ranks.json",
            '[{"id":"a","x":1,"x":{"k":[1]},"lat":"?","X":0}]',
        ),
        (
            "2025-07-01/7/nodes_taxi ranks.json",
            '[{"id":"a","x":2,"lat":1.5,"q\\"":false}]',
        ),
    ]
    path_args = ["--exports", f"{tmp_path}/in", "--store", f"{tmp_path}/store"]
    for name, body in exports:
        (tmp_path / "in" / name).parent.mkdir(parents=True)
        (tmp_path / "in" / name).write_text(body)
        assert cli.main(["import-graph", *path_args]) == 0
    store = graph_import.GraphStore(spark, f"{tmp_path}/store")
    [node] = store.nodes().collect()
    assert json.loads(node.properties) == {
        "X": 0,
        "lat": "?",
        'q"': False,
        "x": {"k": [1]},
    }
    assert values(store.typed_nodes(), "label", "lat") == [("Taxi Ranks", 1.5)]


def test_latest_snapshot_read_uses_partition_pruning(spark, tmp_path):
    snapshot_date = date_add(lit(date(2026, 7, 1)), (col("id") / 2).cast("int"))
    history_df = (
        spark.range(19)
        .select(col("id") % 2, snapshot_date)
        .toDF(*snapshots.SNAPSHOT_KEY)
    )
    history_df.write.parquet(str(tmp_path / "bronze"), partitionBy="snapshot_date")
    latest_df = snapshots.newest(spark.read.parquet(str(tmp_path / "bronze")))
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert re.search(
            r"PartitionFilters: \[[^]]*2026-07-09,2026-07-10", executed_plan(latest_df)
        )
    assert values(latest_df, "snapshot_date") == [
        (date(2026, 7, 10),),
        (date(2026, 7, 9),),
    ]


def test_cli_passes_settings_only_to_queries_that_accept_them(spark, inputs, tmp_path):
    options = [
        "--inputs",
        inputs.root,
        "--output",
        f"{tmp_path}/out",
        "--m-per-minute",
        "10",
    ]
    assert cli.main(["query", "request_count", *options]) == 1
    assert cli.main(["query", "radius_join", *options, "--radius-m", "90"]) == 0
    pairs = spark.read.parquet(f"{tmp_path}/out").collect()
    assert pairs and all(
        9 >= pair.walk_minutes == pair.distance_m / 10 for pair in pairs
    )


def test_single_date_backfill_preserves_other_partitions(inputs, lake, expected):
    maintenance.build_venue_history(inputs, lake)
    total_count = maintenance.backfill_enriched_shows(inputs, lake)
    assert (
        0
        < maintenance.backfill_enriched_shows(inputs, lake, [date(2026, 7, 3)])
        < total_count
    )
    backfilled_df = lake.read_gold_dates("shows_enriched_by_date")
    assert_same_rows(backfilled_df, expected.table("shows_enriched_backfill"))


def test_incremental_pair_refresh_matches_full_rebuild(
    spark, small_dir, expected, tmp_path
):
    previous_places = FestivalData(spark, small_dir, snapshots.oldest).places()
    table = maintenance.pair_table(spark, str(tmp_path))
    maintenance.rebuild_pairs(table, previous_places)
    changes_df = maintenance.refresh_pairs(
        table, previous_places, FestivalData(spark, small_dir).places()
    )
    assert changes_df.agg(count_distinct("change")).first()[0] == 2
    assert values(table.read(), *PAIR_KEY) == values(
        expected.rows("radius_join"), *PAIR_KEY
    )


def test_cli_runs_selected_phases_in_pipeline_order(inputs, lake, capsys):
    path_args = ["--inputs", inputs.root, "--lake", lake.root]
    options = ["--phases", "load", "transform", "clean", "--dry-run", "--radius-m", "5"]
    assert cli.main(["run", *path_args, *options]) == 0
    reported_phases = [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert reported_phases == ["clean", "transform", "load"]
    assert sorted(path.name for path in Path(lake.root).iterdir()) == ["gold", "silver"]
    assert lake.read_graph("edges_venue_near_bus").count() < 10


@pytest.mark.parametrize(
    "options, message",
    [
        (["--on-failure", "error"], "fallback is off"),
        (["--phases", "load"], "clean phase first"),
    ],
)
def test_cli_aborts_on_phase_failure(spark, data_dir, lake, caplog, options, message):
    assert cli.main(["run", "--inputs", data_dir, "--lake", lake.root, *options]) == 1
    assert message in caplog.text
    assert not Path(lake.root).exists()
