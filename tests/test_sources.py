"""Test round trips through every format and recovery from interrupted writes."""

import csv
import json
import math
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from placegraph import workspace
from placegraph.errors import PlacegraphError
from placegraph.session import overridden
from placegraph.sources import exports
from placegraph.sources.batch_log import BatchLog
from placegraph.sources.keyed_table import KeyedTable
from placegraph.sources.lake import Lake
from tests.support.tables import assert_same_rows, create_dataframe, values

FIRST, SECOND = date(2026, 7, 1), date(2026, 7, 2)
EDGE_CASE_TEXTS = (
    None,
    "",
    " a ",
    'b,"c"',
    "d\r\ne\rf\n",
    "\\",
    "\\N",
    "#",
    "null",
    "\ufeffé🎭\t",
)
ID_VALUE_SCHEMA = {"id": "string", "value": "int"}


@pytest.mark.parametrize("file_format", exports.FORMATS)
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    schema = {
        "name": "string",
        "lines": "array<string>",
        "lat": "double",
        "day": "date",
    }
    records = [(text, [text], 0.1 + 0.2, FIRST) for text in EDGE_CASE_TEXTS]
    df = create_dataframe(spark, schema, [*records, (None, [], math.nan), ()])
    exports.write_export(df, schema, str(tmp_path / "out"), file_format)
    assert_same_rows(
        exports.read_export(spark, schema, str(tmp_path / "out"), file_format), df
    )


def test_csv_export_is_compatible_with_standard_reader(spark, tmp_path):
    schema = {"name": "string", "lines": "array<string>"}
    df = create_dataframe(spark, schema, [('a,"b"\nc', ["é"])]).coalesce(1)
    exports.write_export(df, schema, str(tmp_path / "out"), "csv")
    with next(tmp_path.glob("out/*.csv")).open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["name", "lines"], ['a,"b"\nc', '["é"]']]


def test_bronze_rerun_overwrites_only_matching_town_and_date(spark, tmp_path):
    bronze = Lake(spark, str(tmp_path)).bronze("venues")

    def write_records(*records):
        df = create_dataframe(
            spark,
            bronze.schema,
            [(town_id, day, 1, name) for town_id, day, name in records],
        )
        bronze.write(df, df)

    def read_ids():
        return "".join(name for (name,) in values(bronze.read(), "id"))

    assert bronze.is_empty() and read_ids() == ""
    write_records((1, FIRST, "a"), (1, SECOND, "b"), (1, SECOND, "c"), (2, SECOND, "d"))
    write_records((1, SECOND, "e"))
    assert read_ids() == "ade"

    (
        tmp_path / "bronze/venues/version=2/_SUCCESS"
    ).unlink()  # Simulate an interrupted write
    assert read_ids() == "abcd"
    write_records((2, FIRST, "f"))
    assert read_ids() == "abcdf"
    assert_same_rows(
        bronze.index(), bronze.read().select("town_id", "snapshot_date").distinct()
    )
    first_day_df = bronze.read(bronze.index().filter(col("snapshot_date") == FIRST))
    assert values(first_day_df, "id") == [("a",), ("f",)]


def test_keyed_table_applies_changes_in_order_and_compacts_them(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"], max_pending_changes=2
    )
    steps = [
        ([("a", 1), ("b", 1)], {"a": 1, "b": 1}),
        ([("a", None), ("c", 2)], {"a": None, "b": 1, "c": 2}),
        ([("b", 0, True), ("c", 3)], {"a": None, "c": 3}),
        ([("b", 4), ("z", 0, True)], {"a": None, "b": 4, "c": 3}),
        ([], {"a": None, "b": 4, "c": 3}),
    ]
    for changes, expected in steps:
        table.upsert(
            create_dataframe(spark, ID_VALUE_SCHEMA | {"deleted": "boolean"}, changes)
        )
        assert values(table.read(), *ID_VALUE_SCHEMA) == list(expected.items())
    assert dict(values(table.read(before=2), *ID_VALUE_SCHEMA)) == steps[1][1]
    assert sorted(path.name for path in tmp_path.glob("full/*")) == [
        "version=0",
        "version=3",
    ]


def test_keyed_table_ignores_duplicate_and_uncommitted_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"])
    table.replace(create_dataframe(spark, ID_VALUE_SCHEMA, [("a", 1)]), 7)
    table.replace(create_dataframe(spark, ID_VALUE_SCHEMA, [("a", 2)]), 7)
    table.upsert(create_dataframe(spark, ID_VALUE_SCHEMA, [("a", 3)]), 8)
    (tmp_path / "changes/version=8/_SUCCESS").unlink()
    assert (table.version(), values(table.read(), *ID_VALUE_SCHEMA)) == (7, [("a", 1)])
    table.upsert(create_dataframe(spark, ID_VALUE_SCHEMA, [("b", 4)]), 8)
    assert values(table.read(), *ID_VALUE_SCHEMA) == [("a", 1), ("b", 4)]


def test_retry_preserves_files_from_interrupted_write(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    table = KeyedTable(spark, f"{tmp_path}/keyed", ID_VALUE_SCHEMA, ["id"])
    bronze = lake.bronze("venues")

    def write_outputs(town_id):
        pairs_df = create_dataframe(spark, ID_VALUE_SCHEMA, [("a", town_id)])
        bronze_df = create_dataframe(spark, bronze.schema, [(town_id, FIRST)])
        lake.write_report("pairs", pairs_df)
        table.replace(pairs_df)
        bronze.write(bronze_df, bronze_df)

    write_outputs(1)
    for version_dir in (
        "reports/pairs/version=1",
        "keyed/full/version=0",
        "bronze/venues/version=1",
    ):
        (tmp_path / version_dir / "_SUCCESS").unlink()  # Simulate an interrupted write
    uncommitted_files = set(tmp_path.rglob("part-*"))
    write_outputs(2)
    assert uncommitted_files < set(tmp_path.rglob("part-*"))
    assert (
        values(lake.read_report("pairs"), "value")
        == values(table.read(), "value")
        == [(2,)]
    )
    assert (
        values(bronze.read(), "town_id") == values(bronze.index(), "town_id") == [(2,)]
    )


def test_writes_commit_when_success_markers_are_disabled(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ID_VALUE_SCHEMA, ["id"])
    with overridden(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        table.replace(create_dataframe(spark, ID_VALUE_SCHEMA, [("a", 1)]))
        spark.range(1).write.parquet(str(tmp_path / "plain"))
    assert not (tmp_path / "plain/_SUCCESS").exists()
    assert values(table.read(), *ID_VALUE_SCHEMA) == [("a", 1)]


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), ID_VALUE_SCHEMA)
    for record_id, day, batch_id in (
        ("a", FIRST, 0),
        ("b", SECOND, 1),
        ("b", SECOND, 1),
    ):
        log.append(
            create_dataframe(spark, ID_VALUE_SCHEMA, [(record_id, 1)]),
            lit(day),
            batch_id,
        )
    assert values(log.read(), "id", "batch") == [("a", 0), ("b", 1)]
    assert values(log.read([FIRST]), "id") == [("a",)]


def test_staging_uses_session_checkpoint_dir(spark):
    staged_df, odd_count = workspace.stage_with_count(
        spark.range(5), col("id") % 2 == 1
    )
    assert odd_count == 2
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in staged_df.inputFiles()
    )


def test_rolling_stage_retains_only_latest_state(spark):
    rolling_stage = workspace.RollingStage()
    first_df, _ = rolling_stage.advance(spark.range(3))
    first_stage_dir = Path(urlparse(first_df.inputFiles()[0]).path).parent
    assert first_stage_dir.exists()
    second_df, count = rolling_stage.advance(first_df.filter("id > 0"))
    assert (values(second_df, "id"), count) == ([(1,), (2,)], 2)
    assert not first_stage_dir.exists()


def test_job_retains_only_staged_data_referenced_by_result(spark):
    scratch_dir = Path(workspace.new_scratch_path(spark, "any")).parent

    @workspace.releases_stages
    def run_job(should_fail):
        staged_dfs = workspace.run_concurrently(
            spark, [2, 3], lambda n: workspace.stage(spark.range(n))
        )
        result_df = workspace.stage(staged_dfs[2].union(staged_dfs[3]))
        if should_fail:
            raise InterruptedError
        return result_df.filter("id > 0")

    existing_dirs = set(scratch_dir.glob("stage-*"))
    with pytest.raises(InterruptedError):
        run_job(should_fail=True)
    assert run_job(should_fail=False).count() == 3
    assert len(set(scratch_dir.glob("stage-*")) - existing_dirs) == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(PlacegraphError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "stage"
        )
