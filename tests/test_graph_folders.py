"""Tests for reading and writing folders with many small export files."""

from datetime import date

import pytest

from placegraph.sources import graph_folders
from tests.support.tables import create_dataframe, values

FILE_SCHEMA = {
    "export_date": "date",
    "file_id": "bigint",
    "file_name": "string",
    "body": "string",
}
EXPORT_DATE = date(2025, 7, 1)
FILE_NAMES = ("nodes_a b.json", "_a", ".b", "../c/d", "e,f=%2F+:*.gz")


def expected_round_trip_rows(files):
    return sorted(
        ((*key, f"{body}\n") for *key, body in files if body is not None), key=repr
    )


def test_files_share_directories_and_listing_is_distributed(spark, tmp_path):
    files = [(EXPORT_DATE, n, "nodes_é.json", f"[{n}]") for n in range(600)]
    graph_folders.write(create_dataframe(spark, FILE_SCHEMA, files), str(tmp_path))
    is_file = [path.is_file() for path in tmp_path.rglob("*")]
    assert is_file.count(False) < len(files) / 2 and is_file.count(True) == len(files)
    result_df = graph_folders.read(spark, str(tmp_path))
    assert not any(str(tmp_path) in path for path in result_df.inputFiles())
    assert values(result_df, *FILE_SCHEMA) == expected_round_trip_rows(files)


@pytest.mark.parametrize("by_spark", [None, "write", "read"])
def test_special_file_names_round_trip_with_direct_and_spark_io(
    spark, tmp_path, monkeypatch, by_spark
):
    files = [(EXPORT_DATE, -n, name, '[\r\n"é"]') for n, name in enumerate(FILE_NAMES)]
    files += [(EXPORT_DATE, 7, "empty", ""), (EXPORT_DATE, 8, "absent", None)]
    root = tmp_path / "in box"
    fs_resolvers = dict.fromkeys(("write", "read"), graph_folders._reach) | {
        by_spark: lambda *_: None
    }
    monkeypatch.setattr(graph_folders, "_reach", fs_resolvers["write"])
    graph_folders.write(create_dataframe(spark, FILE_SCHEMA, files), str(root))
    for partial_file in ("_temporary/2025-07-01/a.json", "2025-07-01/b.json._COPYING_"):
        (root / partial_file).parent.mkdir(parents=True)
        (root / partial_file).write_text("[")
    (root / "2025-07-01/c.json").touch()
    monkeypatch.setattr(graph_folders, "_reach", fs_resolvers["read"])
    assert values(
        graph_folders.read(spark, str(root)), *FILE_SCHEMA
    ) == expected_round_trip_rows(files)
