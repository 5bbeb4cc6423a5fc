"""Tests for the load job's table scans and reported counts on edge-case batches."""

import pytest

from placegraph import schemas
from placegraph.jobs.load import load
from placegraph.sources.lake import Lake, ServingStores
from placegraph.workspace import run_concurrently
from tests.support.session import planned_queries, count_scans
from tests.support.tables import create_dataframe, values

AT_VENUE = "EVENT_AT_VENUE"


def create_lake(spark, root, venue_names, edges):
    """Create a lake from venue names keyed by ID and a list of edges. Other tables are empty."""
    lake = Lake(spark, str(root))
    venue_rows = [
        {"id": venue_id, "label": "Venue", "name": name}
        for venue_id, name in venue_names.items()
    ]
    edge_rows = [
        {"from": from_id, "to": to_id, "type": AT_VENUE} for from_id, to_id in edges
    ]
    records = {
        "venues": venue_rows,
        "nodes_venues": venue_rows,
        "edges_event_at_venue": edge_rows,
    }
    table_schemas = schemas.SILVER | schemas.GRAPH

    def write_table(name):
        writer = lake.write_graph if name in schemas.GRAPH else lake.write_silver
        writer(
            name, create_dataframe(spark, table_schemas[name], records.get(name, []))
        )

    run_concurrently(spark, table_schemas, write_table)
    return lake


def nonzero_counts(report):
    return {dataset: tuple(counts) for _, dataset, *counts in report if any(counts)}


@pytest.fixture
def stores(spark, tmp_path):
    stores = ServingStores(spark, str(tmp_path / "stores"))
    edges = [("a", "b"), ("a", "b"), ("b", "c"), ("a", "d")]
    report = load(
        create_lake(spark, tmp_path / "first", dict.fromkeys("abc", "old"), edges),
        stores,
    )
    assert nonzero_counts(report)[AT_VENUE] == (4, 2, 0, 2)
    return stores


def test_duplicate_and_dangling_edges_are_counted_with_one_scan_per_table(
    spark, stores, tmp_path
):
    edges = [
        ("a", "b"),
        ("a", "b"),
        ("a", "d"),
        ("a", "d"),
        ("a", "x"),
        (None, "b"),
        ("a", None),
    ]
    lake = create_lake(
        spark, tmp_path / "second", {"a": "old", "b": None, "d": "new"}, edges
    )
    dry_run_report = load(lake, stores, dry_run=True)
    with planned_queries(spark) as plans:
        report = load(lake, stores)

    expected = {"venues": (3, 1, 1, 4), "Venue": (3, 1, 0, 4), AT_VENUE: (7, 1, 0, 3)}
    assert report == dry_run_report and nonzero_counts(report) == expected
    assert values(stores.edges.read(), "from_id", "to_id") == [
        ("a", "b"),
        ("a", "d"),
        ("b", "c"),
    ]
    batch_paths = ["silver/venues/", "nodes_venues/", "edges_event_at_venue/"]
    assert {
        count_scans(plans, path)
        for path in [*batch_paths, "documents/venues/", "graph/edges/"]
    } == {1}


def test_empty_batch_reports_existing_row_counts_without_writing(
    spark, stores, tmp_path
):
    lake = create_lake(spark, tmp_path / "second", {}, [])
    paths_before = set(tmp_path.rglob("*"))
    expected = {"venues": (0, 0, 0, 3), "Venue": (0, 0, 0, 3), AT_VENUE: (0, 0, 0, 2)}
    assert nonzero_counts(load(lake, stores)) == expected
    assert set(tmp_path.rglob("*")) == paths_before
    assert (
        nonzero_counts(load(lake, ServingStores(spark, str(tmp_path / "unused")))) == {}
    )
