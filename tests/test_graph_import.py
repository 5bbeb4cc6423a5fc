"""Tests for importing multiple export dates in a single merge."""

import json
import re
from datetime import date

from placegraph.jobs.graph_import import GraphStore, import_files, import_folder
from placegraph.sources import graph_folders
from tests.support.session import planned_queries
from tests.support.tables import values

# Synthetic data: duplicate, null and incomplete records, plus two files tied in sort order.
EXPORTS = {
    "2025-07-01/nodes_events.json": [{"id": "a", "lat": 1.5}, {"id": None, "x": 1}, {}],
    "2025-07-01/edges_near.json": [
        {"from": "a", "to": "b", "type": "NEAR"},
        {"from": "a"},
    ],
    "2025-07-02/nodes_events.json": [{"id": "a", "lat": 2.5}, {"id": "b"}, {"id": "b"}],
    "2025-07-02/edges_near.json": [],
    "2025-07-03/nodes_events.json": [
        {"id": "a", "x": 1, "y": 2},
        {"id": "a", "lat": "?"},
    ],
    "2025-07-03/nodes_event.json": [
        {"id": "a", "x": 2, "y": 1},
        {"id": "a", "x": None},
    ],
    "2025-07-03/edges_near.json": [{"from": "a", "to": "b", "type": "NEAR"}] * 2,
}


def test_bulk_import_uses_single_merge_and_matches_incremental_import(spark, tmp_path):
    export_dir = tmp_path / "exports"
    for name, records in EXPORTS.items():
        (export_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (export_dir / name).write_text(json.dumps(records))
    bulk_store, incremental_store = (
        GraphStore(spark, str(tmp_path / name)) for name in ("once", "steps")
    )
    with planned_queries(spark) as plans:
        import_folder(str(export_dir), bulk_store)
    import_files(graph_folders.read(spark, str(export_dir)), incremental_store)

    day1, day2, day3 = (date(2025, 7, day) for day in (1, 2, 3))
    for store in (bulk_store, incremental_store):
        properties = {
            node.id: json.loads(node.properties) for node in store.nodes().collect()
        }
        assert properties == {"a": {"lat": "?", "x": 2, "y": 2}, "b": {}}
        assert values(store.typed_nodes(), "id", "lat") == [("a", 2.5), ("b", None)]
        first_load_dates = values(store.node_table.read(), "id", "first_loaded")
        assert first_load_dates == [("a", day1), ("b", day2)]
        assert store.edge_table.read().collect() == [("a", "b", "NEAR", day3, [day1])]

    assert (bulk_store.node_table.version(), bulk_store.edge_table.version()) == (0, 0)
    [merge_plan] = [
        plan for plan in plans if re.search(r"InsertInto\S+ \S+/once/nodes/", plan)
    ]
    assert re.search(r"WindowGroupLimit .*Partial", merge_plan)
    assert "Exchange" not in merge_plan[: merge_plan.index("Generate explode")]
