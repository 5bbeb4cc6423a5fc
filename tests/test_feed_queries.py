"""Compare feed queries with a row-by-row reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from placegraph import schemas
from placegraph.domain import DATASETS, EDGE_SETS, NODE_SETS
from placegraph.operators.feeds import STOP_FIELDS
from placegraph.plans import feeds, runs, streams
from tests.support import feed_model as model
from tests.support.tables import (
    DuckDBDatabase,
    assert_same_rows,
    rows,
    values,
    write_tables,
)


@pytest.fixture(scope="session")
def payloads(database):
    return database.rows("feed_payloads")


@pytest.fixture(scope="session")
def towns(database):
    return database.rows("towns")


def get_live_snapshots(payloads, towns, feed):
    """Return the latest non-empty batch and its normalised rows for each town and day."""
    latest = {}
    for batch in model.build_batches(payloads):
        if batch.feed == feed and (batch_rows := model.normalise_batch(batch, towns)):
            latest[batch.town_id, batch.run_at.date()] = batch, batch_rows
    return latest.values()


def get_daily_ingestion_outcomes(database, payloads, towns):
    """Return the (origin, rows) outcome of each batch, grouped by town, feed and day."""
    bronze = {feed: database.rows(f"bronze_{feed}") for feed in DATASETS}
    daily_outcomes = defaultdict(list)
    for batch in model.build_batches(payloads):
        outcome = "live", model.normalise_batch(batch, towns)
        if batch.verdict == "failed":
            town_rows = [
                row for row in bronze[batch.feed] if row["town_id"] == batch.town_id
            ]
            latest_date = max((row["snapshot_date"] for row in town_rows), default=None)
            town_rows.sort(key=lambda row: row["record_no"])
            outcome = "fallback", [
                row for row in town_rows if row["snapshot_date"] == latest_date
            ]
        daily_outcomes[batch.town_id, batch.feed, batch.run_at.date()].append(outcome)
    return daily_outcomes


def test_batch_validation_results(spark, data_dir, payloads):
    expected = [
        {"town_id": batch.town_id, "feed": batch.feed, "run_at": batch.run_at}
        | {"verdict": batch.verdict}
        | {"records": None if batch.records is None else len(batch.records)}
        for batch in model.build_batches(payloads)
    ]
    assert_same_rows(feeds.batch_validate(spark, data_dir), expected)


@pytest.mark.parametrize("feed", DATASETS)
def test_ingested_rows(spark, data_dir, payloads, towns, feed):
    expected = [
        row
        for _, batch_rows in get_live_snapshots(payloads, towns, feed)
        for row in batch_rows
    ]
    assert_same_rows(getattr(feeds, f"ingest_{feed}")(spark, data_dir), expected)


def test_ingest_summary(spark, data_dir, database, payloads, towns):
    expected = []
    for (town_id, feed, day), outcomes in get_daily_ingestion_outcomes(
        database, payloads, towns
    ).items():
        accepted = [
            (origin, len(batch_rows)) for origin, batch_rows in outcomes if batch_rows
        ]
        origin, row_count = accepted[-1] if accepted else ("none", 0)
        expected.append(
            {
                "town_id": town_id,
                "feed": feed,
                "snapshot_date": day,
                "batches": len(outcomes),
            }
            | {"rejected_batches": len(outcomes) - len(accepted)}
            | {"origin": origin, "row_count": row_count}
        )
    assert_same_rows(runs.ingest_job(spark, data_dir), expected)


def test_batch_log(spark, data_dir, database, payloads, towns):
    expected = [
        (*key, origin if batch_rows else None, len(batch_rows))
        for key, outcomes in get_daily_ingestion_outcomes(
            database, payloads, towns
        ).items()
        for origin, batch_rows in outcomes
    ]
    log_df = feeds.source_fallback(spark, data_dir)
    actual = values(log_df, "town_id", "feed", "snapshot_date", "origin", "row_count")
    assert actual == sorted(expected, key=repr)


def test_gtfs_archive_stops(spark, data_dir, payloads, towns):
    bounding_boxes = {town["town_id"]: town for town in towns}
    expected = []
    for payload in payloads:
        seen_ids = set()
        for position, stop in enumerate(
            model.read_csv_member(payload["content"], "stops.txt") or [], 1
        ):
            issue = model.find_stop_issue(
                stop, bounding_boxes.get(payload["town_id"], {}), seen_ids
            )
            seen_ids.add(stop["stop_id"])
            metadata = {
                "payload_id": payload["payload_id"],
                "position": position,
                "finding": issue,
            }
            expected.append(metadata | {name: stop[name] for name in STOP_FIELDS})
    assert_same_rows(feeds.gtfs_zip_scan(spark, data_dir), expected)


def test_full_run(spark, data_dir, database, payloads, towns, tmp_path):
    bronze = {feed: database.rows(f"bronze_{feed}") for feed in DATASETS}
    record_no = 10**9
    for (town_id, feed, day), outcomes in get_daily_ingestion_outcomes(
        database, payloads, towns
    ).items():
        written_rows = next(
            (batch_rows for _, batch_rows in reversed(outcomes) if batch_rows), []
        )
        snapshot_key = {"town_id": town_id, "snapshot_date": day}
        if written_rows:
            bronze[feed] = [
                row for row in bronze[feed] if not snapshot_key.items() <= row.items()
            ]
        for record_no, row in enumerate(written_rows, record_no + 1):
            string_columns = (
                name for name, dtype in schemas.RAW[feed].items() if dtype == "string"
            )
            string_values = {
                name: str(row[name])
                for name in string_columns
                if row.get(name) is not None
            }
            bronze[feed].append(
                row | string_values | snapshot_key | {"record_no": record_no}
            )
    tables = {f"bronze_{feed}": records for feed, records in bronze.items()}
    reference_db = DuckDBDatabase(write_tables(tmp_path, towns=towns, **tables))

    nodes = reference_db.rows("graph_nodes")
    node_ids = {node["id"] for node in nodes}
    node_counts = Counter(node["label"] for node in nodes)
    edge_counts = Counter(
        edge["type"]
        for edge in reference_db.rows("graph_edges")
        if edge["to_id"] in node_ids
    )
    expected = {("gold", "shows_enriched"): node_counts["Event"]}
    expected |= {
        ("graph_edges", edge_set.type): edge_counts[edge_set.type]
        for edge_set in EDGE_SETS
    }
    for node_set in NODE_SETS:
        expected["bronze", node_set.dataset] = len(bronze[node_set.dataset])
        expected["silver", node_set.dataset] = expected[
            "documents", node_set.dataset
        ] = node_counts[node_set.label]
        expected["graph_nodes", node_set.label] = node_counts[node_set.label]
    counts = rows(runs.full_run(spark, data_dir))
    assert {
        (row["layer"], row["dataset"]): row["row_count"] for row in counts
    } == expected


def test_stop_lines(spark, data_dir, payloads, towns):
    expected = {}
    for batch, stops in get_live_snapshots(payloads, towns, "bus_stops"):
        routes, trips, stop_times = (
            model.read_csv_member(batch.content, f"{name}.txt") or []
            for name in ("routes", "trips", "stop_times")
        )
        for stop in stops:
            stop_id = stop["id"].split("_", 2)[2]
            trip_ids = {
                row["trip_id"] for row in stop_times if row["stop_id"] == stop_id
            }
            route_ids = {
                trip["route_id"] for trip in trips if trip["trip_id"] in trip_ids
            }
            stop_routes = (route for route in routes if route["route_id"] in route_ids)
            line_names = {
                route["route_short_name"] or route["route_id"] for route in stop_routes
            }
            key = {name: stop[name] for name in ("town_id", "snapshot_date", "id")}
            expected[tuple(key.values())] = key | {
                "lines": sorted(line_names),
                "trips": len(trip_ids),
            }
    assert_same_rows(feeds.gtfs_stop_lines(spark, data_dir), list(expected.values()))


def select_resource(dataset, formats, url_keys):
    resources = model.get_list_field(dataset, "resources")
    if resources is None or not all(
        isinstance(resource, dict) for resource in resources
    ):
        return None, None, "failed"
    for position, resource in enumerate(resources, 1):
        if str(resource.get("format")).lower() in formats:
            urls = [
                url
                for url in map(resource.get, url_keys)
                if url and isinstance(url, str)
            ]
            return (position, urls[0], "ok") if urls else (position, None, "no_url")
    return None, None, "no_resource"


def expected_resource_selections(payloads, feed, selector):
    return [
        {"payload_id": payload["payload_id"], "town_id": payload["town_id"]}
        | dict(
            zip(("position", "url", "status"), selector(model.parse_response(payload)))
        )
        for payload in payloads
        if payload["feed"] == feed
    ]


def test_parking_catalog_resource_selection(spark, data_dir, payloads):
    def select_geojson(dataset):
        return select_resource(dataset, ("geojson", "json"), ("url", "latest"))

    expected = expected_resource_selections(payloads, "parking_catalog", select_geojson)
    assert_same_rows(feeds.catalog_pick_geojson(spark, data_dir), expected)


def test_transit_catalog_resource_selection(spark, data_dir, payloads):
    def select_gtfs(datasets):
        if datasets == []:
            return None, None, "no_dataset"
        first_dataset = datasets[0] if isinstance(datasets, list) else None
        return select_resource(first_dataset, ("gtfs",), ("original_url", "url"))

    expected = expected_resource_selections(payloads, "transit_catalog", select_gtfs)
    assert_same_rows(feeds.catalog_pick_gtfs(spark, data_dir), expected)


def test_feed_field_profile(spark, data_dir, payloads):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
    }
    json_types |= {dict: "object", type(None): "null"}
    town_ids_by_field = defaultdict(list)
    for payload in payloads:
        if payload["feed"] not in ("shows", "venues", "parkings", "bike_stations"):
            continue
        for record in model.extract_records(payload) or []:
            top_level = list(record.items()) if isinstance(record, dict) else []
            nested = [
                (f"{parent}.{child}", child_value)
                for parent, value in top_level
                if isinstance(value, dict)
                for child, child_value in value.items()
            ]
            for field in {
                (name, json_types[type(value)]) for name, value in top_level + nested
            }:
                town_ids_by_field[payload["feed"], *field].append(payload["town_id"])
    expected = [
        dict(
            zip(("feed", "field", "json_type"), key),
            occurrences=len(town_ids),
            towns=len(set(town_ids)),
        )
        for key, town_ids in town_ids_by_field.items()
    ]
    assert_same_rows(feeds.feed_schema_profile(spark, data_dir), expected)


def test_streaming_station_ingestion(spark, data_dir, payloads, towns):
    latest_by_id = {}
    for payload in sorted(payloads, key=lambda row: (row["run_at"], row["payload_id"])):
        if payload["feed"] == "bike_stations":
            key = payload["town_id"], payload["feed"], payload["run_at"]
            batch = model.Batch(*key, model.extract_records(payload))
            for row in reversed(model.normalise_batch(batch, towns)):
                latest_by_id[row["id"]] = row | {"run_at": payload["run_at"]}
    result_df = streams.stream_ingest_stations(spark, data_dir)
    expected = [
        {name: row[name] for name in result_df.columns} for row in latest_by_id.values()
    ]
    assert_same_rows(result_df, expected)
