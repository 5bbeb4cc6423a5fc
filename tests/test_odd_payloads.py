"""Tests for parser edge cases. All payloads are synthetic."""

import io
import zipfile
from datetime import date, datetime

from pyspark.sql.functions import col, concat, lit, repeat

from placegraph import schemas
from placegraph.operators import graph_files
from placegraph.plans import feeds
from tests.support.tables import values, write_tables


def write_payloads(tmp_path, feed, *bodies):
    """Create an input directory with only payloads: one per body, each with a unique town ID."""
    column = "content" if feed == "bus_stops" else "body"
    payloads = [
        dict(
            zip(
                schemas.INPUTS["feed_payloads"],
                (n, n, feed, datetime(2026, 7, 11), 1, 200),
            )
        )
        | {column: body}
        for n, body in enumerate(bodies)
    ]
    return write_tables(tmp_path / feed, feed_payloads=payloads)


def test_validation_accepts_duplicate_keys_and_rejects_trailing_data(spark, tmp_path):
    input_dir = write_payloads(
        tmp_path,
        "shows",
        '{"events":[{"id":"a","x":1,"x":2},{"id":"b"}]}',
        '{"events":7,"events":[{"id":"a"}]}',
        '{"events":[{"id":"a"}],"events":null}',
        '{"events":["{}"],"x":1,"x":1}',
        '{"events":[{"id":"a"}]}}]<html>',
        '{"events":[{"id":"a"}]},"x":1',
        '{"events":[{"id":NaN}]}',
    )
    assert values(
        feeds.batch_validate(spark, input_dir), "town_id", "verdict", "records"
    ) == [
        (0, "ok", 2),
        (1, "ok", 1),
        (2, "empty", 0),
        (3, "non_object", 1),
        *((town_id, "failed", None) for town_id in (4, 5, 6)),
    ]


def test_duplicate_json_keys_use_last_value(spark, tmp_path):
    parking_body = (
        '{"features":[{"properties":{"nom":"old","nom":"new","nb_places":3}}]}'
    )
    ingested_df = feeds.ingest_parkings(
        spark, write_payloads(tmp_path, "parkings", parking_body)
    )
    assert values(ingested_df, "name", "capacity") == [("new", 3)]
    catalog_body = '{"resources":[{"format":"csv","format":"json","url":"u"}]}'
    selected_df = feeds.catalog_pick_geojson(
        spark, write_payloads(tmp_path, "parking_catalog", catalog_body)
    )
    assert values(selected_df, "status", "url") == [("ok", "u")]


def test_ingest_shows_preserves_numeric_literals(spark, tmp_path):
    tokens = [
        "12345678.5",
        "12.50",
        "1e2",
        "1e999",
        "-0",
        "true",
        '[1.50,"2",{"a":false}]',
    ]
    events = [
        f'{{"price_min":1,"price_min": {token},"surtitled":{token}}}'
        for token in tokens
    ]
    events.append(r'{"price_min":"a \"1.50\" true\\","surtitled":"true"}')
    body = f'{{"events":[{",".join(events)}]}}'
    shows_df = feeds.ingest_shows(spark, write_payloads(tmp_path, "shows", body))
    assert [
        row[1:] for row in values(shows_df, "position", "price_min", "surtitled")
    ] == [
        *((token, token == "true" or None) for token in tokens),
        ('a "1.50" true\\', None),
    ]


def test_corrupt_archive_fails_only_its_own_batch(spark, tmp_path):
    def make_corrupt_zip(method):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", method) as archive:
            archive.writestr(
                "stops.txt", "stop_id\n" + "".join(f"{n}\n" for n in range(999))
            )
        return buffer.getvalue()[:45] + b"\xff" * 40 + buffer.getvalue()[85:]

    methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    validation_df = feeds.batch_validate(
        spark, write_payloads(tmp_path, "bus_stops", *map(make_corrupt_zip, methods))
    )
    assert values(validation_df, "verdict") == [("failed",)] * 4


def test_graph_file_exceeding_variant_size_limit_loads_all_records(spark):
    record = concat(lit('{"id":"a","name":"'), repeat(lit("x"), 1_000_000), lit('"},'))
    body = concat(lit("["), repeat(record, (col("id") + 140).cast("int")), lit("{}]"))
    files_df = spark.range(1, numPartitions=1).select(
        col("id").alias("file_id"),
        lit(date(2025, 7, 1)).alias("export_date"),
        lit("nodes_venues.json").alias("file_name"),
        body.alias("body"),
    )
    assert (
        graph_files.filter_valid_records(graph_files.node_records(files_df)).count()
        == 140
    )
