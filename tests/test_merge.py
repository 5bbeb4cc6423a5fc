import pytest
from pyspark.sql.functions import desc, lit

from placegraph.operators import graph, merge
from tests.support.tables import create_dataframe, values

ROW_SCHEMA = {"id": "string", "name": "string", "size": "int"}
EDGE_SCHEMA = {"from_id": "string", "to_id": "string"}


@pytest.fixture
def stored(spark):
    return create_dataframe(
        spark, ROW_SCHEMA, [("a", "old", 1), ("b", None, 2), ("c", "kept", 3)]
    )


@pytest.fixture
def batch(spark):
    return create_dataframe(
        spark, ROW_SCHEMA, [("a", None, 1), ("b", None, 2), ("d", None, None)]
    )


def test_replace_rows_overwrites_values_with_nulls(stored, batch):
    assert values(
        merge.replace_rows(stored, batch, ["id"]), *ROW_SCHEMA, "outcome"
    ) == [
        ("a", None, 1, "modified"),
        ("b", None, 2, "unchanged"),
        ("c", "kept", 3, None),
        ("d", None, None, "inserted"),
    ]


def test_patch_rows_ignores_null_updates(stored, batch):
    patched_df = merge.patch_rows(stored, batch.replace(2, 0), ["id"])
    assert values(patched_df, *ROW_SCHEMA, "outcome")[:2] == [
        ("a", "old", 1, "unchanged"),
        ("b", None, 0, "modified"),
    ]


@pytest.mark.parametrize("apply", [merge.replace_rows, merge.patch_rows])
def test_upserting_repeated_or_empty_batch_is_noop(stored, batch, apply):
    upserted_df = apply(stored, batch, ["id"]).drop("outcome")
    for next_batch_df in (batch, batch.limit(0)):
        merged_df = apply(upserted_df, next_batch_df, ["id"])
        assert merged_df.filter(merge.is_changed()).isEmpty()
        assert values(merged_df, *ROW_SCHEMA) == values(upserted_df, *ROW_SCHEMA)


def test_changeset_contains_upserts_and_deletes(stored, batch):
    changes_df = merge.compute_changeset(stored, batch, ["id"])
    assert values(changes_df, "id", "deleted") == [
        ("a", False),
        ("c", True),
        ("d", False),
    ]


def test_filter_keeps_only_strictly_newer_rows(spark, stored):
    incoming_df = create_dataframe(
        spark, ROW_SCHEMA, [("a", "x", 5), ("a", "y", 4), ("b", "x", 2), ("c", "x", 0)]
    )
    assert values(
        merge.filter_newer_rows(stored, incoming_df, ["id"], [desc("size")]),
        *ROW_SCHEMA
    ) == [("a", "x", 5)]


def test_edge_merge_deduplicates_and_drops_dangling_edges(spark):
    nodes_df = create_dataframe(spark, {"id": "string"}, [("a",), ("b",), ("b",)])
    incoming_df = create_dataframe(
        spark,
        EDGE_SCHEMA,
        [("a", "b"), ("a", "b"), ("b", "a"), ("a", "z"), (None, "a")],
    )
    merged_df = merge.insert_distinct_rows(
        create_dataframe(spark, EDGE_SCHEMA, [("b", "a"), ("b", "b")]),
        graph.drop_dangling_edges(incoming_df, nodes_df),
    )
    assert values(merged_df, *EDGE_SCHEMA, "outcome") == [
        ("a", "b", "inserted"),
        ("b", "a", "unchanged"),
        ("b", "b", None),
    ]


def test_node_documents_omit_key_columns_and_nulls(stored):
    documents_df = graph.to_node_documents(stored.withColumn("label", lit("Venue")))
    assert values(documents_df, "id", "props")[:2] == [
        ("a", '{"name":"old","size":1}'),
        ("b", '{"size":2}'),
    ]
