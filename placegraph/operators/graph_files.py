"""Parse and audit exported graph files, `nodes_<stem>.json` and `edges_<stem>.json`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    forall,
    get,
    lit,
    map_entries,
    posexplode,
    regexp_extract,
    struct,
    to_json,
    transform,
    when,
)

from placegraph import schemas
from placegraph.domain import NODE_SETS
from placegraph.functions import text
from placegraph.functions.json_values import Json, with_records
from placegraph.operators.graph import NODE_KEY
from placegraph.operators.merge import compact_patches
from placegraph.operators.relational import (
    lookup_join,
    repartition_small_scan,
    union_all,
)
from placegraph.schemas import Schema

FILE_SCHEMA: Schema = {
    "file_id": "bigint",
    "export_date": "date",
    "file_name": "string",
}
ERROR_SCHEMA: Schema = {**FILE_SCHEMA, "position": "int", "problem": "string"}

_RECORD_TYPE = "map<string, variant>"

# A property whose JSON type does not match its column type is read as null.
_READERS = {
    "string": Json.text,
    "double": Json.number,
    "int": Json.integer,
    "boolean": Json.boolean,
    "array<string>": Json.text_list,
}


def node_records(files: DataFrame) -> DataFrame:
    """Parse node files into one row per record. The label is derived only from the file name.

    Known properties become typed columns. `given` lists every non-null property, known or not, with
    its `value` as JSON text and whether it `fits` its column type. `problem` flags records without
    a string id, and the single row emitted for an unreadable file.
    """
    fields = {
        name: data_type
        for name, data_type in schemas.IMPORTED_NODES.items()
        if name != "label"
    }
    stem = col("stem")
    known_label = text.look_up(
        stem, {node_set.stem: node_set.label for node_set in NODE_SETS}
    )
    parsed_df = _parse_files(files, "nodes").withColumn(
        "label", coalesce(known_label, text.title_case(stem))
    )
    typed_property_names = array(
        *(when(col(name).isNotNull(), name) for name in schemas.NODE_PROPERTIES)
    )
    entries = transform(
        map_entries("record"),
        lambda entry: struct(
            entry["key"].alias("name"),
            array_contains("typed", entry["key"]).alias("fits"),
            to_json(entry["value"]).alias("value"),
        ),
    )
    non_null_properties = F.filter(
        entries,
        lambda entry: ~entry["name"].isin(NODE_KEY) & (entry["value"] != "null"),
    )
    error_reason = coalesce("problem", when(col("id").isNull(), "no_id"))
    return (
        _explode_records(parsed_df, "label", fields)
        .withColumn("typed", array_compact(typed_property_names))
        .withColumns({"given": non_null_properties, "problem": error_reason})
        .drop("record", "typed")
    )


def node_values(files: DataFrame) -> DataFrame:
    """Return `node_records` without the typed property columns, which duplicate `given`."""
    return node_records(files).drop(*schemas.NODE_PROPERTIES)


def edge_records(files: DataFrame) -> DataFrame:
    """Parse edge files into one row per record. Edges use the type of their file's first record.

    `problem` flags the single row emitted for a file that is unreadable or has no type.
    """
    endpoint_fields = {"from": "string", "to": "string"}
    is_missing_type = col("type").isNull() & (array_size("records") > 0)
    parsed_df = (
        _parse_files(files, "edges")
        .withColumn("type", Json(get("records", 0)["type"]).text())
        .withColumn("problem", coalesce("problem", when(is_missing_type, "no_type")))
    )
    edges = _explode_records(parsed_df, "type", endpoint_fields).drop("record")
    return edges.withColumnsRenamed({"from": "from_id", "to": "to_id"})


def filter_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(col("problem").isNull())


def build_node_patches(records: DataFrame) -> DataFrame:
    """Build one row per node with the latest non-null value of each property."""
    order_by = ["export_date", "file_id", "position"]
    return compact_patches(
        filter_valid_records(records), NODE_KEY, list(schemas.NODE_PROPERTIES), order_by
    )


def get_load_errors(*record_dfs: DataFrame) -> DataFrame:
    """Return the files and records that a load skips, with the reason for each."""
    combined_df = union_all(df.select(*ERROR_SCHEMA) for df in record_dfs)
    return combined_df.filter(col("problem").isNotNull())


def _parse_files(files: DataFrame, prefix: str) -> DataFrame:
    pattern = rf"(?s)\A{prefix}_(.*)\.json\z"
    matching_files = repartition_small_scan(
        files.filter(col("file_name").rlike(pattern))
    )
    is_readable = forall("records", lambda record: record.isNotNull())
    return (
        with_records(matching_files, col("body"), None, _RECORD_TYPE)
        .withColumn("stem", regexp_extract("file_name", pattern, 1))
        .withColumn("problem", when(~is_readable.eqNullSafe(True), "unreadable_file"))
    )


def _explode_records(
    parsed_df: DataFrame, name_column: str, fields: Schema
) -> DataFrame:
    # Emit one placeholder row per invalid file, so a single pass yields both records and errors.
    entries = when(col("problem").isNull(), col("records")).otherwise(array(lit(None)))
    record = col("record")
    return parsed_df.select(
        *FILE_SCHEMA,
        name_column,
        "problem",
        posexplode(entries).alias("index", "record"),
    ).select(
        *FILE_SCHEMA,
        when(record.isNotNull(), col("index") + 1).alias("position"),
        when(record.isNull(), col("problem")).alias("problem"),
        name_column,
        record,
        *(
            _READERS[data_type](Json(record[name])).alias(name)
            for name, data_type in fields.items()
        ),
    )


def find_dangling_edges(files: DataFrame) -> DataFrame:
    """Find edge records with an endpoint that has no matching node as of their export date.

    `missing` identifies the endpoint: `from`, `to` or `both`.
    """
    first_seen = (
        filter_valid_records(node_records(files))
        .groupBy("id")
        .agg(F.min("export_date"))
    )
    edges = filter_valid_records(edge_records(files))
    for endpoint in ("from", "to"):
        endpoint_first_seen = first_seen.toDF(f"{endpoint}_id", f"{endpoint}_since")
        edges = lookup_join(edges, endpoint_first_seen, [f"{endpoint}_id"], "left")

    def is_missing(endpoint: str) -> Column:
        return ~(col(f"{endpoint}_since") <= col("export_date")).eqNullSafe(True)

    missing_endpoint = (
        when(is_missing("from") & is_missing("to"), "both")
        .when(is_missing("from"), "from")
        .when(is_missing("to"), "to")
    )
    return edges.select(
        "file_id",
        "position",
        "export_date",
        *schemas.EDGES,
        missing_endpoint.alias("missing"),
    ).filter(col("missing").isNotNull())


def count_submitted_records(files: DataFrame) -> DataFrame:
    """Count files, records and distinct keys per export date and node label or edge type."""

    def select_keys(
        records: DataFrame, kind: str, name_column: str, first_key: str, second_key: str
    ) -> DataFrame:
        return records.filter(col("position").isNotNull()).select(
            "export_date",
            lit(kind).alias("kind"),
            col(name_column).alias("name"),
            "position",
            col(first_key).alias("first"),
            col(second_key).alias("second"),
        )

    nodes = select_keys(node_records(files), "node", "label", "id", "label")
    edges = select_keys(edge_records(files), "edge", "type", "from_id", "to_id")
    return (
        nodes.unionByName(edges)
        .groupBy("export_date", "kind", "name")
        .agg(
            count_if(col("position") == 1).alias("files"),
            count("*").alias("submitted"),
            count_distinct("first", "second").alias("distinct_keys"),
        )
    )
