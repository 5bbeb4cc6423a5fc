"""Build the property graph of shows, venues and transport points."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    to_json,
    zeroifnull,
)

from placegraph import schemas
from placegraph.domain import NODE_SETS, PROXIMITY_EDGES, SHOW_EDGES, NodeSet
from placegraph.functions.text import look_up
from placegraph.operators.relational import lookup_join, union_all

NODE_KEY = ["label", "id"]
EDGE_KEY = list(schemas.EDGES)


def build_node_set(df: DataFrame, node_set: NodeSet) -> DataFrame:
    """Build one node per row of a clean table, with only its label's properties."""
    if "lines" in node_set.properties:
        df = df.withColumn("lines", coalesce("lines", array()))
    return df.select("id", lit(node_set.label).alias("label"), *node_set.properties)


def build_nodes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five node sets into one table. Properties of other labels are null."""
    node_dfs = (
        build_node_set(tables[node_set.dataset], node_set) for node_set in NODE_SETS
    )
    return union_all(node_dfs).select(*schemas.NODES)


def to_node_documents(nodes: DataFrame) -> DataFrame:
    """Serialise nodes for a graph database. `props` is JSON without the id, label and nulls."""
    properties = struct(*nodes.drop(*NODE_KEY).columns)
    props = to_json(properties, {"ignoreNullFields": "true"})
    return nodes.select(*NODE_KEY, props.alias("props"))


def build_show_edges(shows: DataFrame) -> DataFrame:
    """Build an edge from each show to the venue it references, whether or not that venue exists."""
    return shows.filter(col("venue_id") != "").select(
        col("id").alias("from_id"),
        col("venue_id").alias("to_id"),
        lit(SHOW_EDGES.type).alias("type"),
    )


def build_proximity_edges(pairs: DataFrame) -> DataFrame:
    """Build an edge from the venue to the POI of each pair."""
    edge_types = {edge_set.poi_kind: edge_set.type for edge_set in PROXIMITY_EDGES}
    return pairs.select(
        col("venue_id").alias("from_id"),
        col("poi_id").alias("to_id"),
        look_up(col("kind"), edge_types).alias("type"),
    )


def build_edges(shows: DataFrame, pairs: DataFrame) -> DataFrame:
    return build_show_edges(shows).unionByName(build_proximity_edges(pairs))


def drop_dangling_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep edges whose endpoints both exist. Ids shared across labels do not duplicate edges."""
    valid_edges = edges
    for endpoint in ("from_id", "to_id"):
        valid_edges = lookup_join(
            valid_edges,
            nodes.select(col("id").alias(endpoint)),
            [endpoint],
            "left_semi",
        )
    return valid_edges.select(*edges.columns)


def with_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the out-degree and in-degree of each node id as `out_edges` and `in_edges`."""
    endpoints = edges.unpivot([], ["from_id", "to_id"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        count_if(col("end") == "from_id").alias("out_edges"),
        count_if(col("end") == "to_id").alias("in_edges"),
    )
    counts = (zeroifnull(name).alias(name) for name in ("out_edges", "in_edges"))
    return lookup_join(nodes, degrees, ["id"], "left").select(*nodes.columns, *counts)
