"""Streaming ingestion of graph export files, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from placegraph import schemas
from placegraph.operators import graph_files, merge
from placegraph.operators.graph import EDGE_KEY, NODE_KEY
from placegraph.operators.relational import lookup_join, union_all
from placegraph.streaming.runner import StreamingJob
from placegraph.workspace import run_concurrently, stage


class GraphLoader(StreamingJob):
    """Maintain node and edge tables from a stream of files.

    An edge is pending until both of its endpoints exist as nodes. Nodes are patched in arrival
    order. Invalid files and records are logged to `skipped`.
    """

    source = "graph_files"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        edge_schema = {**schemas.EDGES, "status": "string", "times_given": "bigint"}
        self.nodes = self._table("nodes", schemas.IMPORTED_NODES, NODE_KEY)
        self.edges = self._table("edges", edge_schema, EDGE_KEY)
        self.skipped = self._log("skipped", graph_files.ERROR_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsers = {"nodes": graph_files.node_records, "edges": graph_files.edge_records}
        parsed = run_concurrently(
            self.spark, parsers, lambda kind: stage(parsers[kind](batch_df))
        )
        nodes_df = parsed["nodes"]
        edges_df = parsed["edges"]
        self.skipped.append(
            graph_files.get_load_errors(nodes_df, edges_df),
            col("export_date"),
            batch_id,
        )
        self._patch_nodes(nodes_df, batch_id)
        self._link_edges(edges_df, batch_id)

    def result(self) -> DataFrame:
        return self.edges.read()

    def _patch_nodes(self, records_df: DataFrame, batch_id: int) -> None:
        batch_keys_df = records_df.select(*NODE_KEY).distinct()
        existing_df = self.nodes.read(before=batch_id).join(
            batch_keys_df, NODE_KEY, "left_semi"
        )
        patched_df = merge.patch_rows(
            existing_df, graph_files.build_node_patches(records_df), NODE_KEY
        )
        self.nodes.upsert(patched_df.filter(merge.is_changed()), batch_id)

    def _link_edges(self, records_df: DataFrame, batch_id: int) -> None:
        """Update edge occurrence counts and resolve the endpoints of incoming and pending edges."""
        batch_counts_df = (
            records_df.groupBy(*EDGE_KEY).agg(count("*").alias("newly_given")).dropna()
        )
        existing_df = self.edges.read(before=batch_id)
        is_pending = col("status") == "pending"
        repeated_df = existing_df.filter(~is_pending).join(
            batch_counts_df, EDGE_KEY, "left_semi"
        )
        edges_df = (
            union_all([batch_counts_df, repeated_df, existing_df.filter(is_pending)])
            .groupBy(*EDGE_KEY)
            .agg(*(F.sum(name).alias(name) for name in ("times_given", "newly_given")))
        )

        node_ids_df = (
            self.nodes.read(before=batch_id + 1).select("id", lit(True)).distinct()
        )
        for endpoint in ("from", "to"):
            edges_df = lookup_join(
                edges_df,
                node_ids_df.toDF(f"{endpoint}_id", f"has_{endpoint}"),
                [f"{endpoint}_id"],
                "left",
            )
        is_linked = col("has_from") & col("has_to")
        changes_df = edges_df.filter(col("newly_given").isNotNull() | is_linked).select(
            *EDGE_KEY,
            when(is_linked, "linked").otherwise("pending").alias("status"),
            (zeroifnull("times_given") + zeroifnull("newly_given")).alias(
                "times_given"
            ),
        )
        self.edges.upsert(changes_df, batch_id)
