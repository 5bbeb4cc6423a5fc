"""PageRank over the property graph, treating edges as undirected."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, inline, lit, struct

from placegraph.domain import NODE_SETS, PROXIMITY_EDGES
from placegraph.functions.text import look_up
from placegraph.operators import networks
from placegraph.operators.access import count_shows_per_venue
from placegraph.operators.relational import lookup_join, union_all
from placegraph.workspace import stage


def compute_centrality(
    tables: Mapping[str, DataFrame], pairs: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each node's `degree` and PageRank `score`. Shows at unknown venues are isolated.

    A show's only neighbour is its venue, so all shows at a venue have the same score and are
    collapsed into one weighted node during iteration. This removes most of the graph and avoids
    skew from venues with many shows.
    """

    def node_id(label: Column | str, id_column: str) -> Column:
        return concat_ws(":", lit(label), id_column)

    venue_node = node_id("Venue", "venue_id").alias("venue")
    poi_label = look_up(
        col("kind"), {edge.poi_kind: edge.to_label for edge in PROXIMITY_EDGES}
    )
    show_counts = count_shows_per_venue(
        tables["shows"].filter(col("venue_id") != "")
    ).join(
        tables["venues"].select(col("id").alias("venue_id")), "venue_id", "left_semi"
    )
    undirected_edges = show_counts.select(
        venue_node,
        node_id("Event", "venue_id").alias("other"),
        col("shows").alias("copies"),
    ).union(pairs.select(venue_node, node_id(poi_label, "poi_id"), lit(1)))

    def make_edge(source: str, target: str, weight: Column) -> Column:
        return struct(
            col(source).alias("source"),
            col(target).alias("target"),
            weight.alias("copies"),
        )

    edge_pair = array(
        make_edge("other", "venue", col("copies")), make_edge("venue", "other", lit(1))
    )
    edges = stage(undirected_edges.select(inline(edge_pair)))
    degrees = edges.groupBy(col("target").alias("node")).agg(
        F.sum("copies").alias("degree")
    )
    weighted_edges = lookup_join(
        edges, degrees.withColumnRenamed("node", "source"), ["source"]
    ).withColumn("share", col("copies") / col("degree"))
    scores = degrees.join(networks.page_rank(weighted_edges, iterations), "node")

    all_nodes = union_all(
        tables[node_set.dataset].select(
            lit(node_set.label).alias("label"),
            "id",
            node_id(
                node_set.label, "venue_id" if node_set.dataset == "shows" else "id"
            ).alias("node"),
        )
        for node_set in NODE_SETS
    )
    return (
        lookup_join(all_nodes, scores, ["node"], "left")
        .select("label", "id", "degree", "score")
        .fillna({"degree": 0, "score": networks.BASE_SCORE})
    )
