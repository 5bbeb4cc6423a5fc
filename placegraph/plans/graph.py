"""Queries that build the property graph, import its exports and rank its nodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placegraph.jobs.graph_import import GraphStore, import_files, import_folder
from placegraph.operators import centrality, graph, graph_files
from placegraph.plans.festival import FestivalData
from placegraph.sources import graph_folders
from placegraph.sources.inputs import InputTables, InputLocation
from placegraph.workspace import releases_stages, new_scratch_path


@releases_stages
def graph_nodes(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Build one labelled node per cleaned show, venue, parking, bike station and bus stop."""
    return graph.build_nodes(FestivalData(spark, data_dir).tables())


@releases_stages
def graph_edges(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Build directed edges from shows to their venues, and from venues to nearby transport POIs."""
    festival = FestivalData(spark, data_dir)
    return graph.build_edges(festival.shows(), festival.near_pairs())


@releases_stages
def node_props(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Serialise each node's non-null properties to JSON for loading into a graph database."""
    return graph.to_node_documents(graph_nodes(spark, data_dir))


@releases_stages
def edge_endpoint_match(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Return the edges kept by a load into an empty store: those whose endpoints both exist."""
    festival = FestivalData(spark, data_dir)
    edges = graph.build_edges(festival.shows(), festival.near_pairs())
    return graph.drop_dangling_edges(edges, graph.build_nodes(festival.tables()))


@releases_stages
def hub_rank(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Compute the degree and PageRank of every node."""
    festival = FestivalData(spark, data_dir)
    return centrality.compute_centrality(festival.tables(), festival.near_pairs())


@releases_stages
def merge_nodes(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Merge all exported node files in date order and return the resulting node table."""
    files = InputTables(spark, data_dir).read("graph_files")
    store = GraphStore(spark, new_scratch_path(spark, "graph"))
    import_files(files.filter(col("file_name").startswith("nodes_")), store)
    return store.typed_nodes()


@releases_stages
def merge_edges(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Load all exports and return the deduplicated edges whose endpoints existed at load time."""
    store = GraphStore(spark, new_scratch_path(spark, "graph"))
    import_files(InputTables(spark, data_dir).read("graph_files"), store)
    return store.edges()


@releases_stages
def graph_folder_import(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Write the exports to a folder, import it, and return nodes with properties and degrees."""
    export_dir = new_scratch_path(spark, "exports")
    store = GraphStore(spark, new_scratch_path(spark, "graph"))
    graph_folders.write(InputTables(spark, data_dir).read("graph_files"), export_dir)
    import_folder(export_dir, store)
    return graph.with_degrees(store.nodes(), store.edges())


@releases_stages
def dangling_edges(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Find the exported edges that are dropped on load because an endpoint node is missing."""
    return graph_files.find_dangling_edges(
        InputTables(spark, data_dir).read("graph_files")
    )


@releases_stages
def graph_counts(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Count the nodes and edges submitted in each export, by label and type."""
    return graph_files.count_submitted_records(
        InputTables(spark, data_dir).read("graph_files")
    )
