"""Jobs over the catalog graph: nodes from `db_objects`, edges from `object_deps`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagekit.operators import filters, graph as g, profile, search, style, traverse
from lineagekit.operators.graph import Graph
from lineagekit.operators.importance import importance
from lineagekit.session import require_checkpoint_dir, work_path
from lineagekit.sources import files
from lineagekit.sources.tables import dependency_edges, object_graph, object_nodes, read_table

NODE_FILTER = "type_desc = 'VIEW' AND owner = 'dbo'"
EDGE_FILTER = "weight >= 20 AND dep_kind = 'reads'"

EDGE_RECORD_SCHEMA = ("id string, `from` string, `to` string, weight bigint, strength string, "
                      "dep_kind string, color struct<color: string>")


def filter_nodes_job(spark: SparkSession, tables_dir: str, predicate: str = NODE_FILTER) -> DataFrame:
    return filters.filter_nodes(object_graph(spark, tables_dir), predicate).nodes


def filter_nodes_by_id_job(spark: SparkSession, tables_dir: str, predicate: str = NODE_FILTER) -> DataFrame:
    return filters.filter_nodes(object_graph(spark, tables_dir), predicate, by_id=True).nodes


def filter_edges_job(spark: SparkSession, tables_dir: str, predicate: str = EDGE_FILTER) -> DataFrame:
    return filters.filter_edges(object_graph(spark, tables_dir), predicate).edges


def filter_edges_by_id_job(spark: SparkSession, tables_dir: str, predicate: str = EDGE_FILTER) -> DataFrame:
    return filters.filter_edges(object_graph(spark, tables_dir), predicate, by_id=True).edges


def edge_weight_threshold_job(spark: SparkSession, tables_dir: str, threshold: float = 10) -> DataFrame:
    return filters.weight_threshold(dependency_edges(spark, tables_dir), threshold)


def graph_search_job(spark: SparkSession, tables_dir: str, text: str = "_agg") -> DataFrame:
    return search.search(object_graph(spark, tables_dir), text).select("id", "hidden")


def graph_search_ignore_case_job(spark: SparkSession, tables_dir: str, text: str = "DIM_") -> DataFrame:
    return search.search(object_graph(spark, tables_dir), text, ignore_case=True).select("id", "hidden")


def graph_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.as_entities(object_graph(spark, tables_dir))


def node_defaults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.node_defaults(object_nodes(spark, tables_dir))


def edge_defaults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.edge_defaults(dependency_edges(spark, tables_dir))


def node_tooltip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.node_tooltip(object_nodes(spark, tables_dir)).select("id", "title")


def edge_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.edge_label(dependency_edges(spark, tables_dir)).select("from", "to", "weight", "label")


def nodes_from_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.nodes_from_edges(read_table(spark, tables_dir, "object_deps"))


def numeric_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.numeric_profile(object_graph(spark, tables_dir))


def categorical_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.categorical_profile(object_graph(spark, tables_dir))


def color_legend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legend of edge dependency kinds, in order of first observation."""
    return style.legend(dependency_edges(spark, tables_dir), "dep_kind", order_by="first_seen")


def color_nodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes = object_nodes(spark, tables_dir)
    return style.color_by(nodes, "type_desc").select("id", "type_desc", "color")


def color_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = dependency_edges(spark, tables_dir)
    return style.color_by(edges, "dep_kind", order_by="first_seen").select("from", "to", "dep_kind", "color")


def size_nodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return style.size_nodes(object_nodes(spark, tables_dir), "size_mb").select("id", "size_mb", "size")


def size_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return style.size_edges(dependency_edges(spark, tables_dir), "weight").select("from", "to", "weight", "width")


def style_reset(graph: Graph) -> DataFrame:
    """Every node and edge with the default color, node size and edge width."""
    nodes = style.size_nodes(style.color_by(graph.nodes, None), None).select(
        F.lit("node").alias("entity"), "id", F.lit(None).cast("string").alias("from"),
        F.lit(None).cast("string").alias("to"), "color", "size",
        F.lit(None).cast("double").alias("width"))
    edges = style.size_edges(style.color_by(graph.edges, None), None).select(
        F.lit("edge").alias("entity"), F.lit(None).cast("string").alias("id"), "from", "to",
        "color", F.lit(None).cast("double").alias("size"), "width")
    return nodes.unionByName(edges)


def style_reset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return style_reset(object_graph(spark, tables_dir))


def view_restyle_job(spark: SparkSession, tables_dir: str, view: str = "owner = 'dbo'") -> DataFrame:
    """Colors from the full graph's legend, shown for the rows of a filtered view."""
    graph = object_graph(spark, tables_dir)
    view_nodes = filters.filter_nodes(graph, view).nodes
    colored = style.color_by(view_nodes, "type_desc", full=graph.nodes)
    return colored.select("id", "owner", "type_desc", "color")


def filter_then_style_view(graph: Graph, node_filter: str, edge_filter: str) -> DataFrame:
    """Filter nodes, then edges; color and size the surviving nodes over the full graph."""
    view = filters.filter_edges(filters.filter_nodes(graph, node_filter), edge_filter)
    styled = style.size_nodes(style.color_by(view.nodes, "type_desc", full=graph.nodes),
                              "size_mb", full=graph.nodes)
    degree = (view.edges.select(F.explode(F.array_distinct(F.array("from", "to"))).alias("id"))
              .groupBy("id").agg(F.count(F.lit(1)).alias("n_edges")))
    return (styled.join(degree, "id", "left")
            .select("id", "color", "size", F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges")))


def filter_then_style_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_then_style_view(object_graph(spark, tables_dir), "owner = 'dbo'", "weight > 10")


def dangling_dependencies(graph: Graph) -> DataFrame:
    """Edge endpoints that equal no node id, with how many edge rows use them.

    A self-loop counts once in n_edges. Endpoint counts aggregate map-side, so
    a hub endpoint costs one row per task before the shuffle.
    """
    ends = graph.edges.select("from", "to", F.explode(F.array_distinct(F.array("from", "to")))
                              .alias("endpoint"))
    counts = ends.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.count(F.when(F.col("from") == F.col("endpoint"), 1)).alias("as_from"),
        F.count(F.when(F.col("to") == F.col("endpoint"), 1)).alias("as_to"))
    ids = graph.nodes.select(F.col("id").alias("endpoint")).distinct()
    return counts.join(ids, "endpoint", "left_anti")


def dangling_dependencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dangling_dependencies(object_graph(spark, tables_dir))


# --- exports -----------------------------------------------------------------

def export_graph_json(graph: Graph, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write styled node and edge records as JSON Lines; return both as read back.

    Nodes get label, shape and size; edges get their id and a nested color.
    Null fields are written out explicitly.
    """
    spark = graph.nodes.sparkSession
    nodes = g.node_defaults(graph.nodes)
    edges = files.nest_edge_color(g.edge_defaults(graph.edges))
    files.write_json_lines(nodes, f"{out_dir}/nodes")
    files.write_json_lines(edges, f"{out_dir}/edges")
    return (files.read_json_lines(spark, f"{out_dir}/nodes", nodes.schema),
            files.read_json_lines(spark, f"{out_dir}/edges", edges.schema))


def graph_export_json_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_path(spark, "graph_export")
    _, edges = export_graph_json(object_graph(spark, tables_dir), out_dir)
    return edges.select("id", "from", "to", "weight", "strength", "dep_kind", "color")


def object_graph_export(spark: SparkSession, nodes_csv: str, edges_csv: str, out_dir: str,
                        node_schema=None, edge_schema=None) -> DataFrame:
    """Load catalog CSV exports, style them and write node and edge records as JSON.

    Returns one row per written record: entity, id, from, to, label, shape,
    size, color (edge color flattened) and title.
    """
    nodes = files.read_node_csv(spark, nodes_csv, node_schema)
    edges = files.read_edge_csv(spark, edges_csv, edge_schema)
    graph = g.normalize(nodes, edges)
    graph = graph.with_nodes(g.node_tooltip(graph.nodes))
    node_rec, edge_rec = export_graph_json(graph, out_dir)
    none = F.lit(None)
    n = node_rec.select(F.lit("node").alias("entity"), "id", none.cast("string").alias("from"),
                        none.cast("string").alias("to"), "label", "shape", "size",
                        none.cast("string").alias("color"), "title")
    e = edge_rec.select(F.lit("edge").alias("entity"), "id", "from", "to",
                        none.cast("string").alias("label"), none.cast("string").alias("shape"),
                        none.cast("double").alias("size"), F.col("color.color").alias("color"),
                        none.cast("string").alias("title"))
    return n.unionByName(e)


def object_search(graph: Graph, text: str, out_dir: str) -> DataFrame:
    """Search, then write every node with its hidden flag as JSON Lines; return it read back."""
    found = g.node_defaults(search.search(graph, text)).select("id", "label", "shape", "size", "hidden")
    files.write_json_lines(found, out_dir)
    return files.read_json_lines(graph.nodes.sparkSession, out_dir, found.schema)


def object_search_job(spark: SparkSession, tables_dir: str, text: str = "ledger",
                      out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_path(spark, "object_search")
    return object_search(object_graph(spark, tables_dir), text, out_dir)


# --- impact analysis ---------------------------------------------------------

def downstream_impact(edges: DataFrame, start: str) -> DataFrame:
    """Objects that depend on `start` directly or through a chain, with the fewest hops."""
    require_checkpoint_dir(edges.sparkSession)
    pairs = traverse.edge_pairs(edges, src="to", dst="from")
    seeds = edges.sparkSession.createDataFrame([(start,)], "node string")
    out = traverse.reachable(pairs, seeds)
    return (out.filter(F.col("node") != F.lit(start))
            .select(F.col("node").alias("object"), F.col("hops").cast("int")))


def upstream_impact(edges: DataFrame, start: str) -> DataFrame:
    """Objects that `start` depends on directly or through a chain, with the fewest hops."""
    require_checkpoint_dir(edges.sparkSession)
    pairs = traverse.edge_pairs(edges, src="from", dst="to")
    seeds = edges.sparkSession.createDataFrame([(start,)], "node string")
    out = traverse.reachable(pairs, seeds)
    return (out.filter(F.col("node") != F.lit(start))
            .select(F.col("node").alias("object"), F.col("hops").cast("int")))


def busiest_source(edges: DataFrame) -> str | None:
    """The `from` value of the most edge rows, ties to the smallest value (a top-1 report)."""
    top = (edges.groupBy("from").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("from").asc()).limit(1).collect())
    return top[0]["from"] if top else None


def multi_hop_search(graph: Graph, text: str, max_hops: int = 2) -> DataFrame:
    """Search names for a text and reveal neighbours up to `max_hops` away, either direction."""
    require_checkpoint_dir(graph.nodes.sparkSession)
    needle = F.lit(text)
    seeds = (graph.nodes.select(F.col("id").alias("node")).filter(F.contains("node", needle))
             .unionByName(graph.edges.select(F.explode(F.array("from", "to")).alias("node"))
                          .filter(F.contains("node", needle))))
    pairs = traverse.edge_pairs(graph.edges, undirected=True)
    hops = traverse.reachable(pairs, seeds, max_hops=max_hops)
    return (graph.nodes.join(hops.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.col("hops").cast("int"), F.col("hops").isNull().alias("hidden")))


def downstream_impact_job(spark: SparkSession, tables_dir: str, start: str = "dw.dim_date") -> DataFrame:
    return downstream_impact(dependency_edges(spark, tables_dir), start)


def upstream_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = dependency_edges(spark, tables_dir)
    start = busiest_source(edges)
    if start is None:
        return spark.createDataFrame([], "object string, hops int")
    return upstream_impact(edges, start)


def multi_hop_search_job(spark: SparkSession, tables_dir: str, text: str = "_hist") -> DataFrame:
    return multi_hop_search(object_graph(spark, tables_dir), text)


def object_importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return importance(dependency_edges(spark, tables_dir))
