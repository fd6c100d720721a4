"""The object graph: node and edge DataFrames, key checks and default styles.

A graph is two DataFrames. Edges need `from` and `to`; nodes need `id`. Every
other column is a feature that travels with its row. Parallel edges, self-loops
and endpoints without a node row are ordinary data and are kept.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NODE_KEY = "id"
EDGE_KEYS = ("from", "to")

DEFAULT_COLOR = "#97C2FC"
DEFAULT_SHAPE = "dot"
DEFAULT_NODE_SIZE = 7.0
DEFAULT_EDGE_WIDTH = 1.0
EDGE_ID_SEPARATOR = "__"


class Graph(NamedTuple):
    """An immutable pair of node and edge DataFrames."""

    nodes: DataFrame
    edges: DataFrame
    directed: bool = True

    def with_nodes(self, nodes: DataFrame) -> "Graph":
        return self._replace(nodes=nodes)

    def with_edges(self, edges: DataFrame) -> "Graph":
        return self._replace(edges=edges)


def require_columns(df: DataFrame, columns, what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} table lacks required column(s) {missing}; "
                         f"it has {df.columns}")


def _keys_as_text(df: DataFrame, keys) -> DataFrame:
    casts = {k: F.col(f"`{k}`").cast("string") for k in keys
             if dict(df.dtypes)[k] != "string"}
    return df.withColumns(casts) if casts else df


def normalize_edges(edges: DataFrame) -> DataFrame:
    """Check the edge keys, keep them as text and drop rows missing an endpoint."""
    require_columns(edges, EDGE_KEYS, "edge")
    edges = _keys_as_text(edges, EDGE_KEYS)
    return edges.filter(F.col("from").isNotNull() & F.col("to").isNotNull())


def normalize_nodes(nodes: DataFrame) -> DataFrame:
    """Check the node key, keep it as text and drop rows without an id."""
    require_columns(nodes, [NODE_KEY], "node")
    nodes = _keys_as_text(nodes, [NODE_KEY])
    return nodes.filter(F.col(NODE_KEY).isNotNull())


def normalize(nodes: DataFrame | None, edges: DataFrame) -> Graph:
    """Build a graph; without a node table the nodes come from the edge endpoints."""
    edges = normalize_edges(edges)
    nodes = normalize_nodes(nodes) if nodes is not None else endpoint_ids(edges)
    return Graph(nodes, edges)


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct values of both endpoint columns, as a one-column `id` table.

    `explode` keeps this a narrow step; `distinct` aggregates map-side before
    the shuffle, so a hub endpoint holding many edges costs one row per task.
    """
    return (edges.select(F.explode(F.array(F.col("from"), F.col("to"))).alias(NODE_KEY))
            .distinct())


def node_defaults(nodes: DataFrame) -> DataFrame:
    """label = id, shape = dot, size = 7; columns of those names are overwritten."""
    return nodes.withColumns({
        "label": F.col(NODE_KEY),
        "shape": F.lit(DEFAULT_SHAPE),
        "size": F.lit(DEFAULT_NODE_SIZE),
    })


def edge_id(frm: Column | str = "from", to: Column | str = "to") -> Column:
    frm = F.col(frm) if isinstance(frm, str) else frm
    to = F.col(to) if isinstance(to, str) else to
    return F.concat(frm, F.lit(EDGE_ID_SEPARATOR), to)


def edge_defaults(edges: DataFrame) -> DataFrame:
    """id = from + '__' + to (not unique) and the default color."""
    return edges.withColumns({"id": edge_id(), "color": F.lit(DEFAULT_COLOR)})


def nodes_from_edges(edges: DataFrame) -> DataFrame:
    """Nodes of a graph given only its edges, with default styles."""
    return node_defaults(endpoint_ids(normalize_edges(edges)))


def _text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def node_tooltip(nodes: DataFrame, type_col: str = "type_desc",
                 created_col: str = "create_date", modified_col: str = "modify_date") -> DataFrame:
    """Hover text from the object type and its dates, each shown exactly as stored."""
    return nodes.withColumn("title", F.concat(
        F.lit("type:"), _text_or_empty(type_col),
        F.lit("<br>create date: "), _text_or_empty(created_col),
        F.lit("<br>modify date: "), _text_or_empty(modified_col)))


def edge_label(edges: DataFrame, weight_col: str = "weight") -> DataFrame:
    """The edge label is its weight as decimal text; a null weight gives a null label."""
    return edges.withColumn("label", F.col(weight_col).cast("string"))


def as_entities(graph: Graph) -> DataFrame:
    """Nodes and edges as one table of keys, tagged with their entity kind."""
    nodes = graph.nodes.select(
        F.lit("node").alias("entity"), F.col(NODE_KEY).alias("id"),
        F.lit(None).cast("string").alias("from"), F.lit(None).cast("string").alias("to"))
    edges = graph.edges.select(
        F.lit("edge").alias("entity"), F.lit(None).cast("string").alias("id"),
        F.col("from"), F.col("to"))
    return nodes.unionByName(edges)
