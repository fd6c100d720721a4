"""Row filters over node and edge tables.

Predicates are Spark SQL strings or Columns. A blank predicate keeps every row;
an invalid one raises when the filter is built. Filters compose: each leaves the
other side of the graph unchanged, and filtering the original graph restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineagekit.operators.graph import EDGE_KEYS, NODE_KEY, Graph


def _predicate(predicate: str | Column | None) -> Column | None:
    if predicate is None:
        return None
    if isinstance(predicate, Column):
        return predicate
    if not predicate.strip():
        return None
    return F.expr(predicate)


def filter_rows(df: DataFrame, predicate: str | Column | None, keys=None) -> DataFrame:
    """Keep rows where the predicate is true (null is not true).

    With `keys`, keep every row whose key matches some row that satisfies the
    predicate, so that duplicate or parallel rows travel together. The matching
    keys are de-duplicated before a left-semi join, which Spark plans as a
    broadcast or shuffled hash/sort-merge join depending on their runtime size.
    """
    pred = _predicate(predicate)
    if pred is None:
        return df
    matched = df.filter(pred)
    if not keys:
        return matched
    keys = list(keys)
    return df.join(matched.select(*keys).distinct(), keys, "left_semi")


def filter_nodes(graph: Graph, predicate, by_id: bool = False) -> Graph:
    return graph.with_nodes(filter_rows(graph.nodes, predicate, [NODE_KEY] if by_id else None))


def filter_edges(graph: Graph, predicate, by_id: bool = False) -> Graph:
    return graph.with_edges(filter_rows(graph.edges, predicate, EDGE_KEYS if by_id else None))


def weight_threshold(edges: DataFrame, threshold: float = 10, weight_col: str = "weight") -> DataFrame:
    """Edges whose weight is strictly above the threshold; null weights drop out."""
    return edges.filter(F.col(weight_col) > F.lit(threshold))
