"""Name search with a one-hop neighbourhood.

A node is visible when its lowercased id contains the text, or when it is an
endpoint of an edge where either endpoint contains the text. The tests are
literal substring tests (`%` and `_` are plain characters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagekit.operators.graph import NODE_KEY, Graph


def matched_endpoints(edges: DataFrame, text: str, ignore_case: bool = False) -> DataFrame:
    """Distinct endpoint values of the edges where either end contains the text.

    The edge scan is a single filter; endpoints are exploded and de-duplicated
    (map-side first) so a hub that matches many edges becomes one row before
    the join with the nodes. The join is an equi-join on `id`, never a join on
    `id = from OR id = to`.
    """
    frm, to = F.col("from"), F.col("to")
    needle = F.lit(text.lower() if ignore_case else text)
    if ignore_case:
        hit = F.contains(F.lower(frm), needle) | F.contains(F.lower(to), needle)
    else:
        hit = F.contains(frm, needle) | F.contains(to, needle)
    return (edges.filter(hit)
            .select(F.explode(F.array(frm, to)).alias(NODE_KEY))
            .distinct())


def search(graph: Graph, text: str, ignore_case: bool = False) -> DataFrame:
    """Every node row with a `hidden` flag; visible rows are matches and their neighbours.

    By default the text is used as given, ids are lowercased and endpoints are
    not. With `ignore_case` the text, ids and endpoints are all lowercased.
    """
    text = text or ""
    needle = F.lit(text.lower() if ignore_case else text)
    near = matched_endpoints(graph.edges, text, ignore_case).withColumn("_near", F.lit(True))
    own = F.contains(F.lower(F.col(NODE_KEY)), needle)
    return (graph.nodes.join(near, NODE_KEY, "left")
            .withColumn("hidden", ~(own | F.coalesce(F.col("_near"), F.lit(False))))
            .drop("_near"))
