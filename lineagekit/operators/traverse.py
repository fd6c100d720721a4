"""Multi-hop reachability over dependency edges (impact analysis).

Breadth-first search as a loop of joins: the frontier is joined with the
de-duplicated edge pairs, nodes already reached are removed with an anti-join,
and the loop ends when the frontier is empty, so cycles and self-loops end it.
Each round's newly reached nodes are checkpointed to the shared checkpoint
folder and the rounds are unioned when read, so no round rewrites earlier ones
and the plan (and the recovery lineage after a lost executor) stays shallow:
every round reads checkpointed data only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def edge_pairs(edges: DataFrame, src: str = "from", dst: str = "to", undirected: bool = False) -> DataFrame:
    """Distinct (src, dst) pairs with both ends set; parallel edges collapse to one."""
    pairs = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull())
    if undirected:
        pairs = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return pairs.distinct()


def reachable(pairs: DataFrame, seeds: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Fewest hops from any seed to every reachable node: node, hops (seeds have 0).

    `pairs` has columns (src, dst) and is followed from src to dst; `seeds` has
    one column `node`.
    """
    # The de-duplicated pairs are read once per round; materialize them once
    # rather than re-reading and de-duplicating the edges every round.
    pairs = pairs.checkpoint()
    first = seeds.select("node").distinct().withColumn("hops", F.lit(0)).checkpoint()
    rounds = [first]
    frontier = first.select("node")
    n_frontier = frontier.count()
    hop = 0
    while n_frontier > 0 and (max_hops is None or hop < max_hops):
        hop += 1
        reached = _union(rounds).select("node")
        step = (pairs.join(frontier.withColumnRenamed("node", "src"), "src")
                .select(F.col("dst").alias("node")).distinct()
                .join(reached, "node", "left_anti"))
        new = step.withColumn("hops", F.lit(hop)).checkpoint()
        n_frontier = new.count()
        if n_frontier:
            rounds.append(new)
        frontier = new.select("node")
    return _union(rounds)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
