"""How much a dependency graph leans on each of its objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagekit.operators.order import saved
from lineagekit.operators.traverse import edge_pairs


def importance(edges: DataFrame, damping: float = 0.85, tolerance: float = 0.004, steps: int = 3) -> DataFrame:
    """PageRank of each object, where a dependent object passes its importance on to what it depends on.

    `edges` has from (the dependent object) and to. Returns object, n_direct (distinct objects that depend on it
    directly) and importance, which sums to 1. Self-loops add names but no dependencies.

    Objects without dependencies pass their importance to all objects alike, which only scales the result. So
    every object starts with 1 to give, the shares are summed up, and the sums are scaled at the end. An object
    gives on what it has received since it last gave, until nobody holds more than `tolerance`; every
    value is then within that fraction of the exact one. A graph without cycles ends after its longest chain. The sums are written once
    for `steps` turns.
    """
    named = edge_pairs(edges)
    nodes = named.select(F.col("src").alias("object")).union(named.select("dst")).distinct()
    pairs = named.filter("src <> dst")
    shares = pairs.groupBy("src").agg((damping / F.count("*")).alias("share"))
    pairs = saved(pairs.join(shares, "src"), "dependencies")
    state = saved(nodes.select("object", F.lit(0.0).alias("given"), F.lit(1.0).alias("held")), "importance")
    giving = F.col("held") > tolerance
    while not state.filter(giving).isEmpty():
        for _ in range(steps):
            passed = (pairs.join(state.filter(giving).withColumnRenamed("object", "src"), "src")
                      .select(F.col("dst").alias("object"), F.lit(0.0).alias("given"), (F.col("held") * F.col("share")).alias("held")))
            kept = state.select("object", (F.col("given") + F.when(giving, F.col("held")).otherwise(0.0)).alias("given"),
                                F.when(giving, 0.0).otherwise(F.col("held")).alias("held"))
            state = kept.unionByName(passed).groupBy("object").agg(F.sum("given").alias("given"), F.sum("held").alias("held"))
        state = saved(state, "importance")
    total = state.agg(F.sum(F.col("given") + F.col("held"))).first()[0]
    direct = pairs.groupBy(F.col("dst").alias("object")).agg(F.count("*").alias("n_direct"))
    return (state.join(direct, "object", "left")
            .select("object", F.coalesce("n_direct", F.lit(0).cast("bigint")).alias("n_direct"),
                    ((F.col("given") + F.col("held")) / F.lit(total)).alias("importance")))
