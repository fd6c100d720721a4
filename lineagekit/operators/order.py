"""Cycles and build stages of a dependency graph.

Every step is a join over the distinct edges, written to the shared folder before the next one reads it, so
neither a node's edges nor the graph ever has to fit one task. Steps follow the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagekit.operators.traverse import edge_pairs, reachable
from lineagekit.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df`, written once under the shared folder and read back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _between_cycles(pairs: DataFrame, steps: int = 3) -> DataFrame:
    """The edges on cycles or on ways from one cycle to another: ends that lead nowhere are cut off until none is left."""
    n = pairs.count()
    while n:
        for _ in range(steps):
            pairs = (pairs.join(pairs.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                     .join(pairs.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi"))
        pairs = saved(pairs, "cycle-edges")
        before, n = n, pairs.count()
        if n == before:
            break
    return pairs


def cycle_groups(pairs: DataFrame) -> DataFrame:
    """The nodes of `pairs` (src, dst, distinct) that share a cycle with another: node, cycle (its smallest name).

    Each node takes the smallest name from which it can be reached. A node that keeps its own name and all
    nodes of that name that lead back to it are one group; groups found are removed, and the rest is searched again.
    """
    found = []
    pairs = _between_cycles(pairs)
    while not pairs.isEmpty():
        colors = saved(pairs.select(F.col("src").alias("node"), F.col("src").alias("cycle")).distinct(), "colors")
        changed = True
        while changed:
            arriving = pairs.join(colors.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "cycle")
            lower = saved(colors.select("*", F.col("cycle").alias("old")).unionByName(arriving, allowMissingColumns=True)
                          .groupBy("node").agg(F.min("cycle").alias("cycle"), F.max("old").alias("old")), "colors")
            changed = not lower.filter("cycle <> old").isEmpty()
            colors = lower.drop("old")
        inside = (pairs.join(colors.withColumnRenamed("node", "src"), "src")
                  .join(colors.select(F.col("node").alias("dst"), F.col("cycle").alias("to")), "dst").filter("cycle = to"))
        back = reachable(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")), colors.filter("node = cycle"))
        group = saved(back.select("node").join(colors, "node"), "cycles")
        found.append(group)
        for end in ("src", "dst"):
            pairs = pairs.join(group.select(F.col("node").alias(end)), end, "left_anti")
        pairs = _between_cycles(saved(pairs, "cycle-edges"))
    nodes = pairs.select(F.col("src").alias("node"), F.col("src").alias("cycle")).limit(0)
    for group in found:
        nodes = nodes.unionByName(group)
    # What lies between cycles groups with itself only.
    sizes = nodes.groupBy("cycle").count().filter("count > 1").drop("count")
    return nodes.join(sizes, "cycle", "left_semi")


def build_stages(edges: DataFrame) -> DataFrame:
    """When each object of a dependency table can be rebuilt, and the cycles that block an order.

    `edges` has from (the dependent object) and to. Returns object, cycle_group (the smallest name of its cycle, null
    without one), group_size and stage: 0 if nothing outside its cycle is needed, else one more than the highest stage
    among what is. Names are those with both ends of an edge set; self-loops add names but no dependencies.
    """
    named = edge_pairs(edges)
    nodes = named.select(F.col("src").alias("object")).union(named.select("dst")).distinct()
    pairs = saved(named.filter("src <> dst"), "dependencies")
    groups = saved(cycle_groups(pairs), "cycle-groups")
    # Cycles as single nodes leave a graph without any.
    for end in ("src", "dst"):
        pairs = (pairs.join(groups.withColumnRenamed("node", end), end, "left")
                 .withColumn(end, F.coalesce("cycle", end)).drop("cycle"))
    left = saved(pairs.filter("src <> dst").distinct(), "waiting")
    # In each step those that wait for nothing are built; whoever still waits gets a later stage.
    steps = []
    while not left.isEmpty():
        steps.append(left.select(F.col("src").alias("unit"), F.lit(len(steps) + 1).alias("stage")))
        left = saved(left.join(left.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi"), "waiting")
    stages = left.select(F.col("src").alias("unit"), F.lit(0).alias("stage"))
    for step in steps:
        stages = stages.unionByName(step)
    stages = stages.groupBy("unit").agg(F.max("stage").alias("stage"))
    sizes = groups.groupBy("cycle").agg(F.count("*").alias("size"))
    return (nodes.join(groups.withColumnRenamed("node", "object"), "object", "left").join(sizes, "cycle", "left")
            .withColumn("unit", F.coalesce("cycle", "object")).join(stages, "unit", "left")
            .select("object", F.col("cycle").alias("cycle_group"), F.coalesce("size", F.lit(1).cast("bigint")).alias("group_size"),
                    F.coalesce("stage", F.lit(0)).alias("stage")))
