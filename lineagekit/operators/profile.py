"""Feature discovery: numeric ranges and low-cardinality text columns.

Numeric ranges drive sizing; text columns with few distinct values drive coloring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from lineagekit.operators.graph import Graph

# The most distinct values a column may hold and still be offered for coloring.
CATEGORY_LIMIT = 20

# Style and key columns never offered for coloring.
NODE_BLACKLIST = ("shape", "label", "id")
EDGE_BLACKLIST = ("color", "from", "to", "id")


def _numeric_columns(df: DataFrame):
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _clean(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        c = F.nanvl(c, F.lit(None).cast("double"))
    return c.cast("double")


def numeric_ranges(df: DataFrame, entity: str) -> DataFrame:
    """min and max of every numeric column in one pass, ignoring null and NaN."""
    spark = df.sparkSession
    cols = _numeric_columns(df)
    schema = "entity string, feature string, min_value double, max_value double, sizable boolean"
    if not cols:
        return spark.createDataFrame([], schema)
    aggs = []
    for i, name in enumerate(cols):
        aggs += [F.min(_clean(df, name)).alias(f"lo{i}"), F.max(_clean(df, name)).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    stacked = [F.struct(F.lit(entity).alias("entity"), F.lit(name).alias("feature"),
                        F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"),
                        F.lit(name != "size").alias("sizable"))
               for i, name in enumerate(cols)]
    return wide.select(F.explode(F.array(*stacked)).alias("r")).select("r.*")


def numeric_profile(graph: Graph) -> DataFrame:
    """Ranges of the numeric node and edge columns; every feature but `size` can size."""
    return numeric_ranges(graph.nodes, "node").unionByName(numeric_ranges(graph.edges, "edge"))


def _text_columns(df: DataFrame, blacklist) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType) and f.name not in blacklist]


def low_cardinality(df: DataFrame, entity: str, blacklist, limit: int = CATEGORY_LIMIT) -> DataFrame:
    """Text columns with at most `limit` distinct non-null values, counted exactly.

    Every value becomes a row with its column's name; equal rows merge before they are shuffled, so a
    column sends each of its values once per task.
    """
    spark: SparkSession = df.sparkSession
    cols = _text_columns(df, blacklist)
    if not cols:
        return spark.createDataFrame([], "entity string, feature string, n_distinct bigint")
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").alias("value")) for c in cols])).alias("r")).select("r.*")
    # A column of nulls only has no distinct value and still counts.
    counts = cells.distinct().groupBy("feature").agg(F.count("value").alias("n_distinct"))
    return counts.filter(F.col("n_distinct") <= limit).select(F.lit(entity).alias("entity"), "feature", "n_distinct")


def categorical_profile(graph: Graph, limit: int = CATEGORY_LIMIT) -> DataFrame:
    return low_cardinality(graph.nodes, "node", NODE_BLACKLIST, limit).unionByName(
        low_cardinality(graph.edges, "edge", EDGE_BLACKLIST, limit))
