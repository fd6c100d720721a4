"""Readers for the warehouse estate tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagekit.operators.graph import Graph, normalize


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def object_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog objects as graph nodes: `db_objects` rows with a non-null id."""
    return read_table(spark, tables_dir, "db_objects").filter(F.col("id").isNotNull())


def dependency_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed dependencies as graph edges: `object_deps` rows with both ends set."""
    return read_table(spark, tables_dir, "object_deps").filter(
        F.col("from").isNotNull() & F.col("to").isNotNull())


def object_graph(spark: SparkSession, tables_dir: str) -> Graph:
    """The catalog graph: nodes from `db_objects`, edges from `object_deps`."""
    return normalize(read_table(spark, tables_dir, "db_objects"),
                     read_table(spark, tables_dir, "object_deps"))


def script_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "script_files")


def query_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "query_log")


def job_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_configs")
