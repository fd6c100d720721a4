"""Matching the names that people write to the objects of the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagekit.plans.querylog import table_usage
from lineagekit.plans.scripts import table_reference_counts
from lineagekit.sources.tables import object_nodes, query_log, read_table, script_files


def loose_form(name: Column) -> Column:
    """A name without blanks around it, in lower case; without a dot, its first `__` stands for one."""
    plain = F.lower(F.trim(name))
    return F.when(F.contains(plain, F.lit(".")), plain).otherwise(F.regexp_replace(plain, r"(?s)\A(.*?)__", "$1."))


def match_names(names: DataFrame, nodes: DataFrame) -> DataFrame:
    """`names` (one row for each name) with the catalog object that each one means.

    Adds match, n_candidates and object. An id equal to the name is an `exact` match; else ids of the same loose form are
    a `loose` one; else a name without a schema is a `table` match for ids with that table name. n_candidates
    counts the ids that fit, and object is the id if only one does.
    """
    def candidates(ids: DataFrame, key: str, rule: str) -> DataFrame:
        return ids.filter(F.col(key).isNotNull()).groupBy(key).agg(F.struct(F.count("*").alias("n"), F.min("id").alias("id")).alias(rule))

    loose = loose_form(F.col("id"))
    ids = nodes.filter("id is not null").select("id").distinct().select("id", F.col("id").alias("name"), loose.alias("loose_name"))
    dot = F.instr("loose_name", ".")
    ids = ids.withColumn("table_name", F.when(dot > 0, F.col("loose_name").substr(dot + 1, F.length("loose_name"))))
    rows = names.withColumn("loose_name", loose_form(F.col("name")))
    rows = rows.withColumn("table_name", F.when(~F.contains("loose_name", F.lit(".")), F.col("loose_name")))
    for key, rule in (("name", "exact"), ("loose_name", "loose"), ("table_name", "table")):
        rows = rows.join(candidates(ids, key, rule), key, "left")
    found = F.coalesce("exact", "loose", "table")
    match = F.coalesce(*[F.when(F.col(rule).isNotNull(), rule) for rule in ("exact", "loose", "table")], F.lit("none"))
    return rows.select(*names.columns, match.alias("match"), F.coalesce(found["n"], F.lit(0).cast("bigint")).alias("n_candidates"),
                       F.when(found["n"] == 1, found["id"]).alias("object"))


def name_matching(edges: DataFrame, scripts: DataFrame, log: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every name in dependencies, current scripts and query runs, matched to the catalog (see `match_names`).

    Columns: name, in_deps, in_scripts, in_log, match, n_candidates and object.
    """
    places = {
        "in_deps": edges.select(F.explode(F.array("from", "to")).alias("name")).filter("name is not null"),
        "in_scripts": table_reference_counts(scripts).select("name"),
        "in_log": table_usage(log).select("name"),
    }
    rows = None
    for place in places:
        found = places[place].select("name", *[F.lit(p == place).alias(p) for p in places])
        rows = found if rows is None else rows.unionByName(found)
    return match_names(rows.groupBy("name").agg(*[F.max(p).alias(p) for p in places]), nodes)


def name_matching_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_matching(read_table(spark, tables_dir, "object_deps"), script_files(spark, tables_dir), query_log(spark, tables_dir),
                         object_nodes(spark, tables_dir))
