"""Jobs over the statement log (`query_log`).

The log is re-delivered and out of order: a run (`query_id`) can have several
records, and its record with the latest `logged_at` is its current state. Every
job first reduces the log to one row per run; the SQL mining then runs once
per run, partitioned by `query_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagekit.operators import sqltext as st
from lineagekit.sources.tables import object_nodes, query_log

RUN_COLUMNS = ["run_by", "warehouse", "sql", "status", "started_at", "ended_at",
               "rows_produced", "logged_at"]


def record_order() -> F.Column:
    """The order that picks a run's current record: latest `logged_at` first.

    Records logged at the same instant are told apart by their user, status,
    start and a hash of their statement, so the choice never depends on how the
    log was split into files or batches.
    """
    return F.struct(F.col("logged_at"), F.col("run_by"), F.col("status"), F.col("started_at"),
                    F.xxhash64(F.col("sql")).alias("sql_hash"))


def query_runs(log: DataFrame) -> DataFrame:
    """One row per query_id: its record with the latest logged_at (see `record_order`).

    The records are dealt by run into partitions sized by their statements before they are grouped, so
    the text is shuffled once and no task sorts more of it as the log grows.
    """
    cols = [c for c in RUN_COLUMNS if c in log.columns]
    return (log.repartition(st.partitions_for(log, "sql"), "query_id").groupBy("query_id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), record_order()).alias("r"))
            .select("query_id", "r.*"))


def prepared_runs(log: DataFrame, carry=(), runs: DataFrame | None = None) -> DataFrame:
    """The statements of all runs of the log, or of those in `runs`, as `sqltext.prepare` gives documents.

    Runs are single rows in sized partitions already (see `query_runs`).
    """
    runs = query_runs(log) if runs is None else runs
    return runs.select(F.col("query_id").alias(st.DOC), F.col("sql").alias(st.TEXT), *carry)


def _as_run(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(st.DOC, "query_id")


def run_table_refs(log: DataFrame, carry=()) -> DataFrame:
    """Table references of every run, with the run's columns named in `carry`."""
    prepared = prepared_runs(log, carry)
    refs = st.table_refs(prepared)
    if carry:
        refs = refs.join(prepared.select(st.DOC, *carry), st.DOC)
    return _as_run(refs)


def run_names(log: DataFrame) -> DataFrame:
    """Distinct (run, qualified name) pairs with the run's user, status and start."""
    refs = run_table_refs(log, carry=("run_by", "status", "started_at"))
    return (refs.select("query_id", "run_by", "status", "started_at",
                        st.qualified_name().alias("name"))
            .dropDuplicates(["query_id", "name"]))


def pool_name(col: str = "warehouse") -> F.Column:
    """A compute pool name as people mean it: blanks trimmed, letters lower-cased."""
    return F.lower(F.trim(F.col(col)))


def table_hotspots_by_warehouse(log: DataFrame) -> DataFrame:
    """Per (compute pool, referenced name): runs, failed runs, distinct users and last use.

    Pool names are compared trimmed and lower-cased, so `wh_etl ` and `WH_ETL`
    count together; runs without a pool form their own null group. Runs count
    once (their latest record), and a name counts once per run.
    """
    refs = run_table_refs(log, carry=("run_by", "status", "started_at", "warehouse"))
    per_run = (refs.select("query_id", "run_by", "status", "started_at",
                           pool_name().alias("warehouse"), st.qualified_name().alias("name"))
               .dropDuplicates(["query_id", "name"]))
    return per_run.groupBy("warehouse", "name").agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.count(F.when(F.col("status") == "FAILED", 1)).alias("n_failed"),
        F.count_distinct("run_by").alias("n_users"),
        F.max("started_at").alias("last_used"))


def table_usage(log: DataFrame) -> DataFrame:
    """Per referenced name: runs, distinct users, failed runs, first and last use."""
    return run_names(log).groupBy("name").agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.count_distinct("run_by").alias("n_users"),
        F.count(F.when(F.col("status") == "FAILED", 1)).alias("n_failed"),
        F.min("started_at").alias("first_used"),
        F.max("started_at").alias("last_used"))


def user_table_access(log: DataFrame) -> DataFrame:
    """Per (user, name): runs, successful runs, last use. Runs without a user are left out."""
    return (run_names(log).filter(F.col("run_by").isNotNull())
            .groupBy("run_by", "name").agg(
                F.count(F.lit(1)).alias("n_queries"),
                F.count(F.when(F.col("status") == "SUCCESS", 1)).alias("n_succeeded"),
                F.max("started_at").alias("last_used")))


def unused_catalog_objects(log: DataFrame, nodes: DataFrame) -> DataFrame:
    """Catalog tables and views whose id no logged statement reads."""
    candidates = (nodes.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("type_desc").isin("USER_TABLE", "VIEW")).alias("_cand"))
        .filter("_cand").drop("_cand"))
    used = run_table_refs(log).select(st.qualified_name().alias("id")).distinct()
    return candidates.join(used, "id", "left_anti")


def approx_table_popularity(log: DataFrame) -> DataFrame:
    """Runs per referenced name.

    The count is exact: each run names few tables, so its distinct (run, name) pairs are small and
    merge before the shuffle, which costs less than a sketch for each name and task.
    """
    refs = run_table_refs(log).select("query_id", st.qualified_name().alias("name")).distinct()
    return refs.groupBy("name").agg(F.count("*").alias("approx_queries"))


def run_case_columns(log: DataFrame) -> DataFrame:
    return _as_run(st.case_columns(prepared_runs(log)))


def run_case_branches(log: DataFrame) -> DataFrame:
    return _as_run(st.case_branches(prepared_runs(log)))


def run_comments(log: DataFrame) -> DataFrame:
    """Comments of every run, with the run's user for ownership attribution."""
    prepared = prepared_runs(log, carry=("run_by",))
    found = st.comments(prepared).join(prepared.select(st.DOC, "run_by"), st.DOC)
    return _as_run(found).select("query_id", "run_by", "ordinal", "comment")


# --- named jobs: (spark, tables_dir) -> DataFrame ----------------------------

def query_log_table_refs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_table_refs(query_log(spark, tables_dir))


def query_log_case_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_case_columns(query_log(spark, tables_dir))


def query_log_case_branches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_case_branches(query_log(spark, tables_dir))


def query_log_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_comments(query_log(spark, tables_dir))


def table_usage_from_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_usage(query_log(spark, tables_dir))


def user_table_access_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_table_access(query_log(spark, tables_dir))


def unused_catalog_objects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unused_catalog_objects(query_log(spark, tables_dir), object_nodes(spark, tables_dir))


def table_hotspots_by_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_hotspots_by_warehouse(query_log(spark, tables_dir))


def approx_table_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_table_popularity(query_log(spark, tables_dir))
