"""Jobs over the script repository table (`script_files`).

`script_files` has one row per loaded version of a SQL file; a load can repeat
a row whole. The per-script extractors work on every distinct `script_id`; the
catalog reports work on the current scripts: for each path, its highest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineagekit.operators import sqltext as st
from lineagekit.session import require_checkpoint_dir, work_path
from lineagekit.sources import files
from lineagekit.sources.tables import object_nodes, script_files

SCRIPT_COLUMNS = ["script_id", "path", "repo", "version", "sql", "committed_at", "loaded_at"]


def current_scripts(scripts: DataFrame) -> DataFrame:
    """The highest version of every path (repeated rows count once).

    `max_by` aggregates map-side, so a path loaded many times costs one row per
    task before the shuffle on `path`.
    """
    cols = [c for c in SCRIPT_COLUMNS if c in scripts.columns]
    return (scripts.groupBy("path")
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), "version").alias("r"))
            .select("r.*"))


def _as_script(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(st.DOC, "script_id")


def _prepared(scripts: DataFrame, carry=()) -> DataFrame:
    return st.prepare(scripts, "script_id", "sql", carry)


def current_prepared(scripts: DataFrame, carry=()) -> DataFrame:
    """The prepared text of current scripts.

    They are picked from the small columns, so the text is shuffled once, by script.
    """
    newest = scripts.groupBy("path").agg(F.max_by("script_id", "version").alias(st.DOC)).select(st.DOC)
    return _prepared(scripts, carry).join(newest, st.DOC, "left_semi")


def _with_known(rows: DataFrame, nodes: DataFrame, name: str, spread_by: str, parts: int = 16) -> DataFrame:
    """`rows` with known: whether the catalog lists `name`.

    The rows of a popular name are spread over `parts` tasks by the column `spread_by`.
    """
    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part")
    ids = nodes.select(F.col("id").alias(name)).distinct().select(name, F.lit(True).alias("_listed"), part)
    return (rows.withColumn("_part", F.pmod(F.hash(spread_by), F.lit(parts))).join(ids, [name, "_part"], "left")
            .withColumn("known", F.coalesce("_listed", F.lit(False))).drop("_part", "_listed"))


# --- per-script extractors -------------------------------------------------

def table_refs(scripts: DataFrame) -> DataFrame:
    """Every source table reference of every distinct script."""
    return _as_script(st.table_refs(st.prepare(scripts, "script_id", "sql")))


def _renumbered(refs: DataFrame, clause: str) -> DataFrame:
    w = Window.partitionBy("script_id").orderBy("ordinal")
    return (refs.filter(F.col("clause") == clause)
            .withColumn("ordinal", F.row_number().over(w).cast("int")))


def from_tables(scripts: DataFrame) -> DataFrame:
    """References introduced by FROM or a FROM comma list, renumbered per script."""
    return _renumbered(table_refs(scripts), "FROM")


def join_tables(scripts: DataFrame) -> DataFrame:
    """References introduced by any JOIN form, renumbered per script."""
    return _renumbered(table_refs(scripts), "JOIN")


def case_columns(scripts: DataFrame) -> DataFrame:
    return _as_script(st.case_columns(st.prepare(scripts, "script_id", "sql")))


def case_branches(scripts: DataFrame) -> DataFrame:
    return _as_script(st.case_branches(st.prepare(scripts, "script_id", "sql")))


def subqueries(scripts: DataFrame) -> DataFrame:
    return _as_script(st.subqueries(st.prepare(scripts, "script_id", "sql")))


def cte_resolved_refs(scripts: DataFrame) -> DataFrame:
    """Real source tables of every script, CTE names resolved to their bodies' tables."""
    return _as_script(st.cte_resolved_refs(st.prepare(scripts, "script_id", "sql")))


def column_lineage(scripts: DataFrame) -> DataFrame:
    """Output columns of every select list of every script and their source columns."""
    return _as_script(st.column_lineage(st.prepare(scripts, "script_id", "sql")))


def comments(scripts: DataFrame) -> DataFrame:
    return _as_script(st.comments(st.prepare(scripts, "script_id", "sql")))


CASE_REPORT_SCHEMA = "script_id bigint, ordinal int, `Name` string, `Case statement` string"


def write_case_report(cases: DataFrame, path: str) -> DataFrame:
    """Write CASE-derived columns as a headered CSV report; return it as read back.

    One line per CASE column under the headers script_id, ordinal, Name and
    Case statement, with no blank line; RFC 4180 quoting keeps commas, quotes
    and line breaks inside names and statements, and a column without an alias
    has an empty Name field (read back as null). The report is a folder of CSV
    parts written by the executors, so it grows with the corpus.
    """
    report = cases.select("script_id", "ordinal", F.col("name").alias("Name"),
                          F.col("statement").alias("Case statement"))
    files.write_csv_table(report, path)
    spark = cases.sparkSession
    return (spark.read.options(**files.CSV_READ_OPTIONS, multiLine="true")
            .schema(CASE_REPORT_SCHEMA).csv(path))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a fact table as Parquet and return it as read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- catalog reports over current scripts ---------------------------------

def current_refs(scripts: DataFrame) -> DataFrame:
    """References of current scripts with path, committed_at and the qualified name."""
    prepared = current_prepared(scripts, carry=("path", "committed_at"))
    refs = st.table_refs(prepared).join(prepared.select(st.DOC, "path", "committed_at"), st.DOC)
    return _as_script(refs).withColumn("name", st.qualified_name())


def table_reference_counts(scripts: DataFrame) -> DataFrame:
    """Per referenced name: scripts, references, JOIN references, first commit."""
    refs = current_refs(scripts)
    return refs.groupBy("name").agg(
        F.count_distinct("path").alias("n_scripts"),
        F.count(F.lit(1)).alias("n_refs"),
        F.count(F.when(F.col("clause") == "JOIN", 1)).alias("n_join_refs"),
        F.min("committed_at").alias("first_committed"))


def scripts_reading_table(scripts: DataFrame, table: str) -> DataFrame:
    """Current scripts that read `table` (names compared ignoring letter case)."""
    refs = current_refs(scripts).filter(F.lower(F.col("name")) == F.lit(table.lower()))
    return refs.groupBy("path", "script_id").agg(
        F.count(F.lit(1)).alias("n_refs"),
        F.count(F.when(F.col("clause") == "JOIN", 1)).alias("n_join_refs"))


def table_cooccurrence(scripts: DataFrame) -> DataFrame:
    """Pairs of distinct names read by the same current script, with script counts.

    Each of a script's distinct names is paired with those after it (no
    self-join). Pairs are made row by row, never as one array, and their counts
    are aggregated map-side.
    """
    names = (current_refs(scripts).groupBy("path")
             .agg(F.array_sort(F.collect_set("name")).alias("names")))
    later = F.slice("names", F.col("i") + 2, F.size("names"))
    return (names.select("names", F.posexplode("names").alias("i", "name_a"))
            .select("name_a", F.explode(later).alias("name_b"))
            .groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("n_scripts")))


def undocumented_tables(scripts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Names read by current scripts that equal no catalog id."""
    ids = nodes.select(F.col("id").alias("name")).distinct()
    # Counted before the join, so a popular name joins as one row.
    used = (current_refs(scripts).select("name", "path").distinct()
            .groupBy("name").agg(F.count(F.lit(1)).alias("n_scripts")))
    return used.join(ids, "name", "left_anti")


def orphan_scripts(scripts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Current scripts that read tables, none of which the object catalog lists.

    Such scripts read only tables that were dropped, renamed or never
    registered, and are candidates for cleanup review. Names compare exactly
    with the catalog ids. Columns: path, script_id, n_refs, n_distinct_tables.
    """
    refs = _with_known(current_refs(scripts).select("path", "script_id", "name"), nodes, "name", "path")
    return (refs.groupBy("path", "script_id")
            .agg(F.count(F.lit(1)).alias("n_refs"),
                 F.count_distinct("name").alias("n_distinct_tables"),
                 F.max("known").alias("_any_known"))
            .filter(~F.col("_any_known")).drop("_any_known"))


def script_table_edges(scripts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Table-to-script dependency edges for the graph tools.

    from is the qualified table name, to is the script path; weight counts the
    references; known says whether the catalog lists the table.
    """
    edges = (current_refs(scripts).groupBy(F.col("name").alias("from"), F.col("path").alias("to"))
             .agg(F.count(F.lit(1)).alias("weight")))
    return (_with_known(edges, nodes, "from", "to")
            .select("from", "to", "weight",
                    F.when(F.col("weight") > 50, "high").otherwise("medium").alias("strength"), "known"))


def script_version_table_changes(scripts: DataFrame) -> DataFrame:
    """Names added or dropped between consecutive versions of each path.

    The text is mined once. Every distinct (path, version, name) row is sent
    twice: to its own version (the name is present there) and to the next
    version (the name was present before). Marker rows with a null name record
    which versions exist. One shuffle by (path, version) then brings together
    everything a version needs; a window over (path, version) says whether the
    version and its predecessor exist, and an aggregate over the names, which
    keeps that partitioning, says in which of the two each name occurs.
    """
    prepared = _prepared(scripts, carry=("path", "version"))
    names = (st.table_refs(prepared).join(prepared.select(st.DOC, "path", "version"), st.DOC)
             .select("path", "version", st.qualified_name().alias("name")).distinct())
    null_name = F.lit(None).cast("string")
    marks = scripts.select("path", "version").distinct().select("path", "version", null_name.alias("name"))

    def both(is_marker: bool) -> F.Column:
        kind = F.lit(is_marker)
        return F.explode(F.array(
            F.struct(F.col("version").alias("v"), kind.alias("marker"), F.lit(True).alias("cur")),
            F.struct((F.col("version") + 1).alias("v"), kind.alias("marker"), F.lit(False).alias("cur"))))

    rows = (names.select("path", "name", both(False).alias("e"))
            .unionByName(marks.select("path", "name", both(True).alias("e")))
            .select("path", F.col("e.v").alias("version"), "name", "e.marker", "e.cur"))
    w = Window.partitionBy("path", "version")
    exists = F.max(F.col("marker") & F.col("cur")).over(w)
    has_prev = F.max(F.col("marker") & ~F.col("cur")).over(w)
    rows = rows.filter(F.col("version") > 1).withColumn("_ok", exists & has_prev)
    per_name = (rows.filter(F.col("_ok") & ~F.col("marker"))
                .groupBy("path", "version", "name")
                .agg(F.max("cur").alias("in_cur"), F.max(~F.col("cur")).alias("in_prev")))
    return (per_name.filter(F.col("in_cur") != F.col("in_prev"))
            .select("path", F.col("version").cast("int"), "name",
                    F.when(F.col("in_cur"), F.lit("added")).otherwise(F.lit("dropped")).alias("change")))


def reference_drift_by_repo(scripts: DataFrame) -> DataFrame:
    """Per repository and commit week, source tables added and dropped across versions.

    Builds on `script_version_table_changes`: each change is dated by the commit
    of the version that made it, and weeks start on Monday (UTC). Columns: repo,
    week (DATE), n_added and n_dropped (changes), n_paths (paths that changed),
    n_tables (distinct names that changed).
    """
    versions = scripts.select("path", "version", "repo", "committed_at").dropDuplicates(["path", "version"])
    changes = script_version_table_changes(scripts).join(versions, ["path", "version"])
    return (changes.withColumn("week", F.to_date(F.date_trunc("week", "committed_at")))
            .groupBy("repo", "week").agg(
                F.count(F.when(F.col("change") == "added", 1)).alias("n_added"),
                F.count(F.when(F.col("change") == "dropped", 1)).alias("n_dropped"),
                F.count_distinct("path").alias("n_paths"),
                F.count_distinct("name").alias("n_tables")))


def current_case_branches(scripts: DataFrame) -> DataFrame:
    prepared = current_prepared(scripts, carry=("path",))
    return (st.case_branches(prepared).join(prepared.select(st.DOC, "path"), st.DOC))


def distinct_case_rules(scripts: DataFrame) -> DataFrame:
    """Each distinct (condition, value) branch across current scripts."""
    return current_case_branches(scripts).groupBy("condition", "value").agg(
        F.count(F.lit(1)).alias("n_branches"), F.count_distinct("path").alias("n_scripts"))


def case_column_search(scripts: DataFrame, name: str) -> DataFrame:
    """Definitions of a derived column, by name ignoring letter case, in current scripts."""
    prepared = current_prepared(scripts, carry=("path",))
    cols = st.case_columns(prepared).filter(F.lower(F.col("name")) == F.lit(name.lower()))
    return (cols.join(prepared.select(st.DOC, "path"), st.DOC)
            .select("path", F.col(st.DOC).alias("script_id"), "ordinal", "name", "statement"))


def script_complexity(scripts: DataFrame) -> DataFrame:
    """Review score inputs per current script: references, CASE columns, branches, subqueries.

    Four extractors read the same documents, so the current scripts and one
    token table serving all four are each materialized once with `checkpoint()`
    (to the shared checkpoint folder; both keep their partitioning by script),
    instead of reading, de-duplicating and tokenizing the text four times.
    """
    require_checkpoint_dir(scripts.sparkSession)
    prepared = current_prepared(scripts, carry=("path",)).checkpoint()
    t = st.shared_tokens(prepared).checkpoint()
    refs = (st.table_refs(prepared, t).withColumn("name", st.qualified_name())
            .groupBy(st.DOC).agg(F.count(F.lit(1)).alias("n_refs"),
                                 F.count_distinct("name").alias("n_distinct_tables"),
                                 F.max("depth").alias("max_depth")))
    cols = st.case_columns(prepared, t).groupBy(st.DOC).agg(F.count(F.lit(1)).alias("n_case_columns"))
    branches = st.case_branches(prepared, t).groupBy(st.DOC).agg(F.count(F.lit(1)).alias("n_branches"))
    subs = st.subqueries(prepared, t).groupBy(st.DOC).agg(F.count(F.lit(1)).alias("n_subqueries"))
    out = prepared.select(st.DOC, "path")
    for part in (refs, cols, branches, subs):
        out = out.join(part, st.DOC, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "path", F.col(st.DOC).alias("script_id"),
        F.coalesce("n_refs", zero).alias("n_refs"),
        F.coalesce("n_distinct_tables", zero).alias("n_distinct_tables"),
        F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth"),
        F.coalesce("n_case_columns", zero).alias("n_case_columns"),
        F.coalesce("n_branches", zero).alias("n_branches"),
        F.coalesce("n_subqueries", zero).alias("n_subqueries"))


# --- named jobs: (spark, tables_dir) -> DataFrame ----------------------------

def sql_table_refs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_refs(script_files(spark, tables_dir))


def sql_from_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return from_tables(script_files(spark, tables_dir))


def sql_join_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_tables(script_files(spark, tables_dir))


def sql_case_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_columns(script_files(spark, tables_dir))


def sql_case_branches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_branches(script_files(spark, tables_dir))


def sql_subqueries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subqueries(script_files(spark, tables_dir))


def cte_resolved_table_refs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cte_resolved_refs(script_files(spark, tables_dir))


def sql_column_lineage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_lineage(script_files(spark, tables_dir))


def sql_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments(script_files(spark, tables_dir))


def source_table_report_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every table reference of every script file as one Parquet fact table."""
    out_path = out_path or work_path(spark, "source_table_report")
    return write_table(table_refs(script_files(spark, tables_dir)), out_path)


def case_report_write_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the CASE-column report of every script file as CSV and read it back."""
    out_path = out_path or work_path(spark, "case_report")
    return write_case_report(case_columns(script_files(spark, tables_dir)), out_path)


def business_rule_catalog_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every branch of every outermost CASE of every script file as a table."""
    out_path = out_path or work_path(spark, "business_rule_catalog")
    return write_table(case_branches(script_files(spark, tables_dir)), out_path)


def table_reference_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_reference_counts(script_files(spark, tables_dir))


def scripts_reading_table_job(spark: SparkSession, tables_dir: str, table: str = "dw.fact_orders") -> DataFrame:
    return scripts_reading_table(script_files(spark, tables_dir), table)


def table_cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_cooccurrence(script_files(spark, tables_dir))


def undocumented_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return undocumented_tables(script_files(spark, tables_dir), object_nodes(spark, tables_dir))


def orphan_scripts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_scripts(script_files(spark, tables_dir), object_nodes(spark, tables_dir))


def script_table_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return script_table_edges(script_files(spark, tables_dir), object_nodes(spark, tables_dir))


def script_version_table_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return script_version_table_changes(script_files(spark, tables_dir))


def script_reference_drift_by_repo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reference_drift_by_repo(script_files(spark, tables_dir))


def distinct_case_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_case_rules(script_files(spark, tables_dir))


def case_column_search_job(spark: SparkSession, tables_dir: str, name: str = "state") -> DataFrame:
    return case_column_search(script_files(spark, tables_dir), name)


def script_complexity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return script_complexity(script_files(spark, tables_dir))
