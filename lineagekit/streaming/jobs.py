"""Incremental jobs: mine scripts and logged statements as their files arrive.

Each job is a Structured Streaming query over a file source. Output is written
with `foreachBatch` under a folder named by the batch id, so a batch replayed
after a failure overwrites its own output instead of adding to it, and a
restart from the checkpoint neither loses nor repeats rows.

* Append jobs drop repeated keys with streaming `dropDuplicates`, whose state
  store remembers every key across batches and restarts, then append the mined
  rows of the new keys.
* Upsert jobs keep a `BucketedTable`: a batch reads the buckets that hold its
  keys, merges its rows into them with order-independent rules (highest version
  wins, latest record wins, sets union) and rewrites those buckets only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagekit.operators import sqltext as st
from lineagekit.plans import querylog, scripts as sp
from lineagekit.session import work_path
from lineagekit.streaming.buckets import BucketedTable

REF_COLUMNS = ["ordinal", "clause", "join_type", "schema_name", "table_name", "alias", "depth"]
_REF_TYPES = ["int", "string", "string", "string", "string", "string", "int"]


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder, or one table file given by its path.

    A file source watches a folder; a single table file is watched through its
    folder with a file-name filter.
    """
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = jpath.getParent().toString()
    return reader.parquet(path)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               once: bool = True):
    """Run a foreachBatch query over everything available now, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to the folder has ended."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All batch folders of an append-only output table."""
    try:
        return spark.read.schema(schema).parquet(f"{root}/batch=*")
    except Exception as exc:  # no batch folder yet: an empty table
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# --- append: table references of every logged run ------------------------------

RUN_REF_SCHEMA = ("query_id bigint, run_by string, started_at timestamp, ordinal int, clause string, "
                  "join_type string, schema_name string, table_name string, alias string, depth int")

_ORDER_TYPE = "struct<logged_at:timestamp,run_by:string,status:string,started_at:timestamp,sql_hash:bigint>"

# Stored rows also carry the batch that wrote them. A table of its own holds, per
# run, the last batch that mined it and the order key of the record it was mined from.
_RUN_REF_STORED = RUN_REF_SCHEMA + ", batch bigint"
_MINED_SCHEMA = f"query_id bigint, batch bigint, rkey {_ORDER_TYPE}"

_RECORD_COLUMNS = ["query_id", "logged_at", "run_by", "status", "started_at", "sql"]


def _batch_winners(batch: DataFrame, previous_keys: DataFrame) -> DataFrame:
    """Each run's best record in the batch, kept only if it beats the run's stored key."""
    best = (batch.groupBy("query_id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in _RECORD_COLUMNS[1:]]),
                          querylog.record_order()).alias("r"),
                 F.max(querylog.record_order()).alias("rkey"))
            .select("query_id", "r.*", "rkey"))
    held = previous_keys.select("query_id", F.col("rkey").alias("_held"))
    return (best.join(held, "query_id", "left")
            .filter(F.col("_held").isNull() | (F.col("rkey") > F.col("_held"))).drop("_held"))


def query_log_refs_stream(spark: SparkSession, log_path: str, out_dir: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Append the table references of each run; the result follows each run's latest record.

    A run is mined when it is first seen and again only when a later batch
    brings a record that beats the one it was mined from (a later `logged_at`;
    records may arrive late and out of order). Each batch appends its rows
    to `out_dir`/refs under its own batch id and notes in `out_dir`/mined which
    runs it mined. The returned table keeps, per run, the rows of the last
    batch that mined it.
    """
    schema = spark.read.parquet(log_path).schema
    records = file_stream(spark, log_path, schema, files_per_batch).select(*_RECORD_COLUMNS)
    mined, refs_dir = BucketedTable(spark, f"{out_dir}/mined", _MINED_SCHEMA, "query_id"), f"{out_dir}/refs"

    def handle(batch: DataFrame, batch_id: int) -> None:
        held = mined.held(batch, batch_id)
        winners = _batch_winners(batch, held)
        prepared = st.prepare(winners, "query_id", "sql", carry=("run_by", "started_at"),
                              partitions=st.partitions_for(batch, "sql"), unique=True)
        refs = st.table_refs(prepared).join(prepared.select(st.DOC, "run_by", "started_at"), st.DOC)
        refs.select(F.col(st.DOC).alias("query_id"), "run_by", "started_at", *REF_COLUMNS,
                    F.lit(batch_id).cast("bigint").alias("batch")
                    ).write.mode("overwrite").parquet(batch_dir(refs_dir, batch_id))
        fresh = winners.select("query_id", F.lit(batch_id).cast("bigint").alias("batch"), "rkey")
        mined.replace(held.join(fresh, "query_id", "left_anti").unionByName(fresh), batch_id)

    run_to_end(records, handle, checkpoint)
    return (read_batches(spark, refs_dir, _RUN_REF_STORED)
            .join(mined.current().select("query_id", "batch"), ["query_id", "batch"], "left_semi")
            .select("query_id", "run_by", "started_at", *REF_COLUMNS))


# --- append: CASE columns of every script file ---------------------------------

CASE_COLUMN_SCHEMA = "script_id bigint, ordinal int, name string, statement string"


def script_case_stream(spark: SparkSession, scripts_path: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Append the CASE columns of each newly loaded script_id; repeats are dropped."""
    schema = spark.read.parquet(scripts_path).schema
    loads = (file_stream(spark, scripts_path, schema, files_per_batch)
             .select("script_id", "sql").dropDuplicates(["script_id"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sp.case_columns(batch).write.mode("overwrite").parquet(batch_dir(out_dir, batch_id))

    run_to_end(loads, handle, checkpoint)
    return read_batches(spark, out_dir, CASE_COLUMN_SCHEMA)


# --- upsert: one catalog row per script path ------------------------------------

CATALOG_SCHEMA = ("path string, repo string, script_id bigint, version int, sql string, "
                  "committed_at timestamp, loaded_at timestamp, versions array<int>")


def merge_catalog(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of loaded file rows into the catalog keyed by path.

    The highest version wins, a lower version loaded later changes nothing, and
    the set of versions seen grows by union, so replaying a batch is a no-op.
    """
    cols = list(sp.SCRIPT_COLUMNS)
    incoming = batch.groupBy("path").agg(
        F.max_by(F.struct(*cols), "version").alias("r"),
        F.collect_set("version").alias("versions"))
    incoming = incoming.select("r.*", "versions")
    both = previous.unionByName(incoming.select(*previous.columns))
    return (both.groupBy("path").agg(
        F.max_by(F.struct(*cols), "version").alias("r"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions")))).alias("versions"))
        .select("r.*", "versions"))


def script_catalog_upsert(spark: SparkSession, scripts_path: str, table_dir: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep one current row per path, merging each batch of loads into the catalog."""
    schema = spark.read.parquet(scripts_path).schema
    loads = file_stream(spark, scripts_path, schema, files_per_batch)
    catalog = BucketedTable(spark, table_dir, CATALOG_SCHEMA, "path")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merged = merge_catalog(catalog.held(batch, batch_id), batch.select(*sp.SCRIPT_COLUMNS))
        catalog.replace(merged, batch_id)

    run_to_end(loads, handle, checkpoint)
    return catalog.current().select("path", "repo", "script_id", "version", "sql", "committed_at", "loaded_at",
                                    F.size("versions").cast("bigint").alias("n_versions"))


# --- upsert: table references of the current version of every path -----------------

CURRENT_REFS_SCHEMA = ("path string, version int, script_id bigint, ordinal int, clause string, "
                       "join_type string, schema_name string, table_name string, alias string, depth int")


def merge_current_refs(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace a path's reference rows when a higher version arrives.

    Every path keeps one marker row (ordinal null) holding its current version,
    so a version without references still blocks older versions arriving later.
    Only the paths whose version rises are mined.
    """
    best = (batch.groupBy("path")
            .agg(F.max_by(F.struct("script_id", "sql", "version"), "version").alias("r"))
            .select("path", "r.*"))
    held = previous.filter(F.col("ordinal").isNull()).select("path", F.col("version").alias("_held"))
    winners = (best.join(held, "path", "left")
               .filter(F.col("_held").isNull() | (F.col("version") > F.col("_held"))).drop("_held"))
    prepared = st.prepare(winners, "script_id", "sql", carry=("path", "version"),
                          partitions=st.partitions_for(batch, "sql"), unique=True)
    refs = (st.table_refs(prepared).join(prepared.select(st.DOC, "path", "version"), st.DOC)
            .select("path", "version", F.col(st.DOC).alias("script_id"), *REF_COLUMNS))
    markers = winners.select("path", "version", "script_id",
                             *[F.lit(None).cast(t).alias(c) for c, t in
                               zip(REF_COLUMNS, ["int", "string", "string", "string", "string",
                                                 "string", "int"])])
    kept = previous.join(winners.select("path"), "path", "left_anti")
    return kept.unionByName(refs).unionByName(markers)


def current_refs_upsert_stream(spark: SparkSession, scripts_path: str, table_dir: str, checkpoint: str,
                               files_per_batch: int | None = None) -> DataFrame:
    schema = spark.read.parquet(scripts_path).schema
    loads = file_stream(spark, scripts_path, schema, files_per_batch)
    current = BucketedTable(spark, table_dir, CURRENT_REFS_SCHEMA, "path")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merged = merge_current_refs(current.held(batch, batch_id),
                                    batch.select("path", "script_id", "version", "sql"))
        current.replace(merged, batch_id)

    run_to_end(loads, handle, checkpoint)
    return current.current().filter(F.col("ordinal").isNotNull())


# --- update: per-table usage from the log ----------------------------------------

RUN_STATE_SCHEMA = (f"query_id bigint, rkey {_ORDER_TYPE}, run_by string, status string, "
                    "started_at timestamp, names array<string>")


def merge_run_state(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep each run's latest record (see `querylog.record_order`) and its referenced names.

    A run is mined when its record in this batch beats the stored one, so a
    late record that changes the statement also changes the run's names.
    """
    winners = _batch_winners(batch, previous.select("query_id", "rkey"))
    prepared = st.prepare(winners, "query_id", "sql", partitions=st.partitions_for(batch, "sql"), unique=True)
    names = (st.table_refs(prepared).groupBy(st.DOC)
             .agg(F.collect_set(st.qualified_name()).alias("names")))
    fresh = (winners.join(names.withColumnRenamed(st.DOC, "query_id"), "query_id", "left")
             .select("query_id", "rkey", "run_by", "status", "started_at",
                     F.coalesce("names", F.array().cast("array<string>")).alias("names")))
    kept = previous.join(winners.select("query_id"), "query_id", "left_anti")
    return kept.unionByName(fresh)


def usage_from_run_state(state: DataFrame) -> DataFrame:
    per_name = state.select("query_id", "run_by", "status", "started_at",
                            F.explode("names").alias("name"))
    return per_name.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.count_distinct("run_by").alias("n_users"),
        F.count(F.when(F.col("status") == "FAILED", 1)).alias("n_failed"),
        F.min("started_at").alias("first_used"),
        F.max("started_at").alias("last_used"))


USAGE_SCHEMA = ("name string, n_queries bigint, n_users bigint, n_failed bigint, "
                "first_used timestamp, last_used timestamp")


def table_usage_stream(spark: SparkSession, log_path: str, table_dir: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Running per-table usage; late and re-delivered records update their run once.

    Batches update the runs that they bring records of. The usage table is written once, after the
    last batch, and stays as it is if no records came.
    """
    schema = spark.read.parquet(log_path).schema
    log = file_stream(spark, log_path, schema, files_per_batch)
    runs = BucketedTable(spark, f"{table_dir}/runs", RUN_STATE_SCHEMA, "query_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        runs.replace(merge_run_state(runs.held(batch, batch_id), batch.select(*_RECORD_COLUMNS)), batch_id)

    run_to_end(log, handle, checkpoint)
    usage_dir = batch_dir(f"{table_dir}/usage", runs.last_batch())
    if not complete(spark, usage_dir):
        usage_from_run_state(runs.current()).write.mode("overwrite").parquet(usage_dir)
    return spark.read.schema(USAGE_SCHEMA).parquet(usage_dir)


# --- named jobs: (spark, tables_dir) -> DataFrame ----------------------------------

def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_path(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def query_log_refs_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = _dirs(spark, "query_log_refs_stream")
    return query_log_refs_stream(spark, f"{tables_dir}/query_log.parquet", out, chk)


def script_case_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = _dirs(spark, "script_case_stream")
    return script_case_stream(spark, f"{tables_dir}/script_files.parquet", out, chk)


def script_catalog_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = _dirs(spark, "script_catalog_upsert")
    return script_catalog_upsert(spark, f"{tables_dir}/script_files.parquet", out, chk)


def current_refs_upsert_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = _dirs(spark, "current_refs_upsert_stream")
    return current_refs_upsert_stream(spark, f"{tables_dir}/script_files.parquet", out, chk)


def table_usage_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = _dirs(spark, "table_usage_stream")
    return table_usage_stream(spark, f"{tables_dir}/query_log.parquet", out, chk)

