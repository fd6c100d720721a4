"""Incremental jobs give the batch result for any split into files and any restart."""

import os

import pytest
from pyspark.sql import functions as F

from lineagekit.plans import querylog, scripts as sp
from lineagekit.streaming import jobs
from helpers import row_bag, spark_rows


def split_by_loaded(spark, df, order_col, folder, parts=3):
    """Write a table as several files, one per time slice of `order_col`."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        (ranked.filter(F.col("_slice") == i).drop("_slice").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/part={i}"))
    return [f"{folder}/part={i}" for i in range(1, parts + 1)]


def staged(spark, df, order_col, scratch, parts=3):
    """Source folder that receives the slices one at a time, as new files arrive."""
    slices = split_by_loaded(spark, df, order_col, f"{scratch}/slices", parts)
    source = f"{scratch}/source"
    os.makedirs(source, exist_ok=True)

    def arrive(i):
        for name in os.listdir(slices[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(slices[i], name), os.path.join(source, f"{i}-{name}"))
    return source, arrive


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def test_query_log_refs_stream_with_restart(spark, tables, scratch):
    log = spark.read.parquet(f"{tables}/query_log.parquet")
    source, arrive = staged(spark, log, "logged_at", scratch)
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    arrive(0)
    jobs.query_log_refs_stream(spark, source, out, chk, files_per_batch=1)
    arrive(1)
    arrive(2)
    got = jobs.query_log_refs_stream(spark, source, out, chk, files_per_batch=1)
    runs = querylog.query_runs(log).select("query_id", "run_by", "started_at")
    want = querylog.run_table_refs(log).join(runs, "query_id")
    cols = ["query_id", "run_by", "started_at", *jobs.REF_COLUMNS]
    assert row_bag(spark_rows(got, cols)) == row_bag(spark_rows(want, cols))


def test_script_streams_with_restart(spark, tables, scratch):
    files = spark.read.parquet(f"{tables}/script_files.parquet")
    files = files.unionByName(files.limit(3))
    source, arrive = staged(spark, files, "loaded_at", scratch)
    arrive(0)
    jobs.script_case_stream(spark, source, f"{scratch}/cases", f"{scratch}/c1", 1)
    jobs.script_catalog_upsert(spark, source, f"{scratch}/cat", f"{scratch}/c2", 1)
    jobs.current_refs_upsert_stream(spark, source, f"{scratch}/cur", f"{scratch}/c3", 1)
    arrive(1)
    arrive(2)
    cases = jobs.script_case_stream(spark, source, f"{scratch}/cases", f"{scratch}/c1", 1)
    cat = jobs.script_catalog_upsert(spark, source, f"{scratch}/cat", f"{scratch}/c2", 1)
    cur = jobs.current_refs_upsert_stream(spark, source, f"{scratch}/cur", f"{scratch}/c3", 1)

    want_cases = sp.case_columns(files)
    assert row_bag(spark_rows(cases, want_cases.columns)) == row_bag(spark_rows(want_cases, want_cases.columns))

    current = sp.current_scripts(files)
    n_versions = files.groupBy("path").agg(F.count_distinct("version").alias("n_versions"))
    want_cat = current.join(n_versions, "path")
    cat_cols = ["path", "repo", "script_id", "version", "sql", "committed_at", "loaded_at", "n_versions"]
    assert row_bag(spark_rows(cat, cat_cols)) == row_bag(spark_rows(want_cat, cat_cols))

    want_cur = (sp.table_refs(current).join(current.select("script_id", "path", "version"), "script_id"))
    cur_cols = ["path", "version", "script_id", *jobs.REF_COLUMNS]
    assert row_bag(spark_rows(cur, cur_cols)) == row_bag(spark_rows(want_cur, cur_cols))


def test_table_usage_stream_matches_batch(spark, tables, scratch):
    log = spark.read.parquet(f"{tables}/query_log.parquet")
    source, arrive = staged(spark, log, "logged_at", scratch)
    arrive(0)
    arrive(1)
    jobs.table_usage_stream(spark, source, f"{scratch}/usage", f"{scratch}/chk", 1)
    arrive(2)
    got = jobs.table_usage_stream(spark, source, f"{scratch}/usage", f"{scratch}/chk", 1)
    want = querylog.table_usage(log)
    assert row_bag(spark_rows(got, want.columns)) == row_bag(spark_rows(want, want.columns))
