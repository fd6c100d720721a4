"""The statements of the log are shuffled once, in partitions that do not grow with it."""

import re

from lineagekit.operators import sqltext as st
from lineagekit.plans import querylog


def test_statements_move_once_into_sized_partitions(spark, monkeypatch):
    rows = [(i % 40, f"SELECT a FROM t{i} -- {'x' * 500}", i) for i in range(60)]
    log = spark.createDataFrame(rows, "query_id long, sql string, n long").selectExpr(
        "query_id", "'ann' run_by", "sql", "'SUCCESS' status", "timestamp_seconds(n) started_at", "timestamp_seconds(n) logged_at")
    monkeypatch.setattr(st, "TASK_TEXT", 1000)
    refs = querylog.run_table_refs(log)
    plan = refs._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(\w+#\d+L?, (\d+)\)", plan) == [str(-(-sum(len(sql) for _, sql, _ in rows) // 1000))]
    latest = {i: f"t{i + 40 if i < 20 else i}" for i in range(40)}
    assert {r["query_id"]: r["table_name"] for r in refs.collect()} == latest
