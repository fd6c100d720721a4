"""Keywords that stand as names, and names of several parts, with results written by hand."""

import pytest

from lineagekit.operators import sqltext as st


def run(spark, sql, extract):
    docs = spark.createDataFrame([(1, sql)], "id bigint, sql string")
    return extract(st.prepare(docs, "id", "sql"))


@pytest.mark.parametrize("sql, tables", [
    ("SELECT * FROM a WITH (NOLOCK), b", [(None, "a", None), (None, "b", None)]),
    ("SELECT * FROM a JOIN c ON a.limit=c.limit, b", [(None, "a", None), (None, "b", None), (None, "c", None)]),
    ("SELECT * FROM srv.dw.orders o", [("dw", "orders", "o")]),
    ("SELECT * FROM srv.dw.orders AS offset, d.t x", [("dw", "orders", "offset"), ("d", "t", "x")]),
    ("CREATE VIEW v AS SELECT * FROM a", [(None, "a", None)]),
])
def test_table_refs(spark, sql, tables):
    rows = run(spark, sql, st.table_refs).orderBy("ordinal").collect()
    assert [(r.schema_name, r.table_name, r.alias) for r in rows] == tables


@pytest.mark.parametrize("sql, name, statement", [
    ("SELECT r.limit, CASE WHEN 1=1 THEN 2 END AS y FROM r", "y", "CASE WHEN 1=1 THEN 2 END AS y"),
    ("SELECT CASE WHEN 1=1 THEN 2 END AS offset FROM r", "offset", "CASE WHEN 1=1 THEN 2 END AS offset"),
])
def test_case_columns(spark, sql, name, statement):
    rows = run(spark, sql, st.case_columns).collect()
    assert [(r.name, r.statement) for r in rows] == [(name, statement)]


@pytest.mark.parametrize("sql, tables", [
    ("WITH orders AS (SELECT * FROM orders) SELECT * FROM orders", [("orders", "orders")]),
    ("WITH c (a, b) AS (SELECT * FROM t) SELECT * FROM c", [("t", "c")]),
    ("WITH c AS (SELECT * FROM t) SELECT * FROM c; SELECT * FROM c", [("t", "c"), ("c", None)]),
])
def test_cte_names(spark, sql, tables):
    rows = run(spark, sql, st.cte_resolved_refs).orderBy("ordinal").collect()
    assert [(r.table_name, r.via_cte) for r in rows] == tables


@pytest.mark.parametrize("sql, columns", [
    ("SELECT name FROM dw.users", [(1, "name", "users", "name")]),
    ("Select CurrentMonth from CurrentYear", [(1, "CurrentMonth", "CurrentYear", "CurrentMonth")]),
    ("SELECT 1 AS one, a.x FROM a", [(2, "x", "a", "x")]),
    ("SELECT a + b AS total, c d FROM t", [(1, "total", "t", "a"), (1, "total", "t", "b"), (2, "d", "t", "c")]),
])
def test_column_lineage(spark, sql, columns):
    rows = run(spark, sql, st.column_lineage).orderBy("ordinal", "source_column").collect()
    assert [(r.ordinal, r.output_name, r.source_table, r.source_column) for r in rows] == columns
