"""The Spark extractors against a plain-Python scanner over whole script tables."""

import os

import pytest

import sqlscan
from lineagekit.plans import scripts as sp

EXTRACTORS = {
    "table_refs": (sp.table_refs, sqlscan.table_refs, ["ordinal"],
                   ["clause", "join_type", "schema_name", "table_name", "alias", "depth"]),
    "case_columns": (sp.case_columns, sqlscan.case_columns, ["ordinal"], ["name", "statement"]),
    "case_branches": (sp.case_branches, sqlscan.case_branches, ["case_no", "branch_no"],
                      ["case_no", "branch_no", "operand", "condition", "value"]),
    "subqueries": (sp.subqueries, sqlscan.subqueries, ["ordinal"], ["alias", "depth", "body"]),
    "comments": (sp.comments, lambda t: [(c,) for c in sqlscan.comments(t)], ["ordinal"], ["comment"]),
}


def _texts(spark, tables_dir):
    df = spark.read.parquet(os.path.join(tables_dir, "script_files.parquet")).select("script_id", "sql")
    return df, {r.script_id: r.sql for r in df.dropDuplicates(["script_id"]).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXTRACTORS))
def test_extractor_matches_scanner(spark, data_dir, folder, name):
    tables_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    spark_fn, scan_fn, order, cols = EXTRACTORS[name]
    df, texts = _texts(spark, tables_dir)
    got = {}
    for r in spark_fn(df).select("script_id", *order, *cols).orderBy("script_id", *order).collect():
        got.setdefault(r[0], []).append(tuple(r[1 + len(order):]))
    mismatched = [sid for sid, text in texts.items()
                  if got.get(sid, []) != [tuple(x) for x in scan_fn(text)]]
    assert mismatched == []
    assert set(got) <= set(texts)


def test_scanner_on_made_up_edge_cases():
    # Invented scripts covering quoting, nesting and malformed text.
    text = ("select case when a then (select max(b) from t where c is distinct from d) end x, "
            "e from s1 a, (select f from s2) z join s3 on 1=1 -- tail from q\n; delete from s4")
    assert sqlscan.table_refs(text) == [
        ("FROM", None, None, "t", None, 1), ("FROM", None, None, "s1", "a", 0),
        ("FROM", None, None, "s2", None, 1), ("JOIN", "INNER", None, "s3", None, 0)]
    assert sqlscan.case_columns(text) == [
        ("x", "case when a then (select max(b) from t where c is distinct from d) end x")]
    assert sqlscan.subqueries(text) == [("z", 1, "select f from s2")]
    assert sqlscan.comments(text) == ["-- tail from q"]
    assert sqlscan.case_branches("CASE x WHEN 1 THEN 'a' ELSE CASE WHEN y THEN 2 END") == [
        (1, 1, "x", "1", "'a'"), (1, 2, "x", None, "CASE WHEN y THEN 2 END")]


def test_pathological_scripts_match_scanner(spark):
    # Made-up malformed scripts: deep nesting, a long unclosed comment and literal,
    # thousands of CASEs without END, stray keywords and a long JOIN chain.
    texts = {
        1: "select " + "(" * 2000 + "select a from t" + ")" * 2000 + " x from u",
        2: "select a from t /*" + " from z join y" * 5000,
        3: "select '" + "it''s " * 5000,
        4: "select " + ", ".join(f"case when c{i} then {i}" for i in range(2000)) + " from t",
        5: ")))) from from join join , , ; ; select select (((",
        6: "select a from t " + "join u on 1=1 " * 2000,
    }
    df = spark.createDataFrame(list(texts.items()), "script_id bigint, sql string")
    for name, (spark_fn, scan_fn, order, cols) in EXTRACTORS.items():
        got = {}
        for r in spark_fn(df).select("script_id", *order, *cols).orderBy("script_id", *order).collect():
            got.setdefault(r[0], []).append(tuple(r[1 + len(order):]))
        for sid, text in texts.items():
            assert got.get(sid, []) == [tuple(x) for x in scan_fn(text)], (name, sid)
