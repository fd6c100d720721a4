"""The report jobs against plain-Python versions built on the scanner, over whole tables.

Each report is recomputed row by row from the raw tables: runs and current
scripts are picked in Python, table references come from the scanner, and the
counts are taken with dictionaries and sets.
"""

import os
from collections import defaultdict
from datetime import timedelta

import duckdb
import pytest
import xxhash
from pyspark.sql import functions as F

import sqlscan
from helpers import row_bag, spark_rows
from lineagekit.plans import querylog, scripts

FOLDERS = ["sf0.01", "odd"]


def _rows(tables_dir, table):
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def _spark_hash(text):
    if text is None:
        return 42
    x = xxhash.xxh64(text.encode("utf-8"), seed=42).intdigest()
    return x - 2 ** 64 if x >= 2 ** 63 else x


def _nulls_first(values):
    return tuple((0,) if v is None else (1, v) for v in values)


def _runs(tables_dir):
    """Each query_id's record with the latest logged_at (ties broken as the library does)."""
    best = {}
    for r in _rows(tables_dir, "query_log"):
        key = _nulls_first((r["logged_at"], r["run_by"], r["status"], r["started_at"],
                            _spark_hash(r["sql"])))
        if r["query_id"] not in best or key > best[r["query_id"]][0]:
            best[r["query_id"]] = (key, r)
    return [r for _, r in best.values()]


def _current(tables_dir):
    best = {}
    for r in _rows(tables_dir, "script_files"):
        if r["path"] not in best or r["version"] > best[r["path"]]["version"]:
            best[r["path"]] = r
    return list(best.values())


def _names(sql):
    return [t if s is None else f"{s}.{t}" for _, _, s, t, _, _ in sqlscan.table_refs(sql)]


@pytest.fixture(params=FOLDERS)
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def _check(df, want):
    assert row_bag(spark_rows(df, df.columns)) == row_bag(want)


def test_log_reports(spark, tables):
    runs = _runs(tables)
    usage = defaultdict(lambda: {"q": set(), "u": set(), "f": set(), "t": []})
    access = defaultdict(lambda: {"q": set(), "s": set(), "t": []})
    refs = []
    hot = defaultdict(lambda: {"q": set(), "f": set(), "u": set(), "t": []})
    for r in runs:
        pool = None if r["warehouse"] is None else r["warehouse"].strip(" ").lower()
        for name in set(_names(r["sql"])):
            h = hot[(pool, name)]
            h["q"].add(r["query_id"])
            h["t"].append(r["started_at"])
            if r["status"] == "FAILED":
                h["f"].add(r["query_id"])
            if r["run_by"] is not None:
                h["u"].add(r["run_by"])
        found = sqlscan.table_refs(r["sql"])
        refs += [(r["query_id"], i, *ref) for i, ref in enumerate(found, start=1)]
        for name in set(_names(r["sql"])):
            u = usage[name]
            u["q"].add(r["query_id"])
            u["t"].append(r["started_at"])
            if r["run_by"] is not None:
                u["u"].add(r["run_by"])
                a = access[(r["run_by"], name)]
                a["q"].add(r["query_id"])
                a["t"].append(r["started_at"])
                if r["status"] == "SUCCESS":
                    a["s"].add(r["query_id"])
            if r["status"] == "FAILED":
                u["f"].add(r["query_id"])
    _check(querylog.query_log_table_refs_job(spark, tables), refs)
    _check(querylog.table_usage_from_log_job(spark, tables),
           [(n, len(u["q"]), len(u["u"]), len(u["f"]), min(u["t"]), max(u["t"])) for n, u in usage.items()])
    _check(querylog.table_hotspots_by_warehouse_job(spark, tables),
           [(w, n, len(h["q"]), len(h["f"]), len(h["u"]), max(h["t"])) for (w, n), h in hot.items()])
    _check(querylog.user_table_access_job(spark, tables),
           [(by, n, len(a["q"]), len(a["s"]), max(a["t"])) for (by, n), a in access.items()])

    n_rows, candidates = defaultdict(int), set()
    for o in _rows(tables, "db_objects"):
        if o["id"] is not None:
            n_rows[o["id"]] += 1
            if o["type_desc"] in ("USER_TABLE", "VIEW"):
                candidates.add(o["id"])
    _check(querylog.unused_catalog_objects_job(spark, tables),
           [(i, n_rows[i]) for i in candidates if i not in usage])


def test_script_reports(spark, tables):
    current = _current(tables)
    ids = {o["id"] for o in _rows(tables, "db_objects") if o["id"] is not None}
    counts = defaultdict(lambda: {"p": set(), "n": 0, "j": 0, "c": []})
    edges, reading, pairs, rules, found, complexity = (defaultdict(int), [], defaultdict(int),
                                                       defaultdict(lambda: [0, set()]), [], [])
    orphans = []
    for s in current:
        refs = sqlscan.table_refs(s["sql"])
        names = _names(s["sql"])
        for ref, name in zip(refs, names):
            c = counts[name]
            c["p"].add(s["path"])
            c["n"] += 1
            c["j"] += ref[0] == "JOIN"
            c["c"].append(s["committed_at"])
            edges[(name, s["path"])] += 1
        if names and not any(n in ids for n in names):
            orphans.append((s["path"], s["script_id"], len(names), len(set(names))))
        hits = [ref for ref, name in zip(refs, names) if name.lower() == "dw.fact_orders"]
        if hits:
            reading.append((s["path"], s["script_id"], len(hits), sum(r[0] == "JOIN" for r in hits)))
        distinct = sorted(set(names))
        for i, a in enumerate(distinct):
            for b in distinct[i + 1:]:
                pairs[(a, b)] += 1
        branches = sqlscan.case_branches(s["sql"])
        for _, _, _, cond, value in branches:
            rules[(cond, value)][0] += 1
            rules[(cond, value)][1].add(s["path"])
        cases = sqlscan.case_columns(s["sql"])
        found += [(s["path"], s["script_id"], i, name, stmt)
                  for i, (name, stmt) in enumerate(cases, start=1)
                  if name is not None and name.lower() == "state"]
        complexity.append((s["path"], s["script_id"], len(refs), len(set(names)),
                           max((r[5] for r in refs), default=0), len(cases), len(branches),
                           len(sqlscan.subqueries(s["sql"]))))
    _check(scripts.table_reference_counts_job(spark, tables),
           [(n, len(c["p"]), c["n"], c["j"], min(c["c"])) for n, c in counts.items()])
    _check(scripts.undocumented_tables_job(spark, tables),
           [(n, len(c["p"])) for n, c in counts.items() if n not in ids])
    _check(scripts.orphan_scripts_job(spark, tables), orphans)
    _check(scripts.script_table_edges_job(spark, tables),
           [(f, t, w, "high" if w > 50 else "medium", f in ids) for (f, t), w in edges.items()])
    _check(scripts.scripts_reading_table_job(spark, tables), reading)
    _check(scripts.table_cooccurrence_job(spark, tables), [(a, b, n) for (a, b), n in pairs.items()])
    _check(scripts.distinct_case_rules_job(spark, tables),
           [(c, v, n, len(p)) for (c, v), (n, p) in rules.items()])
    _check(scripts.case_column_search_job(spark, tables), found)
    _check(scripts.script_complexity_job(spark, tables), complexity)


def test_orphan_scripts_on_built_rows(spark):
    # Made-up scripts and catalog: one script reads only unlisted tables, one reads a listed
    # table, one reads nothing; an older version of the first path read a listed table.
    rows = [
        (1, "a.sql", 1, "select * from dw.dim_date"),
        (2, "a.sql", 2, "select * from old.gone g join old.gone2 on 1=1, old.gone"),
        (3, "b.sql", 1, "select * from dw.dim_date d join old.gone on 1=1"),
        (4, "c.sql", 1, "delete from t"),
    ]
    files = spark.createDataFrame(rows, "script_id bigint, path string, version int, sql string")
    files = files.withColumn("committed_at", F.current_timestamp())
    nodes = spark.createDataFrame([("dw.dim_date",), (None,)], "id string")
    got = scripts.orphan_scripts(files, nodes)
    assert row_bag(spark_rows(got, got.columns)) == row_bag([("a.sql", 2, 3, 2)])


def test_reference_drift_by_repo(spark, tables):
    versions = {}
    for r in _rows(tables, "script_files"):
        versions[(r["path"], r["version"])] = r
    drift = defaultdict(lambda: {"a": 0, "d": 0, "p": set(), "t": set()})
    for (path, v), r in versions.items():
        before = versions.get((path, v - 1))
        if v <= 1 or before is None:
            continue
        now, old = set(_names(r["sql"])), set(_names(before["sql"]))
        day = r["committed_at"].date()
        week = day - timedelta(days=day.weekday())
        for name in now ^ old:
            d = drift[(r["repo"], week)]
            d["a" if name in now else "d"] += 1
            d["p"].add(path)
            d["t"].add(name)
    _check(scripts.script_reference_drift_by_repo_job(spark, tables),
           [(repo, week, d["a"], d["d"], len(d["p"]), len(d["t"])) for (repo, week), d in drift.items()])


def test_approx_popularity_is_within_five_percent(spark, tables):
    exact = {r.name: r.n_queries for r in querylog.table_usage_from_log_job(spark, tables).collect()}
    approx = {r.name: r.approx_queries
              for r in querylog.approx_table_popularity_job(spark, tables).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[n] - exact[n]) <= 0.05 * exact[n] for n in exact)


def test_log_extractors(spark, tables):
    cases, branches, notes = [], [], []
    for r in _runs(tables):
        cases += [(r["query_id"], i, *c) for i, c in enumerate(sqlscan.case_columns(r["sql"]), start=1)]
        branches += [(r["query_id"], *b) for b in sqlscan.case_branches(r["sql"])]
        notes += [(r["query_id"], r["run_by"], i, c)
                  for i, c in enumerate(sqlscan.comments(r["sql"]), start=1)]
    _check(querylog.query_log_case_columns_job(spark, tables), cases)
    _check(querylog.query_log_case_branches_job(spark, tables), branches)
    _check(querylog.query_log_comments_job(spark, tables), notes)
