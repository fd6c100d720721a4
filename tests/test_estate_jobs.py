"""Importance, configuration changes and name matching against plain-Python versions."""

import json
import random
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pytest

from lineagekit.operators.importance import importance
from lineagekit.plans import configs, naming

START = datetime(2026, 1, 1)


def page_rank(edges):
    """The stationary importance by solving its linear equations."""
    names = sorted({n for e in edges for n in e})
    at = {n: i for i, n in enumerate(names)}
    links = {(at[a], at[b]) for a, b in edges if a != b}
    n = len(names)
    passing = np.zeros((n, n))
    for a, b in links:
        passing[b, a] = 1
    out = passing.sum(axis=0)
    passing = np.where(out > 0, passing / np.maximum(out, 1), 1 / n)
    solved = np.linalg.solve(np.eye(n) - 0.85 * passing, np.full(n, 0.15 / n))
    return {name: (sum(b == i for _, b in links), solved[i]) for name, i in at.items()}


def test_importance(spark, sf001):
    rng = random.Random(3)
    graphs = [
        [("a", "b"), ("b", "a"), ("c", "a"), ("d", "d")] + [(f"x{i}", "b") for i in range(30)],   # a hub on a cycle
        [(str(rng.randrange(40)), str(rng.randrange(40))) for _ in range(60)],
        [("only", "only")],
        duckdb.sql(f"""select "from", "to" from '{sf001}/object_deps.parquet' where "from" is not null and "to" is not null""").fetchall(),
    ]
    for edges in graphs:
        got = importance(spark.createDataFrame(edges + edges[:3] + [(None, "q")], "`from` string, `to` string")).collect()
        want = page_rank(edges)
        assert sorted(r.object for r in got) == sorted(want)
        for r in got:
            assert r.n_direct == want[r.object][0] and r.importance == pytest.approx(want[r.object][1], rel=0.01)
    assert importance(spark.createDataFrame([], "`from` string, `to` string")).collect() == []


CONFIGS = "job_name string, config_id long, doc string, updated_at timestamp, settings string"


def changes(spark, docs):
    rows = [("j", i, d, START + timedelta(hours=5 * i), "x") for i, d in enumerate(docs)]
    got = configs.config_changes(spark.createDataFrame(rows, CONFIGS)).collect()
    return sorted((r.config_id, r.previous_id, r.path, r.change, r.old_value, r.new_value) for r in got)


def test_changes_between_configurations(spark):
    assert changes(spark, [
        '{"a": 1, "b/c": {"~": "x"}, "e": [1, {}], "k": 1, "k": 2}', "{'a': 5}", None, '{"a": NaN}',
        ' {"k": 2e0, "e": [1.0, {}], "b/c": {"~": "\\u0078"}, "a": 10e-1}',
        '{"k": 2, "e": [1], "b/c": {"~": "y"}, "a": "1", "n": null}', '5', '5.0', '"5"', '"\\ud800"']) == [
        (5, 4, "/a", "changed", "10e-1", "1"), (5, 4, "/b~1c/~0", "changed", "x", "y"), (5, 4, "/e/1", "removed", "{}", None),
        (5, 4, "/n", "added", None, "null"),
        (6, 5, "", "added", None, "5"), (6, 5, "/a", "removed", "1", None), (6, 5, "/b~1c/~0", "removed", "y", None),
        (6, 5, "/e/0", "removed", "1", None), (6, 5, "/k", "removed", "2", None), (6, 5, "/n", "removed", "null", None),
        (8, 7, "", "changed", "5.0", "5"), (9, 8, "", "changed", "5", "?")]


def flat(value, path=""):
    if isinstance(value, (dict, list)) and value:
        items = value.items() if isinstance(value, dict) else enumerate(value)
        return {k: v for key, inner in items for k, v in flat(inner, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}").items()}
    return {path: (isinstance(value, (str, bool)), value)}


def test_changes_of_all_jobs(spark, sf001):
    table = duckdb.sql(f"select job_name, config_id, doc, updated_at from '{sf001}/job_configs.parquet' where job_name is not null").fetchall()
    want, before = set(), {}
    for job, config, doc, _ in sorted(table, key=lambda r: (r[3], r[1])):
        try:
            now = flat(json.loads(doc))
        except (ValueError, TypeError):
            continue
        if job in before:
            previous, old = before[job]
            want |= {(job, config, previous, p) for p in old.keys() | now.keys() if p not in old or p not in now or old[p] != now[p]}
        before[job] = config, now
    got = configs.config_change_job(spark, sf001).collect()
    assert len(got) == len(want) > 100 and {(r.job_name, r.config_id, r.previous_id, r.path) for r in got} == want


def test_names_match_the_catalog(spark):
    ids = ["dw.orders", "DW.Orders", "stg__x__y", "a.t", "b.t", "a.t", "c.T ", "lone", None]
    names = {
        "dw.orders": ("exact", 1, "dw.orders"), " dw__ORDERS ": ("loose", 2, None), "stg.x__y": ("loose", 1, "stg__x__y"),
        "T": ("table", 3, None), "x__y": ("none", 0, None), "X.Y": ("none", 0, None), "Lone": ("loose", 1, "lone"), "orders": ("table", 2, None), "": ("none", 0, None)}
    got = naming.match_names(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(i,) for i in ids], "id string"))
    assert {r.name: tuple(r)[1:] for r in got.collect()} == names


def test_names_of_all_places(spark):
    edges = spark.createDataFrame([("a.t", None), ("a.t", "T")], "`from` string, `to` string")
    files = spark.createDataFrame([(1, "p", 1, START, "SELECT 1 FROM old"), (2, "p", 2, START, "SELECT 1 FROM T")],
                                  "script_id long, path string, version int, committed_at timestamp, sql string")
    log = spark.createDataFrame([(1, "u", "SELECT 1 FROM q JOIN T ON 1 = 1", "FAILED", START, START)],
                                "query_id long, run_by string, sql string, status string, started_at timestamp, logged_at timestamp")
    got = naming.name_matching(edges, files, log, spark.createDataFrame([("a.t",)], "id string")).collect()
    assert sorted(map(tuple, got)) == [
        ("T", True, True, True, "table", 1, "a.t"), ("a.t", True, False, False, "exact", 1, "a.t"), ("q", False, False, True, "none", 0, None)]
