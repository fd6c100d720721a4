"""Lineage jobs against plain-Python versions, on small tables built here and on the estate tables."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import duckdb

from lineagekit.functions.sqltokens import statement_template
from lineagekit.operators.order import build_stages
from lineagekit.plans import configs

START = datetime(2026, 1, 1)
LOG = "query_id long, run_by string, sql string, status string, started_at timestamp, ended_at timestamp, logged_at timestamp"


def run(query_id, hour, sql, status="SUCCESS", by="u", logged=0, length=1):
    started = START + timedelta(hours=hour)
    return query_id, by, sql, status, started, started + timedelta(hours=length) if length is not None else None, started + timedelta(hours=logged)


TEMPLATES = {
    "SELECT  'it''s' , 12.50,\n a1 FROM \"My  T1\" -- 5\n WHERE x=-3;": 'select ? , ?, a1 from "My  T1" where x=-?',
    " /* a */ Select ‘x’’y’ || “q” /* ; */ ; ; ": "select ? || ?",
    "SELECT 'open ; 1": "select ?", "SELECT `A 1": "select `A 1", "x_1 1x 7 8.": "x_1 1x ? ?.", "-- only": "", "": "", "ÀB 1": "àb ?",
}


def test_statement_templates(spark):
    docs = spark.createDataFrame([(t,) for t in TEMPLATES], "sql string")
    assert {r.sql: r.template for r in docs.withColumn("template", statement_template(docs.sql)).collect()} == TEMPLATES


def stages(edges):
    """Reachability by walking from every node, then the longest chain by recursion."""
    names = {n for e in edges for n in e}
    needs = defaultdict(set)
    for a, b in edges:
        if a != b:
            needs[a].add(b)
    reach = {}
    for n in names:
        seen, todo = set(), [n]
        while todo:
            for m in needs[todo.pop()] - seen:
                seen.add(m)
                todo.append(m)
        reach[n] = seen
    group = {n: frozenset({m for m in reach[n] if n in reach[m]} | {n}) for n in names}
    known = {}

    def stage(g):
        if g not in known:
            known[g] = max((1 + stage(group[m]) for n in g for m in needs[n] if m not in g), default=0)
        return known[g]

    return {n: (min(group[n]) if len(group[n]) > 1 else None, len(group[n]), stage(group[n])) for n in names}


def test_build_stages(spark, sf001):
    rng = random.Random(4)
    chain = [(f"n{i:02}", f"n{i + 1:02}") for i in range(12)]
    graphs = [
        chain + [("n05", "n03"), ("n05", "n04"), ("n09", "n07"), ("n08", "n07"), ("z", "z")],   # nested cycles on a chain
        [(str(rng.randrange(40)), str(rng.randrange(40))) for _ in range(45)],
        [r for r in duckdb.sql(f"""select "from", "to" from '{sf001}/object_deps.parquet' where "from" is not null and "to" is not null""").fetchall()],
    ]
    for edges in graphs:
        got = build_stages(spark.createDataFrame(edges + edges[:3] + [(None, "q")], "`from` string, `to` string")).collect()
        assert len({r.object for r in got}) == len(got)
        assert {r.object: tuple(r)[1:] for r in got} == stages(edges)


def strings(value):
    if isinstance(value, str):
        yield value
    elif isinstance(value, (list, tuple)):
        for v in value:
            yield from strings(v)


def mentions(doc):
    """The strings of a document; objects are read as lists of their values, so repeated keys all count."""
    def refuse(_):
        raise ValueError
    try:
        return Counter(strings(json.loads(doc, object_pairs_hook=lambda pairs: [v for _, v in pairs], parse_constant=refuse)))
    except (ValueError, TypeError):
        return Counter()


def test_objects_named_by_jobs(spark, sf001):
    docs = ['{"a": "t", "a": ["t", {"t": "\\u0074", "b": "s.x"}]}', '["t", 5, "T", "{\\"a\\": \\"t\\"}"]', '"t"', '{"a": "t"', '{"a": "t"} x', '["t"],["t"]',
            "{'a': 't'}", '{"a": "\\uZZ", "b": "t"}', "", None, '{"a": "t",}']
    table = duckdb.sql(f"select doc from '{sf001}/job_configs.parquet'").fetchall()
    ids = [(i,) for i, in duckdb.sql(f"select id from '{sf001}/db_objects.parquet'").fetchall()] + [("t",), ("t",), ("s.x",), (None,)]
    docs += [d for d, in table]
    rows = [(str(i), i, d, START) for i, d in enumerate(docs)] + [("0", -1, '["t", "t"]', START - timedelta(1)), (None, -2, '["t"]', START)]
    got = configs.job_object_usage(spark.createDataFrame(rows, "job_name string, config_id long, doc string, updated_at timestamp"), spark.createDataFrame(ids, "id string"))
    known = {i for i, in ids if i is not None}
    assert {tuple(r) for r in got.collect()} == {(str(i), i, v, n) for i, d in enumerate(docs) for v, n in mentions(d).items() if v in known}
