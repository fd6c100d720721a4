"""Graph jobs agree with their DuckDB reference SQL on the estate tables."""

import os

import pytest
from helpers import duck, row_bag, spark_rows

from lineagekit.plans import graphs
from lineagekit.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    tables = os.path.join(data_dir, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    rel = duck(tables).sql(REFERENCE_SQL[name])
    got = getattr(graphs, f"{name}_job")(spark, tables)
    assert row_bag(spark_rows(got, rel.columns)) == row_bag(rel.fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exports_round_trip(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    con = duck(tables)
    edges = con.sql("""SELECT "from" || '__' || "to" AS id, "from", "to", weight, strength, dep_kind,
                              '#97C2FC' AS color
                       FROM object_deps WHERE "from" IS NOT NULL AND "to" IS NOT NULL""").fetchall()
    got = graphs.graph_export_json_job(spark, tables)
    rows = [(r.id, r["from"], r.to, r.weight, r.strength, r.dep_kind, r.color.color) for r in got.collect()]
    assert row_bag(rows) == row_bag(edges)

    nodes = con.sql("""
        WITH hit AS (SELECT "from", "to" FROM object_deps
                     WHERE "from" IS NOT NULL AND "to" IS NOT NULL
                       AND (contains("from", 'ledger') OR contains("to", 'ledger'))),
             near AS (SELECT "from" AS id FROM hit UNION SELECT "to" FROM hit)
        SELECT n.id, n.id, 'dot', 7.0,
               NOT (contains(lower(n.id), 'ledger') OR n.id IN (SELECT id FROM near))
        FROM db_objects n WHERE n.id IS NOT NULL""").fetchall()
    got = graphs.object_search_job(spark, tables)
    assert row_bag(spark_rows(got, ["id", "label", "shape", "size", "hidden"])) == row_bag(nodes)
