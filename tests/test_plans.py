"""Physical plan shape of the mining jobs: one shuffle, no Python, no nested loops."""

import re

from lineagekit.operators import search, sqltext as st
from lineagekit.operators.graph import normalize
from lineagekit.plans import scripts


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_refs_has_one_exchange_and_no_python(spark, sf0001):
    scripts = spark.read.parquet(f"{sf0001}/script_files.parquet")
    plan = plan_text(st.table_refs(st.prepare(scripts, "script_id", "sql", unique=True)))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_copies_collapse_before_the_shuffle_and_tokens_never_move(spark, sf0001):
    scripts = spark.read.parquet(f"{sf0001}/script_files.parquet")
    lines = plan_text(st.table_refs(st.prepare(scripts, "script_id", "sql"))).splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    generate = min(i for i, line in enumerate(lines) if "Generate" in line)
    # The tree prints top-down: every shuffle sits below the tokenizing Generate.
    assert len(exchanges) == 1 and exchanges[0] > generate
    # A partial aggregate runs under the exchange, in the map tasks.
    assert any("Aggregate" in line for line in lines[exchanges[0] + 1:])


def test_current_reports_shuffle_the_text_once(spark, sf0001):
    files = spark.read.parquet(f"{sf0001}/script_files.parquet")
    lines = plan_text(scripts.table_reference_counts(files)).splitlines()
    scans = [i for i, line in enumerate(lines) if "Scan parquet" in line and re.search(r"\bsql#", line)]
    assert scans
    for i in scans:
        assert sum("Exchange hashpartitioning(doc" in up or "Exchange hashpartitioning(script_id" in up
                   for up in _ancestors(lines, i)) == 1


def test_case_columns_stays_in_one_partitioning(spark, sf0001):
    scripts = spark.read.parquet(f"{sf0001}/script_files.parquet")
    plan = plan_text(st.case_columns(st.prepare(scripts, "script_id", "sql", unique=True)))
    # Every shuffle is the document repartitioning (the text join reads the same one).
    keys = re.findall(r"Exchange hashpartitioning\((\w+)#\d+L?, \d+\), REPARTITION_BY_(?:NUM|COL)", plan)
    assert keys and set(keys) == {"doc"}
    assert plan.count("Exchange hashpartitioning") == len(keys)
    assert "Python" not in plan


def test_search_uses_no_nested_loop_join(spark, sf0001):
    graph = normalize(spark.read.parquet(f"{sf0001}/db_objects.parquet"),
                      spark.read.parquet(f"{sf0001}/object_deps.parquet"))
    plan = plan_text(search.search(graph, "dim"))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def _ancestors(lines, i):
    """Lines of the operators above line i in a printed plan tree."""
    def depth(line):
        return len(line) - len(line.lstrip(" :+-"))
    out, level = [], depth(lines[i])
    for line in reversed(lines[:i]):
        if depth(line) < level:
            out.append(line)
            level = depth(line)
    return out


def test_json_lookup_shuffles_documents_not_tokens(spark, sf0001):
    from lineagekit.operators.jsondoc import key_lookup
    configs = spark.read.parquet(f"{sf0001}/job_configs.parquet")
    lines = plan_text(key_lookup(configs, "config_id", "doc", "owner")).splitlines()
    generates = [i for i, line in enumerate(lines) if "Generate" in line]
    assert generates
    for i in generates:
        assert not any("Exchange hashpartitioning" in up for up in _ancestors(lines, i))
