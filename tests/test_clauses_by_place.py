"""Words that are keywords in one place and names or parts of phrases in another, with results written by hand."""

from lineagekit.operators import sqltext as st


def run(spark, texts, extract):
    """The rows of each text, in order, from one job."""
    docs = spark.createDataFrame(list(enumerate(texts)), "id bigint, sql string")
    rows = extract(st.prepare(docs, "id", "sql")).collect()
    return [sorted((r for r in rows if r.doc == i), key=lambda r: r[1:3]) for i in range(len(texts))]


CASE = "CASE WHEN a=1 THEN 2 END AS y"


BEFORE = [
    "listagg(a, ',') WITHIN GROUP (ORDER BY a) AS l", "offset", "window", "limit", "x::timestamp with time zone", "truncate(a, 1)",
    "insert(a, 1, 2, 'x')", "set", "* EXCEPT (b)", "update", "row_number() OVER (PARTITION BY a ORDER BY b)", "values", "group", "b offset",
]


def test_select_list_goes_on(spark):
    for before, rows in zip(BEFORE, run(spark, [f"SELECT {before}, {CASE} FROM t" for before in BEFORE], st.case_columns)):
        assert [(r.name, r.statement) for r in rows] == [("y", CASE)], before


AFTER = [
    "FROM t", "INTO t FROM u", "UNION ALL SELECT 1", "LIMIT 5", "ORDER BY 1", "WHERE 1=1", "GROUP BY 1", "; SELECT 1", "INSERT INTO t SELECT 1",
    "EXCEPT (SELECT 1)", "OFFSET 3", "FETCH FIRST 1 ROW ONLY", "WITH x AS (SELECT 1) SELECT 2", "CREATE TABLE t (a int)", "",
]


def test_select_list_ends(spark):
    for after, rows in zip(AFTER, run(spark, [f"SELECT {CASE} {after}" for after in AFTER], st.case_columns)):
        assert [(r.name, r.statement) for r in rows] == [("y", CASE)], after


def test_phrase_inside_a_case(spark):
    item = "CASE WHEN a=1 THEN listagg(b) WITHIN GROUP (ORDER BY b) END AS y"
    assert [(r.name, r.statement) for r in run(spark, ["SELECT " + item], st.case_columns)[0]] == [("y", item)]


REFERENCES = [
    ("SELECT 1 FROM unnest(z) WITH ORDINALITY AS u, b", [("FROM", "unnest", None), ("FROM", "b", None)]),
    ("SELECT 1 FROM a JOIN b ON a.ts = b.ts::timestamp with time zone, e", [("FROM", "a", None), ("FROM", "e", None), ("JOIN", "b", "INNER")]),
    ("SELECT 1 FROM (a INNER JOIN b ON a.x = b.x) INNER JOIN c ON 1=1", [("FROM", "a", None), ("JOIN", "b", "INNER"), ("JOIN", "c", "INNER")]),
    ("SELECT 1 FROM ((s.a x LEFT JOIN b ON 1=1) CROSS JOIN c), d", [("FROM", "a", None), ("FROM", "d", None), ("JOIN", "b", "LEFT"), ("JOIN", "c", "CROSS")]),
    ("SELECT 1 FROM q LEFT OUTER JOIN (a JOIN b ON 1=1, e) ON 1=1",
     [("FROM", "q", None), ("FROM", "e", None), ("JOIN", "a", "LEFT"), ("JOIN", "b", "INNER")]),
    ("SELECT extract(day FROM (a)), left(b, 1) FROM t WHERE x IN (b, c)", [("FROM", "t", None)]),
    ("SELECT 1 FROM a LIMIT 5, 10", [("FROM", "a", None)]),
    ("SELECT 1 FROM a WINDOW w AS (ORDER BY x), v AS (ORDER BY y)", [("FROM", "a", None)]),
]


def test_from_clause(spark):
    for (sql, tables), rows in zip(REFERENCES, run(spark, [sql for sql, _ in REFERENCES], st.table_refs)):
        assert [(r.clause, r.table_name, r.join_type) for r in rows] == tables, sql


def test_columns_named_like_case_words(spark):
    rows = run(spark, ["SELECT CASE WHEN s.end > 1 THEN case.x ELSE s.when END AS end FROM s"], st.case_branches)[0]
    assert [(r.condition, r.value) for r in rows] == [("s.end > 1", "case.x"), (None, "s.when")]


def test_materialized_with_names(spark):
    texts = [f"WITH a {columns} AS {how} (SELECT * FROM t), b AS {how} (SELECT * FROM a) SELECT * FROM b"
             for how in ("", "MATERIALIZED", "NOT MATERIALIZED") for columns in ("", "(x, y)")]
    for text, rows in zip(texts, run(spark, texts, st.cte_resolved_refs)):
        assert [(r.table_name, r.via_cte) for r in rows] == [("t", "a")], text
