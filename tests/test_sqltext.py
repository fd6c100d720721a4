"""SQL text mining on hand-built scripts, including malformed ones."""

import pytest

from lineagekit.plans import scripts as sp

# Six script shapes: `@` stands for a number, `^` for a quote, `~` for a newline.
TEMPLATES = {
    0: "select amt from src_@ left join dim_b on src_@.id = dim_b.id right join dim_c on dim_c.id = src_@.id",
    1: "select amt from (select amt from (select amt from src_@) q1) q2 left outer join dim_b on q2.amt = dim_b.id",
    2: "SELECT id, CASE WHEN st IN (^a^, ^b^) THEN ^live^ ELSE ^done^ END AS state, "
       "SUM(CASE~  WHEN qty > @ THEN 1 END) AS big FROM ops.src_@ t GROUP BY 1, 2",
    3: "/* nightly */ SELECT ^from fake -- case^ AS note, vendor~FROM src_@ s -- join ghost~JOIN dim_b b ON s.id = b.id",
    4: "SELECT Case a When 1 Then Case When b = 2 Then ^x^ End Else ^y^ End tier FROM src_@, dim_b",
    5: "SELECT EXTRACT(YEAR FROM d) AS y FROM (SELECT d FROM src_@ CROSS JOIN dim_c) q",
}


def expand(template: str, n: int = 7) -> str:
    return template.replace("@", str(n)).replace("^", "'").replace("~", "\n")


def scripts_df(spark, texts: dict):
    return spark.createDataFrame([(k, v) for k, v in texts.items()], "script_id bigint, sql string")


def refs(spark, texts):
    df = sp.table_refs(scripts_df(spark, texts))
    return sorted(tuple(r) for r in df.collect())


def test_template_tables(spark):
    got = refs(spark, {i: expand(t) for i, t in TEMPLATES.items()})
    assert got == sorted([
        (0, 1, "FROM", None, None, "src_7", None, 0),
        (0, 2, "JOIN", "LEFT", None, "dim_b", None, 0),
        (0, 3, "JOIN", "RIGHT", None, "dim_c", None, 0),
        (1, 1, "FROM", None, None, "src_7", None, 2),
        (1, 2, "JOIN", "LEFT", None, "dim_b", None, 0),
        (2, 1, "FROM", None, "ops", "src_7", "t", 0),
        (3, 1, "FROM", None, None, "src_7", "s", 0),
        (3, 2, "JOIN", "INNER", None, "dim_b", "b", 0),
        (4, 1, "FROM", None, None, "src_7", None, 0),
        (4, 2, "FROM", None, None, "dim_b", None, 0),
        (5, 1, "FROM", None, None, "src_7", None, 1),
        (5, 2, "JOIN", "CROSS", None, "dim_c", None, 1),
    ])


def test_every_join_form(spark):
    sql = ("SELECT * FROM a JOIN b ON 1=1 INNER JOIN c ON 1=1 LEFT JOIN d ON 1=1 "
           "LEFT OUTER JOIN e ON 1=1 RIGHT JOIN f ON 1=1 right outer join g ON 1=1 "
           "FULL JOIN h ON 1=1 Full Outer Join i ON 1=1 CROSS JOIN j")
    got = [(r[3], r[5]) for r in refs(spark, {1: sql})]
    assert got == [(None, "a"), ("INNER", "b"), ("INNER", "c"), ("LEFT", "d"), ("LEFT", "e"),
                   ("RIGHT", "f"), ("RIGHT", "g"), ("FULL", "h"), ("FULL", "i"), ("CROSS", "j")]


def test_self_join_siblings_statements_and_quotes(spark):
    texts = {
        1: "select * from t x join t y on x.id = y.id",
        2: "select * from (select a from p) s1, (select b from q) s2",
        3: "select 1 from a; select 2 from b",
        4: 'select * from "my schema"."my""table" t join `x`.`y` on 1=1',
        5: "select a from dw. dim_date d where a is not distinct from b",
        6: None,
        7: "",
        8: "   ",
    }
    got = refs(spark, texts)
    assert got == [
        (1, 1, "FROM", None, None, "t", "x", 0), (1, 2, "JOIN", "INNER", None, "t", "y", 0),
        (2, 1, "FROM", None, None, "p", None, 1), (2, 2, "FROM", None, None, "q", None, 1),
        (3, 1, "FROM", None, None, "a", None, 0), (3, 2, "FROM", None, None, "b", None, 0),
        (4, 1, "FROM", None, "my schema", 'my"table', "t", 0),
        (4, 2, "JOIN", "INNER", "x", "y", None, 0),
        (5, 1, "FROM", None, "dw", "dim_date", "d", 0),
    ]


def test_keywords_in_comments_and_literals_are_inert(spark):
    texts = {
        1: "select 'from x' as a, ‘join y’ b -- from fake\nfrom t /* join ghost */ where c = 'it''s from z'",
        2: "select a from t /* never closed from u",
        3: "select a from t where b = 'unclosed from v",
    }
    got = [(r[0], r[5]) for r in refs(spark, texts)]
    assert got == [(1, "t"), (2, "t"), (3, "t")]


def test_comma_list_after_join_and_cte(spark):
    sql = ("WITH c AS (SELECT x FROM base) SELECT * FROM c LEFT JOIN d ON d.k = c.k, e AS ee "
           "WHERE z IN (SELECT z FROM f)")
    got = [(r[2], r[5], r[6], r[7]) for r in refs(spark, {1: sql})]
    assert got == [("FROM", "base", None, 1), ("FROM", "c", None, 0), ("FROM", "e", "ee", 0),
                   ("FROM", "f", None, 1), ("JOIN", "d", None, 0)]


def test_long_literal_does_not_fail(spark):
    sql = "select '" + "z" * 200_000 + "' as big from t"
    assert [r[5] for r in refs(spark, {1: sql})] == ["t"]


@pytest.mark.parametrize("variant", [str.upper, str.lower, str.title])
def test_keyword_case_does_not_change_tables(spark, variant):
    base = {i: expand(t) for i, t in TEMPLATES.items() if i != 3}
    changed = {i: variant(t) for i, t in base.items()}
    lower = [(r[0], r[2], r[3], r[5].lower()) for r in refs(spark, base)]
    assert [(r[0], r[2], r[3], r[5].lower()) for r in refs(spark, changed)] == lower


def test_from_and_join_tables_are_renumbered(spark):
    df = scripts_df(spark, {0: expand(TEMPLATES[0])})
    assert [(r.ordinal, r.table_name) for r in sp.from_tables(df).collect()] == [(1, "src_7")]
    assert sorted((r.ordinal, r.table_name) for r in sp.join_tables(df).collect()) == [
        (1, "dim_b"), (2, "dim_c")]


def test_subqueries(spark):
    texts = {1: expand(TEMPLATES[1]), 5: expand(TEMPLATES[5]),
             6: "select * from t where a in (select b from u) and exists (select 1 from v)",
             7: "with c as (select 1) select * from (select 2) as z, (select 3",
             8: "select * from (SELECT a FROM (select b) \"in ner\") outer_q where 1 = 1"}
    got = sorted(tuple(r) for r in sp.subqueries(scripts_df(spark, texts)).collect())
    assert got == [
        (1, 1, "q2", 1, "select amt from (select amt from src_7) q1"),
        (1, 2, "q1", 2, "select amt from src_7"),
        (5, 1, "q", 1, "SELECT d FROM src_7 CROSS JOIN dim_c"),
        (7, 1, "z", 1, "select 2"),
        (8, 1, "outer_q", 1, 'SELECT a FROM (select b) "in ner"'),
        (8, 2, "in ner", 2, "select b"),
    ]


def test_comments(spark):
    texts = {3: expand(TEMPLATES[3]),
             9: "select 1 -- a 'quote'\r\nfrom t /* x -- y */ where a = '-- not' /* open",
             10: "select 1"}
    got = sorted(tuple(r) for r in sp.comments(scripts_df(spark, texts)).collect())
    assert got == [(3, 1, "/* nightly */"), (3, 2, "-- join ghost"),
                   (9, 1, "-- a 'quote'"), (9, 2, "/* x -- y */"), (9, 3, "/* open")]


def test_case_columns(spark):
    texts = {
        2: expand(TEMPLATES[2]),
        4: expand(TEMPLATES[4]),
        11: "SELECT CASE WHEN a THEN 1 END, vendor, CASE x WHEN 1 THEN 2 ELSE 3 END lowercase FROM t",
        12: "SELECT a, (SELECT CASE WHEN b THEN 1 END AS inner_c FROM u) AS outer_c FROM t",
        13: "SELECT CASE WHEN a THEN 1 FROM t",
        14: 'select max(x) "Hire Date", case when y then 1 else 0 end as "Flag"\nfrom t',
    }
    got = sorted(tuple(r) for r in sp.case_columns(scripts_df(spark, texts)).collect())
    assert got == [
        (2, 1, "state", "CASE WHEN st IN ('a', 'b') THEN 'live' ELSE 'done' END AS state"),
        (2, 2, "big", "SUM(CASE WHEN qty > 7 THEN 1 END) AS big"),
        (4, 1, "tier", "Case a When 1 Then Case When b = 2 Then 'x' End Else 'y' End tier"),
        (11, 1, None, "CASE WHEN a THEN 1 END"),
        (11, 2, "lowercase", "CASE x WHEN 1 THEN 2 ELSE 3 END lowercase"),
        (12, 1, "inner_c", "CASE WHEN b THEN 1 END AS inner_c"),
        (13, 1, None, "CASE WHEN a THEN 1"),
        (14, 1, "Flag", 'case when y then 1 else 0 end as "Flag"'),
    ]


def test_case_branches(spark):
    texts = {
        2: expand(TEMPLATES[2]),
        4: expand(TEMPLATES[4]),
        13: "SELECT CASE WHEN a THEN 1 FROM t",
        15: "select end, case when a then 'x' end from t",
    }
    got = sorted(tuple(r) for r in sp.case_branches(scripts_df(spark, texts)).collect())
    assert got == [
        (2, 1, 1, None, "st IN ('a', 'b')", "'live'"),
        (2, 1, 2, None, None, "'done'"),
        (2, 2, 1, None, "qty > 7", "1"),
        (4, 1, 1, "a", "1", "Case When b = 2 Then 'x' End"),
        (4, 1, 2, "a", None, "'y'"),
        (13, 1, 1, None, "a", "1 FROM t"),
        (15, 1, 1, None, "a", "'x'"),
    ]


def test_cte_resolved_refs(spark):
    sql = ("WITH a AS (SELECT x FROM t1 JOIN t2 ON 1=1), b AS (SELECT y FROM a, s.t3) "
           "SELECT * FROM b JOIN t4 ON 1=1 JOIN A ON 1=1 LEFT JOIN x.a ON 1=1")
    df = sp.cte_resolved_refs(scripts_df(spark, {1: sql}))
    got = sorted((r.ordinal, r.schema_name, r.table_name, r.via_cte, r.clause) for r in df.collect())
    assert got == [(1, None, "t1", "a", "FROM"), (2, "s", "t3", "b", "FROM"),
                   (3, None, "t2", "a", "JOIN"), (4, None, "t4", None, "JOIN"),
                   (5, "x", "a", None, "JOIN")]


def test_column_lineage(spark):
    sql = ("SELECT o.id, SUM(l.qty) AS total, c.name cust, x.y, o.id + 1 FROM sales.orders o "
           "JOIN lines l ON l.oid = o.id LEFT JOIN customers AS c ON c.id = o.cid; "
           "SELECT lines.qty FROM lines")
    df = sp.column_lineage(scripts_df(spark, {1: sql}))
    got = sorted((r.ordinal, r.output_name, r.source_schema, r.source_table, r.source_column)
                 for r in df.collect() if r.ordinal is not None)
    assert got == [
        (1, "id", "sales", "orders", "id"),
        (1, "qty", None, "lines", "qty"),
        (2, "total", None, "lines", "qty"),
        (3, "cust", None, "customers", "name"),
        (4, "y", None, None, "y"),
        (5, None, "sales", "orders", "id"),
    ]


def test_case_report_round_trip(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/script_files.parquet")
    # Made-up scripts whose aliases hold a comma, quotes and a line break, plus no alias.
    odd = scripts_df(spark, {
        900: 'select case when a then 1 end as "x, ""y""", case when b then 2 end from t',
        901: "select case when c then 'it''s' end \"two\nlines\" from t"})
    both = files.select("script_id", "sql").unionByName(odd)
    want = sp.case_columns(both)
    got = sp.write_case_report(want, f"{scratch}/report")
    assert got.columns == ["script_id", "ordinal", "Name", "Case statement"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    names = {r.script_id: r.Name for r in got.filter("script_id in (900, 901) and ordinal = 1").collect()}
    assert names == {900: 'x, "y"', 901: "two\nlines"}
