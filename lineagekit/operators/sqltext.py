"""Mining a corpus of SQL scripts: source tables, CASE columns, business rules,
subqueries and comments.

Every extractor takes a DataFrame with one row per document (a script file or a
logged statement) and returns a fact table keyed by the document. The text is
only read, never run. The work is one tokenizing pass (`regexp_extract_all` +
`posexplode`) and a few window passes over the tokens, all partitioned by the
document key:

* paren level — running sum of `(` minus `)` in text order;
* scope — per (document, level), the latest `(` opens the scope at that level and
  a top-level `;` starts a new statement; the latest clause keyword in the scope
  says whether a token sits in a select list, a FROM clause, a WHERE clause, ...;
* subquery depth — running count of open parentheses whose first word is SELECT.

`prepare` repartitions the documents by their key once; every later window and
aggregate has the key among its partition columns, so the whole mining plan
runs without another shuffle. Malformed text (unclosed quotes, comments or
parentheses, a missing END) yields partial rows and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineagekit.functions.sqltokens import (
    CLAUSE_WORDS, CODE_TOKEN_PATTERN, JOIN_TYPES, STATEMENT_STARTS, TOKEN_PATTERN, collapse, is_name, join_follows, span,
    starts_clause, token_kind, unquote,
)

DOC = "doc"
TEXT = "text"

# Bytes of text whose tokens one task sorts, about. Tokens with their neighbours take up to 300 times as much.
TASK_TEXT = 4_000_000

_ROWS_SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def partitions_for(docs: DataFrame, text: str) -> int:
    """Partitions in which each task can sort its tokens in memory.

    The texts are read once to add up their lengths. Little text has `spark.sql.shuffle.partitions`; more has
    another number, as Spark may merge partitions of the usual number, going by the size of the text alone.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    usual, needed = _usual_partitions(docs), -(-size // TASK_TEXT)
    return usual if needed <= docs.sparkSession.sparkContext.defaultParallelism else needed + (needed == usual)


def _usual_partitions(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prepare(docs: DataFrame, key: str, text: str, carry=(), partitions: int | None = None,
            unique: bool = False) -> DataFrame:
    """One row per document key (repeated keys count once), as (doc, text, *carry).

    Repeated rows of a key collapse map-side before the shuffle, so a key with a
    huge number of copies sends one copy per task; the text is shuffled once, or
    twice if it needs another number of partitions than `spark.sql.shuffle.partitions`.
    Pass `unique=True` when the input already has one row per key: the documents
    are then only hash-partitioned by key. There are `partitions` partitions, by
    default as many as `partitions_for` finds for `docs`; pass them where `docs`
    is costly to compute.

    Every later window and aggregate keeps the partitioning by key, so token
    rows are never shuffled. Columns in `carry` must be equal across the
    repeated rows of a key; if they are not, the first non-null value is kept.
    """
    rows = docs.select(F.col(key).alias(DOC), F.col(text).alias(TEXT), *[F.col(c) for c in carry])
    n = partitions or partitions_for(docs, text)
    if unique:
        rows = rows.repartition(n, DOC)
    rows = rows.groupBy(DOC).agg(F.first(TEXT, ignorenulls=True).alias(TEXT),
                                 *[F.first(c, ignorenulls=True).alias(c) for c in carry])
    return rows if unique or n == _usual_partitions(docs) else rows.repartition(n, DOC)


def comments(prepared: DataFrame) -> DataFrame:
    """Every line and block comment outside quoted text: doc, ordinal, comment."""
    found = F.transform(F.regexp_extract_all(F.col(TEXT), F.lit(TOKEN_PATTERN), F.lit(0)),
                        lambda raw: F.regexp_replace(raw, r"^\s+", ""))
    found = F.filter(found, lambda tok: token_kind(tok) == "comment")
    return (prepared.select(DOC, F.posexplode(found).alias("pos", "comment"))
            .select(DOC, (F.col("pos") + 1).alias("ordinal"), "comment"))


def _code_base(prepared: DataFrame) -> DataFrame:
    """Code tokens with offsets, running paren sum and neighbours.

    The two extractions (whole match, token) are zipped and exploded together;
    one window pass over (doc, pos) then gives offsets (running sum of match
    lengths), the running paren sum and the neighbouring tokens.
    """
    raw = F.regexp_extract_all(F.col(TEXT), F.lit(CODE_TOKEN_PATTERN), F.lit(0))
    toks = F.regexp_extract_all(F.col(TEXT), F.lit(CODE_TOKEN_PATTERN), F.lit(2))
    t = (prepared.select(DOC, F.posexplode(F.arrays_zip(raw.alias("raw"), toks.alias("tok")))
                         .alias("pos", "r"))
         .select(DOC, "pos", F.length("r.raw").alias("len"), F.col("r.tok").alias("tok")))
    kind = token_kind(F.col("tok"))
    t = t.withColumn("kind", F.when(F.col("tok") != "", kind))
    t = t.withColumn("tlen", F.length("tok"))
    # Quoted text is never inspected past its kind; dropping it keeps long
    # literals out of every later sort.
    t = t.withColumn("tok", F.when(F.col("kind") == "lit", F.lit("'")).otherwise(F.col("tok")))
    k, tok = F.col("kind"), F.col("tok")
    nb = F.when(k.isin("word", "qid", "punct"), tok).otherwise(k)
    t = t.withColumn("nb", nb).withColumn("up", F.when(k == "word", F.upper(tok)).otherwise(nb))
    w = Window.partitionBy(DOC).orderBy("pos")
    w1 = w.rowsBetween(*_ROWS_SO_FAR)
    delta = F.when(tok == "(", 1).when(tok == ")", -1).otherwise(0)
    t = t.select(
        "*",
        F.sum("len").over(w1).cast("int").alias("end"), F.sum(delta).over(w1).alias("cum"),
        F.lag("nb", 1).over(w).alias("p1"), F.lag("up", 1).over(w).alias("p1u"),
        F.lag("kind", 1).over(w).alias("p1k"),
        F.lag("up", 2).over(w).alias("p2"), F.lag("nb", 2).over(w).alias("p2w"),
        F.lag("up", 3).over(w).alias("p3"),
        *[F.lead("nb", i).over(w).alias(f"n{i}") for i in range(1, 7)],
        *[F.lead("kind", i).over(w).alias(f"n{i}k") for i in range(1, 7)],
        F.lead("tlen", 1, 0).over(w).alias("_next_len"),
    )
    return (t.filter(F.col("tlen") > 0)
            .withColumn("is_last", F.coalesce(F.col("_next_len"), F.lit(0)) == 0)
            .withColumn("start", F.col("end") - F.col("tlen")).drop("len", "tlen", "_next_len"))


def code_tokens(prepared: DataFrame, keep=None) -> DataFrame:
    """Tokens outside comments, with their paren level, scope state and neighbours.

    With `keep`, a condition over the neighbour columns, only structural tokens
    (parentheses, commas, semicolons, clause keywords, the last token) and the
    tokens matching `keep` go through the scope window. Scope state depends on
    structural tokens only, so the result for the kept tokens is the same, and
    the per-level sort handles a fraction of the rows.

    Columns added:
      up            upper-cased word (other tokens as they are)
      nb            the token as a neighbour sees it (quoted text becomes its kind)
      p1, p1u, p1k  previous token as written, upper-cased, and its kind
      p2, p3        the two tokens before it, upper-cased (p2w: p2 as written)
      is_last       the last code token of the document
      n1..n6, n1k..n6k  following tokens and their kinds
      lvl           paren level of the scope the token sits in (a `(` or `)`
                    counts as inside the scope it opens or closes)
      top_semi      a `;` outside any parenthesis: a statement boundary
      marker        latest of: `(` (scope start), `;` (statement start) or a
                    clause keyword, in the token's scope, up to the token
      has_select    a SELECT appeared in the scope before or at the token
      sel_pos       position of the latest SELECT at this level
      item_no       commas in the scope since that SELECT
      open_pos, open_end   the `(` that opened the scope
      subq_scope    that `(` is followed by SELECT
    Neighbour columns carry names and punctuation only; quoted text is
    replaced by its kind so long literals are never copied between rows.
    """
    t = _code_base(prepared)
    tok = F.col("tok")
    t = (t.withColumn("lvl", F.when(tok == ")", F.col("cum") + 1).otherwise(F.col("cum")))
         .withColumn("top_semi", (tok == ";") & (F.col("cum") <= 0))
         .withColumn("is_clause", starts_clause())
         .withColumn("is_comma", (tok == ",").cast("int")))
    if keep is not None:
        structural = tok.isin("(", ")", ",", ";") | F.col("is_clause") | F.col("is_last")
        t = t.filter(structural | keep)
    w2 = Window.partitionBy(DOC, "lvl").orderBy("pos").rowsBetween(*_ROWS_SO_FAR)
    opener = tok == "("
    reset = opener | F.col("top_semi")
    # Joined tables in parentheses are a FROM clause of their own.
    joined = opener & (F.col("n1k").isin("word", "qid")) & join_follows(2)
    is_select = (F.col("up") == "SELECT") & F.col("is_clause")
    t = t.select(
        "*",
        F.last(F.when(opener, F.col("pos")), ignorenulls=True).over(w2).alias("open_pos"),
        F.last(F.when(opener, F.col("end")), ignorenulls=True).over(w2).alias("open_end"),
        F.last(F.when(opener, F.upper(F.col("n1")) == "SELECT"), ignorenulls=True)
        .over(w2).alias("subq_scope"),
        F.last(F.when(joined, F.lit("FROM")).when(opener, F.lit("(")).when(F.col("top_semi"), F.lit(";"))
               .when(F.col("is_clause"), F.col("up")), ignorenulls=True).over(w2).alias("marker"),
        F.last(F.when(joined, F.lit(True)).when(reset, F.lit(False)).when(is_select, F.lit(True)), ignorenulls=True)
        .over(w2).alias("has_select"),
        F.last(F.when(is_select, F.col("pos")), ignorenulls=True).over(w2).alias("sel_pos"),
        F.sum("is_comma").over(w2).alias("_cc"),
    )
    t = t.withColumn("_cc_sel", F.last(F.when(is_select, F.col("_cc")), ignorenulls=True).over(w2))
    return (t.withColumn("item_no", F.col("_cc") - F.col("_cc_sel"))
            .withColumn("has_select", F.coalesce(F.col("has_select"), F.lit(False)))
            .drop("_cc", "_cc_sel"))


def _alias(k1: str, k2: str) -> F.Column:
    """Alias from the two tokens after a name: `AS x` or a bare non-keyword `x`."""
    n1, n1k, n2, n2k = F.col(k1), F.col(k1 + "k"), F.col(k2), F.col(k2 + "k")
    up1 = F.upper(n1)
    after_as = n2k.isin("word", "qid") & ~F.upper(n2).isin(*STATEMENT_STARTS)
    return (F.when((up1 == "AS") & (n1k == "word") & after_as, unquote(n2))
            .when(is_name(n1k, up1), unquote(n1)))


def with_subquery_depth(t: DataFrame) -> DataFrame:
    """Subquery depth: open parentheses whose first word is SELECT, at each token."""
    w = Window.partitionBy(DOC).orderBy("pos").rowsBetween(*_ROWS_SO_FAR)
    opens = (F.col("tok") == "(") & (F.upper(F.col("n1")) == "SELECT")
    closes = (F.col("tok") == ")") & F.coalesce(F.col("subq_scope"), F.lit(False))
    delta = F.when(opens, 1).when(closes, -1).otherwise(0)
    return t.withColumn("sq", F.sum(delta).over(w))


def ref_candidate() -> F.Column:
    """Tokens that can start a table reference: a name right after FROM, JOIN, a comma or `(` before a JOIN."""
    return F.col("kind").isin("word", "qid") & (F.col("p1u").isin("FROM", "JOIN", ",") | (F.col("p1u") == "(") & join_follows(1))


# Words that stand for values, not columns.
VALUE_WORDS = ("TRUE", "FALSE", "CURRENT_DATE", "CURRENT_TIMESTAMP", "CURRENT_USER", "INTERVAL", "DATE",
               "TIMESTAMP", "TOP", "ROWS", "RANGE", "ESCAPE")



def _is_case_word(*words: str) -> F.Column:
    """A keyword of a CASE; beside a dot or after AS it is a name."""
    named = F.col("p1u").isin(".", "AS") | ((F.col("n1") == ".") & F.col("n2k").isin("word", "qid"))
    return (F.col("kind") == "word") & F.col("up").isin(*words) & ~F.coalesce(named, F.lit(False))


_CASE_WORDS = ("CASE", "WHEN", "THEN", "ELSE", "END")


def shared_tokens(prepared: DataFrame) -> DataFrame:
    """One token table that serves `table_refs`, `case_columns`, `case_branches`
    and `subqueries` alike (pass it as their `t`).

    It keeps the structural tokens plus every token any of the four inspects,
    so a job that needs several extractors over the same documents can tokenize
    once and materialize this table (for example with `checkpoint()`) instead of
    cutting the text once per extractor.
    """
    keep = ref_candidate() | _is_case_word(*_CASE_WORDS)
    return code_tokens(prepared, keep=keep)


def name_parts() -> tuple[F.Column, F.Column, F.Column]:
    """Schema, table and alias of the name that starts at a token; of database.schema.table the last two count."""
    two = (F.col("n1") == ".") & F.col("n2k").isin("word", "qid")
    three = two & (F.col("n3") == ".") & F.col("n4k").isin("word", "qid")
    return (F.when(three, unquote(F.col("n2"))).when(two, unquote(F.col("tok"))),
            F.when(three, unquote(F.col("n4"))).when(two, unquote(F.col("n2"))).otherwise(unquote(F.col("tok"))),
            F.when(three, _alias("n5", "n6")).when(two, _alias("n3", "n4")).otherwise(_alias("n1", "n2")))


def _after_join() -> F.Column:
    return (F.col("p1u") == "JOIN") | (F.col("p1u") == "(") & join_follows(1) & F.coalesce(F.col("p2") == "JOIN", F.lit(False))


def is_reference() -> F.Column:
    """Whether a table reference starts at a token; see `table_refs`."""
    kind = F.col("kind")
    after_from = (F.col("p1u") == "FROM") & ~(
        (F.col("p2") == "DISTINCT") & F.col("p3").isin("IS", "NOT")) & F.col("has_select")
    after_comma = (F.col("p1u") == ",") & (F.col("marker") == "FROM") & F.col("has_select")
    in_parens = (F.col("p1u") == "(") & join_follows(1)
    return kind.isin("word", "qid") & is_name(kind, F.col("up")) & (after_from | after_comma | _after_join() | in_parens)


def _refs(prepared: DataFrame, t: DataFrame | None = None) -> DataFrame:
    """Table references with the token position they start at (see `table_refs`)."""
    t = code_tokens(prepared, keep=ref_candidate()) if t is None else t
    t = t.withColumn("is_ref", is_reference())
    t = with_subquery_depth(t.filter(F.col("is_ref") | F.col("tok").isin("(", ")")))
    # For a name in parentheses: the third token before the `(`.
    t = t.withColumn("p4", F.lag("p3").over(Window.partitionBy(DOC).orderBy("pos")))
    r = t.filter("is_ref")
    schema, table, alias = name_parts()
    after_join = _after_join()
    # The words before JOIN, which may stand before a parenthesis.
    b1, b2 = (F.when(F.col("p1u") == "(", F.col(inner)).otherwise(F.col(outer)) for outer, inner in (("p2", "p3"), ("p3", "p4")))
    join_type = (F.when(b1 == "OUTER", F.when(b2.isin("LEFT", "RIGHT", "FULL"), b2))
                 .when(b1.isin(*JOIN_TYPES), b1).otherwise(F.lit("INNER")))
    r = r.select(
        DOC, "pos",
        F.when(after_join, F.lit("JOIN")).otherwise(F.lit("FROM")).alias("clause"),
        F.when(after_join, join_type).alias("join_type"),
        schema.alias("schema_name"), table.alias("table_name"), alias.alias("alias"),
        F.col("sq").cast("int").alias("depth"),
        "sel_pos",
    )
    return r


def table_refs(prepared: DataFrame, t: DataFrame | None = None) -> DataFrame:
    """Source tables of every statement and subquery of each document.

    A reference is a name after FROM in a scope holding SELECT (not `IS [NOT]
    DISTINCT FROM`, not `EXTRACT(x FROM y)`), a name after a comma while the
    scope's clause is FROM, or a name after any JOIN form. A derived table yields
    the tables inside it; a CTE name counts as a table.

    Columns: doc, ordinal (FROM references first, then JOIN references, each in
    text order), clause, join_type, schema_name, table_name, alias, depth.
    """
    return _numbered(_refs(prepared, t))


def _numbered(r: DataFrame) -> DataFrame:
    w = Window.partitionBy(DOC).orderBy(F.col("clause") == "JOIN", "pos")
    return r.select(DOC, F.row_number().over(w).cast("int").alias("ordinal"), "clause",
                    "join_type", "schema_name", "table_name", "alias", "depth")


_SET_OPERATORS = ("UNION", "ALL", "DISTINCT", "INTERSECT", "EXCEPT", "MINUS")


def with_statements(t: DataFrame) -> DataFrame:
    """Tokens with `statement`, the number of their statement in the document.

    A statement ends at its semicolon or, without one, before an INSERT, CREATE, UPDATE, WITH or SELECT outside
    parentheses that cannot continue it: a SELECT continues an INSERT or WITH, and follows AS or a set operator.
    """
    top = F.col("cum") <= 0
    word = F.when(F.col("is_clause") & top, F.col("up"))
    opening = word.isin("INSERT", "CREATE", "UPDATE", "WITH", "SELECT")
    earlier = Window.partitionBy(DOC, top).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_last", F.last(F.when(F.col("top_semi"), F.lit(";")).when(opening | (word == "VALUES"), word), ignorenulls=True).over(earlier))
    before, last = F.coalesce("p1u", F.lit("")), F.coalesce("_last", F.lit(";"))
    continues = (
        F.when(word == "SELECT", last.isin("INSERT", "WITH") | before.isin("AS", *_SET_OPERATORS))
        .when(word == "WITH", (last == "INSERT") | before.isin("AS", *_SET_OPERATORS))
        .when(word == "UPDATE", (last == "WITH") | before.isin("FOR", "THEN", "KEY", "DO"))
        .when(word == "INSERT", (last == "WITH") | (before == "THEN")).otherwise(False))
    starts = F.col("top_semi") | F.coalesce(opening, F.lit(False)) & (last != ";") & ~continues
    so_far = Window.partitionBy(DOC).orderBy("pos").rowsBetween(*_ROWS_SO_FAR)
    return t.withColumn("statement", F.sum(starts.cast("int")).over(so_far)).drop("_last")


def body_after(first: int) -> F.Column:
    """Tokens from here to the `(` after AS [[NOT] MATERIALIZED], where AS is the following token `first`."""
    after = [F.coalesce(F.upper(f"n{first + i}"), F.lit("")) for i in range(4)]
    return F.when(after[0] == "AS", F.when(after[1] == "(", first + 1)
                  .when((after[1] == "MATERIALIZED") & (after[2] == "("), first + 2)
                  .when((after[1] == "NOT") & (after[2] == "MATERIALIZED") & (after[3] == "("), first + 3))


def cte_name() -> F.Column:
    """A name that WITH defines without a list of columns."""
    return F.col("kind").isin("word", "qid") & F.col("p1u").isin("WITH", "RECURSIVE", ",") & body_after(1).isNotNull()


def _cte_bodies(t: DataFrame) -> DataFrame:
    """Where the body of each WITH name opens: doc, pos, cte (as written), statement, recursive."""
    opens = t.filter(cte_name()).select(DOC, (F.col("pos") + body_after(1)).alias("pos"), unquote(F.col("tok")).alias("cte"),
                                         "statement", (F.col("p1u") == "RECURSIVE").alias("recursive"))
    # WITH name (columns) AS (: the list is found by its parentheses.
    lists = t.filter((F.col("tok") == "(") & F.col("p1k").isin("word", "qid") & F.col("p2").isin("WITH", ",", "RECURSIVE"))
    lists = lists.select(DOC, F.col("pos").alias("open_pos"), unquote(F.col("p1")).alias("cte"),
                         (F.col("p2") == "RECURSIVE").alias("recursive"))
    listed = t.filter((F.col("tok") == ")") & body_after(1).isNotNull())
    return opens.unionByName(listed.select(DOC, "open_pos", (F.col("pos") + body_after(1)).alias("pos"), "statement")
                             .join(lists, [DOC, "open_pos"]).drop("open_pos"))


def cte_resolved_refs(prepared: DataFrame) -> DataFrame:
    """Source tables with CTE names resolved to the tables their bodies read.

    References that name a CTE of the same statement (unqualified, compared
    ignoring letter case) are dropped, except inside the body of a CTE that is not
    recursive and has the name of the real table it reads; the tables read inside CTE bodies stay,
    tagged with `via_cte`, the name as written of the innermost CTE whose body
    holds them (null when the main statement reads the table directly). CTE
    bodies nest like intervals, so a running count of body opens and closes gives each reference its
    innermost body, as for select items.

    Columns: doc, ordinal (as in `table_refs`, over the kept rows), clause,
    join_type, schema_name, table_name, alias, depth, via_cte.
    """
    t = code_tokens(prepared, keep=ref_candidate() | cte_name())
    t = with_statements(t)
    refs = _refs(prepared, t)
    opens = _cte_bodies(t)
    closes = (t.filter((F.col("tok") == ")") & F.col("open_pos").isNotNull())
              .join(opens.select(DOC, F.col("pos").alias("open_pos")), [DOC, "open_pos"], "left_semi"))
    names = opens.groupBy(DOC, "statement", F.upper("cte").alias("cte")).agg(F.max("recursive").alias("recursive"))
    ev = (opens.select(DOC, "pos", F.lit(1).alias("d"), "cte", F.lit(None).cast("long").alias("ref"))
          .unionByName(closes.select(DOC, "pos", F.lit(-1).alias("d"), F.lit(None).cast("string").alias("cte"),
                                     F.lit(None).cast("long").alias("ref")))
          .unionByName(refs.select(DOC, "pos", F.lit(0).alias("d"), F.lit(None).cast("string").alias("cte"),
                                   F.col("pos").cast("long").alias("ref"))))
    ev = ev.withColumn("depth", F.sum("d").over(
        Window.partitionBy(DOC).orderBy("pos", F.col("d").desc()).rowsBetween(*_ROWS_SO_FAR)))
    ev = ev.withColumn("via_cte", F.last("cte", ignorenulls=True).over(
        Window.partitionBy(DOC, "depth").orderBy("pos", F.col("d").desc()).rowsBetween(*_ROWS_SO_FAR)))
    via = ev.filter(F.col("ref").isNotNull()).select(DOC, F.col("pos"), F.when(F.col("depth") > 0, F.col("via_cte")).alias("via_cte"))
    placed = refs.join(via, [DOC, "pos"], "left").join(t.select(DOC, "pos", "statement"), [DOC, "pos"])
    own = ~names["recursive"] & F.coalesce(F.upper("via_cte") == names["cte"], F.lit(False))
    kept = placed.join(names, (placed[DOC] == names[DOC]) & (placed["statement"] == names["statement"])
                       & placed["schema_name"].isNull() & (F.upper(placed["table_name"]) == names["cte"]) & ~own, "left_anti")
    w = Window.partitionBy(DOC).orderBy(F.col("clause") == "JOIN", "pos")
    return kept.select(DOC, F.row_number().over(w).cast("int").alias("ordinal"), "clause",
                       "join_type", "schema_name", "table_name", "alias", "depth", "via_cte")


def qualified_name(schema_col: str = "schema_name", table_col: str = "table_name") -> F.Column:
    """schema.table, or the table alone when unqualified."""
    return F.when(F.col(schema_col).isNull(), F.col(table_col)).otherwise(
        F.concat(F.col(schema_col), F.lit("."), F.col(table_col)))


def subqueries(prepared: DataFrame, t: DataFrame | None = None) -> DataFrame:
    """Aliased parenthesized SELECTs: doc, ordinal, alias, depth, body.

    depth is 1 for a subquery inside no other subquery; body is the exact text
    between the parentheses. IN/EXISTS/scalar subqueries without an alias, CTE
    bodies and unclosed spans give no row.
    """
    t = code_tokens(prepared, keep=F.lit(False)) if t is None else t
    t = with_subquery_depth(t.filter(F.col("tok").isin("(", ")")))
    closes = t.filter((F.col("tok") == ")") & F.coalesce(F.col("subq_scope"), F.lit(False))
                      & F.col("open_pos").isNotNull())
    closes = closes.withColumn("alias", _alias("n1", "n2")).filter(F.col("alias").isNotNull())
    found = closes.select(DOC, "open_pos", "open_end", F.col("start").alias("close_start"),
                          "alias", (F.col("sq") + 1).cast("int").alias("depth"))
    out = found.join(prepared, DOC)
    w = Window.partitionBy(DOC).orderBy("open_pos")
    return out.select(DOC, F.row_number().over(w).cast("int").alias("ordinal"), "alias", "depth",
                      span(F.col(TEXT), F.col("open_end"), F.col("close_start")).alias("body"))


def _owned_points(t: DataFrame, point, payload=()) -> DataFrame:
    """Give tokens matching `point` the innermost select item around them.

    Items run between SELECT, commas of the list's own scope, and the keyword,
    `)` or top-level `;` that ends the list. Items nest like intervals, so a
    running count of item starts and ends gives each point its item depth, and
    the latest item start at that depth is its item. Returns one row per owned
    point: doc, off (the point's offset), `payload` columns and `o`, the item
    (i_id, sel_pos, i_start, i_end and its last two tokens l1, l1k, l2).
    """
    tok, up = F.col("tok"), F.col("up")
    boundary = tok.isin(",", "(", ")") | F.col("top_semi") | F.col("is_clause")
    grp = F.when(point, 1).when(boundary, 0).when(F.col("is_last"), 2)
    s = t.withColumn("_g", grp).filter(F.col("_g").isNotNull())
    wb = Window.partitionBy(DOC, "lvl", "_g").orderBy("pos")
    s = s.select("*", F.lead("start").over(wb).alias("nb_start"),
                 F.lead("p1").over(wb).alias("nb_p1"), F.lead("p1k").over(wb).alias("nb_p1k"),
                 F.lead("p2").over(wb).alias("nb_p2"))
    # Items that run to the end of the text take their alias from its last code token.
    last_tok = F.first(F.when(F.col("is_last"), F.struct(
        F.col("nb").alias("l1"), F.col("kind").alias("l1k"), F.col("p1u").alias("l2"))),
        ignorenulls=True).over(Window.partitionBy(DOC))
    s = s.withColumn("_lt", last_tok)
    starts_item = (F.col("_g") == 0) & (
        (up == "SELECT") | ((tok == ",") & (F.col("marker") == "SELECT")))
    open_end = F.col("nb_start").isNull()
    item = F.struct(
        F.col("end").alias("i_start"), F.col("nb_start").alias("i_end"),
        F.when(open_end, F.col("_lt.l1")).otherwise(F.col("nb_p1")).alias("l1"),
        F.when(open_end, F.col("_lt.l1k")).otherwise(F.col("nb_p1k")).alias("l1k"),
        F.when(open_end, F.col("_lt.l2")).otherwise(F.col("nb_p2")).alias("l2"),
        F.col("pos").alias("i_id"),
        F.when(up == "SELECT", F.col("pos")).otherwise(F.col("sel_pos")).alias("sel_pos"))
    no_item = F.lit(None).cast(_ITEM_TYPE)
    carried = [F.col(c).cast("string").alias(c) for c in payload]
    nothing = [F.lit(None).cast("string").alias(c) for c in payload]
    ev = F.when(F.col("_g") == 1, F.array(F.struct(
        F.col("start").alias("off"), F.lit(2).alias("etype"), F.lit(0).alias("d"),
        no_item.alias("item"), *carried))).otherwise(F.array(
            F.struct(F.col("end").alias("off"), F.lit(1).alias("etype"), F.lit(1).alias("d"),
                     item.alias("item"), *nothing),
            F.struct(F.coalesce(F.col("nb_start"), F.lit(2 ** 31 - 1)).alias("off"),
                     F.lit(0).alias("etype"), F.lit(-1).alias("d"), no_item.alias("item"), *nothing)))
    events = (s.filter(starts_item | (F.col("_g") == 1))
              .select(DOC, F.explode(ev).alias("e")).select(DOC, "e.*"))
    we = Window.partitionBy(DOC).orderBy("off", "etype").rowsBetween(*_ROWS_SO_FAR)
    events = events.withColumn("depth", F.sum("d").over(we))
    wd = Window.partitionBy(DOC, "depth").orderBy("off", "etype").rowsBetween(*_ROWS_SO_FAR)
    events = events.withColumn("o", F.last("item", ignorenulls=True).over(wd))
    return (events.filter((F.col("etype") == 2) & F.col("o").isNotNull())
            .select(DOC, "off", *payload, "o"))


def _item_alias(o) -> F.Column:
    """The item's last token, when it is a name after AS, or a bare name after the
    end of an expression (a closing parenthesis, END, a literal, a number or a name)."""
    l1, l1k, l2 = o["l1"], o["l1k"], o["l2"]
    tail_is_name = is_name(l1k, F.upper(l1))
    bare = l2.isin(")", "END", "lit", "num") | (
        ~l2.isin(*_NOT_EXPRESSION_END) & l2.rlike(r'^[\p{L}\p{M}_$#@"`]'))
    return F.when((l2 == "AS") & l1k.isin("word", "qid"), unquote(l1)).when(tail_is_name & bare, unquote(l1))


def case_columns(prepared: DataFrame, t: DataFrame | None = None) -> DataFrame:
    """Select items that contain a CASE: doc, ordinal, name, statement.

    A CASE belongs to the innermost select item around it (a CASE inside a
    subquery's select list belongs to that list). `name` is the alias (after
    AS or a bare trailing name, quotes removed) or null; `statement` is the
    item text with its alias, trimmed and whitespace-collapsed.
    """
    is_case = _is_case_word("CASE")
    t = code_tokens(prepared, keep=is_case) if t is None else t
    owned = (_owned_points(t, is_case).groupBy(DOC, F.col("o.i_id").alias("i_id"))
             .agg(F.first("o").alias("o")))
    out = owned.join(prepared, DOC)
    o = F.col("o")
    i_end = F.coalesce(o["i_end"], F.length(F.col(TEXT)))
    stmt = collapse(span(F.col(TEXT), o["i_start"], i_end))
    w = Window.partitionBy(DOC).orderBy(o["i_start"])
    return out.select(DOC, F.row_number().over(w).cast("int").alias("ordinal"),
                      _item_alias(o).alias("name"), stmt.alias("statement"))


def column_lineage(prepared: DataFrame) -> DataFrame:
    """Output columns of every select list mapped to the source columns they use.

    A source column is a `qualifier.column` reference inside a select item; the
    qualifier is resolved to a table of the same select's FROM clause by its
    alias, or by its table name when the table has no alias. A column without a
    qualifier belongs to the table if the FROM clause has only one. One row per
    (item, qualifier, column): doc, sel_pos (the SELECT the list belongs to),
    ordinal (item position in the list, from 1), output_name (the alias, or the
    column of a plain `q.col` item), source_schema, source_table (null when the
    qualifier names no table of that FROM clause), source_column. Columns without a
    qualifier are left out where several tables could hold them.
    """
    qualified = (F.col("kind").isin("word", "qid") & (F.col("n1") == ".")
                 & F.col("n2k").isin("word", "qid") & ~F.coalesce(F.col("n3") == ".", F.lit(False))
                 & ~F.coalesce(F.col("p1u") == ".", F.lit(False)))
    follows = F.upper(F.coalesce("n1", F.lit("")))
    bare = (is_name(F.col("kind"), F.col("up")) & ~F.coalesce(F.col("p1u").isin(".", "AS"), F.lit(False))
            & ~follows.isin(".", "(") & ~F.col("up").isin(*VALUE_WORDS))
    t = code_tokens(prepared, keep=qualified | bare | ref_candidate())
    t = (t.withColumn("_q", F.when(qualified, unquote(F.col("tok"))))
         .withColumn("_c", F.when(qualified, unquote(F.col("n2"))).otherwise(unquote(F.col("tok"))))
         .withColumn("_after", F.coalesce("p1u", F.lit("")))
         .withColumn("_ends", (follows.isin("", ",", ")", ";") | follows.isin(*CLAUSE_WORDS)).cast("string")))
    points = _owned_points(t, qualified | (bare & (F.col("marker") == "SELECT")), payload=("_q", "_c", "_after", "_ends"))
    o = F.col("o")
    # The last name of an item of several tokens is its alias, not a column.
    is_alias = F.col("_q").isNull() & (F.col("_ends") == "true") & (_item_alias(o) == F.col("_c"))
    points = points.filter(~F.coalesce(is_alias, F.lit(False)))
    alone = F.col("_q").isNull() & F.col("_after").isin("SELECT", ",", "DISTINCT", "ALL") & (F.col("_ends") == "true")
    plain = (o["l2"] == ".") & is_name(o["l1k"], F.upper(o["l1"]))
    cols = points.select(
        DOC, o["sel_pos"].alias("sel_pos"), o["i_id"].alias("i_id"), o["i_start"].alias("i_start"),
        F.coalesce(_item_alias(o), F.when(plain, unquote(o["l1"])), F.when(alone, F.col("_c"))).alias("output_name"),
        F.upper("_q").alias("qual"), F.col("_c").alias("source_column")).distinct()
    refs = _refs(prepared, t).select(
        DOC, "sel_pos", F.upper(F.coalesce("alias", "table_name")).alias("qual"),
        F.col("schema_name").alias("source_schema"), F.col("table_name").alias("source_table"))
    refs = refs.dropDuplicates([DOC, "sel_pos", "qual"])
    single = refs.groupBy(DOC, "sel_pos").agg(
        F.count("*").alias("_n"), F.first("source_schema").alias("source_schema"),
        F.first("source_table").alias("source_table")).filter("_n = 1").drop("_n")
    mapped = (cols.filter("qual is not null").join(refs, [DOC, "sel_pos", "qual"], "left")
              .unionByName(cols.filter("qual is null").join(single, [DOC, "sel_pos"])))
    items = t.select(DOC, F.col("pos").alias("i_id"), (F.col("item_no") + 1).cast("int").alias("ordinal"))
    return (mapped.join(items, [DOC, "i_id"])
            .select(DOC, "sel_pos", "ordinal", "output_name", "source_schema", "source_table",
                    "source_column"))


_ITEM_TYPE = ("struct<i_start:int,i_end:int,l1:string,l1k:string,l2:string,i_id:int,"
              "sel_pos:int>")

# Tokens after which a trailing name is part of the expression, not its alias.
_NOT_EXPRESSION_END = (
    "SELECT", "DISTINCT", "ALL", "AND", "OR", "NOT", "WHEN", "THEN", "ELSE", "CASE",
    "IS", "IN", "LIKE", "BETWEEN", "ON", "BY", "TOP", "AS",
)


def case_branches(prepared: DataFrame, t: DataFrame | None = None) -> DataFrame:
    """Branches of every outermost CASE: doc, case_no, branch_no, operand, condition, value.

    CASE depth is a running sum of CASE (+1) and END (-1), floored at zero: the
    floored sum of a sequence is its plain running sum minus the running minimum
    of that sum whenever the minimum is negative. Keywords at depth 1 split the
    outermost CASE into its operand, WHEN conditions, THEN values and ELSE value;
    a nested CASE stays inside its parent's text. A missing END lets the last
    value run to the end of the text.
    """
    t = (_code_base(prepared) if t is None else t).filter(_is_case_word(*_CASE_WORDS))
    w = Window.partitionBy(DOC).orderBy("pos")
    w_run = w.rowsBetween(*_ROWS_SO_FAR)
    delta = F.when(F.col("up") == "CASE", 1).when(F.col("up") == "END", -1).otherwise(0)
    t = t.withColumn("_s", F.sum(delta).over(w_run))
    t = t.withColumn("_m", F.min("_s").over(w_run))
    t = t.withColumn("cd", F.col("_s") - F.least(F.lit(0), F.col("_m")))
    t = t.withColumn("cd_prev", F.coalesce(F.lag("cd").over(w), F.lit(0)))
    outer_open = (F.col("up") == "CASE") & (F.col("cd") == 1)
    t = t.withColumn("case_no", F.sum(outer_open.cast("int")).over(w_run))
    lvl1 = (outer_open
            | (F.col("up").isin("WHEN", "THEN", "ELSE") & (F.col("cd") == 1))
            | ((F.col("up") == "END") & (F.col("cd") == 0) & (F.col("cd_prev") == 1)))
    k = t.filter(lvl1)
    wk = Window.partitionBy(DOC, "case_no").orderBy("pos")
    k = k.select(DOC, "case_no", "pos", "up", "start", "end",
                 F.lead("up", 1).over(wk).alias("k1"), F.lead("start", 1).over(wk).alias("k1s"),
                 F.lead("end", 1).over(wk).alias("k1e"), F.lead("start", 2).over(wk).alias("k2s"))
    # The operand lies between CASE and its first WHEN; its place is carried, and the text joins last.
    place = F.when((F.col("up") == "CASE") & (F.col("k1") == "WHEN"), F.struct(F.col("end").alias("a"), F.col("k1s").alias("b")))
    k = k.withColumn("_operand", F.first(place).over(wk.rowsBetween(*_ROWS_SO_FAR)))
    b = k.filter(F.col("up").isin("WHEN", "ELSE")).withColumn("branch_no", F.row_number().over(wk)).join(prepared, DOC)
    text = F.col(TEXT)
    text_len = F.length(text)
    operand = collapse(span(text, F.col("_operand.a"), F.col("_operand.b")))
    is_when = F.col("up") == "WHEN"
    first_part = collapse(span(text, F.col("end"), F.coalesce(F.col("k1s"), text_len)))
    then_value = collapse(span(text, F.col("k1e"), F.coalesce(F.col("k2s"), text_len)))
    return b.select(
        DOC, F.col("case_no").cast("int").alias("case_no"),
        F.col("branch_no").cast("int").alias("branch_no"),
        F.when(operand != "", operand).alias("operand"),
        F.when(is_when, first_part).alias("condition"),
        F.when(is_when, F.when(F.col("k1") == "THEN", then_value)).otherwise(first_part).alias("value"),
    )
