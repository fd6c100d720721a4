"""Key lookup at any depth of JSON documents held in a text column.

The document is cut into JSON tokens with one regular expression and walked as
rows: in text order, keys appear exactly in depth-first pre-order, so the last
matching key in text order is the last one a recursive walk would meet. Keys
inside arrays are not visited (a running count of `[` minus `]` is positive
there), and a string whose content is JSON text is a single token, so it is
never entered.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType
from pyspark.sql.window import Window

STRICT_TOKEN = (r'(?s)\A(?:"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4})[^"\\\x00-\x1F]*+)*+"|[{}\[\]:,]'
                r'|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null|)\z')
JSON_TOKEN_PATTERN = (
    r"(?s)\s*+(?:"
    r"\"[^\"\\]*+(?:\\.[^\"\\]*+)*+\"?"   # string, escapes inside
    r"|[{}\[\]:,]"                         # structure
    r"|[^\s{}\[\]:,\"]++"                  # number, true, false, null (or junk)
    r"|.)"
)

_ROWS_SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def json_string_value(tok: Column) -> Column:
    """The text of a JSON string token, escapes decoded by Spark's JSON reader."""
    plain = tok.substr(F.lit(2), F.length(tok) - 2)
    decoded = F.from_json(F.concat(F.lit("["), tok, F.lit("]")), "array<string>")[0]
    return F.when(F.instr(tok, "\\") > 0, decoded).otherwise(plain)


def key_lookup(docs: DataFrame, id_col: str, doc_col: str, key: str) -> DataFrame:
    """One row per document: id, value of `key` (null when absent or not a JSON object).

    Strings are returned unquoted, numbers and booleans as their JSON text,
    objects and arrays as their JSON text, JSON null as null. Documents that
    are null, invalid or not a top-level object give null.
    """
    base = docs.select(F.col(id_col).alias("_id"), F.col(doc_col).alias("_doc"))
    # Documents, not their token rows, are shuffled: after this every window,
    # aggregate and join keyed by the id keeps the same partitioning.
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    valid = base.filter(F.json_object_keys("_doc").isNotNull()).repartition(n, "_id")
    raw = valid.select("_id", F.posexplode(
        F.regexp_extract_all("_doc", F.lit(JSON_TOKEN_PATTERN), F.lit(0))).alias("pos", "raw"))
    w = Window.partitionBy("_id").orderBy("pos")
    tok = F.regexp_replace("raw", r"^\s+", "")
    t = (raw.withColumn("end", F.sum(F.length("raw")).over(w.rowsBetween(*_ROWS_SO_FAR)).cast("int"))
         .withColumn("tok", tok).withColumn("start", F.col("end") - F.length("tok")))
    c = F.col("tok")
    depth_delta = F.when(c.isin("{", "["), 1).when(c.isin("}", "]"), -1).otherwise(0)
    arr_delta = F.when(c == "[", 1).when(c == "]", -1).otherwise(0)
    t = t.select(
        "*",
        F.sum(depth_delta).over(w.rowsBetween(*_ROWS_SO_FAR)).alias("depth"),
        F.sum(arr_delta).over(w.rowsBetween(*_ROWS_SO_FAR)).alias("arr"),
        F.lead("tok", 1).over(w).alias("t1"),
        F.lead("tok", 2).over(w).alias("t2"),
        F.lead("start", 2).over(w).alias("s2"),
        F.lead("end", 2).over(w).alias("e2"),
    )
    # Anything after the root object closes makes the document invalid.
    t = t.withColumn("after_root", F.max((F.col("depth") == 0).cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, -1)))
    # So does a token that strict JSON lacks, such as a single-quoted or multi-line string.
    trailing = t.filter((F.col("after_root") == 1) | ~c.rlike(STRICT_TOKEN)).select("_id").distinct()
    # A key is a string followed by a colon, at array depth 0.
    is_key = (F.substring(c, 1, 1) == '"') & (F.col("t1") == ":") & (F.col("arr") == 0)
    hits = t.filter(is_key).filter(json_string_value(c) == F.lit(key))
    # Values that are objects or arrays run to their matching close: the close
    # is the next `}` or `]` at the depth the value opens.
    level = F.when(c.isin("}", "]"), F.col("depth") + 1).otherwise(F.col("depth"))
    closes = (t.filter(c.isin("{", "[", "}", "]")).withColumn("lvl", level)
              .withColumn("close_end", F.lead("end").over(
                  Window.partitionBy("_id", "lvl").orderBy("pos")))
              .filter(c.isin("{", "[")).select("_id", F.col("start").alias("s2"), "close_end"))
    hits = hits.select("_id", "pos", "t2", "s2", "e2")
    hits = hits.join(closes, ["_id", "s2"], "left")
    last = hits.groupBy("_id").agg(F.max_by(F.struct("t2", "s2", "close_end"), "pos").alias("h"))
    found = (last.join(valid, "_id").join(trailing.withColumn("_bad", F.lit(True)), "_id", "left")
             .filter(F.col("_bad").isNull()))
    h = F.col("h")
    nested = found["_doc"].substr(h["s2"] + 1, h["close_end"] - h["s2"])
    value = (F.when(h["t2"] == "null", F.lit(None).cast("string"))
             .when(h["t2"].isin("{", "["), nested)
             .when(F.substring(h["t2"], 1, 1) == '"', json_string_value(h["t2"]))
             .otherwise(h["t2"]))
    found = found.select("_id", value.alias("value"))
    return (base.select("_id").join(found, "_id", "left")
            .select(F.col("_id").alias(id_col), "value"))


def string_values(docs: DataFrame, doc_col: str) -> DataFrame:
    """`docs` with one row for each string value of the document, at any depth, as column `value`.

    Keys and JSON text held in a string do not count; under a repeated key every value does. Null and invalid
    documents give no rows.
    """
    tokens = F.transform(F.regexp_extract_all(doc_col, F.lit(JSON_TOKEN_PATTERN), F.lit(0)), lambda t: F.regexp_replace(t, r"^\s+", ""))
    rows = docs.withColumn("_tokens", tokens)
    # One value in brackets is an array of one, unless the text closes the bracket itself.
    depth = F.aggregate("_tokens", F.lit(0), lambda d, t: F.when(d < 0, d).otherwise(
        d + F.when(t.isin("{", "["), 1).when(t.isin("}", "]"), -1).otherwise(0)))
    whole = F.json_array_length(F.concat(F.lit("["), doc_col, F.lit("]"))) == 1
    valid = rows.filter(whole & (depth == 0) & F.forall("_tokens", lambda t: t.rlike(STRICT_TOKEN)))
    values = F.filter("_tokens", lambda t, i: t.startswith('"') & ~F.coalesce(F.get("_tokens", i + 1) == ":", F.lit(False)))
    return (valid.withColumn("value", F.explode(values)).withColumn("value", json_string_value(F.col("value"))).drop("_tokens"))


def _number_value(text: str) -> str:
    """The digits and exponent of a JSON number, equal for numbers of equal value."""
    mantissa, _, exponent = text.lower().partition("e")
    whole, _, fraction = mantissa.lstrip("-").partition(".")
    digits = (whole + fraction).lstrip("0")
    if not digits:
        return "0"
    short = digits.rstrip("0")
    return f"{'-' * mantissa.startswith('-')}{short}e{int(exponent or 0) - len(fraction) + len(digits) - len(short)}"


class _Number(str):
    """A JSON number as it was written."""


def _refuse(word: str):
    raise ValueError(f"{word} is no JSON")


def document_settings(doc: str | None) -> dict[str, tuple[str, str]] | None:
    """The settings of a JSON document by JSON Pointer path: a text that is equal for equal values, and the value.

    Settings are strings, numbers, booleans, nulls, empty objects and empty arrays; strings come unquoted, the others
    as JSON text. Under a repeated key the last value counts. None for null and invalid documents and those
    nested more deeply than Python's JSON reader can go.
    """
    try:
        root = json.loads(doc, parse_int=_Number, parse_float=_Number, parse_constant=_refuse)
    except (ValueError, TypeError, RecursionError):
        return None
    found, waiting = {}, [("", root)]
    while waiting:
        path, value = waiting.pop()
        if value and isinstance(value, (dict, list)):
            items = value.items() if isinstance(value, dict) else enumerate(value)
            waiting += [(f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}", inner) for key, inner in items]
            continue
        text = value if isinstance(value, str) else json.dumps(value)
        same = _number_value(text) if isinstance(value, _Number) else json.dumps(value)
        # Half of a surrogate pair, which JSON can spell but UTF-8 cannot hold, becomes a question mark.
        found[path.encode("utf-8", "replace").decode()] = same, text.encode("utf-8", "replace").decode()
    return found


@F.pandas_udf(MapType(StringType(), StructType().add("same", StringType()).add("value", StringType())))
def settings(docs: pd.Series) -> pd.Series:
    """`document_settings` of a column of documents."""
    return docs.map(document_settings)
