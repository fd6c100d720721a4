"""URL filtering with given rules and, where none fits, a tree of path templates for each host."""

from __future__ import annotations

import string
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineagekit.llm.store import stored


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.get(F.split(url, "://", 2), F.lit(1)), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; else empty."""
    rest = F.get(F.split(url, "://", 2), F.lit(1))
    return F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null. A rule `name/start` fits the host `name` and its
    subdomains where the path begins with `/start`."""
    tests = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        tests.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*reversed(tests))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], shared: float = 0.02,
               smoothing: float = 8.0, limit: float = 0.5) -> DataFrame:
    """Every page with its host, path, the rule that fits (or null) and a verdict, allow or block.

    `rules` maps a rule to its verdict. Urls that a rule decides also serve as labels for the rest:

    * Different paths are counted by host and leading segments, and a tree is grown level by level. Where two
      paths of a host go on with the same segment with a chance under `shared`, the segment is variable and
      becomes `*` on every host. Neither copies nor the size of a host or table change that chance. Other
      segments whose blocked share does not differ significantly from that of all segments beside them merge
      into one branch, `~`. A branch ends with its last segment, or with `*` once it holds a single path.
    * A template is blocked if its smoothed blocked share exceeds `limit`. It is smoothed towards
      the share of the same template over all hosts, and that one towards the share of all labels.

    `pages` has page_id and url. A null url, or one without `://`, has an empty host and path. Without
    any labels everything is allowed. Repeated rows are judged alike and all returned.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    parts = (pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
             .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
             .withColumn("segments", segments))
    verdict = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(v)) for rule, v in rules.items()],
                         F.lit(None).cast("string")) if rules else F.lit(None).cast("string")
    parts = parts.withColumn("given", verdict)
    rest = stored(parts.select("host", "segments", "path", "given").distinct().groupBy("host", "segments").agg(
        F.count("given").alias("labelled"), F.count_if(F.col("given") == "block").alias("blocked")), "url-tree")
    rest, ended, level = rest.withColumn("node", F.lit("")), [], 0
    while True:
        ended.append(rest.filter(F.size("segments") <= level))
        rest = rest.filter(F.size("segments") > level).withColumn("next", F.get("segments", F.lit(level)))
        if rest.isEmpty():
            break
        children = rest.groupBy("host", "node", "next").agg(
            F.count("*").cast("double").alias("n"), F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
        pairs = lambda n: n * (n - 1)
        parents = children.groupBy("host", "node").agg(
            F.sum("n").alias("all_n"), F.sum(pairs(F.col("n"))).alias("same"),
            (F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).alias("share"))
        within = parents.groupBy("node").agg(F.try_divide(F.sum("same"), F.sum(pairs(F.col("all_n")))).alias("within"))
        # Where no host has two paths, those of different hosts are compared.
        across = children.groupBy("node", "next").agg(F.sum("n").alias("n")).groupBy("node").agg(
            F.sum("n").alias("paths"), F.try_divide(F.sum(pairs(F.col("n"))), pairs(F.sum("n"))).alias("across"))
        spread = within.join(across, "node").select(
            "node", (F.coalesce("within", "across", F.lit(0.0)) < shared).alias("variable"), (F.col("paths") == 1).alias("single"))
        # A branch differs if its share lies 1.96 standard errors or more from the common share.
        error = F.sqrt(F.greatest(F.col("share") * (1 - F.col("share")), F.lit(0.01))
                       / F.greatest("labelled", F.lit(1)))
        alike = F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - F.col("share")) < 1.96 * error
        branch = F.when(F.col("variable"), "*").when((F.col("labelled") > 0) & alike, "~").otherwise(F.col("next"))
        named = children.join(parents, ["host", "node"]).join(spread.filter("variable"), "node", "left").select(
            "host", "node", "next", branch.alias("branch"), F.coalesce("single", F.lit(False)).alias("single"))
        rest = stored(rest.join(named, ["host", "node", "next"]).select(
            "host", "segments", "labelled", "blocked", F.concat("node", F.lit("/"), "branch").alias("node"), "single"), "url-level")
        ended.append(rest.filter("single").drop("single"))
        rest = rest.filter("not single").drop("single")
        level += 1
    tree = stored(reduce(DataFrame.union, ended), "url-templates")
    total = tree.agg(((F.sum("blocked") + 0.5) / (F.sum("labelled") + 1)).alias("base"))
    base = F.lit(total.first()[0] or 0.0)
    smooth = lambda towards: (F.sum("blocked") + smoothing * towards) / (F.sum("labelled") + smoothing)
    everywhere = tree.groupBy("node").agg(smooth(base).alias("prior"))
    purity = tree.join(everywhere, "node").groupBy("host", "node").agg(smooth(F.first("prior")).alias("purity"))
    templates = tree.join(purity, ["host", "node"]).select("host", "segments", F.col("node").alias("template"), "purity")
    return parts.join(templates, ["host", "segments"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("given", F.when(F.col("purity") > limit, "block").otherwise("allow")).alias("verdict"),
        "template", "purity")
