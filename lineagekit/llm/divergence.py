"""How differently the sources of each language use its words.

Tasks fold whole documents into one stripe for each term: in how many documents it stands and how
often each source uses it. Full stripes are spilled, merged by term, and give the divergences directly.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineagekit.llm.store import stored

# Runs of ASCII letters and of all characters beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
SCALE = 1_000_000_000  # shares are whole numbers of this
CELLS = "lang string, source string, term binary, docs bigint, n bigint"


def chunks(data: bytes, size: int) -> Iterator[bytes]:
    """`data` in parts of about `size` bytes that cut no term."""
    start = 0
    while len(data) - start > size:
        end = start + size
        while end < len(data) and (data[end] >= 0x80 or 97 <= data[end] <= 122):
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def fold(batches: Iterator[pa.RecordBatch], most: int = 300_000) -> Iterator[pa.RecordBatch]:
    """The stripes of a partition's documents, one row for each term and source.

    Stripes are spilled once they hold `most` cells, so memory doesn't grow with the partition.
    """
    docs, uses, held = defaultdict(Counter), defaultdict(Counter), 0

    def spill() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in uses.items():
            n = len(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(counts), pa.binary()),
                 pa.array([docs[lang, source][term] for term in counts], pa.int64()), pa.array(list(counts.values()), pa.int64())],
                names=["lang", "source", "term", "docs", "n"])
        docs.clear()
        uses.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source")), batch.column("text")):
            key, seen = (lang, source), set()
            held -= len(uses[key])
            for part in chunks(text.as_py().lower(), 1 << 20):
                terms = TERM.findall(part)
                uses[key].update(terms)
                seen.update(terms)
            docs[key].update(seen)
            held += len(uses[key])
            if held > most:
                yield from spill()
                held = 0
    yield from spill()


def shares(count: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / (total + terms)), by long division so that nothing overflows."""
    rest, out = count + 1, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + terms)
        out = out * 1000 + digits
    return out + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / q); with shares of at most SCALE + 1 this fits 64 bits, as do its sums."""
    return (p - q) ** 2 // q


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Per language and source: its distance to every other source, and the terms it overuses most.

    `docs` has lang, source and text; nulls count as empty. Terms are runs of letters, A-Z lower-cased.
    A language keeps the terms in at least `least_docs` of its documents. A group's share of a term is
    smoothed, so every kept term counts for every group, also for one whose documents hold no terms.

    Returns lang, source, part, item, value and rank (from 1; largest value first, then item). Part `pair` has
    each other source of the language as item, part `term` the `top` terms that the source uses more
    than its language does. The result grows with the square of the sources of a language; their
    totals are held in every task.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    cells = texts.mapInArrow(fold, CELLS).groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    stripes = stored(cells.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list("source").alias("sources"),
                                                       F.collect_list("n").alias("counts"))
                     .filter(F.col("docs") >= least_docs).drop("docs"), "stripes")
    groups = stored(texts.select("lang", "source").distinct(), "groups")
    used = (stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("c"))
            .groupBy("lang", F.col("c.sources").alias("source")).agg(F.sum("c.counts").alias("n")))
    terms = stripes.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = defaultdict(dict)
    for row in groups.join(used, ["lang", "source"], "left").join(terms, "lang", "left").collect():
        totals[row.lang][row.source] = (row.n or 0, row.terms or 0)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {lang: sorted(of) for lang, of in totals.items()}
        sums = {lang: np.zeros((len(of), len(of)), np.int64) for lang, of in names.items()}
        best = defaultdict(list)
        for batch in batches:
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                rows = batch.filter(pc.equal(langs, lang))
                total = np.array([totals[lang][s][0] for s in names[lang]])
                kept = totals[lang][names[lang][0]][1]
                lists = rows.column("sources")
                count = np.zeros((len(rows), len(total)), np.int64)
                at = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
                count[at, pc.index_in(lists.flatten(), pa.array(names[lang])).to_numpy()] = rows.column("counts").flatten().to_numpy()
                share = shares(count, total, kept)
                whole = shares(count.sum(axis=1), int(total.sum()), kept)
                for i, source in enumerate(names[lang]):
                    sums[lang][i] += divergence(share[:, [i]], share).sum(axis=0)
                    more = np.flatnonzero((count[:, i] > 0) & (share[:, i] > whole))
                    value = divergence(share[more, i], whole[more])
                    if len(more) > top:
                        high = value >= np.partition(value, -top)[-top]
                        more, value = more[high], value[high]
                    found = zip((-value).tolist(), rows.column("term").take(pa.array(more)).to_pylist())
                    best[lang, source] = sorted([*best[lang, source], *found])[:top]
        out = [(lang, a, "pair", b, int(v)) for lang, of in names.items() for a, line in zip(of, sums[lang])
               for b, v in zip(of, line) if a != b]
        out += [(lang, source, "term", term.decode(), -v) for (lang, source), of in best.items() for v, term in of]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["lang", "source", "part", "item", "value"])

    # A language without kept terms still has its pairs, at a distance of 0.
    others = groups.withColumnRenamed("source", "item")
    pairs = groups.join(others, "lang").filter("source <> item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("bigint").alias("value"))
    found = stripes.mapInArrow(emit, "lang string, source string, part string, item string, value bigint")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (pairs.union(found).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= top)))
