import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from lineagekit.llm.divergence import TERM, chunks, fold, source_divergence


def expected(rows, top):
    """The definition, term by term, in Python's whole numbers."""
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in {g[0] for g in uses}:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        own = {s: c for (at, s), c in uses.items() if at == lang}
        every = sum(own.values(), Counter())

        def share(counts, term):
            return 1 + 10 ** 9 * (counts[term] + 1) // (sum(counts[t] for t in kept) + len(kept))

        for source, counts in own.items():
            pairs = [(-sum((share(counts, t) - share(o, t)) ** 2 // share(o, t) for t in kept), s) for s, o in own.items() if s != source]
            words = [(-((share(counts, t) - share(every, t)) ** 2 // share(every, t)), t) for t in kept
                     if counts[t] and share(counts, t) > share(every, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:top])):
                out |= {(lang, source, part, item, -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


ROWS = [
    ("en", "a", "The cat, the CAT and the dog"), ("en", "a", "the cat sleeps"), ("en", "b", "a dog and the dog"),
    ("en", "b", "dog cat Über über"), ("en", None, "the über dog über"), ("en", "c", None), ("en", "c", "123 ..."),
    (None, "a", "x x"), (None, "b", ""), ("de", "a", "ÄÖ äö the"), ("en", "a", "The cat, the CAT and the dog"),
    ("en", "long", "the dog " * 200_000 + "\u0085cat"),
]


def test_equals_definition(spark):
    docs = spark.createDataFrame(ROWS, "lang string, source string, text string").withColumn("term", F.lit(1))
    for top in (2, 200):
        assert {tuple(r) for r in source_divergence(docs.repartition(3), top=top).collect()} == expected(ROWS, top)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_spilled_stripes_add_up():
    texts = [f"w{chr(97 + i % 26)} word".encode() for i in range(100)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 100, "source": ["a"] * 100, "text": texts})
    sums = [sum((Counter({r["term"]: r["n"] for r in part.to_pylist()}) for part in fold(iter([batch]), most)), Counter()) for most in (3, 1000)]
    assert sums[0] == sums[1] and sums[0][b"word"] == 100


def test_chunks_cut_no_term():
    data = "ab cdé fgh,ij ".encode() * 9
    assert b"".join(chunks(data, 5)) == data
    assert [t for part in chunks(data, 5) for t in TERM.findall(part)] == TERM.findall(data)
