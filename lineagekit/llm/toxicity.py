"""Toxicity scores that see through disguised spelling.

Writers hide insults by leetspeak, spacing and repeated letters. Disguised words are restored by a
noisy-channel model: each written character may stand for several letters or for nothing, and a
Viterbi search over this lattice finds the likeliest spellings under a character trigram model of all
documents. Restored and plain words are then scored by what marks toxic texts in a labelled sample.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lineagekit.llm.pieces import in_blocks
from lineagekit.llm.store import send_few_texts, stored

LETTERS = "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = len(LETTERS) + 2  # 0: no letter; 1-26: a-z; 27: any other letter
# Letters that a character often stands for in disguised spelling.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
              "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
WORD = re.compile(r"[^\W\d_]+")
DISGUISES = "".join(map(re.escape, STANDS_FOR)) + r"*._\-"
# Such a character beside a letter, or a repeated letter.
DISGUISED = re.compile(rf"[^\W\d_][{DISGUISES}]|[{DISGUISES}][^\W\d_]|([^\W\d_])\1")
# Parts of a token between punctuation that stands for no letter.
PART = re.compile(rf"(?:[^\W_]|[{''.join(map(re.escape, STANDS_FOR))}])+")
BEFORE, AFTER = ".,;:?*#%&\"'([{<-_/", ".,;:!?*#%&\"')]}>-_/("  # punctuation around words
SPACED = re.compile(r"(?<!\S)[a-z0-9@$!|+](?:[ ._\-*]{1,2}[a-z0-9@$!|+]){2,}(?![^\s.,;:!?])")
SUBSTITUTED, SKIPPED, REPEATED = 1.5, 8.0, 0.2  # channel costs, in nats


@dataclass
class ToxicityModel:
    """`grams`: log probabilities of a symbol after two others; `marks`: weights of word starts, and of
    whole words (with a blank at the end); a text's score is a logistic curve over its evidence."""

    grams: np.ndarray
    marks: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0
    known: dict[str, dict[str, float]] = field(default_factory=dict, repr=False)

    def restore(self, written: str, within: float = 10.0) -> list[str]:
        """The likeliest spellings of a disguised word, by Viterbi search over its lattice.

        The search keeps the best way to each pair of last letters. Of the spellings that are left, those
        come back that cost at most `within` nats more than the best one, cheapest first.
        """
        states = {(0, 0): (0.0, "")}
        for char in written:
            options = [(char, 0.0)] if char.isalpha() else [(c, SUBSTITUTED) for c in STANDS_FOR.get(char, "")]
            found: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in states.items():
                steps = [(c, price) for c, price in options]
                if not char.isalpha():
                    steps.append(("", SKIPPED if char in STANDS_FOR else REPEATED))
                elif text.endswith(char):
                    steps.append(("", REPEATED))
                for letter, price in steps:
                    if letter:
                        symbol = LETTERS.find(letter) + 1 or SYMBOLS - 1
                        to, total = (b, symbol), cost + price - self.grams[a, b, symbol]
                    else:
                        to, total = (a, b), cost + price
                    if to not in found or total < found[to][0]:
                        found[to] = (total, text + letter)
            states = found
        ends = sorted((cost - self.grams[a, b, 0], text) for (a, b), (cost, text) in states.items())
        return [text for cost, text in ends if cost <= ends[0][0] + within]

    def weight(self, word: str) -> float:
        """The strongest mark among the starts of a word."""
        return max([self.marks.get(m, 0.0) for m in marks_of(word)], default=0.0)

    def restored(self, run: str) -> dict[str, float]:
        """A disguised run with the weight of its likeliest spellings."""
        return {"\0" + run: max([self.weight(w) for w in self.restore(run)], default=0.0)}

    def judged(self, token: str) -> dict[str, float]:
        """The words and disguised runs of a token that carry marks, with their weights.

        The token is restored part by part and as a whole, as punctuation can separate or disguise. A
        restored run counts if it says more than what was found in it before.
        """
        found = {word: self.weight(word) for word in WORD.findall(token)}
        core = token.lstrip(BEFORE).rstrip(AFTER)
        if DISGUISED.search(core):
            parts = (part.lstrip(BEFORE).rstrip(AFTER) for part in PART.findall(core))
            for run in dict.fromkeys([*parts, core]):
                if len(run) > 2 and DISGUISED.search(run):
                    key = "\0" + run
                    if key not in self.known:
                        self.known[key] = self.restored(run)
                    weight = self.known[key][key]
                    if weight > max((w for k, w in found.items() if k.lstrip("\0") in run), default=0.0):
                        found[key] = weight
        return {key: weight for key, weight in found.items() if weight}

    def evidence(self, text: str) -> float:
        """Marks found in a lower-case text, restored spellings included: their sum, dampened.

        Each different token is judged once for many texts.
        """
        if len(self.known) > 200_000:
            self.known.clear()
        found: dict[str, float] = {}
        for token in set(text.split()):
            marked = self.known.get(token)
            if marked is None:
                marked = self.known[token] = self.judged(token)
            if marked:
                found |= marked
        for match in SPACED.finditer(text):
            key = "\0" + match.group()
            if key not in self.known:
                self.known[key] = self.restored(match.group())
            found |= self.known[key]
        return sum(w / (k + 1) for k, w in enumerate(sorted(found.values(), reverse=True)))

    def score(self, text: str) -> float:
        x = self.slope * self.evidence(text.lower()) + self.offset
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def marks_of(word: str) -> list[str]:
    """Starts of five to eight letters, and the whole word."""
    return [word[:n] for n in range(5, min(len(word), 8) + 1)] + [word + " "]


def symbol_grams(docs: DataFrame) -> np.ndarray:
    """Log probabilities of each symbol after the two before it, counted over all documents."""
    table = np.zeros(0x10000, np.int64)
    for code in range(0x10000):
        char = chr(code)
        table[code] = LETTERS.find(char) + 1 or (SYMBOLS - 1 if char.isalpha() else 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for block in in_blocks([t or "" for t in batch.column(0).to_pylist()]):
                codes = np.frombuffer("\n\n".join(block).lower().encode("utf-32-le", "replace"), np.uint32)
                s = table[np.minimum(codes, 0xFFFF)]
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], names=["gram", "n"])

    counts = np.full(SYMBOLS ** 3, 0.1)
    # At most SYMBOLS ** 3 rows, whatever the size of the table.
    for row in docs.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n")).collect():
        counts[row[0]] += row[1]
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def fit(docs: DataFrame, labelled: DataFrame, sample: int = 20_000, least: int = 4) -> ToxicityModel:
    """A model from all documents (spelling) and a bounded sample of labelled ones (marks).

    `labelled` has text and toxic (0 or 1). About `sample` different texts are used, chosen by hash,
    or all if there are fewer; that also bounds the marks, which must occur in `least` toxic texts.
    """
    grams = symbol_grams(docs)
    texts = labelled.filter("text is not null and toxic is not null").groupBy(F.xxhash64("text").alias("hash"))
    texts = texts.agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    total = labelled.count()
    if total > sample:
        texts = texts.filter(F.pmod("hash", F.lit(total)) < sample)
    texts = stored(texts, "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = {0: Counter({"": 0}), 1: Counter({"": 0})}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                by[int(toxic > 0)].update({m for w in set(WORD.findall(text.lower())) for m in marks_of(w)} | {""})
        names = list(by[0].keys() | by[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(
            pa.array([by[k][n] for n in names], pa.int64()) for k in (1, 0))], names=["mark", "toxic", "clean"])

    counts = stored(texts.mapInArrow(count, "mark string, toxic bigint, clean bigint").groupBy("mark").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "marks")
    sums = counts.filter("mark = ''").first()
    with_label, without = (sums["toxic"], sums["clean"]) if sums else (0, 0)
    # Log odds, less two standard errors, so that rare marks need clearer evidence.
    odds = (F.log((F.col("toxic") + 0.5) / F.lit(with_label + 1.0)) - F.log((F.col("clean") + 0.5) / F.lit(without + 1.0))
            - 2 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5)))
    marks = (counts.filter((F.col("toxic") >= least) & (F.col("mark") != "")).withColumn("weight", odds)
             .filter("weight > 1"))
    model = ToxicityModel(grams, {r["mark"]: r["weight"] for r in marks.collect()})

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [round(min(model.evidence(t.lower()), 50.0), 1) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.float64()), batch.column("toxic").cast(pa.int64())],
                                             names=["x", "toxic"])

    shares = texts.mapInArrow(bins, "x double, toxic bigint").groupBy("x").agg(
        F.count("*").alias("n"), F.count_if(F.col("toxic") > 0).alias("toxic")).collect()
    model.known.clear()
    model.slope, model.offset = logistic_curve(np.array([[r["x"], r["n"], r["toxic"]] for r in shares]).reshape(-1, 3))
    return model


def logistic_curve(bins: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the curve through rows of (evidence, texts, toxic texts), by Newton steps."""
    if not bins[:, 2].sum():
        return 0.0, -5.0
    x, n, toxic = bins.T
    design, w = np.column_stack([x, np.ones(len(x))]), np.array([0.5, -2.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        # A weak pull towards zero keeps the curve finite if evidence splits the labels exactly.
        slope = design.T @ (toxic - n * p) - 0.1 * w
        w = w + np.linalg.solve((design.T * (n * p * (1 - p))) @ design + 0.1 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, labelled: DataFrame, limit: float = 0.3, **options) -> DataFrame:
    """`docs` with score (0 to 1, higher: likelier toxic) and predicted (1 if score >= `limit`).

    Only the text is judged, whole. A null or empty text has no evidence and the lowest score. Rows are
    neither dropped nor merged. Columns named score or predicted are replaced. Options are those of `fit`.
    """
    docs = docs.drop("score", "predicted")
    send_few_texts(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labelled, **options))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = [model.score(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "score"])
        # Workers outlive their tasks and would keep the judged tokens.
        model.known.clear()

    fields = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    return docs.mapInArrow(judge, fields).withColumn("predicted", (F.col("score") >= limit).cast("int"))
