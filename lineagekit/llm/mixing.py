"""Mixing sources to target weights, dealt into shards that each hold the mix in small.

The words of a source are laid end to end and cut into blocks. A target is met by whole passes over all blocks and
one pass over part of them, in random order. A splitting tree deals the blocks: at each node the
quotas of all sources are split between two halves of the shards by one multivariate hypergeometric draw, so
every shard gets what drawing blocks blindly from the whole mix would give it, and no task needs to see the others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineagekit.llm.store import stored

SPAN = "struct<start:bigint,words:bigint,shard:bigint,place:bigint>"


class Source(NamedTuple):
    number: int
    size: int      # words
    target: float  # words that the mix takes


def count_words(text: bytes) -> int:
    """Runs of bytes that are no ASCII white space."""
    codes = np.frombuffer(text, np.uint8)
    solid = (codes != 32) & (codes - np.uint8(9) > 4)
    return int(solid[:1].sum() + (solid[1:] & ~solid[:-1]).sum())


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words for each source: `share` of all words by weight, none above `most` times its size.

    What a source cannot take is shared among the others by weight, until none is above.
    """
    out, open_, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            out[i] = most * sizes[i] if full else unit * weights[i]
        left -= sum(out[i] for i in full)
        open_ = open_ - full if full else set()
    return out


def shuffled(at: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where each position `at` of `n` goes in a random order fixed by `key`.

    A Feistel network permutes the next power of four; results beyond n go through it again.
    """
    half = np.ceil(np.log2(np.maximum(n, 2)) / 2).astype(np.uint64)
    mask, out = (np.uint64(1) << half) - np.uint64(1), at.astype(np.uint64)
    todo = np.arange(len(at))
    while len(todo):
        h, m = half[todo], mask[todo]
        left, right = out[todo] >> h, out[todo] & m
        for step in range(4):
            mixed = (right + key[todo].astype(np.uint64) * np.uint64(4) + np.uint64(step + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= n[todo].astype(np.uint64)]
    return out.astype(np.int64)


def dealt(source: np.ndarray, draw: np.ndarray, quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """The shard of each block, given as its source and its place in that source's order of `quotas` blocks."""
    out = np.zeros(len(draw), np.int64)
    nodes = [(0, shards, quotas, np.zeros(len(quotas), np.int64), np.arange(len(draw)))]
    while nodes:
        low, high, quota, first, blocks = nodes.pop()
        if high - low == 1:
            out[blocks] = low
            continue
        if not len(blocks):
            continue
        middle = (low + high) // 2
        random = np.random.default_rng([seed, low, high])
        part = random.multivariate_hypergeometric(quota, int(quota.sum()) * (middle - low) // (high - low), method="marginals")
        here = draw[blocks] < (first + part)[source[blocks]]
        nodes += [(low, middle, part, first, blocks[here]), (middle, high, quota - part, first + part, blocks[~here])]
    return out


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                block: int = 500, shard_words: int = 10_000_000, seed: int = 7) -> DataFrame:
    """Which words of each document a mix of weighted sources takes, and where they go.

    `docs` has doc_id, source and text. Sources in code-point order, null last, get the `weights` in turn and
    together take `share` of all words; see `targets`. A source's target is met to the word, and no word is
    taken more than `most` (rounded up) times. The same documents always give the same mix.

    Returns doc_id, size (words of the text, 0 for null), source_size, target (both of its source) and spans:
    the first word, the number of words, the shard, and the random place in it. Rows that repeat a doc_id count
    as documents of their own. The driver and the tasks hold the table of sources.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [count_words(text.as_buffer()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(sizes, pa.int64())], names=["doc_id", "source", "size"])

    # Null and empty sources stay apart.
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    sized = stored(docs.select("doc_id", named.alias("source"), text.alias("text"))
                   .mapInArrow(measure, "doc_id bigint, source string, size bigint"), "sizes")
    found = sorted(((r.source, r.size, r.docs) for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()),
                   key=lambda r: (r[0] == "", r[0]))
    sizes = [size for _, size, _ in found]
    goals = targets(sizes, [w for _, w in zip(found, cycle(weights))], share, most)
    sources = {name: Source(i, size, goal) for i, ((name, size, _), goal) in enumerate(zip(found, goals))}
    # Draws are made from fewer than 10^9 blocks.
    block = max(block, int(sum(goals) / 5e8))
    size, take = np.array(sizes, np.int64), np.array([round(goal) for goal in goals], np.int64)
    blocks = -(-size // block)
    passes, rest = np.divmod(take, np.maximum(size, 1))
    quotas = passes * blocks + -(-rest // block) + 1  # the last, short block may cost one more
    shards = max(1, round(sum(goals) / shard_words))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = np.array([sources[name].number for name in batch.column("source").to_pylist()], np.int64)
            start, words = (batch.column(c).to_numpy() for c in ("start", "size"))
            first = start // block
            touched = np.where(words > 0, (start + words - 1) // block - first + 1, 0)
            turns = np.where(touched > 0, passes[s] + (rest[s] > 0), 0)
            # One line for each document, pass and block.
            doc = np.repeat(np.arange(len(s)), touched * turns)
            line = np.arange(len(doc)) - np.repeat(np.cumsum(touched * turns) - touched * turns, touched * turns)
            turn, at = np.divmod(line, np.maximum(touched[doc], 1))
            at, of = at + first[doc], s[doc]
            order = shuffled(at, blocks[of], (of * 64 + turn) * 1009 + seed)
            # In a partial pass, blocks are taken in their order until the rest is used up.
            short = blocks[of] * block - size[of]
            last = shuffled(blocks[of] - 1, blocks[of], (of * 64 + turn) * 1009 + seed)
            before = order * block - np.where(last < order, short, 0)
            end = at * block + np.where(turn < passes[of], block, np.clip(rest[of] - before, 0, block))
            begin = np.maximum(at * block, start[doc])
            length = np.minimum(np.minimum(end, start[doc] + words[doc]), (at + 1) * block) - begin
            some = np.flatnonzero(length > 0)
            doc, of, draws = doc[some], of[some], (turn * blocks[of] + order)[some]
            shard = dealt(of, draws, quotas, shards, seed)
            place = shuffled(draws, quotas[of], of + 1_000_003)
            spans = pa.StructArray.from_arrays([pa.array(c) for c in ((begin[some] - start[doc]), length[some], shard, place)],
                                               names=["start", "words", "shard", "place"])
            ends = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(s)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("size"), pa.array(size[s]), pa.array(np.array(goals)[s] if len(s) else [], pa.float64()),
                 pa.ListArray.from_arrays(pa.array(ends), spans)], names=["doc_id", "size", "source_size", "target", "spans"])

    return laid_out(sized, sum(n for _, _, n in found)).mapInArrow(
        draw, f"doc_id bigint, size bigint, source_size bigint, target double, spans array<{SPAN}>")


def laid_out(sized: DataFrame, rows: int, together: int = 5_000) -> DataFrame:
    """`sized` with start: the words of the same source before each document.

    Documents are summed up in buckets of about `together`, and then the buckets.
    """
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(-(-rows // together) or 1))

    def before(by: Sequence[str], order: Sequence[str]) -> Column:
        return F.sum("size").over(Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")

    docs = sized.withColumn("bucket", bucket)
    sums = docs.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    sums = sums.select("source", "bucket", before(["source"], ["bucket"]).alias("skipped"))
    return (docs.withColumn("start", before(["source", "bucket"], ["doc_id", "size"])).join(sums, ["source", "bucket"])
            .select("doc_id", "source", "size", (F.col("start") + F.col("skipped")).alias("start")))


def mixed_texts(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The texts of a mix: shard, place, doc_id and text, with each shard in one partition and in its random order.

    Words are parted by one space. `docs` must have each doc_id once.
    """
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+")
    spans = mixed.select("doc_id", F.explode("spans").alias("s")).select("doc_id", "s.*")
    return (docs.select("doc_id", "text").join(spans, "doc_id")
            .select("shard", "place", "doc_id", F.array_join(F.slice(words, F.col("start").cast("int") + 1, F.col("words").cast("int")), " ").alias("text"))
            .repartition("shard").sortWithinPartitions("shard", "place", "doc_id"))
