"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagekit.llm.components import component_roots
from lineagekit.llm.pieces import in_blocks
from lineagekit.llm.shingles import mixed, shingle_sets
from lineagekit.llm.store import send_few_texts, stored

REGISTERS = 128  # one 16-bit register for each of so many buckets of shingles
MANTISSA = 10    # bits kept after the leading one of a bucket's smallest hash
BAND = 4         # registers in a band: 64 bits
BLOCK = 1000     # most documents compared with each other at once
CHARS = 500_000  # characters, about, whose shingles are computed at once
JOINED = 2.0     # stands for the similarity of documents known to be in one group; above all estimates
# For each bucket the order in which an empty one borrows from others.
LENDERS = np.argsort(mixed(np.arange(REGISTERS * REGISTERS, dtype=np.uint64) + np.uint64(7)).reshape(REGISTERS, REGISTERS), axis=1)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers for each set: the leading-zero count and mantissa of each bucket's minimum.

    An empty bucket borrows from the first bucket in its own order that has shingles, so small sets
    have full sketches too, alike where the sets are. Empty sets have rows of zeros.
    """
    counts = np.fromiter(map(len, sets), np.int64, len(sets))
    hashes = np.concatenate([*sets, np.empty(0, np.uint64)])
    slot = np.repeat(np.arange(len(sets)) * REGISTERS, counts) + (hashes % np.uint64(REGISTERS)).astype(np.int64)
    none = np.uint64(1 << 57)
    lowest = np.full(len(sets) * REGISTERS, none)
    np.minimum.at(lowest, slot, hashes >> np.uint64(7))
    # frexp gives the bits of the value; doubles hold the leading 53, more than the mantissa needs.
    fraction, bits = np.frexp(np.maximum(lowest, 1).astype(np.float64))
    kept = ((fraction * 2 - 1) * (1 << MANTISSA)).astype(np.uint16)
    registers = (((58 - bits).astype(np.uint16) << np.uint16(MANTISSA)) | kept).reshape(len(sets), REGISTERS)
    empty = (lowest == none).reshape(len(sets), REGISTERS)
    row, column = np.nonzero(empty & (counts > 0)[:, None])
    for step in range(REGISTERS):
        if not len(row):
            break
        lender = LENDERS[column, step]
        ready = ~empty[row, lender]
        registers[row[ready], column[ready]] = registers[row[ready], lender[ready]]
        row, column = row[~ready], column[~ready]
    registers[counts == 0] = 0
    return registers


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the shingle set (two columns) and bands, the sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in in_blocks([t or "" for t in batch.column(1).to_pylist()], CHARS):
                sets = shingle_sets(block)
                digests = [[int(f(s)) for s in sets] for f in (
                    lambda s: s.sum(dtype=np.uint64).astype(np.int64),
                    lambda s: mixed(s * np.uint64(3)).sum(dtype=np.uint64).astype(np.int64))]
                bands = pa.FixedSizeListArray.from_arrays(pa.array(sketches(sets).view(np.int64).ravel()), REGISTERS // BAND)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(block)), pa.array(map(len, sets), pa.int64()), *map(pa.array, digests),
                     bands.cast(pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "digest2", "bands"])
                at += len(block)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles bigint, digest bigint, digest2 bigint, bands array<bigint>")


def estimates(registers: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """The estimated similarity of each two documents, or -1 where it cannot reach `least`.

    Estimates correct for registers that agree by chance, and their error margin is three standard deviations.
    """
    n, chance = len(registers), 2.0 ** -MANTISSA / 3
    similar = np.empty((n, n), np.float32)
    for k in range(n):
        similar[k] = (registers[k] == registers).mean(axis=1)
    similar = (similar - chance) / (1 - chance)
    shared = np.minimum(np.minimum(sizes[:, None], sizes), REGISTERS)
    bound = sizes.astype(np.float64)
    possible = (similar >= least - 3 * np.sqrt(least * (1 - least) / shared)) & (
        np.minimum(bound[:, None], bound) >= least * np.maximum(bound[:, None], bound))
    similar[~possible] = -1
    return similar


def likely_links(registers: np.ndarray, sizes: np.ndarray, known: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that span each group of documents whose estimated similarity may reach `least`.

    Documents with the same `known` group are joined already and need no link. Two spanning forests of
    the highest estimates are returned, the second without the links of the first, so that a link that
    fails on full sets rarely parts a group.
    """
    n, similar = len(registers), estimates(registers, sizes, least)
    similar[known[:, None] == known] = JOINED
    np.fill_diagonal(similar, -1)
    links = []
    for _ in range(2):
        left = (similar >= 0).any(axis=1)
        best, parent = np.full(n, -1.0), np.full(n, -1)
        while left.any():
            # The outside document closest to the tree so far joins it; if none is close, a new tree starts.
            k = int(np.argmax(np.where(left, best, -2)))
            left[k] = False
            if 0 <= best[k] < JOINED:
                links.append((int(parent[k]), k))
            closer = similar[k] > best
            best[closer], parent[closer] = similar[k][closer], k
        for a, b in links:
            similar[a, b] = similar[b, a] = -1
    return links


def candidate_links(bands: DataFrame, least: float, widest: bool = False) -> DataFrame:
    """Pairs a, b worth confirming, from documents that share a whole band.

    `bands` has doc_id, known (the group a document is known to be in), n_shingles and bands. Bands whose
    documents are all in one known group have nothing to add and are left out. With `widest`, each
    document is compared in one band only, the one that most others share.

    Bands shared by more than BLOCK documents are divided by two further registers, in several ways, and
    then into blocks, so that no task gathers a large group. A document is in many bands and so meets
    others of its group in other blocks.
    """
    rows = bands.select("doc_id", "known", F.posexplode("bands").alias("band", "value"))
    keys = rows.select(F.xxhash64("band", "value").alias("key"), "doc_id", "known")
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("members"), F.min("known").alias("low"), F.max("known").alias("high"))
                    .filter("low <> high").select("key", "members"), "bands")
    met = keys.select("key", "doc_id").join(shared, "key")
    if widest:
        met = met.groupBy("doc_id").agg(F.max(F.struct("members", "key")).alias("most")).select("doc_id", "most.*")
    met = stored(met, "met")
    # Two registers beside the band's own, for each of eight ways.
    ways = F.explode(F.when(F.col("members") > BLOCK, F.sequence(F.lit(0), F.lit(0 if widest else 7))).otherwise(F.array(F.lit(-1))))
    full = met.join(bands, "doc_id").select("*", ways.alias("way"))
    other = F.get("bands", F.pmod(F.xxhash64("key", "way"), F.lit(REGISTERS // BAND)).cast("int"))
    full = full.withColumn("key", F.when(F.col("way") < 0, F.col("key")).otherwise(
        F.xxhash64("key", "way", other.bitwiseAND(F.lit(0xFFFFFFFF)))))
    large = full.filter("way >= 0").groupBy("key").agg(F.count("*").alias("rows"))
    full = full.join(large, "key", "left").withColumn("block", F.when(F.col("rows") > BLOCK, F.pmod(
        F.xxhash64("doc_id", "key"), F.ceil(F.col("rows") / BLOCK))).otherwise(F.lit(0)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[bytes] = set()
        for group in grouped(batches, ["key", "block"]):
            ids = group.column("doc_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, mark = ids[order], blake2b(ids[order].tobytes(), digest_size=16).digest()
            if len(ids) < 2 or mark in done:
                continue
            done.add(mark)
            if len(done) > 200_000:
                done.clear()
            registers = group.column("bands").combine_chunks().flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS)
            sizes, known = (group.column(n).to_numpy()[order] for n in ("n_shingles", "known"))
            links = likely_links(registers[order], sizes, known, least)
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    parts = full.repartition("key", "block").sortWithinPartitions("key", "block")
    return parts.select("key", "block", "doc_id", "known", "n_shingles", "bands").mapInArrow(compare, "a bigint, b bigint").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def grouped(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """The runs of equal keys in sorted batches, each whole even where it spans batches."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        change = np.zeros(table.num_rows - 1, bool)
        for name in by:
            values = table.column(name).to_numpy()
            change |= values[1:] != values[:-1]
        starts = np.concatenate([[0], np.flatnonzero(change) + 1])
        for a, b in zip(starts[:-1], starts[1:]):
            yield table.slice(a, b - a)
        rest = table.slice(starts[-1])
    if rest is not None:
        yield rest


def stored_sets(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """doc_id and shingles of the documents that `needed` names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in in_blocks([t or "" for t in batch.column(1).to_pylist()], CHARS):
                sets = shingle_sets(block)
                ends = np.cumsum([0, *map(len, sets)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(block)), pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))], names=["doc_id", "shingles"])
                at += len(block)

    return stored(docs.select("doc_id", "text").join(needed.distinct(), "doc_id", "left_semi").mapInArrow(
        run, "doc_id bigint, shingles array<bigint>"), "shingles")


def confirmed(links: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The links whose documents' full shingle sets are similar enough."""
    sets = stored_sets(docs, links.select(F.explode(F.array("a", "b")).alias("doc_id")))
    first, second = (sets.select(F.col("doc_id").alias(n), F.col("shingles").alias(f"of_{n}")) for n in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return links.join(first, "a").join(second, "b").filter(common >= least * union).select("a", "b")


def cells(bands: DataFrame) -> DataFrame:
    """Where documents that share a band but no known group meet: key, cell, band, block, doc_id, known.

    A band with more than BLOCK documents is dealt into blocks of half as many, and each two blocks meet
    in a cell of their own. Those of the band's largest known group have blocks that only meet the others', so the
    rows grow with the documents that are still apart and not with the group.
    """
    keys = bands.select("doc_id", "known", F.posexplode("bands").alias("band", "value")).select(
        F.xxhash64("band", "value").alias("key"), "band", "doc_id", "known")
    groups = keys.groupBy("key", "known").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.sum("n").alias("members"), F.max(F.struct("n", "known")).alias("top"))
    groups = stored(groups.filter("members > top.n").select(
        "key", "members", F.col("top.known").alias("largest"),
        F.ceil((F.col("members") - F.col("top.n")) * 2 / BLOCK).alias("others"), F.ceil(F.col("top.n") * 2 / BLOCK).alias("of_largest")), "bands")
    whole, spread = F.col("members") <= BLOCK, F.xxhash64("doc_id", "key")
    inside = F.col("known") == F.col("largest")
    block = F.when(whole, F.lit(0)).when(inside, F.col("others") + F.pmod(spread, "of_largest")).otherwise(F.pmod(spread, "others"))
    meets = F.when(whole, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.sequence(F.lit(0).cast("bigint"), F.col("others") - 1 + F.when(inside, F.lit(0)).otherwise(F.col("of_largest"))))
    met = keys.join(groups, "key").withColumn("block", block.cast("bigint")).withColumn("other", F.explode(meets))
    return met.select("key", (F.least("block", "other") * (F.col("others") + F.col("of_largest")) + F.greatest("block", "other")).alias("cell"),
                      "band", "block", "doc_id", "known")


def remaining_links(bands: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Links a, b that join known groups: every likely pair of two groups is tested on full shingle sets.

    A pair is tested once, in the first band it shares, unless links found beside it join its groups already.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["key", "cell"]):
            ids, known, sizes, block = (group.column(n).to_numpy() for n in ("doc_id", "known", "n_shingles", "block"))
            values = group.column("bands").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            pairs = (estimates(values.view(np.uint16), sizes, least) >= 0) & (known[:, None] != known) & (ids[:, None] < ids)
            if block.min() < block.max():
                pairs &= block[:, None] != block
            for k in range(group.column("band")[0].as_py()):
                pairs &= values[:, k, None] != values[:, k]
            used = np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
            if len(used):
                ends = np.append(0, np.cumsum(pairs[used].sum(axis=1)))
                yield pa.RecordBatch.from_arrays(
                    [group.column(n).combine_chunks().take(pa.array(used)) for n in ("key", "cell", "doc_id", "known")]
                    + [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[np.nonzero(pairs[used])[1]]))],
                    names=["key", "cell", "doc_id", "known", "partners"])

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["key", "cell"]):
            ids, known = group.column("doc_id").to_pylist(), group.column("known").to_pylist()
            sets = dict(zip(ids, (s.values.to_numpy() for s in group.column("shingles"))))
            of, joined, links = dict(zip(ids, known)), {k: k for k in known}, []
            for a, partners in zip(ids, group.column("partners").to_pylist()):
                for b in partners:
                    if joined[of[a]] == joined[of[b]]:
                        continue
                    both = len(sets[a]) + len(sets[b])
                    common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    if common >= least * (both - common):
                        old, new = joined[of[b]], joined[of[a]]
                        joined = {k: new if root == old else root for k, root in joined.items()}
                        links.append((a, b))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], names=["a", "b"])

    met = cells(bands).join(bands.select("doc_id", "n_shingles", "bands"), "doc_id")
    likely = stored(met.repartition("key", "cell").sortWithinPartitions("key", "cell").select(
        "key", "cell", "band", "block", "doc_id", "known", "n_shingles", "bands").mapInArrow(
        choose, "key bigint, cell bigint, doc_id bigint, known bigint, partners array<bigint>"), "likely")
    full = likely.join(stored_sets(docs, likely.select("doc_id")), "doc_id").repartition("key", "cell").sortWithinPartitions("key", "cell")
    return full.select("key", "cell", "doc_id", "known", "partners", "shingles").mapInArrow(test, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, least: float = 0.75) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of five-word shingles of `least` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and kept (whether
    that is the document itself). `docs` has doc_id, unique, and text. Documents with the same shingles
    are linked and stand for each other in the search. Null, empty and blank texts have no shingles and
    link with nothing. An empty table gives no rows.
    """
    send_few_texts(docs.sparkSession)
    found = stored(sketch_documents(docs), "sketches")
    sets = found.filter("n_shingles > 0").groupBy("n_shingles", "digest", "digest2").agg(F.min("doc_id").alias("first"))
    copies = stored(found.filter("n_shingles > 0").join(sets, ["n_shingles", "digest", "digest2"]).select("doc_id", "first"), "copies")
    different = found.join(copies.filter("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    # Most documents of a large group are joined in one band, and most others in further bands. What is
    # then still apart is compared pair by pair.
    placed = different.select("doc_id", F.col("doc_id").alias("known"), "n_shingles", "bands")
    links = None
    for widest in (True, False):
        likely = stored(candidate_links(placed, least, widest), "candidates")
        found_links = stored(confirmed(likely, docs, least), "confirmed")
        links = links.union(found_links) if links is not None else found_links
        roots = stored(component_roots(links), "roots")
        placed = stored(different.join(roots, F.col("doc_id") == F.col("node"), "left").select(
            "doc_id", F.coalesce("root", "doc_id").alias("known"), "n_shingles", "bands"), "grouped")
    roots = component_roots(links.union(stored(remaining_links(placed, docs, least), "confirmed")))
    groups = copies.join(roots, F.col("first") == F.col("node"), "left").select("doc_id", F.coalesce("root", "first").alias("component_id"))
    return found.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))
