"""Removal of passages that repeat across a corpus, byte for byte, with suffix arrays.

Every string of PASSAGE bytes that also starts earlier in the corpus is removed. Equal strings must meet
in one suffix array, wherever they stand, so texts are cut into segments first: the smallest hash of the
grams in a string names its shard, and neighbouring strings with the same name travel as one segment.
Of equal segments all but the first repeat whole, which their hashes tell; texts are sent to a suffix array only
where different segments share a name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from pyspark.sql.window import Window

from lineagekit.llm.shingles import mixed
from lineagekit.llm.store import send_few_texts, stored

PASSAGE = 100                # bytes of a string that counts as repeated
GRAM = 24                    # bytes of a gram
GRAMS = PASSAGE - GRAM + 1   # grams in a string
LONGEST = 4096               # most strings in one segment
CROWDED = 2000               # segments with one name beyond which they are spread over several shards
ARRAY = 150_000              # bytes of one suffix array, about: it stays in a processor's cache
START = 1 << 14              # a place packs a segment's first byte, its strings and whether its gram stands there repeatedly
BASE = 0xE7037ED1A0B428DB    # odd, so that powers can be undone
VALUES = mixed(np.arange(257, 513, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def rolling(data: np.ndarray, width: int, base: int) -> np.ndarray:
    """Hashes of all strings of `width` bytes, put together from those of powers of two."""
    part, size, out, done = VALUES[data], 1, None, 0
    while size <= width:
        if width & size:
            if out is None:
                out = part.copy()
            else:
                n = len(data) - done - size + 1
                out = out[:n] * np.uint64(pow(base, size, 1 << 64)) + part[done:done + n]
            done += size
        if size * 2 <= width:
            part = part[:-size] * np.uint64(pow(base, size, 1 << 64)) + part[size:]
        size *= 2
    return mixed(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the bytes between each start and stop, equal for equal bytes wherever they stand."""
    def powers(base: int) -> np.ndarray:
        steps = np.full(len(data) + 1, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    sums = np.append(np.uint64(0), np.cumsum(VALUES[data] * powers(BASE)[:-1]))
    return mixed((sums[stops] - sums[starts]) * powers(pow(BASE, -1, 1 << 64))[starts] + (stops - starts).astype(np.uint64))


def segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, place and hash of each segment; see START."""
    grams = rolling(data, GRAM, 0x2545F4914F6CDD1D)
    lowest, size = grams, 1
    while size * 2 <= GRAMS:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    rest = GRAMS - size
    lowest = np.minimum(lowest[:len(lowest) - rest], lowest[rest:])
    starts = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    sizes = np.diff(starts, append=len(lowest))
    if sizes.max() > LONGEST:
        pieces = -(-sizes // LONGEST)
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + step * LONGEST
        sizes = np.minimum(np.repeat(sizes, pieces) - step * LONGEST, LONGEST)
    names = lowest[starts]
    reach = sizes + GRAMS - 1
    ends = np.cumsum(reach)
    at = np.arange(ends[-1]) + np.repeat(starts - ends + reach, reach)
    times = np.add.reduceat(grams[at] == np.repeat(names, reach), ends - reach, dtype=np.int64)
    return names.view(np.int64), starts * START + sizes * 2 + (times > 1), span_hashes(data, starts, starts + sizes + PASSAGE - 1).view(np.int64)


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by their first `depth` bytes, and the 8-byte words at all places.

    Larsson and Sadakane's refinement: suffixes start sorted by one word; groups that are still equal
    are then sorted by the rank of the suffix that many bytes further, which doubles the sorted depth.
    """
    n = len(data)
    padded = np.append(data, np.zeros(depth + 8, np.uint8)).astype(np.uint64)
    words = padded[:n + depth]
    for k in range(1, 8):
        words = (words << np.uint64(8)) | padded[k:n + depth + k]
    order = np.argsort(words[:n])

    def first_of_group(new: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))

    sorted_words = words[order]
    new = np.append(True, sorted_words[1:] != sorted_words[:-1])
    rank = np.full(n + depth, -1)
    rank[order] = first_of_group(new)
    sorted_to = 8
    while sorted_to < depth:
        open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(open_):
            break
        step = min(sorted_to, depth - sorted_to)
        suffixes = order[open_]
        key = rank[suffixes] * (n + 1) + rank[suffixes + step] + 1
        turn = np.argsort(key)
        order[open_], key = suffixes[turn], key[turn]
        new[open_] = np.append(True, key[1:] != key[:-1])
        rank[order] = first_of_group(new)
        sorted_to += step
    return order, words


def common_prefixes(order: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Bytes that each suffix in the array shares with the one before it, `depth` at most.

    All neighbours are compared side by side, a word at a time, as long as they are equal.
    """
    shared, open_ = np.zeros(len(order), np.int64), np.arange(1, len(order))
    for at in range(0, depth, 8):
        differ = words[order[open_] + at] ^ words[order[open_ - 1] + at]
        equal = differ == 0
        ended = differ[~equal]
        shared[open_[~equal]] += sum((ended >> np.uint64(shift) == 0).astype(np.int64) for shift in range(8, 64, 8))
        open_ = open_[equal]
        shared[open_] += 8
    return np.minimum(shared, depth)


def whole_strings(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and place there of each string of PASSAGE bytes within texts of these lengths."""
    strings = np.maximum(lengths - PASSAGE + 1, 0)
    return np.repeat(np.arange(len(lengths)), strings), np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)


def start_earlier(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Of all strings within the texts that make up `data`: whether an equal one starts earlier."""
    order, words = suffix_array(data, PASSAGE)
    shared = common_prefixes(order, words, PASSAGE)
    owner, place = whole_strings(lengths)
    at = (np.cumsum(lengths) - lengths)[owner] + place
    whole = np.zeros(len(data), bool)
    whole[at] = True
    groups = np.flatnonzero(np.append(True, shared[1:] < PASSAGE))
    first = np.minimum.reduceat(np.where(whole[order], order, len(data)), groups)
    earlier = np.empty(len(data), bool)
    earlier[order] = np.repeat(first, np.diff(groups, append=len(data))) < order
    return earlier[at]


def repeated_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all strings within the texts: whether one starts earlier, its text, and its place there.

    A string whose hash stands alone has no equal, so the suffix array holds only the parts of the texts around the others.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    owner, place = whole_strings(lengths)
    at = (np.cumsum(lengths) - lengths)[owner] + place
    earlier = np.zeros(len(at), bool)
    hashes = rolling(data, PASSAGE, 0xD6E8FEB86659FD93)[at]
    in_order = np.sort(hashes)
    again = in_order[1:][in_order[1:] == in_order[:-1]]
    if len(again):
        found = np.flatnonzero(again[np.minimum(np.searchsorted(again, hashes), len(again) - 1)] == hashes)
        # Strings that overlap form one part; those of different texts never do.
        new = np.append(True, np.diff(at[found]) >= PASSAGE)
        begin, end = found[new], found[np.append(new[1:], True)] + 1
        sizes = end - begin
        reach = sizes + PASSAGE - 1
        parts = np.repeat(at[begin] - np.cumsum(reach) + reach, reach) + np.arange(reach.sum())
        strings = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        earlier[strings] = start_earlier(data[parts], reach)
    return earlier, owner, place


def runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings that follow each other in a document as spans: document, first byte, end."""
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)))
    last = np.append(new[1:], len(doc)) - 1
    return doc[new], start[new], start[last] + PASSAGE


SPANS = "doc_id bigint, start bigint, stop bigint"
FOUND = SPANS + ", hash bigint, hash2 bigint"  # hashes: a string to compare with other shards


def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans within shards; batches are sorted by shard, document and start.

    A segment equal to an earlier one is repeated whole; the different ones of several shards share a
    suffix array, unless a shard has only one, without repeats of its own. Where a name is spread over shards, strings not found yet are returned with hashes.
    """
    cuts, size = [], 0
    group, seen, shard, alike = [], set(), None, True

    def search() -> Iterator[pa.RecordBatch]:
        if not cuts:
            return
        # Shards of one name may share the array, so corpus order is restored.
        docs, starts, spread, texts = zip(*sorted(cuts))
        earlier, owner, place = repeated_strings(texts)
        doc, start = np.array(docs)[owner], np.array(starts)[owner] + place
        if earlier.any():
            yield _found(*runs(doc[earlier], start[earlier]))
        rest = ~earlier & np.array(spread)[owner]
        if rest.any():
            data = np.frombuffer(b"".join(texts), np.uint8)
            offsets = np.cumsum([0, *map(len, texts)])[:-1]
            at = (offsets[owner] + place)[rest]
            hashes = (rolling(data, PASSAGE, base)[at].view(np.int64) for base in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F))
            yield _found(doc[rest], start[rest], start[rest] + PASSAGE, *hashes)

    for batch in batches:
        again = []
        names, parts, ids, firsts = (batch.column(k).to_pylist() for k in range(4))
        texts, crowded, within = (batch.column(k).to_pylist() for k in (4, 5, 6))
        for name, part, doc, start, text, more, inner in zip(names, parts, ids, firsts, texts, crowded, within):
            if (name, part) != shard:
                if len(group) > 1 or not alike:
                    cuts += group
                    size += sum(len(g[3]) for g in group)
                shard, group, seen, alike = (name, part), [], set(), True
                if size > ARRAY:
                    yield from search()
                    cuts, size = [], 0
            if text in seen:
                again.append((doc, start, start + len(text)))
                continue
            seen.add(text)
            group.append((doc, start, more > 1, text))
            alike &= more == 1 and not inner
        if again:
            yield _found(*np.array(again, np.int64).T)
    if len(group) > 1 or not alike:
        cuts += group
    yield from search()


def _found(doc: np.ndarray, start: np.ndarray, stop: np.ndarray, *hashes: np.ndarray) -> pa.RecordBatch:
    columns = [doc, start, stop, *hashes]
    arrays = [pa.array(np.ascontiguousarray(c)) for c in columns] + [pa.nulls(len(doc), pa.int64())] * (5 - len(columns))
    return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "stop", "hash", "hash2"])


def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that another shard has earlier: all but the first of equal hashes, which rows are sorted by, then by place."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (batch.column(n).to_numpy() for n in ("hash", "hash2"))
        same = np.append((a[0], b[0]) == last, (a[1:] == a[:-1]) & (b[1:] == b[:-1]))
        last = (a[-1], b[-1])
        yield batch.select(["doc_id", "start", "stop"]).filter(pa.array(same))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, start and stop of bytes that repeat earlier strings; spans may overlap."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), []
            for doc, text in zip(ids, batch.column(1).to_pylist()):
                data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
                if len(data) >= PASSAGE:
                    rows.append((doc, *segments(data)))
            if rows:
                doc = np.repeat(np.array([r[0] for r in rows], np.int64), [len(r[1]) for r in rows])
                columns = [doc, *(np.concatenate([r[k] for r in rows]) for k in range(1, 4))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "name", "place", "hash"])

    cut = docs.select("doc_id", "text").mapInArrow(name, "doc_id bigint, name bigint, place bigint, hash bigint")
    # One exchange by name tells which segments are copies and which names hold different ones.
    by_name = Window.partitionBy("name").orderBy("hash", "doc_id", "place")
    whole = by_name.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    again = F.col("place").bitwiseAND(1) == 1
    cut = cut.withColumn("copy", F.coalesce(F.lag("hash").over(by_name) == F.col("hash"), F.lit(False)))
    cut = cut.withColumn("different", F.count_if(~F.col("copy")).over(whole)).withColumn("inner", F.max(again).over(whole))
    start, strings = F.shiftright("place", 14), F.shiftright(F.col("place").bitwiseAND(START - 1), 1)
    shared = stored(cut.filter("copy or different > 1 or inner").select(
        "name", "doc_id", start.alias("start"), strings.alias("strings"), again.alias("again"), "copy",
        F.ceil(F.col("different") / CROWDED).alias("shards")), "segments")
    copies = shared.filter("copy").select("doc_id", "start", (F.col("start") + F.col("strings") + PASSAGE - 1).alias("stop"))
    needed = shared.filter("not copy").groupBy("doc_id").agg(F.collect_list(F.struct("name", "start", "strings", "shards", "again")).alias("cuts"))
    part = F.substring(F.col("bytes"), F.col("cut.start").cast("int") + 1, F.col("cut.strings").cast("int") + PASSAGE - 1)
    texts = docs.select("doc_id", F.encode(F.col("text"), "UTF-8").alias("bytes")).join(needed, "doc_id")
    texts = texts.select("doc_id", "bytes", F.explode("cuts").alias("cut")).select(
        "cut.name", F.pmod(F.xxhash64("doc_id"), F.col("cut.shards")).alias("shard"), "doc_id", "cut.start", part.alias("text"), "cut.shards", "cut.again")
    shards = texts.repartition("name", "shard").sortWithinPartitions("name", "shard", "doc_id", "start")
    found = stored(shards.mapInArrow(search_shards, FOUND), "repeats")
    across = found.filter("hash is not null").repartition("hash").sortWithinPartitions("hash", "hash2", "doc_id", "start")
    return copies.union(found.filter("hash is null").select("doc_id", "start", "stop")).union(across.mapInArrow(merge_shards, SPANS))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with kept, the bytes left of each text, n_bytes, n_removed and n_spans (removed runs).

    Texts count as UTF-8 bytes; a null text is empty. A byte goes if a string of PASSAGE bytes over it
    also starts earlier, in a document of smaller doc_id or before it in the same one. Strings are judged
    on the texts as given. `docs` has doc_id, unique, and text; other columns stay, of the same names as
    results replaced. All rows stay.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "spans")
    send_few_texts(docs.sparkSession)
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, given in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, kept, at, runs_, gone = (text or "").encode("utf-8", "replace"), [], 0, 0, 0
                for span in given or []:
                    if span["start"] > at or not runs_:
                        kept.append(data[at:span["start"]])
                        runs_, at = runs_ + 1, span["start"]
                    if span["stop"] > at:
                        gone, at = gone + span["stop"] - at, span["stop"]
                out.append((b"".join([*kept, data[at:]]), len(data), gone, runs_))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *map(pa.array, zip(*out), kinds)] if out else
                                             [*(batch.column(n) for n in names), *(pa.array([], k) for k in kinds)],
                                             names=[*names, "kept", "n_bytes", "n_removed", "n_spans"])

    added = [StructField("kept", BinaryType()), *(StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans"))]
    return docs.join(spans, "doc_id", "left").select(*names, "spans").mapInArrow(cut, StructType([*docs.schema.fields, *added]))
