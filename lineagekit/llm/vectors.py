"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagekit.llm.components import component_roots
from lineagekit.llm.minhash import grouped
from lineagekit.llm.store import stored

CHUNK = 12    # bits of a code that one table looks up
TABLES = 24   # tables, each over its own bits
BLOCK = 1000  # most vectors compared at once


def learn_rotations(sample: np.ndarray, bits: int, steps: int = 30, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The mean of unit vectors and a matrix that projects them to `bits` balanced signs.

    Iterative quantisation: signs of the rotated vectors and the orthogonal rotation closest to them
    are found in turn. One rotation gives as many bits as the vectors have dimensions, so several are
    learned from different random starts.
    """
    mean, dims = sample.mean(axis=0), sample.shape[1]
    centred, random, out = sample - mean, np.random.default_rng(seed), []
    for _ in range(-(-bits // dims)):
        rotation, _ = np.linalg.qr(random.normal(size=(dims, dims)))
        for _ in range(steps):
            u, _, v = np.linalg.svd(centred.T @ np.where(centred @ rotation >= 0, 1.0, -1.0))
            rotation = u @ v
        out.append(rotation)
    return mean, np.concatenate(out, axis=1)[:, :bits]


def unit_vectors(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of unit length in double precision, and which rows of the column they are.

    Left out: null and zero vectors, those with null or non-finite components or another length.
    """
    lists = column.cast(pa.list_(pa.float64()))
    sizes = lists.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == dims)
    data = lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    largest = np.abs(data).max(axis=1, initial=0)
    good = np.isfinite(largest) & (largest > 0)
    data = data[good] / largest[good, None]  # first to this size, so that squares stay finite
    return data / np.linalg.norm(data, axis=1, keepdims=True), rows[good]


def similar_vectors(vectors: DataFrame, least: float = 0.95, sample: int = 20_000) -> DataFrame:
    """Vectors linked by a cosine of `least` or more, and the groups that links form.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id
    reachable by links) and kept (whether that is the vector itself). `vectors` has vec_id, unique, and
    embedding. Null or zero vectors, or such with null or non-finite components, link with nothing.

    Codes are learned from about `sample` vectors, chosen by hash; every vector is indexed. Vectors
    that agree in all bits of a table meet there and are compared by their exact cosine. A pair that
    meets in several tables counts in the first one only, which its codes tell, so pairs are counted
    where they meet and never written out.
    """
    total = vectors.count()
    chosen = vectors if total <= sample else vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(total)) < sample)
    picked = chosen.select("embedding").toArrow().column(0).combine_chunks()
    sizes = np.array([n for n in picked.value_lengths().to_pylist() if n])
    alone = vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not len(sizes):
        return alone
    dims = int(np.bincount(sizes).argmax())
    known, _ = unit_vectors(picked, dims)
    if not len(known):
        return alone
    mean, rotation = learn_rotations(known, CHUNK * TABLES)
    places = 1 << np.arange(CHUNK)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, rows = unit_vectors(batch.column("embedding"), dims)
            codes = ((units - mean) @ rotation >= 0).reshape(-1, TABLES, CHUNK) @ places
            lists = (pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
                     for x in (codes.astype(np.int32), units))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)), *lists], names=["vec_id", "codes", "unit"])

    indexed = stored(vectors.select("vec_id", "embedding").mapInArrow(index, "vec_id bigint, codes array<int>, unit array<double>"), "codes")
    buckets = indexed.select("vec_id", F.posexplode("codes").alias("table", "code"))
    # A bucket of more than BLOCK vectors is cut into blocks, and each pair of blocks is compared.
    fill = buckets.groupBy("table", "code").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).filter("n > 1")
    placed = buckets.join(fill, ["table", "code"]).withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        "vec_id", "table", "code", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own")
    by = ["table", "code", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, by):
            table, low, high = (group.column(n)[0].as_py() for n in ("table", "low", "high"))
            ids, own = group.column("vec_id").to_numpy(), group.column("own").to_numpy()
            codes = group.column("codes").combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
            units = group.column("unit").combine_chunks().flatten().to_numpy().reshape(-1, dims)
            linked = units @ units.T >= least
            np.fill_diagonal(linked, False)
            if low != high:
                linked &= own[:, None] != own
            a, b = np.nonzero(linked)
            a, b = (x[(codes[a, :table] != codes[b, :table]).all(axis=1)] for x in (a, b)) if table else (a, b)
            if not len(a):
                continue
            # The smallest neighbour of each vector keeps the groups together: see spanning().
            tree = spanning(a, b, len(ids))
            n = np.bincount(a, minlength=len(ids))
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(n[some]), pa.array(ids[tree[some]])], names=["a", "n", "b"])

    rows = placed.join(indexed, "vec_id").repartition(*by).sortWithinPartitions(*by)
    links = stored(rows.mapInArrow(compare, "a bigint, n bigint, b bigint"), "vector-links")
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("links"))
    roots = component_roots(links.select("a", "b")).withColumnRenamed("node", "vec_id")
    return (vectors.select("vec_id").join(counts, "vec_id", "left").join(roots, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of `n` nodes one node of its component, the same for all of them; a, b hold each link twice."""
    label = np.arange(n)
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower
