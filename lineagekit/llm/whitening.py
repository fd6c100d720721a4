"""Whitening of embeddings by an eigendecomposition that grows one vector at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagekit.llm.store import stored

LARGEST = 2 ** 40  # entries beyond it count as it
ROUND_OFF = 8 * np.finfo(float).eps


def secular_roots(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of diag(poles) + z z', and each pole's distance to each of them.

    `poles` rise strictly and no z is 0, so each root of 1 + sum(z^2 / (pole - root)) lies between its own pole
    and the next. It is found by halving, measured from the closer of the two, which keeps tiny distances exact.
    """
    n, square = len(poles), z ** 2
    gap = np.append(np.diff(poles), square.sum())
    at_half = 1 + (square[:, None] / (poles[:, None] - (poles + gap / 2))).sum(axis=0)
    own = at_half >= 0
    own[-1] = True
    origin = np.arange(n) + ~own
    away = poles[:, None] - poles[origin]
    low, high = np.where(own, 0, -gap / 2), np.where(own, gap / 2, 0)
    high[-1] = gap[-1]
    for _ in range(120):
        middle = (low + high) / 2
        with np.errstate(divide="ignore"):
            above = 1 + (square[:, None] / (away - middle)).sum(axis=0) > 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
        if (high - low <= ROUND_OFF * np.abs(middle)).all():
            break
    middle = np.where(own, high, low)  # never on the pole itself
    return poles[origin] + middle, away - middle


def add_vector(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues, rising, and eigenvectors of basis diag(values) basis' + vector vector'."""
    z, size = basis.T @ vector, float(vector @ vector)
    least = ROUND_OFF * max(values[-1], size)
    if size == 0:
        return values, basis
    basis = basis.copy()
    # Deflation: among equal eigenvalues the basis is turned until one vector holds all of z, and
    # eigenvectors that z does not touch stay as they are.
    for same in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > least) + 1):
        length = np.linalg.norm(z[same])
        if len(same) > 1 and length > 0:
            mirror = z[same].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            basis[:, same] -= 2 * np.outer(basis[:, same] @ mirror, mirror)
            z[same] = 0
            z[same[-1]] = basis[:, same[-1]] @ vector
    live = np.flatnonzero(np.abs(z) * np.sqrt(size) > least)
    if not len(live):
        return values, basis
    poles = values[live]
    roots, distance = secular_roots(poles, z[live])
    # The z that has exactly these roots gives eigenvectors that stay orthogonal.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1)
    exact = np.copysign(np.exp((np.log(np.abs(distance)).sum(axis=1) - np.log(np.abs(between)).sum(axis=1)) / 2), z[live])
    turn = exact[:, None] / distance
    basis[:, live] = basis[:, live] @ (turn / np.linalg.norm(turn, axis=0))
    values = values.copy()
    values[live] = roots
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


def entries(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, dims)


def summed(rows: DataFrame, kind: str = "double") -> np.ndarray:
    """The sum over all rows of their array column `part`, entry by entry."""
    sums = (rows.select(F.posexplode(F.col("part").cast(f"array<{kind}>")).alias("at", "v")).groupBy("at").agg(F.sum("v").alias("v")))
    return np.array([row.v for row in sorted(sums.collect())])


def partition_sum(dims: int, of: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow: one row with the sum of `of` over the partition's vectors."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(entries(batch, dims)).ravel() for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"part": [total]})
    return work


def spectrum(fit: DataFrame, mean: np.ndarray, fan_in: int = 16) -> np.ndarray:
    """Eigenvectors of the scatter of `fit` around `mean`, as columns by rising eigenvalue.

    Every partition adds its centred vectors to its own spectrum; blocks are first reduced to a triangle with the
    same scatter, whose rows are then the vectors to add. Spectra are merged `fan_in` at a time, by adding
    the scaled eigenvectors of one to the other, so the driver never sees more than `fan_in` of them.
    """
    dims = len(mean)

    def start() -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(dims), np.eye(dims)

    def added(state: tuple, rows: np.ndarray) -> tuple:
        for row in rows:
            state = add_vector(*state, row)
        return state

    def row(state: tuple) -> pa.RecordBatch:
        values, basis = state
        return pa.RecordBatch.from_pydict({"x": [(basis * np.sqrt(np.maximum(values, 0))).T.ravel()]})

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start()
        for batch in batches:
            state = added(state, np.linalg.qr(entries(batch, dims) - mean, mode="r"))
        yield row(state)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start()
        for batch in batches:
            state = added(state, entries(batch, dims))
        yield row(state)

    spectra = stored(fit.mapInArrow(fold, "x array<double>"), "spectra")
    while (n := spectra.count()) > fan_in:
        spectra = stored(spectra.repartition(-(-n // fan_in)).mapInArrow(merge, "x array<double>"), "spectra")
    return added(start(), np.concatenate([entries(b, dims) for b in spectra.toArrow().to_batches() if len(b)]))[1]


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Each vector along the main directions of all vectors, scaled to unit variance there.

    `vectors` has vec_id and embedding. Rows are left out whose embedding is null or empty, holds null or non-finite
    entries, or has another length than most. An entry c becomes the whole number x = floor(64 c) + 1,000,000, for
    c beyond 2^34 as for 2^34. Each different x vector counts once for the mean and the covariance, and
    repeated rows each get their result. Directions without variance are left out.

    Returns for each vector and component (from 1, by falling variance): vec_id, component, n (different vectors),
    deviation (n^2 times the vector's squared distance from the mean, exact; at most the largest long), whitened,
    explained (the component's share of all variance) and identity_error (how far the covariance of the
    whitened vectors is from the identity at most).
    """
    c = F.col("embedding").cast("array<double>")
    usable = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size(c) > 0)
    whole = F.transform(c, lambda v: F.floor(F.greatest(F.least(v * 64, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))) + 1_000_000)
    clean = stored(vectors.filter(usable).select("vec_id", whole.alias("x")), "whole-vectors")
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    length = clean.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dims = length["size"]
    clean = clean.filter(F.size("x") == dims)
    fit = stored(clean.select("x").distinct(), "fit-vectors")
    # One more entry counts the vectors.
    sums = summed(fit.mapInArrow(partition_sum(dims, lambda x: np.append(x.sum(axis=0), len(x))), "part array<bigint>"), "decimal(38,0)")
    total, n = [int(v) for v in sums[:-1]], int(sums[-1])
    mean = np.array([v / n for v in total])

    def covariance(projection: np.ndarray) -> np.ndarray:
        def scatter(x: np.ndarray) -> np.ndarray:
            seen = (x - mean) @ projection
            return seen.T @ seen
        width = projection.shape[1]
        return summed(fit.mapInArrow(partition_sum(dims, scatter), "part array<double>")).reshape(width, width) / n

    # Rayleigh-Ritz: the exact covariance within the merged basis corrects what the merges rounded off.
    basis = spectrum(fit, mean)
    values, turn = np.linalg.eigh(covariance(basis))
    trace = values.sum()
    best = np.flatnonzero(values > dims * ROUND_OFF * trace)[::-1][:components]
    if not len(best):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = basis @ turn[:, best] / np.sqrt(values[best])
    error = float(np.abs(covariance(scaled) - np.eye(len(best))).max())
    explained = values[best] / trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = entries(batch, dims), len(best)
            furthest = max((n * max(abs(int(col.max())), abs(int(col.min()))) + abs(t) for col, t in zip(x.T, total)), default=0) if len(x) else 0
            # Whole numbers of any size where 64 bits might not do.
            from_mean = x * n - np.array(total) if furthest < 2 ** 62 else x.astype(object) * n - np.array(total, object)
            if len(x) and int(np.abs(from_mean).max()) ** 2 * dims >= 2 ** 63:
                from_mean = from_mean.astype(object)
            deviation = np.minimum((from_mean ** 2).sum(axis=1), 2 ** 63 - 1).astype(np.int64)
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(rows), n)), pa.array(deviation[rows]), pa.array(((x - mean) @ scaled).ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(len(rows), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return clean.mapInArrow(project, schema)
