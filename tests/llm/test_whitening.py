import numpy as np
import pytest

from lineagekit.llm.whitening import add_vector, whiten

SCHEMA = "vec_id long, embedding array<float>, x int"


def test_added_vectors_give_the_spectrum_of_their_scatter():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(60, 12)) * np.logspace(0, -5, 12)
    rows[5:9] = rows[4]       # repeated
    rows[20] = 0              # adds nothing
    rows[30:34, 1:] = 0       # along one axis
    values, basis = np.zeros(12), np.eye(12)
    for row in rows:
        values, basis = add_vector(values, basis, row)
    scatter = rows.T @ rows
    assert np.allclose(values, np.linalg.eigvalsh(scatter), atol=1e-12 * values[-1])
    assert np.allclose(basis.T @ basis, np.eye(12), atol=1e-12)
    assert np.allclose(basis * values @ basis.T, scatter, atol=1e-12 * values[-1])


def expected(rows, components=16):
    kept = [(i, np.floor(np.array(v, np.float32).astype(float) * 64).astype(int) + 1_000_000) for i, v in rows
            if v and None not in v and np.isfinite(v).all()]
    fit = np.array(sorted({tuple(x) for _, x in kept}))
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    best = np.argsort(-values)[:components]
    best = best[values[best] > 1e-9 * values.sum()]
    return {(i, k + 1): (n, int(((n * x - total) ** 2).sum()), abs((x - total / n) @ vectors[:, b]) / values[b] ** 0.5, values[b] / values.sum())
            for i, x in kept for k, b in enumerate(best)}


def test_equals_plain_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(300, 20)) * np.linspace(3, 0.5, 20)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]  # one vector many times
    rows += [(2000, None), (2001, []), (2002, [None] * 20), (2003, [float("nan")] * 20), (2004, [float("inf")] + [0.0] * 19)]
    # 40 partitions, so that spectra are merged in two steps.
    got = whiten(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(40)).collect()
    want = expected(rows)
    assert len(got) == len(want)
    for r in got:
        n, deviation, whitened, explained = want[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(whitened, abs=1e-7)
        assert r.explained == pytest.approx(explained, rel=1e-9)
        assert r.identity_error < 1e-9


def test_flat_single_and_huge_vectors(spark):
    def run(rows):
        return whiten(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)).collect()

    assert run([]) == [] and run([(1, None)]) == []
    assert run([(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []           # no variance
    line = run([(1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [5.0])])    # one direction; another length is left out
    assert [(r.vec_id, r.component, r.n, r.deviation) for r in sorted(line)] == [(1, 1, 2, 64 ** 2), (2, 1, 2, 64 ** 2)]
    huge = run([(1, [1e30, 0.0]), (2, [-1e30, 0.0])])
    assert {r.deviation for r in huge} == {2 ** 63 - 1}
