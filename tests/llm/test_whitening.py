"""Whitened vectors against numpy's own eigendecomposition of the whole covariance."""

import math

import numpy as np

from hinterland.llm.spectrum import Spectrum
from hinterland.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, component string, n string"


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", "clash") for i, v in vectors], VECTORS)


def _check(got, vectors, shown):
    """Compare the rows of `whiten` with a direct computation over (id, vector) pairs."""
    x = np.floor(64 * np.array([np.float32(v) for _, v in vectors], np.float64)).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:shown], axes[:, ::-1][:, :shown]
    want = centred @ axes / np.sqrt(values)
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    place = {i: at for at, (i, _) in enumerate(vectors)}
    assert len(got) == n * shown
    signs = {}
    for row in got:
        at, c = place[row.vec_id], row.component - 1
        assert row.n == n and row.deviation == deviation[at]
        assert row.identity_error < 1e-9
        assert math.isclose(row.explained, values[c] / centred.var(axis=0).sum(), rel_tol=1e-9)
        if abs(want[at, c]) > 1e-3:
            assert math.isclose(abs(row.whitened), abs(want[at, c]), rel_tol=1e-6)
            signs.setdefault(c, set()).add(row.whitened * want[at, c] > 0)
    assert all(len(s) == 1 for s in signs.values())


def test_components_equal_a_direct_decomposition(spark):
    rng = np.random.default_rng(2)
    mixed = rng.normal(size=(300, 40)) @ (rng.normal(size=(40, 40)) * np.linspace(3, 0.1, 40)[:, None])
    vectors = list(enumerate(mixed.astype(np.float32).tolist()))
    odd = [(900, None), (901, []), (902, [float("nan")] + [0.0] * 39), (903, [None] + [0.0] * 39),
           (904, [float("inf")] * 40), (905, [1.0, 2.0])]
    got = whiten(_frame(spark, vectors + odd).repartition(19)).collect()
    _check(got, vectors, 32)


def test_vectors_that_span_few_dimensions_have_few_components(spark):
    # Two equal rows, a constant column and a column that repeats another.
    vectors = [(i, [float(a), float(b), float(a), 1.0]) for i, (a, b) in enumerate([(0, 1), (0, 1), (5, 2), (3, -7)])]
    _check(whiten(_frame(spark, vectors)).collect(), vectors, 2)


def test_tables_without_variance_have_no_components(spark):
    for vectors in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (None, [1.0, 2.0])]):
        assert whiten(_frame(spark, vectors)).collect() == []


def test_rank_one_updates_keep_the_scatter():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(90, 7)) * [1, 1, 1, 1e-3, 1e3, 1, 0]
    first = Spectrum.empty(7)
    for start, end in ((0, 1), (1, 3), (3, 3), (3, 50)):
        first = first.with_rows(rows[start:end])
    both = first.merged(Spectrum.empty(7).with_rows(rows[50:])).merged(Spectrum.empty(7))
    centred = rows - rows.mean(axis=0)
    assert both.count == 90 and np.allclose(both.mean, rows.mean(axis=0))
    assert np.allclose(both.vectors.T @ both.vectors, np.eye(7), atol=1e-12)
    scatter = both.vectors * both.values @ both.vectors.T
    assert np.abs(scatter - centred.T @ centred).max() < 1e-12 * both.values[-1]
