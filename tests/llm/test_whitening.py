import math

import numpy as np
import pytest

from pulsegraph.llm.whitening import SCALE, SHIFT, fit_whitening, main_components, whiten

SCHEMA = "vec_id long, embedding array<float>, deviation string"


def spectra():
    return [[1, 2, 3], [5, 5, 5, 5], [9, 9, 9, 1], [0, 0, 0, 1], [10, 10 + 1e-9, 3], [2.0**-k for k in range(30)]]


@pytest.mark.parametrize("values", spectra(), ids=str)
def test_components_equal_eigenvectors(values):
    rng = np.random.default_rng(3)
    turn, _ = np.linalg.qr(rng.normal(size=(len(values),) * 2))
    for a in (np.diag(np.array(values, float)), turn * np.array(values, float) @ turn.T):
        found = main_components((a + a.T) / 2, len(values))
        ranks = np.einsum("ij,ik,kj->j", found, a, found)
        assert np.allclose(found.T @ found, np.eye(len(values)), atol=1e-13)
        assert np.allclose(a @ found, found * ranks, atol=1e-13 * max(values))
        assert np.allclose(ranks, sorted(values, reverse=True), atol=1e-13 * max(values))


def test_whitening_equals_direct_computation(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ np.diag([3, 2, 1, 0.5, 0.2, 0.1])).astype(np.float32)
    good = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), "again")]
    odd = [(901, None, ""), (902, [], ""), (903, [1.0] * 5 + [None], ""), (904, [math.nan] * 6, ""), (905, [math.inf] * 6, ""), (906, [1.0, 2.0], "")]
    table = spark.createDataFrame(good + odd, SCHEMA).repartition(5)
    fit = fit_whitening(table, components=4)
    rows = {r.vec_id: r for r in whiten(table, fit).collect()}

    x = np.floor(SCALE * np.array([v for _, v, _ in good])).astype(np.int64) + SHIFT
    centred = x - x.mean(0)
    variances, turn = np.linalg.eigh(centred.T @ centred / len(x))
    variances, turn = variances[::-1][:4], turn[:, ::-1][:, :4]
    want = centred @ turn / np.sqrt(variances)
    got = np.array([rows[i].whitened for i, _, _ in good])
    assert fit.n == 301 and whiten(table, fit).count() == 301
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert all(len({g > 0 for g in (got * np.sign(want))[:, k]}) == 1 for k in range(4))
    assert np.allclose(fit.explained, variances / np.trace(centred.T @ centred / len(x)), rtol=1e-10)
    assert fit.identity_error < 1e-10
    for i, _, _ in good:
        assert rows[i].deviation == sum((301 * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(0)))


def test_tables_without_spread(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert whiten(empty, fit_whitening(empty)).collect() == []
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    assert [(r.deviation, r.whitened) for r in whiten(same, fit_whitening(same)).collect()] == [(0, [])] * 2
    line = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [3.0, 0.0], "")], SCHEMA)
    assert sorted(abs(r.whitened[0]) for r in whiten(line, fit_whitening(line)).collect()) == [1.0, 1.0]


def test_deviation_beyond_64_bits_is_null(spark):
    rows = [(k, [float(k % 2) * 1e9], "") for k in range(8)]
    found = whiten(spark.createDataFrame(rows, SCHEMA), fit_whitening(spark.createDataFrame(rows, SCHEMA))).collect()
    assert all(r.deviation is None and abs(r.whitened[0]) == pytest.approx(1) for r in found)
