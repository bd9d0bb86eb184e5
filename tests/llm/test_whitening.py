"""Exact covariances and whitened vectors against plain arithmetic on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from arflow.llm.whitening import LARGEST, block_products, fit_whitening, identity_error, whiten


@pytest.mark.parametrize("rows,top", [(1, 5), (63, 1), (64, 1000), (200, LARGEST)])
def test_bit_planes_give_exact_products(rows, top):
    x = np.random.default_rng(rows).integers(-top, top + 1, (rows, 7))
    x[:, 3] = 4
    assert (block_products(x) == x.T.astype(object) @ x.astype(object)).all()


def vectors(spark, x, parts=3):
    df = spark.createDataFrame([(i, [int(v) for v in r]) for i, r in enumerate(x)], "vec_id bigint, v array<bigint>")
    return df.repartition(parts)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(900, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1000000
    df = vectors(spark, x)
    fit = fit_whitening(df, 4)
    true = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert fit.n == 900 and fit.sums == x.sum(axis=0).tolist()
    assert fit.variances == pytest.approx(true[:4]) and fit.explained == pytest.approx(true[:4] / true.sum())
    out = whiten(df, fit)
    rows = {r["vec_id"]: r for r in out.collect()}
    z = np.array([rows[i]["whitened"] for i in range(900)])
    assert np.abs(np.cov(z.T, bias=True) - np.eye(4)).max() < 1e-9 and identity_error(out) < 1e-9
    for i in (0, 899):
        assert rows[i]["deviation"] == sum((900 * int(v) - s) ** 2 for v, s in zip(x[i], fit.sums))


def test_few_equal_or_no_rows(spark):
    assert whiten(vectors(spark, np.zeros((0, 2))), fit_whitening(vectors(spark, np.zeros((0, 2))))).collect() == []
    same = vectors(spark, np.full((5, 3), 7))
    assert [(r["deviation"], r["whitened"]) for r in whiten(same, fit_whitening(same)).collect()] == [(0, [])] * 5
    two = vectors(spark, np.array([[0, 0, 0], [2, 4, LARGEST]]))
    fit = fit_whitening(two)
    assert len(fit.variances) == 1 and identity_error(whiten(two, fit)) < 1e-9
