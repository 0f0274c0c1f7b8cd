"""Whitening against a plain numpy version, and eigenvectors of matrices with clustered eigenvalues."""

import numpy as np
import pytest

from spoolkeeper.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, whitened string"


@pytest.mark.parametrize("values", [[9, 7, 4, 1], [5, 5, 3, 3 + 1e-9, 3 + 2e-9, 0, 0], [1, 1 - 1e-13, 0.5, 0.5, 0.5, 0.3], [1] * 6])
def test_eigenvectors_of_clusters(values):
    values = np.array(values, np.longdouble)
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    for _ in range(3):
        q = q @ (1.5 * np.eye(len(q)) - q.T @ q / 2)
    a = (q * values) @ q.T
    found, x = whitening.eigenpairs((a + a.T) / 2)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-17
    assert np.abs(a @ x - x * found).max() < 1e-17 and np.abs(x.T @ x - np.eye(len(x))).max() < 1e-17


def test_whitened_rows_match_numpy(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(60, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32)
    vectors[40:] = vectors[0]  # A third of the rows are copies of one vector.
    rows = [(k, v.tolist(), "old") for k, v in enumerate(vectors)]
    odd = [(60, None, "old"), (61, [1.0, None, 0.0, 0.0, 0.0, 0.0], "old"), (62, [float("nan")] * 6, None), (None, vectors[1].tolist(), None), (64, [float("inf")], None)]
    table = spark.createDataFrame(rows + odd, COLUMNS).repartition(4)
    model, distinct = whitening.fit_whitener(table)
    got = {r["vec_id"]: r for r in whitening.whiten(table, model).collect()}

    x = np.floor(vectors.astype(float) * 256)
    fit = np.unique(x, axis=0)
    values, u = np.linalg.eigh(np.cov(fit.T, bias=True))
    wanted = (x - fit.mean(axis=0)) @ u[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert model.n == len(fit) == distinct.count() == 40
    for k in range(60):
        assert np.abs(got[k]["whitened"]) == pytest.approx(np.abs(wanted[k]), abs=1e-9)
        assert got[k]["deviation"] == int(((len(fit) * x[k] - fit.sum(axis=0)) ** 2).sum())
    assert got[None]["whitened"] == got[1]["whitened"]
    assert [got[k]["whitened"] for k in (60, 61, 62, 64)] == [None] * 4
    assert whitening.identity_error(model, distinct) < 1e-12


def test_tables_without_variance(spark):
    none = spark.createDataFrame([], COLUMNS)
    model, distinct = whitening.fit_whitener(none)
    assert model is None and whitening.identity_error(model, distinct) == 0 and whitening.whiten(none, model).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], ""), (3, None, "")], COLUMNS)
    model, _ = whitening.fit_whitener(same)
    assert model.n == 1 and [r["whitened"] for r in whitening.whiten(same, model).orderBy("vec_id").collect()] == [[], [], None]
    line = spark.createDataFrame([(1, [0.0, 0.0], ""), (2, [1.0, 1.0], ""), (3, [], "")], COLUMNS)
    model, _ = whitening.fit_whitener(line)
    assert len(model.variances) == 1
