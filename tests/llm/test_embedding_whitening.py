"""Whitening against a dense eigendecomposition of the same vectors."""

from __future__ import annotations

import numpy as np
import pytest

from paysight.llm.embedding_whitening import Rules, run_whitened, whitened

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def dense(rows: np.ndarray, count: int):
    x = np.floor(64 * rows.astype(np.float64)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    white = (n * x - sums) / n @ vectors[:, :count] / np.sqrt(values[:count])
    return n, ((n * x - sums) ** 2).sum(axis=1), white, values[:count] / values.sum()


@pytest.mark.parametrize("width,count", [(70, 16), (6, 6)])
def test_components_match_the_dense_solution(spark, width, count):
    draw = np.random.default_rng(8)
    rows = (draw.standard_normal((500, width)) * np.linspace(3, 0.5, width) + 9).astype(np.float32)
    rows[100:140] = rows[7]  # copies count once in the fit
    data = [(k, r.tolist(), "x", "y") for k, r in enumerate(rows)]
    odd = [(900, None, "x", "y"), (901, [None] + [1.0] * (width - 1), "x", "y"), (902, [float("nan")] * width, "x", "y"),
           (903, [float("inf")] * width, "x", "y"), (904, [], "x", "y"), (905, [1.0], "x", "y")]
    found = whitened(spark.createDataFrame(data + odd, SCHEMA)).toPandas().sort_values(["vec_id", "component"])
    n, deviation, white, share = dense(rows, count)
    assert found.vec_id.tolist() == np.repeat(np.arange(500), count).tolist()
    assert found.component.tolist() == list(range(1, count + 1)) * 500
    assert set(found.n) == {n} and [int(d) for d in found.deviation[::count]] == deviation.tolist()
    got = found.whitened.to_numpy().reshape(-1, count)
    assert np.allclose(got, white * np.sign((got * white).sum(axis=0)), atol=1e-9)
    assert np.allclose(found.explained[:count], share, rtol=1e-9) and found.identity_error.max() < 1e-9


def test_missing_variance_gives_fewer_components(spark):
    flat = [(k, [float(k % 5), 2.0, float(k % 5)], "", "") for k in range(20)]
    found = whitened(spark.createDataFrame(flat, SCHEMA)).toPandas()
    assert set(found.component) == {1} and len(found) == 20 and found.explained[0] == pytest.approx(1)
    assert whitened(spark.createDataFrame([(1, [3.0, 4.0], "", "")] * 3, SCHEMA)).count() == 0
    assert whitened(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_entries_stay_exact(spark):
    rows = [[3e6 * (k % 7), -1e4 * k] for k in range(3000)]
    found = whitened(spark.createDataFrame([(k, r, "", "") for k, r in enumerate(rows)], SCHEMA), Rules(components=1))
    x = [[64 * int(v) for v in row] for row in rows]
    sums = [sum(c) for c in zip(*x)]
    assert {r.vec_id: int(r.deviation) for r in found.collect()} == {
        k: sum((3000 * v - s) ** 2 for v, s in zip(row, sums)) for k, row in enumerate(x)}


def test_table_of_a_folder(spark, scratch):
    draw = np.random.default_rng(9)
    spark.createDataFrame([(k, draw.standard_normal(20).tolist(), "", "") for k in range(100)], SCHEMA).write.parquet(
        f"{scratch}/embeddings.parquet")
    found = run_whitened(spark, scratch)
    assert found.count() == 1600 and dict(found.dtypes)["deviation"] == "bigint"
