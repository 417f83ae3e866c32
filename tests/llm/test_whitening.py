import numpy as np
import pytest
from pyspark.sql import functions as F

from marketfeed.llm.jobs import whitened_embeddings
from marketfeed.llm.whitening import eigenvectors, is_finite, learn_whitening, to_grid, whiten


@pytest.mark.parametrize("values", [
    [9, 5, 3, 1, 0.5], [4, 4, 4, 1, 1], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 0.5 - 1e-13], [1e6, 1, 1e-3, 0, 0], [2, 2, 2, 2, 2],
])
def test_eigenvectors_of_close_and_equal_values(values):
    rng = np.random.default_rng(3)
    values = np.array(values + [0.25] * 7, np.longdouble)
    basis = np.linalg.qr(rng.normal(size=(12, 12)))[0].astype(np.longdouble)
    for _ in range(3):
        basis = basis + basis @ (np.eye(12) - basis.T @ basis) / 2
    a = basis @ np.diag(values) @ basis.T
    a = (a + a.T) / 2
    found, x = eigenvectors(a)
    top = float(values.max())
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-15 * top
    assert np.abs(x.T @ x - np.eye(12)).max() < 1e-15
    assert np.abs(a @ x - x * found).max() < 1e-15 * top
    # A value of its own has one eigenvector, whatever lies close to it.
    for i in range(12):
        gap = np.abs(np.delete(values, i) - values[i]).min() / top
        if gap > 1e-10:
            j = int(np.abs(found - values[i]).argmin())
            assert 1 - abs(x[:, j] @ basis[:, i]) < 1e-14


def plain(rows, components):
    x = np.array(rows, np.float64)
    off = x - x.mean(0)
    values, vectors = np.linalg.eigh(off.T @ off / len(x))
    order = np.argsort(-values)[:components]
    return off @ vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_whitens_like_a_plain_version(spark):
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) * 100).astype(int).tolist()
    rows += [rows[0]] * 200
    df = spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)] + [(-1, None, "x"), (-2, [1, 2], "x"), (-3, [], "x")],
                               "id long, v array<long>, deviation string").repartition(5)
    model = learn_whitening(df, "v", 4)
    found = {r["id"]: r for r in whiten(df, "v", model).collect()}
    assert all(found.pop(i)["whitened"] is None for i in (-1, -2, -3))
    expected, explained = plain(rows, 4)
    got = np.array([found[i]["whitened"] for i in range(len(rows))])
    got *= np.sign((got * expected).sum(0))
    assert np.abs(got - expected).max() < 1e-9
    assert np.abs(model.explained - explained).max() < 1e-12
    assert np.abs(got.T @ got / len(got) - np.eye(4)).max() < 1e-12 and model.identity_error < 1e-12
    sums, n = [sum(c) for c in zip(*rows)], len(rows)
    assert [found[i]["deviation"] for i in range(n)] == [sum((n * a - s) ** 2 for a, s in zip(r, sums)) for r in rows]


def test_vectors_that_do_not_vary(spark):
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "id long, v array<long>")
    rows = whiten(same, "v", learn_whitening(same, "v")).collect()
    assert [(r.whitened, r.deviation) for r in rows] == [([], 0), ([], 0)]
    line = spark.createDataFrame([(1, [3, 4]), (2, [5, 8])], "id long, v array<long>")
    assert [abs(r.whitened[0]) for r in whiten(line, "v", learn_whitening(line, "v")).collect()] == pytest.approx([1, 1])
    none = same.where("id > 9")
    assert whiten(none, "v", learn_whitening(none, "v")).collect() == []


def test_too_large_deviations_are_null(spark):
    far = spark.createDataFrame([(1, [0, 0]), (2, [1 << 33, 1])], "id long, v array<long>")
    assert [r.deviation for r in whiten(far, "v", learn_whitening(far, "v")).collect()] == [None, None]


def test_finite_vectors_on_a_grid(spark):
    nan, inf = float("nan"), float("inf")
    rows = [([0.5, -0.26],), ([1e30, -1e30],), (None,), ([],), ([1.0, None],), ([nan],), ([1.0, inf],), ([-inf],)]
    df = spark.createDataFrame(rows, "v array<float>").where(is_finite(F.col("v"))).select(to_grid(F.col("v"), 4, 10).alias("g"))
    assert [r.g for r in df.collect()] == [[12, 8], [(1 << 31) + 10, 10 - (1 << 31)]]


def test_embeddings_with_missing_vectors(spark, odd):
    """The rows that the query returns, against numpy."""
    table = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    kept = [r for r in table if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
    x = np.floor(1024 * np.array([r.embedding for r in kept], np.float64)) + 100_000
    expected, explained = plain(x, 8)
    rows = whitened_embeddings(spark, odd).toPandas()
    assert len(rows) == 8 * len(kept) and set(rows["n"]) == {len(kept)} and rows["identity_error"].max() < 1e-9
    assert np.allclose(sorted(set(rows["explained"]), reverse=True), explained, rtol=1e-9)
    norms = rows.assign(square=rows["whitened"] ** 2).groupby("vec_id")["square"].sum()
    assert np.allclose(np.sort(norms), np.sort((expected**2).sum(1)), atol=1e-8) or len(norms) < len(kept)
