"""Whitening against a direct eigendecomposition."""
import math

import numpy as np
import pytest

from transit_analytics.llm.queries import whitened_embeddings
from transit_analytics.llm.whitening import eigenvalues_above, fit_whitening, leading_eigenpairs, whiten

EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def test_counts_and_pairs_equal_a_direct_solution():
    draw = np.random.default_rng(3)
    for d in (1, 2, 5, 30):
        basis = np.linalg.qr(draw.standard_normal((d, d)))[0]
        for values in (draw.random(d), np.repeat(2.0, d), np.where(np.arange(d) < 3, 1.0, 0.0), 1 + 1e-9 * draw.random(d), 10.0 ** -np.arange(d)):
            matrix = (basis * values) @ basis.T
            matrix = (matrix + matrix.T) / 2
            for shift in (-1.0, 0.3, 0.77, 3.0):
                assert eigenvalues_above(matrix, shift) == (values > shift).sum()
            found, vectors = leading_eigenpairs(matrix, 6)
            true = np.sort(values)[::-1][:len(found)]
            assert len(found) == min(6, (values > 1e-12 * values.max()).sum()) or values.min() < 1e-9
            np.testing.assert_allclose(found, true, atol=1e-13 * d * values.max())
            np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
            np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-12 * values.max())


def test_indefinite_matrices_are_counted_with_paired_pivots():
    matrix = np.array([[0.0, 1, 0, 0], [1, 0, 0, 0], [0, 0, 0, 3], [0, 0, 3, 0]])
    assert [eigenvalues_above(matrix, s) for s in (-4, -2, 0, 2, 4)] == [4, 3, 2, 1, 0]


def test_whitened_embeddings(spark, tmp_path):
    draw = np.random.default_rng(8)
    vectors = (draw.standard_normal((300, 20)) * np.linspace(3, 0.2, 20)).astype("f4").tolist()
    rows = [(i, v, 0) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0], None) for i in range(200)]  # copies count once
    odd = [None, [], [1.0, 2.0], vectors[1][:19] + [None], vectors[1][:19] + [math.nan], vectors[1][:19] + [-math.inf]]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, EMBEDDINGS).repartition(7).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(found) == 500 * 16
    x = np.floor(np.array(vectors, float) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov((x - sums / n).T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    got = {(r.vec_id, r.component): r for r in found}
    for c in range(1, 17):
        mine = np.array([got[i, c].whitened for i in range(n)])
        true = (x - sums / n) @ axes[:, -c] / math.sqrt(values[-c])
        np.testing.assert_allclose(mine * np.sign(mine @ true), true, atol=1e-9)
        assert got[0, c].explained == pytest.approx(values[-c] / values.sum(), rel=1e-10)
        assert got[1000, c].whitened == got[0, c].whitened
    assert {r.n for r in found} == {n} and found[0].identity_error < 1e-10
    assert all(got[i, 1].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums)) for i in range(n))


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]])
def test_without_vectors_or_variance_there_are_no_components(spark, tmp_path, rows):
    spark.createDataFrame(rows, EMBEDDINGS).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_distances_beyond_a_long_are_null(spark):
    rows = spark.createDataFrame([(i, [i * 10 ** 12, 5]) for i in range(9)], "vec_id long, vector array<long>")
    found = rows.select("vec_id", whiten("vector", fit_whitening(rows)).alias("w")).orderBy("vec_id").collect()
    assert found[0].w.deviation is None and found[4].w.deviation == 0
    assert len(found[0].w.whitened) == 1
