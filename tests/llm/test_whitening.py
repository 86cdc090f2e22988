import numpy as np
import pytest
from tidewater.llm.whitening import leading_eigenpairs, minres, whiten

VECTORS = "vec_id bigint, embedding array<double>, numbers string, component int"


def whitened(spark, rows, **options):
    df = spark.createDataFrame([(i, v, "own", 7) for i, v in rows], VECTORS).repartition(3)
    return whiten(df, **options).toPandas()


def test_values_match_a_full_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    entries = rng.normal(size=(300, 12)) * np.linspace(3, 1, 12) + 40
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("inf")] + [0.0] * 11),
           (905, [1.0] * 11), (906, [1e300] * 12)]
    got = whitened(spark, [*enumerate(entries.tolist()), *odd], components=8)
    assert len(got) == 300 * 8 and set(got.n) == {300} and got.identity_error.max() < 1e-9

    numbers = np.floor(64 * entries).astype(int) + 1_000_000
    deviations = 300 * numbers - numbers.sum(0)
    assert (got.deviation == (deviations ** 2).sum(1)[got.vec_id]).all()
    centred = deviations / 300
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    values, vectors = values[::-1], vectors[:, ::-1]
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = (centred @ vectors / np.sqrt(values))[:, :8]
    expected *= np.sign((found * expected).sum(0))
    assert np.allclose(found, expected, atol=1e-9)
    assert np.allclose(got.groupby("component").explained.first(), values[:8] / values.sum())


def test_components_without_variance_are_left_out(spark):
    flat = [(i, [float(i), 2.0 * i, 5.0]) for i in range(20)]
    assert set(whitened(spark, flat).component) == {1}
    assert len(whitened(spark, [(1, [1.0, 2.0])] * 3)) == 0
    assert len(whitened(spark, [(1, None)])) == 0
    assert len(whitened(spark, [])) == 0


def test_repeated_rows_and_null_ids_count_each_time(spark):
    got = whitened(spark, [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [3.0, 1.0])])
    assert len(got) == 3 and set(got.n) == {3} and got.vec_id.isna().sum() == 1


def test_sums_beyond_a_long_stay_exact(spark):
    got = whitened(spark, [(i, [9e9 * (-1) ** i, 1.0]) for i in range(100)])
    assert got.deviation.isna().all() and np.allclose(got.whitened.abs(), 1)


@pytest.mark.parametrize("decay", [0.0, 0.5, 2.0])
def test_eigenpairs_of_a_matrix_larger_than_the_subspace(decay):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(600, 250)) / np.arange(1, 251) ** decay
    matrix = data.T @ data / 600
    values, vectors = leading_eigenpairs(lambda x: matrix @ x, 250, 10)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:10], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]


def test_minres_solves_indefinite_systems():
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(30, 30))
    matrix = matrix + matrix.T
    right = rng.normal(size=(30, 4))
    assert np.allclose(matrix @ minres(lambda x: matrix @ x, right, 90, 1e-12), right, atol=1e-8)
