"""Kernel approximations against NumPy on small vector sets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tidewater.operators import kernels as KR
from tidewater.operators.neighbours import similar_pairs
from tidewater.plans import vectors


def _vectors(spark, n=200, d=10, seed=0):
    x = np.random.default_rng(seed).normal(size=(n, d))
    df = spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in enumerate(x)],
                               "vec_id long, features array<double>")
    return x, df


def _exact(x, sigma):
    return KR.gaussian(KR.sq_distances(x, x), sigma)


def test_exact_kernel_properties():
    x = np.random.default_rng(1).normal(size=(50, 8))
    k = _exact(x, 2.0)
    assert np.allclose(np.diag(k), 1.0) and np.allclose(k, k.T)
    assert np.linalg.eigvalsh(k).min() >= -1e-8
    assert k[0, 1] == pytest.approx(np.exp(-np.sum((x[0] - x[1]) ** 2) / 8.0), abs=1e-8)


def test_feature_errors_and_block_pairs(spark):
    x, df = _vectors(spark)
    k = _exact(x, 3.0)
    maps = {}
    for name, sampler in (("rff", KR.rff_weights), ("orf", KR.orf_weights)):
        omega, b = sampler(10, 2000, 3.0, 7)
        maps[name] = KR.fourier_mapper(omega, b)
    marks = KR.landmark_matrix(KR.select_landmarks(df, 100, "stride"))
    maps["nystrom"] = KR.nystrom_mapper(marks, 3.0)
    got = dict(KR.approximation_errors(df, 3.0, maps, slice_rows=64).collect())
    for name, bound in (("rff", 0.10), ("orf", 0.10), ("nystrom", 0.15)):
        z = maps[name](x)
        direct = np.linalg.norm(k - z @ z.T) / np.linalg.norm(k)
        assert got[name] == pytest.approx(direct, rel=1e-6)
        assert got[name] < bound


def test_error_laws(spark):
    x, df = _vectors(spark, n=40)
    sigma = 3.0
    zero = {"zero": KR.fourier_mapper(np.zeros((3, 10)), np.full(3, np.pi / 2))}
    got = dict(KR.approximation_errors(df, sigma, zero, slice_rows=16).collect())
    assert got["zero"] == pytest.approx(1.0, abs=1e-9)


def test_small_errors_keep_their_digits(spark):
    """Features that nearly give back the kernel, where sums of squares cancel out."""
    x, df = _vectors(spark, n=60)
    maps = {"all": KR.nystrom_mapper(x, 3.0), "scaled": lambda v: KR.nystrom_mapper(x, 3.0)(v) * (1 + 1e-5)}
    got = dict(KR.approximation_errors(df, 3.0, maps, slice_rows=16).collect())
    assert 0.0 <= got["all"] < 1e-8
    assert got["scaled"] == pytest.approx(2e-5, rel=1e-4)


def test_landmarks_and_ridge(spark):
    x, df = _vectors(spark, n=150)
    marks = KR.select_landmarks(df, 10, "stride").collect()
    assert [r["vec_id"] for r in sorted(marks, key=lambda r: r["landmark"])] == \
        [int(i * 149 // 9) for i in range(10)]
    assert len(KR.select_landmarks(df, 500, "stride").collect()) == 150
    rnd = KR.select_landmarks(df, 20, "random", seed=3).collect()
    assert len({r["vec_id"] for r in rnd}) == 20
    with pytest.raises(ValueError):
        KR.select_landmarks(df, 5, "kmeans")
    y = np.sin(x @ np.linspace(-1, 1, 10))
    data = spark.createDataFrame([(int(i), [float(v) for v in row], float(t)) for i, (row, t) in enumerate(zip(x, y))],
                                 "vec_id long, features array<double>, target double")
    omega, b = KR.rff_weights(10, 300, 3.0, 1)
    z = KR.fourier_features(data, omega, b, extra=["target"])
    gram, rhs, n = KR.normal_equations(z, "target")
    zz = KR.fourier_map(x, omega, b)
    assert n == 150 and np.allclose(gram, zz.T @ zz) and np.allclose(rhs, zz.T @ y)
    w = KR.ridge_solve(gram, rhs, 1e-6)
    assert np.linalg.norm(zz.T @ zz @ w + 1e-6 * w - zz.T @ y) / np.linalg.norm(zz.T @ y) < 0.01


def test_gram_density_and_median(spark):
    x, df = _vectors(spark, n=120)
    pairs = {(r["i"], r["j"]): r["k"] for r in similar_pairs(df, 3.0, 0.2, block_rows=32).collect()}
    k = _exact(x, 3.0)
    expected = {(i, j) for i in range(120) for j in range(i + 1, 120) if k[i, j] >= 0.2}
    assert set(pairs) == expected
    assert all(pairs[p] == pytest.approx(k[p]) for p in expected)
    omega, b = KR.rff_weights(10, 2000, 3.0, 2)
    dens = dict(KR.kernel_density(KR.fourier_features(df, omega, b)).collect())
    exact = k.mean(1)
    assert np.mean([abs(dens[i] - exact[i]) <= 0.05 for i in range(120)]) >= 0.99
    med = KR.median_bandwidth(df, slice_rows=32).collect()[0]
    d2 = KR.sq_distances(x, x)[np.triu_indices(120, 1)]
    assert med["pairs"] == len(d2)
    assert abs(np.mean(d2 <= 2 * med["sigma"] ** 2) - 0.5) <= 0.02


def test_one_far_out_vector_does_not_move_the_bandwidth(spark):
    x = np.random.default_rng(4).normal(size=(300, 10))
    x[7] *= 10_000
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)],
                               "vec_id bigint, features array<double>")
    d = ((x[:, None] - x[None]) ** 2).sum(-1)[np.triu_indices(300, k=1)]
    got = KR.median_bandwidth(df, slice_rows=64).first()
    assert got.pairs == len(d) and got.sigma == pytest.approx(np.sqrt(np.median(d) / 2), rel=0.01)


def test_bandwidth_of_equal_few_and_no_vectors(spark):
    def bandwidth(vectors):
        rows = [(i, v) for i, v in enumerate(vectors)]
        return tuple(KR.median_bandwidth(spark.createDataFrame(rows, "vec_id bigint, features array<double>")).first())

    assert bandwidth([[1e6, 2.0]] * 5) == (0.0, 10)
    assert bandwidth([[0.0], [2.0], [2.0], [2.0]]) == pytest.approx((np.sqrt((0 + 4) / 2 / 2), 6), rel=1e-3)
    assert bandwidth([[1.0]]) == (None, 0)


def test_density_against_another_table(spark):
    rng = np.random.default_rng(5)
    z = [spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(rng.normal(size=(n, 4)))],
                               "vec_id bigint, z array<double>") for n in (9, 13)]
    x, y = (np.array([r.z for r in df.orderBy("vec_id").collect()]) for df in z)
    got = [r.density for r in KR.kernel_density(z[0], reference=z[1]).orderBy("vec_id").collect()]
    assert got == pytest.approx((x @ y.T).mean(1))


def test_exact_density_and_its_approximations(spark, sf_dir):
    xs, df = _vectors(spark, n=90)
    ys, reference = _vectors(spark, n=70, seed=3)
    got = [r.density for r in KR.exact_density(df, reference, 2.0, slice_rows=16).orderBy("vec_id").collect()]
    assert got == pytest.approx(KR.gaussian(KR.sq_distances(xs, ys), 2.0).mean(1))
    scores = vectors.novelty_score(spark, sf_dir).toPandas()
    for name in ("fourier_density", "nystrom_density"):
        assert ((scores[name] - scores["exact_density"]).abs() <= 0.05).mean() >= 0.99


def test_features_are_mapped_a_few_rows_at_a_time(spark):
    _, df = _vectors(spark, n=1000)
    seen = KR._feature_job(df.coalesce(1), lambda x: np.full((len(x), 1), float(len(x))), "vec_id", "features", [])
    assert max(r.z[0] for r in seen.collect()) <= 256


def test_a_pair_of_blocks_returns_one_result(spark):
    _, df = _vectors(spark, n=300)

    def count(slices):
        return pd.DataFrame({"pairs": [sum(len(a) * (len(a) - 1) // 2 if same else len(a) * len(b) for a, b, same in slices)]})

    found = [r.pairs for r in KR.block_pairs(df, 8, count, "pairs bigint").collect()]
    blocks = KR._block_count(300, 8, spark.sparkContext.defaultParallelism)
    assert sum(found) == 300 * 299 // 2 and len(found) <= blocks * (blocks + 1) // 2


def test_careful_distances_keep_their_digits():
    x = np.random.default_rng(8).normal(size=(50, 10))
    x[3] *= 1e8
    x[7] = x[9]
    d = KR._careful_sq_distances(x, x)
    assert np.allclose(d, ((x[:, None] - x[None]) ** 2).sum(-1), rtol=1e-6, atol=0)


def test_median_bandwidth_counts_far_pairs_without_their_distances(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 4))
    x[:3] *= 1e9  # too long for single precision
    x[3:40] = x[3]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id bigint, features array<double>")
    whole = KR.median_bandwidth(df, slice_rows=64).first()
    near = KR._middle_distances(df, len(x), 200, "vec_id", "features")
    bins = KR._distance_bins(df, 64, "vec_id", "features", near)
    assert bins.agg({"pairs": "sum"}).first()[0] == 900 * 899 // 2
    assert bins.count() < KR._distance_bins(df, 64, "vec_id", "features").count()
    assert tuple(KR.median_bandwidth(df, slice_rows=64, sample_rows=200).first()) == pytest.approx(tuple(whole))
    monkeypatch.setattr(KR, "_middle_distances", lambda *_: (1e-3, 2e-3))  # the median is elsewhere
    assert tuple(KR.median_bandwidth(df, slice_rows=64).first()) == pytest.approx(tuple(whole))
