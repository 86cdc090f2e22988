"""Kernel entries above a threshold and regression with the exact kernel, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from tidewater.operators import kernels as KR
from tidewater.operators import neighbours
from tidewater.operators.neighbours import similar_pairs
from tidewater.plans import vectors


def frame(spark, x, first_id=0, target=None):
    rows = [(first_id + i, row.tolist(), float(t)) for i, (row, t) in enumerate(zip(x, target if target is not None else x[:, 0]))]
    return spark.createDataFrame(rows, "vec_id bigint, features array<double>, target double").repartition(3)


def plain_kernel(x, y, sigma):
    return np.exp(-((x[:, None] - y[None]) ** 2).sum(-1) / (2 * sigma * sigma))


def clustered(seed, groups, size, dim=4):
    rng = np.random.default_rng(seed)
    return np.concatenate([rng.normal(size=dim) * 8 + rng.normal(size=(size, dim)) for _ in range(groups)])


def pairs_of(df):
    return {(r.i, r.j): r.k for r in df.collect()}


@pytest.mark.parametrize("block_rows", [16, 2048])
def test_pairs_within_a_table_and_with_another(spark, block_rows):
    x, y = clustered(1, 8, 20), clustered(1, 8, 15)[::2]
    x[5] = x[9]
    k = plain_kernel(x, x, 1.5)
    expected = {(i, j): k[i, j] for i in range(len(x)) for j in range(i + 1, len(x)) if k[i, j] >= 0.4}
    got = pairs_of(similar_pairs(frame(spark, x), 1.5, 0.4, block_rows=block_rows))
    assert got == pytest.approx(expected) and got[5, 9] == pytest.approx(1)

    k = plain_kernel(x, y, 1.5)
    expected = {(i, 1000 + j): k[i, j] for i in range(len(x)) for j in range(len(y)) if k[i, j] >= 0.4}
    assert pairs_of(similar_pairs(frame(spark, x), 1.5, 0.4, frame(spark, y, 1000), block_rows=block_rows)) == pytest.approx(expected)


def test_a_common_shift_changes_no_pair(spark):
    x = np.round(np.random.default_rng(2).normal(size=(300, 10)), 3)
    near = pairs_of(similar_pairs(frame(spark, x), 3.0, 0.5))
    far = pairs_of(similar_pairs(frame(spark, x + 1e6), 3.0, 0.5))
    assert near.keys() == far.keys() and near == pytest.approx(far, abs=1e-7)
    assert np.allclose(KR.sq_distances(x + 1e6, x + 1e6), KR.sq_distances(x, x), atol=1e-6)


def test_far_groups_never_meet(spark, monkeypatch):
    """Rows sent to a second cell are few, where all pairs of blocks would send each row to every block."""
    sent = []
    monkeypatch.setattr(neighbours, "pair_blocks", lambda seats, *a: sent.append(seats) or blocks(seats, *a))
    x = clustered(3, 12, 30)
    assert similar_pairs(frame(spark, x), 1.0, 0.5).count() > 0
    assert sent[0].where("visitor").count() < len(x)


def test_cells_that_all_meet_become_one(spark, monkeypatch):
    """At a wide bandwidth no vector is copied from cell to cell."""
    sent = []
    monkeypatch.setattr(neighbours, "pair_blocks", lambda seats, *a: sent.append(seats) or blocks(seats, *a))
    x = np.random.default_rng(6).normal(size=(400, 10))
    k = plain_kernel(x, x, 3.0)
    assert similar_pairs(frame(spark, x), 3.0, 0.5).count() == np.count_nonzero(np.triu(k >= 0.5, 1))
    assert sent[0].where("visitor").count() == 0


blocks = neighbours.pair_blocks


def test_few_or_no_vectors(spark):
    one = np.ones((1, 3))
    assert similar_pairs(frame(spark, one), 1.0, 0.5).collect() == []
    assert similar_pairs(frame(spark, one[:0]), 1.0, 0.5).collect() == []
    assert pairs_of(similar_pairs(frame(spark, one), 1.0, 0.5, frame(spark, one, 7))) == {(0, 7): 1.0}


def usable(spark, data_dir):
    rows = vectors.usable_vectors(spark, data_dir, need_target=True).toPandas().sort_values("vec_id")
    return rows.vec_id.to_numpy(), np.stack(rows.features), rows.target.to_numpy()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_exact_regression_job(spark, data_root, which):
    ids, x, y = usable(spark, f"{data_root}/{which}")
    n = len(x) * 4 // 5
    alpha = np.linalg.solve(plain_kernel(x[:n], x[:n], 1.0) + 0.01 * np.eye(n), y[:n])
    expected = plain_kernel(x[n:], x[:n], 1.0) @ alpha
    got = vectors.exact_kernel_regression(spark, f"{data_root}/{which}").toPandas().sort_values("vec_id")
    assert got.vec_id.tolist() == ids[n:].tolist()
    assert np.allclose(got.prediction, expected, atol=1e-6) and np.allclose(got.mse, ((y[n:] - expected) ** 2).mean())


def test_nystrom_ridge_jobs(spark, sf_dir):
    ids, x, y = usable(spark, sf_dir)

    def fitted(x, y, marks):
        marks = marks[[i * (len(marks) - 1) // 99 for i in range(100)]]
        z = KR.nystrom_mapper(marks, 3.0)
        return z, np.linalg.solve(z(x).T @ z(x) + 1e-3 * np.eye(100), z(x).T @ y)

    every = vectors.usable_vectors(spark, sf_dir).toPandas().sort_values("vec_id")
    z, w = fitted(x, y, np.stack(every.features))
    got = vectors.kernel_ridge_predict(spark, sf_dir).toPandas().sort_values("vec_id")
    assert got.vec_id.tolist() == every.vec_id.tolist()
    assert np.allclose(got.prediction, z(np.stack(every.features)) @ w, atol=1e-4)
    n = len(x) * 4 // 5
    z, w = fitted(x[:n], y[:n], x[:n])
    row = vectors.holdout_mse(spark, sf_dir).first()
    assert (row.train_rows, row.test_rows) == (n, len(x) - n)
    assert row.mse == pytest.approx(((z(x[n:]) @ w - y[n:]) ** 2).mean(), rel=1e-3)


def test_matches_with_their_approximations(spark, sf_dir):
    rows = vectors.usable_vectors(spark, sf_dir).toPandas().sort_values("vec_id")
    ids, x = rows.vec_id.to_numpy(), np.stack(rows.features)
    n = len(x) * 4 // 5
    k = plain_kernel(x[n:], x[:n], 3.0)
    got = vectors.kernel_matches(spark, sf_dir).toPandas()
    assert {(r.vec_id, r.reference_id) for r in got.itertuples()} == {(ids[n + i], ids[j]) for i, j in zip(*np.nonzero(k >= 0.8))}
    assert ((got.k_fourier - got.k).abs() <= 0.1).mean() >= 0.99
    z = KR.nystrom_mapper(x[[i * (n - 1) // 99 for i in range(100)]], 3.0)
    place = {v: i for i, v in enumerate(ids)}
    a, b = (z(x[[place[v] for v in got[c]]]) for c in ("vec_id", "reference_id"))
    assert np.allclose(got.k_nystrom, (a * b).sum(1), atol=1e-9)


def test_selection_tries_every_candidate_and_tests_the_best(spark, sf_dir):
    ids, x, y = usable(spark, sf_dir)
    t = len(x) * 4 // 5
    f = t * 4 // 5

    def mse(n, rows, sigma, lam):
        m = min(100, n)
        z = KR.nystrom_mapper(x[[i * (n - 1) // (m - 1) for i in range(m)]], sigma)
        w = np.linalg.solve(z(x[:n]).T @ z(x[:n]) + lam * np.eye(m), z(x[:n]).T @ y[:n])
        return ((y[rows] - z(x[rows]) @ w) ** 2).mean()

    got = vectors.kernel_ridge_selection(spark, sf_dir).toPandas()
    assert len(got) == 12 and got.chosen.sum() == 1
    expected = [mse(f, slice(f, t), r.sigma, r["lambda"]) for _, r in got.iterrows()]
    assert np.allclose(got.validation_mse, expected, rtol=1e-3)
    best = got[got.chosen].iloc[0]
    assert best.validation_mse == got.validation_mse.min()
    assert best.test_mse == pytest.approx(mse(t, slice(t, None), best.sigma, best["lambda"]), rel=1e-3)
    assert got[~got.chosen].test_mse.isna().all()


def test_fourier_ridge_job(spark, sf_dir):
    ids, x, y = usable(spark, sf_dir)
    n = len(x) * 4 // 5
    omega, b = KR.rff_weights(10, 1000, 3.0, 42)
    z = KR.fourier_map(x, omega, b)
    w = np.linalg.solve(z[:n].T @ z[:n] + 1e-3 * np.eye(1000), z[:n].T @ y[:n])
    row = vectors.kernel_ridge_rff_holdout(spark, sf_dir).first()
    assert row.mse == pytest.approx(((z[n:] @ w - y[n:]) ** 2).mean(), rel=1e-4)
    assert row.baseline_mse == pytest.approx(((y[n:] - y[:n].mean()) ** 2).mean())


def test_accuracy_report_has_every_method_and_budget(spark, sf_dir):
    rows = {(r.method, r.budget): r for r in vectors.kernel_accuracy_report(spark, sf_dir, budgets=(20, 80), seeds=(1, 2)).collect()}
    x = np.stack(vectors.usable_vectors(spark, sf_dir).toPandas().features)
    k = plain_kernel(x, x, 3.0)
    for method, sampler in (("fourier", KR.rff_weights), ("orthogonal", KR.orf_weights)):
        errors = []
        for seed in (1, 2):
            z = KR.fourier_map(x, *sampler(10, 20, 3.0, seed))
            errors.append(np.linalg.norm(k - z @ z.T) / np.linalg.norm(k))
        assert (rows[method, 20].mean_error, rows[method, 20].std_error) == pytest.approx((np.mean(errors), np.std(errors, ddof=1)))
    assert len(rows) == 6 and rows["nystrom", 80].mean_error < rows["nystrom", 20].mean_error
