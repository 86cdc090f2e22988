"""Kernel jobs over the regression vectors ``(vec_id, features, target)``.

Rows whose feature vector is not 10 values long (or holds a NULL) are set
aside in a quarantine folder below the shared folder; jobs that need a
target also set aside rows without one.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import kernels as KR
from ..operators.common import attach_row, store
from ..operators.neighbours import similar_pairs
from ..operators.ordering import with_row_index
from ..operators.ridge import fit_exact_ridge, predict_exact_ridge
from ..session import work_path
from ..tables import load

DIM = 10
SIGMA = 3.0
LANDMARKS = 100
RIDGE_LAMBDA = 1e-3
SEED = 42


def usable_vectors(spark: SparkSession, data_dir: str, need_target: bool = False) -> DataFrame:
    """Valid vectors; the rest are written to a quarantine folder."""
    vectors = load(spark, data_dir, "vectors")
    valid, bad = KR.split_valid(vectors, "features", DIM, "target" if need_target else None)
    bad.write.parquet(work_path(spark, "vectors-quarantine"))
    return valid


def _split_holdout(valid: DataFrame, share: float = 0.8) -> tuple[DataFrame, DataFrame, int, int]:
    n = valid.count()
    cut = math.floor(share * n)
    indexed = with_row_index(valid, [F.col("vec_id")], out="__idx")
    return (indexed.where(F.col("__idx") < cut).drop("__idx"),
            indexed.where(F.col("__idx") >= cut).drop("__idx"), cut, n - cut)


def rbf_similarity(spark: SparkSession, data_dir: str, sigma: float = SIGMA) -> DataFrame:
    """Gaussian kernel between each vector and the vector with the smallest id."""
    return KR.rbf_similarity(usable_vectors(spark, data_dir), sigma)


RBF_SIMILARITY_SQL = """
WITH v AS (SELECT * FROM vectors WHERE len(features) = 10 AND list_count(features) = 10),
r AS (SELECT features AS y FROM v ORDER BY vec_id LIMIT 1)
SELECT vec_id, exp(-list_sum(list_transform(list_zip(features, y), lambda p: (p[1] - p[2]) ** 2)) / 18.0) AS k
FROM v, r
"""


def rbf_gram(spark: SparkSession, data_dir: str, sigma: float = 1.0, threshold: float = 0.5) -> DataFrame:
    """Every vector pair with Gaussian kernel at or above ``threshold``."""
    return similar_pairs(usable_vectors(spark, data_dir), sigma, threshold)


def rbf_gram_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same at the bandwidth of the other jobs, where many pairs are similar."""
    return rbf_gram(spark, data_dir, SIGMA)


def kernel_matches(spark: SparkSession, data_dir: str, sigma: float = SIGMA, threshold: float = 0.8,
                   n_features: int = 2000) -> DataFrame:
    """The reference vectors most like each of the last fifth of the vectors.

    Each match has its exact kernel entry and what Fourier and Nystrom features make of it.
    """
    reference, new, _, _ = _split_holdout(usable_vectors(spark, data_dir))
    omega, b = KR.rff_weights(DIM, n_features, sigma, SEED)
    marks = KR.landmark_matrix(KR.select_landmarks(reference, LANDMARKS, "stride")).reshape(-1, DIM)
    maps = {"k_fourier": KR.fourier_mapper(omega, b), "k_nystrom": KR.nystrom_mapper(marks, sigma)}
    matches = similar_pairs(new, sigma, threshold, reference, maps)
    return matches.withColumnsRenamed({"i": "vec_id", "j": "reference_id"})


def median_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bandwidth ``sqrt(median pairwise squared distance / 2)`` and the pair count."""
    return KR.median_bandwidth(usable_vectors(spark, data_dir))


def rff_features(spark: SparkSession, data_dir: str, n_features: int = 2000, sigma: float = SIGMA,
                 seed: int = SEED) -> DataFrame:
    """Random Fourier features (D = 2000) per vector."""
    omega, b = KR.rff_weights(DIM, n_features, sigma, seed)
    return KR.fourier_features(usable_vectors(spark, data_dir), omega, b)


def orf_features(spark: SparkSession, data_dir: str, n_features: int = 2000, sigma: float = SIGMA,
                 seed: int = SEED) -> DataFrame:
    """Orthogonal random features (D = 2000) per vector."""
    omega, b = KR.orf_weights(DIM, n_features, sigma, seed)
    return KR.fourier_features(usable_vectors(spark, data_dir), omega, b)


def rff_kernel(spark: SparkSession, data_dir: str, n_features: int = 2000, sigma: float = SIGMA,
               seed: int = SEED) -> DataFrame:
    """Kernel density of each vector against all vectors through shared Fourier features."""
    omega, b = KR.rff_weights(DIM, n_features, sigma, seed)
    return KR.kernel_density(KR.fourier_features(usable_vectors(spark, data_dir), omega, b))


def select_landmarks(spark: SparkSession, data_dir: str, m: int = LANDMARKS, strategy: str = "stride") -> DataFrame:
    """``m`` landmark vectors by even stride over the id order (or at random)."""
    return KR.select_landmarks(usable_vectors(spark, data_dir), m, strategy, seed=SEED)


def _nystrom(valid: DataFrame, landmarks_from: DataFrame, sigma: float, m: int,
             extra: list[str] | None = None) -> DataFrame:
    marks = KR.landmark_matrix(KR.select_landmarks(landmarks_from, m, "stride"))
    return KR.nystrom_features(valid, marks, sigma, extra=extra)


def nystrom_features(spark: SparkSession, data_dir: str, m: int = LANDMARKS, sigma: float = SIGMA) -> DataFrame:
    """Nystrom features (m = 100 stride landmarks) per vector."""
    valid = usable_vectors(spark, data_dir)
    return _nystrom(valid, valid, sigma, m)


def nystrom_kernel(spark: SparkSession, data_dir: str, m: int = LANDMARKS, sigma: float = SIGMA) -> DataFrame:
    """Kernel density of each vector against all vectors through Nystrom features."""
    valid = usable_vectors(spark, data_dir)
    return KR.kernel_density(_nystrom(valid, valid, sigma, m))


def novelty_score(spark: SparkSession, data_dir: str, n_features: int = 2000, sigma: float = SIGMA) -> DataFrame:
    """How close each of the last fifth of the vectors is to the rest: exactly, and by both feature maps.

    Low densities mark vectors unlike the reference set.
    """
    reference, new, _, _ = _split_holdout(usable_vectors(spark, data_dir))
    omega, b = KR.rff_weights(DIM, n_features, sigma, SEED)
    fourier = KR.kernel_density(KR.fourier_features(new, omega, b), reference=KR.fourier_features(reference, omega, b))
    nystrom = KR.kernel_density(_nystrom(new, reference, sigma, LANDMARKS),
                                reference=_nystrom(reference, reference, sigma, LANDMARKS))
    named = [density.withColumnRenamed("density", f"{name}_density") for name, density in (
        ("exact", KR.exact_density(new, reference, sigma)), ("fourier", fourier), ("nystrom", nystrom))]
    return named[0].join(named[1], "vec_id").join(named[2], "vec_id")


def _fit_nystrom(spark: SparkSession, train: DataFrame, landmarks_from: DataFrame, m: int, sigma: float,
                 lam: float) -> tuple[np.ndarray, np.ndarray]:
    marks = KR.landmark_matrix(KR.select_landmarks(landmarks_from, m, "stride"))
    z = KR.nystrom_features(train, marks, sigma, extra=["target"])
    gram, rhs, _ = KR.normal_equations(z, "target")
    return marks, KR.ridge_solve(gram, rhs, lam)


def kernel_ridge_fit(spark: SparkSession, data_dir: str, m: int = LANDMARKS, sigma: float = SIGMA,
                     lam: float = RIDGE_LAMBDA) -> DataFrame:
    """Ridge weights of target on Nystrom features (no intercept); the weights are stored."""
    train = usable_vectors(spark, data_dir, need_target=True)
    _, w = _fit_nystrom(spark, train, usable_vectors(spark, data_dir), m, sigma, lam)
    return store(KR.weights_frame(spark, w), work_path(spark, "ridge-weights"))


def kernel_ridge_predict(spark: SparkSession, data_dir: str, m: int = LANDMARKS, sigma: float = SIGMA,
                         lam: float = RIDGE_LAMBDA) -> DataFrame:
    """Prediction ``z . w`` for every valid vector from the fitted ridge weights."""
    valid = usable_vectors(spark, data_dir)
    train = usable_vectors(spark, data_dir, need_target=True)
    marks, w = _fit_nystrom(spark, train, valid, m, sigma, lam)
    return KR.predict(KR.nystrom_features(valid, marks, sigma), w)


def holdout_mse(spark: SparkSession, data_dir: str, m: int = LANDMARKS, sigma: float = SIGMA,
                lam: float = RIDGE_LAMBDA) -> DataFrame:
    """Hold-out MSE of Nystrom ridge trained on the first 80% of usable rows by id."""
    usable = usable_vectors(spark, data_dir, need_target=True)
    train, test, n_train, n_test = _split_holdout(usable)
    marks, w = _fit_nystrom(spark, train, train, m, sigma, lam)
    pred = KR.predict(KR.nystrom_features(test, marks, sigma, extra=["target"]), w, extra=["target"])
    err = pred.agg(F.avg((F.col("target") - F.col("prediction")) ** 2).alias("mse"))
    return err.select(F.lit(n_train).cast("bigint").alias("train_rows"),
                      F.lit(n_test).cast("bigint").alias("test_rows"), "mse")


def exact_kernel_regression(spark: SparkSession, data_dir: str, sigma: float = 1.0, lam: float = 0.01) -> DataFrame:
    """Predictions for the last fifth of the usable rows by ridge regression with the exact kernel on the rest.

    The weight of every training row is stored with its id.
    """
    train, test, _, _ = _split_holdout(usable_vectors(spark, data_dir, need_target=True))
    model = fit_exact_ridge(train, "target", sigma, lam)
    predicted = test.select("vec_id", "target").join(predict_exact_ridge(model, test, sigma), "vec_id")
    predicted = store(predicted, work_path(spark, "ridge-predictions"))
    return attach_row(predicted, predicted.agg(F.avg((F.col("target") - F.col("prediction")) ** 2).alias("mse")))


def kernel_ridge_selection(spark: SparkSession, data_dir: str, sigmas=(1.0, 3.0, 10.0), lams=(0.001, 0.01, 0.1, 1.0),
                           m: int = LANDMARKS) -> DataFrame:
    """Errors of Nystrom ridge for each bandwidth and regularisation on held-back training rows, and the best one's test error.

    One pass over the fitting rows serves all regularisations of a bandwidth.
    The chosen model's weights, landmarks and parameters are stored.
    """
    train, test, _, _ = _split_holdout(usable_vectors(spark, data_dir, need_target=True))
    fitting, validation, _, _ = _split_holdout(train)

    def models(rows: DataFrame, sigma: float, lams) -> tuple[np.ndarray, dict[float, np.ndarray]]:
        marks = KR.landmark_matrix(KR.select_landmarks(rows, m, "stride"))
        gram, rhs, _ = KR.normal_equations(KR.nystrom_features(rows, marks, sigma, extra=["target"]), "target")
        return marks, {lam: KR.ridge_solve(gram, rhs, lam) for lam in lams}

    def error(rows: DataFrame, marks: np.ndarray, sigma: float, weights: dict[float, np.ndarray]) -> list[float | None]:
        z = KR.nystrom_features(rows, marks, sigma, extra=["target"])
        many = KR.predict(z, np.stack(list(weights.values()), axis=1), extra=["target"])
        squares = [F.avg((F.col("target") - F.get("prediction", F.lit(i))) ** 2) for i in range(len(weights))]
        return list(many.agg(*squares).first())

    found = [(sigma, lam, mse) for sigma in sigmas for fitted in [models(fitting, sigma, lams)]
             for lam, mse in zip(lams, error(validation, fitted[0], sigma, fitted[1]))]
    sigma, lam, _ = min(found, key=lambda x: (x[2] is None, x[2], x[0], x[1]))
    marks, weights = models(train, sigma, [lam])
    root = work_path(spark, "chosen-ridge")
    chosen = KR.weights_frame(spark, weights[lam]).withColumns({"sigma": F.lit(sigma), "lambda": F.lit(lam)})
    chosen.write.parquet(f"{root}/weights")
    spark.createDataFrame(list(enumerate(marks.tolist())), "landmark int, features array<double>").write.parquet(f"{root}/landmarks")
    test_mse = error(test, marks, sigma, weights)[0]
    rows = [(s, x, mse, (s, x) == (sigma, lam), test_mse if (s, x) == (sigma, lam) else None) for s, x, mse in found]
    return spark.createDataFrame(rows, "sigma double, lambda double, validation_mse double, chosen boolean, test_mse double")


def kernel_error(spark: SparkSession, data_dir: str, m: int = LANDMARKS, sigma: float = SIGMA) -> DataFrame:
    """Relative Frobenius error of the Nystrom approximation over all vector pairs."""
    valid = usable_vectors(spark, data_dir)
    marks = KR.landmark_matrix(KR.select_landmarks(valid, m, "stride"))
    maps = {"nystrom": KR.nystrom_mapper(marks, sigma)}
    return KR.approximation_errors(valid, sigma, maps).select("error")


def kernel_accuracy_report(spark: SparkSession, data_dir: str, budgets=(50, 100, 200), seeds=(1, 2, 3, 4, 5),
                           sigma: float = SIGMA) -> DataFrame:
    """Approximation error per method and feature budget: mean and spread over seeds.

    Every method, budget and seed is scored in the same single pass over the
    block pairs.  Nystrom landmarks are drawn at random per seed.
    """
    valid = usable_vectors(spark, data_dir)
    maps = {}
    for budget in budgets:
        for seed in seeds:
            for method, sampler in (("fourier", KR.rff_weights), ("orthogonal", KR.orf_weights)):
                omega, b = sampler(DIM, budget, sigma, seed)
                maps[f"{method}|{budget}|{seed}"] = KR.fourier_mapper(omega, b)
            marks = KR.landmark_matrix(KR.select_landmarks(valid, budget, "random", seed=seed))
            maps[f"nystrom|{budget}|{seed}"] = KR.nystrom_mapper(marks, sigma)
    errors = KR.approximation_errors(valid, sigma, maps)
    parts = F.split("name", r"\|")
    return (errors.select(parts[0].alias("method"), parts[1].cast("int").alias("budget"), "error")
                  .groupBy("method", "budget")
                  .agg(F.count("error").alias("seeds"), F.avg("error").alias("mean_error"),
                       F.stddev_samp("error").alias("std_error"))
                  .orderBy("method", "budget"))


def kernel_ridge_rff_holdout(spark: SparkSession, data_dir: str, n_features: int = 1000, sigma: float = SIGMA,
                             lam: float = RIDGE_LAMBDA, seed: int = SEED) -> DataFrame:
    """Validate, map to random Fourier features, fit ridge on the first 80%, predict and score the rest.

    Stores the weights with their feature seed, and the test predictions.
    """
    usable = usable_vectors(spark, data_dir, need_target=True)
    train, test, n_train, n_test = _split_holdout(usable)
    omega, b = KR.rff_weights(DIM, n_features, sigma, seed)
    gram, rhs, _ = KR.normal_equations(KR.fourier_features(train, omega, b, extra=["target"]), "target")
    w = KR.ridge_solve(gram, rhs, lam)
    root = work_path(spark, "rff-ridge")
    KR.weights_frame(spark, w).withColumn("seed", F.lit(seed)).withColumn("sigma", F.lit(sigma)) \
        .write.parquet(f"{root}/weights")
    pred = store(KR.predict(KR.fourier_features(test, omega, b, extra=["target"]), w, extra=["target"]),
                 f"{root}/test_predictions")
    stats = pred.agg(F.avg((F.col("target") - F.col("prediction")) ** 2).alias("mse"),
                     F.avg("target").alias("__m"), F.avg(F.col("target") * F.col("target")).alias("__m2"))
    ym = train.agg(F.avg("target").alias("__ym")).collect()[0]["__ym"]
    ym = 0.0 if ym is None else float(ym)
    base = F.col("__m2") - F.lit(2.0 * ym) * F.col("__m") + F.lit(ym * ym)
    return stats.select(F.lit(n_train).cast("bigint").alias("train_rows"),
                        F.lit(n_test).cast("bigint").alias("test_rows"), "mse",
                        base.alias("baseline_mse"))


RBF_GRAM_SQL = """
WITH v AS (SELECT * FROM vectors WHERE len(features) = 10 AND list_count(features) = 10),
p AS (SELECT a.vec_id AS i, b.vec_id AS j,
             greatest(list_sum(list_transform(list_zip(a.features, b.features), lambda q: (q[1] - q[2]) ** 2)), 0.0) AS d2
      FROM v a JOIN v b ON a.vec_id < b.vec_id)
SELECT i, j, exp(-d2 / 2.0) AS k FROM p WHERE exp(-d2 / 2.0) >= 0.5
"""
