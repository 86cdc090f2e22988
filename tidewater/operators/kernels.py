"""Gaussian-kernel approximation and kernel ridge regression over vector columns.

Vectors stay distributed as ``(vec_id, features array<double>)``.  Only
parameters whose size is set by the caller reach the driver: random Fourier
weights (D x d), landmark matrices (m x m) and normal equations (D x D or
m x m).  Feature maps run in Arrow-batched pandas tasks.  Exact quantities over
all pairs (sums, Frobenius errors, distance histograms) run over *block pairs*:
rows are hashed into blocks, each block is sent to the groups of its block
pairs, and each group reduces its pair inside one task, slice by slice, never
emitting one row per vector pair.  ``neighbours`` finds the pairs above a
threshold, and ``ridge`` fits regressions with the exact kernel.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalar import valid_vector, vec_sq_dist
from ..shipping import ship_by_value
from .common import attach_row
from .ordering import with_row_index

ship_by_value(__name__)

EIGEN_FLOOR = 1e-10
_SLICES = 16  # slices in a full block
_FEATURE_ROWS = 256  # vectors mapped to features at a time, which are far longer
_TILE = 64  # rows compared with a slice at a time, so that their distances stay in the processor's cache
_STRIP = 4 * _TILE  # rows whose kernel is multiplied with features at once
_CANCELLED = 1e-6  # share of its terms below which a difference of sums has lost too many digits
# Squared distances are counted by their leading bits, in bins up to 0.1% wide; those in the first bin count as 0.
_BIN_SHIFT = 42
_FIRST_BIN = int(np.float64(1e-13).view(np.int64)) >> _BIN_SHIFT
_LAST_BIN = (int(np.float64(np.nan).view(np.int64)) >> _BIN_SHIFT) - _FIRST_BIN
_MIDDLE = 0.04  # share of the pairs on each side of the expected median that are put into bins
_EDGE = 2e-3  # relative width of the outermost bins of that range, which may be incomplete


# ------------------------------------------------------------------ validation

def split_valid(df: DataFrame, features: str = "features", dim: int = 10,
                target: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: rows with a ``dim``-long vector without NULL elements
    (and a ``target`` that is neither null nor NaN, if given), and the rest."""
    ok = valid_vector(features, dim)
    if target is not None:
        ok = ok & F.col(target).isNotNull() & ~F.isnan(target)
    ok = F.coalesce(ok, F.lit(False))
    return df.where(ok), df.where(~ok)


def _matrix(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.empty((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()])


def gaussian(sq: np.ndarray, sigma: float) -> np.ndarray:
    return np.exp(-np.maximum(sq, 0.0) / (2.0 * sigma * sigma))


def sq_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Pairwise squared distances, clamped at 0.

    Measured from the middle of ``b``, so vectors far from the origin lose no digits.
    """
    if len(b) == 0:
        return np.zeros((len(a), 0))
    centre = b.mean(0)
    a, b = a - centre, b - centre
    d = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * a @ b.T
    return np.maximum(d, 0.0)


# ------------------------------------------------------------------ similarity

def rbf_similarity(valid: DataFrame, sigma: float, id_col: str = "vec_id",
                   features: str = "features") -> DataFrame:
    """Kernel between each vector and the vector of the smallest id, as a JVM expression."""
    reference = valid.orderBy(id_col).limit(1).select(F.col(features).alias("__ref"))
    k = F.exp(-vec_sq_dist(features, "__ref") / F.lit(2.0 * sigma * sigma))
    return attach_row(valid.select(id_col, features), reference).select(id_col, k.alias("k"))


# ------------------------------------------------------------------ block pairs

def _block_count(rows: int, slice_rows: int, tasks: int) -> int:
    """Few large blocks, since each row is copied once per block, but enough pairs of them to fill all tasks evenly."""
    return max(1, math.ceil(rows / (_SLICES * slice_rows)),
               min(math.ceil(rows / slice_rows), math.ceil(math.sqrt(32 * tasks))))


def block_pairs(df: DataFrame, slice_rows: int, fn: Callable[[Iterator[tuple[np.ndarray, np.ndarray, bool]]], pd.DataFrame],
                schema: str, id_col: str = "vec_id", features: str = "features") -> DataFrame:
    """Apply ``fn`` to the vectors of every unordered pair of row slices: ``(slice_a, slice_b, same_slice)``.

    Rows are hashed on ``id_col`` into blocks, and each pair of blocks is one
    group.  ``fn`` goes through its pairs of slices of ``slice_rows`` rows one
    after the other and returns one result for all of them.  Each unordered pair
    of slices comes once, including each slice with itself.
    """
    blocks = _block_count(df.count(), slice_rows, df.sparkSession.sparkContext.defaultParallelism)
    tagged = df.select(features, F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).cast("int").alias("__blk"))
    keyed = (tagged.withColumn("__other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
                   .withColumn("__pa", F.least("__blk", "__other"))
                   .withColumn("__pb", F.greatest("__blk", "__other"))
                   .drop("__other"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pa, pb = int(pdf["__pa"].iloc[0]), int(pdf["__pb"].iloc[0])
        x, block = _matrix(pdf[features]), pdf["__blk"].to_numpy()
        a, b = x[block == pa], x[block == pb]

        def slices() -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
            for i in range(0, len(a), slice_rows):
                rows = a[i:i + slice_rows]
                for j in range(i if pa == pb else 0, len(b), slice_rows):
                    yield rows, b[j:j + slice_rows], pa == pb and i == j

        return fn(slices())

    return keyed.groupBy("__pa", "__pb").applyInPandas(run, schema)


def _careful_sq_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Pairwise squared distances with all their leading digits: 0 for equal vectors, however long they are.

    Those that a matrix product would blur are taken from the differences.
    """
    centre = b.mean(0)
    near_a, near_b = a - centre, b - centre
    long_a, long_b = (near_a * near_a).sum(1), (near_b * near_b).sum(1)
    # The lengths are two more columns, so one product gives the distances.
    left = np.column_stack([near_a, long_a, np.ones(len(a))])
    out = left @ np.column_stack([-2.0 * near_b, np.ones(len(b)), long_b]).T
    if not out.min(initial=np.inf) >= 1e-8 * (long_a.max(initial=0.0) + long_b.max(initial=0.0)):
        i, j = np.nonzero(~(out >= 1e-8 * (long_a[:, None] + long_b)))
        out[i, j] = ((a[i] - b[j]) ** 2).sum(1)
    return out


def _middle_distances(valid: DataFrame, rows: int, sample_rows: int, id_col: str, features: str) -> tuple[float, float] | None:
    """Squared distances between which the median of all pairs should lie, by those of some vectors; None for few rows."""
    if rows <= 4 * sample_rows:
        return None
    near = F.pmod(F.xxhash64(F.lit(17), id_col), F.lit(1 << 30)) < F.lit(math.ceil(sample_rows / rows * (1 << 30)))
    x = np.array([r[0] for r in valid.where(near).limit(2 * sample_rows).select(features).collect()], dtype=np.float64)
    if len(x) < sample_rows / 2:
        return None
    low, high = np.quantile(sq_distances(x, x)[np.triu_indices(len(x), 1)], [0.5 - _MIDDLE, 0.5 + _MIDDLE])
    return (float(low), float(high)) if 0 < low < high < np.inf else None


def _count_middle(a: np.ndarray, b: np.ndarray, low: float, high: float) -> tuple[int, int, np.ndarray] | None:
    """Pairs nearer than ``low`` and further than ``high``, and the squared distances of the rest.

    In single precision, whose error is far below a bin's width; None for vectors so long that it is not.
    """
    centre = b.mean(0)
    near_a, near_b = a - centre, b - centre
    long_a, long_b = (near_a * near_a).sum(1), (near_b * near_b).sum(1)
    if not long_a.max() + long_b.max() <= 100 * low:
        return None
    left = np.column_stack([near_a, long_a, np.ones(len(a))]).astype(np.float32)
    right = np.column_stack([-2.0 * near_b, np.ones(len(b)), long_b]).astype(np.float32).T
    low, high = np.float32(low), np.float32(high)
    below, found, tile = 0, [], np.empty((_TILE, len(b)), np.float32)
    for i in range(0, len(a), _TILE):
        rows = left[i:i + _TILE]
        d = np.matmul(rows, right, out=tile[:len(rows)]).ravel()
        is_below = d < low
        below += np.count_nonzero(is_below)
        found.append(d[np.flatnonzero(is_below ^ (d <= high))])
    middle = np.concatenate(found).astype(np.float64)
    return below, len(a) * len(b) - below - len(middle), middle


def median_bandwidth(valid: DataFrame, slice_rows: int = 2048, id_col: str = "vec_id",
                     features: str = "features", sample_rows: int = 4096) -> DataFrame:
    """``sigma = sqrt(median(d2) / 2)`` over all pairs ``i < j``, and the pair count.

    Squared distances of all pairs are counted in bins of about equal relative
    width, so a few far-out vectors do not blur the rest.  The median of an even
    number of pairs is the mean of the middle two, each found in its own bin.

    In a large table, about ``sample_rows`` vectors tell where the median should
    be.  Pairs well below or above are then only counted.  If the median of all
    pairs turns out to be elsewhere, every pair is put into its bin.
    """
    near = _middle_distances(valid, valid.count(), sample_rows, id_col, features)
    if near is not None:
        found = _median_of_bins(_distance_bins(valid, slice_rows, id_col, features, near)).first()
        if near[0] * (1 + _EDGE) <= found["lower"] and found["upper"] <= near[1] * (1 - _EDGE):
            sigma = math.sqrt((found["lower"] + found["upper"]) / 4)
            return valid.sparkSession.createDataFrame([(sigma, found["pairs"])], "sigma double, pairs bigint")
    return _median_of_bins(_distance_bins(valid, slice_rows, id_col, features)).select(
        F.sqrt((F.col("lower") + F.col("upper")) / 4).alias("sigma"), "pairs")


def _distance_bins(valid: DataFrame, slice_rows: int, id_col: str, features: str,
                   near: tuple[float, float] | None = None) -> DataFrame:
    """``bin, pairs``: how many pairs have a squared distance in each bin.

    Pairs outside of ``near`` may be counted in the first and the last bin instead.
    """
    def count(slices: Iterator[tuple[np.ndarray, np.ndarray, bool]]) -> pd.DataFrame:
        counts = np.zeros(_LAST_BIN + 1, np.int64)

        def add(d: np.ndarray) -> None:
            found = np.bincount(np.maximum((d.view(np.int64) >> _BIN_SHIFT) - _FIRST_BIN, 0))
            counts[:len(found)] += found

        for a, b, same in slices:
            split = None if same or near is None else _count_middle(a, b, *near)
            if split is not None:
                counts[0] += split[0]
                counts[-1] += split[1]
                add(split[2])
                continue
            for i in range(0, len(a), _TILE):
                d = _careful_sq_distances(a[i:i + _TILE], b[i:] if same else b)
                add(d[np.triu(np.ones(d.shape, bool), 1)] if same else d.ravel())
        bins = np.flatnonzero(counts)
        return pd.DataFrame({"bin": bins, "pairs": counts[bins]})

    return (block_pairs(valid, slice_rows, count, "bin bigint, pairs bigint", id_col, features)
            .groupBy("bin").agg(F.sum("pairs").alias("pairs")))


def _median_of_bins(bins: DataFrame) -> DataFrame:
    """``lower, upper, pairs``: the middle two squared distances and the number of all."""
    # A thousand bins for each power of two at most, whatever the number of pairs.
    cum = bins.select("bin", F.sum("pairs").over(Window.orderBy("bin")).alias("cum"),
                      F.sum("pairs").over(Window.partitionBy()).alias("total"))
    steps, bits = 1 << (52 - _BIN_SHIFT), F.col("bin") + F.lit(_FIRST_BIN)  # the bins of a power of two, and its exponent above them
    middle = F.pow(F.lit(2.0), F.floor(bits / steps) - 1023) * (1 + (bits % steps + 0.5) / steps)
    d2 = F.when(F.col("bin") == 0, 0.0).otherwise(middle)

    def ranked(rank: Column) -> Column:
        return F.min(F.when(F.col("cum") >= rank, d2))

    half = F.col("total") / 2
    return cum.agg(ranked(F.ceil(half)).alias("lower"), ranked(F.floor(half) + 1).alias("upper"),
                   F.coalesce(F.max("total"), F.lit(0)).cast("bigint").alias("pairs"))


# ------------------------------------------------------------ random features

def rff_weights(dim: int, n_features: int, sigma: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Random Fourier weights ``omega ~ N(0, I / sigma^2)`` (D x d) and phases ``b ~ U[0, 2 pi)``."""
    rng = np.random.default_rng(seed)
    omega = rng.normal(0.0, 1.0 / sigma, size=(n_features, dim))
    b = rng.uniform(0.0, 2.0 * np.pi, size=n_features)
    return omega, b


def orf_weights(dim: int, n_features: int, sigma: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthogonal random features: ``ceil(D / d)`` QR-orthogonal d x d blocks whose rows are
    scaled by chi(d) norms, stacked, cut to D rows and divided by sigma."""
    rng = np.random.default_rng(seed)
    blocks = []
    for _ in range(math.ceil(n_features / dim)):
        q, r = np.linalg.qr(rng.normal(size=(dim, dim)))
        q = q * np.sign(np.diag(r))[None, :]
        norms = np.sqrt(rng.chisquare(dim, size=dim))
        blocks.append(q * norms[:, None])
    omega = np.vstack(blocks)[:n_features] / sigma
    b = rng.uniform(0.0, 2.0 * np.pi, size=n_features)
    return omega, b


def fourier_map(x: np.ndarray, omega: np.ndarray, b: np.ndarray) -> np.ndarray:
    return math.sqrt(2.0 / omega.shape[0]) * np.cos(x @ omega.T + b)


def _feature_job(valid: DataFrame, mapper: Callable[[np.ndarray], np.ndarray], id_col: str,
                 features: str, extra: list[str]) -> DataFrame:
    cols = [id_col, features, *extra]
    extra_schema = "".join(f", {c} double" for c in extra)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for i in range(0, len(pdf), _FEATURE_ROWS):
                rows = pdf.iloc[i:i + _FEATURE_ROWS]
                out = pd.DataFrame({id_col: rows[id_col].to_numpy(), "z": list(mapper(_matrix(rows[features])))})
                for c in extra:
                    out[c] = rows[c].to_numpy()
                yield out

    return valid.select(*cols).mapInPandas(run, f"{id_col} bigint, z array<double>{extra_schema}")


def fourier_features(valid: DataFrame, omega: np.ndarray, b: np.ndarray, id_col: str = "vec_id",
                     features: str = "features", extra: list[str] | None = None) -> DataFrame:
    """``z = sqrt(2 / D) cos(omega x + b)`` per vector; weights travel with the task."""
    return _feature_job(valid, fourier_mapper(omega, b), id_col, features, extra or [])


# ------------------------------------------------------------------- Nystrom

def select_landmarks(valid: DataFrame, m: int, strategy: str = "stride", seed: int = 0,
                     id_col: str = "vec_id", features: str = "features") -> DataFrame:
    """``m`` landmark rows ``(landmark, vec_id, features)``.

    ``stride``: rows ``floor(i (n - 1) / (m - 1))`` of the id order (every row
    when ``n < m``); ``random``: ``m`` rows without replacement.
    """
    if strategy not in ("stride", "random"):
        raise ValueError(f"unknown landmark strategy: {strategy!r}")
    spark = valid.sparkSession
    rows = valid.select(id_col, features)
    if strategy == "random":
        picked = rows.orderBy(F.xxhash64(F.lit(seed), F.col(id_col)), id_col).limit(m)
        return with_row_index(picked, [F.col(id_col)], out="landmark").select(
            F.col("landmark").cast("int"), id_col, features)
    n = rows.count()
    indexed = with_row_index(rows.select(id_col), [F.col(id_col)], out="__idx")  # ids alone are sorted
    if n <= m:
        return indexed.join(rows, id_col).select(F.col("__idx").cast("int").alias("landmark"), id_col, features)
    targets = spark.range(m).select(F.col("id").cast("int").alias("landmark"),
                                    F.floor(F.col("id") * F.lit(n - 1) / F.lit(m - 1)).alias("__idx"))
    # m rows, bounded by the parameter
    chosen = indexed.join(F.broadcast(targets), on="__idx").select("landmark", id_col)
    return rows.join(F.broadcast(chosen), id_col).select("landmark", id_col, features)


def nystrom_map(landmarks: np.ndarray, sigma: float) -> np.ndarray:
    """``W = V diag(lambda^-1/2) V^T`` of the landmark kernel, eigenvalues floored at 1e-10."""
    kmm = gaussian(sq_distances(landmarks, landmarks), sigma)
    vals, vecs = np.linalg.eigh(kmm)
    vals = np.maximum(vals, EIGEN_FLOOR)
    return (vecs / np.sqrt(vals)[None, :]) @ vecs.T


def landmark_matrix(landmarks: DataFrame, features: str = "features") -> np.ndarray:
    """Collect the landmark vectors (at most ``m`` rows) in landmark order."""
    rows = landmarks.orderBy("landmark").select(features).collect()
    return np.array([r[0] for r in rows], dtype=np.float64)


def nystrom_features(valid: DataFrame, landmarks: np.ndarray, sigma: float, id_col: str = "vec_id",
                     features: str = "features", extra: list[str] | None = None) -> DataFrame:
    """``z = k(x, landmarks) W`` per vector."""
    return _feature_job(valid, nystrom_mapper(landmarks, sigma), id_col, features, extra or [])


# --------------------------------------------------------------- reductions

def _add_partials(partials: DataFrame, schema: str, fanout: int) -> list:
    """Sum per-task partial rows (arrays and counts) in two levels: the partials are
    spread over ``fanout`` tasks and added there, so the driver receives at most
    ``fanout`` rows whatever the number of input tasks."""
    names = [c.strip().split(" ")[0] for c in schema.split(",")]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = None
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                vals = [np.asarray(v, dtype=np.float64) if isinstance(v, (list, np.ndarray)) else v for v in row]
                acc = vals if acc is None else [a + v for a, v in zip(acc, vals)]
        if acc is not None:
            yield pd.DataFrame({n: [v] for n, v in zip(names, acc)})

    return partials.repartition(fanout).mapInPandas(add, schema).collect()


def _rows_of(batch: pa.RecordBatch) -> np.ndarray:
    """The rows of an array column as a matrix that shares the batch's memory."""
    return batch.column("z").flatten().to_numpy().reshape(batch.num_rows, -1)


def column_sums(df: DataFrame, vec: str = "z") -> tuple[np.ndarray, int]:
    """Sum of an array column over all rows, and their number: each task sends one row for each
    place in the array (whose length is a parameter), and no rows go through Python."""
    sums = df.select(F.posexplode(vec).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("s"), F.count(F.lit(1)).alias("n"))
    found = sums.orderBy("at").collect()
    return np.array([r["s"] for r in found]), found[0]["n"] if found else 0


def kernel_density(z: DataFrame, id_col: str = "vec_id", reference: DataFrame | None = None) -> DataFrame:
    """``density_i = (1 / n) z_i . sum_j z_j``: the row mean of ``Z Z^T`` in linear time.

    With ``reference``, the features of another table by the same map, the mean
    is over its rows: how close each vector is to that table.
    """
    total, n = column_sums(z if reference is None else reference)

    products = F.zip_with("z", F.lit(total / max(n, 1)), lambda x, y: x * y)
    return z.select(F.col(id_col).cast("bigint").alias(id_col), F.aggregate(products, F.lit(0.0), lambda a, x: a + x).alias("density"))


def kernel_sums(vectors: DataFrame, reference: DataFrame, sigma: float, weight: str | None = None,
                slice_rows: int = 2048, id_col: str = "vec_id", features: str = "features",
                sizes: tuple[int, int] | None = None) -> DataFrame:
    """``total`` for each vector: its Gaussian kernel to every row of ``reference``, times ``weight``, added up.

    Both tables are hashed into blocks; each pair of blocks is one group, which
    adds up its kernel slice by slice and returns one sum for each vector.
    ``sizes`` are the tables' row counts, if known.
    """
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    own, other = (_block_count(rows, slice_rows, tasks) for rows in sizes or (vectors.count(), reference.count()))

    def blocks(df: DataFrame, weight: Column, count: int, name: str, copies: int, copy: str) -> DataFrame:
        # Aliases keep the columns of two tables apart that were cut from one.
        return df.select(F.col(id_col).alias(id_col), F.col(features).alias(features), weight.alias("__weight"),
                         F.pmod(F.xxhash64(id_col), F.lit(count)).cast("int").alias(name),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(copy)).groupBy("__own", "__other")

    def add(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros(len(a))
        x, y, w = _matrix(a[features]), _matrix(b[features]), b["__weight"].to_numpy(np.float64)
        for i in range(0, len(a), slice_rows):
            for j in range(0, len(b), slice_rows):
                sums[i:i + slice_rows] += gaussian(
                    sq_distances(x[i:i + slice_rows], y[j:j + slice_rows]), sigma) @ w[j:j + slice_rows]
        return pd.DataFrame({id_col: a[id_col], "total": sums})

    one = F.lit(1.0)
    pairs = blocks(vectors, one, own, "__own", other, "__other").cogroup(
        blocks(reference, F.col(weight) if weight else one, other, "__other", own, "__own"))
    return pairs.applyInPandas(add, f"{id_col} bigint, total double").groupBy(id_col).agg(F.sum("total").alias("total"))


def exact_density(vectors: DataFrame, reference: DataFrame, sigma: float, slice_rows: int = 2048,
                  id_col: str = "vec_id", features: str = "features") -> DataFrame:
    """Mean Gaussian kernel of each vector to all vectors of ``reference``, without approximation."""
    sizes = vectors.count(), reference.count()
    sums = kernel_sums(vectors, reference, sigma, None, slice_rows, id_col, features, sizes)
    return sums.select(id_col, (F.col("total") / F.lit(max(sizes[1], 1))).alias("density"))


def normal_equations(z: DataFrame, target: str, fanout: int = 16) -> tuple[np.ndarray, np.ndarray, int]:
    """``(Z^T Z, Z^T y, n)``: each task forms one D x D partial; partials are added in two
    levels, so the driver receives at most ``fanout`` of them."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        g = r = None
        n = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            zz = _rows_of(batch)
            y = batch.column(target).to_numpy(zero_copy_only=False)
            g = zz.T @ zz if g is None else g + zz.T @ zz
            r = zz.T @ y if r is None else r + zz.T @ y
            n += batch.num_rows
        if g is not None:
            yield pa.RecordBatch.from_pydict({"g": [g.ravel()], "r": [r], "n": [n]})
    schema = "g array<double>, r array<double>, n bigint"
    parts = _add_partials(z.select("z", F.col(target).cast("double").alias(target)).mapInArrow(part, schema), schema, fanout)
    if not parts:
        return np.zeros((0, 0)), np.zeros(0), 0
    dim = len(parts[0]["r"])
    gram = np.sum([np.asarray(p["g"]).reshape(dim, dim) for p in parts], axis=0)
    rhs = np.sum([np.asarray(p["r"]) for p in parts], axis=0)
    return gram, rhs, int(sum(p["n"] for p in parts))


def ridge_solve(gram: np.ndarray, rhs: np.ndarray, lam: float) -> np.ndarray:
    """``w = (Z^T Z + lambda I)^-1 Z^T y`` (no intercept, lambda not scaled by n)."""
    return np.linalg.solve(gram + lam * np.eye(gram.shape[0]), rhs)


def weights_frame(spark: SparkSession, w: np.ndarray) -> DataFrame:
    return spark.createDataFrame(pd.DataFrame({"j": np.arange(len(w), dtype=np.int32), "weight": w}))


def predict(z: DataFrame, w: np.ndarray, id_col: str = "vec_id", extra: list[str] | None = None) -> DataFrame:
    """``prediction = z . w`` per row, or an array of them if ``w`` has a column for each of several models."""
    extra = extra or []
    kind = "double" if w.ndim == 1 else "array<double>"
    extra_schema = "".join(f", {c} double" for c in extra)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = {id_col: batch.column(id_col), "prediction": list(_rows_of(batch) @ w)}
                yield pa.RecordBatch.from_pydict(found | {c: batch.column(c) for c in extra})
    kinds = {id_col: "bigint"} | dict.fromkeys(extra, "double")
    return z.select(*(F.col(c).cast(k).alias(c) for c, k in kinds.items()), "z").mapInArrow(run, f"{id_col} bigint, prediction {kind}{extra_schema}")


# ------------------------------------------------------------ approximation error

def approximation_errors(valid: DataFrame, sigma: float, maps: dict[str, Callable[[np.ndarray], np.ndarray]],
                         slice_rows: int = 2048, id_col: str = "vec_id", features: str = "features") -> DataFrame:
    """``||K - Z Z^T||_F / ||K||_F`` over all ordered pairs for each named feature map.

    One pass over the block pairs serves every map.  The squares of ``K - Z Z^T``
    add up to those of ``K``, less twice the products of ``Z`` and ``K Z``, and
    those of ``Z^T Z``, so no approximation is written out for each pair.  Where
    these sums nearly cancel out, the entries themselves are compared.
    """
    names = list(maps)

    def mapped(x: np.ndarray) -> tuple[np.ndarray, list[slice]]:
        """The features of all maps side by side, and each one's columns."""
        parts = [maps[name](x) for name in names]
        ends = np.cumsum([z.shape[1] for z in parts]).tolist()
        return np.concatenate(parts, axis=1), [slice(end - z.shape[1], end) for z, end in zip(parts, ends)]

    def errs(slices: Iterator[tuple[np.ndarray, np.ndarray, bool]]) -> pd.DataFrame:
        num, den, last = np.zeros(len(names)), 0.0, None
        for a, b, same in slices:
            if a is not last:
                (za, columns), last = mapped(a), a
                own = [za[:, c].T @ za[:, c] for c in columns]
            zb = za if same else mapped(b)[0]
            exact, products = 0.0, np.zeros(zb.shape[1])
            for i in range(0, len(a), _STRIP):
                k = np.concatenate([gaussian(sq_distances(a[j:j + _TILE], b), sigma)
                                    for j in range(i, min(i + _STRIP, len(a)), _TILE)])
                exact += float(np.vdot(k, k))
                products += np.einsum("ij,ij->j", za[i:i + _STRIP], k @ zb)
            weight = 1.0 if same else 2.0
            den += weight * exact
            for at, c in enumerate(columns):
                approximate = float(np.vdot(own[at], own[at] if same else zb[:, c].T @ zb[:, c]))
                left = exact - 2.0 * products[c].sum() + approximate
                if left < _CANCELLED * (exact + approximate):
                    left = 0.0
                    for i in range(0, len(a), _TILE):
                        diff = za[i:i + _TILE, c] @ zb[:, c].T - gaussian(sq_distances(a[i:i + _TILE], b), sigma)
                        left += float(np.vdot(diff, diff))
                num[at] += weight * left
        return pd.DataFrame({"name": names, "num": num, "den": den})

    sums = (block_pairs(valid, slice_rows, errs, "name string, num double, den double", id_col, features)
            .groupBy("name").agg(F.sum("num").alias("num"), F.sum("den").alias("den")))
    return sums.select("name", F.when(F.col("den") > 0, F.sqrt(F.col("num") / F.col("den"))).alias("error"))


def fourier_mapper(omega: np.ndarray, b: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """The Fourier feature map for fixed weights, as a function of a vector block."""
    def apply(x: np.ndarray) -> np.ndarray:
        return fourier_map(x, omega, b)
    return apply


def nystrom_mapper(landmarks: np.ndarray, sigma: float) -> Callable[[np.ndarray], np.ndarray]:
    """The Nystrom feature map for fixed landmarks, as a function of a vector block."""
    w = nystrom_map(landmarks, sigma)

    def apply(x: np.ndarray) -> np.ndarray:
        return gaussian(sq_distances(x, landmarks), sigma) @ w
    return apply
