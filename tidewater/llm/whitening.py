"""Whitened embeddings: uncorrelated components of unit variance, most important first.

The components are the leading eigenvectors of the covariance of all vectors,
found by a block Jacobi-Davidson method.  The covariance matrix is never
formed: each product with it is one pass over the stored vectors, centred
before they are multiplied, and serves all open components at once.  The
driver holds a few vectors for each component, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.common import store
from ..session import work_path
from ..shipping import ship_by_value
from .vectors import matrices, packed, unpacked

ship_by_value(__name__)

# Entries become whole numbers, so that sums over all rows are exact.
SCALE = 64
OFFSET = 1_000_000
_LARGEST_ENTRY = 1e10
_LONG = 1 << 62

_INNER_STEPS = 12
_INNER_GAIN = 0.1
_ADDING_TASKS = 8


# ------------------------------------------------------------------ eigenvectors

def minres(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int, gain: float) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``right``, side by side.

    Ends after ``steps`` products, or once every residual has shrunk by ``gain``.
    """
    def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast_shapes(np.shape(a), np.shape(b))), where=b > 0)

    start = np.linalg.norm(right, axis=0)
    rest, beta = start.copy(), np.zeros_like(start)
    v, v_old = ratio(right, start), np.zeros_like(right)
    found, w, w_old = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos, cos_old, sin, sin_old = np.ones_like(start), np.ones_like(start), np.zeros_like(start), np.zeros_like(start)
    for _ in range(steps):
        image = times(v)
        alpha = (v * image).sum(axis=0)
        image = image - alpha * v - beta * v_old
        following = np.linalg.norm(image, axis=0)
        diagonal = cos * alpha - cos_old * sin * beta
        above, far_above = sin * alpha + cos_old * cos * beta, sin_old * beta
        pivot = np.hypot(diagonal, following)
        cos_old, cos, sin_old, sin = cos, ratio(diagonal, pivot), sin, ratio(following, pivot)
        w_old, w = w, ratio(v - far_above * w_old - above * w, pivot)
        found += cos * rest * w
        rest = -sin * rest
        v_old, v, beta = v, ratio(image, following), following
        if (np.abs(rest) <= gain * start).all():
            break
    return found


def _new_directions(basis: np.ndarray, more: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``more`` adds to the space of ``basis``."""
    more = more / np.maximum(np.linalg.norm(more, axis=0), np.finfo(float).tiny)
    more = more - basis @ (basis.T @ more)
    left, sizes, _ = np.linalg.svd(more, full_matrices=False)
    more = left[:, sizes > 1e-10][:, :basis.shape[0] - basis.shape[1]]
    more = more - basis @ (basis.T @ more)
    return np.linalg.qr(more)[0]


def leading_eigenpairs(times: Callable[[np.ndarray], np.ndarray], size: int, count: int,
                       seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors of a symmetric matrix.

    ``times`` multiplies the matrix, of ``size`` rows, with a block of columns.
    A pair whose residual is down to rounding is locked: it stays in the
    subspace but is no longer corrected.  The search ends when all are locked,
    or when the residuals no longer fall because products are not more precise.
    """
    count = min(count, size)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, count)))[0]
    images = times(basis)
    least, idle = np.inf, 0
    while True:
        inner = basis.T @ images
        values, mix = np.linalg.eigh((inner + inner.T) / 2)
        values, mix = values[::-1], mix[:, ::-1]
        basis, images = basis @ mix, images @ mix
        ritz = basis[:, :count]
        residuals = images[:, :count] - ritz * values[:count]
        norms = np.linalg.norm(residuals, axis=0)
        open_ = norms > 4 * np.finfo(float).eps * np.sqrt(size) * np.abs(values).max()
        idle = 0 if norms.max() < least / 2 else idle + 1
        least = min(least, norms.max())
        spans_all = basis.shape[1] == size
        if not open_.any() or spans_all and idle or idle > 20:
            return values[:count], ritz
        if spans_all:  # only the rounding of earlier steps is left to remove
            basis = np.linalg.qr(basis)[0]
            images = times(basis)
            continue

        def apart(x: np.ndarray) -> np.ndarray:
            return x - ritz @ (ritz.T @ x)

        shifts = values[:count][open_]
        steps = minres(lambda x: apart(times(x) - x * shifts), -apart(residuals[:, open_]), _INNER_STEPS, _INNER_GAIN)
        if basis.shape[1] + steps.shape[1] > max(4 * count, 20) and basis.shape[1] < size - steps.shape[1]:
            basis, images = basis[:, :2 * count], images[:, :2 * count]
        more = _new_directions(basis, steps)
        basis, images = np.hstack([basis, more]), np.hstack([images, times(more)])


# ------------------------------------------------------------------ passes over the rows

def _whole_numbers(vectors: DataFrame, id_col: str, column: str) -> DataFrame:
    """Every usable vector as packed longs ``floor(SCALE * entry) + OFFSET``, with its length."""
    schema = T.StructType([vectors.schema[id_col], T.StructField("length", T.IntegerType()),
                           T.StructField("numbers", T.BinaryType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, entries in matrices(batch.column(1)):
                near = (np.abs(entries) <= _LARGEST_ENTRY).all(axis=1)
                numbers = np.floor(SCALE * entries[near]).astype("<i8") + OFFSET
                lengths = np.full(len(numbers), entries.shape[1], np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows[near])), pa.array(lengths), packed(numbers)], names=schema.names)

    return vectors.select(id_col, column).mapInArrow(convert, schema)


def _total(rows: DataFrame, length: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(numbers)`` over all rows: added in each task, then in a few tasks, then here."""
    def add(batches: Iterator[pa.RecordBatch], read: Callable[[pa.Array], Iterator[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in read(batch.column(0)):
                total = x if total is None else total + x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()], pa.binary())], names=["part"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(batches, lambda column: [part(unpacked(column, "<i8", length))] if len(column) else [])

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(batches, lambda column: (np.frombuffer(x, kind) for x in column.to_pylist()))

    parts = rows.select("numbers").mapInArrow(first, "part binary").repartition(_ADDING_TASKS)
    return sum(np.frombuffer(r[0], kind) for r in parts.mapInArrow(second, "part binary").collect())


def _deviations(numbers: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sum`` exactly: longs, or Python's integers where longs are too short."""
    if n * int(np.abs(numbers).max(initial=0)) + int(np.abs(sums).max(initial=0)) >= _LONG:
        numbers, sums = numbers.astype(object), sums.astype(object)
    return n * numbers - sums


def _square_sums(deviations: np.ndarray) -> list[int | None]:
    if float(np.abs(deviations).max(initial=0)) ** 2 * deviations.shape[1] >= _LONG:
        deviations = deviations.astype(object)
    return [x if x < 1 << 63 else None for x in (deviations * deviations).sum(axis=1).tolist()]


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Up to ``components`` whitened values of every usable vector, one row for each.

    Returns the id, ``component`` (from 1), ``n`` (vectors in the fit),
    ``deviation`` (squared distance from the mean times ``n * n``, in whole
    numbers; null where a long is too short), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (the largest
    difference between the covariance of the whitened values and the identity).

    Null vectors are left out, and so are those with an entry that is null, not
    finite or beyond 1e10, and those of another length than most vectors have.
    Repeated rows count each time.  Directions without variance have no
    component; so equal vectors, a single one or none give no rows.
    """
    spark = vectors.sparkSession
    numbers = store(_whole_numbers(vectors, id_col, column), work_path(spark, "embedding-numbers"))
    id_field = vectors.schema[id_col]
    schema = T.StructType([id_field, *T.StructType.fromDDL(
        "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")])
    usual = numbers.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return spark.createDataFrame([], schema)
    length, n = usual
    fit = numbers.where(F.col("length") == length)
    sums = _total(fit, length, lambda x: x.sum(axis=0), "<i8")

    def centred(x: np.ndarray) -> np.ndarray:
        return (_deviations(x, n, sums) / n).astype(float)

    def times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return (c.T @ (c @ block)).ravel()
        return _total(fit, length, part, "<f8").reshape(block.shape) / n

    values, directions = leading_eigenpairs(times, length, components)
    varied = values > 1e-12 * max(values[0], 1e-12)
    values, kept = values[varied], int(varied.sum())
    if not kept:
        return spark.createDataFrame([], schema)
    weights = directions[:, varied] / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        c = centred(x)
        y = c @ weights
        return np.concatenate([(y.T @ y).ravel(), y.sum(axis=0), [(c * c).sum()]])

    spreads = _total(fit, length, spread, "<f8") / n
    means = spreads[kept * kept:-1]
    covariance = spreads[:kept * kept].reshape(kept, kept) - np.outer(means, means)
    identity_error = float(np.abs(covariance - np.eye(kept)).max())
    explained = values / spreads[-1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = unpacked(batch.column(1), "<i8", length)
            rows, deviations = np.repeat(np.arange(len(x)), kept), _deviations(x, n, sums)
            square_sums = pa.array(_square_sums(deviations), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(rows), n)), square_sums.take(pa.array(rows)),
                 pa.array(((deviations / n).astype(float) @ weights).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(rows), identity_error))], names=schema.names)

    return fit.select(id_col, "numbers").mapInArrow(project, schema)
