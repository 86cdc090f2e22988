"""Gaussian-kernel entries above a threshold: which vectors are alike, and how much.

A threshold on the kernel is a limit on the distance.  Vectors are put into the
cell of their nearest pivot, and the largest distance from the pivot is the
cell's radius.  By the triangle inequality, a vector has matches only in cells
whose radius, plus the limit, reaches it, so cells further apart never meet and
no pair is lost.  Where most cells would reach each other, they save nothing and
every vector would be copied to each of them, so there is only one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_path
from ..shipping import ship_by_value
from .blocks import block_slices, pair_blocks
from .common import store
from .kernels import _block_count, _matrix, gaussian, sq_distances

ship_by_value(__name__)

PIVOT_SAMPLE = 8192
MAX_PIVOTS = 256
_ROUNDS = 8
_SLICE = 1024


def sample_about(df: DataFrame, rows: int, by: str) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer, picked by the hash of a column."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.lit(17), by), F.lit(1 << 30)) < F.lit(math.ceil(share * (1 << 30))))


def choose_pivots(sample: np.ndarray, count: int, seed: int = 0) -> np.ndarray:
    """Middles of ``count`` groups of near vectors."""
    pivots = sample[np.random.default_rng(seed).permutation(len(sample))[:count]].copy()
    for _ in range(_ROUNDS):
        nearest = sq_distances(sample, pivots).argmin(1)
        sums = np.zeros_like(pivots)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=len(pivots))
        pivots[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return pivots


def _cells_meet(sample: np.ndarray, pivots: np.ndarray, limit: float) -> bool:
    """Whether a vector has, on average, matches to look for in over half of the cells."""
    distances = np.sqrt(sq_distances(sample, pivots))
    home = distances.argmin(1)
    radii = np.array([distances[home == cell, cell].max(initial=-np.inf) for cell in range(len(pivots))])
    return (distances <= radii + limit).mean() > 0.5


def _homes(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``id, features, cell, apart``: every vector with its nearest pivot and the distance from it."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                distances = sq_distances(_matrix(frame["features"]), pivots)
                yield frame.assign(cell=distances.argmin(1).astype(np.int32), apart=np.sqrt(distances.min(1)))
    return df.mapInPandas(run, "id bigint, features array<double>, cell int, apart double")


def _visits(df: DataFrame, pivots: np.ndarray, reach: np.ndarray, lower_only: bool) -> DataFrame:
    """``id, features, cell`` of every vector for each cell that may hold a match, other than its home."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                near = np.sqrt(sq_distances(_matrix(frame["features"]), pivots)) <= reach
                if lower_only:
                    near &= np.arange(len(pivots)) < frame["cell"].to_numpy()[:, None]
                cells = [np.flatnonzero(x).astype(np.int32) for x in near]
                yield pd.DataFrame({"id": frame["id"], "features": frame["features"], "cells": cells})
    found = df.mapInPandas(run, "id bigint, features array<double>, cells array<int>")
    return found.select("id", "features", F.explode("cells").alias("cell"))


def similar_pairs(vectors: DataFrame, sigma: float, threshold: float, reference: DataFrame | None = None,
                  maps: dict[str, Callable[[np.ndarray], np.ndarray]] | None = None, id_col: str = "vec_id",
                  features: str = "features", block_rows: int | None = None) -> DataFrame:
    """Pairs with a Gaussian kernel of at least ``threshold`` (above 0): ``i, j, k``.

    Without ``reference`` the pairs are those within ``vectors``, each once with
    ``i < j``; with it, ``i`` is a row of ``vectors`` and ``j`` one of
    ``reference``.  For each feature map in ``maps``, a further column of its
    name holds the approximate entry ``z(x) . z(y)``.  A task holds two blocks of
    ``block_rows`` vectors (default: few large ones, but enough for all tasks)
    and the pairs of one slice of them.
    """
    if threshold <= 0:
        raise ValueError("threshold must be above 0")
    spark, maps, within = vectors.sparkSession, maps or {}, reference is None
    schema = "i bigint, j bigint, k double" + "".join(f", {name} double" for name in maps)
    own = vectors.select(F.col(id_col).alias("id"), F.col(features).alias("features"))
    others = own if within else reference.select(F.col(id_col).alias("id"), F.col(features).alias("features"))
    sample = [r[0] for r in sample_about(others, PIVOT_SAMPLE, "id").orderBy("id").select("features").collect()]
    sample = sample or [r[0] for r in others.limit(1).select("features").collect()]
    if not sample:
        return spark.createDataFrame([], schema)
    sample, limit = np.array(sample), math.sqrt(max(0.0, -2.0 * sigma * sigma * math.log(threshold)))
    pivots = choose_pivots(sample, min(MAX_PIVOTS, math.ceil(math.sqrt(len(sample)) / 2)))
    if _cells_meet(sample, pivots, limit):
        pivots = choose_pivots(sample, 1)
    if block_rows is None:
        rows = max(own.count(), others.count())
        block_rows = max(_SLICE, math.ceil(rows / _block_count(rows, 2 * _SLICE, spark.sparkContext.defaultParallelism)))

    homes = store(_homes(others, pivots), work_path(spark, "vector-homes"))
    radii = np.full(len(pivots), -np.inf)
    for cell, radius in homes.groupBy("cell").agg(F.max("apart")).collect():  # one row for each pivot
        radii[cell] = radius
    reach = (radii + limit) * (1 + 1e-9) + 1e-9
    visits = _visits(homes if within else own.withColumn("cell", F.lit(len(pivots))), pivots, reach, within)
    seats = store(homes.select("id", "features", "cell", F.lit(False).alias("visitor")).unionByName(
        visits.withColumn("visitor", F.lit(True))), work_path(spark, "vector-cells"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(frames, ignore_index=True)
        x, ids = _matrix(rows["features"]), rows["id"].to_numpy()
        first, second = int(rows["first"].iloc[0]), int(rows["second"].iloc[0])
        for home, other, same in block_slices(first, second, rows["block"].to_numpy(), rows["visitor"].to_numpy(),
                                              min(block_rows, _SLICE), within):
            k = gaussian(sq_distances(x[other], x[home]), sigma)
            r, c = np.nonzero(np.triu(k >= threshold, 1) if same else k >= threshold)
            i, j = ids[other[r]], ids[home[c]]
            pairs = {"i": np.minimum(i, j), "j": np.maximum(i, j)} if within else {"i": i, "j": j}
            pairs["k"] = k[r, c]
            if maps:
                (rows_met, r), (columns_met, c) = np.unique(r, return_inverse=True), np.unique(c, return_inverse=True)
            for name, to_features in maps.items():
                pairs[name] = (to_features(x[other[rows_met]]) @ to_features(x[home[columns_met]]).T)[r, c]
            yield pd.DataFrame(pairs)

    met = pair_blocks(seats, ["cell"], F.xxhash64("id"), block_rows)
    return met.groupBy("cell", "first", "second").applyInPandas(compare, schema)
