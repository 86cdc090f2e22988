"""Mergeable t-digest for quantiles.

Build: every task clusters its values, batch by batch, into centroids whose
size follows the arcsine scale function (small clusters at the tails, larger
ones near the median).  Merge: centroid tables are unioned, sorted by mean and
clustered again with the same rule, in two levels.  The scale is chosen so a
digest never has more than ``2 * compression`` centroids.  With ``by``, every
group has a digest of its own, and a large group is still built by many tasks.

Query: the quantile ``q`` is the mean of the first centroid (in mean order)
whose cumulative weight reaches ``q * N``; an empty digest answers 0.0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..shipping import ship_by_value
from .common import text_like

ship_by_value(__name__)

DIGEST_SCHEMA = "mean double, weight double"
_FINER = 2.0  # partial digests are finer, so merging them costs little accuracy


def cluster(means: np.ndarray, weights: np.ndarray, compression: float) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted centroids into at most ``2 * compression`` clusters.

    Each centroid goes to cluster ``floor(k(q_mid))`` where
    ``k(q) = d / (2 pi) * (asin(2q - 1) + pi / 2)`` and ``d = 4 * compression - 4``,
    so ``k`` spans ``[0, 2 * compression - 2]``.
    """
    if len(means) == 0:
        return means, weights
    order = np.argsort(means, kind="stable")
    means, weights = means[order], weights[order]
    total = weights.sum()
    cum = np.cumsum(weights)
    q_mid = (cum - weights / 2.0) / total
    d = max(4.0 * compression - 4.0, 4.0)
    ids = np.floor(d / (2 * np.pi) * (np.arcsin(np.clip(2 * q_mid - 1, -1, 1)) + np.pi / 2)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    w = np.add.reduceat(weights, starts)
    m = np.add.reduceat(means * weights, starts) / w
    return m, w


def _digest_task(by: list[str], compression: float):
    """Digests the values of each group while batches stream by, so a task never holds all its values."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = None
        for batch in batches:
            new = batch[~np.isnan(batch["mean"].to_numpy(np.float64))]
            rows = new if digest is None else pd.concat([digest, new], ignore_index=True)
            digest = _cluster_groups(rows, by, _FINER * compression)
        if digest is not None:
            yield digest
    return build


def _cluster_groups(rows: pd.DataFrame, by: list[str], compression: float) -> pd.DataFrame:
    parts = []
    for key, own in rows.groupby(by, dropna=False, sort=False) if by else [((), rows)]:
        m, w = cluster(own["mean"].to_numpy(np.float64), own["weight"].to_numpy(np.float64), compression)
        parts.append(pd.DataFrame({**dict(zip(by, key)), "mean": m, "weight": w}))
    return text_like(pd.concat(parts, ignore_index=True), rows, by) if parts else rows


def merge_digests(digests: DataFrame, compression: float = 100.0, fanout: int = 32,
                  by: list[str] | None = None) -> DataFrame:
    """Merge any number of centroid tables ``(by..., mean, weight)`` into one digest per group.

    First level: a group's centroids are spread over ``fanout`` tasks and merged
    there; second level: the at most ``fanout * 4 * compression`` survivors are
    merged once.
    """
    by = by or []
    spread = digests.select(*by, "mean", "weight").withColumn(
        "__g", F.pmod(F.xxhash64("mean", "weight", F.spark_partition_id()), F.lit(fanout)))
    schema = digests.select(*by, "mean", "weight").schema
    columns = schema.names

    def merge(to: float):
        return lambda rows: _cluster_groups(rows[columns], by, to)

    level1 = spread.groupBy(*by, "__g").applyInPandas(merge(_FINER * compression), schema)
    return level1.withColumn("__g", F.lit(0)).groupBy(*by, "__g").applyInPandas(merge(compression), schema)


def tdigest_build(df: DataFrame, value: str, compression: float = 100.0, fanout: int = 32,
                  by: list[str] | None = None) -> DataFrame:
    """Digest ``(by..., mean, weight)`` of the non-null values of one column, for each group."""
    by = by or []
    values = df.where(F.col(value).isNotNull()).select(
        *by, F.col(value).cast("double").alias("mean"), F.lit(1.0).alias("weight"))
    return merge_digests(values.mapInPandas(_digest_task(by, compression), values.schema), compression, fanout, by)


def tdigest_quantiles(digest: DataFrame, qs: list[float]) -> DataFrame:
    """``(q, value)`` for each requested quantile; 0.0 for an empty digest."""
    one = _picks(digest, qs, [])
    stacked = ", ".join(f"{float(q)!r}D, coalesce(q{i}, 0.0D)" for i, q in enumerate(qs))
    return one.selectExpr(f"stack({len(qs)}, {stacked}) AS (q, value)")


def group_quantiles(digest: DataFrame, qs: dict[str, float], by: list[str]) -> DataFrame:
    """One row per group of ``by`` with a column for each named quantile."""
    named = {f"q{i}": name for i, name in enumerate(qs)}
    return _picks(digest, list(qs.values()), by).withColumnsRenamed(named)


def _picks(digest: DataFrame, qs: list[float], by: list[str]) -> DataFrame:
    """A digest holds at most ``2 * compression`` rows per group, so these windows are small."""
    own = Window.partitionBy(*by)
    cum = digest.select(
        *by, "mean",
        F.sum("weight").over(own.orderBy("mean").rowsBetween(Window.unboundedPreceding, 0)).alias("__cum"),
        F.sum("weight").over(own).alias("__total"))
    picks = [F.min_by("mean", F.when(F.col("__cum") >= F.lit(q) * F.col("__total"), F.col("__cum")))
             .alias(f"q{i}") for i, q in enumerate(qs)]
    return cum.groupBy(*by).agg(*picks)
