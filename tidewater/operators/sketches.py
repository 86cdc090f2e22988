"""Mergeable sketches as small state tables.

Each sketch has a *build* step (an aggregate whose partial results are formed
in every task before the shuffle, so a hot key costs nothing extra), a
*merge* step (union plus the sketch's combining aggregate) and a *query*
step.  State tables are bounded by the sketch parameters, never by the data:

* Bloom filter: ``(word, bits)``, at most ``m / 64`` rows;
* count-min: ``(row, col, count)``, at most ``depth * width`` rows;
* HyperLogLog: ``(register, rank)``, at most ``2**p`` rows per group;
* k minimum values: ``(hash)``, at most ``k`` rows per group.

Because those bounds are parameters, broadcasting a state table is safe.
Hashes are SHA-256 of the value's decimal text (see ``functions.hashing``),
so every build gives the same state on any partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import hashing as H
from ..shipping import ship_by_value
from .common import attach_row, text_like
from .ordering import concat, top_k_per_group

ship_by_value(__name__)

_KMV_ROWS = 1_000_000
_COPIES = 1 << 16


# ---------------------------------------------------------------- Bloom filter

def bloom_positions(item: Column | str, m: int, k: int) -> Column:
    """The ``k`` bit positions of an item in an ``m``-bit filter."""
    return F.transform(H.hash_slices(item, k), lambda h: F.pmod(h, F.lit(m)))


def bloom_build(df: DataFrame, item: str, m: int, k: int, by: list[str] | None = None) -> DataFrame:
    """Bit table ``(by..., word, bits)`` of a Bloom filter holding every non-null ``item`` of a group.

    Every task forms its own partial bit table, so the shuffle is bounded by
    the filter's size and not by the number of items.
    """
    by = by or []
    pos = df.where(F.col(item).isNotNull()).select(*by, F.explode(bloom_positions(item, m, k)).alias("__pos"))
    return (pos.groupBy(*by, F.shiftright("__pos", 6).alias("word"))
               .agg(F.bit_or(F.expr("shiftleft(1L, CAST(__pos & 63 AS INT))")).alias("bits")))


def bloom_merge(*filters: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Bitwise OR of filters built with the same ``m``, ``k`` and ``by``."""
    return concat(list(filters)).groupBy(*(by or []), "word").agg(F.bit_or("bits").alias("bits"))


def bloom_probe(probes: DataFrame, item: str, bloom: DataFrame, m: int, k: int,
                out: str = "maybe_present", by: list[str] | None = None) -> DataFrame:
    """``out`` per distinct probe (``by..., item``): true when all its ``k`` bits are set.

    Never a false negative.  One filter has at most ``m / 64`` rows and is
    broadcast; with groups, the planner chooses by the size it measures.
    """
    by = by or []
    p = (probes.select(*by, item).distinct()
               .select(*by, item, F.explode_outer(bloom_positions(item, m, k)).alias("__pos"))
               .withColumn("word", F.shiftright("__pos", 6)))
    hit = F.coalesce(F.expr("(shiftright(bits, CAST(__pos & 63 AS INT)) & 1) = 1"), F.lit(False))
    return (p.join(bloom if by else F.broadcast(bloom), on=[*by, "word"], how="left")
             .groupBy(*by, item).agg(F.bool_and(hit).alias(out)))


def bloom_false_positive_bound(n: int, m: int, k: int) -> float:
    return (1.0 - math.exp(-k * n / m)) ** k


# ------------------------------------------------------------- count-min sketch

def count_min_build(df: DataFrame, item: str, width: int, depth: int,
                    weight: Column | None = None, by: list[str] | None = None) -> DataFrame:
    """Counter table ``(by..., row, col, count)``: one increment (or ``weight``) per row and depth.

    NULL items are skipped.  Partial sums per task keep the shuffle at most
    ``depth * width`` rows per task and group.
    """
    by = by or []
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    cells = (df.where(F.col(item).isNotNull())
               .select(*by, F.posexplode(H.hash_slices(item, depth)).alias("row", "__h"), w.alias("__w"))
               .withColumn("col", F.pmod(F.col("__h"), F.lit(width)).cast("int")))
    return cells.groupBy(*by, F.col("row").cast("int").alias("row"), "col").agg(F.sum("__w").alias("count"))


def count_min_merge(*tables: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Cell-wise sum of sketches with the same width, depth and ``by``."""
    return concat(list(tables)).groupBy(*(by or []), "row", "col").agg(F.sum("count").alias("count"))


def count_min_estimate(items: DataFrame, item: str, sketch: DataFrame, width: int, depth: int,
                       out: str = "estimate", by: list[str] | None = None) -> DataFrame:
    """Estimated frequency of each distinct item (``by..., item``): the minimum of its counters.

    Never below the true count; an absent counter counts 0.
    """
    by = by or []
    probes = (items.select(*by, item).where(F.col(item).isNotNull()).distinct()
                   .select(*by, item, F.posexplode(H.hash_slices(item, depth)).alias("row", "__h"))
                   .select(*by, item, F.col("row").cast("int").alias("row"),
                           F.pmod(F.col("__h"), F.lit(width)).cast("int").alias("col")))
    return (probes.join(sketch if by else F.broadcast(sketch), on=[*by, "row", "col"], how="left")
                  .groupBy(*by, item).agg(F.min(F.coalesce(F.col("count"), F.lit(0))).cast("bigint").alias(out)))


def count_min_inner_product(a: DataFrame, b: DataFrame, depth: int) -> DataFrame:
    """Join-size estimate from two sketches of equal shape: min over rows of
    ``sum(a[row, col] * b[row, col])``; a row with no common cell gives 0."""
    spark = a.sparkSession
    per_row = (a.join(b.withColumnRenamed("count", "__b"), on=["row", "col"], how="inner")
                .groupBy("row").agg(F.sum(F.col("count") * F.col("__b")).alias("__dot")))
    rows = spark.range(depth).select(F.col("id").cast("int").alias("row"))
    return (rows.join(per_row, on="row", how="left")
                .agg(F.min(F.coalesce(F.col("__dot"), F.lit(0))).cast("bigint").alias("estimate")))


# ------------------------------------------------------------------ HyperLogLog

def hll_registers(df: DataFrame, item: str, p: int, by: list[str] | None = None) -> DataFrame:
    """Register table ``(by..., register, rank)`` with the maximum rank per register.

    ``h`` = first 32 bits of SHA-256 of the item text; register = top ``p``
    bits; rank = leading zeros of the other ``32 - p`` bits plus one
    (``33 - p`` when they are all zero).  Merge by maximum.
    """
    by = by or []
    low_bits = 32 - p
    h = H.hash32(item)
    rest = h.bitwiseAND(F.lit((1 << low_bits) - 1))
    # bit length via the binary text: exact, no floating-point logarithm
    rank = F.when(rest == 0, F.lit(low_bits + 1)).otherwise(F.lit(low_bits + 1) - F.length(F.bin(rest)))
    return (df.where(F.col(item).isNotNull())
              .select(*by, F.shiftright(h, low_bits).cast("int").alias("register"), rank.alias("rank"))
              .groupBy(*by, "register").agg(F.max("rank").cast("int").alias("rank")))


def hll_merge(*tables: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or []
    out = tables[0]
    for other in tables[1:]:
        out = out.unionByName(other)
    return out.groupBy(*by, "register").agg(F.max("rank").alias("rank"))


def hll_estimate(registers: DataFrame, p: int, by: list[str] | None = None,
                 out: str = "estimate") -> DataFrame:
    """Raw estimate ``alpha m^2 / sum 2^-M`` with the small-range (linear counting)
    correction; no large-range correction."""
    by = by or []
    m = float(1 << p)
    alpha = 0.7213 / (1.0 + 1.079 / m)
    agg = [F.count(F.lit(1)).alias("__present"), F.sum(F.pow(F.lit(2.0), -F.col("rank"))).alias("__s")]
    summary = registers.groupBy(*by).agg(*agg) if by else registers.agg(*agg)
    empty = F.lit(m) - F.col("__present")
    harmonic = F.coalesce(F.col("__s"), F.lit(0.0)) + empty
    raw = F.lit(alpha * m * m) / harmonic
    est = F.when((raw <= F.lit(2.5 * m)) & (empty > 0), F.lit(m) * F.log(F.lit(m) / empty)).otherwise(raw)
    return summary.select(*by, est.alias(out))


def hll_distinct(df: DataFrame, item: str, p: int, by: list[str] | None = None) -> DataFrame:
    return hll_estimate(hll_registers(df, item, p, by), p, by)


# ------------------------------------------------------- k minimum values (KMV)

def _smallest_in_task(k: int, by: list[str]):
    """Keeps the ``k`` smallest different hashes of each group while rows stream by."""
    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for frame in frames:
            rows = frame if kept is None else pd.concat([kept, frame], ignore_index=True)
            rows = rows.drop_duplicates().sort_values("hash")
            kept = rows.groupby(by, dropna=False, sort=False).head(k) if by else rows.head(k)
            if len(kept) > _KMV_ROWS:  # very many groups: what was sent meets the rest in the merge
                yield text_like(kept, frame, by)
                kept = None
        if kept is not None:
            yield text_like(kept, frame, by)
    return keep


def kmv_merge(*sketches: DataFrame, k: int, by: list[str] | None = None) -> DataFrame:
    """The ``k`` smallest different hashes per group over all given sketches."""
    by = by or []
    hashes = concat(list(sketches)).select(*by, "hash").distinct()
    rank = F.row_number().over(Window.partitionBy(*by).orderBy("hash"))
    return hashes.withColumn("__rank", rank).where(F.col("__rank") <= k).drop("__rank")


def kmv_build(df: DataFrame, item: str, k: int, by: list[str] | None = None) -> DataFrame:
    """Sketch ``(by..., hash)``: the ``k`` smallest 60-bit hashes of the non-null items of a group.

    A task sends at most ``k`` hashes per group, however many items it has.
    """
    by = by or []
    hashes = df.where(F.col(item).isNotNull()).select(*by, H.hash60(item).alias("hash"))
    return kmv_merge(hashes.mapInPandas(_smallest_in_task(k, by), hashes.schema), k=k, by=by)


def kmv_estimate(sketch: DataFrame, k: int, by: list[str] | None = None, out: str = "estimate") -> DataFrame:
    """Exact below ``k`` hashes, else ``(k - 1) / u_k`` with ``u_k`` the largest one mapped to (0, 1]."""
    by = by or []
    summary = sketch.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"), F.max("hash").alias("__hk"))
    est = F.when(F.col("__n") < k, F.col("__n").cast("double")) \
           .otherwise(F.lit(float(k - 1)) / H.unit_interval(F.col("__hk")))
    return summary.select(*by, est.alias(out))


def kmv_distinct(df: DataFrame, item: str, k: int, by: list[str] | None = None, out: str = "estimate") -> DataFrame:
    """Distinct count per group from the ``k`` smallest hashes; a group without items counts 0."""
    groups = df.select(*by).distinct() if by else None
    estimates = kmv_estimate(kmv_build(df, item, k, by), k, by, out)
    if groups is None:
        return estimates
    same = [groups[c].eqNullSafe(estimates[c]) for c in by]
    return groups.join(estimates, same, "left").select(*(groups[c] for c in by), F.coalesce(out, F.lit(0.0)).alias(out))


# ------------------------------------------------------------------ heavy hitters

def heavy_hitters(df: DataFrame, item: str, share: float, out: str = "count") -> DataFrame:
    """Items with more than ``share`` of all rows, with exact counts.

    Candidates come from the mergeable frequent-items summary (at most
    ``1 / share`` of them, a superset of the answer); they are then counted
    exactly with a broadcast semi-join, so the full key space is never shuffled.
    """
    col = df.select(item)
    candidates = (col.freqItems([item], support=share)
                     .select(F.explode(F.col(f"{item}_freqItems")).alias(item)))
    total = col.agg(F.count(F.lit(1)).alias("__total"))
    counts = (col.join(F.broadcast(candidates), on=item, how="left_semi")
                 .groupBy(item).agg(F.count(F.lit(1)).alias(out)))
    return (attach_row(counts, total)
            .where(F.col(out) > F.lit(share) * F.col("__total"))
            .select(item, out))


# ----------------------------------------------------------------- sampling

def reservoir_sample(df: DataFrame, k: int, seed: int, by: list[str] | None = None,
                     priority: str | None = None) -> DataFrame:
    """Uniform sample of exactly ``min(k, n)`` rows, or of each group of ``by``.

    Every row has a pseudo-random priority and the ``k`` smallest win.  Copies
    of a row are numbered, and the number is hashed with it, so they are drawn
    independently; the same seed gives the same sample on any partitioning.
    Only row hashes are shuffled.  ``priority`` names a column to keep it in.
    """
    by, columns, row = by or [], df.columns, ["__row", "__check"]
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]  # a hash skips nulls
    hashed = df.select("*", F.xxhash64(*values).alias("__row"), F.xxhash64(F.lit(1), *values).alias("__check"))
    copies = hashed.groupBy(*by, *row).agg(F.count(F.lit(1)).alias("__n"))
    # A row may be repeated very often, so its copies are numbered in stretches.
    stretches = copies.select(*by, *row, "__n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__n") - 1, F.lit(_COPIES))).alias("__at"))
    numbers = F.sequence(F.col("__at") + 1, F.least("__n", F.col("__at") + _COPIES))
    drawn = stretches.select(*by, *row, F.explode(numbers).alias("__copy"))
    drawn = drawn.withColumn("__priority", F.xxhash64(F.lit(seed), *row, "__copy"))
    order = [F.col(c) for c in ("__priority", *row, "__copy")]
    chosen = top_k_per_group(drawn, by, order, k, F.col("__copy") + F.col("__row"), 64) if by \
        else drawn.orderBy(*order).limit(k)
    chosen = chosen.select(*row, "__priority")
    found = hashed.join(chosen.select(*row).distinct(), row, "left_semi").dropDuplicates(row)
    return found.join(chosen, row).select(*columns, *([F.col("__priority").alias(priority)] if priority else []))
