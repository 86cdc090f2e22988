"""Projections, filters and row-wise derived columns.

All of these are narrow: no shuffle, no Python, one whole-stage-codegen span.
Only ``zscore`` needs table-wide statistics; it computes them in one global
aggregate (a single small row) and joins that row back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import scalar as S
from .common import attach_row


def filter_rows(df: DataFrame, condition: Column, projection: list[Column | str]) -> DataFrame:
    """Rows meeting ``condition``, projected to ``projection``."""
    return df.where(condition).select(*projection)


def derive_columns(df: DataFrame, price: str = "price", quantity: str = "quantity",
                   tax_rate: float = 0.21, keep: tuple[str, ...] = ()) -> DataFrame:
    """Line revenue ``price * quantity`` and ``revenue * (1 + tax_rate)``."""
    revenue = F.col(price) * F.col(quantity)
    return df.select(*keep, revenue.alias("revenue"),
                     (revenue * F.lit(1.0 + tax_rate)).alias("revenue_with_tax"))


def safe_percentage(df: DataFrame, part: str, whole: str, out: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``part / whole * 100``, 0.0 for a zero whole or a missing or infinite result."""
    return df.select(*keep, S.safe_ratio_percent(part, whole).alias(out))


def classify_ages(df: DataFrame, age: str = "age", keep: tuple[str, ...] = ()) -> DataFrame:
    """Age group per row: child, adult, senior, or unknown for NULL."""
    return df.select(*keep, S.age_group(age).alias("age_group"))


def price_bins(df: DataFrame, price: str = "price", edges=S.PRICE_EDGES, labels=S.PRICE_LABELS,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Right-closed band of ``price``; NULL outside the edges, for NULL and for NaN."""
    return df.select(*keep, F.col(price), S.right_closed_band(price, edges, labels).alias("price_bin"))


def conditional_value(df: DataFrame, condition: Column, when_true: Column, otherwise: Column,
                      out: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two-way choice per row; a NULL condition takes the ``otherwise`` branch."""
    return df.select(*keep, F.when(condition, when_true).otherwise(otherwise).alias(out))


def clipped_score(df: DataFrame, a: str, b: str, c: str, cap: float = 10.0,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """``(2a + b) / (c + 1)`` capped at ``cap``; NULL inputs give NULL, never the cap."""
    raw = F.try_divide(F.lit(2.0) * F.col(a) + F.col(b), (F.col(c) + F.lit(1)).cast("double"))
    return df.select(*keep, S.capped(raw, hi=cap).alias("score"))


def euclidean_distance(df: DataFrame, ax: str, ay: str, bx: str, by: str, out: str = "dist",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Planar distance between two points per row."""
    return df.select(*keep, S.euclid2(ax, ay, bx, by).alias(out))


def zscore(df: DataFrame, columns: list[str], keep: tuple[str, ...] = (), ddof: int = 0) -> DataFrame:
    """Standardise columns to zero mean and unit deviation (population by default).

    Statistics skip NULL and NaN.  A constant column gives NULL throughout.
    One global aggregate yields a single row, broadcast back to every row.
    """
    std_fn = F.stddev_pop if ddof == 0 else F.stddev_samp
    stats = df.agg(*[F.avg(S.nan_to_null(c)).alias(f"__mean_{c}") for c in columns],
                   *[std_fn(S.nan_to_null(c)).alias(f"__std_{c}") for c in columns])
    joined = attach_row(df, stats)
    outs = []
    for c in columns:
        sd = F.col(f"__std_{c}")
        outs.append(F.when(sd != 0, (S.nan_to_null(c) - F.col(f"__mean_{c}")) / sd).alias(f"{c}_z"))
    return joined.select(*keep, *outs)


def recode_values(df: DataFrame, column: str, mapping: dict[str, str], out: str,
                  upper_first: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dictionary lookup of ``column`` (after upper-casing); unknown and NULL give NULL."""
    lookup = F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])
    key = F.upper(F.col(column)) if upper_first else F.col(column)
    return df.select(*keep, F.try_element_at(lookup, key).alias(out))
