"""Row-wise value rules used by the transforms and aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Missing values are NULL throughout; a floating NaN becomes NULL."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def age_group(age: Column | str) -> Column:
    """First match wins: < 18 child, < 65 adult, otherwise senior; NULL is unknown."""
    a = col_(age)
    return (F.when(a.isNull(), F.lit("unknown"))
            .when(a < 18, F.lit("child"))
            .when(a < 65, F.lit("adult"))
            .otherwise(F.lit("senior")))


# Right-closed price bands: (0, 50] low, (50, 200] mid, (200, 500] high, (500, 1000] premium.
PRICE_EDGES = (0.0, 50.0, 200.0, 500.0, 1000.0)
PRICE_LABELS = ("low", "mid", "high", "premium")


def right_closed_band(x: Column | str, edges=PRICE_EDGES, labels=PRICE_LABELS) -> Column:
    """Label of the right-closed interval ``(edges[i], edges[i+1]]`` holding ``x``.

    NULL, NaN and values outside ``(edges[0], edges[-1]]`` get NULL.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    v = col_(x)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (v > F.lit(lo)) & (v <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(~F.isnan(v), expr)


def open_band_index(x: Column | str, levels) -> Column:
    """Band number for open-ended levels: 0 below levels[0], k for levels[k-1] <= x < levels[k],
    len(levels) at or above the last level."""
    v = col_(x)
    expr = F.when(v < F.lit(levels[0]), F.lit(0))
    for k in range(1, len(levels)):
        expr = expr.when(v < F.lit(levels[k]), F.lit(k))
    return F.when(v.isNotNull() & ~F.isnan(v), expr.otherwise(F.lit(len(levels))))


def safe_ratio_percent(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100``, 0.0 when den is 0 or the result is NULL or not finite."""
    r = F.try_divide(col_(num), col_(den)) * F.lit(100.0)
    finite = r.isNotNull() & ~F.isnan(r) & (F.abs(r) != F.lit(float("inf")))
    return F.when((col_(den) != 0) & finite, r).otherwise(F.lit(0.0))


def capped(x: Column, hi: float | None = None, lo: float | None = None) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (unlike ``least``/``greatest``)."""
    out = x
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    return F.when(x.isNotNull(), out)


def euclid2(ax, ay, bx, by) -> Column:
    """Planar distance between (ax, ay) and (bx, by); NULL if any coordinate is NULL."""
    dx = col_(bx) - col_(ax)
    dy = col_(by) - col_(ay)
    return F.sqrt(dx * dx + dy * dy)


def vec_sq_dist(a: Column | str, b: Column | str) -> Column:
    """Squared Euclidean distance between two equal-length arrays of doubles."""
    diffs = F.zip_with(col_(a), col_(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)


def valid_vector(c: Column | str, dim: int) -> Column:
    """True for an array of exactly ``dim`` elements without null or NaN."""
    v = col_(c)
    return (v.isNotNull() & (F.size(v) == F.lit(dim))
            & F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e)))
