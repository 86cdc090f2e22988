"""Windows over a whole table in one order, without a key.

A plain window without ``partitionBy`` sends the table to one task.  Here the
rows are numbered in order first (``ordering.with_row_index``) and cut into
pieces of equal length.  Each piece gets what it needs from before: the last
rows of its predecessor for a sliding window, one row of statistics for a
running one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .moments import joined, state_columns, states_so_far
from .ordering import with_row_index

PIECE_ROWS = 1 << 20


def numbered(df: DataFrame, order: list[str], value: str) -> DataFrame:
    """Rows with a finite ``value``, and their place ``n`` in ``order``, from 1."""
    v = F.col(value)
    return with_row_index(df.where(v.isNotNull() & (F.abs(v) < float("inf"))), [F.col(c) for c in order], out="n", base=1)


def _piece(size: int) -> Column:
    return F.floor((F.col("n") - 1) / size)


def sliding(series: DataFrame, value: str, w: int, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Adds ``window_mean``, ``window_min`` and ``window_max`` over the last ``w`` values, the row's own included.

    The order is cut into stretches of ``w`` rows.  A window is the end of one
    stretch and the start of the next, and both are running aggregates, so a
    row costs the same however long the window is.
    """
    if w < 1:
        raise ValueError("window size must be at least 1")
    size = math.ceil(piece_rows / w) * w
    place, own = (F.col("n") - 1) % size, _piece(size)
    rows = series.withColumn("__piece", F.explode(
        F.when(place >= size - w, F.array(own, own + 1)).otherwise(F.array(own))))  # the next piece looks back here
    rows = rows.withColumn("__stretch", F.floor((F.col("n") - 1) / w))
    stretch = Window.partitionBy("__piece", "__stretch")
    start, end = (stretch.orderBy(c).rowsBetween(Window.unboundedPreceding, 0) for c in (F.asc("n"), F.desc("n")))
    back = Window.partitionBy("__piece").orderBy("n")
    aggregates = {"sum": F.sum, "min": F.min, "max": F.max}
    rows = rows.withColumns({f"__end_{name}": f(value).over(end) for name, f in aggregates.items()})
    rows = rows.withColumns({f"__start_{name}": f(value).over(start) for name, f in aggregates.items()})
    divided = F.col("n") % w != 0  # else the window is a whole stretch
    rows = rows.withColumns({f"__end_{name}": F.when(divided, F.lag(f"__end_{name}", w - 1).over(back)) for name in aggregates})
    total = F.col("__start_sum") + F.coalesce("__end_sum", F.lit(0.0))
    return rows.where(F.col("__piece") == own).withColumns({
        "window_mean": total / F.least("n", F.lit(w)), "window_min": F.least("__start_min", "__end_min"),
        "window_max": F.greatest("__start_max", "__end_max")}).select(*series.columns, "window_mean", "window_min", "window_max")


def running(series: DataFrame, value: str, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Adds ``run_min``, ``run_max``, ``run_mean`` and ``run_variance`` (sample; 0.0 for one value) over all values so far."""
    rows = series.withColumn("__piece", _piece(piece_rows))
    so_far = Window.partitionBy("__piece").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    v = F.col(value).cast("double")
    local = rows.withColumns({"__n": F.count(v).over(so_far), "__mean": F.avg(v).over(so_far),
                              "__m2": F.var_pop(v).over(so_far) * F.count(v).over(so_far),
                              "__min": F.min(v).over(so_far), "__max": F.max(v).over(so_far)})
    # One row for each piece: a millionth of the table.
    pieces = states_so_far(rows.groupBy("__piece").agg(*state_columns(v)), [], "__piece", "__before_", with_own=False)
    pieces = pieces.select("__piece", *(c for c in pieces.columns if c.startswith("__before_")))
    merged = local.join(pieces, "__piece")
    mean, m2 = joined(*(F.col(f"{part}{c}") for part in ("__before_", "__") for c in ("n", "mean", "m2")))
    return merged.withColumns({
        "run_min": F.least("__before_min", "__min"), "run_max": F.greatest("__before_max", "__max"), "run_mean": mean,
        "run_variance": F.when(F.col("n") > 1, m2 / (F.col("n") - 1)).otherwise(F.lit(0.0))}).select(
        *series.columns, "run_min", "run_max", "run_mean", "run_variance")
