"""Per-key sliding and running windows over an event-time order.

A plain ``Window.partitionBy(user)`` sends all rows of one user to one task;
an automated user holding a large share of the table would then serialise
the job.  These operators split each key's timeline into time buckets
(``chunk``, default one day) and window within ``(key, bucket)``:

* row frames (last ``w`` rows): rows whose frame lies inside their bucket are
  final.  The first ``w - 1`` rows of each bucket are recomputed from a small
  table holding only the first and last ``w - 1`` rows of every bucket,
  which contains every predecessor those rows need;
* running (prefix) statistics: per-bucket summaries are combined over earlier
  buckets (Chan's merge for the variance) and merged into the in-bucket
  running state;
* time frames (last ``T``): rows of the last ``T`` of a bucket are copied into
  the next bucket as context, so each bucket is self-contained.

Rows with a NULL value are left out.  The order is ``order`` (time first, then
a tie-breaker); rows equal in all order columns must be identical copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .moments import joined, state_columns, states_so_far

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp's wall-clock value.

    Built from the calendar date and the time of day, so no session time zone
    (and no daylight-saving gap) enters the arithmetic.
    """
    c = (F.col(ts) if isinstance(ts, str) else ts).cast("timestamp_ntz")
    day = F.unix_date(F.to_date(c)).cast("bigint") * F.lit(DAY_US)
    clock = (F.hour(c).cast("bigint") * F.lit(HOUR_US) + F.minute(c).cast("bigint") * F.lit(60_000_000)
             + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint"))
    return day + clock


def _bucketed(df: DataFrame, value: str, ts: str, chunk_us: int) -> DataFrame:
    return (df.where(F.col(value).isNotNull())
              .withColumn("__t", epoch_micros(ts))
              .withColumn("__b", F.floor(F.col("__t") / F.lit(chunk_us)).cast("bigint")))


def _row_frame(df: DataFrame, key: str, order: list[str], value: str, w: int, chunk_us: int,
               outputs: dict, keep: list[str]) -> DataFrame:
    if w < 1:
        raise ValueError("window size must be at least 1")
    base = _bucketed(df, value, order[0], chunk_us)
    order_cols = [F.col(c) for c in order]
    in_bucket = Window.partitionBy(key, "__b").orderBy(*order_cols)
    frame = in_bucket.rowsBetween(-(w - 1), 0)
    local = (base.withColumn("__rn", F.row_number().over(in_bucket))
                 .withColumn("__cnt", F.count(F.lit(1)).over(Window.partitionBy(key, "__b")))
                 .withColumns({name: fn(F.col(value), frame) for name, fn in outputs.items()}))
    names = [*keep, *outputs]
    interior = local.where(F.col("__rn") >= w).select(*names)
    # First and last w-1 rows of every bucket: at most 2(w-1) rows per bucket.
    edges = local.where((F.col("__rn") < w) | (F.col("__rn") > F.col("__cnt") - (w - 1))) \
                 .drop(*outputs)
    across = Window.partitionBy(key).orderBy(F.col("__b"), *order_cols).rowsBetween(-(w - 1), 0)
    fixed = (edges.withColumns({name: fn(F.col(value), across) for name, fn in outputs.items()})
                  .where(F.col("__rn") < w).select(*names))
    return interior.unionByName(fixed)


def sliding_mean(df: DataFrame, key: str, order: list[str], value: str, w: int,
                 keep: list[str], chunk_us: int = DAY_US) -> DataFrame:
    """Mean of the row's value and up to ``w - 1`` values before it, with the fill count."""
    outputs = {"window_fill": lambda v, w: F.count(v).over(w).cast("int"),
               "window_mean": lambda v, w: F.avg(v).over(w)}
    return _row_frame(df, key, order, value, w, chunk_us, outputs, keep)


def sliding_min_max(df: DataFrame, key: str, order: list[str], value: str, w: int,
                    keep: list[str], chunk_us: int = DAY_US) -> DataFrame:
    """Minimum and maximum of the row's value and up to ``w - 1`` values before it."""
    outputs = {"win_min": lambda v, w: F.min(v).over(w), "win_max": lambda v, w: F.max(v).over(w)}
    return _row_frame(df, key, order, value, w, chunk_us, outputs, keep)


def running_stats(df: DataFrame, key: str, order: list[str], value: str, keep: list[str],
                  chunk_us: int = DAY_US) -> DataFrame:
    """Prefix count, min, max, mean and sample variance (0.0 for one value) after each row."""
    base = _bucketed(df, value, order[0], chunk_us)
    v = F.col(value)
    running = Window.partitionBy(key, "__b").orderBy(*[F.col(c) for c in order]) \
                    .rowsBetween(Window.unboundedPreceding, 0)
    carry_key = [] if key in keep else [key]
    local = base.select(*keep, *carry_key, "__b",
                        F.count(v).over(running).alias("__n"),
                        F.avg(v).over(running).alias("__mean"),
                        (F.var_pop(v).over(running) * F.count(v).over(running)).alias("__m2"),
                        F.min(v).over(running).alias("__min"),
                        F.max(v).over(running).alias("__max"))
    # What came before each bucket, from one row for each (small table).
    buckets = states_so_far(base.groupBy(key, "__b").agg(*state_columns(v)), [key], "__b", "__before_", with_own=False)
    buckets = buckets.select(key, "__b", *(c for c in buckets.columns if c.startswith("__before_")))
    j = local.join(buckets, on=[key, "__b"], how="inner")
    mean, m2 = joined(*(F.col(f"{part}{c}") for part in ("__before_", "__") for c in ("n", "mean", "m2")))
    n = F.col("__before_n") + F.col("__n")
    return j.select(*keep, n.alias("n"),
                    F.least("__before_min", "__min").alias("run_min"),
                    F.greatest("__before_max", "__max").alias("run_max"),
                    mean.alias("run_mean"),
                    F.when(n > 1, m2 / (n - 1)).otherwise(F.lit(0.0)).alias("run_variance"))


def sliding_time_mean(df: DataFrame, key: str, ts: str, value: str, span_us: int,
                      keep: list[str], chunk_us: int = DAY_US) -> DataFrame:
    """Count and mean of the key's values with time in ``(t - span, t]`` for each row."""
    chunk_us = max(chunk_us, span_us)
    base = _bucketed(df, value, ts, chunk_us).withColumn("__carry", F.lit(False))
    next_start = (F.col("__b") + 1) * F.lit(chunk_us)
    carried = (base.where(F.col("__t") > next_start - F.lit(span_us))
                   .withColumn("__b", F.col("__b") + 1)
                   .withColumn("__carry", F.lit(True)))
    frame = Window.partitionBy(key, "__b").orderBy("__t").rangeBetween(-(span_us - 1), 0)
    v = F.col(value)
    return (base.unionByName(carried)
                .withColumn("window_count", F.count(v).over(frame))
                .withColumn("window_mean", F.avg(v).over(frame))
                .where(~F.col("__carry"))
                .select(*keep, "window_count", "window_mean"))


def sessions(df: DataFrame, key: str, order: list[str], gap_us: int, last: str, chunk_us: int = DAY_US) -> DataFrame:
    """Runs of each key's rows without a gap of ``gap_us`` or more: start, end, number of events and the last ``last``.

    Rows are first put together within time buckets, so a busy key is spread
    over many tasks; only the bucket's sessions are then joined across edges.
    """
    t = epoch_micros(order[0])
    rows = df.withColumn("__t", t).withColumn("__b", F.floor(F.col("__t") / F.lit(chunk_us)))

    def cut(parts: DataFrame, group: list[str], by: list[str], end: str) -> DataFrame:
        """Adds ``__run``, the number of the run within ``group``."""
        line = Window.partitionBy(*group).orderBy(*by)
        opens = F.coalesce(F.col("__t") - F.lag(end).over(line) >= gap_us, F.lit(True))
        return parts.withColumn("__opens", opens.cast("int")).withColumn("__run", F.sum("__opens").over(line))

    place = F.struct(*order)
    local = cut(rows, [key, "__b"], order, "__t").groupBy(key, "__b", "__run").agg(
        F.min("__t").alias("__t"), F.max("__t").alias("__end"), F.min(order[0]).alias("session_start"),
        F.max(order[0]).alias("session_end"), F.count(F.lit(1)).alias("events"), F.max_by(last, place).alias("__last"))
    return cut(local.drop("__run"), [key], ["__t"], "__end").groupBy(key, "__run").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        ((F.max("__end") - F.min("__t")) / 1_000_000).alias("length_seconds"),
        F.sum("events").alias("events"), F.max_by("__last", "__t").alias(f"last_{last}")).drop("__run")
