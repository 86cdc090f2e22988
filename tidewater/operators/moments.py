"""Count, mean, spread and extremes as stored states that merge.

A state is a row with ``n``, ``mean``, ``m2`` (squared deviations from the mean,
added up), ``min`` and ``max``.  States of parts give the state of the whole
without reading the values again, so a table of daily states answers for any
range of days.  Means are compared with each other, never squared on their own,
so values with a large common offset keep their precision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATE = ["n", "mean", "m2", "min", "max"]


def state_columns(value: Column) -> list[Column]:
    """Aggregates that form the state of a group's values."""
    columns = F.count(value), F.avg(value), F.var_pop(value) * F.count(value), F.min(value), F.max(value)
    return [c.alias(name) for name, c in zip(STATE, columns)]


def joined(n_a: Column, mean_a: Column, m2_a: Column, n_b: Column, mean_b: Column, m2_b: Column) -> tuple[Column, Column]:
    """Mean and ``m2`` of two parts together; the first part may be empty (no rows, nulls)."""
    n, apart = n_a + n_b, mean_b - mean_a
    mean = F.when(n_a > 0, mean_a + apart * n_b / n).otherwise(mean_b)
    m2 = F.when(n_a > 0, m2_a + m2_b + apart * apart * n_a * n_b / n).otherwise(m2_b)
    return mean, m2


def merge_states(states: DataFrame, keys: list[str]) -> DataFrame:
    """One state for each group of ``keys`` from the states of its parts."""
    group = Window.partitionBy(*keys)
    placed = states.withColumn("__mean", F.sum(F.col("mean") * F.col("n")).over(group) / F.sum("n").over(group))
    between = F.col("n") * (F.col("mean") - F.col("__mean")) ** 2
    return placed.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.first("__mean").alias("mean"), F.sum(F.col("m2") + between).alias("m2"),
        F.min("min").alias("min"), F.max("max").alias("max"))


def states_so_far(states: DataFrame, keys: list[str], order: str, prefix: str, with_own: bool = True) -> DataFrame:
    """``states`` with the state of all parts up to each one in ``order``, in columns named with ``prefix``.

    Without ``with_own``, the part itself is left out; the first one then has
    ``n`` 0 and nulls.
    """
    group = Window.partitionBy(*keys).orderBy(order)
    so_far = group.rowsBetween(Window.unboundedPreceding, 0 if with_own else -1)
    start = F.first("mean").over(group.rowsBetween(Window.unboundedPreceding, 0))
    moved = F.col("mean") - F.col("__start")
    placed = states.withColumn("__start", start).withColumns({
        "__n": F.coalesce(F.sum("n").over(so_far), F.lit(0)),
        "__s1": F.sum(F.col("n") * moved).over(so_far),
        "__s2": F.sum(F.col("m2") + F.col("n") * moved * moved).over(so_far),
        f"{prefix}min": F.min("min").over(so_far), f"{prefix}max": F.max("max").over(so_far)})
    some = F.nullif("__n", F.lit(0))
    return placed.withColumns({
        f"{prefix}n": F.col("__n"), f"{prefix}mean": F.col("__start") + F.col("__s1") / some,
        f"{prefix}m2": F.greatest(F.col("__s2") - F.col("__s1") * F.col("__s1") / some, F.lit(0.0))}).drop(
        "__start", "__n", "__s1", "__s2")


def deviation(n: str | Column, m2: str | Column) -> Column:
    """Sample standard deviation from a state; 0.0 for a single value."""
    n, m2 = (F.col(c) if isinstance(c, str) else c for c in (n, m2))
    return F.when(n > 1, F.sqrt(m2 / (n - 1))).otherwise(F.lit(0.0))
