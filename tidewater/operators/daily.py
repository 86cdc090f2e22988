"""Stored summaries by day, to which new days are added.

Each day (or month) has a folder with its own mergeable summary: moments,
sketches of users, sketches of values or counts.  Longer periods are answered by
merging days, so earlier rows are never read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct users: 0.8% standard error for a count, of all people for an overlap; exact for small groups.
USER_SKETCH = 14


def add_days(rows: DataFrame, day: str, summarise: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Add ``summarise(rows)`` for new days to the table in ``folder`` and return that table.

    ``summarise`` keeps the column ``day``.  Days that the table has already are
    skipped: each one is added whole, once, and adding it again, for instance
    after a stop, changes nothing.
    """
    stored = rows.sparkSession.read.schema(summarise(rows).schema)
    try:
        rows = rows.join(stored.parquet(folder).select(day).distinct(), day, "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    # All summaries of a day go to one file.
    summarise(rows).repartition(day).write.mode("append").partitionBy(day).parquet(folder)
    return stored.parquet(folder)


def users_by_day(rows: DataFrame, day: str, user: str) -> DataFrame:
    """``day, users``: a sketch of the different users of each day."""
    return rows.groupBy(day).agg(F.hll_sketch_agg(user, USER_SKETCH).alias("users"))


def users_in_last_days(daily: DataFrame, day: str, lengths: list[int]) -> DataFrame:
    """For each day of ``daily``, about how many different users the calendar days up to it had, for each length."""
    reached = daily.select(F.col(day).alias("seen"), "users", F.explode(F.sequence(F.lit(0), F.lit(max(lengths) - 1))).alias("ago"))
    reached = reached.withColumn(day, F.date_add("seen", F.col("ago"))).join(daily.select(day), day, "left_semi")
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("users")))).alias(f"users_{n}d")
              for n in lengths]
    return reached.groupBy(day).agg(*counts)


def people_by_day(rows: DataFrame, day: str, person: str) -> DataFrame:
    """``day, people``: a sketch of the different people of each day that can be intersected with others."""
    return rows.where(F.col(person).isNotNull()).groupBy(day).agg(F.theta_sketch_agg(person, USER_SKETCH).alias("people"))


def overlap(a: DataFrame, b: DataFrame, day: str, names: tuple[str, str, str]) -> DataFrame:
    """About how many people each day has in ``a`` only, in ``b`` only and in both, in columns of those names."""
    joined = a.select(day, F.col("people").alias("a")).join(b.select(day, F.col("people").alias("b")), day, "full")

    def size(both: Column, alone: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(F.coalesce(both, alone)), F.lit(0)).cast("bigint")

    nobody = F.lit(None).cast("binary")
    return joined.select(day, size(F.theta_difference("a", "b"), F.when(F.col("b").isNull(), F.col("a"))).alias(names[0]),
                         size(F.theta_difference("b", "a"), F.when(F.col("a").isNull(), F.col("b"))).alias(names[1]),
                         size(F.theta_intersection("a", "b"), nobody).alias(names[2]))
