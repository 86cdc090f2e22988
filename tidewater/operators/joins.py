"""Joins: the star-join sales summary and key membership.

Neither side gets a broadcast hint: dimension tables here grow with the data,
so the planner (and AQE at run time, from measured sizes) chooses between a
broadcast hash join and a sort-merge join.  Filters are applied before the
join so they reach both scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def money(c):
    """Exact two-decimal amount of a double price (rounded to cents)."""
    return F.col(c).cast(MONEY) if isinstance(c, str) else c.cast(MONEY)


def star_join_summary(facts: DataFrame, dim: DataFrame, key: str, fact_filter, dim_filter,
                      group: str, price: str = "price", quantity: str = "quantity") -> DataFrame:
    """Inner-join facts to a filtered dimension, then per ``group``: count, rounded total
    and rounded mean of ``price * quantity``, largest total first.

    ``price`` must be in whole cents, as prices are; amounts are then summed as
    decimals, and the half-up rounding to cents is exact.
    """
    p = F.col(price)
    amount = F.when(~F.isnan(p), money(p) * F.col(quantity).cast("decimal(20,0)"))
    kept_dim = dim.where(dim_filter).select(key)
    joined = facts.where(fact_filter & F.col(key).isNotNull()).join(kept_dim, on=key, how="inner")
    summary = joined.groupBy(group).agg(F.count(F.lit(1)).alias("num_sales"),
                                        F.sum(amount).alias("__s"), F.count(amount).alias("__c"))
    # Half-up rounding of the mean to cents in integer arithmetic: no binary rounding.
    cents = (F.abs(F.col("__s")) * F.lit(100)).cast("decimal(38,0)").alias("__cents")
    mean_cents = F.expr("(2 * __cents + __c) div (2 * __c)")
    return (summary.select(group, "num_sales", "__s", "__c", cents)
                   .select(group, "num_sales",
                           F.coalesce(F.col("__s"), F.lit(0)).cast("double").alias("total"),
                           F.when(F.col("__c") > 0, F.signum(F.col("__s").cast("double")) * mean_cents / F.lit(100.0))
                            .alias("mean"))
                   .orderBy(F.col("total").desc(), F.col(group).asc()))


def membership(probes: DataFrame, probe_key: str, keys: DataFrame, key: str, out: str = "is_known") -> DataFrame:
    """Each distinct non-null probe value, flagged true when it occurs in ``keys``."""
    distinct_probes = probes.select(probe_key).where(F.col(probe_key).isNotNull()).distinct()
    known = keys.select(F.col(key).alias(probe_key)).where(F.col(probe_key).isNotNull()) \
                .distinct().withColumn("__hit", F.lit(True))
    return (distinct_probes.join(known, on=probe_key, how="left")
                           .select(probe_key, F.coalesce(F.col("__hit"), F.lit(False)).alias(out)))
