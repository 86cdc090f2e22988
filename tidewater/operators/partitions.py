"""Partition layout and skew diagnostics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import attach_row


def partition_distribution(df: DataFrame, n: int) -> DataFrame:
    """Rows per partition after spreading ``df`` round-robin over ``n`` partitions.

    Every partition id 0..n-1 appears, empty ones with 0, in id order.
    """
    counts = (df.repartition(n).select(F.spark_partition_id().alias("partition_id"))
                .groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows")))
    ids = df.sparkSession.range(n).select(F.col("id").cast("int").alias("partition_id"))
    return (ids.join(counts, on="partition_id", how="left")
               .select("partition_id", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
               .orderBy("partition_id"))


def repartition_by_key(df: DataFrame, n: int, key: str, out: str = "partition_id") -> DataFrame:
    """Hash-partition into exactly ``n`` partitions so equal keys share one; tag each row."""
    return df.repartition(n, F.col(key)).withColumn(out, F.spark_partition_id())


def key_counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def skew_report(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row count and share."""
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    report = attach_row(key_counts(df, key), total)
    return (report.where(F.col("rows") >= F.lit(min_share) * F.col("__total"))
                  .select(key, "rows", (F.col("rows") / F.col("__total")).alias("share"))
                  .orderBy(F.col("rows").desc(), F.col(key).asc()))


def salted_aggregate(df: DataFrame, key: str, value: Column, salt_buckets: int,
                     salt_source: list[str]) -> DataFrame:
    """Row count and sum of ``value`` per key, computed through a salt.

    Each row gets ``salt = hash(salt_source) % salt_buckets``; stage one groups
    by (key, salt), spreading a hot key over ``salt_buckets`` groups; stage two
    merges the partial counts and sums per key.  Equal to the plain grouped sum.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_source]),
                                            F.lit(salt_buckets)))
    partial = (salted.groupBy(key, "__salt")
                     .agg(F.count(F.lit(1)).alias("__rows"), F.sum(value).alias("__sum")))
    return (partial.groupBy(key)
                   .agg(F.sum("__rows").alias("rows"),
                        F.coalesce(F.sum("__sum"), F.lit(0.0)).alias("revenue")))
