"""Grouped and global aggregates.

Every aggregate here is algebraic (sum, count, min, max, central moments), so
Spark computes a partial result per task before the shuffle: a key holding a
third of all rows costs one partial row per task, not a third of the data in
one task.  NaN counts as missing everywhere (it is turned into NULL first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import scalar as S


def column_totals(df: DataFrame, value: str) -> DataFrame:
    """``total_sum`` of a column (NULL/NaN skipped, 0.0 if none), ``total_count`` of all
    rows and their ratio ``avg_price`` (NULL for an empty table)."""
    total = F.coalesce(F.sum(S.nan_to_null(value)), F.lit(0.0))
    count = F.count(F.lit(1))
    return (df.agg(total.alias("total_sum"), count.alias("total_count"))
              .select("total_sum", "total_count",
                      F.try_divide(F.col("total_sum"), F.col("total_count").cast("double")).alias("avg_price")))


def revenue_total(df: DataFrame, price: str = "price", quantity: str = "quantity",
                  condition: Column | None = None) -> DataFrame:
    """Sum of ``price * quantity`` (0.0 if none) and the row count, optionally filtered.

    Select and filter before calling, so that only the needed columns are scanned
    and the filter reaches the Parquet reader.
    """
    if condition is not None:
        df = df.where(condition)
    revenue = S.nan_to_null(price) * F.col(quantity)
    return df.agg(F.coalesce(F.sum(revenue), F.lit(0.0)).alias("revenue"),
                  F.count(F.lit(1)).alias("rows"))


def group_sum(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Sum of ``value`` per ``key`` value, NULL key kept as its own group."""
    return df.groupBy(key).agg(F.sum(value).alias(out))


def filtered_group_mean(df: DataFrame, condition: Column, key: str, value: str, out: str) -> DataFrame:
    """Mean of ``value`` per ``key`` over the rows meeting ``condition``."""
    return df.where(condition).groupBy(key).agg(F.avg(value).alias(out))


def group_score_stats(df: DataFrame, key: str = "category", price: str = "price",
                      quantity: str = "quantity") -> DataFrame:
    """Mean, sum and count of ``sqrt(price) * ln(1 + quantity)`` per non-null key.

    The score is undefined for a NULL/NaN/negative price or a NULL quantity
    at or below -1; such rows still make their group appear.
    """
    p = F.col(price)
    q = F.col(quantity)
    defined = p.isNotNull() & ~F.isnan(p) & (p >= 0) & q.isNotNull() & (q > -1)
    score = F.when(defined, F.sqrt(p) * F.log1p(q.cast("double")))
    return (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.avg(score).alias("score_mean"),
                   F.coalesce(F.sum(score), F.lit(0.0)).alias("score_sum"),
                   F.count(score).alias("score_count")))


def binned_revenue(df: DataFrame, key: str = "category", price: str = "price",
                   quantity: str = "quantity", edges=S.PRICE_EDGES, labels=S.PRICE_LABELS) -> DataFrame:
    """Revenue statistics per key and right-closed price band.

    Rows without a band (price NULL, NaN or outside the edges) or without a key
    are dropped.  The mean is the true mean over all input rows of a group; the
    partial/final split Spark plans makes the result independent of how the
    input is divided into files.
    """
    band = S.right_closed_band(price, edges, labels)
    revenue = F.col(price) * F.col(quantity)
    return (df.select(F.col(key), band.alias("price_bin"), revenue.alias("__rev"), F.col(quantity))
              .where(F.col(key).isNotNull() & F.col("price_bin").isNotNull())
              .groupBy(key, "price_bin")
              .agg(F.coalesce(F.sum("__rev"), F.lit(0.0)).alias("revenue_sum"),
                   F.avg("__rev").alias("revenue_mean"),
                   F.count("__rev").alias("revenue_count"),
                   F.sum(quantity).alias("quantity_sum")))


def find_duplicates(df: DataFrame, column: str, out: str = "occurrences") -> DataFrame:
    """Each non-null value held by two or more rows, once, with its row count."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias(out))
              .where(F.col(out) > 1))


def word_count(df: DataFrame, text: str, pattern: str = r"\s+", ordered: bool = True) -> DataFrame:
    """Lower-cased token counts; tokens split on ``pattern``, empty tokens dropped.

    Punctuation stays part of a token.  Ordered by count descending, then word.
    """
    words = (df.where(F.col(text).isNotNull())
               .select(F.explode(F.split(F.lower(F.col(text)), pattern)).alias("word"))
               .where(F.col("word") != ""))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()) if ordered else counts


def min_max(df: DataFrame, value: str, prefix: str = "") -> DataFrame:
    """Smallest and largest value (NULL and NaN skipped); +inf / -inf when there is none."""
    v = S.nan_to_null(value)
    return df.agg(F.coalesce(F.min(v), F.lit(float("inf"))).alias(f"min_{prefix}"),
                  F.coalesce(F.max(v), F.lit(float("-inf"))).alias(f"max_{prefix}"))


def moments_columns(v: Column) -> list[Column]:
    """n, mean, sample and population variance, std, min and max of one column.

    Spark's central-moment aggregates merge partial states with Chan's update,
    so a large shared offset does not cost precision.
    """
    var_s = F.coalesce(F.var_samp(v), F.lit(0.0))
    return [F.count(v).alias("n"),
            F.coalesce(F.avg(v), F.lit(0.0)).alias("mean"),
            var_s.alias("variance"),
            F.coalesce(F.var_pop(v), F.lit(0.0)).alias("variance_pop"),
            F.sqrt(var_s).alias("std"),
            F.min(v).alias("min"),
            F.max(v).alias("max")]


def moments(df: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """One-pass count, mean, variance (sample; 0.0 below two values), population
    variance, std, min and max, optionally per group."""
    cols = moments_columns(S.nan_to_null(value))
    return df.groupBy(*by).agg(*cols) if by else df.agg(*cols)


def distinct_values(df: DataFrame, key: str, item: str, rows_out: str = "rows",
                    distinct_out: str = "distinct_users") -> DataFrame:
    """Per key value: row count and the exact number of distinct ``item`` values."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(rows_out),
                               F.count_distinct(F.col(item)).alias(distinct_out))
