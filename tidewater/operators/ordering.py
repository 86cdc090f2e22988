"""Sorts, top-k, global row numbers and unions.

``with_row_index`` numbers rows in a total order without funnelling the table
through one task: a range-partitioned sort, a per-partition running id, a
count per partition (one small row each) and broadcast prefix offsets.  The
sorted table is checkpointed to the shared folder first so both passes see
the same partitioning, even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_row_index(df: DataFrame, order: list[Column], out: str = "row_index",
                   base: int = 0) -> DataFrame:
    """Add the 0-based (or ``base``-based) position of each row in ``order``.

    ``order`` must be a total order, or ties must be between identical rows.
    """
    checkpoint_root(df.sparkSession)
    sorted_ = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    sorted_ = sorted_.checkpoint(eager=True)
    part = F.shiftright(F.col("__mid"), _LOCAL_BITS)
    counts = sorted_.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the offset table is bounded by the partition count.
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("__off"))
    local = F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (sorted_.withColumn("__part", part)
                   .join(F.broadcast(offsets), on="__part", how="inner")
                   .withColumn(out, F.coalesce(F.col("__off"), F.lit(0)) + local + F.lit(base))
                   .drop("__mid", "__part", "__off"))


def stored_order(df: DataFrame) -> list[Column]:
    """Sort keys for the order in which ``df`` was written, however its files are split for reading.

    Files by number (a longer name has a greater one), then the blocks of a
    file, then the rows of a block.  Rows that do not come straight from files
    keep the order of their partitions.
    """
    name = F.input_file_name()
    try:
        df.select(name).schema
    except AnalysisException:  # computed from several tables
        return [F.monotonically_increasing_id()]
    return [F.length(name), name, F.input_file_block_start(), F.monotonically_increasing_id()]


def sort_rows(df: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """Every row with its 1-based rank in ``order``, returned in rank order.

    The indexed rows keep their sorted partitions, and ranks are added by a
    broadcast join, so nothing is sorted again.
    """
    return with_row_index(df, order, out=rank, base=1)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order``: planned as a per-task top-k and one merge of
    at most ``k`` rows per task."""
    return df.orderBy(*order).limit(k)


def concat(frames: list[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    salt: Column, salt_buckets: int, rank_out: str = "__rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, bounded even for a huge group.

    Stage one ranks within ``(keys, salt % salt_buckets)``, so a hot group is
    spread over ``salt_buckets`` tasks; stage two ranks the at most
    ``k * salt_buckets`` survivors per group.  ``salt`` must not depend on
    partitioning (use a hash of row content).
    """
    with_salt = df.withColumn("__salt", F.pmod(salt, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*keys, "__salt").orderBy(*order)
    stage1 = with_salt.withColumn("__r1", F.row_number().over(w1)).where(F.col("__r1") <= k)
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return (stage1.withColumn(rank_out, F.row_number().over(w2))
                  .where(F.col(rank_out) <= k)
                  .drop("__salt", "__r1"))
