"""Comparing the rows of a cell with each other, in blocks of bounded size.

A cell (any group of rows that may match) has rows at home there and, where a
match may lie across a border, visitors from other cells.  A crowded cell is
cut into blocks, and every pair of blocks becomes a group of its own, so no
task holds more than two blocks, however many rows a cell has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_path
from ..shipping import ship_by_value
from .common import store

ship_by_value(__name__)


def pair_blocks(seats: DataFrame, cell: list[str], spread: Column, block_rows: int) -> DataFrame:
    """Copies of ``seats`` for every pair of blocks: its columns with ``block``, ``first`` and ``second``.

    ``seats`` has the columns of ``cell`` and a boolean ``visitor``; it is read
    twice, so it should come from a stored table.  ``spread`` deals rows to
    blocks.  Group the result by ``cell``, ``first`` and ``second``, and find the
    rows to compare with ``block_slices``.  A cell without rows at home has no
    groups.
    """
    counts = {"homes": F.count_if(~F.col("visitor")), "visits": F.count_if("visitor")}
    sizes = seats.groupBy(*cell).agg(*(n.alias(name) for name, n in counts.items()))
    crowded = sizes.where((F.col("homes") + F.col("visits") > block_rows) | (F.col("homes") == 0)).select(
        *cell, *(F.ceil(F.col(name) / block_rows).cast("int").alias(name) for name in counts))
    crowded = store(crowded, work_path(seats.sparkSession, "crowded-cells"))
    dealt = seats.join(crowded, cell, "left").withColumns(
        {"homes": F.coalesce("homes", F.lit(1)), "visits": F.coalesce("visits", F.lit(0))}).where("homes > 0")

    def one_of(count: str) -> Column:
        return F.pmod(spread, F.greatest(count, F.lit(1))).cast("int")

    # Blocks of rows at home come first.  In a cell that is not crowded, visitors share block 0.
    block = F.when(~F.col("visitor"), one_of("homes")).when(
        F.col("visits") > 0, F.col("homes") + one_of("visits")).otherwise(0)
    met = F.col("homes") + F.when(F.col("visitor"), 0).otherwise(F.col("visits"))
    dealt = dealt.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
    return dealt.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop(
        "homes", "visits", "other")


def block_slices(first: int, second: int, block: np.ndarray, visitor: np.ndarray, slice_rows: int,
                 within: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Row numbers to compare in one group of ``pair_blocks``, in slices: ``(rows, others, same)``.

    The first are at home, the second too (only if ``within``) or visitors.
    Each pair of rows comes once; in a slice with itself (``same``), the caller
    takes the pairs above the diagonal.
    """
    home = np.flatnonzero((block == first) & ~visitor)
    others = np.flatnonzero(visitor if first == second else block == second)
    if not within:
        others = others[visitor[others]]
    for i in range(0, len(home), slice_rows):
        for j in range(0, len(others), slice_rows):
            yield home[i:i + slice_rows], others[j:j + slice_rows], False
        if first == second and within:
            for j in range(i, len(home), slice_rows):
                yield home[i:i + slice_rows], home[j:j + slice_rows], i == j
