"""Connected components of a link table, by alternating stars.

Each round hangs every node below the smallest neighbour of its neighbour and
then below its own smallest neighbour, until only stars around the smallest
node of each component are left.  Round results are written to the shared
folder, which also cuts the lineage.  Minima are written before they are
joined, so that both sides of each join are plain shuffles and a node with
very many links can be split over tasks.  A round uses as many tasks as the
links left to it need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.common import store
from ..session import work_path


_LINKS_PER_TASK = 1_000_000


def _lowest(edges: DataFrame, tasks: int) -> DataFrame:
    lowest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("hub"))
    return store(lowest, work_path(edges.sparkSession, "component-hubs")).coalesce(tasks)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots; a root is its component's smallest node.

    ``links`` has two columns of one ordered type.  Direction, repeats and
    links from a node to itself do not matter; links with a null are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    spark = links.sparkSession
    edges = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = store(edges.distinct(), work_path(spark, "component-links"))
    before = _state(edges)
    while before[0]:
        tasks = before[0] // _LINKS_PER_TASK + 1
        edges = edges.coalesce(tasks)
        hubs = _lowest(edges, tasks)
        large = edges.join(hubs, edges.low == hubs.node, "left").select(
            "high", F.coalesce("hub", "low").alias("low"))
        large = store(large.distinct(), work_path(spark, "component-links")).coalesce(tasks)
        hubs = _lowest(large, tasks)
        moved = large.join(hubs, large.high == hubs.node).where(F.col("low") != F.col("hub"))
        edges = moved.select(F.col("low").alias("high"), F.col("hub").alias("low")).union(
            hubs.select("node", "hub"))
        edges = store(edges.coalesce(tasks).distinct(), work_path(spark, "component-links"))
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
