"""Mixing sources to target weights along a curriculum.

Every source has a weight that changes linearly over the run.  Its integral
from the start is the share of the source's target words due by then.  The
documents of a source queue in a fixed random order; where the queue reaches a
document, the inverse of that integral tells its position in training.  A
source with a target above its size queues twice.  Sorting all positions by
range gives the training order.

Queues are summed in two steps, buckets of a source first and documents within
a bucket second, so a source with a large share of all rows is spread over
many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import store
from ..operators.ordering import with_row_index
from ..session import work_path
from .texts import SPACED_WORD, id_key, text_key

MAX_REPEATS = 2
WEIGHTS = (5.0, 2.0, 1.0)
#: How far a weight moves over the run: from 1 - ramp to 1 + ramp times its mean.
RAMPS = (0.5, 0.0, -0.5)


def _cycle(index: Column, values: tuple[float, ...]) -> Column:
    return F.element_at(F.lit(list(values)), (F.pmod(index, F.lit(len(values))) + 1).cast("int"))


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[float, ...] = WEIGHTS,
                   ramps: tuple[float, ...] = RAMPS) -> DataFrame:
    """``source, source_size, target, ramp`` from rows of ``source, size``.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words.  A target stops at ``MAX_REPEATS`` times its
    source's size; what it leaves goes to the others by weight.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_row_index(totals, [F.col("source").asc_nulls_last()])
    ranked = store(ranked.withColumn("weight", _cycle(F.col("row_index"), weights))
                         .withColumn("ramp", _cycle(F.col("row_index"), ramps)), work_path(spark, "sources"))
    cap = MAX_REPEATS * F.col("source_size")
    wanted = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:  # the level rises until no further source is full
        is_full = F.col("weight") * F.lit(level) >= cap
        row = ranked.agg(F.count_if(is_full).alias("full"), F.sum(F.when(is_full, cap)).alias("given"),
                         F.sum(F.when(~is_full, F.col("weight"))).alias("open")).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (wanted - (row["given"] or 0)) / row["open"]
    return ranked.select("source", "source_size", "ramp",
                         F.least(F.col("weight") * F.lit(level), cap.cast("double")).alias("target"))


def position(due: Column, ramp: Column) -> Column:
    """When ``due`` (0 to 1) of a source's words are wanted, as a share of the run.

    By time t a weight of mean 1 has summed to ``(1 - ramp) t + ramp t^2``.
    """
    slope = 1 - ramp
    return 2 * due / (slope + F.sqrt(slope * slope + 4 * ramp * due))


def training_positions(docs: DataFrame, share: float = 1.5) -> DataFrame:
    """How often, and when, the mix takes each row.

    Returns ``doc_id, source, text_key, size, source_size, target, taken, positions``.
    ``size`` counts words (a null text has none), ``positions`` has an entry
    between 0 and 1 for each time the document is taken, ``taken`` is the words
    it gives in all.  Documents are taken whole: a source misses its target by
    half a document at most.  The order within a source comes from hashes of id
    and text, so reruns agree; repeated rows are queued one after the other.
    """
    spark = docs.sparkSession
    sizes = docs.select("doc_id", "source", text_key().alias("text_key"),
                        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(SPACED_WORD)).cast("long").alias("size"))
    sizes = store(sizes.withColumn("ticket", F.xxhash64("doc_id", "text_key")), work_path(spark, "document-sizes"))
    buckets = math.isqrt(sizes.count()) + 1  # as many as a bucket has rows
    sizes = sizes.withColumn("bucket", F.pmod("ticket", F.lit(buckets)))
    targets = source_targets(sizes, share)

    queue = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
                  .withColumn("ahead", F.coalesce(F.sum("words").over(queue), F.lit(0))))
    ahead = ahead.join(targets.withColumnRenamed("source", "__of"), F.col("source").eqNullSafe(F.col("__of")))
    ahead = store(ahead.select(F.col("source").alias("__source"), F.col("bucket").alias("__bucket"), "ahead",
                               "source_size", "target", "ramp"), work_path(spark, "queues"))

    inside = (Window.partitionBy("source", "bucket").orderBy("ticket", "doc_id", "text_key")
                    .rowsBetween(Window.unboundedPreceding, -1))
    queued = sizes.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    queued = queued.join(ahead, F.col("source").eqNullSafe(F.col("__source")) & (F.col("bucket") == F.col("__bucket")))
    middle = F.col("ahead") + F.col("before") + F.col("size") / 2
    turns = F.array(*(middle + F.col("source_size") * k for k in range(MAX_REPEATS)))
    taken = F.filter(turns, lambda at: (F.col("size") > 0) & (at <= F.col("target")))
    return queued.select(
        "doc_id", "source", "text_key", "size", "source_size", "target", (F.size(taken) * F.col("size")).alias("taken"),
        F.transform(taken, lambda at: position(at / F.col("target"), F.col("ramp"))).alias("positions"))


def mix_documents(docs: DataFrame, share: float = 1.5) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix takes it; all columns stay."""
    keys = ["__id_key", "__text_key", "__source_key"]
    source_key = F.xxhash64("source").alias("__source_key")
    turns = training_positions(docs, share).groupBy(id_key(), F.col("text_key").alias("__text_key"), source_key).agg(
        F.flatten(F.collect_list("positions")).alias("__positions"))
    # Copies of a row share its turns: one of them stands for all.
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy("__text_key"))
    rows = docs.select("*", id_key(), text_key(), source_key).withColumn("__copy", copy).where("__copy = 1")
    taken = rows.join(turns, keys).withColumn("__position", F.explode("__positions"))
    return taken.orderBy("__position", "__id_key").select(*docs.columns)
