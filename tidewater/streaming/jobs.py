"""Stream forms of the statistics, sketches and windows, over a folder of files.

Each function takes the source folder and a ``root`` folder for its
checkpoint, state and sink, runs until every present file is consumed, and
returns the result after all input so far.  State is bounded by the
operator: per-key aggregates, sketch cells, a k-row sample, one digest of
at most ``2 * compression`` centroids, or the last ``w`` values per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import hashing as H
from ..operators import sketches as K
from ..operators import tdigest as TD
from ..operators.windows import epoch_micros
from ..shipping import ship_by_value
from .runner import (
    AlternatingState, batch_writer, file_stream, keep_state, last_batch, read_batches, run_until_done)

ship_by_value(__name__)

ACTIVITY_SCHEMA = ("log_id bigint, user_id bigint, session_id bigint, action string, ts timestamp_ntz, "
                   "received_at timestamp_ntz, value double, delta int, page string")


def _paths(root: str) -> tuple[str, str]:
    return f"{root}/checkpoint", f"{root}/sink"


def stream_stats(spark: SparkSession, source: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """All-history count, min, max, mean and sample variance of ``value`` per action."""
    events = file_stream(spark, source, ACTIVITY_SCHEMA, files_per_batch)
    v = F.col("value")
    state = keep_state(events.where(v.isNotNull()).groupBy("action").agg(F.var_samp(v), F.min(v), F.max(v)), _paths(root)[0])
    variance = F.when(F.col("n") > 1, F.col("m2") / (F.col("n") - 1)).otherwise(F.lit(0.0))
    return state.select("action", F.col("n").cast("bigint").alias("n"), "min", "max", F.col("avg").alias("mean"),
                        variance.alias("variance"))


def stream_net_counts(spark: SparkSession, source: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Turnstile counts: running sum of signed ``delta`` per user."""
    events = file_stream(spark, source, ACTIVITY_SCHEMA, files_per_batch)
    state = keep_state(events.where(F.col("delta").isNotNull()).groupBy("user_id").agg(F.sum("delta")), _paths(root)[0])
    return state.select("user_id", F.col("sum").alias("net_items"))


def stream_hll(spark: SparkSession, source: str, root: str, p: int = 12, files_per_batch: int = 1) -> DataFrame:
    """HyperLogLog registers per action kept as streaming state (merge by maximum)."""
    events = file_stream(spark, source, ACTIVITY_SCHEMA, files_per_batch)
    low = 32 - p
    h = H.hash32("user_id")
    rest = h.bitwiseAND(F.lit((1 << low) - 1))
    rank = F.when(rest == 0, F.lit(low + 1)).otherwise(F.lit(low + 1) - F.length(F.bin(rest)))
    regs = (events.where(F.col("user_id").isNotNull())
                  .select("action", F.shiftright(h, low).cast("int").alias("register"), rank.alias("rank"))
                  .groupBy("action", "register").agg(F.max("rank")))
    return K.hll_estimate(keep_state(regs, _paths(root)[0]).withColumnRenamed("max", "rank"), p, by=["action"])


def stream_bloom(spark: SparkSession, source: str, root: str, probes: DataFrame, probe_col: str,
                 m: int = 1 << 20, k: int = 7, files_per_batch: int = 1) -> DataFrame:
    """Bloom filter of user ids kept as streaming state (at most m / 64 words), probed at the end."""
    events = file_stream(spark, source, ACTIVITY_SCHEMA, files_per_batch)
    words = (events.where(F.col("user_id").isNotNull())
                   .select(F.explode(K.bloom_positions("user_id", m, k)).alias("__pos"))
                   .select(F.shiftright("__pos", 6).alias("word"), F.expr("shiftleft(1L, CAST(__pos & 63 AS INT))").alias("bits"))
                   .groupBy("word").agg(F.bit_or("bits")))
    return K.bloom_probe(probes, probe_col, keep_state(words, _paths(root)[0]).withColumnRenamed("bit_or", "bits"), m, k)


def stream_count_min(spark: SparkSession, source: str, root: str, probes: DataFrame, probe_col: str,
                     width: int = 2719, depth: int = 5, files_per_batch: int = 1) -> DataFrame:
    """Frequency estimates of ``probes`` from a count-min sketch of user ids kept over the stream.

    The state is the sketch alone: at most ``depth * width`` rows, twice.
    """
    events = file_stream(spark, source, ACTIVITY_SCHEMA, files_per_batch)
    checkpoint, sink = _paths(root)
    state = AlternatingState(spark, f"{sink}/state", "row int, col int, count bigint")

    def step(batch: DataFrame, batch_id: int) -> None:
        cells = K.count_min_build(batch, "user_id", width, depth)
        before = state.before(batch_id)
        state.save(cells if before is None else K.count_min_merge(before, cells), batch_id)

    run_until_done(events.writeStream.foreachBatch(step), checkpoint)
    sketch = state.latest(last_batch(spark, checkpoint))
    return K.count_min_estimate(probes, probe_col, sketch, width, depth)


def stream_reservoir(spark: SparkSession, source: str, root: str, k: int = 1000, seed: int = 7,
                     files_per_batch: int = 1) -> DataFrame:
    """Uniform k-row sample so far: the rows with the k smallest priorities.

    Priorities also depend on the micro-batch, so a row that is delivered again
    later is drawn independently, and a replayed micro-batch draws the same rows.
    """
    events = file_stream(spark, source, ACTIVITY_SCHEMA, files_per_batch)
    checkpoint, sink = _paths(root)
    state = AlternatingState(spark, f"{sink}/state", f"{ACTIVITY_SCHEMA}, __prio bigint")

    def step(batch: DataFrame, batch_id: int) -> None:
        drawn = K.reservoir_sample(batch, k, seed + (batch_id << 32), priority="__prio")
        before = state.before(batch_id)
        rows = drawn if before is None else before.unionByName(drawn)
        state.save(rows.orderBy("__prio", *batch.columns).limit(k), batch_id)

    run_until_done(events.writeStream.foreachBatch(step), checkpoint)
    return state.latest(last_batch(spark, checkpoint)).select("log_id", "user_id", "action", "ts", "value")


def stream_tdigest(spark: SparkSession, source: str, root: str, qs: list[float], compression: float = 100.0,
                   files_per_batch: int = 1) -> DataFrame:
    """Quantiles so far from one digest, into which each batch's is merged."""
    events = file_stream(spark, source, ACTIVITY_SCHEMA, files_per_batch)
    checkpoint, sink = _paths(root)
    state = AlternatingState(spark, f"{sink}/state", TD.DIGEST_SCHEMA)

    def step(batch: DataFrame, batch_id: int) -> None:
        digest, before = TD.tdigest_build(batch, "value", compression), state.before(batch_id)
        state.save(digest if before is None else TD.merge_digests(before.unionByName(digest), compression), batch_id)

    run_until_done(events.writeStream.foreachBatch(step), checkpoint)
    return TD.tdigest_quantiles(state.latest(last_batch(spark, checkpoint)), qs)


def stream_sliding_mean(spark: SparkSession, source: str, root: str, w: int = 5,
                        files_per_batch: int = 1) -> DataFrame:
    """Per user, mean of the last ``w`` values in event-time order; the state holds only
    those ``w`` values, and a late row still takes its place by time."""
    events = file_stream(spark, source, ACTIVITY_SCHEMA, files_per_batch)
    rows = (events.where(F.col("value").isNotNull())
                  .select("user_id", "log_id", "value", epoch_micros("ts").alias("__t")))
    checkpoint, sink = _paths(root)
    state = AlternatingState(spark, f"{sink}/state", "user_id bigint, log_id bigint, value double, __t bigint")
    latest = Window.partitionBy("user_id").orderBy(F.col("__t").desc(), F.col("log_id").desc())

    def step(batch: DataFrame, batch_id: int) -> None:
        before = state.before(batch_id)
        known = batch if before is None else before.unionByName(batch)
        ranked = known.withColumn("__rank", F.row_number().over(latest))
        state.save(ranked.where(F.col("__rank") <= w).drop("__rank"), batch_id)

    run_until_done(rows.writeStream.foreachBatch(step), checkpoint)
    kept = F.array_sort(F.collect_list(F.struct("__t", "log_id", "value")))  # at most w, added in the order of time
    total = F.aggregate(F.col("kept.value"), F.lit(0.0), lambda total, v: total + v)
    return state.latest(last_batch(spark, checkpoint)).groupBy("user_id").agg(kept.alias("kept")).select(
        "user_id", (total / F.size("kept")).alias("window_mean"), F.size("kept").alias("window_fill"))


def stream_time_window(spark: SparkSession, source: str, root: str, length: str = "1 hour",
                       slide: str = "15 minutes", lateness: str = "2 hours", files_per_batch: int = 1) -> DataFrame:
    """Counts and value sums in sliding event-time windows with a lateness allowance.

    Windows are appended once the watermark passes their end.  Those that are
    still open when the input is exhausted are read from the checkpointed
    state, so the result lists every window and no input is read twice.  Event
    times without a zone are taken as UTC, and so must be the session's zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") not in ("UTC", "Etc/UTC", "Z", "+00:00"):
        raise ValueError("stream_time_window needs spark.sql.session.timeZone = UTC: "
                         "elsewhere a clock change would shift its windows")
    events = file_stream(spark, source, ACTIVITY_SCHEMA, files_per_batch) \
        .withColumn("__ts", F.col("ts").cast("timestamp"))
    agg = (events.withWatermark("__ts", lateness)
                 .groupBy(F.window("__ts", length, slide).alias("w"))
                 .agg(F.count(F.lit(1)).alias("events"), F.sum("value").alias("value_sum"))
                 .select(*_bounds("w"), "events", "value_sum"))
    checkpoint, sink = _paths(root)
    run_until_done(agg.writeStream.outputMode("append").foreachBatch(batch_writer(sink)), checkpoint)
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, events bigint, value_sum double"
    state = spark.read.format("statestore").load(checkpoint)
    still_open = state.select(*_bounds("key.window"), F.col("value.count").alias("events"),
                              F.col("value.sum").alias("value_sum"))
    return read_batches(spark, sink, schema).drop("batch_id").unionByName(still_open)


def _bounds(window: str) -> list[Column]:
    return [F.col(f"{window}.{edge}").cast("timestamp_ntz").alias(f"window_{edge}") for edge in ("start", "end")]
