"""Sketch jobs over the activity log, purchases, shoppers and trips.

Sketch states are written to the shared folder (``spark.checkpoint.dir``)
and read back before they are queried, so they can be kept, shipped and
merged with states built elsewhere.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sketches as K
from ..operators import tdigest as TD
from ..operators.common import attach_row, store
from ..session import work_path
from ..tables import load

BLOOM_M = 1 << 20
BLOOM_K = 7
CM_WIDTH = 2719
CM_DEPTH = 5
HLL_P = 12
KMV_K = 1024
QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "activity_log").select("user_id")


def bloom_build(spark: SparkSession, data_dir: str, m: int = BLOOM_M, k: int = BLOOM_K) -> DataFrame:
    """Bit table ``(word, bits)`` of a Bloom filter over the activity log's user ids."""
    return K.bloom_build(_users(spark, data_dir), "user_id", m, k)


def bloom_probe(spark: SparkSession, data_dir: str, m: int = BLOOM_M, k: int = BLOOM_K) -> DataFrame:
    """Shopper ids probed against a stored Bloom filter of activity-log user ids."""
    bits = store(K.bloom_build(_users(spark, data_dir), "user_id", m, k), work_path(spark, "bloom"))
    shoppers = load(spark, data_dir, "shoppers").select("customer_id")
    return K.bloom_probe(shoppers, "customer_id", bits, m, k)


def count_min_build(spark: SparkSession, data_dir: str, width: int = CM_WIDTH,
                    depth: int = CM_DEPTH) -> DataFrame:
    """Counter table ``(row, col, count)`` of a count-min sketch of activity-log user ids."""
    return K.count_min_build(_users(spark, data_dir), "user_id", width, depth)


def count_min_estimate(spark: SparkSession, data_dir: str, width: int = CM_WIDTH,
                       depth: int = CM_DEPTH) -> DataFrame:
    """Estimated row count per activity-log user from a stored count-min sketch."""
    users = _users(spark, data_dir)
    sketch = store(K.count_min_build(users, "user_id", width, depth), work_path(spark, "count-min"))
    return K.count_min_estimate(users, "user_id", sketch, width, depth)


def hll_distinct(spark: SparkSession, data_dir: str, p: int = HLL_P) -> DataFrame:
    """HyperLogLog estimate of distinct users per action."""
    log = load(spark, data_dir, "activity_log").select("action", "user_id")
    return K.hll_distinct(log, "user_id", p, by=["action"])


def hll_estimate_sql(p: int, table: str = "activity_log", item: str = "user_id", by: str = "action") -> str:
    """DuckDB text of the same HyperLogLog estimate (same hash, registers and correction)."""
    low = 32 - p
    m = 1 << p
    alpha = 0.7213 / (1.0 + 1.079 / m)
    return f"""
WITH h AS (
  SELECT {by}, ('0x' || substr(sha256(CAST({item} AS VARCHAR)), 1, 8))::UBIGINT AS h
  FROM {table} WHERE {item} IS NOT NULL),
r AS (
  SELECT {by}, h >> {low} AS register,
         CASE WHEN (h & {(1 << low) - 1}) = 0 THEN {low + 1}
              ELSE {low + 1} - (floor(log2(h & {(1 << low) - 1}))::INTEGER + 1) END AS rank
  FROM h),
g AS (SELECT {by}, register, max(rank) AS rank FROM r GROUP BY {by}, register),
s AS (SELECT {by}, {m} - count(*) AS empty, sum(pow(2.0, -rank)) + ({m} - count(*)) AS harmonic
      FROM g GROUP BY {by})
SELECT {by},
       CASE WHEN {alpha!r}::DOUBLE * {m * m} / harmonic <= {2.5 * m} AND empty > 0
            THEN {m} * ln({m} / empty) ELSE {alpha!r}::DOUBLE * {m * m} / harmonic END AS estimate
FROM s
"""


HLL_DISTINCT_SQL = hll_estimate_sql(HLL_P)


def tdigest_quantiles(spark: SparkSession, data_dir: str, compression: float = 100.0) -> DataFrame:
    """Approximate fare quantiles from a stored, mergeable t-digest."""
    fares = load(spark, data_dir, "trips").select("fare_amount")
    digest = store(TD.tdigest_build(fares, "fare_amount", compression), work_path(spark, "tdigest"))
    return TD.tdigest_quantiles(digest, QUANTILES)


def kmv_distinct(spark: SparkSession, data_dir: str, k: int = KMV_K) -> DataFrame:
    """Distinct customers per country (NULL country kept) from the k smallest hashes."""
    purchases = load(spark, data_dir, "purchases").select("country", "customer_id")
    return K.kmv_distinct(purchases, "customer_id", k, by=["country"])


def heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Users with more than ``share`` of all activity-log rows, with exact counts."""
    return K.heavy_hitters(_users(spark, data_dir), "user_id", share)


HEAVY_HITTERS_SQL = """
SELECT user_id, count(*) AS count FROM activity_log GROUP BY user_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM activity_log)
"""


def join_size_estimate(spark: SparkSession, data_dir: str, width: int = CM_WIDTH,
                       depth: int = CM_DEPTH) -> DataFrame:
    """Size of purchases joined to the activity log on customer, from two count-min sketches."""
    a = K.count_min_build(load(spark, data_dir, "purchases").select("customer_id"), "customer_id", width, depth)
    b = K.count_min_build(_users(spark, data_dir), "user_id", width, depth)
    return K.count_min_inner_product(a, b, depth)


def reservoir_sample(spark: SparkSession, data_dir: str, k: int = 1000, seed: int = 7) -> DataFrame:
    """Uniform sample of exactly ``min(k, n)`` activity-log rows."""
    return K.reservoir_sample(load(spark, data_dir, "activity_log"), k, seed)


def sample_per_action(spark: SparkSession, data_dir: str, k: int = 1000, seed: int = 7) -> DataFrame:
    """Uniform sample of up to ``k`` activity-log rows of each action."""
    return K.reservoir_sample(load(spark, data_dir, "activity_log"), k, seed, by=["action"])


def user_action_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every shopper and action: may it have happened, and about how often.

    Each action has a stored Bloom filter and count-min sketch of its own, which
    can be merged with those of other days.
    """
    log = load(spark, data_dir, "activity_log").select("action", F.col("user_id").alias("customer_id"))
    by = ["action"]
    bits = store(K.bloom_build(log, "customer_id", BLOOM_M, BLOOM_K, by), work_path(spark, "action-filters"))
    counts = store(K.count_min_build(log, "customer_id", CM_WIDTH, CM_DEPTH, by=by), work_path(spark, "action-counts"))
    actions = [r["action"] for r in counts.select("action").distinct().collect()]  # the log's few kinds of action
    pairs = load(spark, data_dir, "shoppers").select(
        "customer_id", F.explode(F.lit(actions).cast("array<string>")).alias("action"))
    seen = K.bloom_probe(pairs, "customer_id", bits, BLOOM_M, BLOOM_K, by=by)
    often = K.count_min_estimate(pairs, "customer_id", counts, CM_WIDTH, CM_DEPTH, by=by)
    return seen.join(often, ["customer_id", "action"]).select("customer_id", "action", "maybe_present", "estimate")


def sketch_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates against exact answers for two sizes of each sketch.

    bloom: false-positive rate among shoppers absent from the log (exact =
    their number); count_min: mean over users of (estimate - true) / N (exact =
    N); hll: relative error of the distinct-user estimate (exact = distinct users).
    """
    users = _users(spark, data_dir)
    shoppers = load(spark, data_dir, "shoppers").select("customer_id")
    distinct_users = users.where(F.col("user_id").isNotNull()).distinct()
    absent = shoppers.join(distinct_users.withColumnRenamed("user_id", "customer_id"),
                           on="customer_id", how="left_anti")
    true_counts = users.where(F.col("user_id").isNotNull()).groupBy("user_id") \
                       .agg(F.count(F.lit(1)).alias("__true"))
    total_rows = users.agg(F.count(F.lit(1)).alias("__n"))
    parts = []
    for m in (1 << 16, 1 << 20):
        bits = K.bloom_build(users, "user_id", m, BLOOM_K)
        probed = K.bloom_probe(absent, "customer_id", bits, m, BLOOM_K)
        parts.append(probed.agg(F.lit("bloom").alias("sketch"), F.lit(m).cast("bigint").alias("size"),
                                F.count(F.lit(1)).alias("exact"),
                                F.coalesce(F.avg(F.col("maybe_present").cast("double")), F.lit(0.0))
                                .alias("error")))
    for width in (272, 2719):
        sketch = K.count_min_build(users, "user_id", width, CM_DEPTH)
        est = K.count_min_estimate(users, "user_id", sketch, width, CM_DEPTH)
        diff = (est.join(true_counts, on="user_id")
                   .agg(F.avg(F.col("estimate") - F.col("__true")).alias("__d")))
        parts.append(attach_row(diff, total_rows)
                     .select(F.lit("count_min").alias("sketch"), F.lit(width).cast("bigint").alias("size"),
                             F.col("__n").alias("exact"),
                             F.coalesce(F.col("__d") / F.col("__n"), F.lit(0.0)).alias("error")))
    exact_distinct = distinct_users.agg(F.count(F.lit(1)).alias("__u"))
    for p in (10, 12):
        est = K.hll_distinct(users, "user_id", p)
        parts.append(attach_row(est, exact_distinct)
                     .select(F.lit("hll").alias("sketch"), F.lit(p).cast("bigint").alias("size"),
                             F.col("__u").alias("exact"),
                             F.when(F.col("__u") > 0, F.abs(F.col("estimate") - F.col("__u")) / F.col("__u"))
                             .otherwise(F.lit(0.0)).alias("error")))
    out = parts[0]
    for other in parts[1:]:
        out = out.unionByName(other)
    return out
