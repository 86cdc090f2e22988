"""Jobs over the taxi-trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates as A
from ..operators import ordering as O
from ..operators import partitions as P
from ..operators import tdigest as TD
from ..operators import transforms as T
from ..operators.common import store
from ..session import work_path
from ..tables import load


def read_parquet(spark: SparkSession, data_dir: str, materialise: bool = False) -> DataFrame:
    """Every trip row and column as stored.  ``materialise=True`` caches the scan
    first (an eager read); the lazy scan returns the same rows."""
    trips = load(spark, data_dir, "trips")
    if materialise:
        trips = trips.cache()
        trips.count()
    return trips


READ_PARQUET_SQL = "SELECT * FROM trips"


def moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, variances, std, min and max of fares in one stable pass."""
    return A.moments(load(spark, data_dir, "trips").select("fare_amount"), "fare_amount")


MOMENTS_SQL = """
SELECT count(fare_amount) AS n, coalesce(avg(fare_amount), 0.0) AS mean,
       coalesce(var_samp(fare_amount), 0.0) AS variance,
       coalesce(var_pop(fare_amount), 0.0) AS variance_pop,
       sqrt(coalesce(var_samp(fare_amount), 0.0)) AS std,
       min(fare_amount) AS min, max(fare_amount) AS max
FROM trips
"""


def clipped_score(spark: SparkSession, data_dir: str, cap: float = 10.0) -> DataFrame:
    """``(2 * tip + fare) / (passengers + 1)`` capped at ``cap``."""
    return T.clipped_score(load(spark, data_dir, "trips"), "tip_amount", "fare_amount",
                           "passenger_count", cap=cap, keep=("trip_id",))


CLIPPED_SCORE_SQL = """
SELECT trip_id, CASE WHEN s > 10 THEN 10.0 ELSE s END AS score
FROM (SELECT trip_id, (2 * tip_amount + fare_amount) / (passenger_count + 1) AS s FROM trips)
"""


def euclidean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line pickup to drop-off distance in degrees."""
    return T.euclidean_distance(load(spark, data_dir, "trips"), "pickup_lat", "pickup_lon",
                                "dropoff_lat", "dropoff_lon", keep=("trip_id",))


EUCLIDEAN_DISTANCE_SQL = """
SELECT trip_id, sqrt((dropoff_lat - pickup_lat) ** 2 + (dropoff_lon - pickup_lon) ** 2) AS dist
FROM trips
"""


def filtered_group_mean(spark: SparkSession, data_dir: str, min_distance: float = 2.0) -> DataFrame:
    """Mean fare per pickup zone over trips longer than ``min_distance`` miles."""
    trips = load(spark, data_dir, "trips").select("trip_distance", "pickup_zone", "fare_amount")
    return A.filtered_group_mean(trips, F.col("trip_distance") > F.lit(min_distance),
                                 "pickup_zone", "fare_amount", "mean_fare")


FILTERED_GROUP_MEAN_SQL = """
SELECT pickup_zone, avg(fare_amount) AS mean_fare FROM trips
WHERE trip_distance > 2.0 GROUP BY pickup_zone
"""


def filter_rows(spark: SparkSession, data_dir: str, min_distance: float = 2.0) -> DataFrame:
    """Trips longer than ``min_distance`` with the fare doubled."""
    return T.filter_rows(load(spark, data_dir, "trips"), F.col("trip_distance") > F.lit(min_distance),
                         [F.col("trip_id"), (F.col("fare_amount") * F.lit(2)).alias("fare_x2")])


FILTER_ROWS_SQL = """
SELECT trip_id, fare_amount * 2 AS fare_x2 FROM trips WHERE trip_distance > 2.0
"""


def safe_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip as a percentage of the total; 0 for a zero total or a missing result."""
    return T.safe_percentage(load(spark, data_dir, "trips"), "tip_amount", "total_amount", "tip_pct",
                             keep=("trip_id",))


SAFE_PERCENTAGE_SQL = """
SELECT trip_id,
       CASE WHEN total_amount <> 0 AND isfinite(tip_amount / total_amount * 100)
            THEN tip_amount / total_amount * 100 ELSE 0.0 END AS tip_pct
FROM trips
"""


def top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` trips with the largest total amount (ties by trip id)."""
    trips = load(spark, data_dir, "trips").select("trip_id", "total_amount", "pickup_at")
    return O.top_k(trips, [F.col("total_amount").desc(), F.col("trip_id").asc()], k)


TOP_K_SQL = """
SELECT trip_id, total_amount, pickup_at FROM trips ORDER BY total_amount DESC, trip_id LIMIT 5
"""


def partition_distribution(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Rows per partition after spreading trips over ``n`` partitions, empty ones included."""
    return P.partition_distribution(load(spark, data_dir, "trips").select("trip_id"), n)


def repartition_by_key(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Trips hash-partitioned into ``n`` partitions by pickup zone, tagged with the partition."""
    trips = load(spark, data_dir, "trips").select("trip_id", "pickup_zone")
    return P.repartition_by_key(trips, n, "pickup_zone")


FARE_QUANTILES = {"fare_p25": 0.25, "fare_p50": 0.5, "fare_p75": 0.75, "fare_p99": 0.99}


def zone_fare_report(spark: SparkSession, data_dir: str, long_miles: float = 2.0) -> DataFrame:
    """Per pickup zone: trips, mean fare of longer trips, mean tip share and fare quantiles.

    The quantiles come from one stored digest per zone, which can be merged
    with those of other months.  NaN counts as missing; a tip share that is
    missing or has a total of 0 counts as 0.
    """
    trips = load(spark, data_dir, "trips").select(
        "pickup_zone", *(F.nullif(F.col(c), F.lit(float("nan"))).alias(c)
                         for c in ("trip_distance", "fare_amount", "tip_amount", "total_amount")))
    digests = store(TD.tdigest_build(trips, "fare_amount", by=["pickup_zone"]), work_path(spark, "zone-fares"))
    share = F.when(F.col("total_amount") != 0, F.col("tip_amount") / F.col("total_amount") * 100)
    zones = trips.groupBy("pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.when(F.col("trip_distance") > long_miles, F.col("fare_amount"))).alias("long_trip_fare"),
        F.avg(F.coalesce(share, F.lit(0.0))).alias("tip_pct"))
    return zones.join(TD.group_quantiles(digests, FARE_QUANTILES, ["pickup_zone"]), "pickup_zone", "left")


ZONE_FARE_EXACT_SQL = """
SELECT pickup_zone, count(*) AS trips,
       avg(fare_amount) FILTER (trip_distance > 2 AND NOT isnan(trip_distance) AND NOT isnan(fare_amount)) AS long_trip_fare,
       avg(CASE WHEN total_amount <> 0 AND NOT isnan(tip_amount / total_amount)
                THEN tip_amount / total_amount * 100 ELSE 0 END) AS tip_pct
FROM trips GROUP BY pickup_zone
"""
