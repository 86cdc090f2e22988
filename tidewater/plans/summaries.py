"""Reports that are answered from stored summaries, which grow by a day at a time.

Each job stores the summaries below the shared folder.  The functions of
``operators.daily`` add further days to such a table without reading the
earlier rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import daily, moments
from ..operators.common import store
from ..operators.windows import HOUR_US, epoch_micros
from ..session import work_path
from ..tables import load

QUARTER_US = HOUR_US // 4
# Values kept for each summary of fares, whose ranks are off by about 0.3%, and steps that a fare's place is measured in.
FARE_SKETCH = 1000
FARE_STEPS = 500


def daily_price_moments(purchases: DataFrame, folder: str) -> DataFrame:
    """Add the price statistics of newly delivered days, by channel, to the table in ``folder``."""
    rows = purchases.select("purchase_id", "channel", "price", F.to_date("ingested_at").alias("day"))
    rows = rows.where(F.abs("price") < float("inf")).dropDuplicates(["purchase_id"])
    return daily.add_days(
        rows, "day", lambda x: x.groupBy("day", "channel").agg(*moments.state_columns(F.col("price"))), folder)


def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics of each delivery day and channel beside those of all days up to it."""
    states = daily_price_moments(load(spark, data_dir, "purchases"), work_path(spark, "price-moments"))
    total = moments.states_so_far(states, ["channel"], "day", "total_")
    return total.select(
        "day", "channel", F.col("n").alias("day_n"), F.col("mean").alias("day_mean"), moments.deviation("n", "m2").alias("day_std"),
        "total_n", "total_mean", moments.deviation("total_n", "total_m2").alias("total_std"), "total_min", "total_max")


PRICE_DRIFT_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, channel, price, ingested_at::DATE AS day FROM purchases WHERE isfinite(price)),
d AS (SELECT day, channel, count(*) AS day_n, avg(price) AS day_mean, coalesce(stddev_samp(price), 0.0) AS day_std
      FROM p GROUP BY day, channel)
SELECT d.*, count(*) AS total_n, avg(price) AS total_mean, coalesce(stddev_samp(price), 0.0) AS total_std,
       min(price) AS total_min, max(price) AS total_max
FROM d JOIN p ON p.channel = d.channel AND p.day <= d.day GROUP BY ALL
"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many users each day, the week and the 30 days ending with it had."""
    log = load(spark, data_dir, "activity_log").select(F.to_date("ts").alias("day"), "user_id")
    users = daily.add_days(log, "day", lambda x: daily.users_by_day(x, "day", "user_id"), work_path(spark, "daily-users"))
    return daily.users_in_last_days(users, "day", [1, 7, 30])


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many people only browsed, only bought, or did both in each month."""
    def people(table: str, person: str) -> DataFrame:
        month = F.trunc(F.to_date("ts"), "month").alias("month")
        rows = load(spark, data_dir, table).select(month, F.col(person).cast("bigint").alias("person"))
        return daily.add_days(rows, "month", lambda x: daily.people_by_day(x, "month", "person"), work_path(spark, f"{table}-people"))

    browsers, buyers = people("activity_log", "user_id"), people("purchases", "customer_id")
    return daily.overlap(browsers, buyers, "month", ("browsers_only", "buyers_only", "both"))


def fare_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the share of its pickup zone's fares that are lower than each trip's."""
    trips = load(spark, data_dir, "trips").select("trip_id", "pickup_zone", "fare_amount").where(~F.isnan("fare_amount"))
    zones = store(trips.groupBy("pickup_zone").agg(F.kll_sketch_agg_double("fare_amount", FARE_SKETCH).alias("fares")),
                  work_path(spark, "zone-fares"))
    ranks = F.lit([(step + 0.5) / FARE_STEPS for step in range(FARE_STEPS)])
    zones = zones.select("pickup_zone", F.kll_sketch_get_quantile_double("fares", ranks).alias("steps"))
    # Fares repeat, so each is placed once for a zone.
    fares = trips.groupBy("pickup_zone", "fare_amount").agg(F.count(F.lit(1)).alias("trips")).join(zones, "pickup_zone")
    below = F.size(F.filter("steps", lambda step: step < F.col("fare_amount"))) / FARE_STEPS
    ranks = fares.select("pickup_zone", "fare_amount", below.alias("share_below"))
    return trips.join(ranks, ["pickup_zone", "fare_amount"]).select("trip_id", "pickup_zone", "fare_amount", "share_below")


def _at(quarter: Column) -> Column:
    """The time at which a quarter hour, numbered from 1970, starts."""
    return F.timestamp_add("MINUTE", (quarter * 15).cast("int"), F.lit("1970-01-01").cast("timestamp_ntz"))


def trending_products(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The best-selling products of the hour before every quarter hour."""
    sales = load(spark, data_dir, "purchases").select("purchase_id", "product_id", "ts", "quantity")
    sales = sales.where(F.coalesce(F.col("quantity") >= 0, F.lit(True))).dropDuplicates(["purchase_id"]).select(
        F.to_date("ts").alias("day"), F.floor(epoch_micros("ts") / QUARTER_US).alias("quarter"), "product_id")
    counts = daily.add_days(sales, "day", lambda x: x.groupBy("day", "quarter", "product_id").agg(
        F.count(F.lit(1)).alias("purchases")), work_path(spark, "quarter-hour-sales"))
    ends = counts.select(F.explode(F.sequence(F.col("quarter") + 1, F.col("quarter") + 4)).alias("end"), "product_id", "purchases")
    hours = ends.groupBy("end", "product_id").agg(F.sum("purchases").alias("purchases"))
    rank = F.row_number().over(Window.partitionBy("end").orderBy(F.desc("purchases"), "product_id"))
    return hours.withColumn("rank", rank).where(F.col("rank") <= top).select(
        _at(F.col("end")).alias("window_end"), "rank", "product_id", "purchases")


TRENDING_PRODUCTS_SQL = """
WITH s AS (SELECT DISTINCT purchase_id, product_id, ts FROM purchases WHERE quantity >= 0 OR quantity IS NULL),
w AS (SELECT time_bucket(INTERVAL 15 MINUTE, ts) + INTERVAL 15 MINUTE * k AS window_end, product_id, count(*) AS purchases
      FROM s, range(1, 5) AS r(k) GROUP BY ALL)
SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY purchases DESC, product_id))::INTEGER AS rank,
       product_id, purchases
FROM w QUALIFY rank <= 10
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each table and day arrived how many hours late, and what share had arrived by then."""
    def delays(table: str, arrival: str) -> DataFrame:
        hours = F.floor((epoch_micros(arrival) - epoch_micros("ts")) / HOUR_US)
        return load(spark, data_dir, table).groupBy(
            F.lit(table).alias("table_name"), F.to_date("ts").alias("day"), hours.alias("hours_late")).agg(
            F.count(F.lit(1)).alias("rows"))

    found = delays("purchases", "ingested_at").unionByName(delays("activity_log", "received_at"))
    day = Window.partitionBy("table_name", "day")
    so_far = F.sum("rows").over(day.orderBy("hours_late").rowsBetween(Window.unboundedPreceding, 0))
    return found.withColumn("share_arrived", so_far / F.sum("rows").over(day))


LATE_ARRIVALS_SQL = """
WITH a AS (SELECT 'purchases' AS table_name, ts, ingested_at AS arrived FROM purchases
           UNION ALL SELECT 'activity_log', ts, received_at FROM activity_log),
h AS (SELECT table_name, ts::DATE AS day, floor((epoch_us(arrived) - epoch_us(ts)) / 3600000000.0)::BIGINT AS hours_late,
             count(*) AS rows FROM a GROUP BY ALL)
SELECT *, sum(rows) OVER (PARTITION BY table_name, day ORDER BY hours_late) / sum(rows) OVER (PARTITION BY table_name, day)
          AS share_arrived
FROM h
"""
