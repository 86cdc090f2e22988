"""File-format jobs: conversions, layouts, written sizes and footer audits.

Jobs that write put their output in a new folder below the shared folder
(``spark.checkpoint.dir``).  Jobs whose input is itself a file copy (a CSV
export, a folder of shards) take that location as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates as A
from ..session import work_path
from ..sources import arrow_ipc as AI
from ..sources import files as FS
from ..sources import footers as FT
from ..tables import load

PURCHASES_SCHEMA = ("purchase_id bigint, ts timestamp_ntz, ingested_at timestamp_ntz, customer_id bigint, "
                    "product_id bigint, category string, price double, quantity bigint, country string, "
                    "channel string")


def format_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of purchases written as CSV, Parquet (snappy, zstd, none) and Arrow IPC, and ratio to CSV."""
    purchases = load(spark, data_dir, "purchases")
    return FS.write_formats(purchases, work_path(spark, "formats"), AI.write_arrow_ipc)


def feather_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips written as Arrow IPC files and read back with only four columns."""
    trips = load(spark, data_dir, "trips")
    folder = AI.write_arrow_ipc(trips, work_path(spark, "trips-arrow"))
    return AI.read_arrow_ipc(spark, folder, trips.schema, ["trip_id", "pickup_at", "fare_amount", "tip_amount"])


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers written as CSV with a header and read back with the shoppers schema."""
    shoppers = load(spark, data_dir, "shoppers")
    path = FS.write_csv(shoppers, work_path(spark, "shoppers-csv"))
    return FS.read_csv(spark, path, schema=shoppers.schema, failfast=True, multiline=True)


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases written with one directory per category; rows per directory read back."""
    purchases = load(spark, data_dir, "purchases")
    path = FS.write_partitioned(purchases, work_path(spark, "purchases-by-category"), "category")
    return FS.rows_per_directory(spark, path, purchases.schema, "category")


def write_shards(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Purchases split into ``n`` arrival-order shards, each written as Parquet and CSV."""
    purchases = load(spark, data_dir, "purchases")
    root = work_path(spark, "purchase-shards")
    return FS.write_shards(purchases, [F.col("ingested_at"), F.col("purchase_id")], n,
                           f"{root}/parquet", f"{root}/csv")


def read_csv_shape(spark: SparkSession, csv_path: str) -> DataFrame:
    """Rows and columns of a CSV export read with header and inferred types."""
    return FS.shape(FS.read_csv(spark, csv_path))


def csv_to_parquet_convert(spark: SparkSession, csv_path: str) -> DataFrame:
    """A CSV export converted to Parquet: rows, columns and Parquet bytes written."""
    return FS.csv_to_parquet(spark, csv_path, work_path(spark, "csv-to-parquet"))


def typed_csv_load(spark: SparkSession, csv_path: str, schema: str = PURCHASES_SCHEMA) -> DataFrame:
    """A purchases CSV export parsed with the declared schema; any malformed field fails the job."""
    return FS.read_csv(spark, csv_path, schema=schema, failfast=True)


def filter_to_parquet(spark: SparkSession, csv_path: str, category: str = "Electronics") -> DataFrame:
    """Rows of one category kept from a CSV export and written as Parquet; rows written."""
    return FS.filter_to_parquet(spark, csv_path, work_path(spark, "filtered"),
                                F.col("category") == F.lit(category), PURCHASES_SCHEMA)


def scan_shards(spark: SparkSession, folder: str, pattern: str = "part_*.parquet") -> DataFrame:
    """Activity-log shard files matching ``pattern``, as one table tagged with the source file."""
    return FS.scan_shards(spark, folder, pattern, ["log_id", "user_id", "action", "ts"])


def parquet_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row groups and column statistics of every Parquet file in a folder, from footers only."""
    return FT.parquet_audit(spark, folder)


def binned_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category and price band over every Parquet shard of a folder."""
    return A.binned_revenue(FS.read_shard_folder(spark, folder))


def sharded_score_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Score statistics per category over every Parquet shard of a folder."""
    return A.group_score_stats(FS.read_shard_folder(spark, folder))


BINNED_REVENUE_SQL = """
WITH b AS (
  SELECT category, quantity, price * quantity AS rev,
         CASE WHEN isnan(price) THEN NULL
              WHEN price > 0 AND price <= 50 THEN 'low'
              WHEN price > 50 AND price <= 200 THEN 'mid'
              WHEN price > 200 AND price <= 500 THEN 'high'
              WHEN price > 500 AND price <= 1000 THEN 'premium' END AS price_bin
  FROM purchases)
SELECT category, price_bin, coalesce(sum(rev), 0.0) AS revenue_sum, avg(rev) AS revenue_mean,
       count(rev) AS revenue_count, sum(quantity)::BIGINT AS quantity_sum
FROM b WHERE category IS NOT NULL AND price_bin IS NOT NULL GROUP BY category, price_bin
"""


SHARDED_SCORE_STATS_SQL = """
WITH s AS (
  SELECT category,
         CASE WHEN price IS NOT NULL AND NOT isnan(price) AND price >= 0
                   AND quantity IS NOT NULL AND quantity > -1
              THEN sqrt(price) * ln(1 + quantity) END AS score
  FROM purchases WHERE category IS NOT NULL)
SELECT category, avg(score) AS score_mean, coalesce(sum(score), 0.0) AS score_sum,
       count(score) AS score_count
FROM s GROUP BY category
"""


FEATHER_ROUNDTRIP_SQL = "SELECT trip_id, pickup_at, fare_amount, tip_amount FROM trips"

WRITE_CSV_SQL = "SELECT * FROM shoppers"

PARTITIONED_WRITE_SQL = "SELECT category, count(*) AS rows FROM purchases GROUP BY category"

WRITE_SHARDS_SQL = """
SELECT floor((row_number() OVER (ORDER BY ingested_at, purchase_id) * 16 - 1)
             / (SELECT count(*) FROM purchases))::INTEGER AS shard, *
FROM purchases
"""

READ_CSV_SQL = "SELECT count(*) AS rows, 15 AS columns FROM trips"

TYPED_CSV_LOAD_SQL = "SELECT * FROM purchases"

FILTER_TO_PARQUET_SQL = "SELECT count(*) AS rows_written FROM purchases WHERE category = 'Electronics'"
