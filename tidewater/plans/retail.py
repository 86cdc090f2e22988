"""Jobs over the shop tables: purchases, shoppers, products and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import hashing as H
from ..functions import scalar as S
from ..operators import aggregates as A
from ..operators import joins as J
from ..operators import ordering as O
from ..operators import partitions as P
from ..operators import transforms as T
from ..session import work_path
from ..tables import load
from .sqltext import sha256_bucket_sql

COUNTRY_NAMES = {"ES": "Spain", "FR": "France", "DE": "Germany", "IT": "Italy", "PT": "Portugal"}


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word counts over all review bodies, most frequent first."""
    return A.word_count(load(spark, data_dir, "reviews").select("body"), "body")


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(body), '\s+')) AS word
      FROM reviews WHERE body IS NOT NULL)
WHERE word <> ''
GROUP BY word ORDER BY count DESC, word
"""


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review texts held by more than one review, with their number of occurrences."""
    return A.find_duplicates(load(spark, data_dir, "reviews").select("body"), "body")


FIND_DUPLICATES_SQL = """
SELECT body, count(*) AS occurrences FROM reviews
WHERE body IS NOT NULL GROUP BY body HAVING count(*) > 1
"""


def hash_bucket(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Bucket of each shopper: full SHA-256 of the id's decimal text, modulo ``size``."""
    shoppers = load(spark, data_dir, "shoppers")
    return shoppers.select("customer_id", H.sha256_bucket("customer_id", size).alias("bucket"))


HASH_BUCKET_SQL = f"""
SELECT customer_id, {sha256_bucket_sql("CAST(customer_id AS VARCHAR)", 1000)}::INTEGER AS bucket
FROM shoppers
"""


def hash_quality(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Buckets used and largest bucket load of a length hash against SHA-256 on product names."""
    names = load(spark, data_dir, "products").select("product_name")
    candidates = {
        "length": F.pmod(F.length("product_name"), F.lit(size)),
        "sha256": H.sha256_bucket("product_name", size),
    }
    stacked = names.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("hash_name"), expr.cast("int").alias("bucket"))
        for name, expr in candidates.items()])).alias("h")).select("h.*")
    loads = stacked.groupBy("hash_name", "bucket").agg(F.count(F.lit(1)).alias("load"))
    return loads.groupBy("hash_name").agg(F.count(F.lit(1)).cast("int").alias("buckets_used"),
                                          F.max("load").alias("max_load"))


HASH_QUALITY_SQL = f"""
WITH b AS (
  SELECT 'length' AS hash_name, length(product_name) % 100 AS bucket FROM products
  UNION ALL
  SELECT 'sha256', {sha256_bucket_sql("product_name", 100)} FROM products),
l AS (SELECT hash_name, bucket, count(*) AS load FROM b GROUP BY hash_name, bucket)
SELECT hash_name, count(*)::INTEGER AS buckets_used, max(load) AS max_load FROM l GROUP BY hash_name
"""


def membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer id seen in purchases, flagged known or unknown to the shopper table."""
    return J.membership(load(spark, data_dir, "purchases"), "customer_id",
                        load(spark, data_dir, "shoppers"), "customer_id")


MEMBERSHIP_SQL = """
SELECT p.customer_id,
       EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = p.customer_id) AS is_known
FROM (SELECT DISTINCT customer_id FROM purchases WHERE customer_id IS NOT NULL) p
"""


def min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest purchase price; infinities for an empty input."""
    return A.min_max(load(spark, data_dir, "purchases").select("price"), "price", prefix="price")


MIN_MAX_SQL = """
SELECT coalesce(min(price) FILTER (WHERE NOT isnan(price)), 'inf'::DOUBLE) AS min_price,
       coalesce(max(price) FILTER (WHERE NOT isnan(price)), '-inf'::DOUBLE) AS max_price
FROM purchases
"""


def column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total purchase price, total row count and average price."""
    return A.column_totals(load(spark, data_dir, "purchases").select("price"), "price")


COLUMN_TOTALS_SQL = """
SELECT coalesce(sum(price) FILTER (WHERE NOT isnan(price)), 0.0) AS total_sum,
       count(*) AS total_count,
       coalesce(sum(price) FILTER (WHERE NOT isnan(price)), 0.0) / nullif(count(*), 0) AS avg_price
FROM purchases
"""


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of purchase quantity per stored country value (NULL country kept)."""
    return A.group_sum(load(spark, data_dir, "purchases"), "country", "quantity", "quantity_sum")


GROUP_SUM_SQL = """
SELECT country, sum(quantity)::BIGINT AS quantity_sum FROM purchases GROUP BY country
"""


def star_join_summary(spark: SparkSession, data_dir: str, country: str = "ES",
                      tier: str = "premium") -> DataFrame:
    """Sales of one tier's shoppers in one country, per product, largest total first."""
    purchases = load(spark, data_dir, "purchases").select("customer_id", "product_id", "price",
                                                          "quantity", "country")
    shoppers = load(spark, data_dir, "shoppers").select("customer_id", "tier")
    return J.star_join_summary(purchases, shoppers, "customer_id",
                               F.col("country") == F.lit(country), F.col("tier") == F.lit(tier),
                               "product_id")


STAR_JOIN_SUMMARY_SQL = """
WITH j AS (
  SELECT p.product_id,
         CASE WHEN isnan(p.price) THEN NULL
              ELSE p.price::DECIMAL(18, 2) * p.quantity END AS amount
  FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
  WHERE p.country = 'ES' AND s.tier = 'premium'),
g AS (
  SELECT product_id, count(*) AS num_sales, sum(amount) AS s, count(amount) AS c,
         (abs(sum(amount)) * 100)::HUGEINT AS cents
  FROM j GROUP BY product_id)
SELECT product_id, num_sales, coalesce(s, 0)::DOUBLE AS total,
       CASE WHEN c > 0 THEN sign(s) * ((2 * cents + c) // (2 * c)) / 100.0 END::DOUBLE AS mean
FROM g ORDER BY total DESC, product_id
"""


def filtered_revenue(spark: SparkSession, data_dir: str, category: str = "Electronics") -> DataFrame:
    """Revenue and row count of one category; only three columns are read and the
    category filter is pushed into the Parquet scan."""
    purchases = load(spark, data_dir, "purchases").select("category", "price", "quantity")
    return A.revenue_total(purchases.where(F.col("category") == F.lit(category)))


FILTERED_REVENUE_SQL = """
SELECT coalesce(sum(price * quantity) FILTER (WHERE NOT isnan(price)), 0.0) AS revenue,
       count(*) AS rows
FROM purchases WHERE category = 'Electronics'
"""


def classify_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age group per shopper."""
    return T.classify_ages(load(spark, data_dir, "shoppers"), "age", keep=("customer_id",))


CLASSIFY_AGES_SQL = """
SELECT customer_id,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN 'child'
            WHEN age < 65 THEN 'adult' ELSE 'senior' END AS age_group
FROM shoppers
"""


def price_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed price band per purchase."""
    return T.price_bins(load(spark, data_dir, "purchases"), "price", keep=("purchase_id",))


PRICE_BINS_SQL = """
SELECT purchase_id, price,
       CASE WHEN isnan(price) THEN NULL
            WHEN price > 0 AND price <= 50 THEN 'low'
            WHEN price > 50 AND price <= 200 THEN 'mid'
            WHEN price > 200 AND price <= 500 THEN 'high'
            WHEN price > 500 AND price <= 1000 THEN 'premium' END AS price_bin
FROM purchases
"""


def conditional_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk price (10% off) for ten or more units, else the plain price."""
    return T.conditional_value(load(spark, data_dir, "purchases"), F.col("quantity") >= 10,
                               F.col("price") * F.lit(0.9), F.col("price"), "unit_price",
                               keep=("purchase_id",))


CONDITIONAL_VALUE_SQL = """
SELECT purchase_id, CASE WHEN quantity >= 10 THEN price * 0.9 ELSE price END AS unit_price
FROM purchases
"""


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and quantity standardised to zero mean and unit population deviation."""
    purchases = load(spark, data_dir, "purchases").select("purchase_id", "price", "quantity")
    return T.zscore(purchases, ["price", "quantity"], keep=("purchase_id",))


ZSCORE_SQL = """
WITH s AS (
  SELECT avg(price) FILTER (WHERE NOT isnan(price)) AS mp,
         stddev_pop(price) FILTER (WHERE NOT isnan(price)) AS sp,
         avg(quantity) AS mq, stddev_pop(quantity) AS sq FROM purchases)
SELECT purchase_id,
       CASE WHEN sp <> 0 AND NOT isnan(price) THEN (price - mp) / sp END AS price_z,
       CASE WHEN sq <> 0 THEN (quantity - mq) / sq END AS quantity_z
FROM purchases, s
"""


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country name looked up from the upper-cased code; channel upper-cased."""
    purchases = load(spark, data_dir, "purchases")
    mapped = T.recode_values(purchases, "country", COUNTRY_NAMES, "country_name",
                             keep=("purchase_id", "channel"))
    return mapped.select("purchase_id", "country_name", F.upper("channel").alias("channel_upper"))


RECODE_VALUES_SQL = """
SELECT purchase_id,
       CASE upper(country) WHEN 'ES' THEN 'Spain' WHEN 'FR' THEN 'France' WHEN 'DE' THEN 'Germany'
            WHEN 'IT' THEN 'Italy' WHEN 'PT' THEN 'Portugal' END AS country_name,
       upper(channel) AS channel_upper
FROM purchases
"""


def derive_columns(spark: SparkSession, data_dir: str, tax_rate: float = 0.21) -> DataFrame:
    """Line revenue and taxed revenue per purchase."""
    return T.derive_columns(load(spark, data_dir, "purchases"), tax_rate=tax_rate, keep=("purchase_id",))


DERIVE_COLUMNS_SQL = """
SELECT purchase_id, price * quantity AS revenue, price * quantity * 1.21 AS revenue_with_tax
FROM purchases
"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase ranked by price ascending (NaN after numbers, NULL last), then id."""
    purchases = load(spark, data_dir, "purchases").select("purchase_id", "price")
    ranked = O.sort_rows(purchases, [F.col("price").asc_nulls_last(), F.col("purchase_id").asc()])
    return ranked.select("rank", "purchase_id", "price")


SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY price ASC NULLS LAST, purchase_id) AS rank, purchase_id, price
FROM purchases ORDER BY rank
"""


def skew_report(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Product keys holding at least ``min_share`` of purchase rows."""
    return P.skew_report(load(spark, data_dir, "purchases").select("product_id"), "product_id", min_share)


SKEW_REPORT_SQL = """
WITH c AS (SELECT product_id, count(*) AS rows FROM purchases GROUP BY product_id),
t AS (SELECT count(*) AS n FROM purchases)
SELECT product_id, rows, rows / n AS share FROM c, t WHERE rows >= 0.01 * n
ORDER BY rows DESC, product_id
"""


def salted_aggregate(spark: SparkSession, data_dir: str, salt_buckets: int = 16) -> DataFrame:
    """Row count and revenue per product, computed through a salted two-stage merge."""
    purchases = load(spark, data_dir, "purchases").select("purchase_id", "product_id", "price", "quantity")
    revenue = S.nan_to_null("price") * F.col("quantity")
    return P.salted_aggregate(purchases, "product_id", revenue, salt_buckets, ["purchase_id"])


SALTED_AGGREGATE_SQL = """
SELECT product_id, count(*) AS rows,
       coalesce(sum(price * quantity) FILTER (WHERE NOT isnan(price)), 0.0) AS revenue
FROM purchases GROUP BY product_id
"""


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per day, product category and country from the raw order feed.

    A purchase that was delivered more than once counts once.  One without a
    usable price or quantity is written to a quarantine table and not counted.
    The category is the product's own, not the one typed at the till.
    """
    columns = ["purchase_id", "ts", "product_id", "country", "price", "quantity"]
    purchases = load(spark, data_dir, "purchases").select(*columns).dropDuplicates(["purchase_id"])
    usable = F.coalesce(F.abs("price") < float("inf"), F.lit(False)) & F.col("quantity").isNotNull()
    purchases.where(~usable).write.parquet(work_path(spark, "purchases-quarantine"))
    products = load(spark, data_dir, "products").select("product_id", "category")
    sold = purchases.where(usable).join(products, "product_id", "left")
    return sold.groupBy(F.to_date("ts").alias("day"), "category", F.upper(F.trim("country")).alias("country")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("quantity").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).alias("revenue"))


DAILY_SALES_SQL = """
SELECT p.ts::DATE AS day, d.category, upper(trim(p.country)) AS country, count(*) AS purchases,
       sum(p.quantity)::BIGINT AS units, sum(p.price * p.quantity) AS revenue
FROM (SELECT DISTINCT ON (purchase_id) * FROM purchases) p LEFT JOIN products d USING (product_id)
WHERE isfinite(p.price) AND p.quantity IS NOT NULL
GROUP BY ALL
"""
