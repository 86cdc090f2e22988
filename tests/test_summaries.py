"""Reports from stored summaries against exact answers, and the tables they grow in."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import duckdb_frame
from pyspark.sql import functions as F

from tidewater.operators import daily, moments
from tidewater.plans import summaries

ACTIVE_USERS_SQL = """
WITH d AS (SELECT DISTINCT ts::DATE AS day, user_id FROM activity_log), days AS (SELECT DISTINCT day FROM d)
SELECT days.day, count(DISTINCT user_id) FILTER (d.day = days.day) AS users_1d,
       count(DISTINCT user_id) FILTER (d.day > days.day - 7) AS users_7d, count(DISTINCT user_id) AS users_30d
FROM days JOIN d ON d.day <= days.day AND d.day > days.day - 30 GROUP BY days.day ORDER BY day
"""

AUDIENCE_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT date_trunc('month', ts)::DATE AS month, user_id AS who FROM activity_log),
b AS (SELECT DISTINCT date_trunc('month', ts)::DATE AS month, customer_id AS who FROM purchases WHERE customer_id IS NOT NULL)
SELECT coalesce(a.month, b.month) AS month, count(*) FILTER (b.who IS NULL) AS browsers_only,
       count(*) FILTER (a.who IS NULL) AS buyers_only, count(*) FILTER (a.who = b.who) AS both
FROM a FULL JOIN b ON a.month = b.month AND a.who = b.who GROUP BY 1 ORDER BY month
"""

FARE_PERCENTILE_SQL = """
WITH t AS (SELECT * FROM trips WHERE NOT isnan(fare_amount))
SELECT trip_id, (rank() OVER w - 1) / count(*) OVER z AS below, cume_dist() OVER w AS upto
FROM t WINDOW w AS (PARTITION BY pickup_zone ORDER BY fare_amount), z AS (PARTITION BY pickup_zone) ORDER BY trip_id
"""


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_active_users_are_near_the_exact_counts(spark, data_root, which):
    exact = duckdb_frame(f"{data_root}/{which}", ACTIVE_USERS_SQL)
    got = summaries.active_users(spark, f"{data_root}/{which}").orderBy("day").toPandas()
    assert [str(d)[:10] for d in got.day] == [str(d)[:10] for d in exact.day]
    for column in ("users_1d", "users_7d", "users_30d"):
        assert ((got[column] - exact[column]).abs() <= 0.05 * exact[column]).all()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_audiences_are_exact_while_small(spark, data_root, which):
    exact = duckdb_frame(f"{data_root}/{which}", AUDIENCE_OVERLAP_SQL)
    got = summaries.audience_overlap(spark, f"{data_root}/{which}").orderBy("month").toPandas()
    assert got.drop(columns="month").to_numpy().tolist() == exact.drop(columns="month").to_numpy().tolist()


def test_a_month_that_one_table_lacks(spark):
    a, b = (spark.createDataFrame(rows, "month int, who int") for rows in ([(1, 1), (1, 2), (2, 1)], [(1, 2), (3, 5), (3, 6)]))
    a, b = (daily.people_by_day(x, "month", "who") for x in (a, b))
    got = sorted(tuple(r) for r in daily.overlap(a, b, "month", ("a_only", "b_only", "both")).collect())
    assert got == [(1, 1, 0, 1), (2, 1, 0, 0), (3, 0, 2, 0)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_fares_have_their_place_within_one_percent(spark, data_root, which):
    exact = duckdb_frame(f"{data_root}/{which}", FARE_PERCENTILE_SQL)
    got = summaries.fare_percentile(spark, f"{data_root}/{which}").orderBy("trip_id").toPandas()
    assert got.trip_id.tolist() == exact.trip_id.tolist()
    assert got.share_below.between(exact.below - 0.01, exact.upto + 0.01).all() and got.share_below.between(0, 1).all()


def test_days_are_added_once_each(spark, tmp_path):
    rows = [(i, "web", price, dt.datetime(2024, 1, day)) for i, (day, price) in enumerate(
        [(1, 1e9), (1, 1e9 + 2), (2, 5.0), (2, None), (2, float("nan")), (3, 7.0)])]
    df = spark.createDataFrame([*rows, rows[0]], "purchase_id bigint, channel string, price double, ingested_at timestamp_ntz")
    folder = str(tmp_path / "days")
    summaries.daily_price_moments(df.where("ingested_at < '2024-01-03'"), folder)
    summaries.daily_price_moments(df, folder)
    stepwise = summaries.daily_price_moments(df, folder)
    at_once = summaries.daily_price_moments(df, str(tmp_path / "whole"))
    assert sorted(stepwise.collect()) == sorted(at_once.collect())
    found = stepwise.orderBy("day").select("n", moments.deviation("n", "m2")).collect()
    assert [r[0] for r in found] == [2, 1, 1] and found[0][1] == pytest.approx(1.41421, abs=1e-5)


def test_sketches_of_parts_merge(spark):
    users = spark.range(60_000).select((F.col("id") % 10).alias("part"), (F.col("id") * 7 % 50_000).alias("user"))
    parts = daily.users_by_day(users, "part", "user")
    assert parts.select(F.hll_sketch_estimate(F.hll_union_agg("users"))).first()[0] == pytest.approx(50_000, rel=0.05)
