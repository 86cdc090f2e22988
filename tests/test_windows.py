"""Bucketed per-user windows equal the plain window for any bucket width."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duckdb_frame
from tidewater.operators import windows as W
from tidewater.plans import activity

MINUTE = 60_000_000


@pytest.mark.parametrize("chunk", [MINUTE, W.HOUR_US, 400 * W.DAY_US])
def test_row_frames_any_bucket(spark, sf_dir, chunk):
    assert_same_rows(activity.sliding_mean(spark, sf_dir, chunk_us=chunk),
                     duckdb_frame(sf_dir, activity.SLIDING_MEAN_SQL))
    assert_same_rows(activity.sliding_min_max(spark, sf_dir, chunk_us=chunk),
                     duckdb_frame(sf_dir, activity.SLIDING_MIN_MAX_SQL))
    assert_same_rows(activity.running_stats(spark, sf_dir, chunk_us=chunk),
                     duckdb_frame(sf_dir, activity.RUNNING_STATS_SQL), rel=1e-7)


@pytest.mark.parametrize("chunk", [W.HOUR_US, 7 * W.DAY_US])
def test_time_frame_any_bucket(spark, sf_dir, chunk):
    assert_same_rows(activity.sliding_time_mean(spark, sf_dir, chunk_us=chunk),
                     duckdb_frame(sf_dir, activity.SLIDING_TIME_MEAN_SQL))


def test_sliding_mean_small_case(spark):
    rows = [(i, 1, f"2024-01-01 00:00:0{i}", float(v)) for i, v in enumerate([10, 20, 30, 40, 50])]
    rows.append((9, 1, "2024-01-01 00:00:09", None))
    df = spark.createDataFrame(rows, "log_id long, user_id long, ts string, value double") \
              .selectExpr("log_id", "user_id", "cast(ts as timestamp_ntz) as ts", "value")
    out = W.sliding_mean(df, "user_id", ["ts", "log_id"], "value", 3, ["log_id"], chunk_us=2_000_000)
    got = sorted((r["log_id"], r["window_mean"], r["window_fill"]) for r in out.collect())
    assert got == [(0, 10.0, 1), (1, 15.0, 2), (2, 20.0, 3), (3, 30.0, 3), (4, 40.0, 3)]


@pytest.mark.parametrize("chunk", [7 * MINUTE, W.HOUR_US])
def test_sessions_any_bucket(spark, sf_dir, chunk):
    assert_same_rows(activity.sessions_report(spark, sf_dir, chunk), duckdb_frame(sf_dir, activity.SESSIONS_REPORT_SQL))


def test_a_gap_of_exactly_the_limit_cuts(spark):
    rows = [(1, 7, "2024-01-01 23:50:00", "view"), (2, 7, "2024-01-02 00:19:59", "click"), (3, 7, "2024-01-02 00:49:59", "view"),
            (4, 7, "2024-01-02 00:49:59", "scroll")]
    df = spark.createDataFrame(rows, "log_id long, user_id long, ts string, action string") \
              .withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    got = W.sessions(df, "user_id", ["ts", "log_id"], 30 * MINUTE, "action").orderBy("session_start").collect()
    assert [(r.events, r.length_seconds, r.last_action) for r in got] == [(2, 1799.0, "click"), (2, 0.0, "scroll")]
