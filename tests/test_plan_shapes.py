"""Physical plans: pushdown and pruning reach the scan; native jobs run no Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators import grid
from tidewater.operators import windows as W
from tidewater.plans import activity, forecast, retail
from tidewater.tables import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filtered_revenue_reads_three_columns_and_pushes_the_filter(spark, sf_dir):
    plan = _plan(retail.filtered_revenue(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,Electronics)]" in plan
    assert "ReadSchema: struct<category:string,price:double,quantity:bigint>" in plan


def test_grid_crop_pushes_the_box(spark, sf_dir):
    plan = _plan(forecast.grid_crop(spark, sf_dir))
    assert "GreaterThanOrEqual(lat,40.0)" in plan and "LessThanOrEqual(lat,44.0)" in plan


def test_native_jobs_run_no_python(spark, sf_dir):
    for job in (retail.word_count, retail.star_join_summary, activity.sliding_mean, activity.running_stats,
                forecast.forecast_skill, forecast.ensemble_calibration):
        plan = _plan(job(spark, sf_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_epoch_micros_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-03-31 02:30:00.250001",), ("1970-01-01 00:00:00",)], "s string") \
              .select(F.col("s").cast("timestamp_ntz").alias("ts"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
        got = [r[0] for r in df.select(W.epoch_micros("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    expected = int((dt.datetime(2024, 3, 31, 2, 30, 0, 250001) - dt.datetime(1970, 1, 1)).total_seconds() * 1e6)
    assert got == [expected, 0]


def test_a_stored_field_is_read_alone(spark, sf_dir, tmp_path):
    stored = grid.store_forecasts(load(spark, sf_dir, "forecast_grid"), str(tmp_path / "store"))
    wanted = stored.where("run_time = timestamp_ntz'2024-01-15 12:00:00'")
    field = grid.grid_select(wanted, "t", "isobaricInhPa", 500)
    plan = _plan(field)
    assert "PartitionFilters: [isnotnull(run_time" in plan and "PushedFilters: []" in plan
    scan = field._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert scan.selectedPartitions().partitionCount() == 1
    assert field.count() == forecast.grid_select(spark, sf_dir).where("run_time = timestamp_ntz'2024-01-15 12:00:00'").count()
