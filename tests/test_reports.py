"""Report jobs on small tables with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import assert_same_rows, duckdb_frame
from tidewater.plans import forecast, retail, sketches, trips

RUN = dt.datetime(2024, 1, 15)


def _save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_daily_sales(spark, tmp_path):
    late = dt.datetime(2024, 5, 1, 23, 59)
    # Made up: a redelivery, unusable prices, a return, an unknown product, untidy countries.
    orders = [(1, late, 10, "ES", 2.0, 3), (1, late, 10, "ES", 2.0, 3), (2, late, 10, " es", 1.0, -1),
              (3, late, 10, "ES", None, 1), (4, late, 10, "ES", float("nan"), 1), (5, late, 10, "ES", float("inf"), 1),
              (6, late, 10, "ES", 1.0, None), (7, late, 99, None, 4.0, 1)]
    _save(spark, tmp_path, "purchases", orders, "purchase_id bigint, ts timestamp_ntz, product_id bigint,"
                                                " country string, price double, quantity bigint")
    _save(spark, tmp_path, "products", [(10, "Toys")], "product_id bigint, category string")
    got = sorted(map(tuple, retail.daily_sales(spark, str(tmp_path)).collect()), key=str)
    assert got == [(late.date(), "Toys", "ES", 2, 2, 5.0), (late.date(), None, None, 1, 1, 4.0)]


def test_zone_fares(spark, sf_dir):
    got = trips.zone_fare_report(spark, sf_dir)
    exact = ["pickup_zone", "trips", "long_trip_fare", "tip_pct"]
    assert_same_rows(got.select(*exact), duckdb_frame(sf_dir, trips.ZONE_FARE_EXACT_SQL), rel=1e-7)
    fares = duckdb_frame(sf_dir, "SELECT pickup_zone, fare_amount FROM trips").groupby("pickup_zone")["fare_amount"]
    for row in got.collect():
        own = fares.get_group(row.pickup_zone)
        slack = 0.01 + 1 / len(own)
        for name, q in trips.FARE_QUANTILES.items():
            assert (own < row[name]).mean() <= q + slack and (own <= row[name] + 1e-9).mean() >= q - slack


def test_user_action_lookup(spark, sf_dir):
    got = sketches.user_action_lookup(spark, sf_dir).toPandas().set_index(["customer_id", "action"])
    truth = duckdb_frame(sf_dir, "SELECT user_id, action, count(*) AS n FROM activity_log"
                                 " JOIN shoppers ON user_id = customer_id GROUP BY ALL")
    shoppers, actions = duckdb_frame(
        sf_dir, "SELECT (SELECT count(*) FROM shoppers), (SELECT count(DISTINCT action) FROM activity_log)").iloc[0]
    assert len(got) == shoppers * actions
    own = got.loc[list(zip(truth["user_id"], truth["action"]))]
    assert own["maybe_present"].all() and (own["estimate"].to_numpy() >= truth["n"].to_numpy()).all()


def test_sketch_errors_shrink_with_size(spark, sf_dir):
    rows = sketches.sketch_accuracy_report(spark, sf_dir).collect()
    errors = {(r.sketch, r["size"]): r.error for r in rows}
    assert errors["bloom", 1 << 20] <= errors["bloom", 1 << 16]
    assert errors["count_min", 2719] <= errors["count_min", 272]
    assert all(e >= 0 for e in errors.values()) and errors["hll", 12] < 0.1


def test_meteogram_and_spread_skill(spark, tmp_path):
    keys = "level_type string, level int, variable string, lat double, lon double"
    # Made up: two members, a repeated row, a missing value, and a node that is further away.
    cells = [(RUN, m, s, "heightAboveGround", 2, "2t", 40.5, 356.25, 273.15 + v)
             for m, s, v in ((0, 0, 10.0), (1, 0, 12.0), (0, 6, 14.0), (0, 6, 14.0))]
    cells += [(RUN, 1, 6, "heightAboveGround", 2, "2t", 40.5, 356.25, None),
              (RUN, 0, 0, "heightAboveGround", 2, "2t", 41.0, 356.25, 280.0)]
    _save(spark, tmp_path, "forecast_grid", cells, f"run_time timestamp_ntz, member int, step_hours int, {keys}, value double")
    truth = [(RUN + dt.timedelta(hours=h), "heightAboveGround", 2, "2t", 40.5, 356.25, 273.15 + v, 273.15 + 9.0)
             for h, v in ((0, 11.0), (6, 13.0))]
    _save(spark, tmp_path, "analysis_fields", truth, f"valid_time timestamp_ntz, {keys}, value double, clim_mean double")
    got = {r.step_hours: r for r in forecast.meteogram(spark, str(tmp_path)).collect()}
    assert (got[0].node_lat, got[0].node_lon, got[0].members, got[6].members) == (40.5, 356.25, 2, 1)
    assert (got[0]["mean"], got[0].q10, got[0].clim_mean) == pytest.approx((11.0, 10.2, 9.0))
    skill = {r.step_hours: r for r in forecast.spread_skill(spark, str(tmp_path)).collect()}
    assert (skill[0].cases, skill[6].cases, skill[6].spread) == (1, 1, None)
    assert (skill[0].rmse_persistence, skill[0].spread) == pytest.approx((0.0, 2 ** 0.5))
    assert (skill[6].rmse_mean, skill[6].rmse_persistence, skill[6].rmse_climatology) == pytest.approx((1.0, 2.0, 4.0))


def test_age_groups_and_price_bands_at_their_edges(spark, tmp_path):
    shoppers = [(i, age) for i, age in enumerate((-1, 17, 18, 64, 65, None))]
    _save(spark, tmp_path, "shoppers", shoppers, "customer_id bigint, age int")
    prices = [(i, p) for i, p in enumerate((0.0, 0.01, 50.0, 50.01, 200.0, 500.01, 1000.0, 1000.01, None, float("nan")))]
    _save(spark, tmp_path, "purchases", prices, "purchase_id bigint, price double")
    ages = [r[-1] for r in sorted(retail.classify_ages(spark, str(tmp_path)).collect())]
    assert ages[0] == "child" and ages[1] == "child" and ages[2] == "adult" and ages[5] == "unknown"
    bands = [r[-1] for r in sorted(retail.price_bins(spark, str(tmp_path)).collect())]
    assert bands == [None, "low", "low", "mid", "mid", "premium", "premium", None, None, None]
