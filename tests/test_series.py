"""Windows over one order of the whole table, and stored states that merge, against plain loops."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators import moments, series
from tidewater.plans import activity


def table(spark, values):
    return spark.createDataFrame([(i * 7 % 101, i, v) for i, v in enumerate(values)], "spot int, id int, value double")


@pytest.mark.parametrize("w,piece_rows,partitions", [(1, 10, 3), (3, 7, 1), (10, 10, 5), (25, 10, 4), (500, 64, 2)])
def test_windows_equal_a_plain_loop(spark, w, piece_rows, partitions):
    values = np.random.default_rng(w).normal(1e6, 3, size=100).round(3).tolist()
    df = table(spark, [*values, None, float("nan"), float("inf")]).repartition(partitions)
    rows = series.numbered(df, ["spot", "id"], "value")
    got = series.running(series.sliding(rows, "value", w, piece_rows), "value", piece_rows).orderBy("n").collect()
    ordered = [v for _, v in sorted((i * 7 % 101, v) for i, v in enumerate(values))]
    assert [r.value for r in got] == ordered and [r.n for r in got] == list(range(1, 101))
    for i, r in enumerate(got):
        last, so_far = ordered[max(0, i - w + 1):i + 1], ordered[:i + 1]
        assert (r.window_mean, r.window_min, r.window_max) == pytest.approx((np.mean(last), min(last), max(last)), rel=1e-12)
        assert (r.run_min, r.run_max, r.run_mean) == pytest.approx((min(so_far), max(so_far), np.mean(so_far)), rel=1e-12)
        assert r.run_variance == pytest.approx(np.var(so_far, ddof=1) if i else 0.0, rel=1e-6, abs=1e-9)


def test_no_rows_and_one_row(spark):
    def trend(values):
        rows = series.numbered(table(spark, values), ["spot", "id"], "value")
        return [tuple(r)[3:] for r in series.running(series.sliding(rows, "value", 3), "value").collect()]

    assert trend([]) == trend([None]) == []
    assert trend([4.0]) == [(1, 4.0, 4.0, 4.0, 4.0, 4.0, 4.0, 0.0)]


def test_value_trend_does_not_depend_on_the_pieces(spark, sf_dir):
    whole, cut = (activity.value_trend(spark, sf_dir, 50, size).orderBy("n").toPandas() for size in (1 << 20, 700))
    assert np.allclose(whole.drop(columns="ts"), cut.drop(columns="ts"), rtol=1e-10)


@pytest.mark.parametrize("offset", [0.0, 1e9])
def test_merged_states_equal_the_whole(spark, offset):
    values = np.random.default_rng(1).normal(0, 2, 300).round(1) + offset
    df = spark.createDataFrame([(i % 7, i % 2, float(v)) for i, v in enumerate(values)], "part int, key int, value double")
    parts = df.groupBy("part", "key").agg(*moments.state_columns(F.col("value")))
    for row in moments.merge_states(parts, ["key"]).collect():
        own = values[row.key::2]
        assert (row.n, row.min, row.max) == (150, own.min(), own.max())
        assert row["mean"] == pytest.approx(own.mean()) and row.m2 == pytest.approx(own.var() * 150, rel=1e-6)
    for row in moments.states_so_far(parts, ["key"], "part", "all_").collect():
        own = np.array([v for i, v in enumerate(values) if i % 7 <= row.part and i % 2 == row.key])
        assert row.all_n == len(own) and row.all_m2 == pytest.approx(own.var() * len(own), rel=1e-6)
