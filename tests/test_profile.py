"""Profiling and type narrowing against answers worked out by hand."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidewater.operators import profile as PR


@pytest.fixture(scope="module")
def table(spark):
    rows = [(1, 1.5, "b"), (200, float("nan"), "b"), (200, None, "é"), (None, 2.5, " a"), (3, 1.5, "é"), (1, 9999.9999, None)]
    return spark.createDataFrame(rows, "n bigint, x double, t string").repartition(3)


def by_column(df):
    return {r["column"]: r for r in df.collect()}


def test_ranges(table):
    got = by_column(PR.column_ranges(table))
    assert (got["n"].kind, got["n"].min_value, got["n"].max_value, got["n"].distinct) == ("numeric", 1.0, 200.0, 3)
    assert (got["x"].min_value, got["x"].max_value, got["x"].distinct, got["x"].sample) == (1.5, 9999.9999, 3, None)
    assert (got["t"].kind, got["t"].distinct, got["t"].max_len, got["t"].sample) == ("string", 3, 2, [" a", "b", "é"])


def test_footprint_counts_null_rows_and_utf8_bytes(table):
    got = {k: (v.type, v.bytes, v.distinct) for k, v in by_column(PR.column_footprint(table)).items()}
    assert got == {"n": ("bigint", 48, 3), "x": ("double", 48, 3), "t": ("string", 8, 3), "*": (None, 104, None)}


def test_recommended_types(table, spark):
    got = {k: v.recommended_type for k, v in by_column(PR.recommend_types(table)).items()}
    assert got == {"n": "smallint", "x": "double", "t": "string"}  # 200 > 127; four decimals; 3 of 6 is not below half
    short = spark.createDataFrame([(-128, 0.125, "a"), (127, None, "a"), (0, -7.0, "a")], "n int, x double, t string")
    got = {k: v.recommended_type for k, v in by_column(PR.recommend_types(short)).items()}
    assert got == {"n": "tinyint", "x": "float", "t": "category"}


def test_narrowing_keeps_values_or_fails(table):
    narrowed = PR.narrow_types(table, {"n": "smallint", "x": "float"})
    assert [t for _, t in narrowed.dtypes] == ["smallint", "float", "string"]
    assert narrowed.agg(F.sum("n")).first()[0] == 405
    with pytest.raises(PySparkException, match="does not fit tinyint"):
        PR.narrow_types(table, {"n": "tinyint"}).collect()


def test_dictionary_codes_give_the_column_back(table):
    encoded, dictionary = PR.dictionary_encode(table, "t")
    assert sorted(map(tuple, dictionary.collect())) == [(0, " a"), (1, "b"), (2, "é")]
    assert encoded.groupBy("t", "code").count().count() == 4 and encoded.where("t IS NULL").first()["code"] is None


def test_savings(table):
    got = {k: tuple(v)[1:] for k, v in by_column(PR.type_savings(table, {"n": "smallint", "t": "category"})).items()}
    assert got["n"] == (48, 12, 36, 4.0)
    assert got["t"] == (8, 24 + 5, -21, 8 / 29)  # 6 codes of 4 bytes, and the dictionary's own text
    assert got["*"] == (104, 89, 15, 104 / 89)


def test_profile(table, spark):
    got = by_column(PR.profile_table(table))
    n = got["n"]  # 1, 1, 3, 200, 200
    assert (n.missing, n.distinct, n.top_values) == (1, 3, ["1", "200", "3"])
    assert (n.mean, n.variance) == pytest.approx((81.0, 47206 / 4))
    assert n.std == pytest.approx(math.sqrt(47206 / 4))
    assert n.skewness == pytest.approx(sum((v - 81) ** 3 for v in (1, 1, 3, 200, 200)) / 5 / (47206 / 5) ** 1.5)
    assert n.kurtosis == pytest.approx(sum((v - 81) ** 4 for v in (1, 1, 3, 200, 200)) / 5 / (47206 / 5) ** 2 - 3)
    assert (got["x"].missing, got["x"].top_values[0]) == (2, "1.5")
    assert got["t"].mean is None and got["t"].top_values == ["b", "é", " a"]
    same = by_column(PR.profile_table(spark.createDataFrame([(5,), (5,)], "n int")))["n"]
    assert (same.mean, same.variance, same.skewness, same.kurtosis) == (5.0, 0.0, None, None)


def test_an_empty_table_has_a_row_for_each_column(table):
    nothing = table.where("false")
    assert [tuple(r) for r in PR.column_footprint(nothing).collect()] == [
        ("n", "bigint", 0, 0), ("x", "double", 0, 0), ("t", "string", 0, 0), ("*", None, 0, None)]
    assert [r.recommended_type for r in PR.recommend_types(nothing).collect()] == ["bigint", "double", "string"]
    assert [(r.missing, r.distinct, r.top_values) for r in PR.profile_table(nothing).collect()] == [(0, 0, [])] * 3


def test_column_values_are_read_column_by_column(spark, tmp_path):
    rows = [(1, "a", 0.5), (1, None, float("nan")), (2, "a", 0.5)]
    spark.createDataFrame(rows, "n int, t string, x double").write.parquet(f"{tmp_path}/table")
    values = PR.column_values(spark.read.parquet(f"{tmp_path}/table"))
    plan = values._jdf.queryExecution().executedPlan().toString()
    assert sorted(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == ["n:int", "t:string", "x:double"]
    found = {(r["column"], r["whole"], r["num"], r["text"]): r["mult"] for r in values.collect()}
    assert found == {("n", 1, None, None): 2, ("n", 2, None, None): 1, ("t", None, None, "a"): 2, ("t", None, None, None): 1,
                     ("x", None, 0.5, None): 2, ("x", None, None, None): 1}
