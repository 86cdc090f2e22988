"""Hand-computed cases for transforms, aggregates, ordering and partitioning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tidewater.functions import hashing as H
from tidewater.operators import aggregates as A
from tidewater.operators import ordering as O
from tidewater.operators import partitions as P
from tidewater.operators import transforms as T


def test_safe_percentage_and_group_mean(spark):
    rows = [(1.0, 10, 5.0, 1.0, 6.0), (3.0, 10, 15.0, 3.0, 18.0), (5.0, 20, 25.0, 5.0, 30.0),
            (0.5, 20, 4.0, 0.0, 4.0), (2.5, 30, 12.0, 0.0, 0.0), (2.2, 30, 9.0, 2.0, 0.0)]
    df = spark.createDataFrame(rows, "dist double, zone long, fare double, tip double, total double")
    pct = [r[0] for r in T.safe_percentage(df, "tip", "total", "p").collect()]
    assert pct[:3] == pytest.approx([100 / 6, 100 / 6, 100 / 6])
    assert pct[3:] == [0.0, 0.0, 0.0]
    means = dict(A.filtered_group_mean(df, F.col("dist") > 2.0, "zone", "fare", "m").collect())
    assert means == {10: 15.0, 20: 25.0, 30: pytest.approx(10.5)}


def test_min_max_and_moments(spark):
    empty = spark.createDataFrame([], "v double")
    assert A.min_max(empty, "v", "v").collect()[0] == (math.inf, -math.inf)
    vals = spark.createDataFrame([(5.0,), (2.0,), (9.0,), (1.0,), (7.0,), (float("nan"),), (None,)], "v double")
    assert A.min_max(vals, "v", "v").collect()[0] == (1.0, 9.0)
    big = spark.createDataFrame([(1e9 + 1,), (1e9 + 2,), (1e9 + 3,)], "v double")
    m = A.moments(big, "v").collect()[0]
    assert m["n"] == 3 and m["variance"] == pytest.approx(1.0) and m["variance_pop"] == pytest.approx(2 / 3)
    ten = spark.createDataFrame([(float(x),) for x in (10, 20, 30, 40, 50)], "v double")
    m = A.moments(ten, "v").collect()[0]
    assert (m["mean"], m["variance"], m["variance_pop"]) == (30.0, 250.0, 200.0)
    one = A.moments(spark.createDataFrame([(4.0,)], "v double"), "v").collect()[0]
    assert one["variance"] == 0.0 and one["std"] == 0.0
    none = A.moments(empty, "v").collect()[0]
    assert none["n"] == 0 and none["mean"] == 0.0 and none["min"] is None


def test_word_count_and_duplicates(spark):
    corpus = spark.createDataFrame([("the cat sat on the mat",), ("the dog sat on the log",),
                                    ("the fox and the ox",), ("Hello HELLO hello",), (None,), ("",),
                                    ("  tabs\tand\nlines  ",)], "t string")
    counts = dict(A.word_count(corpus, "t").collect())
    assert counts["the"] == 6 and counts["sat"] == 2 and counts["cat"] == 1 and counts["hello"] == 3
    assert "" not in counts and counts["tabs"] == 1 and counts["and"] == 2
    ordered = A.word_count(corpus, "t").collect()
    assert [r["count"] for r in ordered] == sorted((r["count"] for r in ordered), reverse=True)
    values = spark.createDataFrame([(i,) for i in list(range(100)) + list(range(50))], "v long")
    assert A.find_duplicates(values, "v").count() == 50


def test_hash_bucket_known_values(spark):
    df = spark.createDataFrame([("apple",), ("hello",)], "s string")
    got = df.select(H.sha256_bucket("s", 100).alias("a"), H.sha256_bucket("s", 1000).alias("b")).collect()
    assert got[0]["a"] == 27 and got[1]["b"] == 620


def test_sort_rows_and_top_k(spark):
    df = spark.createDataFrame([(i, None if i % 7 == 0 else float((i * 37) % 11)) for i in range(60)] +
                               [(100, float("nan"))], "id long, price double").repartition(5)
    ranked = O.sort_rows(df, [F.col("price").asc_nulls_last(), F.col("id").asc()]).collect()
    assert [r["rank"] for r in ranked] == list(range(1, 62))
    expected = sorted(((r["price"], r["id"]) for r in df.collect()),
                      key=lambda t: (t[0] is None, math.isnan(t[0]) if t[0] is not None else False,
                                     t[0] if t[0] is not None and not math.isnan(t[0]) else 0, t[1]))
    assert [r["id"] for r in ranked] == [e[1] for e in expected]
    top = O.top_k(df.where(F.col("price").isNotNull()), [F.col("price").desc(), F.col("id")], 3).collect()
    assert len(top) == 3 and math.isnan(top[0]["price"])


def test_partition_laws(spark):
    df = spark.range(200).select(F.col("id").alias("v"), (F.col("id") % 7).alias("k"))
    dist = P.partition_distribution(df, 6).collect()
    assert [r["partition_id"] for r in dist] == list(range(6)) and sum(r["rows"] for r in dist) == 200
    tiny = P.partition_distribution(spark.range(2), 4).collect()
    assert len(tiny) == 4 and sum(r["rows"] for r in tiny) == 2
    by_key = P.repartition_by_key(df, 3, "k")
    assert by_key.rdd.getNumPartitions() == 3
    rows = by_key.collect()
    assert len(rows) == 200
    placement = {}
    for r in rows:
        placement.setdefault(r["k"], set()).add(r["partition_id"])
    assert all(len(p) == 1 for p in placement.values())


def test_salted_equals_plain(spark):
    df = spark.createDataFrame([(i, 1 if i % 3 else 2, float(i % 5)) for i in range(300)],
                               "id long, k long, v double")
    plain = {r["k"]: (r["rows"], r["revenue"]) for r in
             df.groupBy("k").agg(F.count(F.lit(1)).alias("rows"), F.sum("v").alias("revenue")).collect()}
    for buckets in (1, 4, 32):
        salted = {r["k"]: (r["rows"], r["revenue"]) for r in
                  P.salted_aggregate(df, "k", F.col("v"), buckets, ["id"]).collect()}
        assert salted == plain
