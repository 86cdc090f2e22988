"""Sketch guarantees, merges and accuracy bounds."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidewater.operators import sketches as K
from tidewater.operators import tdigest as TD


def _items(spark, ids):
    return spark.createDataFrame([(int(i),) for i in ids], "item long")


def test_bloom_no_false_negatives_and_merge(spark):
    seen = _items(spark, range(1000, 1500))
    bits = K.bloom_build(seen, "item", 1 << 14, 7)
    probes = _items(spark, range(1000, 3000))
    got = dict(K.bloom_probe(probes, "item", bits, 1 << 14, 7).collect())
    assert all(got[i] for i in range(1000, 1500))
    fp = np.mean([got[i] for i in range(1500, 3000)])
    assert fp <= K.bloom_false_positive_bound(500, 1 << 14, 7) + 0.01
    halves = K.bloom_merge(K.bloom_build(_items(spark, range(1000, 1250)), "item", 1 << 14, 7),
                           K.bloom_build(_items(spark, range(1250, 1500)), "item", 1 << 14, 7))
    assert sorted(halves.collect()) == sorted(bits.collect())
    tiny = K.bloom_build(_items(spark, range(100)), "item", 10, 1)
    assert all(dict(K.bloom_probe(_items(spark, [5, 10**9]), "item", tiny, 10, 1).collect()).values())


def test_count_min_never_under_and_merge(spark):
    rows = [1] * 50 + [2] * 5 + list(range(10, 110))
    df = _items(spark, rows)
    sketch = K.count_min_build(df, "item", 50, 5)
    est = dict(K.count_min_estimate(df, "item", sketch, 50, 5).collect())
    assert est[1] >= 50 and est[2] >= 5 and all(est[i] >= 1 for i in range(10, 110))
    a = K.count_min_build(_items(spark, rows[:60]), "item", 50, 5)
    b = K.count_min_build(_items(spark, rows[60:]), "item", 50, 5)
    assert sorted(K.count_min_merge(a, b).collect()) == sorted(sketch.collect())
    small = K.count_min_build(_items(spark, range(101)), "item", 2, 2)
    assert dict(K.count_min_estimate(_items(spark, [0]), "item", small, 2, 2).collect())[0] > 1


def test_hll_bounds_merge_and_empty(spark):
    for n, p, lo, hi in ((1000, 10, 700, 1300), (10000, 12, 7500, 12500)):
        est = K.hll_distinct(_items(spark, range(n)), "item", p).collect()[0]["estimate"]
        assert lo <= est <= hi
    repeated = _items(spark, [i % 100 for i in range(1000)])
    assert 60 <= K.hll_distinct(repeated, "item", 10).collect()[0]["estimate"] <= 150
    empty = spark.createDataFrame([], "item long")
    assert K.hll_distinct(empty, "item", 10).collect()[0]["estimate"] == 0.0
    a = K.hll_registers(_items(spark, range(0, 3000)), "item", 10)
    b = K.hll_registers(_items(spark, range(2000, 5000)), "item", 10)
    whole = K.hll_registers(_items(spark, range(0, 5000)), "item", 10)
    assert sorted(K.hll_merge(a, b).collect()) == sorted(whole.collect())


def test_kmv_exact_below_k_and_close_above(spark):
    df = spark.createDataFrame([("a", i % 300) for i in range(3000)] + [("b", i) for i in range(20000)]
                               + [(None, 1)], "g string, item long")
    est = {r["g"]: r["estimate"] for r in K.kmv_distinct(df, "item", 1024, by=["g"]).collect()}
    assert est["a"] == 300.0 and est[None] == 1.0
    assert abs(est["b"] - 20000) / 20000 < 0.1


def test_heavy_hitters_exact(spark):
    ids = [7] * 300 + [8] * 40 + list(range(100, 2100))
    got = dict(K.heavy_hitters(_items(spark, ids), "item", 0.01).collect())
    assert got == {7: 300, 8: 40}


def test_reservoir_exact_size_and_partition_free(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 3).alias("g"))
    a = K.reservoir_sample(df.repartition(1), 100, 3).collect()
    b = K.reservoir_sample(df.repartition(7), 100, 3).collect()
    assert len(a) == 100 and sorted(a) == sorted(b)
    assert len(K.reservoir_sample(spark.range(3), 10, 3).collect()) == 3


def _rank_error(values, q, got):
    return abs(np.mean(values <= got) - q)


def test_tdigest_accuracy_size_and_merge(spark):
    rng = np.random.default_rng(5)
    uniform = rng.uniform(0, 1000, 10000)
    df = spark.createDataFrame([(float(v),) for v in uniform], "v double").repartition(4)
    digest = TD.tdigest_build(df, "v").cache()
    assert digest.count() <= 200
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = dict(TD.tdigest_quantiles(digest, qs).collect())
    for q in qs:
        assert _rank_error(uniform, q, got[q]) <= (0.005 if q in (0.01, 0.99) else 0.01)
    normal = rng.normal(50, 10, 5000)
    parts = [TD.tdigest_build(spark.createDataFrame([(float(v),) for v in half], "v double"), "v")
             for half in (normal[:2500], normal[2500:])]
    merged = TD.merge_digests(parts[0].unionByName(parts[1]))
    got = dict(TD.tdigest_quantiles(merged, qs).collect())
    assert merged.count() <= 200
    assert _rank_error(normal, 0.5, got[0.5]) <= 0.01
    empty = TD.tdigest_build(spark.createDataFrame([], "v double"), "v")
    assert all(v == 0.0 for _, v in TD.tdigest_quantiles(empty, qs).collect())
    single = TD.tdigest_build(spark.createDataFrame([(42.0,)] * 50, "v double"), "v")
    assert all(v == 42.0 for _, v in TD.tdigest_quantiles(single, qs).collect())
    seq = TD.tdigest_build(spark.range(10000).select(F.col("id").cast("double").alias("v")), "v", 50)
    assert seq.count() < 500


def test_copies_of_a_row_are_drawn_independently(spark):
    df = spark.range(100_000).select((F.col("id") % 5).alias("v"), F.lit(None).cast("int").alias("w"))
    one, seven = (K.reservoir_sample(df.repartition(n), 1000, 3) for n in (1, 7))
    counts = dict(one.groupBy("v").count().collect())
    assert sorted(one.collect()) == sorted(seven.collect()) and sum(counts.values()) == 1000
    assert all(abs(counts[v] - 200) <= 4 * math.sqrt(1000 * 0.2 * 0.8) for v in range(5))


def test_samples_per_group(spark):
    df = spark.createDataFrame([("a", i % 3) for i in range(900)] + [("b", i) for i in range(7)] + [(None, 1)],
                               "g string, v int")
    got = K.reservoir_sample(df, 50, 1, by=["g"])
    assert dict(got.groupBy("g").count().collect()) == {"a": 50, "b": 7, None: 1}
    assert not Counter(got.collect()) - Counter(df.collect())


def test_null_in_another_column_is_another_row(spark):
    df = spark.createDataFrame([(1, None), (None, 1)] * 3, "a int, b int")
    assert sorted(K.reservoir_sample(df, 10, 1).collect(), key=str) == sorted(df.collect(), key=str)


def test_kmv_halves_merge_to_the_whole(spark):
    df = spark.range(9000).select((F.col("id") % 7000).alias("item"), (F.col("id") % 2).cast("string").alias("g"))
    halves = [K.kmv_build(df.where(part), "item", 256, ["g"]) for part in ("item < 5000", "item >= 4000")]
    whole = K.kmv_build(df, "item", 256, ["g"])
    assert sorted(K.kmv_merge(*halves, k=256, by=["g"]).collect()) == sorted(whole.collect())
    assert whole.groupBy("g").count().where("count > 256").isEmpty()


def test_each_group_has_the_sketch_of_its_own_rows(spark):
    rows = [("a", i % 40) for i in range(400)] + [("b", i) for i in range(30, 60)]
    df = spark.createDataFrame(rows, "g string, item long")
    by = ["g"]
    for group in ("a", "b"):
        own = df.where(F.col("g") == group)
        same = F.col("g") == group
        assert sorted(K.bloom_build(df, "item", 512, 4, by).where(same).drop("g").collect()) == sorted(
            K.bloom_build(own, "item", 512, 4).collect())
        assert sorted(K.count_min_build(df, "item", 20, 3, by=by).where(same).drop("g").collect()) == sorted(
            K.count_min_build(own, "item", 20, 3).collect())
    seen = K.bloom_probe(df, "item", K.bloom_build(df, "item", 512, 4, by), 512, 4, by=by)
    assert seen.where("NOT maybe_present").isEmpty()
    often = K.count_min_estimate(df, "item", K.count_min_build(df, "item", 200, 3, by=by), 200, 3, by=by)
    assert often.where("g = 'a' AND estimate < 10 OR estimate < 1").isEmpty()


def test_quantiles_per_group(spark):
    rng = np.random.default_rng(8)
    values = {"big": rng.exponential(10, 20_000), "one": np.full(50, 7.0), None: rng.normal(0, 1, 300)}
    df = spark.createDataFrame([(g, float(v)) for g, own in values.items() for v in own] + [("none", None)],
                               "g string, v double").repartition(6)
    digest = TD.tdigest_build(df, "v", by=["g"]).cache()
    assert digest.groupBy("g").count().where("count > 200").isEmpty()
    got = {r.g: r for r in TD.group_quantiles(digest, {"mid": 0.5, "top": 0.99}, ["g"]).collect()}
    assert got["one"].mid == got["one"].top == 7.0 and "none" not in got
    for g in ("big", None):
        assert _rank_error(values[g], 0.5, got[g].mid) <= 0.015 and _rank_error(values[g], 0.99, got[g].top) <= 0.01


def test_join_size_estimate_is_an_upper_bound(spark):
    a, b = _items(spark, [1] * 30 + [2] * 5), _items(spark, [1] * 4 + [3] * 9)
    sketches = [K.count_min_build(x, "item", 500, 4) for x in (a, b)]
    assert K.count_min_inner_product(*sketches, 4).first()[0] >= 120
