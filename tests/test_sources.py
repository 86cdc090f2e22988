"""Round trips through CSV, Arrow IPC, partitioned and sharded Parquet, and footer audits."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duckdb_frame
from tidewater.plans import files as PF
from tidewater.sources import arrow_ipc as AI
from tidewater.sources import files as FS
from tidewater.sources import footers as FT

SCHEMA = "id long, name string, tier string, ts timestamp_ntz, price double"


def _odd_rows(spark):
    # Made-up names for the test: blanks, accents, commas, quotes, a line break and a NaN.
    rows = [(1, "  Ana María  ", "premium", dt.datetime(2024, 1, 1, 10, 0, 0, 123456), 1.5),
            (2, 'O"Brien, Jr.', None, dt.datetime(2024, 2, 29, 23, 59, 59, 999999), None),
            (3, "line\nbreak", "standard", None, float("nan")),
            (4, "ÉCOLE", "", dt.datetime(2024, 3, 1), 0.0)]
    return spark.createDataFrame(rows, SCHEMA)


def _scratch():
    return tempfile.mkdtemp(prefix="src-test-")


def test_csv_round_trip_keeps_text(spark):
    df = _odd_rows(spark)
    path = FS.write_csv(df, f"{_scratch()}/csv")
    back = FS.read_csv(spark, path, schema=SCHEMA, failfast=True, multiline=True)
    got = sorted(back.collect(), key=lambda r: r["id"])
    want = sorted(df.collect(), key=lambda r: r["id"])
    for g, w in zip(got, want):
        assert g["name"] == w["name"] and g["ts"] == w["ts"]
        assert (g["price"] is None) == (w["price"] is None)
    assert FS.shape(FS.read_csv(spark, path, multiline=True)).collect()[0] == (4, 5)


def test_typed_csv_fails_on_bad_field(spark):
    path = f"{_scratch()}/bad"
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w") as handle:
        handle.write("id,name,tier,ts,price\n1,a,b,2024-01-01 00:00:00.000000,1.0\nx,a,b,,2.0\n")
    with pytest.raises(Exception):
        FS.read_csv(spark, path, schema=SCHEMA, failfast=True).collect()


def test_arrow_ipc_round_trip(spark):
    df = _odd_rows(spark).repartition(3)
    folder = AI.write_arrow_ipc(df, f"{_scratch()}/arrow")
    back = AI.read_arrow_ipc(spark, folder, df.schema, ["id", "ts", "price"])
    assert back.columns == ["id", "ts", "price"]
    assert back.rdd.getNumPartitions() == 3  # a task for each file
    assert sorted((r["id"], r["ts"]) for r in back.collect()) == sorted((r["id"], r["ts"]) for r in df.collect())


def test_partitioned_write_keeps_blanks_and_nulls(spark):
    df = spark.createDataFrame([("Toys",), ("Toys ",), ("toys",), (None,), ("Toys",)], "category string")
    path = FS.write_partitioned(df.withColumn("n", F.lit(1)), f"{_scratch()}/parts", "category")
    counts = {r["category"]: r["rows"] for r in
              FS.rows_per_directory(spark, path, df.withColumn("n", F.lit(1)).schema, "category").collect()}
    assert counts == {"Toys": 2, "Toys ": 1, "toys": 1, None: 1}


def test_shards_laws(spark):
    df = spark.range(103).select(F.col("id"), (F.col("id") % 10).alias("t"))
    root = _scratch()
    back = FS.write_shards(df, [F.col("t"), F.col("id")], 16, f"{root}/p", f"{root}/c").collect()
    sizes = {}
    for r in back:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + 1
    assert len(back) == 103 and set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    order = sorted(back, key=lambda r: (r["t"], r["id"]))
    assert [r["shard"] for r in order] == sorted(r["shard"] for r in order)


def test_footer_audit_counts(spark, sf_dir):
    folder = f"{_scratch()}/shards"
    spark.read.parquet(f"{sf_dir}/purchases.parquet").repartition(4).write.parquet(folder)
    audit = FT.parquet_audit(spark, folder)
    per_col = {r["column"]: r["n"] for r in audit.groupBy("column").agg(F.sum("num_rows").alias("n")).collect()}
    total = spark.read.parquet(f"{sf_dir}/purchases.parquet").count()
    assert set(per_col.values()) == {total} and len(per_col) == 10


def test_shard_folder_jobs_match_sql(spark, sf_dir):
    folder = f"{_scratch()}/purchase-shards"
    spark.read.parquet(f"{sf_dir}/purchases.parquet").repartition(16).write.parquet(folder)
    assert_same_rows(PF.binned_revenue(spark, folder), duckdb_frame(sf_dir, PF.BINNED_REVENUE_SQL), rel=1e-7)
    assert_same_rows(PF.sharded_score_stats(spark, folder),
                     duckdb_frame(sf_dir, PF.SHARDED_SCORE_STATS_SQL), rel=1e-7)


def test_scan_columns_and_filters(spark, sf_dir):
    path = f"{sf_dir}/purchases.parquet"
    cols = FS.scan_columns(spark, path, ["category", "price"])
    assert cols.columns == ["category", "price"]
    got = FS.scan_filtered(spark, path, [("category", "==", "Electronics"), ("quantity", ">", 2),
                                         ("channel", "in", ["web", "app"]), ("price", "<=", 100.0)],
                           columns=["purchase_id"])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(category,Electronics)" in plan and "ReadSchema: struct<purchase_id:bigint" in plan
    want = (spark.read.parquet(path)
                 .where("category = 'Electronics' AND quantity > 2 AND channel IN ('web', 'app') AND price <= 100")
                 .select("purchase_id"))
    assert sorted(got.collect()) == sorted(want.collect())
    with pytest.raises(ValueError):
        FS.scan_filtered(spark, path, [("price", "~", 1)])


def test_one_large_csv_file_is_read_by_many_tasks(spark):
    path = FS.write_csv(spark.range(200_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("t")).coalesce(1),
                        f"{_scratch()}/csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2m")
        back = FS.read_csv(spark, path, schema="id bigint, t string")
        assert back.rdd.getNumPartitions() > 4 and back.distinct().count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_filtered_rows_keep_times_across_a_clock_change(spark):
    when = dt.datetime(2024, 3, 31, 2, 30)  # this hour does not exist in Madrid
    df = spark.createDataFrame([(1, "Electronics", when), (2, "Toys", when), (3, None, when)],
                               "id int, category string, ts timestamp_ntz")
    root = _scratch()
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
        FS.write_csv(df, f"{root}/csv")
        written = FS.filter_to_parquet(spark, f"{root}/csv", f"{root}/kept", F.col("category") == "Electronics", df.schema)
        assert written.first()["rows_written"] == 1
        assert [tuple(r) for r in spark.read.parquet(f"{root}/kept").collect()] == [(1, "Electronics", when)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_shards_are_matched_by_name(spark):
    root = _scratch()
    for i, name in enumerate(("part_000", "part_001", "extra_000")):
        spark.range(i * 10, i * 10 + 5).coalesce(1).write.parquet(f"{root}/{name}")
        [file] = [f for f in os.listdir(f"{root}/{name}") if f.startswith("part-")]
        os.makedirs(f"{root}/all", exist_ok=True)
        os.link(f"{root}/{name}/{file}", f"{root}/all/{name}.parquet")
    got = FS.scan_shards(spark, f"{root}/all", "part_*.parquet", ["id"]).collect()
    assert sorted(map(tuple, got)) == [(i, "part_000.parquet") for i in range(5)] + [
        (i, "part_001.parquet") for i in range(10, 15)]


def test_format_report_measures_what_is_written(spark):
    got = {r["format"]: r for r in FS.write_formats(spark.range(5000), _scratch(), AI.write_arrow_ipc).collect()}
    assert set(got) == {"csv", "parquet_snappy", "parquet_zstd", "parquet_none", "arrow_ipc"}
    assert got["csv"].ratio_to_csv == 1.0 and got["arrow_ipc"].bytes > 5000 * 8


def test_csv_becomes_parquet_with_the_same_rows(spark, monkeypatch):
    df = _odd_rows(spark).where("id <> 3").repartition(2)
    csv = FS.write_csv(df, f"{_scratch()}/csv")
    folder = f"{_scratch()}/copy"
    monkeypatch.setattr(PF, "work_path", lambda spark, name: folder)
    row = PF.csv_to_parquet_convert(spark, csv).first()
    written = sum(os.path.getsize(f) for f in glob.glob(f"{folder}/**/*.parquet", recursive=True))
    assert (row.rows, row["columns"], row.parquet_bytes) == (3, 5, written)
    back, read = spark.read.parquet(folder), FS.read_csv(spark, csv)
    assert back.dtypes == read.dtypes and sorted(back.collect()) == sorted(read.collect())
