"""Stream jobs equal their batch forms across micro-batches and a stop and restart."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from oracle import assert_same_rows, duckdb_frame
from tidewater.operators import sketches as K
from tidewater.plans import sketches as SK
from tidewater.streaming import jobs as SJ
from tidewater.streaming.runner import AlternatingState


@pytest.fixture(scope="module")
def arrival_files(spark, sf_dir):
    staged = tempfile.mkdtemp(prefix="arrivals-") + "/staged"
    (spark.read.parquet(f"{sf_dir}/activity_log.parquet").repartitionByRange(6, "received_at", "log_id")
          .write.parquet(staged))
    return sorted(glob.glob(f"{staged}/part-*.parquet"))


def _deliver(files, source, start, stop):
    for i in range(start, stop):
        target = f"{source}/f{i:03d}.parquet"
        shutil.copyfile(files[i], target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _twice(files, run):
    source = tempfile.mkdtemp(prefix="stream-src-")
    root = tempfile.mkdtemp(prefix="stream-root-")
    _deliver(files, source, 0, 3)
    run(source, root)
    _deliver(files, source, 3, len(files))
    return run(source, root)


STATS_SQL = """
SELECT action, count(value) AS n, min(value) AS min, max(value) AS max, avg(value) AS mean,
       coalesce(var_samp(value), 0.0) AS variance
FROM activity_log WHERE value IS NOT NULL GROUP BY action
"""


def test_stream_stats_equals_batch(spark, sf_dir, arrival_files):
    got = _twice(arrival_files, lambda s, r: SJ.stream_stats(spark, s, r, files_per_batch=2))
    assert_same_rows(got, duckdb_frame(sf_dir, STATS_SQL), rel=1e-7)


def test_stream_hll_equals_batch(spark, sf_dir, arrival_files):
    got = _twice(arrival_files, lambda s, r: SJ.stream_hll(spark, s, r, p=12))
    assert_same_rows(got, duckdb_frame(sf_dir, SK.HLL_DISTINCT_SQL))


def test_stream_reservoir_draws_rows_of_the_input(spark, sf_dir, arrival_files):
    columns = ["log_id", "user_id", "action", "ts", "value"]
    got = _twice(arrival_files, lambda s, r: SJ.stream_reservoir(spark, s, r, k=200, seed=5))
    log = spark.read.schema(SJ.ACTIVITY_SCHEMA).parquet(f"{sf_dir}/activity_log.parquet").select(*columns)
    assert got.count() == 200
    assert got.exceptAll(log).collect() == []


def test_stream_count_min_equals_batch(spark, sf_dir, arrival_files):
    users = spark.read.parquet(f"{sf_dir}/activity_log.parquet").select("user_id")
    got = _twice(arrival_files, lambda s, r: SJ.stream_count_min(spark, s, r, users, "user_id", width=300))
    batch = K.count_min_estimate(users, "user_id", K.count_min_build(users, "user_id", 300, 5), 300, 5)
    assert sorted(got.collect()) == sorted(batch.collect())


def test_stream_bloom_equals_batch(spark, sf_dir, arrival_files):
    shoppers = spark.read.parquet(f"{sf_dir}/shoppers.parquet").select("customer_id")
    users = spark.read.parquet(f"{sf_dir}/activity_log.parquet").select("user_id")
    got = _twice(arrival_files, lambda s, r: SJ.stream_bloom(spark, s, r, shoppers, "customer_id", m=4096))
    batch = K.bloom_probe(shoppers, "customer_id", K.bloom_build(users, "user_id", 4096, 7), 4096, 7)
    assert sorted(got.collect()) == sorted(batch.collect())


def test_stream_tdigest_is_close_to_the_exact_quantiles(spark, sf_dir, arrival_files):
    got = _twice(arrival_files, lambda s, r: SJ.stream_tdigest(spark, s, r, [0.25, 0.5, 0.99]))
    values = duckdb_frame(sf_dir, "SELECT value FROM activity_log WHERE value IS NOT NULL")["value"]
    assert all(abs((values <= v).mean() - q) <= 0.01 for q, v in got.collect())


def test_state_replays_a_batch_stays_bounded_and_never_starts_anew(spark, tmp_path):
    state = AlternatingState(spark, str(tmp_path), "x bigint")

    def step(batch_id):
        before = state.before(batch_id)
        added = spark.range(1).select(F.lit(10 ** batch_id).cast("bigint").alias("x"))
        rows = added if before is None else before.unionByName(added)
        state.save(rows.agg(F.sum("x").alias("x")), batch_id)

    for batch_id in (0, 1, 2, 2, 3, 3):
        step(batch_id)
    assert state.latest(3).collect() == [(1111,)]
    assert sorted(p.name for p in tmp_path.iterdir()) == ["0", "1"]
    with pytest.raises(RuntimeError):
        step(6)  # batch 5 never wrote its state
    (tmp_path / "1").rename(tmp_path / "lost")
    with pytest.raises(AnalysisException):
        step(4)


def test_stream_sliding_mean_equals_batch(spark, sf_dir, arrival_files):
    sql = """
    WITH r AS (SELECT user_id, value,
                      row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, log_id DESC) AS rn
               FROM activity_log WHERE value IS NOT NULL)
    SELECT user_id, avg(value) AS window_mean, count(*)::INTEGER AS window_fill FROM r WHERE rn <= 5
    GROUP BY user_id
    """
    got = _twice(arrival_files, lambda s, r: SJ.stream_sliding_mean(spark, s, r, w=5))
    assert_same_rows(got, duckdb_frame(sf_dir, sql), rel=1e-9)


def test_sliding_mean_keeps_a_table_of_the_last_values(spark, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "root")
    log = spark.createDataFrame([(i, i % 3, float(i)) for i in range(90)], "log_id long, user_id long, value double")
    log.withColumn("ts", F.timestamp_seconds("log_id").cast("timestamp_ntz")).repartition(6).write.parquet(source)
    got = SJ.stream_sliding_mean(spark, source, root, w=4, files_per_batch=2)
    assert sorted(tuple(r) for r in got.collect()) == [(u, (78 + 81 + 84 + 87) / 4 + u, 4) for u in range(3)]
    last = spark.read.parquet(*glob.glob(f"{root}/sink/state/*")).where("user_id IS NOT NULL")
    assert last.groupBy(F.input_file_name().alias("f"), "user_id").count().agg(F.max("count")).first()[0] == 4


def test_stream_time_window_bounds(spark, sf_dir, arrival_files):
    got = {r["window_start"]: r["events"] for r in
           _twice(arrival_files, lambda s, r: SJ.stream_time_window(spark, s, r)).collect()}
    sql = """
    WITH w AS (SELECT ts, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, ts) - INTERVAL 45 MINUTE,
                                                 time_bucket(INTERVAL 15 MINUTE, ts), INTERVAL 15 MINUTE)) AS s
               FROM activity_log)
    SELECT s AS window_start, count(*) AS n FROM w GROUP BY s
    """
    all_rows = {r[0].to_pydatetime(): r[1] for r in duckdb_frame(sf_dir, sql).itertuples(index=False)}
    assert set(got) <= set(all_rows)
    assert all(got[s] <= all_rows[s] for s in got)
    assert sum(got.values()) >= 0.9 * sum(all_rows.values())


def test_stream_time_window_counts_every_on_time_row(spark, sf_dir, arrival_files):
    import pandas as pd
    import pyarrow.parquet as pq

    got = {pd.Timestamp(r["window_start"]): r["events"] for r in
           _twice(arrival_files, lambda s, r: SJ.stream_time_window(spark, s, r)).collect()}
    log = pq.read_table(f"{sf_dir}/activity_log.parquet", columns=["ts", "received_at"]).to_pandas()
    log = log.sort_values("received_at", kind="stable").reset_index(drop=True)
    seen_max = log["ts"].cummax().shift(1)
    on_time = seen_max.isna() | (log["ts"] >= seen_max - pd.Timedelta(hours=2))
    quarter = pd.Timedelta(minutes=15)
    every, timely = {}, {}
    for ts, ok in zip(log["ts"], on_time):
        last_start = ts.floor("15min")
        for k in range(4):
            start = last_start - k * quarter
            every[start] = every.get(start, 0) + 1
            if ok:
                timely[start] = timely.get(start, 0) + 1
    for start, n in every.items():
        assert timely.get(start, 0) <= got.get(start, 0) <= n


def test_many_batches_leave_one_state_row_for_each_key(spark, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "root")
    log = spark.createDataFrame([(i, i % 3, "view", float(i)) for i in range(100)], "log_id long, user_id long, action string, value double")
    log.repartition(100, "log_id").write.option("maxRecordsPerFile", 1).parquet(source)
    got = SJ.stream_stats(spark, source, root, files_per_batch=4)
    (action, *stats), = (tuple(r) for r in got.collect())
    assert action == "view" and stats == pytest.approx([100, 0.0, 99.0, 49.5, 841.6667])
    assert len(os.listdir(f"{root}/checkpoint/commits")) > 20 and os.listdir(root) == ["checkpoint"]
