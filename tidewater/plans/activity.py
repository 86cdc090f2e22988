"""Jobs over the web/app activity log: distinct values and per-user windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import aggregates as A
from ..operators import series
from ..operators import windows as W
from ..tables import load

_ORDER = ["ts", "log_id"]
_KEEP = ["log_id", "user_id", "ts"]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "activity_log").select("log_id", "user_id", "ts", "value")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per action: row count and exact number of distinct users."""
    log = load(spark, data_dir, "activity_log").select("action", "user_id")
    return A.distinct_values(log, "action", "user_id")


DISTINCT_VALUES_SQL = """
SELECT action, count(*) AS rows, count(DISTINCT user_id) AS distinct_users
FROM activity_log GROUP BY action
"""


def sliding_mean(spark: SparkSession, data_dir: str, w: int = 3, chunk_us: int = W.DAY_US) -> DataFrame:
    """Per user, mean of the last ``w`` values up to each event."""
    return W.sliding_mean(_events(spark, data_dir), "user_id", _ORDER, "value", w, _KEEP, chunk_us)


SLIDING_MEAN_SQL = """
SELECT log_id, user_id, ts, (count(value) OVER w)::INTEGER AS window_fill, avg(value) OVER w AS window_mean
FROM activity_log WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY ts, log_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def running_stats(spark: SparkSession, data_dir: str, chunk_us: int = W.DAY_US) -> DataFrame:
    """Per user, prefix count, min, max, mean and sample variance after each event."""
    return W.running_stats(_events(spark, data_dir), "user_id", _ORDER, "value", _KEEP, chunk_us)


RUNNING_STATS_SQL = """
SELECT log_id, user_id, ts, count(value) OVER w AS n, min(value) OVER w AS run_min,
       max(value) OVER w AS run_max, avg(value) OVER w AS run_mean,
       coalesce(var_samp(value) OVER w, 0.0) AS run_variance
FROM activity_log WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY ts, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def sliding_min_max(spark: SparkSession, data_dir: str, w: int = 10, chunk_us: int = W.DAY_US) -> DataFrame:
    """Per user, minimum and maximum of the last ``w`` values up to each event."""
    return W.sliding_min_max(_events(spark, data_dir), "user_id", _ORDER, "value", w, _KEEP, chunk_us)


SLIDING_MIN_MAX_SQL = """
SELECT log_id, user_id, ts, min(value) OVER w AS win_min, max(value) OVER w AS win_max
FROM activity_log WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY ts, log_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""


def sliding_time_mean(spark: SparkSession, data_dir: str, span_us: int = W.HOUR_US,
                      chunk_us: int = W.DAY_US) -> DataFrame:
    """Per user, count and mean of values in the last hour of event time up to each event."""
    return W.sliding_time_mean(_events(spark, data_dir), "user_id", "ts", "value", span_us, _KEEP, chunk_us)


SLIDING_TIME_MEAN_SQL = """
SELECT log_id, user_id, ts, count(value) OVER w AS window_count, avg(value) OVER w AS window_mean
FROM (SELECT *, epoch_us(ts) AS t FROM activity_log WHERE value IS NOT NULL)
WINDOW w AS (PARTITION BY user_id ORDER BY t RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
"""


def value_trend(spark: SparkSession, data_dir: str, w: int = 1000, piece_rows: int = series.PIECE_ROWS) -> DataFrame:
    """The event values of all users as one series: mean of the last ``w`` and statistics of all so far, after each event."""
    events = load(spark, data_dir, "activity_log").select("log_id", "ts", "value").dropDuplicates(["log_id"])
    trend = series.running(series.sliding(series.numbered(events, ["ts", "log_id"], "value"), "value", w, piece_rows),
                           "value", piece_rows)
    return trend.select("log_id", "ts", "n", "window_mean", "run_min", "run_max", "run_mean", "run_variance")


VALUE_TREND_SQL = """
WITH e AS (SELECT DISTINCT log_id, ts, value FROM activity_log WHERE isfinite(value))
SELECT log_id, ts, row_number() OVER s AS n, avg(value) OVER (s ROWS 999 PRECEDING) AS window_mean,
       min(value) OVER (s ROWS UNBOUNDED PRECEDING) AS run_min, max(value) OVER (s ROWS UNBOUNDED PRECEDING) AS run_max,
       avg(value) OVER (s ROWS UNBOUNDED PRECEDING) AS run_mean,
       coalesce(var_samp(value) OVER (s ROWS UNBOUNDED PRECEDING), 0.0) AS run_variance
FROM e WINDOW s AS (ORDER BY ts, log_id)
"""


def sessions_report(spark: SparkSession, data_dir: str, chunk_us: int = W.DAY_US) -> DataFrame:
    """Sessions of each user, cut at 30 minutes without an event: length, events and last action."""
    events = load(spark, data_dir, "activity_log").select("log_id", "user_id", "ts", "action").dropDuplicates(["log_id"])
    return W.sessions(events, "user_id", _ORDER, W.HOUR_US // 2, "action", chunk_us)


SESSIONS_REPORT_SQL = """
WITH e AS (SELECT DISTINCT log_id, user_id, ts, action FROM activity_log),
o AS (SELECT *, coalesce(ts - lag(ts) OVER u >= INTERVAL 30 MINUTE, true)::INTEGER AS opens
      FROM e WINDOW u AS (PARTITION BY user_id ORDER BY ts, log_id)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, log_id) AS session FROM o)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS length_seconds, count(*) AS events,
       arg_max(action, (ts, log_id)) AS last_action
FROM s GROUP BY user_id, session
"""
