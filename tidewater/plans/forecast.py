"""Jobs over the ensemble forecast grid and its verifying analysis."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast as FC
from ..operators import grid as G
from ..operators.ordering import concat as union_all
from ..session import work_path
from ..tables import load

RUNS = (dt.datetime(2024, 1, 15, 0, 0), dt.datetime(2024, 1, 15, 12, 0))


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "forecast_grid")


def _analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "analysis_fields")


_WRAP = "((lon + 180) - 360 * floor((lon + 180) / 360)) - 180"


def grid_select(spark: SparkSession, data_dir: str, variable: str = "t",
                level_type: str = "isobaricInhPa", level: int = 500) -> DataFrame:
    """One variable at one level from all stacked runs, members and steps."""
    return G.grid_select(_grid(spark, data_dir), variable, level_type, level)


GRID_SELECT_SQL = """
SELECT DISTINCT run_time, member, step_hours, lat, lon, value FROM forecast_grid
WHERE variable = 't' AND level_type = 'isobaricInhPa' AND level = 500
"""


def grid_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows inside 40..44 N and 2 W..3 E, longitude wrapped to [-180, 180)."""
    return G.grid_crop(_grid(spark, data_dir), 40.0, 44.0, -2.0, 3.0)


GRID_CROP_SQL = f"""
SELECT DISTINCT run_time, member, step_hours, level_type, level, variable, lat, lon_w, value
FROM (SELECT *, {_WRAP} AS lon_w FROM forecast_grid)
WHERE lat BETWEEN 40 AND 44 AND lon_w BETWEEN -2 AND 3
"""


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast values in display units (degC and degF, hPa, gpm, m/s)."""
    return G.convert_units(_grid(spark, data_dir))


CONVERT_UNITS_SQL = """
SELECT run_time, member, step_hours, level_type, level, variable, lat, lon,
       CASE WHEN variable IN ('t', '2t') THEN value - 273.15
            WHEN variable = 'prmsl' THEN value / 100.0 ELSE value END AS value_display,
       CASE WHEN variable IN ('t', '2t') THEN 'degC' WHEN variable = 'prmsl' THEN 'hPa'
            WHEN variable = 'gh' THEN 'gpm' WHEN variable IN ('u', 'v') THEN 'm/s' END AS unit,
       CASE WHEN variable IN ('t', '2t') THEN (value - 273.15) * 9.0 / 5.0 + 32.0 END AS value_f
FROM (SELECT DISTINCT * FROM forecast_grid)
"""


def grid_thin(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Every ``k``-th grid node along both axes."""
    return G.grid_thin(_grid(spark, data_dir), k)


GRID_THIN_SQL = f"""
WITH c AS (SELECT max(round(lat * 4))::INTEGER AS north, min(round(({_WRAP}) * 4))::INTEGER AS west
           FROM forecast_grid)
SELECT DISTINCT g.* FROM forecast_grid g, c
WHERE (north - round(lat * 4)::INTEGER) % 4 = 0 AND (round(({_WRAP}) * 4)::INTEGER - west) % 4 = 0
"""


def forecast_step_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell 2 m temperature (degC) averaged over steps, with regional extremes."""
    return G.forecast_step_mean(_grid(spark, data_dir))


FORECAST_STEP_MEAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM forecast_grid
           WHERE variable = '2t' AND level_type = 'heightAboveGround' AND level = 2),
m AS (SELECT run_time, member, lat, lon, avg(value - 273.15) AS mean_c FROM d
      WHERE value IS NOT NULL GROUP BY run_time, member, lat, lon)
SELECT run_time, member, lat, lon, mean_c,
       min(mean_c) OVER (PARTITION BY run_time, member) AS region_min_c,
       max(mean_c) OVER (PARTITION BY run_time, member) AS region_max_c
FROM m
"""


def layer_thickness(spark: SparkSession, data_dir: str) -> DataFrame:
    """500-850 hPa thickness per cell and step, and its mean per step."""
    return G.layer_thickness(_grid(spark, data_dir))


LAYER_THICKNESS_SQL = """
WITH c AS (
  SELECT run_time, member, step_hours, lat, lon,
         max(value) FILTER (WHERE level = 500) - max(value) FILTER (WHERE level = 850) AS thickness
  FROM forecast_grid
  WHERE variable = 'gh' AND level_type = 'isobaricInhPa' AND level IN (500, 850)
  GROUP BY run_time, member, step_hours, lat, lon)
SELECT *, avg(thickness) OVER (PARTITION BY run_time, member, step_hours) AS step_mean
FROM c WHERE thickness IS NOT NULL
"""


def wind_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind speed from u and v per cell, step and pressure level."""
    return G.wind_speed(_grid(spark, data_dir))


WIND_SPEED_SQL = """
WITH c AS (
  SELECT run_time, member, step_hours, level, lat, lon,
         max(value) FILTER (WHERE variable = 'u') AS u, max(value) FILTER (WHERE variable = 'v') AS v
  FROM forecast_grid WHERE variable IN ('u', 'v') AND level_type = 'isobaricInhPa'
  GROUP BY run_time, member, step_hours, level, lat, lon)
SELECT run_time, member, step_hours, level, lat, lon, sqrt(u * u + v * v) AS speed
FROM c WHERE u IS NOT NULL AND v IS NOT NULL
"""


def field_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per 5-degree temperature band per run, member and step, with valid time."""
    return G.field_bands(_grid(spark, data_dir))


FIELD_BANDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM forecast_grid WHERE variable = '2t' AND value IS NOT NULL),
b AS (SELECT run_time, member, step_hours,
             CASE WHEN value - 273.15 < -10 THEN 0 WHEN value - 273.15 < -5 THEN 1
                  WHEN value - 273.15 < 0 THEN 2 WHEN value - 273.15 < 5 THEN 3
                  WHEN value - 273.15 < 10 THEN 4 WHEN value - 273.15 < 15 THEN 5
                  WHEN value - 273.15 < 20 THEN 6 WHEN value - 273.15 < 25 THEN 7 ELSE 8 END AS band
      FROM d)
SELECT run_time, member, step_hours, band, run_time + to_hours(step_hours) AS valid_time, count(*) AS cells
FROM b GROUP BY run_time, member, step_hours, band
"""


def concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two forecast runs, read as two tables, unioned with duplicates kept."""
    grid = _grid(spark, data_dir)
    runs = [grid.where(F.col("run_time") == F.lit(r).cast("timestamp_ntz")) for r in RUNS]
    return union_all(runs)


CONCAT_SQL = """
SELECT * FROM forecast_grid WHERE run_time = TIMESTAMP '2024-01-15 00:00:00'
UNION ALL
SELECT * FROM forecast_grid WHERE run_time = TIMESTAMP '2024-01-15 12:00:00'
"""


def ensemble_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble mean, spread, exceedance probability and 10-90% band of 2 m temperature."""
    return FC.ensemble_stats(_grid(spark, data_dir))


ENSEMBLE_STATS_SQL = """
SELECT run_time, step_hours, lat, lon, count(value) AS members, avg(value) AS mean,
       stddev_samp(value) AS spread, avg(CASE WHEN value > 283.15 THEN 1.0 ELSE 0.0 END) AS p_exceed,
       quantile_cont(value, 0.1) AS q10, quantile_cont(value, 0.9) AS q90
FROM (SELECT DISTINCT * FROM forecast_grid WHERE variable = '2t') WHERE value IS NOT NULL
GROUP BY run_time, step_hours, lat, lon
"""


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and anomaly correlation of every forecast field against the analysis, by lead time."""
    return FC.forecast_skill(_grid(spark, data_dir), _analysis(spark, data_dir))


FORECAST_SKILL_SQL = """
WITH f AS (SELECT DISTINCT * FROM forecast_grid WHERE value IS NOT NULL),
p AS (SELECT f.variable, f.level, f.step_hours, f.value AS f, a.value AS a, a.clim_mean AS c
      FROM f JOIN analysis_fields a
        ON a.variable = f.variable AND a.level_type = f.level_type AND a.level = f.level
       AND a.lat = f.lat AND a.lon = f.lon AND a.valid_time = f.run_time + to_hours(f.step_hours)
      WHERE a.value IS NOT NULL)
SELECT variable, level, step_hours, count(*) AS pairs, sqrt(avg((f - a) * (f - a))) AS rmse,
       CASE WHEN sum((f - c) * (f - c)) * sum((a - c) * (a - c)) <> 0
            THEN sum((f - c) * (a - c)) / sqrt(sum((f - c) * (f - c)) * sum((a - c) * (a - c))) END AS acc
FROM p GROUP BY variable, level, step_hours
"""


def grid_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean analysed 2 m temperature over 40..44 N by longitude and valid time."""
    return G.latitude_band_series(_analysis(spark, data_dir), "2t", 40.0, 44.0)


GRID_SERIES_SQL = f"""
SELECT valid_time, lon_w, avg(value) AS band_mean, count(*) AS cells
FROM (SELECT *, {_WRAP} AS lon_w FROM analysis_fields)
WHERE variable = '2t' AND lat BETWEEN 40 AND 44 AND value IS NOT NULL
GROUP BY valid_time, lon_w
"""

_CASES_SQL = """
WITH d AS (SELECT DISTINCT * FROM forecast_grid WHERE variable = '2t'),
x AS (SELECT d.run_time, d.step_hours, d.lat, d.lon, d.value AS x, a.value AS y
      FROM d JOIN analysis_fields a
        ON a.variable = '2t' AND a.lat = d.lat AND a.lon = d.lon
       AND a.valid_time = d.run_time + to_hours(d.step_hours)
      WHERE d.value IS NOT NULL AND a.value IS NOT NULL)"""


def ensemble_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CRPS of the 2 m temperature ensemble against the analysis, per lead time."""
    return FC.crps_by_step(_grid(spark, data_dir), _analysis(spark, data_dir))


ENSEMBLE_CALIBRATION_SQL = _CASES_SQL + """,
c AS (SELECT run_time, step_hours, lat, lon, count(*) AS m, avg(abs(x - y)) AS a
      FROM x GROUP BY run_time, step_hours, lat, lon),
p AS (SELECT x1.run_time, x1.step_hours, x1.lat, x1.lon, sum(abs(x1.x - x2.x)) AS s
      FROM x x1 JOIN x x2 ON x1.run_time = x2.run_time AND x1.step_hours = x2.step_hours
                          AND x1.lat = x2.lat AND x1.lon = x2.lon
      GROUP BY x1.run_time, x1.step_hours, x1.lat, x1.lon)
SELECT c.step_hours, count(*) AS cases, avg(a - s / (2.0 * m * m)) AS crps
FROM c JOIN p ON c.run_time = p.run_time AND c.step_hours = p.step_hours AND c.lat = p.lat AND c.lon = p.lon
GROUP BY c.step_hours
"""


def rank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of the analysed 2 m temperature among the members, counted per lead time."""
    return FC.rank_histogram(_grid(spark, data_dir), _analysis(spark, data_dir))


RANK_HISTOGRAM_SQL = _CASES_SQL + """,
c AS (SELECT run_time, step_hours, lat, lon, sum(CASE WHEN x < y THEN 1 ELSE 0 END) AS lt,
             sum(CASE WHEN x = y THEN 1 ELSE 0 END) AS eq
      FROM x GROUP BY run_time, step_hours, lat, lon)
SELECT step_hours, floor(lt + eq / 2.0)::INTEGER AS rank, count(*) AS cases FROM c GROUP BY ALL
"""


def reliability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast probability of 2 m temperature above 283.15 K against observed frequency."""
    return FC.reliability_curve(_grid(spark, data_dir), _analysis(spark, data_dir))


RELIABILITY_CURVE_SQL = _CASES_SQL + """,
c AS (SELECT run_time, step_hours, lat, lon, avg(CASE WHEN x > 283.15 THEN 1.0 ELSE 0.0 END) AS p,
             any_value(y) AS y
      FROM x GROUP BY run_time, step_hours, lat, lon)
SELECT least(floor(p * 10), 9)::INTEGER AS bin, count(*) AS cases, avg(p) AS mean_p,
       avg(CASE WHEN y > 283.15 THEN 1.0 ELSE 0.0 END) AS observed
FROM c GROUP BY ALL
"""


def meteogram(spark: SparkSession, data_dir: str, lat: float = 40.42, lon: float = -3.70) -> DataFrame:
    """Every field's ensemble forecast at one point (Madrid), beside climatology."""
    return FC.point_forecast(_grid(spark, data_dir), _analysis(spark, data_dir), lat, lon)


_DISPLAY = """CASE WHEN variable IN ('t', '2t') THEN {0} - 273.15 WHEN variable = 'prmsl' THEN {0} / 100
            WHEN variable = 'z' THEN {0} / 9.807 ELSE {0} END"""

METEOGRAM_SQL = f"""
WITH node AS (
  SELECT DISTINCT lat, lon FROM forecast_grid
  ORDER BY (lat - 40.42) ** 2
           + (((lon + 3.70 + 180) - 360 * floor((lon + 3.70 + 180) / 360)) - 180) ** 2, lat, lon LIMIT 1),
m AS (SELECT DISTINCT f.* FROM forecast_grid f JOIN node USING (lat, lon) WHERE value IS NOT NULL AND NOT isnan(value)),
b AS (
  SELECT run_time, step_hours, level_type, level, variable, lat AS node_lat, lon AS node_lon,
         run_time + step_hours * INTERVAL 1 HOUR AS valid_time, count(*) AS members, avg(v) AS mean,
         quantile_cont(v, 0.1) AS q10, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
         quantile_cont(v, 0.75) AS q75, quantile_cont(v, 0.9) AS q90
  FROM (SELECT *, {_DISPLAY.format("value")} AS v FROM m) GROUP BY ALL),
c AS (SELECT DISTINCT variable, level_type, level, valid_time, {_DISPLAY.format("clim_mean")} AS clim_mean
      FROM analysis_fields JOIN node USING (lat, lon))
SELECT run_time, step_hours, level_type, level, variable, node_lat, node_lon, valid_time, members, mean,
       q10, q25, q50, q75, q90, clim_mean
FROM b LEFT JOIN c USING (variable, level_type, level, valid_time)
"""


def spread_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble error against spread, persistence and climatology, by field and lead time."""
    return FC.spread_skill(_grid(spark, data_dir), _analysis(spark, data_dir))


SPREAD_SKILL_SQL = """
WITH m AS (
  SELECT variable, level_type, level, run_time, step_hours, lat, lon, avg(value) AS mean, var_samp(value) AS variance
  FROM (SELECT DISTINCT * FROM forecast_grid WHERE value IS NOT NULL AND NOT isnan(value)) GROUP BY ALL),
a AS (SELECT DISTINCT * FROM analysis_fields WHERE value IS NOT NULL AND NOT isnan(value))
SELECT m.variable, m.level_type, m.level, m.step_hours, count(*) AS cases,
       sqrt(avg((m.mean - a.value) ** 2)) AS rmse_mean, sqrt(avg(m.variance)) AS spread,
       sqrt(avg((p.value - a.value) ** 2)) AS rmse_persistence,
       sqrt(avg((a.clim_mean - a.value) ** 2)) AS rmse_climatology
FROM m
JOIN a ON (a.variable, a.level_type, a.level, a.lat, a.lon) = (m.variable, m.level_type, m.level, m.lat, m.lon)
      AND a.valid_time = m.run_time + m.step_hours * INTERVAL 1 HOUR
JOIN a AS p ON (p.variable, p.level_type, p.level, p.lat, p.lon) = (m.variable, m.level_type, m.level, m.lat, m.lon)
      AND p.valid_time = m.run_time
GROUP BY ALL
"""


def forecast_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the runs into a store laid out by run and field, and count the missing cells of each field and step."""
    return G.inventory(G.store_forecasts(load(spark, data_dir, "forecast_grid"), work_path(spark, "forecast-store")))


FORECAST_INVENTORY_SQL = """
WITH g AS (SELECT DISTINCT * FROM forecast_grid),
e AS (SELECT * FROM (SELECT DISTINCT run_time, member FROM g), (SELECT DISTINCT level_type, level, variable FROM g),
                    (SELECT DISTINCT step_hours FROM g), (SELECT count(DISTINCT (lat, lon)) AS cells FROM g)),
p AS (SELECT run_time, member, level_type, level, variable, step_hours, count(*) AS present
      FROM g WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL)
SELECT run_time, member, level_type, level, variable, step_hours, coalesce(present, 0) AS present,
       cells - coalesce(present, 0) AS missing, cells = coalesce(present, 0) AS complete
FROM e LEFT JOIN p USING (run_time, member, level_type, level, variable, step_hours)
"""
