"""Forecast verification: ensemble statistics, skill against an analysis,
CRPS, rank histograms and reliability.

A *case* is one (run_time, step_hours, lat, lon) of a variable: the member
values of that cell.  Its group is bounded by the ensemble size, so the
per-case windows and exact percentiles below hold at most one ensemble each.
Forecasts meet the analysis on (variable, level, integer cell indices,
valid time = run_time + step_hours).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import units as U
from .grid import FIELD_COLS, GRID_KEYS, display_value, distinct_on, nearest_node, valid_time

CASE = ["run_time", "step_hours", "lat", "lon"]


def ensemble_members(forecast: DataFrame, variable: str) -> DataFrame:
    """Non-null member values of one variable, re-downloads removed, partitioned by case."""
    field = forecast.where(F.col("variable") == F.lit(variable)).select(*FIELD_COLS)
    return distinct_on(field, GRID_KEYS, cluster=CASE).where(F.col("value").isNotNull())


def ensemble_stats(forecast: DataFrame, variable: str = "2t", threshold: float = 283.15) -> DataFrame:
    """Per case: member count, mean, spread (sample std), exceedance share and 10/90% quantiles."""
    x = F.col("value")
    return (ensemble_members(forecast, variable)
            .groupBy(*CASE)
            .agg(F.count(x).alias("members"), F.avg(x).alias("mean"),
                 F.stddev_samp(x).alias("spread"),
                 F.avg((x > F.lit(threshold)).cast("double")).alias("p_exceed"),
                 F.percentile(x, 0.1).alias("q10"), F.percentile(x, 0.9).alias("q90")))


def _analysis_for(analysis: DataFrame, variable: str) -> DataFrame:
    return (analysis.where((F.col("variable") == F.lit(variable)) & F.col("value").isNotNull())
                    .select("valid_time", U.cell_index("lat").alias("__lat_i"),
                            U.cell_index("lon").alias("__lon_i"), F.col("value").alias("__y")))


def _cases_with_truth(forecast: DataFrame, analysis: DataFrame, variable: str) -> DataFrame:
    members = ensemble_members(forecast, variable).withColumn("valid_time", valid_time())
    members = members.withColumn("__lat_i", U.cell_index("lat")).withColumn("__lon_i", U.cell_index("lon"))
    return members.join(_analysis_for(analysis, variable), on=["valid_time", "__lat_i", "__lon_i"],
                        how="inner")


def forecast_skill(forecast: DataFrame, analysis: DataFrame) -> DataFrame:
    """RMSE and uncentred anomaly correlation per (variable, level, step_hours), runs and members pooled."""
    f = distinct_on(forecast.select(*FIELD_COLS), GRID_KEYS).where(F.col("value").isNotNull())
    f = (f.withColumn("valid_time", valid_time())
          .withColumn("__lat_i", U.cell_index("lat")).withColumn("__lon_i", U.cell_index("lon")))
    a = (analysis.where(F.col("value").isNotNull())
                 .select("variable", "level_type", "level", "valid_time",
                         U.cell_index("lat").alias("__lat_i"), U.cell_index("lon").alias("__lon_i"),
                         F.col("value").alias("__a"), F.col("clim_mean").alias("__c")))
    pairs = f.join(a, on=["variable", "level_type", "level", "valid_time", "__lat_i", "__lon_i"], how="inner")
    fa = F.col("value") - F.col("__c")
    aa = F.col("__a") - F.col("__c")
    err = F.col("value") - F.col("__a")
    stats = pairs.groupBy("variable", "level", "step_hours").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(err * err).alias("__mse"),
        F.sum(fa * aa).alias("__sfa"), F.sum(fa * fa).alias("__sff"), F.sum(aa * aa).alias("__saa"))
    denom = F.col("__sff") * F.col("__saa")
    return stats.select("variable", "level", "step_hours", "pairs", F.sqrt("__mse").alias("rmse"),
                        F.when(denom != 0, F.col("__sfa") / F.sqrt(denom)).alias("acc"))


def crps_by_step(forecast: DataFrame, analysis: DataFrame, variable: str = "2t") -> DataFrame:
    """Mean continuous ranked probability score per lead time.

    Per case, ``sum_i sum_j |x_i - x_j| = 2 * sum_i (2i - M - 1) x_(i)`` over the
    sorted members, so no pair of members is ever formed.
    """
    cases = _cases_with_truth(forecast, analysis, variable)
    ranked = cases.withColumn("__i", F.row_number().over(Window.partitionBy(*CASE).orderBy("value")))
    per_case = ranked.groupBy(*CASE).agg(
        F.count(F.lit(1)).cast("double").alias("__m"),
        F.sum(F.abs(F.col("value") - F.col("__y"))).alias("__abs"),
        F.sum(F.col("__i") * F.col("value")).alias("__ix"),
        F.sum("value").alias("__sx"))
    m = F.col("__m")
    crps = F.col("__abs") / m - (F.lit(2.0) * F.col("__ix") - (m + 1) * F.col("__sx")) / (m * m)
    return (per_case.groupBy("step_hours")
                    .agg(F.count(F.lit(1)).alias("cases"), F.avg(crps).alias("crps")))


def _case_summary(forecast: DataFrame, analysis: DataFrame, variable: str, threshold: float) -> DataFrame:
    cases = _cases_with_truth(forecast, analysis, variable)
    x = F.col("value")
    y = F.col("__y")
    return cases.groupBy(*CASE).agg(
        F.count(F.lit(1)).alias("__m"),
        F.sum((x < y).cast("int")).alias("__lt"),
        F.sum((x == y).cast("int")).alias("__eq"),
        F.avg((x > F.lit(threshold)).cast("double")).alias("__p"),
        F.first(y).alias("__y"))


def rank_histogram(forecast: DataFrame, analysis: DataFrame, variable: str = "2t") -> DataFrame:
    """Cases per (lead time, rank of the analysis among the members)."""
    s = _case_summary(forecast, analysis, variable, 0.0)
    rank = F.floor(F.col("__lt") + F.col("__eq") / F.lit(2.0)).cast("int")
    return s.groupBy("step_hours", rank.alias("rank")).agg(F.count(F.lit(1)).alias("cases"))


def reliability_curve(forecast: DataFrame, analysis: DataFrame, variable: str = "2t",
                      threshold: float = 283.15, bins: int = 10) -> DataFrame:
    """Forecast probability bin against observed frequency of exceeding ``threshold``."""
    s = _case_summary(forecast, analysis, variable, threshold)
    b = F.least(F.floor(F.col("__p") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    event = (F.col("__y") > F.lit(threshold)).cast("double")
    return s.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("cases"), F.avg("__p").alias("mean_p"),
                                         F.avg(event).alias("observed"))


FIELD = ["variable", "level_type", "level"]


def _present(value: str = "value"):
    return F.col(value).isNotNull() & ~F.isnan(value)


def point_forecast(forecast: DataFrame, analysis: DataFrame, lat: float, lon: float) -> DataFrame:
    """The data behind a meteogram: every field's ensemble at the node closest to a point.

    One row per run, step and field with a value there: member count, mean and
    percentile bands in display units, beside the climatological mean.
    """
    node = nearest_node(forecast, lat, lon)
    at_node = forecast.join(F.broadcast(node), ["lat", "lon"]).select(*FIELD_COLS).distinct().where(_present())
    value = display_value(F.col("value"))
    bands = at_node.groupBy("run_time", "step_hours", *FIELD, "lat", "lon").agg(
        F.count(value).alias("members"), F.avg(value).alias("mean"),
        *(F.percentile(value, p / 100).alias(f"q{p}") for p in (10, 25, 50, 75, 90)))
    climate = analysis.join(F.broadcast(node), ["lat", "lon"]).select(
        *FIELD, "valid_time", display_value(F.col("clim_mean")).alias("clim_mean")).distinct()
    return bands.withColumn("valid_time", valid_time()).join(climate, [*FIELD, "valid_time"], "left").select(
        "run_time", "step_hours", "level_type", "level", "variable", F.col("lat").alias("node_lat"),
        F.col("lon").alias("node_lon"), "valid_time", "members", "mean", "q10", "q25", "q50", "q75", "q90", "clim_mean")


def spread_skill(forecast: DataFrame, analysis: DataFrame) -> DataFrame:
    """Error of the ensemble mean by lead time, against its spread, persistence and climatology.

    A case needs a member value and the analysis both at its valid time and at
    its run time.  Cells are unweighted and runs pooled.
    """
    case = [*FIELD, "run_time", "step_hours", "lat", "lon"]
    members = distinct_on(forecast.select(*FIELD_COLS), GRID_KEYS).where(_present())
    means = members.groupBy(*case).agg(F.avg("value").alias("mean"), F.var_samp("value").alias("variance"))
    place = [*FIELD, "lat", "lon"]
    truth = analysis.where(_present()).select(*place, "valid_time", F.col("value").alias("actual"), "clim_mean").distinct()
    first = truth.select(*place, F.col("valid_time").alias("run_time"), F.col("actual").alias("persisted"))
    cases = means.withColumn("valid_time", valid_time()).join(truth, [*place, "valid_time"])
    cases = cases.join(first, [*place, "run_time"])

    def rmse(guess: str) -> Column:
        off = F.col(guess) - F.col("actual")
        return F.sqrt(F.avg(off * off))

    return cases.groupBy(*FIELD, "step_hours").agg(
        F.count(F.lit(1)).alias("cases"), rmse("mean").alias("rmse_mean"), F.sqrt(F.avg("variance")).alias("spread"),
        rmse("persisted").alias("rmse_persistence"), rmse("clim_mean").alias("rmse_climatology"))
