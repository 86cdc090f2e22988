"""Analytics on long-form gridded forecast tables.

A forecast table has one row per (run_time, member, step_hours, level_type,
level, variable, lat, lon) with a ``value``; re-downloaded rows are exact
copies and are counted once.  Where a job aggregates over a subset of those
keys, the table is hash-partitioned once on that subset: the duplicate
removal and the following aggregate or window then reuse that partitioning
instead of shuffling again.  Grid cells are matched by integer quarter-degree
indices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import units as U
from ..functions.scalar import open_band_index
from .common import attach_row

GRID_KEYS = ["run_time", "member", "step_hours", "level_type", "level", "variable", "lat", "lon"]
FIELD_COLS = [*GRID_KEYS, "value"]


def distinct_on(df: DataFrame, keys: list[str], cluster: list[str] | None = None) -> DataFrame:
    """Drop exact re-downloads; with ``cluster``, partition on it first so later
    aggregates on a superset of ``cluster`` need no further shuffle."""
    if cluster:
        df = df.repartition(*[F.col(c) for c in cluster])
    return df.dropDuplicates(keys)


def select_field(df: DataFrame, variable: str, level_type: str | None = None,
                 level: int | None = None) -> DataFrame:
    """Rows of one variable (and level type and level); filters reach the scan."""
    cond = F.col("variable") == F.lit(variable)
    if level_type is not None:
        cond = cond & (F.col("level_type") == F.lit(level_type))
    if level is not None:
        cond = cond & (F.col("level") == F.lit(level))
    return df.where(cond)


def valid_time(run_time: str = "run_time", step: str = "step_hours") -> Column:
    return F.timestamp_add("HOUR", F.col(step), F.col(run_time))


def grid_select(df: DataFrame, variable: str, level_type: str, level: int) -> DataFrame:
    field = select_field(df, variable, level_type, level)
    return field.select("run_time", "member", "step_hours", "lat", "lon", "value").distinct()


def grid_crop(df: DataFrame, lat_min: float, lat_max: float, lon_west: float, lon_east: float) -> DataFrame:
    """Rows inside a box, longitude wrapped into [-180, 180)."""
    stored = None
    for lo, hi in U.stored_longitude_ranges(lon_west, lon_east):
        r = F.col("lon").between(lo, hi)
        stored = r if stored is None else stored | r
    lon_w = U.wrap_longitude("lon")
    box = df.where(F.col("lat").between(lat_min, lat_max) & stored)
    return (box.select(*[c for c in FIELD_COLS if c != "lon" and c != "value"], lon_w.alias("lon_w"), "value")
               .where(F.col("lon_w").between(lon_west, lon_east))
               .select("run_time", "member", "step_hours", "level_type", "level", "variable", "lat",
                       "lon_w", "value")
               .distinct())


def display_value(value: Column) -> Column:
    """A field's value in display units: K to degC, Pa to hPa, geopotential to metres, others unchanged."""
    var = F.col("variable")
    return (F.when(var.isin("t", "2t"), U.kelvin_to_celsius(value))
             .when(var == "prmsl", U.pascal_to_hectopascal(value))
             .when(var == "z", U.geopotential_to_height(value))
             .otherwise(value))


def convert_units(df: DataFrame) -> DataFrame:
    """Display values with their units, and temperatures in degF too."""
    var = F.col("variable")
    is_temp = var.isin("t", "2t")
    unit = (F.when(is_temp, F.lit("degC")).when(var == "prmsl", F.lit("hPa")).when(var == "z", F.lit("m"))
             .when(var == "gh", F.lit("gpm")).when(var.isin("u", "v"), F.lit("m/s")))
    return (df.select(*FIELD_COLS).distinct()
              .select(*GRID_KEYS, display_value(F.col("value")).alias("value_display"), unit.alias("unit"),
                      F.when(is_temp, U.celsius_to_fahrenheit(U.kelvin_to_celsius(F.col("value")))).alias("value_f")))


def nearest_node(df: DataFrame, lat: float, lon: float) -> DataFrame:
    """``lat, lon`` (as stored) of the grid node closest to a point in degrees; ties go to the smaller ones."""
    north, east = F.col("lat") - F.lit(lat), U.wrap_longitude(F.col("lon") - F.lit(lon))
    return df.select("lat", "lon").distinct().orderBy(north * north + east * east, "lat", "lon").limit(1)


def grid_thin(df: DataFrame, k: int, spacing: float = 0.25) -> DataFrame:
    """Every ``k``-th node along both axes, counted from the north-west corner."""
    lat_i = U.cell_index("lat", spacing)
    lon_i = U.cell_index(U.wrap_longitude("lon"), spacing)
    corner = df.agg(F.max(lat_i).alias("__north"), F.min(lon_i).alias("__west"))
    tagged = attach_row(df.select(*FIELD_COLS), corner)
    keep = (F.pmod(F.col("__north") - lat_i, F.lit(k)) == 0) & (F.pmod(lon_i - F.col("__west"), F.lit(k)) == 0)
    return tagged.where(keep).select(*FIELD_COLS).distinct()


def forecast_step_mean(df: DataFrame, variable: str = "2t", level_type: str = "heightAboveGround",
                       level: int = 2) -> DataFrame:
    """Per cell mean over steps in degC, with each run's and member's regional extremes."""
    field = select_field(df, variable, level_type, level).select(*FIELD_COLS)
    cells = ["run_time", "member", "lat", "lon"]
    unique = distinct_on(field, GRID_KEYS, cluster=cells)
    means = (unique.where(F.col("value").isNotNull())
                   .groupBy(*cells)
                   .agg(F.avg(U.kelvin_to_celsius(F.col("value"))).alias("mean_c")))
    extremes = means.groupBy("run_time", "member").agg(F.min("mean_c").alias("region_min_c"),
                                                       F.max("mean_c").alias("region_max_c"))
    return means.join(extremes, on=["run_time", "member"], how="inner")


def _pivot_cells(df: DataFrame, cluster: list[str], cell: list[str], picks: dict[str, Column]) -> DataFrame:
    """One row per cell with one column per picked (variable, level) value.

    Copies carry the same value, so ``max`` over a cell's rows both removes
    re-downloads and pivots; partitioning on ``cluster`` first lets a later
    window over ``cluster`` reuse it.
    """
    return (df.repartition(*[F.col(c) for c in cluster])
              .groupBy(*cell)
              .agg(*[F.max(F.when(cond, F.col("value"))).alias(name) for name, cond in picks.items()]))


def layer_thickness(df: DataFrame, upper: int = 500, lower: int = 850) -> DataFrame:
    """Geopotential thickness ``gh(upper) - gh(lower)`` per cell and step, with its mean per step."""
    gh = df.where((F.col("variable") == "gh") & (F.col("level_type") == "isobaricInhPa")
                  & F.col("level").isin(upper, lower))
    step = ["run_time", "member", "step_hours"]
    cells = _pivot_cells(gh, step, [*step, "lat", "lon"],
                         {"__up": F.col("level") == upper, "__low": F.col("level") == lower})
    thick = (cells.where(F.col("__up").isNotNull() & F.col("__low").isNotNull())
                  .withColumn("thickness", F.col("__up") - F.col("__low")))
    return thick.select(*step, "lat", "lon", "thickness",
                        F.avg("thickness").over(Window.partitionBy(*step)).alias("step_mean"))


def wind_speed(df: DataFrame) -> DataFrame:
    """``sqrt(u^2 + v^2)`` per cell, step and pressure level where both components exist."""
    uv = df.where(F.col("variable").isin("u", "v") & (F.col("level_type") == "isobaricInhPa"))
    keys = ["run_time", "member", "step_hours", "level", "lat", "lon"]
    cells = uv.groupBy(*keys).agg(F.max(F.when(F.col("variable") == "u", F.col("value"))).alias("__u"),
                                  F.max(F.when(F.col("variable") == "v", F.col("value"))).alias("__v"))
    return (cells.where(F.col("__u").isNotNull() & F.col("__v").isNotNull())
                 .select(*keys, F.sqrt(F.col("__u") * F.col("__u") + F.col("__v") * F.col("__v")).alias("speed")))


TEMPERATURE_LEVELS_C = (-10, -5, 0, 5, 10, 15, 20, 25)


def field_bands(df: DataFrame, levels=TEMPERATURE_LEVELS_C, variable: str = "2t") -> DataFrame:
    """Cells per open-ended temperature band (degC) for each run, member and step, with valid time."""
    field = select_field(df, variable).where(F.col("value").isNotNull()).select(*FIELD_COLS)
    step = ["run_time", "member", "step_hours"]
    unique = distinct_on(field, GRID_KEYS, cluster=step)
    banded = unique.withColumn("band", open_band_index(U.kelvin_to_celsius(F.col("value")), levels))
    return (banded.groupBy(*step, "band").agg(F.count(F.lit(1)).alias("cells"))
                  .select(*step, "band", valid_time().alias("valid_time"), "cells"))


def latitude_band_series(analysis: DataFrame, variable: str, lat_min: float, lat_max: float) -> DataFrame:
    """Mean analysed value over a latitude band, by wrapped longitude and valid time."""
    rows = analysis.where((F.col("variable") == variable) & F.col("lat").between(lat_min, lat_max)
                          & F.col("value").isNotNull())
    return (rows.groupBy("valid_time", U.wrap_longitude("lon").alias("lon_w"))
                .agg(F.avg("value").alias("band_mean"), F.count(F.lit(1)).alias("cells")))


# ------------------------------------------------------------------ stored runs

STORE_LAYOUT = ["run_time", "level_type", "level", "variable"]
_FILES_PER_FIELD = 16


def store_forecasts(df: DataFrame, folder: str) -> DataFrame:
    """Write every forecast row once, in a folder for each run and field, and return the stored table.

    The rows of a folder are dealt by member and step, so a large field is
    written by several tasks.
    """
    once = df.select(*FIELD_COLS).dropDuplicates(GRID_KEYS)
    part = F.pmod(F.xxhash64("member", "step_hours"), F.lit(_FILES_PER_FIELD))
    once.repartition(*STORE_LAYOUT, part).write.mode("errorifexists").partitionBy(*STORE_LAYOUT).parquet(folder)
    return read_forecasts(df.sparkSession, folder, once)


def read_forecasts(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    """The stored table, with the column types of ``like``.

    Filters on run, level and variable choose folders: the files of other runs
    and fields are neither listed nor read.
    """
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in like.select(*FIELD_COLS).schema)
    return spark.read.schema(kinds).parquet(folder).select(*FIELD_COLS)


def inventory(stored: DataFrame) -> DataFrame:
    """``present`` and ``missing`` cells of every forecast, field and step, also where the table has no row.

    Expected are all fields, steps and cells found anywhere, for every run and
    member.  A null or NaN value counts as missing.
    """
    field = ["level_type", "level", "variable"]
    keys = ["run_time", "member", *field, "step_hours"]
    usable = F.col("value").isNotNull() & ~F.isnan("value")
    found = stored.groupBy(*keys).agg(F.count_if(usable).alias("present"))
    # One row: the kinds of fields and steps, and how many cells the grid has.
    kinds = found.agg(F.collect_set(F.struct(*field)).alias("fields"), F.collect_set("step_hours").alias("steps"))
    cells = stored.select("lat", "lon").distinct().agg(F.count(F.lit(1)).alias("cells"))
    expected = attach_row(attach_row(stored.select("run_time", "member").distinct(), kinds), cells)
    expected = expected.withColumn("field", F.explode("fields")).withColumn("step_hours", F.explode("steps"))
    expected = expected.select("run_time", "member", "field.*", "step_hours", "cells")
    present = F.coalesce("present", F.lit(0))
    missing = F.col("cells") - present
    return expected.join(found, keys, "left").select(
        *keys, present.alias("present"), missing.alias("missing"), (missing == 0).alias("complete"))
