"""Unit conversions and grid coordinates for forecast fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15
# Metres per second squared, as rounded in forecast practice.
GRAVITY = 9.807


def kelvin_to_celsius(c: Column) -> Column:
    return c - F.lit(KELVIN_OFFSET)


def celsius_to_fahrenheit(c: Column) -> Column:
    return c * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def pascal_to_hectopascal(c: Column) -> Column:
    return c / F.lit(100.0)


def geopotential_to_height(c: Column) -> Column:
    return c / F.lit(GRAVITY)


def wrap_longitude(lon: Column | str) -> Column:
    """Longitude moved from 0..360 into [-180, 180): ``((lon + 180) mod 360) - 180``."""
    c = F.col(lon) if isinstance(lon, str) else lon
    return F.pmod(c + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def cell_index(deg: Column | str, spacing: float = 0.25) -> Column:
    """Integer grid index of a coordinate (joins and thinning never compare float degrees)."""
    c = F.col(deg) if isinstance(deg, str) else deg
    return F.round(c / F.lit(spacing)).cast("int")


def stored_longitude_ranges(west: float, east: float) -> list[tuple[float, float]]:
    """Ranges of raw longitudes whose wrapped value lies in [west, east] (-180..180).

    Covers raw values stored in either convention (0..360 or -180..180), so a
    wrapped-longitude box can also be stated on the stored column, where the
    Parquet reader can use it.
    """
    return [(west - 360.0, east - 360.0), (west, east), (west + 360.0, east + 360.0)]
