"""Loading the raw tables.

Each table is one Parquet file (or folder) named ``<table>.parquet`` below a
data folder.  Timestamps are stored without a time zone and read as
``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy Parquet scan of one table; selections and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
