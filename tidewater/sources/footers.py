"""Parquet footer audit: row groups and column statistics, read from footers only."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ..shipping import ship_by_value
from .arrow_ipc import one_task_each, to_pyarrow_path

ship_by_value(__name__)

AUDIT_SCHEMA = ("file string, row_group int, column string, num_rows bigint, null_count bigint, "
                "min_value string, max_value string")


def render_stat(value) -> str | None:
    """Footer statistic as text: ISO timestamps with a blank separator, numbers as Python prints them."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, bytes):
        return value.decode("utf-8", errors="replace")
    return str(value)


def _audit_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for listing in batches:
        rows = []
        for path in listing["path"]:
            fs, p = to_pyarrow_path(path)
            with fs.open_input_file(p) as handle:
                meta = pq.ParquetFile(handle).metadata
            name = p.rsplit("/", 1)[-1]
            for g in range(meta.num_row_groups):
                group = meta.row_group(g)
                for c in range(group.num_columns):
                    chunk = group.column(c)
                    stats = chunk.statistics
                    has = stats is not None and stats.has_min_max
                    rows.append((name, g, chunk.path_in_schema, group.num_rows,
                                 stats.null_count if stats is not None and stats.has_null_count else None,
                                 render_stat(stats.min) if has else None,
                                 render_stat(stats.max) if has else None))
        yield pd.DataFrame(rows, columns=["file", "row_group", "column", "num_rows", "null_count",
                                          "min_value", "max_value"])


def parquet_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (file, row group, column) of the Parquet files below ``folder``.

    The listing reads only paths; each task then reads the footers of its files.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                  .option("recursiveFileLookup", "true").load(folder).select("path"))
    return one_task_each(files).mapInPandas(_audit_files, AUDIT_SCHEMA)
