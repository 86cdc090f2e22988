"""Small plan-building helpers shared by the operators."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..shipping import ship_by_value

ship_by_value(__name__)

_ONE = "__one"
_TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a single-row aggregate to every row of ``df``.

    The single row is broadcast (its size is one row by construction) and
    joined on a constant key, so the large side is never shuffled.
    """
    left = df.withColumn(_ONE, F.lit(1))
    right = one_row.withColumn(_ONE, F.lit(1))
    return left.join(F.broadcast(right), on=_ONE, how="inner").drop(_ONE)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table read back.

    Used to keep sketch states and fitted parameters as durable tables, and to
    cut long lineages: a lost executor recomputes from the stored files.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def store_and_tidy(df: DataFrame, path: str) -> DataFrame:
    """``store`` for large shuffles: their files are removed once the table is written, not when memory is next cleaned."""
    conf, before = df.sparkSession.conf, df.sparkSession.conf.get(_TIDY, None)
    conf.set(_TIDY, "true")
    try:
        return store(df, path)
    finally:
        conf.unset(_TIDY) if before is None else conf.set(_TIDY, before)


def text_like(rows: pd.DataFrame, given: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    """``rows`` with those ``columns`` as Python objects that are so in ``given``.

    pandas turns a text column of nulls alone into numbers, which Spark cannot take back.
    """
    texts = [c for c in columns if given[c].dtype == object]
    return rows.assign(**{c: rows[c].astype(object).where(rows[c].notna(), None) for c in texts})
