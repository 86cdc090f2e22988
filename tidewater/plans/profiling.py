"""Profiling and type-narrowing jobs over purchases and trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import profile as PR
from ..operators.sketches import reservoir_sample
from ..session import work_path
from ..tables import load

# Narrower types applied by the narrowing jobs.
NARROW = {"product_id": "int", "quantity": "smallint", "price": "float"}
# Columns stored as dictionaries in the savings report.
DICTIONARY_COLUMNS = ("category", "country", "channel")
SAMPLE_ROWS = 1000
SAMPLE_SEED = 11


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "purchases")


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchases column: kind, numeric range, distinct count, longest text, samples."""
    return PR.column_ranges(_purchases(spark, data_dir))


def column_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical bytes, type and distinct count per purchases column, plus a total row."""
    return PR.column_footprint(_purchases(spark, data_dir))


def recommend_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest type per purchases column, derived from the data."""
    return PR.recommend_types(_purchases(spark, data_dir))


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with product_id as int, quantity as smallint and price as float; fails on misfits."""
    return PR.narrow_types(_purchases(spark, data_dir), NARROW)


def dictionary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category replaced by its code in a sorted dictionary; the dictionary is stored."""
    categories = _purchases(spark, data_dir).select("purchase_id", "category")
    encoded, dictionary = PR.dictionary_encode(categories, "category", code="category_code")
    dictionary.write.parquet(work_path(spark, "category-dictionary"))
    return encoded.select("purchase_id", "category_code")


def type_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per purchases column before and after narrowing and dictionary encoding."""
    new_types = dict(NARROW, **{c: "category" for c in DICTIONARY_COLUMNS})
    return PR.type_savings(_purchases(spark, data_dir), new_types)


def optimize_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse, choose types, write a narrowed Parquet copy, and report types and bytes.

    The recommendation has one row per column, so it is collected to build
    the casts; the data itself never leaves the executors.
    """
    purchases = _purchases(spark, data_dir)
    chosen = {r["column"]: r["recommended_type"] for r in PR.recommend_types(purchases).collect()}
    narrowed = PR.narrow_types(purchases, chosen)
    narrowed.write.parquet(work_path(spark, "purchases-narrowed"))
    report = PR.narrowed_bytes(purchases, chosen)
    return report.orderBy("__pos").select("column", "original_type", "new_type", "bytes_before", "bytes_after")


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every trips column; a uniform sample of rows is stored beside it."""
    trips = load(spark, data_dir, "trips")
    reservoir_sample(trips, SAMPLE_ROWS, SAMPLE_SEED).write.parquet(work_path(spark, "trips-profile-sample"))
    return PR.profile_table(trips)


def profile_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform sample of the trips; the profile of all trips is stored beside it."""
    trips = load(spark, data_dir, "trips")
    PR.profile_table(trips).write.parquet(work_path(spark, "trips-profile"))
    return reservoir_sample(trips, SAMPLE_ROWS, SAMPLE_SEED)
