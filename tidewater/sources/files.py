"""CSV and Parquet readers and writers, shard folders and written-size reports.

Text written as CSV keeps leading and trailing blanks, embedded commas,
quotes and line breaks, and timestamps keep their microseconds.  Sizes are
measured from the written files themselves through Spark's binary-file
listing (only paths and lengths are read).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.common import attach_row
from ..operators.ordering import with_row_index

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "timestampFormat": TIMESTAMP_TEXT,
    "escape": '"',
}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header line; no index column."""
    df.write.options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             failfast: bool = False, multiline: bool = False) -> DataFrame:
    """Read CSV with a header: declared ``schema`` if given, otherwise types inferred from the text.

    Files are split over tasks at line ends.  ``multiline=True`` allows line
    breaks inside quoted fields, at the price of one task for each file.
    ``failfast=True`` makes any field that does not parse as its declared type
    fail the job instead of becoming NULL.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    if failfast:
        reader = reader.option("mode", "FAILFAST")
    return reader.csv(path)


def shape(df: DataFrame) -> DataFrame:
    """``(rows, columns)`` of a table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).alias("columns"))


def folder_bytes(spark: SparkSession, path: str, pattern: str = "part-*") -> DataFrame:
    """Total size in bytes of the data files (matching ``pattern``) below ``path``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                  .option("recursiveFileLookup", "true").load(path).select("length"))
    return files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Convert CSV (header, inferred types) to Parquet; report rows, columns and bytes written."""
    table = read_csv(spark, csv_path)
    table.write.parquet(parquet_path)
    written = spark.read.parquet(parquet_path)
    return attach_row(shape(written), folder_bytes(spark, parquet_path, "*.parquet")
                      .withColumnRenamed("bytes", "parquet_bytes"))


def filter_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str, condition: Column,
                      schema: T.StructType | str | None = None) -> DataFrame:
    """Keep the CSV rows meeting ``condition``, write them as Parquet, return ``rows_written``.

    With a declared ``schema`` the kept rows have exactly its types, and the
    text is read once.
    """
    read_csv(spark, csv_path, schema).where(condition).write.parquet(parquet_path)
    return spark.read.parquet(parquet_path).agg(F.count(F.lit(1)).alias("rows_written"))


def write_partitioned(df: DataFrame, path: str, key: str) -> str:
    """Parquet with one directory per distinct ``key`` value (NULL in the default directory).

    Rows are brought together by key first, so a directory gets a few files and
    not one from every task; a large key is split again by size.
    """
    df.hint("rebalance", key).write.partitionBy(key).parquet(path)
    return path


def rows_per_directory(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """Rows per partition directory, read back with the declared schema (no type guessing)."""
    back = spark.read.schema(schema).parquet(path)
    return back.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def shard_of(position: Column, total: Column, n: int) -> Column:
    """Shard ``i`` holds positions ``[i*N div n, (i+1)*N div n)``."""
    return F.floor(((position + 1) * F.lit(n) - 1) / total).cast("int")


def write_shards(df: DataFrame, order: list[Column], n: int, parquet_path: str, csv_path: str | None = None) -> DataFrame:
    """Split ``df`` into ``n`` shards of consecutive rows in ``order`` and write each shard
    as a Parquet folder (and a CSV folder with header); return the Parquet shards read back."""
    indexed = with_row_index(df, order, out="__pos")
    total = df.agg(F.count(F.lit(1)).alias("__n"))
    sharded = attach_row(indexed, total).withColumn("shard", shard_of(F.col("__pos"), F.col("__n"), n)) \
        .drop("__pos", "__n")
    sharded = sharded.select("shard", *df.columns)
    sharded.write.partitionBy("shard").parquet(parquet_path)
    if csv_path is not None:
        sharded.write.partitionBy("shard").options(**CSV_OPTIONS).csv(csv_path)
    schema = T.StructType([T.StructField("shard", T.IntegerType()), *df.schema.fields])
    back = df.sparkSession.read.schema(schema).parquet(parquet_path)
    return back.select("shard", *df.columns)


def scan_shards(spark: SparkSession, folder: str, pattern: str, columns: list[str]) -> DataFrame:
    """Read every Parquet file in ``folder`` whose name matches ``pattern`` as one table,
    tagging each row with its file name."""
    table = spark.read.option("pathGlobFilter", pattern).parquet(folder)
    return table.select(*columns, F.col("_metadata.file_name").alias("source_file"))


def read_shard_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All Parquet shards below a folder as one table."""
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder)


def write_formats(df: DataFrame, root: str, arrow_writer) -> DataFrame:
    """Write ``df`` as CSV, Parquet (snappy, zstd, uncompressed) and Arrow IPC, one folder
    each; report bytes per format and the ratio to CSV."""
    spark = df.sparkSession
    folders = {
        "csv": (f"{root}/csv", lambda p: write_csv(df, p), "part-*"),
        "parquet_snappy": (f"{root}/parquet_snappy",
                           lambda p: df.write.option("compression", "snappy").parquet(p), "*.parquet"),
        "parquet_zstd": (f"{root}/parquet_zstd",
                         lambda p: df.write.option("compression", "zstd").parquet(p), "*.parquet"),
        "parquet_none": (f"{root}/parquet_none",
                         lambda p: df.write.option("compression", "none").parquet(p), "*.parquet"),
        "arrow_ipc": (f"{root}/arrow_ipc", lambda p: arrow_writer(df, p), "*.arrow"),
    }
    sizes = None
    for name, (path, write, pattern) in folders.items():
        write(path)
        one = folder_bytes(spark, path, pattern).select(F.lit(name).alias("format"), "bytes")
        sizes = one if sizes is None else sizes.unionByName(one)
    csv_bytes = sizes.where(F.col("format") == "csv").select(F.col("bytes").alias("__csv"))
    return attach_row(sizes, csv_bytes).select("format", "bytes",
                                               (F.col("bytes") / F.col("__csv")).alias("ratio_to_csv"))


def scan_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Parquet scan that reads only the named columns."""
    return spark.read.parquet(path).select(*columns)


_OPS = {
    "==": lambda c, v: c == F.lit(v),
    "!=": lambda c, v: c != F.lit(v),
    ">": lambda c, v: c > F.lit(v),
    ">=": lambda c, v: c >= F.lit(v),
    "<": lambda c, v: c < F.lit(v),
    "<=": lambda c, v: c <= F.lit(v),
    "in": lambda c, v: c.isin(list(v)),
    "not in": lambda c, v: ~c.isin(list(v)),
}


def scan_filtered(spark: SparkSession, path: str, filters: list[tuple[str, str, object]],
                  columns: list[str] | None = None) -> DataFrame:
    """Parquet scan keeping rows that meet every ``(column, op, value)`` filter.

    The filters are plain column comparisons, so the Parquet reader receives them
    and skips row groups whose statistics rule them out.
    """
    table = spark.read.parquet(path)
    for column, op, value in filters:
        if op not in _OPS:
            raise ValueError(f"unsupported filter operator: {op!r}")
        table = table.where(_OPS[op](F.col(column), value))
    return table.select(*columns) if columns else table
