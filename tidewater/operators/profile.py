"""Table profiling and type narrowing.

Columns are unpivoted into rows of their own, numbers as numbers.  Ranges,
moments, lengths and bytes (``column_figures``) are aggregates of which each task
sends one row for a column.  Only distinct and frequent values
(``column_values``) need the values themselves to be shuffled, each different one
once for a task, and only those of the columns asked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_path
from .common import store
from .ordering import top_k_per_group, with_row_index

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
FIXED_WIDTH = {"tinyint": 1, "smallint": 2, "int": 4, "float": 4, "bigint": 8, "double": 8,
               "timestamp": 8, "timestamp_ntz": 8, "date": 4, "boolean": 1}
# Integer types from narrowest to widest, with their ranges.
INTEGER_RANGES = (("tinyint", -128, 127), ("smallint", -32768, 32767),
                  ("int", -2147483648, 2147483647), ("bigint", -(1 << 63), (1 << 63) - 1))
FLOAT_MAX = 3.4028234663852886e38


def kind_of(dtype: T.DataType) -> str:
    if isinstance(dtype, INTEGER_TYPES + FLOAT_TYPES):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "string"
    return "other"


def _clean(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, FLOAT_TYPES):
        return F.when(~F.isnan(c), c)
    return c


def _unpivoted(df: DataFrame, columns: list[str] | None, others: bool) -> DataFrame:
    """``(column, missing, whole, num, text)`` for each row and column: integers in ``whole``, other numbers in
    ``num``, text in ``text``, and so are dates and the like if ``others``.  NaN counts as missing."""
    fields = []
    for f in df.schema.fields:
        if columns is None or f.name in columns:
            v, place, kind = _clean(df, f.name), "text", kind_of(f.dataType)
            if kind == "numeric":
                place = "whole" if isinstance(f.dataType, INTEGER_TYPES) else "num"
            elif kind == "other" and not others:
                place = None
            kinds = {"whole": "bigint", "num": "double", "text": "string"}
            fields.append(F.struct(F.lit(f.name).alias("column"), v.isNull().alias("missing"), *(
                (v if name == place else F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items())))
    if not fields:
        return df.sparkSession.createDataFrame([], "column string, missing boolean, whole bigint, num double, text string")
    return df.select(F.explode(F.array(*fields)).alias("__v")).select("__v.*")


def column_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column, missing, whole, num, text, mult)``: each different value of the columns (default: all) with its row count.

    Every column is read on its own, so a task holds the different values of one column only.
    """
    keys = ["column", "missing", "whole", "num", "text"]
    each = [_unpivoted(df, [name], others=True) for name in df.columns if columns is None or name in columns]
    values = reduce(DataFrame.unionByName, each) if each else _unpivoted(df, [], others=True)
    return values.groupBy(*keys).agg(F.count(F.lit(1)).alias("mult"))


def distinct_counts(values: DataFrame) -> DataFrame:
    """Per column of ``column_values``: different values, and the UTF-8 bytes of those that are text."""
    return values.groupBy("column").agg(
        F.count_if(~F.col("missing")).alias("distinct"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("distinct_text_bytes"))


def column_figures(df: DataFrame, moments: bool = False) -> DataFrame:
    """Per column, with its type and kind: rows, nulls, numeric min/max, longest text, UTF-8 bytes of text, and
    whether every number has at most three decimals and |v| < 10000; with ``moments``, those of numbers too."""
    number, text = F.coalesce(F.col("whole").cast("double"), "num"), F.col("text")
    short = (F.round(number, 3) == number) & (F.abs(number) < 10000)
    found = {"rows": F.count(F.lit(1)), "nulls": F.count_if("missing"), "min_value": F.min(number), "max_value": F.max(number),
             "max_len": F.max(F.length(text)), "text_bytes": F.coalesce(F.sum(F.octet_length(text)), F.lit(0)),
             "short_decimals": F.coalesce(F.bool_and(short), F.lit(True))}
    if moments:
        several = F.count(number) > 1
        found |= {"mean": F.avg(number), "variance": F.when(several, F.var_samp(number)),
                  "std": F.when(several, F.stddev_samp(number)), "skewness": F.when(several, F.skewness(number)),
                  "kurtosis": F.when(several, F.kurtosis(number))}
    figures = _unpivoted(df, None, others=False).groupBy("column").agg(*(c.alias(name) for name, c in found.items()))
    kinds = [(f.name, i, f.dataType.simpleString(), kind_of(f.dataType)) for i, f in enumerate(df.schema.fields)]
    types = df.sparkSession.createDataFrame(kinds, "column string, __pos int, type string, kind string")
    return types.join(figures, "column", "left").fillna({"rows": 0, "nulls": 0, "text_bytes": 0, "short_decimals": True})


def column_ranges(df: DataFrame, samples: int = 5) -> DataFrame:
    """Per column: kind, numeric range, distinct count, longest text and a few sample values."""
    values = store(column_values(df), work_path(df.sparkSession, "column-values"))
    texts = [f.name for f in df.schema.fields if kind_of(f.dataType) == "string"]
    picked = top_k_per_group(values.where(F.col("text").isNotNull() & F.col("column").isin(texts)), ["column"],
                             [F.col("text").asc()], samples, F.xxhash64("text"), 16)
    sample = picked.groupBy("column").agg(F.array_sort(F.collect_list("text")).alias("sample"))
    summary = column_figures(df).join(distinct_counts(values), "column", "left")
    numeric = F.col("kind") == "numeric"
    string = F.col("kind") == "string"
    return (summary.join(sample, on="column", how="left")
                   .select("column", "kind",
                           F.when(numeric, F.col("min_value")).alias("min_value"),
                           F.when(numeric, F.col("max_value")).alias("max_value"),
                           F.coalesce("distinct", F.lit(0)).alias("distinct"),
                           F.when(string, F.col("max_len")).cast("int").alias("max_len"),
                           F.when(string, F.coalesce(F.col("sample"), F.array().cast("array<string>")))
                            .alias("sample"),
                           "__pos")
                   .orderBy("__pos").drop("__pos"))


def _fixed_bytes(type_col: Column, rows: Column) -> Column:
    expr = None
    for name, width in FIXED_WIDTH.items():
        cond = type_col == F.lit(name)
        expr = F.when(cond, rows * width) if expr is None else expr.when(cond, rows * width)
    return expr


def column_footprint(df: DataFrame) -> DataFrame:
    """Logical bytes (fixed width x rows, or UTF-8 bytes of text), type and distinct per
    column, plus a total row ``'*'``."""
    s = column_figures(df).join(distinct_counts(column_values(df)), "column", "left")
    bytes_ = F.when(F.col("type") == "string", F.col("text_bytes")).otherwise(_fixed_bytes(F.col("type"), F.col("rows")))
    per_col = s.select("column", "type", bytes_.cast("bigint").alias("bytes"),
                       F.coalesce("distinct", F.lit(0)).alias("distinct"), "__pos")
    total = per_col.agg(F.lit("*").alias("column"), F.lit(None).cast("string").alias("type"),
                        F.sum("bytes").cast("bigint").alias("bytes"), F.lit(None).cast("bigint").alias("distinct"),
                        F.lit(1 << 30).alias("__pos"))
    return per_col.unionByName(total).orderBy("__pos").drop("__pos")


def _smallest_integer(lo: Column, hi: Column) -> Column:
    expr = None
    for name, a, b in INTEGER_RANGES:
        cond = (lo >= F.lit(a)) & (hi <= F.lit(b))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def recommend_types(df: DataFrame, category_ratio: float = 0.5) -> DataFrame:
    """Narrowest type per column from its data (see module docs for the rules)."""
    # Integer ranges are exact in double up to 2**53, which decides every boundary below bigint.
    texts = [f.name for f in df.schema.fields if kind_of(f.dataType) == "string"]
    s = column_figures(df).join(distinct_counts(column_values(df, texts)), "column", "left")
    t = F.col("type")
    integer = t.isin("tinyint", "smallint", "int", "bigint")
    rec = (F.when(F.col("nulls") == F.col("rows"), t)
            .when(integer, _smallest_integer(F.col("min_value"), F.col("max_value")))
            .when(t.isin("double", "float"), F.when(F.col("short_decimals"), F.lit("float")).otherwise(F.lit("double")))
            .when(t == "string", F.when(F.col("distinct") / F.col("rows") < F.lit(category_ratio), F.lit("category"))
                  .otherwise(F.lit("string")))
            .otherwise(t))
    return s.select("column", t.alias("current_type"), rec.alias("recommended_type"), "__pos") \
            .orderBy("__pos").drop("__pos")


def fits(c: Column, spark_type: str) -> Column:
    """True when a non-null value can be stored in ``spark_type`` without loss of range."""
    for name, a, b in INTEGER_RANGES:
        if name == spark_type:
            return c.between(a, b)
    if spark_type == "float":
        return F.isnan(c) | (F.abs(c) <= F.lit(FLOAT_MAX)) | (F.abs(c) == F.lit(float("inf")))
    return F.lit(True)


def narrow_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to narrower types; the job fails on the first value that does not fit."""
    out = []
    for f in df.schema.fields:
        target = types.get(f.name)
        if target is None or target in ("category", "string"):
            out.append(F.col(f.name))
            continue
        c = F.col(f.name)
        checked = F.when(c.isNull() | fits(c, target), c.cast(target)).otherwise(
            F.raise_error(F.concat(F.lit(f"value does not fit {target} in column {f.name}: "),
                                   c.cast("string"))).cast(target))
        out.append(checked.alias(f.name))
    return df.select(*out)


def dictionary_encode(df: DataFrame, column: str, code: str = "code") -> tuple[DataFrame, DataFrame]:
    """Integer codes into a sorted dictionary of the distinct non-null values.

    Returns ``(encoded, dictionary)``; ``dictionary`` is ``(code, value)`` in code
    point order, numbered from 0, and joining codes back returns the column.
    """
    distinct = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    dictionary = with_row_index(distinct, [F.col("value").asc()], out=code).select(
        F.col(code).cast("int").alias(code), "value")
    encoded = df.join(dictionary.withColumnRenamed("value", column), on=column, how="left")
    return encoded, dictionary


def narrowed_bytes(df: DataFrame, new_types: dict[str, str]) -> DataFrame:
    """``(column, type, bytes_before, bytes_after)`` for a choice of new types.

    A ``category`` column costs 4 bytes per row plus the UTF-8 bytes of its
    distinct non-null values; other types cost their fixed width per row (or
    the UTF-8 bytes of their text).
    """
    dictionaries = [c for c, new_type in new_types.items() if new_type == "category"]
    s = column_figures(df).join(distinct_counts(column_values(df, dictionaries)), "column", "left")
    spark = df.sparkSession
    chosen = spark.createDataFrame([(k, v) for k, v in new_types.items()], "column string, new_type string")
    s = s.join(F.broadcast(chosen), on="column", how="left") \
         .withColumn("new_type", F.coalesce(F.col("new_type"), F.col("type")))

    def size(type_col: Column) -> Column:
        return (F.when(type_col == "string", F.col("text_bytes"))
                 .when(type_col == "category", F.col("rows") * 4 + F.col("distinct_text_bytes"))
                 .otherwise(_fixed_bytes(type_col, F.col("rows")))).cast("bigint")

    return s.select("column", F.col("type").alias("original_type"), "new_type",
                    size(F.col("type")).alias("bytes_before"), size(F.col("new_type")).alias("bytes_after"), "__pos")


def type_savings(df: DataFrame, new_types: dict[str, str]) -> DataFrame:
    """Bytes before and after narrowing, bytes saved and reduction factor, plus a total row."""
    per_col = narrowed_bytes(df, new_types).select("column", "bytes_before", "bytes_after", "__pos")
    total = per_col.agg(F.lit("*").alias("column"), F.sum("bytes_before").cast("bigint").alias("bytes_before"),
                        F.sum("bytes_after").cast("bigint").alias("bytes_after"), F.lit(1 << 30).alias("__pos"))
    both = per_col.unionByName(total)
    return (both.select("column", "bytes_before", "bytes_after",
                        (F.col("bytes_before") - F.col("bytes_after")).alias("saved"),
                        F.when(F.col("bytes_after") != 0, F.col("bytes_before") / F.col("bytes_after"))
                         .alias("factor"), "__pos")
                .orderBy("__pos").drop("__pos"))


def _as_text(df: DataFrame) -> Column:
    """A value of ``column_values`` as text, as its column would show it."""
    single = [f.name for f in df.schema.fields if isinstance(f.dataType, T.FloatType)]
    number = F.when(F.col("column").isin(single), F.col("num").cast("float").cast("string")).otherwise(F.col("num").cast("string"))
    return F.coalesce("text", F.col("whole").cast("string"), number)


def profile_table(df: DataFrame, top: int = 5) -> DataFrame:
    """Per column: missing count, mean, sample variance, std, population skewness and
    excess kurtosis (numeric columns), distinct count and the ``top`` most frequent values."""
    values = store(column_values(df), work_path(df.sparkSession, "column-values"))
    order = [F.col("mult").desc(), F.col("whole").asc(), F.col("num").asc(), F.col("text").asc()]
    frequent = top_k_per_group(values.where("NOT missing"), ["column"], order, top, F.xxhash64("whole", "num", "text"), 16, rank_out="__r")
    frequent = frequent.groupBy("column").agg(F.array_sort(F.collect_list(F.struct("__r", _as_text(df).alias("text")))).alias("top"))
    s = column_figures(df, moments=True).join(distinct_counts(values), "column", "left").join(frequent, "column", "left")
    return s.orderBy("__pos").select(
        "column", F.col("nulls").alias("missing"), "mean", "variance", "std", "skewness", "kurtosis",
        F.coalesce("distinct", F.lit(0)).alias("distinct"), F.coalesce("top.text", F.array().cast("array<string>")).alias("top_values"))
