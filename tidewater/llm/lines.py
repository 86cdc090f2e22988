"""Lines that many documents share, dropped by way of keep bitmaps.

Hashed lines are partitioned by ranges of (hash, document) and sorted by hash,
document and position, so a line that every document has is spread over many
tasks.  Streaming over the sorted rows marks the first occurrence of a line in
each document; counting those gives the lines to drop.  What returns to a
document is no text but its keep bitmap, compressed to runs: where each run of
kept lines starts and how long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import store
from ..session import work_path
from .texts import SPACE, fold, id_key, text_key


def line_array(text: Column) -> Column:
    r"""``text`` split at ``\n``; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


# 128 bits, so that two of very many different lines do not meet.
_HASH = ["hash", "check"]
_ROW = ["__id_key", "__text_key"]


def keep_runs(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Keep bitmaps of the documents that lose lines.

    A line's key is the line without outer white space and with A-Z folded.
    Lines whose key has ``min_chars`` code points and is found under
    ``min_docs`` different ``doc_id`` are dropped everywhere (rows without an
    id count as one document).  ``runs`` lists ``start, length`` of what stays,
    ``n_lost`` counts the rest; the row keys tell whose bitmap it is.
    """
    spark = docs.sparkSession
    lines = docs.select(id_key(), text_key(), F.posexplode(line_array(fold(F.col("text")))).alias("at", "line"))
    keys = lines.withColumn("key", F.trim("line", F.lit(SPACE))).where(F.length("key") >= min_chars)
    keys = keys.select(F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"), *_ROW, "at")
    ordered = keys.repartitionByRange(*_HASH, "__id_key").sortWithinPartitions(*_HASH, *_ROW, "at")
    occurrence = F.row_number().over(Window.partitionBy(*_HASH, "__id_key").orderBy("__text_key", "at"))
    ordered = store(ordered.withColumn("is_first", occurrence == 1), work_path(spark, "line-hashes"))
    common = ordered.where("is_first").groupBy(*_HASH).count().where(F.col("count") >= min_docs)
    common = store(common.select(*_HASH), work_path(spark, "common-lines"))
    lost = ordered.join(common, _HASH).groupBy(*_ROW).agg(F.array_sort(F.collect_set("at")).alias("lost"))
    # Between two lost lines, or before the first and after the last, lies a run of kept ones.
    starts = F.concat(F.array(F.lit(0)), F.transform("lost", lambda at: at + 1))
    ends = F.concat("lost", F.array(F.lit(2**31 - 1)))
    runs = F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), (b - a).alias("length")))
    return lost.select(*_ROW, F.filter(runs, lambda r: r.length > 0).alias("runs"),
                       F.size("lost").alias("n_lost"))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Every row with its text less the common lines, plus ``n_lines`` and ``n_dropped``.

    All other columns stay; rows are told apart by ``doc_id`` and text, and repeated
    rows get equal results.  A null text becomes an empty one.
    """
    runs = keep_runs(docs, min_docs, min_chars).withColumnsRenamed({"runs": "__runs", "n_lost": "__n_lost"})
    joined = docs.select("*", id_key(), text_key()).join(runs, _ROW, "left")
    lines = line_array(F.col("text"))
    kept = F.array_join(F.flatten(F.transform("__runs", lambda r: F.slice(lines, r.start + 1, r.length))), "\n")
    text = F.when(F.col("__runs").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept)
    return joined.select(
        *(text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")),
        F.size(lines).cast("long").alias("n_lines"), F.coalesce("__n_lost", F.lit(0)).cast("long").alias("n_dropped"))
