"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint holds 64 majority votes over the hashes of a text's word
shingles.  Two texts are linked if their fingerprints differ in few bits.

The index has a table for each half of the fingerprints.  Two fingerprints 2
bits apart differ in at most one bit of their upper halves, or agree in their
lower ones.  So each fingerprint looks up the small Hamming ball around its
upper half and its lower half as it is, and complete distances are verified.

A value that very many different fingerprints share is split by the other
half: its visitors meet at whole fingerprints one bit away, where at most 65 can
come together, and each is linked to the smallest.  So no group is ever
expanded into all its pairs, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.common import store
from ..session import work_path
from ..shipping import ship_by_value
from .components import connected_components
from .texts import as_bytes, id_key, text_key

ship_by_value(__name__)

_BITS = 64
_UPPER, _LOWER = -1 << 32, (1 << 32) - 1  # masks of the two halves
_CROWD = 64  # fingerprints with one value of a half, beyond which the other half splits them
_SLAB = 1 << 16  # shingles hashed at a time, so a very long text needs little memory


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of a UTF-8 text: bit i is set if it is set in over half the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    votes = np.zeros(_BITS, dtype=np.int64)
    for at in range(0, last, _SLAB):
        end = min(at + _SLAB, last)
        columns = [words[at + k:end + k] for k in range(min(shingle, len(words)))]
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(x), 42) for x in zip(*columns)), "<u8", end - at)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * votes > last).tolist())


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, text_key, fingerprint`` (64 bits as a signed long) of every row."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("text_key", T.LongType()),
                           T.StructField("fingerprint", T.LongType())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(x, shingle) for x in as_bytes(batch.column("text"))], "<u8")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(prints.view("<i8"))],
                names=schema.names)

    return docs.select("doc_id", text_key().alias("text_key"), "text").mapInArrow(sign, schema)


def _ball(half: int, radius: int) -> list[int]:
    """Patterns of up to ``radius`` (0 or 1) set bits within a half, as signed longs."""
    bits = [1 << i for i in range(_BITS) if half >> i & 1] if radius else []
    return [0] + [x - (1 << _BITS) if x >> (_BITS - 1) else x for x in bits]


def _values(prints: DataFrame, moves: list[tuple[int, int]]) -> DataFrame:
    """``fingerprint, half, flip, value``: the half's bits after each ``(half, flip)``.

    Of two values one bit apart, the one that has the bit finds the other.
    """
    steps = F.array(*(F.struct(F.lit(h).cast("long").alias("half"), F.lit(f).cast("long").alias("flip"))
                      for h, f in moves))
    moved = prints.select("fingerprint", F.inline(steps))
    return moved.where(F.col("fingerprint").bitwiseAND(F.col("flip")) == F.col("flip")).withColumn(
        "value", F.col("fingerprint").bitwiseAND(F.col("half")).bitwiseXOR(F.col("flip")))


def near_links(prints: DataFrame, max_bits: int = 2, crowd: int = _CROWD) -> DataFrame:
    """Links ``fingerprint, hub`` that connect all distinct fingerprints up to ``max_bits`` apart.

    Values of a half with more than ``crowd`` fingerprints are split by the
    other half; the links then differ, what they connect does not.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2: crowded values are split halfway, at an even distance")
    radius = max_bits // 2
    table = _values(prints, [(_UPPER, 0), (_LOWER, 0)]).select("half", "value", F.col("fingerprint").alias("hub"))
    lookups = _values(prints, [(_UPPER, flip) for flip in _ball(_UPPER, radius)] + [(_LOWER, 0)])
    crowded = store(table.groupBy("half", "value").count().where(F.col("count") > crowd).select("half", "value"),
                    work_path(prints.sparkSession, "crowded-values"))
    near = lookups.join(table.join(crowded, ["half", "value"], "left_anti"), ["half", "value"])

    # A flip already made leaves none for the other half.
    other = F.when(F.col("flip") != 0, F.array(F.lit(0).cast("long"))).when(
        F.col("half") == _UPPER, F.lit(_ball(_LOWER, radius)).cast("array<long>")).otherwise(
        F.lit(_ball(_UPPER, radius)).cast("array<long>"))
    split = lookups.join(crowded, ["half", "value"]).select("fingerprint", "flip", F.explode(other).alias("step"))
    split = split.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).bitwiseXOR(F.col("step"))
                         .alias("pattern"))
    met = split.withColumn("hub", F.min("fingerprint").over(Window.partitionBy("pattern")))

    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub")))
    return near.select("fingerprint", "hub").union(met.select("fingerprint", "hub")).where(
        (F.col("hub") != F.col("fingerprint")) & (apart <= max_bits))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row's fingerprint and group.

    Returns ``doc_id, text_key, fingerprint, component_id, is_first``.
    ``component_id`` is the smallest ``doc_id`` of the group and ``is_first``
    marks the row that has it (with copies of that row, if it is repeated).
    Texts without words (null, empty, blank) have fingerprint 0 and form one
    group.  A row without ``doc_id`` joins its group like any other; a group of
    such rows alone has a null ``component_id``.  Other columns are ignored.
    """
    spark = docs.sparkSession
    signed = store(fingerprints(docs, shingle), work_path(spark, "fingerprints"))
    member = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    prints = store(signed.groupBy("fingerprint").agg(F.min(member).alias("first")),
                   work_path(spark, "distinct-fingerprints"))
    roots = connected_components(near_links(prints, max_bits))
    placed = store(
        prints.join(roots, prints.fingerprint == roots.node, "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")),
        work_path(spark, "placed-fingerprints"))
    firsts = store(placed.groupBy("root").agg(F.min("first").alias("pick")), work_path(spark, "group-firsts"))
    groups = placed.join(firsts, "root").select("fingerprint", "pick")
    return signed.join(groups, "fingerprint").select(
        "doc_id", "text_key", "fingerprint", F.col("pick.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("pick.doc_id")) & F.col("text_key").eqNullSafe(F.col("pick.text_key")))
        .alias("is_first"))


def keep_first_of_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, with one row of each near-duplicate group."""
    firsts = near_duplicate_groups(docs, shingle, max_bits).where("is_first")
    firsts = firsts.select(id_key(), F.col("text_key").alias("__text_key")).distinct()
    keys = ["__id_key", "__text_key"]
    kept = docs.select("*", id_key(), text_key()).join(firsts, keys, "left_semi")
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy("__text_key"))
    return kept.withColumn("__copy", copy).where("__copy = 1").select(*docs.columns)
