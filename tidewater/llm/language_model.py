"""Text scores from a log-frequency Bloom filter of word and word-pair counts.

Counts of all training words and pairs are summed by key in one shuffle, which
moves packed arrays of keys, a row for each chunk of texts and range of keys.  A
count is quantised to a power of two, and its key is put into a Bloom filter
once for each level up to its own.  Probing level after level until one is
missing gives the count back, never too low by more than the rounding.  The
filter is built in regions, each for a range of keys.

The filter holds every count, so its size follows the corpus.  Up to
``MAX_FILTER_BYTES`` it is broadcast to score all texts.  A larger one stays
distributed: groups of texts send their different keys to the regions, packed,
and get a byte back for each, and the scores are the same.  A part of the texts
is scored at a time, and shuffle files are removed in between.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.common import store_and_tidy
from ..session import work_path
from ..shipping import ship_by_value
from .texts import as_bytes

ship_by_value(__name__)

MAX_FILTER_BYTES = 128 << 20
BITS_PER_ENTRY = 10
PROBES = 4
REGION_BITS = 1 << 22
#: Words with exact counts on every worker; the rarer ones are looked up by a join.
FREQUENT_WORDS = 1 << 19
SMOOTHING = 0.1
#: Weight of the word's own probability against what followed its predecessor.
BACK_OFF = 100.0

_CHUNK_TOKENS = 1 << 19
_RANGE_BYTES = 1 << 22  # of text for each range of keys that is summed at once
_GROUP_BYTES = 1 << 22  # of text that looks its keys up together in a distributed filter
_SHARES = 4  # of the texts, scored one after the other with a distributed filter
_REGIONS_AT_ONCE = 16  # of a distributed filter, probed by one task
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_END = xxhash.xxh64_intdigest(b"")  # no word is empty


def token_keys(text: bytes) -> np.ndarray:
    """Even 64-bit keys of the words and the end token."""
    words = text.lower().split()
    keys = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.append(keys, np.uint64(_END)) & ~np.uint64(1)


def pair_keys(keys: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Odd keys of each token with the one before it."""
    mixed = (before * _GOLDEN ^ keys) * _MIX
    return (mixed ^ mixed >> np.uint64(32)) | np.uint64(1)


def _before(keys: list[np.ndarray]) -> np.ndarray:
    """The token before each one; a text begins after an end token."""
    end = np.array([_END], np.uint64) & ~np.uint64(1)
    return np.concatenate([part for k in keys for part in (end, k[:-1])])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows and their token keys, about ``_CHUNK_TOKENS`` at a time."""
    for batch in batches:
        keys, start, size = [], 0, 0
        for row in range(batch.num_rows):
            keys.append(token_keys(as_bytes(batch.column("text").slice(row, 1))[0]))
            size += len(keys[-1])
            if size >= _CHUNK_TOKENS or row == batch.num_rows - 1:
                yield batch.slice(start, row + 1 - start), keys
                keys, start, size = [], row + 1, 0


def _range_number(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Which of so many equal ranges of unsigned keys each one is in."""
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _pack(keys: np.ndarray) -> bytes:
    """Ascending keys as their differences, all first bytes before all second ones, so that the leading zeros compress."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _different_keys(tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys of all words and pairs, and how often each is found."""
    return np.unique(np.concatenate([tokens, pair_keys(tokens, before)]), return_counts=True)


def count_keys(texts: DataFrame) -> DataFrame:
    """``key, n`` of all words (even keys) and pairs (odd keys), in runs of ascending unsigned keys."""
    ranges = _text_bytes(texts) // _RANGE_BYTES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys in _chunks(batches):
            found, n = _different_keys(np.concatenate(keys), _before(keys))
            own, starts = np.unique(_range_number(found, ranges), return_index=True)
            ends = [*starts[1:], len(found)]
            yield pa.RecordBatch.from_pydict({
                "range": own, "keys": pa.array([_pack(found[a:b]) for a, b in zip(starts, ends)], pa.binary()),
                "counts": pa.array([n[a:b].astype(np.int64).tobytes() for a, b in zip(starts, ends)], pa.binary())})

    def add(rows: pa.Table) -> pa.Table:
        keys = np.concatenate([_unpack(x) for x in rows.column("keys").to_pylist()])
        n = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.int64)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return pa.table({"key": keys[starts].view(np.int64), "n": np.add.reduceat(n[order], starts)})

    packed = texts.select("text").mapInArrow(count, "range bigint, keys binary, counts binary")
    return packed.groupBy("range").applyInArrow(add, "key bigint, n bigint")


def _spots(keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
    mixed = (keys + np.uint64(level << 56)) * _MIX
    mixed = (mixed ^ mixed >> np.uint64(31)) * _GOLDEN
    step = mixed >> np.uint64(40) | np.uint64(1)
    for probe in range(PROBES):
        yield (mixed >> np.uint64(8)) + np.uint64(probe) * step & np.uint64(REGION_BITS - 1)


def _count_of(levels: np.ndarray) -> np.ndarray:
    """0 for no level, else the middle of the count's power of two."""
    return np.where(levels > 1, 1.5 * 2.0 ** (levels - 1.0), levels)


class CountFilter:
    """Quantised counts by key; ``bits`` holds regions one after the other: all of them, or some from ``first`` on."""

    def __init__(self, bits: np.ndarray, regions: int | None = None, first: int = 0):
        self.bits, self.regions, self.first = bits, regions or len(bits) * 8 // REGION_BITS, first

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Levels under which each key is found; 0 for unknown keys."""
        region = (_range_number(keys, self.regions) - self.first).astype(np.uint64) * np.uint64(REGION_BITS)
        levels = np.zeros(len(keys), np.int64)
        left, level = np.arange(len(keys)), 0
        while len(left):
            has = np.ones(len(left), np.uint8)
            for spot in _spots(keys[left], level):
                at = region[left] + spot
                has &= self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)
            left, level = left[has & 1 == 1], level + 1
            levels[left] = level
        return levels

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimated counts: 0 for unknown keys, else the middle of the count's power of two."""
        return _count_of(self.levels(keys))


class FoundCounts:
    """What a filter answered for some ascending ``keys``."""

    def __init__(self, keys: np.ndarray, levels: np.ndarray):
        self.keys, self.levels = keys, levels

    def counts(self, keys: np.ndarray) -> np.ndarray:
        return _count_of(self.levels[np.searchsorted(self.keys, keys)])


def _mark(region: np.ndarray, keys: np.ndarray, n: np.ndarray) -> None:
    """Put counts into a region that has a byte for each bit."""
    levels = np.frexp(n)[1]
    for level in range(levels.max(initial=0)):
        for spot in _spots(keys[levels > level], level):
            region[spot] = 1


def count_regions(levels: dict[tuple[bool, int], int]) -> int:
    """Regions that hold all counts; ``levels`` counts keys by (is pair, power of two)."""
    entries = sum(n * (level + 1) for (_, level), n in levels.items())
    return max(1, math.ceil(entries * BITS_PER_ENTRY / REGION_BITS))


def filter_regions(counts: DataFrame, regions: int) -> DataFrame:
    """``region, bits`` from ``key, n``, which should come in runs of ascending keys.

    Tasks may share a region: its bits are those of all its rows.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"region": [at], "bits": [np.packbits(region, bitorder="little").tobytes()]})

        at, region = -1, np.zeros(REGION_BITS, np.uint8)
        for batch in batches:
            keys, n = batch.column("key").to_numpy().view(np.uint64), batch.column("n").to_numpy()
            numbers = _range_number(keys, regions)
            for number in np.unique(numbers).tolist():
                if number != at:
                    if at >= 0:
                        yield packed()
                    at, region = number, np.zeros(REGION_BITS, np.uint8)
                _mark(region, keys[numbers == number], n[numbers == number])
        if at >= 0:
            yield packed()

    return counts.select("key", "n").mapInArrow(build, "region bigint, bits binary")


def _join_regions(rows: Iterator[tuple[int, bytes]], regions: int) -> np.ndarray:
    """The bits of so many regions from numbered parts."""
    size = REGION_BITS // 8
    bits = np.zeros(regions * size, np.uint8)
    for region, part in rows:
        bits[region * size:(region + 1) * size] |= np.frombuffer(part, np.uint8)
    return bits


def build_filter(counts: DataFrame, levels: dict[tuple[bool, int], int]) -> np.ndarray:
    """The whole filter's bits from ``key, n``, which should come in runs of ascending keys."""
    regions = count_regions(levels)
    return _join_regions(filter_regions(counts, regions).toLocalIterator(prefetchPartitions=True), regions)


def _look_up(texts: DataFrame, stored: DataFrame, regions: int) -> DataFrame:
    """``group, part, levels``: a byte for each different key of a group of texts, by parts of the filter."""

    def ask(rows: pa.Table) -> pa.Table:
        keys = [token_keys(text) for text in as_bytes(rows.column("text"))]
        found, _ = _different_keys(np.concatenate(keys), _before(keys))
        parts, starts = np.unique(_range_number(found, regions) // _REGIONS_AT_ONCE, return_index=True)
        return pa.table({"group": pa.array([rows.column("group")[0].as_py()] * len(parts), pa.int64()), "part": parts,
                         "keys": pa.array([_pack(x) for x in np.split(found, starts[1:])], pa.binary())})

    def probe(asked: pa.Table, stored: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pa.table({"group": pa.array([], pa.int64()), "part": pa.array([], pa.int64()), "levels": pa.array([], pa.binary())})
        first = asked.column("part")[0].as_py() * _REGIONS_AT_ONCE
        own = CountFilter(_join_regions(((r - first, bits) for r, bits in zip(
            stored.column("region").to_pylist(), stored.column("bits").to_pylist())), _REGIONS_AT_ONCE), regions, first)
        levels = [own.levels(_unpack(x.as_py())).astype(np.uint8).tobytes() for x in asked.column("keys")]
        return pa.table({"group": asked.column("group"), "part": asked.column("part"), "levels": pa.array(levels, pa.binary())})

    asked = texts.groupBy("group").applyInArrow(ask, "group bigint, part bigint, keys binary")
    stored = stored.withColumn("part", F.floor(F.col("region") / _REGIONS_AT_ONCE).cast("bigint"))
    return asked.groupBy("part").cogroup(stored.groupBy("part")).applyInArrow(probe, "group bigint, part bigint, levels binary")


def score_by_regions(rows: DataFrame, counts: DataFrame, regions: int, schema: T.StructType,
                     score: Callable[[pa.RecordBatch, list[np.ndarray], FoundCounts], pa.RecordBatch]) -> DataFrame:
    """``score`` of all ``rows`` with a filter that is nowhere as a whole."""
    spark = rows.sparkSession
    stored = store_and_tidy(filter_regions(counts, regions), work_path(spark, "filter-regions"))
    groups = _text_bytes(rows) // _GROUP_BYTES + _SHARES
    grouped = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))

    def finish(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys = [token_keys(text) for text in as_bytes(texts.column("text"))]
        found, _ = _different_keys(np.concatenate(keys), _before(keys))
        levels = b"".join(x for _, x in sorted(zip(answers.column("part").to_pylist(), answers.column("levels").to_pylist())))
        batch = texts.combine_chunks().to_batches()[0]
        return pa.Table.from_batches([score(batch, keys, FoundCounts(found, np.frombuffer(levels, np.uint8)))])

    path, scored = work_path(spark, "scored-texts"), []
    for share in range(_SHARES):
        texts = grouped.where(F.col("group") % _SHARES == share).withColumn(
            "row", F.monotonically_increasing_id() * _SHARES + share)
        answers = _look_up(texts, stored, regions)
        done = texts.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(finish, schema)
        scored.append(store_and_tidy(done, f"{path}/{share}"))
    return reduce(DataFrame.unionByName, scored)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of every row's text, learnt from the rows that are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  ``base_score`` takes words alone, with exact counts; ``score`` is
    the filter's model, where a word also depends on the one before it.  A null
    text is empty and has the end token only.  A null ``held_out`` counts as
    false.  Repeated rows are counted, and scored, each time.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    counts = store_and_tidy(count_keys(rows.where("NOT held_out")), work_path(spark, "word-counts"))
    is_pair = F.col("key").bitwiseAND(F.lit(1)) == 1
    level = F.floor(F.log2("n") + 1e-12).cast("int")
    groups = counts.groupBy(is_pair.alias("pair"), level.alias("level")).agg(
        F.count(F.lit(1)).alias("keys"), F.sum("n").alias("n")).collect()  # a row for each power of two
    levels = {(r["pair"], r["level"]): r["keys"] for r in groups}
    total = sum(r["n"] for r in groups if not r["pair"])
    distinct = sum(n for (pair, _), n in levels.items() if not pair)
    frequent = 0
    while sum(n for (pair, level), n in levels.items() if not pair and level >= frequent) > FREQUENT_WORDS:
        frequent += 1
    words = counts.where(~is_pair)
    known = words.where(F.col("n") >= 2 ** frequent).toArrow()
    order = np.argsort(keys := known.column("key").to_numpy())
    shared = spark.sparkContext.broadcast((keys[order], known.column("n").to_numpy()[order]))
    regions = count_regions(levels)
    is_small = regions * REGION_BITS <= 8 * MAX_FILTER_BYTES
    scale = total + SMOOTHING * (distinct + 1)
    smoothing, back_off = SMOOTHING, BACK_OFF

    id_field = docs.schema["doc_id"]
    schema = T.StructType([T.StructField("row", T.LongType()), id_field, *T.StructType.fromDDL(
        "held_out boolean, n_tokens bigint, n_known bigint, known_score double, score double, rare array<bigint>")])

    def score(batch: pa.RecordBatch, keys: list[np.ndarray], model: CountFilter | FoundCounts) -> pa.RecordBatch:
        exact_keys, exact_counts = shared.value
        starts = np.cumsum([0, *(len(k) for k in keys[:-1])])
        tokens = np.concatenate(keys)
        own, place = np.unique(tokens, return_inverse=True)
        at = np.searchsorted(exact_keys, own.view(np.int64))
        at[at == len(exact_keys)] = 0
        hit = exact_keys[at] == own.view(np.int64) if len(exact_keys) else np.zeros(len(own), bool)
        exact = np.where(hit, np.log10(exact_counts[at] + smoothing), 0.0) if len(exact_keys) else np.zeros(len(own))
        before = _before(keys)
        lengths = np.diff([*starts, len(tokens)])
        once = model.counts(own)
        context = once[np.searchsorted(own, before)]  # every token but the first is also some text's own
        chance = ((np.minimum(model.counts(pair_keys(tokens, before)), context) + back_off * (once[place] + smoothing) / scale)
                  / (context + back_off))
        is_rare = ~hit[place]
        rare = np.add.reduceat(is_rare.astype(np.int64), starts)
        return pa.RecordBatch.from_arrays([
            batch.column("row"), batch.column("doc_id"), batch.column("held_out"), pa.array(lengths),
            pa.array(lengths - rare), pa.array(np.add.reduceat(exact[place], starts)),
            pa.array(np.minimum(np.add.reduceat(np.log10(chance), starts), 0.0)),
            pa.ListArray.from_arrays(np.append(0, np.cumsum(rare)).astype(np.int32),
                                     pa.array(tokens[is_rare].view(np.int64)))], names=schema.names)

    if regions * REGION_BITS <= 8 * MAX_FILTER_BYTES:
        bits = spark.sparkContext.broadcast(build_filter(counts, levels))

        def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = CountFilter(bits.value)
            for batch, keys in _chunks(batches):
                yield score(batch, keys, model)

        scored = store_and_tidy(rows.select(F.monotonically_increasing_id().alias("row"), "*").mapInArrow(score_all, schema),
                                work_path(spark, "scored-texts"))
    else:
        scored = score_by_regions(rows, counts, regions, schema, score)
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("rare_known"),
                                   F.sum(F.log10(F.col("n") + SMOOTHING)).alias("rare_score"))
    n_known = F.col("n_known") + F.coalesce("rare_known", F.lit(0))
    base = (F.col("known_score") + F.coalesce("rare_score", F.lit(0.0))
            + (F.col("n_tokens") - n_known) * math.log10(SMOOTHING) - F.col("n_tokens") * math.log10(scale))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", n_known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score")
