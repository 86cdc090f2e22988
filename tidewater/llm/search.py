"""Ranked lexical search: the best documents for each of a set of query items.

Documents are reduced to the terms that the items use.  Those with the same
term counts and the same length class must score alike, so they form one class:
classes are found by hash, verified by their whole content, and scored once.
Only the classes that reach a result are expanded, to their members with the
smallest ids.

The items' terms are broadcast.  ``PART_BYTES`` bounds their text: a larger set
of items is searched in parts, one after the other.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.common import store
from ..operators.ordering import top_k_per_group
from ..session import work_path
from ..shipping import ship_by_value
from .texts import PLAIN_TABLE, as_bytes

ship_by_value(__name__)

PART_BYTES = 16 << 20

_CELLS = 1 << 21  # scores held at a time in a task
_SALTS = 64
_LAST = (1 << 63) - 1  # ranks documents without id last


def _parts(items: DataFrame) -> Iterator[list[tuple[object, bytes]]]:
    """The items in parts of about ``PART_BYTES`` of text, one at a time on the driver."""
    texts = items.select("item_id", F.encode("text", "UTF-8").alias("text")).where("text IS NOT NULL")
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    for part in range(parts):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        yield [(r["item_id"], bytes(r["text"])) for r in rows]


def _bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, terms, bag``: the number of all terms, and the packed (term, count) pairs of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("terms", T.LongType()), T.StructField("bag", T.BinaryType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            terms, bags = [], []
            for text in as_bytes(batch.column(1)):
                words = text.translate(PLAIN_TABLE).split()
                found = sorted((known[w], n) for w, n in Counter(words).items() if w in known)
                terms.append(len(words))
                bags.append(np.array(found, "<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(terms, pa.int64()), pa.array(bags, pa.binary())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(count, schema)


def _document_counts(bags: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4")[::2], minlength=size)
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(found[terms])], names=["term", "documents"])

    counted = bags.select("bag").mapInArrow(count, "term bigint, documents bigint").groupBy("term").agg(F.sum("documents"))
    totals = np.zeros(size, np.int64)
    for term, documents in counted.collect():  # one row for each term of the broadcast vocabulary
        totals[term] = documents
    return totals


class _Best:
    """The best classes of each item so far: highest score first, then smallest document."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.least = np.ones(items, np.int64)
        self.found = np.empty((0, 4), np.int64)  # item, score, first document, class

    def add(self, scores: np.ndarray, first: np.ndarray, classes: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        if len(row):
            more = np.stack([item, scores[row, item], first[row], classes[row]], axis=1)
            found = np.concatenate([self.found, more])
            found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
            place = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
            self.found = found[place < self.top]
            last = found[place == self.top - 1]
            self.least[last[:, 0]] = last[:, 1]


def _scored(classes: DataFrame, weights: np.ndarray, uses: list[np.ndarray], items: int, top: int) -> DataFrame:
    """``item, score, first, class``: the best ``top`` classes of each task for each item.

    ``uses`` lists the items of each term.
    """
    starts = np.cumsum([0, *map(len, uses)])
    shared = classes.sparkSession.sparkContext.broadcast((weights, starts, np.concatenate(uses)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, starts, users = shared.value
        best, rows = _Best(items, top), max(1, _CELLS // items)
        for whole in batches:
            for at in range(0, len(whole), rows):
                batch = whole.slice(at, rows)
                m, first, number = (batch.column(i).to_numpy() for i in (1, 2, 3))
                bags = batch.column(0).to_pylist()
                term, count = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).T.astype(np.int64)
                row = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
                worth = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * m[row]))
                # Each term adds its worth to all items that use it.
                n = starts[term + 1] - starts[term]
                user = users[np.repeat(starts[term] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                scores = np.zeros(len(bags) * items, np.int64)
                np.add.at(scores, np.repeat(row * items, n) + user, np.repeat(worth, n))
                best.add(scores.reshape(-1, items), first, number)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.found.T], names=["item", "score", "first", "class"])

    return classes.select("bag", "m", "first", "class").mapInArrow(
        score, "item bigint, score bigint, first bigint, class bigint")


def _search(docs: DataFrame, items: list[tuple[object, bytes]], item_id: T.StructField, top: int) -> DataFrame | None:
    """``item_id, rank, doc_id, score`` for one part of the items; None if they hold no term."""
    spark = docs.sparkSession
    names = sorted({i for i, _ in items}, key=lambda x: (x is None, x))
    number = {name: n for n, name in enumerate(names)}
    pairs = {(word, number[name]) for name, text in items for word in text.translate(PLAIN_TABLE).split()}
    if not pairs:
        return None
    vocabulary = {word: n for n, word in enumerate(sorted({word for word, _ in pairs}))}
    uses: list[list[int]] = [[] for _ in vocabulary]
    for word, item in sorted(pairs):
        uses[vocabulary[word]].append(item)

    bags = store(_bags(docs, vocabulary), work_path(spark, "term-bags"))
    documents, terms = bags.where("terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("terms"), F.lit(1))).first()
    frequencies = _document_counts(bags, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequencies.tolist()])

    # The longest documents of a huge table would overflow a long here.
    length = F.lit(90).cast("decimal(38,0)") * F.col("terms") * F.lit(documents)
    bags = bags.where(F.octet_length("bag") > 0).withColumn("m", F.lit(100 - 90) + F.floor(length / F.lit(terms)).cast("long"))
    bags = bags.withColumn("hash", F.xxhash64("bag", "m"))
    classes = bags.groupBy("hash", "bag", "m").agg(F.coalesce(F.min("doc_id"), F.lit(_LAST)).cast("long").alias("first"))
    classes = store(classes.withColumn("class", F.monotonically_increasing_id()), work_path(spark, "document-classes"))
    order = [F.desc("score"), F.asc("first")]
    scored = _scored(classes, weights, [np.array(x) for x in uses], len(names), top)
    best = scored.withColumn("place", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("place") <= top)
    best = store(best, work_path(spark, "best-classes"))

    # At most ``top`` classes for each item of a part, so they can be broadcast.
    chosen = store(classes.join(F.broadcast(best.select("class").distinct()), "class").select("class", "hash", "bag", "m"),
                   work_path(spark, "chosen-classes"))
    likely = bags.join(F.broadcast(chosen.select("hash").distinct()), "hash", "left_semi")
    members = likely.join(chosen, ["hash", "bag", "m"]).select("class", "doc_id")
    by_id = F.col("doc_id").asc_nulls_last()
    members = top_k_per_group(members.withColumn("salt", F.monotonically_increasing_id()), ["class"], [by_id], top,
                              F.col("salt"), _SALTS)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), by_id))
    ranked = best.join(members, "class").select("item", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= top)
    labels = spark.createDataFrame(list(enumerate(names)), T.StructType([T.StructField("item", T.LongType()), item_id]))
    return ranked.join(F.broadcast(labels), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best documents for each item: ``item_id, rank, doc_id, score``.

    A term counts more the rarer it is among the documents and the more often a
    document has it, less in long documents.  Scores are whole numbers; equal
    ones rank by ascending ``doc_id``, documents without id last.  Only scores
    above 0 are listed, so an item without known terms has no row.

    Texts of one ``item_id`` form one item, and items without id form one, too.
    A null text has no terms.  Repeated documents are ranked each time.  Other
    columns are ignored.
    """
    item_id, found = items.schema["item_id"], None
    for part in _parts(items):
        ranked = _search(docs, part, item_id, top)
        if ranked is not None:
            found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return docs.sparkSession.createDataFrame([], T.StructType([
            item_id, T.StructField("rank", T.IntegerType()), docs.schema["doc_id"], T.StructField("score", T.LongType())]))
    return found
