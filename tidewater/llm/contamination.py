"""Benchmark passages in documents, found by one automaton in one scan.

Every window of an item's words goes into an Aho-Corasick automaton over word
numbers.  A text is normalised, numbered and scanned once; the ends of matches
are word positions, which are mapped back to characters of the original text.

The windows are broadcast, and each Python worker builds the automaton once.
``BLOCK_BYTES`` bounds their text: a larger benchmark is split, and the
documents are scanned once for each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.common import store
from ..session import work_path
from ..shipping import ship_by_value
from .texts import PLAIN_TABLE, as_bytes

ship_by_value(__name__)

BLOCK_BYTES = 8 << 20


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN_TABLE).split()


def windows(items: list[tuple[str | None, bytes]], length: int) -> dict[tuple[bytes, ...], set[str]]:
    """Ids of the items that have each window; a shorter item is one window, one without words has none."""
    found: dict[tuple[bytes, ...], set[str]] = {}
    for item_id, text in items:
        words = plain_words(text)
        for at in range(max(1, len(words) - length + 1) if words else 0):
            found.setdefault(tuple(words[at:at + length]), set()).update([] if item_id is None else [item_id])
    return found


def character_spans(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where the words of each span begin and end in the UTF-8 ``text``, in characters.

    ``spans`` are apart and in order.  Normalising keeps every byte in its place.
    """
    in_word = np.frombuffer(text.translate(PLAIN_TABLE), np.uint8) != ord(" ")
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)
    places, done, characters = [], 0, 0
    for edge in (x for start, end in spans for x in (edges[start, 0], edges[end - 1, 1])):
        characters += len(text[done:edge].decode("utf-8", "replace"))
        done = edge
        places.append(characters)
    return list(zip(places[::2], places[1::2]))


class Scanner:
    """One automaton over all windows; words that no window has are number 0."""

    def __init__(self, found: dict[tuple[bytes, ...], set[str]]):
        self.numbers = {w: n for n, w in enumerate(sorted({w for window in found for w in window}), 1)}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, ids in found.items():
            self.automaton.add_word(tuple(self.numbers[w] for w in window), (len(window), sorted(ids)))
        if found:
            self.automaton.make_automaton()

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words (start, end) that benchmark windows cover, merged, and the items found."""
        spans: list[tuple[int, int]] = []
        ids: set[str] = set()
        if not self.numbers or not words:
            return spans, ids
        number = self.numbers.get
        for last, (length, own) in self.automaton.iter(tuple([number(w, 0) for w in words])):
            start, end = last - length + 1, last + 1
            ids.update(own)
            while spans and spans[-1][1] >= start:  # ends never fall back, starts can
                start = min(start, spans.pop()[0])
            spans.append((start, end))
        return spans, ids


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark in parts of about ``BLOCK_BYTES`` of text, one at a time on the driver."""
    items = benchmark.select(F.col("item_id").cast("string").alias("id"),
                             F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BLOCK_BYTES + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        yield [(r["id"], bytes(r["text"])) for r in rows]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Benchmark passages in every row: ``n_words``, ``spans`` and ``items`` beside the columns of ``docs``.

    ``spans`` lists ``start, end`` of the covered words, apart and in order,
    with ``first_char, end_char`` of the same passage in the original text (all
    from 0, ends excluded); ``items`` the sorted ids of the items found.  A null
    text has no words.  An item without id covers words but is not listed;
    repeated items count once.
    Columns of ``docs`` that have the names of these results are replaced.
    """
    spark, docs = docs.sparkSession, docs.drop("n_words", "spans", "items")
    added = T.StructType.fromDDL(
        "__words bigint, __spans array<struct<start: bigint, end: bigint, first_char: bigint, end_char: bigint>>,"
        " __items array<string>")
    schema = T.StructType([*docs.schema, *added])
    out = docs.withColumns({"__words": F.lit(0).cast("long"), "__spans": F.lit(None).cast(added[1].dataType),
                            "__items": F.lit(None).cast(added[2].dataType)})

    def scan_with(shared) -> callable:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = shared.value  # stays with a worker, so its later tasks find the automaton built
            if "scanner" not in held:
                held["scanner"] = Scanner(held.pop("windows"))
            scanner = held["scanner"]
            for batch in batches:
                rows = []
                earlier = zip(batch.column("__spans").to_pylist(), batch.column("__items").to_pylist())
                for text, (spans, ids) in zip(as_bytes(batch.column("text")), earlier):
                    words = plain_words(text)
                    own, found = scanner.scan(words)
                    own += [(s["start"], s["end"]) for s in spans or []]
                    own = merged(own)
                    passages = [{"start": a, "end": b, "first_char": c, "end_char": d}
                                for (a, b), (c, d) in zip(own, character_spans(text, own) if own else [])]
                    rows.append((len(words), passages, sorted(found.union(ids or []))))
                counts, spans, ids = zip(*rows) if rows else ((), (), ())
                kinds = [batch.schema.field(f.name).type for f in added]
                new = [pa.array(counts, kinds[0]), pa.array(spans, kinds[1]), pa.array(ids, kinds[2])]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *new], schema=batch.schema)
        return scan

    for number, items in enumerate(_blocks(benchmark)):
        if number:  # one automaton in memory at a time
            out = store(out, work_path(spark, "scanned-documents"))
        out = out.mapInArrow(scan_with(spark.sparkContext.broadcast({"windows": windows(items, window)})), schema)
    return out.withColumnsRenamed({"__words": "n_words", "__spans": "spans", "__items": "items"})


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, all columns unchanged."""
    keyed = docs.withColumnsRenamed({c: f"__doc_{i}" for i, c in enumerate(docs.columns) if c != "text"})
    clean = find_passages(keyed, benchmark, window).where(F.size("spans") == 0)
    return clean.select(*(F.col(c if c == "text" else f"__doc_{i}").alias(c) for i, c in enumerate(docs.columns)))
