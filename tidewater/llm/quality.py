"""Quality rules: counted base rules and compression bands.

A text that zstandard shrinks far more than prose of its length repeats
itself; one that it hardly shrinks is noise, such as encoded data.  Both
limits depend on length, since short texts compress less.  Fixed chunks are
tested beside the whole text, the last one from its end, so a long document
cannot hide a bad part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..shipping import ship_by_value
from .texts import as_bytes

ship_by_value(__name__)

# From so many bytes: the least bytes and the most characters for each compressed byte.  Prose stays well inside.
# Characters, since alphabets of two or three bytes each would else look repetitive.
BANDS = ((0, 0.0, 1.8), (128, 0.0, 2.0), (256, 1.15, 2.2), (512, 1.3, 2.4), (1024, 1.4, 2.5), (4096, 1.7, 2.6),
         (16384, 1.8, 2.75), (65536, 1.9, 3.1), (1 << 20, 1.9, 3.6))
CHUNK = 4096
MAX_BAD_CHUNKS = 0.25  # share of a text's chunks
MAX_BAD_RUN = 3  # chunks in a row

_FOLLOWING = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that start no character

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """How many words lie in a window of words that the text has twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    keys = ids[:n]
    for k in range(1, window):  # numbered anew each time, so that a key never overflows
        keys = np.unique(keys * len(numbers) + ids[k:k + n], return_inverse=True)[1]
    twice = np.bincount(keys)[keys] > 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:n] += twice
    edges[window:] -= twice
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def in_band(text: bytes, packer: zstandard.ZstdCompressor) -> bool:
    """Whether the text compresses as prose of its length does."""
    low, high = next((low, high) for least, low, high in reversed(BANDS) if len(text) >= least)
    packed = len(packer.compress(text))
    return low * packed <= len(text) and len(text.translate(None, _FOLLOWING)) <= high * packed


def bad_chunks(text: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, int]:
    """The share of a text's chunks outside their band, and the most of them in a row."""
    starts = [*range(0, len(text) - CHUNK + 1, CHUNK)]
    if starts and len(text) % CHUNK:
        starts.append(len(text) - CHUNK)
    bad = longest = run = 0
    for at in starts:
        run = 0 if in_band(text[at:at + CHUNK], packer) else run + 1
        bad, longest = bad + (run > 0), max(longest, run)
    return bad / max(1, len(starts)), longest


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts, base rules and compression verdict of every row.

    A null text counts as empty: it has no words and fails.  Each row is judged
    alone, so repeated rows get equal results; other columns are ignored.
    """
    longs = [T.StructField(c, T.LongType()) for c in _COUNTS]
    schema = T.StructType([docs.schema["doc_id"], *longs, T.StructField("base_failed", T.BooleanType()),
                           T.StructField("kept", T.BooleanType()), T.StructField("ratio", T.DoubleType()),
                           T.StructField("bad_chunks", T.DoubleType())])

    def judge(text: bytes, packer: zstandard.ZstdCompressor) -> tuple:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        n, repeats = len(words), repeated_words(words)
        failed = n < 10 or 100 * repeats > 20 * n
        ratio = len(text) / max(1, len(packer.compress(text)))
        bad, run = bad_chunks(text, packer)
        return (n, len(b"".join(words).decode("utf-8", "replace")), len(text) - len(text.translate(None, b"#*$%&|<>")),
                len(lines) - len(set(lines)), repeats, failed,
                not failed and in_band(text, packer) and bad <= MAX_BAD_CHUNKS and run <= MAX_BAD_RUN, ratio, bad)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = [judge(x, packer) for x in as_bytes(batch.column("text"))]
            columns = zip(*rows) if rows else [[] for _ in schema.names[1:]]
            types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(report, schema)
