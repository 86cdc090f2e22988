"""Token ids of whole documents in binary shard files.

Documents are sorted over the whole table, by id or in an order that the caller
gives; each task codes one range of them into one file.  A file holds, in this order: ``MAGIC``, the Simple-8b words
of all ids, the word offset of each block, an Arrow stream with ``doc_id`` and
``n_tokens`` of each document, and a trailer with the sizes of these parts.

Each attempt of a task writes a file of its own name.  Only files that finished
tasks report are listed in the shard table, which Spark commits, so an attempt
that was lost or ran twice leaves no trace in what is read.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ..operators.common import store
from ..session import work_path
from ..shipping import ship_by_value
from ..sources.arrow_ipc import to_pyarrow_path
from . import simple8b
from .texts import text_key

ship_by_value(__name__)

MAGIC = b"TOKENS8B"
_TRAILER = "<QQQQ"  # words, ids, blocks, bytes of the document list
_SLAB = 256 * simple8b.BLOCK
_SEGMENT_CHARS = 1 << 20
_MAX_PIECES = 1_000_000


def _byte_letters() -> dict[int, str]:
    """How a byte-level tokenizer writes ASCII and Latin letters: one symbol for each UTF-8 byte."""
    plain = ByteLevel(add_prefix_space=False, use_regex=False)
    return {c: plain.pre_tokenize_str(chr(c))[0][0] for c in range(0x250)}


class PieceEncoder:
    """Encodes a text piece by piece, each different piece once.

    A text is cut before white space that stands alone.  A byte-level tokenizer
    never joins characters across such a cut, so the pieces' ids in a row are
    those of the whole text.  A piece that is one word of Latin letters, with
    or without a mark after it, goes straight to the tokenizer's merges; any
    other one through the whole tokenizer.

    ``state`` keeps the pieces seen; it may outlive this object.  When it has
    ``_MAX_PIECES``, the half that was seen first stays: frequent pieces come early.
    """

    CUT = re.compile(r"(?<=\S)(?=\s\S)")
    WORD = re.compile(r"([ ]?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+)([.,;:!?]?)")
    OTHER_SPACE = "\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
        map(chr, range(0x2000, 0x200B)))

    def __init__(self, tokenizer: Tokenizer, state: dict):
        self.tokenizer, self.state, self.model = tokenizer, state, tokenizer.model
        self.letters = _byte_letters()

    def _pieces(self, text: str) -> list[str]:
        lone = not any(x in text for x in ("  ", " \n", "\n ", "\n\n", "\0")) \
            and not any(x in text for x in self.OTHER_SPACE)
        if lone:  # the same cuts without a search at every character
            return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        return self.CUT.split(text)

    def _segments(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text, in lists of bounded size."""
        at = 0
        while len(text) - at > _SEGMENT_CHARS:
            cut = self.CUT.search(text, at + _SEGMENT_CHARS)
            if not cut:
                break
            yield self._pieces(text[at:cut.start()])
            at = cut.start()
        yield self._pieces(text[at:])

    def _merge(self, word: str) -> bytes:
        if word not in self.state:
            ids = [t.id for t in self.model.tokenize(word.translate(self.letters))]
            self.state[word] = struct.pack(f"<{len(ids)}I", *ids)
        return self.state[word]

    def encode(self, text: str) -> Iterator[np.ndarray]:
        for pieces in self._segments(text) if text else ():
            if len(self.state) > _MAX_PIECES:
                first = list(islice(self.state.items(), _MAX_PIECES // 2))
                self.state.clear()
                self.state.update(first)
            other = []
            for piece in set(pieces).difference(self.state):
                if word := self.WORD.fullmatch(piece):
                    self.state[piece] = b"".join(map(self._merge, filter(None, word.groups()))) if word[2] \
                        else self._merge(piece)
                else:
                    other.append(piece)
            for piece, coded in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
                self.state[piece] = struct.pack(f"<{len(coded.ids)}I", *coded.ids)
            yield np.frombuffer(b"".join(map(self.state.__getitem__, pieces)), dtype="<u4")


class ShardWriter:
    """One shard file, written block by block."""

    def __init__(self, path: str):
        filesystem, place = to_pyarrow_path(path)
        self.sink = filesystem.open_output_stream(place)
        self.sink.write(MAGIC)
        self.rest: list[np.ndarray] = []
        self.waiting = self.words = self.ids = 0
        self.offsets: list[np.ndarray] = []

    def add(self, ids: np.ndarray) -> None:
        self.rest.append(ids)
        self.waiting += len(ids)
        if self.waiting >= _SLAB:
            joined = np.concatenate(self.rest)
            whole = len(joined) // simple8b.BLOCK * simple8b.BLOCK
            self._write(joined[:whole])
            self.rest, self.waiting = [joined[whole:]], len(joined) - whole

    def _write(self, ids: np.ndarray) -> None:
        words, offsets = simple8b.encode(ids)
        self.sink.write(words.tobytes())
        self.offsets.append(offsets + self.words)
        self.words += len(words)
        self.ids += len(ids)

    def close(self, documents: pa.Table) -> None:
        if self.waiting:
            self._write(np.concatenate(self.rest))
        offsets = np.concatenate([*self.offsets, np.zeros(0, np.int64)]).astype("<u8")
        listed = pa.BufferOutputStream()
        with pa.ipc.new_stream(listed, documents.schema) as stream:
            stream.write_table(documents)
        listed = listed.getvalue()
        self.sink.write(offsets.tobytes())
        self.sink.write(listed)
        self.sink.write(struct.pack(_TRAILER, self.words, self.ids, len(offsets), len(listed)))
        self.sink.close()


def read_shard(path: str) -> tuple[pa.Table, Iterator[np.ndarray]]:
    """The documents of a shard file and its ids, decoded some blocks at a time."""
    filesystem, place = to_pyarrow_path(path)
    source = filesystem.open_input_file(place)
    end = source.size() - struct.calcsize(_TRAILER)
    n_words, n_ids, n_blocks, n_listed = struct.unpack(_TRAILER, source.read_at(struct.calcsize(_TRAILER), end))
    documents = pa.ipc.open_stream(source.read_at(n_listed, end - n_listed)).read_all()
    offsets = np.frombuffer(source.read_at(8 * n_blocks, end - n_listed - 8 * n_blocks), "<u8").astype(np.int64)
    offsets = np.append(offsets, n_words)

    def slabs() -> Iterator[np.ndarray]:
        step = _SLAB // simple8b.BLOCK
        for block in range(0, n_blocks, step):
            start, stop = offsets[block], offsets[min(block + step, n_blocks)]
            words = np.frombuffer(source.read_at(int(8 * (stop - start)), int(len(MAGIC) + 8 * start)), "<u8")
            yield simple8b.decode(words, min(_SLAB, n_ids - block * simple8b.BLOCK)).astype("<u4")
        source.close()

    return documents, slabs()


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0,
                 order: list[Column] | None = None) -> DataFrame:
    """Write the ids of every row below ``folder``, sorted by ``order``, else ascending by ``doc_id``.

    ``tokenizer`` names a byte-level tokenizer file on the driver's machine.
    Each document ends with ``end_id``; a null text is empty and has that id
    alone.  By id, rows without one come first, rows with one id in order of
    their texts' hashes.  Returns the shard table ``part, file, n_ids``.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast({"tokenizer": Tokenizer.from_file(tokenizer), "pieces": {}})
    filesystem, place = to_pyarrow_path(folder)
    filesystem.create_dir(place, recursive=True)
    id_field = docs.schema["doc_id"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = PieceEncoder(shared.value["tokenizer"], shared.value["pieces"])
        path = f"{folder}/{uuid.uuid4().hex}.tokens"
        writer, ids, counts = None, [], []
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            writer = writer or ShardWriter(path)
            ids.append(batch.column("doc_id"))
            for text in batch.column("text"):
                n = 1
                for part in encoder.encode(text.as_py() or ""):
                    writer.add(part)
                    n += len(part)
                writer.add(end)
                counts.append(n)
        if writer:
            writer.close(pa.table({"doc_id": pa.chunked_array(ids), "n_tokens": pa.array(counts, pa.int64())}))
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              "file": [path], "n_ids": pa.array([writer.ids], pa.int64())})

    order = order or [F.col(id_field.name).asc_nulls_first(), text_key()]
    ordered = docs.select("doc_id", "text").orderBy(*order)
    shards = ordered.mapInArrow(write, "part int, file string, n_ids bigint")
    return store(shards, work_path(spark, "token-shards"))


def read_tokens(spark: SparkSession, shards: DataFrame, id_type: T.DataType) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the shard files alone.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = shards.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))  # a row for each file
    schema = T.StructType([T.StructField("doc_id", id_type), *T.StructType.fromDDL(
        "start bigint, n_tokens bigint, ids_crc32 bigint")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                documents, slabs = read_shard(path)
                counts = documents.column("n_tokens").to_numpy()
                sums, slab, at = [], np.zeros(0, "<u4"), 0
                for n in counts.tolist():
                    crc = 0
                    while n:
                        if at == len(slab):
                            slab, at = next(slabs), 0
                        part = slab[at:at + n]
                        crc, at, n = zlib.crc32(part, crc), at + len(part), n - len(part)
                    sums.append(crc)
                columns = [documents.column("doc_id").combine_chunks(), pa.array(start + np.cumsum(counts) - counts),
                           pa.array(counts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    tasks = max(1, shards.count())
    return files.select("file", "start").repartition(tasks, "file").mapInArrow(read, schema)
