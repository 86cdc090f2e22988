r"""Chat formatting: records of many layouts become one marked-up text each.

Data sets keep conversations as lists of messages, as prompt and answer, as
instruction, input and output, or as one row for each turn.  The nested field
paths of a record are hashed to a schema fingerprint, which selects a
declarative mapping to canonical turns (role and text): the most specific one
whose fields the record has, whatever other fields stand beside them.

A turn is written as ``<|role|>text<|end|>``.  Control strings inside a text,
of this template and of others in common use, get a backslash after their first
character, and those that have backslashes there get one more; taking one away
restores the text exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import groupby
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..shipping import ship_by_value

ship_by_value(__name__)


class Mapping(NamedTuple):
    """Where a layout keeps its turns: ``fields`` lists (role, path) or (role path, text path) in a list."""

    fields: tuple[tuple[str, str], ...]
    each: str = ""   # the list whose elements are turns
    order: str = ""  # the field that orders records of one turn each


# Layouts in common use.
LAYOUTS = (
    Mapping((("role", "text"),), each=".", order="turn"),
    Mapping((("role", "content"),), each="messages"),
    Mapping((("from", "value"),), each="conversations"),
    Mapping((("user", "prompt"), ("assistant", "completion"))),
    Mapping((("user", "prompt"), ("assistant", "response"))),
    Mapping((("user", "question"), ("assistant", "answer"))),
    Mapping((("user", "instruction"), ("assistant", "output"))),
    Mapping((("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Mapping((("system", "system"), ("user", "prompt"), ("assistant", "response"))),
)
# Other names of the canonical roles, in layouts that hold a whole conversation.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

_CONTROL = r"(\||/?s>|/?INST\]|<?/?SYS>)"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")  # JSON can hold half a character, UTF-8 cannot
_TURN = re.compile(r"<\|([^|]*)\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _layout_paths(layout: Mapping) -> set[str]:
    if layout.each == ".":
        return {layout.order, *layout.fields[0]}
    if layout.each:
        return {f"{layout.each}[].{name}" for name in layout.fields[0]}
    return {path for _, path in layout.fields}


_KNOWN = {path for layout in LAYOUTS for path in _layout_paths(layout)}


def field_paths(value: Any, prefix: str = "") -> set[str]:
    """Paths of all fields in a parsed record; list elements share the path ``name[]``."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{prefix}.{k}" if prefix else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{prefix}[]")}
    return {prefix}


def fingerprint(paths: set[str]) -> str:
    """Hash of the paths that any layout knows."""
    return hashlib.sha256("\n".join(sorted(paths & _KNOWN)).encode()).hexdigest()[:16]


# The most specific first: lists and rows of turns hold whole conversations, then the layouts with most fields.
_BY_FIELDS = sorted(((_layout_paths(layout), layout) for layout in LAYOUTS), key=lambda x: (not x[1].each, -len(x[0])))
_MAPPINGS: dict[str, Mapping | None] = {}  # by fingerprint, as records come


def find_layout(paths: set[str]) -> Mapping | None:
    """The most specific layout whose paths are all there."""
    key = fingerprint(paths)
    if key not in _MAPPINGS:
        _MAPPINGS[key] = next((layout for own, layout in _BY_FIELDS if own <= paths), None)
    return _MAPPINGS[key]


def canonical_turns(record: dict) -> list[tuple[float | None, str, str]] | None:
    """``order, role, text`` of each turn in a record; None if no layout fits, or its values are of another kind.

    Fields of one role next to each other, such as an instruction and its
    input, are one turn, and empty ones add nothing to it.
    """
    layout = find_layout(field_paths(record))
    if layout is None:
        return None
    if layout.each:
        role, text = layout.fields[0]
        turns = [record] if layout.each == "." else record[layout.each]
        if not isinstance(turns, list) or not all(isinstance(turn, dict) for turn in turns):
            return None
        found = [(turn.get(role), turn.get(text)) for turn in turns]
    else:
        found = [(role, "\n\n".join(str(record[name]) for _, name in fields if record[name] not in (None, "")))
                 for role, fields in groupby(layout.fields, key=lambda field: field[0])]
    try:
        order = None if record.get(layout.order) is None else float(record[layout.order])
    except (TypeError, ValueError):
        return None
    names = {} if layout.each == "." else ROLES
    said = [("" if role is None else str(role), "" if text is None else str(text)) for role, text in found]
    return [(order, *(_LONE_SURROGATE.sub("\ufffd", x) for x in (names.get(role, role), text))) for role, text in said]


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up text, and start and end of what the loss is taken on: the assistant's texts."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"<|{quote(role, safe='')}|>", escape(text)
        parts += [head, body, "<|end|>"]
        at += len(head)
        if role == "assistant":
            mask.append((at, at + len(body)))
        at += len(body) + len("<|end|>")
    return "".join(parts), mask


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a marked-up text: the inverse of ``render``."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_chats(records: DataFrame) -> DataFrame:
    """One marked-up text for each ``conv_id`` of ``conv_id, record`` (JSON text).

    Returns ``conv_id, formatted, loss_mask, n_unread``.  Records with one turn
    each are joined in the order of their turn numbers, null first, then by
    role and text; repeated records stay.  ``n_unread`` counts the records that
    no layout fits or that are no JSON object.  A null text is empty, a null
    role has the name "".  A conversation is one training example, so its turns
    meet in one task.
    """
    turn = T.StructType.fromDDL("at double, place int, role string, text string")
    id_field = records.schema["conv_id"]
    read_schema = T.StructType([id_field, T.StructField("turns", T.ArrayType(turn))])
    out_schema = T.StructType([id_field, *T.StructType.fromDDL(
        "formatted string, loss_mask array<struct<start: int, end: int>>, n_unread bigint")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("record").to_pylist():
                try:
                    record = json.loads(text or "null")
                except ValueError:
                    record = None
                turns = canonical_turns(record) if isinstance(record, dict) else None
                found.append(None if turns is None else [
                    {"at": at, "place": i, "role": role, "text": text}
                    for i, (at, role, text) in enumerate(turns)])
            kind = pa.list_(pa.struct([("at", pa.float64()), ("place", pa.int32()), ("role", pa.string()),
                                       ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(found, kind)], names=["conv_id", "turns"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [render([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            masks = pa.array([[{"start": a, "end": b} for a, b in mask] for _, mask in done],
                             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([text for text, _ in done], pa.string()), masks,
                 batch.column("n_unread")], names=out_schema.names)

    turns = records.select("conv_id", "record").mapInArrow(read, read_schema)
    joined = turns.groupBy("conv_id").agg(
        F.array_sort(F.flatten(F.collect_list("turns"))).alias("turns"),
        F.count_if(F.col("turns").isNull()).alias("n_unread"))
    return joined.select("conv_id", "turns", "n_unread").mapInArrow(write, out_schema)


def read_chats(formatted: DataFrame) -> DataFrame:
    """What the marked-up texts hold, read back from them alone.

    ``n_turns``; ``turns_sha256`` over role, newline, text and newline of each
    turn; ``loss_chars`` and ``loss_sha256`` over the unescaped text under the
    loss mask; ``formatted_chars``.
    """
    schema = T.StructType([formatted.schema["conv_id"], *T.StructType.fromDDL(
        "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")])

    def digest(formatted: str, mask: list[dict]) -> tuple:
        turns = parse(formatted)
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss = "".join(unescape(formatted[m["start"]:m["end"]]) for m in mask)
        return (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                hashlib.sha256(loss.encode()).hexdigest(), len(formatted))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [digest(*x) for x in zip(batch.column("formatted").to_pylist(), batch.column("loss_mask").to_pylist())]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=schema.names)

    return formatted.select("conv_id", "formatted", "loss_mask").mapInArrow(read, schema)


def as_records(table: DataFrame) -> DataFrame:
    """``conv_id, record`` from a table whose other columns are the fields of a record; nulls stay fields."""
    fields = F.struct(*(c for c in table.columns if c != "conv_id"))
    return table.select("conv_id", F.to_json(fields, {"ignoreNullFields": "false"}).alias("record"))
