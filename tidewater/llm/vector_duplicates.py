"""Near-duplicate embeddings: spherical k-means cells, compared block by block.

Equal vectors are reduced to one first.  Cell centres come from a sample of
about ``SAMPLE`` vectors, and every vector gets a home in the cell with the most
similar centre.  It also visits those cells of lower number that may be home to
a near duplicate, so a pair that a border divides meets exactly once.

A crowded cell is cut into blocks, and each pair of blocks is a task of its
own.  A task returns one row for each linked vector: its number of links and
the vector that stands for its group there, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.blocks import block_slices, pair_blocks
from ..operators.common import store
from ..operators.neighbours import sample_about
from ..session import work_path
from ..shipping import ship_by_value
from .components import connected_components
from .vectors import matrices, unpacked

ship_by_value(__name__)

SAMPLE = 16_384
MAX_CELLS = 1024
BLOCK = 2048

# A neighbour at the least cosine lies beyond a border further off than this many
# standard deviations only once in 30,000 times, if it lies in a random direction.
_REACH = 4
_SLICE = 1024
_ROUNDS = 10


def _units(vectors: DataFrame, id_col: str, column: str, group: str) -> DataFrame:
    """``id, label, unit`` of every row: the packed unit vector, null for rows that link with nothing."""
    schema = T.StructType([T.StructField("id", vectors.schema[id_col].dataType),
                           T.StructField("label", vectors.schema[group].dataType), T.StructField("unit", T.BinaryType())])

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units: list[bytes | None] = [None] * len(batch)
            for rows, entries in matrices(batch.column(2)):
                largest = np.abs(entries).max(axis=1, keepdims=True)
                entries = np.divide(entries, largest, out=np.zeros_like(entries), where=largest > 0)
                norms = np.linalg.norm(entries, axis=1)
                for row, entry, norm in zip(rows.tolist(), entries, norms.tolist()):
                    if norm:
                        units[row] = (entry / norm + 0.0).tobytes()  # no negative zeros
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(units, pa.binary())],
                                             names=schema.names)

    rows = vectors.select(F.col(id_col), F.col(group), F.col(column)).mapInArrow(scale, schema)
    return rows.withColumn("unit", F.when(F.col("label").isNotNull(), F.col("unit")))


def spherical_means(units: np.ndarray, cells: int, seed: int = 0) -> np.ndarray:
    """Up to ``cells`` unit vectors, each the direction of the sum of the vectors most similar to it."""
    centres = units[np.random.default_rng(seed).permutation(len(units))[:cells]]
    for _ in range(_ROUNDS):
        sums = np.zeros_like(centres)
        np.add.at(sums, (units @ centres.T).argmax(axis=1), units)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def _centres(classes: DataFrame) -> dict[int, np.ndarray]:
    """Cell centres by length of vector, from a sample by hash.  Lengths outside the sample have one cell."""
    cells = min(MAX_CELLS, math.ceil(math.sqrt(classes.count()) / 4))
    by_length: dict[int, list[bytes]] = {}
    for row in sample_about(classes, SAMPLE, "unit").select("unit").collect():
        by_length.setdefault(len(row[0]) // 8, []).append(bytes(row[0]))
    return {length: spherical_means(np.frombuffer(b"".join(sorted(units))).reshape(-1, length), cells)
            for length, units in by_length.items()}


def _seated(classes: DataFrame, centres: dict[int, np.ndarray], min_cosine: float) -> DataFrame:
    """``classes`` with ``cells``: the home cell, then the cells to visit."""
    chord = math.sqrt(max(0.0, 2 - 2 * min_cosine))
    schema = T.StructType([*classes.schema, T.StructField("cells", T.ArrayType(T.IntegerType()))])
    at = classes.columns.index("unit")

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = {n: np.sqrt(np.maximum(0, 2 - 2 * c @ c.T)) * chord * min(1, _REACH / math.sqrt(n))
                 for n, c in centres.items()}
        for batch in batches:
            cells = []
            for unit in batch.column(at).to_pylist():
                length = len(unit) // 8
                if length not in centres:
                    cells.append([0])
                    continue
                near = centres[length] @ np.frombuffer(unit)
                home = int(near.argmax())
                cells.append([home, *np.flatnonzero(near[:home] >= near[home] - apart[length][home, :home]).tolist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], names=schema.names)

    return classes.mapInArrow(seat, schema)


def _join_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the groups of each linked pair together: every node ends with the smallest one as its root."""
    while True:
        a, b = roots[a], roots[b]
        open_ = a != b
        if not open_.any():
            return
        a, b = a[open_], b[open_]
        roots[np.maximum(a, b)] = np.minimum(a, b)
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _compare(min_cosine: float):
    """Links among the rows of two blocks: of home vectors with each other, or with visitors."""
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        first, second, block, visitor = (rows[c].to_numpy() for c in ("first", "second", "block", "visitor"))
        node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        units = unpacked(rows["unit"], "<f8", len(rows["unit"][0].as_py()) // 8)
        links, roots = np.zeros(len(node), np.int64), np.arange(len(node))
        for a, b, same in block_slices(first[0], second[0], block, visitor, _SLICE):
            near = units[a] @ units[b].T >= min_cosine
            if same:
                near = np.triu(near, 1)
            x, y = np.nonzero(near)
            np.add.at(links, a[x], copies[b[y]])
            np.add.at(links, b[y], copies[a[x]])
            _join_groups(roots, a[x], b[y])
        linked = np.flatnonzero(links)
        return pa.table({"node": node[linked], "links": links[linked], "hub": node[roots[linked]]})
    return compare


def _links(classes: DataFrame, min_cosine: float) -> DataFrame:
    """``node, links, hub`` from every pair of blocks that share a cell and a label."""
    spark = classes.sparkSession
    cell = ["label", "length", "cell"]
    seated = store(_seated(classes, _centres(classes), min_cosine), work_path(spark, "vector-cells"))
    seats = seated.select("label", F.octet_length("unit").alias("length"), F.posexplode("cells").alias("place", "cell"),
                          "node", "copies", "unit").withColumn("visitor", F.col("place") > 0).drop("place")
    return pair_blocks(seats, cell, F.xxhash64("node"), BLOCK).groupBy(*cell, "first", "second").applyInArrow(
        _compare(min_cosine), "node bigint, links bigint, hub bigint")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93, id_col: str = "vec_id",
                           column: str = "embedding", group: str = "label") -> DataFrame:
    """Links and group of every row: its id, ``n_links``, ``component_id`` and ``kept``.

    Two rows link if their ``group`` values are equal and their vectors, of the
    same length, have at least this cosine.  ``component_id`` is the smallest id
    that links reach, and ``kept`` marks the row that has it (each of them, if
    an id is repeated).  A row whose group is null, or whose vector is null,
    empty, zero or not finite, stays alone.  Rows without id link like others;
    a group of such rows alone has a null ``component_id``.
    """
    spark = vectors.sparkSession
    rows = store(_units(vectors, id_col, column, group), work_path(spark, "unit-vectors"))
    classes = rows.where("unit IS NOT NULL").groupBy("label", "unit").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
    classes = store(classes.withColumn("node", F.monotonically_increasing_id()), work_path(spark, "distinct-vectors"))
    found = store(_links(classes.drop("first_id"), min_cosine), work_path(spark, "vector-links"))
    roots = connected_components(found.select("node", "hub")).withColumnRenamed("node", "member")
    links = found.groupBy(F.col("node").alias("linked")).agg(F.sum("links").alias("links"))
    placed = classes.join(links, classes.node == links.linked, "left").join(
        roots, classes.node == roots.member, "left").select(
        "label", "unit", "first_id", F.coalesce("root", "node").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    placed = store(placed, work_path(spark, "placed-vectors"))
    firsts = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(firsts, "root").select("label", "unit", "n_links", "component_id", F.lit(True).alias("linkable"))
    component = F.when(F.col("linkable"), F.col("component_id")).otherwise(F.col("id"))
    return rows.join(placed, ["label", "unit"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))
