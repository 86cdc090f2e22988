"""Matrices of the vectors in an Arrow column, shared by the embedding operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ..shipping import ship_by_value

ship_by_value(__name__)


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector: the numbers of its rows, and their vectors as doubles.

    Null and empty vectors, and those with a null or non-finite entry, are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        entries = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        vectors = entries.reshape(-1, length)
        whole = np.isfinite(vectors).all(axis=1)
        yield rows[whole], vectors[whole]


def packed(vectors: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    return pa.array([row.tobytes() for row in vectors], pa.binary())


def unpacked(column: pa.Array, kind: str, length: int) -> np.ndarray:
    """The matrix whose rows ``packed`` has stored."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, length)
