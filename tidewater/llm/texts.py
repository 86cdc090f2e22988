"""Word patterns and row keys shared by the text operators.

Letters are folded for A-Z only, so results do not depend on a locale or on a
Unicode version.  Spark expressions use the patterns below; Python task code
gets the same words from ``bytes.split`` and ``bytes.translate``, which know
ASCII only.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ..shipping import ship_by_value

ship_by_value(__name__)

# Words between ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# Words of ASCII letters, digits and any character beyond ASCII.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# ASCII white space, for trimming.
SPACE = " \t\n\x0b\f\r"

# For bytes.translate: A-Z folded, all other ASCII outside letters and digits blanked.
PLAIN_TABLE = bytes(
    c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def fold(text: Column) -> Column:
    """``text`` with A-Z in lower case; a null text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def id_key() -> Column:
    """With ``text_key``, tells rows apart: rows equal in both are copies.  Never null, so plain joins work."""
    return F.xxhash64("doc_id").alias("__id_key")


def text_key() -> Column:
    return F.xxhash64("text").alias("__text_key")


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]
