"""Stable hashes built from SHA-256, evaluated on the JVM.

All sketches and buckets hash the *decimal text* of a value, so integer keys
hash the same in every engine and on any partitioning.  ``sha2`` yields 64 hex
digits; 15 of them (60 bits) always fit a signed 64-bit integer, so slices of
15 digits are the unit of every derived hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_HEX = 15
SLICES_PER_DIGEST = 4
SLICE_SPAN = 1 << (4 * SLICE_HEX)  # 2**60


def as_text(col: Column | str) -> Column:
    """Decimal text of a value (the hashed form of ids)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def hex_slice(hex_col: Column, start: int, length: int) -> Column:
    """Unsigned integer value of ``length`` hex digits from position ``start`` (0-based)."""
    return F.conv(F.substring(hex_col, start + 1, length), 16, 10).cast("bigint")


def sha256_bucket(col: Column | str, size: int) -> Column:
    """Full 256-bit SHA-256 of the value's UTF-8 text, read big-endian, modulo ``size``.

    The digest is folded 32 bits at a time, ``acc = (acc * 2**32 + word) % size``,
    which stays exact in 64-bit arithmetic while ``size < 2**31``.
    """
    if not 0 < size < 2 ** 31:
        raise ValueError("size must be in 1 .. 2**31 - 1")
    digest = F.sha2(as_text(col), 256)
    acc = F.lit(0).cast("bigint")
    for word in range(8):
        acc = F.pmod(acc * F.lit(1 << 32) + hex_slice(digest, 8 * word, 8), F.lit(size))
    return acc.cast("int")


def hash32(col: Column | str) -> Column:
    """First 32 bits (big-endian) of SHA-256 of the value's text, as a non-negative long."""
    return hex_slice(F.sha2(as_text(col), 256), 0, 8)


def hash60(col: Column | str, salt: str | int | None = None) -> Column:
    """First 60 bits of SHA-256 of ``salt:text`` (or of the text alone)."""
    text = as_text(col)
    if salt is not None:
        text = F.concat(F.lit(f"{salt}:"), text)
    return hex_slice(F.sha2(text, 256), 0, SLICE_HEX)


def hash_slices(col: Column | str, count: int) -> Column:
    """``count`` independent 60-bit hashes of one value, as an array.

    Digest ``j`` is SHA-256 of ``"j:" + text``; each digest gives four
    non-overlapping 15-digit slices, so ``count`` hashes cost
    ``ceil(count / 4)`` digests.
    """
    text = as_text(col)
    digests = [F.sha2(F.concat(F.lit(f"{j}:"), text), 256)
               for j in range((count + SLICES_PER_DIGEST - 1) // SLICES_PER_DIGEST)]
    parts = [hex_slice(digests[i // SLICES_PER_DIGEST], SLICE_HEX * (i % SLICES_PER_DIGEST), SLICE_HEX)
             for i in range(count)]
    return F.array(*parts)


def unit_interval(h60: Column) -> Column:
    """Map a 60-bit hash to (0, 1]."""
    return (h60 + F.lit(1)).cast("double") / F.lit(float(SLICE_SPAN))
