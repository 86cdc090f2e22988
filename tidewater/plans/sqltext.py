"""SQL fragments shared by the DuckDB statements that state the jobs' answers."""

from __future__ import annotations


def sha256_bucket_sql(text_expr: str, size: int) -> str:
    """DuckDB text of: SHA-256 of ``text_expr`` as a 256-bit big-endian integer, modulo size."""
    digest = f"sha256({text_expr})"
    acc = "0"
    for word in range(8):
        acc = f"((({acc}) * 4294967296 + ('0x' || substr({digest}, {8 * word + 1}, 8))::BIGINT) % {size})"
    return acc
