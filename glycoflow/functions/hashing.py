"""Seeded row hashes: pseudo-random orders fixed by seed and row content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(df: DataFrame, salt: str, columns: list[str] | None = None) -> Column:
    """64-bit hash of the salt and the row's values.

    The order it induces does not depend on partitioning or input order.
    Exact repeats hash alike, which is harmless: they are interchangeable.
    """
    cols = columns if columns is not None else df.columns
    return F.xxhash64(F.lit(salt), *[F.col(c) for c in cols])
