"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint sums up a document's word shingles; documents whose
fingerprints differ in few bits are near copies. Fingerprints are embedded as
bit counts of 32 two-bit segments. The Manhattan distance of two such count
vectors never exceeds the number of differing bits, so pairs are searched as
a range join on a grid over the counts, filtered by that lower bound, and
only then compared bit by bit.

The grid: the segments form ``limit + 2`` groups; ``limit`` differing bits
touch at most that many groups, so two groups have equal counts in every
linked pair. A cell is a pair of groups with their counts, and each
fingerprint lies in one cell per pair of groups.

Equal fingerprints are joined first, so a group of copies of any size is one
point. Links are kept between distinct fingerprints only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycoflow.llm.graph import connected_components
from glycoflow.session import ship_package

SEED = 42
LOW_BITS = 0x5555555555555555
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """Signed 64-bit SimHash of the space-joined word shingles of an UTF-8 text, case folded for A-Z."""
    words = text.lower().split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    k = min(shingle, len(words))
    starts, ends = (ends - lengths)[: len(words) - k + 1].tolist(), ends[k - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text column as a long; a null text or one without words gives zero."""
    @F.arrow_udf("long")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array([simhash((t.as_py() or "").encode(), shingle) for t in column], pa.int64())
    return compute(text)


def _segment_counts(bits: Column) -> Column:
    """Bit counts 0 to 2 of all 32 segments, each written as 00, 01 or 11.

    In this form the Manhattan distance of two count vectors is the number of
    differing bits.
    """
    low, high = bits.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _cell_masks(limit: int) -> list[int]:
    """Bits of every pair out of ``limit + 2`` groups of segments."""
    groups = [sum(3 << 2 * int(s) for s in part) for part in np.array_split(np.arange(32), limit + 2)]
    return [a | b for a, b in combinations(groups, 2)]


def linked_pairs(points: DataFrame, limit: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct values of ``bits`` that differ in at most ``limit`` bits."""
    masks = _cell_masks(limit)
    counts = points.select("bits", _segment_counts(F.col("bits")).alias("counts"))
    cells = counts.select("bits", "counts", F.posexplode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("grid", "mask"))
    cells = cells.select("bits", "counts", "grid", F.col("counts").bitwiseAND(F.col("mask")).alias("cell"))
    x, y = cells.alias("x"), cells.alias("y")
    differ = lambda c: F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))
    # A pair shares several cells; the first of them reports it.
    first = F.lit(None)
    for i, m in reversed(list(enumerate(masks))):
        first = F.when(differ("counts").bitwiseAND(F.lit(_signed(m))) == 0, i).otherwise(first)
    near = ((F.col("x.bits") < F.col("y.bits")) & (F.bit_count(differ("counts")) <= limit)
            & (F.bit_count(differ("bits")) <= limit) & (F.col("x.grid") == first))
    same = (F.col("x.cell") == F.col("y.cell")) & (F.col("x.grid") == F.col("y.grid"))
    return x.join(y, same & near).select(F.col("x.bits").alias("a"), F.col("y.bits").alias("b"))


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text: str = "text",
                          shingle: int = 4, limit: int = 4) -> DataFrame:
    """Group of near copies of every row: ``id_col``, ``bits`` (the fingerprint) and ``component_id``.

    Rows belong together if a chain of fingerprints, each at most ``limit``
    bits from the next, connects them; ``component_id`` is the smallest id of
    the group. Null texts and texts without words have fingerprint zero and
    are linked like any other. Rows with a null id get the group of their
    fingerprint, null if no row of it has an id. Other columns are not used.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.col(id_col).alias("id"), fingerprint(F.col(text), shingle).alias("bits")).checkpoint()
    points = rows.groupBy("bits").agg(F.min("id").alias("first_id")).checkpoint()
    links = connected_components(linked_pairs(points, limit))
    groups = links.join(points, links.node == points.bits).select("bits", "component", "first_id")
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = groups.join(smallest, "component").select("bits", "component_id")
    members = (points.join(linked, "bits", "left")
               .select("bits", F.coalesce("component_id", "first_id").alias("component_id")))
    return rows.join(members, "bits").select(F.col("id").alias(id_col), "bits", "component_id")
