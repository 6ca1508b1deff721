"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A sketch holds every hash of a word shingle that lies below
``2**64 * fraction``, or the smallest hash if none does, so that every text
with words has one. Since the threshold doesn't depend on the document, a
long text has a long sketch, the sketch of a union is the union of the
sketches, and the share of one sketch found in another estimates how much of
that document the other contains, however unequal their lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycoflow.llm import ragged
from glycoflow.session import ship_package

FRACTION = 0.25
SHINGLE = 5
SPACES = np.array([0x20, 9, 10, 11, 12, 13], np.uint8)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Texts are hashed together up to this size; a longer one is hashed on its own.
BYTES_AT_ONCE = 2 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _threshold(fraction: float) -> int:
    return min(int(fraction * 2 ** 64), 2 ** 64 - 1)


def sketch_texts(column: pa.Array, fraction: float = FRACTION, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text that lie below the threshold, or its smallest, and their offsets.

    Words are split at ASCII white space. A text of fewer words than a
    shingle counts as one shingle; one without words has no hashes.
    """
    flat, offsets = ragged.text_bytes(column)
    codes, words, at = ragged.words(flat, offsets, np.isin(flat, SPACES))
    if not len(codes):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    hashes = pd.util.hash_array(np.array(words.to_pylist(), object), categorize=False)[codes]
    counts = np.diff(at)
    owner = np.repeat(np.arange(len(counts)), counts)
    value = np.zeros(len(hashes), np.uint64)
    for k in range(shingle):
        ahead, n = np.zeros(len(hashes), np.uint64), max(len(hashes) - k, 0)
        ahead[:n] = np.where(owner[k:] == owner[:n], hashes[k:], np.uint64(0))
        value = value * MULTIPLIER + ahead
    value = _mixed(value)
    place = np.arange(len(hashes)) - at[owner]
    whole = place <= np.maximum(counts[owner] - shingle, 0)
    least = np.zeros(len(counts), np.uint64)
    least[counts > 0] = np.minimum.reduceat(np.where(whole, value, np.uint64(2 ** 64 - 1)), at[:-1][counts > 0])
    kept = whole & ((value < np.uint64(_threshold(fraction))) | (value == least[owner]))
    owner, value = owner[kept], value[kept]
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    first = np.append(True, (owner[1:] != owner[:-1]) | (value[1:] != value[:-1]))[: len(owner)]
    return value[first], np.concatenate(([0], np.cumsum(np.bincount(owner[first], minlength=len(counts)))))


def sketch(text: Column, fraction: float = FRACTION, shingle: int = SHINGLE) -> Column:
    """Sketch of a text column: an ascending array of longs, empty for null and empty texts."""
    @F.arrow_udf("array<long>")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield sketch_array(column, fraction, shingle)
    return compute(text)


def sketch_array(column: pa.Array, fraction: float = FRACTION, shingle: int = SHINGLE) -> pa.Array:
    """Sketches of an Arrow column of texts, as lists of signed longs."""
    found = []
    for part in ragged.slices(column, BYTES_AT_ONCE):
        values, offsets = sketch_texts(part, fraction, shingle)
        found.append(ragged.list_array(values.view(np.int64), offsets, pa.int64()))
    return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int64()))


def merged(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Sketch of two texts taken together."""
    # Longs with their sign bit turned are in the order of the unsigned hashes.
    turned = lambda v: v.bitwiseXOR(F.lit(-(1 << 63)))
    both = F.array_sort(F.transform(F.array_union(a, b), turned))
    least = F.array_min(both)
    kept = F.filter(both, lambda v: (v < _threshold(fraction) - (1 << 63)) | (v == least))
    return F.transform(kept, turned)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of document ``a`` that ``b`` contains; null for an empty sketch."""
    return F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a))


def likeness(a: Column, b: Column) -> Column:
    """The larger of both containments, 0 to 1; two texts without words give 1, only one of them gives 0."""
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.greatest(containment(a, b), containment(b, a)), F.lit(0.0)))


def as_text(values: Column) -> Column:
    """A sketch as a string of 16 hex digits per hash."""
    return F.array_join(F.transform(values, lambda v: F.lpad(F.lower(F.hex(v)), 16, "0")), "")


def with_following(df: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text with the one that follows it: ``id``, ``text`` and ``following`` (see ``map_following``)."""
    return map_following(df, lambda pairs: pairs, "text string, following string", id_col, text)


def map_following(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], columns: str,
                  id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Apply ``function`` to each text and the one that follows it in ascending order of ``id_col``.

    The function gets Arrow batches of ``id``, ``text`` and ``following`` and
    returns batches of ``id`` and the given ``columns``. The last text is
    followed by the first. A null text is an empty one, a null id comes first,
    equal ids are ordered by their text. A table of one row is followed by
    itself.

    Rows are placed by ranges of ids, and the first text of every range also
    goes to the end of the range before it, so texts are shuffled once.
    """
    spark = df.sparkSession
    ship_package(spark)
    low = -(1 << 63)
    rows = df.select(F.coalesce(F.col(id_col), F.lit(low)).alias("key"), F.col(id_col).alias("id"),
                     F.coalesce(F.col(text), F.lit("")).alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("key", [i / n for i in range(1, n)] or [0.5], 10 * n)).first()[0]
    cuts = cuts or []
    part = _range_number(F.col("key"), sorted(set(cuts)))
    firsts = sorted(tuple(r) for r in rows.groupBy(part.alias("part")).agg(F.min("key")).collect())
    before = {key: firsts[i - 1][0] for i, (_, key) in enumerate(firsts)}

    own = F.struct(part.alias("part"), F.lit(0).alias("after"))
    extra = _look_up(F.col("key"), before)
    copies = F.when(extra.isNotNull(), F.array(own, F.struct(extra.alias("part"), F.lit(1).alias("after")))).otherwise(F.array(own))
    placed = (rows.select("*", F.inline(copies)).repartitionById(n, "part")
              .sortWithinPartitions("part", "after", "key", F.xxhash64("text"), "text"))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for rows in _runs(batch):
                # The last row of a run waits for the first one of the next.
                if held is not None:
                    rows = pa.Table.from_batches([held, rows]).combine_chunks().to_batches()[0]
                held = pa.Table.from_batches([rows.slice(len(rows) - 1)]).take([0]).to_batches()[0]
                part, after = rows["part"].to_numpy(), rows["after"].to_numpy()
                keep = pa.array(np.flatnonzero((after[:-1] == 0) & (part[1:] == part[:-1])))
                if len(keep):
                    yield function(pa.record_batch({"id": rows["id"].take(keep), "text": rows["text"].take(keep),
                                                    "following": rows["text"].take(pc.add(keep, 1))}))

    return (placed.select("part", "after", "id", "text")
            .mapInArrow(pair, f"id {df.schema[id_col].dataType.simpleString()}, {columns}"))


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with a bounded size of text."""
    at = 0
    for part in ragged.slices(batch["text"], BYTES_AT_ONCE):
        yield batch.slice(at, len(part))
        at += len(part)


def _range_number(key: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are at most ``key``, by halving."""
    def halve(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < cuts[middle], halve(low, middle)).otherwise(halve(middle + 1, high))
    return halve(0, len(cuts))


def _look_up(key: Column, values: dict[int, int]) -> Column:
    pairs = [F.lit(x) for item in values.items() for x in item]
    return F.try_element_at(F.create_map(*pairs), key) if pairs else F.lit(None).cast("int")
