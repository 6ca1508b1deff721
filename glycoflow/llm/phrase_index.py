"""A positional inverted index over training text, and phrase search in it.

The index is a table of blocks. A block covers the words of some documents:
its terms, and for each term the ascending positions where it occurs. A test
phrase is found by taking the positions of its rarest term in the block and
intersecting them, shifted by the distance between the terms, with the lists
of the other terms, rarest first; few positions survive the first step.

Positions skip one number between documents, so no phrase runs across them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycoflow.llm import ragged
from glycoflow.session import new_run_dir, ship_package

WINDOW = 13
# Text in a block. With larger blocks, whose cells take a megabyte and more, the memory of a task grows by half.
BLOCK_BYTES = 512 << 10
# Test sets up to this size are sent to all tasks at once; larger ones take several passes.
QUERY_BYTES = 32 << 20
# A task compares so many windows at once, and so many places where they may begin.
WINDOWS_AT_ONCE = 1 << 16
PLACES_AT_ONCE = 1 << 20
# A row of the index is a whole block. So row groups are small and checked after every row,
# or a task would write and read hundreds of megabytes at once. Its cells are hardly ever alike, so dictionaries would only take more memory.
INDEX_LAYOUT = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1, "parquet.enable.dictionary": "false"}

# Words consist of digits, letters and all characters beyond ASCII; A-Z count as a-z.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[0x41:0x5B] += 0x20
FOLDED[[b for b in range(128) if not chr(b).isalnum()]] = ragged.SPACE


def _words(column: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    flat, offsets = ragged.text_bytes(column)
    flat = FOLDED[flat]
    return ragged.words(flat, offsets, flat == ragged.SPACE)


def _packed(numbers: np.ndarray) -> pa.Array:
    """One cell of 32-bit numbers; as an array column, a block's postings take many times the memory to read."""
    return pa.array([numbers.astype("<i4").tobytes()], pa.binary())


def build_index(df: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Index all rows and store the postings in the shared work folder.

    Every row is a document of its own, also if its id is null or repeated; a
    null text has no words.
    """
    spark = df.sparkSession
    ship_package(spark)
    id_type = df.schema[id_col].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for column in ragged.slices(batch.column(1), BLOCK_BYTES):
                codes, terms, firsts = _words(column)
                counts = np.diff(firsts)
                place = np.arange(len(codes)) + np.repeat(np.arange(len(counts)), counts)
                order = np.argsort(codes, kind="stable")
                sizes = np.bincount(codes, minlength=len(terms))
                letters, stops = ragged.parts(terms)
                yield pa.record_batch({
                    "block": pa.array([block], pa.int64()),
                    "ids": pa.ListArray.from_arrays([0, len(column)], batch.column(0).slice(at, len(column))),
                    "n_words": pa.array([counts.astype(np.int32)], pa.list_(pa.int32())),
                    "starts": _packed(firsts[:-1] + np.arange(len(counts))),
                    "terms": pa.array([letters.tobytes()], pa.binary()), "term_stops": _packed(stops),
                    "term_sizes": _packed(sizes), "positions": _packed(place[order])})
                at += len(column)
                block += 1

    schema = (f"block long, ids array<{id_type}>, n_words array<int>, starts binary, terms binary, term_stops binary, "
              "term_sizes binary, positions binary")
    path = new_run_dir(spark, "phrase_index")
    df.select(id_col, text).mapInArrow(index, schema).write.options(**INDEX_LAYOUT).parquet(path)
    return spark.read.parquet(path)


class Phrases:
    """Windows of ``window`` consecutive words of the test items; a shorter item is one window."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self.codes, self.terms, firsts = _words(items.column(1).combine_chunks())
        sizes = np.minimum(np.diff(firsts), window)
        each = np.where(sizes > 0, np.diff(firsts) - sizes + 1, 0)
        self.window = window
        self.item = np.repeat(np.arange(len(items)), each)
        self.start = np.arange(len(self.item)) - np.repeat(np.cumsum(each) - each, each) + firsts[self.item]
        self.size = sizes[self.item]

    def find(self, terms: pa.Array, term_sizes: np.ndarray, positions: np.ndarray,
             slop: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, first and last position of every match in one block.

        With ``slop`` 0 the words follow each other exactly. Otherwise they
        occur in order with at most ``slop`` other words in between, taking
        from each place of the rarest word the nearest others.
        """
        # Term rows are multiplied by positions below, which takes 64 bits.
        rows = pc.index_in(self.terms, terms).fill_null(-1).to_numpy().astype(np.int64)
        width, starts = int(positions.max(initial=0)) + 2, np.append(0, np.cumsum(term_sizes, dtype=np.int64))
        # Postings of all terms as one ascending array: term row times width plus position.
        postings = np.repeat(np.arange(len(term_sizes)), term_sizes) * width + positions
        found = [(np.empty(0, np.int64),) * 3]
        for at in range(0, len(self.item), WINDOWS_AT_ONCE):
            chosen = np.arange(at, min(at + WINDOWS_AT_ONCE, len(self.item)))
            inside = np.arange(self.window) < self.size[chosen, None]
            words = np.minimum(self.start[chosen, None] + np.arange(self.window), len(self.codes) - 1)
            row = np.where(inside, rows[self.codes[words]], -2)
            able = (row != -1).all(1)
            chosen, row = chosen[able], row[able]
            sizes = np.where(row >= 0, term_sizes[row], np.iinfo(np.int32).max)
            order = np.argsort(sizes, axis=1, kind="stable")
            places = np.cumsum(sizes.min(1), dtype=np.int64) // PLACES_AT_ONCE
            for part in np.split(np.arange(len(chosen)), np.flatnonzero(np.diff(places)) + 1):
                if len(part):
                    found.append(self._matches(chosen[part], row[part], order[part], positions, starts, postings, width, slop))
        return tuple(map(np.concatenate, zip(*found)))

    def _matches(self, able, row, order, positions, starts, postings, width, slop):
        rarest = order[:, 0]
        hits, at = ragged.gather(positions, starts, row[np.arange(len(able)), rarest])
        which = np.repeat(np.arange(len(able)), np.diff(at))
        hits = hits.astype(np.int64)
        if slop:
            return self._near(able, row, rarest, postings, width, hits, which, slop)
        first = hits - rarest[which]
        for k in range(1, row.shape[1]):
            offset = order[which, k]
            want = row[which, offset]
            key = want * width + first + offset
            found = postings[np.minimum(np.searchsorted(postings, key), len(postings) - 1)] == key
            keep = (first >= 0) & (found | (want < 0))
            first, which = first[keep], which[keep]
        return able[which], first, first + self.size[able[which]] - 1

    def _near(self, able, row, rarest, postings, width, hits, which, slop):
        ends = []
        for step in (-1, 1):
            now, offset = hits.copy(), rarest[which] + step
            alive = np.ones(len(hits), bool)
            for _ in range(row.shape[1]):
                inside = (offset >= 0) & (offset < self.size[able[which]])
                want = row[which, np.clip(offset, 0, row.shape[1] - 1)]
                key = want * width + now
                at = np.searchsorted(postings, key, "right" if step > 0 else "left") - (step < 0)
                got = postings[np.clip(at, 0, len(postings) - 1)]
                good = (at >= 0) & (at < len(postings)) & (got // width == want)
                alive &= good | ~inside
                now = np.where(inside & good, got % width, now)
                offset = offset + step
            ends.append((now, alive))
        (first, a), (last, b) = ends
        keep = a & b & (last - first + 1 <= self.size[able[which]] + slop)
        return able[which][keep], first[keep], last[keep]


def find_phrases(index: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text",
                 window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Places where windows of the test ``items`` occur in the indexed documents.

    One row per document, item and unbroken run of matching windows:
    ``block``, ``row`` (the document's place in its block), ``item``, and
    ``first`` and ``last``, the word positions covered. Items without words
    match nothing. ``slop`` above 0 also finds windows with that many extra
    words in between.
    """
    spark = index.sparkSession
    ship_package(spark)
    wanted = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    total = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // QUERY_BYTES) or 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(shared.value, window)
        names = shared.value.column(0).combine_chunks()
        for batch in batches:
            for k in range(len(batch)):
                block, letters = batch["block"][k], np.frombuffer(batch["terms"][k].as_buffer(), np.uint8)
                starts, stops, sizes, positions = (np.frombuffer(batch[c][k].as_buffer(), "<i4")
                                                   for c in ("starts", "term_stops", "term_sizes", "positions"))
                which, first, last = phrases.find(ragged.binary_array(letters, stops), sizes, positions, slop)
                row, item = np.searchsorted(starts, first, "right") - 1, phrases.item[which]
                order = np.lexsort((first, item, row))
                row, item, first, last = row[order], item[order], first[order], last[order]
                fresh = np.append(True, (row[1:] != row[:-1]) | (item[1:] != item[:-1])
                                  | (first[1:] > last[:-1] + 1))[: len(row)]
                run = np.flatnonzero(fresh)
                yield pa.record_batch({"block": pa.array(np.full(len(run), block.as_py()), pa.int64()), "row": pa.array(row[run], pa.int32()),
                                       "item": names.take(pa.array(item[run])), "first": pa.array(first[run], pa.int32()),
                                       "last": pa.array(np.maximum.reduceat(last, run) if len(run) else last, pa.int32())})

    found = None
    for k in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k) if passes > 1 else wanted
        shared = spark.sparkContext.broadcast(part.toArrow().cast(pa.schema([("item", pa.string()), ("text", pa.string())])))
        hits = (index.select("block", "starts", "terms", "term_stops", "term_sizes", "positions")
                .mapInArrow(search, "block long, row int, item string, first int, last int"))
        hits = hits.checkpoint() if passes > 1 else hits
        found = hits if found is None else found.union(hits)
    return found


def contamination(df: DataFrame, items: DataFrame, id_col: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Per document: words, words covered by test windows, and the items these come from.

    Columns: ``id_col``, ``n_words``, ``n_hit``, ``items`` (sorted item ids as
    strings) and ``contaminated``, true if at least a twentieth of the words
    are covered.
    """
    index = build_index(df, id_col)
    docs = index.select("block", F.posexplode(F.arrays_zip("ids", "n_words")).alias("row", "doc"))
    spans = F.sort_array(F.collect_list(F.struct("first", "last")))
    start = F.struct(F.lit(0).alias("covered"), F.lit(-1).alias("reach"))
    joined = F.aggregate(spans, start, lambda a, s: F.struct(
        (a.covered + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"] - 1, a.reach))).alias("covered"),
        F.greatest(a.reach, s["last"]).alias("reach")))
    hits = (find_phrases(index, items, window=window).groupBy("block", "row")
            .agg(joined["covered"].alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items")))
    out = docs.join(hits, ["block", "row"], "left").select(
        F.col("doc.ids").alias(id_col), F.col("doc.n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
