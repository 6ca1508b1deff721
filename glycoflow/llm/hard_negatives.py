"""Hard negatives for contrastive training: close vectors of another label.

For each anchor the closest vectors of its own label are its positives. A
positive's hard negatives are the closest vectors of other labels that score
no higher than it and not much lower. Scores are inner products of vectors
rounded down to whole numbers, so they are exact and the same everywhere.

Most vectors need no scoring. Every vector is stored with its angles to a few
reference directions, the mean directions of groups of labels. By the triangle
inequality for angles, two vectors are at least as far apart as their angles
to a reference differ and at most as far as these add up. The cosines of these
bounds times both lengths, widened by the rounding error, bound the score.
Vectors lie sorted by label and angle and are bounded in small cells; only
cells whose score interval meets the wanted window are scored.

Anchors are taken in blocks of bounded size. Each block is sent to all tasks,
which keep a few best candidates for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glycoflow.session import new_run_dir, ship_package

REFERENCES = 16
KEEP = 5                     # positives of an anchor, and negatives of a positive
LOWEST_PERCENT = 80          # a negative scores at least this much of its positive's score
SCALE = 256
CELL = 64                    # neighbouring vectors that are bounded together
BLOCK_BYTES = 64 << 20       # about the size of a block of anchors
ANCHORS_AT_ONCE = 2048
EXACT = float(1 << 53)       # doubles hold whole numbers exactly up to here
LEAST, MOST = -(1 << 63), (1 << 63) - 1


@dataclass
class Vectors:
    """Vectors of whole numbers with ids, labels, lengths and angles to the references."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    angles: np.ndarray


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones end in zeros."""
    found = np.zeros((len(column), width))
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    found[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return found


def read_vectors(rows: pa.RecordBatch, width: int) -> Vectors:
    values = _matrix(rows["vector"], width)
    return Vectors(rows["id"].to_numpy(), rows["label"].to_numpy(), values, np.linalg.norm(values, axis=1),
                   _matrix(rows["angles"], REFERENCES))


def angles_to(values: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles between vectors and unit directions; a zero vector is at a right angle to all."""
    norms = np.linalg.norm(values, axis=1, keepdims=True)
    return np.arccos(np.clip(values @ references.T / np.where(norms > 0, norms, 1), -1, 1))


def score_bounds(anchors: Vectors, low: np.ndarray, high: np.ndarray, shortest: np.ndarray,
                 longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with any vector of each cell.

    A cell is given by the range of its angles to each reference and of its lengths.
    """
    nearest = np.zeros((len(anchors.ids), len(low)))
    farthest = np.full_like(nearest, np.pi)
    for own, a, b in zip(anchors.angles.T[:, :, None], low.T, high.T):
        np.maximum(nearest, np.maximum(a - own, own - b), out=nearest)
        np.minimum(farthest, np.minimum(own + b, 2 * np.pi - own - a), out=farthest)
    top, bottom, own = np.cos(nearest), np.cos(farthest), anchors.norms[:, None]
    # Angles carry errors of some 1e-8, which a cosine passes on at most in full.
    slack = 1e-6 * own * longest + 1
    return (own * np.where(bottom < 0, longest, shortest) * bottom - slack,
            own * np.where(top > 0, longest, shortest) * top + slack)


def inner_products(a: np.ndarray, b: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products of whole numbers; where doubles aren't exact, in long arithmetic cut to the range of a long."""
    if exact:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, LEAST, MOST).astype(np.int64)


class Best:
    """The best few candidates of each query: higher scores first, ties by smaller id, each id once."""

    def __init__(self, queries: int, keep: int) -> None:
        self.keep, self.least, self.size = keep, np.full(queries, LEAST), 0
        self.found = [np.empty((3, 0), np.int64)]

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.found.append(np.stack((query, ids, scores)))
        self.size += len(query)
        if self.size > 2 * self.keep * len(self.least) + 100_000:
            self.prune()

    def prune(self) -> np.ndarray:
        """Drop all but the best, and raise the score that a candidate must reach."""
        query, ids, scores = found = np.concatenate(self.found, 1)
        found = found[:, np.lexsort((~scores, ids, query))]
        found = found[:, np.append(True, (np.diff(found[:2]) != 0).any(0))[: found.shape[1]]]
        query, ids, scores = found = found[:, np.lexsort((found[1], ~found[2], found[0]))]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[place == self.keep - 1]] = scores[place == self.keep - 1]
        self.found = [found[:, place < self.keep]]
        self.size = self.found[0].shape[1]
        return self.found[0]


def search(parts: Iterator[Vectors], anchors: Vectors, low: np.ndarray, high: np.ndarray, same_label: bool,
           keep: int = KEEP) -> np.ndarray:
    """Best vectors for each anchor and each of its score windows: (anchor * windows + window, id, score).

    ``low`` and ``high`` hold the windows, one row per anchor. Candidates have
    the anchor's label or, without ``same_label``, another one.
    """
    windows = low.shape[1]
    best = Best(low.size, keep)
    for part in parts:
        cuts = np.arange(0, len(part.ids), CELL)
        cell = [f.reduceat(x, cuts) for x in (part.angles, part.norms, part.labels) for f in (np.minimum, np.maximum)]
        exact = anchors.norms.max(initial=0) * part.norms.max(initial=0) < EXACT
        for start in range(0, len(anchors.ids), ANCHORS_AT_ONCE):
            some = Vectors(*(x[start: start + ANCHORS_AT_ONCE] for x in vars(anchors).values()))
            bottom, top = score_bounds(some, *cell[:4])
            wanted = np.maximum(low, best.least.reshape(low.shape))[start: start + ANCHORS_AT_ONCE]
            most, own = high[start: start + ANCHORS_AT_ONCE], some.labels[:, None]
            fits = (cell[4] <= own) & (own <= cell[5]) if same_label else (cell[4] != own) | (cell[5] != own)
            meets = np.zeros_like(fits)
            for w in range(windows):
                meets |= (top >= wanted[:, w, None]) & (bottom <= most[:, w, None]) & (wanted[:, w] <= most[:, w])[:, None]
            for number in np.flatnonzero((fits & meets).any(0)):
                rows, near = slice(cuts[number], cuts[number] + CELL), np.flatnonzero((fits & meets)[:, number])
                scores = inner_products(some.values[near], part.values[rows], exact)
                allowed = ((own[near] == part.labels[rows]) == same_label) & (some.ids[near, None] != part.ids[rows])
                for w in range(windows):
                    a, b = np.nonzero(allowed & (scores >= wanted[near, w, None]) & (scores <= most[near, w, None]))
                    best.add((start + near[a]) * windows + w, part.ids[rows][b], scores[a, b])
    return best.prune()


def store_vectors(df: DataFrame, id_col: str, vector: str, label: str, anchor: Column, folder: str) -> int:
    """Write whole-number vectors with their angles, sorted by label and angle; returns the number of components."""
    def rounded_down(x: Column) -> Column:
        scaled = SCALE * x.cast("double")
        return F.when(F.abs(scaled) < EXACT, F.floor(scaled).cast("double")).otherwise(scaled)  # already whole

    whole = F.transform(F.col(vector), rounded_down)
    finite = lambda x: x.isNotNull() & (F.abs(SCALE * x.cast("double")) < float("inf"))
    rows = (df.where(F.col(id_col).isNotNull() & F.col(label).isNotNull() & F.forall(vector, finite))
            .select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"),
                    F.coalesce(anchor, F.lit(False)).alias("anchor")))
    sums = (rows.select(F.pmod(F.col("label"), F.lit(REFERENCES)).alias("group"), F.posexplode("vector"))
            .groupBy("group", "pos").agg(F.avg("col").alias("mean")).collect())
    width = 1 + max((r.pos for r in sums), default=-1)
    references = np.zeros((REFERENCES, width))
    for r in sums:
        references[r.group, r.pos] = r["mean"]
    references /= np.maximum(np.linalg.norm(references, axis=1, keepdims=True), 1e-300)

    def add_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = angles_to(_matrix(batch["vector"], width), references)
            nearest = angles.argmin(1) if len(batch) else np.empty(0, np.int64)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(angles.ravel()), REFERENCES).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, lists, pa.array(nearest), pa.array(angles[np.arange(len(batch)), nearest])],
                [*batch.schema.names, "angles", "nearest", "angle"])

    placing = ["label", "nearest", "angle", "id"]
    (rows.mapInArrow(add_angles, "id long, label long, vector array<double>, anchor boolean, angles array<double>, "
                                 "nearest long, angle double")
     .repartitionByRange(*placing).sortWithinPartitions(*placing).drop("nearest", "angle").write.parquet(folder))
    return width


def _best_rows(rows: DataFrame, query: list[str], keep: int) -> DataFrame:
    """The best ``keep`` of the candidates that tasks found for each query, with their ``rank`` from 1."""
    once = rows.groupBy(*query, "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy(*query).orderBy(F.desc("score"), "id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine(df: DataFrame, anchor: Column, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
         keep: int = KEEP, lowest_percent: int = LOWEST_PERCENT) -> DataFrame:
    """Hard negatives of every anchor and positive: ids, scores and ``rank`` from 1.

    ``anchor`` marks the rows to search for. Labels and ids are whole numbers.
    Rows with a null id, label or vector or with a null or infinite component
    take no part. Shorter vectors count as ending in zeros. Rows that share an
    id count once, at their best score; an anchor id stands for its row of the
    smallest label and is never its own positive or negative. An anchor
    without positives, or a positive without negatives, gives no rows.
    """
    spark = df.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "hard_negatives")
    width = store_vectors(df, id_col, vector, label, anchor, f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors").select("id", "label", "vector", "angles")

    chosen = (spark.read.parquet(f"{folder}/vectors").where("anchor").groupBy("id")
              .agg(F.min(F.struct("label", "vector", "angles")).alias("row")).select("id", "row.*"))
    size = max(1, BLOCK_BYTES // (8 * (width + REFERENCES + 3)))
    blocks = -(-chosen.count() // size)
    chosen.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1)))).write.partitionBy("block").parquet(f"{folder}/anchors")

    schema = "anchor_id long, positive_id long, positive_score long, id long, score long"
    spark.createDataFrame([], schema + ", rank int").write.parquet(f"{folder}/negatives")
    for block in range(blocks):
        rows = spark.read.parquet(f"{folder}/anchors").where(F.col("block") == block).orderBy("id").toArrow().combine_chunks()
        if not len(rows):
            continue
        # One block at a time is in the driver and in each task.
        sent = spark.sparkContext.broadcast(read_vectors(rows.to_batches()[0], width))
        ids = sent.value.ids

        def positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            all_scores = np.full((len(sent.value.ids), 1), LEAST), np.full((len(sent.value.ids), 1), MOST)
            found = search((read_vectors(b, width) for b in batches if len(b)), sent.value, *all_scores, True, keep)
            yield pa.record_batch(list(found), ["anchor", "id", "score"])

        near = _best_rows(vectors.mapInArrow(positives, "anchor long, id long, score long"), ["anchor"], keep).toArrow()
        at = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
        positive, high, low = np.zeros((len(ids), keep), np.int64), np.full((len(ids), keep), LEAST), np.full((len(ids), keep), MOST)
        positive[at], high[at] = near["id"].to_numpy(), near["score"].to_numpy()
        hundreds, rest = np.divmod(high[at], 100)
        low[at] = hundreds * lowest_percent - -rest * lowest_percent // 100
        windows = spark.sparkContext.broadcast((positive, low, high))

        def negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            positive, low, high = windows.value
            query, found, score = search((read_vectors(b, width) for b in batches if len(b)), sent.value, low, high, False, keep)
            yield pa.record_batch([sent.value.ids[query // keep], positive.ravel()[query], high.ravel()[query], found, score],
                                  ["anchor_id", "positive_id", "positive_score", "id", "score"])

        (_best_rows(vectors.mapInArrow(negatives, schema), ["anchor_id", "positive_id", "positive_score"], keep)
         .write.mode("append").parquet(f"{folder}/negatives"))
        windows.destroy()
        sent.destroy()
    return spark.read.parquet(f"{folder}/negatives").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
