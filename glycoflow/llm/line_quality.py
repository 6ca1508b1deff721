"""Document quality from labelled lines: a linear-chain conditional random field tells content from boilerplate.

Every line with a word is described by what it looks like (length, symbols,
digits, capitals, punctuation, repetition). The field adds up how well each
line fits either label and how well neighbouring labels go together; the best
sequence of labels is found by the Viterbi algorithm. A document is kept if
enough of its words stand in content lines and plain rules don't rule it out.

The field is learned from documents known to be good or bad. Bad documents
often hold good lines and the other way round, so lines first take their
document's label, are then judged one by one, and the field is fitted to
those judgements.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycoflow.llm import ragged
from glycoflow.session import ship_package

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 0.2          # share of words in repeated windows above which a text is dropped
LEAST_CONTENT = 0.5          # share of words in content lines from which a text is kept
TRAINING_TEXTS = 2000        # labelled texts that the field learns from
TRAINING_BYTES = 20_000      # longer texts are not learned from
STEPS = 150
PENALTY = 1e-3
# Texts are measured together up to this size; a longer one is measured on its own.
BYTES_AT_ONCE = 1 << 20

# Each line has one value of each kind; a value's class is the number of limits it reaches.
LIMITS = {
    "words": (3, 6, 12, 30),
    "characters per word": (3.5, 5, 6.5, 9),
    "symbols per word": (0.02, 0.1, 0.3, 0.7),
    "digits per character": (0.01, 0.05, 0.15, 0.4),
    "capitals per letter": (0.05, 0.1, 0.3, 0.7),
    "punctuation per word": (0.05, 0.15, 0.4, 0.8),
    "repeated words": (0.01, 0.2, 0.6, 0.9),
    "words equal to the one before": (0.05, 0.2, 0.5),
    "equals an earlier line": (1,),
    "ends a sentence": (1,),
}
WIDTH = sum(len(limits) + 1 for limits in LIMITS.values())


def _table(signs: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(signs)] = True
    return found


SPACE, SYMBOL = _table(b" \t\n\v\f\r"), _table(b"#*$%&|<>")
DIGIT, CAPITAL = _table(b"0123456789"), _table(bytes(range(65, 91)))
LETTER = _table(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(0xC3, 0xF5)))
PUNCTUATION, SENTENCE_END = _table(b".,;:!?"), _table(b".!?")
CHARACTER = ~_table(bytes(range(0x80, 0xC0)))


@dataclass
class Measures:
    """Figures per text, and for each of its lines with a word the classes of ``LIMITS`` and the number of words."""

    texts: dict[str, np.ndarray]
    lines: np.ndarray
    line_words: np.ndarray
    at: np.ndarray


def _paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for each different pair."""
    return np.unique(a * (b.max(initial=0) + 1) + b, return_inverse=True)[1]


def _repeated_words(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which words lie in a window of five words that their text holds at least twice."""
    n, covered = len(codes) - WINDOW + 1, np.zeros(len(codes) + 1, np.int64)
    if n < 1:
        return covered[:-1] > 0
    inside = np.flatnonzero(owner[:n] == owner[WINDOW - 1:])
    pairs = _paired(codes[:-1], codes[1:])
    windows = _paired(_paired(_paired(pairs[inside], pairs[inside + 2]), codes[inside + 4]), owner[inside])
    again = inside[np.bincount(windows)[windows] > 1] if len(inside) else inside
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW, -1)
    return np.cumsum(covered)[:-1] > 0


def measure(column: pa.Array) -> Measures:
    """Count words, symbols and repetition in each text, and describe its lines."""
    flat, offsets = ragged.text_bytes(column)
    texts = len(offsets) - 1
    gap = SPACE[flat]
    codes, _, at = ragged.words(flat, offsets, gap)
    codes, owner = codes.astype(np.int64), np.repeat(np.arange(texts), np.diff(at))
    repeated, doubled = _repeated_words(codes, owner), np.append(False, (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1]))
    doubled = doubled[: len(codes)]

    # A line feed belongs to the line it ends.
    breaks = np.union1d(np.flatnonzero(flat == 10) + 1, offsets)
    starts, ends = breaks[:-1], breaks[1:]
    word_start = ~gap & np.append(True, gap[:-1])[: len(gap)]
    word_start[offsets[:-1][np.diff(offsets) > 0]] |= ~gap[offsets[:-1][np.diff(offsets) > 0]]
    sums = {}

    def count(marks: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        total = sums.setdefault(id(marks), np.concatenate(([0], np.cumsum(marks))))
        return total[high] - total[low]

    symbols, signs = SYMBOL[flat], CHARACTER[flat] & ~gap
    words = count(word_start, starts, ends)
    starts, ends, words = starts[words > 0], ends[words > 0], words[words > 0]
    line_owner = np.searchsorted(offsets, starts, "right") - 1
    first_word = np.concatenate(([0], np.cumsum(words)))
    bare = ends - (flat[ends - 1] == 10) if len(ends) else ends
    cuts = np.concatenate(([0], np.stack((starts, bare), 1).ravel(), [len(flat)]))
    line_codes = ragged.distinct(flat, cuts)[0][1::2].astype(np.int64)
    same = _paired(line_codes, line_owner)
    earlier = np.ones(len(same), bool)
    earlier[np.unique(same, return_index=True)[1]] = False
    last = np.flatnonzero(~gap)
    last = last[np.searchsorted(last, ends) - 1] if len(ends) else last[:0]

    characters = count(signs, starts, ends)
    letters, capitals, digits, stops = LETTER[flat], CAPITAL[flat], DIGIT[flat], PUNCTUATION[flat]
    values = (words, characters / words, count(symbols, starts, ends) / words, count(digits, starts, ends) / characters,
              count(capitals, starts, ends) / np.maximum(count(letters, starts, ends), 1), count(stops, starts, ends) / words,
              count(repeated, first_word[:-1], first_word[1:]) / words, count(doubled, first_word[:-1], first_word[1:]) / words,
              earlier, SENTENCE_END[flat[last]])
    lines = np.stack([np.searchsorted(limits, value, "right") for limits, value in zip(LIMITS.values(), values)], 1)
    counts = {"n_words": np.diff(at), "word_chars": count(signs, offsets[:-1], offsets[1:]),
              "n_symbols": count(symbols, offsets[:-1], offsets[1:]),
              "n_dup_lines": np.bincount(line_owner[earlier], minlength=texts),
              "n_repeat_words": count(repeated, at[:-1], at[1:])}
    return Measures(counts, lines.astype(np.uint8), words, np.searchsorted(line_owner, np.arange(texts + 1)))


@dataclass
class Field:
    """Weights of a two-label chain; label 1 is content."""

    weights: np.ndarray          # what each class of each kind adds to content
    steps: np.ndarray            # what a label adds after another, [before, after]

    def content_scores(self, lines: np.ndarray) -> np.ndarray:
        return self.weights[_columns(lines)].sum(1)

    def label(self, lines: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The best labels of all lines, found for all texts at once; content if both are equally good."""
        score, came = self.content_scores(lines), np.zeros((len(lines), 2), np.int8)
        order, counts = _by_length(at)
        best = np.zeros((len(order), 2))
        for position, n in enumerate(counts):
            row = at[order[:n]] + position
            if position:
                ways = best[:n, :, None] + self.steps
                came[row] = ways[:, 1] >= ways[:, 0]
                best[:n] = ways.max(1)
            best[:n, 1] += score[row]
        labels, state = np.zeros(len(lines), np.int8), (best[:, 1] >= best[:, 0]).astype(np.int8)
        for position in range(len(counts) - 1, -1, -1):
            n = counts[position]
            row = at[order[:n]] + position
            labels[row] = state[:n]
            state[:n] = came[row, state[:n]]
        return labels


def _columns(lines: np.ndarray) -> np.ndarray:
    """Place of each line's classes in the weights."""
    return lines + np.cumsum([0, *(len(limits) + 1 for limits in LIMITS.values())])[:-1]


def _by_length(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with the most lines first, and how many texts have a line at each position."""
    lengths = np.diff(at)
    order = np.argsort(-lengths, kind="stable")
    return order, len(order) - np.searchsorted(lengths[order[::-1]], np.arange(lengths.max(initial=0)), "right")


def chances(score: np.ndarray, steps: np.ndarray, at: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of content for each line, and the expected weight of each pair of neighbouring labels."""
    order, counts = _by_length(at)
    ahead, behind = np.zeros((2, len(score), 2))
    for position, n in enumerate(counts):
        row = at[order[:n]] + position
        if position:
            ahead[row] = np.logaddexp.reduce(ahead[row - 1][:, :, None] + steps, axis=1)
        ahead[row, 1] += score[row]
    pairs = np.zeros((2, 2))
    for position in range(len(counts) - 1, 0, -1):
        row = at[order[: counts[position]]] + position
        after = behind[row] + np.stack((np.zeros(len(row)), score[row]), 1)
        both = ahead[row - 1][:, :, None] + steps + after[:, None, :]
        behind[row - 1] = np.logaddexp.reduce(steps + after[:, None, :], axis=2)
        pairs += (np.exp(both - np.logaddexp.reduce(both, axis=(1, 2), keepdims=True)) * weights[row, None, None]).sum(0)
    odds = ahead + behind
    return 1 / (1 + np.exp(np.clip(odds[:, 0] - odds[:, 1], -500, 500))), pairs


def fit_field(lines: np.ndarray, at: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Field:
    """Most likely weights for labelled lines, by gradient ascent with a penalty on large weights."""
    columns, follows = _columns(lines), np.ones(len(lines), bool)
    follows[at[:-1][np.diff(at) > 0]] = False
    after = np.flatnonzero(follows)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[after - 1], labels[after]), weights[after])
    vector = np.zeros(WIDTH + 4)
    first, second = np.zeros((2, WIDTH + 4))
    for step in range(1, STEPS + 1):
        content, pairs = chances(vector[columns].sum(1), vector[WIDTH:].reshape(2, 2), at, weights)
        up = np.bincount(columns.ravel(), np.repeat((labels - content) * weights, columns.shape[1]), WIDTH)
        up = np.concatenate((up, (seen - pairs).ravel())) / weights.sum() - PENALTY * vector
        first, second = 0.9 * first + 0.1 * up, 0.99 * second + 0.01 * up ** 2
        vector += 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Field(vector[:WIDTH], vector[WIDTH:].reshape(2, 2))


def learn(lines: np.ndarray, at: np.ndarray, good: np.ndarray) -> Field:
    """A field from texts of known quality.

    Lines take their text's label and are first judged one by one. Those of
    bad texts that look good by themselves then count as content when the
    chain is fitted. Good and bad texts have the same weight in total.
    """
    spread = np.repeat(good.astype(np.int64), np.diff(at))
    if spread.all() or not spread.any():
        # With one kind of example nothing can be told apart, and every line counts as content.
        return Field(np.zeros(WIDTH), np.zeros((2, 2)))
    weights = 1 / np.bincount(spread)[spread]
    alone = fit_field(lines, np.arange(len(lines) + 1), spread, weights)
    return fit_field(lines, at, spread | (alone.content_scores(lines) > 0), weights)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", quality: str = "quality",
        texts: int = TRAINING_TEXTS) -> Field:
    """Learn the field from up to ``texts`` documents whose ``quality`` is known (0 bad, other numbers good).

    The documents are drawn by a hash of their id. Null ids and qualities,
    ids with contradicting labels and texts above ``TRAINING_BYTES`` are not
    learned from.
    """
    ship_package(docs.sparkSession)
    known = (labels.where(F.col(id_col).isNotNull() & F.col(quality).isNotNull())
             .groupBy(F.col(id_col).alias("_id")).agg(F.min(F.col(quality) != 0).alias("_good"), F.max(F.col(quality) != 0).alias("_most"))
             .where("_good = _most").orderBy(F.xxhash64("_id"), "_id").limit(texts))
    # At most ``texts`` pairs of an id and a flag are broadcast.
    rows = docs.where(F.octet_length(text) <= TRAINING_BYTES).join(F.broadcast(known), F.col(id_col) == F.col("_id"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(batch["text"])
            cuts = found.at * len(LIMITS)
            yield pa.record_batch({"id": batch["id"], "good": batch["good"],
                                   "lines": ragged.binary_array(found.lines.ravel(), cuts).cast(pa.binary())})

    drawn = (rows.select(F.col("_id").cast("string").alias("id"), F.col("_good").alias("good"), F.col(text).alias("text"))
             .mapInArrow(describe, "id string, good boolean, lines binary").collect())
    drawn = sorted((r.id, r.good, bytes(r.lines)) for r in drawn)
    lines = np.frombuffer(b"".join(r[2] for r in drawn), np.uint8).reshape(-1, len(LIMITS))
    at = np.concatenate(([0], np.cumsum([len(r[2]) // len(LIMITS) for r in drawn], dtype=np.int64)))
    return learn(lines, at, np.array([r[1] for r in drawn], bool))


def judge(text: Column, field: Field) -> Column:
    """Figures of each text: a struct of its counts and ``content_words``, the words in content lines."""
    kinds = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words")

    @F.arrow_udf(", ".join(f"{k} long" for k in kinds))
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = []
            for part in list(ragged.slices(column, BYTES_AT_ONCE)) or [column]:
                found = measure(part)
                content = found.line_words * field.label(found.lines, found.at)
                sums = np.concatenate(([0], np.cumsum(content)))[found.at]
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(x, pa.int64()) for x in (*found.texts.values(), np.diff(sums))], kinds))
            yield pa.concat_arrays(parts)
    return compute(text)


def rate(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """Add counts, ``base_failed`` and ``kept`` to every document; columns of these names are replaced.

    ``base_failed`` marks texts with under ten words or with over a fifth of
    their words in repeated passages. Others are kept if at least half of
    their words stand in content lines. Null and empty texts have no words.
    Every row is kept, repeated rows and null ids included.
    """
    ship_package(docs.sparkSession)
    new = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    found = docs.withColumn("_found", judge(F.col(text), field))
    figure = {k: F.col(f"_found.{k}") for k in new[:5]}
    failed = ((figure["n_words"] < LEAST_WORDS)
              | (100 * figure["n_repeat_words"] > round(100 * MOST_REPEATED) * figure["n_words"]))
    kept = ~failed & (F.col("_found.content_words") >= LEAST_CONTENT * figure["n_words"])
    return found.select(*[F.col(f"`{c}`") for c in docs.columns if c not in new], *[c.alias(k) for k, c in figure.items()],
                        failed.alias("base_failed"), kept.alias("kept"))
