"""Language identification by piece unigrams summed over all segmentations.

Each language has a probability for every piece of a fixed public
vocabulary. The probability of a word is the sum over all ways to cut it into
pieces, computed left to right by a forward pass; a text's score adds up its
words. The probabilities are fitted by expectation-maximisation: the expected
number of times each piece is used, over all segmentations of the training
words, gives the next estimate.

Words are runs of letters in lower case, so digits, punctuation and mark-up
don't count. Equal words of a batch are scored once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycoflow.llm import ragged
from glycoflow.llm.pieces import MODEL_FILE, SPACE_MARK, model_bytes
from glycoflow.session import ship_package

UNKNOWN = "und"
PASSES = 3
# Characters of training text per language; more changes the probabilities little.
SAMPLE_CHARS = 2_000_000
SMOOTHING = 0.1
WORDS_AT_ONCE = 40_000
# Longer runs of letters, as in languages without spaces, are scored in parts.
LETTER_RUN = r"\p{L}{1,48}"
LETTERS = regex.compile(LETTER_RUN)


class Vocabulary:
    """Lower-case pieces of a vocabulary as a prefix tree; piece 0 stands for any other letter."""

    def __init__(self, names: list[str]) -> None:
        children: dict[tuple[int, str], int] = {}
        numbers = [0]
        for number, name in enumerate(names, 1):
            node = 0
            for sign in name:
                node = children.setdefault((node, sign), len(numbers))
                if node == len(numbers):
                    numbers.append(0)
            numbers[node] = number
        edges = sorted(((node << 21) | ord(sign), child) for (node, sign), child in children.items())
        self.size, self.numbers = len(names) + 1, np.array(numbers)
        self.keys, self.children = np.array([*edges, (1 << 62, 0)]).T.copy()

    def spans(self, signs: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and number of each piece in ``signs`` that stays before the end of its word."""
        start, node, found = np.arange(len(signs)), np.zeros(len(signs), np.int64), []
        length = 0
        while len(start):
            key = (node << 21) | signs[start + length]
            at = np.searchsorted(self.keys, key)
            node = np.where(self.keys[at] == key, self.children[at], 0)
            length += 1
            number = self.numbers[node]
            whole = (number > 0) | (length == 1)
            found.append((start[whole], np.full(whole.sum(), length), number[whole]))
            going = (node > 0) & (start + length < ends[start])
            start, node = start[going], node[going]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = {sp.id_to_piece(i) for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_byte(i))}
    return Vocabulary(sorted(n for n in names if regex.fullmatch(SPACE_MARK + r"?\p{L}*", n) and n == n.lower()))


class Segmentations:
    """All segmentations of words into pieces, summed one position of all words at a time.

    Probabilities are scaled up per letter to stay within the range of a double.
    """

    SCALE = 2.5

    def __init__(self, words: list[str], pieces: Vocabulary) -> None:
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        signs = np.frombuffer("".join(SPACE_MARK + w for w in words).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends, word = np.cumsum(lengths), np.repeat(np.arange(len(words)), lengths)
        start, size, piece = pieces.spans(signs, ends[word])
        place = start - (ends - lengths)[word[start]] + size
        order = np.lexsort((start, word[start], place))
        start, self.size, self.piece, place = start[order], size[order], piece[order], place[order]
        # Word w has one more position than letters, hence the shift by w.
        self.word, self.lengths = word[start], lengths
        self.source = start + self.word
        self.first, self.last = ends - lengths + np.arange(len(words)), ends + np.arange(len(words))
        self.edges = np.searchsorted(place, np.arange(1, lengths.max(initial=0) + 2))

    def _weights(self, log_p: np.ndarray) -> np.ndarray:
        return np.exp(log_p)[self.piece] * np.exp(self.SCALE * self.size)[:, None]

    def _ahead(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros((int(self.lengths.sum()) + len(self.lengths), weights.shape[1]))
        sums[self.first] = 1
        for a, b in zip(self.edges[:-1], self.edges[1:]):
            target = self.source[a:b] + self.size[a:b]
            first = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
            sums[target[first]] = np.add.reduceat(sums[self.source[a:b]] * weights[a:b], first)
        return sums

    def scores(self, log_p: np.ndarray) -> np.ndarray:
        """Log-probability of each word in each language."""
        return np.log(self._ahead(self._weights(log_p))[self.last]) - self.SCALE * self.lengths[:, None]

    def expected(self, log_p: np.ndarray, uses: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all segmentations, for words used ``uses`` times."""
        weights = self._weights(log_p)
        ahead, behind = self._ahead(weights), np.zeros((int(self.lengths.sum()) + len(self.lengths), weights.shape[1]))
        behind[self.last] = 1
        for a, b in zip(self.edges[-2::-1], self.edges[:0:-1]):
            np.add.at(behind, self.source[a:b], behind[self.source[a:b] + self.size[a:b]] * weights[a:b])
        share = ahead[self.source] * weights * behind[self.source + self.size] / ahead[self.last][self.word]
        out = np.zeros(log_p.shape)
        np.add.at(out, self.piece, share * uses[self.word])
        return out


def _in_parts(words: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Runs of words whose spans fit in memory at once."""
    for at in range(0, len(words), WORDS_AT_ONCE):
        yield at, words[at: at + WORDS_AT_ONCE]


def _letter_runs(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({LETTER_RUN})"), 1)


def fit(df: DataFrame, text: str = "text", lang: str = "lang", model_path: str | None = None,
        sample_chars: int = SAMPLE_CHARS, passes: int = PASSES) -> tuple[list[str], np.ndarray]:
    """Learn from labelled rows: the languages, and the log-probability of each piece in each.

    Training uses a sample of about ``sample_chars`` characters per language,
    drawn by a hash of the text; a language with less text gives all of it.
    Rows without a text or label are left out.
    """
    spark = df.sparkSession
    ship_package(spark)
    model = model_bytes(model_path)
    pieces = vocabulary(model)
    labelled = df.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").agg(F.sum(F.length("text"))).collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((pieces.size, 0))
    share = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, sample_chars / max(sizes[name], 1)))))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    words = (drawn.select("lang", F.explode(_letter_runs(F.col("text"))).alias("word"))
             .groupBy("word", "lang").count().checkpoint())

    log_p = np.full((pieces.size, len(languages)), -np.log(pieces.size))
    for _ in range(passes):
        counts = _expected_uses(words, languages, log_p, model)
        log_p = np.log((counts + SMOOTHING) / (counts + SMOOTHING).sum(0))
    return languages, log_p


def _expected_uses(words: DataFrame, languages: list[str], log_p: np.ndarray, model: bytes) -> np.ndarray:
    """One expectation step over the counted training words, summed in Spark."""
    number = {name: i for i, name in enumerate(languages)}
    shared = words.sparkSession.sparkContext.broadcast(log_p)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        out = np.zeros(shared.value.shape)
        for batch in batches:
            coded = batch.column(0).dictionary_encode()
            weights = np.zeros((len(coded.dictionary), len(languages)))
            langs = np.array([number[x] for x in batch.column(1).to_pylist()], np.int64)
            np.add.at(weights, (coded.indices.to_numpy(), langs), batch.column(2).to_numpy())
            for at, some in _in_parts(coded.dictionary.to_pylist()):
                out += Segmentations(some, pieces).expected(shared.value, weights[at: at + len(some)])
        piece, lang = np.nonzero(out)
        yield pa.record_batch({"piece": pa.array(piece), "lang": pa.array(lang), "uses": pa.array(out[piece, lang])})

    found = (words.mapInArrow(count, "piece long, lang long, uses double")
             .groupBy("piece", "lang").agg(F.sum("uses")).toPandas().to_numpy())
    shared.unpersist()
    counts = np.zeros(log_p.shape)
    counts[found[:, 0].astype(int), found[:, 1].astype(int)] = found[:, 2]
    return counts


def identify(text: Column, languages: list[str], log_p: np.ndarray, model: bytes) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text column.

    The score is the winner's probability if all languages are equally
    likely, with the sum over the words divided by the root of their number,
    so that it doesn't saturate on long texts. A null text or one without letters gives ``und`` with score 0, as
    does everything if no language was learned.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [score_texts(part) for part in ragged.slices(column)]
            yield pa.concat_arrays(parts) if parts else score_texts(column)

    def score_texts(column: pa.Array) -> pa.Array:
        found = [LETTERS.findall(t.lower()) if t else [] for t in column.to_pylist()]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        coded = pc.dictionary_encode(pa.array([w for ws in found for w in ws], pa.string()))
        langs, sure = np.full(len(found), UNKNOWN, object), np.zeros(len(found))
        filled = np.flatnonzero(counts)
        if len(filled) and languages:
            words, pieces = coded.dictionary.to_pylist(), vocabulary(model)
            each = np.concatenate([Segmentations(some, pieces).scores(log_p) for _, some in _in_parts(words)])
            starts = (np.cumsum(counts) - counts)[filled]
            sums = np.add.reduceat(each[coded.indices.to_numpy()], starts) / np.sqrt(counts[filled])[:, None]
            odds = np.exp(sums - sums.max(1, keepdims=True))
            langs[filled] = np.array(languages, object)[sums.argmax(1)]
            sure[filled] = 1 / odds.sum(1)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(sure)], ["lang", "score"])

    return score(text)
