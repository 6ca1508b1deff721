"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

A batch of texts is cut into words (a run of spaces and what follows it; no
piece of such a vocabulary reaches past a word), equal words are encoded
once, and all of them advance together: every round finds each word's
lowest-ranked adjacent pair, merges its leftmost occurrences at the same
time, and compacts the symbol array, until no word has a pair left.

Null and empty texts have no ids and decode to the empty text. The results
equal those of the sentencepiece library for models without text
normalisation rules.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycoflow.llm import ragged
from glycoflow.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
NO_PAIR = np.iinfo(np.int32).max


def model_bytes(path: str | None = None) -> bytes:
    """The model file; ``path`` defaults to the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class PieceTables:
    """Lookup arrays of one model: symbols of characters, ranks of pairs, bytes of pieces.

    A symbol is a piece's id or, for a character that is no piece, the
    vocabulary size plus its code point.
    """

    def __init__(self, model: bytes) -> None:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = sp.get_piece_size()
        names = [sp.id_to_piece(i) for i in range(self.size)]
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in range(self.size)]
        self.pieces = {p: i for i, (p, s) in enumerate(zip(names, special)) if not s}
        self.byte_ids = np.array([i for i in range(self.size) if sp.is_byte(i)], np.int64)
        self.unknown = sp.unk_id()

        self.symbols = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self.symbols[ragged.SPACE] = self.symbols[ord(SPACE_MARK)]

        _, ranks = np.unique([-sp.get_score(i) for i in range(self.size)], return_inverse=True)
        found = []
        for piece, i in self.pieces.items():
            for k in range(1, len(piece)):
                left, right = self._symbol(piece[:k]), self._symbol(piece[k:])
                if left is not None and right is not None:
                    found.append(((left << 21) | right, ranks[i], i))
        pairs = np.array(sorted(found), np.int64).reshape(-1, 3)
        self.pair_keys = np.append(pairs[:, 0], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(pairs[:, 1], NO_PAIR).astype(np.int32)
        self.pair_merged = np.append(pairs[:, 2], -1)

        texts = [bytes([int(n[3:5], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i)
                 else " ⁇ ".encode() if sp.is_unknown(i) else n.replace(SPACE_MARK, " ").encode()
                 for i, n in enumerate(names)]
        self.piece_text = np.frombuffer(b"".join(texts), np.uint8)
        self.piece_offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))

    def _symbol(self, text: str) -> int | None:
        return int(self.symbols[ord(text)]) if len(text) == 1 else self.pieces.get(text)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the pair arrays; the last index stands for no pair."""
        keys = (left << 21) | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, at, len(self.pair_keys) - 1)


@lru_cache(maxsize=2)
def tables(model: bytes) -> PieceTables:
    return PieceTables(model)


def _cuts(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Word starts: texts, and spaces that follow neither a space nor a space mark."""
    start = flat == ragged.SPACE
    start[1:] &= flat[:-1] != ragged.SPACE
    mark = np.frombuffer(SPACE_MARK.encode(), np.uint8)
    if len(flat) > 3:
        start[3:] &= ~((flat[:-3] == mark[0]) & (flat[1:-2] == mark[1]) & (flat[2:-1] == mark[2]))
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.append(np.flatnonzero(start), len(flat))


def _leftmost(hit: np.ndarray) -> np.ndarray:
    """Of overlapping hits (neighbouring positions), every other one from the left."""
    at = np.flatnonzero(hit)
    if not len(at):
        return at
    first = np.append(True, np.diff(at) > 1)
    run = np.cumsum(first) - 1
    return at[(at - at[first][run]) % 2 == 0]


def merge_words(model: PieceTables, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of each word (UTF-8 bytes ``flat`` cut at ``offsets``) after all merges."""
    characters = np.concatenate(([0], np.cumsum((flat & 0xC0) != 0x80)))
    lengths = np.diff(characters[offsets])
    code_points = np.frombuffer(flat.tobytes().decode().encode("utf-32-le"), np.uint32)
    symbols = model.symbols[code_points]
    owner = np.repeat(np.arange(len(lengths)), lengths)
    none = len(model.pair_keys) - 1

    def pairs_of(at: np.ndarray) -> np.ndarray:
        found = model.look_up(symbols[at], symbols[at + 1])
        return np.where(owner[at] == owner[at + 1], found, none)

    pair = np.append(pairs_of(np.arange(len(symbols) - 1)), none) if len(symbols) else np.empty(0, np.int64)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        rank = model.pair_ranks[pair]
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(np.append(starts, len(symbols)))
        best = np.minimum.reduceat(rank, starts)
        open_ = np.repeat(best != NO_PAIR, sizes)
        if not open_.all():
            done.append((owner[~open_], symbols[~open_]))
            symbols, owner, pair, rank = symbols[open_], owner[open_], pair[open_], rank[open_]
            sizes, best = sizes[best != NO_PAIR], best[best != NO_PAIR]
            if not len(symbols):
                break
        best = np.repeat(best, sizes)
        at = _leftmost(rank == best)
        merged = model.pair_merged[pair[at]]

        # Several merges in one word stand only if none makes a pair that would go before the next.
        first = np.append(True, owner[at[1:]] != owner[at[:-1]])
        several = ~first | np.append(~first[1:], False)
        if several.any():
            k = np.flatnonzero(several)
            i, new = at[k], merged[k]
            follows = np.minimum(i + 2, len(symbols) - 1)
            after = np.where((i + 2 < len(symbols)) & (owner[follows] == owner[i]),
                             model.look_up(new, symbols[follows]), none)
            before = np.maximum(i - 1, 0)
            left = np.where(~first[k] & (at[np.maximum(k - 1, 0)] == i - 2), merged[np.maximum(k - 1, 0)],
                            symbols[before])
            ahead = np.where((i > 0) & (owner[before] == owner[i]), model.look_up(left, new), none)
            early = np.minimum(model.pair_ranks[after], model.pair_ranks[ahead]) <= best[i]
            if early.any():
                stay = first | ~np.isin(owner[at], owner[i[early]])
                at, merged = at[stay], merged[stay]

        symbols[at] = merged
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        moved = at - np.arange(len(at))
        symbols, owner, pair = symbols[keep], owner[keep], pair[keep]
        for changed in (moved, moved[moved > 0] - 1):
            inner = changed[changed < len(symbols) - 1]
            pair[inner] = pairs_of(inner)
            pair[changed[changed == len(symbols) - 1]] = none

    if not done:
        return np.empty(0, np.int64), np.zeros(len(lengths) + 1, np.int64)
    owner, symbols = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(owner, kind="stable")
    counts = np.bincount(owner, minlength=len(lengths))
    return symbols[order], np.concatenate(([0], np.cumsum(counts)))


def _to_ids(model: PieceTables, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of merged symbols; characters without a piece become byte pieces or the unknown id."""
    odd = symbols >= model.size
    if not odd.any():
        return symbols, offsets
    others, code = np.unique(symbols[odd], return_inverse=True)
    spelled = [model.byte_ids[list(chr(c - model.size).encode())] if len(model.byte_ids)
               else np.array([model.unknown]) for c in others.tolist()]
    flat = np.concatenate([np.arange(model.size), *spelled])
    starts = np.concatenate((np.arange(model.size + 1), model.size + np.cumsum([len(s) for s in spelled])))
    index = symbols.copy()
    index[odd] = model.size + code
    ids, at = ragged.gather(flat, starts, index)
    return ids, at[offsets]


def encode_texts(model: PieceTables, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of an Arrow column and the offsets of each text."""
    flat, offsets = ragged.lead_with_space(*ragged.text_bytes(column))
    if not len(flat):
        return np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    cuts = _cuts(flat, offsets)
    codes, words = ragged.distinct(flat, cuts)
    ids, starts = _to_ids(model, *merge_words(model, *ragged.parts(words)))
    out, at = ragged.gather(ids, starts, codes)
    return out, at[np.searchsorted(cuts, offsets)]


def decode_ids(model: PieceTables, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts of id sequences: pieces joined, without the space the encoder put in front."""
    known = (ids >= 0) & (ids < model.size)
    if not known.all():
        raise ValueError(f"id {ids[~known][0]} is not in the vocabulary of {model.size} pieces")
    flat, at = ragged.gather(model.piece_text, model.piece_offsets, ids)
    starts = at[offsets]
    filled = np.flatnonzero(np.diff(starts) > 0)
    lead = starts[filled][flat[starts[filled]] == ragged.SPACE]
    keep = np.ones(len(flat), bool)
    keep[lead] = False
    return ragged.string_array(flat[keep], np.concatenate(([0], np.cumsum(keep)))[starts])


def encoder(text: Column, model: bytes) -> Column:
    """Column of piece ids (array<int>) of ``text``."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = tables(model)
        for column in batches:
            parts = [ragged.list_array(*encode_texts(known, part), pa.int32()) for part in ragged.slices(column)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
    return encode(text)


def decoder(ids: Column, model: bytes) -> Column:
    """Column of texts of the id arrays ``ids``; a null array is an empty one."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = tables(model)
        for column in batches:
            parts = []
            for at in range(0, len(column), 256):
                lists = column.slice(at, 256)
                lengths = np.array([0 if n is None else n for n in lists.value_lengths().to_pylist()], np.int64)
                values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                parts.append(decode_ids(known, values, np.concatenate(([0], np.cumsum(lengths)))))
            yield pa.concat_arrays(parts).cast(pa.string()) if parts else pa.array([], pa.string())
    return decode(ids)


def encode_and_decode(df: DataFrame, text: str = "text", model_path: str | None = None,
                      ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the piece ids of ``text`` and the text they decode to.

    A column of ``df`` that already has one of the two new names is replaced.
    """
    ship_package(df.sparkSession)
    model = model_bytes(model_path)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = tables(model)
        for column in batches:
            parts = []
            for part in ragged.slices(column, 4 << 20):
                found = encode_texts(known, part)
                parts.append(pa.StructArray.from_arrays([ragged.list_array(*found, pa.int32()),
                                                         decode_ids(known, *found).cast(pa.string())], ["ids", "decoded"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], parts_type)

    parts_type = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])
    coded = df.withColumn("_coded", code(F.col(text)))
    return coded.withColumn(ids, F.col("_coded.ids")).withColumn(decoded, F.col("_coded.decoded")).drop("_coded")
