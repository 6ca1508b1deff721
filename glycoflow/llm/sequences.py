"""Token ids as Arrow files of equal-length sequences.

Documents are encoded, closed with an end id, and packed in order of their id
into rows of ``length`` tokens: an Arrow IPC file holds fixed-size lists of
ids and of mask bits (true for tokens, false for padding), uncompressed, so a training
reader maps the file and gets row ``i`` without copying or parsing. Beside
each file a small Arrow file lists its documents, where each begins and its
number of ids.

A null text counts as empty: its only id is the end id. Equal document ids
keep all their rows. An empty table gives no files.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from glycoflow.llm import ragged
from glycoflow.session import ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
LENGTH = 2048
ROWS_PER_BATCH = 512
# Words whose ids a Python worker keeps from batch to batch.
WORDS_KEPT = 300_000
# Byte-level vocabularies write a byte that is no visible Latin-1 character as U+0100 and up, in order.
BYTE_SIGNS = {b: 0x100 + i for i, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


class ByteLevel:
    """A byte-level tokenizer that keeps the ids of recent plain words."""

    def __init__(self, model: str) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        self.merge = self.tokenizer.model.tokenize
        self.plain_word = lru_cache(maxsize=WORDS_KEPT)(self._plain_word)

    def _plain_word(self, word: bytes) -> tuple[int, ...]:
        """Ids of an optional space and letters, which always form one unit of the vocabulary's split rule."""
        signs = word.decode().replace(" ", "Ġ") if word.isascii() else word.decode("latin-1").translate(BYTE_SIGNS)
        return tuple([t.id for t in self.merge(signs)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def _tokenizer(model: str) -> ByteLevel:
    return ByteLevel(model)


def _letters(flat: np.ndarray) -> np.ndarray:
    """True for bytes of the letters A-Z, a-z and À-ÿ (without the signs × and ÷)."""
    found = ((flat | 0x20) >= 0x61) & ((flat | 0x20) <= 0x7A)
    second = np.zeros(len(flat), bool)
    second[1:] = (flat[:-1] == 0xC3) & (flat[1:] != 0x97) & (flat[1:] != 0xB7)
    found |= second
    found[:-1] |= second[1:]
    return found


def _encode_words(model: str, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word and their offsets; plain words go straight to the merge model."""
    tokenizer, flat, offsets = _tokenizer(model), *ragged.parts(words)
    plain = _letters(flat)
    plain[offsets[:-1]] |= flat[offsets[:-1]] == ragged.SPACE
    plain = np.logical_and.reduceat(plain, offsets[:-1]) & (np.diff(offsets) > 1)
    names = words.to_pylist()
    ids = [tokenizer.plain_word(name) if easy else () for name, easy in zip(names, plain.tolist())]
    others = np.flatnonzero(~plain).tolist()
    for i, found in zip(others, tokenizer.encode([names[i].decode() for i in others])):
        ids[i] = found
    starts = np.concatenate(([0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))))
    return np.fromiter(chain.from_iterable(ids), np.uint32, int(starts[-1])), starts


def _cuts(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where byte-level BPE always starts a new word.

    These are text starts, spaces and line breaks that follow a visible ASCII
    character or a character of two bytes from U+00C0 on (none is white
    space), stops and commas that follow a letter, and letters that follow a
    single line break.
    """
    start = np.zeros(len(flat), bool)
    if len(flat) > 1:
        gap, letter = (flat == ragged.SPACE) | (flat == ord("\n")), _letters(flat)
        start[1:] = gap[1:] & (flat[:-1] > ragged.SPACE) & (flat[:-1] < 0x7F)
        start[2:] |= gap[2:] & (flat[:-2] >= 0xC3) & (flat[:-2] < 0xE0)
        start[1:] |= ((flat[1:] == ord(".")) | (flat[1:] == ord(","))) & letter[:-1]
        start[1:] |= letter[1:] & (flat[:-1] == ord("\n")) & start[:-1]
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.append(np.flatnonzero(start), len(flat))


def token_ids(model: str, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each closed with ``end_id``, and the offsets of each text."""
    flat, offsets = ragged.text_bytes(column)
    if len(flat):
        cuts = _cuts(flat, offsets)
        codes, words = ragged.distinct(flat, cuts)
        ids, at = ragged.gather(*_encode_words(model, words), codes)
        ends = at[np.searchsorted(cuts, offsets)]
    else:
        ids, ends = np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
    moved = ends + np.arange(len(ends))
    out = np.full(moved[-1], end_id, np.uint32)
    keep = np.ones(len(out), bool)
    keep[moved[1:] - 1] = False
    out[keep] = ids
    return out, moved


def _rows(ids: np.ndarray, length: int, kind: pa.DataType) -> pa.RecordBatch:
    """Sequences of ``length`` ids; the last is padded with zeros."""
    n = -(-len(ids) // length)
    full = np.zeros(n * length, kind.to_pandas_dtype())
    full[: len(ids)] = ids
    mask = np.arange(n * length) < len(ids)
    return pa.record_batch({"ids": pa.FixedSizeListArray.from_arrays(pa.array(full, kind), length),
                            "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length)})


def write_sequences(df: DataFrame, folder: str, id_col: str = "doc_id", text: str = "text", end_id: int = 2,
                    length: int = LENGTH, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and write all documents in ascending ``id_col``; return the list of files.

    The result has one row per file, in document order: ``path``, ``listing``
    (its list of documents), ``start`` (ids in all files before it),
    ``n_tokens`` and ``n_docs``. ``folder`` is a URI or path that every
    executor can write. A repeated task writes new files, and only those of
    the attempt that counted are listed.
    """
    spark = df.sparkSession
    ship_package(spark)
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        model = f.read()
    kind = pa.uint16() if max(Tokenizer.from_str(model).get_vocab_size() - 1, end_id) < 1 << 16 else pa.uint32()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/{uuid.uuid4().hex}"
        part, total, docs, rest = -1, 0, 0, np.empty(0, np.uint32)
        out = listing = None
        for batch in batches:
            for i, column in _with_position(batch.column(2)):
                if out is None:
                    store.create_dir(root, recursive=True)
                    part = batch.column(0)[0].as_py()
                    out = pa.ipc.new_file(store.open_output_stream(f"{name}.arrow"), _rows(rest, length, kind).schema)
                    schema = pa.schema([("id", batch.column(1).type), ("start", pa.int64()), ("n_tokens", pa.int64())])
                    listing = pa.ipc.new_file(store.open_output_stream(f"{name}.docs.arrow"), schema)
                ids, offsets = token_ids(model, column, end_id)
                listing.write_batch(pa.record_batch([batch.column(1).slice(i, len(column)), pa.array(total + offsets[:-1]),
                                                     pa.array(np.diff(offsets))], schema=schema))
                total, docs, rest = total + len(ids), docs + len(column), np.concatenate((rest, ids))
                step = length * ROWS_PER_BATCH
                while len(rest) >= step:
                    out.write_batch(_rows(rest[:step], length, kind))
                    rest = rest[step:]
        if out is not None:
            if len(rest):
                out.write_batch(_rows(rest, length, kind))
            out.close()
            listing.close()
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "path": [f"{name}.arrow"],
                                   "listing": [f"{name}.docs.arrow"], "n_tokens": pa.array([total], pa.int64()),
                                   "n_docs": pa.array([docs], pa.int64())})

    ordered = (df.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
               .select(F.spark_partition_id().alias("part"), "id", "text"))
    files = ordered.mapInArrow(write, "part int, path string, listing string, n_tokens long, n_docs long").collect()
    rows, start = [], 0
    for f in sorted(files, key=lambda f: f.part):
        rows.append((f.path, f.listing, start, f.n_tokens, f.n_docs))
        start += f.n_tokens
    return spark.createDataFrame(rows, "path string, listing string, start long, n_tokens long, n_docs long")


def _with_position(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    at = 0
    for part in ragged.slices(column, 16 << 20):
        yield at, part
        at += len(part)


class SequenceFile:
    """Random access to the ids of one written file; a local file is mapped, not read."""

    def __init__(self, store: fs.FileSystem, path: str) -> None:
        local = isinstance(store, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))
        self.at, self.held = -1, np.empty(0)

    def _batch(self, k: int) -> np.ndarray:
        if k != self.at:
            self.at, self.held = k, self.reader.get_batch(k).column(0).flatten().to_numpy()
        return self.held

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, a view of it where they lie in one batch."""
        step = len(self._batch(0))
        found = [self._batch(k)[max(start - k * step, 0): stop - k * step] for k in range(start // step, -(-stop // step))]
        return found[0] if len(found) == 1 else np.concatenate(found)


def read_documents(files: DataFrame, folder: str, id_type: str = "long") -> DataFrame:
    """Read written files back: one row per document.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for f in (f for batch in batches for f in batch.to_pylist()):
            sequences = SequenceFile(store, f["path"])
            with pa.ipc.open_file(store.open_input_file(f["listing"])) as listing:
                for k in range(listing.num_record_batches):
                    ids, starts, sizes = listing.get_batch(k).columns
                    sums = [zlib.crc32(sequences.tokens(a, a + n).astype("<u4").tobytes())
                            for a, n in zip(starts.to_pylist(), sizes.to_pylist())]
                    yield pa.record_batch({"id": ids, "start": pa.array(starts.to_numpy() + f["start"]),
                                           "n_tokens": sizes, "ids_crc32": pa.array(sums, pa.int64())})
    spread = files.repartition(max(1, files.count()))
    return spread.mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids_crc32 long")
