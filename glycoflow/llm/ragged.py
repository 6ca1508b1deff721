"""Variable-length pieces kept in one flat NumPy array with offsets.

Text operators work on whole Arrow batches: the bytes of all texts are one
array, a piece is a range of it, and equal pieces are coded once, so the
expensive step (hashing, tokenising, scoring) runs per distinct piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20


def slices(column: pa.Array, max_bytes: int = 8 << 20) -> Iterator[pa.Array]:
    """Cut a string column into runs of at most ``max_bytes`` (one longer text stays whole)."""
    _, offsets = text_bytes(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), len(column))
        yield column.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data is not None else np.empty(0, np.uint8)
    return flat, at - at[0]


def binary_array(flat: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow array over ``flat`` without copying it."""
    offsets = np.ascontiguousarray(offsets, np.int64)
    return pa.Array.from_buffers(kind or pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))])


def string_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts over UTF-8 bytes; malformed bytes become U+FFFD."""
    raw = binary_array(flat, offsets)
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.large_string())


def list_array(flat: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat, kind))


def distinct(flat: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Code of each piece between ``cuts``, and the distinct pieces the codes stand for."""
    coded = binary_array(flat, cuts).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def words(flat: np.ndarray, offsets: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words between the bytes marked as ``gap``: their codes, the distinct words, and each text's first word."""
    fresh = np.ones(len(flat), bool)
    fresh[1:] = gap[:-1]
    fresh[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(fresh & ~gap)
    stops = np.flatnonzero(~gap & np.append(gap[1:] | fresh[1:], True)[: len(gap)]) + 1
    codes, pieces = distinct(flat, np.concatenate(([0], np.stack((starts, stops), 1).ravel(), [len(flat)])))
    return codes[1::2], pieces, np.searchsorted(starts, offsets)


def parts(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of an Arrow array of large binaries, such as the distinct pieces."""
    offsets = np.frombuffer(pieces.buffers()[1], np.int64)[: len(pieces) + 1]
    return np.frombuffer(pieces.buffers()[2], np.uint8)[: offsets[-1]], offsets


def gather(flat: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces named by ``index``, one after another, and their offsets."""
    lengths = np.diff(offsets)[index]
    out = np.zeros(len(index) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    kind = np.int32 if max(out[-1], offsets[-1]) < 1 << 31 else np.int64
    at = np.arange(out[-1], dtype=kind)
    at += np.repeat((offsets[:-1][index] - out[:-1]).astype(kind), lengths)
    return flat[at], out


def lead_with_space(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put one space before every text that is not empty."""
    filled = np.diff(offsets) > 0
    moved = offsets + np.concatenate(([0], np.cumsum(filled)))
    out = np.full(moved[-1], SPACE, np.uint8)
    keep = np.ones(moved[-1], bool)
    keep[moved[:-1][filled]] = False
    out[keep] = flat
    return out, moved
