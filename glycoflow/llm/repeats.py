"""Periodic runs in texts: stretches of words that repeat themselves with a fixed period.

A run is a maximal stretch in which words ``period`` apart are equal and which
holds the period at least twice, such as a looping log line or a generated
text that got stuck. All runs of all texts of an Arrow batch are found
together from one suffix array over their words. Every word is coded with its
text, so suffixes of different texts never mix.

Each run ends in one square (a block of words followed by the same block)
that can't move on to the right. The suffixes at both halves of that square
share exactly one period of words, so they lie on different sides of a
boundary in the suffix array whose common prefix has that length. For each
boundary the suffixes of the smaller side are taken, and the inverse suffix
array tells whether the suffix one period before or after lies on the other
side. Turning a square to the left as long as words agree gives the start of
its run. Squares of whole multiples of a run's period fall into that run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycoflow.llm import ragged
from glycoflow.session import ship_package

LEAST_WORDS = 12
SPACES = np.array([0x20, 9, 10, 11, 12, 13], np.uint8)
# Texts are searched together up to this size; a longer one is searched on its own.
BYTES_AT_ONCE = 2 << 20
# Bounds the temporary arrays of comparisons.
CELLS = 1 << 21
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in ascending order and the place of each, by doubling the compared length.

    The last symbol of every text must occur once.
    """
    order = np.argsort(symbols, kind="stable")
    key, places = symbols[order], np.arange(len(symbols))
    rank, length = np.empty(len(symbols), np.int64), 0
    while len(places):
        fresh = np.append(True, key[1:] != key[:-1])
        first = np.maximum.accumulate(np.where(fresh, places, 0))
        rank[order[places]] = first
        # Only suffixes that still equal a neighbour are compared further.
        tied = ~fresh | ~np.append(fresh[1:], True)
        places, first = places[tied], first[tied]
        length = 2 * length or 1
        suffixes = order[places]
        key = first * len(symbols) + rank[suffixes + length]
        sorting = np.argsort(key)
        order[places], key = suffixes[sorting], key[sorting]
    return order, rank


def agreement(symbols: np.ndarray, a: np.ndarray, b: np.ndarray, step: int = 1) -> np.ndarray:
    """How many symbols agree from ``a`` and ``b`` on, going right (1) or left (-1)."""
    found, live, width = np.zeros(len(a), np.int64), np.arange(len(a)), 1
    while len(live):
        going, reach = [], np.arange(width)
        for part in np.array_split(live, len(live) * width // CELLS + 1):
            ahead = step * (found[part, None] + reach)
            differs = (symbols.take(a[part, None] + ahead, mode="clip") != symbols.take(b[part, None] + ahead, mode="clip"))
            ended = differs.any(1)
            found[part] += np.where(ended, differs.argmax(1), width)
            going.append(part[~ended])
        live, width = np.concatenate(going), min(2 * width, 1024)
    return found


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix and the one before it in ``order``.

    In text order the length falls by one from suffix to suffix as long as
    the symbols before both suffixes agree, so only the others are compared.
    """
    before = np.full(len(order), -1)
    before[order[1:]] = order[:-1]
    place = np.arange(len(order))
    compared = (place == 0) | (before <= 0) | (symbols[place - 1] != symbols[before - 1])
    starts = np.flatnonzero(compared)
    lengths = np.zeros(len(starts), np.int64)
    paired = before[starts] >= 0
    lengths[paired] = agreement(symbols, starts[paired], before[starts[paired]])
    last = np.cumsum(compared) - 1
    return (lengths[last] - (place - starts[last]))[order]


def _sides(prefixes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary ``at``: where its left side begins and where its right side ends.

    The left side reaches back to the last boundary whose prefix is no longer,
    the right side to the next one whose prefix is shorter.
    """
    gaps = np.flatnonzero(np.append(prefixes, 0) == 0)
    levels = int(np.diff(gaps, prepend=0).max()).bit_length()
    least = [prefixes]
    for level in range(levels - 1):
        half, wide = least[-1], 1 << level
        least.append(np.minimum(half, np.append(half[wide:], np.zeros(min(wide, len(half)), half.dtype))))
    depth, left, right = prefixes[at], at.copy(), at + 1
    for level in range(levels - 1, -1, -1):
        wide = 1 << level
        start = left - wide
        left = np.where((start >= 0) & (least[level].take(start, mode="clip") > depth), start, left)
        fits = right + wide <= len(prefixes)
        right = np.where(fits & (least[level].take(right, mode="clip") >= depth), right + wide, right)
    return left - 1, right


def _squares(order: np.ndarray, rank: np.ndarray, prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that can't move on to the right."""
    boundary = np.flatnonzero(prefixes)
    if not len(boundary):
        return boundary, boundary
    left, right = _sides(prefixes, boundary)
    smaller_left = boundary - left <= right - boundary
    low, high = np.where(smaller_left, left, boundary), np.where(smaller_left, boundary, right)
    other_low, other_high = np.where(smaller_left, boundary, left), np.where(smaller_left, right, boundary)
    sizes, starts, periods = high - low, [], []
    groups = np.cumsum(sizes) // CELLS
    for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(groups)) + 1):
        each = np.repeat(part, sizes[part])
        ends = np.cumsum(sizes[part])
        suffix = order[np.arange(ends[-1]) - np.repeat(ends - sizes[part], sizes[part]) + low[each]]
        period = prefixes[boundary[each]]
        for partner, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
            place = rank.take(partner, mode="clip")
            found = (partner >= 0) & (partner < len(rank)) & (place >= other_low[each]) & (place < other_high[each])
            starts.append(start[found])
            periods.append(period[found])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(codes: np.ndarray, at: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, ...]:
    """Text, first word, length and period of every run of ``least`` words or more, in that order.

    ``codes`` holds the words of all texts, ``at`` the first word of each text
    and the end of the last.
    """
    texts = len(at) - 1
    owner = np.repeat(np.arange(texts), np.diff(at))
    # One symbol that occurs nowhere else stands before each text and after the last.
    width = int(codes.max(initial=0)) + 2
    symbols = np.empty(len(codes) + texts + 1, np.int64)
    symbols[at + np.arange(texts + 1)] = np.arange(texts + 1) * width
    symbols[np.arange(len(codes)) + owner + 1] = owner * width + codes + 1
    order, rank = suffix_order(symbols)
    start, period = _squares(order, rank, common_prefixes(symbols, order))

    sorting = np.lexsort((period, start + 2 * period))
    start, period, runs = start[sorting], period[sorting], []
    while len(start):
        end = start + 2 * period
        fresh = np.append(True, end[1:] != end[:-1])
        # The shortest period at each end is a run's own; its multiples inside the run are dropped.
        turned = agreement(symbols, start[fresh] - 1, (start + period)[fresh] - 1, -1)
        begin = start[fresh] - turned
        runs.append((begin, end[fresh] - begin, period[fresh]))
        run = np.cumsum(fresh) - 1
        left = ~fresh & ((period % period[fresh][run] != 0) | (start < begin[run]))
        start, period = start[left], period[left]
    begin, length, period = (np.concatenate(x) for x in zip(*runs)) if runs else (np.empty(0, np.int64),) * 3
    long = length >= least
    begin, length, period = begin[long], length[long], period[long]
    text = np.searchsorted(at + np.arange(texts + 1), begin, "right") - 1
    begin = begin - at[text] - text - 1
    sorting = np.lexsort((period, begin, text))
    return text[sorting], begin[sorting], length[sorting], period[sorting]


def _search(column: pa.Array, least: int) -> pa.Array:
    """For each text its ``runs``, and ``collapsed`` with every run cut down to its first period."""
    flat, offsets = ragged.text_bytes(column)
    codes, pieces, at = ragged.words(flat, offsets, np.isin(flat, SPACES))
    text, start, length, period = find_runs(codes.astype(np.int64), at, least)
    cuts = np.searchsorted(text, np.arange(len(at)))
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], fields=list(RUN))
    again = np.zeros(len(codes) + 1, np.int64)
    np.add.at(again, at[text] + start + period, 1)
    np.add.at(again, at[text] + start + length, -1)
    kept = np.cumsum(again)[:-1] == 0
    counts = np.concatenate(([0], np.cumsum(kept)))[at]
    words = pa.LargeListArray.from_arrays(pa.array(counts), pieces.take(pa.array(codes[kept])).cast(pa.large_string()))
    listed = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), runs)
    joined = pc.binary_join(words, pa.scalar(" ", pa.large_string())).cast(pa.string())
    return pa.StructArray.from_arrays([listed, joined], ["runs", "collapsed"])


def collapse_runs(df: DataFrame, text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Find the periodic runs of every text and cut each down to its first period.

    Words are split at ASCII white space and numbered from 0. Adds ``runs``,
    an array of (start, length, period) ordered by start, then period, and
    ``collapsed``, the words that are left, joined by single spaces. Columns
    of these names are replaced. A null or empty text has no runs and an empty
    ``collapsed``. Every row is kept, repeated rows and null ids included.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            found = [_search(part, least) for part in ragged.slices(column, BYTES_AT_ONCE)]
            yield pa.concat_arrays(found) if found else _search(column, least)

    found = df.withColumn("_found_runs", search(F.col(text)))
    return found.select(*[F.col(f"`{c}`") for c in df.columns if c not in ("runs", "collapsed")], "_found_runs.*")
