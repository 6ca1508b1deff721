import random
import re

import numpy as np
import pyarrow as pa
import pytest

from glycoflow.llm import repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_hand(words, least=repeats.LEAST_WORDS):
    """Every maximal stretch of each period, kept under its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed_by_hand(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def looping_text(rng):
    kind = rng.randrange(5)
    if kind == 0:
        return " ".join(rng.choice("ab") for _ in range(rng.randrange(60)))
    if kind == 1:
        return " ".join([rng.choice("abc")] * rng.randrange(40))
    words = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 30))]
    if kind == 2:
        return "\n".join(words * rng.randrange(1, 5))
    if kind == 3:
        a, b = "a", "ab"
        for _ in range(rng.randrange(6)):
            a, b = b, b + a
        return " ".join(b)
    return "  ".join(words + [words[i % 3 % len(words)] for i in range(rng.randrange(30))] + words)


@pytest.mark.parametrize("least", [2, repeats.LEAST_WORDS])
def test_runs_equal_those_found_by_trying_every_period(least):
    rng = random.Random(least)
    texts = [looping_text(rng) for _ in range(600)] + ["", None]
    found = repeats._search(pa.array(texts), least).to_pylist()
    for text, row in zip(texts, found, strict=True):
        words = WORD.findall(text or "")
        expected = runs_by_hand(words, least)
        assert [tuple(r.values()) for r in row["runs"]] == expected, text
        assert row["collapsed"] == collapsed_by_hand(words, expected)


def test_suffixes_are_in_order_with_their_common_prefixes():
    rng = np.random.default_rng(3)
    symbols = np.append(rng.integers(1, 3, 300), 0)
    order, rank = repeats.suffix_order(symbols)
    suffixes = [tuple(symbols[i:]) for i in range(len(symbols))]
    assert [suffixes[i] for i in order] == sorted(suffixes)
    assert (rank[order] == np.arange(len(order))).all()
    common = [next(k for k in range(len(b)) if a[k] != b[k]) for a, b in zip(sorted(suffixes), sorted(suffixes)[1:])]
    assert repeats.common_prefixes(symbols, order)[1:].tolist() == common


def test_long_looping_text_is_searched_in_little_more_than_linear_time():
    one_word = repeats._search(pa.array(["la " * 300_000]), 12).to_pylist()[0]
    assert one_word == {"runs": [{"start": 0, "length": 300_000, "period": 1}], "collapsed": "la"}
    words = [str(i) for i in range(70_001)]
    looped = repeats._search(pa.array([" ".join(words * 4)]), 12).to_pylist()[0]
    assert looped == {"runs": [{"start": 0, "length": 280_004, "period": 70_001}], "collapsed": " ".join(words)}


def test_rows_with_odd_values_are_kept(spark):
    schema = "doc_id long, text string, runs string"
    rows = [(None, "x " * 20, "a"), (1, None, None), (1, None, None), (2, "", "b"), (3, " é x y", "c")]
    found = repeats.collapse_runs(spark.createDataFrame(rows, schema))
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    got = sorted((r.doc_id or 0, len(r.runs), r.collapsed) for r in found.collect())
    assert got == [(0, 1, "x"), (1, 0, ""), (1, 0, ""), (2, 0, ""), (3, 0, " é x y")]
    assert repeats.collapse_runs(spark.createDataFrame([], schema)).count() == 0
