import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from glycoflow.llm import line_quality, queries
from glycoflow.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def figures_by_hand(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]


def test_figures_equal_a_plain_count():
    rng = random.Random(5)
    texts = ["".join(rng.choice(["a", "b", "é", "漢", "\n", " ", " ", "\t", "#", "a b c d e "]) for _ in range(rng.randrange(80)))
             for _ in range(500)] + [None, "", "\n\n", "a\na\r\na", "x\nx"]
    found = line_quality.measure(pa.array(texts)).texts
    for i, text in enumerate(texts):
        assert [int(found[k][i]) for k in found] == figures_by_hand(text), text


def test_best_labels_and_chances_equal_those_over_all_sequences():
    rng = np.random.default_rng(2)
    lengths = [0, 1, 5, 3, 0, 6]
    at = np.concatenate(([0], np.cumsum(lengths)))
    lines = rng.integers(0, 2, (at[-1], len(line_quality.LIMITS))).astype(np.uint8)
    field = line_quality.Field(rng.normal(size=line_quality.WIDTH), rng.normal(size=(2, 2)))
    score, labels = field.content_scores(lines), field.label(lines, at)
    content, pairs = line_quality.chances(score, field.steps, at, np.ones(len(lines)))
    expected_pairs = np.zeros((2, 2))
    for low, high in zip(at[:-1], at[1:]):
        ways = list(itertools.product((0, 1), repeat=high - low))
        total = [sum(score[low:high] * way) + sum(field.steps[a, b] for a, b in zip(way, way[1:])) for way in ways]
        assert tuple(labels[low:high]) == ways[int(np.argmax(total))]
        share = np.exp(total) / np.exp(total).sum()
        assert np.allclose(content[low:high], share @ np.array(ways, float).reshape(len(ways), -1))
        for p, way in zip(share, ways):
            for a, b in zip(way, way[1:]):
                expected_pairs[a, b] += p
    assert np.allclose(pairs, expected_pairs)


def test_documents_not_learned_from_are_rated_like_their_labels(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    learned = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    field = line_quality.fit(docs, labels.where(learned))
    rated = line_quality.rate(docs.join(labels.where(~learned), "doc_id"), field).toPandas()
    good = rated[(rated.quality == 1) & ~rated.base_failed]
    assert len(rated) > 150 and good.kept.mean() >= 0.98
    assert rated[rated.quality == 0].kept.mean() <= 0.1


def test_rating_keeps_odd_rows(spark):
    good, bad = "This is a plain line of text, and it ends here. " * 1, "a### b### c$$$ d%%% e&&& f*** g||| h### i$$$ j%%% k###"
    docs = spark.createDataFrame([(1, good, 7), (2, bad, 7), (2, bad, 7), (None, None, None), (4, "", 7)], "doc_id long, text string, kept int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 0)], "doc_id long, quality int")
    rated = line_quality.rate(docs, line_quality.fit(docs, labels))
    assert sorted((r.doc_id or 0, r.n_words, r.base_failed, r.kept) for r in rated.collect()) == [
        (0, 0, True, False), (1, 11, False, True), (2, 11, False, False), (2, 11, False, False), (4, 0, True, False)]
    # Nothing to learn from: only the plain rules decide.
    for none in (labels.limit(0), labels.where("quality = 1")):
        kept = line_quality.rate(docs, line_quality.fit(docs, none)).where("kept").select("doc_id").collect()
        assert sorted(r.doc_id for r in kept) == [1, 2, 2]
    assert line_quality.rate(docs.limit(0), line_quality.fit(docs, labels)).count() == 0


def test_every_document_is_rated_once(spark, sf0001):
    found = queries.document_quality(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in read_table(spark, sf0001, "documents").collect()}
    assert len(found) == len(texts)
    for r in found:
        expected = figures_by_hand(texts[r.doc_id])
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.kept and r.base_failed)
