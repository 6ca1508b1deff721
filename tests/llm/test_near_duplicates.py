import random

import pytest
import xxhash
from pyspark.sql import functions as F

from glycoflow.llm.graph import connected_components
from glycoflow.llm.near_duplicates import linked_pairs, near_duplicate_groups

SCHEMA = "doc_id long, text string, bits string"


def plain_simhash(text, k):
    for c in "\t\n\x0b\x0c\r":
        text = (text or "").replace(c, " ")
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in text.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points, limit):
    """Smallest id reachable from each id over fingerprints at most ``limit`` bits apart."""
    group = dict.fromkeys(points)
    for start in sorted(points):
        if group[start] is None:
            open_ = [start]
            group[start] = start
            while open_:
                a = open_.pop()
                for b in points:
                    if group[b] is None and (points[a] ^ points[b]).bit_count() <= limit:
                        group[b] = start
                        open_.append(b)
    return group


def test_groups_match_brute_force_with_odd_rows(spark):
    rng = random.Random(5)
    words = ["w%d" % i for i in range(400)]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    texts = [None, "", " \t\n", "one", "One ONE x", "é É"]
    for text in base:
        texts += [text, text, text.upper()]
        for _ in range(6):
            changed = text.split(" ")
            changed[rng.randrange(120)] = rng.choice(words)
            texts.append(" ".join(changed))
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    points = {i: plain_simhash(t, 4) for i, t, _ in rows}
    expected = plain_groups(points, 4)
    assert {r.doc_id: r.bits % (1 << 64) for r in found} == points
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(set(expected.values())) < len(points)


def test_linked_pairs_are_complete_and_unique(spark):
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    values = {centre}
    while len(values) < 400:
        v = rng.choice(sorted(values)) if rng.random() < 0.7 else rng.getrandbits(64)
        for _ in range(rng.randrange(7)):
            v ^= 1 << rng.randrange(64)
        values.add(v)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    found = [(r.a % (1 << 64), r.b % (1 << 64)) for r in linked_pairs(spark.createDataFrame(signed, "bits long"), 4).collect()]
    expected = {frozenset((a, b)) for a in values for b in values if a != b and (a ^ b).bit_count() <= 4}
    assert len(found) == len(expected)
    assert {frozenset(p) for p in found} == expected


def test_null_and_repeated_ids_and_empty_table(spark):
    rows = [(None, "a b c d e", None), (4, "a b c d e", None), (4, "a b c d e", None), (None, "x y z", None)]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("edges", [
    [], [(1, 1)], [(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 50)] + [(70, 60), (60, 65), (65, 70), (70, 60)],
])
def test_components(spark, edges):
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    assert found == label
    assert connected_components(spark.createDataFrame(edges, "a long, b long")).agg(F.count("*")).first()[0] == len(nodes)
