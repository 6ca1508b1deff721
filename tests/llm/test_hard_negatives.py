import math

import numpy as np
import pytest

from glycoflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def mined_by_hand(rows, anchors):
    """Hard negatives from all scores; ``rows`` are (id, vector, label) with ids used once."""
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v], c) for i, v, c in rows
             if i is not None and v is not None and c is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for anchor, a, own in whole:
        if not anchors(anchor):
            continue
        others = sorted((-score(a, v), i, c) for i, v, c in whole if i != anchor)
        for p, positive, _ in [x for x in others if x[2] == own][:5]:
            hard = [(i, -n) for n, i, c in others if c != own and -80 * p <= -100 * n <= -100 * p][:5]
            found += [(anchor, positive, rank, i, -p, n) for rank, (i, n) in enumerate(hard, 1)]
    return sorted(found)


def clustered(n, width, spread, seed):
    """Vectors around one centre per label, some twice, some zero."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    labels = rng.integers(0, 6, n)
    values = centres[(labels + (rng.random(n) < 0.4)) % 6] + spread * rng.normal(size=(n, width))
    values[n // 2: n // 2 + 20] = values[0]
    values[-3:] = 0
    return [(i, [float(x) for x in v], int(c)) for i, (v, c) in enumerate(zip(values, labels))]


def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch):
    rows = clustered(400, 7, 0.3, 1)
    rows += [(None, [1.0] * 7, 1), (1000, None, 1), (1007, [1.0] * 6 + [None], 2), (1014, [1.0] * 6 + [math.nan], 2),
             (1021, [math.inf] * 7, 2), (1028, [0.5] * 7, None), (1035, [2.0, 1.0], 3), (1042, [3e9] * 7, 4), (1049, [-2.9e9] * 7, 4)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    expected = mined_by_hand(rows, lambda i: i % 7 == 0)
    assert len(expected) > 300
    for size in (1 << 26, 4000):
        # The smaller size makes several blocks of anchors.
        monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", size)
        found = hard_negatives.mine(table, table.vec_id % 7 == 0)
        assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        assert sorted(map(tuple, found.collect())) == expected


def test_repeated_ids_count_once_and_empty_tables_give_nothing(spark):
    rows = [(0, [1.0], 1)] * 2 + [(1, [1.0], 1)] * 9 + [(2, [0.9], 2)] * 9 + [(3, [0.85], 2), (4, [0.5], 2)]
    table = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    found = hard_negatives.mine(table, table.vec_id == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 65536, 256 * 230), (0, 1, 2, 3, 65536, 256 * 217)]
    for none in (table.limit(0), table.where("vec_id = 2")):
        assert hard_negatives.mine(none, none.vec_id == 0).count() == 0


@pytest.mark.parametrize("spread", [0.05, 0.5])
def test_bounds_hold_and_spare_most_scores_of_clustered_vectors(spread, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(16, 48))
    values = np.floor(256 * np.repeat(centres, 128, 0) + 256 * spread * rng.normal(size=(2048, 48)))
    directions = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    whole = hard_negatives.Vectors(np.arange(2048), np.repeat(np.arange(16), 128) // 2, values, np.linalg.norm(values, axis=1),
                                   hard_negatives.angles_to(values, directions))
    some = hard_negatives.Vectors(*(x[::32] for x in vars(whole).values()))
    cuts = np.arange(0, 2048, hard_negatives.CELL)
    low, high = hard_negatives.score_bounds(some, *(f.reduceat(x, cuts) for x in (whole.angles, whole.norms) for f in (np.minimum, np.maximum)))
    scores = (some.values @ values.T).reshape(64, len(cuts), -1)
    assert (low <= scores.min(2)).all() and (scores.max(2) <= high).all()

    scored, plain = [], hard_negatives.inner_products
    monkeypatch.setattr(hard_negatives, "inner_products", lambda a, b, exact: scored.append(len(a) * len(b)) or plain(a, b, exact))
    top = (some.norms ** 2)[:, None].astype(np.int64)
    hard_negatives.search(iter([whole]), some, top * 8 // 10, top, False)
    if spread == 0.05:
        assert sum(scored) < 0.2 * 64 * 2048
