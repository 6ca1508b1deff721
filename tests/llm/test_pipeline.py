"""The pipeline's stages on documents with missing and repeated ids."""

import random

import pytest

import corpus_pipeline
from glycoflow.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in ("ba", "ko", "li", "nu") for b in ("ra", "se", "ti") for c in ("n", "s", "lo", "mi")]


def text_of(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture
def documents(spark):
    def build(rows):
        return spark.createDataFrame([(i, t, None, "web", None if t is None else len(t)) for i, t in rows], SCHEMA)
    return build


def kept(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_near_copies_leave_one_and_unlike_texts_all_stay(spark, documents):
    a, b, c, d, e = (text_of(i) for i in range(5))
    rows = [(None, a), (None, b), (7, c), (7, d), (9, e), (3, e), (3, e), (None, e), (12, None), (11, "")]
    found = kept(corpus_pipeline.keep_one_of_near_copies(spark, documents(rows), ""))
    assert found == sorted([(None, a), (None, b), (7, c), (7, d), (3, e), (11, "")], key=str)
    assert not kept(corpus_pipeline.keep_one_of_near_copies(spark, documents([]), ""))


def test_only_contaminated_texts_go(spark, documents, tmp_path):
    passage, clean = text_of(1, 20), text_of(2)
    spark.createDataFrame([("x", passage), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(4, f"so {passage} on"), (4, clean), (None, passage), (None, clean), (5, None), (6, text_of(3, 900) + " " + passage)]
    found = kept(corpus_pipeline.drop_contaminated(spark, documents(rows), str(tmp_path)))
    assert found == sorted(((i, t) for i, t in rows if t not in (rows[0][1], passage)), key=str)


def test_secrets_are_masked_in_every_row(spark, documents):
    # Made up for the test; it opens nothing.
    line = "login with password = hunter2hunter2 now"
    found = corpus_pipeline.mask_secrets(spark, documents([(1, line), (1, line), (None, "plain"), (2, None)]), "")
    assert sorted((r.text or "", r.n_chars or 0) for r in found.collect()) == sorted(
        [("", 0), ("plain", 5)] + [(t := "login with [secret] now", len(t))] * 2)


def test_all_stages_keep_clean_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    known = corpus_pipeline.keep_known_languages(spark, docs, sf0001)
    assert known.columns == docs.columns and known.count() >= 0.98 * docs.count()
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, sf0001).collect()}
    # Whatever is gone has a near copy that stayed, or holds benchmark passages.
    assert len(found) >= 0.6 * docs.count() and all(r.ids and r.decoded for r in found.values())
