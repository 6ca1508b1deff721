import os
import random
import zlib

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from glycoflow.llm import pieces, sequences

ODD = [None, "", " ", "  ", "a", " a", "a  b \n", "\n", "\n\nb", "▁", "▁▁a b▁c", "a\tb\x00c", "日本語 テスト🙂", "<s> </s> <unk> <0x0A>",
       " " * 40 + "x", "=" * 200, "ab" * 300, "It's 12,5% of é ü. ß?", "a  b　 c\u0085d", "<|endoftext|>"]


def mixed(seed, signs, n, longest):
    rng = random.Random(seed)
    return ["".join(rng.choices(signs, k=rng.randrange(longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=pieces.model_bytes())


def test_pieces_equal_the_library(library):
    texts = ODD + mixed(1, " \n▁aabbcdeth.=-é執🙂İ", 3000, 40) + mixed(2, "ab =1-/", 100, 600)
    model = pieces.tables(pieces.model_bytes())
    ids, offsets = pieces.encode_texts(model, pa.array(texts, pa.string()))
    decoded = pieces.decode_ids(model, ids, offsets).to_pylist()
    for i, text in enumerate(texts):
        expected = library.encode(text or "")
        assert ids[offsets[i]:offsets[i + 1]].tolist() == expected, repr(text)
        assert decoded[i] == library.decode(expected), repr(text)


def test_encode_and_decode_table(spark, library):
    rows = [(i, t, "clash") for i, t in enumerate(ODD)] + [(0, "twice", "x"), (0, "twice", "x")]
    found = pieces.encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string, ids string"))
    assert found.columns == ["doc_id", "text", "ids", "decoded"]
    assert sorted((r.doc_id, r.ids, r.decoded) for r in found.collect()) == sorted(
        (i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t, _ in rows)
    empty = pieces.encode_and_decode(spark.createDataFrame([], "text string"))
    assert empty.count() == 0


def test_unknown_id_is_an_error():
    model = pieces.tables(pieces.model_bytes())
    with pytest.raises(ValueError, match="not in the vocabulary"):
        pieces.decode_ids(model, model.byte_ids[:1] + 10**6, pieces.np.array([0, 1]))


@pytest.fixture(scope="module")
def byte_level():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], sequences.TOKENIZER_FILE))


def test_byte_level_ids_equal_the_library(byte_level):
    texts = ODD + ["a <|endoftext|> b", "a.<|endoftext|>\nb \n<|endoftext|>, c  <|endoftext|><|endoftext|>d"] + mixed(3, " \n　\xa0\x85\x1c\taabbcdeth.,'s=-éÀ×執🙂İ12 ", 5000, 40)
    ids, offsets = sequences.token_ids(byte_level.to_str(), pa.array(texts, pa.string()), 2)
    for i, text in enumerate(texts):
        expected = byte_level.encode(text or "", add_special_tokens=False).ids + [2]
        assert ids[offsets[i]:offsets[i + 1]].tolist() == expected, repr(text)
    at = texts.index("a <|endoftext|> b")
    assert ids[offsets[at]:offsets[at + 1]].tolist() == [64, 220, 50256, 275, 2]


def test_files_hold_documents_in_order(spark, byte_level, tmp_path):
    texts = ODD + mixed(4, "abc de. f", 300, 90)
    rows = [(1000 - 2 * i, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    folder = str(tmp_path / "files")
    files = sequences.write_sequences(table, folder, length=16)
    found = {r.id: r for r in sequences.read_documents(files, folder).collect()}
    start = 0
    for doc_id, text in sorted(rows):
        ids = byte_level.encode(text or "", add_special_tokens=False).ids + [2]
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        assert found[doc_id][1:] == (start, len(ids), zlib.crc32(raw))
        start += len(ids)

    first = files.orderBy("start").first()
    with pa.memory_map(first.path) as mapped:
        stored = pa.ipc.open_file(mapped).read_all()
        assert stored.schema.field("ids").type == pa.list_(pa.uint16(), 16)
        assert sum(map(sum, stored["mask"].to_pylist())) == first.n_tokens


def test_files_of_repeated_null_and_no_documents(spark, tmp_path):
    rows = [(None, "a"), (7, "b"), (7, "b"), (7, None)]
    folder = str(tmp_path / "odd")
    files = sequences.write_sequences(spark.createDataFrame(rows, "doc_id long, text string"), folder)
    found = sequences.read_documents(files, folder)
    assert sorted((r.id or 0, r.n_tokens) for r in found.collect()) == [(0, 2), (7, 1), (7, 2), (7, 2)]
    assert found.agg(F.max(F.col("start") + F.col("n_tokens"))).first()[0] == 7
    none = sequences.write_sequences(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert sequences.read_documents(none, folder).count() == 0
