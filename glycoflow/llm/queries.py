"""Ready-made jobs over the text tables: each applies one operator to a whole table.

Every function takes the session and the folder that holds the tables as
``<name>.parquet`` and returns one row per document or page.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.llm import (language, line_quality, near_duplicates, personal_data, phrase_index, pieces,
                           sequences, sharding, sketches, spans)
from glycoflow.session import ensure_checkpoint_dir, new_run_dir
from glycoflow.sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return read_table(spark, data_dir, "documents")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document (4-word shingles, up to 4 differing bits)."""
    found = near_duplicates.near_duplicate_groups(_documents(spark, data_dir), shingle=4, limit=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard (0 to 15) and slot of every document in a reproducible shuffle with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, data_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                              F.crc32(text).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(rows, "doc_id", "text_crc32", "size", shards=16, seed=1)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and digest of the text they decode to."""
    found = pieces.encode_and_decode(_documents(spark, data_dir).select("doc_id", "text"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that language models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from labelled documents outside the held-out quarter."""
    docs = _documents(spark, data_dir)
    languages, log_p = language.fit(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language.identify(F.col("text"), languages, log_p, pieces.model_bytes()).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))


def token_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as Arrow sequence files and list each document as read back from them."""
    docs = _documents(spark, data_dir)
    folder = new_run_dir(spark, "token_sequences")
    files = sequences.write_sequences(docs, folder)
    return sequences.read_documents(files, folder).withColumnRenamed("id", "doc_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and how alike they and the next document are.

    The edited copy has its last quarter replaced by the beginning of the next document.
    """
    docs = _documents(spark, data_dir)
    rows = sketches.map_following(docs, _edited_and_sketched, "n_chars long, edited_sha256 string, "
                                  "a array<long>, b array<long>, c array<long>")
    return rows.select(F.col("id").alias("doc_id"), "n_chars", "edited_sha256",
                       sketches.as_text(F.col("a")).alias("fingerprint"), sketches.as_text(F.col("b")).alias("edited_fingerprint"),
                       sketches.likeness(F.col("a"), F.col("b")).alias("near_edited"),
                       sketches.likeness(F.col("a"), F.col("c")).alias("near_next"))


def _edited_and_sketched(pairs: pa.RecordBatch) -> pa.RecordBatch:
    """Sketches of each text, of its edited copy and of the text that follows."""
    texts, following = pairs["text"].to_pylist(), pairs["following"].to_pylist()
    edited = [t[: len(t) - len(t) // 4] + f[: len(t) // 4] for t, f in zip(texts, following)]
    return pa.record_batch({
        "id": pairs["id"], "n_chars": pa.array(map(len, texts), pa.int64()),
        "edited_sha256": pa.array([sha256(t.encode()).hexdigest() for t in edited]),
        "a": sketches.sketch_array(pairs["text"]), "b": sketches.sketch_array(pa.array(edited, pa.string())),
        "c": sketches.sketch_array(pairs["following"])})


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of 13-word passages of the benchmark items, and of which items."""
    docs = _documents(spark, data_dir)
    found = phrase_index.contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail, network and card numbers and phones in every document."""
    found = personal_data.find_personal_data(_documents(spark, data_dir))
    counts = [spans.count(F.col("exact"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(spans.listed(F.col("exact")), 256).alias("base_sha256"),
                        spans.listed(F.col("all_spans")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and symbol counts of every document, and whether it is kept: enough words in content lines."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    field = line_quality.fit(docs, read_table(spark, data_dir, "labels"))
    return line_quality.rate(docs, field).drop("text")
