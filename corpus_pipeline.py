"""From raw documents to token ids in five stages.

Every stage takes the session, the documents its predecessor kept and the
folder of the tables, and returns a table that is written before the next
stage reads it. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.llm import credentials, language, near_duplicates, phrase_index, pieces
from glycoflow.session import ensure_checkpoint_dir, new_run_dir
from glycoflow.sources.tables import read_table

# A text whose best language is less likely than this is in none of the known ones.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, null texts among them, or without a clear language."""
    languages, log_p = language.fit(docs)
    found = docs.withColumn("_found", language.identify(F.col("text"), languages, log_p, pieces.model_bytes()))
    known = (F.col("_found.lang") != language.UNKNOWN) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies: the smallest id, and one without an id only if none has any.

    Documents that share an id, or have none, are told apart by their other
    columns, so unlike texts all stay. Rows that are equal in everything are
    one document. Texts without words are near copies of each other.
    """
    number = F.col("doc_id")
    row = F.struct(number.isNull().alias("nameless"), F.coalesce(number, F.lit(0)).alias("id"), F.xxhash64(*docs.columns).alias("rest"))
    named = docs.withColumn("_row", row)
    groups = near_duplicates.near_duplicate_groups(named, "_row")
    kept = groups.where(F.col("_row") == F.col("component_id")).select("_row").distinct()
    return named.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages.

    Only the text decides, so documents with a shared or missing id are judged
    one by one. A null text has no passages and stays.
    """
    named = docs.withColumn("_text", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    found = phrase_index.contamination(named, read_table(spark, sf_dir, "benchmark"), "_text")
    return named.join(found.where("contaminated").select("_text"), "_text", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and count their characters anew; every row stays, null texts as they are."""
    kind = docs.schema["n_chars"].dataType
    return credentials.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(kind)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, with the text they decode to; a null text has none."""
    return pieces.encode_and_decode(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored in the shared work folder."""
    ensure_checkpoint_dir(spark)
    folder, docs = new_run_dir(spark, "corpus_pipeline"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
