"""Each text and vector operator applied to its whole table, with its usual settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.contamination import benchmark_overlaps
from marketlake.llm.language import predict_languages, train_languages
from marketlake.llm.main_text import main_texts
from marketlake.llm.near_duplicates import near_duplicates
from marketlake.llm.packing import packed_documents
from marketlake.llm.personal_data import personal_data, spans_text
from marketlake.llm.record_files import read_token_files, write_token_files
from marketlake.llm.token_counts import token_counts
from marketlake.llm.vector_duplicates import near_duplicate_vectors
from marketlake.llm.vector_search import nearest_vectors
from marketlake.runtime import new_run_dir

TOKEN_LIMIT = 512


def held_out() -> Column:
    """A quarter of the documents, kept out of language training to measure accuracy on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def tokenizer_file() -> str:
    """The byte-level vocabulary of 50,257 ids in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = token_counts(spark, _table(spark, data_dir, "documents"), tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_texts(spark, _table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to record files and report what the files hold."""
    folder = new_run_dir(spark, "tokens")
    files = write_token_files(spark, _table(spark, data_dir, "documents"), tokenizer_file(), folder)
    return read_token_files(files, folder)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2,048 tokens."""
    return packed_documents(spark, _table(spark, data_dir, "documents"), tokenizer_file())


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all vectors, whatever their labels."""
    return near_duplicate_vectors(spark, _table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train_languages(documents.where(~held_out()))
    return predict_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the plain forms, and all spans."""
    found = personal_data(spark, _table(spark, data_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, ("email", "ip", "card", "phone")),
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return near_duplicates(spark, _table(spark, data_dir, "documents"), words=4)


def document_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage."""
    return benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_vectors(spark, vectors, F.col("vec_id") % 100 == 0)
