"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept. All but the last return
documents with their columns, further ones unchanged and whatever their names; the last
returns where each piece of them is packed. Doc_ids may be null or repeated: each row is a
document of its own. A table without rows passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.contamination import without_benchmark
from marketlake.llm.language import UNKNOWN, predict_languages, train_languages
from marketlake.llm.near_duplicates import without_near_duplicates
from marketlake.llm.packing import packed_documents
from marketlake.llm.personal_data import personal_data, redact
from marketlake.llm.queries import tokenizer_file
from marketlake.llm.texts import numbered_rows
from marketlake.runtime import cut_lineage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language; fill in missing language labels.

    Null, empty and other texts without a letter go. Without any label nothing can be
    learned; then all other texts stay.
    """
    model = train_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predicted = predict_languages(docs.select("text", F.struct("*").alias("row")), model)
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    return predicted.where(F.col("lang_pred") != UNKNOWN).select(
        *(lang if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(spark, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    # Documents may lack an id or share it, so each row's spans go by an id of its own.
    rows = numbered_rows(spark, docs).select(F.col("row_id").alias("doc_id"), "row.text", "row")
    redacted = redact(rows, personal_data(spark, rows))
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return redacted.select(*(own.get(c, F.col("row")[c].alias(c)) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return packed_documents(spark, docs, tokenizer_file())


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
