"""Token counts of whole texts without encoding any text as a whole.

Each distinct pre-token of the corpus is encoded once. A document's count is the
sum, over its pre-tokens, of how often each occurs times its number of pieces.
The most widespread pre-tokens (a fixed number of them) go to every task; the
others are joined, so a pre-token found in a third of all documents never becomes
one hot join key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.encoding import WORD_START, text_encoder
from marketlake.llm.texts import with_long_texts
from marketlake.runtime import cut_lineage

# Pre-tokens sent to every task: about 5 MB and never above 16, whatever the corpus holds.
COMMON_PRE_TOKENS = 250_000
LONGEST_COMMON = 64  # bytes


def pre_tokens(text: str, tokenizer_file: str) -> list[str]:
    """Parts of a text that the tokenizer encodes independently of each other."""
    if not text:
        return []
    if not text_encoder(tokenizer_file).can_split(text):
        return [text]
    first, *later = WORD_START.split(text)
    return [first, *(" " + word for word in later)]


def _distinct_pre_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    def in_parts(found: Counter[str]) -> Iterator[pd.DataFrame]:
        for part in batched(found.items(), 50_000):
            yield pd.DataFrame(part, columns=["pre_token", "documents"])

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                found.update(set(pre_tokens(text, tokenizer_file)))
                if len(found) > 500_000:
                    yield from in_parts(found)
                    found.clear()
        yield from in_parts(found)

    return (
        documents.select("text")
        .mapInPandas(seen, "pre_token string, documents long")
        .groupBy("pre_token")
        .agg(F.sum("documents").alias("documents"))
    )


def _pieces(pre_token_table: DataFrame, tokenizer_file: str) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = text_encoder(tokenizer_file).tokenizer
        for batch in batches:
            encoded = tokenizer.encode_batch_fast(list(batch["pre_token"]), add_special_tokens=False)
            yield batch.assign(pieces=[len(e) for e in encoded])

    return pre_token_table.mapInPandas(count, "pre_token string, documents long, pieces long")


def token_counts(spark: SparkSession, documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for each row of ``documents (doc_id, text)``.

    A null text counts as empty: no bytes, no tokens. Repeated rows, also of one
    doc_id, are counted separately. Other columns are ignored; no rows give no rows.
    """
    documents = with_long_texts(documents).select("doc_id", "text")
    pieces = cut_lineage(
        spark, _pieces(_distinct_pre_tokens(documents, tokenizer_file), tokenizer_file), "pieces"
    )
    widest = pieces.where(F.octet_length("pre_token") <= LONGEST_COMMON).orderBy(F.desc("documents"), "pre_token").limit(COMMON_PRE_TOKENS)
    common = spark.sparkContext.broadcast(
        {row.pre_token: row.pieces for row in widest.select("pre_token", "pieces").toLocalIterator()}
    )

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = common.value
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                sizes, sums, rare = [], [], []
                for text in part["text"]:
                    text = text or ""
                    counts = Counter(pre_tokens(text, tokenizer_file))
                    own = [(word, n) for word, n in counts.items() if word not in known]
                    sizes.append(len(text.encode()))
                    sums.append(sum(known[word] * n for word, n in counts.items() if word in known))
                    rare.append([{"pre_token": word, "n": n} for word, n in own])
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"], "n_bytes": sizes, "common_tokens": sums, "rare": rare}
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    frequency = documents.mapInPandas(
        frequencies,
        f"doc_id {id_type}, n_bytes long, common_tokens long,"
        " rare array<struct<pre_token: string, n: long>>",
    ).withColumn("row", F.monotonically_increasing_id())
    # A row's own values travel once, beside its first pre-token. A row without rare
    # pre-tokens gets a key of its own, so that such rows do not meet in one task.
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    rows = frequency.select("*", F.posexplode_outer("rare").alias("at", "r")).select(
        "row",
        F.when(first, F.col("doc_id")).alias("doc_id"),
        F.when(first, F.col("n_bytes")).alias("n_bytes"),
        F.when(first, F.col("common_tokens")).alias("common_tokens"),
        F.coalesce("r.pre_token", F.concat(F.lit("\0"), F.col("row").cast("string"))).alias("pre_token"),
        "r.n",
    )
    return (
        rows.join(pieces.select("pre_token", "pieces"), "pre_token", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_bytes").alias("n_bytes"),
            F.sum(
                F.coalesce("common_tokens", F.lit(0)) + F.coalesce(F.col("n") * F.col("pieces"), F.lit(0))
            ).alias("n_tokens"),
        )
        .drop("row")
    )
