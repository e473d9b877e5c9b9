"""Groups of near-duplicate documents by the similarity of their word shingles.

1. SuperMinHash signatures and the fingerprint of each document's shingle set. Equal
   sets become one representative.
2. Signatures are cut into bands. Representatives that share a band and whose
   signatures agree enough form candidate families.
3. Within a family, similarities are computed exactly on the full sets. Two documents
   that are already connected need no comparison of their own.
4. Links are joined into groups; the smallest doc_id names each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.groups import connected_components, meet_in_blocks, roots, whole_groups
from marketlake.llm.shingles import SLOTS, mix, shingle_sets, signatures, text_slices
from marketlake.llm.texts import numbered_rows, with_long_texts
from marketlake.runtime import cut_lineage

SHINGLE_WORDS = 5
PERCENT = 80
# 32 bands of 4 slots: a pair of similarity 0.8 shares none of them once in 20 million.
BAND_SLOTS = 4
# Signatures of such a pair agree in 102 of 128 slots, give or take 4.5.
AGREEING_SLOTS = 80
BUCKET_BLOCK = 1_000  # representatives of one bucket compared in one task, per block
FAMILY_BLOCK = 1_000_000  # shingles of one family compared in one task, per block


def _fingerprints(documents: DataFrame, words: int) -> DataFrame:
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_slices(texts):
                own = texts[part]
                text_of, hashes = shingle_sets(own, words)
                sizes = np.bincount(text_of, minlength=len(own))
                sums = np.zeros((2, len(own)), dtype=np.uint64)
                np.add.at(sums[0], text_of, mix(hashes ^ np.uint64(1)))
                np.add.at(sums[1], text_of, mix(hashes ^ np.uint64(2)))
                slots = signatures(len(own), text_of, hashes)
                bands = mix(slots).reshape(len(own), -1, BAND_SLOTS)
                bands = mix((bands * np.arange(1, 2 * BAND_SLOTS, 2, dtype=np.uint64)).sum(axis=2)).view(np.int64)
                short = mix(slots).astype(np.uint8)
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[part].array,
                        "n_shingles": sizes,
                        "set_1": sums[0].view(np.int64),
                        "set_2": sums[1].view(np.int64),
                        "signature": [s.tobytes() for s in short],
                        "bands": list(bands),
                    }
                )

    return with_long_texts(documents).select("doc_id", "text").mapInPandas(
        compute,
        "doc_id long, n_shingles long, set_1 long, set_2 long, signature binary, bands array<long>",
    )


def _similar_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edges that connect members of a meeting whose signatures agree enough."""
    for batch in whole_groups(batches, "meeting"):
        meeting = batch["meeting"].to_numpy()
        members = batch["doc_id"].to_numpy()
        slots = np.frombuffer(b"".join(batch["signature"]), np.uint8).reshape(-1, SLOTS)
        left, right, lag = [], [], 1
        at = np.arange(len(batch))
        while True:
            at = at[at + lag < len(batch)]
            at = at[meeting[at] == meeting[at + lag]]
            if not len(at):
                break
            for part in np.array_split(at, -(-len(at) // 100_000)):
                alike = part[(slots[part] == slots[part + lag]).sum(axis=1) >= AGREEING_SLOTS]
                left.append(alike)
                right.append(alike + lag)
            lag += 1
        if left:
            root = roots(len(batch), np.concatenate(left), np.concatenate(right))
            edges = pd.DataFrame({"a": members, "b": members[root]})
            yield edges[edges["a"] != edges["b"]].drop_duplicates()


def _candidate_edges(representatives: DataFrame) -> DataFrame:
    buckets = representatives.select("doc_id", F.posexplode("bands").alias("band", "value")).select(
        "doc_id", F.xxhash64("band", "value").alias("bucket")
    )
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = buckets.join(shared, "bucket").join(representatives.select("doc_id", "signature"), "doc_id")
    met = meet_in_blocks(members, "bucket", F.ceil(F.col("n") / (2 * BUCKET_BLOCK)), "doc_id")
    return met.select("meeting", "doc_id", "signature").mapInPandas(_similar_signatures, "a long, b long").distinct()


def _family_roots(sizes: np.ndarray, hashes: np.ndarray, percent: int) -> np.ndarray:
    """The first text linked, also through others, with each text of a family.

    One text is compared with all at a time. Once every text outside the largest group
    had its turn, no two unconnected texts are left uncompared.
    """
    n = len(sizes)
    ends = np.cumsum(sizes)
    _, codes = np.unique(hashes, return_inverse=True)
    group, waiting = np.arange(n), np.ones(n, dtype=bool)
    present = np.zeros(len(hashes), dtype=bool)
    while True:
        largest = np.bincount(group, minlength=n).argmax()
        outside = np.flatnonzero(waiting & (group != largest))
        if not len(outside):
            return group
        one = outside[0]
        waiting[one] = False
        own = codes[ends[one] - sizes[one] : ends[one]]
        present[own] = True
        common = np.add.reduceat(present[codes], ends - sizes, dtype=np.int64)
        present[own] = False
        linked = group[100 * common >= percent * (sizes + sizes[one] - common)]
        group[np.isin(group, linked)] = min(linked.min(), group[one])


def _verified_edges(family_texts: DataFrame, words: int, percent: int) -> DataFrame:
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, "meeting"):
            for _, family in batch.groupby("meeting", sort=False):
                members, texts = family["doc_id"].to_numpy(), family["text"].tolist()
                sizes, hashes = [], []
                for part in text_slices(texts):
                    text_of, found = shingle_sets(texts[part], words)
                    sizes.append(np.bincount(text_of, minlength=len(texts[part])))
                    hashes.append(found)
                root = _family_roots(np.concatenate(sizes), np.concatenate(hashes), percent)
                edges = pd.DataFrame({"a": members, "b": members[root]})
                yield edges[edges["a"] != edges["b"]]

    return family_texts.select("meeting", "doc_id", "text").mapInPandas(verify, "a long, b long")


def _groups(spark: SparkSession, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``row_id, n_shingles, component`` for ``documents (doc_id, text)`` whose doc_ids are row ids."""
    prints = cut_lineage(spark, _fingerprints(documents, words), "fingerprints")
    same_set = (
        prints.where("n_shingles > 0").groupBy("set_1", "set_2").agg(F.min("doc_id").alias("representative"))
    )
    same_set = cut_lineage(spark, same_set, "sets")
    representatives = prints.join(same_set.select(F.col("representative").alias("doc_id")), "doc_id", "left_semi")
    families = connected_components(spark, _candidate_edges(representatives)).toDF("doc_id", "family")
    members = families.join(prints.select("doc_id", "n_shingles"), "doc_id")
    totals = members.groupBy("family").agg(F.sum("n_shingles").alias("shingles"))
    texts = documents.select("doc_id", "text").join(members.join(totals, "family"), "doc_id")
    met = meet_in_blocks(texts, "family", F.ceil(F.col("shingles") / (2 * FAMILY_BLOCK)), "doc_id")
    groups = connected_components(spark, _verified_edges(met, words, percent))
    groups = groups.toDF("representative", "component")
    result = prints.select("doc_id", "n_shingles", "set_1", "set_2")
    component = same_set.join(groups, "representative", "left").select(
        "set_1", "set_2", F.coalesce("component", "representative").alias("component")
    )
    found = result.where("n_shingles > 0").join(component, ["set_1", "set_2"])
    return found.unionByName(result.where("n_shingles = 0").withColumn("component", F.col("doc_id"))).select(
        F.col("doc_id").alias("row_id"), "n_shingles", "component"
    )


def _row_duplicates(spark: SparkSession, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """``row_id, doc_id, n_shingles, component_id, kept`` for each of ``rows (row_id, doc_id, text)``."""
    groups = _groups(spark, rows.select(F.col("row_id").alias("doc_id"), "text"), words, percent)
    members = cut_lineage(spark, groups.join(rows.select("row_id", "doc_id"), "row_id"), "members")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    first = members.groupBy("component").agg(F.min(order).alias("first"))
    return members.join(first, "component").select(
        "row_id",
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("row_id") == F.col("first.row_id")).alias("kept"),
    )


def near_duplicates(
    spark: SparkSession, documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``documents (doc_id, text)``.

    Two documents are linked if the shared part of their shingle sets is at least
    ``percent`` of the union; groups follow links through other documents. The smallest
    doc_id of a group names it, and one row with it is kept. Null texts and texts without
    words have an empty set and no links. Doc_ids may be null or repeated: every row
    counts as a document of its own.
    """
    rows = numbered_rows(spark, documents.select("doc_id", "text")).select("row_id", "row.*")
    return _row_duplicates(spark, rows, words, percent).drop("row_id")


def without_near_duplicates(
    spark: SparkSession, documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row of each group of near duplicates, with all its columns, whatever their names.

    Rows without words, null and empty texts among them, all stay.
    """
    rows = numbered_rows(spark, documents)
    found = _row_duplicates(spark, rows.select("row_id", "row.doc_id", "row.text"), words, percent)
    return rows.join(found.where("kept").select("row_id"), "row_id", "left_semi").select("row.*")
