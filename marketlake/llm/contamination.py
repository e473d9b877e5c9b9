"""Find benchmark passages in documents, also where some of their words were changed.

Short runs of words are hashed under two masks, one of which skips a word. However the
changed words lie, a passage that agrees in 80 % of its words keeps a run that one of
the masks finds. Equal hashes only say where a document and a benchmark item may
overlap; there all their words are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.bloom import bloom_filter, with_possible_hit
from marketlake.runtime import cut_lineage

# Words looked at (1) and skipped (0).
MASKS = ("11111", "111011")
SHORTEST_SEEDED = 5  # words; shorter items only match texts that hold nothing else
SHORTEST_CHANGED = 12  # words; in shorter items all words must be equal
SHORTEST_OVERLAP = 13
# Scripts written without spaces between words; their characters stand for words.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
AGREEMENT = 80  # percent of the words of an overlap


def _word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words of a text, punctuation aside."""
    spaced = F.regexp_replace(F.lower(text), UNSPACED, " $1 ")
    plain = F.trim(F.regexp_replace(spaced, r"[^\p{L}\p{N}]+", " "))
    return F.transform(F.split(plain, " "), lambda word: F.xxhash64(word))


def _seeds(rows: DataFrame, row_id: str, position: str) -> DataFrame:
    """``row_id, position, seed`` for each run of ``words`` and mask."""
    runs = rows.select(row_id, "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias(position))
    at = F.col(position)
    seeds = [
        F.when(
            at + len(mask) <= F.size("words"),
            F.xxhash64(F.lit(number), *(F.get("words", at + i) for i, looked_at in enumerate(mask) if looked_at == "1")),
        )
        for number, mask in enumerate(MASKS)
    ]
    return runs.select(row_id, position, F.explode(F.array(*seeds)).alias("seed")).where("seed is not null")


def _longest_overlap(equal: Column) -> Column:
    """``overlap_words, equal_words`` of the longest stretch in which enough words agree.

    ``equal`` holds the positions of agreeing words in order. A stretch begins and ends
    with one; what lies outside it does not count against it.
    """
    # With k earlier agreeing words, a word's level is 100 k - 80 position. A stretch
    # agrees enough if its last level is at most 20 below its first, so the longest one
    # begins where the level is lower than ever before.
    start = "struct<level: bigint, at: int, k: int>"
    overlap = "struct<overlap_words: int, equal_words: int>"

    def step(state: Column, at: Column) -> Column:
        k = state["k"]
        level = k.cast("long") * 100 - at.cast("long") * AGREEMENT
        own = F.struct(level.alias("level"), at.alias("at"), k.alias("k"))
        lowest = F.size(state["starts"]) == 0
        lowest = lowest | (level < F.try_element_at(state["starts"], F.lit(-1))["level"])
        starts = F.when(lowest, F.concat(state["starts"], F.array(own))).otherwise(state["starts"])
        first = F.filter(starts, lambda s: s["level"] <= level + (100 - AGREEMENT))[0]
        found = F.struct((at - first["at"] + 1).alias("overlap_words"), (k - first["k"] + 1).alias("equal_words"))
        return F.struct((k + 1).alias("k"), starts.alias("starts"), F.greatest(state["best"], found).alias("best"))

    none = F.struct(
        F.lit(0).alias("k"),
        F.array().cast(f"array<{start}>").alias("starts"),
        F.struct(F.lit(0).alias("overlap_words"), F.lit(0).alias("equal_words")).cast(overlap).alias("best"),
    )
    return F.aggregate(equal, none, step, lambda state: state["best"])


def _compared(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_key, item_id, overlap`` for each document and item found in it.

    Texts and items go by hashes of their content, so missing or repeated ids do no
    harm. Equal hashes of different texts would only cost a comparison.
    """
    items = benchmark.where("text is not null").select("item_id", _word_hashes(F.col("text")).alias("words"))
    items = items.withColumn("item_key", F.xxhash64("words"))
    short = items.where((F.size("words") < SHORTEST_SEEDED) & (F.element_at("words", 1) != F.xxhash64(F.lit(""))))
    items = items.where(F.size("words") >= SHORTEST_SEEDED)
    texts = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    item_seeds = _seeds(items.dropDuplicates(["item_key"]), "item_key", "item_at")
    seeds = _seeds(texts.select("text_key", _word_hashes(F.col("text")).alias("words")), "text_key", "doc_at")
    possible = with_possible_hit(seeds, "seed", bloom_filter(item_seeds, "seed"), hits_only=True)
    hits = possible.join(item_seeds, "seed").select(
        "text_key", "item_key", (F.col("doc_at") - F.col("item_at")).alias("shift")
    )
    hits = cut_lineage(documents.sparkSession, hits.distinct(), "alignments")
    aligned = hits.groupBy("text_key", "item_key").agg(F.collect_list("shift").alias("shifts"))

    # Only texts that have a hit are shuffled.
    hit_texts = with_possible_hit(texts, "text_key", bloom_filter(hits, "text_key"), hits_only=True)
    pairs = (
        hit_texts.select("doc_id", "text_key", _word_hashes(F.col("text")).alias("doc_words"))
        .join(aligned, "text_key")
        .join(items.withColumnRenamed("words", "item_words"), "item_key")
    )

    def overlap(shift: Column) -> Column:
        first = F.greatest(F.lit(0), -shift)
        last = F.least(F.size("item_words"), F.size("doc_words") - shift) - 1
        return _longest_overlap(
            F.filter(F.sequence(first, last), lambda at: F.get("item_words", at) == F.get("doc_words", at + shift))
        )

    size = F.size("item_words")
    long_enough = F.col("overlap.overlap_words") >= F.least(F.lit(SHORTEST_OVERLAP), size)
    unchanged = (size >= SHORTEST_CHANGED) | (F.col("overlap.equal_words") == size)
    found = (
        pairs.withColumn("overlap", F.array_max(F.transform("shifts", overlap)))
        .where(long_enough & unchanged)
        .select("doc_id", "text_key", "item_id", "overlap")
    )
    if short.isEmpty():
        return found
    whole = texts.select("doc_id", "text_key", F.xxhash64(_word_hashes(F.col("text"))).alias("item_key"))
    size = F.size("words")
    return found.unionByName(
        whole.join(short, "item_key").select(
            "doc_id", "text_key", "item_id", F.struct(size.alias("overlap_words"), size.alias("equal_words")).alias("overlap")
        )
    )


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, overlap_words, equal_words``.

    Takes ``documents (doc_id, text)`` and ``benchmark (item_id, text)``. An item is
    found where at least 13 aligned words overlap (all twelve for an item of twelve) and
    80 % of them are equal. Shorter items must occur word for word; those of fewer than
    five words only match texts that hold nothing else. Null texts and texts without words
    match nothing. Each document and item appear once, with their longest overlap; clean
    documents do not appear. Rows with equal ids count as one document.
    """
    found = _compared(documents, benchmark).groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))
    return found.select("doc_id", "item_id", "overlap.*")


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns."""
    found = _compared(documents, benchmark).select("text_key").distinct()
    return documents.join(found, F.xxhash64(documents["text"]) == found["text_key"], "left_anti")
