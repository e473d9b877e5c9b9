"""Pack documents into as few fixed-length token sequences as possible.

Only lengths decide where a piece goes, so the plan is made from the histogram of
piece lengths: at most ``capacity`` numbers, however many documents there are.

- Pieces above a third of the capacity fit at most twice into a sequence. The longest
  is paired with the longest that still fits, which leaves the fewest sequences.
- Shorter pieces follow, longest first, each into the tightest gap that holds it.

The plan lists runs of equal sequences. Each piece then finds its place from its rank
among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.encoding import text_encoder
from marketlake.llm.texts import with_long_texts
from marketlake.runtime import cut_lineage

CAPACITY = 2048
END_ID = 0
# Parts in which pieces of one length are ranked, so that no length is one task's work.
RANK_PARTS = 256


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Encode ``documents (doc_id, text)`` and cut those that exceed ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32, ids``. Each document ends with
    id 0; a null or empty text is that one id. All pieces of a cut document are full
    except the first.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_file)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = []
                for doc_id, text in batch.iloc[at : at + 1000][["doc_id", "text"]].itertuples(index=False):
                    ids = encoder.encode(text) + end
                    total = len(ids) // 4
                    edges = [0, *range(total % capacity or min(capacity, total), total + 1, capacity)]
                    for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                        part = ids[4 * start : 4 * stop]
                        rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), part))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return with_long_texts(documents).select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    )


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """Runs of equal sequences: how many, and their pieces as (length, how many of it).

    The number of runs is bounded by the capacity: every step uses up either a length
    or a run, and splits at most one run.
    """
    left = {length: n for length, n in histogram.items() if n}
    open_runs: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    gaps: list[int] = []

    def add(gap: int, n: int, pieces: list[tuple[int, int]]) -> None:
        if n:
            if gap not in open_runs:
                open_runs[gap] = []
                insort(gaps, gap)
            open_runs[gap].append((n, pieces))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        n = left[longest]
        fits = [length for length in large if length <= capacity - longest]
        if not fits:
            add(capacity - longest, n, [(longest, 1)])
            used = {longest: n}
        elif fits[-1] == longest:
            add(capacity - 2 * longest, n // 2, [(longest, 2)])
            used = {longest: n - n % 2}
            if n == 1:
                partner = fits[-2] if len(fits) > 1 else None
                pieces = [(longest, 1)] + ([(partner, 1)] if partner else [])
                add(capacity - longest - (partner or 0), 1, pieces)
                used = {longest: 1} | ({partner: 1} if partner else {})
        else:
            pairs = min(n, left[fits[-1]])
            add(capacity - longest - fits[-1], pairs, [(longest, 1), (fits[-1], 1)])
            used = {longest: pairs, fits[-1]: pairs}
        for length, count in used.items():
            left[length] -= count
            if not left[length]:
                large.remove(length)
                del left[length]

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = capacity // length
                add(capacity - each * length, n // each, [(length, each)])
                add(capacity - n % each * length, 1 if n % each else 0, [(length, n % each)])
                break
            gap = gaps[at]
            runs = open_runs[gap]
            count, pieces = runs.pop()
            if not runs:
                del open_runs[gap]
                gaps.pop(at)
            each = min(gap // length, n)
            full = min(count, n // each)
            add(gap - each * length, full, [*pieces, (length, each)])
            add(gap, count - full, pieces)
            n -= full * each
    return [run for gap in gaps for run in open_runs[gap]]


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, one part of a length at a time."""
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int")
    parts = pieces.withColumn("part", part)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        parts.groupBy("length", "part")
        .count()
        .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    return (
        parts.withColumn("rank", F.row_number().over(within) - 1)
        .join(sizes, ["length", "part"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .drop("part", "before")
    )


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each of ``pieces (doc_id, piece, length, ...)`` a ``sequence_id`` and ``offset``.

    Offsets run without gaps from 0. Lengths lie between 1 and the capacity. Repeated
    rows are packed as separate pieces; no rows give no rows. ``pieces`` is read
    twice, so it should be a stored table.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, taken, sequences = [], dict.fromkeys(histogram, 0), 0
    for count, run in plan_sequences(histogram, capacity):
        offset = 0
        for length, each in run:
            slots.append((length, taken[length], sequences, each, offset))
            taken[length] += count * each
            offset += length * each
        sequences += count
    slots.sort()
    table = np.array(slots, dtype=np.int64).reshape(-1, 5)
    lengths, first_rank, first_sequence, each, first_offset = table.T
    span = 1 << 48  # above any rank
    keys = lengths * span + first_rank

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slot = np.searchsorted(keys, length.to_numpy() * span + rank.to_numpy(), side="right") - 1
        step = rank.to_numpy() - first_rank[slot]
        return pd.DataFrame(
            {
                "sequence_id": first_sequence[slot] + step // each[slot],
                "offset": first_offset[slot] + step % each[slot] * length.to_numpy(),
            }
        )

    return _ranked(pieces).withColumn("slot", place("length", "rank")).select("*", "slot.*").drop("slot", "rank")


def packed_documents(spark: SparkSession, documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where each piece of ``documents (doc_id, text)`` lies in the packed sequences."""
    pieces = token_pieces(documents, tokenizer_file).drop("ids")
    return pack(spark, cut_lineage(spark, pieces, "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
