"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation learned from a sample turns each vector into bits that mostly agree for near
vectors. Each byte of the codes has an index of its own. If two codes differ in at most
``radius`` bits, they differ in at most ``radius / bytes`` bits in one of their bytes, so
looking up the near values of every byte retrieves every code within the radius. The
vectors found are then ranked by their true distances.

The index stays spread over the cluster. Queries visit every part of it in blocks of
bounded size, and each task returns only its nearest vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.runtime import cut_lineage

NEAREST = 10
LONGEST_CODE = 256  # bits
SAMPLED_NUMBERS = 1_500_000  # components of the vectors that rotation and radius are learned from
TESTED = 400  # sampled vectors whose neighbours set the radius
WITHIN_RADIUS = 0.97  # share of the sample's true neighbours that the radius takes in
QUERY_NUMBERS = 2_000_000  # components of the queries that visit the index together


@dataclass(frozen=True)
class Coder:
    """Turns vectors into codes; ``radius`` is how far the codes of neighbours lie apart."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def learn_codes(sample: np.ndarray, rows: int, nearest: int = NEAREST) -> Coder:
    """Rotation and radius for an index of ``rows`` vectors, from a sample of them.

    The rotation starts from the main directions and is turned until the rotated vectors
    lie as close as possible to the corners of a cube, whose signs are the codes.
    """
    sample = np.unique(sample, axis=0)
    random = np.random.default_rng(5)
    size = sample.shape[1]
    bits = min(size, LONGEST_CODE)
    centre = sample.mean(axis=0)
    main = np.linalg.eigh((sample - centre).T @ (sample - centre))[1][:, ::-1][:, :bits]
    flat = (sample - centre) @ main
    turn = np.linalg.qr(random.standard_normal((bits, bits)))[0]
    for _ in range(30):
        left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0))
        turn = left @ right
    coder = Coder(centre, main @ turn, bits)
    if len(sample) < 2:
        return coder
    # The nearest vectors of the whole index are fewer in a sample of it.
    near = min(len(sample) - 1, max(1, round(nearest * len(sample) / max(rows, 1))))
    codes, apart = coder.codes(sample), []
    for one in random.permutation(len(sample))[:TESTED]:
        distance = ((sample - sample[one]) ** 2).sum(axis=1)
        distance[one] = np.inf
        found = np.argpartition(distance, near - 1)[:near]
        apart.append(np.bitwise_count(codes[found] ^ codes[one]).sum(axis=1))
    return replace(coder, radius=int(np.ceil(np.quantile(np.concatenate(apart), WITHIN_RADIUS))))


@lru_cache(maxsize=9)
def _near_bytes(bits: int) -> list[np.ndarray]:
    """For each byte, all bytes that differ from it in at most ``bits`` bits."""
    values = np.arange(256, dtype=np.uint8)
    return [np.flatnonzero(np.bitwise_count(values ^ value) <= bits) for value in values]


class ByteIndex:
    """The codes of some vectors, indexed by the value of each of their bytes."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        self.near = _near_bytes(min(8, radius // codes.shape[1]))
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = [np.searchsorted(np.sort(column), np.arange(257)) for column in codes.T]
        self._lists: dict[tuple[int, int], np.ndarray] = {}

    def _with_near_byte(self, at: int, value: int) -> np.ndarray:
        if (at, value) not in self._lists:
            starts = self.starts[at]
            runs = [self.order[starts[v] : starts[v + 1], at] for v in self.near[value]]
            self._lists[at, value] = np.concatenate(runs)
        return self._lists[at, value]

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """Positions of all codes that differ from ``code`` in at most ``radius`` bits."""
        possible = np.zeros(len(self.codes), dtype=bool)
        for at, value in enumerate(code.tolist()):
            possible[self._with_near_byte(at, value)] = True
        found = np.flatnonzero(possible)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(axis=1, dtype=np.int64) <= self.radius]


def _first(found: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """The nearest rows, ties to the smaller vec_id."""
    if len(found) > nearest:
        found = found[found["score"] <= np.partition(found["score"].to_numpy(), nearest - 1)[nearest - 1]]
    return found.sort_values(["score", "vec_id", "row_id"]).head(nearest)


def _search(spark: SparkSession, index: DataFrame, queries: pd.DataFrame, coder: Coder, nearest: int) -> DataFrame:
    """``query_row, row_id, vec_id, score``: the nearest vectors that each task found for each query."""
    shared = spark.sparkContext.broadcast((queries["row_id"].to_numpy(), _stack(queries["embedding"]), coder))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, vectors, coder = shared.value
        codes = coder.codes(vectors)
        best: dict[int, pd.DataFrame] = {}
        for batch in batches:
            if not len(batch):
                continue
            stored = np.frombuffer(b"".join(batch["code"]), np.uint8).reshape(len(batch), -1)
            own, ids, row_ids = _stack(batch["embedding"]), batch["vec_id"].to_numpy(), batch["row_id"].to_numpy()
            part = ByteIndex(stored, coder.radius)
            for query, (row, vector, code) in enumerate(zip(rows, vectors, codes, strict=True)):
                at = part.within_radius(code)
                at = at[row_ids[at] != row]
                if len(at):
                    score = np.sqrt(((own[at] - vector) ** 2).sum(axis=1))
                    if len(at) > nearest:
                        close = score <= np.partition(score, nearest - 1)[nearest - 1]
                        at, score = at[close], score[close]
                    found = pd.DataFrame({"row_id": row_ids[at], "vec_id": ids[at], "score": score})
                    best[query] = _first(pd.concat([best[query], found]) if query in best else found, nearest)
        for query, found in best.items():
            yield found.assign(query_row=rows[query])[["query_row", "row_id", "vec_id", "score"]]

    return index.mapInPandas(visit, "query_row long, row_id long, vec_id long, score double")


def _search_in_blocks(
    spark: SparkSession, index: DataFrame, queries: DataFrame, size: int, coder: Coder, nearest: int
) -> DataFrame:
    """The nearest vectors over all tasks, ranked, for any number of queries."""
    blocks = max(1, math.ceil(queries.count() * size / QUERY_NUMBERS))
    found = []
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("row_id"), F.lit(blocks)) == block).toPandas()
        if len(own):
            found.append(cut_lineage(spark, _search(spark, index, own, coder, nearest), "nearest"))
    none = "query_row long, row_id long, vec_id long, score double"
    every = found[0] if found else spark.createDataFrame([], none)
    for more in found[1:]:
        every = every.union(more)
    order = Window.partitionBy("query_row").orderBy("score", "vec_id", "row_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)


def nearest_vectors(
    spark: SparkSession, vectors: DataFrame, is_query: Column, nearest: int = NEAREST
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest rows of ``vectors (vec_id, embedding)`` to some of them.

    Rows for which ``is_query`` holds are the queries; every other row is a candidate, a
    query for the others too. ``score`` is the Euclidean distance in double precision;
    ties go to the smaller vec_id. Some neighbours whose codes lie further apart than the
    learned radius are missed; a query with too few vectors inside it is compared with
    all, so each gets ``nearest`` rows if there are as many.

    Rows without a vec_id and vectors that are null, empty, zero or hold null or non-finite
    components take no part, nor do vectors of another length than most have. Repeated rows
    are vectors of their own and find each other. Extra columns are ignored; an empty table
    gives no rows.
    """
    value = F.col("embedding")
    finite = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0))
    rows = rows.select(F.col("vec_id").cast("long"), "embedding", is_query.alias("is_query"))
    lengths = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, count = lengths
    rows = rows.where(F.size("embedding") == size)
    sampled = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(2, SAMPLED_NUMBERS // size))
    coder = learn_codes(_stack(sampled.select("embedding").toPandas()["embedding"]), count, nearest)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(code=[c.tobytes() for c in coder.codes(_stack(batch["embedding"]))])

    numbered = rows.withColumn("row_id", F.monotonically_increasing_id())
    index = cut_lineage(
        spark,
        numbered.mapInPandas(encode, "vec_id long, embedding array<double>, is_query boolean, row_id long, code binary"),
        "index",
    )
    queries = index.where("is_query").select("row_id", "vec_id", "embedding")
    found = _search_in_blocks(spark, index, queries, size, coder, nearest)
    found = cut_lineage(spark, found, "ranked")
    enough = found.where(F.col("rank") == min(nearest, count - 1)).select(F.col("query_row").alias("row_id"))
    few = queries.join(enough, "row_id", "left_anti")
    everywhere = replace(coder, radius=8 * math.ceil(coder.rotation.shape[1] / 8))
    again = _search_in_blocks(spark, index, few, size, everywhere, nearest) if count > 1 else found.limit(0)
    found = found.join(few.select(F.col("row_id").alias("query_row")), "query_row", "left_anti").unionByName(again)
    ids = queries.select(F.col("row_id").alias("query_row"), F.col("vec_id").alias("query_id"))
    return found.join(ids, "query_row").select("query_id", "rank", "vec_id", "score")
