"""Groups of near-duplicate vectors, found with randomly rotated binary codes.

A vector is rotated at random several times and only the signs of its components are
stored, in two halves from independent rotations. Each half, turned back, is a rough copy
of the vector, stored with a correction factor: how far the copy reaches in the vector's
own direction. The first copy of one vector and the second copy of another then give an
unbiased estimate of their cosine and a bound on its error. Only vectors with a pair whose
bound reaches the threshold are fetched whole, to compute such pairs in double precision.

Which vectors are compared is decided by slices of the same codes, one per table: vectors
that share a slice meet. There are enough tables that a pair at the threshold misses all
of them about once in a million, and slices grow with the number of vectors, so that the
vectors met by each grow far slower than the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.groups import connected_components, meet_in_blocks, roots, whole_groups
from marketlake.runtime import cut_lineage

THRESHOLD = 0.95
MISSED = 1e-6  # chance that a pair at the threshold shares no table's code
MET_AT_ONCE = 50  # unrelated vectors that share a code, on average
BLOCK = 1_000  # vectors of one code compared in one task, per block
BOUND = 5.0  # standard errors of the estimate that a pair may lie below the threshold
ROUNDING = 1e-6  # what storing the factors in single precision may change


@lru_cache(maxsize=4)
def _rotations(size: int, count: int) -> np.ndarray:
    """Random rotations side by side, the same in every task."""
    random = np.random.default_rng(7)
    turns = []
    for _ in range(count):
        q, r = np.linalg.qr(random.standard_normal((size, size)))
        turns.append(q * np.sign(np.diag(r)))
    return np.concatenate(turns, axis=1)


def code_layout(vectors: int, threshold: float = THRESHOLD) -> tuple[int, int]:
    """Tables and bits a code for so many vectors."""
    bits = max(4, round(math.log2(max(vectors, 1) / MET_AT_ONCE + 1)))
    shared = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(MISSED) / math.log(1 - shared)), bits


def _unit(vectors: pd.Series) -> np.ndarray:
    data = np.stack(vectors.to_list()).astype(np.float64)
    return data / np.linalg.norm(data, axis=1, keepdims=True)


@dataclass(frozen=True)
class SignCodes:
    """Codes of vectors of ``size`` components, for ``tables`` slices of ``bits`` bits."""

    size: int
    tables: int
    bits: int

    @property
    def rotations(self) -> int:
        """An even number, with a sign for every bit of the slices."""
        return 2 * math.ceil(self.tables * self.bits / (2 * self.size))

    def _copies(self, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both rough copies of each vector, from its signs."""
        turned, half = _rotations(self.size, self.rotations), self.size * self.rotations // 2
        scale = half / math.sqrt(self.size)
        spread = np.where(signs, 1.0, -1.0)
        return spread[:, :half] @ turned[:, :half].T / scale, spread[:, half:] @ turned[:, half:].T / scale

    def encode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Packed signs of each vector, and the correction factors of its two copies."""
        signs = unit @ _rotations(self.size, self.rotations) > 0
        factors = np.stack([(copy * unit).sum(axis=1) for copy in self._copies(signs)], axis=1)
        return np.packbits(signs, axis=1), factors.astype(np.float32)

    def _signs(self, packed: np.ndarray) -> np.ndarray:
        return np.unpackbits(packed, axis=1, count=self.size * self.rotations).astype(bool)

    def slices(self, packed: np.ndarray) -> np.ndarray:
        """The value of each table's slice."""
        used = self._signs(packed)[:, : self.tables * self.bits].reshape(len(packed), self.tables, self.bits)
        return used @ (1 << np.arange(self.bits, dtype=np.int64))

    def estimators(self, packed: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both copies of each vector, corrected, and how much noise each holds.

        The product of one vector's first and another's second copy estimates their cosine.
        What a copy holds beside its vector's direction is noise, in any other direction.
        """
        copies = [copy / factors[:, i : i + 1] for i, copy in enumerate(self._copies(self._signs(packed)))]
        noise = np.stack([np.maximum((copy**2).sum(axis=1) - 1, 0) for copy in copies], axis=1)
        return *copies, noise

    def possible(self, first: np.ndarray, second: np.ndarray, noise: np.ndarray, threshold: float) -> np.ndarray:
        """For every two vectors, whether their cosine may reach the threshold."""
        one, other = noise.T
        error = (1 - threshold**2) * np.add.outer(one, other) + np.multiply.outer(one, other)
        return first @ second.T + BOUND * np.sqrt(error / max(1, self.size - 1)) >= threshold - ROUNDING


def _candidates(codes: SignCodes, rows: pd.DataFrame, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each meeting, the pairs of rows that the codes leave open and that meet in no earlier table.

    Two blocks of a bucket also meet among themselves, in a meeting of their own.
    """
    packed = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
    first, second, noise = codes.estimators(packed, np.stack(rows["factors"].to_list()).astype(np.float64))
    slices, block, table = codes.slices(packed), rows["block"].to_numpy(), rows["table"].to_numpy()
    ends = np.flatnonzero(np.diff(rows["meeting"].to_numpy())) + 1
    for start, end in zip([0, *ends], [*ends, len(rows)], strict=True):
        own = slice(start, end)
        possible = codes.possible(first[own], second[own], noise[own], threshold)
        left, right = (side + start for side in np.nonzero(np.triu(possible, k=1)))
        if len(left) and (block[own] != block[start]).any():
            across = block[left] != block[right]
            left, right = left[across], right[across]
        for earlier in range(table[start] if len(left) else 0):
            new = slices[left, earlier] != slices[right, earlier]
            left, right = left[new], right[new]
        if len(left):
            yield left, right


def _linked(unit: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs reach the threshold in double precision."""
    parts = len(left) // 100_000 + 1
    pairs = zip(np.array_split(left, parts), np.array_split(right, parts), strict=True)
    return np.concatenate([np.einsum("ij,ij->i", unit[a], unit[b]) for a, b in pairs]) >= threshold


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors (vec_id, embedding)``.

    Vectors are linked if their cosine is at least ``threshold``; ``n_links`` counts the
    other vectors linked directly, the smallest vec_id reachable over links names the
    group and is kept. A vector that is null, zero or holds null or non-finite
    components links with nothing, one of another length than most only with its equals. Vec_ids are expected
    to be unique and not null. Equal vectors are compared once, as one.
    """
    value = F.col("embedding")
    finite = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, value).alias("embedding"))
    same = (
        rows.where("embedding is not null")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("vector"), F.count("*").alias("copies"))
    )
    same = cut_lineage(spark, same, "vectors")
    lengths = same.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, count = lengths or (1, 0)
    codes = SignCodes(size, *code_layout(count, threshold))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                packed, factors = codes.encode(_unit(batch["embedding"]))
                yield batch[["vector"]].assign(
                    code=[c.tobytes() for c in packed], factors=list(factors), slices=list(codes.slices(packed))
                )

    coded = same.where(F.size("embedding") == size).select("vector", "embedding").mapInPandas(
        encode, "vector long, code binary, factors array<float>, slices array<long>"
    )
    coded = cut_lineage(spark, coded, "codes")
    keys = coded.select("vector", F.posexplode("slices").alias("table", "slice"))
    sizes = keys.groupBy("table", "slice").agg(F.count("*").alias("n")).where("n > 1")
    members = keys.join(sizes, ["table", "slice"]).join(coded.drop("slices"), "vector")
    members = members.withColumn("bucket", F.xxhash64("table", "slice"))
    met = meet_in_blocks(members, "bucket", F.ceil(F.col("n") / (2 * BLOCK)), "vector")
    met = met.select("meeting", "block", "table", "vector", "code", "factors")

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, "meeting"):
            for left, right in _candidates(codes, batch, threshold):
                yield batch.iloc[np.union1d(left, right)]

    # Only vectors with a pair left open take part again, now whole.
    undecided = cut_lineage(spark, met.mapInPandas(choose, met.schema), "undecided")
    whole = undecided.join(same, "vector").repartition("meeting").sortWithinPartitions("meeting", "vector")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, "meeting"):
            unit, ids, copies = _unit(batch["embedding"]), batch["vector"].to_numpy(), batch["copies"].to_numpy()
            for left, right in _candidates(codes, batch, threshold):
                linked = _linked(unit, left, right, threshold)
                rows, pair = np.unique([left[linked], right[linked]], return_inverse=True)
                if len(rows):
                    left, right = pair.reshape(2, -1)
                    links = np.bincount(left, copies[rows[right]], len(rows))
                    links += np.bincount(right, copies[rows[left]], len(rows))
                    first = rows[roots(len(rows), left, right)]
                    yield pd.DataFrame({"a": ids[rows], "b": ids[first], "links": links.astype(np.int64)})

    found = whole.mapInPandas(link, "a long, b long, links long")
    found = cut_lineage(spark, found, "links")
    links = found.groupBy(F.col("a").alias("vector")).agg(F.sum("links").alias("links"))
    groups = connected_components(spark, found.select("a", "b")).toDF("vector", "component")
    known = same.join(links, "vector", "left").join(groups, "vector", "left").select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vector").alias("component_id"),
    )
    usable_rows = rows.where("embedding is not null").join(known, "embedding")
    others = rows.where("embedding is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return (
        usable_rows.select("vec_id", "n_links", "component_id")
        .unionByName(others)
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
