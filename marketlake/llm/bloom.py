"""A blocked Bloom filter as a table: one row of four 64-bit words per block.

A key sets one bit in each word of a single block, so a probe is one equality join on
the block. The table never exceeds its number of blocks, however many keys it holds,
which makes it safe to broadcast; more keys only let more false hits through, so an
exact join must follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 32,768 blocks of 256 bits: about 2 MB broadcast, 10 bits a key for 800,000 keys.
BLOCKS = 1 << 15
WORDS = 4


def _block(key: Column) -> Column:
    return key.bitwiseAND(F.lit(BLOCKS - 1)).cast("int")


def _bit(key: Column, word: int) -> Column:
    at = F.shiftrightunsigned(key, 16 + 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), at)


def bloom_filter(keys: DataFrame, key: str) -> DataFrame:
    """The filter over the 64-bit hashes in column ``key``; nulls are left out."""
    hashed = keys.where(F.col(key).isNotNull()).select(F.col(key).alias("k"))
    return hashed.groupBy(_block(F.col("k")).alias("bloom_block")).agg(
        *(F.bit_or(_bit(F.col("k"), i)).alias(f"bloom_{i}") for i in range(WORDS))
    )


def with_possible_hit(rows: DataFrame, key: str, bloom: DataFrame, hits_only: bool = False) -> DataFrame:
    """Mark rows whose 64-bit hash may be in the filter, or keep only those."""
    probed = rows.join(
        F.broadcast(bloom),
        _block(F.col(key)) == F.col("bloom_block"),
        "inner" if hits_only else "left",
    )
    hit = F.lit(True)
    for i in range(WORDS):
        hit = hit & (F.col(f"bloom_{i}").bitwiseAND(_bit(F.col(key), i)) != 0)
    names = ["bloom_block", *(f"bloom_{i}" for i in range(WORDS))]
    if hits_only:
        return probed.where(hit).drop(*names)
    return probed.withColumn("possible_hit", F.coalesce(hit, F.lit(False))).drop(*names)
