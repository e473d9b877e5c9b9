"""Work on groups of rows in Python without ever holding an unbounded group.

A large group is cut into blocks, and every two blocks meet in a task of their own, so
each pair of its rows still meets somewhere. Inside a task, links between rows leave as
a few edges that keep connected rows connected, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.runtime import cut_lineage


def meet_in_blocks(rows: DataFrame, group: str, blocks: Column, member: str) -> DataFrame:
    """Rows with a ``meeting`` and their ``block``; all rows of a group meet, pair by pair of its blocks.

    ``blocks`` is the number of blocks of the row's group. The rows of a meeting lie
    side by side in one partition.
    """
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))
    return (
        rows.withColumn("blocks", F.greatest(F.lit(1), blocks).cast("long"))
        .withColumn("own", own)
        .withColumn("other", other)
        .withColumn("meeting", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
        .withColumnRenamed("own", "block")
        .drop("blocks", "other")
        .repartition("meeting")
        .sortWithinPartitions("meeting", member)
    )


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Frames that hold only complete groups, from batches sorted by ``key``."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        keys = held[key].to_numpy()
        complete = int(np.argmax(keys == keys[-1]))
        if complete:
            yield held.iloc[:complete]
            held = held.iloc[complete:]
    if held is not None:
        yield held


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first row connected with each of ``n`` rows by the links left-right."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if (before == root).all():
            return root


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``edges (a, b)``; the smallest node names it.

    Repeatedly hangs each node's neighbours below the smallest of them, until every
    component is one star. Each step is a stored table in the shared folder, so a lost
    executor costs one step.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    stars = cut_lineage(spark, edges.where("a <> b").select(low, high).distinct(), "edges")
    before = None
    while True:
        both = stars.union(stars.select("high", "low")).toDF("node", "next")
        centre = both.groupBy("node").agg(F.min("next").alias("m"))
        centre = centre.select("node", F.least("node", "m").alias("m"))
        above = both.join(centre, "node").where("next > node").select(F.col("m").alias("low"), F.col("next").alias("high"))
        above = above.distinct()
        lowest = above.groupBy("high").agg(F.min("low").alias("m"))
        below = above.join(lowest, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("m").alias("low"))
        stars = cut_lineage(spark, below.where("high <> low").select("low", "high").distinct(), "edges")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        stars.select("low", "low").distinct()
    )
