"""A Merkle tree over a dataset, with a proof for each row.

The rows of a group (such as a source) form a tree: every three neighbouring nodes are
hashed into their parent until one is left. The groups' top nodes form one more tree,
whose top identifies the whole dataset. Whoever holds that one hash can check any single
row with the row's proof, the hashes beside its path to the top.

Proofs are found by pointer jumping. At first each node knows the hashes beside itself.
Joined with the nodes its path leads to, it knows a path twice as long, so a tree of a
billion rows takes five joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.runtime import cut_lineage

CHILDREN = 3
LEVELS = 6  # levels hashed together: blocks of 729 nodes
POWERS = [CHILDREN**k for k in range(40)]
STEP = "struct<before: binary, after: binary>"  # the hashes on both sides of a node


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 of a row as hex text: ``-`` for a null, else byte count, ``:`` and value."""
    parts = [F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in (c.cast("string") for c in columns)]
    return F.sha2(F.concat(*parts), 256)


def _placed(spark: SparkSession, rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their ``place`` in the order of their ``tree`` and the tree's number of ``leaves``.

    Rows are sorted over the whole cluster, so a large tree spreads over many tasks.
    """
    in_order = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = cut_lineage(spark, in_order.withColumn("at", F.monotonically_increasing_id()), "in_order")
    task = F.shiftright("at", 33)  # the upper bits number the task, the lower ones its rows
    runs = rows.groupBy("tree", task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "tree", "task", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"), F.sum("n").over(whole).alias("leaves")
    )
    placed = rows.withColumn("task", task).join(runs, ["tree", "task"])
    return placed.withColumn("place", F.col("at") - F.col("first") + F.col("start")).drop("at", "task", "first", "start")


def _parents(nodes: Column) -> Column:
    """The next level above a run of nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / CHILDREN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * CHILDREN + 1, CHILDREN), ""), 256))


def _with_neighbours(level: Column) -> Column:
    """Each node of a level with the hashes beside it."""

    def beside(node: Column, at: Column) -> Column:
        own = at % CHILDREN
        before = F.array_join(F.slice(level, at - own + 1, own), "")
        after = F.array_join(F.slice(level, at + 2, F.lit(CHILDREN - 1) - own), "")
        return F.struct(at.alias("at"), F.struct(F.unhex(before).alias("before"), F.unhex(after).alias("after")).alias("step"))

    return F.transform(level, beside)


def _climb(nodes: DataFrame, extra: list[str]) -> DataFrame:
    """Blocks of neighbouring nodes with all ``levels`` above them, up to six.

    Takes ``tree, leaves, place, hash`` and the columns ``extra``, which stay in ``members``.
    """
    left = F.size(F.filter(F.array(*map(F.lit, POWERS)), lambda p: p < F.col("leaves")))
    blocks = nodes.groupBy("tree", "leaves", F.floor(F.col("place") / POWERS[LEVELS]).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "hash", *extra))).alias("members")
    )
    above = F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), F.least(F.lit(LEVELS), left))
    lowest = F.transform("members", lambda m: m["hash"])
    levels = F.aggregate(
        above,
        F.array(lowest).cast("array<array<string>>"),
        lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))),
    )
    return blocks.withColumn("levels", levels)


def _inner_nodes(blocks: DataFrame, base: int) -> DataFrame:
    """``tree, level, place, path`` of the nodes above the lowest level of blocks and below their top."""
    between = F.slice("levels", F.lit(2), F.greatest(F.lit(0), F.size("levels") - 2))
    inner = blocks.select("tree", "block", F.posexplode(F.transform(between, _with_neighbours)).alias("up", "level"))
    return inner.select("tree", "block", "up", F.explode("level").alias("node")).select(
        "tree",
        (F.col("up") + base + 1).alias("level"),
        (F.col("block") * F.element_at(F.array(*map(F.lit, POWERS[LEVELS - 1 :: -1])), F.col("up") + 1) + F.col("node.at")).alias("place"),
        F.array("node.step").cast(f"array<{STEP}>").alias("path"),
    )


def _jump(nodes: DataFrame, upper: DataFrame, distance: int) -> DataFrame:
    """Nodes with the paths of the nodes ``distance`` levels above them appended."""
    above = upper.select(
        "tree", (F.col("level") - distance).alias("level"), F.col("place").alias("parent"), F.col("path").alias("more")
    )
    parent = F.floor(F.col("place") / POWERS[distance])
    none = F.array().cast(f"array<{STEP}>")
    joined = nodes.withColumn("parent", parent).join(above, ["tree", "level", "parent"], "left")
    return joined.withColumn("path", F.concat("path", F.coalesce("more", none))).drop("parent", "more")


def _trees(spark: SparkSession, rows: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Each row with its ``path`` to the top of its tree, and each tree's ``top``."""
    extra = [c for c in rows.columns if c not in ("tree", "hash")]
    blocks = cut_lineage(spark, _climb(_placed(spark, rows, order), extra), "blocks")
    lowest = F.transform(
        F.arrays_zip("members", _with_neighbours(F.element_at("levels", 1)).alias("beside")),
        lambda m: F.struct(m["members"].alias("member"), m["beside"]["step"].alias("step")),
    )
    step = F.when(F.col("leaves") > 1, F.array("node.step")).otherwise(F.array()).cast(f"array<{STEP}>")
    leaves = blocks.select("tree", "leaves", F.explode(lowest).alias("node")).select(
        "tree", F.lit(0).alias("level"), "node.member.*", step.alias("path")
    )
    inner, tops, base = [_inner_nodes(blocks, 0)], [], 0
    while True:
        done = blocks.select(
            "tree", F.ceil(F.col("leaves") / POWERS[LEVELS]).alias("leaves"), F.col("block").alias("place"),
            F.element_at(F.element_at("levels", -1), 1).alias("hash"),
        )
        tops.append(done.where("leaves = 1").select("tree", F.col("hash").alias("top")))
        open_trees = done.where("leaves > 1")
        if open_trees.isEmpty():
            break
        base += LEVELS
        blocks = cut_lineage(spark, _climb(open_trees, []), "blocks")
        lowest_nodes = blocks.select("tree", "block", F.explode(_with_neighbours(F.element_at("levels", 1))).alias("node"))
        inner.append(
            lowest_nodes.select(
                "tree", F.lit(base).alias("level"), (F.col("block") * POWERS[LEVELS] + F.col("node.at")).alias("place"),
                F.array("node.step").cast(f"array<{STEP}>").alias("path"),
            )
        )
        inner.append(_inner_nodes(blocks, base))
    upper, top = inner[0], tops[0]
    for more in inner[1:]:
        upper = upper.unionByName(more)
    for more in tops[1:]:
        top = top.unionByName(more)
    upper, distance = cut_lineage(spark, upper, "paths"), 1
    while distance < base + LEVELS:
        # The leaves' next jump needs only the nodes on every second level that is left.
        leaves = _jump(leaves, upper, distance)
        upper = _jump(upper.where(F.col("level") % (2 * distance) == 0), upper, distance)
        upper, distance = cut_lineage(spark, upper, "paths"), 2 * distance
    return leaves.drop("level", "place"), cut_lineage(spark, top, "tops")


def build_manifest(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Add ``subroot, root, proof`` to each of ``rows (group_name, row_id, leaf)``, keeping further columns.

    ``leaf`` is the row's hash as hex text. The rows of a group are ordered by ``row_id``,
    then ``leaf``, the groups by the bytes of ``group_name``, nulls first. ``subroot`` is
    the top of the group's tree, ``root`` that of all groups, ``proof`` the hashes beside
    the path from the row to the root, from the bottom up.

    A null group is a group; null row_ids come first; repeated rows are leaves of their
    own. No rows give no rows. Further columns must not be named like those added here.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("group_name")), F.lit("-"))  # "-" comes before "="
    kept = F.struct(*[F.col(c) for c in rows.columns]).alias("kept")
    leaves = cut_lineage(spark, rows.select(tree.alias("tree"), "row_id", F.col("leaf").alias("hash"), kept), "leaves")
    members, subroots = _trees(spark, leaves, ["row_id", "hash"])
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("hash"))
    branches, root = _trees(spark, groups, ["name"])
    # One row per group; Spark sends them to every task or splits the largest groups.
    above = (
        branches.join(root, "tree")
        .select(F.col("name").alias("tree"), F.col("hash").alias("subroot"), F.col("top").alias("root"), F.col("path").alias("more"))
    )
    return members.join(above, "tree").select("kept.*", "subroot", "root", F.concat("path", "more").alias("proof"))


def _text(side: Column) -> Column:
    return F.lower(F.hex(side))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it differs if the row was changed."""
    return F.aggregate(
        proof, leaf, lambda node, s: F.sha2(F.concat(_text(s["before"]), node, _text(s["after"])), 256)
    )


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all hashes of a proof in order."""
    sides = F.transform(proof, lambda s: F.concat(_text(s["before"]), _text(s["after"])))
    return F.sha2(F.array_join(sides, ""), 256)
