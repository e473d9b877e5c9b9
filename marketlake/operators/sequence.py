"""Ordered-sequence operators that never hold a whole series in one task.

A window partitioned by a series key alone (say, one symbol) puts the whole
series into one task; a series holding a large share of the rows would make
that task a straggler. These operators split each series into time buckets:
the window runs inside (series, bucket), and only one row per (series, bucket)
is used to carry a value across bucket boundaries. ``bucket`` must be
monotone in the order (for example the date of the ordering time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(
    df: DataFrame,
    id_col: str,
    order: list[str],
    bucket: Column,
    partition: list[str] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Adds ``prev_<id_col>``: the id of the preceding row in ``order`` within ``partition``.

    With ``descending`` the order is reversed, so the column holds the id of the
    following row instead.
    """
    partition = list(partition or [])
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    rows = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*partition, "_bucket").orderBy(*sort)
    rows = rows.withColumn("_prev", F.lag(id_col).over(inner))
    edge = F.max if not descending else F.min
    last = rows.groupBy(*partition, "_bucket").agg(edge(F.struct(*dict.fromkeys([*order, id_col]))).alias("_edge"))
    across = Window.partitionBy(*partition).orderBy(F.col("_bucket").desc() if descending else F.col("_bucket").asc())
    carry = last.select(*partition, "_bucket", F.lag(F.col(f"_edge.{id_col}")).over(across).alias("_carry"))
    joined = rows.join(carry, [*partition, "_bucket"], "left")
    return joined.select(*df.columns, F.coalesce(F.col("_prev"), F.col("_carry")).alias(f"prev_{id_col}"))


def carry_forward(
    df: DataFrame,
    value: Column,
    name: str,
    order: list[str],
    bucket: Column,
    partition: list[str] | None = None,
) -> DataFrame:
    """Adds ``name``: the last non-NULL ``value`` at or before each row, within ``partition``."""
    partition = list(partition or [])
    rows = df.withColumns({"_bucket": bucket, "_value": value})
    inner = Window.partitionBy(*partition, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_within", F.last("_value", ignorenulls=True).over(inner))
    ends = rows.groupBy(*partition, "_bucket").agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_end")
    )
    across = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*partition, "_bucket", F.last("_end", ignorenulls=True).over(across).alias("_carry"))
    joined = rows.join(carry, [*partition, "_bucket"], "left")
    return joined.select(*df.columns, F.coalesce(F.col("_within"), F.col("_carry")).alias(name))
