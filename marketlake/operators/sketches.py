"""Approximate aggregates: theta-sketch distinct counts and quantile sketches.

Both sketches are fixed-size per group and merge map-side, so they stay cheap
whatever the number of rows in a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log2 of the values a distinct-count sketch keeps: up to 4,096 are counted exactly,
# more with a relative standard error of 1.6 %.
DISTINCT_LOG_ENTRIES = 12
# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_period(df: DataFrame, value: str, period: Column, count_rows: str | None = None) -> DataFrame:
    """Approximate distinct ``value`` per period (and, if named, the exact row count)."""
    aggs = []
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias(count_rows))
    # The sketch leaves out empty text, so it gets hashes.
    hashed = F.when(F.col(value).isNotNull(), F.xxhash64(value))
    aggs.append(F.theta_sketch_estimate(F.theta_sketch_agg(hashed, DISTINCT_LOG_ENTRIES)).alias("approx_symbols"))
    return df.groupBy(period).agg(*aggs)


def approx_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact count ``n`` and approximate quantiles (each an actual value) per group."""
    probs = list(quantiles.values())
    q = F.percentile_approx(value, probs, QUANTILE_ACCURACY)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])
