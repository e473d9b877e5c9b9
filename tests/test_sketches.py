"""Approximate aggregates stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marketlake.functions.returns import finite
from marketlake.plans import jobs


def _check_distinct(approx: dict, exact: dict):
    assert set(approx) == set(exact)
    within = 0
    for key, n in exact.items():
        got = approx[key]
        if n <= 100:
            assert got == n, key
        assert abs(got - n) <= 0.10 * n, key
        within += abs(got - n) <= 0.05 * n
    assert within >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_distinct_symbols_per_month(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    approx = {r.month: r.approx_symbols for r in jobs.approx_distinct_symbols(spark, data_dir).collect()}
    exact_df = jobs.latest_bars(spark, data_dir).groupBy(F.trunc("bar_date", "month").alias("month")).agg(
        F.countDistinct("symbol").alias("n")
    )
    _check_distinct(approx, {r.month: r.n for r in exact_df.collect()})


def test_distinct_screen_symbols_per_year(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = jobs.approx_distinct_screen_symbols(spark, data_dir).collect()
    quotes = jobs.screen_quotes(spark, data_dir).where(F.col("symbol").isNotNull())
    exact = {
        r.year: (r.q, r.n)
        for r in quotes.groupBy(F.year("fetched_at").alias("year")).agg(
            F.count(F.lit(1)).alias("q"), F.countDistinct("symbol").alias("n")
        ).collect()
    }
    assert {r.year: r.quotes for r in rows} == {y: q for y, (q, _) in exact.items()}
    _check_distinct({r.year: r.approx_symbols for r in rows}, {y: n for y, (_, n) in exact.items()})


def _rank_ok(values: list, got, p: float) -> bool:
    """``got`` is one of the values and one of its ranks lies within 1% of n of ceil(p n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_volume_quantiles(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    got = {r.symbol: r for r in jobs.approx_volume_quantiles(spark, data_dir).collect()}
    bars = jobs.latest_bars(spark, data_dir).where((F.col("bar_interval") == "1d") & F.col("volume").isNotNull())
    volumes = {r.symbol: r.v for r in bars.groupBy("symbol").agg(F.collect_list("volume").alias("v")).collect()}
    assert set(got) == set(volumes)
    for symbol, values in volumes.items():
        row = got[symbol]
        assert row.n == len(values)
        assert _rank_ok(values, row.median_volume, 0.5) and _rank_ok(values, row.p95_volume, 0.95), symbol


def test_return_quantiles(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    got = {r.bar_date: r for r in jobs.approx_return_quantiles(spark, data_dir).collect()}
    rows = jobs.all_monthly_returns(spark, data_dir).where(finite(F.col("return_pct")))
    returns = {r.bar_date: r.v for r in rows.groupBy("bar_date").agg(F.collect_list("return_pct").alias("v")).collect()}
    assert set(got) == set(returns)
    for month, values in returns.items():
        row = got[month]
        assert row.n == len(values)
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert _rank_ok(values, q, p), (month, p)
