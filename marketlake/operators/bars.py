"""Operators on price bars: current versions, series choice, resampling, returns.

Plan shape, chosen for scale:

* ``latest_versions`` hash-partitions the landed rows once on the bar key and
  then both collapses exact repeats and picks the newest version inside that
  partitioning: one shuffle, keyed finely enough (symbol *and* bar time) that a
  hot symbol spreads over many tasks.
* ``resample_bars`` is a plain ``groupBy`` whose aggregates (``min_by``,
  ``max_by``, ``sum``, ``product``, ``max``, ``min``) all combine map-side, so
  a symbol holding a large share of the rows is pre-aggregated before the shuffle.
* Returns use one ``lag`` window per series, over already-aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.returns import absolute_return, percent_return
from marketlake.schemas import BAR_KEY

DAILY = "1d"
# Length of the lookback that ends before the as-of date.
LOOKBACK_DAYS = 3650

# Columns of a landed bar, and the order that picks the current version of a bar:
# latest landed_at, then the largest close (NaN above every number, NULL below),
# then the largest volume; the remaining columns only make the choice total.
BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "dividends", "stock_splits", "landed_at"]
BAR_VERSION_ORDER = ["landed_at", "close", "volume", "open", "high", "low", "dividends", "stock_splits"]


def latest_versions(rows: DataFrame, key: list[str], order: list[str], versions: str | None = "versions") -> DataFrame:
    """Current version of every keyed row: repeats collapsed, newest version kept.

    ``order`` lists the non-key columns, most significant first; the row with the
    largest ``struct(*order)`` wins (NULL sorts below every value, NaN above).
    ``versions`` (if named) counts the distinct rows landed for the key.
    """
    distinct = rows.repartition(*key).dropDuplicates()
    picked = distinct.groupBy(*key).agg(
        F.max(F.struct(*order)).alias("_v"),
        F.count(F.lit(1)).alias("_n"),
    )
    value_cols = [c for c in rows.columns if c not in key]
    out = picked.select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols], F.col("_n").alias("_n"))
    if versions:
        return out.withColumnRenamed("_n", versions)
    return out.drop("_n")


def latest_bars(price_bars: DataFrame) -> DataFrame:
    """Current version of every landed stock bar, with its calendar date.

    One row per (symbol, bar_time, bar_interval); ``bar_date`` is the date of
    the zone-free local bar time; ``versions`` counts distinct landed rows.
    """
    cur = latest_versions(price_bars, BAR_KEY, BAR_VERSION_ORDER)
    return cur.select(
        *BAR_KEY,
        "open", "high", "low", "close", "volume", "dividends", "stock_splits", "landed_at",
        F.to_date("bar_time").alias("bar_date"),
        "versions",
    )


def lookback_range(as_of: dt.date, days: int = LOOKBACK_DAYS) -> tuple[dt.date, dt.date]:
    """First kept date and the excluded end of the lookback ending before ``as_of``."""
    return as_of - dt.timedelta(days=days), as_of


def filter_bar_dates(bars: DataFrame, start: dt.date | None, end: dt.date | None, time_col: str = "bar_time") -> DataFrame:
    """Keep bars whose local date lies in [start, end).

    Written on the zone-free bar time against literals, so that the range reaches
    the Parquet scan as pushed filters even when applied below a dedupe.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time_col) >= F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col(time_col) < F.lit(f"{end.isoformat()} 00:00:00").cast("timestamp_ntz"))
    return bars.where(cond)


def series_choice(price_bars: DataFrame) -> DataFrame:
    """Per symbol, whether it has daily bars; symbols without use intraday bars.

    Reads only two columns and combines map-side: one small row per symbol.
    """
    return price_bars.groupBy("symbol").agg(
        F.max((F.col("bar_interval") == F.lit(DAILY)).cast("int")).alias("has_daily")
    )


def keep_chosen_series(rows: DataFrame, choice: DataFrame) -> DataFrame:
    """Keep a symbol's daily rows, or its intraday rows when it has no daily bars.

    Applied to resampled rows, so the join is on aggregated data, not on bars.
    """
    return (
        rows.join(choice, "symbol", "inner")
        .where((F.col("bar_interval") == F.lit(DAILY)) | (F.col("has_daily") == 0))
        .drop("has_daily")
    )


def keep_daily_series(periods: DataFrame) -> DataFrame:
    """The choice of ``keep_chosen_series`` for periods that cover a symbol's whole history.

    These tell by themselves whether the symbol has daily bars, so the bars are not read
    again. The window is the one that returns use, so it takes no further shuffle.
    """
    daily = F.col("bar_interval") == F.lit(DAILY)
    return (
        periods.withColumn("has_daily", F.max(daily).over(Window.partitionBy("symbol")))
        .where(daily | ~F.col("has_daily"))
        .drop("has_daily")
    )


def period_start(period: str, date_col: str = "bar_date") -> Column:
    """First day of the week (Monday), month or year of a date."""
    return F.trunc(F.col(date_col), {"week": "week", "month": "month", "year": "year"}[period])


def resample_bars(bars: DataFrame, keys: list[str], period_col: Column, extra: dict | None = None) -> DataFrame:
    """OHLC bars per key and period.

    open is the earliest bar's open and close the latest bar's close (even if
    NULL or NaN); high the maximum, low the minimum; volume and dividends sums
    skipping NULLs; splits the product of non-zero ratios, 0.0 if none.
    """
    aggs = [
        F.min_by("open", "bar_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_time").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("dividends").alias("dividends"),
        F.coalesce(
            F.product(F.when(F.col("stock_splits") != 0, F.col("stock_splits"))), F.lit(0.0)
        ).alias("splits"),
        F.count(F.lit(1)).alias("bars"),
    ]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return bars.groupBy(*keys, period_col.alias("bar_date")).agg(*aggs)


def with_returns(rows: DataFrame, keys: list[str], order: str = "bar_date") -> DataFrame:
    """Adds prev_close (close of the series' preceding row, NULL first), return_abs
    and return_pct. The lag is by row: calendar gaps and NULL closes are not skipped."""
    w = Window.partitionBy(*keys).orderBy(order)
    return (
        rows.withColumn("prev_close", F.lag("close").over(w))
        .withColumn("return_abs", absolute_return(F.col("close"), F.col("prev_close")))
        .withColumn("return_pct", percent_return(F.col("close"), F.col("prev_close")))
    )


RETURN_COLUMNS = [
    "symbol", "bar_date", "open", "high", "low", "close", "volume", "dividends", "splits",
    "prev_close", "return_abs", "return_pct",
]


def returns_from_current(
    current: DataFrame,
    choice: DataFrame | None,
    period: str = "month",
    start: dt.date | None = None,
    end: dt.date | None = None,
    keep_from: dt.date | None = None,
) -> DataFrame:
    """Period bars and returns from current bars and a per-symbol series choice.

    Without ``choice``, ``current`` must hold the whole history and no range is given.
    """
    bars = filter_bar_dates(current, start, end)
    periods = resample_bars(bars, ["symbol", "bar_interval"], period_start(period))
    periods = keep_daily_series(periods) if choice is None else keep_chosen_series(periods, choice)
    out = with_returns(periods, ["symbol"])
    if keep_from is not None:
        out = out.where(F.col("bar_date") >= F.lit(keep_from))
    return out.select(*RETURN_COLUMNS)


def period_returns(
    price_bars: DataFrame,
    period: str = "month",
    start: dt.date | None = None,
    end: dt.date | None = None,
    keep_from: dt.date | None = None,
) -> DataFrame:
    """Period bars and period-over-period returns for every symbol in ``price_bars``.

    Bars are current versions; each symbol uses its daily series, or its intraday
    series when it has no daily bars. ``start``/``end`` restrict bar dates before
    resampling (pushed to the scan); ``keep_from`` drops periods only after the
    lag is taken, so the first kept period keeps its real previous close.
    """
    choice = None if start is None and end is None else series_choice(price_bars)
    current = latest_bars(filter_bar_dates(price_bars, start, end))
    return returns_from_current(current, choice, period, keep_from=keep_from)


def union_series(frames: list[DataFrame]) -> DataFrame:
    """Union of several series frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sort_series(df: DataFrame, keys: list[str], order_by: str = "bar_date") -> DataFrame:
    """Ascending by series key, then by date (for display or ordered output)."""
    return df.orderBy(*keys, order_by)


def chosen_series_bars(price_bars: DataFrame) -> DataFrame:
    """Current bars of each symbol's chosen series (daily, else intraday)."""
    choice = series_choice(price_bars)
    bars = latest_bars(price_bars)
    return keep_chosen_series(bars, choice)
