"""Market index bars: current versions, typing, catalogue names and returns.

The catalogue is a dimension of tracked indices; Spark broadcasts it by its size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.clock import add_audit_columns
from marketlake.operators.bars import filter_bar_dates, latest_versions, sort_series, with_returns
from marketlake.schemas import INDEX_BAR_KEY, INDEX_RETURNS

# Current version of an index bar: latest landed_at, then the largest close
# (NaN above numbers, NULL below); the rest only make the choice total.
INDEX_VERSION_ORDER = ["landed_at", "close", "adj_close", "open", "high", "low", "volume"]


def current_index_bars(index_bars: DataFrame) -> DataFrame:
    """One row per (index_code, bar_time): the newest landed version."""
    return latest_versions(index_bars, INDEX_BAR_KEY, INDEX_VERSION_ORDER, versions=None)


def coerce_bar_types(bars: DataFrame) -> DataFrame:
    """Volume truncated toward zero to bigint; a NULL or NaN volume is quarantined.

    Adds ``bar_date`` (date of the zone-free bar time) and ``status``.
    """
    bad = F.col("volume").isNull() | F.isnan("volume")
    return bars.select(
        "index_code",
        "bar_time",
        F.to_date("bar_time").alias("bar_date"),
        "open", "high", "low", "close", "adj_close",
        F.when(~bad, F.expr("try_cast(volume AS bigint)")).alias("volume"),
        F.when(bad, F.lit("quarantined")).otherwise(F.lit("ok")).alias("status"),
    )


def index_history(index_bars: DataFrame) -> DataFrame:
    """Typed current bars of every code, catalogued or not, over all dates."""
    return coerce_bar_types(current_index_bars(index_bars))


def attach_index_names(bars: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Keeps catalogued codes (exact match) and adds their names."""
    return bars.join(catalogue.select("index_code", "index_name"), "index_code")


def index_series(index_bars: DataFrame, catalogue: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Usable current bars of catalogued indices in [start, end), with names."""
    scoped = filter_bar_dates(index_bars, start, end)
    hist = index_history(scoped).where(F.col("status") == F.lit("ok")).drop("status")
    return attach_index_names(hist, catalogue)


INDEX_RETURN_COLUMNS = [
    "index_code", "index_name", "bar_date", "open", "high", "low", "close", "adj_close", "volume",
    "prev_close", "return_abs", "return_pct",
]


def daily_index_returns(index_bars: DataFrame, catalogue: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Day-over-day returns of catalogued indices; the lag spans the index's kept rows."""
    rows = with_returns(index_series(index_bars, catalogue, start, end), ["index_code"])
    return rows.select(*INDEX_RETURN_COLUMNS)


def index_returns(
    index_bars: DataFrame,
    catalogue: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    run_ts: dt.datetime,
) -> DataFrame:
    """The warehouse index table: daily returns over the lookback, stamped, ordered."""
    rows = add_audit_columns(daily_index_returns(index_bars, catalogue, start, end), run_ts)
    return sort_series(rows.select(*INDEX_RETURNS.names), ["index_code"])


def monthly_index_returns(index_bars: DataFrame, catalogue: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Monthly bars and month-over-month returns of catalogued indices."""
    daily = index_series(index_bars, catalogue, start, end)
    months = daily.groupBy("index_code", "index_name", F.trunc("bar_date", "month").alias("bar_date")).agg(
        F.min_by("open", "bar_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_time").alias("close"),
        F.max_by("adj_close", "bar_time").alias("adj_close"),
        F.sum("volume").alias("volume"),
    )
    return with_returns(months, ["index_code"]).select(*INDEX_RETURN_COLUMNS)
