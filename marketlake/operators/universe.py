"""The universe: the most active stocks of the latest most-actives screen.

The universe is at most ``k`` rows, a bound set by the job, so it is the one
side that may always be broadcast when other tables are restricted to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.clock import add_audit_columns
from marketlake.sources.screens import QUOTE_COLUMNS, flatten_quotes, has_quotes, parse_screens

MOST_ACTIVES = "most_actives"
UNIVERSE_SIZE = 200


def activity_order() -> list:
    """Most active first: volume descending (NULL last), then symbol, then list position."""
    return [F.col("volume").desc_nulls_last(), F.col("symbol").asc(), F.col("list_name").asc(), F.col("position").asc()]


def valid_responses(screens: DataFrame, screen: str = MOST_ACTIVES) -> DataFrame:
    """Parsed responses of ``screen`` that are JSON objects with a non-empty quotes list."""
    parsed = parse_screens(screens.where(F.col("screen") == F.lit(screen)))
    return parsed.where(F.col("is_object") & has_quotes(F.col("lists")))


def latest_response(valid: DataFrame) -> DataFrame:
    """The response with the latest fetched_at; equal times go to the smallest screen_id.

    A top-1 ordered limit: each task keeps one candidate, so nothing unbounded
    reaches a single task.
    """
    return valid.orderBy(F.col("fetched_at").desc(), F.col("screen_id").asc()).limit(1)


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drops rows whose key text is NULL; empty strings stay."""
    return df.withColumns({k: F.col(k).cast("string") for k in keys}).dropna(subset=keys)


def most_active(quotes: DataFrame, k: int = UNIVERSE_SIZE) -> DataFrame:
    """The k most active quotes with a non-NULL symbol (an empty symbol stays)."""
    return drop_null_keys(quotes, ["symbol"]).orderBy(*activity_order()).limit(k)


def sort_by_market_cap(df: DataFrame) -> DataFrame:
    """Largest market cap first, NULLs last, then symbol."""
    order = [F.col("market_cap").desc_nulls_last(), F.col("symbol").asc()]
    if "position" in df.columns:
        order.append(F.col("position").asc())
    return df.orderBy(*order)


def active_quotes(
    screens: DataFrame,
    run_ts: dt.datetime,
    k: int = UNIVERSE_SIZE,
    landed_cutoff: bool = False,
    audit: bool = True,
) -> DataFrame:
    """The run's universe table: top-k quotes of the latest valid most-actives response.

    Responses fetched after ``run_ts`` are ignored (and, with ``landed_cutoff``,
    those landed after it). Quote fields are copied unchanged and renamed; the
    table is stamped with ``run_ts`` and ordered by market cap.
    """
    scoped = screens.where(F.col("fetched_at") <= F.lit(run_ts))
    if landed_cutoff:
        scoped = scoped.where(F.col("landed_at") <= F.lit(run_ts))
    chosen = latest_response(valid_responses(scoped))
    quotes = flatten_quotes(chosen, keep=[])
    top = most_active(quotes, k)
    ordered = sort_by_market_cap(top)
    cols = [F.col(c) for c in QUOTE_COLUMNS]
    if audit:
        return add_audit_columns(ordered.select(*cols), run_ts)
    return ordered.select(*cols)


def universe_symbols(quotes: DataFrame) -> DataFrame:
    """Distinct non-NULL symbols of a universe table (at most k rows)."""
    return quotes.where(F.col("symbol").isNotNull()).select("symbol").distinct()


def restrict_to_universe(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows of ``df`` whose symbol is in the universe (exact text match).

    The universe is bounded by k rows, so it is broadcast into a semi-join and
    ``df`` is never shuffled for it.
    """
    return df.join(F.broadcast(universe_symbols(universe)), "symbol", "left_semi")


def most_active_history(screens: DataFrame, k: int = UNIVERSE_SIZE) -> DataFrame:
    """Top-k quotes of every valid most-actives response, ranked 1..k with no ties.

    The ranking window is per response, whose size is bounded by one response's
    quote list.
    """
    valid = valid_responses(screens)
    quotes = flatten_quotes(valid, keep=["screen_id", "fetched_at"]).where(F.col("symbol").isNotNull())
    w = Window.partitionBy("screen_id").orderBy(*activity_order())
    ranked = quotes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "screen_id", "fetched_at", F.col("rank").cast("int").alias("rank"), "symbol", "volume", "market_cap"
    )
