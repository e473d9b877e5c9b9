"""Analytical operators over monthly returns, bars, screens and company tables.

Windows here are partitioned per symbol over *monthly* rows (about twelve a
year per symbol), per month over the cross-section of symbols, or per key of a
landed bar, so no window holds an unbounded share of the raw data. Groupings
combine map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.clock import utc_date, zoned_date_text
from marketlake.functions.returns import finite
from marketlake.operators.bars import BAR_VERSION_ORDER
from marketlake.operators.company import change_flags
from marketlake.operators.sequence import carry_forward, previous_in_order
from marketlake.schemas import BAR_KEY

# ------------------------------------------------------------------ return series


def rolling_volatility(monthly: DataFrame, months: int = 12, key: str = "symbol") -> DataFrame:
    """Trailing ``months``-row mean and sample standard deviation of return_pct per series.

    NULL unless the window holds ``months`` rows whose returns are all non-NULL;
    NaN spreads.
    """
    w = Window.partitionBy(key).orderBy("bar_date").rowsBetween(-(months - 1), 0)
    full = (F.count(F.lit(1)).over(w) == months) & (F.count("return_pct").over(w) == months)
    return monthly.select(
        key, "bar_date", "return_pct",
        F.when(full, F.avg("return_pct").over(w)).alias("mean_12m"),
        F.when(full, F.stddev_samp("return_pct").over(w)).alias("volatility_12m"),
    )


def cumulative_growth(monthly: DataFrame) -> DataFrame:
    """Growth of one unit: product of (1 + return_pct/100) over usable returns so far."""
    w = Window.partitionBy("symbol").orderBy("bar_date").rowsBetween(Window.unboundedPreceding, 0)
    usable = F.col("return_pct").isNotNull() & ~F.isnan("return_pct")
    growth = F.product(F.when(usable, F.lit(1.0) + F.col("return_pct") / F.lit(100.0))).over(w)
    return monthly.select("symbol", "bar_date", "return_pct", F.coalesce(growth, F.lit(1.0)).alias("growth"))


def max_drawdown(monthly: DataFrame, key: str = "symbol") -> DataFrame:
    """Largest peak-to-trough fall of each series' positive finite monthly close."""
    rows = monthly.where(finite(F.col("close")) & (F.col("close") > 0)).select(key, "bar_date", "close")
    w = Window.partitionBy(key).orderBy("bar_date")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prev_peak = F.max("close").over(before)
    rows = rows.withColumns(
        {
            "peak": F.max("close").over(run),
            "new_peak": prev_peak.isNull() | (F.col("close") > prev_peak),
        }
    )
    rows = rows.withColumns(
        {
            "drawdown": F.col("close") / F.col("peak") - F.lit(1.0),
            "peak_date": F.last(F.when(F.col("new_peak"), F.col("bar_date")), ignorenulls=True).over(run),
        }
    )
    worst = rows.groupBy(key).agg(
        F.min(F.struct("drawdown", "bar_date", "peak_date")).alias("_w"),
        F.count(F.lit(1)).alias("months"),
    )
    return worst.select(
        key,
        F.col("_w.drawdown").alias("max_drawdown"),
        F.col("_w.peak_date").alias("peak_date"),
        F.col("_w.bar_date").alias("trough_date"),
        "months",
    )


def _month_number(col: str = "bar_date") -> Column:
    return F.year(col) * 12 + F.month(col)


def trailing_dividend_yield(monthly: DataFrame, months: int = 12) -> DataFrame:
    """Cash dividends of the trailing ``months`` calendar months and their yield on the close.

    The window is by calendar month (a range over the month number), so gaps in a
    series shorten the sum instead of reaching further back. The yield is NULL
    for a zero or NULL close; NaN spreads.
    """
    w = Window.partitionBy("symbol").orderBy(_month_number()).rangeBetween(-(months - 1), 0)
    ttm = F.sum("dividends").over(w)
    return monthly.select(
        "symbol", "bar_date", "close",
        ttm.alias("dividends_12m"),
        (F.try_divide(ttm, F.col("close")) * F.lit(100.0)).alias("dividend_yield_pct"),
    )


def total_returns(monthly: DataFrame) -> DataFrame:
    """Month-over-month return including the month's cash dividends.

    total_return_pct = (close + dividends - prev_close) / prev_close * 100, NULL for
    a zero or NULL previous close; a NULL dividend sum counts as no dividend.
    """
    gain = F.col("close") + F.coalesce(F.col("dividends"), F.lit(0.0)) - F.col("prev_close")
    return monthly.select(
        "symbol", "bar_date", "close", "dividends", "prev_close", "return_pct",
        (F.try_divide(gain, F.col("prev_close")) * F.lit(100.0)).alias("total_return_pct"),
    )


def momentum(monthly: DataFrame, lookback: int = 12, skip: int = 1) -> DataFrame:
    """Momentum from ``lookback`` rows back to ``skip`` rows back, ranked within each month.

    momentum_pct = close[t - skip] / close[t - lookback] * 100 - 100 over the
    symbol's rows by position (gaps not skipped); NULL when either close is
    missing, not positive or not finite. momentum_rank is the percentile rank among
    the month's symbols with a momentum: 0 for the highest, 1 for the lowest.
    """
    w = Window.partitionBy("symbol").orderBy("bar_date")
    recent, early = F.lag("close", skip).over(w), F.lag("close", lookback).over(w)
    usable = finite(recent) & finite(early) & (recent > 0) & (early > 0)
    rows = monthly.select(
        "symbol", "bar_date", F.when(usable, recent / early * F.lit(100.0) - F.lit(100.0)).alias("momentum_pct")
    )
    ranked = rows.where(F.col("momentum_pct").isNotNull())
    cross = Window.partitionBy("bar_date").orderBy(F.col("momentum_pct").desc())
    return ranked.select(
        "symbol", "bar_date", "momentum_pct", F.percent_rank().over(cross).alias("momentum_rank")
    )


def top_movers(monthly: DataFrame, n: int = 5) -> DataFrame:
    """The n best and n worst usable monthly returns of each month."""
    rows = monthly.where(F.col("return_pct").isNotNull() & ~F.isnan("return_pct")).select(
        "bar_date", "symbol", "return_pct"
    )
    up = Window.partitionBy("bar_date").orderBy(F.col("return_pct").desc(), F.col("symbol").asc())
    down = Window.partitionBy("bar_date").orderBy(F.col("return_pct").asc(), F.col("symbol").asc())
    ranked = rows.withColumns({"_up": F.row_number().over(up), "_down": F.row_number().over(down)})
    gainers = ranked.where(F.col("_up") <= n).select(
        "bar_date", F.lit("gainer").alias("direction"), F.col("_up").cast("int").alias("rank"), "symbol", "return_pct"
    )
    losers = ranked.where(F.col("_down") <= n).select(
        "bar_date", F.lit("loser").alias("direction"), F.col("_down").cast("int").alias("rank"), "symbol", "return_pct"
    )
    return gainers.unionByName(losers)


def gap_months(monthly: DataFrame) -> DataFrame:
    """Calendar months missing strictly inside each symbol's monthly series."""
    w = Window.partitionBy("symbol").orderBy("bar_date")
    rows = monthly.select("symbol", "bar_date").withColumn("_next", F.lead("bar_date").over(w))
    gaps = rows.where(F.col("_next") > F.add_months("bar_date", 1))
    return gaps.select(
        "symbol",
        F.explode(
            F.sequence(F.add_months("bar_date", 1), F.add_months("_next", -1), F.expr("INTERVAL 1 MONTH"))
        ).alias("missing_month"),
        F.col("bar_date").alias("gap_start"),
        F.col("_next").alias("gap_end"),
    )


def sector_returns(monthly: DataFrame, profile: DataFrame) -> DataFrame:
    """Per sector and month: joined rows and the mean/min/max of usable returns."""
    joined = monthly.select("symbol", "bar_date", "return_pct").join(profile.select("symbol", "sector"), "symbol")
    usable = F.col("return_pct").isNotNull() & ~F.isnan("return_pct")
    r = F.when(usable, F.col("return_pct"))
    return joined.groupBy("sector", "bar_date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count(r).alias("symbols_with_return"),
        F.avg(r).alias("avg_return_pct"),
        F.min(r).alias("min_return_pct"),
        F.max(r).alias("max_return_pct"),
    )


# ------------------------------------------------------------------ against an index


def benchmark_months(index_monthly: DataFrame, code: str) -> DataFrame:
    """One index's monthly close and return, renamed for joining beside stock months."""
    return index_monthly.where(F.col("index_code") == F.lit(code)).select(
        "index_code", "bar_date", F.col("close").alias("index_close"), F.col("return_pct").alias("index_return_pct")
    )


def align_with_index(monthly: DataFrame, index_monthly: DataFrame, code: str) -> DataFrame:
    """Each stock month beside the benchmark's month (NULL when the index has none).

    The benchmark side has one row per date, which Spark sends to every task if it is
    small enough; index rows never multiply stock rows.
    """
    bench = benchmark_months(index_monthly, code)
    return monthly.select("symbol", "bar_date", "return_pct").join(bench, "bar_date", "left").select(
        "symbol", "bar_date", "return_pct", "index_code", "index_close", "index_return_pct"
    )


def excess_returns(monthly: DataFrame, index_monthly: DataFrame, code: str) -> DataFrame:
    """Stock months present in both series, with return in excess of the benchmark."""
    bench = benchmark_months(index_monthly, code).select("bar_date", "index_return_pct")
    joined = monthly.select("symbol", "bar_date", "return_pct").join(bench, "bar_date")
    return joined.select(
        "symbol", "bar_date", "return_pct", "index_return_pct",
        (F.col("return_pct") - F.col("index_return_pct")).alias("excess_pct"),
    )


def beta_to_index(excess: DataFrame, min_months: int = 12) -> DataFrame:
    """Per symbol: pair count, beta (cov / index variance) and Pearson correlation."""
    pairs = excess.where(finite(F.col("return_pct")) & finite(F.col("index_return_pct")))
    x, y = F.col("index_return_pct"), F.col("return_pct")
    stats = pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("months"),
        F.covar_pop(y, x).alias("_cov"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.corr(y, x).alias("_corr"),
    )
    return stats.where(F.col("months") >= min_months).select(
        "symbol",
        "months",
        F.when(F.col("_vx") != 0, F.col("_cov") / F.col("_vx")).alias("beta"),
        F.when((F.col("_vx") != 0) & (F.col("_vy") != 0), F.col("_corr")).alias("correlation"),
    )


def return_correlations(monthly: DataFrame, min_months: int = 24) -> DataFrame:
    """Pearson correlation of monthly returns for every pair of symbols.

    Meant for the universe: its size is bounded by the universe limit k, so a
    month contributes at most k(k-1)/2 pairs whatever the size of the data, and
    the per-pair statistics combine map-side.
    """
    rows = monthly.where(finite(F.col("return_pct"))).select("symbol", "bar_date", "return_pct")
    a = rows.select(F.col("symbol").alias("symbol_a"), "bar_date", F.col("return_pct").alias("ra"))
    b = rows.select(F.col("symbol").alias("symbol_b"), "bar_date", F.col("return_pct").alias("rb"))
    pairs = a.join(b, "bar_date").where(F.col("symbol_a") < F.col("symbol_b"))
    stats = pairs.groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("months"),
        F.var_pop("ra").alias("_va"),
        F.var_pop("rb").alias("_vb"),
        F.corr("ra", "rb").alias("_corr"),
    )
    return stats.where(F.col("months") >= min_months).select(
        "symbol_a", "symbol_b", "months",
        F.when((F.col("_va") != 0) & (F.col("_vb") != 0), F.col("_corr")).alias("correlation"),
    )


# ------------------------------------------------------------------ current bars


def bar_anomalies(current: DataFrame) -> DataFrame:
    """One row per current bar and broken data-quality rule."""
    close, high, low = F.col("close"), F.col("high"), F.col("low")
    known = ~F.isnan(close) & ~F.isnan(high) & ~F.isnan(low)
    rules = {
        "close_null": close.isNull(),
        "close_nan": F.isnan(close),
        "close_not_positive": close <= 0,
        "open_null": F.col("open").isNull(),
        "volume_null": F.col("volume").isNull(),
        "volume_negative": F.col("volume") < 0,
        "high_below_low": high < low,
        "close_outside_range": known & ((close > high) | (close < low)),
        "negative_dividend": F.col("dividends") < 0,
        "negative_split": F.col("stock_splits") < 0,
    }
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull(),
    )
    return current.select(*BAR_KEY, "bar_date", F.explode(broken).alias("rule"))


def split_events(current: DataFrame) -> DataFrame:
    """Split bars with each symbol's running split factor and split number."""
    s = F.col("stock_splits")
    rows = current.where(s.isNotNull() & ~F.isnan(s) & (s != 0))
    w = Window.partitionBy("symbol").orderBy("bar_time", "bar_interval")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "symbol", "bar_interval", "bar_date",
        s.alias("ratio"),
        F.product(s).over(run).alias("cumulative_factor"),
        F.row_number().over(w).cast("int").alias("split_number"),
    )


def dividend_totals(bars: DataFrame) -> DataFrame:
    """Cash dividends per symbol and calendar year (only dividends > 0 count)."""
    paid = bars.where((F.col("dividends") > 0) & ~F.isnan("dividends"))
    return paid.groupBy("symbol", F.year("bar_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("dividends").alias("dividends_total"),
        F.max("bar_date").alias("last_payment_date"),
    )


def bar_corrections(price_bars: DataFrame) -> DataFrame:
    """Bars landed in more than one distinct version, with first and current close.

    Uses the same single shuffle on the bar key as the current-version dedupe.
    """
    distinct = price_bars.repartition(*BAR_KEY).dropDuplicates()
    per_key = distinct.groupBy(*BAR_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct("landed_at", "close")).alias("_first"),
        F.max(F.struct(*BAR_VERSION_ORDER)).alias("_current"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return per_key.where(F.col("versions") > 1).select(
        *BAR_KEY,
        F.col("_first.close").alias("first_close"),
        F.col("_current.close").alias("current_close"),
        "first_landed_at",
        "last_landed_at",
        "versions",
        (F.col("_current.close") - F.col("_first.close")).alias("close_change"),
    )


def landing_delays(price_bars: DataFrame, late_days: int = 2) -> DataFrame:
    """Per UTC landing day: landed rows, rows landed late, the longest delay, corrections.

    A correction is a row whose bar already had a row landed strictly earlier.
    """
    first = Window.partitionBy(*BAR_KEY)
    rows = price_bars.select(
        utc_date(F.col("landed_at")).alias("landing_date"),
        F.to_date("bar_time").alias("_bar_date"),
        (F.col("landed_at") > F.min("landed_at").over(first)).alias("_correction"),
    ).withColumn("_delay", F.datediff("landing_date", "_bar_date"))
    return rows.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_delay") > late_days, 1)).alias("late_rows"),
        F.max("_delay").cast("int").alias("max_delay_days"),
        F.count(F.when(F.col("_correction"), 1)).alias("corrections"),
    )


# ------------------------------------------------------------------ screener history


def screen_membership(history: DataFrame) -> DataFrame:
    """Per symbol: responses, fetch days, first/last seen, best rank, top-10 responses."""
    return history.groupBy("symbol").agg(
        F.countDistinct("screen_id").alias("responses"),
        F.countDistinct(utc_date(F.col("fetched_at"))).alias("fetch_days"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.min("rank").cast("int").alias("best_rank"),
        F.countDistinct(F.when(F.col("rank") <= 10, F.col("screen_id"))).alias("top10"),
    )


def universe_changes(history: DataFrame, responses: DataFrame) -> DataFrame:
    """Symbols entering and leaving between consecutive distinct responses.

    ``responses`` has screen_id, fetched_at and payload of the ranked responses;
    a copy equal in fetched_at and payload to an earlier one is skipped.
    """
    firsts = responses.groupBy("fetched_at", F.xxhash64("payload").alias("_h"), "payload").agg(
        F.min("screen_id").alias("screen_id")
    ).select("screen_id", "fetched_at")
    ordered = previous_in_order(firsts, "screen_id", ["fetched_at", "screen_id"], F.year(utc_date(F.col("fetched_at"))))
    members = history.select("screen_id", "symbol").distinct()
    cur = ordered.where(F.col("prev_screen_id").isNotNull()).join(members, "screen_id")
    prev = ordered.where(F.col("prev_screen_id").isNotNull()).join(
        members.withColumnRenamed("screen_id", "prev_screen_id"), "prev_screen_id"
    )
    entered = cur.join(
        members.withColumnRenamed("screen_id", "prev_screen_id"), ["prev_screen_id", "symbol"], "left_anti"
    ).select("screen_id", "fetched_at", "symbol", F.lit("entered").alias("change"))
    left = prev.join(members, ["screen_id", "symbol"], "left_anti").select(
        "screen_id", "fetched_at", "symbol", F.lit("left").alias("change")
    )
    return entered.unionByName(left)


# ------------------------------------------------------------------ company tables


def valuation_ranking(companies: DataFrame) -> DataFrame:
    """Rank companies within their sector by positive finite trailing P/E, cheapest first."""
    kept = companies.where(finite(F.col("trailing_pe")) & (F.col("trailing_pe") > 0))
    w = Window.partitionBy("sector").orderBy("trailing_pe")
    return kept.select(
        "symbol", "sector", "trailing_pe",
        F.rank().over(w).cast("int").alias("pe_rank"),
        F.count(F.lit(1)).over(Window.partitionBy("sector")).alias("sector_count"),
    )


def sector_summary(companies: DataFrame) -> DataFrame:
    """Per sector: companies and totals of market cap, revenue, net income, employees."""
    return companies.groupBy("sector").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("market_cap").alias("market_cap_total"),
        F.sum("revenue").alias("revenue_total"),
        F.sum("net_income").alias("net_income_total"),
        F.sum(F.col("employees").cast("bigint")).alias("employees_total"),
    )


def replay_upserts(values: DataFrame, value_cols: list[str], key: str = "symbol") -> DataFrame:
    """Final state of upserting each symbol's (or other key's) rows one at a time in fetch order.

    ``values`` holds doc_id, symbol, fetched_at and the value columns. The
    result keeps the last values, the first load date, and the fetch time of
    the latest row whose values differ from its predecessor's (NULL equals NULL,
    NaN equals NaN), else of the first row. After the change flags, every step
    is an aggregate that combines map-side.
    """
    marked = change_flags(values, value_cols, key)
    order = F.struct("fetched_at", "doc_id")
    agg = marked.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), order).alias("_last"),
        F.min_by(F.col("fetched_at"), order).alias("_first_fetch"),
        F.max_by(F.col("fetched_at"), F.when(F.col("changed"), order)).alias("ingested_at"),
    )
    return agg.select(
        key,
        *[F.col(f"_last.{c}").alias(c) for c in value_cols],
        zoned_date_text(F.col("_first_fetch")).alias("load_date"),
        "ingested_at",
    )


def change_log(values: DataFrame, value_cols: list[str]) -> DataFrame:
    """Type-2 history: one row per symbol and run of consecutive equal values.

    Each document is assigned the run started by the latest changed document at
    or before it; runs are then plain aggregates, and each run's end is the start
    of the following run of the same symbol.
    """
    day = utc_date(F.col("fetched_at"))
    marked = change_flags(values, value_cols)
    in_runs = carry_forward(
        marked, F.when(F.col("changed"), F.col("doc_id")), "run_doc", ["fetched_at", "doc_id"], day, ["symbol"]
    )
    runs = in_runs.groupBy("symbol", "run_doc").agg(
        F.min_by(F.struct(*value_cols), F.struct("fetched_at", "doc_id")).alias("_v"),
        F.min("fetched_at").alias("valid_from"),
        F.count(F.lit(1)).alias("documents"),
    )
    nexts = previous_in_order(
        runs, "run_doc", ["valid_from", "run_doc"], utc_date(F.col("valid_from")), ["symbol"], descending=True
    )
    starts = runs.select(F.col("run_doc").alias("prev_run_doc"), F.col("valid_from").alias("valid_to"))
    closed = nexts.where(F.col("prev_run_doc").isNotNull()).join(starts, "prev_run_doc", "left")
    open_runs = nexts.where(F.col("prev_run_doc").isNull()).withColumn("valid_to", F.lit(None).cast("timestamp"))
    out = closed.unionByName(open_runs)
    return out.select(
        "symbol",
        *[F.col(f"_v.{c}").alias(c) for c in value_cols],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "documents",
    )
