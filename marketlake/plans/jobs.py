"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``. Run parameters
default to the standard daily run (``RunParams``) and can be overridden by
keyword. Every job reads the whole landed tables; nothing is sampled or capped
except where a limit is the point of the job (the top-k universe, top movers).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.clock import add_audit_columns, utc, utc_date
from marketlake.functions.returns import finite
from marketlake.operators import analytics as A
from marketlake.operators import bars as B
from marketlake.operators import company as C
from marketlake.operators import indices as I
from marketlake.operators import merge as M
from marketlake.operators import research as R
from marketlake.operators import sketches as S
from marketlake.operators import star
from marketlake.operators.universe import active_quotes as universe_table
from marketlake.operators.universe import most_active_history as ranked_history
from marketlake.operators.universe import restrict_to_universe, valid_responses
from marketlake.plans import warehouse as WH
from marketlake.plans.daily import (
    DEFAULT_RUN,
    Inputs,
    RunParams,
    build_active_quotes,
    build_monthly_returns,
)
from marketlake.runtime import cut_lineage, new_run_dir
from marketlake.schemas import COMPANY_DIVIDENDS, COMPANY_FINANCIALS, MONTHLY_RETURNS, WAREHOUSE_TABLES
from marketlake.sources import warehouse as W
from marketlake.sources.landed import landed_by, read_landed
from marketlake.sources.screens import QUOTE_COLUMNS, flatten_quotes, parse_screens, quarantine_reason

BENCHMARK_INDEX = "^NBXC"


def _inputs(spark: SparkSession, data_dir: str, params: RunParams | None) -> Inputs:
    return Inputs(spark, data_dir, params or DEFAULT_RUN)


def staging_root(spark: SparkSession) -> str:
    """A fresh staging area for one job run (nothing an earlier run wrote is replaced)."""
    return new_run_dir(spark, "staging")


def _stage(spark: SparkSession, df: DataFrame, table: str, root: str | None = None) -> DataFrame:
    """Stage a job's table; readable as ``staging.<table>`` until the next run replaces it."""
    spec, root = WAREHOUSE_TABLES[table], root or staging_root(spark)
    staged = W.write_staging(df, root, spec)
    WH.name_table(spark, "staging", spec, W.staging_path(root, table))
    return staged


# ------------------------------------------------------------------ stock bars


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every landed stock bar."""
    return B.latest_bars(read_landed(spark, data_dir, "price_bars"))


def lookback_bars(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Current stock bars inside the lookback that ends before the as-of date."""
    p = params or DEFAULT_RUN
    start, end = B.lookback_range(p.as_of, p.lookback_days)
    return B.latest_bars(B.filter_bar_dates(read_landed(spark, data_dir, "price_bars"), start, end))


def universe_bars(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Current stock bars of the run's universe symbols, all dates."""
    inputs = _inputs(spark, data_dir, params)
    bars = restrict_to_universe(inputs.price_bars, build_active_quotes(inputs))
    return B.latest_bars(bars)


def all_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bars and returns of every symbol over its whole history."""
    return B.period_returns(read_landed(spark, data_dir, "price_bars"), "month")


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday-start) bars of every symbol's chosen series."""
    price_bars = read_landed(spark, data_dir, "price_bars")
    weeks = B.resample_bars(B.latest_bars(price_bars), ["symbol", "bar_interval"], B.period_start("week"))
    weeks = B.keep_chosen_series(weeks, B.series_choice(price_bars))
    return weeks.select(
        "symbol", F.col("bar_date").alias("week_start"), "open", "high", "low", "close", "volume",
        "dividends", "splits", "bars",
    )


def annual_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year bars and year-over-year returns of every symbol."""
    return B.period_returns(read_landed(spark, data_dir, "price_bars"), "year")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day returns on every symbol's current daily bars."""
    bars = B.latest_bars(read_landed(spark, data_dir, "price_bars").where(F.col("bar_interval") == B.DAILY))
    rows = B.with_returns(bars.select("symbol", "bar_time", "bar_date", "close"), ["symbol"], order="bar_time")
    return rows.select("symbol", "bar_date", "close", "prev_close", "return_abs", "return_pct")


def daily_bars_from_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily bar per symbol, interval and local date, rolled up from intraday bars."""
    bars = B.latest_bars(read_landed(spark, data_dir, "price_bars").where(F.col("bar_interval") != B.DAILY))
    days = B.resample_bars(
        bars, ["symbol", "bar_interval"], F.col("bar_date"),
        extra={"first_bar_time": F.min("bar_time"), "last_bar_time": F.max("bar_time")},
    )
    return days.select(
        "symbol", "bar_interval", "bar_date", "open", "high", "low", "close", "volume", "dividends",
        "splits", "bars", "first_bar_time", "last_bar_time",
    )


def _monthly_returns(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    inputs = _inputs(spark, data_dir, params)
    return build_monthly_returns(inputs, build_active_quotes(inputs))


def monthly_returns(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """The flagship: monthly returns of the run's universe over the lookback.

    The run's rows replace the staging table ``monthly_returns``; the staged
    rows are returned.
    """
    return _stage(spark, _monthly_returns(spark, data_dir, params), "monthly_returns")


def monthly_returns_history_lag(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """The flagship with the first lookback month whole and lagged on earlier history."""
    inputs = _inputs(spark, data_dir, params)
    return build_monthly_returns(inputs, build_active_quotes(inputs), lag_scope="history")


# ------------------------------------------------------------------ screener


def active_quotes(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """The run's universe table, staged (replacing the previous run's) and returned by market cap."""
    staged = _stage(spark, build_active_quotes(_inputs(spark, data_dir, params)), "active_quotes")
    return staged.orderBy(F.col("market_cap").desc_nulls_last(), F.col("symbol").asc())


def screen_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed screener response flattened to one typed row per listed quote."""
    parsed = parse_screens(read_landed(spark, data_dir, "quote_screens"))
    return flatten_quotes(parsed, keep=["screen_id", "screen", "fetched_at"]).select(
        "screen_id", "screen", "list_name", "fetched_at", "position", *QUOTE_COLUMNS
    )


def screen_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed screener responses that cannot feed the universe, with the reason."""
    parsed = parse_screens(read_landed(spark, data_dir, "quote_screens"))
    return parsed.select("screen_id", "screen", "fetched_at", quarantine_reason(parsed).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def most_active_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 200 quotes of every valid most-actives response, ranked."""
    return ranked_history(read_landed(spark, data_dir, "quote_screens"))


# ------------------------------------------------------------------ company documents


def _company_table(spark: SparkSession, data_dir: str, table: str, params: RunParams | None = None) -> DataFrame:
    p = params or DEFAULT_RUN
    return C.company_table(read_landed(spark, data_dir, "company_docs"), table, p.run_ts)


def company_table_job(table: str):
    """A ``(spark, data_dir)`` job that builds and stages one company table."""

    def job(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
        return _stage(spark, _company_table(spark, data_dir, table, params), table)

    job.__name__ = table
    job.__doc__ = (
        f"The {table} table from each symbol's latest valid document; it replaces the "
        f"staging table {table} and the staged rows are returned."
    )
    return job


company_profile = company_table_job("company_profile")
company_financials = company_table_job("company_financials")
market_snapshot = company_table_job("market_snapshot")
company_dividends = company_table_job("company_dividends")
company_valuation = company_table_job("company_valuation")


def company_tables(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Load status of every universe symbol's latest document (loaded/quarantined/missing).

    The universe's documents are parsed once (cached while the five tables are
    written) and split into the five company staging tables, all stamped with
    the same run instant; failing documents are kept with their reasons in the
    staging folder ``company_quarantine``.
    """
    inputs = _inputs(spark, data_dir, params)
    out = C.company_tables(inputs.company_docs, inputs.params.run_ts, universe=build_active_quotes(inputs), persist=True)
    rejected = out["parsed"].where(F.size("rejections") > 0).select(
        "doc_id", "symbol", "fetched_at", F.explode("rejections").alias("r")
    ).select("doc_id", "symbol", "fetched_at", "r.key_name", "r.reason")
    root = staging_root(spark)
    writes = [lambda name=name, df=df: _stage(spark, df, name, root) for name, df in out["tables"].items()]
    writes.append(lambda: rejected.write.mode("errorifexists").parquet(f"{root}/staging/company_quarantine"))
    WH.for_each_table(lambda write: write(), writes)
    status = cut_lineage(spark, out["status"], "company_status")
    out["parsed"].unpersist()
    return status


def company_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed company document that fails the typed rules, one row per reason."""
    return C.company_quarantine(read_landed(spark, data_dir, "company_docs"))


def company_doc_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used keys of every landed company document as raw text in long form."""
    return C.company_doc_fields(read_landed(spark, data_dir, "company_docs"))


def dividend_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ex-dividend events across all documents, with the latest report's values."""
    return C.dividend_events(read_landed(spark, data_dir, "company_docs"))


# ------------------------------------------------------------------ indices


def index_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current index bars of every code, with unusable volumes quarantined."""
    return I.index_history(read_landed(spark, data_dir, "index_bars"))


def index_returns(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Daily returns of catalogued indices over the lookback, named and stamped.

    The rows replace the staging table ``index_returns`` and are returned ordered
    by index code and date.
    """
    p = params or DEFAULT_RUN
    start, end = B.lookback_range(p.as_of, p.lookback_days)
    rows = I.index_returns(
        read_landed(spark, data_dir, "index_bars"), read_landed(spark, data_dir, "index_catalogue"), start, end, p.run_ts
    )
    return B.sort_series(_stage(spark, rows, "index_returns"), ["index_code"])


def index_monthly_returns(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Monthly bars and returns of catalogued indices over the lookback."""
    p = params or DEFAULT_RUN
    start, end = B.lookback_range(p.as_of, p.lookback_days)
    return I.monthly_index_returns(
        read_landed(spark, data_dir, "index_bars"), read_landed(spark, data_dir, "index_catalogue"), start, end
    )


# ------------------------------------------------------------------ merge and warehouse

# The stored table of the merge examples, and the earlier of the two refresh runs.
TARGET_RUN = RunParams(run_ts=utc(2023, 1, 1, 2, 30), as_of=dt.date(2023, 1, 1))
PREVIOUS_RUN = RunParams(run_ts=utc(2025, 6, 1, 2, 30), as_of=dt.date(2025, 6, 1))


def _financials_pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    docs = read_landed(spark, data_dir, "company_docs")
    target = C.company_table(docs, "company_financials", TARGET_RUN.run_ts)
    source = C.company_table(docs, "company_financials", DEFAULT_RUN.run_ts)
    return target, source


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current company_financials batch into the one stored at an earlier run.

    The stored table and the merge result are written as separate snapshots; the
    batch is checked for duplicate keys before anything is written.
    """
    target, source = _financials_pair(spark, data_dir)
    root = new_run_dir(spark, "upsert")
    spec = COMPANY_FINANCIALS
    keys = list(spec.key)
    M.assert_unique_keys(source, keys)
    W.write_warehouse_table(target, f"{root}/snapshots/stored/{spec.name}", spec)
    stored = W.read_table(spark, f"{root}/snapshots/stored/{spec.name}", spec)
    merged = M.upsert(stored, source, keys, spec.names)
    path = f"{root}/snapshots/merged/{spec.name}"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the current company_financials batch that an upsert must update."""
    target, source = _financials_pair(spark, data_dir)
    return M.changed_rows(target, source, ["symbol"], COMPANY_FINANCIALS.payload)


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the current company_financials batch that an upsert must insert."""
    target, source = _financials_pair(spark, data_dir)
    return M.new_rows(target, source, ["symbol"])


def upsert_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert company_dividends twice into an empty table, with NULL keys distinct or matching."""
    docs = read_landed(spark, data_dir, "company_docs")
    batch = cut_lineage(spark, C.company_table(docs, "company_dividends", DEFAULT_RUN.run_ts), "dividends_batch")
    spec = COMPANY_DIVIDENDS
    out = None
    for mode, match in (("distinct", False), ("match", True)):
        state = W.empty_table(spark, spec)
        for _ in range(2):
            M.assert_unique_keys(batch, list(spec.key), null_keys_match=match)
            state = cut_lineage(spark, M.upsert(state, batch, list(spec.key), spec.names, match).drop("action"), f"dividends_{mode}")
        rows = state.select(F.lit(mode).alias("mode"), *spec.names)
        out = rows if out is None else out.unionByName(rows)
    return out


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two daily refreshes a month apart into an empty warehouse; the second run's report."""
    root = new_run_dir(spark, "warehouse")
    WH.refresh(spark, data_dir, PREVIOUS_RUN, root, None, "run-a")
    report = WH.refresh(spark, data_dir, DEFAULT_RUN, root, "run-a", "run-b")
    return WH.report_frame(spark, report)


def refresh_warehouse_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second refresh executed again on its own output; the repeat's report."""
    root = new_run_dir(spark, "warehouse")
    WH.refresh(spark, data_dir, PREVIOUS_RUN, root, None, "run-a")
    WH.refresh(spark, data_dir, DEFAULT_RUN, root, "run-a", "run-b")
    report = WH.refresh(spark, data_dir, DEFAULT_RUN, root, "run-b", "run-b-again")
    return WH.report_frame(spark, report)


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two daily refreshes, published under fixed names; returns the tables' data dictionary."""
    root = new_run_dir(spark, "warehouse")
    WH.refresh(spark, data_dir, PREVIOUS_RUN, root, None, "run-a")
    WH.refresh(spark, data_dir, DEFAULT_RUN, root, "run-a", "run-b")
    return WH.publish(spark, root, "run-b")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique-key breaches in the eight staged tables of the daily run."""
    return WH.duplicate_key_report(WH.staged_checks(spark, data_dir, DEFAULT_RUN))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows breaking NOT NULL rules or text length limits."""
    return WH.constraint_report(WH.staged_checks(spark, data_dir, DEFAULT_RUN))


def conform_staged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the run's tables under their declared, commented columns; report what did not convert."""
    seen = {name: Observation(f"conform-{name}") for name in WAREHOUSE_TABLES}
    WH.stage_run(spark, data_dir, DEFAULT_RUN, staging_root(spark), seen)
    report = [
        (name, len(spec.columns), seen[name].get["rows"], seen[name].get["cast_failures"])
        for name, spec in WAREHOUSE_TABLES.items()
    ]
    return spark.createDataFrame(report, "table_name string, columns int, rows bigint, cast_failures bigint")


def two_run_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse monthly_returns after an earlier run and the current run are upserted."""
    spec = MONTHLY_RETURNS
    first = cut_lineage(spark, _monthly_returns(spark, data_dir, PREVIOUS_RUN), "monthly_run_a")
    second = _monthly_returns(spark, data_dir, DEFAULT_RUN)
    return M.upsert(first, second, list(spec.key), spec.names).drop("action")


def monthly_returns_backfill(
    spark: SparkSession, data_dir: str, months: int = 13, landed_cutoff: bool = False
) -> DataFrame:
    """Replay monthly runs (July 2024 .. July 2025) of the flagship through the upsert.

    With ``landed_cutoff``, each run sees only what had landed by then.

    The universes of all runs come first. Current bars and series choice of their
    symbols are computed once and written; each run then restricts them to its own
    universe and lookback. Each merged state is written, which cuts the lineage
    between runs.
    """
    spec = MONTHLY_RETURNS
    screens = read_landed(spark, data_dir, "quote_screens")
    runs = [DEFAULT_RUN.at(dt.date(2024 + (6 + i) // 12, (6 + i) % 12 + 1, 1)) for i in range(months)]
    universes = cut_lineage(
        spark,
        B.union_series(
            [universe_table(screens, p.run_ts, p.k, landed_cutoff).select(F.lit(p.as_of).alias("as_of"), "symbol") for p in runs]
        ),
        "universes",
    )
    price_bars = restrict_to_universe(read_landed(spark, data_dir, "price_bars"), universes)
    if landed_cutoff:
        price_bars = cut_lineage(spark, price_bars, "universe_bars")
    else:
        current = cut_lineage(spark, B.latest_bars(price_bars), "current_bars")
        choice = cut_lineage(spark, B.series_choice(price_bars), "series_choice")
    state = None
    for i, params in enumerate(runs):
        if landed_cutoff:
            landed = landed_by(price_bars, params.run_ts)
            current, choice = B.latest_bars(landed), B.series_choice(landed)
        bars = restrict_to_universe(current, universes.where(F.col("as_of") == F.lit(params.as_of)))
        start, end = B.lookback_range(params.as_of, params.lookback_days)
        rows = B.returns_from_current(bars, choice, "month", start, end)
        batch = add_audit_columns(rows, params.run_ts).select(*spec.names)
        merged = batch if state is None else M.upsert(state, batch, list(spec.key), spec.names).drop("action")
        state = cut_lineage(spark, merged, f"backfill_{i:02d}")
    return state


# ------------------------------------------------------------------ reports on returns


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month volatility of every symbol's monthly returns."""
    return A.rolling_volatility(all_monthly_returns(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of every symbol's monthly close."""
    return A.max_drawdown(all_monthly_returns(spark, data_dir))


def cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of one unit invested in every symbol, month by month."""
    return A.cumulative_growth(all_monthly_returns(spark, data_dir))


def trailing_dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month cash dividends of every symbol and their yield on the month's close."""
    return A.trailing_dividend_yield(all_monthly_returns(spark, data_dir))


def total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month returns of every symbol including the month's cash dividends."""
    return A.total_returns(all_monthly_returns(spark, data_dir))


def momentum_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-to-one-month price momentum of every symbol, ranked within each month."""
    return A.momentum(all_monthly_returns(spark, data_dir))


def index_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each catalogued index's monthly close, whole history."""
    return A.max_drawdown(_benchmark_monthly(spark, data_dir, False), key="index_code")


def index_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month volatility of each catalogued index's monthly returns, whole history."""
    return A.rolling_volatility(_benchmark_monthly(spark, data_dir, False), key="index_code")


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best and five worst monthly performers of each month."""
    return A.top_movers(all_monthly_returns(spark, data_dir))


def gap_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months missing inside each symbol's monthly series."""
    return A.gap_months(all_monthly_returns(spark, data_dir))


def sector_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly return per sector and month."""
    return A.sector_returns(all_monthly_returns(spark, data_dir), _company_table(spark, data_dir, "company_profile"))


def _benchmark_monthly(spark: SparkSession, data_dir: str, lookback: bool) -> DataFrame:
    p = DEFAULT_RUN
    start, end = B.lookback_range(p.as_of, p.lookback_days) if lookback else (None, None)
    return I.monthly_index_returns(
        read_landed(spark, data_dir, "index_bars"), read_landed(spark, data_dir, "index_catalogue"), start, end
    )


def align_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship's monthly returns beside the benchmark index's monthly returns."""
    return A.align_with_index(_monthly_returns(spark, data_dir), _benchmark_monthly(spark, data_dir, True), BENCHMARK_INDEX)


def align_daily_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock's daily returns beside the benchmark's return of the same date."""
    index = I.daily_index_returns(
        read_landed(spark, data_dir, "index_bars"), read_landed(spark, data_dir, "index_catalogue"), None, None
    )
    return A.align_with_index(daily_returns(spark, data_dir), index, BENCHMARK_INDEX)


def excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's monthly return in excess of the benchmark, over all history."""
    return A.excess_returns(all_monthly_returns(spark, data_dir), _benchmark_monthly(spark, data_dir, False), BENCHMARK_INDEX)


def beta_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's beta and correlation to the benchmark from monthly returns."""
    return A.beta_to_index(excess_returns(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlation of monthly returns among the universe's symbols."""
    return A.return_correlations(_monthly_returns(spark, data_dir))


# ------------------------------------------------------------------ reports on bars


def bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock bars that break a data-quality rule, one row per rule."""
    return A.bar_anomalies(latest_bars(spark, data_dir))


def price_bar_gaps_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days of its exchange that are missing from each symbol's daily series."""
    return R.trading_day_gaps(read_landed(spark, data_dir, "price_bars"), read_landed(spark, data_dir, "exchange_calendar"))


def bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock bars corrected after landing, with the first and current close."""
    return A.bar_corrections(read_landed(spark, data_dir, "price_bars"))


def bar_landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: landed rows, late rows, longest delay and corrections."""
    return A.landing_delays(read_landed(spark, data_dir, "price_bars"))


def split_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock splits found in current bars with each symbol's cumulative factor."""
    return A.split_events(latest_bars(spark, data_dir))


def dividend_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash dividends per symbol and calendar year from each symbol's chosen series."""
    return A.dividend_totals(B.chosen_series_bars(read_landed(spark, data_dir, "price_bars")))


def index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index codes in bars or catalogue: catalogue membership, bar counts, repeats."""
    bars = read_landed(spark, data_dir, "index_bars")
    catalogue = read_landed(spark, data_dir, "index_catalogue")
    hist = I.index_history(bars).groupBy("index_code").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(F.col("status") == "quarantined", 1)).alias("quarantined"),
        F.min("bar_date").alias("first_bar_date"),
        F.max("bar_date").alias("last_bar_date"),
    )
    landed = bars.groupBy("index_code").agg(F.count(F.lit(1)).alias("_landed"))
    distinct = bars.dropDuplicates().groupBy("index_code").agg(F.count(F.lit(1)).alias("_distinct"))
    per_code = hist.join(landed, "index_code", "full_outer").join(distinct, "index_code", "full_outer")
    cat = catalogue.select("index_code", "index_name", F.lit(True).alias("_cat"))
    out = per_code.join(cat, "index_code", "full_outer")
    return out.select(
        "index_code",
        F.coalesce("_cat", F.lit(False)).alias("in_catalogue"),
        "index_name",
        F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
        "first_bar_date",
        "last_bar_date",
        (F.coalesce("_landed", F.lit(0)) - F.coalesce("_distinct", F.lit(0))).cast("bigint").alias("repeated_rows"),
    )


# ------------------------------------------------------------------ screener reports


def screen_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and when each symbol was among the most active stocks."""
    return A.screen_membership(most_active_history(spark, data_dir))


def universe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols entering and leaving the most-active universe between responses."""
    screens = read_landed(spark, data_dir, "quote_screens")
    responses = valid_responses(screens).select("screen_id", "fetched_at", "payload")
    return A.universe_changes(ranked_history(screens), responses)


def universe_turnover_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the most-active universe replaced from one month to the next."""
    return R.universe_turnover(most_active_history(spark, data_dir))


def universe_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly performance of the most active stocks, chosen only from what was known before."""
    return R.universe_backtest(
        most_active_history(spark, data_dir),
        read_landed(spark, data_dir, "quote_screens"),
        all_monthly_returns(spark, data_dir),
    )


def dividend_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily returns beyond the benchmark from ten trading days before a dividend to ten after."""
    bars = read_landed(spark, data_dir, "price_bars").where(F.col("bar_interval") == B.DAILY)
    daily = B.with_returns(B.latest_bars(bars), ["symbol"], "bar_time")
    index = I.daily_index_returns(
        read_landed(spark, data_dir, "index_bars"), read_landed(spark, data_dir, "index_catalogue"), None, None
    )
    benchmark = A.benchmark_months(index, BENCHMARK_INDEX).select("bar_date", "index_return_pct")
    beyond = (F.col("return_pct") - F.col("index_return_pct")).alias("abnormal")
    return R.dividend_event_study(
        daily.join(benchmark, "bar_date", "left").select("symbol", "bar_time", "dividends", beyond)
    )


def point_in_time_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monthly return beside the company facts known before that month began."""
    valid = C.valid_documents(C.checked_documents(read_landed(spark, data_dir, "company_docs")))
    tables = ["company_profile", "company_financials", "company_valuation"]
    facts = valid.select(
        "doc_id", "symbol", "fetched_at", "landed_at", *[column for table in tables for column in C.table_values(table)]
    )
    return R.point_in_time_panel(all_monthly_returns(spark, data_dir), facts)


def return_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns that changed after they were first reported."""
    return R.return_restatements(read_landed(spark, data_dir, "price_bars"))


# ------------------------------------------------------------------ company reports


def company_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each universe quote joined one-to-one with its company tables."""
    inputs = _inputs(spark, data_dir, None)
    quotes = build_active_quotes(inputs)
    companies = C.latest_values(inputs.company_docs, star.OVERVIEW_TABLES, inputs.params.run_ts, quotes)
    return star.company_overview(quotes, companies)


def quote_return_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each universe quote with its monthly return history."""
    inputs = _inputs(spark, data_dir, None)
    quotes = build_active_quotes(inputs)
    returns = build_monthly_returns(inputs, quotes)
    return star.company_history(
        quotes, returns, ["symbol", "short_name", "market_cap"], ["bar_date", "close", "return_pct"]
    )


def quote_dividend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each universe quote with the dividend events that its documents had reported by the run."""
    inputs = _inputs(spark, data_dir, None)
    quotes = build_active_quotes(inputs)
    known = inputs.company_docs.where(F.col("fetched_at") <= F.lit(inputs.params.run_ts))
    return star.company_history(
        quotes,
        C.dividend_events(restrict_to_universe(known, quotes)),
        ["symbol", "short_name", "market_cap"],
        ["ex_dividend_at", "dividend_rate", "payout_ratio"],
    )


def _company_values(spark: SparkSession, data_dir: str, tables: list[str]) -> DataFrame:
    return C.latest_values(read_landed(spark, data_dir, "company_docs"), tables, DEFAULT_RUN.run_ts)


def sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector: companies and totals from the latest valid documents."""
    return A.sector_summary(_company_values(spark, data_dir, ["company_profile", "company_financials"]))


def valuation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies ranked within their sector by trailing P/E, cheapest first."""
    return A.valuation_ranking(_company_values(spark, data_dir, ["company_profile", "company_valuation"]))


def _stored_values(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Every valid document's values, written once because the replays read them several times."""
    return cut_lineage(spark, C.document_values(read_landed(spark, data_dir, "company_docs"), table), "document_values")


def company_state_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """company_profile as if every valid document had been upserted in fetch order."""
    values = _stored_values(spark, data_dir, "company_profile")
    return A.replay_upserts(values, C.value_columns("company_profile"))


def company_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of company_financials values per symbol."""
    values = _stored_values(spark, data_dir, "company_financials")
    return A.change_log(values, C.value_columns("company_financials"))


# ------------------------------------------------------------------ sketches


def approx_distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct symbols with a current bar, per month (HyperLogLog++)."""
    return S.approx_distinct_per_period(latest_bars(spark, data_dir), "symbol", F.trunc("bar_date", "month").alias("month"))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of daily volume per symbol."""
    bars = latest_bars(spark, data_dir).where((F.col("bar_interval") == B.DAILY) & F.col("volume").isNotNull())
    return S.approx_quantiles(bars, ["symbol"], "volume", {"median_volume": 0.5, "p95_volume": 0.95})


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate cross-sectional quartiles of monthly returns per month."""
    rows = all_monthly_returns(spark, data_dir).where(finite(F.col("return_pct")))
    return S.approx_quantiles(rows, ["bar_date"], "return_pct", {"q25": 0.25, "q50": 0.5, "q75": 0.75})


def approx_distinct_screen_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted rows and approximate distinct quoted symbols per UTC year."""
    quotes = screen_quotes(spark, data_dir).where(F.col("symbol").isNotNull())
    year = F.year(utc_date(F.col("fetched_at"))).cast("int").alias("year")
    return S.approx_distinct_per_period(quotes, "symbol", year, count_rows="quotes")
