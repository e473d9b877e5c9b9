"""Reports that combine what was known at a time: universe turnover, backtests, trading-day gaps.

Windows here run over one row per calendar month, or over one symbol's bar dates (at
most one a day). Dates are joined by equality only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.clock import utc_date
from marketlake.functions.returns import finite, percent_return
from marketlake.operators.bars import DAILY


def _newest_response() -> Column:
    """Aggregate: the response fetched last, the smallest screen_id among equals."""
    return F.min(F.struct((-F.unix_micros("fetched_at")).alias("age"), "screen_id", "fetched_at"))


def universe_turnover(history: DataFrame) -> DataFrame:
    """How much of the universe was replaced between the last responses of neighbouring months.

    ``history`` holds the ranked quotes of every response. Months without a response
    are skipped; the earliest month has no row.
    """
    month = F.trunc(utc_date(F.col("fetched_at")), "month").alias("month")
    last = history.groupBy(month).agg(_newest_response().alias("r")).select("month", "r.screen_id")
    months = last.withColumn("previous_month", F.lag("month").over(Window.orderBy("month")))
    members = months.join(history.select("screen_id", "symbol").distinct(), "screen_id").select("month", "symbol")
    followed = months.where(F.col("previous_month").isNotNull()).select("month", "previous_month")
    before = followed.join(members.withColumnRenamed("month", "previous_month"), "previous_month")
    both = members.select("month", "symbol", F.lit(1).alias("now"), F.lit(0).alias("then")).unionByName(
        before.select("month", "symbol", F.lit(0).alias("now"), F.lit(1).alias("then"))
    )
    symbols = both.groupBy("month", "symbol").agg(F.max("now").alias("now"), F.max("then").alias("then"))
    counts = symbols.groupBy("month").agg(
        F.sum("now").alias("symbols"),
        F.sum("then").alias("previous_symbols"),
        F.count(F.when(F.col("then") == 0, 1)).alias("entered"),
        F.count(F.when(F.col("now") == 0, 1)).alias("departed"),
    )
    return followed.join(counts, "month").select(
        "month", "previous_month", "symbols", "previous_symbols", "entered", "departed",
        (F.col("departed") / F.col("previous_symbols")).alias("turnover"),
    )


def universe_backtest(history: DataFrame, screens: DataFrame, monthly: DataFrame) -> DataFrame:
    """Monthly return and growth of holding each universe in equal parts for the month after it.

    A month's holdings come from the newest response that was fetched and landed before
    the month began. A holding is priced if it also traded in the month before and has a
    finite return; a month without priced holdings leaves the growth as it was.
    """
    landed = screens.select("screen_id", "landed_at")
    responses = history.select("screen_id", "fetched_at").distinct().join(landed, "screen_id")
    known = utc_date(F.greatest("fetched_at", "landed_at"))
    ready = responses.groupBy(F.add_months(F.trunc(known, "month"), 1).alias("month")).agg(
        _newest_response().alias("newest")
    )
    traded = monthly.select(F.col("bar_date").alias("month")).distinct().withColumn("traded", F.lit(True))
    so_far = Window.orderBy("month")
    chosen = (
        ready.join(traded, "month", "full_outer")
        .withColumn("newest", F.min("newest").over(so_far))
        .where(F.col("traded") & F.col("newest").isNotNull())
        .select("month", "newest.screen_id", F.col("newest.fetched_at").alias("screen_fetched_at"))
    )
    holdings = chosen.join(history.select("screen_id", "symbol").distinct(), "screen_id")
    series = Window.partitionBy("symbol").orderBy("bar_date")
    priced = (
        monthly.withColumn("before", F.lag("bar_date").over(series))
        .where((F.col("before") == F.add_months("bar_date", -1)) & finite(F.col("return_pct")))
        .select("symbol", F.col("bar_date").alias("month"), "return_pct")
    )
    months = (
        holdings.join(priced, ["symbol", "month"], "left")
        .groupBy("month", "screen_fetched_at")
        .agg(
            F.count(F.lit(1)).alias("holdings"),
            F.count("return_pct").alias("priced"),
            F.avg("return_pct").alias("return_pct"),
        )
    )
    step = F.coalesce(1 + F.col("return_pct") / 100, F.lit(1.0))
    return months.withColumn("growth", F.product(step).over(so_far))


def trading_day_gaps(price_bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Open days of a symbol's exchange on which its daily series has no bar.

    The exchange is told by the symbol's text from the last dot on (none: the empty
    text). Only days between two bars of the symbol count.
    """
    dates = price_bars.where(F.col("bar_interval") == DAILY).select("symbol", F.to_date("bar_time").alias("bar_date"))
    following = F.lead("bar_date").over(Window.partitionBy("symbol").orderBy("bar_date"))
    holes = dates.distinct().withColumn("next_bar_date", following).where(F.datediff("next_bar_date", "bar_date") > 1)
    days = holes.select(
        "symbol",
        F.regexp_extract("symbol", r"\.[^.]*\z", 0).alias("exchange_suffix"),
        F.explode(F.sequence(F.date_add("bar_date", 1), F.date_sub("next_bar_date", 1))).alias("missing_date"),
        F.col("bar_date").alias("previous_bar_date"),
        "next_bar_date",
    )
    trading = calendar.where("is_open").select("exchange_suffix", F.col("calendar_date").alias("missing_date"))
    return days.join(trading.distinct(), ["exchange_suffix", "missing_date"], "left_semi").select(
        "symbol", "exchange_suffix", "missing_date", "previous_bar_date", "next_bar_date"
    )


def dividend_event_study(daily: DataFrame, days: int = 10) -> DataFrame:
    """Average return beyond the benchmark on the trading days around dividends.

    ``daily`` holds each symbol's daily bars with ``dividends`` and ``abnormal``, the
    return beyond the benchmark's. Offsets count the symbol's own bars. Each bar looks up
    the events within reach in its window, so events and bars are never joined. Returns
    one row for each offset, also for those without a usable return.
    """
    series = Window.partitionBy("symbol").orderBy("bar_time")
    paid = finite(F.col("dividends")) & (F.col("dividends") > 0)
    numbered = daily.withColumn("n", F.row_number().over(series))
    events = F.collect_list(F.when(paid, F.col("n"))).over(series.rowsBetween(-days, days))
    around = numbered.withColumn("events", events).where(finite(F.col("abnormal")))
    offsets = around.select(F.explode(F.transform("events", lambda event: F.col("n") - event)).alias("day_offset"), "abnormal")
    found = offsets.groupBy("day_offset").agg(
        F.count(F.lit(1)).alias("events"), F.avg("abnormal").alias("mean"), F.stddev_samp("abnormal").alias("std")
    )
    every = daily.sparkSession.range(-days, days + 1).select(F.col("id").cast("int").alias("day_offset"))
    so_far = Window.orderBy("day_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return every.join(found, "day_offset", "left").select(
        "day_offset",
        F.coalesce("events", F.lit(0)).alias("events"),
        F.col("mean").alias("mean_abnormal_pct"),
        F.col("std").alias("std_abnormal_pct"),
        F.sum(F.coalesce("mean", F.lit(0.0))).over(so_far).alias("cumulative_pct"),
    )


PANEL_FACTS = ["sector", "market_cap", "net_income", "trailing_pe", "price_to_book"]


def point_in_time_panel(returns: DataFrame, documents: DataFrame) -> DataFrame:
    """Each row of ``returns`` (first day of its month in ``bar_date``) with the company
    facts known before the month began.

    ``documents`` holds the valid documents with ``PANEL_FACTS``. Both the fetch and the
    landing of a document must lie before the month; the latest fetch counts, then the
    largest doc_id. An as-of join without range conditions: every document becomes known
    in one month, so the documents shrink to the best one per symbol and month before any
    symbol's rows meet, and a running maximum carries it forward.
    """
    known = F.greatest("fetched_at", "landed_at")
    first_month = F.add_months(F.trunc(utc_date(known), "month"), 1)
    facts = F.struct("fetched_at", "doc_id", *PANEL_FACTS)
    news = documents.groupBy("symbol", first_month.alias("bar_date")).agg(F.max(facts).alias("facts"))
    months = returns.select("symbol", "bar_date", "return_pct", F.lit(True).alias("is_return"))
    rows = months.unionByName(news, allowMissingColumns=True)
    so_far = Window.partitionBy("symbol").orderBy("bar_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    panel = rows.withColumn("facts", F.max("facts").over(so_far)).where("is_return")
    return panel.select(
        "symbol", "bar_date", "return_pct", "facts.doc_id", "facts.fetched_at", *(f"facts.{c}" for c in PANEL_FACTS)
    )


# A month is first reported from what landed before 03:00 UTC on the second of the next month.
REPORT_DELAY = "INTERVAL 27 HOURS"


def return_restatements(price_bars: DataFrame) -> DataFrame:
    """Monthly returns that changed after their first report, because bars landed late or were corrected.

    Each month has its own cut-off, for its previous close and for the choice between
    daily and intraday bars too. The bars are read once: per symbol, month and landing
    month only the last bar's newest version matters, since it gives the month's close. A
    bar can serve as previous close from the month after its own or the first cut-off
    after its landing, whichever is later, so a running maximum finds the close that each
    first report started from.
    """
    month = F.trunc(F.to_date("bar_time"), "month").alias("bar_date")
    reported_with = F.trunc(utc_date(F.col("landed_at") - F.expr(REPORT_DELAY)), "month").alias("known")
    series = ["symbol", "daily"]
    seen = price_bars.groupBy(
        "symbol", (F.col("bar_interval") == DAILY).alias("daily"), month, reported_with
    ).agg(F.max(F.struct("bar_time", "landed_at", "close")).alias("last"))
    own = seen.groupBy(*series, "bar_date").agg(
        F.max("last").alias("last"),
        F.max(F.when(F.col("known") <= F.col("bar_date"), F.col("last"))).alias("first_last"),
        F.min("known").alias("known"),
    )
    usable_from = F.greatest(F.add_months("bar_date", 1), "known").alias("bar_date")
    earlier = seen.groupBy(*series, usable_from).agg(F.max("last").alias("earlier"))
    so_far = Window.partitionBy(*series).orderBy("bar_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = own.unionByName(earlier, allowMissingColumns=True).withColumn("earlier", F.max("earlier").over(so_far))
    rows = rows.where(F.col("last").isNotNull()).withColumn(
        "prev", F.lag("last").over(Window.partitionBy(*series).orderBy("bar_date"))
    )
    # Daily bars are used as soon as a symbol has any.
    daily_from = F.min(F.when(F.col("daily"), F.col("known"))).over(Window.partitionBy("symbol"))
    rows = rows.withColumn("daily_from", daily_from)
    current = F.col("daily") == F.col("daily_from").isNotNull()
    first = F.col("daily") == F.coalesce(F.col("daily_from") <= F.col("bar_date"), F.lit(False))

    def report(last: str, prev: str) -> Column:
        close, before = F.col(f"{last}.close"), F.col(f"{prev}.close")
        return F.struct(close.alias("close"), percent_return(close, before).alias("return_pct"))

    months = rows.groupBy("symbol", "bar_date").agg(
        F.max(F.when(current, report("last", "prev"))).alias("now"),
        F.max(F.when(first & F.col("first_last").isNotNull(), report("first_last", "earlier"))).alias("then"),
    )
    return months.where(F.col("now").isNotNull() & ~F.col("now").eqNullSafe(F.col("then"))).select(
        "symbol",
        "bar_date",
        F.col("then").isNotNull().alias("reported"),
        F.col("then.close").alias("first_close"),
        F.col("now.close").alias("close"),
        F.col("then.return_pct").alias("first_return_pct"),
        F.col("now.return_pct").alias("return_pct"),
    )
