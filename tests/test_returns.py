"""Hand-written cases for resampling, series choice and period-over-period returns."""

from __future__ import annotations

import datetime as dt
import math

from marketlake.operators import bars as B
from marketlake.operators.universe import active_quotes
from marketlake.plans.daily import monthly_returns
from marketlake.schemas import ACTIVE_QUOTES, MONTHLY_RETURNS, PRICE_BARS, QUOTE_SCREENS
from marketlake.sources.landed import read_landed


def _monthly(spark, rows):
    df = spark.createDataFrame(rows, "symbol string, bar_date date, close double")
    return {
        (r.symbol, r.bar_date.month): r
        for r in B.with_returns(df, ["symbol"]).collect()
    }


def test_lag_gain_loss_gap_zero_null_nan_single(spark):
    def d(month):
        return dt.date(2024, month, 1)

    out = _monthly(
        spark,
        [
            ("AAA", d(1), 100.0), ("AAA", d(2), 110.0), ("AAA", d(3), 99.0),
            ("GAP", d(1), 100.0), ("GAP", d(4), 107.0),
            ("ZRO", d(1), 5.0), ("ZRO", d(2), 0.0), ("ZRO", d(3), 4.0),
            ("NUL", d(1), 8.0), ("NUL", d(2), None), ("NUL", d(3), 9.0),
            ("NAN", d(1), float("nan")), ("NAN", d(2), 3.0),
            ("ONE", d(1), 7.0),
        ],
    )
    assert out[("AAA", 1)].prev_close is None and out[("AAA", 1)].return_pct is None
    assert out[("AAA", 2)].return_abs == 10 and out[("AAA", 2)].return_pct == 10.0
    assert out[("AAA", 3)].return_pct == -10.0
    assert out[("GAP", 4)].prev_close == 100 and out[("GAP", 4)].return_pct == 7.000000000000001
    assert out[("ZRO", 2)].return_pct == -100.0
    assert out[("ZRO", 3)].return_abs == 4 and out[("ZRO", 3)].return_pct is None
    assert out[("NUL", 2)].return_pct is None
    assert out[("NUL", 3)].prev_close is None and out[("NUL", 3)].return_pct is None
    assert math.isnan(out[("NAN", 2)].prev_close) and math.isnan(out[("NAN", 2)].return_pct)
    assert out[("ONE", 1)].prev_close is None


def _bars(spark, rows):
    landed = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
    full = [
        (s, t, i, o, o, o, c, v, dv, sp, landed if la is None else la)
        for s, t, i, o, c, v, dv, sp, la in rows
    ]
    return spark.createDataFrame(full, PRICE_BARS)


def test_monthly_bar_rules(spark):
    def t(day, hour=0):
        return dt.datetime(2024, 7, day, hour)

    bars = _bars(
        spark,
        [
            # made-up bars: first open NULL, last close NaN, splits 2 and 0.5, NULL volume skipped
            ("AAA", t(1), "1d", None, 10.0, 100, 0.0, 0.0, None),
            ("AAA", t(2), "1d", 11.0, 11.0, None, 0.25, 2.0, None),
            ("AAA", t(3), "1d", 12.0, float("nan"), 50, 0.0, 0.5, None),
            # a symbol without daily bars uses its intraday bars
            ("INTR", t(1, 10), "2s", 5.0, 5.5, 10, 0.0, 0.0, None),
            ("INTR", t(1, 11), "2s", 6.0, 6.5, 20, 0.0, 0.0, None),
            # a symbol with both uses only its daily bars
            ("BOTH", t(1), "1d", 1.0, 1.5, 1, 0.0, 0.0, None),
            ("BOTH", t(1, 10), "2s", 9.0, 9.5, 99, 0.0, 0.0, None),
        ],
    )
    out = {r.symbol: r for r in B.period_returns(bars, "month").collect()}
    a = out["AAA"]
    assert a.open is None and math.isnan(a.close)
    assert a.volume == 150 and a.dividends == 0.25 and a.splits == 1.0
    assert out["INTR"].open == 5.0 and out["INTR"].close == 6.5 and out["INTR"].volume == 30
    assert out["BOTH"].open == 1.0 and out["BOTH"].volume == 1


def test_current_version_rules(spark):
    t = dt.datetime(2024, 7, 1)
    early = dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc)
    late = dt.datetime(2024, 8, 2, tzinfo=dt.timezone.utc)
    bars = _bars(
        spark,
        [
            ("AAA", t, "1d", 1.0, 10.0, 5, 0.0, 0.0, early),
            ("AAA", t, "1d", 1.0, 10.0, 5, 0.0, 0.0, early),  # exact repeat
            ("AAA", t, "1d", 1.0, 11.0, 5, 0.0, 0.0, late),  # later correction wins
            ("TIE", t, "1d", 1.0, None, 5, 0.0, 0.0, early),
            ("TIE", t, "1d", 1.0, float("nan"), 5, 0.0, 0.0, early),  # NaN above numbers
            ("TIE", t, "1d", 1.0, 3.0, 5, 0.0, 0.0, early),
        ],
    )
    out = {r.symbol: r for r in B.latest_bars(bars).collect()}
    assert out["AAA"].close == 11.0 and out["AAA"].versions == 2
    assert math.isnan(out["TIE"].close) and out["TIE"].versions == 3
    assert out["AAA"].bar_date == dt.date(2024, 7, 1)


def test_lookback_bounds_and_history_lag(spark):
    start, end = B.lookback_range(dt.date(2024, 10, 20))
    assert start == dt.date(2014, 10, 23) and end == dt.date(2024, 10, 20)
    days = [dt.datetime(2014, 10, 22), dt.datetime(2014, 10, 23), dt.datetime(2024, 10, 19), dt.datetime(2024, 10, 20)]
    bars = _bars(spark, [("AAA", d, "1d", 1.0, float(i + 1), 1, 0.0, 0.0, None) for i, d in enumerate(days)])
    kept = [r.bar_time for r in B.filter_bar_dates(bars, start, end).orderBy("bar_time").collect()]
    assert kept == days[1:3]
    window = {r.bar_date: r for r in B.period_returns(bars, "month", start, end).collect()}
    history = {
        r.bar_date: r
        for r in B.period_returns(bars, "month", None, end, keep_from=start.replace(day=1)).collect()
    }
    october = dt.date(2014, 10, 1)
    assert window[october].open == 1.0 and window[october].close == 2.0
    assert history[october].open == 1.0 and history[october].close == 2.0
    assert window[october].prev_close is None and set(history) == set(window)


def test_period_starts(spark):
    df = spark.createDataFrame([(dt.date(2024, 7, 3),), (dt.date(2024, 7, 7),)], "bar_date date")
    rows = df.select(B.period_start("week").alias("w"), B.period_start("year").alias("y")).collect()
    assert [r.w for r in rows] == [dt.date(2024, 7, 1), dt.date(2024, 7, 1)]
    assert rows[0].y == dt.date(2024, 1, 1)


def test_bar_dates_do_not_depend_on_session_zone(spark):
    bars = _bars(spark, [("LMNO.T", dt.datetime(2024, 7, 1, 0, 0), "1d", 1.0, 1.0, 1, 0.0, 0.0, None)])
    try:
        for zone in ["Asia/Tokyo", "America/Los_Angeles", "UTC"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = B.period_returns(bars, "month").first()
            assert row.bar_date == dt.date(2024, 7, 1)
            assert B.latest_bars(bars).first().bar_date == dt.date(2024, 7, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_empty_universe_gives_empty_typed_tables(spark, small_dir):
    run = dt.datetime(2025, 7, 1, 2, 30, tzinfo=dt.timezone.utc)
    # Made-up response without quotes: the universe is empty.
    screens = spark.createDataFrame(
        [(1, "most_actives", run, run, '{"most_actives": {"quotes": []}}')], QUOTE_SCREENS
    )
    universe = active_quotes(screens, run)
    assert universe.count() == 0 and universe.columns == ACTIVE_QUOTES.names
    monthly = monthly_returns(read_landed(spark, small_dir, "price_bars"), universe, dt.date(2025, 7, 1), run)
    assert monthly.count() == 0 and monthly.columns == MONTHLY_RETURNS.names
