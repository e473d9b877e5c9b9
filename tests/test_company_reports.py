"""Company reports on a few documents, made up for the tests, with expected rows by hand."""

from __future__ import annotations

import datetime as dt

from marketlake.operators import analytics as A
from marketlake.operators import company as C
from marketlake.operators import research as R
from marketlake.operators import star
from marketlake.schemas import COMPANY_DOCS, EXCHANGE_CALENDAR, PRICE_BARS

RUN = dt.datetime(2025, 7, 1, 2, 30, tzinfo=dt.timezone.utc)


def _companies(spark, tables):
    payloads = [
        ("A", 1, '{"sector":"Tech","marketCap":10,"revenue":5,"fullTimeEmployees":2,"trailingPE":30.0}'),
        ("A", 2, '{"sector":"Tech","marketCap":20,"fullTimeEmployees":3,"trailingPE":12.0,"beta":1.5}'),
        ("B", 1, '{"sector":"Tech","marketCap":"Infinity","revenue":7,"trailingPE":12.0}'),
        ("C", 1, '{"sector":"Tech","marketCap":1,"trailingPE":40.5}'),
        ("D", 1, '{"sector":"Tech","marketCap":"many"}'),
        ("E", 1, '{"marketCap":4,"trailingPE":"Infinity"}'),
    ]
    rows = [
        (i, symbol, dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc), RUN, text)
        for i, (symbol, day, text) in enumerate(payloads)
    ]
    return C.latest_values(spark.createDataFrame(rows, COMPANY_DOCS), tables, RUN)


def test_sector_summary(spark):
    found = A.sector_summary(_companies(spark, ["company_profile", "company_financials"])).collect()
    assert {tuple(r) for r in found} == {("Tech", 3, 21, 7, None, 3), (None, 1, 4, None, None, None)}


def test_valuation_ranking_shares_ranks_and_leaves_out_defaults(spark):
    found = A.valuation_ranking(_companies(spark, ["company_profile", "company_valuation"])).collect()
    assert {tuple(r) for r in found} == {("A", "Tech", 12.0, 1, 3), ("B", "Tech", 12.0, 1, 3), ("C", "Tech", 40.5, 3, 3)}


def test_overview_keeps_every_quote(spark):
    quotes = spark.createDataFrame(
        [("A", "Aa", 1.0, 5, 9), ("A", "Aa again", 2.0, 6, 9), ("D", "Dd", None, None, None)],
        "symbol string, short_name string, price double, volume bigint, market_cap bigint",
    )
    found = star.company_overview(quotes, _companies(spark, star.OVERVIEW_TABLES)).collect()
    tech = ("Tech", None, 3, 20, None, None, None, 1.5, 12.0, None)
    assert sorted(map(tuple, found), key=str) == [
        ("A", "Aa again", 2.0, 6, 9, *tech),
        ("A", "Aa", 1.0, 5, 9, *tech),
        ("D", "Dd", None, None, None, *[None] * 10),
    ]


def test_trading_day_gaps(spark):
    def bar(symbol, day, interval="1d"):
        return (symbol, dt.datetime(2025, 1, day), interval)

    bars = spark.createDataFrame(
        [bar("X.Y.SA", 1), bar("X.Y.SA", 1), bar("X.Y.SA", 5), bar("Q", 1), bar("Q", 3), bar("Z.SA", 1, "1h"), bar("Z.SA", 5, "1h")],
        "symbol string, bar_time timestamp_ntz, bar_interval string",
    )
    assert set(bars.columns) <= set(PRICE_BARS.names)
    days = [(".SA", 2, True), (".SA", 2, True), (".SA", 3, False), (".SA", 4, False), (".SA", 4, True), (".SA", 6, True)]
    calendar = spark.createDataFrame([(s, dt.date(2025, 1, d), o) for s, d, o in days], EXCHANGE_CALENDAR)
    found = R.trading_day_gaps(bars, calendar).collect()
    first, last = dt.date(2025, 1, 1), dt.date(2025, 1, 5)
    assert {tuple(r) for r in found} == {("X.Y.SA", ".SA", dt.date(2025, 1, d), first, last) for d in (2, 4)}
    assert len(found) == 2
