"""Typing rules of loose company documents: sentinels, missing keys, bare tokens, quarantine."""

from __future__ import annotations

import datetime as dt
import math

from marketlake.operators import company as C
from marketlake.schemas import COMPANY_DOCS

RUN = dt.datetime(2025, 7, 1, 2, 30, tzinfo=dt.timezone.utc)
FETCHED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _docs(spark, payloads):
    rows = [(i + 1, f"S{i + 1}", FETCHED, FETCHED, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, COMPANY_DOCS)


# Made-up document bodies, including deliberately broken ones.
CASES = [
    '{"marketCap":3400000000000,"beta":1.25}',
    '{"marketCap":"Infinity","beta":"-Infinity"}',
    "{}",
    '{"marketCap":null,"beta":null}',
    '{"beta":Infinity}',
    '{"beta":NaN}',
    '{"beta":2}',
    '{"marketCap":"n/a"}',
    '{"marketCap":12.0}',
    "{oops",
    '{"marketCap":99999999999999999999}',
    '{"fullTimeEmployees":"Infinity"}',
    '{"sector":12}',
    '{"sector":"Tech ","city":"Ume\\u00e5","beta":"NaN"}',
]


def test_values_and_rejections(spark):
    docs = _docs(spark, CASES)
    fin = {r.symbol: r for r in C.company_table(docs, "company_financials", RUN).collect()}
    mkt = {r.symbol: r for r in C.company_table(docs, "market_snapshot", RUN).collect()}
    assert fin["S1"].market_cap == 3400000000000 and mkt["S1"].beta == 1.25
    assert fin["S2"].market_cap == 0 and mkt["S2"].beta == 0.0
    assert fin["S3"].market_cap is None and mkt["S3"].beta is None
    assert fin["S4"].market_cap is None and mkt["S4"].beta is None
    assert math.isinf(mkt["S5"].beta) and math.isnan(mkt["S6"].beta)
    assert mkt["S7"].beta == 2.0
    for bad in ["S8", "S9", "S10", "S11", "S12", "S13", "S14"]:
        assert bad not in fin
    reasons = {
        (r.symbol, r.key_name, r.reason) for r in C.company_quarantine(docs).collect()
    }
    assert reasons == {
        ("S8", "marketCap", "not_numeric"),
        ("S9", "marketCap", "not_integer"),
        ("S10", None, "corrupt_json"),
        ("S11", "marketCap", "out_of_range"),
        ("S12", "fullTimeEmployees", "not_numeric"),
        ("S13", "sector", "not_string"),
        ("S14", "beta", "not_numeric"),
    }


def test_doc_fields_kinds_and_text(spark):
    docs = _docs(spark, CASES)
    rows = {(r.symbol, r.key_name): r for r in C.company_doc_fields(docs).collect()}
    assert rows[("S1", "marketCap")].value_kind == "integer" and rows[("S1", "marketCap")].raw_value == "3400000000000"
    assert rows[("S2", "marketCap")].is_sentinel and rows[("S2", "marketCap")].value_kind == "string"
    assert rows[("S4", "marketCap")].value_kind == "null" and rows[("S4", "marketCap")].raw_value is None
    assert rows[("S5", "beta")].raw_value == "Infinity" and rows[("S5", "beta")].value_kind == "float"
    assert rows[("S6", "beta")].raw_value == "NaN" and not rows[("S6", "beta")].is_sentinel
    assert rows[("S9", "marketCap")].value_kind == "float"
    assert rows[("S14", "sector")].raw_value == "Tech " and rows[("S14", "city")].raw_value == "Umeå"
    assert not any(s == "S3" for s, _ in rows) and not any(s == "S10" for s, _ in rows)


def test_ex_dividend_text_in_sao_paulo_time(spark):
    docs = _docs(
        spark,
        [
            '{"exDividendDate":1723420800,"dividendRate":0.5}',
            '{"exDividendDate":1515974400}',
            '{"exDividendDate":"Infinity"}',
            '{"exDividendDate":null}',
        ],
    )
    for zone in ["UTC", "Asia/Tokyo"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        out = {r.symbol: r.ex_dividend_at for r in C.company_table(docs, "company_dividends", RUN).collect()}
        assert out == {"S1": "2024-08-11 21:00:00", "S2": "2018-01-14 22:00:00", "S3": None, "S4": None}
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_latest_document_and_status(spark):
    early = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    after = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    docs = spark.createDataFrame(
        [
            (1, "AAA", early, early, '{"beta":1.0}'),
            (2, "AAA", late, late, '{"beta":2.0}'),
            (3, "AAA", after, after, '{"beta":3.0}'),  # fetched after the run
            (4, "BBB", early, early, '{"beta":1.0}'),
            (5, "BBB", late, late, "{broken"),  # a failing latest is never replaced by an older one
        ],
        COMPANY_DOCS,
    )
    universe = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "symbol string")
    out = C.company_tables(docs, RUN, universe=universe)
    status = {r.symbol: (r.status, r.reason) for r in out["status"].collect()}
    assert status == {"AAA": ("loaded", None), "BBB": ("quarantined", "corrupt_json"), "CCC": ("missing", None)}
    market = out["tables"]["market_snapshot"].collect()
    assert [(r.symbol, r.beta) for r in market] == [("AAA", 2.0)]
    out["parsed"].unpersist()
