"""Odd but valid JSON keeps its data, and only real damage is rejected."""

from __future__ import annotations

import datetime as dt

from marketlake.operators import analytics
from marketlake.operators import company as C
from marketlake.schemas import COMPANY_DOCS, PRICE_BARS, QUOTE_SCREENS
from marketlake.sources.screens import flatten_quotes, parse_screens, quarantine_reason

AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
RUN = dt.datetime(2025, 7, 1, 2, 30, tzinfo=dt.timezone.utc)


def test_documents(spark):
    # Made-up documents: text in brackets, nested values, trailing text, an extreme time.
    payloads = [
        '{"longBusinessSummary":"{see filing}","city":"[none]"}',
        '{"sector":"A"} junk',
        '{"sector":"A"}{"sector":"B"}',
        '{"officers":{"sector":null},"city":null}',
        '{"sector":{"a":1}}',
        '{"sector":["a"]}',
        '{"exDividendDate":99999999999999999}',
    ]
    docs = spark.createDataFrame([(i, f"S{i}", AT, AT, p) for i, p in enumerate(payloads)], COMPANY_DOCS)
    reasons = {(r.symbol, r.key_name, r.reason) for r in C.company_quarantine(docs).collect()}
    assert reasons == {
        ("S1", None, "corrupt_json"), ("S2", None, "corrupt_json"), ("S4", "sector", "not_string"), ("S5", "sector", "not_string"),
    }
    profiles = {r.symbol for r in C.company_table(docs, "company_profile", RUN).collect()}
    assert profiles == {"S0", "S3", "S6"}
    fields = {(r.symbol, r.key_name) for r in C.company_doc_fields(docs).where("symbol = 'S3'").collect()}
    assert fields == {("S3", "city")}
    dividends = C.company_table(docs, "company_dividends", RUN).where("symbol = 'S6'").first()
    assert dividends.ex_dividend_at is None


def test_screens(spark):
    # Made-up responses: a scalar entry beside the quotes, trailing text, text and bare infinities.
    quotes = '{"quotes":[{"symbol":"A","regularMarketPrice":"Infinity"},{"symbol":"B","regularMarketPrice":Infinity}]}'
    payloads = [f'{{"most_actives":{quotes},"status":200}}', f'{{"most_actives":{quotes}}} x', '{"status":200}']
    rows = [(i, "most_actives", AT, AT, p) for i, p in enumerate(payloads)]
    parsed = parse_screens(spark.createDataFrame(rows, QUOTE_SCREENS))
    reasons = {r[0]: r[1] for r in parsed.select("screen_id", quarantine_reason(parsed)).collect()}
    assert reasons == {0: None, 1: "corrupt_json", 2: "no_quotes_list"}
    found = {(r.screen_id, r.symbol, r.price) for r in flatten_quotes(parsed, ["screen_id"]).collect()}
    assert found >= {(0, "A", None)} and {(i, s) for i, s, _ in found} == {(0, "A"), (0, "B")}


def test_only_one_json_object_is_valid(spark):
    payloads = ['{"sector":"A"}', '{"sector":"A"}] junk', "{'sector':'A'}", '{"sector":"A"},{"b":1}', "", '{"beta":NaN} ']
    docs = spark.createDataFrame([(i, "S", AT, AT, p) for i, p in enumerate(payloads)], COMPANY_DOCS)
    assert {r.doc_id for r in C.company_quarantine(docs).where("reason = 'corrupt_json'").collect()} == {1, 2, 3, 4}
    payloads = ['{"a":{"quotes":[{"symbol":"A"}]}}' + end for end in ("", "]", " {}")] + ["{'a':{'quotes':[{'symbol':'A'}]}}"]
    parsed = parse_screens(spark.createDataFrame([(i, "a", AT, AT, p) for i, p in enumerate(payloads)], QUOTE_SCREENS))
    assert [r[0] for r in parsed.orderBy("screen_id").select(quarantine_reason(parsed)).collect()] == [None, *["corrupt_json"] * 3]


def test_odd_elements_keep_the_other_quotes(spark):
    # Made-up responses: numbers, lists and nulls stand among the quotes.
    payloads = ['{"a":{"quotes":[5,{"symbol":"A","marketCap":7}]}}', '{"a":{"quotes":[[1],null,{"symbol":"B"}]},"n":3}']
    parsed = parse_screens(spark.createDataFrame([(i, "a", AT, AT, p) for i, p in enumerate(payloads)], QUOTE_SCREENS))
    found = flatten_quotes(parsed, ["screen_id"]).orderBy("screen_id", "position").collect()
    assert [(r.screen_id, r.position, r.symbol, r.market_cap) for r in found] == [
        (0, 0, None, None), (0, 1, "A", 7), (1, 0, None, None), (1, 1, None, None), (1, 2, "B", None),
    ]


def test_bar_values(spark):
    day = dt.datetime(2025, 1, 2)
    nan, inf = float("nan"), float("inf")
    rows = [("A", day, "1d", 1.0, 2.0, 0.5, inf, 1, nan, 0.0, AT), ("B", day, "1d", 1.0, 2.0, 0.5, 1.0, 1, 0.5, 0.0, AT)]
    bars = spark.createDataFrame(rows, PRICE_BARS).selectExpr("*", "to_date(bar_time) AS bar_date")
    assert {(r.symbol, r.rule) for r in analytics.bar_anomalies(bars).collect()} == {("A", "close_outside_range")}
    assert [(r.symbol, r.dividends_total) for r in analytics.dividend_totals(bars).collect()] == [("B", 0.5)]
