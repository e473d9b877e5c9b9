"""Company facts beside returns, never known too late: against a plain lookup per month."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.operators import company as C
from marketlake.operators.research import PANEL_FACTS, point_in_time_panel
from marketlake.plans import jobs
from marketlake.sources.landed import read_landed

UTC = dt.timezone.utc


def lookup(months: list, documents: list) -> dict:
    found = {}
    for row in months:
        start = dt.datetime.combine(row.bar_date, dt.time(), UTC)
        known = [
            d for d in documents
            if d.symbol == row.symbol and max(d.fetched_at.astimezone(UTC), d.landed_at.astimezone(UTC)) < start
        ]
        found[row.symbol, row.bar_date] = max(known, key=lambda d: (d.fetched_at, d.doc_id)).doc_id if known else None
    return found


@pytest.mark.parametrize("folder", ["odd_dir", "check_dir"])
def test_equals_a_lookup_per_month(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    months = jobs.all_monthly_returns(spark, data_dir).select("symbol", "bar_date", "return_pct").collect()
    checked = C.checked_documents(read_landed(spark, data_dir, "company_docs"))
    documents = C.valid_documents(checked).select("doc_id", "symbol", "fetched_at", "landed_at").collect()
    panel = jobs.point_in_time_panel(spark, data_dir).collect()
    assert {(r.symbol, r.bar_date): r.doc_id for r in panel} == lookup(months, documents)
    assert len(panel) == len(months) and sum(r.doc_id is not None for r in panel) > 20
    caps = {r.doc_id: (r.market_cap, r.fetched_at) for r in C.document_values(
        read_landed(spark, data_dir, "company_docs"), "company_financials").collect()}
    assert all((r.market_cap, r.fetched_at) == caps[r.doc_id] for r in panel if r.doc_id is not None)


def test_borders_and_ties(spark):
    facts = "".join(f", {c} {'string' if c == 'sector' else 'double'}" for c in PANEL_FACTS)

    def at(month: int, day: int = 1) -> dt.datetime:
        return dt.datetime(2024, month, day, tzinfo=UTC)

    rows = [
        (1, "A", at(1, 5), at(1, 6), "first"), (2, "A", at(2), at(2), "on the border"),
        (3, "A", at(2), at(2), "same fetch, larger id"), (4, "A", at(1, 20), at(3, 9), "landed late, fetched early"),
    ]
    documents = spark.createDataFrame(
        [(*r, 1.0, 1.0, 1.0, 1.0) for r in rows], "doc_id long, symbol string, fetched_at timestamp, landed_at timestamp" + facts
    )
    months = [("A", dt.date(2024, m, 1), 1.0) for m in (1, 2, 3, 4)] + [("a", dt.date(2024, 4, 1), 1.0)]
    returns = spark.createDataFrame(months, "symbol string, bar_date date, return_pct double")
    found = {(r.symbol, r.bar_date.month): r.doc_id for r in point_in_time_panel(returns, documents).collect()}
    assert found == {("A", 1): None, ("A", 2): 1, ("A", 3): 3, ("A", 4): 3, ("a", 4): None}
