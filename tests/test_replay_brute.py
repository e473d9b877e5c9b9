"""Replays of company documents checked against a sequential Python replay."""

from __future__ import annotations

import datetime as dt
import json
import math
from zoneinfo import ZoneInfo

import pytest
from test_documents_brute import brute

from marketlake.operators import company as C
from marketlake.plans import jobs
from marketlake.sources.landed import read_landed

SAO_PAULO = ZoneInfo("America/Sao_Paulo")


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _equal_values(a, b):
    return all(_same(x, y) for x, y in zip(a, b))


def _valid_docs(spark, data_dir, fields):
    docs = read_landed(spark, data_dir, "company_docs")
    rows = docs.select("doc_id", "symbol", "fetched_at", "payload").collect()
    typed = brute([(r.doc_id, r.payload) for r in rows])
    out = []
    for r in sorted(rows, key=lambda r: (r.fetched_at, r.doc_id)):
        rej, values, _ = typed[r.doc_id]
        if not rej:
            out.append((r, tuple(values[k] for _, k in fields)))
    return out


def _as_naive_utc(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_state_replay_and_change_log(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    state = {}
    for r, values in _valid_docs(spark, data_dir, C.PROFILE_FIELDS):
        fetched = _as_naive_utc(r.fetched_at)
        day = fetched.replace(tzinfo=dt.timezone.utc).astimezone(SAO_PAULO).strftime("%Y-%m-%d")
        if r.symbol not in state:
            state[r.symbol] = [values, day, fetched]
        elif not _equal_values(state[r.symbol][0], values):
            state[r.symbol][0], state[r.symbol][2] = values, fetched
    got = {r.symbol: r for r in jobs.company_state_replay(spark, data_dir).collect()}
    assert set(got) == set(state)
    for symbol, (values, first_day, ingested) in state.items():
        row = got[symbol]
        assert _equal_values(tuple(row[c] for c, _ in C.PROFILE_FIELDS), values)
        assert row.ingested_at == ingested and row.load_date == first_day

    versions = {}
    for r, values in _valid_docs(spark, data_dir, C.FINANCIAL_FIELDS):
        runs = versions.setdefault(r.symbol, [])
        if runs and _equal_values(runs[-1][0], values):
            runs[-1][2] += 1
        else:
            runs.append([values, _as_naive_utc(r.fetched_at), 1])
    log = jobs.company_change_log(spark, data_dir).collect()
    assert len(log) == sum(len(v) for v in versions.values())
    by_key = {(r.symbol, r.valid_from): r for r in log}
    for symbol, runs in versions.items():
        for i, (values, start, docs) in enumerate(runs):
            row = by_key[(symbol, start)]
            assert row.documents == docs and row.is_current == (i == len(runs) - 1)
            assert row.valid_to == (runs[i + 1][1] if i + 1 < len(runs) else None)
            assert _equal_values(tuple(row[c] for c, _ in C.FINANCIAL_FIELDS), values)


def test_dividend_events(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = read_landed(spark, data_dir, "company_docs")
    rows = docs.select("doc_id", "symbol", "fetched_at", "payload").collect()
    typed = brute([(r.doc_id, r.payload) for r in rows])
    events = {}
    for r in rows:
        rej, values, kinds = typed[r.doc_id]
        if rej or kinds["exDividendDate"] != "integer":
            continue
        epoch = json.loads(r.payload)["exDividendDate"]
        text = dt.datetime.fromtimestamp(epoch, SAO_PAULO).strftime("%Y-%m-%d %H:%M:%S")
        events.setdefault((r.symbol, text), []).append((r.fetched_at, r.doc_id, values["dividendRate"], values["payoutRatio"]))
    got = {(r.symbol, r.ex_dividend_at): r for r in jobs.dividend_events(spark, data_dir).collect()}
    assert set(got) == set(events)
    for key, reports in events.items():
        latest = max(reports, key=lambda x: (x[0], x[1]))
        row = got[key]
        assert row.reports == len(reports) and row.first_reported == _as_naive_utc(min(x[0] for x in reports))
        assert _same(row.dividend_rate, latest[2]) and _same(row.payout_ratio, latest[3])
