"""Screener responses: validity, flattening, the universe and its ordering."""

from __future__ import annotations

import datetime as dt
import json

from marketlake.operators.universe import active_quotes, most_active_history
from marketlake.plans import jobs
from marketlake.schemas import QUOTE_SCREENS

RUN = dt.datetime(2025, 7, 1, 2, 30, tzinfo=dt.timezone.utc)


def _quote(symbol, volume, cap, **extra):
    q = {"symbol": symbol, "shortName": f"{symbol} Co ", "regularMarketVolume": volume, "marketCap": cap}
    q.update(extra)
    return q


def _screens(spark, responses):
    rows = []
    for i, (screen, day, body) in enumerate(responses):
        at = dt.datetime(2025, 6, day, tzinfo=dt.timezone.utc)
        rows.append((i + 1, screen, at, at, body if isinstance(body, str) else json.dumps(body)))
    return spark.createDataFrame(rows, QUOTE_SCREENS)


def test_universe_from_latest_valid_response(spark):
    # Made-up screener responses; the newest is truncated and must be skipped.
    older = {"most_actives": {"quotes": [_quote("OLD", 1, 1)]}}
    latest = {
        "most_actives": {
            "quotes": [
                _quote("AAA", 10, 3), _quote(None, 99, 9), _quote("", 5, None), _quote("BBB", None, 1),
                _quote("CCC", 10, 30), _quote("AAA", 7, 2), {"symbol": "DDD", "regularMarketVolume": 12.5},
            ]
        }
    }
    screens = _screens(
        spark,
        [("most_actives", 1, older), ("most_actives", 2, latest), ("day_gainers", 3, older), ("most_actives", 4, '{"most_')],
    )
    rows = active_quotes(screens, RUN, k=5).collect()
    assert [(r.symbol, r.volume, r.market_cap) for r in rows] == [
        ("CCC", 10, 30), ("AAA", 10, 3), ("AAA", 7, 2), ("BBB", None, 1), ("", 5, None),
    ]
    assert rows[0].short_name == "CCC Co " and rows[0].load_date == "2025-06-30"


def test_history_ranks_and_quarantine(spark, tmp_path):
    bodies = [
        ("most_actives", 1, {"most_actives": {"quotes": [_quote("B", 1, 1), _quote("A", 1, 1), _quote("C", 2, 1)]}}),
        ("most_actives", 2, {"most_actives": {"quotes": []}}),
        ("most_actives", 3, {"most_actives": {"id": "x"}}),
        ("day_losers", 4, "[1, 2]"),
    ]
    screens = _screens(spark, bodies)
    ranked = [(r.screen_id, r.rank, r.symbol) for r in most_active_history(screens).orderBy("rank").collect()]
    assert ranked == [(1, 1, "C"), (1, 2, "A"), (1, 3, "B")]
    folder = tmp_path / "landed"
    screens.write.parquet(str(folder / "quote_screens.parquet"))
    reasons = {r.screen_id: r.reason for r in jobs.screen_quarantine(spark, str(folder)).collect()}
    assert reasons == {2: "empty", 3: "no_quotes_list", 4: "corrupt_json"}
