"""Row-set comparison of a Spark DataFrame with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

LANDED_TABLES = ["price_bars", "quote_screens", "company_docs", "index_bars", "index_catalogue", "exchange_calendar"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows (Python values, NULL kept apart from NaN) of a DuckDB query."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, dt.date):
        return ("date", v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", float(v))
    return ("val", v)


def _rows(records: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def _close(a, b, rel: float) -> bool:
    if a[0] == "num" and b[0] == "num":
        return a[1] == b[1] or abs(a[1] - b[1]) <= rel * max(1.0, abs(a[1]), abs(b[1]))
    return a == b


def mismatches(spark_df, duck: tuple[list[str], list[tuple]], rel: float = 1e-9) -> list[str]:
    """Differences between the two row multisets (empty when they agree)."""
    cols = spark_df.columns
    duck_cols, duck_rows = duck
    if duck_cols != cols:
        return [f"columns differ: {cols} vs {duck_cols}"]
    mine = _rows([tuple(r) for r in spark_df.collect()])
    theirs = _rows(duck_rows)
    out = []
    if len(mine) != len(theirs):
        out.append(f"row count {len(mine)} vs {len(theirs)}")
    for a, b in zip(mine, theirs):
        if len(out) > 5:
            break
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            out.append(f"{a} != {b}")
    return out
