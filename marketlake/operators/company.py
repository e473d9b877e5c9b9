"""Company tables split out of one parsed document per symbol.

The latest document of each symbol is picked on small columns only (symbol,
times and id), and the payloads are then fetched with a semi-join on the chosen
ids, so document bodies are never shuffled by the per-symbol aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.clock import add_audit_columns, epoch_to_local, fetch_audit_columns, utc_date
from marketlake.operators.sequence import previous_in_order
from marketlake.operators.universe import restrict_to_universe
from marketlake.schemas import WAREHOUSE_TABLES
from marketlake.sources.documents import kind, long_form_fields, parse_documents, rejections, value

# Our column name and the document key it copies, per company table.
PROFILE_FIELDS = [
    ("sector", "sector"), ("industry", "industry"), ("employees", "fullTimeEmployees"), ("city", "city"),
    ("state", "state"), ("country", "country"), ("website", "website"),
    ("business_summary", "longBusinessSummary"), ("exchange", "exchange"),
]
FINANCIAL_FIELDS = [
    ("market_cap", "marketCap"), ("enterprise_value", "enterpriseValue"), ("revenue", "revenue"),
    ("gross_profit", "grossProfits"), ("net_income", "netIncome"), ("ebitda", "ebitda"),
    ("total_debt", "totalDebt"), ("total_cash", "totalCash"), ("dividend_yield", "dividendYield"),
]
MARKET_FIELDS = [
    ("current_price", "currentPrice"), ("previous_close", "previousClose"), ("open", "open"),
    ("day_low", "dayLow"), ("day_high", "dayHigh"), ("low_52w", "fiftyTwoWeekLow"),
    ("high_52w", "fiftyTwoWeekHigh"), ("volume", "volume"), ("avg_volume", "averageVolume"), ("beta", "beta"),
]
VALUATION_FIELDS = [
    ("forward_pe", "forwardPE"), ("trailing_pe", "trailingPE"), ("price_to_book", "priceToBook"),
    ("peg_ratio", "pegRatio"),
]


def ex_dividend_at() -> Column:
    """Ex-dividend epoch as Sao Paulo local text; sentinel, null or missing gives NULL."""
    return F.when(kind("exDividendDate") == F.lit("integer"), epoch_to_local(value("exDividendDate")))


def table_values(table: str) -> list[Column]:
    """Value columns of one company table, from a parsed document."""
    if table == "company_profile":
        return [value(k).alias(c) for c, k in PROFILE_FIELDS]
    if table == "company_financials":
        return [value(k).alias(c) for c, k in FINANCIAL_FIELDS]
    if table == "market_snapshot":
        return [value(k).alias(c) for c, k in MARKET_FIELDS]
    if table == "company_dividends":
        return [
            value("dividendRate").alias("dividend_rate"),
            ex_dividend_at().alias("ex_dividend_at"),
            value("payoutRatio").alias("payout_ratio"),
        ]
    if table == "company_valuation":
        return [value(k).alias(c) for c, k in VALUATION_FIELDS]
    raise KeyError(table)


def value_columns(table: str) -> list[str]:
    """Value columns of a company table: neither symbol nor audit columns."""
    return [n for n in WAREHOUSE_TABLES[table].names if n not in ("symbol", "load_date", "ingested_at")]


def latest_documents(docs: DataFrame, run_ts: dt.datetime | None) -> DataFrame:
    """Each symbol's document with the latest fetched_at at or before ``run_ts``.

    Ties go to the later landed_at, then the larger doc_id.
    """
    scoped = docs if run_ts is None else docs.where(F.col("fetched_at") <= F.lit(run_ts))
    chosen = scoped.groupBy("symbol").agg(F.max(F.struct("fetched_at", "landed_at", "doc_id")).alias("_m"))
    ids = chosen.select(F.col("_m.doc_id").alias("doc_id"))
    return scoped.join(ids, "doc_id", "left_semi")


def checked_documents(docs: DataFrame) -> DataFrame:
    """Parsed documents with ``rejections`` (empty array when the document is valid)."""
    return parse_documents(docs).withColumn("rejections", rejections())


def valid_documents(checked: DataFrame) -> DataFrame:
    """Parsed documents that break no typing rule."""
    return checked.where(F.size("rejections") == 0)


def split_table(valid: DataFrame, table: str, run_ts: dt.datetime | None) -> DataFrame:
    """One company table from valid parsed documents, stamped with the run.

    Without ``run_ts`` the rows are stamped with their own fetch time.
    """
    rows = valid.select("symbol", *table_values(table), "fetched_at")
    if run_ts is None:
        rows = fetch_audit_columns(rows)
    else:
        rows = add_audit_columns(rows, run_ts)
    return rows.select(*WAREHOUSE_TABLES[table].names)


def company_table(docs: DataFrame, table: str, run_ts: dt.datetime) -> DataFrame:
    """One company table from each symbol's latest document; failing documents are left out."""
    checked = checked_documents(latest_documents(docs, run_ts))
    return split_table(valid_documents(checked), table, run_ts)


def latest_values(docs: DataFrame, tables: list[str], run_ts: dt.datetime, universe: DataFrame | None = None) -> DataFrame:
    """Values of several company tables side by side: one row per symbol, one parse per document."""
    scoped = docs if universe is None else restrict_to_universe(docs, universe)
    valid = valid_documents(checked_documents(latest_documents(scoped, run_ts)))
    return valid.select("symbol", *[column for table in tables for column in table_values(table)])


def company_tables(
    docs: DataFrame, run_ts: dt.datetime, universe: DataFrame | None = None, persist: bool = False
) -> dict:
    """Parse each (universe) symbol's latest document once; split it into five tables.

    Returns ``{"status": DataFrame(symbol, status, reason), "tables": {name: DataFrame},
    "parsed": DataFrame}``. Status is 'loaded', 'quarantined' (reason: the first
    failing key, or 'corrupt_json') or 'missing' for a universe symbol without a
    document. With ``persist`` the parsed documents are cached so that writing
    the five tables parses once; the caller unpersists ``parsed`` afterwards.
    """
    scoped = docs
    if universe is not None:
        symbols = universe.where(F.col("symbol").isNotNull()).select("symbol").distinct()
        scoped = docs.join(F.broadcast(symbols), "symbol", "left_semi")
    checked = checked_documents(latest_documents(scoped, run_ts))
    if persist:
        checked = checked.persist()
    valid = valid_documents(checked)
    tables = {name: split_table(valid, name, run_ts) for name in
              ["company_profile", "company_financials", "market_snapshot", "company_dividends", "company_valuation"]}
    first = F.element_at(F.col("rejections"), 1)
    doc_status = checked.select(
        "symbol",
        F.when(F.size("rejections") == 0, F.lit("loaded")).otherwise(F.lit("quarantined")).alias("status"),
        F.when(F.size("rejections") > 0, F.coalesce(first["key_name"], first["reason"])).alias("reason"),
    )
    if universe is not None:
        symbols = universe.where(F.col("symbol").isNotNull()).select("symbol").distinct()
        status = symbols.join(F.broadcast(doc_status), "symbol", "left").select(
            "symbol", F.coalesce("status", F.lit("missing")).alias("status"), "reason"
        )
    else:
        status = doc_status
    return {"status": status, "tables": tables, "parsed": checked}


def company_quarantine(docs: DataFrame) -> DataFrame:
    """One row per failing document and reason: doc_id, symbol, key_name, reason."""
    checked = checked_documents(docs)
    return checked.select("doc_id", "symbol", F.explode("rejections").alias("r")).select(
        "doc_id", "symbol", F.col("r.key_name").alias("key_name"), F.col("r.reason").alias("reason")
    )


def company_doc_fields(docs: DataFrame) -> DataFrame:
    """Used keys of every JSON-object document as raw text, one row per key present."""
    parsed = parse_documents(docs).where(F.col("is_object"))
    return parsed.select("doc_id", "symbol", F.explode(long_form_fields()).alias("x")).select(
        "doc_id", "symbol", "x.key_name", "x.raw_value", "x.is_sentinel", "x.value_kind"
    )


def document_values(docs: DataFrame, table: str) -> DataFrame:
    """Every valid document as a row of ``table`` values, with fetched_at and doc_id."""
    valid = valid_documents(checked_documents(docs))
    return valid.select("doc_id", "symbol", "fetched_at", *table_values(table))


def dividend_events(docs: DataFrame) -> DataFrame:
    """Distinct (symbol, ex-dividend time) events with the latest report's values."""
    rows = document_values(docs, "company_dividends").where(F.col("ex_dividend_at").isNotNull())
    return rows.groupBy("symbol", "ex_dividend_at").agg(
        F.max_by(F.struct("dividend_rate", "payout_ratio"), F.struct("fetched_at", "doc_id")).alias("_l"),
        F.min("fetched_at").alias("first_reported"),
        F.count(F.lit(1)).alias("reports"),
    ).select(
        "symbol", "ex_dividend_at", F.col("_l.dividend_rate").alias("dividend_rate"),
        F.col("_l.payout_ratio").alias("payout_ratio"), "first_reported", "reports",
    )


def change_flags(values: DataFrame, value_cols: list[str], key: str = "symbol", id_col: str = "doc_id") -> DataFrame:
    """Adds ``changed``: true for a row whose values differ from its predecessor's in
    (fetched_at, id) order within ``key`` (NULL equals NULL, NaN equals NaN), and for
    the first row of each key.

    The predecessor is found inside (key, fetch day) buckets, and its values are
    fetched by a join on its id, so no task holds a whole key's history.
    """
    order = ["fetched_at", id_col]
    with_prev = previous_in_order(values, id_col, order, utc_date(F.col("fetched_at")), partition=[key])
    prev_id = f"prev_{id_col}"
    firsts = with_prev.where(F.col(prev_id).isNull()).withColumn("changed", F.lit(True))
    prev_values = values.select(F.col(id_col).alias(prev_id), F.struct(*value_cols).alias("_prev_values"))
    rest = with_prev.where(F.col(prev_id).isNotNull()).join(prev_values, prev_id, "left")
    same = F.coalesce(F.col("_prev_values").eqNullSafe(F.struct(*value_cols)), F.lit(False))
    return rest.withColumn("changed", ~same).drop("_prev_values").unionByName(firsts)
