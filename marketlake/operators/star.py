"""Star-schema joins around the universe table.

The universe (at most k rows) drives every join here, and companies have at most
one row per symbol, so the overview never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUOTE_COLUMNS = ["symbol", "short_name", "price", "volume", "market_cap"]
# Company tables that the one-to-one overview draws on.
OVERVIEW_TABLES = ["company_profile", "company_financials", "market_snapshot", "company_valuation"]


def company_overview(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Each universe quote joined one-to-one (left) with its company's values.

    ``companies`` holds the values of ``OVERVIEW_TABLES``, one row per symbol.
    """
    facts = companies.select(
        "symbol", "sector", "industry", "employees", F.col("market_cap").alias("fin_market_cap"), "revenue",
        "net_income", "current_price", "beta", "trailing_pe", "price_to_book",
    )
    return quotes.select(*QUOTE_COLUMNS).join(facts, "symbol", "left").select(*QUOTE_COLUMNS, *facts.columns[1:])


def company_history(quotes: DataFrame, history: DataFrame, quote_cols: list[str], history_cols: list[str]) -> DataFrame:
    """Each quote with its one-to-many history (returns or dividends), one table at a time.

    A quote without history keeps one row with NULL history columns; a symbol
    listed twice repeats its history.
    """
    return quotes.select(*quote_cols).join(history.select("symbol", *history_cols), "symbol", "left").select(
        *quote_cols, *history_cols
    )
