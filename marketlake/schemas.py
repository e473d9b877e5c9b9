"""Declared schemas: the landed input tables and the eight warehouse tables.

Every table is read and written with a schema declared here; nothing is inferred.
A ``TableSpec`` holds what the warehouse needs to know about one table: column
names, order and types, text length limits, NOT NULL columns, the unique key,
and a column comment that is stored as column metadata when the table is written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Spark types of the simple type names used in the declarations below.
SIMPLE_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def simple_type(name: str) -> T.DataType:
    """The Spark type of a simple type name."""
    return SIMPLE_TYPES[name]


def struct(columns: str) -> T.StructType:
    """Schema from "name type, name type, ..." with simple type names only."""
    fields = []
    for item in columns.split(","):
        name, dtype = item.split()
        fields.append(T.StructField(name, simple_type(dtype)))
    return T.StructType(fields)


# ---------------------------------------------------------------- landed inputs

PRICE_BARS = struct(
    "symbol string, bar_time timestamp_ntz, bar_interval string, open double, high double, "
    "low double, close double, volume bigint, dividends double, stock_splits double, "
    "landed_at timestamp"
)
QUOTE_SCREENS = struct(
    "screen_id bigint, screen string, fetched_at timestamp, landed_at timestamp, payload string"
)
COMPANY_DOCS = struct(
    "doc_id bigint, symbol string, fetched_at timestamp, landed_at timestamp, payload string"
)
INDEX_BARS = struct(
    "index_code string, bar_time timestamp_ntz, open double, high double, low double, "
    "close double, adj_close double, volume double, landed_at timestamp"
)
INDEX_CATALOGUE = struct("index_code string, index_name string")
EXCHANGE_CALENDAR = struct("exchange_suffix string, calendar_date date, is_open boolean")

LANDED = {
    "price_bars": PRICE_BARS,
    "quote_screens": QUOTE_SCREENS,
    "company_docs": COMPANY_DOCS,
    "index_bars": INDEX_BARS,
    "index_catalogue": INDEX_CATALOGUE,
    "exchange_calendar": EXCHANGE_CALENDAR,
}

# Key of one landed bar version.
BAR_KEY = ["symbol", "bar_time", "bar_interval"]
INDEX_BAR_KEY = ["index_code", "bar_time"]

# The two audit columns every warehouse table ends with.
AUDIT_COLUMNS = ["load_date", "ingested_at"]

# ---------------------------------------------------------------- warehouse tables


@dataclass(frozen=True)
class Column:
    """One declared warehouse column: type, comment, length limit, NOT NULL."""

    name: str
    dtype: str
    comment: str
    max_length: int | None = None
    not_null: bool = False


@dataclass(frozen=True)
class TableSpec:
    """One warehouse table: its columns in order, unique key and comment."""

    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    comment: str = ""
    extra: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(c.name, simple_type(c.dtype), True, {"comment": c.comment})
                for c in self.columns
            ]
        )

    @property
    def payload(self) -> list[str]:
        """Columns compared by the change-aware upsert: neither key nor audit."""
        return [n for n in self.names if n not in self.key and n not in AUDIT_COLUMNS]

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype}" for c in self.columns)


def _audit() -> tuple[Column, ...]:
    return (
        Column("load_date", "string", "Date of the run that first loaded the row (yyyy-MM-dd)", 20, True),
        Column("ingested_at", "timestamp", "Instant of the run that last changed the row", None, True),
    )


ACTIVE_QUOTES = TableSpec(
    "active_quotes",
    (
        Column("symbol", "string", "Ticker symbol", 20),
        Column("short_name", "string", "Short company name", 100),
        Column("display_name", "string", "Display name", 100),
        Column("price", "double", "Regular market price"),
        Column("price_change", "double", "Regular market change"),
        Column("price_change_pct", "double", "Regular market change in percent"),
        Column("volume", "bigint", "Regular market volume"),
        Column("market_cap", "bigint", "Market capitalisation"),
        Column("exchange_name", "string", "Full exchange name", 100),
        Column("quote_source", "string", "Quote source name", 100),
    )
    + _audit(),
    ("symbol",),
    "Universe of the most active stocks of the run",
)

_BAR_COLUMNS = (
    Column("open", "double", "Opening price of the period"),
    Column("high", "double", "Highest price of the period"),
    Column("low", "double", "Lowest price of the period"),
    Column("close", "double", "Closing price of the period"),
)

MONTHLY_RETURNS = TableSpec(
    "monthly_returns",
    (
        Column("symbol", "string", "Ticker symbol", 20),
        Column("bar_date", "date", "First day of the month"),
    )
    + _BAR_COLUMNS
    + (
        Column("volume", "bigint", "Shares traded in the month"),
        Column("dividends", "double", "Cash dividends paid in the month"),
        Column("splits", "double", "Product of the month's split ratios, 0 if none"),
        Column("prev_close", "double", "Close of the preceding month row"),
        Column("return_abs", "double", "close - prev_close"),
        Column("return_pct", "double", "(close - prev_close) / prev_close * 100"),
    )
    + _audit(),
    ("symbol", "bar_date"),
    "Monthly bars and month-over-month returns of the universe",
)

COMPANY_PROFILE = TableSpec(
    "company_profile",
    (
        Column("symbol", "string", "Ticker symbol", 20, True),
        Column("sector", "string", "Sector", 100),
        Column("industry", "string", "Industry", 100),
        Column("employees", "int", "Full-time employees"),
        Column("city", "string", "City", 100),
        Column("state", "string", "State", 100),
        Column("country", "string", "Country", 100),
        Column("website", "string", "Website", 255),
        Column("business_summary", "string", "Business summary"),
        Column("exchange", "string", "Exchange code", 100),
    )
    + _audit(),
    ("symbol",),
    "Descriptive company data",
)

COMPANY_FINANCIALS = TableSpec(
    "company_financials",
    (
        Column("symbol", "string", "Ticker symbol", 20, True),
        Column("market_cap", "bigint", "Market capitalisation"),
        Column("enterprise_value", "bigint", "Enterprise value"),
        Column("revenue", "bigint", "Revenue"),
        Column("gross_profit", "bigint", "Gross profit"),
        Column("net_income", "bigint", "Net income"),
        Column("ebitda", "bigint", "EBITDA"),
        Column("total_debt", "bigint", "Total debt"),
        Column("total_cash", "bigint", "Total cash"),
        Column("dividend_yield", "double", "Dividend yield"),
    )
    + _audit(),
    ("symbol",),
    "Company financial amounts",
)

MARKET_SNAPSHOT = TableSpec(
    "market_snapshot",
    (
        Column("symbol", "string", "Ticker symbol", 20, True),
        Column("current_price", "double", "Current price"),
        Column("previous_close", "double", "Previous close"),
        Column("open", "double", "Open"),
        Column("day_low", "double", "Day low"),
        Column("day_high", "double", "Day high"),
        Column("low_52w", "double", "52-week low"),
        Column("high_52w", "double", "52-week high"),
        Column("volume", "bigint", "Volume"),
        Column("avg_volume", "bigint", "Average volume"),
        Column("beta", "double", "Beta"),
    )
    + _audit(),
    ("symbol",),
    "Company market snapshot",
)

COMPANY_DIVIDENDS = TableSpec(
    "company_dividends",
    (
        Column("symbol", "string", "Ticker symbol", 20, True),
        Column("dividend_rate", "double", "Dividend rate"),
        Column("ex_dividend_at", "string", "Ex-dividend time, yyyy-MM-dd HH:mm:ss in Sao Paulo time", 20),
        Column("payout_ratio", "double", "Payout ratio"),
    )
    + _audit(),
    ("symbol", "ex_dividend_at"),
    "Company dividends",
)

COMPANY_VALUATION = TableSpec(
    "company_valuation",
    (
        Column("symbol", "string", "Ticker symbol", 20, True),
        Column("forward_pe", "double", "Forward P/E as reported"),
        Column("trailing_pe", "double", "Trailing P/E as reported"),
        Column("price_to_book", "double", "Price to book as reported"),
        Column("peg_ratio", "double", "PEG ratio as reported"),
    )
    + _audit(),
    ("symbol",),
    "Company valuation ratios",
)

INDEX_RETURNS = TableSpec(
    "index_returns",
    (
        Column("index_code", "string", "Index code", 50, True),
    )
    + _BAR_COLUMNS
    + (
        Column("adj_close", "double", "Adjusted close"),
        Column("volume", "bigint", "Volume, truncated toward zero"),
        Column("index_name", "string", "Index name from the catalogue", 100),
        Column("bar_date", "date", "Trading day"),
        Column("prev_close", "double", "Close of the preceding kept bar"),
        Column("return_abs", "double", "close - prev_close"),
        Column("return_pct", "double", "(close - prev_close) / prev_close * 100"),
    )
    + _audit(),
    ("index_code", "bar_date"),
    "Daily returns of catalogued market indices",
)

WAREHOUSE_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        ACTIVE_QUOTES,
        MONTHLY_RETURNS,
        COMPANY_PROFILE,
        COMPANY_FINANCIALS,
        MARKET_SNAPSHOT,
        COMPANY_DIVIDENDS,
        COMPANY_VALUATION,
        INDEX_RETURNS,
    )
}

COMPANY_TABLES = [
    "company_profile",
    "company_financials",
    "market_snapshot",
    "company_dividends",
    "company_valuation",
]
