"""Screener responses: parse, validate and flatten into one row per listed quote.

A response is a JSON object whose top-level entries (one per screen) hold a
``quotes`` list. It is parsed once with a declared schema; values that do not fit
their declared type become NULL field by field, without losing the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import simple_type

# Quote fields used by the jobs: provider name, type, and our column name.
QUOTE_FIELDS = [
    ("symbol", "string", "symbol"),
    ("shortName", "string", "short_name"),
    ("displayName", "string", "display_name"),
    ("regularMarketPrice", "double", "price"),
    ("regularMarketChange", "double", "price_change"),
    ("regularMarketChangePercent", "double", "price_change_pct"),
    ("regularMarketVolume", "bigint", "volume"),
    ("marketCap", "bigint", "market_cap"),
    ("fullExchangeName", "string", "exchange_name"),
    ("quoteSourceName", "string", "quote_source"),
]
QUOTE_COLUMNS = [ours for _, _, ours in QUOTE_FIELDS]

QUOTE_SCHEMA = T.StructType(
    [T.StructField(src, simple_type(t)) for src, t, _ in QUOTE_FIELDS]
)
ENTRY_SCHEMA = T.StructType([T.StructField("quotes", T.ArrayType(QUOTE_SCHEMA))])
RESPONSE_SCHEMA = T.MapType(T.StringType(), ENTRY_SCHEMA)
# A special number written as text in a price field, which is not a number.
_TEXT_NUMBER = (
    r'("(?:' + "|".join(src for src, t, _ in QUOTE_FIELDS if t == "double") + r')"\s*:\s*)"[+-]?(?:Infinity|INF|NaN)"'
)
_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}


def is_json_object(payload: Column) -> Column:
    """True when the text parses as one JSON object (bare NaN/Infinity allowed).

    A second object follows it in a list; text after the first, such as a stray bracket,
    hides the second or spoils the list.
    """
    strict = {**_JSON_OPTIONS, "allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit(',{"end":"1"}]')), "array<map<string,string>>", strict)
    return F.coalesce((F.size(listed) == 2) & listed[0].isNotNull(), F.lit(False))


def _listed_one_by_one(entry: Column) -> Column:
    """An entry whose quotes are parsed each on its own; one that is no object is an empty quote."""
    quotes = F.from_json(entry, "quotes array<string>", _JSON_OPTIONS)["quotes"]
    empty = F.from_json(F.lit("{}"), QUOTE_SCHEMA, _JSON_OPTIONS)
    each = F.transform(quotes, lambda q: F.coalesce(F.from_json(q, QUOTE_SCHEMA, _JSON_OPTIONS), empty))
    return F.when(entry.isNotNull(), F.struct(each.alias("quotes")))


def parse_screens(screens: DataFrame) -> DataFrame:
    """Adds ``lists`` (screen name -> struct<quotes>) and ``is_object``.

    Both parses are produced by one generator over a one-element array, so
    later filters on them are not pushed below it and each payload is parsed
    once per schema.
    """
    payload = F.regexp_replace("payload", _TEXT_NUMBER, "$1null")
    # An entry or quote that is no object spoils its neighbours in the typed parse; such
    # responses are parsed part by part.
    typed = F.from_json(payload, RESPONSE_SCHEMA, _JSON_OPTIONS)
    whole = F.forall(F.map_values(typed), lambda entry: entry["quotes"].isNotNull())
    entries = F.from_json(payload, "map<string,string>", _JSON_OPTIONS)
    lists = F.when(whole, typed).otherwise(F.transform_values(entries, lambda _, entry: _listed_one_by_one(entry)))
    parsed = F.struct(is_json_object(F.col("payload")).alias("is_object"), lists.alias("lists"))
    out = screens.select(*screens.columns, F.explode(F.array(parsed)).alias("_p"))
    return out.select(
        *screens.columns,
        (F.col("_p.is_object") & F.col("_p.lists").isNotNull()).alias("is_object"),
        F.col("_p.lists").alias("lists"),
    )


def has_quotes_list(lists: Column) -> Column:
    """True when some top-level entry holds a quotes list."""
    return F.exists(F.map_values(lists), lambda v: v["quotes"].isNotNull())


def has_quotes(lists: Column) -> Column:
    """True when some top-level entry holds a non-empty quotes list."""
    return F.exists(F.map_values(lists), lambda v: F.size(v["quotes"]) > 0)


def quarantine_reason(parsed: DataFrame) -> Column:
    """Why a parsed response cannot feed the universe, or NULL when it can."""
    return (
        F.when(~F.col("is_object"), F.lit("corrupt_json"))
        .when(~has_quotes_list(F.col("lists")), F.lit("no_quotes_list"))
        .when(~has_quotes(F.col("lists")), F.lit("empty"))
    )


def flatten_quotes(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per quote occurrence, in list order, with typed renamed fields.

    ``keep`` names response columns carried onto each quote row.
    """
    entries = parsed.where(F.col("is_object")).select(
        *keep, F.explode(F.col("lists")).alias("list_name", "entry")
    )
    quotes = entries.select(
        *keep, "list_name", F.posexplode(F.col("entry.quotes")).alias("position", "q")
    )
    return quotes.select(
        *keep,
        "list_name",
        F.col("position").cast("int").alias("position"),
        *[F.col(f"q.{src}").alias(ours) for src, _, ours in QUOTE_FIELDS],
    )
