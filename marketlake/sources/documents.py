"""Company documents: loosely typed JSON objects, one per fetch of a symbol.

Each document is parsed against declared schemas, all in the JVM:

* as the first of two objects in a list, which fails for anything but exactly one JSON
  object and lists its top-level keys, those with a JSON null among them;

* as text, which keeps every value's JSON text (strings unquoted, numbers as
  written, bare ``NaN``/``Infinity`` tokens re-serialised in quotes);
* as doubles, which succeeds exactly for JSON numbers, bare tokens and the
  strings Spark reads as special doubles;
* as booleans, which succeeds only for ``true``/``false``;
* as objects and as lists, where the payload has an inner bracket at all, so that
  text in brackets is told from a nested value.

Together they tell each value's JSON kind without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The used keys by type, in the order of the tables they feed.
STRING_KEYS = ["sector", "industry", "city", "state", "country", "website", "longBusinessSummary", "exchange"]
INT_KEYS = ["fullTimeEmployees"]
LONG_KEYS = [
    "marketCap", "enterpriseValue", "revenue", "grossProfits", "netIncome", "ebitda", "totalDebt",
    "totalCash", "volume", "averageVolume", "exDividendDate",
]
DOUBLE_KEYS = [
    "dividendYield", "currentPrice", "previousClose", "open", "dayLow", "dayHigh", "fiftyTwoWeekLow",
    "fiftyTwoWeekHigh", "beta", "dividendRate", "payoutRatio", "forwardPE", "trailingPE", "priceToBook",
    "pegRatio",
]
# Order in which a document's keys are checked: the order of the columns they feed.
KEY_ORDER = [
    "sector", "industry", "fullTimeEmployees", "city", "state", "country", "website", "longBusinessSummary",
    "exchange",
    "marketCap", "enterpriseValue", "revenue", "grossProfits", "netIncome", "ebitda", "totalDebt", "totalCash",
    "dividendYield",
    "currentPrice", "previousClose", "open", "dayLow", "dayHigh", "fiftyTwoWeekLow", "fiftyTwoWeekHigh",
    "volume", "averageVolume", "beta",
    "dividendRate", "exDividendDate", "payoutRatio",
    "forwardPE", "trailingPE", "priceToBook", "pegRatio",
]
USED_KEYS = KEY_ORDER
KEY_TYPE = {
    **{k: "string" for k in STRING_KEYS},
    **{k: "int" for k in INT_KEYS},
    **{k: "bigint" for k in LONG_KEYS},
    **{k: "double" for k in DOUBLE_KEYS},
}

# The two strings a provider writes in numeric fields for an unbounded value.
SENTINELS = ["Infinity", "-Infinity"]
# Strings that Spark's JSON reader turns into special doubles.
SPECIAL_DOUBLE_STRINGS = ["NaN", "Infinity", "-Infinity", "+Infinity", "+INF", "-INF", "INF"]
# Bare non-numeric number tokens, as the text parse re-serialises them.
BARE_TOKENS = ['"NaN"', '"Infinity"', '"-Infinity"', '"+Infinity"']

_TEXT_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in USED_KEYS] + [T.StructField("_corrupt_record", T.StringType())]
)
_DOUBLE_SCHEMA = T.StructType([T.StructField(k, T.DoubleType()) for k in USED_KEYS])
_BOOL_SCHEMA = T.StructType([T.StructField(k, T.BooleanType()) for k in USED_KEYS])
_OBJECT_SCHEMA = T.StructType([T.StructField(k, T.MapType(T.StringType(), T.StringType())) for k in USED_KEYS])
_LIST_SCHEMA = T.StructType([T.StructField(k, T.ArrayType(T.StringType())) for k in USED_KEYS])


def _sql_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


# Position of each used key in the per-document array of fields.
KEY_INDEX = {k: i for i, k in enumerate(KEY_ORDER)}

# Kind of one value, from its text, double and boolean parses (x.raw, x.num, x.flag).
_KIND = (
    "CASE WHEN x.raw IS NULL THEN CASE WHEN array_contains(map_keys(map_filter(p.m[0], (k, v) -> v IS NULL)), x.key) THEN 'null' END "
    "WHEN x.flag IS NOT NULL THEN 'boolean' "
    f"WHEN x.num IS NOT NULL AND x.raw IN ({_sql_list(BARE_TOKENS)}) THEN 'float' "
    f"WHEN x.num IS NOT NULL AND x.raw NOT IN ({_sql_list(SPECIAL_DOUBLE_STRINGS)}) "
    "THEN CASE WHEN x.raw RLIKE '^-?[0-9]+$' THEN 'integer' ELSE 'float' END "
    "WHEN x.nested THEN 'other' "
    "ELSE 'string' END"
)
_SENTINEL = f"coalesce(y.kind = 'string' AND y.raw IN ({_sql_list(SENTINELS)}), false)"
_INTEGRAL = (
    "CASE WHEN y.type = 'int' THEN CAST(try_cast(y.raw AS INT) AS BIGINT) ELSE try_cast(y.raw AS BIGINT) END"
)
# Rejection of one value under the type rules of its key (NULL when valid).
_REASON = (
    "CASE WHEN y.kind IS NULL OR y.kind = 'null' THEN NULL "
    "WHEN y.type = 'string' THEN CASE WHEN y.kind <> 'string' THEN 'not_string' END "
    "WHEN y.type IN ('int', 'bigint') THEN CASE "
    f"  WHEN y.kind = 'integer' THEN CASE WHEN {_INTEGRAL} IS NULL THEN 'out_of_range' END "
    "  WHEN y.kind = 'float' THEN 'not_integer' "
    f"  WHEN {_SENTINEL} AND y.type = 'bigint' THEN NULL "
    "  ELSE 'not_numeric' END "
    f"ELSE CASE WHEN y.kind IN ('integer', 'float') OR {_SENTINEL} THEN NULL ELSE 'not_numeric' END END"
)
_DERIVED = (
    "named_struct("
    "'key', y.key, 'type', y.type, 'kind', y.kind, "
    f"'text', CASE WHEN y.kind = 'float' AND y.raw IN ({_sql_list(BARE_TOKENS)}) "
    "THEN replace(y.raw, '\"', '') ELSE y.raw END, "
    f"'sentinel', {_SENTINEL}, "
    f"'reason', {_REASON}, "
    "'text_value', CASE WHEN y.kind = 'string' THEN y.raw END, "
    f"'long_value', CASE WHEN y.kind = 'integer' THEN {_INTEGRAL} WHEN {_SENTINEL} THEN CAST(0 AS BIGINT) END, "
    f"'double_value', CASE WHEN y.kind IN ('integer', 'float') THEN y.num WHEN {_SENTINEL} THEN CAST(0.0 AS DOUBLE) END"
    ")"
)
_FIELDS = ", ".join(
    f"named_struct('key', '{k}', 'type', '{KEY_TYPE[k]}', 'raw', p.t.`{k}`, 'num', p.d.`{k}`, 'flag', p.b.`{k}`, "
    f"'nested', p.o.`{k}` IS NOT NULL OR p.a.`{k}` IS NOT NULL)"
    for k in KEY_ORDER
)
_FIELDS_EXPR = (
    f"transform(transform(array({_FIELDS}), x -> named_struct("
    f"'key', x.key, 'type', x.type, 'raw', x.raw, 'num', x.num, 'kind', {_KIND})), y -> {_DERIVED})"
)


def _ddl(schema: T.StructType) -> str:
    return "struct<" + ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in schema.fields) + ">"


# The three parses are bound to one lambda variable ``p``: field accesses on ``p``
# cannot be rewritten by the optimizer into one narrow parse per field. The
# one-element result is exploded, and a generator is a barrier that filters on
# the parsed fields are not pushed below, so each document is parsed exactly
# once per schema.
# The payload and one more object as a list. Text after the payload's object, such as a
# stray bracket, hides the second object or spoils the list.
LISTED_OBJECT = """concat('[', payload, ',{"end":"1"}]')"""
STRICT_OPTIONS = "map('mode', 'PERMISSIVE', 'allowNonNumericNumbers', 'true', 'allowSingleQuotes', 'false')"
_OPTION_MAP = "map('mode', 'PERMISSIVE', 'allowNonNumericNumbers', 'true')"
_PARSE_EXPR = (
    "explode(transform(array(named_struct("
    f"'t', from_json(payload, '{_ddl(_TEXT_SCHEMA)}', map('mode', 'PERMISSIVE', 'allowNonNumericNumbers', 'true', "
    "'columnNameOfCorruptRecord', '_corrupt_record')), "
    f"'d', from_json(payload, '{_ddl(_DOUBLE_SCHEMA)}', {_OPTION_MAP}), "
    f"'b', from_json(payload, '{_ddl(_BOOL_SCHEMA)}', {_OPTION_MAP}), "
    f"'o', CASE WHEN instr(substring(payload, 2), '{{') > 0 THEN from_json(payload, '{_ddl(_OBJECT_SCHEMA)}', {_OPTION_MAP}) END, "
    f"'a', CASE WHEN instr(payload, '[') > 0 THEN from_json(payload, '{_ddl(_LIST_SCHEMA)}', {_OPTION_MAP}) END, "
    f"'m', from_json({LISTED_OBJECT}, 'array<map<string,string>>', {STRICT_OPTIONS}))), "
    "p -> named_struct('is_object', "
    "coalesce(size(p.m) = 2 AND p.m[0] IS NOT NULL AND p.t IS NOT NULL AND p.t._corrupt_record IS NULL, false), "
    f"'fields', {_FIELDS_EXPR})))"
)


def parse_documents(docs: DataFrame) -> DataFrame:
    """Adds ``is_object`` and ``fields``: one struct per used key, in key order, with
    its JSON kind, text, sentinel flag, rejection reason and typed value.

    The typing rules are one lambda applied to the array of used keys, so the
    rules are written, planned and evaluated once per value rather than once per key.
    """
    parsed = docs.selectExpr(*[f"`{c}`" for c in docs.columns], f"{_PARSE_EXPR} AS _p")
    return parsed.select(*docs.columns, F.col("_p.is_object").alias("is_object"), F.col("_p.fields").alias("fields"))


def field(key: str) -> Column:
    """The typed struct of a used key in a parsed document."""
    return F.col("fields")[KEY_INDEX[key]]


def value(key: str) -> Column:
    """Typed value of a used key of a parsed document (NULL for a missing key or JSON null)."""
    ktype = KEY_TYPE[key]
    f = field(key)
    if ktype == "string":
        return f["text_value"]
    if ktype == "double":
        return f["double_value"]
    return f["long_value"].cast(ktype)


def kind(key: str) -> Column:
    """JSON kind of a used key of a parsed document, NULL when the key is missing."""
    return field(key)["kind"]


def rejections() -> Column:
    """Array of (key_name, reason) for a parsed document, in key order; empty if valid."""
    return F.expr(
        "CASE WHEN NOT is_object THEN array(named_struct('key_name', CAST(NULL AS STRING), 'reason', 'corrupt_json')) "
        "ELSE transform(filter(fields, f -> f.reason IS NOT NULL), "
        "f -> named_struct('key_name', f.key, 'reason', f.reason)) END"
    )


def long_form_fields() -> Column:
    """Array of (key_name, raw_value, is_sentinel, value_kind) for keys present."""
    return F.expr(
        "transform(filter(fields, f -> f.kind IS NOT NULL), f -> named_struct("
        "'key_name', f.key, 'raw_value', f.text, 'is_sentinel', f.sentinel, 'value_kind', f.kind))"
    )
