"""Data-quality checks on staged tables: schema conformance, NOT NULL, lengths, keys.

All checks are single passes over a table that emit one row per finding, so
their cost grows with the table and nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.merge import duplicate_keys
from marketlake.schemas import TableSpec


def conform_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Declared column names, order and types; an absent column is a typed NULL.

    Values that will not convert become NULL (``try_cast``), and each column
    carries its declared comment as metadata, written with the table.
    """
    cols = []
    for c in spec.columns:
        expr = F.expr(f"try_cast(`{c.name}` AS {c.dtype})") if c.name in df.columns else F.lit(None).cast(c.dtype)
        cols.append(expr.alias(c.name, metadata={"comment": c.comment}))
    return df.select(*cols)


def cast_failures(df: DataFrame, spec: TableSpec) -> Column:
    """Number of non-NULL values that would become NULL when converted."""
    terms = [
        F.when(F.col(c.name).isNotNull() & F.expr(f"try_cast(`{c.name}` AS {c.dtype})").isNull(), 1).otherwise(0)
        for c in spec.columns
        if c.name in df.columns
    ]
    total = reduce(lambda a, b: a + b, terms, F.lit(0))
    return F.sum(total).cast("bigint")


def key_text(keys: list[str], null_as_empty: bool = True) -> Column:
    """Key columns joined by '|', dates as yyyy-MM-dd; NULL parts as empty text."""
    parts = []
    for k in keys:
        text = F.col(k).cast("string")
        parts.append(F.coalesce(text, F.lit("")) if null_as_empty else text)
    return F.concat_ws("|", *parts)


def key_breaches(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Unique-key breaches of one table: table_name, key_value, rows."""
    dups = duplicate_keys(df, list(spec.key))
    return dups.select(
        F.lit(spec.name).alias("table_name"), key_text(list(spec.key)).alias("key_value"), "rows"
    )


def duplicate_key_findings(df: DataFrame, spec: TableSpec, null_keys_match: bool = False) -> DataFrame:
    """Unique-key breaches as findings: one row per key value held more than once."""
    dups = duplicate_keys(df, list(spec.key), null_keys_match)
    return dups.select(
        F.lit(spec.name).alias("table_name"),
        F.lit(",".join(spec.key)).alias("column_name"),
        F.lit("duplicate_key").alias("rule"),
        key_text(list(spec.key)).alias("row_key"),
    )


def constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows that break NOT NULL or a length limit (code points): one row per rule broken."""
    checks = []
    for c in spec.columns:
        if c.name not in df.columns:
            continue
        if c.not_null:
            checks.append(
                F.when(F.col(c.name).isNull(), F.struct(F.lit(c.name).alias("column_name"), F.lit("not_null").alias("rule")))
            )
        if c.max_length is not None:
            checks.append(
                F.when(
                    F.char_length(F.col(c.name).cast("string")) > c.max_length,
                    F.struct(F.lit(c.name).alias("column_name"), F.lit("too_long").alias("rule")),
                )
            )
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(key_text(list(spec.key)).alias("row_key"), F.explode(found).alias("v")).select(
        F.lit(spec.name).alias("table_name"), "v.column_name", "v.rule", "row_key"
    )


def broken_rules(rules: dict[str, Column]) -> Column:
    """The names of the rules that a row breaks."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))


def quarantine_rows(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, bad); bad rows carry ``reasons``, the rules they break."""
    marked = df.withColumn("reasons", broken_rules(rules))
    return marked.where(F.size("reasons") == 0).drop("reasons"), marked.where(F.size("reasons") > 0)
