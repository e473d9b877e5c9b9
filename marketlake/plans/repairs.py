"""Checks and repairs of a stored warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.clock import utc
from marketlake.operators.bars import union_series
from marketlake.plans import warehouse as WH
from marketlake.plans.daily import DEFAULT_RUN
from marketlake.plans.jobs import PREVIOUS_RUN, all_monthly_returns, monthly_returns_backfill
from marketlake.runtime import new_run_dir
from marketlake.schemas import AUDIT_COLUMNS, MONTHLY_RETURNS, WAREHOUSE_TABLES
from marketlake.sources import warehouse as W

# Tables whose symbols should be those of the universe.
UNIVERSE_TABLES = [
    "monthly_returns", "company_profile", "company_financials", "market_snapshot", "company_dividends", "company_valuation",
]


def relationship_gaps(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys of one table that the table it is related to lacks, in both directions.

    The universe is related to the stock tables by symbol, index returns to stock returns
    by month. NULL keys are exempt. Each table shrinks to its distinct keys before it is
    compared.
    """
    month = F.date_format("bar_date", "yyyy-MM")
    pairs = [("active_quotes", table, F.col("symbol")) for table in UNIVERSE_TABLES]
    pairs.append(("index_returns", "monthly_returns", month))

    def missing(table: str, other: str, key: Column) -> DataFrame:
        keys = tables[table].select(key.alias("key_value")).dropna().groupBy("key_value").agg(F.count(F.lit(1)).alias("rows"))
        known = tables[other].select(key.alias("key_value")).distinct()
        lost = keys.join(known, "key_value", "left_anti")
        return lost.select(F.lit(table).alias("table_name"), F.lit(other).alias("other_table"), "key_value", "rows")

    return union_series([missing(a, b, key) for one, two, key in pairs for a, b in ((one, two), (two, one))])


def warehouse_relationship_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that joins over the warehouse would lose after two daily refreshes a month apart."""
    root = new_run_dir(spark, "warehouse")
    WH.refresh(spark, data_dir, PREVIOUS_RUN, root, None, "run-a")
    WH.refresh(spark, data_dir, DEFAULT_RUN, root, "run-a", "run-b")
    return relationship_gaps(
        {name: W.read_table(spark, W.snapshot_path(root, "run-b", name), spec) for name, spec in WAREHOUSE_TABLES.items()}
    )


def _beside_current(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Stored months with the current row of the same key, and whether they are stale."""
    key = list(MONTHLY_RETURNS.key)
    now = current.select(*key, F.struct(*(c for c in current.columns if c not in key)).alias("now"))
    same = F.lit(True)
    for column in ("close", "return_pct"):
        same = same & F.col(column).eqNullSafe(F.col(f"now.{column}"))
    return stored.join(now, key, "left").withColumn("stale", F.col("now").isNull() | ~same)


def stale_returns(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Stored months whose close or return differs from the current one, or that have none."""
    return _beside_current(stored, current).where("stale").select(
        "symbol",
        "bar_date",
        F.col("close").alias("stored_close"),
        F.col("now.close").alias("close"),
        F.col("return_pct").alias("stored_return_pct"),
        F.col("now.return_pct").alias("return_pct"),
        F.col("ingested_at").alias("stored_at"),
    )


def repaired_returns(stored: DataFrame, current: DataFrame, repaired_at: dt.datetime) -> DataFrame:
    """The stored table with stale months replaced by their current rows, under their first load date."""
    replaced = F.col("stale") & F.col("now").isNotNull()

    def pick(column: str) -> Column:
        if column in MONTHLY_RETURNS.key or column == "load_date":
            return F.col(column)
        new = F.lit(repaired_at).cast("timestamp") if column in AUDIT_COLUMNS else F.col(f"now.{column}")
        return F.when(replaced, new).otherwise(F.col(column)).alias(column)

    return _beside_current(stored, current).select(*map(pick, MONTHLY_RETURNS.names))


def repair_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored returns of thirteen monthly runs in a new snapshot; report what was stale."""
    root = new_run_dir(spark, "repair")
    paths = {step: W.snapshot_path(root, step, MONTHLY_RETURNS.name) for step in ("stored", "repaired")}
    W.write_warehouse_table(monthly_returns_backfill(spark, data_dir, landed_cutoff=True), paths["stored"], MONTHLY_RETURNS)
    stored, current = W.read_table(spark, paths["stored"], MONTHLY_RETURNS), all_monthly_returns(spark, data_dir)
    repaired = repaired_returns(stored, current, utc(2025, 7, 1, 3))
    W.write_warehouse_table(repaired, paths["repaired"], MONTHLY_RETURNS)
    return stale_returns(stored, current)
