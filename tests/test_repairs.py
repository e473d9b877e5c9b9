"""Relationship gaps and repairs of stored returns, on small made-up tables and against plain replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake.operators import bars as B
from marketlake.plans import jobs, repairs
from marketlake.plans.daily import DEFAULT_RUN, Inputs, build_active_quotes, build_monthly_returns
from marketlake.schemas import MONTHLY_RETURNS, WAREHOUSE_TABLES


def test_keys_without_a_partner(spark):
    tables = {name: spark.createDataFrame([], spec.schema) for name, spec in WAREHOUSE_TABLES.items()}

    def fill(name, **values):
        rows = spark.createDataFrame([(i,) for i in range(len(next(iter(values.values()))))], "i int")
        tables[name] = rows.select(*[F.element_at(F.lit(v), F.col("i") + 1).alias(c) for c, v in values.items()])

    fill("active_quotes", symbol=["A", "a", ""])
    fill("monthly_returns", symbol=["A", "A", "B", "B"], bar_date=[dt.date(2024, m, 1) for m in (1, 2, 1, 3)])
    fill("index_returns", bar_date=[dt.date(2024, 1, 5), dt.date(2024, 1, 8), dt.date(2024, 4, 9)])
    for name in repairs.UNIVERSE_TABLES[1:]:
        fill(name, symbol=["A", "a", ""])
    found = {tuple(r) for r in repairs.relationship_gaps(tables).collect()}
    assert found == {
        ("active_quotes", "monthly_returns", "a", 1), ("active_quotes", "monthly_returns", "", 1),
        ("monthly_returns", "active_quotes", "B", 2), ("index_returns", "monthly_returns", "2024-04", 1),
        ("monthly_returns", "index_returns", "2024-02", 1), ("monthly_returns", "index_returns", "2024-03", 1),
    }


def test_repair_leaves_only_months_without_a_current_row(spark, check_dir):
    stored = jobs.monthly_returns_backfill(spark, check_dir, months=4, landed_cutoff=True)
    current = jobs.all_monthly_returns(spark, check_dir)
    at = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)
    stale = {(r.symbol, r.bar_date): r for r in repairs.stale_returns(stored, current).collect()}
    repaired = repairs.repaired_returns(stored, current, at)
    again = {(r.symbol, r.bar_date) for r in repairs.stale_returns(repaired, current).collect()}
    known = {(r.symbol, r.bar_date) for r in current.collect()}
    assert stale and again == set(stale) - known
    before = {(r.symbol, r.bar_date): r for r in stored.collect()}
    after = {(r.symbol, r.bar_date): r for r in repaired.collect()}
    assert before.keys() == after.keys() and repaired.columns == MONTHLY_RETURNS.names
    for key, row in after.items():
        assert row.load_date == before[key].load_date
        if key not in stale:
            assert repr(row) == repr(before[key])


def test_each_run_of_a_backfill_sees_what_had_landed(spark, check_dir):
    """The last run's universe months equal a run of its own with the same cut-off."""
    run = DEFAULT_RUN.at(dt.date(2024, 7, 1))
    inputs = Inputs(spark, check_dir, run.__class__(run.run_ts, run.as_of, run.k, True, run.lookback_days))
    own = build_monthly_returns(inputs, build_active_quotes(inputs)).select(*B.RETURN_COLUMNS)
    stored = jobs.monthly_returns_backfill(spark, check_dir, months=1, landed_cutoff=True).select(*B.RETURN_COLUMNS)
    assert own.exceptAll(stored).isEmpty() and stored.exceptAll(own).isEmpty() and not own.isEmpty()


def test_a_staged_table_keeps_its_name(spark, small_dir):
    jobs.active_quotes(spark, small_dir)
    staged = jobs.active_quotes(spark, small_dir)
    assert spark.table("staging.active_quotes").exceptAll(staged).isEmpty()
