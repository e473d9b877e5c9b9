"""Warehouse refresh: staged tables, snapshots, per-table failure, reruns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from marketlake.operators import merge as M
from marketlake.operators.quality import quarantine_rows
from marketlake.plans import jobs
from marketlake.plans import warehouse as WH
from marketlake.plans.daily import RunParams
from marketlake.runtime import new_run_dir
from marketlake.schemas import MONTHLY_RETURNS, WAREHOUSE_TABLES
from marketlake.sources import warehouse as W

RUN_A = RunParams().at(dt.date(2025, 6, 1))
RUN_B = RunParams()


def _counts(report):
    return {(t, a): n for t, a, n in report}


def test_two_runs_and_rerun(spark, small_dir):
    root = new_run_dir(spark, "test-warehouse")
    first = _counts(WH.refresh(spark, small_dir, RUN_A, root, None, "a"))
    assert all(first[(t, a)] == 0 for t in WAREHOUSE_TABLES for a in ("updated", "unchanged", "retained"))
    second = _counts(WH.refresh(spark, small_dir, RUN_B, root, "a", "b"))
    assert set(second) == {(t, a) for t in WAREHOUSE_TABLES for a in WH.REPORT_ACTIONS}
    again = _counts(WH.refresh(spark, small_dir, RUN_B, root, "b", "c"))
    for table in WAREHOUSE_TABLES:
        if table != "company_dividends":
            assert again[(table, "inserted")] == 0 and again[(table, "updated")] == 0
    # The snapshot that was read stays as it was written.
    for table, spec in WAREHOUSE_TABLES.items():
        b = W.read_table(spark, W.snapshot_path(root, "b", table), spec)
        staged_b = sum(n for (t, a), n in second.items() if t == table and a != "failed")
        assert b.count() == staged_b or second[(table, "failed")] > 0


def test_duplicate_staged_key_fails_only_that_table(spark, small_dir):
    root = new_run_dir(spark, "test-failed")
    staged = WH.stage_run(spark, small_dir, RUN_B, root)
    monthly = staged["monthly_returns"]
    staged["monthly_returns"] = monthly.unionByName(monthly.limit(1))
    report = _counts(WH.merge_staged(spark, staged, root, None, "s"))
    assert report[("monthly_returns", "failed")] == monthly.count() + 1
    assert report[("monthly_returns", "inserted")] == 0
    assert report[("active_quotes", "inserted")] > 0
    kept = W.read_table(spark, W.snapshot_path(root, "s", "monthly_returns"), MONTHLY_RETURNS)
    assert kept.count() == 0


def test_history_lag_keeps_first_month(spark, small_dir):
    window = jobs.monthly_returns(spark, small_dir)
    history = jobs.monthly_returns_history_lag(spark, small_dir)
    first = window.agg(F.min("bar_date")).first()[0]
    w = {r.symbol: r for r in window.where(F.col("bar_date") == first).collect()}
    h = {r.symbol: r for r in history.where(F.col("bar_date") == first).collect()}
    assert all(r.prev_close is None for r in w.values())
    assert any(r.prev_close is not None for r in h.values())
    assert M.ACTIONS == ["inserted", "updated", "unchanged", "retained"]


def test_checks_written_beside_the_snapshot(spark, small_dir):
    root = new_run_dir(spark, "test-checks")
    WH.refresh(spark, small_dir, RUN_B, root, None, "x")
    for table in WAREHOUSE_TABLES:
        findings = spark.read.parquet(f"{root}/checks/x/{table}")
        assert findings.columns == ["table_name", "column_name", "rule", "row_key"]


def test_quarantine_rows_splits_without_loss(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, float("nan")), (4, -1.0)], "id int, v double")
    good, bad = quarantine_rows(df, {"null": F.col("v").isNull(), "nan": F.isnan("v"), "negative": F.col("v") < 0})
    assert sorted(r.id for r in good.collect()) == [1]
    assert {r.id: r.reasons for r in bad.collect()} == {2: ["null"], 3: ["nan"], 4: ["negative"]}


def test_a_text_over_its_limit_or_a_missing_stamp_fails_only_that_table(spark, small_dir):
    root = new_run_dir(spark, "test-limits")
    staged = WH.stage_run(spark, small_dir, RUN_B, root)
    rows = {name: df.count() for name, df in staged.items()}
    profile, monthly = staged["company_profile"], staged["monthly_returns"]
    staged["company_profile"] = profile.withColumn("sector", F.repeat(F.lit("x"), 10_000))
    staged["monthly_returns"] = monthly.withColumn("load_date", F.lit(None).cast("string"))
    report = _counts(WH.merge_staged(spark, staged, root, None, "s"))
    for table in ("company_profile", "monthly_returns"):
        assert report[(table, "failed")] == rows[table] and report[(table, "inserted")] == 0
    assert report[("index_returns", "inserted")] == rows["index_returns"]


def test_published_tables_have_names_comments_and_counts(spark, small_dir):
    root = new_run_dir(spark, "test-publish")
    for run, snapshot in ((RUN_A, "a"), (RUN_B, "b")):
        WH.refresh(spark, small_dir, run, root, "a" if snapshot == "b" else None, snapshot)
        entries = WH.publish(spark, root, snapshot).collect()
    assert len(entries) == 2 * sum(len(spec.columns) for spec in WAREHOUSE_TABLES.values())
    for e in entries:
        column = WAREHOUSE_TABLES[e.table_name].columns[e.position - 1]
        assert (e.column_name, e.data_type, e.comment) == (column.name, column.dtype, column.comment)
        assert e.filled <= e.table_rows == spark.table(f"{e.layer}.{e.table_name}").count()
    stamps = spark.table("staging.active_quotes").select("ingested_at").distinct().collect()
    assert len(stamps) == 1


def test_staged_columns_keep_their_comments_and_count_what_does_not_convert(spark):
    root, spec = new_run_dir(spark, "test-conform"), WAREHOUSE_TABLES["company_valuation"]
    seen = Observation("conform")
    df = spark.createDataFrame([("A", "1.5"), ("B", "cheap"), ("C", None)], "symbol string, trailing_pe string")
    staged = W.write_staging(df, root, spec, seen)
    assert seen.get == {"rows": 3, "cast_failures": 1}
    assert staged.columns == spec.names and staged.where("trailing_pe = 1.5").count() == 1
    stored = spark.read.parquet(W.staging_path(root, spec.name)).schema
    assert [f.metadata["comment"] for f in stored] == [c.comment for c in spec.columns]


def test_counts_equal_a_plain_merge(spark, check_dir, tmp_path):
    """Counts of the second refresh against dictionaries of both runs' staged rows."""
    runs = {name: WH.stage_run(spark, check_dir, params, f"{tmp_path}/{name}") for name, params in
            (("first", jobs.PREVIOUS_RUN), ("second", jobs.DEFAULT_RUN))}
    found = {(r.table_name, r.action): r.rows for r in jobs.refresh_warehouse(spark, check_dir).collect()}
    for table, spec in WAREHOUSE_TABLES.items():
        payload = [c for c in spec.names if c not in spec.key and c not in ("load_date", "ingested_at")]
        stored, batch = (
            [(tuple(r[k] for k in spec.key), repr([r[c] for c in payload])) for r in runs[name][table].collect()]
            for name in ("first", "second")
        )
        before = {key: values for key, values in stored if None not in key}
        counts = {"inserted": 0, "updated": 0, "unchanged": 0}
        for key, values in batch:
            action = "inserted" if None in key or key not in before else "unchanged" if before[key] == values else "updated"
            counts[action] += 1
        counts["retained"] = len(stored) - counts["updated"] - counts["unchanged"]
        assert {a: found[table, a] for a in counts} == counts, table
        assert found[table, "failed"] == 0
