"""Commits of whole refreshes, series stored by year, and the quarantine of all sources."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from marketlake.operators.merge import upsert
from marketlake.plans import jobs
from marketlake.plans.commits import CommitLog, atomic_refresh
from marketlake.plans.yearly import SERIES, YearlySeries, merge_by_year
from marketlake.schemas import  WAREHOUSE_TABLES


def test_second_writer_is_refused(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    assert log.current() == (0, None) and log.table("active_quotes").isEmpty()
    assert log.commit(0, "one") and log.current() == (1, "one")
    assert not log.commit(0, "other") and log.current() == (1, "one")
    assert log.commit(1, "two") and not log.commit(1, "three") and log.current() == (2, "two")
    # A writer that stopped before it named its snapshot leaves the last commit readable.
    (Path(tmp_path) / "commits" / "000000003").touch()
    assert log.current() == (2, "two")


def test_readers_see_whole_refreshes(spark, small_dir):
    seen = {(r.attempt, r.table_name): r for r in atomic_refresh(spark, small_dir).collect()}
    assert len(seen) == 4 * 8
    outcomes = {attempt: r.outcome for (attempt, _), r in seen.items()}
    assert outcomes == {1: "committed", 2: "interrupted", 3: "committed", 4: "refused"}
    for table in WAREHOUSE_TABLES:
        first, second, third, fourth = (tuple(seen[a, table])[3:] for a in (1, 2, 3, 4))
        assert first == second and third == fourth and (first[0], third[0]) == (1, 2)
    kept = {r.table_name: 0 for r in seen.values()}
    for r in jobs.refresh_warehouse(spark, small_dir).where("action <> 'failed'").collect():
        kept[r.table_name] += r.rows
    assert {t: seen[3, t].visible_rows for t in kept if kept[t]} == {t: n for t, n in kept.items() if n}


def _series(spark, rows):
    """Made-up monthly returns: symbol, month and close."""
    spec = WAREHOUSE_TABLES["monthly_returns"]
    df = spark.createDataFrame(rows, "symbol string, bar_date date, close double")
    audit = {"load_date": F.lit("2025-01-01"), "ingested_at": F.lit("2025-01-01").cast("timestamp")}
    missing = {c.name: F.lit(None).cast(c.dtype) for c in spec.columns if c.name not in df.columns}
    return df.withColumns(missing | audit).select(*spec.names)


def test_only_changed_years_are_rewritten(spark, tmp_path):
    day = dt.date
    store, name = YearlySeries(spark, str(tmp_path)), "monthly_returns"
    first = _series(spark, [("A", day(2022, 1, 1), 1.0), ("A", day(2023, 1, 1), 2.0), ("A", day(2024, 1, 1), 3.0)])
    second = _series(spark, [("A", day(2023, 1, 1), 2.0), ("A", day(2024, 1, 1), 9.0), ("B", day(2025, 1, 1), 4.0)])
    one = {r.year: r for r in store.merge({name: first}, None, "one").collect()}
    files = {f: f.stat().st_mtime_ns for f in Path(tmp_path).rglob("*.parquet") if f.is_file()}
    two = {r.year: r for r in store.merge({name: second}, "one", "two").collect()}
    assert {y: (r.rows, r.inserted, r.updated, r.rewritten) for y, r in two.items()} == {
        2022: (1, 0, 0, False), 2023: (1, 0, 0, False), 2024: (1, 0, 1, True), 2025: (1, 1, 0, True),
    }
    assert (two[2022].path, two[2023].path) == (one[2022].path, one[2023].path) and two[2024].path != one[2024].path
    assert all(f.stat().st_mtime_ns == at for f, at in files.items())
    whole = upsert(first, second, ["symbol", "bar_date"]).drop("action")
    assert store.table("two", name).exceptAll(whole).isEmpty() and whole.exceptAll(store.table("two", name)).isEmpty()
    assert store.table("one", name).exceptAll(first).isEmpty() and store.table("one", name).count() == 3
    # Repeated keys refuse the merge: every year stays as it was.
    refused = store.merge({name: second.union(second)}, "two", "three").collect()
    assert {r.year: r.path for r in refused} == {y: r.path for y, r in two.items()} and not any(r.rewritten for r in refused)


def test_yearly_runs(spark, check_dir):
    found = merge_by_year(spark, check_dir).collect()
    assert {r.table_name for r in found} == set(SERIES)
    assert all(r.rewritten == (r.inserted + r.updated > 0) for r in found)
    assert any(r.rewritten for r in found) and not all(r.rewritten for r in found)
