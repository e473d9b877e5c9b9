"""Incremental jobs equal their batch counterparts, across batches and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.operators import analytics as A
from marketlake.operators import bars as B
from marketlake.operators import company as C
from marketlake.plans import jobs
from marketlake.schemas import PRICE_BARS
from marketlake.sources.landed import read_landed
from marketlake.streaming import jobs as S
from marketlake.streaming.state import BatchTables


def _land(spark, small_dir, table, folder, parts, order="landed_at"):
    """Split a landed table into ``parts`` files in landing order; return the file paths."""
    df = read_landed(spark, small_dir, table)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i:02d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def landing(spark, small_dir, tmp_path):
    def make(table, parts, order="landed_at"):
        staged = tmp_path / f"staged-{table}"
        files = _land(spark, small_dir, table, str(staged), parts, order)
        return files, tmp_path / f"landing-{table}"

    return make


def _move_parts(spark, files, landing_dir, upto):
    """Publish the first ``upto`` staged parts into the landing folder (as new files)."""
    for i, src in enumerate(files[:upto]):
        dst = f"{landing_dir}/batch-{i:02d}.parquet"
        if not (landing_dir / f"batch-{i:02d}.parquet").exists():
            spark.read.parquet(src).coalesce(1).write.parquet(dst)


def test_latest_bars_with_restart(spark, small_dir, landing, tmp_path):
    files, landing_dir = landing("price_bars", 4)
    store = BatchTables(spark, str(tmp_path / "state"))
    checkpoint = str(tmp_path / "checkpoint")
    _move_parts(spark, files, landing_dir, 2)
    S.maintain_latest_bars(spark, f"{landing_dir}/*.parquet", store, checkpoint)
    _move_parts(spark, files, landing_dir, 4)
    out = S.maintain_latest_bars(spark, f"{landing_dir}/*.parquet", store, checkpoint)
    assert _same(out, jobs.latest_bars(spark, small_dir))


def test_monthly_bars_incremental(spark, small_dir, landing, tmp_path):
    files, landing_dir = landing("price_bars", 3, order="bar_time")
    _move_parts(spark, files, landing_dir, 3)
    store = BatchTables(spark, str(tmp_path / "state"))
    out = S.maintain_monthly_bars(spark, f"{landing_dir}/*.parquet", store, str(tmp_path / "ck"))
    assert _same(out, B.period_returns(read_landed(spark, small_dir, "price_bars")))


def test_financials_apply_in_fetch_order(spark, small_dir, landing, tmp_path):
    # Land newest documents first, so older ones arrive late.
    files, landing_dir = landing("company_docs", 3, order=F.col("fetched_at").desc())
    _move_parts(spark, files, landing_dir, 3)
    store = BatchTables(spark, str(tmp_path / "state"))
    out = S.maintain_financials(spark, f"{landing_dir}/*.parquet", store, str(tmp_path / "ck"))
    values = C.document_values(read_landed(spark, small_dir, "company_docs"), "company_financials")
    expected = A.replay_upserts(values, C.value_columns("company_financials")).select(*out.columns)
    assert _same(out, expected)


def test_screen_quotes_and_index_returns(spark, small_dir):
    assert _same(S.stream_screen_quotes(spark, small_dir), jobs.screen_quotes(spark, small_dir))
    streamed = S.stream_index_returns(spark, small_dir)
    batch = jobs.index_returns(spark, small_dir).drop("load_date", "ingested_at")
    start = batch.agg(F.min("bar_date")).first()[0]
    streamed_window = streamed.where((F.col("bar_date") >= start) & (F.col("bar_date") < "2025-07-01"))
    assert streamed_window.count() >= batch.count() > 0


def test_landing_counts_match_batch(spark, small_dir):
    streamed = S.stream_landing_counts(spark, small_dir)
    bars = read_landed(spark, small_dir, "price_bars")
    hours = bars.groupBy(F.window("landed_at", "1 hour").start.alias("window_start"), "bar_interval").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("symbol").alias("symbols")
    )
    assert _same(streamed.select("window_start", "bar_interval", "rows", "symbols"), hours)


def test_monthly_stream_switches_series_and_restarts(spark, tmp_path):
    def bars(rows):
        landed = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
        return spark.createDataFrame(
            [(s, t, i, c, c, c, c, 1, 0.0, 0.0, landed) for s, t, i, c in rows], PRICE_BARS
        )

    # First landing: intraday bars only; second: a daily bar, so the symbol's
    # intraday months must disappear and its daily month appear.
    first = bars([("MIX", dt.datetime(2024, 5, 2, 10), "2s", 1.0), ("MIX", dt.datetime(2024, 6, 3, 10), "2s", 2.0),
                  ("KEEP", dt.datetime(2024, 5, 2), "1d", 5.0)])
    second = bars([("MIX", dt.datetime(2024, 7, 1), "1d", 3.0), ("KEEP", dt.datetime(2024, 6, 3), "1d", 6.0)])
    landing = tmp_path / "landing"
    first.coalesce(1).write.parquet(str(landing / "a.parquet"))
    store = BatchTables(spark, str(tmp_path / "state"))
    checkpoint = str(tmp_path / "ck")
    S.maintain_monthly_bars(spark, f"{landing}/*.parquet", store, checkpoint)
    second.coalesce(1).write.parquet(str(landing / "b.parquet"))
    out = S.maintain_monthly_bars(spark, f"{landing}/*.parquet", store, checkpoint)
    assert _same(out, B.period_returns(first.unionByName(second)))
    got = {(r.symbol, r.bar_date.month): r for r in out.collect()}
    assert set(got) == {("MIX", 7), ("KEEP", 5), ("KEEP", 6)}
    assert got[("KEEP", 6)].prev_close == 5.0


def test_compaction_keeps_results(spark, small_dir, landing, tmp_path, monkeypatch):
    monkeypatch.setattr("marketlake.streaming.state.FILES_PER_BATCH", 1)
    files, landing_dir = landing("price_bars", 5)
    _move_parts(spark, files, landing_dir, 5)
    store = BatchTables(spark, str(tmp_path / "state"), compact_every=2)
    out = S.maintain_latest_bars(spark, f"{landing_dir}/*.parquet", store, str(tmp_path / "ck"))
    assert list((tmp_path / "state" / "bars_versions.compact").glob("upto=3-*"))
    assert _same(out, jobs.latest_bars(spark, small_dir))
    monthly_store = BatchTables(spark, str(tmp_path / "monthly"), compact_every=2)
    months = S.maintain_monthly_bars(spark, f"{landing_dir}/*.parquet", monthly_store, str(tmp_path / "ck2"))
    assert _same(months, B.period_returns(read_landed(spark, small_dir, "price_bars")))


def test_financials_and_screens_survive_restart(spark, small_dir, landing, tmp_path):
    docs, docs_dir = landing("company_docs", 3)
    store = BatchTables(spark, str(tmp_path / "docs-state"))
    _move_parts(spark, docs, docs_dir, 1)
    S.maintain_financials(spark, f"{docs_dir}/*.parquet", store, str(tmp_path / "docs-ck"))
    _move_parts(spark, docs, docs_dir, 3)
    out = S.maintain_financials(spark, f"{docs_dir}/*.parquet", store, str(tmp_path / "docs-ck"))
    values = C.document_values(read_landed(spark, small_dir, "company_docs"), "company_financials")
    assert _same(out, A.replay_upserts(values, C.value_columns("company_financials")).select(*out.columns))

    screens, screens_dir = landing("quote_screens", 3)
    store = BatchTables(spark, str(tmp_path / "screens-state"))
    _move_parts(spark, screens, screens_dir, 2)
    S.land_screen_quotes(spark, f"{screens_dir}/*.parquet", store, str(tmp_path / "screens-ck"))
    _move_parts(spark, screens, screens_dir, 3)
    flat = S.land_screen_quotes(spark, f"{screens_dir}/*.parquet", store, str(tmp_path / "screens-ck"))
    assert _same(flat, jobs.screen_quotes(spark, small_dir))


def test_replayed_batch_reuses_its_committed_folder(spark, tmp_path):
    store = BatchTables(spark, str(tmp_path / "state"))
    first = spark.createDataFrame([(1,), (2,)], "x int")
    store.write("t", first, 0)
    # A replay of batch 0 computes the same rows again; the committed folder is kept.
    again = store.write("t", spark.createDataFrame([(1,), (2,)], "x int"), 0)
    assert sorted(r.x for r in again.collect()) == [1, 2]
    assert len(list((tmp_path / "state" / "t").glob("batch=0-*"))) == 1


def test_month_ranges_cover_scattered_months():
    assert S.month_ranges([5, 3, 4, 9]) == [(3, 5), (9, 9)]
    assert S.month_ranges([]) == []
    scattered = list(range(0, 3000, 7))
    ranges = S.month_ranges(scattered, at_most=10)
    assert len(ranges) <= 10 and all(any(a <= m <= b for a, b in ranges) for m in scattered)


def test_batch_reads_only_its_months(spark, tmp_path):
    def bar(day, close):
        landed = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
        return ("AAA", day, "1d", close, close, close, close, 1, 0.0, 0.0, landed)

    days = [dt.datetime(2000, 1, 1) + dt.timedelta(days=i) for i in range(9000)]
    history = spark.createDataFrame([bar(day, 1.0) for day in days], PRICE_BARS)
    store = BatchTables(spark, str(tmp_path / "state"))
    bars = S.CurrentVersions(store, "bars", ["symbol", "bar_time", "bar_interval"], B.latest_bars)
    bars.apply(history, 0)
    late = spark.createDataFrame([bar(days[40], 2.0), bar(days[41], 1.0), bar(days[-1], 3.0)], PRICE_BARS)
    versions, _ = bars.record(late, 1)
    assert {(r.bar_time.year, r.bar_time.month) for r in versions.collect()} == {(2000, 2), (2024, 8)}
    plan = versions._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(bar_time,2000-02-01" in plan.split("PushedFilters")[1]
    assert store.read("bars_versions", PRICE_BARS).count() == 2  # the repeated bar is no new version


def test_folders_are_folded_in_steps(spark, tmp_path):
    store = BatchTables(spark, str(tmp_path / "state"), compact_every=2)
    schema = spark.createDataFrame([], "x int").schema
    for batch in range(11):
        store.write("t", spark.createDataFrame([(batch,)], schema), batch)
        store.compact("t", schema, batch, order=["x"])
        for before in (None, batch, batch // 2):
            expected = list(range(batch + 1 if before is None else before))
            assert sorted(r.x for r in store.read_all("t", schema, before=before).collect()) == expected
    assert len(store._folders("t", None)) == 3  # batches 0-7, 8-9 and 10
