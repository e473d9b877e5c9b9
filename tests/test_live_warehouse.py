"""Streams over landing folders, stopped and continued, against one pass over everything."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from marketlake.operators import company as C
from marketlake.plans import jobs
from marketlake.sources.landed import read_landed
from marketlake.streaming.universe import stream_universe_changes
from marketlake.streaming.warehouse import WRITTEN_BY_EVERY_BATCH, LiveWarehouse, contents, stream_warehouse

PARTS = 3


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def staged(spark, small_dir, data_root, tmp_path_factory):
    """Each landed table in parts that mix early and late rows; small tables but for the screens."""
    folder = tmp_path_factory.mktemp("staged")
    tables = [*((table, table, small_dir) for table in WRITTEN_BY_EVERY_BATCH), ("screens", "quote_screens", f"{data_root}/sf0.1")]
    for name, table, source in tables:
        df = read_landed(spark, source, table)
        part = F.pmod(F.xxhash64(*df.columns[:2]), F.lit(PARTS))
        for i in range(PARTS):
            df.where(part == i).coalesce(1).write.parquet(f"{folder}/{name}/{i}")
    return folder


def land(staged, landing, name: str, part: int, table: str | None = None) -> None:
    """Publish one part of a table as new files of its folder."""
    folder = landing / f"{table or name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    for file in (staged / name / str(part)).glob("*.parquet"):
        shutil.copy(file, folder / f"{part}-{file.name}")


def test_universe_changes_follow_late_responses(spark, staged, tmp_path):
    for part in (2, 0, 1):
        land(staged, tmp_path, "screens", part, "quote_screens")
        found = rows(stream_universe_changes(spark, str(tmp_path), str(tmp_path / "state")))
        assert found == rows(jobs.universe_changes(spark, str(tmp_path)))
    assert len(found) > 20


def test_stopped_and_continued(spark, small_dir, staged, tmp_path):
    read_landed(spark, small_dir, "index_catalogue").write.parquet(str(tmp_path / "index_catalogue.parquet"))
    state = str(tmp_path / "state")
    for table in WRITTEN_BY_EVERY_BATCH:
        land(staged, tmp_path, table, 1)
    first = rows(stream_warehouse(spark, str(tmp_path), state))
    for table in WRITTEN_BY_EVERY_BATCH:
        land(staged, tmp_path, table, 0)
    # The job stops when two of the four sources have gone on: readers still see the last commit.
    stopped = LiveWarehouse(spark, str(tmp_path), state)
    stopped.take_up("price_bars")
    stopped.take_up("company_docs")
    assert rows(contents(LiveWarehouse(spark, str(tmp_path), state).tables())) == first
    for table in WRITTEN_BY_EVERY_BATCH:
        land(staged, tmp_path, table, 2)
    found = rows(stream_warehouse(spark, str(tmp_path), state))
    assert found == rows(stream_warehouse(spark, small_dir))
    assert {r[0] for r in found} == set(stopped.tables())

    # What the company and return tables hold, worked out without streams.
    docs = read_landed(spark, small_dir, "company_docs")
    last = C.document_values(docs, "company_profile").groupBy("symbol").agg(F.max("fetched_at")).count()
    events = C.document_values(docs, "company_dividends").select("symbol", "ex_dividend_at").distinct().count()
    months = jobs.all_monthly_returns(spark, small_dir).count()
    total = {name: sum(r[2] for r in found if r[0] == name) for name in stopped.tables()}
    assert (total["company_profile"], total["company_dividends"], total["monthly_returns"]) == (last, events, months)
