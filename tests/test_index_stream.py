"""The index stream follows corrections that land in later files."""

from __future__ import annotations

import datetime as dt

from marketlake.operators import indices as I
from marketlake.schemas import INDEX_BARS
from marketlake.streaming.jobs import maintain_index_returns
from marketlake.streaming.state import BatchTables


def test_correction_removes_the_only_usable_bar(spark, tmp_path):
    # Made-up bars of two indices; the second file makes the only bar of one unusable.
    day, landed = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3, tzinfo=dt.timezone.utc)
    later = landed + dt.timedelta(days=1)
    source, store, checkpoint = str(tmp_path / "bars"), BatchTables(spark, str(tmp_path / "tables")), str(tmp_path / "c")
    catalogue = spark.createDataFrame([("X", "Index X"), ("Y", "Index Y")], "index_code string, index_name string")

    def land(rows):
        frame = spark.createDataFrame([(c, day, 1.0, 1.0, 1.0, 1.0, 1.0, v, at) for c, v, at in rows], INDEX_BARS)
        frame.coalesce(1).write.mode("append").parquet(source)
        return maintain_index_returns(spark, source, catalogue, store, checkpoint)

    assert {r.index_code for r in land([("X", 5.0, landed), ("Y", 5.0, landed)]).collect()} == {"X", "Y"}
    assert {r.index_code for r in land([("X", None, later)]).collect()} == {"Y"}
    usable = I.coerce_bar_types(I.current_index_bars(spark.read.schema(INDEX_BARS).parquet(source)))
    assert {r.index_code for r in usable.where("status = 'ok'").collect()} == {"Y"}
