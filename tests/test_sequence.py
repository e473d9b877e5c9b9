"""Bucketed sequence operators equal a plain ordered walk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake.operators.sequence import carry_forward, previous_in_order


def _rows(spark):
    # Two series over several days, several rows on some days, empty days between.
    data = [
        ("A", 1, dt.datetime(2024, 1, 1, 9), None),
        ("A", 2, dt.datetime(2024, 1, 1, 10), 20),
        ("A", 3, dt.datetime(2024, 1, 3, 8), None),
        ("A", 4, dt.datetime(2024, 1, 7, 8), None),
        ("A", 5, dt.datetime(2024, 1, 7, 9), 50),
        ("B", 6, dt.datetime(2024, 1, 2, 9), 60),
        ("B", 7, dt.datetime(2024, 1, 5, 9), None),
    ]
    return spark.createDataFrame(data, "key string, id int, at timestamp, v int")


def test_previous_and_next_across_buckets(spark):
    df = _rows(spark)
    day = F.to_date("at")
    prev = {r.id: r.prev_id for r in previous_in_order(df, "id", ["at", "id"], day, ["key"]).collect()}
    assert prev == {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: None, 7: 6}
    nxt = {r.id: r.prev_id for r in previous_in_order(df, "id", ["at", "id"], day, ["key"], descending=True).collect()}
    assert nxt == {1: 2, 2: 3, 3: 4, 4: 5, 5: None, 6: 7, 7: None}


def test_carry_forward_across_buckets(spark):
    df = _rows(spark)
    out = {r.id: r.last_v for r in carry_forward(df, F.col("v"), "last_v", ["at", "id"], F.to_date("at"), ["key"]).collect()}
    assert out == {1: None, 2: 20, 3: 20, 4: 20, 5: 50, 6: 60, 7: 60}
