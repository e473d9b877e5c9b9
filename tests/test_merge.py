"""The change-aware upsert, its NULL-key modes, and its helper joins."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.operators import merge as M

# The session runs in UTC, so timestamps come back as naive UTC values.
T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 2, 1)
SCHEMA = "symbol string, d string, value double, load_date string, ingested_at timestamp"
KEYS = ["symbol", "d"]


def _tables(spark):
    target = spark.createDataFrame(
        [
            ("A", "d1", 1.0, "D1", T1), ("B", "d1", 2.0, "D1", T1), ("C", "d1", None, "D1", T1),
            ("D", "d1", None, "D1", T1), ("E", "d1", 5.0, "D1", T1), ("F", "d1", 6.0, "D1", T1),
            ("N", None, None, "D1", T1), ("G", "d1", float("nan"), "D1", T1),
        ],
        SCHEMA,
    )
    source = spark.createDataFrame(
        [
            ("A", "d1", 1.0, "D2", T2), ("A", "d2", 1.5, "D2", T2), ("B", "d1", 2.5, "D2", T2),
            ("C", "d1", None, "D2", T2), ("D", "d1", 4.0, "D2", T2), ("E", "d1", None, "D2", T2),
            ("N", None, None, "D2", T2), ("G", "d1", float("nan"), "D2", T2),
        ],
        SCHEMA,
    )
    return target, source


def _result(df):
    return sorted(
        ((r.symbol, r.d, None if r.value != r.value else r.value, r.load_date, r.ingested_at, r.action) for r in df.collect()),
        key=repr,
    )


def test_merge_rules(spark):
    target, source = _tables(spark)
    out = {(r[0], r[1]): r for r in _result(M.upsert(target, source, KEYS))}
    assert out[("A", "d1")][2:] == (1.0, "D1", T1, "unchanged")
    assert out[("A", "d2")][2:] == (1.5, "D2", T2, "inserted")
    assert out[("B", "d1")][2:] == (2.5, "D1", T2, "updated")
    assert out[("C", "d1")][2:] == (None, "D1", T1, "unchanged")
    assert out[("D", "d1")][2:] == (4.0, "D1", T2, "updated")
    assert out[("E", "d1")][2:] == (None, "D1", T2, "updated")
    assert out[("F", "d1")][2:] == (6.0, "D1", T1, "retained")
    assert out[("G", "d1")][5] == "unchanged"
    merged = M.upsert(target, source, KEYS).collect()
    assert len(merged) == 10 and sum(1 for r in merged if r.symbol == "N") == 2


def test_null_keys_match_is_idempotent(spark):
    target, source = _tables(spark)
    once = M.upsert(target, source, KEYS, null_keys_match=True).drop("action")
    assert once.count() == 9
    twice = M.upsert(once, source, KEYS, null_keys_match=True)
    assert {r.action for r in twice.collect()} <= {"unchanged", "retained"}
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.drop("action").collect()))
    n = [r for r in once.collect() if r.symbol == "N"]
    assert len(n) == 1 and n[0].load_date == "D1"


def test_changed_and_new_rows(spark):
    target, source = _tables(spark)
    changed = {r.symbol for r in M.changed_rows(target, source, KEYS, ["value"]).collect()}
    assert changed == {"B", "D", "E"}
    new = {(r.symbol, r.d) for r in M.new_rows(target, source, KEYS).collect()}
    assert new == {("A", "d2"), ("N", None)}


def test_duplicate_source_keys_are_refused(spark):
    dup = spark.createDataFrame([("A", "d1", 1.0, "D", T1), ("A", "d1", 2.0, "D", T1), ("N", None, 1.0, "D", T1),
                                 ("N", None, 1.0, "D", T1)], SCHEMA)
    assert [r.rows for r in M.duplicate_keys(dup, KEYS).collect()] == [2]
    assert M.duplicate_keys(dup, KEYS, null_keys_match=True).count() == 2
    with pytest.raises(M.DuplicateKeyError):
        M.assert_unique_keys(dup, KEYS)
