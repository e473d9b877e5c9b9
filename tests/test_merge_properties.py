"""Properties of the upsert on generated tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.operators import merge as M

SCHEMA = "k string, v double, load_date string, ingested_at timestamp"
T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e"]))
values = st.one_of(st.none(), st.sampled_from([0.0, 1.0, -2.5, float("nan")]))


def unique_rows(rows):
    seen, out = set(), []
    for k, v in rows:
        if k not in seen:
            seen.add(k)
            out.append((k, v))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(keys, values), max_size=6), st.lists(st.tuples(keys, values), max_size=6))
def test_upsert_properties(spark, target_rows, source_rows):
    target = spark.createDataFrame([(k, v, "D1", T1) for k, v in unique_rows(target_rows)], SCHEMA)
    source = spark.createDataFrame([(k, v, "D2", T2) for k, v in unique_rows(source_rows)], SCHEMA)

    once = M.upsert(target, source, ["k"], null_keys_match=True)
    rows = once.collect()
    # Every target key survives; every source key is present; one row per key.
    assert {r.k for r in target.collect()} | {r.k for r in source.collect()} == {r.k for r in rows}
    assert len(rows) == len({r.k for r in rows})
    assert sum(r.action in ("inserted", "updated", "unchanged") for r in rows) == source.count()
    # Merging the same batch again changes nothing.
    again = M.upsert(once.drop("action"), source, ["k"], null_keys_match=True).collect()
    assert {r.action for r in again} <= {"unchanged", "retained"}

    # With NULL keys distinct, every NULL-key row of both sides is kept as is.
    distinct = M.upsert(target, source, ["k"]).collect()
    nulls = sum(1 for r in target.collect() if r.k is None) + sum(1 for r in source.collect() if r.k is None)
    assert sum(1 for r in distinct if r.k is None) == nulls
