"""Change-aware upsert of a source batch into a stored target table.

The merge is one full outer equi-join on the key with a presence marker on each
side (a key may itself be NULL, so presence cannot be read off the key). Keys
compare with ``=`` by default, so a NULL key never matches and is always
inserted; ``null_keys_match=True`` compares them NULL-safely and makes a repeated
merge idempotent. Payload columns always compare NULL-safely (NaN equals NaN).

Rules, per key:

* only in the source: the source row, action ``inserted``;
* in both, some payload column differs: source payload (NULLs included), the
  target's ``load_date``, the source's ``ingested_at``, action ``updated``;
* in both and equal: the target row unchanged, action ``unchanged``;
* only in the target: the target row, action ``retained``. Nothing is deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIONS = ["inserted", "updated", "unchanged", "retained"]


class DuplicateKeyError(ValueError):
    """A batch holds one key more than once, so it cannot be merged."""


def _key_match(left: DataFrame, right: DataFrame, keys: list[str], null_keys_match: bool) -> Column:
    terms = [
        left[k].eqNullSafe(right[k]) if null_keys_match else (left[k] == right[k])
        for k in keys
    ]
    return reduce(lambda a, b: a & b, terms)


def _payload_equal(left: DataFrame, right: DataFrame, payload: list[str]) -> Column:
    if not payload:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in payload])


def duplicate_keys(df: DataFrame, keys: list[str], null_keys_match: bool = False) -> DataFrame:
    """Key values held by more than one row, with their row counts.

    Keys holding a NULL are exempt unless NULL keys match.
    """
    scoped = df if null_keys_match else df.dropna(subset=keys)
    return scoped.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def assert_unique_keys(df: DataFrame, keys: list[str], null_keys_match: bool = False) -> None:
    """Raise before any write if the batch holds a key twice."""
    dup = duplicate_keys(df, keys, null_keys_match).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"batch holds key {dup[0].asDict()} more than once")


def changed_rows(target: DataFrame, source: DataFrame, keys: list[str], payload: list[str], null_keys_match: bool = False) -> DataFrame:
    """Source rows whose key exists in the target and whose payload differs."""
    t = target.select(*keys, *payload)
    cond = _key_match(source, t, keys, null_keys_match) & ~_payload_equal(source, t, payload)
    return source.join(t, cond, "left_semi")


def _has_null_key(keys: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def new_rows(target: DataFrame, source: DataFrame, keys: list[str], null_keys_match: bool = False) -> DataFrame:
    """Source rows with no matching key in the target.

    When NULL keys never match, rows holding a NULL key are new by definition
    and bypass the join, so they never pile up in one shuffle partition.
    """
    if not null_keys_match:
        unmatched = source.where(_has_null_key(keys))
        source = source.where(~_has_null_key(keys))
    t = target.select(*keys)
    out = source.join(t, _key_match(source, t, keys, null_keys_match), "left_anti")
    return out if null_keys_match else out.unionByName(unmatched)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    columns: list[str] | None = None,
    null_keys_match: bool = False,
    insert_only: tuple[str, ...] = ("load_date",),
    touch_on_change: tuple[str, ...] = ("ingested_at",),
) -> DataFrame:
    """Merged table with an ``action`` column; see the module rules.

    ``columns`` fixes the output order (default: the target's columns). The
    payload is every column that is neither key, ``insert_only`` nor
    ``touch_on_change``. The caller checks key uniqueness first.

    When NULL keys never match, rows holding a NULL key are retained (target)
    or inserted (source) without entering the join: such rows accumulate run
    after run and would otherwise all hash to one shuffle partition.
    """
    columns = columns or target.columns
    if not null_keys_match:
        bypass = target.where(_has_null_key(keys)).select(*columns, F.lit("retained").alias("action")).unionByName(
            source.where(_has_null_key(keys)).select(*columns, F.lit("inserted").alias("action"))
        )
        target = target.where(~_has_null_key(keys))
        source = source.where(~_has_null_key(keys))
    payload = [c for c in columns if c not in keys and c not in insert_only and c not in touch_on_change]
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in columns], F.lit(True).alias("t__present"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in columns], F.lit(True).alias("s__present"))
    terms = [
        F.col(f"t__{k}").eqNullSafe(F.col(f"s__{k}")) if null_keys_match else (F.col(f"t__{k}") == F.col(f"s__{k}"))
        for k in keys
    ]
    joined = t.join(s, reduce(lambda a, b: a & b, terms), "full_outer")
    in_t = F.coalesce(F.col("t__present"), F.lit(False))
    in_s = F.coalesce(F.col("s__present"), F.lit(False))
    same = reduce(
        lambda a, b: a & b,
        [F.col(f"t__{c}").eqNullSafe(F.col(f"s__{c}")) for c in payload],
        F.lit(True),
    )
    action = (
        F.when(in_t & in_s, F.when(same, F.lit("unchanged")).otherwise(F.lit("updated")))
        .when(in_s, F.lit("inserted"))
        .otherwise(F.lit("retained"))
    )
    with_action = joined.withColumn("action", action)
    a = F.col("action")

    def pick(c: str) -> Column:
        if c in keys:
            return F.when(in_s, F.col(f"s__{c}")).otherwise(F.col(f"t__{c}"))
        if c in insert_only:
            return F.when(a == F.lit("inserted"), F.col(f"s__{c}")).otherwise(F.col(f"t__{c}"))
        return F.when(a.isin("inserted", "updated"), F.col(f"s__{c}")).otherwise(F.col(f"t__{c}"))

    merged = with_action.select(*[pick(c).alias(c) for c in columns], "action")
    return merged if null_keys_match else merged.unionByName(bypass)
