"""Company-document typing checked against a brute-force reading with Python's json module.

Python's parser accepts bare NaN/Infinity tokens and keeps integers, floats
and strings apart, so it states each value's kind independently of Spark.
"""

from __future__ import annotations

import json
import math

import pytest

from marketlake.operators import company as C
from marketlake.sources.documents import KEY_ORDER, KEY_TYPE
from marketlake.sources.landed import read_landed

RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}
SENTINELS = ("Infinity", "-Infinity")
MISSING = object()


def kind_of(v):
    if v is MISSING:
        return None
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "string"
    return "other"


def reason_of(key, v):
    t, k = KEY_TYPE[key], kind_of(v)
    if k in (None, "null"):
        return None
    if t == "string":
        return None if k == "string" else "not_string"
    if t in RANGES:
        if k == "integer":
            lo, hi = RANGES[t]
            return None if lo <= v <= hi else "out_of_range"
        if k == "float":
            return "not_integer"
        if k == "string" and v in SENTINELS and t == "bigint":
            return None
        return "not_numeric"
    if k in ("integer", "float") or (k == "string" and v in SENTINELS):
        return None
    return "not_numeric"


def value_of(key, v):
    t, k = KEY_TYPE[key], kind_of(v)
    if t == "string":
        return v if k == "string" else None
    if k == "string" and v in SENTINELS:
        return 0 if t != "double" else 0.0
    if k in ("integer", "float") and t == "double":
        return float(v)
    if k == "integer":
        return v
    return None


def brute(rows):
    """doc_id -> (rejections, {key: value}, {key: kind})."""
    out = {}
    for doc_id, payload in rows:
        try:
            obj = json.loads(payload)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            out[doc_id] = ([(None, "corrupt_json")], {}, {})
            continue
        got = {k: obj.get(k, MISSING) for k in KEY_ORDER}
        rej = [(k, reason_of(k, v)) for k, v in got.items() if reason_of(k, v)]
        out[doc_id] = (rej, {k: value_of(k, v) for k, v in got.items()}, {k: kind_of(v) for k, v in got.items()})
    return out


def same_value(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_documents_match_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    docs = read_landed(spark, data_dir, "company_docs")
    expected = brute([(r.doc_id, r.payload) for r in docs.select("doc_id", "payload").collect()])

    rejections = {}
    for r in C.company_quarantine(docs).collect():
        rejections.setdefault(r.doc_id, []).append((r.key_name, r.reason))
    for doc_id, (rej, _, _) in expected.items():
        assert sorted(rejections.get(doc_id, []), key=repr) == sorted(rej, key=repr), doc_id

    kinds = {(r.doc_id, r.key_name): r.value_kind for r in C.company_doc_fields(docs).collect()}
    for doc_id, (rej, _, kind) in expected.items():
        if rej == [(None, "corrupt_json")]:
            assert not any(d == doc_id for d, _ in kinds)
            continue
        for key, k in kind.items():
            assert kinds.get((doc_id, key)) == k, (doc_id, key)

    for table, fields in [
        ("company_financials", C.FINANCIAL_FIELDS),
        ("market_snapshot", C.MARKET_FIELDS),
        ("company_valuation", C.VALUATION_FIELDS),
        ("company_profile", C.PROFILE_FIELDS),
    ]:
        for r in C.document_values(docs, table).collect():
            _, values, _ = expected[r.doc_id]
            for ours, key in fields:
                assert same_value(r[ours], values[key]), (table, r.doc_id, key)
