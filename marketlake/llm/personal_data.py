"""Find e-mail addresses, IP addresses, card and phone numbers, also in unusual writing.

Plain forms are found by their patterns and serve as seeds. The words around them are
lexical patterns; number-like or address-like strings that no plain form covers are
candidates. Spark scores both in turn, until nothing changes: a context is trusted if
enough of its strings are, a candidate if one of its contexts is. Trusted candidates are
added to the seeds and teach further contexts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from ipaddress import IPv6Address

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.texts import free_other_stages, with_long_texts
from marketlake.runtime import cut_lineage

KINDS = ("email", "ip", "card", "phone")
SUPPORT = 3  # different trusted strings that a context needs
TRUSTED = 0.5  # share of a context's strings that must be trusted

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]+")
NEAR = 80  # characters in which neighbouring words are looked for

# All forms of cards, phones without a plus sign and IPv4 addresses hold four digits or more,
# IPv6 addresses two colons or more, with at most 7 characters between one and the next.
# Finding such stretches takes one quick pass; only there are the forms' own patterns tried.
DIGITS = re.compile(r"[0-9](?:[^0-9]{0,12}[0-9]){3,}+")
COLONS = re.compile(r":(?:[^:]{0,12}:)++")
MARGIN = 6  # for what stands around the digits or colons; under half of what parts two stretches

Span = tuple[str, int, int]
Stretches = list[tuple[int, int]]


def _stretches(marks: re.Pattern, text: str) -> Stretches:
    return [(max(0, m.start() - MARGIN), m.end() + MARGIN) for m in marks.finditer(text)]


def _matches(pattern: re.Pattern, text: str, stretches: Stretches) -> Iterator[re.Match]:
    for start, end in stretches:
        yield from pattern.finditer(text, start, end)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str, numbers: Stretches | None = None) -> list[Span]:
    """Plain forms by kind and start; offsets count code points, ends are exclusive.

    ``numbers`` are the text's stretches of digits, if the caller has them already.
    """
    if numbers is None:
        numbers = _stretches(DIGITS, text)
    spans = [("email", start, end) for start, end in _emails(text)]
    for m in _matches(IP, text, numbers):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            spans.append(("ip", m.start(), m.end()))
    for m in _matches(CARD, text, numbers):
        digits = NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return spans


def _is_card(found: str) -> bool:
    return _passes_luhn(NOT_DIGIT.sub("", found))


def _is_ip(found: str) -> bool:
    return all(int(part) <= 255 for part in re.findall("[0-9]+", found))


def _is_ipv6(found: str) -> bool:
    try:
        return bool(IPv6Address(found))
    except ValueError:
        return False


# Looser writings: "name (at) host.org", digits without a leading plus sign, card numbers
# with other separators, "10[.]0[.]0[.]1" and IPv6 addresses.
SPELLED_AT = ("(at)", "[at]", "(at]", "[at)")
LOOSE = (
    (
        "email",
        re.compile(r"(?<!\S)[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,63}){1,5}"),
        bool,
    ),
    ("phone", re.compile(r"(?<![\w+.-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}(?![\w-]|\.[0-9])"), bool),
    ("card", re.compile(r"(?<![\w+.-])[0-9](?:[\s._/:,*\u2010-\u2015-]{0,3}[0-9]){15,18}(?![\w-]|\.[0-9])"), _is_card),
    (
        "ip",
        re.compile(r"(?<![\w.])[0-9]{1,3}(?: ?(?:\.|[(\[{](?:\.|dot)[)\]}]) ?[0-9]{1,3}){3}(?!\w|\.[0-9])", re.IGNORECASE),
        _is_ip,
    ),
    ("ip", re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}(?:[0-9A-Fa-f]{1,4}|(?<=::))(?!\w|:[\w:])"), _is_ipv6),
)


def _contexts(text: str, start: int, end: int) -> list[str]:
    before = text[max(0, start - NEAR) : start].lower().split()[-2:]
    after = text[end : end + NEAR].lower().split()[:1]
    found = []
    if len(before) == 2:
        found.append(f"{before[0]} {before[1]} _")
    if before and after:
        found.append(f"{before[-1]} _ {after[0]}")
    return found


def _mentions(text: str, spans: list[Span], numbers: Stretches) -> list[dict]:
    """Seeds and candidates with their contexts."""
    whole = [(0, len(text))] if any(at in text for at in SPELLED_AT) else []
    places = (whole, numbers, numbers, numbers, _stretches(COLONS, text))  # in the order of LOOSE
    loose = [
        (kind, m.start(), m.end())
        for (kind, pattern, valid), stretches in zip(LOOSE, places, strict=True)
        for m in _matches(pattern, text, stretches)
        if valid(m[0]) and not any(start < m.end() and m.start() < end for _, start, end in spans)
    ]
    return [
        {"kind": kind, "start": a, "end": b, "seed": seed, "value": text[a:b].lower(), "contexts": _contexts(text, a, b)}
        for seed, group in ((True, spans), (False, loose))
        for kind, a, b in group
    ]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    free_other_stages()
    for batch in batches:
        mentions = []
        for text in batch["text"]:
            text = text or ""
            numbers = _stretches(DIGITS, text)
            mentions.append(_mentions(text, plain_spans(text, numbers), numbers))
        yield batch[["doc_id"]].assign(mentions=mentions)


def trusted_candidates(spark: SparkSession, graph: DataFrame) -> DataFrame:
    """``kind, value`` of candidates that stand in trusted contexts.

    ``graph (kind, value, seed, context)`` links each string with its contexts. A context
    is trusted for a kind if at least half of its strings, and three of them, are trusted
    strings of that kind. Trust only grows, so the search ends when a round adds none.
    """
    trusted, size = graph.where("seed").select("kind", "value").distinct(), -1
    strings = graph.groupBy("context").agg(F.count("*").alias("every"))
    while True:
        trusted = cut_lineage(spark, trusted, "trusted")
        before, size = size, trusted.count()
        if size == before:
            break
        contexts = (
            graph.join(trusted, ["kind", "value"], "left_semi")
            .groupBy("context", "kind")
            .agg(F.count("*").alias("support"))
            .join(strings, "context")
            .where((F.col("support") >= SUPPORT) & (F.col("support") >= TRUSTED * F.col("every")))
        )
        found = graph.join(contexts, ["context", "kind"], "left_semi").select("kind", "value")
        trusted = trusted.union(found).distinct()
    return trusted.join(graph.where("seed"), ["kind", "value"], "left_anti")


def personal_data(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` for each row of ``documents (doc_id, text)``.

    Both are arrays of (kind, start, end) ordered by kind (email, ip, card, phone) and
    start: ``base`` the plain forms, ``spans`` these and the discovered ones. A null or
    empty text has none. Repeated rows stay.
    """
    scanned = with_long_texts(documents).select("doc_id", "text").mapInPandas(
        _scan,
        "doc_id long, mentions array<struct<kind: string, start: int, `end`: int, seed: boolean,"
        " value: string, contexts: array<string>>>",
    )
    scanned = cut_lineage(spark, scanned.withColumn("row", F.monotonically_increasing_id()), "mentions")
    mentions = scanned.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    candidates = mentions.where("not seed")
    # Only contexts in which a candidate stands can add anything.
    useful = candidates.select(F.explode("contexts").alias("context")).distinct()
    related = mentions.withColumn("context", F.explode("contexts")).join(useful, "context", "left_semi")
    graph = cut_lineage(spark, related.select("kind", "value", "seed", "context").distinct(), "contexts")
    trusted = trusted_candidates(spark, graph)
    added = (
        candidates.join(trusted, ["kind", "value"], "left_semi")
        .groupBy("row")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    )
    order = F.array(*map(F.lit, KINDS))

    def in_order(spans: Column) -> Column:
        keyed = F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]).alias("k"), s["start"], s["end"]))
        return F.transform(
            F.array_sort(keyed), lambda s: F.struct(F.element_at(order, s["k"].cast("int")).alias("kind"), s["start"], s["end"])
        )

    base = F.transform(F.filter("mentions", lambda m: m["seed"]), lambda m: F.struct(m["kind"], m["start"], m["end"]))
    none = F.array().cast("array<struct<kind: string, start: int, `end`: int>>")
    return scanned.join(added, "row", "left").select(
        "doc_id", in_order(base).alias("base"), in_order(F.concat(base, F.coalesce("added", none))).alias("spans")
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Replace each span of ``found (doc_id, spans)`` in the texts by its kind, as ``[EMAIL]``.

    Overlapping spans are replaced together, under the kind that starts first. Columns
    may have any names; ids must be unique where both tables have them.
    """

    @F.pandas_udf("string")
    def replace(text: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text: str | None, spans) -> str | None:
            if text is None or spans is None or not len(spans):
                return text
            parts, done = [], 0
            for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
                if start >= done:
                    parts += [text[done:start], f"[{kind.upper()}]"]
                done = max(done, end)
            return "".join(parts) + text[done:]

        return pd.Series([one(t, s) for t, s in zip(text, spans, strict=True)], dtype=object)

    some = found.where(F.size("spans") > 0).select("doc_id", "spans").dropDuplicates(["doc_id"]).toDF("id", "spans")
    rows = documents.select(F.struct("*").alias("row"))
    joined = rows.join(some, F.col("row.doc_id") == F.col("id"), "left")
    text = replace("row.text", "spans").alias("text")
    return joined.select(*(text if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))
