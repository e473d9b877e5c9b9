"""Judge page addresses by host and path rules, then by a list of blocked addresses."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.bloom import bloom_filter, with_possible_hit

# Site rules, as (verdict, host and path prefix).
SITE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# Query parameters that say where a visitor came from, not which page is shown.
TRACKING_PARAMETERS = r"(utm_[a-z]+|ref|fbclid|gclid)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a url without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """The address without scheme, ``www.``, tracking parameters, fragment and last slash.

    Null for a url without a host.
    """
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, rf"(?<=^|&){TRACKING_PARAMETERS}=[^&]*(&|$)", "")
    query = F.regexp_replace(query, "&$", "")
    address = F.concat(
        F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", "")
    )
    return F.when(
        host_of(url) != "", F.concat(address, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    )


def _rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of its text and verdict, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, text in sorted(rules, key=lambda rule: len(rule[1])):
        rule_host, slash, rule_path = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(text).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(
    pages: DataFrame, blocked_urls: DataFrame, rules: Sequence[tuple[str, str]] = SITE_RULES
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages (page_id, url)``.

    A rule fits its host and all subdomains where the path starts with the rule's; the
    longest fitting rule decides. Without a rule, an address whose canonical form is in
    ``blocked_urls (url)`` is blocked and any other allowed. A Bloom filter of the list
    settles most addresses; only its possible hits are joined with the list itself.
    Null or odd urls have an empty host and path and are allowed. Repeated rows stay.
    """
    url = F.col("url")
    judged = pages.select(
        "page_id",
        host_of(url).alias("host"),
        path_of(url).alias("path"),
        canonical_url(url).alias("address"),
    ).withColumn("fit", _rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("address_hash", F.when(F.col("fit").isNull(), F.xxhash64("address")))
    judged = judged.withColumn(
        "address_hash", F.when(F.col("address").isNotNull(), F.col("address_hash"))
    )
    listed = (
        blocked_urls.select(canonical_url(url).alias("address")).where("address is not null").distinct()
    )
    hashed = listed.select(F.xxhash64("address").alias("address_hash"))
    probed = with_possible_hit(judged, "address_hash", bloom_filter(hashed, "address_hash"))
    exact = probed.where("possible_hit").join(listed.withColumn("listed", F.lit(True)), "address", "left")
    result = probed.where("not possible_hit").withColumn("listed", F.lit(None).cast("boolean"))
    verdict = F.coalesce("fit.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return result.unionByName(exact).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict")
    )
