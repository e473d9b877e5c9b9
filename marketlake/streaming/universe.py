"""Changes of the most-active universe, maintained while screener responses land.

A response may land after later ones, or land again. Each batch therefore works out which
responses got another predecessor, and reports their changes anew; the newest report of a
response replaces its earlier ones, and a response that turned out to be a copy loses its
report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.clock import utc_date
from marketlake.operators.sequence import previous_in_order
from marketlake.operators.universe import most_active_history, valid_responses
from marketlake.schemas import LANDED
from marketlake.sources.landed import table_path
from marketlake.streaming.jobs import setup
from marketlake.streaming.state import BatchTables, landing_stream, run_available

RESPONSE = "screen_id bigint, fetched_at timestamp, content string, symbols array<string>"
LINK = "screen_id bigint, fetched_at timestamp, prev_screen_id bigint"
REPORT = "screen_id bigint, fetched_at timestamp, changes array<struct<symbol: string, change: string>>, _batch int"


def _responses(batch: DataFrame) -> DataFrame:
    """The valid most-actives responses of a batch, each with its universe."""
    members = most_active_history(batch).groupBy("screen_id").agg(F.collect_set("symbol").alias("symbols"))
    found = valid_responses(batch).select("screen_id", "fetched_at", F.sha2("payload", 256).alias("content"))
    none = F.array().cast("array<string>")
    return found.join(members, "screen_id", "left").withColumn("symbols", F.coalesce("symbols", none))


def _links(responses: DataFrame) -> DataFrame:
    """Each distinct response with the one before it; no universe is read for this."""
    firsts = responses.groupBy("fetched_at", "content").agg(F.min("screen_id").alias("screen_id"))
    year = F.year(utc_date(F.col("fetched_at")))
    ordered = previous_in_order(firsts.drop("content"), "screen_id", ["fetched_at", "screen_id"], year)
    return ordered.select("screen_id", "fetched_at", "prev_screen_id")


def _changes(links: DataFrame, responses: DataFrame) -> DataFrame:
    """What changed in each linked response against the one before it."""
    own = responses.select("screen_id", F.col("symbols").alias("now"))
    before = responses.select(F.col("screen_id").alias("prev_screen_id"), F.col("symbols").alias("then"))
    pairs = links.join(own, "screen_id").join(before, "prev_screen_id", "left")

    def marked(symbols, change: str):
        return F.transform(symbols, lambda s: F.struct(s.alias("symbol"), F.lit(change).alias("change")))

    changes = F.concat(
        marked(F.array_except("now", "then"), "entered"), marked(F.array_except("then", "now"), "left")
    )
    none = F.array().cast("array<struct<symbol: string, change: string>>")
    return pairs.select("screen_id", "fetched_at", F.coalesce(changes, none).alias("changes"))


def maintain_universe_changes(
    spark: SparkSession, source_path: str, store: BatchTables, checkpoint: str
) -> DataFrame:
    """Keep the report current from a stream of landed responses; continues from stored state."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write("responses", _responses(batch), batch_id)
        store.compact("responses", spark.createDataFrame([], RESPONSE).schema, batch_id)
        responses = store.read_all("responses", spark.createDataFrame([], RESPONSE).schema, before=batch_id + 1)
        earlier = store.read("links", spark.createDataFrame([], LINK).schema, before=batch_id)
        links = store.write("links", _links(responses), batch_id)
        known = earlier.select("screen_id", F.col("prev_screen_id").alias("known"))
        moved = links.join(
            known, (links["screen_id"] == known["screen_id"]) & links["prev_screen_id"].eqNullSafe(known["known"]), "left_anti"
        )
        gone = earlier.join(links.select("screen_id"), "screen_id", "left_anti").select(
            "screen_id", "fetched_at", F.array().cast("array<struct<symbol: string, change: string>>").alias("changes")
        )
        reports = _changes(moved, responses).unionByName(gone)
        store.write("reports", reports.withColumn("_batch", F.lit(batch_id)), batch_id)

    run_available(landing_stream(spark, source_path, LANDED["quote_screens"]), handle, checkpoint)
    reports = store.read_all("reports", spark.createDataFrame([], REPORT).schema)
    newest = reports.groupBy("screen_id").agg(F.max_by(F.struct("fetched_at", "changes"), "_batch").alias("r"))
    return newest.select("screen_id", "r.fetched_at", F.inline("r.changes"))


def stream_universe_changes(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Symbols entering and leaving the universe, kept current as screener responses land."""
    store, checkpoint = setup(spark, "universe-changes", state_dir)
    return maintain_universe_changes(spark, table_path(data_dir, "quote_screens"), store, checkpoint)
