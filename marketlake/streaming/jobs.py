"""Incremental jobs: landed tables read as streams, tables kept current per micro-batch.

Every job takes ``(spark, data_dir)``; the landed table file (or a landing
folder of such files) is read as a file stream in landing order, processed
with ``foreachBatch`` until everything available is done, and the maintained
table is returned. Given the ``state_dir`` of an earlier call, a job continues where that one
stopped; by default it starts from nothing. No watermark drops late rows: a bar or document is applied
however old it is. State lives in per-batch folders (see ``state.BatchTables``),
so every job can be stopped and restarted without losing or repeating rows.

Each handler works on the keys a batch touches: append-only history tables
receive only the batch's new rows, and derived rows are recomputed only for the
touched bars, months, symbols or index codes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.clock import utc_date
from marketlake.operators import bars as B
from marketlake.operators import indices as I
from marketlake.operators.analytics import replay_upserts
from marketlake.operators.company import (
    checked_documents,
    document_values,
    table_values,
    valid_documents,
    value_columns,
)
from marketlake.operators.universe import latest_response, most_active, sort_by_market_cap, valid_responses
from marketlake.runtime import new_run_dir
from marketlake.schemas import BAR_KEY, COMPANY_FINANCIALS, INDEX_BAR_KEY, LANDED
from marketlake.sources.landed import read_landed, table_path
from marketlake.sources.screens import QUOTE_COLUMNS, flatten_quotes, parse_screens, quarantine_reason
from marketlake.streaming.state import BatchTables, landing_stream, run_available


def _null_safe_anti(new: DataFrame, seen: DataFrame, cols: list[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [new[c].eqNullSafe(seen[c]) for c in cols])
    return new.join(seen, cond, "left_anti")


def _newest_per_key(tables: DataFrame, key: list[str]) -> DataFrame:
    """Rows of each key from the newest batch that wrote the key, keeping ``_batch``."""
    newest = tables.groupBy(*key).agg(F.max("_batch").alias("_batch"))
    return tables.join(newest, [*key, "_batch"], "left_semi")


def latest_per_key(tables: DataFrame, key: list[str]) -> DataFrame:
    """Rows of each key from the newest batch that wrote the key."""
    return _newest_per_key(tables, key).drop("_batch")


def month_ranges(months: list[int], at_most: int = 50) -> list[tuple[int, int]]:
    """First and last month of a few ranges that cover all ``months`` and little else."""
    gap = 1
    while True:
        ranges: list[tuple[int, int]] = []
        for month in sorted(months):
            if ranges and month - ranges[-1][1] <= gap:
                ranges[-1] = (ranges[-1][0], month)
            else:
                ranges.append((month, month))
        if len(ranges) <= at_most:
            return ranges
        gap *= 2


def in_months_of(batch: DataFrame, time_col: str = "bar_time") -> Column:
    """A filter that keeps stored rows from the calendar months that a batch touches.

    It compares the column with constants, so that Parquet skips all other months.
    """
    time = F.col(time_col)
    months = [r[0] for r in batch.select(F.year(time) * 12 + F.month(time) - 1).distinct().collect()]

    def start(month: int) -> Column:
        parts = month // 12, month % 12 + 1, 1, 0, 0, 0
        return F.make_timestamp_ntz(*map(F.lit, parts))

    found = time.isNull() if None in months else F.lit(False)
    for first, last in month_ranges([m for m in months if m is not None]):
        found = found | ((time >= start(first)) & (time < start(last + 1)))
    return found


class CurrentVersions:
    """Distinct landed versions and the current version of every key, both append-only.

    Each batch appends the distinct rows it adds and the current version of
    each key it touches (tagged with the batch id); the current table is the
    newest change of every key. Versions are stored by bar time, and a batch reads only
    the calendar months it touches: its work follows its own size, not the history's.
    """

    def __init__(self, store: BatchTables, prefix: str, key: list[str], current_fn):
        self.store, self.prefix, self.key, self.current_fn = store, prefix, key, current_fn

    def record(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, bool]:
        """Appends the batch's new distinct rows; returns all distinct rows so far of the
        months it touches, and whether earlier batches contributed any table at all (if
        not, they are the batch's rows)."""
        name = f"{self.prefix}_versions"
        earlier = self.store.has_batches(name, before=batch_id)
        new, touched = batch.dropDuplicates(), F.lit(True)
        if earlier:
            touched = in_months_of(batch)
            seen = self.store.read_all(name, batch.schema, before=batch_id).where(touched)
            new = _null_safe_anti(new, seen, batch.columns)
        self.store.write(name, new.sortWithinPartitions("bar_time"), batch_id)
        self.store.compact(name, batch.schema, batch_id, order=["bar_time", self.key[0]])
        return self.store.read_all(name, batch.schema, before=batch_id + 1).where(touched), earlier

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Records the batch; returns the current version of every key it touches."""
        versions, earlier = self.record(batch, batch_id)
        if earlier:
            versions = versions.join(batch.select(*self.key).distinct(), self.key, "left_semi")
        fresh = self.current_fn(versions)
        changes = self.store.write(f"{self.prefix}_changes", fresh.withColumn("_batch", F.lit(batch_id)), batch_id)
        self.store.compact(
            f"{self.prefix}_changes", changes.schema, batch_id, lambda rows: _newest_per_key(rows, self.key)
        )
        return changes.drop("_batch")

    def versions(self, schema) -> DataFrame:
        return self.store.read_all(f"{self.prefix}_versions", schema)

    def current(self, schema) -> DataFrame:
        """The newest change of every key."""
        empty = self.current_fn(self.store.spark.createDataFrame([], schema)).withColumn("_batch", F.lit(0))
        return latest_per_key(self.store.read_all(f"{self.prefix}_changes", empty.schema), self.key)


def setup(spark: SparkSession, name: str, state_dir: str | None) -> tuple[BatchTables, str]:
    """Tables and checkpoint of a stream, in ``state_dir`` or else in a new folder."""
    root = state_dir or new_run_dir(spark, f"stream-{name}")
    return BatchTables(spark, f"{root}/tables"), f"{root}/checkpoint"


# ------------------------------------------------------------------ stock bars


def maintain_latest_bars(spark: SparkSession, source_path: str, store: BatchTables, checkpoint: str) -> DataFrame:
    """Keep the current-bars table up to date from a stream of landed price bars."""
    bars = CurrentVersions(store, "bars", BAR_KEY, B.latest_bars)

    def handle(batch: DataFrame, batch_id: int) -> None:
        bars.apply(batch, batch_id)

    run_available(landing_stream(spark, source_path, LANDED["price_bars"]), handle, checkpoint)
    return bars.current(LANDED["price_bars"])


def read_landed_schema(spark: SparkSession, name: str) -> DataFrame:
    """An empty frame with a landed table's schema."""
    return spark.createDataFrame([], LANDED[name])


def stream_latest_bars(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Current version of every stock bar, maintained as bars land."""
    store, checkpoint = setup(spark, "latest-bars", state_dir)
    return maintain_latest_bars(spark, table_path(data_dir, "price_bars"), store, checkpoint)


def maintain_monthly_bars(spark: SparkSession, source_path: str, store: BatchTables, checkpoint: str) -> DataFrame:
    """Monthly bars and returns, recomputed per batch for the months and symbols it touches.

    A batch recomputes the months it touches from the current versions of all
    their bars, then the returns of the touched symbols (so the month after a
    changed one gets its new previous close), and writes only the months whose
    values changed, plus a removal for months that no longer exist.
    """
    bars = CurrentVersions(store, "bars", BAR_KEY, B.latest_bars)
    month_key = ["symbol", "bar_interval", "bar_date"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions, _ = bars.record(batch, batch_id)
        touched_months = batch.select(
            "symbol", "bar_interval", F.trunc(F.to_date("bar_time"), "month").alias("bar_date")
        ).distinct()
        month_versions = versions.withColumn("_month", F.trunc(F.to_date("bar_time"), "month")).join(
            touched_months.withColumnRenamed("bar_date", "_month"), ["symbol", "bar_interval", "_month"], "left_semi"
        ).drop("_month")
        in_touched = B.latest_bars(month_versions)
        recomputed = B.resample_bars(in_touched, ["symbol", "bar_interval"], B.period_start("month"))
        written = store.write("months", recomputed.withColumn("_batch", F.lit(batch_id)), batch_id)
        store.compact("months", written.schema, batch_id, lambda rows: _newest_per_key(rows, month_key))
        symbols = batch.select("symbol").distinct()
        months = store.read_all("months", written.schema, before=batch_id + 1)
        mine = latest_per_key(months.join(symbols, "symbol", "left_semi"), month_key)
        choice = mine.groupBy("symbol").agg(
            F.max((F.col("bar_interval") == F.lit(B.DAILY)).cast("int")).alias("has_daily")
        )
        rows = B.with_returns(B.keep_chosen_series(mine, choice), ["symbol"]).select(*B.RETURN_COLUMNS)
        # Write only months whose values changed, and a removal for months that no
        # longer exist (a symbol can switch from its intraday to its daily series).
        previous = _live_months(store, rows.schema, before=batch_id).join(symbols, "symbol", "left_semi")
        changed = _null_safe_anti(rows, previous, rows.columns).withColumn("_deleted", F.lit(False))
        removed = previous.join(rows, ["symbol", "bar_date"], "left_anti").withColumn("_deleted", F.lit(True))
        written = store.write(
            "monthly_changes", changed.unionByName(removed).withColumn("_batch", F.lit(batch_id)), batch_id
        )
        store.compact(
            "monthly_changes", written.schema, batch_id, lambda rows: _newest_per_key(rows, ["symbol", "bar_date"])
        )

    run_available(landing_stream(spark, source_path, LANDED["price_bars"]), handle, checkpoint)
    return monthly_table(store)


def monthly_table(store: BatchTables) -> DataFrame:
    """The monthly returns that a store holds."""
    return _live_months(store, B.period_returns(read_landed_schema(store.spark, "price_bars")).schema)


def _live_months(store: BatchTables, schema, before: int | None = None) -> DataFrame:
    """Newest written version of every (symbol, month) that has not been removed."""
    empty = store.spark.createDataFrame([], schema).withColumns(
        {"_deleted": F.lit(False), "_batch": F.lit(0)}
    )
    changes = store.read_all("monthly_changes", empty.schema, before=before)
    return latest_per_key(changes, ["symbol", "bar_date"]).where(~F.col("_deleted")).drop("_deleted")


def stream_monthly_bars(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Monthly bars and returns of every symbol, maintained as bars and corrections land."""
    store, checkpoint = setup(spark, "monthly-bars", state_dir)
    return maintain_monthly_bars(spark, table_path(data_dir, "price_bars"), store, checkpoint)


def landing_counts(spark: SparkSession, source_path: str, store: BatchTables, checkpoint: str, late_days: int = 2) -> DataFrame:
    """Hourly landing counts per bar interval, with exact distinct symbols."""

    def windowed(batch: DataFrame) -> DataFrame:
        start = F.window("landed_at", "1 hour").start
        return batch.select(
            start.alias("window_start"),
            "bar_interval",
            "symbol",
            (F.datediff(utc_date(start), F.to_date("bar_time")) > late_days).alias("_late"),
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = windowed(batch)
        counts = rows.groupBy("window_start", "bar_interval").agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_late"), 1)).alias("late_rows")
        )
        written = store.write("counts", counts, batch_id)
        store.compact("counts", written.schema, batch_id, _sum_counts)
        members = rows.select("window_start", "bar_interval", "symbol").distinct()
        seen = store.read_all("members", members.schema, before=batch_id)
        store.write("members", _null_safe_anti(members, seen, members.columns), batch_id)
        store.compact("members", members.schema, batch_id)

    run_available(landing_stream(spark, source_path, LANDED["price_bars"]), handle, checkpoint)
    empty_rows = windowed(read_landed_schema(spark, "price_bars"))
    counts_schema = empty_rows.groupBy("window_start", "bar_interval").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_late"), 1)).alias("late_rows")
    ).schema
    counts = _sum_counts(store.read_all("counts", counts_schema))
    members = store.read_all("members", empty_rows.select("window_start", "bar_interval", "symbol").schema)
    symbols = members.groupBy("window_start", "bar_interval").agg(F.count(F.lit(1)).alias("symbols"))
    return counts.join(symbols, ["window_start", "bar_interval"], "left").select(
        "window_start", "bar_interval", F.col("rows").cast("bigint").alias("rows"),
        F.coalesce("symbols", F.lit(0)).cast("bigint").alias("symbols"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "bar_interval").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("late_rows").cast("bigint").alias("late_rows")
    )


def stream_landing_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Hourly landing volumes of stock bars, counted as bars land."""
    store, checkpoint = setup(spark, "landing-counts", state_dir)
    return landing_counts(spark, table_path(data_dir, "price_bars"), store, checkpoint)


# ------------------------------------------------------------------ screener


def maintain_active_quotes(spark: SparkSession, source_path: str, store: BatchTables, checkpoint: str) -> DataFrame:
    """The universe of the newest valid most-actives response seen so far.

    Unusable responses go to a side table with the reason.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        candidates = valid_responses(batch).select(*LANDED["quote_screens"].fieldNames())
        previous = store.read("chosen", LANDED["quote_screens"], before=batch_id)
        chosen = store.write("chosen", latest_response(previous.unionByName(candidates)), batch_id)
        store.write("universe", _universe(chosen), batch_id)
        quarantined = store.write("quarantine", _quarantined(batch), batch_id)
        store.compact("quarantine", quarantined.schema, batch_id)

    run_available(landing_stream(spark, source_path, LANDED["quote_screens"]), handle, checkpoint)
    return universe_table(store)


def _universe(chosen: DataFrame) -> DataFrame:
    quotes = flatten_quotes(parse_screens(chosen), keep=[])
    return sort_by_market_cap(most_active(quotes)).select(*QUOTE_COLUMNS)


def universe_table(store: BatchTables) -> DataFrame:
    """The universe that a store holds."""
    return store.read("universe", _universe(read_landed_schema(store.spark, "quote_screens")).schema)


def stream_active_quotes(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The universe table, kept current as screener responses land."""
    store, checkpoint = setup(spark, "active-quotes", state_dir)
    return maintain_active_quotes(spark, table_path(data_dir, "quote_screens"), store, checkpoint)


def _flat_quotes(screens: DataFrame) -> DataFrame:
    return flatten_quotes(parse_screens(screens), keep=["screen_id", "screen", "fetched_at"]).select(
        "screen_id", "screen", "list_name", "fetched_at", "position", *QUOTE_COLUMNS
    )


def _quarantined(screens: DataFrame) -> DataFrame:
    parsed = parse_screens(screens)
    return parsed.select("screen_id", "screen", "fetched_at", quarantine_reason(parsed).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def land_screen_quotes(spark: SparkSession, source_path: str, store: BatchTables, checkpoint: str) -> DataFrame:
    """Flat quote rows appended per batch; unusable responses go to a side table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        quotes = store.write("quotes", _flat_quotes(batch), batch_id)
        store.compact("quotes", quotes.schema, batch_id)
        quarantined = store.write("quarantine", _quarantined(batch), batch_id)
        store.compact("quarantine", quarantined.schema, batch_id)

    run_available(landing_stream(spark, source_path, LANDED["quote_screens"]), handle, checkpoint)
    return store.read_all("quotes", _flat_quotes(spark.createDataFrame([], LANDED["quote_screens"])).schema)


def stream_screen_quotes(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every screener response flattened as it lands; unusable ones quarantined on the side."""
    store, checkpoint = setup(spark, "screen-quotes", state_dir)
    return land_screen_quotes(spark, table_path(data_dir, "quote_screens"), store, checkpoint)


# ------------------------------------------------------------------ indices


def maintain_index_returns(
    spark: SparkSession, source_path: str, catalogue: DataFrame, store: BatchTables, checkpoint: str
) -> DataFrame:
    """Daily index returns over all dates, recomputed per batch for touched index codes.

    Landed bars with a NULL or NaN volume are written to a quarantine side table
    and never enter the returns.
    """
    bars = CurrentVersions(store, "index", INDEX_BAR_KEY, I.current_index_bars)

    def handle(batch: DataFrame, batch_id: int) -> None:
        bars.record(batch, batch_id)
        versions = bars.versions(batch.schema)
        reason = F.when(F.col("volume").isNull(), "volume_missing").when(F.isnan("volume"), "volume_not_a_number")
        unusable = batch.withColumn("reason", reason).where("reason is not null")
        store.write("quarantine", unusable, batch_id)
        codes = batch.select("index_code").distinct()
        current = I.current_index_bars(versions.join(codes, "index_code", "left_semi"))
        rows = _index_returns(current, catalogue).withColumn("_deleted", F.lit(False))
        # A correction can take an index's last usable bar; its earlier returns then go.
        emptied = codes.join(rows, "index_code", "left_anti").withColumn("_deleted", F.lit(True))
        rows = rows.unionByName(emptied, allowMissingColumns=True)
        written = store.write("return_changes", rows.withColumn("_batch", F.lit(batch_id)), batch_id)
        store.compact("return_changes", written.schema, batch_id, lambda r: _newest_per_key(r, ["index_code"]))

    run_available(landing_stream(spark, source_path, LANDED["index_bars"]), handle, checkpoint)
    return index_table(store, catalogue)


def _index_returns(current: DataFrame, catalogue: DataFrame) -> DataFrame:
    usable = I.coerce_bar_types(current).where(F.col("status") == "ok").drop("status")
    named = usable.join(catalogue, "index_code")
    return B.with_returns(named, ["index_code"]).select(*I.INDEX_RETURN_COLUMNS)


def index_table(store: BatchTables, catalogue: DataFrame) -> DataFrame:
    """The index returns that a store holds."""
    empty = _index_returns(I.current_index_bars(read_landed_schema(store.spark, "index_bars")), catalogue)
    empty = empty.withColumns({"_deleted": F.lit(False), "_batch": F.lit(0)})
    changes = store.read_all("return_changes", empty.schema)
    return latest_per_key(changes, ["index_code"]).where(~F.col("_deleted")).drop("_deleted")


def stream_index_returns(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily returns of catalogued indices, maintained as index bars land."""
    store, checkpoint = setup(spark, "index-returns", state_dir)
    catalogue = read_landed(spark, data_dir, "index_catalogue").select("index_code", "index_name")
    return maintain_index_returns(spark, table_path(data_dir, "index_bars"), catalogue, store, checkpoint)


# ------------------------------------------------------------------ company documents


def maintain_financials(spark: SparkSession, source_path: str, store: BatchTables, checkpoint: str) -> DataFrame:
    """company_financials kept current by upserting valid documents in fetch order.

    A document may land after newer ones; each batch therefore appends its
    valid documents' values to a history and replays the touched symbols'
    histories in (fetched_at, doc_id) order. Failing documents are written to a
    quarantine table.
    """
    cols = value_columns("company_financials")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = checked_documents(batch).persist()
        store.write(
            "quarantine",
            checked.where(F.size("rejections") > 0).select("doc_id", "symbol", "fetched_at", "rejections"),
            batch_id,
        )
        values = valid_documents(checked).select(
            "doc_id", "symbol", "fetched_at", *table_values("company_financials")
        )
        seen = store.read_all("history", values.schema, before=batch_id).select("doc_id")
        store.write("history", values.join(seen, "doc_id", "left_anti"), batch_id)
        store.compact("history", values.schema, batch_id)
        history = store.read_all("history", values.schema, before=batch_id + 1)
        symbols = values.select("symbol").distinct()
        fresh = replay_upserts(history.join(symbols, "symbol", "left_semi"), cols)
        previous = store.read("table", fresh.schema, before=batch_id)
        store.write("table", previous.join(symbols, "symbol", "left_anti").unionByName(fresh), batch_id)
        checked.unpersist()

    run_available(landing_stream(spark, source_path, LANDED["company_docs"]), handle, checkpoint)
    empty_values = document_values(spark.createDataFrame([], LANDED["company_docs"]), "company_financials")
    table = store.read("table", replay_upserts(empty_values, cols).schema)
    return table.select(*COMPANY_FINANCIALS.names)


def incremental_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """company_financials kept current from company documents read as a stream."""
    store, checkpoint = setup(spark, "financials", state_dir)
    return maintain_financials(spark, table_path(data_dir, "company_docs"), store, checkpoint)
