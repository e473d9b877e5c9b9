"""One continuing job that keeps all eight warehouse tables current from four landing streams.

Each source has its own stream, state and checkpoint. When all four have taken up what
has landed, one row of a commit log names the batch that each has reached. Readers follow
the log, so they never see a table that is ahead of the others, and a job stopped at any
point goes on from what each stream has stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.analytics import replay_upserts
from marketlake.operators.bars import union_series
from marketlake.operators.company import checked_documents, table_values, valid_documents, value_columns
from marketlake.plans.warehouse import for_each_table
from marketlake.runtime import new_run_dir
from marketlake.schemas import LANDED, WAREHOUSE_TABLES
from marketlake.sources.landed import read_landed, table_path
from marketlake.streaming.jobs import (
    index_table,
    latest_per_key,
    maintain_active_quotes,
    maintain_index_returns,
    maintain_monthly_bars,
    monthly_table,
    read_landed_schema,
    universe_table,
)
from marketlake.streaming.state import BatchTables, landing_stream, run_available

COMPANY_TABLES = ["company_profile", "company_financials", "market_snapshot", "company_dividends", "company_valuation"]
# A table of each source's state that every batch writes.
WRITTEN_BY_EVERY_BATCH = {
    "quote_screens": "universe", "price_bars": "months", "index_bars": "return_changes", "company_docs": "history",
}
AUDIT = ("load_date", "ingested_at")
COMMIT = "source string, batch int"


def _document_values(valid: DataFrame) -> DataFrame:
    """Valid documents with the values of each company table in a struct of its own."""
    return valid.select(
        "doc_id", "symbol", "fetched_at", *(F.struct(*table_values(t)).alias(t) for t in COMPANY_TABLES)
    )


def _replayed(history: DataFrame, table: str) -> DataFrame:
    """A company table after upserting every document in fetch order, on the table's own key."""
    rows = history.select("doc_id", "symbol", "fetched_at", f"{table}.*")
    columns = value_columns(table)
    if table == "company_dividends":
        # The key has a second part, and missing ex-dividend times match each other.
        key = F.concat_ws("\0", "symbol", F.coalesce("ex_dividend_at", F.lit("")))
        rows = replay_upserts(rows.withColumn("key", key), ["symbol", *columns], "key")
    else:
        rows = replay_upserts(rows, columns)
    return rows.select(*WAREHOUSE_TABLES[table].names)


def maintain_company_tables(spark: SparkSession, source_path: str, store: BatchTables, checkpoint: str) -> None:
    """Keep the five company tables current from a stream of landed documents.

    A batch appends its valid documents to the history and replays the history of the
    symbols it touches. Failing documents go to a side table with their reasons.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = checked_documents(batch).persist()
        rejected = checked.where(F.size("rejections") > 0).select("doc_id", "symbol", "fetched_at", "rejections")
        store.write("quarantine", rejected, batch_id)
        values = _document_values(valid_documents(checked))
        known = store.read_all("history", values.schema, before=batch_id).select("doc_id")
        added = store.write("history", values.join(known, "doc_id", "left_anti"), batch_id)
        store.compact("history", values.schema, batch_id)
        checked.unpersist()
        history = store.read_all("history", values.schema, before=batch_id + 1)
        touched = history.join(added.select("symbol").distinct(), "symbol", "left_semi")

        def write(table: str) -> None:
            changes = store.write(table, _replayed(touched, table).withColumn("_batch", F.lit(batch_id)), batch_id)
            store.compact(table, changes.schema, batch_id)

        for_each_table(write, COMPANY_TABLES)

    run_available(landing_stream(spark, source_path, LANDED["company_docs"]), handle, checkpoint)


def company_table(store: BatchTables, table: str) -> DataFrame:
    """A company table that a store holds."""
    empty = _document_values(valid_documents(checked_documents(read_landed_schema(store.spark, "company_docs"))))
    schema = _replayed(empty, table).withColumn("_batch", F.lit(0)).schema
    return latest_per_key(store.read_all(table, schema), ["symbol"])


class LiveWarehouse:
    """The eight tables under ``root``, fed from the landed tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        self.spark, self.data_dir, self.root = spark, data_dir, root.rstrip("/")
        self.catalogue = read_landed(spark, data_dir, "index_catalogue").select("index_code", "index_name")
        self.commits = BatchTables(spark, f"{self.root}/commits")

    def _store(self, source: str, upto: int | None = None) -> BatchTables:
        return BatchTables(self.spark, f"{self.root}/{source}/tables", upto=upto)

    def take_up(self, source: str) -> None:
        """Process what has landed of one source since its last batch."""
        args = self.spark, table_path(self.data_dir, source)
        state = self._store(source), f"{self.root}/{source}/checkpoint"
        if source == "quote_screens":
            maintain_active_quotes(*args, *state)
        elif source == "price_bars":
            maintain_monthly_bars(*args, *state)
        elif source == "index_bars":
            maintain_index_returns(*args, self.catalogue, *state)
        else:
            maintain_company_tables(*args, *state)

    def commit(self) -> None:
        """Let readers see the batches that the sources have reached."""
        reached = [(s, self._store(s).last_batch(name)) for s, name in WRITTEN_BY_EVERY_BATCH.items()]
        rows = self.spark.createDataFrame(reached, COMMIT).coalesce(1)
        self.commits.write("log", rows, self.commits.last_batch("log") + 1)

    def refresh(self) -> None:
        """Take up everything that has landed, then commit it."""
        for_each_table(self.take_up, list(WRITTEN_BY_EVERY_BATCH))
        self.commit()

    def tables(self) -> dict[str, DataFrame]:
        """The eight tables as of the last commit."""
        log = self.commits.read("log", self.spark.createDataFrame([], COMMIT).schema)
        reached = dict.fromkeys(WRITTEN_BY_EVERY_BATCH, -1) | {r.source: r.batch for r in log.collect()}
        stores = {source: self._store(source, batch) for source, batch in reached.items()}
        return {
            "active_quotes": universe_table(stores["quote_screens"]),
            "monthly_returns": monthly_table(stores["price_bars"]),
            "index_returns": index_table(stores["index_bars"], self.catalogue),
            **{table: company_table(stores["company_docs"], table) for table in COMPANY_TABLES},
        }


def contents(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and symbol or index: its rows, and how many of their values are not NULL."""

    def one(name: str, df: DataFrame) -> DataFrame:
        entity = "index_code" if name == "index_returns" else "symbol"
        filled = sum((F.col(c).isNotNull().cast("long") for c in df.columns if c not in AUDIT), F.lit(0))
        return df.groupBy(F.col(entity).alias("entity")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(filled).alias("filled")
        ).select(F.lit(name).alias("table_name"), "entity", "rows", "filled")

    return union_series([one(name, df) for name, df in tables.items()])


def stream_warehouse(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep all eight warehouse tables current from their landing streams; report what each holds."""
    warehouse = LiveWarehouse(spark, data_dir, state_dir or new_run_dir(spark, "stream-warehouse"))
    warehouse.refresh()
    return contents(warehouse.tables())
