"""Stream sources and the per-batch table store used by incremental jobs.

Incremental jobs run ``foreachBatch`` over a file stream of landed rows. Every
table they maintain is written once per micro-batch to its own folder,
``<root>/<table>/batch=<id>-<attempt>``; a batch reads the newest committed
folder of an earlier batch. A batch that is replayed after a failure
(``foreachBatch`` is at-least-once) reuses its committed folder if one exists,
or writes a new attempt beside a partial one, so a stop and restart neither
loses nor double-counts rows, and nothing is ever overwritten or deleted.
Every write ends the lineage of the table, so state never grows a longer plan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_path(path: str) -> str:
    """A file stream path for a landing folder, or a glob matching exactly one file."""
    if path.endswith(".parquet") and "[" not in path:
        head, name = os.path.split(path.rstrip("/"))
        stem = name[: -len(".parquet")]
        return f"{head}/{stem}[.]parquet"
    return path


# Landed files taken up together; what a batch costs besides its rows is then paid rarely.
FILES_PER_BATCH = 1_000


def landing_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Landed rows as a stream, read with a declared schema, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
        .option("latestFirst", "false")
        .parquet(stream_path(path))
    )


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything landed so far in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# This many micro-batches of an append-only table are folded into one folder, this many of
# those into a larger one, and so on.
COMPACT_EVERY = 16


class BatchTables:
    """Tables written once per micro-batch under ``root``.

    Append-only tables are folded in steps into ``<table>.compact/upto=<last>-<first>-<attempt>``
    (optionally resolving them, for example to the newest row per key), so a row is written
    again only a few times however long the stream runs, and readers find the whole table in
    a few folders. Earlier folders are left in place and simply no longer read. With
    ``upto``, readers see the tables as they were after that batch.
    """

    def __init__(
        self, spark: SparkSession, root: str, compact_every: int = COMPACT_EVERY, upto: int | None = None
    ):
        self.upto = upto
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every
        self._complete: set[str] = set()
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _is_complete(self, folder: str) -> bool:
        """Whether a folder was written to its end; asked once, since it then stays so."""
        if folder not in self._complete and self._fs.exists(self._Path(f"{folder}/_SUCCESS")):
            self._complete.add(folder)
        return folder in self._complete

    def _committed(self, folder: str, prefix: str) -> dict[int, str]:
        """Committed attempt folders by id (``<prefix><id>-<attempt>`` with a _SUCCESS marker)."""
        path = self._Path(folder)
        if not self._fs.exists(path):
            return {}
        found: dict[int, str] = {}
        for status in self._fs.listStatus(path):
            child = status.getPath().getName()
            if child.startswith(prefix) and self._is_complete(f"{folder}/{child}"):
                ident = int(child[len(prefix):].split("-", 1)[0])
                found[ident] = max(found.get(ident, child), child)
        return found

    def _batches(self, name: str) -> list[int]:
        return sorted(self._committed(f"{self.root}/{name}", "batch="))

    def _folder(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/{self._committed(f'{self.root}/{name}', 'batch=')[batch_id]}"

    def _end(self, before: int | None) -> int | None:
        return self.upto + 1 if before is None and self.upto is not None else before

    def last_batch(self, name: str) -> int:
        """The newest committed batch of a table, -1 before the first."""
        return max(self._batches(name), default=-1)

    def has_batches(self, name: str, before: int | None = None) -> bool:
        return any(before is None or i < before for i in self._batches(name))

    def read(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """The newest committed version written by a batch before ``before`` (or any)."""
        before = self._end(before)
        ids = [i for i in self._batches(name) if before is None or i < before]
        if not ids:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._folder(name, ids[-1]))

    def _folders(self, name: str, before: int | None) -> list[str]:
        """The fewest folders that hold every row written before batch ``before``."""
        written = self._committed(f"{self.root}/{name}", "batch=")
        folded = self._committed(f"{self.root}/{name}.compact", "upto=")
        folders, first = [], None
        for batch in sorted((i for i in written if before is None or i < before), reverse=True):
            if first is not None and batch >= first:
                continue
            if batch in folded:
                first = int(folded[batch].split("-")[1])
                folders.append(f"{self.root}/{name}.compact/{folded[batch]}")
            else:
                folders.append(f"{self.root}/{name}/{written[batch]}")
        return folders

    def read_all(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """Every committed row written before batch ``before`` (append-only tables)."""
        folders = self._folders(name, self._end(before))
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def compact(self, name: str, schema: T.StructType, batch_id: int, resolve=None, order: list[str] | None = None) -> None:
        """After every ``compact_every`` batches, fold them into one folder; likewise those folders.

        ``order`` names columns to store the rows by, so that readers who filter on them
        skip most of the table.
        """
        span = 1
        while (batch_id + 1) % (span * self.compact_every) == 0:
            span *= self.compact_every
        if span == 1 or batch_id in self._committed(f"{self.root}/{name}.compact", "upto="):
            return
        first = batch_id + 1 - span
        earlier = set(self._folders(name, first))
        rows = self.spark.read.schema(schema).parquet(
            *(f for f in self._folders(name, batch_id + 1) if f not in earlier)
        )
        if resolve is not None:
            rows = resolve(rows)
        if order:
            rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        rows.write.mode("errorifexists").parquet(
            f"{self.root}/{name}.compact/upto={batch_id}-{first}-{uuid.uuid4().hex[:8]}"
        )

    def write(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows once; a replayed batch reuses its committed folder."""
        if batch_id not in self._committed(f"{self.root}/{name}", "batch="):
            df.write.mode("errorifexists").parquet(f"{self.root}/{name}/batch={batch_id}-{uuid.uuid4().hex[:8]}")
        return self.spark.read.schema(df.schema).parquet(self._folder(name, batch_id))
