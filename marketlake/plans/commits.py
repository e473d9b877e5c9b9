"""Make all tables of a refresh visible at once.

A warehouse's commit log is a folder of numbered files, each naming a snapshot. Readers
open the snapshot of the highest number. A refresh writes its whole snapshot first and
then adds the next number; whoever finds that number taken started from a snapshot that is
no longer current, and is refused. Earlier snapshots stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.bars import union_series
from marketlake.plans.daily import DEFAULT_RUN
from marketlake.plans.jobs import PREVIOUS_RUN
from marketlake.plans.warehouse import merge_staged, stage_run
from marketlake.runtime import new_run_dir
from marketlake.schemas import WAREHOUSE_TABLES
from marketlake.sources import warehouse as W


class CommitLog:
    """The commit log of the warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._store = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _file(self, number: int):
        return self._path(f"{self.root}/commits/{number:09d}")

    def current(self) -> tuple[int, str | None]:
        """Number and snapshot of the latest commit; 0 and none before the first."""
        folder = self._path(f"{self.root}/commits")
        files = self._store.listStatus(folder) if self._store.exists(folder) else []
        # A file without its snapshot's name belongs to a commit that is still being written.
        numbers = [int(f.getPath().getName()) for f in files if f.getLen() > 0]
        if not numbers:
            return 0, None
        stream = self._store.open(self._file(max(numbers)))
        try:
            return max(numbers), stream.readUTF()
        finally:
            stream.close()

    def commit(self, started_from: int, snapshot: str) -> bool:
        """Make ``snapshot`` current, unless another one became so since ``started_from``."""
        if self.current()[0] != started_from or self._store.exists(self._file(started_from + 1)):
            return False
        try:
            stream = self._store.create(self._file(started_from + 1), False)  # fails if another writer was first
        except Exception as error:
            if self._store.exists(self._file(started_from + 1)):
                return False
            raise error
        stream.writeUTF(snapshot)
        stream.close()
        return True

    def table(self, name: str) -> DataFrame:
        """A table as readers see it now."""
        _, snapshot = self.current()
        spec = WAREHOUSE_TABLES[name]
        return W.read_table(self.spark, W.snapshot_path(self.root, snapshot, name), spec) if snapshot else W.empty_table(self.spark, spec)


def atomic_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """What readers see after a refresh, an interrupted one, its repetition and a late second writer."""
    log = CommitLog(spark, new_run_dir(spark, "warehouse"))
    numbers: dict[str, int] = {}
    views = []

    def look(attempt: int, outcome: str) -> None:
        _, snapshot = log.current()
        for name in WAREHOUSE_TABLES:
            seen = log.table(name).agg(F.count(F.lit(1)).alias("visible_rows"), F.max("ingested_at").alias("latest_ingested_at"))
            views.append(
                seen.select(
                    F.lit(attempt).alias("attempt"), F.lit(outcome).alias("outcome"), F.lit(name).alias("table_name"),
                    F.lit(numbers[snapshot]).alias("snapshot"), "visible_rows", "latest_ingested_at",
                )
            )

    def write(staged: dict[str, DataFrame], started_from: tuple[int, str | None], snapshot: str, number: int) -> bool:
        """Merge all staged tables into a new snapshot, then try to commit it."""
        merge_staged(spark, staged, log.root, started_from[1], snapshot)
        numbers[snapshot] = number
        return log.commit(started_from[0], snapshot)

    first = stage_run(spark, data_dir, PREVIOUS_RUN, f"{log.root}/first")
    look(1, "committed" if write(first, log.current(), "run-a", 1) else "refused")
    base = log.current()
    second = stage_run(spark, data_dir, DEFAULT_RUN, f"{log.root}/second")
    # The writer stops after four tables, so it never reaches the commit.
    merge_staged(spark, dict(list(second.items())[:4]), log.root, base[1], "run-b-interrupted")
    look(2, "interrupted")
    look(3, "committed" if write(second, base, "run-b", 2) else "refused")
    look(4, "committed" if write(second, base, "run-b-second-writer", 2) else "refused")
    return union_series(views)
