"""Return series stored by calendar year, of which a daily run rewrites only changed years.

Each snapshot has a manifest: which folder holds each year of each table. A new snapshot
writes folders for the years whose rows changed and names the old ones for all others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.clock import utc
from marketlake.operators.merge import upsert
from marketlake.operators.quality import conform_schema, constraint_violations, duplicate_key_findings
from marketlake.plans.daily import DEFAULT_RUN, Inputs, RunParams, build_active_quotes, build_index_returns, build_monthly_returns
from marketlake.plans.warehouse import for_each_table
from marketlake.runtime import cut_lineage, new_run_dir
from marketlake.schemas import WAREHOUSE_TABLES
from marketlake.sources import warehouse as W

SERIES = ["monthly_returns", "index_returns"]
MANIFEST = "table_name string, year int, path string, rows long, inserted long, updated long, rewritten boolean"


class YearlySeries:
    """The series tables under ``root`` by year, one manifest per snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def manifest(self, snapshot: str | None) -> DataFrame:
        """The folders that make up a snapshot, with what its merge did to each year."""
        if snapshot is None:
            return self.spark.createDataFrame([], MANIFEST)
        return self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifests/{snapshot}")

    def table(self, snapshot: str | None, name: str, years: set[int] | None = None) -> DataFrame:
        """A table of a snapshot, or only some of its years."""
        spec = WAREHOUSE_TABLES[name]
        folders = [
            r.path for r in self.manifest(snapshot).where(F.col("table_name") == name).collect() if years is None or r.year in years
        ]
        return self.spark.read.schema(spec.schema).parquet(*folders) if folders else W.empty_table(self.spark, spec)

    def _merge(self, name: str, staged: DataFrame, previous: str | None, snapshot: str) -> list[tuple]:
        spec, year = WAREHOUSE_TABLES[name], F.year("bar_date").alias("year")
        old = {r.year: r for r in self.manifest(previous).where(F.col("table_name") == name).collect()}
        carried = {y: (name, y, r.path, r.rows, 0, 0, False) for y, r in old.items()}
        findings = constraint_violations(staged, spec).unionByName(duplicate_key_findings(staged, spec))
        if not findings.isEmpty():
            return list(carried.values())
        # Only years with staged rows can change; the others are not even read.
        touched = {r.year for r in staged.select(year).distinct().collect()}
        merged = upsert(self.table(previous, name, touched), staged, list(spec.key), spec.names).withColumn("year", year)
        counts = merged.groupBy("year").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("action") == "inserted", 1)).alias("inserted"),
            F.count(F.when(F.col("action") == "updated", 1)).alias("updated"),
        )
        changed = {r.year: r for r in counts.where("inserted + updated > 0").collect()}
        if changed:
            path = f"{self.root}/{name}/{snapshot}"
            rows = merged.where(F.col("year").isin(list(changed)))
            typed = conform_schema(rows, spec).withColumn("year", year)
            typed.repartition("year").sortWithinPartitions(*spec.key).write.mode("errorifexists").partitionBy("year").parquet(path)
            carried |= {
                y: (name, y, f"{path}/year={y}", r.rows, r.inserted, r.updated, True) for y, r in changed.items()
            }
        return list(carried.values())

    def merge(self, staged: dict[str, DataFrame], previous: str | None, snapshot: str) -> DataFrame:
        """Merge staged series into the previous snapshot; returns the new manifest."""
        entries = for_each_table(lambda item: self._merge(*item, previous, snapshot), list(staged.items()))
        rows = self.spark.createDataFrame([row for part in entries for row in part], MANIFEST)
        rows.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/manifests/{snapshot}")
        return self.manifest(snapshot)


def staged_series(spark: SparkSession, data_dir: str, params: RunParams) -> dict[str, DataFrame]:
    """Both series of a daily run, from what had landed by then."""
    inputs = Inputs(spark, data_dir, params)
    universe = cut_lineage(spark, build_active_quotes(inputs), "universe")
    series = {"monthly_returns": build_monthly_returns(inputs, universe), "index_returns": build_index_returns(inputs)}
    return dict(for_each_table(lambda item: (item[0], cut_lineage(spark, item[1], item[0])), list(series.items())))


def merge_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two daily runs in a row: the years of each series, and which of them the second one rewrote."""
    store = YearlySeries(spark, new_run_dir(spark, "yearly"))
    previous = None
    for day in (26, 27):
        run = DEFAULT_RUN.at(dt.date(2025, 6, day), utc(2025, 6, day, 2, 30))
        params = RunParams(run.run_ts, run.as_of, run.k, True, run.lookback_days)
        manifest = store.merge(staged_series(spark, data_dir, params), previous, f"run-{day}")
        previous = f"run-{day}"
    return manifest.drop("path").select("table_name", "year", "rows", "inserted", "updated", "rewritten")
