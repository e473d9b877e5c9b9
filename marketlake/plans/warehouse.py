"""Warehouse refresh: stage the run's eight tables, check them, merge each one.

Each table is merged on its own: a table whose staged rows hold a key twice or break
a NOT NULL rule or length limit is not merged (the new snapshot keeps the previous table unchanged and the report
says 'failed'), while the other tables go ahead. All eight tables share one
``run_ts``. Only per-table action counts return to the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.bars import union_series
from marketlake.operators.merge import ACTIONS, upsert
from marketlake.operators.quality import constraint_violations, duplicate_key_findings, key_breaches
from marketlake.plans.daily import (
    Inputs,
    RunParams,
    build_active_quotes,
    build_company_tables,
    build_index_returns,
    build_monthly_returns,
)
from marketlake.runtime import new_run_dir
from marketlake.schemas import WAREHOUSE_TABLES, TableSpec
from marketlake.sources import warehouse as W

REPORT_ACTIONS = ACTIONS + ["failed"]
# Independent per-table jobs submitted at once; Spark runs their tasks side by side.
TABLE_CONCURRENCY = 8


def for_each_table(fn, items: list) -> list:
    """Apply ``fn`` to every item from a small driver thread pool (one Spark job each)."""
    if not items:
        return []
    with ThreadPoolExecutor(max_workers=min(TABLE_CONCURRENCY, len(items))) as pool:
        return list(pool.map(fn, items))


def stage_run(
    spark: SparkSession, data_dir: str, params: RunParams, root: str, seen: dict[str, Observation] | None = None
) -> dict[str, DataFrame]:
    """Build and stage the eight tables of one run; inputs landed after the run are ignored.

    The universe is staged first and the other tables are built from the staged
    copy, so it is computed once; the remaining seven are written concurrently.
    ``seen`` holds an observation per table (see ``write_staging``).
    """
    seen = seen or {}

    def stage(item: tuple[str, DataFrame]) -> DataFrame:
        return W.write_staging(item[1], root, WAREHOUSE_TABLES[item[0]], seen.get(item[0]))

    inputs = Inputs(spark, data_dir, replace(params, landed_cutoff=True))
    universe = stage(("active_quotes", build_active_quotes(inputs)))
    company = build_company_tables(inputs, universe, persist=True)
    tables = {"monthly_returns": build_monthly_returns(inputs, universe)}
    tables.update(company["tables"])
    tables["index_returns"] = build_index_returns(inputs)
    staged = for_each_table(stage, list(tables.items()))
    company["parsed"].unpersist()
    return {"active_quotes": universe, **dict(zip(tables, staged))}


def merge_staged(
    spark: SparkSession,
    staged: dict[str, DataFrame],
    root: str,
    previous: str | None,
    snapshot: str,
    null_keys_match: bool = False,
) -> list[tuple[str, str, int]]:
    """Merge every staged table into the previous snapshot, writing a new snapshot.

    Before merging, each table's NOT NULL, length-limit and duplicate-key
    findings are written to ``<root>/checks/<snapshot>/<table>``; a table with
    any finding is not merged. Returns (table_name, action, rows) for every table and action.
    """

    def merge_one(item: tuple[str, DataFrame]) -> list[tuple[str, str, int]]:
        name, staged_df = item
        spec = WAREHOUSE_TABLES[name]
        keys = list(spec.key)
        prev = (
            W.read_table(spark, W.snapshot_path(root, previous, name), spec)
            if previous
            else W.empty_table(spark, spec)
        )
        out_path = W.snapshot_path(root, snapshot, name)
        # Findings of all checks are written in one job; their number is
        # observed while they are written, so the decision costs no extra pass.
        checked = Observation(f"checks-{name}")
        findings = constraint_violations(staged_df, spec).unionByName(
            duplicate_key_findings(staged_df, spec, null_keys_match)
        )
        findings.observe(checked, F.count(F.lit(1)).alias("findings")).write.mode(
            "errorifexists"
        ).parquet(f"{root}/checks/{snapshot}/{name}")
        if checked.get["findings"] > 0:
            W.write_warehouse_table(prev, out_path, spec)
            counts = {"failed": staged_df.count()}
        else:
            # The action counts are observed while the snapshot is written: no second pass.
            observation = Observation(f"merge-{name}")
            merged = upsert(prev, staged_df, keys, spec.names, null_keys_match).observe(
                observation, *[F.count(F.when(F.col("action") == a, 1)).alias(a) for a in ACTIONS]
            )
            W.write_warehouse_table(merged.drop("action"), out_path, spec)
            counts = observation.get
        return [(name, a, int(counts.get(a, 0))) for a in REPORT_ACTIONS]

    return [row for rows in for_each_table(merge_one, list(staged.items())) for row in rows]


def refresh(
    spark: SparkSession,
    data_dir: str,
    params: RunParams,
    root: str,
    previous: str | None,
    snapshot: str,
    null_keys_match: bool = False,
) -> list[tuple[str, str, int]]:
    """One daily refresh: stage, check, merge; returns the per-table action counts."""
    staged = stage_run(spark, data_dir, params, root)
    return merge_staged(spark, staged, root, previous, snapshot, null_keys_match)


REPORT_SCHEMA = "table_name string, action string, rows bigint"


def report_frame(spark: SparkSession, report: list[tuple[str, str, int]]) -> DataFrame:
    """The per-table action counts as a DataFrame."""
    return spark.createDataFrame(report, REPORT_SCHEMA)


def staged_checks(spark: SparkSession, data_dir: str, params: RunParams) -> dict[str, DataFrame]:
    """The eight staged tables of a run, written to a fresh staging folder."""
    root = new_run_dir(spark, "staging")
    return stage_run(spark, data_dir, params, root)


def duplicate_key_report(staged: dict[str, DataFrame]) -> DataFrame:
    """Unique-key breaches of every staged table, in one frame."""
    return union_series([key_breaches(df, WAREHOUSE_TABLES[name]) for name, df in staged.items()])


def constraint_report(staged: dict[str, DataFrame]) -> DataFrame:
    """NOT NULL and length-limit findings of every staged table, in one frame."""
    return union_series([constraint_violations(df, WAREHOUSE_TABLES[name]) for name, df in staged.items()])


LAYERS = ("staging", "warehouse")


def _data_dictionary(spark: SparkSession, layer: str, table: str) -> DataFrame:
    """One row per column of a published table, from one pass over it."""
    columns = spark.catalog.listColumns(f"{layer}.{table}")
    rows = spark.table(f"{layer}.{table}").agg(
        F.count(F.lit(1)).alias("rows"), F.array(*[F.count(F.col(c.name)) for c in columns]).alias("filled")
    )
    described = F.array(
        *[
            F.struct(
                F.lit(at + 1).alias("position"),
                F.lit(c.name).alias("column_name"),
                F.lit(c.dataType).alias("data_type"),
                F.lit(c.description).alias("comment"),
                F.col("filled")[at].alias("filled"),
            )
            for at, c in enumerate(columns)
        ]
    )
    return rows.select("rows", F.explode(described).alias("c")).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "c.position", "c.column_name", "c.data_type",
        "c.comment", F.col("rows").alias("table_rows"), "c.filled",
    )


def name_table(spark: SparkSession, layer: str, spec: TableSpec, path: str) -> None:
    """Make the files in ``path`` readable as ``<layer>.<table>``, in place of what had the name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    comments = [c.comment.replace("\\", "\\\\").replace("'", "\\'") for c in spec.columns]
    columns = ", ".join(f"`{c}` COMMENT '{text}'" for c, text in zip(spec.names, comments, strict=True))
    names = ", ".join(f"`{c}`" for c in spec.names)
    spark.sql(f"CREATE OR REPLACE VIEW {layer}.{spec.name} ({columns}) AS SELECT {names} FROM parquet.`{path}`")


def publish(spark: SparkSession, root: str, snapshot: str) -> DataFrame:
    """Make a refresh's tables readable as ``staging.<table>`` and ``warehouse.<table>``.

    The names are views with commented columns that point to the refresh's own folders, so
    publishing the next refresh replaces what the names show and deletes no files. Returns
    the data dictionary of both layers.
    """
    entries = []
    for layer in LAYERS:
        for name, spec in WAREHOUSE_TABLES.items():
            path = W.staging_path(root, name) if layer == "staging" else W.snapshot_path(root, snapshot, name)
            name_table(spark, layer, spec, path)
            entries.append(_data_dictionary(spark, layer, name))
    return union_series(entries)
