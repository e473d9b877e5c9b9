"""Staging and warehouse storage as Parquet folders.

Layout under a warehouse root::

    <root>/staging/<table>                 replaced by every run
    <root>/snapshots/<snapshot>/<table>    one immutable folder per refresh

A refresh reads the previous snapshot and writes a new one, so the folder being
read is never overwritten and a failed run leaves the last good snapshot intact.
Columns are written with their declared comments as metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.quality import cast_failures, conform_schema
from marketlake.schemas import TableSpec


def staging_path(root: str, table: str) -> str:
    """Folder of a staging table."""
    return f"{root}/staging/{table}"


def snapshot_path(root: str, snapshot: str, table: str) -> str:
    """Folder of a table in a warehouse snapshot."""
    return f"{root}/snapshots/{snapshot}/{table}"


def write_staging(df: DataFrame, root: str, spec: TableSpec, seen: Observation | None = None) -> DataFrame:
    """Replace the staging table with this run's rows; return the staged rows as read back.

    ``seen`` receives, from the same pass, the ``rows`` and ``cast_failures`` (values that
    became NULL because they do not convert to the declared type).
    """
    path = staging_path(root, spec.name)
    if seen is not None:
        failures = F.coalesce(cast_failures(df, spec), F.lit(0))
        df = df.observe(seen, F.count(F.lit(1)).alias("rows"), failures.alias("cast_failures"))
    conform_schema(df, spec).write.mode("overwrite").parquet(path)
    return read_table(df.sparkSession, path, spec)


def write_warehouse_table(df: DataFrame, path: str, spec: TableSpec) -> None:
    """Write one table of a new snapshot; refuses to replace an existing folder."""
    conform_schema(df, spec).sortWithinPartitions(*spec.key).write.mode("errorifexists").parquet(path)


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A stored table, read with its declared schema."""
    return spark.read.schema(spec.schema).parquet(path)


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """An empty table with the declared schema (the warehouse before its first run)."""
    return spark.createDataFrame([], spec.schema)
