"""Scans of the landed tables, always with a declared schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.schemas import LANDED


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``data_dir`` with its declared schema."""
    return spark.read.schema(LANDED[name]).parquet(table_path(data_dir, name))


def landed_by(df: DataFrame, cutoff: dt.datetime | None, *cols: str) -> DataFrame:
    """Keep rows whose time columns are at or before ``cutoff`` (no filter if None).

    The comparison is against a literal, so it reaches the Parquet scan as a
    pushed filter.
    """
    if cutoff is None:
        return df
    cond = None
    for c in cols or ("landed_at",):
        term = F.col(c) <= F.lit(cutoff)
        cond = term if cond is None else cond & term
    return df.where(cond)
