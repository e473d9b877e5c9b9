"""Hand whole texts to Python in batches of bounded size, and free what Python kept for them."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.runtime import cut_lineage

TEXTS_PER_BATCH = 1_000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def with_long_texts(rows: DataFrame) -> DataFrame:
    """The same rows; the session then sends at most 1,000 at a time to Python.

    Texts are thousands of times longer than the numbers Spark's default of 10,000 rows
    is made for. A smaller setting of the session stays.
    """
    conf = rows.sparkSession.conf
    if not 0 < int(conf.get(_SETTING)) <= TEXTS_PER_BATCH:
        conf.set(_SETTING, str(TEXTS_PER_BATCH))
    return rows


def numbered_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``row_id, row`` for each stored row of ``df``: an id of its own, and all its columns.

    Inside ``row``, the columns keep any names without clashing with an operator's own.
    """
    return cut_lineage(spark, df.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")), "rows")


_kept: dict[tuple, object] = {}
_kept_for: int | None = None


def _stage() -> int | None:
    task = TaskContext.get()
    return task.stageId() if task else None


def free_other_stages() -> None:
    """Free what this Python process has kept for the tasks of other stages.

    Spark uses its Python processes again for later stages, where the memory is needed.
    """
    global _kept_for
    stage = _stage()
    if stage != _kept_for:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept_for = stage


def kept_in_stage(name: tuple, make: Callable[[], object]) -> object:
    """``make()``, kept by this Python process until a stage works with something else."""
    global _kept_for
    if name in _kept:
        _kept_for = _stage()
    else:
        free_other_stages()
        _kept[name] = make()
    return _kept[name]
