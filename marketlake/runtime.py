"""Run-time helpers: where written tables go.

Written tables (staging, warehouse snapshots, stream state) live under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a fresh folder of its own, so that tests and one-machine
runs work; a cluster session without it is refused rather than writing to a
machine-local folder that other executors cannot see.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables and stream checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster; none is set"
            )
        root = tempfile.mkdtemp(prefix="marketlake-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder no earlier run has used, under the shared root."""
    return f"{shared_root(spark)}/marketlake/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, ending its lineage.

    Used between the steps of multi-run jobs, so that a lost executor recomputes
    from the written table rather than from the start of the chain.
    """
    path = f"{new_run_dir(spark, 'step')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
