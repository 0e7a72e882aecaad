"""Session helpers: a local session for development, and the shared folder for materialised steps.

Long plans cut their lineage by writing an intermediate table under the folder the cluster names in
``spark.checkpoint.dir``. Recomputing a lost partition then restarts from that table instead of
from the raw input, and a table that several branches read is computed once.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The counting plans are CPU-heavy per byte (cell expansion, windows): keep small shuffles
    # spread over the cores instead of coalescing them into one task, and split small files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "16g",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, app: str = "skyward", **conf: str) -> SparkSession:
    """A ``local[cores]`` session with the settings the jobs assume (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**_LOCAL_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder for materialised steps: ``spark.checkpoint.dir`` of the session.

    When the setting is missing and the session runs in local mode, a fresh folder is created and
    recorded in the session; on a cluster the setting is required, because a machine-local folder
    is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="skyward-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, unique to this call."""
    return f"{shared_folder(spark)}/skyward/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a parquet table under the shared folder and return a scan of it.

    Used where a plan is read by several branches or holds values fixed once (such as bucket
    boundaries): every reader then sees the same rows, and lost executors recompute from the table.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def default_parallelism(spark: SparkSession) -> int:
    try:
        return max(1, int(spark.sparkContext.defaultParallelism))
    except Exception:
        return max(1, os.cpu_count() or 1)
