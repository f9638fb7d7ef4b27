"""Session helpers: where jobs keep intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is
    set, as tests do; on a cluster the setting is required, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="momoflow-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/momoflow/{job}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, job: str) -> DataFrame:
    """``table`` written to a new folder of ``job`` and read back, so that it is computed
    once and Spark plans with its measured size."""
    spark = table.sparkSession
    path = work_dir(spark, job)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
