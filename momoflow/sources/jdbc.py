"""JDBC warehouse access: parallel, batched appends and partitioned reads.

Each executor task opens its own connection and sends ``batch_size`` rows per
statement; ``max_connections`` caps the number of concurrent tasks.  An append
commits per task, so a retried run can repeat rows: use a Parquet warehouse and
``merge_load`` where reruns must be safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def append(df: DataFrame, url: str, table: str, batch_size: int = 500, max_connections: int = 4,
           properties: dict | None = None) -> int:
    """Append ``df`` to ``table``; the table is created when absent.  Returns
    the number of rows written."""
    if not url:
        raise ValueError("JDBC URL is not set")
    obs = Observation("jdbc")
    writer = (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("numPartitions", max_connections))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()
    return int(obs.get["rows"])


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None, partitions: int = 8,
               properties: dict | None = None) -> DataFrame:
    """Read ``table``; with ``partition_column`` and bounds, in ``partitions``
    parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
