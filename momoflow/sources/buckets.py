"""A table whose rows lie in buckets by the hash of their key.

A load writes only the buckets it changes, into a folder of its own (``seaux/lot-<n>``), and
then a new list of the folders that make up each bucket.  Readers follow the newest complete
list, so a load that stops at any step leaves the table as it was.  Folders no longer listed
stay until the table's owner removes them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from momoflow.sources.versions import newest_version, write_version

#: A table gets more buckets, and is written anew, when they hold twice as many rows on average.
ROWS_PER_BUCKET = 2_000_000


def buckets_for(rows: int) -> int:
    return max(1, -(-rows // ROWS_PER_BUCKET))


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class BucketTable:
    """The table at ``path`` as its newest list describes it; ``buckets`` is 0 before the first load.

    The list has a row for each bucket and load still in use, so the driver can hold it.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType) -> None:
        self.spark, self.path, self.key, self.schema = spark, path, key, schema
        version = newest_version(spark, f"{path}/liste")
        self.load = int(version.rpartition("-")[2]) if version else 0
        self.listed = spark.read.parquet(version).collect() if version else []
        self.buckets = self.listed[0]["seaux"] if self.listed else 0
        self.rows = sum(row["nb_lignes"] for row in self.listed)

    def read(self, only: Iterable[int] | None = None) -> DataFrame:
        """The rows of all buckets, or of some."""
        wanted = None if only is None else set(only)
        paths = [f"{self.path}/seaux/lot-{row['lot']}/seau={row['seau']}" for row in self.listed if wanted is None or row["seau"] in wanted]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, load: int, buckets: int, replaced: Iterable[int] = ()) -> int:
        """Put ``rows`` in place of the ``replaced`` buckets and beside the others; return the table's rows."""
        folder, gone = f"{self.path}/seaux/lot-{load}", set(replaced)
        rows.withColumn("seau", bucket_of(F.col(self.key), buckets)).repartition("seau").write.mode("overwrite").partitionBy("seau").parquet(folder)
        added = self.spark.read.schema(StructType([*self.schema.fields, StructField("seau", IntegerType())])).parquet(folder).groupBy("seau").agg(F.count(F.lit(1)).alias("nb_lignes"))
        listed = [(row["seau"], row["lot"], row["nb_lignes"], buckets) for row in self.listed if row["seau"] not in gone]
        listed += [(row["seau"], load, row["nb_lignes"], buckets) for row in added.collect()]
        write_version(self.spark.createDataFrame(listed, "seau int, lot long, nb_lignes long, seaux int").coalesce(1), f"{self.path}/liste", load)
        return sum(row[2] for row in listed)
