"""Intermediate tables that survive lost executors, and shared column rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from momoflow.session import work_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def written(table: DataFrame, job: str) -> DataFrame:
    """`table` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage, so that a lost executor costs one re-read, and gives Spark
    the table's true size when it chooses between broadcast and shuffle joins.
    """
    path = work_dir(table.sparkSession, job)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id, written as text, leaves `fold` modulo `folds`; false for null."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
