"""The stored current-status table, to which each run adds what it has received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from momoflow.operators.dedup import latest_status, merged_statuses, status_parts
from momoflow.sources.versions import OwnFolders, add_part, read_parts


def upsert_statuses(clean: DataFrame, table: str, run: int, own: OwnFolders | None = None) -> None:
    """Add the clean rows of ``run``: one row for each of their ids.  A repeated run changes nothing."""
    add_part(status_parts(clean), table, run, merged_statuses, own)


def read_statuses(spark: SparkSession, table: str) -> DataFrame:
    """One row per transaction id, merged from all runs."""
    return latest_status(merged_statuses(read_parts(spark, table)))
