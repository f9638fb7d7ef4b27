"""Reading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_raw")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of the raw layer of ``data_dir``."""
    from momoflow.operators.clean import clean_and_enrich

    return clean_and_enrich(raw_transactions(spark, data_dir))
