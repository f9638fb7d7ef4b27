"""Parquet layers (raw, clean, quarantine, partitioned clean) and the JSON run report."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from momoflow.operators.clean import clean_and_enrich, quarantine


def write_raw_layer(raw: DataFrame, path: str) -> int:
    """Replace the raw layer at ``path`` with ``raw`` unchanged; return the row
    count, measured while writing."""
    obs = Observation("raw_layer")
    raw.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


@dataclass
class CleanLayer:
    clean_path: str
    quarantine_path: str
    clean_rows: int
    clean_columns: int
    rejected_rows: int


def write_clean_layer(raw: DataFrame, out_dir: str) -> CleanLayer:
    """Clean ``raw`` into ``out_dir/transactions_clean`` and its dropped rows
    into ``out_dir/quarantine``, both replaced; counts are measured while
    writing."""
    clean = clean_and_enrich(raw)
    ok, bad = Observation("clean_layer"), Observation("quarantine")
    clean_path, q_path = f"{out_dir}/transactions_clean", f"{out_dir}/quarantine"
    clean.observe(ok, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(clean_path)
    quarantine(raw).observe(bad, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(q_path)
    return CleanLayer(clean_path, q_path, int(ok.get["rows"]), len(clean.columns), int(bad.get["rows"]))


def with_year_month(clean: DataFrame) -> DataFrame:
    return clean.withColumns({"annee": F.year("date_heure").cast("int"),
                              "mois_part": F.month("date_heure").cast("int")})


def write_partitioned_clean(clean: DataFrame, path: str) -> None:
    """Write clean rows partitioned by event year and month, replacing only the
    partitions present in ``clean`` (rows with no event time share one
    partition where both are null).  Small months are written by one task, large
    ones by several."""
    (with_year_month(clean)
     .hint("rebalance", "annee", "mois_part")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("annee", "mois_part").parquet(path))


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write a one-row report as one indented JSON object (non-ASCII kept),
    replacing the previous one, and return it read back."""
    rows = report.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"a report has exactly one row, got {len(rows)}")
    text = json.dumps(rows[0].asDict(), ensure_ascii=False, indent=2)
    spark = report.sparkSession
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return spark.read.schema(report.schema).json(path, multiLine=True)
