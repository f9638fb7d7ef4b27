"""The daily batch: extract, clean, load, report, in that order.

Each stage starts only when the previous one succeeded; a failed load means no
report.  A retried run starts again from the extract: the raw and clean layers
and the report are replaced, and the load appends (see ``warehouse``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.operators.quality import report_row
from momoflow.plans import warehouse as W
from momoflow.session import stored
from momoflow.sources import csv as csvsrc
from momoflow.sources import layers

log = logging.getLogger(__name__)


def run_daily_batch(spark: SparkSession, lines: DataFrame, root: str, target: str | None,
                    now: str | None = None) -> DataFrame:
    """Run the four stages over landed lines; layers go under ``root``, the
    clean rows are appended to the warehouse ``target``; returns the report,
    read back from ``root/rapport_quotidien.json``."""
    ex = csvsrc.extract_to_raw(lines, f"{root}/raw/transactions_raw")
    log.info("extract: %d rows", ex.rows)
    raw = spark.read.parquet(ex.raw_path)
    cl = layers.write_clean_layer(raw, f"{root}/clean")
    log.info("clean: %d rows, %d columns", cl.clean_rows, cl.clean_columns)
    clean = spark.read.parquet(cl.clean_path)
    W.append_load(spark, clean, target)
    totals = clean.agg(
        F.count_if(F.col("statut") == "Succès").alias("_ok"),
        F.coalesce(F.sum(F.when(F.col("statut") == "Succès", F.col("montant_fcfa"))), F.lit(0)).cast("long")
        .alias("volume_total_fcfa"),
    ).select(F.lit(ex.rows).cast("long").alias("nb_lignes_brutes"),
             F.lit(cl.clean_rows).cast("long").alias("nb_lignes_propres"), "_ok", "volume_total_fcfa")
    stamp = F.lit(now) if now is not None else F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm")
    return layers.write_report(report_row(totals, stamp), f"{root}/rapport_quotidien.json")


def clean_landed_files(spark: SparkSession, landing_dir: str, root: str) -> DataFrame:
    """Take the CSV files of a folder through to the clean layer under ``root``; return its rows.

    One row per record, whatever lines it runs over, with ``fichier``, the file it came from.
    Headers, rows and rejected lines all need the records, so these are put together once and stored.
    """
    records = stored(csvsrc.landed_lines(spark, landing_dir), "records")
    extracted = csvsrc.extract_to_raw(records, f"{root}/raw/transactions_raw")
    raw = spark.read.parquet(extracted.raw_path).select(*S.FILE_COLUMNS, "fichier")
    return spark.read.parquet(layers.write_clean_layer(raw, f"{root}/clean").clean_path)
