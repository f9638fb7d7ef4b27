"""Rebuilding the warehouse table from the raw layer, day by day of arrival.

The days are independent, so a step replays several of them at once: Spark writes
each day's clean rows to a folder of its own, under the day's own load number.  A
step's reports are written last.  A later call repeats only the steps whose reports are
missing or cover fewer rows than were received, and replaces what they had written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.functions.rounding import float_pct_1, truncated_mean
from momoflow.operators.clean import REASON, clean_and_enrich, with_reason


def day_reports(raw: DataFrame) -> DataFrame:
    """The run report of each arrival day, over that day's rows alone."""
    kept = F.col(REASON).isNull()
    ok = kept & F.coalesce(F.col("statut") == S.SUCCESS, F.lit(False))
    days = with_reason(raw).groupBy(F.to_date("recu_le").alias("jour")).agg(
        F.count(F.lit(1)).alias("nb_lignes_brutes"), F.count_if(kept).alias("nb_lignes_propres"),
        F.count_if(ok).alias("_ok"),
        F.coalesce(F.sum(F.when(ok, F.col("__montant"))), F.lit(0)).cast("long").alias("volume_total_fcfa"))
    return days.select(
        "jour", "nb_lignes_brutes", "nb_lignes_propres",
        (F.col("nb_lignes_brutes") - F.col("nb_lignes_propres")).alias("nb_anomalies"), "volume_total_fcfa",
        float_pct_1(F.col("_ok"), F.col("nb_lignes_propres")).alias("taux_succes_pct"),
        truncated_mean(F.col("volume_total_fcfa"), F.col("_ok")).alias("montant_moyen_fcfa"))


def _reported_rows(spark: SparkSession, folder: str) -> int | None:
    """Raw rows that a step's reports cover; None where they aren't complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.parquet(folder).agg(F.coalesce(F.sum("nb_lignes_brutes"), F.lit(0))).first()[0]


def replay_history(spark: SparkSession, raw: DataFrame, out_dir: str, days_per_step: int = 92) -> DataFrame:
    """Replay every arrival day of ``raw`` into ``out_dir/transactions`` and return
    one report per day, with the rows that the table held after that day.

    A step covers ``days_per_step`` calendar days counted from 1970, so the steps stay
    the same when newer days arrive.  A day's load number is its count of days since 1970.
    """
    first, last = raw.agg(F.min(F.to_date("recu_le")), F.max(F.to_date("recu_le"))).first()
    epoch = dt.date(1970, 1, 1)
    number = F.date_diff(F.to_date("recu_le"), F.lit(epoch))
    steps = range((first - epoch).days // days_per_step, (last - epoch).days // days_per_step + 1) if first else ()
    for step in steps:
        reports = f"{out_dir}/rapports/etape={step}"
        start = epoch + dt.timedelta(days=step * days_per_step)
        end = start + dt.timedelta(days=days_per_step)
        rows = raw.filter((F.col("recu_le") >= F.lit(start)) & (F.col("recu_le") < F.lit(end)))
        if _reported_rows(spark, reports) == rows.count():
            continue
        loaded = clean_and_enrich(rows).withColumns(
            {"id_chargement": number.cast("long"), "charge_le": F.localtimestamp(), "jour": F.to_date("recu_le")})
        (loaded.select(*S.WAREHOUSE_COLUMNS, "jour").hint("rebalance", "jour")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("jour")
         .parquet(f"{out_dir}/transactions"))
        day_reports(rows).write.mode("overwrite").parquet(reports)
    if not steps:
        return day_reports(raw).withColumn("nb_lignes_entrepot", F.lit(0).cast("long"))
    so_far = Window.orderBy("jour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spark.read.parquet(f"{out_dir}/rapports").drop("etape").withColumn(
        "nb_lignes_entrepot", F.sum("nb_lignes_propres").over(so_far))
