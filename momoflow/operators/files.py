"""Per landed file: lines, ids, kept rows, event-time range and lateness.

All figures come from one classification of the raw rows (kept or dropped,
parsed event time), aggregated per file; the per-file tables are small and
hold one row per landed file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.operators.clean import REASON, with_reason
from momoflow.session import stored


def _hours(start: Column, end: Column) -> Column:
    return F.timestamp_diff("HOUR", start, end)


def _more_than_hours(start: Column, end: Column, hours: int) -> Column:
    return end > start + F.expr(f"INTERVAL {hours} HOURS")


def _classified(raw: DataFrame) -> DataFrame:
    ids = raw.select("id_transaction").columns
    c = with_reason(raw.withColumn("_id_text", F.col(ids[0])))
    return c.withColumns({"_kept": F.col(REASON).isNull(), "_ts": F.col("__date_heure")})


def file_arrival_summary(raw: DataFrame, hours: int = S.LATE_HOURS) -> DataFrame:
    """Per file: raw lines, distinct non-empty ids (as received), clean rows,
    first and last event time of clean rows, arrival time and clean rows
    received more than ``hours`` after their event."""
    c = _classified(raw)
    kept_ts = F.when(F.col("_kept"), F.col("_ts"))
    ident = F.when(F.col("_id_text") != "", F.col("_id_text"))
    late = F.col("_kept") & F.coalesce(_more_than_hours(F.col("_ts"), F.col("recu_le"), hours), F.lit(False))
    return c.groupBy("fichier").agg(
        F.count(F.lit(1)).alias("nb_lignes"),
        F.count_distinct(ident).alias("nb_ids"),
        F.count_if(F.col("_kept")).alias("nb_propres"),
        F.min(kept_ts).alias("premier_evenement"),
        F.max(kept_ts).alias("dernier_evenement"),
        F.min("recu_le").alias("recu_le"),
        F.count_if(late).alias("nb_tardives"),
    )


def late_row_monitor(raw: DataFrame, hours: int = S.LATE_HOURS) -> DataFrame:
    """Per file, in arrival order: clean rows with an event time, and how many
    of them are more than ``hours`` older than M, the latest event time among
    clean rows of all files that arrived strictly earlier (the watermark an
    event-time window would have reached), with the largest such delay."""
    c = _classified(raw).withColumn("_ts", F.when(F.col("_kept"), F.col("_ts")))
    files = stored(c.groupBy("fichier").agg(
        F.min("recu_le").alias("recu_le"), F.max("_ts").alias("_max")), "file-times")
    earlier = Window.orderBy("recu_le").rowsBetween(Window.unboundedPreceding, -1)
    marks = files.groupBy("recu_le").agg(F.max("_max").alias("_max")).select(
        "recu_le", F.max("_max").over(earlier).alias("_m"))
    files = stored(files.join(marks, "recu_le").select("fichier", "recu_le", "_m"), "file-marks")
    rows = c.filter(F.col("_ts").isNotNull()).select("fichier", "_ts").join(files.select("fichier", "_m"), "fichier")
    too_late = F.col("_m").isNotNull() & _more_than_hours(F.col("_ts"), F.col("_m"), hours)
    per_file = rows.groupBy("fichier").agg(
        F.count(F.lit(1)).alias("nb_propres"),
        F.count_if(too_late).alias("nb_trop_tardives"),
        F.max(F.when(too_late, _hours(F.col("_ts"), F.col("_m")))).cast("long").alias("retard_max_heures"),
    )
    return files.join(per_file, "fichier", "left").select(
        "fichier", "recu_le",
        F.coalesce(F.col("nb_propres"), F.lit(0)).cast("long").alias("nb_propres"),
        F.coalesce(F.col("nb_trop_tardives"), F.lit(0)).cast("long").alias("nb_trop_tardives"),
        "retard_max_heures")
