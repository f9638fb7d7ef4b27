"""Cash and electronic money that outlets need to serve their customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from momoflow import schema as S


def agent_float_needs(history: DataFrame) -> DataFrame:
    """Per agent and calendar month, the least cash (``especes_requises_fcfa``) and electronic
    money (``monnaie_requise_fcfa``) at its start with which neither falls below zero, and how
    cash changes over the month.

    A successful deposit brings cash and takes electronic money; a withdrawal does the reverse.
    Transactions at one instant take effect together.  The lowest and highest balance are found
    within each hour first, then over the hours of the month, so that no task orders the whole
    month of a busy agent.
    """
    change = F.when(F.col("type_operation") == "DEPOT", F.col("montant_fcfa")).otherwise(-F.col("montant_fcfa"))
    moves = (history.filter((F.col("statut") == S.SUCCESS) & F.col("type_operation").isin("DEPOT", "RETRAIT"))
             .groupBy("id_agent", "date_heure").agg(F.sum(change).alias("_change"))
             .withColumn("_hour", F.date_trunc("hour", "date_heure").cast("timestamp_ntz")))
    so_far = Window.rowsBetween(Window.unboundedPreceding, 0)
    in_hour = so_far.partitionBy("id_agent", "_hour").orderBy("date_heure")
    hours = moves.withColumn("_balance", F.sum("_change").over(in_hour)).groupBy("id_agent", "_hour").agg(
        F.min("_balance").alias("_low"), F.max("_balance").alias("_high"), F.sum("_change").alias("_change"))
    hours = hours.withColumns({"annee": F.year("_hour"), "mois": F.month("_hour")})
    in_month = so_far.partitionBy("id_agent", "annee", "mois").orderBy("_hour")
    before = F.sum("_change").over(in_month) - F.col("_change")
    return hours.withColumns({"_low": before + F.col("_low"), "_high": before + F.col("_high")}).groupBy("id_agent", "annee", "mois").agg(
        F.greatest(-F.min("_low"), F.lit(0)).cast("long").alias("especes_requises_fcfa"),
        F.greatest(F.max("_high"), F.lit(0)).cast("long").alias("monnaie_requise_fcfa"),
        F.sum("_change").cast("long").alias("variation_especes_fcfa"))
