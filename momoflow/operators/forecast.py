"""Forecasts of monthly volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from momoflow import schema as S

#: A forecast averages the daily volume of at most so many months.
MONTHS_AVERAGED = 6


def monthly_volume_forecast(clean: DataFrame) -> DataFrame:
    """Each operator's successful volume in the month after its last complete one.

    The forecast is the mean daily volume of the last k months times the days of the month.
    Each operator gets the k from 1 to 6 that would have erred least over its past months;
    ``erreur_pct`` is that error as a share of the volume, and ``erreur_mois_precedent_pct``
    the error of repeating the month before.  A month is complete once a transaction is dated
    on its last day or later; months without volume count as 0.
    """
    days = clean.filter((F.col("statut") == S.SUCCESS) & F.col("operateur").isNotNull() & F.col("date_heure").isNotNull()).groupBy(
        "operateur", F.to_date("date_heure").alias("jour")).agg(F.sum("montant_fcfa").alias("volume"))
    known = days.groupBy("operateur", F.trunc("jour", "month").alias("debut")).agg(F.sum("volume").alias("volume"), F.max("jour").alias("_last"))
    next_month = F.trunc(F.date_add(F.max("_last").over(Window.partitionBy()), 1), "month")
    calendar = known.withColumn("_next", next_month).groupBy("operateur").agg(F.min("debut").alias("_first"), F.max("_next").alias("_next")).select(
        "operateur", "_next", F.explode(F.sequence("_first", "_next", F.expr("INTERVAL 1 MONTH"))).alias("debut"))
    months = calendar.join(known.drop("_last"), ["operateur", "debut"], "left").withColumns({
        "volume": F.when(F.col("debut") < F.col("_next"), F.coalesce("volume", F.lit(0)).cast("double")),
        "_days": F.dayofmonth(F.last_day("debut"))})
    in_order = Window.partitionBy("operateur").orderBy("debut")
    for k in range(1, MONTHS_AVERAGED + 1):
        months = months.withColumn(f"_k{k}", F.avg(F.col("volume") / F.col("_days")).over(in_order.rowsBetween(-k, -1)) * F.col("_days"))
    months = months.withColumns({"_previous": F.lag("volume").over(in_order), "_number": F.row_number().over(in_order)})
    tested = (F.col("_number") > MONTHS_AVERAGED) & F.col("volume").isNotNull()

    def error(forecast: str):
        return 100 * F.sum(F.when(tested, F.abs(F.col(forecast) - F.col("volume")))) / F.sum(F.when(tested, F.nullif("volume", F.lit(0.0))))

    choices = [F.struct(F.coalesce(error(f"_k{k}"), F.lit(float("inf"))).alias("error"), F.lit(k).alias("k"),
                        F.max(F.when(F.col("volume").isNull(), F.col(f"_k{k}"))).alias("forecast")) for k in range(1, MONTHS_AVERAGED + 1)]
    best = months.groupBy("operateur").agg(F.max("debut").alias("debut"), F.least(*choices).alias("_best"), error("_previous").alias("_repeat"))
    finite = F.when(F.col("_best.error") < float("inf"), F.round("_best.error", 2))
    return best.select(
        F.col("operateur").alias("nom_operateur"), F.year("debut").alias("annee"), F.month("debut").alias("mois"),
        F.round("_best.forecast").cast("long").alias("volume_prevu_fcfa"), F.col("_best.k").alias("nb_mois_moyennes"),
        finite.alias("erreur_pct"), F.round("_repeat", 2).alias("erreur_mois_precedent_pct"))
