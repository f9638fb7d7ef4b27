"""Analytical queries over clean transaction rows.

Each function takes the clean rows (``operators.clean.clean_and_enrich``) and,
where needed, a lookup table, and returns the report as a lazy DataFrame.

Plan shape: every query aggregates first (partial aggregation on each task,
then one shuffle on the group keys), so hot keys such as a dominant operator or
agent are combined before they reach a single task.  Shares of a total and
ranks are computed on the aggregated rows, whose number is bounded by the
group keys (operators, zones, months), never on the fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.functions.rounding import pct, rounded_mean

ID = "id_transaction"
AMOUNT = "montant_fcfa"


def month_name(month: Column) -> Column:
    """French month name of a month number 1..12."""
    return F.element_at(F.array(*[F.lit(m) for m in S.MONTH_NAMES_FR]), month.cast("int"))


def _is(status: str) -> Column:
    return F.col("statut") == F.lit(status)


def _count_ids() -> Column:
    return F.count(ID)


def _volume() -> Column:
    return F.sum(AMOUNT)


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _success(clean: DataFrame) -> DataFrame:
    return clean.filter(_is(S.SUCCESS))


def _share_of_all(col: str) -> Column:
    """This group's ``col`` over the sum of ``col`` across all aggregated groups."""
    return F.sum(col).over(Window.partitionBy())


# -- the five core reports -----------------------------------------------------

def operator_market_share(clean: DataFrame) -> DataFrame:
    """Successful count, volume, market share and rounded mean per operator,
    ordered by volume (descending), then name."""
    g = (
        _success(clean).filter(F.col("operateur").isNotNull())
        .groupBy(F.col("operateur").alias("nom_operateur"))
        .agg(_count_ids().alias("nb_transactions"), _volume().alias("volume_total_fcfa"),
             F.count(F.lit(1)).alias("_n"))
    )
    return g.select(
        "nom_operateur", "nb_transactions", "volume_total_fcfa",
        pct(F.col("volume_total_fcfa"), _share_of_all("volume_total_fcfa")).alias("part_marche_pct"),
        rounded_mean(F.col("volume_total_fcfa"), F.col("_n")).alias("montant_moyen"),
    ).orderBy(F.desc_nulls_first("volume_total_fcfa"), F.asc("nom_operateur"))


def _monthly(clean: DataFrame, keys: list[str]) -> DataFrame:
    timed = clean.filter(F.col("date_heure").isNotNull()).withColumns(
        {"annee": F.year("date_heure").cast("int"), "mois": F.month("date_heure").cast("int")})
    g = timed.groupBy(*keys).agg(
        _count_ids().alias("nb_transactions"), _volume().alias("volume_fcfa"),
        F.count(F.lit(1)).alias("_n"), _count_if(_is(S.FAILURE)).alias("nb_echecs"))
    return g.select(
        *keys, month_name(F.col("mois")).alias("nom_mois"), "nb_transactions", "volume_fcfa",
        rounded_mean(F.col("volume_fcfa"), F.col("_n")).alias("montant_moyen"), "nb_echecs",
    ).orderBy(*keys)


def monthly_trends(clean: DataFrame) -> DataFrame:
    """Count, volume, rounded mean and failures per month number, all statuses,
    the same month of different years merged; ordered by month."""
    return _monthly(clean, ["mois"])


def monthly_trends_by_year(clean: DataFrame) -> DataFrame:
    """As ``monthly_trends`` but per (year, month), so years stay apart."""
    return _monthly(clean, ["annee", "mois"])


def operator_failure_rates(clean: DataFrame) -> DataFrame:
    """Per operator: total, success, failure and pending counts and the failure
    rate, over all statuses; ordered by rate (descending), then name."""
    g = clean.filter(F.col("operateur").isNotNull()).groupBy(F.col("operateur").alias("nom_operateur")).agg(
        _count_ids().alias("total_transactions"),
        _count_if(_is(S.SUCCESS)).alias("nb_succes"),
        _count_if(_is(S.FAILURE)).alias("nb_echecs"),
        _count_if(_is(S.PENDING)).alias("nb_en_attente"),
    )
    return g.withColumn("taux_echec_pct", pct(F.col("nb_echecs"), F.col("total_transactions"))).orderBy(
        F.desc_nulls_first("taux_echec_pct"), F.asc("nom_operateur"))


def _zone_totals(clean: DataFrame) -> DataFrame:
    return (
        _success(clean).filter(F.col("zone_expediteur").isNotNull())
        .groupBy(F.col("zone_expediteur").alias("nom_zone"))
        .agg(_count_ids().alias("nb_transactions"), _volume().alias("volume_fcfa"), F.count(F.lit(1)).alias("_n"))
    )


def _regions(zone_ref: DataFrame) -> DataFrame:
    return zone_ref.select("nom_zone", "region")


def top_sender_zones(clean: DataFrame, zone_ref: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sender zones with the largest successful volume, with region,
    share of all zones' volume and rounded mean; ordered by volume, then name."""
    g = _zone_totals(clean).withColumn("_total", _share_of_all("volume_fcfa"))
    top = g.orderBy(F.desc_nulls_first("volume_fcfa"), F.asc("nom_zone")).limit(k)
    return top.join(_regions(zone_ref), "nom_zone", "left").select(
        "nom_zone", "region", "nb_transactions", "volume_fcfa",
        pct(F.col("volume_fcfa"), F.col("_total")).alias("part_volume_pct"),
        rounded_mean(F.col("volume_fcfa"), F.col("_n")).alias("montant_moyen"),
    ).orderBy(F.desc_nulls_first("volume_fcfa"), F.asc("nom_zone"))


def monthly_operator_volumes(clean: DataFrame) -> DataFrame:
    """Successful count and volume per month number and operator."""
    return (
        _success(clean).filter(F.col("date_heure").isNotNull() & F.col("operateur").isNotNull())
        .groupBy(F.month("date_heure").cast("int").alias("mois"), F.col("operateur").alias("nom_operateur"))
        .agg(_count_ids().alias("nb_transactions"), _volume().alias("volume_fcfa"))
    )


def monthly_operator_ranking(clean: DataFrame) -> DataFrame:
    """Rank of each operator by successful volume within each month number
    (ties share a rank, the next one skips); ordered by month, rank, name."""
    v = monthly_operator_volumes(clean)
    ranked = v.withColumn(
        "rang_mensuel", F.rank().over(Window.partitionBy("mois").orderBy(F.desc("volume_fcfa"))).cast("int"))
    return ranked.orderBy("mois", "rang_mensuel", "nom_operateur").select(
        month_name(F.col("mois")).alias("nom_mois"), "nom_operateur", "volume_fcfa", "nb_transactions",
        "rang_mensuel")


# -- figures quoted as headline results ---------------------------------------

def operator_success_rates(clean: DataFrame) -> DataFrame:
    """Successful share of each operator's transactions; ordered by rate, then name."""
    g = clean.filter(F.col("operateur").isNotNull()).groupBy(F.col("operateur").alias("nom_operateur")).agg(
        _count_ids().alias("total_transactions"), _count_if(_is(S.SUCCESS)).alias("nb_succes"))
    return g.withColumn("taux_succes_pct", pct(F.col("nb_succes"), F.col("total_transactions"))).orderBy(
        F.desc_nulls_last("taux_succes_pct"), F.asc("nom_operateur"))


def headline_kpis(clean: DataFrame, zone_ref: DataFrame) -> DataFrame:
    """One row: successful volume, months covered, leading operator and its
    share, top sender zone and its share, best success rate and its operator.

    One aggregation over the rows gives the sums per operator, per sender zone, per
    month and in total; the figures follow from those few sums.
    """
    keys = clean.select("id_transaction", "operateur", "zone_expediteur", "statut", AMOUNT,
                        F.year("date_heure").alias("_y"), F.month("date_heure").alias("_m"))
    sums = keys.groupingSets([["operateur"], ["zone_expediteur"], ["_y", "_m"], []],
                             "operateur", "zone_expediteur", "_y", "_m").agg(
        F.grouping_id().alias("_set"), F.sum(F.when(_is(S.SUCCESS), F.col(AMOUNT))).alias("_v"),
        _count_ids().alias("_n"), _count_if(_is(S.SUCCESS)).alias("_ok"))
    # Bits of the grouping id, from the left: operator, zone, year, month; 1 where summed over.
    per_operator = (F.col("_set") == 0b0111) & F.col("operateur").isNotNull()
    per_zone = (F.col("_set") == 0b1011) & F.col("zone_expediteur").isNotNull()
    per_month = (F.col("_set") == 0b1100) & F.col("_y").isNotNull()
    rate = pct(F.col("_ok"), F.col("_n"))

    def best(among: Column, value: Column, name: str) -> Column:
        """Largest value and its name; ties go to the smallest name."""
        found = F.struct((-value).alias("minus"), F.col(name).alias("name"), value.alias("value"))
        return F.min(F.when(among & value.isNotNull(), found))

    figures = sums.agg(
        F.max(F.when(F.col("_set") == 0b1111, F.col("_v"))).alias("_all"), F.count_if(per_month).alias("nb_mois"),
        best(per_operator, F.col("_v"), "operateur").alias("_op"),
        F.sum(F.when(per_operator, F.col("_v"))).alias("_ops"),
        best(per_zone, F.col("_v"), "zone_expediteur").alias("_zone"),
        F.sum(F.when(per_zone, F.col("_v"))).alias("_zones"),
        best(per_operator, rate, "operateur").alias("_rate"))
    return figures.select(
        F.coalesce("_all", F.lit(0)).alias("volume_total_fcfa"), "nb_mois",
        F.col("_op.name").alias("operateur_leader"), pct(F.col("_op.value"), F.col("_ops")).alias("part_marche_pct"),
        F.col("_zone.name").alias("zone_leader"), pct(F.col("_zone.value"), F.col("_zones")).alias("part_volume_pct"),
        F.col("_rate.name").alias("operateur_meilleur_succes"), F.col("_rate.value").alias("taux_succes_pct"))


# -- operators, agents, channels ----------------------------------------------

def agent_failure_rates(clean: DataFrame, min_rows: int = 20) -> DataFrame:
    """Failure rate of each agent with at least ``min_rows`` clean rows."""
    g = clean.filter(F.col("id_agent") != S.NO_AGENT).groupBy("id_agent").agg(
        F.count(F.lit(1)).alias("nb_lignes"), _count_if(_is(S.FAILURE)).alias("nb_echecs"))
    return g.filter(F.col("nb_lignes") >= min_rows).withColumn(
        "taux_echec_pct", pct(F.col("nb_echecs"), F.col("nb_lignes")))


# Amount bands (lower bound included): label and lower bound in FCFA.
AMOUNT_BANDS = (("0-999", 0), ("1000-4999", 1000), ("5000-24999", 5000), ("25000-99999", 25000),
                ("100000-499999", 100000), ("500000+", 500000))


def amount_band(amount: Column) -> Column:
    expr = F.lit(AMOUNT_BANDS[0][0])
    for label, low in AMOUNT_BANDS[1:]:
        expr = F.when(amount >= low, F.lit(label)).otherwise(expr)
    return expr


def amount_size_bands(clean: DataFrame) -> DataFrame:
    """Successful rows and volume per operator and amount band, with the band's
    share of the operator's successful rows."""
    g = (
        _success(clean).filter(F.col("operateur").isNotNull())
        .groupBy(F.col("operateur").alias("nom_operateur"), amount_band(F.col(AMOUNT)).alias("tranche"))
        .agg(F.count(F.lit(1)).alias("nb_lignes"), _volume().alias("volume_fcfa"))
    )
    per_op = F.sum("nb_lignes").over(Window.partitionBy("nom_operateur"))
    return g.withColumn("part_lignes_pct", pct(F.col("nb_lignes"), per_op))


def channel_operation_mix(clean: DataFrame) -> DataFrame:
    """Rows, volume and success rate per channel and operation type."""
    g = clean.groupBy("canal", "type_operation").agg(
        F.count(F.lit(1)).alias("nb_lignes"), _volume().alias("volume_fcfa"),
        _count_if(_is(S.SUCCESS)).alias("_ok"))
    return g.select("canal", "type_operation", "nb_lignes", "volume_fcfa",
                    pct(F.col("_ok"), F.col("nb_lignes")).alias("taux_succes_pct"))


def failure_rate_by_hour(clean: DataFrame) -> DataFrame:
    """Failure rate per hour of day and operator."""
    g = clean.filter(F.col("heure").isNotNull() & F.col("operateur").isNotNull()).groupBy(
        "heure", F.col("operateur").alias("nom_operateur")).agg(
        F.count(F.lit(1)).alias("nb_lignes"), _count_if(_is(S.FAILURE)).alias("nb_echecs"))
    return g.withColumn("taux_echec_pct", pct(F.col("nb_echecs"), F.col("nb_lignes")))


def hourly_activity_profile(clean: DataFrame) -> DataFrame:
    """Rows, volume and failures per hour of day, weekdays and weekends apart,
    with each hour's share of its part of the week."""
    g = clean.filter(F.col("date_heure").isNotNull()).groupBy("est_weekend", "heure").agg(
        F.count(F.lit(1)).alias("nb_lignes"), _volume().alias("volume_fcfa"),
        _count_if(_is(S.FAILURE)).alias("nb_echecs"))
    per_part = F.sum("nb_lignes").over(Window.partitionBy("est_weekend"))
    return g.withColumn("part_lignes_pct", pct(F.col("nb_lignes"), per_part))


def weekend_vs_weekday(clean: DataFrame) -> DataFrame:
    """Per operator, weekday against weekend: rows, successful volume, success rate."""
    g = clean.filter(F.col("operateur").isNotNull()).groupBy(
        F.col("operateur").alias("nom_operateur"), "est_weekend").agg(
        F.count(F.lit(1)).alias("nb_lignes"),
        F.coalesce(F.sum(F.when(_is(S.SUCCESS), F.col(AMOUNT))), F.lit(0)).cast("long").alias("volume_succes_fcfa"),
        _count_if(_is(S.SUCCESS)).alias("_ok"))
    return g.select("nom_operateur", "est_weekend", "nb_lignes", "volume_succes_fcfa",
                    pct(F.col("_ok"), F.col("nb_lignes")).alias("taux_succes_pct"))


def fee_rate_summary(clean: DataFrame) -> DataFrame:
    """Per operator: fees collected, overall fee rate, highest row fee rate and
    rows without fee."""
    g = clean.filter(F.col("operateur").isNotNull()).groupBy(F.col("operateur").alias("nom_operateur")).agg(
        F.count(F.lit(1)).alias("nb_lignes"), F.sum("frais_fcfa").alias("frais_total_fcfa"),
        _volume().alias("_vol"), F.max("taux_frais_pct").alias("taux_frais_max_pct"),
        _count_if(F.col("frais_fcfa") == 0).alias("nb_sans_frais"))
    return g.select("nom_operateur", "nb_lignes", "frais_total_fcfa",
                    pct(F.col("frais_total_fcfa"), F.col("_vol")).alias("taux_frais_global_pct"),
                    "taux_frais_max_pct", "nb_sans_frais")


def fee_anomalies(clean: DataFrame) -> DataFrame:
    """Clean rows whose fee is negative or exceeds the amount."""
    reason = (F.when(F.col("frais_fcfa") < 0, F.lit("frais_negatifs"))
              .when(F.col("frais_fcfa") > F.col(AMOUNT), F.lit("frais_superieurs_au_montant")))
    return clean.withColumn("anomalie", reason).filter(F.col("anomalie").isNotNull()).select(
        ID, "operateur", AMOUNT, "frais_fcfa", "montant_net_fcfa", "taux_frais_pct", "statut", "fichier",
        "anomalie")


def inter_city_share_by_operator(clean: DataFrame) -> DataFrame:
    """Per operator, rows crossing zones and their share."""
    g = clean.filter(F.col("operateur").isNotNull()).groupBy(F.col("operateur").alias("nom_operateur")).agg(
        F.count(F.lit(1)).alias("nb_lignes"), _count_if(F.col("inter_ville") == 1).alias("nb_inter_ville"))
    return g.withColumn("part_inter_ville_pct", pct(F.col("nb_inter_ville"), F.col("nb_lignes")))


def top_agents_per_operator(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` agents with the largest successful volume per operator, ties kept."""
    g = (
        _success(clean).filter(F.col("operateur").isNotNull() & (F.col("id_agent") != S.NO_AGENT))
        .groupBy(F.col("operateur").alias("nom_operateur"), "id_agent")
        .agg(_volume().alias("volume_fcfa"), _count_ids().alias("nb_transactions"))
    )
    ranked = g.withColumn("rang", F.rank().over(
        Window.partitionBy("nom_operateur").orderBy(F.desc("volume_fcfa"))).cast("int"))
    return ranked.filter(F.col("rang") <= k)


def operator_month_status_cube(clean: DataFrame) -> DataFrame:
    """Rows and volume for every combination of operator, month number and
    status, with all subtotals; ``cumule_*`` tells a subtotal from a null value."""
    timed = clean.filter(F.col("date_heure").isNotNull()).select(
        F.col("operateur").alias("nom_operateur"), F.month("date_heure").cast("int").alias("mois"), "statut",
        AMOUNT)
    return timed.cube("nom_operateur", "mois", "statut").agg(
        (F.grouping("nom_operateur") == 1).alias("cumule_operateur"),
        (F.grouping("mois") == 1).alias("cumule_mois"),
        (F.grouping("statut") == 1).alias("cumule_statut"),
        F.count(F.lit(1)).alias("nb_lignes"), _volume().alias("volume_fcfa"))


# -- time series ----------------------------------------------------------------

def _successful_timed(clean: DataFrame) -> DataFrame:
    return _success(clean).filter(F.col("date_heure").isNotNull())


def daily_operator_volume(clean: DataFrame) -> DataFrame:
    """Successful count and volume per calendar day and operator."""
    return (
        _successful_timed(clean).filter(F.col("operateur").isNotNull())
        .groupBy(F.to_date("date_heure").alias("jour"), F.col("operateur").alias("nom_operateur"))
        .agg(_count_ids().alias("nb_transactions"), _volume().alias("volume_fcfa"))
    )


def rolling_7day_operator_volume(clean: DataFrame) -> DataFrame:
    """For each operator and active day, successful volume and count over the
    seven calendar days ending that day (a range frame on the day number, so
    missing days add nothing)."""
    d = daily_operator_volume(clean).withColumn("_day", F.unix_date("jour"))
    w = Window.partitionBy("nom_operateur").orderBy("_day").rangeBetween(-6, 0)
    return d.select("jour", "nom_operateur", F.col("volume_fcfa").alias("volume_jour"),
                    F.sum("volume_fcfa").over(w).alias("volume_7j"),
                    F.sum("nb_transactions").over(w).alias("nb_7j"))


def month_over_month_growth(clean: DataFrame) -> DataFrame:
    """Each operator's successful volume per calendar month against the month
    before, as a growth percentage."""
    m = (
        _successful_timed(clean).filter(F.col("operateur").isNotNull())
        .groupBy(F.col("operateur").alias("nom_operateur"), F.year("date_heure").cast("int").alias("annee"),
                 F.month("date_heure").cast("int").alias("mois"))
        .agg(_volume().alias("volume_fcfa"))
        .withColumn("_idx", F.col("annee") * 12 + F.col("mois") - 1)
    )
    w = Window.partitionBy("nom_operateur").orderBy("_idx").rangeBetween(-1, -1)
    prev = F.max("volume_fcfa").over(w)
    return m.withColumn("volume_mois_precedent", prev).select(
        "nom_operateur", "annee", "mois", "volume_fcfa", "volume_mois_precedent",
        pct(F.col("volume_fcfa") - F.col("volume_mois_precedent"), F.col("volume_mois_precedent")).alias(
            "croissance_pct"))


def cumulative_monthly_volume(clean: DataFrame) -> DataFrame:
    """Successful volume per calendar month and its running total."""
    m = _successful_timed(clean).groupBy(
        F.year("date_heure").cast("int").alias("annee"), F.month("date_heure").cast("int").alias("mois")).agg(
        _volume().alias("volume_fcfa"))
    w = Window.orderBy("annee", "mois").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.withColumn("volume_cumule", F.sum("volume_fcfa").over(w)).orderBy("annee", "mois")


# -- zones ------------------------------------------------------------------------

def inter_city_flow_matrix(clean: DataFrame) -> DataFrame:
    """Successful transfers between each sender and recipient zone."""
    return (
        _success(clean).filter(F.col("zone_expediteur").isNotNull())
        .groupBy("zone_expediteur", "zone_beneficiaire")
        .agg(_count_ids().alias("nb_transactions"), _volume().alias("volume_fcfa"))
    )


def operator_zone_share(clean: DataFrame) -> DataFrame:
    """Within each sender zone, each operator's share of successful volume."""
    g = (
        _success(clean).filter(F.col("zone_expediteur").isNotNull() & F.col("operateur").isNotNull())
        .groupBy(F.col("zone_expediteur").alias("nom_zone"), F.col("operateur").alias("nom_operateur"))
        .agg(_volume().alias("volume_fcfa"))
    )
    per_zone = F.sum("volume_fcfa").over(Window.partitionBy("nom_zone"))
    return g.withColumn("part_zone_pct", pct(F.col("volume_fcfa"), per_zone))


def region_volume_rollup(clean: DataFrame, zone_ref: DataFrame) -> DataFrame:
    """Successful volume by sender region and zone, with region subtotals and a
    grand total (``niveau`` = zone, region or total)."""
    z = _zone_totals(clean).join(_regions(zone_ref), "nom_zone", "left")
    r = z.rollup("region", "nom_zone").agg(
        F.grouping_id("region", "nom_zone").alias("_gid"),
        F.sum("nb_transactions").cast("long").alias("nb_transactions"),
        F.sum("volume_fcfa").cast("long").alias("volume_fcfa"))
    niveau = F.when(F.col("_gid") == 0, "zone").when(F.col("_gid") == 1, "region").otherwise("total")
    return r.select(niveau.alias("niveau"), "region", "nom_zone", "nb_transactions", "volume_fcfa")


def zone_monthly_ranking(clean: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` sender zones with the largest successful volume in each
    calendar month, ties kept."""
    g = (
        _successful_timed(clean).filter(F.col("zone_expediteur").isNotNull())
        .groupBy(F.year("date_heure").cast("int").alias("annee"), F.month("date_heure").cast("int").alias("mois"),
                 F.col("zone_expediteur").alias("nom_zone"))
        .agg(_volume().alias("volume_fcfa"))
    )
    ranked = g.withColumn("rang", F.rank().over(
        Window.partitionBy("annee", "mois").orderBy(F.desc("volume_fcfa"))).cast("int"))
    return ranked.filter(F.col("rang") <= k)


def zone_lookup_coverage(clean: DataFrame, zone_ref: DataFrame) -> DataFrame:
    """Zones used in clean rows that the lookup lacks, with how often each is
    sender and recipient."""
    roles = clean.select(F.explode(F.array(
        F.struct(F.col("zone_expediteur").alias("z"), F.lit(1).alias("e"), F.lit(0).alias("b")),
        F.struct(F.col("zone_beneficiaire").alias("z"), F.lit(0).alias("e"), F.lit(1).alias("b")))).alias("r"))
    g = roles.filter(F.col("r.z").isNotNull()).groupBy(F.col("r.z").alias("nom_zone")).agg(
        F.sum("r.e").cast("long").alias("nb_exp"), F.sum("r.b").cast("long").alias("nb_benef"))
    return g.join(zone_ref.select("nom_zone"), "nom_zone", "left_anti")


def unregistered_agents(clean: DataFrame, agent_ref: DataFrame) -> DataFrame:
    """Agent codes in clean rows with no registry entry, with rows and volume."""
    g = clean.filter(F.col("id_agent") != S.NO_AGENT).groupBy("id_agent").agg(
        F.count(F.lit(1)).alias("nb_lignes"), _volume().alias("volume_fcfa"))
    return g.join(agent_ref.select("id_agent").distinct(), "id_agent", "left_anti")


# -- arrival times ------------------------------------------------------------------

def _hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("HOUR", start, end)


def _late(start: Column, end: Column, hours: int = S.LATE_HOURS) -> Column:
    return end > start + F.expr(f"INTERVAL {hours} HOURS")


def late_arrivals(clean: DataFrame, hours: int = S.LATE_HOURS) -> DataFrame:
    """Clean rows received more than ``hours`` after their event time."""
    return clean.filter(F.col("date_heure").isNotNull() & _late(F.col("date_heure"), F.col("recu_le"), hours)).select(
        ID, "operateur", "statut", AMOUNT, "date_heure", "recu_le", "fichier",
        _hours_between(F.col("date_heure"), F.col("recu_le")).cast("long").alias("retard_heures"))
