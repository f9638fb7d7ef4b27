"""Past states: which registration was in force, and what a month looked like when it closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.functions.rounding import pct


def registration_periods(agent_ref: DataFrame) -> DataFrame:
    """Registry rows with the period in which each is in force: from its
    ``ouvert_le`` (``valide_du``) to the agent's next later one (``valide_au``)."""
    details = F.struct("nom_point", "zone", "operateur", "etat")
    one_each = agent_ref.filter(F.col("ouvert_le").isNotNull()).groupBy("id_agent", "ouvert_le").agg(
        F.max(details).alias("_r"))
    following = F.lead("ouvert_le").over(Window.partitionBy("id_agent").orderBy("ouvert_le"))
    return one_each.select(
        "id_agent", "_r.nom_point", F.col("_r.zone").alias("zone_agent"),
        F.col("_r.operateur").alias("operateur_agent"), F.col("_r.etat").alias("etat_agent"),
        F.col("ouvert_le").alias("valide_du"), following.alias("valide_au"))


def agent_registration_in_force(clean: DataFrame, agent_ref: DataFrame) -> DataFrame:
    """Every clean row with the agent's registration at the time of the
    transaction; nulls when there was none yet, or the time is unknown.

    The periods of an agent don't overlap, so a row meets at most one.  A row is
    compared with the registrations of its own agent only, which are few; Spark
    splits the partition of an agent that holds many transactions.
    """
    periods = registration_periods(agent_ref).withColumnRenamed("id_agent", "_agent")
    in_force = (
        (F.col("id_agent") == F.col("_agent")) & (F.col("date_heure") >= F.col("valide_du"))
        & (F.col("valide_au").isNull() | (F.col("date_heure") < F.col("valide_au"))))
    return clean.select("id_transaction", "date_heure", "id_agent", "montant_fcfa", "statut").join(
        periods, in_force, "left").drop("_agent")


def month_close_restatement(clean: DataFrame) -> DataFrame:
    """Successful volume per operator and calendar month: as known when the month
    closed (06:00 on the first day of the next month), and as known now.

    A transaction counts once, by its latest version.  Versions are first reduced
    to the latest one received before each monthly close, so an id has at most one
    row per month, however often it was delivered.  Such a row is the transaction's
    state at every close from its own up to the next row's.
    """
    order = ["recu_le", "statut", "montant_fcfa", "date_heure", "operateur"]
    received = F.col("recu_le") - F.expr("INTERVAL '0 06:00:00.000001' DAY TO SECOND")
    rows = clean.filter(
        F.col("id_transaction").isNotNull() & F.col("date_heure").isNotNull() & F.col("operateur").isNotNull())
    states = rows.groupBy("id_transaction", (F.year(received) * 12 + F.month(received)).alias("_close")).agg(
        F.max(F.struct(*order)).alias("_v"))
    next_close = F.lead("_close").over(Window.partitionBy("id_transaction").orderBy("_close"))
    versions = states.withColumn("_next", next_close).filter(F.col("_v.statut") == S.SUCCESS).select(
        F.col("_v.operateur").alias("nom_operateur"), F.year("_v.date_heure").cast("int").alias("annee"),
        F.month("_v.date_heure").cast("int").alias("mois"), F.col("_v.montant_fcfa").alias("_amount"), "_close", "_next")
    month = F.col("annee") * 12 + F.col("mois")
    now = F.col("_next").isNull()
    at_close = (F.col("_close") <= month) & (now | (F.col("_next") > month))
    sums = versions.filter(at_close | now).groupBy("nom_operateur", "annee", "mois").agg(
        F.coalesce(F.sum(F.when(at_close, F.col("_amount"))), F.lit(0)).alias("volume_cloture_fcfa"),
        F.coalesce(F.sum(F.when(now, F.col("_amount"))), F.lit(0)).alias("volume_actuel_fcfa"))
    change = F.col("volume_actuel_fcfa") - F.col("volume_cloture_fcfa")
    return sums.withColumn("ecart_fcfa", change).withColumn("ecart_pct", pct(change, F.col("volume_cloture_fcfa")))


#: Brute-force statements over the clean rows (``clean``) for DuckDB.
AGENT_REGISTRATION_SQL = """
, v AS (SELECT *, LEAD(ouvert_le) OVER (PARTITION BY id_agent ORDER BY ouvert_le) AS fin
        FROM (SELECT DISTINCT * FROM agent_ref))
SELECT c.id_transaction, c.date_heure, c.id_agent, c.montant_fcfa, c.statut, v.nom_point, v.zone AS zone_agent,
  v.operateur AS operateur_agent, v.etat AS etat_agent, v.ouvert_le AS valide_du, v.fin AS valide_au
FROM clean c LEFT JOIN v ON v.id_agent = c.id_agent AND v.ouvert_le <= c.date_heure
  AND (v.fin IS NULL OR v.fin > c.date_heure)
"""

MONTH_CLOSE_SQL = """
, r AS (SELECT id_transaction AS id, recu_le, statut, montant_fcfa AS m, date_heure AS d, operateur AS o,
          date_trunc('month', date_heure) AS mo
        FROM clean WHERE id_transaction IS NOT NULL AND date_heure IS NOT NULL AND operateur IS NOT NULL),
k AS (SELECT DISTINCT id, mo AS closing FROM r),
past AS (SELECT r.*, k.closing, ROW_NUMBER() OVER (PARTITION BY k.id, k.closing
           ORDER BY recu_le DESC, statut DESC NULLS LAST, m DESC, d DESC, o DESC) AS n
         FROM k JOIN r ON r.id = k.id WHERE recu_le <= closing + INTERVAL 1 MONTH + INTERVAL 6 HOUR),
present AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id
              ORDER BY recu_le DESC, statut DESC NULLS LAST, m DESC, d DESC, o DESC) AS n FROM r),
counted AS (
  SELECT o, mo, m AS c, 0 AS a FROM past WHERE n = 1 AND statut = 'Succès' AND mo = closing
  UNION ALL SELECT o, mo, 0, m FROM present WHERE n = 1 AND statut = 'Succès'),
s AS (SELECT o, mo, SUM(c) AS c, SUM(a) AS a FROM counted GROUP BY o, mo)
SELECT o AS nom_operateur, CAST(year(mo) AS INTEGER) AS annee, CAST(month(mo) AS INTEGER) AS mois,
  CAST(c AS BIGINT) AS volume_cloture_fcfa, CAST(a AS BIGINT) AS volume_actuel_fcfa, CAST(a - c AS BIGINT) AS ecart_fcfa,
  CASE WHEN c > 0 THEN sign(a - c) * ((abs(a - c) * 20000 + c) // (2 * c)) / 100.0 END AS ecart_pct
FROM s
"""
