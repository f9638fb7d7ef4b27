"""Expected results in DuckDB SQL, written independently of the Spark code, for
the queries whose result is fully determined.  Tests run them over the same
tables (registered as views under their names) and compare.

Every statement starts from ``clean``, the clean rows of ``txn_raw`` as
``CLEAN_ROWS_SQL`` states them, or from ``quarantined`` for dropped rows.
Exact ratios use integer arithmetic on HUGEINT: ``round(100 * a / b, 2)``
half away from zero is ``sign * ((20000 * |a| + |b|) // (2 * |b|)) / 100``.
"""

from __future__ import annotations

from momoflow.operators.history import AGENT_REGISTRATION_SQL, MONTH_CLOSE_SQL
from momoflow import schema as S
from momoflow.operators.clean import CLEAN_ROWS_SQL, QUARANTINE_ROWS_SQL


def _pct(a: str, b: str) -> str:
    return (f"CASE WHEN ({b}) = 0 OR ({b}) IS NULL OR ({a}) IS NULL THEN NULL ELSE "
            f"CAST(sign({a}) * sign({b}) * ((20000 * abs(CAST({a} AS HUGEINT)) + abs(CAST({b} AS HUGEINT)))"
            f" // (2 * abs(CAST({b} AS HUGEINT)))) AS DOUBLE) / 100 END")


def _mean(t: str, n: str) -> str:
    return f"CAST((2 * CAST({t} AS HUGEINT) + {n}) // (2 * {n}) AS BIGINT)"


_MONTHS = "[" + ", ".join(f"'{m}'" for m in S.MONTH_NAMES_FR) + "]"
_OK = "statut = 'Succès'"
_KO = "statut = 'Échec'"
_WAIT = "statut = 'En attente'"


def _month_name(m: str) -> str:
    return f"{_MONTHS}[{m}]"


def _hours(a: str, b: str) -> str:
    return f"CAST((epoch_us({b}) - epoch_us({a})) // 3600000000 AS BIGINT)"


QUERIES_SQL: dict[str, str] = {}

QUERIES_SQL["operator_market_share"] = f"""
, g AS (SELECT operateur AS nom_operateur, COUNT(id_transaction) AS nb, SUM(montant_fcfa) AS v, COUNT(*) AS c
        FROM clean WHERE {_OK} AND operateur IS NOT NULL GROUP BY 1)
SELECT nom_operateur, CAST(nb AS BIGINT) AS nb_transactions, CAST(v AS BIGINT) AS volume_total_fcfa,
  {_pct('v', 'SUM(v) OVER ()')} AS part_marche_pct, {_mean('v', 'c')} AS montant_moyen
FROM g ORDER BY volume_total_fcfa DESC, nom_operateur
"""

_MONTHLY = """
, g AS (SELECT {keys}, COUNT(id_transaction) AS nb, SUM(montant_fcfa) AS v, COUNT(*) AS c,
               COUNT(*) FILTER (WHERE {ko}) AS e
        FROM (SELECT *, CAST(year(date_heure) AS INTEGER) AS annee, CAST(month(date_heure) AS INTEGER) AS mois
              FROM clean WHERE date_heure IS NOT NULL) t GROUP BY {keys})
SELECT {keys}, {name} AS nom_mois, CAST(nb AS BIGINT) AS nb_transactions, CAST(v AS BIGINT) AS volume_fcfa,
  {mean} AS montant_moyen, CAST(e AS BIGINT) AS nb_echecs FROM g ORDER BY {keys}
"""
QUERIES_SQL["monthly_trends"] = _MONTHLY.format(keys="mois", ko=_KO, name=_month_name("mois"),
                                                mean=_mean("v", "c"))
QUERIES_SQL["monthly_trends_by_year"] = _MONTHLY.format(keys="annee, mois", ko=_KO, name=_month_name("mois"),
                                                        mean=_mean("v", "c"))

QUERIES_SQL["operator_failure_rates"] = f"""
, g AS (SELECT operateur AS nom_operateur, COUNT(id_transaction) AS t,
          COUNT(*) FILTER (WHERE {_OK}) AS s, COUNT(*) FILTER (WHERE {_KO}) AS e,
          COUNT(*) FILTER (WHERE {_WAIT}) AS w
        FROM clean WHERE operateur IS NOT NULL GROUP BY 1)
SELECT nom_operateur, CAST(t AS BIGINT) AS total_transactions, CAST(s AS BIGINT) AS nb_succes,
  CAST(e AS BIGINT) AS nb_echecs, CAST(w AS BIGINT) AS nb_en_attente, {_pct('e', 't')} AS taux_echec_pct
FROM g ORDER BY taux_echec_pct DESC NULLS FIRST, nom_operateur
"""

QUERIES_SQL["top_sender_zones"] = f"""
, g AS (SELECT zone_expediteur AS nom_zone, COUNT(id_transaction) AS nb, SUM(montant_fcfa) AS v, COUNT(*) AS c
        FROM clean WHERE {_OK} AND zone_expediteur IS NOT NULL GROUP BY 1),
s AS (SELECT *, SUM(v) OVER () AS tot FROM g)
SELECT s.nom_zone, z.region, CAST(nb AS BIGINT) AS nb_transactions, CAST(v AS BIGINT) AS volume_fcfa,
  {_pct('v', 'tot')} AS part_volume_pct, {_mean('v', 'c')} AS montant_moyen
FROM s LEFT JOIN zone_ref z ON z.nom_zone = s.nom_zone
ORDER BY volume_fcfa DESC, s.nom_zone LIMIT 10
"""

QUERIES_SQL["monthly_operator_ranking"] = f"""
, g AS (SELECT CAST(month(date_heure) AS INTEGER) AS mois, operateur AS nom_operateur,
          COUNT(id_transaction) AS nb, SUM(montant_fcfa) AS v
        FROM clean WHERE {_OK} AND date_heure IS NOT NULL AND operateur IS NOT NULL GROUP BY 1, 2)
SELECT {_month_name('mois')} AS nom_mois, nom_operateur, CAST(v AS BIGINT) AS volume_fcfa,
  CAST(nb AS BIGINT) AS nb_transactions,
  CAST(RANK() OVER (PARTITION BY mois ORDER BY v DESC) AS INTEGER) AS rang_mensuel
FROM g ORDER BY mois, rang_mensuel, nom_operateur
"""

_SUCCESS_RATES = f"""
SELECT operateur AS nom_operateur, CAST(COUNT(id_transaction) AS BIGINT) AS total_transactions,
  CAST(COUNT(*) FILTER (WHERE {_OK}) AS BIGINT) AS nb_succes,
  {_pct('COUNT(*) FILTER (WHERE ' + _OK + ')', 'COUNT(id_transaction)')} AS taux_succes_pct
FROM clean WHERE operateur IS NOT NULL GROUP BY 1
"""
QUERIES_SQL["operator_success_rates"] = _SUCCESS_RATES + " ORDER BY taux_succes_pct DESC NULLS LAST, nom_operateur"

QUERIES_SQL["headline_kpis"] = f"""
, ms AS ({QUERIES_SQL['operator_market_share'].replace(chr(10) + ', g AS', 'WITH g AS', 1)}),
zs AS ({QUERIES_SQL['top_sender_zones'].replace(chr(10) + ', g AS', 'WITH g AS', 1)}),
sr AS ({_SUCCESS_RATES})
SELECT
  CAST(COALESCE((SELECT SUM(montant_fcfa) FROM clean WHERE {_OK}), 0) AS BIGINT) AS volume_total_fcfa,
  CAST((SELECT COUNT(DISTINCT (year(date_heure), month(date_heure))) FROM clean WHERE date_heure IS NOT NULL)
       AS BIGINT) AS nb_mois,
  (SELECT nom_operateur FROM ms ORDER BY volume_total_fcfa DESC, nom_operateur LIMIT 1) AS operateur_leader,
  (SELECT part_marche_pct FROM ms ORDER BY volume_total_fcfa DESC, nom_operateur LIMIT 1) AS part_marche_pct,
  (SELECT nom_zone FROM zs ORDER BY volume_fcfa DESC, nom_zone LIMIT 1) AS zone_leader,
  (SELECT part_volume_pct FROM zs ORDER BY volume_fcfa DESC, nom_zone LIMIT 1) AS part_volume_pct,
  (SELECT nom_operateur FROM sr WHERE taux_succes_pct IS NOT NULL
   ORDER BY taux_succes_pct DESC, nom_operateur LIMIT 1) AS operateur_meilleur_succes,
  (SELECT taux_succes_pct FROM sr WHERE taux_succes_pct IS NOT NULL
   ORDER BY taux_succes_pct DESC, nom_operateur LIMIT 1) AS taux_succes_pct
"""

QUERIES_SQL["agent_failure_rates"] = f"""
SELECT id_agent, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(COUNT(*) FILTER (WHERE {_KO}) AS BIGINT) AS nb_echecs,
  {_pct('COUNT(*) FILTER (WHERE ' + _KO + ')', 'COUNT(*)')} AS taux_echec_pct
FROM clean WHERE id_agent <> 'SANS_AGENT' GROUP BY id_agent HAVING COUNT(*) >= 20
"""

QUERIES_SQL["amount_size_bands"] = f"""
, b AS (SELECT operateur AS nom_operateur, montant_fcfa,
          CASE WHEN montant_fcfa >= 500000 THEN '500000+' WHEN montant_fcfa >= 100000 THEN '100000-499999'
               WHEN montant_fcfa >= 25000 THEN '25000-99999' WHEN montant_fcfa >= 5000 THEN '5000-24999'
               WHEN montant_fcfa >= 1000 THEN '1000-4999' ELSE '0-999' END AS tranche
        FROM clean WHERE {_OK} AND operateur IS NOT NULL),
g AS (SELECT nom_operateur, tranche, COUNT(*) AS n, SUM(montant_fcfa) AS v FROM b GROUP BY 1, 2)
SELECT nom_operateur, tranche, CAST(n AS BIGINT) AS nb_lignes, CAST(v AS BIGINT) AS volume_fcfa,
  {_pct('n', 'SUM(n) OVER (PARTITION BY nom_operateur)')} AS part_lignes_pct FROM g
"""

QUERIES_SQL["channel_operation_mix"] = f"""
SELECT canal, type_operation, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(SUM(montant_fcfa) AS BIGINT) AS volume_fcfa,
  {_pct('COUNT(*) FILTER (WHERE ' + _OK + ')', 'COUNT(*)')} AS taux_succes_pct
FROM clean GROUP BY canal, type_operation
"""

QUERIES_SQL["failure_rate_by_hour"] = f"""
SELECT heure, operateur AS nom_operateur, CAST(COUNT(*) AS BIGINT) AS nb_lignes,
  CAST(COUNT(*) FILTER (WHERE {_KO}) AS BIGINT) AS nb_echecs,
  {_pct('COUNT(*) FILTER (WHERE ' + _KO + ')', 'COUNT(*)')} AS taux_echec_pct
FROM clean WHERE heure IS NOT NULL AND operateur IS NOT NULL GROUP BY 1, 2
"""

QUERIES_SQL["hourly_activity_profile"] = f"""
, g AS (SELECT est_weekend, heure, COUNT(*) AS n, SUM(montant_fcfa) AS v, COUNT(*) FILTER (WHERE {_KO}) AS e
        FROM clean WHERE date_heure IS NOT NULL GROUP BY 1, 2)
SELECT est_weekend, heure, CAST(n AS BIGINT) AS nb_lignes, CAST(v AS BIGINT) AS volume_fcfa,
  CAST(e AS BIGINT) AS nb_echecs, {_pct('n', 'SUM(n) OVER (PARTITION BY est_weekend)')} AS part_lignes_pct FROM g
"""

QUERIES_SQL["weekend_vs_weekday"] = f"""
SELECT operateur AS nom_operateur, est_weekend, CAST(COUNT(*) AS BIGINT) AS nb_lignes,
  CAST(COALESCE(SUM(montant_fcfa) FILTER (WHERE {_OK}), 0) AS BIGINT) AS volume_succes_fcfa,
  {_pct('COUNT(*) FILTER (WHERE ' + _OK + ')', 'COUNT(*)')} AS taux_succes_pct
FROM clean WHERE operateur IS NOT NULL GROUP BY 1, 2
"""

QUERIES_SQL["fee_rate_summary"] = f"""
SELECT operateur AS nom_operateur, CAST(COUNT(*) AS BIGINT) AS nb_lignes,
  CAST(SUM(frais_fcfa) AS BIGINT) AS frais_total_fcfa,
  {_pct('SUM(frais_fcfa)', 'SUM(montant_fcfa)')} AS taux_frais_global_pct,
  MAX(taux_frais_pct) AS taux_frais_max_pct, CAST(COUNT(*) FILTER (WHERE frais_fcfa = 0) AS BIGINT) AS nb_sans_frais
FROM clean WHERE operateur IS NOT NULL GROUP BY 1
"""

QUERIES_SQL["fee_anomalies"] = """
SELECT id_transaction, operateur, montant_fcfa, frais_fcfa, montant_net_fcfa, taux_frais_pct, statut, fichier,
  CASE WHEN frais_fcfa < 0 THEN 'frais_negatifs' ELSE 'frais_superieurs_au_montant' END AS anomalie
FROM clean WHERE frais_fcfa < 0 OR frais_fcfa > montant_fcfa
"""

QUERIES_SQL["inter_city_share_by_operator"] = f"""
SELECT operateur AS nom_operateur, CAST(COUNT(*) AS BIGINT) AS nb_lignes,
  CAST(COUNT(*) FILTER (WHERE inter_ville = 1) AS BIGINT) AS nb_inter_ville,
  {_pct('COUNT(*) FILTER (WHERE inter_ville = 1)', 'COUNT(*)')} AS part_inter_ville_pct
FROM clean WHERE operateur IS NOT NULL GROUP BY 1
"""

QUERIES_SQL["top_agents_per_operator"] = f"""
, g AS (SELECT operateur AS nom_operateur, id_agent, SUM(montant_fcfa) AS v, COUNT(id_transaction) AS nb
        FROM clean WHERE {_OK} AND operateur IS NOT NULL AND id_agent <> 'SANS_AGENT' GROUP BY 1, 2),
r AS (SELECT *, RANK() OVER (PARTITION BY nom_operateur ORDER BY v DESC) AS rang FROM g)
SELECT nom_operateur, id_agent, CAST(v AS BIGINT) AS volume_fcfa, CAST(nb AS BIGINT) AS nb_transactions,
  CAST(rang AS INTEGER) AS rang FROM r WHERE rang <= 5
"""

QUERIES_SQL["operator_month_status_cube"] = """
SELECT operateur AS nom_operateur, CAST(month(date_heure) AS INTEGER) AS mois, statut,
  GROUPING(operateur) = 1 AS cumule_operateur, GROUPING(CAST(month(date_heure) AS INTEGER)) = 1 AS cumule_mois,
  GROUPING(statut) = 1 AS cumule_statut, CAST(COUNT(*) AS BIGINT) AS nb_lignes,
  CAST(SUM(montant_fcfa) AS BIGINT) AS volume_fcfa
FROM clean WHERE date_heure IS NOT NULL
GROUP BY CUBE (operateur, CAST(month(date_heure) AS INTEGER), statut)
"""

_DAILY = f"""
SELECT CAST(date_heure AS DATE) AS jour, operateur AS nom_operateur, CAST(COUNT(id_transaction) AS BIGINT)
  AS nb_transactions, CAST(SUM(montant_fcfa) AS BIGINT) AS volume_fcfa
FROM clean WHERE {_OK} AND date_heure IS NOT NULL AND operateur IS NOT NULL GROUP BY 1, 2
"""
QUERIES_SQL["daily_operator_volume"] = _DAILY

QUERIES_SQL["rolling_7day_operator_volume"] = f"""
, d AS ({_DAILY})
SELECT a.jour, a.nom_operateur, a.volume_fcfa AS volume_jour, CAST(SUM(b.volume_fcfa) AS BIGINT) AS volume_7j,
  CAST(SUM(b.nb_transactions) AS BIGINT) AS nb_7j
FROM d a JOIN d b ON a.nom_operateur = b.nom_operateur AND b.jour BETWEEN a.jour - 6 AND a.jour
GROUP BY a.jour, a.nom_operateur, a.volume_fcfa
"""

QUERIES_SQL["month_over_month_growth"] = f"""
, m AS (SELECT operateur AS nom_operateur, CAST(year(date_heure) AS INTEGER) AS annee,
          CAST(month(date_heure) AS INTEGER) AS mois, SUM(montant_fcfa) AS v
        FROM clean WHERE {_OK} AND date_heure IS NOT NULL AND operateur IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.nom_operateur, a.annee, a.mois, CAST(a.v AS BIGINT) AS volume_fcfa,
  CAST(p.v AS BIGINT) AS volume_mois_precedent, {_pct('(a.v - p.v)', 'p.v')} AS croissance_pct
FROM m a LEFT JOIN m p ON p.nom_operateur = a.nom_operateur AND p.annee * 12 + p.mois = a.annee * 12 + a.mois - 1
"""

QUERIES_SQL["cumulative_monthly_volume"] = f"""
, m AS (SELECT CAST(year(date_heure) AS INTEGER) AS annee, CAST(month(date_heure) AS INTEGER) AS mois,
          SUM(montant_fcfa) AS v FROM clean WHERE {_OK} AND date_heure IS NOT NULL GROUP BY 1, 2)
SELECT annee, mois, CAST(v AS BIGINT) AS volume_fcfa,
  CAST(SUM(v) OVER (ORDER BY annee, mois ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
  AS volume_cumule FROM m ORDER BY annee, mois
"""

QUERIES_SQL["inter_city_flow_matrix"] = f"""
SELECT zone_expediteur, zone_beneficiaire, CAST(COUNT(id_transaction) AS BIGINT) AS nb_transactions,
  CAST(SUM(montant_fcfa) AS BIGINT) AS volume_fcfa
FROM clean WHERE {_OK} AND zone_expediteur IS NOT NULL GROUP BY 1, 2
"""

QUERIES_SQL["operator_zone_share"] = f"""
, g AS (SELECT zone_expediteur AS nom_zone, operateur AS nom_operateur, SUM(montant_fcfa) AS v
        FROM clean WHERE {_OK} AND zone_expediteur IS NOT NULL AND operateur IS NOT NULL GROUP BY 1, 2)
SELECT nom_zone, nom_operateur, CAST(v AS BIGINT) AS volume_fcfa,
  {_pct('v', 'SUM(v) OVER (PARTITION BY nom_zone)')} AS part_zone_pct FROM g
"""

QUERIES_SQL["region_volume_rollup"] = f"""
, r AS (SELECT c.zone_expediteur AS nom_zone, z.region, c.id_transaction, c.montant_fcfa
        FROM clean c LEFT JOIN zone_ref z ON z.nom_zone = c.zone_expediteur
        WHERE c.{_OK} AND c.zone_expediteur IS NOT NULL)
SELECT 'zone' AS niveau, region, nom_zone, CAST(COUNT(id_transaction) AS BIGINT) AS nb_transactions,
  CAST(SUM(montant_fcfa) AS BIGINT) AS volume_fcfa FROM r GROUP BY region, nom_zone
UNION ALL
SELECT 'region', region, NULL, CAST(COUNT(id_transaction) AS BIGINT), CAST(SUM(montant_fcfa) AS BIGINT)
FROM r GROUP BY region
UNION ALL
SELECT 'total', NULL, NULL, CAST(COUNT(id_transaction) AS BIGINT), CAST(SUM(montant_fcfa) AS BIGINT) FROM r
HAVING COUNT(*) > 0
"""

QUERIES_SQL["zone_monthly_ranking"] = f"""
, g AS (SELECT CAST(year(date_heure) AS INTEGER) AS annee, CAST(month(date_heure) AS INTEGER) AS mois,
          zone_expediteur AS nom_zone, SUM(montant_fcfa) AS v
        FROM clean WHERE {_OK} AND date_heure IS NOT NULL AND zone_expediteur IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, RANK() OVER (PARTITION BY annee, mois ORDER BY v DESC) AS rang FROM g)
SELECT annee, mois, nom_zone, CAST(v AS BIGINT) AS volume_fcfa, CAST(rang AS INTEGER) AS rang FROM r WHERE rang <= 3
"""

QUERIES_SQL["zone_lookup_coverage"] = """
, u AS (SELECT zone_expediteur AS z, 1 AS e, 0 AS b FROM clean
        UNION ALL SELECT zone_beneficiaire, 0, 1 FROM clean)
SELECT z AS nom_zone, CAST(SUM(e) AS BIGINT) AS nb_exp, CAST(SUM(b) AS BIGINT) AS nb_benef
FROM u WHERE z IS NOT NULL AND z NOT IN (SELECT nom_zone FROM zone_ref) GROUP BY z
"""

QUERIES_SQL["unregistered_agents"] = """
SELECT id_agent, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(SUM(montant_fcfa) AS BIGINT) AS volume_fcfa
FROM clean WHERE id_agent <> 'SANS_AGENT' AND id_agent NOT IN (SELECT id_agent FROM agent_ref) GROUP BY 1
"""

QUERIES_SQL["late_arrivals"] = f"""
SELECT id_transaction, operateur, statut, montant_fcfa, date_heure, recu_le, fichier,
  {_hours('date_heure', 'recu_le')} AS retard_heures
FROM clean WHERE date_heure IS NOT NULL AND recu_le > date_heure + INTERVAL 48 HOUR
"""

QUERIES_SQL["file_arrival_summary"] = f"""
, f AS (SELECT fichier, CAST(COUNT(*) AS BIGINT) AS nb_lignes,
          CAST(COUNT(DISTINCT CASE WHEN id_transaction <> '' THEN id_transaction END) AS BIGINT) AS nb_ids,
          MIN(recu_le) AS recu_le FROM txn_raw GROUP BY fichier),
k AS (SELECT fichier, COUNT(*) AS n, MIN(date_heure) AS a, MAX(date_heure) AS b,
        COUNT(*) FILTER (WHERE recu_le > date_heure + INTERVAL 48 HOUR) AS late FROM clean GROUP BY fichier)
SELECT f.fichier, f.nb_lignes, f.nb_ids, CAST(COALESCE(k.n, 0) AS BIGINT) AS nb_propres, k.a AS premier_evenement,
  k.b AS dernier_evenement, f.recu_le, CAST(COALESCE(k.late, 0) AS BIGINT) AS nb_tardives
FROM f LEFT JOIN k ON k.fichier = f.fichier
"""

QUERIES_SQL["late_row_monitor"] = f"""
, f AS (SELECT fichier, MIN(recu_le) AS recu_le FROM txn_raw GROUP BY fichier),
t AS (SELECT fichier, recu_le, date_heure FROM clean WHERE date_heure IS NOT NULL),
m AS (SELECT f.fichier, f.recu_le, (SELECT MAX(t.date_heure) FROM t WHERE t.recu_le < f.recu_le) AS mark FROM f)
SELECT m.fichier, m.recu_le,
  CAST((SELECT COUNT(*) FROM t WHERE t.fichier = m.fichier) AS BIGINT) AS nb_propres,
  CAST((SELECT COUNT(*) FROM t WHERE t.fichier = m.fichier AND m.mark > t.date_heure + INTERVAL 48 HOUR)
       AS BIGINT) AS nb_trop_tardives,
  (SELECT MAX({_hours('t.date_heure', 'm.mark')}) FROM t
   WHERE t.fichier = m.fichier AND m.mark > t.date_heure + INTERVAL 48 HOUR) AS retard_max_heures
FROM m
"""

_RAW = ", ".join(S.RAW_COLUMNS)

QUERIES_SQL["exact_duplicate_lines"] = f"""
SELECT {_RAW}, CAST(COUNT(*) AS BIGINT) AS nb_copies FROM txn_raw GROUP BY ALL
"""

_FIELDS14 = ", ".join(c for c in S.FILE_COLUMNS if c != "id_transaction")
QUERIES_SQL["duplicate_transaction_ids"] = f"""
, r AS (SELECT * FROM txn_raw WHERE id_transaction IS NOT NULL AND id_transaction <> '')
SELECT id_transaction, CAST(COUNT(*) AS BIGINT) AS nb_lignes, CAST(COUNT(DISTINCT fichier) AS BIGINT) AS nb_fichiers,
  CAST(COUNT(DISTINCT ({_FIELDS14})) AS BIGINT) AS nb_versions,
  COALESCE(list_sort(list_distinct(list(statut) FILTER (WHERE statut IS NOT NULL))), []) AS statuts
FROM r GROUP BY id_transaction HAVING COUNT(*) >= 2
"""

QUERIES_SQL["latest_status_per_transaction"] = """
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id_transaction ORDER BY recu_le DESC NULLS LAST,
          statut DESC NULLS LAST) AS k FROM clean WHERE id_transaction IS NOT NULL),
a AS (SELECT id_transaction, MIN(recu_le) AS p, MAX(recu_le) AS d, COUNT(*) AS n,
        COUNT(DISTINCT statut) >= 2 AS ch FROM clean WHERE id_transaction IS NOT NULL GROUP BY 1)
SELECT a.id_transaction, r.statut AS statut_final, a.p AS premier_recu_le, a.d AS dernier_recu_le,
  CAST(a.n AS BIGINT) AS nb_lignes, a.ch AS a_change
FROM a JOIN r ON r.id_transaction = a.id_transaction AND r.k = 1
"""

QUERIES_SQL["agent_registry_current"] = """
SELECT id_agent, nom_point, zone, operateur, ouvert_le, etat, CAST(n AS BIGINT) AS nb_enregistrements FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id_agent ORDER BY ouvert_le DESC) AS k,
    COUNT(*) OVER (PARTITION BY id_agent) AS n FROM agent_ref WHERE id_agent IS NOT NULL) WHERE k = 1
"""

_WH = ", ".join(S.WAREHOUSE_COLUMNS)
_WH_REST = ", ".join(f"{c} DESC NULLS LAST" for c in S.WAREHOUSE_COLUMNS
                     if c not in ("id_transaction", "charge_le", "id_chargement"))
QUERIES_SQL["warehouse_current_rows"] = f"""
SELECT {_WH}, CAST(n AS BIGINT) AS nb_copies FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id_transaction ORDER BY charge_le DESC NULLS LAST,
    id_chargement DESC NULLS LAST, {_WH_REST}) AS k, COUNT(*) OVER (PARTITION BY id_transaction) AS n
  FROM txn_loaded WHERE id_transaction IS NOT NULL) WHERE k = 1
"""


def _audit_col(c: str) -> str:
    v = f"strftime({c}, '%Y-%m-%d %H:%M:%S')" if c == "recu_le" else c
    return (f"SELECT '{c}' AS colonne, CAST(COUNT(*) AS BIGINT) AS nb_lignes, "
            f"CAST(COUNT(*) - COUNT({v}) AS BIGINT) AS nb_nulls, "
            f"CAST(COUNT(*) FILTER (WHERE {v} = '') AS BIGINT) AS nb_vides, "
            f"CAST(COUNT(DISTINCT {v}) AS BIGINT) AS nb_distincts, "
            f"MIN({v} COLLATE \"binary\") AS minimum, MAX({v} COLLATE \"binary\") AS maximum FROM txn_raw")


QUERIES_SQL["dataset_audit"] = "\n" + "\nUNION ALL\n".join(_audit_col(c) for c in S.RAW_COLUMNS)

QUERIES_SQL["quality_checks"] = """
, ids AS (SELECT id_transaction, COUNT(*) AS n FROM clean WHERE id_transaction IS NOT NULL GROUP BY 1),
v AS (
  SELECT 'montant_positif' AS regle, COUNT(*) FILTER (WHERE montant_fcfa IS NULL OR montant_fcfa <= 0) AS n FROM clean
  UNION ALL SELECT 'colonnes_remplies', COUNT(*) FILTER (WHERE frais_fcfa IS NULL OR zone_beneficiaire IS NULL
                                                           OR id_agent IS NULL) FROM clean
  UNION ALL SELECT 'id_present', COUNT(*) FILTER (WHERE id_transaction IS NULL) FROM clean
  UNION ALL SELECT 'id_unique', COALESCE((SELECT SUM(n) FROM ids WHERE n > 1), 0)
  UNION ALL SELECT 'statut_connu', COUNT(*) FILTER (WHERE statut IS NULL OR
                                    statut NOT IN ('Succès', 'Échec', 'En attente')) FROM clean
  UNION ALL SELECT 'horodatage_present', COUNT(*) FILTER (WHERE date_heure IS NULL) FROM clean)
SELECT regle, CAST(n AS BIGINT) AS nb_violations, CASE WHEN n = 0 THEN 'OK' ELSE 'ECHEC' END AS verdict FROM v
"""

QUERIES_SQL["clean_and_enrich"] = "SELECT * FROM clean"
QUERIES_SQL["raw_layer_snapshot"] = "SELECT * FROM txn_raw"
QUERIES_SQL["partitioned_clean_layer"] = """
SELECT *, CAST(year(date_heure) AS INTEGER) AS annee, CAST(month(date_heure) AS INTEGER) AS mois_part FROM clean
"""
QUERIES_SQL["dim_date_build"] = f"""
SELECT DISTINCT CAST(year(date_heure) * 10000 + month(date_heure) * 100 + day(date_heure) AS INTEGER) AS id_date,
  CAST(year(date_heure) AS INTEGER) AS annee, CAST(month(date_heure) AS INTEGER) AS mois,
  {_month_name('month(date_heure)')} AS nom_mois
FROM clean WHERE date_heure IS NOT NULL
"""

QUERIES_SQL["heavy_hitter_agents"] = """
, g AS (SELECT id_agent, COUNT(*) AS n FROM clean GROUP BY 1), t AS (SELECT COUNT(*) AS total FROM clean)
SELECT id_agent, CAST(n AS BIGINT) AS nb_lignes_estime, n * 100.0 / total AS part_estimee_pct
FROM g, t WHERE n >= 0.01 * total
"""

QUERIES_SQL["amount_outliers_by_operator"] = """
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY operateur ORDER BY montant_fcfa) AS k,
          COUNT(*) OVER (PARTITION BY operateur) AS n FROM clean WHERE operateur IS NOT NULL),
s AS (SELECT operateur, montant_fcfa AS seuil FROM r WHERE k = CAST(ceil(0.999 * n) AS BIGINT))
SELECT r.id_transaction, r.operateur AS nom_operateur, r.montant_fcfa, s.seuil AS seuil_fcfa, r.statut, r.id_agent,
  r.date_heure, r.fichier
FROM r JOIN s ON s.operateur = r.operateur WHERE r.montant_fcfa > s.seuil
"""

QUERIES_SQL["reload_overlap"] = """
, r AS (SELECT id_transaction, COUNT(*) AS n FROM clean WHERE id_transaction IS NOT NULL GROUP BY 1),
w AS (SELECT id_transaction, COUNT(*) AS n FROM txn_loaded WHERE id_transaction IS NOT NULL GROUP BY 1),
same AS (SELECT DISTINCT c.id_transaction FROM clean c JOIN txn_loaded l ON l.id_transaction = c.id_transaction
  AND l.date_heure IS NOT DISTINCT FROM c.date_heure AND l.operateur IS NOT DISTINCT FROM c.operateur
  AND l.montant_fcfa IS NOT DISTINCT FROM c.montant_fcfa AND l.frais_fcfa IS NOT DISTINCT FROM c.frais_fcfa
  AND l.zone_expediteur IS NOT DISTINCT FROM c.zone_expediteur
  AND l.zone_beneficiaire IS NOT DISTINCT FROM c.zone_beneficiaire
  AND l.id_agent IS NOT DISTINCT FROM c.id_agent AND l.statut IS NOT DISTINCT FROM c.statut)
SELECT r.id_transaction, CAST(r.n AS BIGINT) AS nb_lignes_run, CAST(COALESCE(w.n, 0) AS BIGINT) AS nb_lignes_entrepot,
  CASE WHEN w.n IS NULL THEN 'nouveau' WHEN s.id_transaction IS NOT NULL THEN 'identique' ELSE 'modifie' END AS etat
FROM r LEFT JOIN w ON w.id_transaction = r.id_transaction LEFT JOIN same s ON s.id_transaction = r.id_transaction
"""

QUERIES_SQL["agent_registration_in_force"] = AGENT_REGISTRATION_SQL
QUERIES_SQL["month_close_restatement"] = MONTH_CLOSE_SQL

QUARANTINE_QUERIES = {"rejected_rows_quarantine": "SELECT * FROM quarantined"}


def expected_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement over the input tables."""
    out = {name: f"WITH clean AS ({CLEAN_ROWS_SQL})\n{body}" for name, body in QUERIES_SQL.items()}
    for name, body in QUARANTINE_QUERIES.items():
        out[name] = f"WITH quarantined AS ({QUARANTINE_ROWS_SQL})\n{body}"
    return out
