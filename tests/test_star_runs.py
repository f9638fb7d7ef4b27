"""The stored star over several runs, and past states, from small made-up rows and the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.operators.clean import clean_and_enrich
from momoflow.operators.text import conformed_rows
from momoflow.plans import analytics as A
from momoflow.plans import jobs, star_runs
from momoflow.plans.replay import replay_history
from momoflow.sources.tables import clean_transactions, raw_transactions, read_table


def raw_rows(spark, *changes):
    """Made-up raw rows that differ from a plain one by the given values."""
    plain = {"id_transaction": "t", "date_heure": "2024-01-05 10:00:00", "operateur": "A", "montant_fcfa": "100",
             "zone_expediteur": "X", "zone_beneficiaire": "Y", "id_agent": "a1", "statut": S.SUCCESS,
             "recu_le": dt.datetime(2024, 1, 6, 6)}
    rows = [tuple((plain | change).get(field.name) for field in S.RAW_SCHEMA.fields) for change in changes]
    return spark.createDataFrame(rows, S.RAW_SCHEMA)


def test_keys_survive_later_runs_and_repeats(spark, tmp_path):
    zones = spark.createDataFrame([("X", "north")], "nom_zone string, region string")
    first = clean_and_enrich(raw_rows(spark, {}, {"operateur": "B"}))
    second = clean_and_enrich(raw_rows(
        spark, {"operateur": "C", "zone_expediteur": "W"}, {"operateur": None, "date_heure": None}, {}))
    star_dir = str(tmp_path)
    star_runs.add_run(spark, first, zones, star_dir, 1)
    before = {(r.dimension, r.valeur): r.cle for r in star_runs.refreshed_members(spark, star_dir, 1).collect()}
    for _ in range(2):
        star_runs.add_run(spark, second, zones, star_dir, 2)
        members = star_runs.refreshed_members(spark, star_dir, 2).collect()
        after = {(r.dimension, r.valeur): r.cle for r in members}
        assert before.items() <= after.items()
        assert {(r.dimension, r.valeur) for r in members if r.nouveau} == {("operateur", "C"), ("zone", "W")}
        assert len({(r.dimension, r.cle) for r in members}) == len(members)
        assert star_runs.stored_table(spark, star_dir, "faits_transactions").count() == 5
    with pytest.raises(ValueError):
        star_runs.add_run(spark, first, zones, star_dir, 1)


def test_star_reports_equal_the_reports_over_clean_rows(spark, sf0001, tmp_path):
    clean = clean_transactions(spark, sf0001)
    zones = read_table(spark, sf0001, "zone_ref")
    star_runs.add_run(spark, clean, zones, str(tmp_path), 1)
    reports = star_runs.star_reports(spark, str(tmp_path)).collect()

    def found(number, *columns):
        return sorted(tuple(row[c] for c in columns) for row in reports if row.requete == number)

    def flat(report, *columns):
        return sorted(tuple(row[c] for c in columns) for row in report.collect())

    assert found(1, "nom_operateur", "nb_transactions", "volume_fcfa", "part_pct", "montant_moyen") == flat(
        A.operator_market_share(clean), "nom_operateur", "nb_transactions", "volume_total_fcfa", "part_marche_pct",
        "montant_moyen")
    for number, report, columns in (
        (2, A.monthly_trends(clean), ["mois", "nom_mois", "nb_transactions", "volume_fcfa", "nb_echecs"]),
        (3, A.operator_failure_rates(clean), ["nom_operateur", "nb_succes", "nb_echecs", "nb_en_attente",
                                              "taux_echec_pct"]),
        (5, A.monthly_operator_ranking(clean), ["nom_mois", "nom_operateur", "volume_fcfa", "rang_mensuel"]),
    ):
        assert found(number, *columns) == flat(report, *columns)
    assert found(4, "nom_zone", "volume_fcfa", "part_pct") == flat(
        A.top_sender_zones(clean, zones), "nom_zone", "volume_fcfa", "part_volume_pct")


def test_conformed_rows(spark):
    raw = raw_rows(
        spark, {"operateur": "Orange"}, {"operateur": "Orange"}, {"operateur": "ORANGE "}, {"statut": "succès"},
        {"statut": "SUCCES"}, {"zone_expediteur": "Thiès", "zone_beneficiaire": "THIES"},
        {"zone_expediteur": "́", "zone_beneficiaire": " ", "id_agent": " "}, {"zone_beneficiaire": "thiès"},
        {"zone_expediteur": "Thiès"}, {"id_agent": "A1"})
    clean = clean_and_enrich(raw)
    once = conformed_rows(clean)
    rows = once.collect()
    assert len(rows) == 10 and once.columns == clean.columns
    assert {r.operateur for r in rows} == {"A", "Orange"} and {r.statut for r in rows} == {S.SUCCESS}
    assert {r.zone_expediteur for r in rows} == {"X", "Thiès", None}
    assert {r.zone_beneficiaire for r in rows} == {"Y", "Thiès", S.UNKNOWN_ZONE}
    assert {r.id_agent for r in rows} == {"a1", S.NO_AGENT}
    assert [r.inter_ville for r in rows if r.zone_expediteur == r.zone_beneficiaire == "Thiès"] == [0]
    assert conformed_rows(once).exceptAll(once).count() == 0


def test_replay_goes_on_after_a_stop(spark, sf0001, tmp_path):
    raw = raw_transactions(spark, sf0001)
    whole = replay_history(spark, raw, f"{tmp_path}/whole").orderBy("jour").collect()
    middle = whole[len(whole) // 2].jour
    replay_history(spark, raw.filter(F.to_date("recu_le") < F.lit(middle)), f"{tmp_path}/parts")
    parts = replay_history(spark, raw, f"{tmp_path}/parts").orderBy("jour").collect()
    clean = clean_and_enrich(raw)
    assert whole[-1].nb_lignes_entrepot == clean.count() == spark.read.parquet(f"{tmp_path}/whole/transactions").count()
    assert parts == whole and spark.read.parquet(f"{tmp_path}/parts/transactions").count() == clean.count()


@pytest.mark.parametrize("name", ["dim_operateur_build", "dim_zone_build", "dim_agent_build"])
def test_dimension_keys_are_unique(spark, sf0001, name):
    table = getattr(jobs, name)(spark, sf0001)
    key = table.columns[0]
    assert table.count() == table.select(key).distinct().count() > 0
