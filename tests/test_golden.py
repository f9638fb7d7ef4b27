"""Golden rows: a small hand-made raw file with one edge case per row, and the
values the cleaning and the reports must give for it.  The transactions are
made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from momoflow import schema as S
from momoflow.operators.clean import clean_and_enrich, quarantine
from momoflow.operators.quality import quality_checks, run_report
from momoflow.plans import analytics as A

HEADER = ["id_transaction", "date_heure", "operateur", "montant_fcfa", "frais_fcfa", "zone_expediteur",
          "zone_beneficiaire", "id_agent", "statut"]
ROWS = [
    ("T01", "2024-01-05 23:59:59", "Wave", "10000", "100", "Korhogo", "Korhogo", "AG1", "Succès"),
    ("T02", "2024-01-06 00:00:00", "MTN", "800", "1", "Abidjan", "Korhogo", "", "Succès"),
    ("T03", "2024-01-07 12:30:00", "MTN", "9200", "", "Abidjan", "", "AG2", "Succès"),
    ("T04", "2024-01-08 08:00:00", "Orange", "5001", "12.9", "Bouaké", "N/A", "AG3", "Succès"),
    ("T05", "2024-01-09 09:00:00", "Orange", "2000", "2500", "Bouaké", "Bouaké", "AG3", "Échec"),
    ("T06", "2024-02-29 18:00:00", "Moov", "3000", "30", "", "Abidjan", "AG4", "Succès"),
    ("T07", "2024-02-10 10:00:00", "Wave", "4000", "40", "Korhogo", "Abidjan", "AG1", "En attente"),
    ("T08", "", "Orange", "1000", "10", "Bouaké", "Abidjan", "AG3", "Succès"),
    ("T09", "2025-02-03 07:00:00", "Moov", "1503", "15", "Abidjan", "Abidjan", "AG4", "Succès"),
    ("T10", "not a date", "MTN", "-500", "5", "Abidjan", "Abidjan", "AG2", "Succès"),
    ("T11", "2024-03-01 10:00:00", "Wave", "0", "0", "Korhogo", "Korhogo", "AG1", "Succès"),
    ("T12", "2024-03-01 11:00:00", "Moov", "", "0", "Abidjan", "Bouaké", "AG4", "Échec"),
]
ARRIVAL = dt.datetime(2025, 3, 1, 6, 0)


@pytest.fixture(scope="module")
def raw(spark):
    rows = [r + (None, None, None, None, None, "flux_test.csv", ARRIVAL) for r in ROWS]
    return spark.createDataFrame(rows, S.RAW_SCHEMA)


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([("Abidjan", "Sud"), ("Bouaké", "Centre"), ("Korhogo", "Nord")],
                                 "nom_zone string, region string")


def by_id(df):
    return {r["id_transaction"]: r for r in df.collect()}


def test_clean_rows(raw):
    got = by_id(clean_and_enrich(raw))
    assert sorted(got) == [f"T0{i}" for i in range(1, 10)]
    expected = {
        "T01": (100, "Korhogo", "AG1", 23, 1, False, 9900, 1.0, 0),
        "T02": (1, "Korhogo", "SANS_AGENT", 0, 1, True, 799, 0.12, 1),
        "T03": (0, "Inconnu", "AG2", 12, 1, True, 9200, 0.0, 1),
        "T04": (12, "Inconnu", "AG3", 8, 1, False, 4989, 0.24, 1),
        "T05": (2500, "Bouaké", "AG3", 9, 1, False, -500, 125.0, 0),
        "T06": (30, "Abidjan", "AG4", 18, 2, False, 2970, 1.0, 1),
        "T07": (40, "Abidjan", "AG1", 10, 2, True, 3960, 1.0, 1),
        "T08": (10, "Abidjan", "AG3", None, None, False, 990, 1.0, 1),
        "T09": (15, "Abidjan", "AG4", 7, 2, False, 1488, 1.0, 0),
    }
    cols = ["frais_fcfa", "zone_beneficiaire", "id_agent", "heure", "mois", "est_weekend", "montant_net_fcfa",
            "taux_frais_pct", "inter_ville"]
    for tid, values in expected.items():
        assert tuple(got[tid][c] for c in cols) == values, tid


def test_quarantine_reasons_and_raw_values(raw):
    got = by_id(quarantine(raw))
    assert {k: v["motif"] for k, v in got.items()} == {
        "T10": "montant_non_positif", "T11": "montant_non_positif", "T12": "montant_manquant"}
    assert got["T10"]["date_heure"] == "not a date"
    assert got["T12"]["montant_fcfa"] == ""


def test_market_share(raw):
    rows = [tuple(r) for r in A.operator_market_share(clean_and_enrich(raw)).collect()]
    assert rows == [("MTN", 2, 10000, 32.78, 5000), ("Wave", 1, 10000, 32.78, 10000),
                    ("Orange", 2, 6001, 19.67, 3001), ("Moov", 2, 4503, 14.76, 2252)]


def test_monthly_trends_merges_years(raw):
    rows = [tuple(r) for r in A.monthly_trends(clean_and_enrich(raw)).collect()]
    assert rows == [(1, "Janvier", 5, 27001, 5400, 1), (2, "Février", 3, 8503, 2834, 0)]


def test_failure_rates(raw):
    rows = [tuple(r) for r in A.operator_failure_rates(clean_and_enrich(raw)).collect()]
    assert rows == [("Orange", 3, 2, 1, 0, 33.33), ("MTN", 2, 2, 0, 0, 0.0), ("Moov", 2, 2, 0, 0, 0.0),
                    ("Wave", 2, 1, 0, 1, 0.0)]


def test_top_zones_shares_are_of_all_zones(raw, zones):
    clean = clean_and_enrich(raw)
    rows = [tuple(r) for r in A.top_sender_zones(clean, zones).collect()]
    assert rows == [("Abidjan", "Sud", 3, 11503, 41.82, 3834), ("Korhogo", "Nord", 1, 10000, 36.36, 10000),
                    ("Bouaké", "Centre", 2, 6001, 21.82, 3001)]
    top2 = [tuple(r) for r in A.top_sender_zones(clean, zones, k=2).collect()]
    assert top2 == rows[:2]


def test_monthly_ranking_ties_leave_gaps(raw):
    rows = [tuple(r) for r in A.monthly_operator_ranking(clean_and_enrich(raw)).collect()]
    assert rows == [("Janvier", "MTN", 10000, 2, 1), ("Janvier", "Wave", 10000, 1, 1),
                    ("Janvier", "Orange", 5001, 1, 3), ("Février", "Moov", 4503, 2, 1)]


def test_run_report(raw):
    r = run_report(raw, now="2025-03-01 06:00").collect()[0]
    assert tuple(r) == ("2025-03-01 06:00", 12, 9, 3, 30504, 77.8, 4357)


def test_quality_rules(raw):
    got = {r["regle"]: r["nb_violations"] for r in quality_checks(clean_and_enrich(raw)).collect()}
    assert got == {"montant_positif": 0, "colonnes_remplies": 0, "id_present": 0, "id_unique": 0,
                   "statut_connu": 0, "horodatage_present": 1}


def test_bad_time_on_kept_row_goes_to_quarantine(spark):
    row = ("X1", "31/02/2024 10:61", "MTN", "100", "1", "A", "B", "AG", "Succès", None, None, None, None, None,
           "f.csv", ARRIVAL)
    df = spark.createDataFrame([row], S.RAW_SCHEMA)
    assert clean_and_enrich(df).count() == 0
    assert quarantine(df).first()["motif"] == "horodatage_invalide"


def test_missing_required_column_raises(spark):
    df = spark.createDataFrame([("X1", "100")], "id_transaction string, montant_fcfa string")
    with pytest.raises(ValueError):
        clean_and_enrich(df)
