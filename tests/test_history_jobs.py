"""Hotspots, failure risk, float needs, forecasts and gated loads, against plain calculations."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.operators import failures, forecast, outlets
from momoflow.operators.clean import clean_and_enrich
from momoflow.plans.gated_load import gated_load
from momoflow.plans.warehouse import read_warehouse
from momoflow.sources.tables import raw_transactions, read_table


@pytest.fixture(scope="module")
def history(spark, sf001):
    return read_table(spark, sf001, "txn_history").cache()


def test_hotspots_equal_counting_every_combination(history):
    rows = history.where("statut != 'En attente'").toPandas()
    first = rows["date_heure"].dt.hour // 6 * 6
    rows["tranche"] = [f"{h:02d}-{h + 5:02d}" for h in first]
    rows["failed"] = rows["statut"] == S.FAILURE
    rates = {}
    for n in range(1, 5):
        for names in combinations(failures.ATTRIBUTES, n):
            for values, group in rows.dropna(subset=list(names)).groupby(list(names)):
                rates[tuple(zip(names, values))] = Fraction(int(group["failed"].sum()), len(group)), len(group)
    whole = Fraction(int(rows["failed"].sum()), len(rows))
    expected = set()
    for key, (rate, n) in rates.items():
        wider = [part for size in range(1, len(key)) for part in combinations(key, size)]
        if 100 * n >= len(rows) and rate > 2 * whole and all(rate > rates[part][0] for part in wider):
            expected.add((*[dict(key).get(name) for name in failures.ATTRIBUTES], n, int(rate * n)))
    found = failures.failure_hotspots(history).collect()
    assert expected and {tuple(row)[:6] for row in found} == expected and len(found) == len(expected)
    assert all(abs(row.taux_echec_pct - 100 * row.nb_echecs / row.nb_transactions) <= 0.0051 for row in found)


def test_risk_beats_the_operator_rate_on_later_transactions(history):
    known = history.where("statut != 'En attente'")
    cut = known.selectExpr("percentile(unix_seconds(cast(date_heure as timestamp)), 0.8)").first()[0]
    past = F.unix_seconds(F.col("date_heure").cast("timestamp")) < cut
    scored = failures.failure_risk(failures.train_failure_risk(known.where(past)), known.where(~past)).toPandas()
    base = known.where(past).groupBy("operateur").agg(F.avg((F.col("statut") == S.FAILURE).cast("double")).alias("rate")).toPandas().set_index("operateur")["rate"]
    failed = scored["statut"] == S.FAILURE
    loss = lambda p: -np.log(np.where(failed, p, 1 - p)).mean()
    assert loss(scored["risque_echec"]) < 0.97 * loss(scored["operateur"].map(base))
    pending = failures.pending_failure_risk(history).toPandas()
    assert len(pending) == history.where("statut = 'En attente'").count() and pending["risque_echec"].between(0, 1).all()


def test_risk_is_scored_in_a_session_that_observed_rows(spark):
    """Made-up transactions: transfers fail, deposits don't."""
    spark.range(3).observe(Observation("rows"), F.count(F.lit(1)).alias("n")).collect()
    noon = dt.datetime(2024, 5, 1, 12)
    rows = [(f"{kind}{i}", noon, "A", 100, kind, status) for kind, outcome in (("TRANSFERT", S.FAILURE), ("DEPOT", S.SUCCESS)) for i in range(20) for status in (outcome, S.PENDING)]
    made_up = spark.createDataFrame(rows, "id_transaction string, date_heure timestamp_ntz, operateur string, montant_fcfa long, type_operation string, statut string")
    other = {name: F.lit(None).cast("string") for name in ("canal", "zone_expediteur", "zone_beneficiaire", "id_agent")}
    scored = failures.pending_failure_risk(made_up.withColumns(other)).collect()
    assert len(scored) == 40 and all((row.risque_echec > 0.5) == row.id_transaction.startswith("TRANSFERT") for row in scored)


def test_float_needs_equal_a_day_by_day_account(history):
    rows = history.where("statut = 'Succès' and type_operation in ('DEPOT', 'RETRAIT')").toPandas()
    rows["change"] = np.where(rows["type_operation"] == "DEPOT", rows["montant_fcfa"], -rows["montant_fcfa"])
    expected = set()
    for (agent, year, month), group in rows.groupby(["id_agent", rows["date_heure"].dt.year, rows["date_heure"].dt.month]):
        balance = group.groupby("date_heure")["change"].sum().sort_index().cumsum()
        expected.add((agent, year, month, max(0, -balance.min()), max(0, balance.max()), balance.iloc[-1]))
    found = [tuple(row) for row in outlets.agent_float_needs(history).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_float_needs_net_out_one_instant(spark):
    """Made-up moves: at noon a deposit and a larger withdrawal take effect together."""
    noon = dt.datetime(2024, 5, 1, 12)
    rows = [("a", noon, "DEPOT", 100), ("a", noon, "RETRAIT", 130), ("a", noon + dt.timedelta(hours=3), "DEPOT", 50)]
    moves = spark.createDataFrame([(*row, S.SUCCESS) for row in rows], "id_agent string, date_heure timestamp_ntz, type_operation string, montant_fcfa long, statut string")
    assert tuple(outlets.agent_float_needs(moves).first()) == ("a", 2024, 5, 30, 20, 20)


def test_forecast_beats_repeating_the_last_month(spark, data_root):
    clean = clean_and_enrich(raw_transactions(spark, f"{data_root}/sf0.1"))
    found = {row.nom_operateur: row for row in forecast.monthly_volume_forecast(clean).collect()}
    main = [found[name] for name in ("Awalé", "Kori", "Nyota Cash", "Sika")]
    assert all((row.annee, row.mois) == (2025, 3) for row in main)
    assert sum(row.erreur_pct for row in main) < sum(row.erreur_mois_precedent_pct for row in main)


def test_forecast_of_known_series(spark):
    """Made-up volumes of 10 a day, then a month without any, then a month that has only begun."""
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(400)]
    rows = [("A", S.SUCCESS, day, 10) for day in days if (day.year, day.month) != (2024, 12)] + [("A", S.FAILURE, days[0], 999), ("B", S.SUCCESS, days[-1], 5)]
    clean = spark.createDataFrame(rows, "operateur string, statut string, date_heure timestamp_ntz, montant_fcfa long")
    found = {row.nom_operateur: row for row in forecast.monthly_volume_forecast(clean).collect()}
    assert (found["A"].annee, found["A"].mois) == (2025, 2)
    assert found["A"].volume_prevu_fcfa in {280, 140, 187, 210, 224, 233}


def test_only_sound_files_are_loaded(spark, sf001, tmp_path):
    raw = raw_transactions(spark, sf001)
    found = {row.fichier: row for row in gated_load(spark, raw, f"{tmp_path}/table", f"{tmp_path}/held").collect()}
    clean = clean_and_enrich(raw).toPandas()
    repeated = clean["id_transaction"].notna() & clean.duplicated(["fichier", "id_transaction"], keep=False)
    clean["faulty"] = repeated | clean["id_transaction"].isna() | clean["date_heure"].isna() | ~clean["statut"].isin(S.KNOWN_STATUSES)
    rows, kept = raw.toPandas().groupby("fichier").size(), clean.groupby("fichier")["faulty"].agg(["size", "sum"])
    loaded = 0
    for name, n in rows.items():
        size, faulty = kept.loc[name] if name in kept.index else (0, 0)
        faulty += n - size
        assert tuple(found[name]) == (name, n, size, faulty, 100 * faulty <= 2 * n)
        loaded += size * (100 * faulty <= 2 * n)
    assert len(found) == len(rows) and 0 < loaded < len(clean)
    assert read_warehouse(spark, f"{tmp_path}/table").count() == loaded
    assert spark.read.parquet(f"{tmp_path}/held").count() == sum(row.nb_lignes_brutes for row in found.values() if not row.est_charge)
