"""Segments of agents, on made-up agents with known habits."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.operators.segments import agent_activity_clusters
from momoflow.sources.tables import read_table

COLUMNS = "id_agent string, date_heure timestamp_ntz, type_operation string, montant_fcfa long, statut string"
#: Made-up habits: main operation, first hour of the day and usual amount.
HABITS = {"a": ("DEPOT", 7, 10_000), "b": ("RETRAIT", 19, 15_000), "c": ("FACTURE", 12, 4_000)}


@pytest.fixture(scope="module")
def moves():
    draw, rows = random.Random(5), []
    for habit, (operation, hour, amount) in HABITS.items():
        for i in range({"a": 30, "b": 20, "c": 10}[habit]):
            for _ in range(draw.choice([15, 40, 200])):
                kind = operation if draw.random() < 0.7 else draw.choice(["TRANSFERT", "DEPOT", "RETRAIT", None])
                time = dt.datetime(2024, 3, draw.randint(1, 28), hour + draw.randint(0, 3))
                rows.append((f"{habit}{i}", time, kind, int(amount * draw.uniform(0.5, 2)), draw.choice([S.SUCCESS] * 9 + [S.FAILURE])))
    return rows


def test_known_habits_are_found_whatever_the_order_of_rows(spark, moves):
    segments = []
    for seed, partitions in ((1, 3), (2, 11)):
        shuffled = random.Random(seed).sample(moves, len(moves))
        found = agent_activity_clusters(spark.createDataFrame(shuffled, COLUMNS).repartition(partitions)).collect()
        segments.append({row.id_agent: row.segment for row in found})
        typical = {(row.id_agent[0], row.segment, row.operation_type, row.tranche_type) for row in found}
        assert typical == {("a", 1, "DEPOT", "06-11"), ("b", 2, "RETRAIT", "18-23"), ("c", 3, "FACTURE", "12-17")}
    assert segments[0] == segments[1] and len(segments[0]) == 60


def test_every_agent_of_the_history_has_a_segment(spark, sf001):
    history = read_table(spark, sf001, "txn_history")
    found = agent_activity_clusters(history).toPandas().set_index("id_agent")
    plain = history.toPandas().groupby("id_agent")
    assert found["nb_transactions"].to_dict() == plain.size().to_dict()
    done = history.where(F.col("statut") == S.SUCCESS).toPandas().groupby("id_agent")["montant_fcfa"].sum()
    assert found["volume_fcfa"].to_dict() == done.reindex(found.index, fill_value=0).to_dict()
    assert 2 <= found["segment"].nunique() <= 8 and found["segment"].value_counts().sort_index().is_monotonic_decreasing


def test_few_and_no_agents(spark, moves):
    assert agent_activity_clusters(spark.createDataFrame([], COLUMNS)).count() == 0
    alone = [row for row in moves if row[0] == "a0"] + [(None, *moves[0][1:]), (S.NO_AGENT, *moves[0][1:])]
    assert [(row.id_agent, row.segment, row.operation_type) for row in agent_activity_clusters(spark.createDataFrame(alone, COLUMNS)).collect()] == [("a0", 1, None)]
