"""Loads into the warehouse table: merges by bucket, stops, and later appends. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.operators.clean import clean_and_enrich
from momoflow.plans import warehouse
from momoflow.sources import buckets


def received(spark, ids, status=S.SUCCESS, day=5):
    """Clean rows with the given ids, received on a day of January."""
    values = {"date_heure": "2024-01-01 10:00:00", "operateur": "A", "montant_fcfa": "100", "statut": status, "recu_le": dt.datetime(2024, 1, day)}
    rows = [tuple({**values, "id_transaction": i}.get(field.name) for field in S.RAW_SCHEMA.fields) for i in ids]
    return clean_and_enrich(spark.createDataFrame(rows, S.RAW_SCHEMA))


def contents(spark, target):
    return sorted((row.id_transaction or "", row.statut, row.id_chargement) for row in warehouse.read_warehouse(spark, target).collect())


@pytest.fixture
def target(spark, tmp_path, monkeypatch):
    """A merged table of 200 ids in 20 buckets."""
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 10)
    monkeypatch.setattr(warehouse, "ROWS_PER_BUCKET", 10)
    path = f"{tmp_path}/table"
    ids = [f"t{i:03d}" for i in range(200)]
    warehouse.append_load(spark, received(spark, [*ids[:50], ids[0], None], S.PENDING), path)
    assert warehouse.merge_load(spark, received(spark, ids[20:]), path) == 200
    return path


def test_a_merge_writes_only_the_buckets_it_touches(spark, target):
    before = contents(spark, target)
    assert before == [(f"t{i:03d}", S.PENDING if i < 20 else S.SUCCESS, 1 if i < 20 else 2) for i in range(200)]
    assert warehouse.merge_load(spark, received(spark, ["t007", "t007", None]), target) == 200
    assert len([name for name in os.listdir(f"{target}/seaux/lot-3") if name.startswith("seau=")]) == 1
    assert contents(spark, target) == sorted([*before[:7], *before[8:], ("t007", S.SUCCESS, 3)])


def test_a_stop_at_any_step_leaves_the_table_as_it_was(spark, target, monkeypatch):
    before = contents(spark, target)
    run = received(spark, [f"t{i:03d}" for i in range(0, 400, 7)], S.FAILURE)

    def fail(*args):
        raise OSError("the disk is gone")

    with monkeypatch.context() as patch:
        patch.setattr(buckets, "write_version", fail)
        with pytest.raises(OSError, match="disk"):
            warehouse.merge_load(spark, run, target)
    os.makedirs(f"{target}/liste/lot-3/_temporary")  # what a stop while writing the list leaves behind
    assert contents(spark, target) == before
    assert warehouse.merge_load(spark, run, target) == 200 + len(range(203, 400, 7))
    once = contents(spark, target)
    assert warehouse.merge_load(spark, run, target) == len(once)
    assert [row[:2] for row in contents(spark, target)] == [row[:2] for row in once]


def test_appends_and_growth_after_a_merge(spark, target):
    assert warehouse.append_load(spark, received(spark, ["t001", "new", None]), target) == 3
    assert len(contents(spark, target)) == 203
    many = spark.range(900).select(F.concat(F.lit("u"), "id").alias("id")).toPandas()["id"].tolist()
    assert warehouse.merge_load(spark, received(spark, many), target) == 1101
    assert warehouse.merge_load(spark, received(spark, ["t001"]), target) == 1101
    assert len({row[0] for row in contents(spark, target)}) == 1101


def test_first_merge_creates_the_table(spark, tmp_path):
    path = f"{tmp_path}/new"
    assert warehouse.merge_load(spark, received(spark, ["a", "b", "a"]), path) == 2
    assert [row[0] for row in contents(spark, path)] == ["a", "b"]
    with pytest.raises(ValueError, match="JDBC"):
        warehouse.merge_load(spark, received(spark, ["a"]), "jdbc:postgresql://nowhere/db")
