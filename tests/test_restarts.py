"""State tables across restarts, late files, first loads and long fields. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.operators.star import assign_keys
from momoflow.plans.warehouse import append_load
from momoflow.operators.clean import clean_and_enrich
from momoflow.sources.versions import OwnFolders, add_part, parts, read_parts, write_version
from momoflow.streaming import windows
from momoflow.streaming.files import dedup_transactions, ingest_new_files, running_totals, status_upsert


def land(spark, folder, name, day, status, ids, column="id_transaction"):
    """Land one file of transactions, with its modification time set to its arrival."""
    arrival = dt.datetime(2024, 1, day, 12)
    values = {"id_transaction": "t", "date_heure": "2024-01-01 10:00:00", "operateur": "A", "montant_fcfa": "100", "statut": status, "recu_le": arrival, "fichier": name}
    rows = [tuple({**values, column: i}.get(field.name) for field in S.RAW_SCHEMA.fields) for i in ids]
    path = f"{folder}/fichier={name}"
    spark.createDataFrame(rows, S.RAW_SCHEMA).drop("fichier").coalesce(1).write.parquet(path)
    for file in os.listdir(path):
        os.utime(f"{path}/{file}", (arrival.timestamp(), arrival.timestamp()))


def test_status_table_survives_an_interrupted_write_and_an_old_file(spark, tmp_path):
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    land(spark, landing, "f1", 20, "En attente", ["t1", "t2"])
    assert status_upsert(spark, landing, out).count() == 2
    # What a stop in the middle of the next version's write leaves behind.
    os.makedirs(f"{out}/statuts/part-1-1/_temporary")
    land(spark, landing, "f2", 5, S.SUCCESS, ["t3"])
    land(spark, landing, "f3", 21, S.SUCCESS, ["t1"])
    for _ in range(2):
        found = {row.id_transaction: row.statut_final for row in status_upsert(spark, landing, out).collect()}
        assert found == {"t1": S.SUCCESS, "t2": "En attente", "t3": S.SUCCESS}


def test_running_totals_follow_new_files(spark, tmp_path):
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    for day, ids in ((3, ["t1", "t2"]), (4, ["t3"]), (5, [None])):
        land(spark, landing, f"f{day}", day, S.SUCCESS, ids)
        row = running_totals(spark, landing, out).first()
        assert (row.nb_transactions, row.volume_total_fcfa) == {3: (2, 200), 4: (3, 300), 5: (3, 400)}[day]


def test_small_batches_do_not_rewrite_a_large_table(spark, tmp_path):
    folder, own = f"{tmp_path}/table", OwnFolders(spark)
    total = lambda rows: rows.groupBy("id").agg(F.sum("n").alias("n"))
    large = spark.range(200_000).select("id", F.lit(1).cast("long").alias("n"))
    add_part(large, folder, 0, total, own)
    for batch in range(1, 31):
        own.start(batch)
        for _ in range(1 + (batch == 16)):  # the 16th is repeated
            add_part(spark.createDataFrame([(batch % 5, 1), (-batch, 1)], "id long, n long").coalesce(1), folder, batch, total, own)
    assert parts(spark, folder)[0] == (0, 0), "the large part is as it was"
    assert len(parts(spark, folder)) < 12
    own.start(31)
    assert len([name for name in os.listdir(folder) if name.startswith("part-")]) == len(parts(spark, folder))
    found = {row.id: row.n for row in total(read_parts(spark, folder)).collect()}
    assert len(found) == 200_030 and [found[i] for i in range(6)] == [7, 7, 7, 7, 7, 1]


def test_first_load_creates_the_table(spark, tmp_path):
    raw = [tuple({"id_transaction": "t1", "montant_fcfa": "100", "date_heure": "2024-01-01 10:00:00"}.get(f.name) for f in S.RAW_SCHEMA.fields)]
    clean = clean_and_enrich(spark.createDataFrame(raw, S.RAW_SCHEMA))
    target = f"{tmp_path}/table"
    assert [append_load(spark, clean, target) for _ in range(2)] == [1, 1]
    assert sorted(row.id_chargement for row in spark.read.parquet(target).collect()) == [1, 2]


def test_keys_do_not_follow_the_shuffle_setting(spark):
    names = spark.createDataFrame([(f"z{i}",) for i in range(60)], "name string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    keys = []
    for partitions in ("4", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        keys.append({row.name: row.key for row in assign_keys(names, "name", "key").collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert keys[0] == keys[1] and sorted(keys[0].values()) == list(range(1, 61))


@pytest.mark.parametrize("stopped_at", [1, 4, 9, 10, 12])
def test_finished_windows_are_appended_once_whatever_stops_the_job(spark, tmp_path, monkeypatch, stopped_at):
    landing = f"{tmp_path}/landing"
    for day in range(2, 10):
        times = [f"2024-01-{day - back:02d} {10 + back}:00:00" for back in (0, 1) if day > back]
        land(spark, landing, f"f{day}", day, S.SUCCESS, times, "date_heure")
    whole = windows.operator_hourly_volume(spark, landing, f"{tmp_path}/whole", files_per_trigger=1)
    expected = sorted(map(tuple, whole.collect()))
    assert sum(row[3] for row in expected) == 16

    writes = itertools.count(1)

    def failing(*args):
        if next(writes) == stopped_at:
            raise OSError("the disk is gone")
        write_version(*args)

    out = f"{tmp_path}/out"
    with monkeypatch.context() as patch:
        patch.setattr(windows, "write_version", failing)
        with pytest.raises(StreamingQueryException):
            windows.operator_hourly_volume(spark, landing, out, files_per_trigger=1)
    assert sorted(map(tuple, windows.operator_hourly_volume(spark, landing, out, files_per_trigger=1).collect())) == expected
    finished = spark.read.parquet(f"{out}/termines")
    assert 0 < finished.count() < len(expected)
    assert finished.count() == finished.select("debut_fenetre", "nom_operateur").distinct().count()


def test_a_repeat_passes_after_the_horizon_however_files_are_batched(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    for day in (3, 4, 6, 7, 20):
        land(spark, landing, f"f{day}", day, S.SUCCESS, ["t1", "t1", None])
    for files in (None, 1, 2):
        rows = dedup_transactions(spark, landing, f"{tmp_path}/out{files}", files_per_trigger=files).collect()
        assert sorted(row.recu_le.day for row in rows if row.id_transaction) == [3, 6, 20]
        assert sum(row.id_transaction is None for row in rows) == 5


@pytest.mark.parametrize("job", [dedup_transactions, running_totals, windows.operator_hourly_volume, windows.agent_sessions,
                                 windows.failure_rate_sliding, ingest_new_files, status_upsert])
def test_many_small_files_make_one_batch(spark, tmp_path, job):
    values = {"date_heure": "2024-01-01 10:00:00", "operateur": "A", "montant_fcfa": "100", "statut": S.SUCCESS, "id_agent": "AG1"}
    fields = [F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in S.RAW_SCHEMA.fields if f.name not in ("id_transaction", "fichier", "recu_le")]
    rows = spark.range(0, 120, 1, 1).select(F.col("id").cast("string").alias("id_transaction"), *fields, F.lit(dt.datetime(2024, 1, 2)).cast("timestamp_ntz").alias("recu_le"), F.concat(F.lit("f"), "id").alias("fichier"))
    rows.write.partitionBy("fichier").parquet(f"{tmp_path}/landing")
    job(spark, f"{tmp_path}/landing", f"{tmp_path}/out")
    assert [name for name in os.listdir(f"{tmp_path}/out/_checkpoint/commits") if name.isdigit()] == ["0"]
