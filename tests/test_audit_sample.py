"""The audit sample: its size, and that it follows the rows and not their layout."""

from __future__ import annotations

from collections import Counter

from momoflow.operators.approx import stratified_audit_sample
from momoflow.operators.clean import clean_and_enrich
from momoflow.sources.tables import raw_transactions


def test_sample_is_the_same_however_files_are_split(spark, sf001, tmp_path):
    raw_transactions(spark, sf001).coalesce(1).write.option("parquet.block.size", 1 << 18).parquet(f"{tmp_path}/txn_raw.parquet")
    raw = raw_transactions(spark, str(tmp_path))
    sample, default = Counter(map(tuple, stratified_audit_sample(raw, 0.1).collect())), spark.conf.get("spark.sql.files.maxPartitionBytes")
    tasks = raw.rdd.getNumPartitions()
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1 << 16)
    try:
        again = raw_transactions(spark, str(tmp_path))
        assert again.rdd.getNumPartitions() > tasks
        assert Counter(map(tuple, stratified_audit_sample(again, 0.1).collect())) == sample
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    rows = Counter(map(tuple, clean_and_enrich(raw).select(*stratified_audit_sample(raw).columns).collect()))
    assert not sample - rows
    for name in {row[1] for row in rows}:
        n, found = (sum(k for row, k in counted.items() if row[1] == name) for counted in (rows, sample))
        assert abs(found - 0.1 * n) <= 5 * (0.09 * n) ** 0.5 + 1


def test_repeated_rows_are_drawn_one_by_one(spark, sf001, tmp_path):
    sound = raw_transactions(spark, sf001).where("montant_fcfa = '5000'").limit(1)
    sound.crossJoin(spark.range(5000).select()).write.parquet(f"{tmp_path}/txn_raw.parquet")
    assert 350 < stratified_audit_sample(raw_transactions(spark, str(tmp_path)), 0.1).count() < 650
