"""Loading the clean rows into the warehouse transaction table.

``append_load`` is the daily load as it runs today: every clean row is
appended again on every run, so a rerun repeats rows.  ``merge_load`` is the
idempotent alternative: one current row per transaction id.  The target is a
Parquet table folder, or a JDBC table when the target is a ``jdbc:`` URL.

The first merge puts the table into buckets by transaction id, in sub-folders of the
target; later merges rewrite only the buckets that hold ids of the run.  Readers and
later appends use the buckets from then on, and the target folder itself before.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.session import stored
from momoflow.sources import jdbc
from momoflow.sources.buckets import ROWS_PER_BUCKET, BucketTable, bucket_of, buckets_for

log = logging.getLogger(__name__)

_COMPARED = ("date_heure", "operateur", "montant_fcfa", "frais_fcfa", "zone_expediteur", "zone_beneficiaire",
             "id_agent", "statut")


def _check_target(target: str | None) -> str:
    if target is None or not str(target).strip():
        raise ValueError("warehouse target is not set: give a table folder or a jdbc: URL")
    return target


def _bucket_table(spark: SparkSession, target: str) -> BucketTable:
    return BucketTable(spark, target, "id_transaction", S.WAREHOUSE_SCHEMA)


def read_warehouse(spark: SparkSession, target: str, table: str = "transactions_mobile_money") -> DataFrame:
    if target.startswith("jdbc:"):
        return jdbc.read_table(spark, target, table)
    table = _bucket_table(spark, target)
    return table.read() if table.buckets else spark.read.schema(S.WAREHOUSE_SCHEMA).parquet(target)


def seed_warehouse(existing: DataFrame, path: str) -> str:
    """Write ``existing`` as the warehouse table at ``path``; return ``path``."""
    existing.select(*S.WAREHOUSE_COLUMNS).write.mode("overwrite").parquet(path)
    return path


def _to_target_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.WAREHOUSE_SCHEMA.fields])


def _next_load_id(spark: SparkSession, target: str) -> int:
    """One more than the latest load; 1 when the table folder doesn't exist yet."""
    if not target.startswith("jdbc:"):
        table = _bucket_table(spark, target)
        if table.buckets:
            return table.load + 1
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
        if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return 1
    current = read_warehouse(spark, target).agg(F.max("id_chargement")).first()[0]
    return int(current or 0) + 1


def _stamped(clean: DataFrame, load_id: int, when: Column) -> DataFrame:
    return clean.withColumns({"id_chargement": F.lit(load_id).cast("long"), "charge_le": when})


def append_load(spark: SparkSession, clean: DataFrame, target: str | None, load_time: Column | None = None) -> int:
    """Append every clean row to the warehouse table (columns filled by name,
    one new load id and load time for the run); return the rows loaded.

    Not idempotent, by design: a second run appends the same rows again.
    """
    target = _check_target(target)
    load_id = _next_load_id(spark, target)
    when = load_time if load_time is not None else F.localtimestamp()
    rows = _to_target_columns(_stamped(clean, load_id, when))
    if target.startswith("jdbc:"):
        n = jdbc.append(rows, target, "transactions_mobile_money")
    elif (table := _bucket_table(spark, target)).buckets:
        n = table.write(rows, load_id, table.buckets) - table.rows
    else:
        obs = Observation("load")
        rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(target)
        n = int(obs.get["rows"])
    log.info("load: %d rows appended to the warehouse (load %d)", n, load_id)
    return n


def latest_received(clean: DataFrame) -> DataFrame:
    """The latest row of each non-null transaction id (by arrival, then greatest status)."""
    rest = [c for c in clean.columns if c not in ("recu_le", "statut")]
    return (clean.filter(F.col("id_transaction").isNotNull()).groupBy("id_transaction")
            .agg(F.max_by(F.struct(*clean.columns), F.struct("recu_le", "statut", *rest)).alias("_r")).select("_r.*"))


def merged_rows(latest: DataFrame, existing: DataFrame, load_id: int, load_time: Column) -> DataFrame:
    """One row per transaction id of either side: that of ``latest`` with the new load
    id, else the target's latest row unchanged.  Rows with a null id are left out."""
    order = F.struct("charge_le", "id_chargement", *[c for c in existing.columns if c not in ("charge_le", "id_chargement")])
    kept = (existing.filter(F.col("id_transaction").isNotNull())
            .join(latest.select("id_transaction"), "id_transaction", "left_anti").groupBy("id_transaction")
            .agg(F.max_by(F.struct(*existing.columns), order).alias("_r")).select("_r.*"))
    return _to_target_columns(_stamped(latest, load_id, load_time)).unionByName(_to_target_columns(kept))


def merge_load(spark: SparkSession, clean: DataFrame, target: str | None, load_time: Column | None = None) -> int:
    """Upsert the clean rows into a Parquet warehouse table by transaction id; return its rows.

    Only buckets that hold ids of the run are read and rewritten.  Readers see the result
    when all of it is written, so a run that fails midway leaves the table as it was.
    """
    target = _check_target(target)
    if target.startswith("jdbc:"):
        raise ValueError("a merge needs a Parquet table: a JDBC table can only be appended to")
    load_id = _next_load_id(spark, target)
    when = load_time if load_time is not None else F.localtimestamp()
    latest = stored(latest_received(clean), "merge_source")
    table = _bucket_table(spark, target)
    if not table.buckets or table.rows > 2 * ROWS_PER_BUCKET * table.buckets:
        existing = read_warehouse(spark, target) if load_id > 1 else spark.createDataFrame([], S.WAREHOUSE_SCHEMA)
        buckets = buckets_for(existing.count() + latest.count())
        touched = range(table.buckets)
    else:
        buckets = table.buckets
        touched = [row[0] for row in latest.select(bucket_of(F.col("id_transaction"), buckets)).distinct().collect()]
        existing = table.read(touched)
    n = table.write(merged_rows(latest, existing, load_id, when), load_id, buckets, touched)
    log.info("merge: %d of %d buckets written, %d current rows (load %d)", len(touched) or buckets, buckets, n, load_id)
    return n


def reload_overlap(clean: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per distinct id of the run: its rows in the run and in the warehouse and
    whether it is new, already loaded unchanged, or loaded with other values."""
    sides = [
        rows.filter(F.col("id_transaction").isNotNull()).select(
            "id_transaction", *_COMPARED, F.lit(run).alias("_run"), F.lit(1 - run).alias("_table"))
        for rows, run in ((clean, 1), (loaded, 0))
    ]
    versions = sides[0].unionByName(sides[1]).groupBy("id_transaction", *_COMPARED).agg(
        F.sum("_run").alias("_run"), F.sum("_table").alias("_table"))
    per_id = versions.groupBy("id_transaction").agg(
        F.sum("_run").alias("nb_lignes_run"), F.sum("_table").alias("nb_lignes_entrepot"),
        F.max((F.col("_run") > 0) & (F.col("_table") > 0)).alias("_same"))
    etat = (F.when(F.col("nb_lignes_entrepot") == 0, "nouveau")
            .when(F.col("_same"), "identique").otherwise("modifie"))
    return per_id.filter(F.col("nb_lignes_run") > 0).select(
        "id_transaction", "nb_lignes_run", "nb_lignes_entrepot", etat.alias("etat"))
