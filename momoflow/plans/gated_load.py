"""Loading only sound files into the warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.operators.clean import clean_and_enrich
from momoflow.plans.warehouse import append_load
from momoflow.session import stored

#: A file is loaded with at most this percentage of faulty rows.
FAULTY_PERCENT = 2


def file_verdicts(raw: DataFrame) -> DataFrame:
    """Per landed file: rows, clean rows, faulty rows, and whether it may be loaded.

    A row is faulty if cleaning drops it, or if it lacks an id, a known status or an event
    time, or shares its id with another clean row of the file.
    """
    # Cleaning reads some texts as missing values, but a file's name stays what it is.
    clean = clean_and_enrich(raw.withColumn("_file", F.struct("fichier")))
    faulty = F.col("date_heure").isNull() | ~F.coalesce(F.col("statut").isin(*S.KNOWN_STATUSES), F.lit(False))
    per_id = clean.groupBy(F.col("_file.fichier").alias("fichier"), "id_transaction").agg(F.count(F.lit(1)).alias("_n"), F.count_if(faulty).alias("_faulty"))
    all_faulty = F.col("id_transaction").isNull() | (F.col("_n") > 1)
    sound = per_id.groupBy("fichier").agg(F.sum("_n").alias("_clean"), F.sum(F.when(all_faulty, F.col("_n")).otherwise(F.col("_faulty"))).alias("_faulty"))
    counts = raw.groupBy("fichier").agg(F.count(F.lit(1)).alias("nb_lignes_brutes")).join(sound, "fichier", "left")
    clean_rows = F.coalesce("_clean", F.lit(0))
    return counts.select(
        "fichier", "nb_lignes_brutes", clean_rows.alias("nb_lignes_propres"),
        (F.col("nb_lignes_brutes") - clean_rows + F.coalesce("_faulty", F.lit(0))).alias("nb_lignes_fautives"),
    ).withColumn("est_charge", 100 * F.col("nb_lignes_fautives") <= FAULTY_PERCENT * F.col("nb_lignes_brutes"))


def gated_load(spark: SparkSession, raw: DataFrame, target: str, held_dir: str) -> DataFrame:
    """Append the clean rows of sound files to the warehouse ``target`` in one load, write the
    rows of the others, as received, to ``held_dir``, and return the verdicts."""
    verdicts = stored(file_verdicts(raw), "file_verdicts")
    append_load(spark, clean_and_enrich(raw.join(verdicts.filter("est_charge"), "fichier", "left_semi")), target)
    raw.join(verdicts.filter("not est_charge"), "fichier", "left_semi").write.mode("overwrite").parquet(held_dir)
    return verdicts
