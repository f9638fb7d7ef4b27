"""Structured Streaming jobs over a folder of landed files.

Operators land one file per delivery; each file holds raw-layer rows (all
fields text, plus ``fichier`` and ``recu_le``).  The file source reads files in
modification-time order.  Progress lives in a checkpoint folder: a restarted job
resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.functions.rounding import float_pct_1, truncated_mean
from momoflow.operators.clean import REASON, clean_and_enrich, quarantine, with_reason
from momoflow.plans.statuses import read_statuses, upsert_statuses
from momoflow.sources.versions import OwnFolders, newest_version, write_version


#: Files are ingested however much older they are than the newest one.
ANY_AGE = "36500d"
#: A batch takes files of so many bytes in all.  Each batch has fixed costs and carries its state
#: on, so their number must follow the amount of data, not the number of files.
BATCH_BYTES = 256 << 20


def landed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw rows from the landed files, with the raw schema declared
    up front (files are Parquet, partitioned by ``fichier``).  A batch takes
    ``BATCH_BYTES`` or, where given, ``files_per_trigger`` files."""
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return (spark.readStream.schema(S.RAW_SCHEMA).option(*limit)
            .option("maxFileAge", ANY_AGE)
            .option("basePath", landing_dir).parquet(landing_dir).select(*S.RAW_COLUMNS))


def run_available(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# -- incremental ingest ------------------------------------------------------------

def ingest_new_files(spark: SparkSession, landing_dir: str, out_dir: str, files_per_trigger: int | None = None) -> str:
    """Clean the files not processed before and append them to
    ``out_dir/clean`` (rows with an invalid event time to
    ``out_dir/quarantine``).  Each micro-batch writes its own sub-folder,
    replaced if the batch is replayed after a failure, so a file's rows land
    exactly once.  Returns the clean output folder."""
    clean_dir, q_dir = f"{out_dir}/clean", f"{out_dir}/quarantine"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        clean_and_enrich(batch).write.mode("overwrite").parquet(f"{clean_dir}/lot={batch_id}")
        quarantine(batch).write.mode("overwrite").parquet(f"{q_dir}/lot={batch_id}")

    run_available(landed_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(write_batch),
         f"{out_dir}/_checkpoint")
    return clean_dir


def read_ingested(spark: SparkSession, clean_dir: str) -> DataFrame:
    return spark.read.parquet(clean_dir).drop("lot")


# -- dedup, totals, per-file reports, status table ---------------------------------------

_DEDUP_COLUMNS = ("id_transaction", "date_heure", "operateur", "montant_fcfa", "frais_fcfa", "zone_expediteur",
                  "zone_beneficiaire", "id_agent", "statut", "fichier", "recu_le")


def dedup_transactions(spark: SparkSession, landing_dir: str, out_dir: str, horizon_hours: int = 48,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Pass clean rows on, dropping a row whose id already passed in a file
    that arrived at most ``horizon_hours`` earlier; rows with a null id all
    pass.  How files are put into batches changes nothing.

    Seen ids live in a table kept next to the output, pruned after each batch
    to ids that passed within the horizon of the latest arrival, so its size
    is bounded by the traffic of ``horizon_hours``.  Each batch writes a version
    of its own from the one before, so a batch replayed after a restart rewrites
    the same output.
    """
    rows_dir, seen_dir, own = f"{out_dir}/rows", f"{out_dir}/seen", OwnFolders(spark)
    horizon = F.expr(f"INTERVAL {horizon_hours} HOURS")

    def apply(batch: DataFrame, batch_id: int) -> None:
        own.start(batch_id)
        latest = batch.agg(F.max("recu_le")).first()[0]
        if latest is None:
            return
        version = newest_version(spark, seen_dir, before=batch_id)
        seen = spark.read.parquet(version) if version else None
        clean = clean_and_enrich(batch).select(*_DEDUP_COLUMNS)
        nulls = clean.filter(F.col("id_transaction").isNull())
        first = (clean.filter(F.col("id_transaction").isNotNull()).groupBy("id_transaction", "recu_le")
                 .agg(F.min(F.struct(*_DEDUP_COLUMNS)).alias("_r")).select("_r.*"))
        arrivals = first.groupBy("id_transaction").agg(F.sort_array(F.collect_list("recu_le")).alias("_times"))
        last = F.lit(None).cast("timestamp_ntz")
        if seen is not None:
            arrivals = arrivals.join(seen.select("id_transaction", F.col("recu_le").alias("_seen")), "id_transaction", "left")
            last = F.col("_seen")
        # Starting from the last arrival that passed, if any, each one beyond its horizon passes.
        passing = F.aggregate("_times", F.array(last), lambda passed, time: F.when(
            F.coalesce(time <= F.element_at(passed, -1) + horizon, F.lit(False)), passed).otherwise(F.concat(passed, F.array(time))))
        times = arrivals.select("id_transaction", F.explode(F.slice(passing, 2, F.size("_times"))).alias("recu_le"))
        first = first.join(times, ["id_transaction", "recu_le"], "left_semi").select(*_DEDUP_COLUMNS)
        passed = first.unionByName(nulls)
        passed.write.mode("overwrite").parquet(f"{rows_dir}/lot={batch_id}")
        written = spark.read.parquet(f"{rows_dir}/lot={batch_id}").filter(F.col("id_transaction").isNotNull())
        fresh = written.select("id_transaction", "recu_le")
        table = fresh if seen is None else seen.select("id_transaction", "recu_le").unionByName(fresh)
        table = (table.filter(F.col("recu_le") >= F.lit(latest) - horizon).groupBy("id_transaction")
                 .agg(F.max("recu_le").alias("recu_le")))
        write_version(table, seen_dir, batch_id, own)

    run_available(landed_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(apply),
         f"{out_dir}/_checkpoint")
    return spark.read.parquet(rows_dir).select(*_DEDUP_COLUMNS)


def running_totals(spark: SparkSession, landing_dir: str, out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Successful count, volume and latest arrival per operator, rewritten
    after each batch of files; the running totals live in the streaming state,
    so a restart continues from them without recounting."""
    clean = clean_and_enrich(landed_stream(spark, landing_dir, files_per_trigger))
    ok = clean.filter((F.col("statut") == S.SUCCESS) & F.col("operateur").isNotNull())
    totals = ok.groupBy(F.col("operateur").alias("nom_operateur")).agg(
        F.count("id_transaction").alias("nb_transactions"), F.sum("montant_fcfa").alias("volume_total_fcfa"),
        F.max("recu_le").alias("derniere_arrivee"))
    table, own = f"{out_dir}/totals", OwnFolders(spark)

    def rewrite(batch: DataFrame, batch_id: int) -> None:
        own.start(batch_id)
        write_version(batch, table, batch_id, own)

    run_available(totals.writeStream.outputMode("complete").foreachBatch(rewrite), f"{out_dir}/_checkpoint")
    return spark.read.parquet(newest_version(spark, table))


def file_reports(spark: SparkSession, landing_dir: str, out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """One run report per landed file, appended as the file arrives; a replayed
    batch replaces its own reports, so each file is reported once."""
    table = f"{out_dir}/reports"

    def report(batch: DataFrame, batch_id: int) -> None:
        df = with_reason(batch)
        kept = F.col(REASON).isNull()
        ok = kept & F.coalesce(F.col("statut") == S.SUCCESS, F.lit(False))
        per_file = df.groupBy("fichier").agg(
            F.min("recu_le").alias("recu_le"), F.count(F.lit(1)).alias("nb_lignes_brutes"),
            F.count_if(kept).alias("nb_lignes_propres"), F.count_if(ok).alias("_ok"),
            F.coalesce(F.sum(F.when(ok, F.col("__montant"))), F.lit(0)).cast("long").alias("volume_total_fcfa"))
        per_file.select(
            "fichier", "recu_le", "nb_lignes_brutes", "nb_lignes_propres",
            (F.col("nb_lignes_brutes") - F.col("nb_lignes_propres")).alias("nb_anomalies"), "volume_total_fcfa",
            float_pct_1(F.col("_ok"), F.col("nb_lignes_propres")).alias("taux_succes_pct"),
            truncated_mean(F.col("volume_total_fcfa"), F.col("_ok")).alias("montant_moyen_fcfa"),
        ).write.mode("overwrite").parquet(f"{table}/lot={batch_id}")

    run_available(landed_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(report),
         f"{out_dir}/_checkpoint")
    return spark.read.parquet(table).drop("lot")


def status_upsert(spark: SparkSession, landing_dir: str, out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Keep a current-status table (one row per transaction id) up to date.

    Each batch adds a part with its own ids only, so what it writes follows its rows,
    not the table; a stop loses nothing and a replayed batch changes nothing."""
    table, own = f"{out_dir}/statuts", OwnFolders(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        own.start(batch_id)
        upsert_statuses(clean_and_enrich(batch), table, batch_id, own)

    run_available(landed_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(merge),
                  f"{out_dir}/_checkpoint")
    return read_statuses(spark, table)
