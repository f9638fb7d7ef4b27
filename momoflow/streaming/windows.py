"""Event-time windows and agent sessions over a stream of landed files.

How late a row may be is measured against its own file: the mark of a file is the
latest event time in the files that arrived strictly before it.  Rows more than
``delay_hours`` older than the mark don't count.  So once the marks have passed a
window's end by that delay, no later file can add to it.

Each batch merges its rows into the open windows of the batch before and appends
those that are finished to the output table, once.  Both tables have a folder for
each batch, replaced when the batch is repeated after a stop.  What is kept beside
the output is bounded by the delay, not by the length of the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.functions.rounding import pct
from momoflow.operators.clean import clean_and_enrich
from momoflow.sources.versions import OwnFolders, newest_version, write_version
from momoflow.streaming.files import landed_stream, run_available

#: Between the 48 hours that must count and the 7 days that must not.
DELAY_HOURS = 72
#: Marks are kept for each arrival of so many days, and as one value for those before.
ARRIVAL_DAYS = 7


def update_arrivals(spark: SparkSession, timed: DataFrame, arrivals_dir: str, batch: int, own: OwnFolders) -> DataFrame:
    """The arrival times (``recu_le``) of this batch and of recent ones, with the latest event
    time of their files.  Those long before this batch are kept as one row."""
    arrivals = timed.groupBy("recu_le").agg(F.max("date_heure").alias("_latest"))
    version = newest_version(spark, arrivals_dir, before=batch)
    if version:
        newest = F.max("recu_le").over(Window.partitionBy())
        recent = F.when(F.col("recu_le") >= newest - F.expr(f"INTERVAL {ARRIVAL_DAYS} DAYS"), F.col("recu_le"))
        older = spark.read.parquet(version).withColumn("_recent", recent).groupBy("_recent").agg(
            F.max("recu_le").alias("recu_le"), F.max("_latest").alias("_latest")).drop("_recent")
        arrivals = arrivals.unionByName(older).groupBy("recu_le").agg(F.max("_latest").alias("_latest"))
    write_version(arrivals, arrivals_dir, batch, own)
    return spark.read.schema(arrivals.schema).parquet(f"{arrivals_dir}/lot-{batch}")


def rows_in_time(timed: DataFrame, arrivals: DataFrame, delay_hours: int) -> DataFrame:
    """Rows with an event time at most ``delay_hours`` older than their file's mark."""
    before = Window.orderBy("recu_le").rowsBetween(Window.unboundedPreceding, -1)
    marks = arrivals.select("recu_le", F.max("_latest").over(before).alias("_mark"))
    in_time = F.col("_mark").isNull() | (F.col("date_heure") >= F.col("_mark") - F.expr(f"INTERVAL {delay_hours} HOURS"))
    return timed.join(marks, "recu_le", "left").filter(in_time).drop("_mark")


def _closing_time(arrivals: DataFrame | None, delay_hours: int) -> Column:
    """The time before which no later file can add rows; null when there is none yet.

    A later file may share the newest arrival time, so that arrival's own events don't count.
    """
    found = None
    if arrivals is not None:
        newest = F.max("recu_le").over(Window.partitionBy())
        earlier = arrivals.withColumn("_newest", newest).filter(F.col("recu_le") < F.col("_newest"))
        found = earlier.agg((F.max("_latest") - F.expr(f"INTERVAL {delay_hours} HOURS")).cast("string")).first()[0]
    return F.lit(found).cast("timestamp_ntz")


def _finished_and_open(spark: SparkSession, landing_dir: str, out_dir: str, delay_hours: int, files_per_trigger: int,
                       partial: Callable[[DataFrame], DataFrame], merged: Callable[[DataFrame], DataFrame], end: Column,
                       final: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run the stream over the new files and return all windows so far.

    ``partial`` sums the rows of a batch by window, ``merged`` makes one row of the sums of
    each window, ``end`` is the time after which nothing more belongs to it, and ``final``
    gives the columns of the output table ``out_dir/termines``.
    """
    open_dir, finished_dir, arrivals_dir = f"{out_dir}/en_cours", f"{out_dir}/termines", f"{out_dir}/arrivees"
    own = OwnFolders(spark)

    def still_open(version: str) -> DataFrame:
        return spark.read.parquet(version).filter(~F.col("_finished")).drop("_finished")

    def advance(batch: DataFrame, batch_id: int) -> None:
        own.start(batch_id)
        timed = clean_and_enrich(batch).filter(F.col("date_heure").isNotNull())
        older = newest_version(spark, arrivals_dir, before=batch_id)
        closed = _closing_time(spark.read.parquet(older) if older else None, delay_hours)
        arrivals = update_arrivals(spark, timed, arrivals_dir, batch_id, own)
        # A file processed after later ones can't reopen a window that has been appended.
        sums = partial(rows_in_time(timed, arrivals, delay_hours)).filter(closed.isNull() | (end >= closed))
        version = newest_version(spark, open_dir, before=batch_id)
        if version:
            sums = sums.unionByName(still_open(version))
        finished = F.coalesce(end < _closing_time(arrivals, delay_hours), F.lit(False))
        write_version(merged(sums).withColumn("_finished", finished), open_dir, batch_id, own)
        final(spark.read.parquet(f"{open_dir}/lot-{batch_id}").filter("_finished")).write.mode("overwrite").parquet(
            f"{finished_dir}/lot={batch_id}")

    run_available(landed_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(advance),
                  f"{out_dir}/_checkpoint")
    return spark.read.parquet(finished_dir).drop("lot").unionByName(final(still_open(newest_version(spark, open_dir))))


def _window_bounds(window: Column) -> list[Column]:
    return [window["start"].alias("debut_fenetre"), window["end"].alias("fin_fenetre")]


def operator_hourly_volume(spark: SparkSession, landing_dir: str, out_dir: str, delay_hours: int = DELAY_HOURS,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Successful count and volume per operator and clock hour of event time."""
    keys = ["debut_fenetre", "fin_fenetre", "nom_operateur"]

    def partial(rows: DataFrame) -> DataFrame:
        ok = rows.filter((F.col("statut") == S.SUCCESS) & F.col("operateur").isNotNull())
        return ok.groupBy(F.window("date_heure", "1 hour").alias("w"), F.col("operateur").alias("nom_operateur")).agg(
            F.count("id_transaction").alias("nb_transactions"), F.sum("montant_fcfa").alias("volume_fcfa"),
        ).select(*_window_bounds(F.col("w")), "nom_operateur", "nb_transactions", "volume_fcfa")

    def merged(sums: DataFrame) -> DataFrame:
        return sums.groupBy(*keys).agg(F.sum("nb_transactions").alias("nb_transactions"),
                                       F.sum("volume_fcfa").alias("volume_fcfa"))

    return _finished_and_open(spark, landing_dir, out_dir, delay_hours, files_per_trigger, partial, merged,
                              F.col("fin_fenetre"), lambda windows: windows.select(*keys, "nb_transactions", "volume_fcfa"))


def failure_rate_sliding(spark: SparkSession, landing_dir: str, out_dir: str, delay_hours: int = DELAY_HOURS,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Failure rate per operator over one-hour windows sliding every 15 minutes.

    Rows are summed by quarter hour first, then each quarter goes to its four windows.
    """
    keys = ["debut_fenetre", "fin_fenetre", "nom_operateur"]

    def merged(sums: DataFrame) -> DataFrame:
        return sums.groupBy(*keys).agg(F.sum("nb_lignes").alias("nb_lignes"), F.sum("nb_echecs").alias("nb_echecs"))

    def partial(rows: DataFrame) -> DataFrame:
        known = rows.filter(F.col("operateur").isNotNull())
        quarter = F.window("date_heure", "15 minutes")["start"].alias("quart")
        quarters = known.groupBy(quarter, F.col("operateur").alias("nom_operateur")).agg(
            F.count(F.lit(1)).alias("nb_lignes"),
            F.count_if(F.coalesce(F.col("statut") == S.FAILURE, F.lit(False))).alias("nb_echecs"))
        window = F.window("quart", "60 minutes", "15 minutes").alias("w")
        return merged(quarters.select(window, "nom_operateur", "nb_lignes", "nb_echecs").select(
            *_window_bounds(F.col("w")), "nom_operateur", "nb_lignes", "nb_echecs"))

    rate = pct(F.col("nb_echecs"), F.col("nb_lignes")).alias("taux_echec_pct")
    return _finished_and_open(spark, landing_dir, out_dir, delay_hours, files_per_trigger, partial, merged,
                              F.col("fin_fenetre"), lambda windows: windows.select(*keys, "nb_lignes", "nb_echecs", rate))


def agent_sessions(spark: SparkSession, landing_dir: str, out_dir: str, delay_hours: int = DELAY_HOURS,
                   files_per_trigger: int | None = None, gap_minutes: int = 30) -> DataFrame:
    """Bursts of activity per agent: a new session starts after a gap of more than
    ``gap_minutes`` without a transaction.

    Rows in the same clock cell of ``gap_minutes`` always share a session, so rows are
    summed per agent and cell first.  Only cells and open sessions are ordered per agent,
    and their number follows the delay, not the agent's transactions.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")

    def summed(rows: DataFrame, *keys: str | Column) -> DataFrame:
        return rows.groupBy("id_agent", *keys).agg(
            F.min("premier").alias("premier"), F.max("dernier").alias("dernier"),
            F.sum("nb_lignes").cast("long").alias("nb_lignes"), F.sum("volume_fcfa").alias("volume_fcfa"))

    def partial(rows: DataFrame) -> DataFrame:
        cell = F.window("date_heure", f"{gap_minutes} minutes")["start"].alias("cellule")
        single = rows.filter(F.col("id_agent") != S.NO_AGENT).select(
            "id_agent", cell, F.col("date_heure").alias("premier"), F.col("date_heure").alias("dernier"),
            F.lit(1).alias("nb_lignes"), F.col("montant_fcfa").alias("volume_fcfa"))
        return summed(single, "cellule").drop("cellule")

    def merged(bursts: DataFrame) -> DataFrame:
        in_order = Window.partitionBy("id_agent").orderBy("premier", "dernier")
        before = F.max("dernier").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        opens = F.coalesce(F.col("premier") > before + gap, F.lit(True)).cast("int")
        numbered = bursts.withColumn("_opens", opens).withColumn(
            "_session", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        return summed(numbered, "_session").drop("_session")

    return _finished_and_open(
        spark, landing_dir, out_dir, delay_hours, files_per_trigger, partial, merged, F.col("dernier") + gap,
        lambda sessions: sessions.select("id_agent", F.col("premier").alias("debut_session"),
                                         (F.col("dernier") + gap).alias("fin_session"), "nb_lignes", "volume_fcfa"))
