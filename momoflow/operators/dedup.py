"""Repeats and versions: exact duplicate lines, ids received more than once,
the current row per key.

"Latest row per key" is written as a ``max_by`` aggregate rather than a
``row_number`` window: an aggregate is combined on each task before the shuffle,
so a key holding a large share of the rows never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from momoflow import schema as S


#: Rows that one task groups by all their columns, on average.
ROWS_PER_TASK = 100_000


def exact_duplicate_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (all columns equal, null equal to null),
    with ``nb_copies``, how often it occurs.

    Few lines repeat, so combining them before the shuffle would only hold a whole
    split in memory.  Rows are dealt out first instead, to more tasks where there are
    more rows; a task keeps one row of each line, however often it repeats."""
    tasks = max(1, -(-raw.count() // ROWS_PER_TASK))
    return raw.repartition(tasks, *raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("nb_copies"))


def duplicate_transaction_ids(raw: DataFrame) -> DataFrame:
    """Ids (exact text, null and empty left out) received in two or more rows:
    lines, distinct files, distinct versions of the fourteen file fields and the
    distinct non-null statuses, sorted."""
    fields = [c for c in S.FILE_COLUMNS if c != "id_transaction"]
    ids = raw.filter(F.col("id_transaction").isNotNull() & (F.col("id_transaction") != ""))
    versions = ids.groupBy("id_transaction", *fields).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("id_transaction").agg(
        F.sum("_n").cast("long").alias("nb_lignes"), F.count(F.lit(1)).alias("nb_versions"),
        F.sort_array(F.collect_set("statut")).alias("statuts"))
    files = ids.select("id_transaction", "fichier").distinct().groupBy("id_transaction").agg(
        F.count(F.lit(1)).alias("nb_fichiers"))
    return per_id.filter(F.col("nb_lignes") >= 2).join(files, "id_transaction").select(
        "id_transaction", "nb_lignes", "nb_fichiers", "nb_versions", "statuts")


def _latest(df: DataFrame, key: str, order: Column, count_name: str) -> DataFrame:
    cols = [c for c in df.columns]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*cols), order).alias("_row"), F.count(F.lit(1)).alias(count_name))
        .select(*[F.col("_row." + c).alias(c) for c in cols], count_name)
    )


def latest_per_key(df: DataFrame, key: str, order_cols: list[str], count_name: str) -> DataFrame:
    """For each non-null ``key``, the row that is greatest on ``order_cols`` (in
    order, nulls smallest), all columns unchanged, plus the key's row count.
    Rows tied on ``order_cols`` are told apart by the remaining columns, so the
    choice never depends on task order."""
    rest = [c for c in df.columns if c not in order_cols and c != key]
    return _latest(df.filter(F.col(key).isNotNull()), key, F.struct(*order_cols, *rest), count_name)


def agent_registry_current(agent_ref: DataFrame) -> DataFrame:
    """Current registry row of each agent (latest ``ouvert_le``), with its
    number of registrations."""
    return latest_per_key(agent_ref, "id_agent", ["ouvert_le"], "nb_enregistrements")


def warehouse_current_rows(loaded: DataFrame) -> DataFrame:
    """One row per transaction id of the warehouse table: the one from the
    latest load (``charge_le``, then ``id_chargement``), with ``nb_copies``."""
    return latest_per_key(loaded, "id_transaction", ["charge_le", "id_chargement"], "nb_copies")


def status_parts(clean: DataFrame) -> DataFrame:
    """What the current status of each non-null transaction id follows from: latest
    received row (ties: the greatest status, null smallest), first and last arrival,
    rows, smallest and greatest status."""
    return clean.filter(F.col("id_transaction").isNotNull()).groupBy("id_transaction").agg(
        F.max(F.struct("recu_le", "statut")).alias("_last"), F.min("recu_le").alias("premier_recu_le"),
        F.max("recu_le").alias("dernier_recu_le"), F.count(F.lit(1)).alias("nb_lignes"),
        F.min("statut").alias("_smin"), F.max("statut").alias("_smax"))


def merged_statuses(parts: DataFrame) -> DataFrame:
    """Parts of several runs as one row per id."""
    return parts.groupBy("id_transaction").agg(
        F.max("_last").alias("_last"), F.min("premier_recu_le").alias("premier_recu_le"),
        F.max("dernier_recu_le").alias("dernier_recu_le"), F.sum("nb_lignes").alias("nb_lignes"),
        F.min("_smin").alias("_smin"), F.max("_smax").alias("_smax"))


def latest_status(parts: DataFrame) -> DataFrame:
    """Current status of each transaction id, its first and last arrival, its rows, and
    whether two different non-null statuses were seen."""
    return parts.select(
        "id_transaction", F.col("_last.statut").alias("statut_final"), "premier_recu_le", "dernier_recu_le",
        "nb_lignes", F.coalesce(F.col("_smin") != F.col("_smax"), F.lit(False)).alias("a_change"))
