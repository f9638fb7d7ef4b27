"""Sketches, percentiles and samples.

Approximate answers use Spark's mergeable sketches (HyperLogLog++ for distinct
counts, the Greenwald-Khanna summary behind ``percentile_approx``), which are
built per task and merged, so no group is ever held whole.  The exact
percentile threshold is found from a value histogram rather than by sorting a
whole operator's rows in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.operators.clean import clean_and_enrich
from momoflow.session import stored


def approx_distinct_agents(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct agents per operator and calendar month."""
    rows = clean.filter(F.col("date_heure").isNotNull() & F.col("operateur").isNotNull()
                        & (F.col("id_agent") != S.NO_AGENT))
    return rows.groupBy(
        F.col("operateur").alias("nom_operateur"), F.year("date_heure").cast("int").alias("annee"),
        F.month("date_heure").cast("int").alias("mois"),
    ).agg(F.approx_count_distinct("id_agent", rsd).cast("double").alias("nb_agents_estime"))


def approx_amount_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of successful amounts per operator,
    each an amount of the group within ``1/accuracy`` of the target rank."""
    rows = clean.filter((F.col("statut") == S.SUCCESS) & F.col("operateur").isNotNull())
    q = F.percentile_approx("montant_fcfa", [0.5, 0.9, 0.99], accuracy)
    g = rows.groupBy(F.col("operateur").alias("nom_operateur")).agg(
        F.count(F.lit(1)).alias("nb_lignes"), q.alias("_q"))
    return g.select("nom_operateur", "nb_lignes", *[
        F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(("p50_fcfa", "p90_fcfa", "p99_fcfa"))])


def heavy_hitter_agents(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Agents holding at least ``share`` of all clean rows, with their rows and
    share.  Counts are exact: per-agent counts combine on each task before the
    shuffle, so even an agent with a third of the rows costs one small record
    per task."""
    counts = clean.groupBy("id_agent").agg(F.count(F.lit(1)).alias("nb_lignes_estime"))
    total = clean.count()
    return counts.filter(F.col("nb_lignes_estime") >= F.lit(share * total)).select(
        "id_agent", "nb_lignes_estime",
        (F.col("nb_lignes_estime") * F.lit(100.0) / F.lit(float(total))).alias("part_estimee_pct"))


def nearest_rank_threshold(df: DataFrame, group: str, value: str, q: float) -> DataFrame:
    """Per group, the nearest-rank ``q`` percentile of ``value``: the k-th
    smallest value with k = ceil(q * n).

    Values are first counted per (group, value) - a histogram whose size is
    bounded by the distinct values, not the rows - then a running count over
    the histogram finds the value at rank k.
    """
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value)
    running = hist.withColumns({
        "_cum": F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_n": F.sum("_c").over(Window.partitionBy(group)),
    })
    k = F.ceil(F.col("_n").cast("decimal(38,0)") * F.lit(q).cast("decimal(10,6)"))
    hit = running.filter((F.col("_cum") >= k) & (F.col("_cum") - F.col("_c") < k))
    return hit.select(group, F.col(value).alias("seuil"))


def amount_outliers_by_operator(clean: DataFrame, q: float = 0.999) -> DataFrame:
    """Clean rows whose amount is strictly above their operator's nearest-rank
    ``q`` percentile amount."""
    rows = clean.filter(F.col("operateur").isNotNull())
    thresholds = stored(nearest_rank_threshold(rows, "operateur", "montant_fcfa", q), "thresholds")
    return rows.join(thresholds, "operateur").filter(F.col("montant_fcfa") > F.col("seuil")).select(
        "id_transaction", F.col("operateur").alias("nom_operateur"), "montant_fcfa",
        F.col("seuil").cast("long").alias("seuil_fcfa"), "statut", "id_agent", "date_heure", "fichier")


def stratified_audit_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Clean rows of ``raw``, a table as read from its files, each kept independently with
    probability ``fraction``.

    The draw is a hash of the seed and the row's place in its file.  Reruns therefore give the
    same sample however files are split among tasks, repeated rows are drawn one by one, and
    only the sampled rows are cleaned.
    """
    draws = 1_000_000_007
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index")), F.lit(draws))
    return clean_and_enrich(raw.filter(draw < fraction * draws)).select(
        "id_transaction", "operateur", "date_heure", "montant_fcfa", "frais_fcfa", "statut", "id_agent",
        "fichier")
