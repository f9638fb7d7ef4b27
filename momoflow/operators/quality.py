"""Data audit, quality rules and the run report.

The audit profiles every column with one unpivot and two aggregations:
(column, value) counts first, which collapses repeats on each task, then one
row per column.  This avoids one ``count(DISTINCT ...)`` per column, which
Spark would plan as an expansion of every input row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from momoflow import schema as S
from momoflow.functions.rounding import float_pct_1, truncated_mean
from momoflow.operators.clean import REASON, with_reason


def _as_text(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(F.col(name), "yyyy-MM-dd HH:mm:ss")
    return F.col(name).cast("string")


def _unpivot(df: DataFrame) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("colonne"), _as_text(df, c).alias("valeur")) for c in df.columns]
    return df.select(F.inline(F.array(*pairs)))


def dataset_audit(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, exact empty strings, distinct non-null values
    (exact comparison), smallest and largest value (code-point order; times as
    'yyyy-MM-dd HH:mm:ss')."""
    counted = _unpivot(df).groupBy("colonne", "valeur").agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy("colonne").agg(
        F.sum("_n").cast("long").alias("nb_lignes"),
        F.coalesce(F.sum(F.when(F.col("valeur").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nb_nulls"),
        F.coalesce(F.sum(F.when(F.col("valeur") == "", F.col("_n"))), F.lit(0)).cast("long").alias("nb_vides"),
        F.count("valeur").alias("nb_distincts"),
        F.min("valeur").alias("minimum"),
        F.max("valeur").alias("maximum"),
    )


def approx_dataset_audit(df: DataFrame, log_buckets: int = 14) -> DataFrame:
    """As ``dataset_audit`` with the distinct count estimated by a HyperLogLog sketch of
    2^``log_buckets`` buckets (14: a relative standard deviation of 0.8%).  The sketch lets
    Spark combine all figures in hash tables of one entry per column, without a sort."""
    hashed = F.when(F.col("valeur").isNotNull(), F.xxhash64("valeur"))
    return _unpivot(df).groupBy("colonne").agg(
        F.count(F.lit(1)).alias("nb_lignes"),
        F.count_if(F.col("valeur").isNull()).alias("nb_nulls"),
        F.count_if(F.coalesce(F.col("valeur") == "", F.lit(False))).alias("nb_vides"),
        F.hll_sketch_estimate(F.hll_sketch_agg(hashed, log_buckets)).cast("double").alias("nb_distincts_estime"),
        F.min("valeur").alias("minimum"),
        F.max("valeur").alias("maximum"),
    )


QUALITY_RULES = ("montant_positif", "colonnes_remplies", "id_present", "id_unique", "statut_connu",
                 "horodatage_present")


def quality_checks(clean: DataFrame) -> DataFrame:
    """Violation count and verdict ('OK' or 'ECHEC') for six rules on the clean
    rows.  One aggregation per transaction id (for uniqueness) and one global
    aggregation; both combine partially before any shuffle."""
    def c(ok: Column) -> Column:
        """Rows where ``ok`` is false or unknown."""
        return F.count_if(F.coalesce(~ok, F.lit(True)))

    per_id = clean.groupBy("id_transaction").agg(
        F.count(F.lit(1)).alias("n"),
        c(F.col("montant_fcfa") > 0).alias("montant_positif"),
        F.count_if(F.col("frais_fcfa").isNull() | F.col("zone_beneficiaire").isNull()
                    | F.col("id_agent").isNull()).alias("colonnes_remplies"),
        F.count_if(F.col("date_heure").isNull()).alias("horodatage_present"),
        c(F.col("statut").isin(*S.KNOWN_STATUSES)).alias("statut_connu"),
    )
    totals = per_id.agg(
        F.sum("montant_positif").alias("montant_positif"),
        F.sum("colonnes_remplies").alias("colonnes_remplies"),
        F.sum(F.when(F.col("id_transaction").isNull(), F.col("n"))).alias("id_present"),
        F.sum(F.when(F.col("id_transaction").isNotNull() & (F.col("n") > 1), F.col("n"))).alias("id_unique"),
        F.sum("statut_connu").alias("statut_connu"),
        F.sum("horodatage_present").alias("horodatage_present"),
    )
    rows = F.array(*[F.struct(F.lit(r).alias("regle"),
                              F.coalesce(F.col(r), F.lit(0)).cast("long").alias("nb_violations"))
                     for r in QUALITY_RULES])
    return totals.select(F.inline(rows)).withColumn(
        "verdict", F.when(F.col("nb_violations") == 0, "OK").otherwise("ECHEC"))


def run_report(raw: DataFrame, now: str | None = None) -> DataFrame:
    """Seven-field summary of one run over a raw layer, in one scan: raw, clean
    and dropped rows, successful volume, success rate (one place, as the binary
    value rounds) and truncated successful mean.  ``now`` ('yyyy-MM-dd HH:mm')
    replaces the local wall clock."""
    df = with_reason(raw)
    kept = F.col(REASON).isNull()
    ok = kept & F.coalesce(F.col("statut") == S.SUCCESS, F.lit(False))
    totals = df.agg(
        F.count(F.lit(1)).alias("nb_lignes_brutes"),
        F.count_if(kept).alias("nb_lignes_propres"),
        F.count_if(ok).alias("_ok"),
        F.coalesce(F.sum(F.when(ok, F.col("__montant"))), F.lit(0)).cast("long").alias("volume_total_fcfa"),
    )
    stamp = F.lit(now) if now is not None else F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm")
    return report_row(totals, stamp)


def report_row(totals: DataFrame, stamp: Column) -> DataFrame:
    """The report columns from raw, clean and successful counts and volume."""
    return totals.select(
        stamp.alias("date_generation"),
        "nb_lignes_brutes", "nb_lignes_propres",
        (F.col("nb_lignes_brutes") - F.col("nb_lignes_propres")).alias("nb_anomalies"),
        "volume_total_fcfa",
        float_pct_1(F.col("_ok"), F.col("nb_lignes_propres")).alias("taux_succes_pct"),
        truncated_mean(F.col("volume_total_fcfa"), F.col("_ok")).alias("montant_moyen_fcfa"),
        *[c for c in totals.columns if c not in ("nb_lignes_brutes", "nb_lignes_propres", "_ok",
                                                   "volume_total_fcfa")],
    )
