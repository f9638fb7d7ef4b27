"""Spelling variants of operator, agent, status and zone values: report and repair.

Values are first reduced to their distinct spellings with row counts (one
aggregation over the clean rows); only those spellings go through the
Unicode folding, which Spark has no built-in for and which runs as a vectorized
pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.session import stored

EXAMINED = ("operateur", "statut", "zone_expediteur", "zone_beneficiaire")


def _fold_udf():
    """Decompose (NFD), drop combining marks, lower-case, trim and collapse inner
    white space.  Self-contained, so executors need only the standard library and
    pandas."""
    import unicodedata as ud

    def fold_series(values: pd.Series) -> pd.Series:
        def one(v):
            if v is None:
                return None
            bare = "".join(ch for ch in ud.normalize("NFD", v) if not ud.category(ch).startswith("M"))
            return " ".join(bare.lower().split())

        return values.map(one)

    return F.pandas_udf(fold_series, "string")


def _spellings(clean: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Distinct non-null spellings with their folded form and rows; ``columns``
    maps each column to the name under which its spellings are counted."""
    pairs = F.array(*[F.struct(F.lit(name).alias("colonne"), F.col(c).alias("variante"))
                      for c, name in columns.items()])
    counted = (
        clean.select(F.inline(pairs)).filter(F.col("variante").isNotNull())
        .groupBy("colonne", "variante").agg(F.count(F.lit(1)).alias("nb_lignes"))
    )
    return counted.withColumn("forme", _fold_udf()(F.col("variante")))


def spelling_variants_report(clean: DataFrame, columns=EXAMINED) -> DataFrame:
    """Per examined column, spellings that fold to the same form, when a form
    has two or more spellings, with the rows holding each spelling."""
    folded = _spellings(clean, {c: c for c in columns})
    n = F.count(F.lit(1)).over(Window.partitionBy("colonne", "forme"))
    return folded.withColumn("_k", n).filter(F.col("_k") >= 2).select("colonne", "forme", "variante", "nb_lignes")


#: Columns that are conformed and the name under which their spellings are counted.
CONFORMED = {"operateur": "operateur", "id_agent": "id_agent", "statut": "statut", "zone_expediteur": "zone",
             "zone_beneficiaire": "zone"}
#: Spellings that stand whatever their count, with their folded form.
FIXED = (
    ("statut", "succes", S.SUCCESS), ("statut", "echec", S.FAILURE), ("statut", "en attente", S.PENDING),
    ("zone", "inconnu", S.UNKNOWN_ZONE), ("id_agent", "sans_agent", S.NO_AGENT),
)


def respellings(clean: DataFrame) -> DataFrame:
    """Spellings to replace: colonne, variante and cible, the spelling that most
    rows hold among those of the same form (ties: the smallest in code-point
    order), or null where nothing but white space and marks is left."""
    folded = _spellings(clean, CONFORMED)
    order = F.struct((-F.col("nb_lignes")).alias("n"), F.col("variante").alias("v"))
    # An aggregate and a join rather than a window, so that a form with very many spellings is combined per task.
    chosen = folded.filter(F.col("forme") != "").groupBy("colonne", "forme").agg(
        F.min_by("variante", order).alias("_chosen"))
    target = F.col("_chosen")
    for column, form, spelling in FIXED:
        target = F.when((F.col("colonne") == column) & (F.col("forme") == form), F.lit(spelling)).otherwise(target)
    return folded.join(chosen, ["colonne", "forme"], "left").withColumn("cible", target).filter(
        ~F.col("variante").eqNullSafe(F.col("cible"))).select("colonne", "variante", "cible")


def conformed_rows(clean: DataFrame) -> DataFrame:
    """Clean rows with one spelling per operator, agent, status and zone, the two
    zone columns sharing theirs.  Values without any letter, digit or sign count as
    missing.  ``inter_ville`` follows the new zones.

    Only spellings that change are joined to the rows.  They are stored first, so
    Spark broadcasts them when their measured size allows.
    """
    changes = stored(respellings(clean), "respellings")
    missing = {"zone_beneficiaire": S.UNKNOWN_ZONE, "id_agent": S.NO_AGENT}
    rows = clean
    for column, name in CONFORMED.items():
        change = changes.filter(F.col("colonne") == name).select(
            F.col("variante").alias(column), F.coalesce("cible", F.lit(missing.get(column))).alias("_new"),
            F.lit(True).alias("_changed"))
        new: Column = F.when(F.col("_changed"), F.col("_new")).otherwise(F.col(column))
        rows = rows.join(change, column, "left").withColumn(column, new).drop("_new", "_changed")
    crossing = F.when(F.col("zone_expediteur") == F.col("zone_beneficiaire"), 0).otherwise(1).cast("int")
    return rows.withColumn("inter_ville", crossing).select(*clean.columns)
