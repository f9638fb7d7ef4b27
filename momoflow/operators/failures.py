"""Where transactions fail, and which ones are likely to."""

from __future__ import annotations

from itertools import combinations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.functions.rounding import pct
from momoflow.session import work_dir

ATTRIBUTES = ("operateur", "canal", "type_operation", "tranche")
#: A hotspot covers this percentage of all transactions at least.
COVERED_PERCENT = 1
HASHED_FEATURES = 1 << 14


def time_band(time: Column) -> Column:
    """'00-05', '06-11', '12-17' or '18-23'."""
    first = F.floor(F.hour(time) / 6) * 6
    return F.concat_ws("-", F.lpad(first.cast("string"), 2, "0"), F.lpad((first + 5).cast("string"), 2, "0"))


def failure_hotspots(history: DataFrame) -> DataFrame:
    """Combinations of operator, channel, operation type and time of day in which failures
    concentrate: at least 1 percent of the transactions with a known outcome, over twice their
    failure rate, and a higher rate than with any of the combination's values left open.

    One aggregation counts all combinations; the rest works on their small table.  Open
    attributes are null; a transaction without a value counts only where it is left open.
    """
    known = history.filter(F.col("statut").isin(S.SUCCESS, S.FAILURE)).withColumn("tranche", time_band(F.col("date_heure")))
    counts = known.cube(*ATTRIBUTES).agg(
        F.grouping_id().alias("_open"), F.count(F.lit(1)).alias("nb_transactions"), F.count_if(F.col("statut") == S.FAILURE).alias("nb_echecs"))
    for i, name in enumerate(ATTRIBUTES):
        is_open = F.col("_open").bitwiseAND(1 << (len(ATTRIBUTES) - 1 - i)) > 0
        counts = counts.filter(is_open | F.col(name).isNotNull())
    exact = lambda name: F.col(name).cast("decimal(19, 0)")
    whole = counts.filter(F.col("_open") == (1 << len(ATTRIBUTES)) - 1).select(
        F.col("nb_transactions").alias("_all"), F.col("nb_echecs").alias("_all_failed"))
    frequent = counts.join(F.broadcast(whole)).filter(
        (F.col("_open") < (1 << len(ATTRIBUTES)) - 1) & (100 * F.col("nb_transactions") >= COVERED_PERCENT * F.col("_all"))
        & (exact("nb_echecs") * exact("_all") > 2 * exact("_all_failed") * exact("nb_transactions"))).select(counts.columns)

    # Each combination meets those with fewer of its values through the values they share.
    wider = [F.struct(*[(F.col(name) if name in kept else F.lit(None).cast("string")).alias(name) for name in ATTRIBUTES])
             for n in range(1, len(ATTRIBUTES)) for kept in combinations(ATTRIBUTES, n)]
    own = F.struct(*ATTRIBUTES)
    rates = counts.select(own.alias("_wider"), F.col("nb_transactions").alias("_n"), F.col("nb_echecs").alias("_failed"))
    beaten = (
        frequent.select(own.alias("_own"), "nb_transactions", "nb_echecs", F.explode(F.array_distinct(F.array(*wider))).alias("_wider"))
        .filter((F.col("_wider") != F.col("_own")) & F.exists(F.array(*[F.col(f"_wider.{name}") for name in ATTRIBUTES]), lambda value: value.isNotNull()))
        .join(rates, "_wider").filter(exact("nb_echecs") * exact("_n") <= exact("_failed") * exact("nb_transactions")).select("_own").distinct()
    )
    return frequent.join(beaten, own == F.col("_own"), "left_anti").select(
        *ATTRIBUTES, "nb_transactions", "nb_echecs", pct(F.col("nb_echecs"), F.col("nb_transactions")).alias("taux_echec_pct"))


def _circumstances(history: DataFrame) -> tuple[DataFrame, list[str]]:
    """``history`` with what is known when a transaction starts, alone and in pairs."""
    text = {name: F.coalesce(F.col(name), F.lit("?")) for name in ("operateur", "canal", "type_operation", "zone_expediteur", "zone_beneficiaire", "id_agent")}
    text["_band"] = F.coalesce(time_band(F.col("date_heure")), F.lit("?"))
    text["_amount"] = F.floor(2 * F.log10("montant_fcfa")).cast("string")
    text["_same_zone"] = F.coalesce(F.col("zone_expediteur") == F.col("zone_beneficiaire"), F.lit(False)).cast("string")
    crossed = ("operateur", "canal", "type_operation", "_band", "_amount")
    features = {f"f_{name}": value for name, value in text.items()}
    features |= {f"f_{a}_{b}": F.concat_ws("|", text[a], text[b]) for a, b in combinations(crossed, 2)}
    return history.withColumns(features), list(features)


def train_failure_risk(history: DataFrame) -> PipelineModel:
    """A logistic regression on hashed circumstances, from the transactions with a known outcome.

    The model is saved and read back: a freshly fitted one keeps a training summary that refers to the
    session, which can't be sent to executors once the session has observed any write.
    """
    rows, features = _circumstances(history.filter(F.col("statut").isin(S.SUCCESS, S.FAILURE)))
    hasher = FeatureHasher(inputCols=features, outputCol="_features", numFeatures=HASHED_FEATURES)
    learner = LogisticRegression(featuresCol="_features", labelCol="_failed", probabilityCol="_risk", predictionCol="_predicted", rawPredictionCol="_margin", regParam=3e-4, maxIter=60)
    path = work_dir(history.sparkSession, "failure-risk")
    Pipeline(stages=[hasher, learner]).fit(rows.withColumn("_failed", (F.col("statut") == S.FAILURE).cast("double"))).save(path)
    return PipelineModel.load(path)


def failure_risk(model: PipelineModel, transactions: DataFrame) -> DataFrame:
    """``transactions`` with ``risque_echec``, the probability that each fails."""
    scored = model.transform(_circumstances(transactions)[0])
    return scored.select(*transactions.columns, vector_to_array("_risk")[1].alias("risque_echec"))


def pending_failure_risk(history: DataFrame) -> DataFrame:
    """The transactions still pending in ``history``, each with its probability to fail."""
    return failure_risk(train_failure_risk(history), history.filter(F.col("statut") == S.PENDING)).select(
        "id_transaction", "date_heure", "operateur", "montant_fcfa", "risque_echec")
