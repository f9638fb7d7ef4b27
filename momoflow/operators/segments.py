"""Segments of agents with similar habits."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.functions.rounding import pct
from momoflow.operators.failures import time_band
from momoflow.session import stored

OPERATIONS = ("TRANSFERT", "DEPOT", "RETRAIT", "PAIEMENT_MARCHAND", "ACHAT_CREDIT", "FACTURE")
TIME_BANDS = ("00-05", "06-11", "12-17", "18-23")
#: Each agent's shares are pulled towards those of all agents as by so many average transactions,
#: so that a handful of transactions doesn't make a habit.
AVERAGE_TRANSACTIONS = 10
#: How far a tenfold amount, or a tenfold volume, sets two agents apart.  Opposite habits differ by about 1.4.
AMOUNT_WEIGHT, VOLUME_WEIGHT = 0.3, 0.1
MOST_SEGMENTS = 8
STARTS = 3


def agent_profiles(history: DataFrame) -> DataFrame:
    """One row per agent: transactions, successful volume, failures, and ``profil``, the point
    that stands for its habits: operation mix, time of day, failure rate, amounts and volume.

    Shares enter by their square root, which gives large and small shares the same random
    error.  Transactions without an agent are left out.
    """
    success, failure = F.col("statut") == S.SUCCESS, F.col("statut") == S.FAILURE
    counted = {f"type_{name}": F.col("type_operation") == name for name in OPERATIONS} | {f"band_{name}": time_band(F.col("date_heure")) == name for name in TIME_BANDS}
    counted |= {"failed": failure, "done": success}
    agents = history.filter(F.col("id_agent").isNotNull() & (F.col("id_agent") != S.NO_AGENT)).groupBy("id_agent").agg(
        F.count(F.lit(1)).alias("nb_transactions"), F.count_if(success).alias("nb_succes"), F.count_if(failure).alias("nb_echecs"),
        F.coalesce(F.sum(F.when(success, F.col("montant_fcfa"))), F.lit(0)).alias("volume_fcfa"),
        F.avg(F.log10("montant_fcfa")).alias("_amount"), *[F.count_if(condition).alias(f"_{name}") for name, condition in counted.items()])
    agents = stored(agents, "agent-profiles")
    whole = agents.agg(F.sum("nb_transactions").alias("_all"), *[F.sum(f"_{name}").alias(f"_all_{name}") for name in counted])

    def share(name: str) -> Column:
        average = AVERAGE_TRANSACTIONS * F.col(f"_all_{name}") / F.col("_all")
        return F.sqrt((F.col(f"_{name}") + average) / (F.col("nb_transactions") + AVERAGE_TRANSACTIONS))

    point = [*map(share, counted), AMOUNT_WEIGHT * F.col("_amount"), VOLUME_WEIGHT * F.log10(F.col("volume_fcfa") + 1)]
    return agents.join(F.broadcast(whole)).select(
        "id_agent", "nb_transactions", "nb_succes", "nb_echecs", "volume_fcfa", array_to_vector(F.array(*[F.coalesce(x, F.lit(0.0)) for x in point])).alias("profil"))


def train_segments(profiles: DataFrame) -> KMeansModel | None:
    """k-means over ``profil``, with the number of segments (2 to 8) whose members lie closest
    to their own segment compared with the next one (the mean silhouette).

    Every number is tried from several starts and the tightest grouping kept.  None if fewer
    than three different profiles exist.
    """
    different = profiles.select("profil").distinct().limit(MOST_SEGMENTS + 1).count()
    best, best_score = None, -2.0
    for k in range(2, min(MOST_SEGMENTS, different - 1) + 1):
        models = [KMeans(featuresCol="profil", predictionCol="_segment", k=k, seed=seed, maxIter=40).fit(profiles) for seed in range(1, STARTS + 1)]
        model = min(models, key=lambda found: found.summary.trainingCost)
        score = ClusteringEvaluator(featuresCol="profil", predictionCol="_segment").evaluate(model.transform(profiles))
        if score > best_score:
            best, best_score = model, score
    return best


def agent_activity_clusters(history: DataFrame) -> DataFrame:
    """Every agent of ``history`` with its segment and what is typical of that segment.

    Segments are numbered from 1 by falling number of agents.  ``operation_type`` and
    ``tranche_type`` are the operation and the time of day with most of the segment's habits;
    with too few different agents all are in segment 1.
    """
    profiles = stored(agent_profiles(history), "agent-points")
    model = train_segments(profiles)
    placed = model.transform(profiles) if model else profiles.withColumn("_segment", F.lit(0))
    centres = [list(map(float, centre)) for centre in model.clusterCenters()] if model else [[0.0] * (len(OPERATIONS) + len(TIME_BANDS))]
    sizes = {row["_segment"]: row["count"] for row in placed.groupBy("_segment").count().collect()}
    names = []
    for number, segment in enumerate(sorted(sizes, key=lambda found: (-sizes[found], centres[found])), 1):
        operations, bands = centres[segment][: len(OPERATIONS)], centres[segment][len(OPERATIONS) : len(OPERATIONS) + len(TIME_BANDS)]
        typical = (OPERATIONS[operations.index(max(operations))], TIME_BANDS[bands.index(max(bands))]) if model else (None, None)
        names.append((segment, number, *typical))
    named = history.sparkSession.createDataFrame(names, "_segment int, segment int, operation_type string, tranche_type string")
    return placed.join(F.broadcast(named), "_segment").select(
        "id_agent", "segment", "operation_type", "tranche_type", "nb_transactions", "volume_fcfa",
        pct(F.col("nb_echecs"), F.col("nb_succes") + F.col("nb_echecs")).alias("taux_echec_pct"))
