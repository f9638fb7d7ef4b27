"""Weighted link analysis (PageRank) of money flows between zones.

Power iteration over an edge table aggregated from the clean rows.  Each step
is a join of the edges with the current scores and an aggregation per target
zone; lineage is cut with ``checkpoint()`` (in ``spark.checkpoint.dir``) every
few steps, where the change between steps is also measured to stop early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.session import checkpoint_root


def flow_edges(clean: DataFrame) -> DataFrame:
    """Summed successful amounts between distinct sender and recipient zones."""
    rows = clean.filter((F.col("statut") == S.SUCCESS) & F.col("zone_expediteur").isNotNull()
                        & (F.col("zone_expediteur") != F.col("zone_beneficiaire")))
    return rows.groupBy(F.col("zone_expediteur").alias("src"), F.col("zone_beneficiaire").alias("dst")).agg(
        F.sum("montant_fcfa").cast("double").alias("w"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 400,
             check_every: int = 10) -> DataFrame:
    """Scores s with s(v) = (1-d)/N + d * (sum_a s(a) w(a,v) / W(a) + dangling/N),
    summing to 1; N is the number of nodes, ``dangling`` the score of nodes
    with no outgoing edge.  Stops when the L1 change of a step is below
    ``tol``.  Output: node, score.

    Each step reads the scores once: a left join to the normalized out-edges
    emits every edge's contribution to its target plus one row per source
    (carrying dangling mass), aggregated per node.  The dangling total is a
    window over the per-node rows, one per zone.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("w_out"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")).checkpoint()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    s = nodes.withColumn("score", F.lit(1.0 / n))
    everyone = Window.partitionBy()
    for i in range(1, max_iter + 1):
        t = s.join(norm, s.node == norm.src, "left")
        rows = t.select(F.explode(F.array(
            F.struct(F.col("dst").alias("node"), (F.col("score") * F.col("p")).alias("inflow"),
                     F.lit(0.0).alias("dmass"), F.lit(0.0).alias("prev")),
            F.struct(F.col("node"), F.lit(0.0).alias("inflow"),
                     F.when(F.col("dst").isNull(), F.col("score")).otherwise(F.lit(0.0)).alias("dmass"),
                     F.col("score").alias("prev")),
        )).alias("r")).select("r.*").filter(F.col("node").isNotNull())
        g = rows.groupBy("node").agg(F.sum("inflow").alias("inflow"), F.sum("dmass").alias("dmass"),
                                     F.max("prev").alias("prev"))
        nxt = F.lit((1 - damping) / n) + F.lit(damping) * (
            F.col("inflow") + F.sum("dmass").over(everyone) / F.lit(float(n)))
        new = g.select("node", nxt.alias("score"), "prev")
        if i % check_every == 0 or i == max_iter:
            new = new.checkpoint()
            delta = new.agg(F.sum(F.abs(F.col("score") - F.col("prev")))).first()[0]
            s = new.select("node", "score")
            if delta is not None and delta < tol:
                return s
        else:
            s = new.select("node", "score")
    raise RuntimeError(f"scores still change by more than {tol} after {max_iter} steps")


def zone_flow_rank(clean: DataFrame) -> DataFrame:
    """Zones ranked by weighted PageRank of successful inter-zone flows."""
    return pagerank(flow_edges(clean)).select(F.col("node").alias("nom_zone"), "score")
