"""Nearest neighbours by cosine, through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector then descends to a leaf. A query
visits leaves best bin first: a priority queue holds the branches not yet taken, and
the one whose centre is closest comes next. How many leaves a query visits is
calibrated: the number grows until sampled queries find the wanted share of their
true neighbours. Vectors of a visited leaf are compared in blocks of bounded size,
whatever the leaf holds.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from momoflow.llm.tables import written
from momoflow.sources.tables import read_table

#: Vectors that the tree is fitted on, and queries that calibrate the search, at most.
SAMPLE = 20_000
CALIBRATION_QUERIES = 300
BRANCHES = 8
LEAF_SAMPLE = 100
RECALL = 0.97
#: Vectors, and queries, that are compared in one step.
BLOCK = 4096


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), float).reshape(len(vectors), -1)


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class Tree:
    """Inner nodes have `centres` and `children`; a leaf has a number and the sample
    vectors it `held`."""

    leaf: int = -1
    held: int = 0
    centres: np.ndarray | None = None
    children: list["Tree"] = field(default_factory=list)

    def place(self, directions: np.ndarray) -> np.ndarray:
        """The leaf that each vector descends to."""
        if self.leaf >= 0:
            return np.full(len(directions), self.leaf)
        nearest, out = (directions @ self.centres.T).argmax(1), np.empty(len(directions), int)
        for i, child in enumerate(self.children):
            chosen = nearest == i
            if chosen.any():
                out[chosen] = child.place(directions[chosen])
        return out

    def visit(self, direction: np.ndarray, leaves: int, least: int = 0) -> list[int]:
        """The first `leaves` leaves for a query, best bin first; more if they hold under `least` vectors."""
        queue, order, found, held = [(0.0, 0, self)], 1, [], 0
        while queue and (len(found) < leaves or held < least):
            node = heapq.heappop(queue)[2]
            while node.leaf < 0:
                near = node.centres @ direction
                best = int(near.argmax())
                for i, child in enumerate(node.children):
                    if i != best:
                        heapq.heappush(queue, (-near[i], order, child))
                        order += 1
                node = node.children[best]
            found.append(node.leaf)
            held += node.held
        return found


def grow_tree(directions: np.ndarray, numbers: list[int] | None = None, seed: int = 1) -> Tree:
    """Split by spherical k-means until a node has at most `LEAF_SAMPLE` vectors or all are equal."""
    numbers = numbers if numbers is not None else []
    draw = np.random.default_rng(seed)
    starts = np.unique(directions[draw.permutation(len(directions))[: 4 * BRANCHES]], axis=0) if len(directions) > LEAF_SAMPLE else directions[:1]
    if len(starts) > 1:
        centres = starts[draw.permutation(len(starts))[:BRANCHES]]
        for _ in range(12):
            nearest = (directions @ centres.T).argmax(1)
            used = np.unique(nearest)
            centres = np.stack([directions[nearest == i].mean(0) for i in used])
            centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        nearest = (directions @ centres.T).argmax(1)
        used = np.unique(nearest)
        if len(used) > 1:
            return Tree(centres=centres[used], children=[grow_tree(directions[nearest == i], numbers, seed + 1) for i in used])
    numbers.append(len(numbers))
    return Tree(leaf=numbers[-1], held=len(directions))


def calibrated_leaves(tree: Tree, directions: np.ndarray, k: int, recall: float) -> int:
    """How many leaves a query must visit so that `recall` of the k true neighbours
    within the sample lie in them."""
    leaf_of = tree.place(directions)
    depth = []
    for i in range(0, len(directions), max(1, len(directions) // CALIBRATION_QUERIES)):
        near = directions @ directions[i]
        near[i] = -np.inf
        rank = {leaf: n for n, leaf in enumerate(tree.visit(directions[i], 1 << 30), 1)}
        depth += [rank[leaf_of[j]] for j in np.argsort(-near)[: min(k, len(directions) - 1)]]
    return int(np.quantile(depth, recall, method="higher")) if depth else 1


def _nearest_in_block(queries: pa.Table, others: pa.Table, k: int) -> pa.Table:
    """The k nearest of `others` for each query, with exact scores; ties go to smaller ids."""
    ids, query_ids = others["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    out = []
    if len(ids) and len(query_ids):
        vectors, asked = _matrix(others["vector"].combine_chunks()), _matrix(queries["vector"].combine_chunks())
        norms = np.sqrt((vectors * vectors).sum(1))
        close = (asked @ vectors.T) / norms
        for row, (query, vector) in enumerate(zip(query_ids, asked)):
            near = np.where(ids == query, -np.inf, close[row])
            least = np.partition(near, -min(k, len(near)))[-min(k, len(near))]
            length = np.sqrt((vector * vector).sum())
            at = np.flatnonzero((near >= least - 1e-9 * length) & (ids != query))
            score = (vectors[at] * vector).sum(1) / (norms[at] * length)
            for i in np.lexsort((ids[at], -score))[:k]:
                out.append((query, ids[at[i]], score[i]))
    found = list(zip(*out)) or [[], [], []]
    return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, recall: float = RECALL) -> DataFrame:
    """The k nearest rows of `vectors` (vec_id, embedding) for each row that `queries` selects.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision. A row is no neighbour of itself, and a repeated query row counts once; with fewer than k others, all are
    returned. Rows without an id and vectors that are null,
    zero, not finite or of another length than most take no part.
    """
    usable = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        .where("vec_id is not null and vector is not null")
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    )
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = usable.where(F.size("vector") == (sizes["size"] if sizes else 0))
    sample = usable.orderBy(F.xxhash64("vec_id", F.lit(3)), "vec_id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    directions = _directions(_matrix(sample)) if len(sample) else np.zeros((0, 1))
    tree = grow_tree(directions)
    leaves = calibrated_leaves(tree, directions, k, recall)

    def placed(found: pa.Array) -> pa.Array:
        return pa.array(tree.place(_directions(_matrix(found))) if len(found) else [], pa.int32())

    def visited(found: pa.Array) -> pa.Array:
        return pa.array([tree.visit(x, leaves, k + 1) for x in _directions(_matrix(found))] if len(found) else [], pa.list_(pa.int32()))

    for function in (placed, visited):
        function.__annotations__ = {"found": pa.Array, "return": pa.Array}
    indexed = written(usable.withColumn("leaf", F.arrow_udf(placed, "int")("vector")), "nearest-index")
    asked = written(usable.where(queries).dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), "vector", F.explode(F.arrow_udf(visited, "array<int>")("vector")).alias("leaf")), "nearest-queries")

    # Large leaves, and leaves that many queries visit, are split into blocks on both sides.
    blocks = written(
        indexed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("parts"))
        .join(asked.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("shifts")), "leaf"),
        "nearest-blocks",
    )
    part, shift = F.pmod(F.xxhash64("vec_id"), F.col("parts")), F.pmod(F.xxhash64("query_id"), F.col("shifts"))
    others = indexed.join(blocks, "leaf").select("leaf", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("shifts") - 1)).alias("shift"), "vec_id", "vector")
    asking = asked.join(blocks, "leaf").select("leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), shift.alias("shift"), "query_id", "vector")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        return _nearest_in_block(left, right, k)

    block = ["leaf", "part", "shift"]
    found = asking.groupBy(*block).cogroup(others.groupBy(*block)).applyInArrow(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
