"""Labelled documents to learn from, and what the text classifiers share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from momoflow.llm.tables import in_fold
from momoflow.llm.textbatch import TextSlice, text_slices


def learnable_labels(labels: DataFrame, column: str, folds: int = 5, held_out_fold: int = 0) -> DataFrame:
    """(doc_id, label) of the rows of `labels` with a label, without the held-out fold."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull() & ~in_fold(F.col("doc_id"), folds, held_out_fold))
        .select("doc_id", F.col(column).cast("int").alias("label"))
    )


def labelled_sample(labels: DataFrame, per_class: int) -> DataFrame:
    """At most `per_class` rows of each of the labels 0 and 1 in `labels` (doc_id, label).

    Rows are taken in the order of a hash of their id, so the sample is stable.
    """
    order = F.xxhash64("doc_id", F.lit(11))
    classes = [labels.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class) for value in (0, 1)]
    return classes[0].unionAll(classes[1]).dropDuplicates(["doc_id"])


def joined_sample(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """(text, label) of the documents named in `sample`, which is small by construction."""
    texts = documents.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(sample), F.col("id") == F.col("doc_id")).select("text", "label")


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, label) of every document with a label 0 or 1 in `labels` (doc_id, label); the larger one, if several.

    A label takes a few bytes, so labels go to the texts.
    """
    known = labels.where(F.col("label").isin(0, 1)).groupBy(F.col("doc_id").alias("id")).agg(F.max("label").alias("label"))
    return documents.join(F.broadcast(known), F.col("doc_id") == F.col("id")).select(F.col("text").cast("string").alias("text"), known["label"])


def scored_column(score: Callable[[TextSlice], np.ndarray], text: Column) -> Column:
    """A number from 0 to 1 for each whole text, computed slice by slice."""

    def scored(texts: pa.Array) -> pa.Array:
        parts = [score(part) for part in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    scored.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(scored, "double")(text.cast("string"))


def fit_logistic(rows: DataFrame, features: list[str], ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights (the last one constant) of a logistic regression of `label` on `features`, by Newton's method.

    Each step adds up slope and curvature over all rows on the executors; tasks send back only their sums.
    The ridge applies to features of mean 0 and spread 1.
    """
    measures = rows.agg(*[F.avg(name) for name in features], *[F.stddev_pop(name) for name in features]).first()
    centre, spread = np.array(measures, float).reshape(2, -1) + [[0.0], [1e-9]]
    width = len(features) + 1
    weights = np.zeros(width)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + width + width * width)
        for batch in batches:
            x = np.column_stack([(batch.column(name).to_numpy() - c) / s for name, c, s in zip(features, centre, spread)] + [np.ones(len(batch))])
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x
            total += np.concatenate([[len(x)], x.T @ (p - batch.column("label").to_numpy()), curve.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["sums"])

    for _ in range(steps):
        total = np.sum([row.sums for row in rows.select("label", *features).mapInArrow(sums, "sums array<double>").collect()], axis=0)
        slope, curve = total[1 : width + 1] / total[0], total[width + 1 :].reshape(width, width) / total[0]
        change = np.linalg.solve(curve + ridge * np.eye(width), slope + ridge * weights)
        weights = weights - change
        if np.abs(change).max() < 1e-9:
            break
    return np.append(weights[:-1] / spread, weights[-1] - (weights[:-1] * centre / spread).sum())
