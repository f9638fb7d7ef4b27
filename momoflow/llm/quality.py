"""Quality of documents from a linear-chain conditional random field over lines.

Each line is good or bad. What speaks for either are measures of the line and of the
lines before and after it (repetition, symbols, capitals, word lengths), and how
often a label follows another. Forward-backward gives each line's probability of being
good; a document's quality is their mean, weighted by line length.

Lines learn from document labels: a training document's lines all carry its label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from momoflow.llm.chain_field import fit_field, good_marginals
from momoflow.llm.learning import joined_sample, labelled_sample, learnable_labels, scored_column
from momoflow.llm.tables import in_fold
from momoflow.llm.textbatch import LOWER, TOKEN_BYTES, TextSlice, find_words, line_spans, text_slices
from momoflow.sources.tables import read_table

#: Labelled documents of each class to learn from, at most, and the longest text among them.
TRAINING_DOCUMENTS = 1500
TRAINING_CHARACTERS = 50_000

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>{}[]\\^~=_+", np.uint8))
_CAPITALS = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)
_DIGITS = (np.arange(256) >= 0x30) & (np.arange(256) <= 0x39)
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!?", np.uint8))


def line_features(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of every line with those of its neighbours, line lengths in bytes
    plus one, and each text's first line. Every text has at least one line."""
    data = part.data
    begins, ends, first = line_spans(part)
    words = find_words(part, TOKEN_BYTES, LOWER)
    low, high = np.searchsorted(words.start, begins), np.searchsorted(words.start, ends)
    n_words = np.maximum(high - low, 1)
    size = np.maximum(ends - begins, 1)

    def share(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data])])
        return sums[ends] - sums[begins]

    def repeated(distance: int) -> np.ndarray:
        same = np.zeros(len(words.hash) + 1, np.int64)
        if len(words.hash) > distance:
            hit = (words.hash[distance:] == words.hash[:-distance]) & (words.text()[distance:] == words.text()[:-distance])
            same[distance + 1 :] = hit
        sums = np.cumsum(same)
        return (sums[high] - sums[low]) / n_words

    own = np.column_stack([
        np.minimum(share(_SYMBOLS) / n_words, 3), share(_CAPITALS) / size, np.minimum(share(_MARKS) / n_words, 3), share(_DIGITS) / size,
        repeated(1), np.maximum(repeated(2), repeated(3)), np.log1p(high - low), np.minimum(size / n_words, 40) / 10,
    ])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]], after[first[1:] - 1] = own[first[:-1]], own[first[1:] - 1]
    return np.column_stack([own, before, after, np.ones(len(own))]), ends - begins + 1.0, first


@dataclass
class LineField:
    """Weights of the field; scores are those of "good", as "bad" is fixed at 0."""

    weights: np.ndarray
    moves: np.ndarray

    def score(self, part: TextSlice) -> np.ndarray:
        """Length-weighted probability that a text's lines are good."""
        x, size, first = line_features(part)
        good = good_marginals(np.column_stack([np.zeros(len(x)), x @ self.weights]), self.moves, first)[0][:, 1]
        return np.clip(np.add.reduceat(good * size, first[:-1]) / np.add.reduceat(size, first[:-1]), 0, 1)


def train_quality(documents: DataFrame, labels: DataFrame) -> LineField:
    """Learn from `documents` (doc_id, text) and `labels` (doc_id, quality).

    Labels count only where crc32 of the id modulo 5 is not 0. Without labelled
    documents of both classes every text scores 0.5.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, row = batch.column("label"), 0
            for part in text_slices(batch.column("text")):
                x, _, first = line_features(part)
                rows = [x[a:b].astype("<f4").tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([labels.slice(row, len(part)), pa.array(rows, pa.binary())], names=["label", "lines"])
                row += len(part)

    sample = joined_sample(documents, labelled_sample(learnable_labels(labels, "quality"), TRAINING_DOCUMENTS))
    rows = sample.where(F.length("text") <= TRAINING_CHARACTERS).mapInArrow(measured, "label int, lines binary").collect()
    width = line_features(TextSlice(np.zeros(0, np.uint8), np.zeros(2, np.int64)))[0].shape[1]
    if len({row.label for row in rows}) < 2:
        return LineField(np.zeros(width), np.zeros((2, 2)))
    lines = [np.frombuffer(row.lines, "<f4").reshape(-1, width) for row in rows]
    counts = np.array([len(x) for x in lines])
    label = np.repeat([row.label for row in rows], counts)
    return LineField(*fit_field(np.concatenate(lines).astype(float), label, np.concatenate([[0], np.cumsum(counts)])))


def quality_score(model: LineField, text: Column) -> Column:
    """Quality of a text from 0 to 1; null and empty texts get the score of one empty line."""
    return scored_column(model.score, text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with whether its label was held out of learning."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality(documents, read_table(spark, data_dir, "labels"))
    score = quality_score(model, F.col("text"))
    return documents.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
