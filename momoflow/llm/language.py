"""Language of texts by a mixture over languages, fitted to each text.

Every word gets a likelihood under each language from the language's letter trigrams.
Expectation-maximisation then finds the proportions of languages that explain
the text's words best. More languages always explain more, so the set of
languages is chosen by likelihood less a penalty per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from momoflow.llm.tables import in_fold
from momoflow.llm.textbatch import LETTER_BYTES, LOWER, TextSlice, find_words, text_slices
from momoflow.sources.tables import read_table

#: Documents of each language to learn from, about.
TRAINING_DOCUMENTS = 1500
TRIGRAM_BITS = 15
ITERATIONS = 8
UNDETERMINED = "und"
#: A dash, quote, emoji, digit or other character outside ASCII that is no letter, with the marks on it.
NO_LETTER = r"[^\p{L}\p{M}\x00-\x7F]\p{M}*"


def _lettered(text: Column) -> Column:
    """`text` with only letters outside ASCII, as its words are found by bytes; null without any letter."""
    text = text.cast("string")
    return F.when(text.rlike(r"\p{L}"), F.regexp_replace(text, NO_LETTER, " "))


def _trigrams(part: TextSlice) -> np.ndarray:
    """For each byte a slot of the trigram around it, with word ends as one symbol."""
    letters = np.zeros(len(part.data) + 2, np.uint32)
    letters[1:-1] = np.where(LETTER_BYTES[part.data], LOWER[part.data], 0)
    code = letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA6B) ^ letters[2:] * np.uint32(0xC2B2AE35)
    code ^= code >> np.uint32(15)
    return (code * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - TRIGRAM_BITS)


@dataclass
class LanguageModel:
    """Log-probabilities of trigram slots (rows) by language (columns)."""

    languages: list[str]
    logs: np.ndarray

    def mixtures(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: language proportions (0 outside the chosen set), their number, and whether it has a word."""
        shares = np.zeros((len(part), len(self.languages)))
        words = find_words(part, LETTER_BYTES, LOWER)
        some = np.flatnonzero(np.diff(words.first) > 0)
        if not len(some) or not self.languages:
            return shares, np.zeros(len(part), int), np.zeros(len(part), bool)
        slots = _trigrams(part)
        fit = np.empty((len(words.start), len(self.languages)))
        for column in range(len(self.languages)):
            sums = np.concatenate([[0.0], np.cumsum(self.logs[slots, column])])
            fit[:, column] = sums[words.end] - sums[words.start]
        top = fit.max(1, keepdims=True)
        likely = np.exp(np.maximum(fit - top, -30))
        first, count = words.first[some], np.diff(words.first)[some]
        text = np.repeat(np.arange(len(some)), count)
        found = np.full((len(some), len(self.languages)), 1 / len(self.languages))
        for _ in range(ITERATIONS):
            each = found[text] * likely
            each /= each.sum(1, keepdims=True)
            found = np.add.reduceat(each, first) / count[:, None]
        order = np.argsort(-found, axis=1, kind="stable")
        best, size = np.full(len(some), -np.inf), np.ones(len(some), int)
        kept, explained, word = np.zeros(len(some)), np.zeros(len(text)), np.arange(len(text))
        for n in range(1, len(self.languages) + 1):
            added = order[:, n - 1]
            share = found[np.arange(len(some)), added] + 1e-12
            kept += share
            explained += share[text] * likely[word, added[text]]
            value = np.add.reduceat(np.log(explained), first) - count * np.log(kept) - (n - 1) * np.log(count + 1) * 2
            better = value > best
            best[better], size[better] = value[better], n
        rank = np.empty_like(order)
        np.put_along_axis(rank, order, np.broadcast_to(np.arange(order.shape[1]), order.shape), 1)
        found = np.where(rank < size[:, None], found, 0)
        shares[some] = found / found.sum(1, keepdims=True)
        sizes, has_word = np.zeros(len(part), int), np.zeros(len(part), bool)
        sizes[some], has_word[some] = size, True
        return shares, sizes, has_word


def train_languages(documents: DataFrame) -> LanguageModel:
    """Learn trigrams of each language from `documents` (doc_id, text, lang).

    Only rows with a language and a crc32 of the id that isn't 2 modulo 4 count, about
    `TRAINING_DOCUMENTS` of each language, chosen by a hash of the id.
    """
    known = documents.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    known = known.where("lang is not null and text is not null and doc_id is not null").where(~in_fold(F.col("doc_id"), 4, 2))
    sizes = {row.lang: row.n for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << TRIGRAM_BITS, 0)))
    part = F.element_at(F.map_from_arrays(F.lit(languages), F.lit([min(1.0, TRAINING_DOCUMENTS / sizes[x]) for x in languages])), F.col("lang"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(5)), 12) / float(1 << 52)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), 1 << TRIGRAM_BITS), np.int64)
        number = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            names, row = batch.column("lang").to_pylist(), 0
            for texts in text_slices(batch.column("text")):
                slots, inside = _trigrams(texts), LETTER_BYTES[texts.data]
                for i, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
                    totals[number[names[row + i]]] += np.bincount(slots[a:b][inside[a:b]], minlength=1 << TRIGRAM_BITS)
                row += len(texts)
        language, slot = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(language.astype(np.int32)), pa.array(slot.astype(np.int32)), pa.array(totals[language, slot])], names=["language", "slot", "n"])

    rows = known.where(draw < part).select(_lettered(F.col("text")).alias("text"), "lang").mapInArrow(count, "language int, slot int, n long").groupBy("language", "slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((1 << TRIGRAM_BITS, len(languages)), 0.5)
    counts[rows["slot"], rows["language"]] += rows["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(0)))


def detect_language(model: LanguageModel, text: Column) -> Column:
    """Struct of a text's main language, its proportion, and all languages found in it.

    A null text and one without a letter are "und" with score 0.
    """
    names = np.array([*model.languages, UNDETERMINED], object)

    def detected(texts: pa.Array) -> pa.Array:
        main, score, found = [], [], []
        for part in text_slices(texts):
            shares, sizes, has_word = model.mixtures(part)
            if not shares.shape[1]:
                shares = np.zeros((len(part), 1))
            main += np.where(has_word, shares.argmax(1), len(names) - 1).tolist()
            score.append(shares.max(1))
            found += [row[:n] for row, n in zip(np.argsort(-shares, axis=1, kind="stable").tolist(), sizes.tolist())]
        languages = pa.array([[names[i] for i in row] for row in found], pa.list_(pa.string()))
        return pa.StructArray.from_arrays([pa.array(names[main], pa.string()), pa.array(np.concatenate(score) if score else [], pa.float64()), languages], names=["lang", "score", "languages"])

    detected.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(detected, "lang string, score double, languages array<string>")(_lettered(text))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document and all languages in it, with whether the document was held out of learning."""
    documents = read_table(spark, data_dir, "documents")
    found = detect_language(train_languages(documents), F.col("text"))
    return documents.select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), found.alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages")
