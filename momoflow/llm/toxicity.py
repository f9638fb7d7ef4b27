"""Toxicity of texts from two Kneser-Ney language models, one of toxic and one of
ordinary documents.

Each model gives a word's probability after the word before it. As in Kneser-Ney
smoothing, an expression counts once per distinct context (the word before the
expression), so that copied passages and repeated words weigh no more than a single
use. A class keeps only what exceeds a discount and a multiple of the other
class's count. The rest backs off from pairs of words to single words, from those to
their stems, which catches inflected forms that are rarely seen, and from stems
to counts that both classes share:

    P(word | before) = own(before, word) / all(before) + rest(before) * P(word)

`own` is what a class keeps of a count and `rest` the share it gives up. A rare word
therefore says nothing, and the vocabulary of a language that one class happens to use
more often says nothing either.

The difference of both log-likelihoods of a text is normalised by its length, and a
logistic curve fitted on other documents turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from momoflow.llm.learning import fit_logistic, labelled_texts, learnable_labels, scored_column
from momoflow.llm.tables import in_fold, written
from momoflow.llm.textbatch import LETTER_BYTES, LOWER, TextSlice, Words, find_words, mixed, text_slices
from momoflow.sources.tables import read_table

DISCOUNT = 6.0
#: A class's own count is what exceeds this many times the other class's.
OTHER_CLASS_FACTOR = 3.0
STEM_BYTES = 6
#: Texts are counted in slices of so many bytes: more triples repeat within a larger one.
COUNTED_BYTES = 1 << 22
#: The bits of a word's hash that are those of its stem.
STEM_BITS = -(1 << 24)


STEMS, WORDS, PAIRS, FIRST_WORDS = range(4)


def _before(words: Words, steps: int) -> np.ndarray:
    """The hash of the word so many places before each word; 0 where its text has none."""
    found, place = np.roll(words.hash, steps), np.arange(len(words.hash)) - np.repeat(words.first[:-1], np.diff(words.first))
    return np.where(place < steps, np.uint64(0), found)


def _stems_and_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word's stem and of the word; the latter has the stem's in its upper 40 bits."""
    upper = np.array(STEM_BITS).view(np.uint64)
    stems = words.stems(STEM_BYTES) & upper
    return stems, stems | (words.hash & ~upper)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(word + mixed(before + np.uint64(1)))


def _word_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct triples of consecutive words in each slice of (text, label): hashes of the middle
    word (`before`) and of the last one (`unit`), and as `context` 31 bits of the first one's hash and
    the label. At a text's start, hashes of missing words are 0."""
    for batch in batches:
        labels, row = batch.column("label").to_numpy(zero_copy_only=False), 0
        for part in text_slices(batch.column("text"), COUNTED_BYTES):
            words = find_words(part, LETTER_BYTES, LOWER)
            label = np.repeat(labels[row : row + len(part)], np.diff(words.first)).astype(np.uint64)
            row += len(part)
            before, context = _before(words, 1), (_before(words, 2) >> np.uint64(33) << np.uint64(1)) + label
            unit = _stems_and_words(words)[1]
            pair = _pair(before, unit)
            _, at = np.unique(mixed(pair + mixed(context)), return_index=True)
            at = at[np.argsort(pair[at])]  # equal pairs side by side compress better
            columns = [before[at].view(np.int64), unit[at].view(np.int64), context[at].astype(np.uint32).view(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["before", "unit", "context"])


def _context_counts(texts: DataFrame) -> DataFrame:
    """(level, before, unit, toxic, ordinary): in how many distinct contexts each class has an expression.

    `before` is 0 but for pairs, of which only those above the discount are listed; FIRST_WORDS
    has the sums of all pairs by their first word. The triples are shuffled once: rows of one
    `before` and `stem` share a partition, which holds all that any of the counts must tell apart.
    """
    stem = F.col("unit").bitwiseAND(STEM_BITS)
    triples = texts.mapInArrow(_word_triples, "before long, unit long, context int").repartition("before", stem).withColumn("stem", stem).distinct()
    is_toxic = F.col("context").bitwiseAND(1) == 1
    pairs = triples.groupBy("before", "stem", "unit").agg(F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("ordinary"))
    stems = pairs.groupBy("before", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    contexts = [F.count_if(F.col(name) > 0).alias(name) for name in ("toxic", "ordinary")]
    levels = {
        STEMS: stems.groupBy(F.col("stem").alias("unit")).agg(*contexts),
        WORDS: pairs.groupBy("unit").agg(*contexts),
        PAIRS: pairs.where(F.greatest("toxic", "ordinary") > DISCOUNT),
        FIRST_WORDS: pairs.groupBy(F.col("before").alias("unit")).agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")),
    }
    listed = [rows.select(F.lit(level).alias("level"), (F.col("before") if level == PAIRS else F.lit(0).cast("long")).alias("before"), "unit", "toxic", "ordinary") for level, rows in levels.items()]
    return reduce(DataFrame.unionAll, listed)


@dataclass
class Table:
    """Two numbers, toxic and ordinary, for each of some expressions, sorted by hash."""

    units: np.ndarray
    values: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """One row per hash; zeros for unknown expressions."""
        if not len(self.units):
            return np.zeros((len(hashes), 2))
        at = np.minimum(np.searchsorted(self.units, hashes), len(self.units) - 1)
        return np.where((self.units[at] == hashes)[:, None], self.values[at], 0.0)


def _table(units: np.ndarray, values: np.ndarray) -> Table:
    order = np.argsort(units)
    return Table(units[order], values[order])


@dataclass
class ToxicityModel:
    """`own` holds, by level, the probability that each class keeps for an expression, divided
    by the word's (or stem's) shared probability; `given` the share it gives up at the two
    lower levels, and `kept` the share it doesn't give up after each first word of a pair."""

    own: list[Table]
    given: np.ndarray
    kept: Table
    weights: np.ndarray

    def likelihoods(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(toxic, ordinary) log-probability of each word after the one before it, less the
        log of the word's shared probability; and a hash of the expression that it rests on."""
        before, (stem, word) = _before(words, 1), _stems_and_words(words)
        pair = _pair(before, word)
        found = self.own[STEMS].of(stem) + self.given[STEMS]
        found = self.own[WORDS].of(word) + self.given[WORDS] * found
        own = self.own[PAIRS].of(pair)
        return np.log(own + (1 - self.kept.of(before)) * found), np.where(own.any(1), pair, word)

    def evidence(self, part: TextSlice) -> np.ndarray:
        """Per text: the difference of both log-likelihoods over its distinct expressions, as it is
        and normalised in two ways by the number of words, and the log of that number.

        The difference that every word without evidence has is left out.
        """
        words = find_words(part, LETTER_BYTES, LOWER)
        likelihoods, expression = self.likelihoods(words)
        text, length = words.text(), np.diff(words.first)
        ratios = likelihoods[:, 0] - likelihoods[:, 1] - np.diff(np.log(self.given[:, ::-1])).sum()
        telling = np.flatnonzero(np.abs(ratios) > 1e-9)
        _, first = np.unique(mixed(expression[telling] + mixed(text[telling].astype(np.uint64))), return_index=True)
        telling = telling[first]
        total = np.bincount(text[telling], ratios[telling], minlength=len(part))
        return np.column_stack([total / np.maximum(length, 1), total / np.sqrt(np.maximum(length, 1)), total, np.log1p(length)])

    def score(self, part: TextSlice) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.evidence(part) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def language_models(texts: DataFrame) -> ToxicityModel:
    """Both models from `texts` (text, label 1 for toxic or 0), still without weights of the logistic curve.

    Only expressions above the discount leave the executors.
    """
    counts = written(_context_counts(texts), "toxicity-counts")
    sums = counts.groupBy("level").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).collect()
    totals = {row.level: (max(row.toxic, 1), max(row.ordinary, 1)) for row in sums}
    totals[PAIRS] = totals.get(FIRST_WORDS, (1, 1))

    def kept(level: int) -> DataFrame:
        """Counts as if both classes had the same total, what each class keeps, and what both share."""
        toxic_total, ordinary_total = totals.get(level, (1, 1))
        smaller = min(toxic_total, ordinary_total)
        toxic, ordinary = F.col("toxic") * (smaller / toxic_total), F.col("ordinary") * (smaller / ordinary_total)
        return counts.where(F.col("level") == level).select(
            "before", "unit", toxic.alias("toxic"), ordinary.alias("ordinary"), (F.least(toxic, ordinary) + DISCOUNT).alias("shared"),
            F.greatest(toxic - ordinary * OTHER_CLASS_FACTOR - DISCOUNT, F.lit(0.0)).alias("own_toxic"),
            F.greatest(ordinary - toxic * OTHER_CLASS_FACTOR - DISCOUNT, F.lit(0.0)).alias("own_ordinary"),
        )

    both, telling = ["own_toxic", "own_ordinary"], "own_toxic > 0 or own_ordinary > 0"
    own, given, shared_total = [], np.ones((2, 2)), 1.0
    for level in (STEMS, WORDS):
        known = kept(level)
        total, shared_total, *used = known.agg(*[F.coalesce(F.sum(name), F.lit(0.0)) for name in ("toxic", "shared", *both)]).first()
        total = max(total, 1e-9)
        given[level] = 1 - np.array(used) / total
        rows = known.where(telling).toPandas()
        own.append(_table(rows["unit"].to_numpy(np.int64).view(np.uint64), rows[both].to_numpy(float) / total * shared_total / rows[["shared"]].to_numpy(float)))

    after = kept(FIRST_WORDS).select(F.col("unit").alias("before"), F.col("toxic").alias("all_toxic"), F.col("ordinary").alias("all_ordinary"))
    rows = kept(PAIRS).where(telling).select("before", "unit", *both).join(after, "before").join(kept(WORDS).select("unit", "shared"), "unit").toPandas()
    before, unit = (rows[name].to_numpy(np.int64).view(np.uint64) for name in ("before", "unit"))
    share = rows[both].to_numpy(float) / np.maximum(rows[["all_toxic", "all_ordinary"]].to_numpy(float), 1e-9)
    own.append(_table(_pair(before, unit), share * shared_total / rows[["shared"]].to_numpy(float)))
    first, place = np.unique(before, return_inverse=True)
    used = np.column_stack([np.bincount(place, share[:, i], minlength=len(first)) for i in (0, 1)])
    return ToxicityModel(own, given, Table(first, used), np.zeros(5))


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from `documents` (doc_id, text) and `labels` (doc_id, toxic).

    Labels count only where crc32 of the id modulo 5 is not 0. All documents of remainders 1
    to 3 give the expression counts, all of 4 the logistic curve. Without labelled documents of both
    classes every text scores the share of toxic labels, or 0 without any label.
    """
    known = learnable_labels(labels, "toxic")
    curve = in_fold(F.col("doc_id"), 5, 4)
    model = language_models(labelled_texts(documents, known.where(~curve)))
    measures = ["mean", "root", "total", "length"]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [model.evidence(part) for part in text_slices(batch.column("text"))]
            if values:
                yield pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, np.concatenate(values).T)], names=["label", *measures])

    evidence = labelled_texts(documents, known.where(curve)).mapInArrow(measured, "label int, mean double, root double, total double, length double")
    rows = written(evidence, "toxicity-evidence")
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    if 0 < share < 1:
        model.weights = fit_logistic(rows, measures)
    else:
        share = np.clip(share, 1e-9, 1 - 1e-9)
        model.weights[-1] = np.log(share / (1 - share))
    return model


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic; null and empty texts get the score of no words."""
    return scored_column(model.score, text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with whether its label was held out of learning."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity(documents, read_table(spark, data_dir, "labels"))
    score = toxicity_score(model, F.col("text"))
    return documents.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
