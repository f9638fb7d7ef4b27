"""Quality rules: a learned decision list over simple statistics of each text.

Rules are learned by sequential covering. On two thirds of the labelled documents a
rule grows condition by condition (a statistic above or below a threshold) until
it covers no good document; on the other third it is pruned back to the conditions that
hold up. Documents it covers are set aside and the next rule is learned from the
rest. The list becomes one ordered Spark conditional, readable in the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from momoflow.llm.learning import labelled_sample, learnable_labels
from momoflow.llm.tables import written
from momoflow.llm.textbatch import TOKEN_BYTES, TextSlice, find_words, line_spans, mixed, ngram_hashes, text_slices
from momoflow.sources.tables import read_table

#: Labelled documents of each class to learn from, at most.
TRAINING_DOCUMENTS = 5000
THRESHOLDS = 40
MIN_PRECISION = 0.9
MIN_COVERED = 3

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CONTINUED = (np.arange(256) & 0xC0) == 0x80

#: Numerator and denominator of each statistic that rules may test.
RATIOS = {
    "words": ("n_words", None),
    "word length": ("word_chars", "n_words"),
    "symbols per word": ("n_symbols", "n_words"),
    "repeated words": ("n_repeat_words", "n_words"),
    "repeated lines per word": ("n_dup_lines", "n_words"),
}


def slice_statistics(part: TextSlice) -> np.ndarray:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    words = find_words(part)

    def per_text(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks)])
        return sums[at[1:]] - sums[at[:-1]]

    def repeated(keys: np.ndarray) -> np.ndarray:
        """Which keys equal an earlier one, and which have any equal."""
        _, first, which, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        later = np.ones(len(keys), bool)
        later[first] = False
        return later, counts[which] > 1

    windows, first_window = ngram_hashes(words, 3)
    text = np.repeat(np.arange(len(part)), np.diff(first_window))
    covered = np.zeros(len(words.hash) + 1, bool)
    if len(windows):
        start = np.arange(len(windows)) + np.repeat(words.first[:-1] - first_window[:-1], np.diff(first_window))
        start = start[repeated(windows + mixed(text.astype(np.uint64)))[1]]
        for k in range(3):
            covered[start + k] = True
    begins, ends, first_line = line_spans(part)
    with_word = np.searchsorted(words.start, ends) > np.searchsorted(words.start, begins)
    lines = np.flatnonzero(with_word)
    text = np.repeat(np.arange(len(part)), np.diff(first_line))
    twice = np.zeros(len(begins), bool)
    twice[lines] = repeated(words.spans(begins[lines], ends[lines]) + mixed(text[lines].astype(np.uint64)))[0]
    return np.column_stack([
        np.diff(words.first),
        per_text(TOKEN_BYTES[part.data] & ~_CONTINUED[part.data], part.offsets),
        per_text(_SYMBOLS[part.data], part.offsets),
        per_text(twice, first_line),
        per_text(covered[:-1], words.first),
    ])


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_statistics(text: Column) -> Column:
    """Struct of the statistics of a whole text; all 0 for null."""

    def measured(texts: pa.Array) -> pa.Array:
        parts = [slice_statistics(part) for part in text_slices(texts)]
        values = np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)), np.int64)
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in values.T], names=STATISTICS)

    measured.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(measured, ", ".join(f"{name} long" for name in STATISTICS))(text.cast("string"))


@dataclass(frozen=True)
class Condition:
    """A statistic of RATIOS at least (or at most) a threshold."""

    statistic: str
    at_least: bool
    threshold: float

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        found = values[self.statistic]
        return found >= self.threshold if self.at_least else found <= self.threshold

    def column(self) -> Column:
        over, under = RATIOS[self.statistic]
        found = F.col(over) / (F.greatest(F.col(under), F.lit(1)) if under else F.lit(1))
        return found >= self.threshold if self.at_least else found <= self.threshold


def _covered(rule: list[Condition], values: dict[str, np.ndarray]) -> np.ndarray:
    found = np.ones(len(next(iter(values.values()))), bool)
    for condition in rule:
        found &= condition.covers(values)
    return found


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Add the condition of most information gain until no good document is covered."""
    rule, inside = [], np.ones(len(bad), bool)
    while (inside & ~bad).any():
        before = np.log2((bad & inside).sum() / inside.sum())
        best = (0.0, None)
        for name, found in values.items():
            for limit in np.unique(np.quantile(found[inside & bad], np.linspace(0, 1, THRESHOLDS))):
                for at_least in (True, False):
                    condition = Condition(name, at_least, float(limit))
                    chosen = inside & condition.covers(values)
                    hits = (chosen & bad).sum()
                    if hits:
                        best = max(best, (hits * (np.log2(hits / chosen.sum()) - before), condition), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].covers(values)
    return rule


def learn_rules(rows: pd.DataFrame) -> list[list[Condition]]:
    """Rules that find bad documents among `rows` (the statistics and label, 0 for bad)."""
    values = {name: rows[over].to_numpy(float) / (np.maximum(rows[under].to_numpy(float), 1) if under else 1) for name, (over, under) in RATIOS.items()}
    bad = rows["label"].to_numpy() == 0
    growing = np.arange(len(rows)) % 3 > 0
    left, rules = np.ones(len(rows), bool), []
    while (bad & left & growing).sum() >= MIN_COVERED:
        use = left & growing
        rule = _grow({name: found[use] for name, found in values.items()}, bad[use])

        def worth(n: int) -> tuple[float, int]:
            chosen = _covered(rule[:n], values) & left & ~growing
            return ((chosen & bad).sum() - (chosen & ~bad).sum()) / max(chosen.sum(), 1), -n

        rule = rule[: max(range(1, len(rule) + 1), key=worth)] if rule else rule
        chosen = _covered(rule, values) & left
        if not rule or (chosen & bad).sum() < MIN_COVERED or (chosen & bad).sum() < MIN_PRECISION * chosen.sum():
            break
        rules.append(rule)
        left &= ~chosen
    return rules


def rule_column(rules: list[list[Condition]]) -> Column:
    """False where a rule finds the text bad, else true: the ordered list as one expression."""
    if not rules:
        return F.lit(True)
    verdict = None
    for rule in rules:
        found = rule[0].column()
        for condition in rule[1:]:
            found = found & condition.column()
        verdict = F.when(found, F.lit(False)) if verdict is None else verdict.when(found, F.lit(False))
    return verdict.otherwise(F.lit(True))


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of each document and whether to keep it.

    `documents` needs doc_id and text, `labels` doc_id and quality. A text of fewer
    than 50 words, or with over half of its words in repeated 3-word windows, fails
    at once (base_failed). The learned list decides on the others; it learns from
    those alone, and keeps all where no label tells good from bad. Null texts have no
    words. Other columns are ignored; repeated rows stay repeated.
    """
    measured = documents.select("doc_id", text_statistics(F.col("text")).alias("found")).select("doc_id", "found.*")
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    statistics = written(measured.withColumn("base_failed", failed), "rule-statistics")
    sample = labelled_sample(learnable_labels(labels, "quality"), TRAINING_DOCUMENTS)
    rows = statistics.where(~F.col("base_failed")).join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").select(*STATISTICS, "label").toPandas()
    return statistics.withColumn("kept", ~F.col("base_failed") & rule_column(learn_rules(rows)))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
