"""The class-conditional language models against a plain calculation, on made-up texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from momoflow.llm import toxicity
from momoflow.llm.learning import fit_logistic
from momoflow.llm.textbatch import LETTER_BYTES, LOWER, find_words, text_slices

VOCABULARY = "the river old mill bread cellar boats church planks fisher fisherman fishermen blockhead nitwit go away".split()


def plain_models(texts):
    """A function of (before, word) giving the log-probability of the word in each class, toxic first."""
    contexts = defaultdict(lambda: (set(), set()))
    for text, label in texts:
        words = text.split()
        for i, word in enumerate(words):
            one, two = (words[i - k] if i >= k else None for k in (1, 2))
            for key, context in ((("stem", word[:6]), one), (("word", word), one), (("pair", one, word), two)):
                contexts[key][1 - label].add(context)
    own, shared, count, total = {}, {}, {}, {}
    for level in ("stem", "word", "pair"):
        keys = [key for key in contexts if key[0] == level]
        sums = [sum(len(contexts[key][c]) for key in keys) for c in (0, 1)]
        total[level] = min(sums)
        for key in keys:
            count[key] = both = [len(contexts[key][c]) * total[level] / sums[c] for c in (0, 1)]
            own[key] = [max(both[c] - toxicity.OTHER_CLASS_FACTOR * both[1 - c] - toxicity.DISCOUNT, 0) for c in (0, 1)]
            shared[key] = min(both) + toxicity.DISCOUNT
        whole = sum(shared[key] for key in keys)
        for key in keys:
            shared[key] /= whole
    rest = {level: [1 - sum(own[key][c] for key in own if key[0] == level) / total[level] for c in (0, 1)] for level in ("stem", "word")}

    def likelihood(before, word):
        found = []
        for c in (0, 1):
            stem, single, pair = ("stem", word[:6]), ("word", word), ("pair", before, word)
            # What a stem's probability adds is shared out over its words by their shared probability.
            p = own[stem][c] / total["stem"] / shared[stem] * shared[single] + rest["stem"][c] * shared[single]
            p = own[single][c] / total["word"] + rest["word"][c] * p
            after = [key for key in own if key[:2] == ("pair", before)]
            everything = sum(count[key][c] for key in after)
            kept = sum(own[key][c] for key in after) / everything if everything else 0
            found.append(math.log((own[pair][c] / everything if everything else 0) + (1 - kept) * p) - math.log(shared[single]))
        return found

    return likelihood


@pytest.mark.parametrize("discount", [0.5, 2.0])
def test_likelihoods_equal_a_plain_model(spark, monkeypatch, discount):
    monkeypatch.setattr(toxicity, "DISCOUNT", discount)
    draw, texts = random.Random(8), []
    for i in range(120):
        words = draw.choices(VOCABULARY[:-4] if i % 3 else VOCABULARY, k=draw.randint(1, 25))
        texts.append((" ".join(words) + ("" if i % 3 else " old nitwit go away"), int(i % 3 == 0)))
    model = toxicity.language_models(spark.createDataFrame(texts, "text string, label int").repartition(3))
    likelihood = plain_models(texts)
    assert all(len(table.units) for table in model.own)
    for part in text_slices(pa.array([text for text, _ in texts])):
        found, _ = model.likelihoods(find_words(part, LETTER_BYTES, LOWER))
        expected = [likelihood(before, word) for text, _ in texts for before, word in zip([None, *text.split()], text.split())]
        assert np.allclose(found, expected)


def test_a_phrase_of_ordinary_words_can_be_toxic(spark):
    """"go" and "away" are as frequent in both classes; only "go away" is toxic."""
    draw, texts = random.Random(3), []
    for i in range(400):
        words = draw.choices(VOCABULARY[:10], k=30)
        for k in range(0, 30, 6):
            words[k : k + 3] = [words[k], "go", "away"] if i % 2 else ["away", words[k], "go"]
        texts.append((" ".join(words), i % 2))
    model = toxicity.language_models(spark.createDataFrame(texts, "text string, label int"))
    rude, plain = (model.evidence(next(text_slices(pa.array([text]))))[0, 2] for text in ("old mill go away river", "away mill go old river"))
    assert rude > plain + 0.5


def test_every_labelled_document_counts(spark):
    """A toxic word counts even if it is in only 400 of 6,000 toxic documents, the last in order of a hash of the id."""
    ids = spark.range(20_000).orderBy(F.xxhash64("id", F.lit(11))).collect()
    learned = [row.id for row in ids if row.id % 2 and zlib.crc32(str(row.id).encode()) % 5 in (1, 2, 3)]
    last = set(learned[-400:])
    letters = str.maketrans("0123456789", "abcdefghij")
    texts = [(i, f"{str(i).translate(letters)} {'nitwit' if i in last else 'river'}", i % 2) for i in range(20_000)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, toxic int").repartition(4)
    model = toxicity.train_toxicity(documents.select("doc_id", "text"), documents.select("doc_id", "toxic"))
    rude, plain = (model.evidence(next(text_slices(pa.array([text]))))[0, 2] for text in ("old nitwit", "old river"))
    assert rude > 1 > plain


def test_the_curve_is_a_logistic_regression_on_all_rows(spark):
    draw = np.random.default_rng(5)
    x = draw.normal([3, -1], [2, 0.1], (6000, 2))
    label = (draw.random(6000) < 1 / (1 + np.exp(-(x[:, 0] - 3 + 5 * (x[:, 1] + 1))))).astype(int)
    rows = spark.createDataFrame([(int(y), float(a), float(b)) for y, (a, b) in zip(label, x)], "label int, a double, b double").repartition(5)
    weights = fit_logistic(rows, ["a", "b"], ridge=0.0)
    error = 1 / (1 + np.exp(-(x @ weights[:2] + weights[2]))) - label
    assert np.allclose([error.mean(), *(x * error[:, None]).mean(0)], 0, atol=1e-6)
