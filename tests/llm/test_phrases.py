"""Collocations against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from momoflow.llm.phrases import collocations


def plain(rows, min_count, max_words, listed):
    counts, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for length in range(1, max_words + 1):
                counts.update((lang, *words[i : i + length]) for i in range(len(words) - length + 1))
    frequent = {key: f for key, f in counts.items() if f >= min_count and len(key) > 2}
    covered = set()
    for (lang, *words), f in frequent.items():
        for length in range(2, len(words)):
            for i in range(len(words) - length + 1):
                part = (lang, *words[i : i + length])
                if 100 * f >= 50 * counts[part]:
                    covered.add(part)
    found = {}
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in covered:
            cuts = [(1_000_000 * a * a // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    return [(lang, rank + 1, phrase.decode(), -a, l, r, n[lang], -score) for lang in found for rank, (score, a, phrase, l, r) in enumerate(sorted(found[lang])[:listed])]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = ["Un", "deux", "TROIS", "é", "É", "w|w", "#", "漢字", "x", "y", "a b"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\v", "\f", ":"]
    texts = ["".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    texts += ["new york city hall", "new york city hall", None, "", "...", "word " * 40] * 8
    return [(draw.choice(["fr", "en", None]), text) for text in texts]


@pytest.mark.parametrize(("max_words", "listed"), [(3, 2000), (3, 7), (4, 2000), (2, 2000)])
def test_equals_plain_counting(spark, rows, max_words, listed):
    documents = spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, f int").repartition(5)
    found = collocations(documents, 10, max_words, listed)
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, 10, max_words, listed))


def test_large_counts_stay_exact(spark):
    """A phrase so frequent that the score's products pass 64 bits."""
    from momoflow.llm.phrases import scored_phrases

    count = 3_000_000_001
    words = spark.createDataFrame([("en", "a", count + 7), ("en", "b", count + 11)], "lang string, phrase string, f long")
    pairs = spark.createDataFrame([("en", "a b", count)], "lang string, phrase string, f long")
    assert scored_phrases({1: words, 2: pairs}, 2).first().score == 1_000_000 * count * count // ((count + 7) * (count + 11))


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    assert collocations(no_documents).count() == 0
    assert {row.lang for row in collocations(odd_documents).collect()} <= {"und"}
