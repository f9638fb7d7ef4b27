"""Spelling variants against comparing all pairs of words. All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from momoflow.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def all_pairs(texts, min_letters=7):
    lowered = ("".join(c.lower() if c.isascii() else c for c in text or "") for text in texts)
    counts = Counter(word for text in lowered for word in re.findall("[A-Za-zÀ-ÿ]+", text) if len(word) >= min_letters)
    counts = {word: n for word, n in counts.items() if n >= 2}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def misspelt(word, draw, letters="abeé×Éz"):
    at = draw.randrange(len(word))
    return draw.choice([word[:at] + word[at + 1 :], word[:at] + draw.choice(letters) + word[at + 1 :], word[:at] + draw.choice(letters) + word[at:]])


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    syllables = ["ba", "ra", "no", "ab", "é", "É", "ti", "on", "a"]
    words = ["".join(draw.choices(syllables, k=draw.randint(4, 7))) for _ in range(60)]
    out = []
    for word in words:
        once = misspelt(word, draw)
        out += [word] * draw.choice([2, 30, 400]) + [once] * draw.choice([2, 3, 30]) + [misspelt(once, draw)] * 2 + [word.upper()] + [misspelt(word, draw) for _ in range(6)]
    out += ["a" * 5000, "a" * 5001] * 2 + ["aaaaaaaa", "aaaaaaa"] * 3
    draw.shuffle(out)
    marks = [" ", "-", "1", "’", "\n", "ÿ ", "漢"]
    return [None, ""] + ["".join(word + draw.choice(marks) for word in out[i : i + 20]) for i in range(0, len(out), 20)]


@pytest.mark.parametrize("one_in", [1000, 2])
def test_equals_all_pairs(spark, texts, monkeypatch, one_in):
    """With every second word sampled, words lie in many units, and pairs cross their borders."""
    monkeypatch.setattr(spelling, "SAMPLE_ONE_IN", one_in)
    monkeypatch.setattr(spelling, "SAMPLED_LEAF", 6 if one_in == 2 else 48)
    documents = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, word string, n int").repartition(4)
    found = [tuple(row) for row in spelling.spelling_variants(documents).collect()]
    assert len(found) == len(set(found))
    assert set(found) == all_pairs(texts)
    assert any(form and root != form for _, form, root, *_ in found)


def test_tree_search_finds_every_near_word():
    draw = random.Random(3)
    words = sorted({"".join(draw.choices("abcdé", k=8)) for _ in range(3000)})
    shorter = sorted({"".join(draw.choices("abcdé", k=7)) for _ in range(500)})
    codes = spelling.letter_codes(pa.array(words), 8)
    for searching in (words[:500], shorter):
        a, b = spelling.near_pairs(spelling.letter_codes(pa.array(searching), len(searching[0])), codes)
        found = set(zip(a.tolist(), b.tolist()))
        assert len(found) == len(a)
        assert found == {(i, j) for i, word in enumerate(searching) for j, other in enumerate(words) if one_edit(word, other)}
    assert np.array_equal(spelling.letter_counts(codes).sum(1), np.full(len(words), 8))


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    assert spelling.spelling_variants(no_documents).count() == 0
    assert spelling.spelling_variants(odd_documents).count() > 0
