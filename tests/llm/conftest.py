"""Small tables that the tests of the corpus package share. All wording is made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, label int, n_words int, component string"


def sentence(words: int, seed: int, syllables: str = "ba co der en fi gla hou im ja ke lo mi na or pe") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables.split(), k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null ids, texts and sources, blank, short, repeated and long texts, and extra
    columns whose names results also use."""
    long = sentence(60_000, 1)
    texts = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one", "b"), (5, "one", "b"), (6, long, "a"), (7, long + " end", None), (None, sentence(80, 2), "b"), (8, "É ñ ß 漢字\n\n<|endoftext|> it's", ""), (9, sentence(80, 3), "b"), (9, sentence(80, 3), "b")]
    return spark.createDataFrame([(i, text, None, source, None, "x", 7, 7, "x") for i, text, source in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
