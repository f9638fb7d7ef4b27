"""Inputs at the edge of what the text operators take. All content is made up for the tests."""

from __future__ import annotations

import os
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from momoflow.llm import main_text, nearest, packing, rules
from momoflow.llm.textbatch import text_slices


def test_text_after_self_closed_graphics_is_kept():
    html = "<div><p>one <svg/> two</p><svg><g><path/></g><text>no</text></svg><p>three<svg><use/></svg> four</p></div>"
    assert [block[0] for block in main_text.page_blocks(html)] == ["one two", "three four"]


def test_stray_tags_take_linear_time():
    start = time.process_time()
    blocks = main_text.page_blocks("<font>" * 50_000 + "<p>a</p></i>" * 50_000)
    assert len(blocks) == 50_000 and time.process_time() - start < 5


def test_repeated_query_rows_count_once(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(100)]
    vectors = spark.createDataFrame(rows + rows[:1] * 2, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [row.rank for row in found] == [1, 2, 3, 4, 5] and len({row.vec_id for row in found}) == 5


def test_special_tokens_keep_their_case():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    definition = packing.tokenizer_definition()
    texts = ["a <|endoftext|> b <|ENDOFTEXT|> A<|endoftext|>", "<|ENDOFTEXT|> x<y X<Y <|endoftext|>"]
    ids = np.concatenate([packing.WordTokenizer(definition).encode(part, 2)[0] for part in text_slices(pa.array(texts))])
    whole = Tokenizer.from_str(definition)
    assert ids.tolist() == [i for text in texts for i in [*whole.encode(text, add_special_tokens=False).ids, 2]]


def test_rules_hold_for_documents_on_a_threshold(spark):
    pairs = [(a, b) for b in range(50, 130) for a in range(1, b, 3)]
    rows = spark.createDataFrame(pairs, "n_symbols long, n_words long")
    for a, b in ((29, 50), (7, 61), (58, 100)):
        for at_least in (True, False):
            found = rows.where(rules.Condition("symbols per word", at_least, a / b).column())
            assert found.count() == sum(x / y >= a / b if at_least else x / y <= a / b for x, y in pairs)
