"""Benchmark passages in documents, against a plain search word by word. All texts are made up for the tests."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest

from momoflow.llm.decontamination import benchmark_hits, decontaminate, document_contamination
from tests.llm.conftest import sentence

PASSAGE, OTHER = sentence(14, 71), sentence(12, 72)
ITEMS = [(1, PASSAGE), (2, PASSAGE.upper() + " more"), (10, OTHER), (3, "Short, one!"), (4, None), (5, " .. "), (None, sentence(11, 73)), (10, "second text of item ten")]
TEXTS = [
    "before " + PASSAGE.replace(" ", ", ") + " after", f"{OTHER}\n{OTHER} {PASSAGE}", "a short ONE here", sentence(11, 73), " ".join(PASSAGE.split()[:9]),
    "x " * 5000 + OTHER, "é" + PASSAGE, None, "", "?!", "second text of item ten",
]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text):
    own, hit, ids = words(text), set(), set()
    for item_id, item in ITEMS:
        item = words(item)
        length = min(len(item), 10)
        windows = [item[i : i + length] for i in range(len(item) - length + 1)] if item else []
        for at in range(len(own)):
            if own[at : at + length] in windows:
                hit |= set(range(at, at + length))
                ids |= {str(item_id)} if item_id is not None else set()
    return len(own), sorted(hit), sorted(ids)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_hits_equal_a_plain_search(spark, benchmark, block_bytes):
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS * 2)], "doc_id long, text string, n_words string").repartition(3)
    found = benchmark_hits(rows, benchmark, block_bytes=block_bytes).collect()
    assert len(found) == len(TEXTS) * 2
    for row in found:
        assert (row.n_words, row.hit_words, row.item_ids) == expected(row.document.text)


def test_passages_are_cut_and_copies_dropped(spark, benchmark):
    body = sentence(30, 74)
    rows = spark.createDataFrame([(1, f"{body} {PASSAGE}. End"), (2, PASSAGE), (3, body), (4, None)], "doc_id long, text string")
    kept = {row.doc_id: row.text for row in decontaminate(rows, benchmark).collect()}
    assert kept == {1: f"{body} . End", 3: body, 4: None}


def test_odd_and_empty_tables(spark, odd_documents, no_documents, benchmark):
    assert benchmark_hits(odd_documents, benchmark).count() == odd_documents.count()
    assert benchmark_hits(no_documents, benchmark).count() == 0
    assert benchmark_hits(odd_documents, benchmark.limit(0)).where("size(hit_words) > 0").count() == 0


def test_query_lists_items_in_string_order(spark, tmp_path, benchmark):
    spark.createDataFrame([(7, f"{OTHER} {PASSAGE}")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    row = document_contamination(spark, str(tmp_path)).first()
    assert tuple(row) == (7, 26, 26, 3, sha256(b"1,10,2").hexdigest(), True)
