"""Near-duplicates, mixing, packing, sharding, neighbours and page texts, against brute force."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from momoflow.llm import main_text, mixing, near_duplicates, nearest, packing, sharding
from tests.llm.conftest import sentence


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def expected_groups(rows):
    sets, group = {i: shingles(text) for i, text in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_all_pairs(spark, monkeypatch):
    """Chains of edited copies, some close to the threshold, with blocks small enough to split."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    draw, rows = random.Random(1), []
    for family in range(6):
        words = sentence(120, family).split()
        for copy in range(14):
            if copy % 3 == 0:
                words = list(words)
                words[draw.randrange(120)] = f"new{family}{copy}"
            edited = [f"own{family}{copy}{k}" if draw.random() < 0.012 else w for k, w in enumerate(words)]
            rows.append((len(rows) * 7 % 1009, " ".join(edited)))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == expected_groups(rows)
    assert all(x.kept == (x.doc_id == x.component_id) for x in found)


def test_rows_follow_the_number_of_texts_just_under_the_threshold(spark, monkeypatch):
    """Of twice as many texts with a similarity of 72 percent to each other, no step writes more than about twice the rows."""
    write, rows = near_duplicates.written, Counter()

    def counted(table, job):
        table = write(table, job)
        rows[job] = max(rows[job], table.count())
        return table

    monkeypatch.setattr(near_duplicates, "written", counted)
    common, sizes = sentence(172, 6), []
    for n in (60, 120):
        rows.clear()
        texts = [(i, f"{common} {sentence(28, 1000 + i)}") for i in range(n)] + [(n + 1, f"{common} {sentence(28, 1000)} end")]
        found = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), 80)
        assert found.where("not kept").count() == 1
        sizes.append(dict(rows))
    assert sizes[0]["near-likely"] > 60
    assert all(sizes[1][job] <= 2.5 * sizes[0][job] + 20 for job in sizes[1]), sizes


def test_pipeline_drops_copies_from_a_similarity_of_80_percent(spark):
    """Of 100 word sequences a copy with n new words at its end shares 100 - n, of 100 + n in all."""
    words = sentence(104, 1, "ba co der en fi gla hou im ja ke lo mi na or pe qua ri su ta").split()
    rows = [(1, " ".join(words))] + [(n, " ".join(words[:-n] + [f"new{n}x{k}" for k in range(n)])) for n in (11, 12)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {row.doc_id for row in kept.collect()} == {1, 12}
    assert all((1 - (percent / 100) ** near_duplicates.BAND_ROWS) ** near_duplicates.bands_needed(percent) <= 1 / 80_000 for percent in (80, 85, 95))


def test_pipeline_keeps_one_of_repeated_rows_and_of_rows_without_id(spark):
    a, b, c, d = (sentence(80, i) for i in range(20, 24))
    rows = [(9, a), (9, a), (None, b), (None, b), (None, b + " end"), (None, c), (10, c), (2, c), (7, d), (7, a + " end"), (3, ""), (3, ""), (4, ""), (None, None)]
    documents = spark.createDataFrame([(i, text, {"n": "1"}) for i, text in rows], "doc_id long, text string, `a.b` map<string,string>").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    found = Counter((row.doc_id, (row.text or "").removesuffix(" end")) for row in kept.collect())
    assert kept.columns == documents.columns and found == Counter([(7, a), (None, b), (2, c), (7, d), (3, ""), (4, ""), (None, "")])


def test_pipeline_drops_copies_without_shuffling_texts(spark, capsys):
    """Made-up texts, every other one a copy, in tables too large to broadcast."""
    rows = [(i, " ".join(f"w{i // 2}x{k}" for k in range(20))) for i in range(40)]
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
        assert sorted(tuple(row) for row in kept.collect()) == rows[::2]
        kept.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "hashpartitioning" not in capsys.readouterr().out


def test_groups_of_odd_rows(odd_documents, no_documents):
    found = {(x.doc_id, x.n_shingles > 0, x.component_id, x.kept) for x in near_duplicates.near_duplicate_groups(odd_documents).collect()}
    assert found == {(1, False, 1, True), (2, False, 2, True), (3, False, 3, True), (4, True, 4, True), (5, True, 4, False), (6, True, 6, True), (7, True, 6, False), (None, True, None, True), (8, True, 8, True), (9, True, 9, True)}
    assert near_duplicates.near_duplicate_groups(no_documents).count() == 0


def test_long_chains_form_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert Counter(x.component for x in near_duplicates.linked_groups(links).collect()) == {0: 41, 100: 2}


def test_mix_reaches_targets(spark, odd_documents, no_documents):
    rows = [(i, sentence(20 + i % 50, i), f"s{min(i % 12, 4)}" if i % 7 else None) for i in range(1500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mixing.mix_report(documents).toPandas().merge(documents.toPandas(), on="doc_id")
    assert (report["size"] == report["text"].str.split().str.len()).all() and (report["taken"] == report["size"] * report["copies"]).all()
    sources = report.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum")).sort_index()
    weights, size = [3, 1, 2, 3, 1, 2], sources["size"].to_numpy(float)
    target, full = np.zeros(len(size)), np.zeros(len(size), bool)
    while True:
        rest = size.sum() * 1.5 - (2 * size[full]).sum()
        target = np.where(full, 2 * size, rest * np.array(weights) / np.array(weights)[~full].sum())
        if not (target > 2 * size + 1e-6).any():
            break
        full |= target > 2 * size
    assert np.allclose(sources["target"], target) and (abs(sources["taken"] - target) <= 70).all()
    assert mixing.mix_documents(documents).count() == report["copies"].sum()
    assert mixing.mix_report(odd_documents).count() == odd_documents.count() and mixing.mix_report(no_documents).count() == 0
    assert mixing.mix_documents(odd_documents).columns == odd_documents.columns


def test_longer_documents_are_included_as_often_as_planned(spark):
    """Over many seeds, documents of 16, 64 and 256 words get an extra copy with probabilities of 1 to 2 to 4."""
    rows = [(i, sentence(4 ** (2 + i % 3), i, "abcde fghij klmno"), "s") for i in range(90)]
    documents = spark.createDataFrame([(i, text[: 100 * 4 ** (i % 3)], source) for i, text, source in rows], "doc_id long, text string, source string").cache()
    taken = Counter()
    for seed in range(12):
        for row in mixing.mix_report(documents, weights=[1], share=0.5, seed=seed).collect():
            taken[row.doc_id % 3] += row.copies
    assert taken[0] < taken[1] < taken[2]
    assert 1.4 < taken[1] / taken[0] < 2.9 and 1.4 < taken[2] / taken[1] < 2.9


@pytest.fixture(scope="module")
def definition():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.tokenizer_definition()


def test_packed_tokens_are_those_of_whole_texts(odd_documents, no_documents, definition):
    from tokenizers import Tokenizer

    pieces = packing.pack(odd_documents, definition, sequence_tokens=64, window_tokens=1024).toPandas()
    whole = Tokenizer.from_str(definition)
    for row in odd_documents.where("doc_id < 9").collect():
        own = pieces[pieces["doc_id"] == row.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own["token_ids"]), "<u4").tolist()
        assert ids == [*whole.encode(row.text or "", add_special_tokens=False).ids, 2] and set(own["doc_tokens"]) == {len(ids)}
    layout = pieces.sort_values(["sequence_id", "offset"])
    assert (layout["sequence_id"] * 64 + layout["offset"]).tolist() == [0, *layout["length"].cumsum()[:-1]]
    assert packing.pack(no_documents, definition).count() == 0


def test_every_window_holds_the_target_proportions(spark, definition):
    """Sources of 3 to 1 stay near that share in every stretch of the output."""
    rows = [(i, sentence(30, i), "ab"[i % 4 == 0]) for i in range(1600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack(documents, definition, sequence_tokens=512, window_tokens=4096).join(documents, "doc_id")
    windows = pieces.groupBy(F.floor(F.col("sequence_id") / 16).alias("w")).agg(F.sum("length").alias("n"), F.sum(F.when(F.col("source") == "b", F.col("length"))).alias("b")).where("n = 8192").collect()
    assert len(windows) > 5 and all(abs(x.b / x.n - 0.25) < 0.04 for x in windows)


def test_shards_are_even_and_stable(spark, odd_documents, no_documents):
    names = [f"s{i}" for i in range(9)]
    full, fewer = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    assert sum(a != b for a, b in zip(full, fewer) if a != 8) < 0.15 * 1009
    placed = sharding.place_on_shards(odd_documents, "doc_id", names)
    assert placed.count() == odd_documents.count() and placed.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n != 1").count() == 0
    assert sharding.place_on_shards(no_documents, "doc_id", names).count() == 0


def test_neighbours_find_nearly_all_and_order_ties(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 16))
    vectors = [(i, (centres[i % 30] + 0.4 * draw.normal(size=16)).tolist()) for i in range(3000)]
    copies = [(5000 + i, vectors[0][1]) for i in range(300)]
    broken = [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (9150, [1.0]), (None, vectors[1][1]), (9200, [None] * 16)]
    found = nearest.nearest_neighbours(spark.createDataFrame(vectors + copies + broken, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).toPandas()
    ids, matrix = np.array([i for i, _ in vectors + copies]), np.array([v for _, v in vectors + copies])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for query, group in found.groupby("query_id"):
        score = np.where(ids == query, -2, matrix @ matrix[ids == query][0])
        hits += (group["score"] >= np.sort(score)[-5] - 1e-9).sum()
    assert len(found) == 5 * (ids % 50 == 0).sum() and hits >= 0.9 * len(found)
    assert found[found["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == [5000, 5001, 5002, 5003, 5004]


def test_neighbours_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [x.vec_id for x in nearest.nearest_neighbours(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [2, 1]
    assert nearest.nearest_neighbours(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_main_text_of_pages(spark):
    page = """<nav><a href=/>home</a> <a href=/n>news of the day</a></nav><script>var t="</p>";</script><article><h1>A  title &amp; more</h1>
    <p>The first paragraph tells, at some length, what the <b>article</b> is about and why.<br><p>The second one adds detail that nobody had asked for.</p>
    <div class="ad">Buy now!</div><p>&eacute;t&eacute; &#8212; the end of the story comes here.</p></article><div class="comments"><p>I was here first.</p></div><footer>&copy; us</footer>"""
    table = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav><a>x</a></nav>"), (5, "u", "<" * 2000)], "page_id long, url string, html string")
    found = {row.page_id: row for row in main_text.extract_pages(table.withColumn("text", F.lit("x"))).collect()}
    assert found[1].text.split("\n") == ["A title & more", "The first paragraph tells, at some length, what the article is about and why.", "The second one adds detail that nobody had asked for.", "été — the end of the story comes here."]
    assert found[1].n_chars == len(found[1].text) and found[2].text == found[3].text == found[4].text == "" and len(found) == 5


def test_pipeline_stages_on_odd_rows(spark, odd_documents, no_documents, tmp_path, definition):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for documents in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            documents = stage(spark, documents, str(tmp_path))
            assert documents.columns == odd_documents.columns
        corpus_pipeline.STAGES[-1][1](spark, documents, str(tmp_path)).collect()
