"""Classifiers: held-out accuracy on made-up labelled texts, exact statistics, and odd rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from momoflow.llm import language, quality, rules, toxicity
from tests.llm.conftest import sentence

INSULTS = ["blockhead", "nitwit", "scoundrel"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Ordinary texts, texts with insults, and junk lines, each with its labels."""
    rows = []
    for i in range(600):
        words = sentence(60, i).split()
        toxic, junk = i % 4 == 0, i % 5 == 0
        if toxic:
            for k in range(6):
                words.insert(7 * k + i % 5, INSULTS[(i + k) % 3])
        text = "\n".join(" ".join(w + "***" if junk else w for w in words[k : k + 12]) for k in range(0, len(words), 12))
        rows.append((i, text, int(toxic), int(not junk)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    return table.select("doc_id", "text"), table.select("doc_id", "toxic", "quality")


def accuracy(scored, labels, column, limit):
    held_out = scored.join(labels, "doc_id").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    return held_out.agg(F.avg(((F.col("p") >= limit).cast("int") == F.col(column)).cast("double"))).first()[0]


def test_toxicity_and_quality_on_held_out_texts(labelled):
    documents, labels = labelled
    toxic = toxicity.train_toxicity(documents, labels)
    good = quality.train_quality(documents, labels)
    assert accuracy(documents.select("doc_id", toxicity.toxicity_score(toxic, F.col("text")).alias("p")), labels, "toxic", 0.5) > 0.95
    assert accuracy(documents.select("doc_id", quality.quality_score(good, F.col("text")).alias("p")), labels, "quality", 0.3) > 0.95


def test_rules_find_the_junk(labelled):
    documents, labels = labelled
    judged = rules.judge_documents(documents, labels).join(labels, "doc_id").where("not base_failed")
    assert judged.where(F.col("kept") != (F.col("quality") == 1)).count() == 0


def test_scores_of_odd_rows(spark, odd_documents, no_documents, labelled):
    labels = labelled[1]
    none = labels.limit(0)
    for documents, known in ((odd_documents, labels), (odd_documents, none), (no_documents, none)):
        toxic, good = toxicity.train_toxicity(documents, known), quality.train_quality(documents, known)
        scores = documents.select(toxicity.toxicity_score(toxic, F.col("text")).alias("a"), quality.quality_score(good, F.col("text")).alias("b")).collect()
        assert len(scores) == documents.count() and all(0 <= x <= 1 for row in scores for x in row)
        assert rules.judge_documents(documents, known).count() == documents.count()


def expected_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if count[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_a_plain_count(spark, odd_documents):
    texts = ["a b c a b c", "x y\nx y\n\n \n \nx y ", "a a a a", "é| ü|\né| ü|", "\n", "a\x0bb c", "no end\n"]
    table = spark.createDataFrame([(text,) for text in texts], "text string").unionAll(odd_documents.select("text"))
    for row in table.select("text", rules.text_statistics(F.col("text")).alias("s")).collect():
        assert tuple(row.s) == expected_statistics(row.text)


def test_language_of_single_and_mixed_texts(spark, odd_documents, no_documents):
    north, south = "ba co der en fi gla", "ху ли ка но ми та"
    rows = [(i, sentence(40, i, (north, south)[i % 2]), ("north", "south")[i % 2]) for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_languages(documents)
    mixed = spark.createDataFrame([(sentence(60, 7, north) + " " + sentence(30, 8, south),), ("12 34 !",), (None,)], "text string")
    found = [row.found for row in mixed.select(language.detect_language(model, F.col("text")).alias("found")).collect()]
    assert found[0].lang == "north" and set(found[0].languages) == {"north", "south"} and 0.55 < found[0].score < 0.8
    assert [x.lang for x in found[1:]] == ["und", "und"]
    letterless = spark.createDataFrame([(text,) for text in ("— – —", "“12” … 34", "🙂 🙃", "٣٤ ५", "1\u00a0000", "—\n\n🙂 7")], "text string")
    assert {tuple(row.found) == ("und", 0.0, []) for row in letterless.select(language.detect_language(model, F.col("text")).alias("found")).collect()} == {True}
    assert letterless.select(language.detect_language(model, F.concat("text", F.lit("\nху")))["lang"].alias("lang")).distinct().collect() == [("south",)]
    right = documents.select("lang", language.detect_language(model, F.col("text")).alias("found")).where("lang = found.lang").count()
    assert right == 200
    for table in (odd_documents, no_documents):
        unlearned = language.train_languages(table)
        assert table.select(language.detect_language(unlearned, F.col("text")).alias("f")).where("f.lang = 'und'").count() == table.count()


def test_a_text_in_six_languages_names_them_all(spark):
    syllables = ["ba co der en", "fi gla hou im", "ja ke lo mi", "ху ли ка но", "ми та ро се", "zu wy vex qi"]
    rows = [(i, sentence(40, i, syllables[i % 6]), f"l{i % 6}") for i in range(300)]
    model = language.train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    text = " ".join(sentence(100 + 20 * (i == 3), i, part) for i, part in enumerate(syllables))
    found = spark.createDataFrame([(text,)], "text string").select(language.detect_language(model, F.col("text")).alias("found")).first().found
    assert found.lang == "l3" and set(found.languages) == {f"l{i}" for i in range(6)} and abs(found.score - 120 / 620) < 0.02
