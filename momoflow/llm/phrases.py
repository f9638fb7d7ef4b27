"""Collocations: phrases whose words occur together more often than apart.

Occurrences of words, word pairs and longer phrases are counted per language, each length in
one scan. A phrase can only be frequent if the two phrases one word shorter in it are, so a
scan passes on only phrases whose parts are marked in a bit table of the frequent shorter ones.
The table has a fixed size; where its bits coincide, more phrases are counted, never fewer.

A phrase is scored by the counts of its parts at each cut. Nothing is looked up in hash tables
for that: the stream of phrases is put in the order of its first parts, then of its last
parts, and merge-joined in lockstep with the sorted counts of those parts. The same two orders
give the counts of the longer phrases that extend a phrase to the right and to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from momoflow.llm.tables import written
from momoflow.llm.textbatch import LOWER, TOKEN_BYTES, Words, find_words, mixed, span_strings, text_slices
from momoflow.sources.tables import read_table

MIN_COUNT, MAX_WORDS = 10, 3
#: A phrase goes when a longer one holds it in this percentage of its occurrences, or more.
COVERED_PERCENT = 50
#: Phrases listed for each language.
LISTED = 2000
#: Bits of the table of frequent parts (16 MB), whatever the corpus.
FILTER_BITS = 1 << 27
#: A language's phrases are ranked in this many parts first.
RANK_PARTS = 64

BREAK_BYTES = np.zeros(256, bool)
BREAK_BYTES[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD_BYTES = TOKEN_BYTES & ~BREAK_BYTES


def _phrase_bits(words: Words, length: int) -> np.ndarray:
    """For each word, the bit that stands for it and the `length` - 1 words after it."""
    total = words.hash[: max(len(words.hash) - length + 1, 0)].copy()
    for k in range(1, length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words.hash[k : k + len(total)]
    return mixed(total) & np.uint64(FILTER_BITS - 1)


def _marked(bits: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0


def frequent_bits(phrases: DataFrame, length: int) -> np.ndarray:
    """The bit table of `phrases` (phrase) of `length` words.

    Executors merge the bits to at most FILTER_BITS / 64 rows before the table is put together.
    """

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("phrase")):
                words = find_words(part, WORD_BYTES, LOWER)
                found = _phrase_bits(words, length)[words.first[:-1]]
                yield pa.RecordBatch.from_arrays([pa.array((found >> np.uint64(6)).astype(np.int64)), pa.array(np.left_shift(np.uint64(1), found & np.uint64(63)).view(np.int64))], names=["at", "mask"])

    rows = phrases.select("phrase").mapInArrow(bits, "at long, mask long").groupBy("at").agg(F.bit_or("mask").alias("mask")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[rows.column("at").to_numpy()] = rows.column("mask").to_numpy()
    return table.view(np.uint8)


def _counts(batch: pa.RecordBatch, length: int, parts: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, f) of the phrases of `length` words in each slice of the texts of a batch."""
    row = 0
    for part in text_slices(batch.column("text")):
        words = find_words(part, WORD_BYTES, LOWER)
        text = words.text()
        piece = np.cumsum(BREAK_BYTES[part.data])[words.start] + text if len(text) else text
        at = np.arange(max(len(text) - length + 1, 0))
        keep = piece[at] == piece[at + length - 1]
        if parts is not None:
            frequent = _marked(_phrase_bits(words, length - 1), parts)
            keep &= frequent[at] & frequent[at + 1]
        at = at[keep]
        after = np.cumsum(words.end - words.start + 1)
        spaced = np.full(after[-1] if len(after) else 0, 0x20, np.uint8)
        letters = np.ones(len(spaced), bool)
        letters[after - 1] = False
        spaced[letters] = LOWER[part.data[WORD_BYTES[part.data]]]
        phrases = span_strings(spaced, np.concatenate([[0], after])[at], after[at + length - 1] - 1)
        languages = batch.column("lang").slice(row, len(part)).dictionary_encode()
        found = pa.table({"lang": languages.indices.take(pa.array(text[at])), "phrase": phrases}).group_by(["lang", "phrase"], use_threads=False).aggregate([([], "count_all")])
        for rows in found.combine_chunks().to_batches():
            yield pa.RecordBatch.from_arrays([languages.dictionary.take(rows.column("lang")), rows.column("phrase").cast(pa.string()), rows.column("count_all")], names=["lang", "phrase", "f"])
        row += len(part)


def phrase_counts(documents: DataFrame, length: int, parts: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, f): occurrences of every phrase of `length` words in `documents` (lang, text).

    With the bit table `parts` of phrases one word shorter, only phrases made of marked ones.
    """
    table = documents.sparkSession.sparkContext.broadcast(parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _counts(batch, length, table.value)

    return documents.select("lang", "text").mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _joined_with_parts(phrases: DataFrame, counts: DataFrame, words: int, count: str) -> DataFrame:
    """`phrases` with the count of their first `words` words (their last, if negative) as `count`.

    Both sides are sorted by that part and read once, side by side.
    """
    part = F.substring_index("phrase", " ", words)
    known = counts.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("f").alias(count))
    return phrases.join(known.hint("merge"), (F.col("lang") == F.col("_lang")) & (part == F.col("_part"))).drop("_lang", "_part")


def scored_phrases(frequent: dict[int, DataFrame], length: int) -> DataFrame:
    """(lang, phrase, a, l, r, score) of the phrases of `length` words, at their lowest-scoring cut."""
    rows = frequent[length].select("lang", "phrase", F.col("f").alias("a"))
    cuts = []
    for k in range(1, length):
        rows = _joined_with_parts(rows, frequent[k], k, f"l{k}")
        rows = _joined_with_parts(rows, frequent[length - k], k - length, f"r{k}")
        wide = [f"cast({name} as decimal(19, 0))" for name in ("a", f"l{k}", f"r{k}")]
        score = F.expr(f"({wide[0]} * {wide[0]} * 1000000) div ({wide[1]} * {wide[2]})")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    cut = F.least(*cuts) if len(cuts) > 1 else cuts[0]
    return rows.select("lang", "phrase", "a", cut.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _extensions(frequent: dict[int, DataFrame], length: int) -> DataFrame | None:
    """(_lang, _part, around): the largest count of a longer phrase around each of `length` words."""
    found = None
    for longer, rows in frequent.items():
        for first in range(longer - length + 1 if longer > length else 0):
            part = F.substring_index(F.substring_index("phrase", " ", first + length), " ", -length)
            table = rows.select(F.col("lang").alias("_lang"), part.alias("_part"), F.col("f").alias("around"))
            found = table if found is None else found.unionAll(table)
    return None if found is None else found.groupBy("_lang", "_part").agg(F.max("around").alias("around"))


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, listed: int = LISTED) -> DataFrame:
    """The `listed` best phrases of 2 to `max_words` words of each language of `documents` (lang, text).

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its two parts), n (words of
    the language) and score, floor(1,000,000 a^2 / (l r)) at the cut where that is lowest. Phrases
    occur `min_count` times at least, within pieces between punctuation marks and line breaks; A-Z
    are lower-cased. Left out are those mostly found inside one longer phrase. Ties go to the more
    frequent phrase, then to the first in byte order. Null languages count as 'und'; null and
    empty texts have no words. Other columns are ignored.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    words = written(phrase_counts(texts, 1), "phrase-words")
    frequent = {1: words.where(F.col("f") >= min_count)}
    for length in range(2, max_words + 1):
        parts = frequent_bits(frequent[length - 1], length - 1)
        frequent[length] = written(phrase_counts(texts, length, parts).where(F.col("f") >= min_count), "phrase-counts")

    ranked = None
    for length in range(2, max_words + 1):
        rows, around = scored_phrases(frequent, length), _extensions(frequent, length)
        if around is not None:
            covered = F.coalesce(100 * F.col("around") >= COVERED_PERCENT * F.col("a"), F.lit(False))
            rows = rows.join(around.hint("merge"), (F.col("lang") == F.col("_lang")) & (F.col("phrase") == F.col("_part")), "left").where(~covered).drop("_lang", "_part", "around")
        ranked = rows if ranked is None else ranked.unionAll(rows)
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    first = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= listed)
    top = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= listed)
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return top.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
