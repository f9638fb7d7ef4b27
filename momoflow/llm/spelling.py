"""Spelling variants of words: rare forms one edit away from a much more frequent word.

A word is a point in the space of letter counts. One edit moves it little: a replaced letter
takes one from a count and adds one to another, an inserted letter adds one. Words of each
length lie in k-d trees over these points. A search descends into every box that one edit can
reach, from the trees of its own length and of the next, and compares the letters in order
only where the counts fit.

The upper levels of the trees are grown from one word in `SAMPLE_ONE_IN`, picked by hash, and
deal all words out to units of about `SAMPLE_ONE_IN * SAMPLED_LEAF` words, however many there
are. Each unit is one task's work, which grows the lower levels over all its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from momoflow.llm.tables import written
from momoflow.llm.textbatch import ASCII_LETTERS, LOWER, TOKEN_BYTES, TextSlice, Words, find_words, span_strings, text_slices

MIN_LETTERS, MIN_COUNT = 7, 2
#: How many times more frequent a word must be to count as the form of another.
FORM_RATIO = 10
SAMPLE_ONE_IN, SAMPLED_LEAF = 1000, 48
LEAF_WORDS = 64
SLICE_BYTES = 2 << 20
#: a-z, then the characters from U+00C0 to U+00FF.
LETTERS = 26 + 64
#: What a search may still do to a word's letter counts: take or add one letter, or nothing.
FREE, NONE = -1, -2


def letter_runs(part: TextSlice) -> Words:
    """Maximal runs of A-Z, a-z and U+00C0 to U+00FF."""
    latin = part.data == 0xC3
    latin[1:] |= latin[:-1].copy()
    return find_words(TextSlice(np.where(latin | ASCII_LETTERS[part.data], part.data, np.uint8(0x20)), part.offsets), TOKEN_BYTES, LOWER)


def word_counts(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the letter runs of `documents` (text), A-Z lower-cased, with their occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), SLICE_BYTES):
                words = letter_runs(part)
                second = np.concatenate([[0], np.cumsum(part.data == 0xC3)])
                long = words.end - words.start - (second[words.end] - second[words.start]) >= min_letters
                found = span_strings(LOWER[part.data], words.start[long], words.end[long]).value_counts()
                yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], names=["word", "n"])

    texts = documents.select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_codes(words: pa.Array, length: int) -> np.ndarray:
    """One row for each word of `length` letters, one number for each letter."""
    data = np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()), np.uint8)
    data = data[data != 0xC3]
    return np.where(data < 0x80, data - np.uint8(0x61), data - np.uint8(0x80 - 26)).reshape(-1, length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word."""
    at = np.arange(len(codes))[:, None] * LETTERS + codes
    return np.bincount(at.ravel(), minlength=len(codes) * LETTERS).reshape(len(codes), LETTERS).astype(np.int32)


class LetterTree:
    """A k-d tree over letter counts. Inner nodes send words with at most `most` of `letter` to the left."""

    def __init__(self, counts: np.ndarray, leaf_words: int) -> None:
        letter, most, left, right = [0], [0], [0], [0]
        open_nodes, self.leaves = [(0, np.arange(len(counts)))], 0
        while open_nodes:
            node, rows = open_nodes.pop()
            mean = counts[rows].mean(0).astype(np.int32) if len(rows) > leaf_words else np.zeros(LETTERS, np.int32)
            below = (counts[rows] <= mean).sum(0)
            best = int(np.minimum(below, len(rows) - below).argmax())
            if len(rows) <= leaf_words or below[best] == len(rows):
                letter[node], left[node] = -1, self.leaves
                self.leaves += 1
                continue
            letter[node], most[node], left[node], right[node] = best, int(mean[best]), len(letter), len(letter) + 1
            small = counts[rows, best] <= mean[best]
            open_nodes += [(left[node], rows[small]), (right[node], rows[~small])]
            for column in (letter, most, left, right):
                column += [0, 0]
        self.letter, self.most, self.left, self.right = (np.array(column, np.int32) for column in (letter, most, left, right))

    def reached(self, counts: np.ndarray, lost: int = NONE, gained: int = NONE) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf whose box a row reaches by losing and gaining a letter, as far as it is `FREE` to."""
        row, node = np.arange(len(counts)), np.zeros(len(counts), np.int32)
        lost, gained = np.full(len(row), lost, np.int8), np.full(len(row), gained, np.int8)
        rows, leaves = [row[:0]], [node[:0]]
        while len(row):
            letter, most = self.letter[node], self.most[node]
            done = letter < 0
            rows.append(row[done])
            leaves.append(self.left[node[done]])
            count = counts[row, letter] - (lost == letter) + (gained == letter)
            spent = letter.astype(np.int8)

            def moved(go: np.ndarray, child: np.ndarray, lost: np.ndarray, gained: np.ndarray) -> tuple[np.ndarray, ...]:
                go = go & ~done
                return row[go], child[node[go]], lost[go], gained[go]

            steps = [
                moved(count <= most, self.left, lost, gained),
                moved((count == most + 1) & (lost == FREE), self.left, spent, gained),
                moved(count > most, self.right, lost, gained),
                moved((count == most) & (gained == FREE), self.right, lost, spent),
            ]
            row, node, lost, gained = (np.concatenate(column) for column in zip(*steps))
        return np.concatenate(rows), np.concatenate(leaves)


def _odd_letters(counts: np.ndarray) -> np.ndarray:
    """The letters that occur an odd number of times, as 128 bits: one edit changes one or two of them."""
    bits = np.zeros((len(counts), 128), np.uint8)
    bits[:, :LETTERS] = counts & 1
    return np.packbits(bits, axis=1).view(np.uint64)


def _one_replaced(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left != right).sum(1) == 1


def _one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether taking one letter out of `long` gives `short`: what agrees from the front and from the back covers it."""
    front, back = short == long[:, :-1], short == long[:, 1:]
    edge = np.zeros((len(short), 1), bool)
    front = np.concatenate([front, edge], 1).argmin(1)
    back = np.concatenate([back[:, ::-1], edge], 1).argmin(1)
    return front + back >= short.shape[1]


def near_pairs(searching: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row of `searching`, row of `members`) of all words one edit apart, given as letter codes.

    The searching words are as long as the members or one letter shorter.
    """
    inserted = members.shape[1] > searching.shape[1]
    counts, wanted = letter_counts(members), letter_counts(searching)
    tree = LetterTree(counts, LEAF_WORDS)
    home, leaf = tree.reached(counts)
    home = home[np.argsort(leaf, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(leaf, minlength=tree.leaves))])
    row, leaf = tree.reached(wanted, NONE if inserted else FREE, FREE)
    order = np.argsort(leaf, kind="stable")
    row, bounds = row[order], np.searchsorted(leaf[order], np.arange(tree.leaves + 1))
    odd, odd_wanted = _odd_letters(counts), _odd_letters(wanted)
    found = []
    for k in np.flatnonzero(np.diff(bounds)):
        near, own = row[bounds[k] : bounds[k + 1]], home[first[k] : first[k + 1]]
        changed = sum(np.bitwise_count(odd_wanted[near, half][:, None] ^ odd[own, half]) for half in (0, 1))
        a, b = np.nonzero(changed == (1 if inserted else 2))
        a, b = near[a], own[b]
        fits = (_one_inserted if inserted else _one_replaced)(searching[a], members[b])
        found.append((a[fits], b[fits]))
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (row[:0], row[:0])


def _nearest_forms(unit: pa.Table) -> pa.Table:
    """What the words of one unit have near them there: how many words, and the most frequent one."""
    unit = unit.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    length, member = unit.column("length").to_numpy(), unit.column("member").to_numpy()
    words = unit.column("word").combine_chunks()
    own = np.flatnonzero(member)
    pairs = []
    if len(own):
        size = int(length[own[0]])
        members = letter_codes(words.take(pa.array(own)), size)
        for shorter in (0, 1):
            rows = np.flatnonzero(length == size - shorter)
            if len(rows):
                a, b = near_pairs(letter_codes(words.take(pa.array(rows)), size - shorter), members)
                pairs.append((rows[a], own[b]))
                if shorter:
                    pairs.append((own[b], rows[a]))
    a, b = (np.concatenate(column) for column in zip(*pairs)) if pairs else (own, own)
    order = np.lexsort((b, a))
    word, first, n_near = np.unique(a[order], return_index=True, return_counts=True)
    best = pa.array(b[order][first])
    return pa.table({"word": words.take(pa.array(word)), "n_near": pa.array(n_near, pa.int64()), "near": words.take(best), "near_n": unit.column("n").take(best)})


def _units(words: DataFrame) -> DataFrame:
    """`words` (word, n) with every unit that may hold words near them; `member` marks a word's own unit."""
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(SAMPLE_ONE_IN)) == 0).select("word", F.char_length("word").alias("length")).toArrow()
    trees = {}
    for length in pc.unique(sample.column("length")).to_pylist():
        known = sample.filter(pc.equal(sample.column("length"), length)).column("word").combine_chunks()
        trees[length] = LetterTree(letter_counts(letter_codes(known, length)), SAMPLED_LEAF)
    trees = words.sparkSession.sparkContext.broadcast(trees)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one_unit = LetterTree(np.zeros((0, LETTERS), np.int32), SAMPLED_LEAF)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                rows = batch.take(pa.array(np.flatnonzero(lengths == length)))
                counts = letter_counts(letter_codes(rows.column("word"), length))
                own, longer = trees.value.get(length, one_unit), trees.value.get(length + 1, one_unit)
                home = np.empty(len(rows), np.int64)
                home.put(*own.reached(counts))
                for size, (row, leaf) in ((length, own.reached(counts, FREE, FREE)), (length + 1, longer.reached(counts, NONE, FREE))):
                    placed = rows.take(pa.array(row))
                    member = (leaf == home[row]) & (size == length)
                    yield pa.RecordBatch.from_arrays([pa.array(size * (1 << 32) + leaf.astype(np.int64)), pa.array(member), *placed.columns], names=["unit", "member", *placed.schema.names])

    return words.withColumn("length", F.char_length("word")).mapInArrow(place, "unit long, member boolean, word string, n long, length int")


def _with_roots(forms: DataFrame) -> DataFrame:
    """`forms` (word, form) with `root`: the last word reached by following forms. Each round doubles the reach."""
    steps = written(forms.where("form is not null").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = written(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        if steps.where("moved").isEmpty():
            return forms.join(steps.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
        steps = steps.drop("moved")


def spelling_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, form_ratio: int = FORM_RATIO) -> DataFrame:
    """The words of `documents` (text) with the more frequent word each may be a variant of.

    Returns, for each word of `min_letters` letters and `min_count` occurrences at least: word; form
    (the most frequent word one inserted, deleted or replaced letter away, the first in code-point order
    among equals, if it is `form_ratio` times as frequent; else null); root (where following forms
    ends, or the word itself); n, n_near (words one edit away) and form_n. Null and empty texts have
    no words. Other columns are ignored.
    """
    words = written(word_counts(documents, min_letters, min_count), "spelling-words")
    found = _units(words).groupBy("unit").applyInArrow(_nearest_forms, "word string, n_near long, near string, near_n long")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    is_form = -F.col("best.order") >= form_ratio * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, -F.col("best.order")).alias("form_n")
    )
    return _with_roots(written(forms, "spelling-forms")).select("word", "form", "root", "n", "n_near", "form_n")
