"""Removal of benchmark passages from a corpus.

The benchmark's windows (a fixed number of consecutive normalised words) go to every
executor as a sorted table of hashes with their text. Documents are scanned window by
window; a window whose hash is known is compared with the benchmark's own words, so a
hash collision never counts. The words of such windows can then be cut out, or the whole
document dropped.

The broadcast table holds one block of the benchmark of at most about `BLOCK_BYTES` of text
(or a single longer item). A larger benchmark takes one scan of the documents a block; only
texts with hits are carried from one scan to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from momoflow.llm.tables import written
from momoflow.llm.textbatch import LOWER, TextSlice, Words, find_words, ngram_hashes, text_slices
from momoflow.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20
#: Letters, digits and every byte outside ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_FOUND = "n_words long, hit_words array<int>, item_ids array<string>"


def _window(lowered: bytes, start: np.ndarray, end: np.ndarray, at: int, length: int) -> bytes:
    """The text of `length` words from word `at` on, with single spaces."""
    return b" ".join([lowered[a:b] for a, b in zip(start[at : at + length].tolist(), end[at : at + length].tolist())])


class WindowIndex:
    """The windows of some benchmark items, sorted by hash for each window length."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, window_words: int = WINDOW_WORDS) -> None:
        self.item_ids, self.tables = item_ids, {}
        found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        self.texts, row = [], 0
        for number, part in enumerate(text_slices(texts)):
            words = find_words(part, WORD_BYTES, LOWER)
            n_words = np.diff(words.first)
            for length in np.unique(np.minimum(n_words[n_words > 0], window_words)).tolist():
                hashes, first = ngram_hashes(words, length)
                text = np.repeat(np.arange(len(part)), np.diff(first))
                of_length = np.minimum(n_words, window_words)[text] == length
                at = np.arange(len(hashes)) - first[text] + words.first[text]
                places = np.stack([np.full(len(text), number), at, text + row], 1)
                found.setdefault(length, []).append((hashes[of_length], places[of_length]))
            self.texts.append((LOWER[part.data].tobytes(), words.start.astype(np.int32), words.end.astype(np.int32)))
            row += len(part)
        for length, parts in found.items():
            hashes, places = (np.concatenate(column) for column in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            self.tables[length] = hashes[order], places[order].astype(np.int32)

    def candidates(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Which of some window hashes occur in the benchmark."""
        known = self.tables[length][0]
        return np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)

    def items(self, hash_: np.uint64, window: bytes, length: int) -> tuple[int, ...]:
        """The items that hold exactly this window."""
        hashes, places = self.tables[length]
        same = places[np.searchsorted(hashes, hash_) : np.searchsorted(hashes, hash_, "right")]
        return tuple(sorted({item for number, at, item in same.tolist() if window == _window(*self.texts[number], at, length)}))


class KnownWindows:
    """The items of windows that a task has met; windows with equal items share one tuple."""

    def __init__(self, index: WindowIndex) -> None:
        self.index, self.windows, self.shared = index, {}, {}

    def items(self, hash_: np.uint64, window: bytes, length: int) -> tuple[int, ...]:
        if window not in self.windows:
            items = self.index.items(hash_, window, length)
            self.windows[window] = self.shared.setdefault(items, items)
        return self.windows[window]


def _hits(part: TextSlice, words: Words, known: KnownWindows) -> Iterator[tuple[int, int, int, tuple[int, ...]]]:
    """(text, first word, number of words, items) of each benchmark window in a slice."""
    lowered = b""
    for length in known.index.tables:
        hashes, first = ngram_hashes(words, length)
        found = known.index.candidates(hashes, length)
        if len(found):
            lowered = lowered or LOWER[part.data].tobytes()
            texts = np.searchsorted(first, found, "right") - 1
            for text, at, hash_ in zip(texts.tolist(), (found - first[texts] + words.first[texts]).tolist(), hashes[found]):
                items = known.items(hash_, _window(lowered, words.start, words.end, at, length), length)
                if items:
                    yield text, at, length, items


def scan_texts(texts: pa.Array, known: KnownWindows) -> pa.RecordBatch:
    """For each text: its number of words, the positions of words inside benchmark windows,
    and the ids of the items that hold them, sorted as strings."""
    n_words, hit_words, item_ids = [], [], []
    for part in text_slices(texts):
        words = find_words(part, WORD_BYTES, LOWER)
        spans: dict[int, list[tuple[int, int]]] = {}
        holders: dict[int, dict[int, tuple[int, ...]]] = {}
        for text, at, length, items in _hits(part, words, known):
            spans.setdefault(text, []).append((at - int(words.first[text]), length))
            holders.setdefault(text, {})[id(items)] = items
        n_words += np.diff(words.first).tolist()
        for text in range(len(part)):
            hit_words.append(sorted({at + k for at, length in spans.get(text, []) for k in range(length)}))
            ids = {known.index.item_ids[item] for items in holders.get(text, {}).values() for item in items}
            item_ids.append(sorted(ids - {None}))
    return pa.RecordBatch.from_arrays([pa.array(n_words, pa.int64()), pa.array(hit_words, pa.list_(pa.int32())), pa.array(item_ids, pa.list_(pa.string()))], names=["n_words", "hit_words", "item_ids"])


def _scanner(index) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWindows(index.value)
        for batch in batches:
            found = scan_texts(batch.column("text"), known)
            yield pa.RecordBatch.from_arrays([batch.column("document"), *found.columns], names=["document", *found.schema.names])

    return scan


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where `documents` (text and any other columns) repeat `benchmark` (item_id, text).

    Returns each row as struct `document` with n_words, hit_words (positions of the words
    inside benchmark windows, from 0) and item_ids (items with such windows, as strings).
    Words are runs of ASCII letters, digits and characters outside ASCII; A-Z are lower-cased.
    An item shorter than a window counts as one window; null and wordless items and texts have
    none. Items without an id mark words, but aren't listed. Every row is kept, repeats too.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-size // block_bytes))
    rows = documents.select(F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("document"), F.col("text").cast("string").alias("text"))
    schema = f"document {rows.schema['document'].dataType.simpleString()}, {_FOUND}"

    def scanned(block: int, source: DataFrame, kind: str) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow()
        index = spark.sparkContext.broadcast(WindowIndex(part.column("item_id").to_pylist(), part.column("text"), window_words))
        return source.mapInArrow(_scanner(index), kind)

    hits = scanned(0, rows, schema)
    if n_blocks == 1:
        return hits
    keyed = rows.select(F.struct(F.md5("text").alias("key")).alias("document"), "text")
    later = [
        written(scanned(block, keyed, f"document struct<key: string>, {_FOUND}").where("size(hit_words) > 0").groupBy("document.key").agg(F.first("hit_words").alias("words"), F.first("item_ids").alias("ids")), "benchmark-hits")
        for block in range(1, n_blocks)
    ]
    more = later[0]
    for table in later[1:]:
        more = more.unionAll(table)
    more = more.groupBy("key").agg(F.flatten(F.collect_list("words")).alias("words"), F.flatten(F.collect_list("ids")).alias("ids"))
    both = lambda own, other: F.array_sort(F.array_distinct(F.concat(own, F.coalesce(other, F.slice(own, 1, 0)))))
    return hits.join(more, F.md5(F.col("document.text").cast("string")) == F.col("key"), "left").select("document", "n_words", both(F.col("hit_words"), F.col("words")).alias("hit_words"), both(F.col("item_ids"), F.col("ids")).alias("item_ids"))


def _without_words(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
    """Texts without the given words. A run of them goes with all that stands between."""
    kept, row = [], 0
    for part in text_slices(texts):
        words = find_words(part, WORD_BYTES, LOWER)
        for text in range(len(part)):
            a, b = part.offsets[text : text + 2]
            hits = np.array(hit_words[row].as_py() or [], np.int64)
            row += 1
            runs = np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1) if len(hits) else []
            edges = [a, *[edge for run in runs for edge in (words.start[words.first[text] + run[0]], words.end[words.first[text] + run[-1]])], b]
            kept.append(b"".join(part.data[x:y].tobytes() for x, y in zip(edges[::2], edges[1::2])))
    return pa.array(kept, pa.binary()).cast(pa.string())


_without_words.__annotations__ = {"texts": pa.Array, "hit_words": pa.Array, "return": pa.Array}


def decontaminate(documents: DataFrame, benchmark: DataFrame, max_share: float = 0.5) -> DataFrame:
    """`documents` without the passages they share with `benchmark`, columns unchanged.

    A document goes when more than `max_share` of its words lie in benchmark windows; from
    the others those passages are cut out. Clean documents stay as they are.
    """
    found = benchmark_hits(documents, benchmark).withColumn("n_hit", F.size("hit_words"))
    cut = F.arrow_udf(_without_words, "string")
    text = F.when(F.col("n_hit") > 0, cut(F.col("document.text").cast("string"), "hit_words")).otherwise(F.col("document.text"))
    return found.where(F.col("n_hit") <= max_share * F.col("n_words")).select(*[text.alias(name) if name == "text" else F.col(f"document.`{name}`") for name in documents.columns])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat a benchmark item, and a digest of those items' ids."""
    found = benchmark_hits(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "document.doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
