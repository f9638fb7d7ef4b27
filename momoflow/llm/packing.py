"""Packing tokenized documents into fixed-length training sequences, with every
stretch of the output holding the sources in their target proportions.

Sources queue up and are served by deficit round-robin. In each round (a window
of `window_tokens`) a source earns its share of the window as credit, hands out
whole documents as long as the credit covers them, and carries what is left to
the next round. So the round that serves a document is the first in which the
source's earned credit reaches the document's end in its queue, which each row can
compute for itself from running totals. The served documents then form one
continuous stream, cut every `sequence_tokens`; only the last sequence is short.

Running totals come from two small tables: tokens per task and source, and
tokens per round and source. The token ids are written once and never sorted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from momoflow.llm.tables import written
from momoflow.llm.textbatch import ASCII_LETTERS, LOWER, TOKEN_BYTES, TextSlice, Words, find_words, mixed, text_slices
from momoflow.sources.tables import read_table

#: Rounds whose running totals one task computes.
ROUNDS_PER_BLOCK = 4096
#: Distinct units of text whose ids a worker remembers before it starts over.
CACHED_UNITS = 750_000
UNITS_PER_TEXT = 64
#: Text that is tokenized at once; more of it repeats more units.
TOKENIZED_BYTES = 1 << 20


#: Bytes that may stand in a word whose letter runs can be encoded apart. An
#: apostrophe (as in 's) or < (as in <|endoftext|>) may tie letters to what follows.
PLAIN_BYTES = np.zeros(256, bool)
PLAIN_BYTES[0x21:0x7F] = True
PLAIN_BYTES[[ord("'"), ord("<")]] = False


def find_units(part: TextSlice) -> tuple[Words, np.ndarray]:
    """Units of all texts, and which of them are ASCII letters alone."""
    data = part.data
    words = find_words(part)
    other = np.concatenate([[0], np.cumsum(~PLAIN_BYTES[data])])
    plain = np.zeros(len(data) + 1, np.int8)
    is_plain = other[words.end] == other[words.start]
    plain[words.start[is_plain]] = 1
    plain[words.end[is_plain]] -= 1
    plain = np.cumsum(plain[:-1]).astype(bool)
    letter = ASCII_LETTERS[data]
    breaks = np.zeros(len(data), bool)
    breaks[1:] = (letter[1:] != letter[:-1]) & plain[1:] & plain[:-1]
    units = find_words(part, TOKEN_BYTES, LOWER, breaks)
    marks = np.concatenate([[0], np.cumsum(data == ord("<"))])
    if marks[-1]:  # may be special tokens, which are known in one spelling only
        special = marks[units.end] > marks[units.start]
        units.hash[special] = mixed(find_words(part, TOKEN_BYTES, breaks=breaks).hash[special])
    inside = np.concatenate([[0], np.cumsum(~letter)])
    return units, inside[units.end] == inside[units.start]


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that lower-cases, never joins text
    across white space and gives each run of letters tokens of its own.

    Texts are cut into units: runs of ASCII letters and of other characters where a
    word is plain ASCII, else the whole word. Each distinct unit is encoded once and
    its ids are remembered.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _encode_units(self, units: list[bytes], letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units in a row, and how many each has. Units of letters alone
        are one word each, so many are encoded together as one text."""
        if letters:
            texts = [b" ".join(units[i : i + UNITS_PER_TEXT]).decode("ascii") for i in range(0, len(units), UNITS_PER_TEXT)]
            found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
            number = np.concatenate([np.array(x.word_ids, np.int64) + i * UNITS_PER_TEXT for i, x in enumerate(found)])
            return np.concatenate([np.array(x.ids, np.uint32) for x in found]), np.bincount(number, minlength=len(units))
        each = [x.ids for x in self.tokenizer.encode_batch_fast([u.decode("utf-8") for u in units], add_special_tokens=False)]
        return np.array([i for ids in each for i in ids], np.uint32), np.array([len(ids) for ids in each], np.int64)

    def _learn(self, hashes: np.ndarray, units: list[bytes], letters: np.ndarray) -> None:
        for chosen in (np.flatnonzero(letters), np.flatnonzero(~letters)):
            if not len(chosen):
                continue
            ids, counts = self._encode_units([units[i] for i in chosen.tolist()], bool(letters[chosen[0]]))
            place = np.arange(len(self.ends) - 1, len(self.ends) - 1 + len(chosen))
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
            at = np.searchsorted(self.known, hashes[chosen])
            self.known, self.place = np.insert(self.known, at, hashes[chosen]), np.insert(self.place, at, place)

    def encode(self, part: TextSlice, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, each closed by `end_id`, and the texts' offsets in them."""
        if len(self.known) > CACHED_UNITS:
            self._forget()
        units, letters = find_units(part)
        hashes, at, which = np.unique(units.hash, return_index=True, return_inverse=True)
        slots = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, 0)[slots] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            data = part.data.tobytes()
            spans = zip(units.start[at[new]].tolist(), units.end[at[new]].tolist())
            self._learn(hashes[new], [data[a:b] for a, b in spans], letters[at[new]])
            slots = np.searchsorted(self.known, hashes)
        numbers = self.place[slots]
        first, counts = self.ends[numbers][which], np.diff(self.ends)[numbers][which]
        totals = np.concatenate([[0], np.cumsum(counts)])
        ends = np.diff(units.first)
        offsets = totals[units.first] + np.arange(len(part) + 1)
        out = np.full(offsets[-1], end_id, np.uint32)
        ids = self.ids[np.arange(totals[-1]) + np.repeat(first - totals[:-1], counts)]
        out[np.arange(totals[-1]) + np.repeat(np.repeat(np.arange(len(part)), ends), counts)] = ids
        return out, offsets


@lru_cache(1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, which serves task after task."""
    return WordTokenizer(definition)


def tokenize_queues(documents: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Token ids of each document, little-endian in 4 bytes each, with the task that
    made them and the document's start in that task's queue of its source."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, queued = word_tokenizer(definition), TaskContext.get().partitionId(), {}
        for batch in batches:
            row = 0
            for part in text_slices(batch.column("text"), TOKENIZED_BYTES):
                ids, offsets = tokenizer.encode(part, end_id)
                rows = batch.slice(row, len(part))
                row += len(part)
                starts = []
                for source, length in zip(rows.column("source").to_pylist(), np.diff(offsets).tolist()):
                    starts.append(queued.get(source, 0))
                    queued[source] = starts[-1] + length
                data = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer((offsets * 4).astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("source"), pa.array(np.full(len(part), task, np.int32)), pa.array(starts, pa.int64()), pa.array(np.diff(offsets), pa.int64()), data.cast(pa.binary())],
                    names=["doc_id", "source", "task", "start", "length", "ids"],
                )

    columns = documents.select("doc_id", F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(encode, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, source string, task int, start long, length long, ids binary")


def pack(documents: DataFrame, definition: str, end_id: int = 2, sequence_tokens: int = 4096, window_tokens: int = 1 << 20, weights: dict[str | None, float] | None = None) -> DataFrame:
    """Pack `documents` (doc_id, text, source) into sequences of `sequence_tokens`.

    `definition` is a tokenizer file's content. Every document ends with `end_id`,
    so a null or empty text is that single token. `weights` gives the sources'
    proportions in each window; left out, they are the sources' shares of all
    tokens, so that no source runs out early. A source not named in `weights`
    raises an error. Once a source is empty the others go on in proportion.

    Returns one row per piece of a document: doc_id, start and length of the piece
    in the document's tokens, token_ids (4 bytes each), doc_tokens, sequence_id and
    offset in the sequence. Other columns are ignored.
    """
    tokens = written(tokenize_queues(documents, definition, end_id), "packing-tokens")
    per_task = written(tokens.groupBy("source", "task").agg(F.sum("length").alias("tokens")), "packing-tasks")
    totals = per_task.groupBy("source").agg(F.sum("tokens").alias("queue"))
    if weights is None:
        totals = totals.withColumn("weight", F.col("queue").cast("double"))
    else:
        named = documents.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        totals = totals.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
        totals = totals.withColumn("weight", F.when(F.col("weight") > 0, F.col("weight")).otherwise(F.raise_error(F.lit("every source needs a weight above 0"))))
    every_source = Window.partitionBy(F.lit(0))
    totals = totals.withColumn("credit", F.col("weight") / F.sum("weight").over(every_source) * window_tokens)
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queues = written(
        per_task.withColumn("before", F.sum("tokens").over(earlier) - F.col("tokens")).alias("t")
        .join(totals.alias("q"), F.col("t.source").eqNullSafe(F.col("q.source")))
        .select("t.source", "task", "before", "credit"),
        "packing-queues",
    )

    def queued(columns: list[str]) -> DataFrame:
        """Documents with their start in their source's whole queue and the round that serves them."""
        return (
            tokens.alias("d").join(queues.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source")) & (F.col("d.task") == F.col("q.task")))
            .select(*[f"d.{c}" for c in columns], "d.source", "length", (F.col("start") + F.col("before")).alias("queue_start"), "credit")
            .withColumn("round", F.ceil((F.col("queue_start") + F.col("length")) / F.col("credit")))
            .drop("credit")
        )

    turns = queued([]).groupBy("round", "source").agg(F.sum("length").alias("tokens"), F.min("queue_start").alias("queue_first"))
    turns = written(turns.withColumn("block", F.floor(F.col("round") / ROUNDS_PER_BLOCK)), "packing-turns")
    to_here = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = turns.groupBy("block").agg(F.sum("tokens").alias("block_tokens")).withColumn("block_start", F.sum("block_tokens").over(to_here) - F.col("block_tokens"))
    in_block = Window.partitionBy("block").orderBy("round", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    served = written(
        turns.join(blocks, "block")
        .withColumn("shift", F.col("block_start") + F.sum("tokens").over(in_block) - F.col("tokens") - F.col("queue_first"))
        .select("round", "source", "shift"),
        "packing-rounds",
    )
    length = F.lit(sequence_tokens)
    return (
        queued(["doc_id", "ids"]).alias("d").join(served.alias("s"), (F.col("d.round") == F.col("s.round")) & F.col("d.source").eqNullSafe(F.col("s.source")))
        .select("doc_id", "ids", F.col("length").alias("doc_tokens"), (F.col("queue_start") + F.col("shift")).alias("at"))
        .withColumn("sequence_id", F.explode(F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("doc_tokens") - 1) / length))))
        .withColumn("start", F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("at")))
        .withColumn("length", F.least("doc_tokens", (F.col("sequence_id") + 1) * length - F.col("at")) - F.col("start"))
        .select(
            "doc_id", "start", "length", F.expr("substring(ids, int(start * 4 + 1), int(length * 4))").alias("token_ids"), "doc_tokens", "sequence_id",
            (F.col("at") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
        )
    )


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file; `folder` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in the packed sequences, with a checksum of each piece's ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), tokenizer_definition())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
