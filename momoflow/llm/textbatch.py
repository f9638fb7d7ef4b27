"""Byte-level word tools over Arrow batches of texts.

The operators of this package that need more than SQL's string functions read
texts as the raw UTF-8 buffer of an Arrow array and find words, n-grams and
lines of all texts at once with numpy. Texts are cut into slices of bounded size
first, so memory follows one slice (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
#: Tables of powers up to this length are kept for the next slice.
KEPT_POWERS = 1 << 21
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of a word between white space.
TOKEN_BYTES = ~WHITE_SPACE
#: Bytes of a word made of letters; every byte outside ASCII counts as one.
LETTER_BYTES = np.zeros(256, bool)
LETTER_BYTES[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
ASCII_LETTERS = LETTER_BYTES & (np.arange(256) < 0x80)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
SAME_CASE = np.arange(256, dtype=np.uint8)

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


@dataclass
class TextSlice:
    """Some consecutive texts: text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice in text order: byte spans, 64-bit hashes, and the index
    of the first word of each text (with the total at the end)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def stems(self, n: int) -> np.ndarray:
        """Hashes of the first n bytes of each word; a shorter word's is its own."""
        return self.spans(self.start, np.minimum(self.end, self.start + n))

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of any byte spans of the slice, folded like the words."""
        return mixed((self.sums[end] - self.sums[start]) * _powers(_INVERSE, len(self.sums))[start])

    def text(self) -> np.ndarray:
        """The text index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut an Arrow string array into slices of about `slice_bytes`. Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
        to = min(to, len(texts))
        yield TextSlice(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int, cache: dict[int, np.ndarray] = {}) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; the table of usual slices is kept."""
    if base not in cache or len(cache[base]) < n:
        steps = np.full(max(n, 1), base, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n > KEPT_POWERS:
            return table
        cache[base] = table
    return cache[base][:n]


def find_words(part: TextSlice, word_bytes: np.ndarray = TOKEN_BYTES, fold: np.ndarray = SAME_CASE, breaks: np.ndarray | None = None) -> Words:
    """Maximal runs of `word_bytes` in each text, hashed after mapping bytes by `fold`.

    A run is also cut before each byte marked in `breaks`.
    """
    data, offsets = part.data, part.offsets
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    if breaks is not None:
        begins[:-1] |= breaks
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[heads]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    if breaks is not None:
        ends[:-1] |= breaks
    tails = offsets[1:][np.diff(offsets) > 0]
    ends[tails] = inside[tails - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((fold[data].astype(np.uint64) + np.uint64(1)) * _powers(_MULTIPLIER, len(data)), out=sums[1:])
    words = Words(start, end, start, np.searchsorted(start, offsets), sums)
    words.hash = words.spans(start, end)
    return words


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive words within a text, and each text's first
    n-gram index (with the total at the end), as in `Words.first`."""
    counts = np.maximum(np.diff(words.first) - (n - 1), 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    if not first[-1]:
        return np.zeros(0, np.uint64), first
    last = len(words.hash) - n + 1
    total = words.hash[:last].copy()
    for k in range(1, n):
        total = total * np.uint64(_MULTIPLIER) + words.hash[k : k + last]
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    return mixed(total[at]), first


def line_spans(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line (without its line break), and each text's first
    line with the total at the end. An empty text has one empty line."""
    breaks = np.flatnonzero(part.data == 0x0A)
    start = np.sort(np.concatenate([part.offsets[:-1], breaks + 1]))
    text = np.sort(np.concatenate([np.arange(len(part)), np.searchsorted(part.offsets, breaks, "right") - 1]))
    first = np.searchsorted(text, np.arange(len(part) + 1))
    end = np.append(start[1:], len(part.data)) - 1
    end[first[1:] - 1] = part.offsets[1:]
    return start, end, first


def span_strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The UTF-8 strings of byte spans of `data`."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at]))
