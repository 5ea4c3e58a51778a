"""Words of many documents at once, as numpy arrays over their UTF-8 bytes.

An Arrow batch of texts is cut into slices of about a megabyte. In each slice
one pass over the bytes finds the words and gives each a 64-bit hash, so work
on words costs a few nanoseconds a byte instead of a Python object a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
KEEP = np.arange(256, dtype=np.uint8)

SPLIT_AT_BLANKS = np.isin(KEEP, np.frombuffer(BLANKS, np.uint8))
#: Anything in ASCII that is not a letter or digit separates words.
SPLIT_AT_SYMBOLS = (KEEP < 128) & ~np.isin(
    KEEP, np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", np.uint8))

def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2**64."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        power, size = np.ones(n, np.uint64), 1
        while size < n:
            more = min(size, n - size)
            np.multiply(power[:more], np.uint64(pow(base, size, 1 << 64)), out=power[size:size + more])
            size += more
        found.append(power)
    return found[0], found[1]


class SpanHashes:
    """Hashes of any spans of an array, equal for equal values whatever their place."""

    def __init__(self, values: np.ndarray, base: tuple[np.ndarray, np.ndarray]):
        up, self.down = base
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


class Words:
    """The words of some rows: byte spans, the row of each, and each row's first word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPLIT_AT_BLANKS,
                 fold: np.ndarray = KEEP):
        self.data = data if fold is KEEP else fold[data]
        self.offsets = offsets
        self.rows = len(offsets) - 1
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~breaks[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        borders = offsets[:-1]
        first[borders] = inside[borders]
        last = inside[:-1].copy()
        last &= ~inside[1:]
        ends = offsets[1:][offsets[1:] > offsets[:-1]] - 1
        last[ends] = inside[ends]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.row = np.repeat(np.arange(self.rows), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def base(self) -> tuple[np.ndarray, np.ndarray]:
        return powers(len(self.data) + 1)

    @cached_property
    def letters(self) -> SpanHashes:
        """Hashes of byte spans."""
        return SpanHashes(self.data.astype(np.uint64) + np.uint64(1), self.base)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.letters(self.starts, self.ends)

    @cached_property
    def spans(self) -> SpanHashes:
        """Hashes of spans of words, by first word and last word + 1."""
        return SpanHashes(self.hashes, self.base)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each row."""
        sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
        return sums[self.first[1:]] - sums[self.first[:-1]]

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions that start ``n`` words of one row, and the hash of those words."""
        if len(self) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.arange(len(self) - n + 1)
        at = at[self.row[at] == self.row[at + n - 1]]
        return at, self.spans(at, at + n)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an Arrow text column into ``(first row, last row + 1, bytes, offsets)``; null counts as empty.

    A slice holds whole rows and about ``max_bytes``; a longer text is a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_end(data: np.ndarray, at: int, breaks: np.ndarray) -> int:
    """The end of the word at ``at`` or, if a break stands there, of the next word."""
    for wanted in (False, True):
        while at < len(data):
            found = breaks[data[at:at + 4096]] == wanted
            if found.any():
                at += int(found.argmax())
                break
            at += len(found)
    return at


def word_slices(texts: pa.Array, breaks: np.ndarray = SPLIT_AT_BLANKS, overlap: int = 0,
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, int]]:
    """``text_slices`` that also cut long texts, between words, so that memory doesn't grow with a text.

    The fifth value is the end of the slice's own bytes: after it come up to
    ``overlap`` words that begin the next slice of the same text.
    """
    for row, end, data, offsets in text_slices(texts, max_bytes):
        at = 0
        while len(data) - at > 2 * max_bytes:
            cut = far = word_end(data, at + max_bytes, breaks)
            for _ in range(overlap):
                far = word_end(data, far, breaks)
            yield row, end, data[at:far], np.asarray([0, far - at]), cut - at
            at = cut
        yield row, end, data[at:], offsets if at == 0 else np.asarray([0, len(data) - at]), len(data) - at
