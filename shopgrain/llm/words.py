"""Vectorised word and shingle hashing over Arrow text columns.

A word is a maximal run of bytes other than space and the control characters 0x09 to 0x0D;
``A-Z`` count as ``a-z``. Words are known by 64-bit hashes, so a batch of texts is handled as a
few flat NumPy arrays instead of millions of Python strings. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
BLOCK = 1 << 17
#: Texts are worked on in runs of about this many bytes, which bounds the temporary arrays.
SLICE_BYTES = 4 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


IS_SEPARATOR = np.zeros(256, bool)
IS_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUE = mix(LOWER.astype(np.uint64) + np.uint64(1))
BYTE_VALUE[IS_SEPARATOR] = 0
POWER = _powers(BASE, BLOCK)
INVERSE = _powers(pow(BASE, -1, 1 << 64), BLOCK)


@dataclass
class Words:
    """The words of a run of texts: byte offset and hash of each, and where each text begins."""

    start: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # index of each text's first word; one more entry than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset at which each begins."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``SLICE_BYTES`` of text each."""
    _, at = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def find_words(data: np.ndarray, at: np.ndarray) -> Words:
    """Locate and hash the words of texts given as by :func:`text_bytes`."""
    inside = ~IS_SEPARATOR[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(data)]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    return Words(start, mix(_polynomials(data, start)), np.searchsorted(start, at))


def _polynomials(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each word, the sum of its byte values times rising powers of ``BASE``, modulo 2^64."""
    out = np.zeros(len(start), np.uint64)
    for p in range(0, len(data), BLOCK):
        values = BYTE_VALUE[data[p:p + BLOCK]]
        values *= POWER[:len(values)]
        lo, hi = np.searchsorted(start, [p, p + len(values)])
        inner = start[lo:hi] - p
        head = int(inner[0]) if hi > lo else len(values)
        if lo and head:  # the rest of a word that began in an earlier block
            rest = int(values[:head].sum()) * pow(BASE, p - int(start[lo - 1]), 1 << 64) & MASK
            out[lo - 1] = np.uint64((int(out[lo - 1]) + rest) & MASK)
        if hi > lo:
            out[lo:hi] = np.add.reduceat(values, inner) * INVERSE[inner]
    return out


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's begin.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    n, counts = len(words.hash), words.counts
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total[:n - j if j < n else 0] += words.hash[j:] * np.uint64(pow(BASE, 2 * j + 1, 1 << 64))
    left = np.repeat(words.first[1:], counts) - np.arange(n)  # words from here to the text's end
    keep = left >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    begin = words.first[short]
    keep[begin] = True
    total[begin] = np.uint64(1)
    for j in range(size - 1):
        has = counts[short] > j
        total[begin[has]] += words.hash[begin[has] + j] * np.uint64(pow(BASE, 2 * j + 1, 1 << 64))
    counts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(counts)])


def distinct(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's hashes and drop repeats; returns the hashes and the new beginnings."""
    hashes = hashes.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[a:b].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[first[:-1][first[:-1] < len(hashes)]] = True
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[first]


def as_lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """A list column of 64-bit numbers from flat values and beginnings."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))


def over_texts(work: Callable[[pa.RecordBatch], pa.RecordBatch | None], column: str = "text"):
    """A function for ``mapInArrow`` that gives ``work`` runs of rows of bounded text size."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, column):
                out = work(part)
                if out is not None and out.num_rows:
                    yield out
    return run
