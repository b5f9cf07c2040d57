"""Words, hashes and windows of whole Arrow text columns, without per-word Python.

Texts are read as UTF-8 bytes straight from the Arrow buffer. A 256-entry
table gives each byte a class; a word is a run of one class other than 0 and
never crosses two texts. Words and windows are known by 64-bit polynomial
hashes modulo 2**64, so that any window's hash follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    return codes | np.uint64(1)


BYTE_CODES = _byte_codes()


def lower_ascii(codes: np.ndarray) -> np.ndarray:
    """The same table with A-Z standing for a-z."""
    lowered = codes.copy()
    lowered[65:91] = codes[97:123]
    return lowered


LOWER_CODES = lower_ascii(BYTE_CODES)


def _classes(separators: list[range]) -> np.ndarray:
    table = np.ones(256, np.uint8)
    for span in separators:
        table[span.start:span.stop] = 0
    return table


# Everything between ASCII white space.
BLANK_SEPARATED = _classes([range(0x20, 0x21), range(0x09, 0x0E)])
# Letters, digits and every character beyond ASCII.
LETTERS_AND_DIGITS = _classes([range(0x00, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x80)])
# Runs of letters and digits (1) and runs of punctuation (2) as separate words.
WORDS_AND_MARKS = np.where(BLANK_SEPARATED == 0, 0, np.where(LETTERS_AND_DIGITS == 1, 1, 2)).astype(np.uint8)

_powers = {}


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; short tables are kept."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + 1)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of values[i] * base**i before each position; one longer than the input."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end), equal for equal content at any place."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), _INVERSE)[starts])


@dataclass
class Texts:
    """A slice of a text column: its bytes and where each text starts."""

    data: np.ndarray     # uint8
    offsets: np.ndarray  # int64, one more than there are texts

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()


@dataclass
class Words:
    """The words of a slice of texts."""

    hashes: np.ndarray  # uint64
    starts: np.ndarray  # byte where each word starts
    ends: np.ndarray    # byte after each word
    rows: np.ndarray    # first word of each text; one more than there are texts

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string or binary column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """The column in row ranges of about ``limit`` bytes; a longer text stands alone."""
    if len(column) == 0:
        return
    whole = texts_of(column)
    lo = 0
    while lo < len(whole):
        hi = int(np.searchsorted(whole.offsets, whole.offsets[lo] + limit, "right")) - 1
        hi = min(max(hi, lo + 1), len(whole))
        start = whole.offsets[lo]
        yield lo, hi, Texts(whole.data[start:whole.offsets[hi]], whole.offsets[lo:hi + 1] - start)
        lo = hi


def words_of(texts: Texts, classes: np.ndarray, codes: np.ndarray = BYTE_CODES) -> Words:
    """Split texts into words of one byte class and hash each word."""
    data, offsets = texts.data, texts.offsets
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    kind = classes[data]
    edge = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    inside = kind[edges[:-1]] != 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    hashes = span_hashes(prefix_sums(codes[data]), starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def window_starts(words: Words, size: int) -> np.ndarray:
    """Indexes of the words that start ``size`` words of one text."""
    n = len(words.hashes)
    row_end = np.repeat(words.rows[1:], words.counts())
    index = np.arange(n)
    return index[index + size <= row_end]


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start word, hash) of every run of ``size`` words within one text."""
    starts = window_starts(words, size)
    return starts, span_hashes(prefix_sums(words.hashes), starts, starts + size)


def scored_once(function, result: str):
    """A column function over Arrow batches that runs once per row.

    Spark copies a deterministic function into every filter and column that reads
    its result, and would go over each text again for each.
    """
    return F.arrow_udf(function, result).asNondeterministic()


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's long."""
    return np.ascontiguousarray(values).view(np.int64)


def bounded_slices(column: pa.Array, breaks: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """``slices`` that also cut a longer text, behind a byte for which ``breaks`` holds.

    The parts of such a text come one after another with its row number. Memory
    is bounded unless a text has no such byte for very long.
    """
    for lo, hi, texts in slices(column, limit):
        if hi - lo > 1 or len(texts.data) <= limit:
            yield lo, hi, texts
            continue
        places = np.flatnonzero(breaks[texts.data]) + 1
        start = 0
        while start < len(texts.data):
            at = int(np.searchsorted(places, start + limit))
            stop = int(places[at]) if at < len(places) else len(texts.data)
            yield lo, hi, Texts(texts.data[start:stop], np.array([0, stop - start]))
            start = stop


def runs_within(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``counts[i]`` consecutive numbers from ``starts[i]`` on for each i: (i, number) pairs."""
    owner = np.repeat(np.arange(len(starts)), counts)
    before = np.cumsum(counts) - counts
    return owner, np.arange(len(owner)) + (starts - before)[owner]
