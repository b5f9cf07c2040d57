"""Find and cut benchmark passages in training texts.

The benchmark items go into one suffix automaton whose symbols are words. A
text's words are streamed through it, which tracks the longest run that ends at
each word and occurs in some item. Runs of at least the window length mark
their words; an item shorter than the window counts only as a whole.

Most text shares no run of word pairs with any item. A small bit table of the
items' word pairs finds the stretches that might, and only those are streamed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.tokens import LETTERS_AND_DIGITS, LOWER_CODES, Words, mix, scored_once, slices, words_of
from tiffin.session import shared_folder

WINDOW = 10
BLOCK_CHARS = 2_000_000
PAIR_BITS = 22


class SuffixAutomaton:
    """All word runs of a set of items, and the items that own each window."""

    def __init__(self, window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.owners: dict[tuple[int, int], set[str]] = {}  # (state, run length) -> items
        self.sizes: list[int] = []

    def _add(self, state: int, symbol: int) -> int:
        """Extend the current item by one symbol; earlier items may already have the run."""
        known = self.next[state].get(symbol)
        if known is not None and self.length[known] == self.length[state] + 1:
            return known
        if known is not None:
            return self._split(state, symbol, known)
        new = self._state({}, self.length[state] + 1, 0)
        while state != -1 and symbol not in self.next[state]:
            self.next[state][symbol] = new
            state = self.link[state]
        if state != -1:
            target = self.next[state][symbol]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, symbol, target)
        return new

    def _state(self, follow: dict[int, int], length: int, link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, symbol: int, target: int) -> int:
        """Give the shorter runs of ``target`` a state of their own."""
        copy = self._state(dict(self.next[target]), self.length[state] + 1, self.link[target])
        self.link[target] = copy
        while state != -1 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def add_items(self, items: list[tuple[str, list[int]]]) -> None:
        for _, symbols in items:
            state = 0
            for symbol in symbols:
                state = self._add(state, symbol)
        for name, symbols in items:
            size = min(self.window, len(symbols))
            for _, state in self.runs(symbols, [size] if size else []):
                self.owners.setdefault((state, size), set()).add(name)
        self.sizes = sorted({size for _, size in self.owners})

    def runs(self, symbols: list[int], sizes: list[int]) -> Iterator[tuple[int, int]]:
        """(end, state) for each place where a run of one of ``sizes`` known words ends."""
        state, matched = 0, 0
        for at, symbol in enumerate(symbols, 1):
            while state and symbol not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            follow = self.next[state].get(symbol)
            if follow is None:
                continue
            state, matched = follow, matched + 1
            for size in sizes:
                if matched >= size:
                    shorter = state
                    while self.length[self.link[shorter]] >= size:
                        shorter = self.link[shorter]
                    yield at, shorter

    def hits(self, symbols: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(start, end, items) of every window of an item in ``symbols``."""
        for size in self.sizes:
            for end, state in self.runs(symbols, [size]):
                owners = self.owners.get((state, size))
                if owners:
                    yield end - size, end, owners


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Bit table slots of neighbouring words."""
    return (mix(hashes[:-1] * np.uint64(3) + hashes[1:]) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


class Matcher:
    """An automaton with the bit table that spares it most of the text."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.automaton = SuffixAutomaton(window)
        self.pairs = np.zeros(1 << PAIR_BITS, bool)
        coded = []
        for name, text in items:
            for _, _, texts in slices(pa.array([text])):
                hashes = words_of(texts, LETTERS_AND_DIGITS, LOWER_CODES).hashes
                self.pairs[_pairs(hashes)] = True
                coded.append((name, hashes.tolist()))
        self.automaton.add_items(coded)
        self.shortest = min(self.automaton.sizes, default=0)

    def mark(self, words: Words, hit: np.ndarray) -> dict[int, set[str]]:
        """Mark hit words; the items found in each text."""
        found: dict[int, set[str]] = {}
        if not self.shortest or not len(words.hashes):
            return found
        joined = np.zeros(len(words.hashes), bool)  # joined[i]: words i and i+1 are a pair of some item
        joined[:-1] = self.pairs[_pairs(words.hashes)]
        last = words.rows[1:][words.counts() > 0] - 1
        joined[last] = False
        edges = np.flatnonzero(np.diff(joined, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2] + 1
        if self.shortest == 1:
            starts, ends = words.rows[:-1], words.rows[1:]
        long = ends - starts >= self.shortest
        starts, ends = starts[long], ends[long]
        text = np.searchsorted(words.rows, starts, "right") - 1
        for start, end, row in zip(starts.tolist(), ends.tolist(), text.tolist()):
            for lo, hi, owners in self.automaton.hits(words.hashes[start:end].tolist()):
                hit[start + lo:start + hi] = True
                found.setdefault(row, set()).update(owners)
        return found


OVERLAP = "struct<n_words:bigint,n_hit:bigint,starts:array<bigint>,ends:array<bigint>,items:array<string>>"
OVERLAP_TYPE = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("starts", pa.list_(pa.int64())),
                          ("ends", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])


def _overlaps(column: pa.Array, earlier: list[dict | None], matcher: Matcher) -> pa.Array:
    """What each text shares with the matcher's items, added to what ``earlier`` blocks found."""
    rows = []
    for first, _, texts in slices(column):
        words = words_of(texts, LETTERS_AND_DIGITS, LOWER_CODES)
        hit = np.zeros(len(words.hashes), bool)
        items = matcher.mark(words, hit)
        for row, (lo, hi) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist())):
            known = earlier[first + row]
            base = texts.offsets[row]
            if known:
                items.setdefault(row, set()).update(known["items"])
                for start, end in zip(known["starts"], known["ends"]):
                    hit[np.searchsorted(words.starts, base + start):np.searchsorted(words.starts, base + end)] = True
            if not items.get(row):
                rows.append({"n_words": hi - lo, "n_hit": 0, "starts": [], "ends": [], "items": []})
                continue
            edges = np.flatnonzero(np.diff(hit[lo:hi], prepend=False, append=False))
            rows.append({"n_words": hi - lo, "n_hit": int(hit[lo:hi].sum()),
                         "starts": (words.starts[lo + edges[::2]] - base).tolist(),
                         "ends": (words.ends[lo + edges[1::2] - 1] - base).tolist(), "items": sorted(items[row])})
    return pa.array(rows, OVERLAP_TYPE)


def _scanner(items: Broadcast, window: int):
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        matcher = Matcher(items.value, window)
        for column, earlier in batches:
            yield _overlaps(column, earlier.to_pylist(), matcher)

    return scan


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items in groups of about ``BLOCK_CHARS`` characters, so that an
    automaton has a bounded size however large the benchmark is."""
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    for number in range(blocks):
        rows = items.where((block == number) & F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
        yield [(row.item_id or "", row.text) for row in rows.collect()]


def find_overlaps(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with an ``overlaps`` struct for every row.

    It holds the text's word count, how many of its words stand in a window of
    ``window`` words shared with an item, the byte spans of those words and the
    items' ids as sorted text. Null texts and null items have no words. Rows,
    other columns and repeated keys stay as they are; an input column named
    ``overlaps`` is replaced. A benchmark larger than one block is matched block
    by block, so a worker holds one automaton of bounded size at a time.
    """
    context = documents.sparkSession.sparkContext
    found = F.lit(None).cast(OVERLAP)
    for number, block in enumerate(_item_blocks(items)):
        if number:
            shared_folder(documents.sparkSession)
            documents = documents.checkpoint()
        scan = scored_once(_scanner(context.broadcast(block), window), OVERLAP)
        documents = documents.withColumn("overlaps", scan(F.col("text"), found))
        found = F.col("overlaps")
    return documents


def _without_overlaps() -> Column:
    """The text between the byte spans of its overlaps; spans end at whole words."""
    data = F.col("text").cast("binary")
    gaps = F.arrays_zip(F.concat(F.array(F.lit(0).cast("long")), "overlaps.ends").alias("lo"),
                        F.concat("overlaps.starts", F.array(F.octet_length("text").cast("long"))).alias("hi"))
    kept = F.transform(gaps, lambda gap: F.substring(data, (gap["lo"] + 1).cast("int"), (gap["hi"] - gap["lo"]).cast("int")).cast("string"))
    return F.when(F.col("overlaps.n_hit") > 0, F.array_join(kept, "")).otherwise(F.col("text"))


def remove_contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW,
                         most_of_text: float = 0.5) -> DataFrame:
    """``documents`` without the passages they share with benchmark items.

    Shared passages are cut out of ``text``. A document in which they cover more
    than ``most_of_text`` of the words is dropped. Clean documents stay as they are.
    """
    found = find_overlaps(documents, items, window)
    kept = found.where(F.col("overlaps.n_hit") <= most_of_text * F.col("overlaps.n_words"))
    return kept.withColumn("text", _without_overlaps()).drop("overlaps")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """What every row of ``documents`` shares with the ``benchmark`` items."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_overlaps(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "overlaps.n_words", "overlaps.n_hit", F.size("overlaps.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("overlaps.items", ","), 256).alias("items_sha256"),
                        (F.col("overlaps.n_hit") > 0).alias("contaminated"))
