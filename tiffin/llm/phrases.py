"""Phrases of two to four words that stand together more often than chance has it.

Counting every word run of a large corpus moves far more rows than the frequent
ones need. So the texts are dealt into shards. A run that is frequent overall must
reach its share of the least count in at least one shard. Runs that do so
anywhere are marked in a bit table of fixed size, and a second pass over the
texts counts only marked runs, by their words, so the counts are exact. In the
first pass runs are short hashes; runs that share one are only counted in vain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.ranking import first_rows
from tiffin.llm.tokens import (LOWER_CODES, Texts, bounded_slices, mix, prefix_sums, runs_within, span_hashes, window_starts,
                               words_of)
from tiffin.session import shared_folder

LONGEST = 4
LEAST_COUNT = 30
LISTED = 2000
COVERED_PERCENT = 80
SHARDS = 5
TABLE_BITS = 26
RUNS_AT_ONCE = 1 << 20   # word runs that a task holds before it passes them on
CHARS_PER_BIN = 50_000_000

PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
WORD_BYTES = (~PIECE_ENDS).astype(np.uint8)
WORD_BYTES[list(b" \t")] = 0
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _language_codes(names: pa.Array) -> np.ndarray:
    known = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in names.unique().to_pylist()}
    return np.array([known[name] for name in names.to_pylist()], np.uint64)


def _word_runs(texts: Texts, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first byte, byte after the last, hash) of all runs of up to ``LONGEST`` words of one piece.

    ``codes`` has a number for each text's language, which is part of the hash.
    """
    words = words_of(texts, WORD_BYTES, LOWER_CODES)
    if not len(words.hashes):
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64))
    piece = np.cumsum(PIECE_ENDS[texts.data])[words.starts]
    row = np.repeat(np.arange(len(texts)), words.counts())
    sums = prefix_sums(words.hashes)
    found = []
    for size in range(1, LONGEST + 1):
        first = window_starts(words, size)
        first = first[piece[first] == piece[first + size - 1]]
        found.append((row[first], words.starts[first], words.ends[first + size - 1],
                      mix(span_hashes(sums, first, first + size) ^ codes[row[first]])))
    return tuple(np.concatenate(column) for column in zip(*found))


def _binned(hashes: np.ndarray, bins: int, least: int) -> pa.RecordBatch:
    """The hashes by their upper half in ``bins`` bins, and in each the sorted lower halves.

    A hash is repeated as often as it was seen, but not beyond ``least``.
    """
    hashes = np.sort(hashes)
    kept = np.ones(len(hashes), bool)
    kept[least:] = hashes[least:] != hashes[:-least]
    hashes = hashes[kept]
    edges = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32), np.arange(bins + 1))
    low = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    filled = np.flatnonzero(np.diff(edges))
    shard = np.full(len(filled), TaskContext.get().partitionId() % SHARDS, np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(shard), pa.array(filled), pa.array([low[edges[at]:edges[at + 1]].tobytes() for at in filled], pa.binary())],
        ["shard", "bin", "runs"])


def _runs_by_bin(bins: int, least: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            codes = _language_codes(batch.column("lang"))
            for lo, hi, texts in bounded_slices(batch.column("text"), PIECE_ENDS):
                held.append(_word_runs(texts, codes[lo:hi])[3])
                total += len(held[-1])
                if total >= RUNS_AT_ONCE:
                    yield _binned(np.concatenate(held), bins, least)
                    held, total = [np.zeros(0, np.uint64)], 0
        yield _binned(np.concatenate(held), bins, least)

    return collect


def _frequent_in_shard(least: int):
    """Places in the bit table of the runs seen ``least`` times in one bin of a shard."""

    def mine(table: pa.Table) -> pa.Table:
        runs = np.sort(np.frombuffer(b"".join(table["runs"].to_pylist()), np.uint32))
        frequent = runs[least - 1:][runs[least - 1:] == runs[:len(runs) - least + 1]]
        place = np.unique(frequent & np.uint32((1 << TABLE_BITS) - 1)).astype(np.int64)
        return pa.table({"slot": place >> 6, "bit": (place & 63).astype(np.int32)})

    return mine


def frequent_somewhere(texts: DataFrame, least_count: int) -> np.ndarray:
    """The bit table of all word runs that reach their share of ``least_count`` in a shard."""
    least = -(-least_count // SHARDS)
    bins = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARS_PER_BIN + 1
    runs = texts.mapInArrow(_runs_by_bin(bins, least), "shard int, bin long, runs binary")
    marked = (runs.groupBy("shard", "bin").applyInArrow(_frequent_in_shard(least), "slot long, bit int")
              .groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    # At most 2**TABLE_BITS / 64 rows, whatever the corpus holds.
    rows = marked.toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def _spelled(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The texts in lower case with one blank between words, and where each byte went."""
    inside = WORD_BYTES[texts.data] == 1
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    return np.where(inside, LOWER[texts.data], 32).astype(np.uint8)[kept], np.append(0, np.cumsum(kept))


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    parts = np.array_split(np.arange(len(starts)), len(starts) // 65_536 + 1)  # the places of all bytes at once would be large
    spelled = np.concatenate([data[runs_within(starts[part], sizes[part])[1]] for part in parts])
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(spelled)])


def _marked_counts(shared: Broadcast):
    """Per task, how often each marked word run occurs; the empty phrase has the number of words."""

    def summed(held: list[tuple]) -> pa.RecordBatch:
        names, words, hashes, data, starts, ends, name = held
        base = np.cumsum([0, *(len(part) for part in data[:-1])], dtype=np.int32)
        starts, ends = (np.concatenate([part + at for part, at in zip(column, base)]) for column in (starts, ends))
        _, first, counts = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
        phrase = _strings(np.concatenate(data), starts[first], ends[first]).cast(pa.string())
        language = [names[at] for at in np.concatenate(name)[first].tolist()]
        return pa.RecordBatch.from_arrays(
            [pa.array([*names, *language], pa.string()), pa.concat_arrays([pa.array([""] * len(names)), phrase]),
             pa.array(np.concatenate([words, counts]))], ["lang", "phrase", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            codes = _language_codes(batch.column("lang"))
            encoded = batch.column("lang").dictionary_encode()
            names, name = encoded.dictionary.to_pylist(), encoded.indices.to_numpy()
            words = np.zeros(len(names), np.int64)
            held, total = [], 0
            for lo, hi, texts in bounded_slices(batch.column("text"), PIECE_ENDS):
                row, start, end, hashes = _word_runs(texts, codes[lo:hi])
                place = (hashes & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)
                marked = table[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1) == 1
                single = words_of(texts, WORD_BYTES).counts()
                words += np.bincount(name[lo:hi], single, len(names)).astype(np.int64)
                data, moved = _spelled(texts)
                held.append((hashes[marked], data, *(column.astype(np.int32) for column in (moved[start[marked]], moved[end[marked]], name[lo:hi][row[marked]]))))
                total += len(held[-1][0])
                if total >= RUNS_AT_ONCE:
                    yield summed((names, words, *zip(*held)))
                    held, total, words = [], 0, np.zeros(len(names), np.int64)
            if held:
                yield summed((names, words, *zip(*held)))

    return count


def frequent_runs(documents: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, times) of every run of up to four words that occurs ``least_count`` times in its language.

    The empty phrase has the number of all words of the language.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    shared = documents.sparkSession.sparkContext.broadcast(frequent_somewhere(texts, least_count))
    counted = texts.mapInArrow(_marked_counts(shared), "lang string, phrase string, times long")
    return counted.groupBy("lang", "phrase").agg(F.sum("times").alias("times")).where((F.col("times") >= least_count) | (F.col("phrase") == ""))


def _inner_runs() -> F.Column:
    """All shorter runs of at least two words within the array ``words``."""
    return F.expr("""flatten(transform(sequence(2, size(words) - 1), length ->
        transform(sequence(1, size(words) - length + 1), start -> array_join(slice(words, start, length), ' '))))""")


def collocations(documents: DataFrame, least_count: int = LEAST_COUNT, limit: int = LISTED,
                 covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The phrases of each language whose parts most often occur together.

    A phrase of two to four words that occurs a times is cut in two. Its score is
    2,000,000 * a / (l + r), rounded down, where l and r count its parts; the cut
    with the lowest score counts. A phrase is left out when a longer frequent one
    around it occurs at least ``covered_percent`` per cent as often.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score,
    at most ``limit`` rows per language. A null language is ``und``; null and
    empty texts have no words. Repeated rows count each; other columns are ignored.
    """
    shared_folder(documents.sparkSession)
    runs = frequent_runs(documents, least_count).checkpoint()
    words = F.split("phrase", " ")
    phrases = runs.where(F.size(words) > 1).select("lang", "phrase", F.col("times").alias("a"), words.alias("words"))

    cut = F.explode(F.expr("sequence(1, size(words) - 1)"))
    cuts = phrases.select("lang", "phrase", "a", "words", cut.alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"),
        F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("right"))
    parts = [runs.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)) for side, name in (("left", "l"), ("right", "r"))]
    # Whole-number division of decimals: the product may pass 64 bits.
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (l + r)")
    scored = (cuts.join(parts[0], ["lang", "left"]).join(parts[1], ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    around = (phrases.where(F.size("words") > 2).select("lang", F.explode(_inner_runs()).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    free = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.expr("cast(longer as decimal(20, 0)) * 100") < F.col("a") * F.lit(covered_percent).cast("decimal(3, 0)")))
    totals = runs.where("phrase = ''").select("lang", F.col("times").alias("n"))
    best = first_rows(free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), "lang",
                      [F.desc("score"), F.desc("a"), F.col("phrase")], limit)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the whole ``documents`` table."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
