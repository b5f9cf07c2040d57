"""Where a window of units (words or bytes) has already stood earlier in a corpus.

Listing every window of a large corpus would multiply its size, so windows are
compacted first. The lowest-hashed short run inside a window is its anchor.
Neighbouring windows mostly share an anchor and form a path, which is one row.
Equal windows have equal anchors wherever they stand, so equal text gives equal
paths, and paths only have to meet by anchor:

* A path that stands at smaller coordinates too is a repeat as a whole.
* Where all paths of an anchor agree, that settles all of their windows.
* Where they differ, their first occurrences are opened: only these need a look
  at single windows.

Coordinates are (id, place): a document's id, then its text's version and the
unit where a window starts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.tokens import Texts, Words, mix, prefix_sums, signed, slices, span_hashes
from tiffin.session import shared_folder

NO_ID = -(1 << 63)
FILTER_BITS = 1 << 25
COORDINATES = "id long, place long, size long"


def window_paths(words: Words, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, path hash, first window, windows) of every path of a slice."""
    n = len(words.hashes)
    row_end = np.repeat(words.rows[1:], words.counts())
    starts = np.flatnonzero(np.arange(window, n + window) <= row_end)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    sums = prefix_sums(words.hashes)
    at = np.arange(n - anchor + 1)
    runs = span_hashes(sums, at, at + anchor)
    # Hash and place in one number: its minimum over a window names the anchor, the first of equal ones.
    bits = np.uint64(max(n.bit_length(), 1))
    lowest = (mix(runs) >> bits << bits) | at.astype(np.uint64)
    width, reach = window - anchor + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    owner = (lowest[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    fresh = np.append(True, (owner[1:] != owner[:-1]) | (np.diff(starts) != 1))
    first = np.flatnonzero(fresh)
    count = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    return runs[owner[first]], span_hashes(sums, begin, begin + count + window - 1), begin, count


def table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(signed(c) if c.dtype == np.uint64 else c) for c in columns.values()],
                                      list(columns))


def rows_of(words: Words, starts: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.rows, starts, "right") - 1


def places(version: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A text's version and a word number as one sortable number."""
    return (version << 32) | start


def new_runs(values: np.ndarray, last) -> np.ndarray:
    """Where a new value begins in sorted values that go on from ``last``."""
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[:1] = last is None or values[:1] != last
    return fresh


def later_than_first(fresh: np.ndarray, id_: np.ndarray, place: np.ndarray, source: tuple | None) -> tuple[np.ndarray, tuple | None]:
    """Which rows stand at other coordinates than the first of their run, and the
    last run's first coordinates. ``source`` has those of the run that goes on from
    before. Equal coordinates are one text given twice, not a repeat."""
    if not len(fresh):
        return fresh, source
    at = np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), -1))
    first_id, first_place = id_[at], place[at]
    if source is not None:
        first_id, first_place = np.where(at < 0, source[0], first_id), np.where(at < 0, source[1], first_place)
    return (id_ != first_id) | (place != first_place), (first_id[-1], first_place[-1])


def _paths(units: Callable[[Texts], Words], window: int, anchor: int):
    """Rows (anchor, path, id, place, size) of all texts.

    Of equal paths in one batch only the earliest competes with other batches;
    the later ones are known repeats, marked by a negative size and spread evenly.
    So a passage in very many texts meets in few rows.
    """

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column("id").to_numpy(), batch.column("version").to_numpy()
            parts = []
            for lo, _, texts in slices(batch.column("text")):
                words = units(texts)
                key, path, start, size = window_paths(words, window, anchor)
                row = rows_of(words, start)
                parts.append((key, path, ids[lo + row], places(versions[lo + row], start - words.rows[row]), size))
            if parts:
                key, path, id_, place, size = (np.concatenate(part) for part in zip(*parts))
                order = np.lexsort((place, id_, path))
                again = np.zeros(len(order), bool)
                again[order], _ = later_than_first(new_runs(path[order], None), id_[order], place[order], None)
                key = np.where(again, mix(place.astype(np.uint64) + mix(id_.astype(np.uint64))), key)
                yield table(anchor=key, path=path, id=id_, place=place, size=np.where(again, -size, size))

    return paths


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From paths sorted by (anchor, path, id, place): repeats (size < 0) and the
    first occurrences that must be opened because their anchor branches."""
    last_anchor = last_path = source = None
    alone = None  # (id, place, size) of the last path while it is the only one of its anchor
    for batch in batches:
        if not len(batch):
            continue
        anchor, path, id_, place, size = (batch.column(at).to_numpy() for at in range(5))
        new_anchor = new_runs(anchor, last_anchor)
        new_path = new_anchor | new_runs(path, last_path)
        later, source = later_than_first(new_path, id_, place, source)
        repeat = later | (size < 0)
        # A second path shows that an anchor branches: it is opened, and so is the first.
        opened = new_path & ~new_anchor
        firsts = np.flatnonzero(new_path)
        if len(firsts):
            before = firsts[:-1][new_anchor[firsts[:-1]] & opened[firsts[1:]]]
            found = [(id_[opened], place[opened], size[opened]), (id_[before], place[before], size[before])]
            if opened[firsts[0]] and alone:
                found.append(tuple(np.array([value]) for value in alone))
            last = firsts[-1]
            alone = (id_[last], place[last], size[last]) if new_anchor[last] else None
        else:
            found = []
        last_anchor, last_path = anchor[-1], path[-1]
        found.append((id_[repeat], place[repeat], -np.abs(size[repeat])))
        id_, place, size = (np.concatenate(part) for part in zip(*found))
        yield table(id=id_, place=place, size=size)


def spans_by_text(found: DataFrame) -> DataFrame:
    """Per text, its listed paths as start * 65536 + windows."""
    start, size = F.col("place").bitwiseAND(0xFFFFFFFF), F.abs("size")
    return found.groupBy("id", F.shiftright("place", 32).alias("version")).agg(
        F.collect_list(F.shiftleft(start, 16) + size).alias("spans"))


def with_coordinates(documents: DataFrame) -> DataFrame:
    """Each document as ``row``, its ``text``, and the ``id`` and ``version`` that tell texts apart.

    A null doc_id comes first. Where doc_ids repeat, 31 bits of the text's checksum
    separate their texts; an exact repeat of a row is the same text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    unique = documents.groupBy("doc_id").count().where("count > 1").isEmpty()
    version = F.lit(0).cast("long") if unique else F.shiftright(F.crc32(text.cast("binary")), 1)
    return documents.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                            version.alias("version"), text.alias("text"))


def split_by_ids(texts: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` that may have an ``id`` of ``rows`` (few others among them), and the rest.

    It spares texts that a join has nothing for the shuffle. The ids are marked in
    a bit table of fixed size, so what is broadcast does not grow with them.
    """
    page = 1 << 15  # bits of one piece of the table
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    pieces = rows.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / page).alias("piece")).agg(
        F.bitmap_construct_agg(F.col("slot") % page).alias("bits")).checkpoint()
    marked = texts.join(F.broadcast(pieces), F.floor(slot / page) == F.col("piece"), "left")
    byte = F.conv(F.hex(F.substring("bits", (slot % page / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, (slot % 8).cast("int")) == 1, F.lit(False))
    return marked.where(held).select(texts.columns), marked.where(~held).select(texts.columns)


def with_opened(texts: DataFrame, opened: DataFrame) -> DataFrame:
    """The texts that have ``opened`` paths, with these as ``spans``."""
    held, _ = split_by_ids(texts, opened)
    return held.join(spans_by_text(opened), ["id", "version"]).select("id", "version", "text", "spans")


def with_spans(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``texts`` with the ``spans`` that ``found`` has for them, null for the others."""
    held, others = split_by_ids(texts, found)
    return held.join(spans_by_text(found), ["id", "version"], "left").unionByName(
        others.withColumn("spans", F.lit(None).cast("array<bigint>")))


def _windows(units: Callable[[Texts], Words], window: int):
    """Single windows (content, id, place) of the opened paths listed with each text."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column("id").to_numpy(), batch.column("version").to_numpy()
            spans = batch.column("spans")
            for lo, hi, texts in slices(batch.column("text")):
                words = units(texts)
                listed = spans[lo:hi]
                row = np.repeat(np.arange(hi - lo), listed.value_lengths().to_numpy())
                span = listed.flatten().to_numpy()
                begin, size = (span >> 16) + words.rows[row], span & 0xFFFF
                start = np.repeat(begin, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                row = np.repeat(row, size)
                content = span_hashes(prefix_sums(words.hashes), start, start + window)
                yield table(content=content, id=ids[lo + row], place=places(versions[lo + row], start - words.rows[row]))

    return windows


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From windows sorted by (content, id, place): all but the first of each."""
    last = source = None
    for batch in batches:
        if not len(batch):
            continue
        content, id_, place = (batch.column(at).to_numpy() for at in range(3))
        later, source = later_than_first(new_runs(content, last), id_, place, source)
        last = content[-1]
        yield table(id=id_[later], place=place[later], size=np.full(later.sum(), -1))


def met_paths(texts: DataFrame, units: Callable[[Texts], Words], window: int, anchor: int) -> DataFrame:
    """(id, place, size) of repeated paths (size below 0) and of paths to open (above 0).

    ``texts`` has id, version and text; ``units`` splits texts into units. The
    result is written to the shared folder, since both kinds are read later.
    """
    shared_folder(texts.sparkSession)
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = texts.mapInArrow(_paths(units, window, anchor), "anchor long, path long, id long, place long, size long")
    return (paths.repartition(parts, "anchor").sortWithinPartitions("anchor", "path", "id", "place")
            .mapInArrow(_meet, COORDINATES).checkpoint())


def later_windows(texts: DataFrame, opened: DataFrame, units: Callable[[Texts], Words], window: int) -> DataFrame:
    """Repeats among the single windows of ``opened`` paths, which meet by content."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = with_opened(texts, opened)
    return (listed.mapInArrow(_windows(units, window), "content long, id long, place long")
            .repartition(parts, "content").sortWithinPartitions("content", "id", "place")
            .mapInArrow(_later_windows, COORDINATES))
