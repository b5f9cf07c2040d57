"""Remove byte strings that a corpus has already held, by sorting suffixes.

Suffixes are only worth sorting where text is shared, so paths of windows first
meet by anchor (see ``repeats``). Where the paths of an anchor differ, their
text fragments come together in one task and all their suffixes are sorted, each
to the length of a window:

* Shallow: a multikey quicksort over eight bytes at a time, which drops every
  suffix as soon as no other one agrees with it.
* Deep: what still agrees shares a long prefix, so its further bytes are mostly
  equal. A blind trie compares each suffix with one of its group and keeps only the
  depth where it leaves that one's path and the byte there. Suffixes with the same
  branch form the next group; bytes between branches are not read again.

Suffixes that end in one leaf are equal over the whole window; all but the
earliest are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.repeats import (COORDINATES, later_windows, later_than_first, met_paths, places, rows_of, table,
                                window_paths, with_coordinates, with_opened, with_spans)
from tiffin.llm.tokens import BYTE_CODES, Texts, Words, scored_once, slices

WINDOW = 100
ANCHOR = 24
SHALLOW = 32
# Where a 64-bit number begins to need another byte.
BYTE_STEPS = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)
# Fragments of one anchor that a task sorts at most; anchors with more go by single windows.
CLASS_ROWS = 30_000


def _bytes(texts: Texts) -> Words:
    """Every byte as a unit of its own."""
    at = np.arange(len(texts.data))
    return Words(BYTE_CODES[texts.data], at, at + 1, texts.offsets)


def _split(group: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by group and keys (most significant first), and where new subgroups begin."""
    order = np.lexsort((*reversed(keys), group))
    fresh = np.ones(len(order), bool)
    fresh[1:] = False
    for values in (group, *keys):
        values = values[order]
        fresh[1:] |= values[1:] != values[:-1]
    return order, fresh


def _shared(fresh: np.ndarray) -> np.ndarray:
    """Members of subgroups of two or more."""
    return ~(fresh & np.append(fresh[1:], True))


def equal_suffixes(data: np.ndarray, starts: np.ndarray, group: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(members, leaf numbers) of suffixes that are equal over ``window`` bytes.

    Only suffixes of one ``group`` are compared. ``data`` must go on for eight bytes
    after the last window.
    """
    word = np.zeros(len(data) - 7, np.uint64)
    for step in range(8):
        word = (word << np.uint64(8)) | data[step:len(data) - 7 + step]
    member = np.arange(len(starts))
    for depth in range(0, min(SHALLOW, window // 8 * 8), 8):
        order, fresh = _split(group, word[starts[member] + depth])
        member, group = member[order], np.cumsum(fresh)
        kept = _shared(fresh)
        member, group = member[kept], group[kept]
    while len(member):
        # The first of each group gives the path; the others leave it at some depth, or never.
        fresh = np.append(True, group[1:] != group[:-1])
        path = starts[member[np.maximum.accumulate(np.where(fresh, np.arange(len(member)), 0))]]
        own = starts[member]
        leaves = np.full(len(member), window)
        going = np.arange(len(member))
        for depth in range(0, window, 8):
            differ = word[own[going] + depth] ^ word[path[going] + depth]
            left = going[differ != 0]
            equal_bytes = 7 - np.searchsorted(BYTE_STEPS, differ[differ != 0], "right")
            leaves[left] = np.minimum(depth + equal_bytes, window)
            going = going[differ == 0]
        ended = leaves >= window
        yield member[ended], group[ended]
        member, group, leaves, own = member[~ended], group[~ended], leaves[~ended], own[~ended]
        order, fresh = _split(group, leaves, data[own + leaves])
        kept = _shared(fresh)
        member, group = member[order][kept], np.cumsum(fresh)[kept]


def _fragments(window: int, anchor: int):
    """The text of each opened path, with the anchor it meets others by."""

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, spans = (batch.column(name) for name in ("id", "version", "spans"))
            ids, versions = ids.to_numpy(), versions.to_numpy()
            for lo, hi, texts in slices(batch.column("text")):
                listed = spans[lo:hi]
                row = np.repeat(np.arange(hi - lo), listed.value_lengths().to_numpy())
                wanted = (listed.flatten().to_numpy() >> 16) + texts.offsets[row]
                units = _bytes(texts)
                key, _, start, size = window_paths(units, window, anchor)
                opened = np.isin(start, wanted)
                key, start, size = key[opened], start[opened], size[opened]
                row = rows_of(units, start)
                found = table(anchor=key, id=ids[lo + row], place=places(versions[lo + row], start - units.rows[row]), size=size)
                text = pa.array([texts.data[a:b].tobytes() for a, b in zip(start.tolist(), (start + size + window - 1).tolist())],
                                pa.binary())
                yield pa.RecordBatch.from_arrays([*found.columns, text], [*found.schema.names, "text"])

    return fragments


def _repeats_in(rows: pa.Table, window: int) -> pa.RecordBatch:
    """Runs of windows of the fragments that stand earlier too."""
    anchor, id_, place, size = (rows[name].to_numpy() for name in ("anchor", "id", "place", "size"))
    data = np.frombuffer(b"".join(rows["text"].to_pylist()) + bytes(16), np.uint8)
    before = np.cumsum(size + window - 1) - (size + window - 1)
    fragment = np.repeat(np.arange(len(size)), size)
    step = np.arange(len(fragment)) - np.repeat(np.cumsum(size) - size, size)
    group = np.cumsum(np.append(True, anchor[1:] != anchor[:-1]))[fragment]
    repeated = np.zeros(len(fragment) + 1, bool)
    for member, leaf in equal_suffixes(data, before[fragment] + step, group, window):
        order = np.lexsort((place[fragment[member]] + step[member], id_[fragment[member]], leaf))
        member, leaf = member[order], leaf[order]
        if len(member):
            fresh = np.append(True, leaf[1:] != leaf[:-1])
            later, _ = later_than_first(fresh, id_[fragment[member]], place[fragment[member]] + step[member], None)
            repeated[member[later]] = True
    # Neighbouring windows of one fragment make one row.
    last = np.append(fragment[1:] != fragment[:-1], True) if len(fragment) else repeated[:0]
    goes_on = np.append(False, repeated[:-2] & ~last[:-1])[:len(fragment)]
    first = np.flatnonzero(repeated[:-1] & ~goes_on)
    run = np.cumsum(repeated[:-1] & ~goes_on)[repeated[:-1]] - 1
    return table(id=id_[fragment[first]], place=place[fragment[first]] + step[first],
                 size=-np.bincount(run, minlength=len(first)).astype(np.int64))


def _sort_classes(window: int, limit: int):
    """Repeats (size below 0) of fragments sorted by anchor; the fragments of an
    anchor with more than ``limit`` come back unsorted (size above 0)."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, crowded = None, None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
            if len(waiting) < limit:
                continue
            anchor = waiting["anchor"].to_numpy()
            # The last anchor may go on in the next batch.
            open_from = len(anchor) - int(np.argmin(np.append(anchor[::-1] == anchor[-1], False)))
            done, waiting = waiting[:open_from], waiting[open_from:]
            if len(done):
                if done["anchor"][0].as_py() == crowded:
                    same = int(np.argmax(np.append(done["anchor"].to_numpy() != crowded, True)))
                    yield from _unsorted(done[:same])
                    done = done[same:]
                if len(done):
                    yield _repeats_in(done, window)
            if len(waiting) >= limit:
                crowded = int(anchor[-1])
                yield from _unsorted(waiting)
                waiting = waiting[:0]
        if waiting is not None and len(waiting):
            same = int(np.argmax(np.append(waiting["anchor"].to_numpy() != crowded, True))) if crowded is not None else 0
            yield from _unsorted(waiting[:same])
            if same < len(waiting):
                yield _repeats_in(waiting[same:], window)

    return sort


def _unsorted(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    yield from rows.select(["id", "place", "size"]).to_batches()


def _cut(window: int):
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            counts, removed, runs, kept = [], [], [], []
            for text, listed in zip(texts.cast(pa.binary()), spans):
                text = text.as_py()
                counts.append(len(text))
                gone = np.zeros(0, np.int64)
                if listed.is_valid:
                    span = listed.values.to_numpy()
                    change = np.zeros(len(text) + 1, np.int64)
                    np.add.at(change, span >> 16, 1)
                    np.add.at(change, (span >> 16) + (span & 0xFFFF) + window - 1, -1)
                    covered = np.cumsum(change[:-1]) > 0
                    gone = np.flatnonzero(np.diff(covered, prepend=False, append=False))
                    text = np.frombuffer(text, np.uint8)[~covered].tobytes()
                removed.append(counts[-1] - len(text))
                runs.append(len(gone) // 2)
                kept.append(text)
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                 pa.array(kept, pa.binary())], ["n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def find_repeated_bytes(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``documents`` with a ``repeats`` struct: n_bytes, n_removed, n_spans and the ``kept`` bytes.

    A byte of a text's UTF-8 goes if a string of ``window`` bytes that covers it also
    starts earlier in the corpus: under a smaller doc_id or earlier in the same
    text. Removed runs may cut a character, so what is kept is binary. Null texts
    are empty. A null doc_id comes first; rows that share a doc_id are separate texts
    in an order of their own, and an exact repeat of a row gets the same result.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = with_coordinates(documents.drop("repeats"))
    texts = keyed.select("id", "version", "text")
    met = met_paths(texts, _bytes, window, anchor)
    fragments = with_opened(texts, met.where("size > 0")).mapInArrow(
        _fragments(window, anchor), "anchor long, id long, place long, size long, text binary")
    found = (fragments.repartition(parts, "anchor").sortWithinPartitions("anchor")
             .mapInArrow(_sort_classes(window, CLASS_ROWS), COORDINATES).checkpoint())
    repeated = met.where("size < 0").union(found.where("size < 0"))
    crowded = found.where("size > 0")
    if not crowded.isEmpty():
        repeated = repeated.union(later_windows(texts, crowded, _bytes, window)).checkpoint()
    cut = scored_once(_cut(window), "n_bytes long, n_removed long, n_spans long, kept binary")
    return with_spans(keyed, repeated).select("row.*", cut("text", "spans").alias("repeats"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every row of ``documents`` at windows of 100 bytes."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_repeated_bytes(documents).select(
        "doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))
