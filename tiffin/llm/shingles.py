"""Texts whose word shingles overlap almost completely, found exactly.

Two texts are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold. Three steps keep this far from comparing all pairs:

1. Texts get keys such that linked texts of similar size have one in common. At a
   high threshold a key is a part of the set: it is cut into more parts than a
   linked pair can differ in. At a lower one, where such parts would be short, keys
   are the first few shingles in an order from rare to common, by counts over all
   texts; passages that very many texts hold come last. Texts that share a key fall
   into one block, and nearly all other texts leave here.
2. Within a block, signature trees hold the texts: each node has the union of
   its texts' bitmaps and the range of their sizes. Two trees are walked
   together, and a pair of nodes is left out when no text of one can overlap
   enough with a text of the other.
3. What remains is compared shingle by shingle, unless already connected.

Equal sets are represented by one text. Blocks of any size are cut into tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.components import connected_components
from tiffin.llm.repeats import split_by_ids
from tiffin.llm.tiles import tile_pairs, with_tiles
from tiffin.llm.tokens import (BLANK_SEPARATED, LOWER_CODES, Texts, mix, prefix_sums, signed, slices, span_hashes,
                               words_of)
from tiffin.session import shared_folder

TILE_ROWS = 8192
FAN_OUT = 8
BAND_GROWTH = 1.2
PART_SHINGLES = 8
COUNTER_BITS = range(21, 27)
SHINGLES_PER_COUNTER = 64
COUNTER_ROWS = 64


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin.

    A text of fewer words is one shingle; one without words has none.
    """
    words = words_of(texts, BLANK_SEPARATED, LOWER_CODES)
    counts = words.counts()
    index = np.arange(len(words.hashes))
    start_of_row, end_of_row = np.repeat(words.rows[:-1], counts), np.repeat(words.rows[1:], counts)
    starts = index[(index + size <= end_of_row) | (index == start_of_row)]
    ends = np.minimum(starts + size, end_of_row[starts])
    hashes = span_hashes(prefix_sums(words.hashes), starts, ends)
    rows = np.searchsorted(starts, words.rows)
    for lo, hi in zip(rows[:-1].tolist(), rows[1:].tolist()):
        hashes[lo:hi].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[rows[:-1][np.diff(rows) > 0]] = True
    return hashes[fresh], np.append(0, np.cumsum(fresh))[rows]


def counter_bits(shingles: int) -> int:
    """Hash bits of a count table that stays as finely divided when there are more shingles.

    In a crowded table a rare shingle can't be told from one that some dozens of
    texts share, and keys that are not rare join unlike texts to huge blocks.
    """
    return min(max((shingles // SHINGLES_PER_COUNTER).bit_length(), COUNTER_BITS[0]), COUNTER_BITS[-1])


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def shingle_counts(texts: DataFrame, size: int, bits: int) -> np.ndarray:
    """How often shingles occur in all texts, by ``2**bits`` groups of shingle hashes.

    Counts are given in steps of a sixteenth of a doubling, one byte each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            for _, _, part in slices(batch.column("text")):
                slots, times = np.unique(_slots(shingle_sets(part, size)[0], bits), return_counts=True)
                found[slots] += times.astype(np.uint32)
        for row, counts in enumerate(found.reshape(COUNTER_ROWS, -1)):
            # Low bytes first: the high ones are nearly all zero and take no room when compressed.
            planes = np.ascontiguousarray(counts.view(np.uint8).reshape(-1, 4).T)
            yield pa.RecordBatch.from_pydict({"row": [row], "counts": [planes.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, planes in zip(batch.column("row").to_pylist(), batch.column("counts")):
                counts = np.ascontiguousarray(np.frombuffer(planes.as_buffer(), np.uint8).reshape(4, -1).T).view(np.uint32)
                sums[row] = sums.get(row, 0) + counts.ravel().astype(np.int64)
        for row, counts in sums.items():
            steps = np.minimum(16 * np.log2(1 + counts), 255).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"row": [row], "counts": [steps.tobytes()]})

    kinds = "row long, counts binary"
    # At most 2**26 bytes, whatever the texts hold.
    rows = texts.select("text").mapInArrow(count, kinds).repartition(COUNTER_ROWS, "row").mapInArrow(add, kinds).collect()
    counts = np.zeros((COUNTER_ROWS, (1 << bits) // COUNTER_ROWS), np.uint8)
    for row, found in rows:
        counts[row] = np.frombuffer(found, np.uint8)
    return counts.ravel()


def rarest_shingles(hashes: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of a sorted set by which it meets every set that reaches the threshold.

    All sets have their shingles in one order, rare ones first. Two linked sets
    then share one of the first ``n - ceil(percent * n / 100) + 1`` of each.
    """
    order = np.argsort(counts[_slots(hashes, len(counts).bit_length() - 1)], kind="stable")
    return hashes[order[:len(hashes) - -(-percent * len(hashes) // 100) + 1]]


class Bands:
    """Size classes of sets, and into how many parts each class cuts its sets.

    ``percent`` is the threshold. Sets of sizes a <= b that reach it differ in at
    most (100 - percent) / (100 + percent) * (a + b) shingles. Spare parts, three
    times as many as are expected to be empty in the smallest sets of a class, make
    it rare that only empty parts agree.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.starts = [1]
        self._cuts: dict[int, np.ndarray] = {}

    def of(self, size: int) -> int:
        while self.starts[-1] <= size:
            self.starts.append(max(self.starts[-1] + 1, int(self.starts[-1] * BAND_GROWTH)))
        return int(np.searchsorted(self.starts, size, "right")) - 1

    def parts(self, band: int) -> tuple[int, int]:
        """(parts, parts that can differ); no parts where only equal sets are linked."""
        largest = self.starts[band + 1] - 1
        differ = (100 - self.percent) * 2 * largest // (100 + self.percent)
        if not differ:
            return 0, 0
        smallest = self.starts[band] * self.percent / 100
        return differ + 4 + int(3 * differ * np.exp(-smallest / differ)), differ

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Keys of a set's parts, for each band a linked set of at least its size can have."""
        found = []
        sums = np.append(np.uint64(0), np.cumsum(mix(hashes)))
        for band in range(self.of(len(hashes)), self.of(len(hashes) * 100 // self.percent) + 1):
            count, differ = self.parts(band)
            if not count:
                continue
            if band not in self._cuts:
                step = (1 << 64) // count
                self._cuts[band] = np.arange(1, count, dtype=np.uint64) * np.uint64(step)
            cuts = np.concatenate([[0], np.searchsorted(hashes, self._cuts[band]), [len(hashes)]])
            names = np.arange(count, dtype=np.uint64) + np.uint64((band + 1) << 32)
            keys = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(names))
            filled = cuts[1:] > cuts[:-1]
            # Empty parts count only where all the parts that must agree could be empty.
            found.append(keys if count - filled.sum() >= count - differ else keys[filled])
        return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _profiles(size: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in slices(batch.column(1)):
                hashes, rows = shingle_sets(texts, size)
                sums = [np.append(np.uint64(0), np.cumsum(mix(hashes * np.uint64(factor)))) for factor in (1, 3)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], pa.array(np.diff(rows)), *(pa.array(signed(s[rows[1:]] - s[rows[:-1]])) for s in sums)],
                    ["doc_id", "n_shingles", "set_a", "set_b"])

    return profile


def _keys(size: int, percent: int, shared: Broadcast | None):
    """(key, n_shingles, doc_id) rows: linked texts have a key in common.

    Of the texts of one batch that share a key and a size, the lowest stands for
    all. The others get a key with it alone, so a key that very many copies share
    meets in few rows.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found, owners = [np.zeros(0, np.uint64)], [np.zeros((2, 0), np.int64)]
            for lo, _, texts in slices(batch.column(1)):
                hashes, rows = shingle_sets(texts, size)
                for at, (start, end) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
                    if end > start:
                        own = hashes[start:end]
                        found.append(rarest_shingles(own, shared.value, percent) if shared else bands.keys(own))
                        owners.append(np.repeat([[end - start], [ids[lo + at]]], len(found[-1]), axis=1))
            key, (count, owner) = np.concatenate(found), np.concatenate(owners, axis=1)
            order = np.lexsort((owner, count, key))
            key, count, owner = key[order], count[order], owner[order]
            first = np.append(True, (key[1:] != key[:-1]) | (count[1:] != count[:-1]))[:len(key)]
            low = owner[np.flatnonzero(first)][np.cumsum(first) - 1] if len(key) else owner
            again = np.unique(np.stack([low, owner, count])[:, ~first & (low != owner)], axis=1)
            spread = mix(again[0].astype(np.uint64) ^ mix(again[1].astype(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(np.concatenate([key[first], spread, spread]))),
                 pa.array(np.concatenate([count[first], again[2], again[2]])),
                 pa.array(np.concatenate([owner[first], again[0], again[1]]))], ["key", "n_shingles", "doc_id"])

    return keys


def _shared_keys(percent: int):
    """Edges between texts of one key whose sizes allow a link, from rows sorted by key and size.

    Sizes that follow each other closely enough form a run, which gets edges to its first text.
    """

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_count, last_hub = None, 0, None
        for batch in batches:
            key, count, ids = (batch.column(at).to_numpy() for at in range(3))
            if not len(key):
                continue
            before = np.append(last_count, count[:-1])
            first = np.append(key[0] != last_key, key[1:] != key[:-1]) | (100 * before < percent * count)
            hubs = np.append(last_hub if not first[0] else ids[0], ids)
            hub = hubs[np.maximum.accumulate(np.where(first, np.arange(1, len(key) + 1), 0))]
            last_key, last_count, last_hub = key[-1], count[-1], hub[-1]
            pairs = np.unique(np.stack([ids, hub])[:, ids != hub], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return edges


class SignatureTree:
    """Sets in similar order with, level by level, joined bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        sizes = np.array([len(s) for s in sets])
        bitmaps = np.zeros((len(sets), bits // 8), np.uint8)
        for row, hashes in enumerate(sets):
            places = np.unique(hashes & np.uint64(bits - 1)).astype(np.int64)
            np.bitwise_or.at(bitmaps[row], places >> 3, (1 << (places & 7)).astype(np.uint8))
        maps = bitmaps.view(np.uint64)
        # Shingles of one set that share a bit are not seen in a bitmap.
        hidden = sizes - np.bitwise_count(maps).sum(1, dtype=np.int64)
        self.levels = [(maps, sizes, sizes, hidden)]
        while len(self.levels[-1][1]) > 1:
            maps, low, high, hidden = self.levels[-1]
            starts = np.arange(0, len(low), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(maps, starts), np.minimum.reduceat(low, starts),
                                np.maximum.reduceat(high, starts), np.maximum.reduceat(hidden, starts)))

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``nodes``, child) of every child one level down."""
        child = nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)
        position, slot = np.nonzero(child < len(self.levels[level - 1][1]))
        return position, child[position, slot]


def _may_link(one: tuple, other: tuple, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether a set under node a can reach the threshold with one under node b."""
    (maps_a, low_a, high_a, hidden_a), (maps_b, low_b, high_b, hidden_b) = one, other
    fits = (100 * high_a[a] >= percent * low_b[b]) & (100 * high_b[b] >= percent * low_a[a])
    near = np.flatnonzero(fits)
    for at in range(0, len(near), 4096):
        part = near[at:at + 4096]
        x, y = a[part], b[part]
        common = np.bitwise_count(maps_a[x] & maps_b[y]).sum(1, dtype=np.int64) + np.minimum(hidden_a[x], hidden_b[y])
        most = np.minimum(common, np.minimum(high_a[x], high_b[y]))
        fits[part] = (100 + percent) * most >= percent * (low_a[x] + low_b[y])
    return fits


def candidate_pairs(left: SignatureTree, right: SignatureTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk two trees together; yields positions of sets that may be linked."""
    top_a, top_b = len(left.levels) - 1, len(right.levels) - 1
    waiting = [(top_a, top_b, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level_a, level_b, a, b = waiting.pop()
        fits = _may_link(left.levels[level_a], right.levels[level_b], a, b, percent)
        a, b = a[fits], b[fits]
        if not len(a):
            continue
        if level_a == level_b == 0:
            yield a, b
            continue
        if level_a >= level_b:
            position, a = left.children(level_a, a)
            b, level_a = b[position], level_a - 1
        else:
            position, b = right.children(level_b, b)
            a, level_b = a[position], level_b - 1
        waiting += [(level_a, level_b, a[at:at + 32_768], b[at:at + 32_768]) for at in range(0, len(a), 32_768)]


def _tile_links(percent: int):
    def similar(one: np.ndarray, other: np.ndarray) -> bool:
        both = np.concatenate([one, other])
        both.sort()
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= percent * (len(both) - common)

    def compare(table: pa.Table) -> pa.Table:
        first, second = table["tile_a"][0].as_py(), table["tile_b"][0].as_py()
        ids, tile = table["doc_id"].to_numpy(), table["tile"].to_numpy()
        sets = [np.frombuffer(data, np.uint64) for data in table["shingles"].to_pylist()]
        # Sets with the same lowest hashes are mostly alike: they share nodes and are compared first.
        order = sorted(range(len(ids)), key=lambda at: (sets[at][:2].tolist(), len(sets[at])))
        typical = int(np.median([len(s) for s in sets]))
        bits = min(max(1 << (8 * typical).bit_length(), 512), 1 << 16)
        members = [np.array([at for at in order if tile[at] == t], np.int64) for t in dict.fromkeys((first, second))]
        root = np.arange(len(ids))

        def find(at: int) -> int:
            while root[at] != at:
                root[at] = root[root[at]]
                at = root[at]
            return at

        def link(a: int, b: int) -> None:
            top_a, top_b = find(a), find(b)
            if top_a != top_b and similar(sets[a], sets[b]):
                low, high = sorted((top_a, top_b), key=lambda at: ids[at])
                root[high] = low

        for a, b in zip(order, order[1:]):
            link(a, b)
        if all(len(part) for part in members):
            trees = [SignatureTree([sets[at] for at in part], bits) for part in members]
            for a, b in candidate_pairs(trees[0], trees[-1], percent):
                a, b = members[0][a], members[-1][b]
                tops = np.array([find(at) for at in range(len(ids))])
                apart = (tops[a] != tops[b]) & ((a < b) | (first != second))
                for pair in zip(a[apart].tolist(), b[apart].tolist()):
                    link(*pair)
        tops = np.array([find(at) for at in range(len(ids))])
        moved = tops != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[tops[moved]]})

    return compare


def _sets(size: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in slices(batch.column("text")):
                hashes, rows = shingle_sets(texts, size)
                sets = [hashes[a:b].tobytes() for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())]
                names = ["doc_id", "block", "tile", "tiles"]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name)[lo:hi] for name in names), pa.array(sets, pa.binary())], [*names, "shingles"])

    return shingles


def link_shingles(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Set size and component of every document.

    ``size`` is the number of words of a shingle, ``percent`` the least Jaccard
    similarity of linked texts in per cent. Returns doc_id, n_shingles and
    component_id (the smallest doc_id reachable by links) for each row. Texts that
    are null or have no words have no shingles and no links. Rows that repeat a
    doc_id share one component. A null doc_id is never linked.
    """
    shared_folder(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = texts.mapInArrow(_profiles(size), "doc_id long, n_shingles long, set_a long, set_b long").checkpoint()
    known = profiles.where("doc_id is not null and n_shingles > 0")
    firsts = known.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first"))
    copies = known.join(firsts, ["set_a", "set_b", "n_shingles"]).select("doc_id", "first").checkpoint()

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Parts of few shingles often agree by chance or through a common passage.
    long_parts = 100 + percent >= 2 * (100 - percent) * PART_SHINGLES
    counts = None
    if not long_parts:
        bits = counter_bits(known.agg(F.sum("n_shingles")).first()[0] or 0)
        counts = documents.sparkSession.sparkContext.broadcast(shingle_counts(texts, size, bits))
    keys = texts.where("doc_id is not null").mapInArrow(_keys(size, percent, counts), "key long, n_shingles long, doc_id long")
    sharing = (keys.repartition(parts, "key").sortWithinPartitions("key", "n_shingles", "doc_id")
               .mapInArrow(_shared_keys(percent), "a long, b long"))
    blocks = connected_components(sharing).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))
    distinct = blocks.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    crowded = distinct.groupBy("block").count().where("count > 1").select("block")
    chosen = with_tiles(distinct.join(crowded, "block", "left_semi"), "block", "doc_id", TILE_ROWS).checkpoint()

    held, _ = split_by_ids(texts.withColumnRenamed("doc_id", "id"), chosen.select(F.col("doc_id").alias("id")))
    sets = (held.join(chosen, held["id"] == chosen["doc_id"]).select("doc_id", "block", "tile", "tiles", "text")
            .mapInArrow(_sets(size), "doc_id long, block long, tile int, tiles int, shingles binary"))
    links = tile_pairs(sets).groupBy("block", "tile_a", "tile_b").applyInArrow(_tile_links(percent), "a long, b long")
    joined = connected_components(links.union(copies))
    return profiles.join(joined, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of the whole ``documents`` table at 3 words and 90 per cent."""
    return link_shingles(spark.read.parquet(f"{folder}/documents.parquet"), size=3, percent=90)


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with only the smallest doc_id of each group of near copies.

    Different texts that share a doc_id are separate documents; of rows that repeat
    both, one stays. Rows without a doc_id all stay.
    """
    doc_id = F.col("doc_id").cast("long")
    unique = documents.where(doc_id.isNotNull()).groupBy("doc_id").count().where("count > 1").isEmpty()
    own = doc_id if unique else F.when(doc_id.isNotNull(), F.xxhash64(doc_id, F.coalesce("text", F.lit(""))))
    rows = documents.select(F.struct("*").alias("row"), own.alias("id"))
    groups = link_shingles(documents.select(own.alias("doc_id"), "text"), size, percent).select(
        F.col("doc_id").alias("id"), "component_id").checkpoint()
    if unique:
        extra = groups.where("component_id <> id").select("id")
    else:
        named = groups.distinct().join(rows.select("id", F.col("row.doc_id").cast("long").alias("doc_id")).distinct(), "id")
        first = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "id"))["id"].alias("first"))
        extra = named.join(first, "component_id").where("id <> first").select("id").checkpoint()
    held, others = split_by_ids(rows, extra)
    kept = held.join(extra, "id", "left_anti").select(rows.columns).union(others)
    if not unique:
        repeated = groups.where("id is not null").groupBy("id").count().where("count > 1")
        held, others = split_by_ids(kept, repeated)
        kept = (held.where("id is not null").dropDuplicates(["id"]).union(held.where("id is null")).union(others))
    return kept.select("row.*")
