"""Near-duplicate embeddings by cosine, compared in 8-bit tiles.

Vectors of one label are compared in tiles. Each unit vector is stored as 8-bit
whole numbers times a scale, with the exact length of what rounding lost. The
tile product of the whole numbers then gives every cosine within a proven
bound. Pairs above the threshold by more than the bound are links, pairs below
it by more are not, and only the few between are computed in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.components import connected_components
from tiffin.llm.tiles import linked_sets, tile_pairs, with_tiles
from tiffin.session import shared_folder

THRESHOLD = 0.93
TILE_ROWS = 4096
EXACT_PAIRS = 50_000
# Products of 8-bit numbers add up exactly in single precision over this many components.
EXACT_WIDTH = 1024


class Quantised:
    """Unit vectors, their 8-bit form and the length of each rounding error."""

    def __init__(self, vectors: np.ndarray):
        peak = np.abs(vectors).max(1, keepdims=True)
        vectors = vectors / peak  # keeps very large and very small vectors in range
        self.units = vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))
        self.scale = np.abs(self.units).max(1) / 127
        self.codes = np.rint(self.units / self.scale[:, None]).astype(np.int8)
        lost = self.units - self.codes * self.scale[:, None]
        self.error = np.sqrt((lost * lost).sum(1)) + 1e-9


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All dot products of 8-bit rows, exact."""
    total = np.zeros((len(left), len(right)))
    for at in range(0, left.shape[1], EXACT_WIDTH):
        part = slice(at, at + EXACT_WIDTH)
        total += left[:, part].astype(np.float32) @ right[:, part].astype(np.float32).T
    return total


def link_matrix(left: Quantised, right: Quantised, threshold: float) -> np.ndarray:
    """Which pairs have a cosine of at least ``threshold``."""
    linked = np.zeros((len(left.units), len(right.units)), bool)
    for at in range(0, len(linked), 512):
        rows = slice(at, at + 512)
        near = _products(left.codes[rows], right.codes) * left.scale[rows, None] * right.scale
        # |x.y - x'.y'| <= |x'||y-y'| + |x-x'||y| with |y| = 1 and |x'| <= 1 + |x-x'|
        error = left.error[rows, None]
        bound = (1 + error) * right.error + error
        linked[rows] = near - bound >= threshold
        first, second = np.nonzero((near + bound >= threshold) & ~linked[rows])
        for start in range(0, len(first), EXACT_PAIRS):
            a, b = first[start:start + EXACT_PAIRS] + at, second[start:start + EXACT_PAIRS]
            cosine = np.einsum("ij,ij->i", left.units[a], right.units[b])
            linked[a, b] = cosine >= threshold
    return linked


TILE_RESULT = "vec_id bigint, links bigint, near bigint"


def _tile_links(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        ids, copies, tile = (table[name].to_numpy() for name in ("vec_id", "copies", "tile"))
        values = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
        vectors = values.reshape(len(ids), -1)
        same = table["tile_a"][0].as_py() == table["tile_b"][0].as_py()
        left = np.flatnonzero(tile == table["tile_a"][0].as_py())
        right = left if same else np.flatnonzero(tile == table["tile_b"][0].as_py())
        if not len(left) or not len(right):
            return pa.table({"vec_id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()),
                             "near": pa.array([], pa.int64())})
        first = Quantised(vectors[left])
        linked = link_matrix(first, first if same else Quantised(vectors[right]), threshold)
        links, near = np.zeros(len(ids), np.int64), ids.copy()
        if same:
            np.fill_diagonal(linked, False)
        links[left] = linked @ copies[right]
        if not same:
            links[right] = copies[left] @ linked
        rows, columns = linked_sets(linked, same)
        lowest = np.full(len(left), np.iinfo(np.int64).max)
        for places, sets in ((left, rows), (right, columns)):
            np.minimum.at(lowest, sets[sets >= 0], ids[places[sets >= 0]])
        for places, sets in ((left, rows), (right, columns)):
            near[places[sets >= 0]] = lowest[sets[sets >= 0]]
        some = links > 0
        return pa.table({"vec_id": ids[some], "links": links[some], "near": near[some]})

    return compare


def link_embeddings(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links between vectors of one label, and the components they form.

    ``vectors`` has ``vec_id``, ``embedding`` (array of float or double) and
    ``label``. Returns one row per vec_id: ``n_links`` (other vectors at or above
    the threshold), ``component_id`` (smallest vec_id reachable) and ``kept``.
    Rows that repeat an id count once; of different vectors under one id the
    smallest is used. A null label, and a vector that is null, empty, zero or
    holds null, NaN or infinity, links with nothing; so do vectors of different
    lengths. A null vec_id gives one row with no links and a null component.
    """
    shared_folder(vectors.sparkSession)
    single = vectors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select(
        "vec_id", F.when(F.col("vec_id").isNotNull(), F.col("v.label")).alias("label"), "v.embedding")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = single.where(F.col("label").isNotNull() & finite
                          & F.exists("embedding", lambda x: x != 0))
    # Equal vectors are compared once, with the number of their copies.
    copies = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    distinct = copies.select(F.struct("label", F.size("embedding").alias("size")).alias("class"),
                             F.col("first").alias("vec_id"), "copies", "embedding")
    tiles = tile_pairs(with_tiles(distinct, "class", "vec_id", TILE_ROWS))
    found = tiles.groupBy("class", "tile_a", "tile_b").applyInArrow(_tile_links(threshold), TILE_RESULT).checkpoint()
    links = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    by_first = (copies.join(links, "first", "left").join(parts, F.col("first") == F.col("node"), "left")
                .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "first").alias("component_id")))
    joined = single.join(by_first, ["label", "embedding"], "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id"),
                         (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components over the whole ``embeddings`` table."""
    return link_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
