"""Comparing all rows of a group with each other in pieces of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_tiles(rows: DataFrame, group: str, key: str, tile_rows: int) -> DataFrame:
    """Rows with their ``tile`` and the number of ``tiles`` of their group.

    A group is cut into tiles of about ``tile_rows`` rows, however large it is.
    """
    counts = rows.groupBy(group).agg((F.floor(F.count("*") / tile_rows) + 1).cast("int").alias("tiles"))
    return rows.join(counts, group).withColumn("tile", F.pmod(F.xxhash64(key), F.col("tiles")).cast("int"))


def tile_pairs(placed: DataFrame) -> DataFrame:
    """Copy rows so that any two rows of a group meet in one (group, tile_a, tile_b).

    A row is sent to each pair of tiles that includes its own. Rows of one tile
    meet only where ``tile_a = tile_b``.
    """
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    return (placed.withColumn("other", other)
            .withColumn("tile_a", F.least("tile", "other")).withColumn("tile_b", F.greatest("tile", "other"))
            .drop("other", "tiles"))


def linked_sets(linked: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Component numbers of the rows and columns of a boolean link matrix, -1 without links.

    With ``same``, rows and columns are the same items.
    """
    rows = np.full(linked.shape[0], -1)
    columns = rows if same else np.full(linked.shape[1], -1)
    for start in np.flatnonzero(linked.any(1)):
        if rows[start] >= 0:
            continue
        rows[start] = start
        front = np.array([start])
        while len(front):
            found = np.flatnonzero(linked[front].any(0) & (columns < 0))
            columns[found] = start
            if same:
                front = found
            elif len(found):
                front = np.flatnonzero(linked[:, found].any(1) & (rows < 0))
                rows[front] = start
            else:
                break
    return rows, columns
