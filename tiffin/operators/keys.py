"""Stable integer surrogate keys.

Ids follow a declared order on a first load and are never changed after:
later loads give new keys ids above every existing one. Positions come from
a range-partitioned scan, so no single task numbers all the rows; the only
value that reaches the driver is the current maximum id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.ordering import global_positions


def new_surrogate_keys(existing: DataFrame | None, rows: DataFrame, key: str, order: Sequence[str],
                       id_col: str) -> DataFrame:
    """Ids for the keys of ``rows`` that ``existing`` lacks, numbered after its maximum in ``order``."""
    order = list(order)
    candidates = rows.select(key, *[c for c in order if c != key])
    candidates = candidates.groupBy(key).agg(*[F.min(c).alias(c) for c in order if c != key])
    base = 0
    if existing is not None:
        last = existing.agg(F.max(id_col)).first()[0]
        if last is not None:
            base = last
            candidates = candidates.join(existing.select(key), key, "left_anti")
    numbered = global_positions(candidates, order, name="_pos")
    return numbered.select(key, (F.col("_pos") + F.lit(base)).cast("bigint").alias(id_col))


def assign_surrogate_keys(existing: DataFrame | None, rows: DataFrame, key: str, order: Sequence[str],
                          id_col: str) -> DataFrame:
    """The key map after adding the keys of ``rows``: ``existing`` rows
    unchanged, new keys numbered after the current maximum in ``order``."""
    new_map = new_surrogate_keys(existing, rows, key, order, id_col)
    return new_map if existing is None else existing.select(key, id_col).unionByName(new_map)


def duplicate_ids(key_map: DataFrame, id_col: str) -> DataFrame:
    """Ids held by more than one key (must be empty)."""
    return key_map.groupBy(id_col).agg(F.count(F.lit(1)).alias("keys")).where(F.col("keys") > 1)
