"""Scans over a global order without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` pulls every row into one
task. These operators range-partition by the ordering columns instead, work
inside each partition, and combine the partitions through a table that holds
one row per partition, so the work spreads over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.session import shared_folder

_PART = "_part"
_LOCAL = "_local"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def ranged(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by ``order``; tag each row with its partition
    and its 0-based place inside the partition. The result is checkpointed so
    that later uses see exactly the same split."""
    shared_folder(df.sparkSession)
    n = _partitions(df, partitions)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("bigint"), 33))
    )
    return tagged.checkpoint(eager=True)


def _partition_offsets(tagged: DataFrame) -> DataFrame:
    """Rows before each partition; one row per partition."""
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(_PART, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))


def global_positions(df: DataFrame, order: Sequence[str], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add a 1-based dense position in ``order`` (ties in arbitrary order)."""
    tagged = ranged(df, order, partitions)
    offsets = _partition_offsets(tagged)
    # One row per partition: a size known in advance, safe to broadcast.
    placed = tagged.join(F.broadcast(offsets), _PART)
    return placed.withColumn(name, F.col("_offset") + F.col(_LOCAL) + F.lit(1)).drop(_PART, _LOCAL, "_offset")


def prior_high_water(df: DataFrame, order_col: str, value_col: str, name: str = "high_water",
                     partitions: int | None = None) -> DataFrame:
    """Add the greatest ``value_col`` among rows whose ``order_col`` is strictly
    smaller (NULL when there is none). Rows that tie on ``order_col`` share
    their high-water mark."""
    per_key = df.groupBy(order_col).agg(F.max(value_col).alias("_key_max"))
    tagged = ranged(per_key, [order_col], partitions)
    inside = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, -1)
    with_inside = tagged.withColumn("_inside", F.max("_key_max").over(inside))
    part_max = tagged.groupBy(_PART).agg(F.max("_key_max").alias("_part_max"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    prefix = part_max.select(_PART, F.max("_part_max").over(before).alias("_before"))
    marks = (
        with_inside.join(F.broadcast(prefix), _PART)
        .select(order_col, F.greatest("_inside", "_before").alias(name))
    )
    return df.join(marks, order_col)
