"""The first rows of each group, however large the group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def first_rows(rows: DataFrame, group: str, order: list[Column], limit: int) -> DataFrame:
    """At most ``limit`` rows of each group in ``order``, with their ``rank`` from 1.

    The first rows of 64 parts of a group are found apart, so that one task
    never sorts a large group whole.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)).alias("part")
    best = rows.select("*", part)
    for keys in ([group, "part"], [group]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= limit)
    return best.drop("part")
