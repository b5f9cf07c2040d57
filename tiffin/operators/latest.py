"""Keep the latest row per key: the reduction behind every upsert.

``latest_by_key`` is an ordinary grouped ``max`` over a struct whose leading
fields are the ordering columns, so Spark aggregates partially on the map side
before the shuffle and each key's winner is chosen without sorting whole
groups. Merging a batch into a table with the same reduction gives the same
result as loading everything at once, in any split, and a replayed batch
changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` then ``carry``.

    Columns compare in the listed order; NULL sorts lowest and strings compare
    in byte order, so ties fall to the greater value of the next column.
    """
    keys = list(keys)
    order = list(order)
    if carry is None:
        carry = [c for c in df.columns if c not in keys and c not in order]
    fields = order + [c for c in carry if c not in order]
    winner = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_winner"))
    return winner.select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in fields])

