"""Raw feeds as DataFrames, read with declared schemas.

A feed folder holds one Parquet dataset per feed, named after it
(``order_docs.parquet`` and so on). Any DataFrame with the same columns can
stand in for a feed, so a connector to a live system can replace the files.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.timefields import ntz_literal
from tiffin.schemas import ARRIVAL_COLUMN, RAW_FEEDS


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw feed with its declared schema (no inference)."""
    return spark.read.schema(RAW_FEEDS[name]).parquet(feed_path(folder, name))


@dataclass(frozen=True)
class Feeds:
    """The eight raw feeds. A feed left as None is absent from a batch."""

    bonus_ranks: DataFrame | None = None
    bonus_users: DataFrame | None = None
    bonus_outbox: DataFrame | None = None
    restaurant_docs: DataFrame | None = None
    user_docs: DataFrame | None = None
    order_docs: DataFrame | None = None
    courier_feed: DataFrame | None = None
    delivery_feed: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str, names=None) -> "Feeds":
        names = list(names or RAW_FEEDS)
        return cls(**{name: read_feed(spark, folder, name) for name in names})

    def items(self):
        for f in fields(self):
            df = getattr(self, f.name)
            if df is not None:
                yield f.name, df

    def before(self, cut) -> "Feeds":
        """Rows that arrived strictly before ``cut``."""
        return self._split(cut, before=True)

    def from_cut(self, cut) -> "Feeds":
        """Rows that arrived at or after ``cut``."""
        return self._split(cut, before=False)

    def between(self, start, end) -> "Feeds":
        """Rows that arrived in ``[start, end)``; ``start`` None means open."""
        out = {}
        for name, df in self.items():
            col = F.col(ARRIVAL_COLUMN[name])
            if name in ("bonus_ranks", "bonus_users"):
                # Reference tables carry no arrival time: all of it arrives first.
                out[name] = df if start is None else df.limit(0)
                continue
            cond = col < _as_literal(end)
            if start is not None:
                cond = cond & (col >= _as_literal(start))
            out[name] = df.where(cond)
        return replace(self, **out)

    def _split(self, cut, before: bool) -> "Feeds":
        return self.between(None, cut) if before else self.between(cut, _FAR_FUTURE)


_FAR_FUTURE = dt.datetime(9999, 12, 31, 23, 59, 59)


def _as_literal(value):
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return ntz_literal(value)
