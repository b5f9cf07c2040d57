"""Incremental read shapes: keyset batches, time-cursor batches, API pages and
look-back windows.

These are the ways each source hands rows to a load: by id after a saved id,
by change time after a saved time, in fixed-size pages sorted by key, or for a
trailing window of days. Filters are plain column predicates, so Parquet and
JDBC sources receive them as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.timefields import ntz_literal
from tiffin.operators.ordering import global_positions

ID_CURSOR_START = -1
TIME_CURSOR_START = dt.datetime(2022, 1, 1, 0, 0, 0)
API_PAGE_SIZE = 50
LOOK_BACK_DAYS = 7


def keyset_batch(df: DataFrame, threshold: int = ID_CURSOR_START, limit: int | None = None,
                 id_col: str = "id") -> DataFrame:
    """Rows with ``id > threshold``; with a limit, the ``limit`` smallest ids.

    Selection is by id only, so late rows (old times, new ids) are included.
    """
    batch = df.where(F.col(id_col) > ntz_literal(threshold))
    if limit is None:
        return batch
    # The cap is the feature here: a bounded batch, taken as a top-k by id.
    return batch.orderBy(id_col).limit(limit)


def time_cursor_batch(df: DataFrame, threshold: dt.datetime = TIME_CURSOR_START, cap: int | None = None,
                      ts_col: str = "update_ts") -> DataFrame:
    """Distinct rows changed after ``threshold``, oldest first.

    With a cap, the first ``cap`` rows by time are taken plus every further
    row with the same time as the last one taken, so rows that share a time
    are never split across batches (a split would lose or repeat them when
    the next batch starts after that time).
    """
    candidates = df.where(F.col(ts_col) > ntz_literal(threshold)).distinct()
    if cap is None:
        return candidates
    # The time of the last row a plain cap would take: a distributed top-k
    # over the candidates, of which only that one value reaches the driver.
    last = candidates.select(ts_col).orderBy(ts_col).limit(cap).agg(F.max(ts_col)).first()[0]
    if last is None:
        return candidates.limit(0)
    return candidates.where(F.col(ts_col) <= ntz_literal(last))


def api_pages(served: DataFrame, key: str, page_size: int = API_PAGE_SIZE) -> DataFrame:
    """Number the served list the way a paged API returns it: sorted by
    ``key`` in byte order, page ``p`` holding positions ``p*size`` to
    ``p*size + size - 1``. Reading until an empty page returns every row once."""
    positioned = global_positions(served, [key], name="_pos")
    return positioned.withColumn("page_no", F.floor((F.col("_pos") - 1) / F.lit(page_size)).cast("int")).drop("_pos")


def look_back_window(df: DataFrame, as_of: dt.datetime, ts_col: str, days: int = LOOK_BACK_DAYS) -> DataFrame:
    """Rows with ``as_of - days <= ts < as_of``; the bounds are fixed once per run."""
    start = as_of - dt.timedelta(days=days)
    return df.where((F.col(ts_col) >= ntz_literal(start)) & (F.col(ts_col) < ntz_literal(as_of)))
