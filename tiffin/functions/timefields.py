"""Parsing and formatting of zoneless times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The open end of a validity interval.
OPEN_END = dt.datetime(2099, 12, 31, 0, 0, 0)


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal built from text, so neither the Python
    process's nor the session's time zone can shift it. Other values (ids,
    text) pass through as plain literals."""
    if isinstance(value, dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return F.lit(value)


def open_end() -> Column:
    """The open end of a validity interval as a zoneless timestamp."""
    return ntz_literal(OPEN_END)


def parse_doc_time(text: Column) -> Column:
    """Document time text ``yyyy-MM-dd HH:mm:ss[.fraction]`` as a zoneless
    timestamp with the fraction dropped; NULL when it does not parse or goes on
    with anything else."""
    return F.when(text.rlike(r"^.{19}(\.[0-9]+)?$"), F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def month_key(ts: Column) -> Column:
    """The ``yyyy-MM`` month of a timestamp or date, used as a partition value."""
    return F.date_format(ts, "yyyy-MM")


def micros_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` text."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def seconds_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` on the zoneless clock (no
    session time zone, so no daylight-saving jumps)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end`` as a double (seconds / 60)."""
    return (micros_between(start, end) / F.lit(1_000_000.0)) / F.lit(60.0)

