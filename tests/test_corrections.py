"""The append-only log of delivery pulls, and stays in order statuses. All rows are made up."""

from __future__ import annotations

import json
from pathlib import Path

import feeds as fx
from test_splits import rows
from tiffin.plans import corrections
from tiffin.schemas import RAW_FEEDS

PULLS = [
    fx.delivery("d1", "o1", "c1", "2024-01-01 09:00:00", 3, 10, "2024-01-02 00:00:00", delivered=None),
    fx.delivery("d1", "o1", "c1", "2024-01-01 09:00:00", 5, 10, "2024-01-20 00:00:00"),
    fx.delivery("d1", "o1", "c1", "2024-01-01 09:00:00", 5, 10, "2024-01-20 00:00:00"),
    fx.delivery("d1", "o1", "c1", "2024-01-01 09:00:00", 3, 10, "2024-02-03 00:00:00"),
    fx.delivery("d2", "o2", "c1", "2024-01-01 10:00:00", 4, 0, "2024-02-03 00:00:00"),
]


def test_log_keeps_its_files_and_takes_a_batch_once(spark, tmp_path):
    log = corrections.delivery_log(spark, str(tmp_path / "log"))
    feed = spark.createDataFrame(PULLS, RAW_FEEDS["delivery_feed"])
    files = lambda: {p.name: p.read_bytes() for p in Path(tmp_path / "log").rglob("batch=*/*.parquet")}
    assert log.append("january", feed.where("fetched_at < '2024-02-01'"))
    before = files()
    assert log.append("february", feed.where("fetched_at >= '2024-02-01'"))
    assert not log.append("february", feed)
    assert before.items() <= files().items() and log.read().count() == len(PULLS)
    got = rows(corrections.delivery_corrections(log.read()))
    assert got == rows(corrections.delivery_corrections(feed))
    assert [(r[0], str(r[1])[:10], *r[2:3], *r[4:]) for r in got] == [
        ("d1", "2024-01-20", "delivery_ts", None, "2024-01-01 09:30:00.000000"), ("d1", "2024-01-20", "rate", "3", "5"),
        ("d1", "2024-02-03", "rate", "5", "3")]
