"""The API's history is read page by page and resumes after a failed request. All deliveries are made up."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from tiffin.plans import staging
from tiffin.sources.delivery_api import DeliveryBackfill

FIRST = dt.datetime(2024, 1, 1)
# A window of several pages, one that is exactly full, an empty one, and times on the edges.
TIMES = [FIRST + dt.timedelta(hours=i) for i in range(7)] + [FIRST + dt.timedelta(days=7, hours=i) for i in range(3)] + [
    FIRST + dt.timedelta(days=21), FIRST + dt.timedelta(days=28, microseconds=-1)]
DELIVERIES = [dict(delivery_id=f"d{(i * 7) % 12:02}", order_id=f"o{i}", order_ts=time, courier_id="c1", address="made up",
                   delivery_ts=None, rate=5, sum=100, tip_sum=i) for i, time in enumerate(TIMES)]


def api(log: Path, fails_from: dt.datetime | None = None, deliveries=DELIVERIES):
    def request(start, end, offset):
        if fails_from and end > fails_from:
            raise ConnectionError("made-up failure")
        with open(log, "a") as out:
            out.write(f"{start:%m-%d} {offset}\n")
        found = [d for d in deliveries if start <= d["order_ts"] < end]
        return sorted(found, key=lambda d: d["delivery_id"])[offset:offset + 3]
    return request


def test_failed_request_stops_and_next_run_resumes(spark, tmp_path):
    path, log = str(tmp_path / "pages"), tmp_path / "requests"
    with pytest.raises(Exception, match="made-up failure"):
        DeliveryBackfill(spark, path, api(log, FIRST + dt.timedelta(days=14)), windows_at_once=2).run(FIRST, TIMES[-1])
    backfill = DeliveryBackfill(spark, path, api(log), windows_at_once=2)
    backfill.run(FIRST, TIMES[-1])
    before = log.read_text()
    backfill.run(FIRST, TIMES[-1])
    assert log.read_text() == before
    assert sorted(before.split("\n")[:-1]) == ["01-01 0", "01-01 3", "01-01 6", "01-01 7", "01-08 0", "01-08 3", "01-15 0",
                                                "01-22 0", "01-22 2"]
    assert [(f"{r[0]:%m-%d}", r[1], r[2]) for r in sorted(backfill.pages().collect())] == [
        ("01-01", 0, 3), ("01-01", 1, 3), ("01-01", 2, 1), ("01-08", 0, 3), ("01-22", 0, 2)]
    expected = sorted(tuple(d[name] for name in staging.DELIVERY_COLUMNS) for d in DELIVERIES)
    assert sorted(map(tuple, staging.stage_deliveries(backfill.deliveries()).collect())) == expected
    assert backfill.deliveries().count() == len(DELIVERIES)
