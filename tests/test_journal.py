"""The sales journal corrects itself, whatever order versions arrive in. All documents are made up."""

from __future__ import annotations

import json

import pytest

import feeds as fx
from test_splits import rows
from tiffin.schemas import RAW_FEEDS
from tiffin.streaming.journal import SalesJournal


def version(update: str, status: str, cost, restaurant: str = "r1", note: str = "", order: str = "o1") -> tuple:
    document = {"_id": order, "restaurant": {"id": restaurant}, "date": "2024-01-01 10:00:00", "final_status": status,
                "cost": cost, "note": note}
    return ("sent as", json.dumps(document), fx.ts(f"2024-01-01 {update}"))


OPEN, CLOSED, RESENT = version("10:00:00", "OPEN", 5), version("11:00:00", "CLOSED", "5.50"), version("11:30:00", "CLOSED", 5.5)
MOVED, GONE = version("12:00:00.25", "CLOSED", 7, "r2"), version("13:00:00", "CANCELLED", 7, "r2")
LESSER, GREATER = version("09:00:00", "CLOSED", 1, note="a", order="o2"), version("09:00:00", "OPEN", 1, note="b", order="o2")
UNUSABLE = [("x", "{broken", fx.ts("2024-01-01 09:00:00")), ("x", "{}", fx.ts("2024-01-01 09:00:00")), (None, None, None)]


@pytest.mark.parametrize("batches", [
    [[OPEN, CLOSED, RESENT, MOVED, GONE, GREATER, LESSER, *UNUSABLE]],
    [[GONE, GREATER], [CLOSED, *UNUSABLE], [MOVED, OPEN, LESSER], [GONE, RESENT, CLOSED]],
    [[LESSER, RESENT], [GREATER, GONE], [CLOSED], [MOVED], [OPEN]],
])
def test_any_order_of_arrival_gives_one_journal(spark, tmp_path, batches):
    for batch in batches:
        spark.createDataFrame(batch, RAW_FEEDS["order_docs"]).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "feeds" / "order_docs.parquet"))
        # Each run starts anew from the stored progress, as after a stop.
        journal = SalesJournal(spark, str(tmp_path / "journal"))
        journal.run(str(tmp_path / "feeds"))
    got = [(key, f"{posted_at:%H:%M}", entry, restaurant, str(day), str(amount))
           for key, posted_at, entry, restaurant, day, amount in rows(journal.read())]
    assert got == [("o1", "11:00", "sale", "r1", "2024-01-01", "5.50"), ("o1", "12:00", "reversal", "r1", "2024-01-01", "-5.50"),
                   ("o1", "12:00", "sale", "r2", "2024-01-01", "7.00"), ("o1", "13:00", "reversal", "r2", "2024-01-01", "-7.00")]


def test_a_repeated_batch_posts_nothing(spark, tmp_path):
    journal = SalesJournal(spark, str(tmp_path))
    posting = spark.createDataFrame([("o1", "2024-01-01 11:00:00.000000", "sale", 1, True, "r1", None, "5.50")], journal.log.schema)
    assert journal.log.append("0", posting) and not journal.log.append("0", posting)
    assert journal.read().count() == 1
