"""Orders sent under two ids and restaurant versions of one time. All feeds are made up."""

from __future__ import annotations

import datetime as dt
import json

import feeds as fx
from test_splits import rows, table, warehouse_after
from tiffin.plans.pipeline import FullLoad


def sent_as(object_id: str, document: tuple) -> tuple:
    return (object_id, *document[1:])


# o1 comes again under another id, moved to the next month and larger.
TWICE = [fx.order("o1", "r1", "u1", "2023-12-30 10:00:00", "CLOSED", [("p1", 100, 1)], "2023-12-30 11:00:00"),
         fx.order("o2", "r1", "u1", "2023-12-30 12:00:00", "CLOSED", [("p1", 100, 2)], "2023-12-30 13:00:00"),
         sent_as("copy-of-o1", fx.order("o1", "r1", "u1", "2024-01-02 10:00:00", "CLOSED", [("p1", 100, 5)], "2024-01-02 11:00:00"))]
PAID = [fx.bonus_event(1, "o1", "2023-12-30 10:00:00", [("p1", 0, 0)]), fx.bonus_event(2, "o2", "2023-12-30 12:00:00", [("p1", 0, 0)])]


def test_an_order_is_paid_once(spark):
    feeds = fx.golden_feeds(spark, order_docs=TWICE, bonus_outbox=PAID)
    report = FullLoad(feeds).settlement.collect()
    assert sorted((r.settlement_date.isoformat(), r.orders_count, int(r.orders_total_sum)) for r in report) == [
        ("2023-12-30", 1, 200), ("2024-01-02", 1, 500)]
    cut = dt.datetime(2024, 1, 1)
    split = warehouse_after(spark, feeds.before(cut), feeds.from_cut(cut))
    assert rows(split.settlement_report()) == rows(FullLoad(feeds).settlement)
    assert [r[0] for r in table(split, "dds.dm_orders")] == ["o1", "o2"]


def test_versions_of_one_time_keep_all_products(spark):
    one = fx.restaurant("r1", "Alpha", [("p1", 100), ("p2", 5)], "2023-11-01 00:00:00")
    other = fx.restaurant("r1", "Omega", [("p1", 300), ("p3", 7)], "2023-11-01 00:00:00")
    got = {r.product_id: int(r.product_price) for r in FullLoad(fx.golden_feeds(spark, restaurant_docs=[one, other])).products.collect()}
    greater = max((one, other), key=lambda doc: doc[1].encode())
    price = {item["_id"]: item["price"] for item in json.loads(greater[1])["menu"]}["p1"]
    assert got == {"p1": price, "p2": 5, "p3": 7}
