"""Builders for small, hand-written feeds used by the tests.

All names, ids, prices and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from tiffin.schemas import RAW_FEEDS
from tiffin.sources.feeds import Feeds


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def restaurant(rid: str, name, menu: list[tuple], update: str) -> tuple:
    doc = {"_id": rid, "name": name, "update_ts": update,
           "menu": [{"_id": p, "name": f"dish {p}", "price": price, "category": "main"} for p, price in menu]}
    return (rid, json.dumps(doc, ensure_ascii=False), ts(update))


def user(uid: str, name: str, login: str, update: str) -> tuple:
    doc = {"_id": uid, "name": name, "login": login, "update_ts": update}
    return (uid, json.dumps(doc, ensure_ascii=False), ts(update))


def order(oid: str, rid: str, uid: str, date: str, status: str, items: list[tuple], update: str) -> tuple:
    doc = {"_id": oid, "restaurant": {"id": rid}, "user": {"id": uid}, "date": date, "final_status": status,
           "order_items": [{"id": p, "name": f"dish {p}", "price": price, "quantity": q} for p, price, q in items],
           "update_ts": update}
    return (oid, json.dumps(doc, ensure_ascii=False), ts(update))


def bonus_event(eid: int, oid: str, when: str, payments: list[tuple], user_id: int = 1) -> tuple:
    body = {"user_id": user_id, "order_id": oid, "order_date": when,
            "product_payments": [{"product_id": p, "bonus_payment": pay, "bonus_grant": grant}
                                 for p, pay, grant in payments]}
    return (eid, ts(when), "bonus_transaction", json.dumps(body))


def delivery(did: str, oid: str, courier: str, order_ts: str, rate: int, tip: int, fetched: str,
             delivered: str | None = "auto") -> tuple:
    start = ts(order_ts)
    done = start + dt.timedelta(minutes=30) if delivered == "auto" else (ts(delivered) if delivered else None)
    return (oid, start, did, courier, "made-up address", done, rate, 1000, tip, ts(fetched))


def make_feeds(spark: SparkSession, **rows) -> Feeds:
    frames = {name: spark.createDataFrame(rows.get(name, []), RAW_FEEDS[name]) for name in RAW_FEEDS}
    return Feeds(**frames)


# The golden case: two restaurants, two users, six orders, two couriers.
GOLDEN_RESTAURANTS = [
    restaurant("r1", "Alpha", [("p1", 100), ("p2", 250)], "2023-11-01 00:00:00"),
    restaurant("r2", "Beta", [("p3", 1000)], "2023-11-01 00:00:00"),
]
GOLDEN_USERS = [user("u1", "Ann", "ann", "2023-11-01 00:00:00"), user("u2", "Bob", "bob", "2023-11-01 00:00:00")]
GOLDEN_ORDERS = [
    order("o1", "r1", "u1", "2023-12-31 10:00:00", "CLOSED", [("p1", 100, 2), ("p2", 250, 1)], "2023-12-31 11:00:00"),
    order("o2", "r1", "u2", "2023-12-31 11:00:00", "CLOSED", [("p2", 250, 10)], "2023-12-31 12:00:00"),
    order("o3", "r2", "u1", "2023-12-31 12:00:00", "CLOSED", [("p3", 1000, 3)], "2023-12-31 13:00:00"),
    order("o4", "r2", "u2", "2024-01-01 09:00:00", "CLOSED", [("p3", 1000, 1)], "2024-01-01 10:00:00"),
    order("o5", "r1", "u1", "2024-01-01 10:00:00", "CANCELLED", [("p1", 100, 1)], "2024-01-01 11:00:00"),
    order("o6", "r1", "u2", "2024-01-01 11:00:00", "CLOSED", [("p1", 100, 1)], "2024-01-01 12:00:00"),
]
GOLDEN_EVENTS = [
    bonus_event(1, "o1", "2023-12-31 10:00:00", [("p1", 20, 9), ("p2", 0, 12.5)]),
    bonus_event(2, "o2", "2023-12-31 11:00:00", [("p2", 100, 120)]),
    bonus_event(3, "o3", "2023-12-31 12:00:00", [("p3", 50, 147.5)]),
    bonus_event(4, "o4", "2024-01-01 09:00:00", [("p3", 10.005, 0.004996)]),
]
GOLDEN_COURIERS = [("c1", "Carl", ts("2024-01-02 00:00:00")), ("c2", "Dora", ts("2024-01-02 00:00:00"))]
GOLDEN_DELIVERIES = [
    delivery("d1", "o1", "c1", "2023-12-31 10:00:00", 3, 10, "2024-01-02 00:00:00"),
    delivery("d2", "o2", "c1", "2023-12-31 11:00:00", 4, 0, "2024-01-02 00:00:00"),
    delivery("d3", "o3", "c1", "2023-12-31 12:00:00", 4, 101, "2024-01-02 00:00:00"),
    delivery("d4", "o4", "c1", "2024-01-01 09:00:00", 5, 33, "2024-01-02 00:00:00"),
    delivery("d6", "o6", "c2", "2024-01-01 11:00:00", 5, 50, "2024-01-02 00:00:00"),
]


def golden_feeds(spark: SparkSession, **overrides) -> Feeds:
    rows = dict(restaurant_docs=GOLDEN_RESTAURANTS, user_docs=GOLDEN_USERS, order_docs=GOLDEN_ORDERS,
                bonus_outbox=GOLDEN_EVENTS, courier_feed=GOLDEN_COURIERS, delivery_feed=GOLDEN_DELIVERIES)
    rows.update(overrides)
    return make_feeds(spark, **rows)
