"""Edge cases of the model, each a small change to the golden case."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

import feeds as fx
from tiffin.functions.money import courier_order_pay
from tiffin.plans.pipeline import FullLoad
from tiffin.plans.warehouse import Warehouse


def replace_order(oid: str, **changes):
    base = {o[0]: o for o in fx.GOLDEN_ORDERS}
    rows = [r for r in fx.GOLDEN_ORDERS if r[0] != oid]
    kwargs = dict(oid=oid, rid="r1", uid="u1", date="2024-01-01 10:00:00", status="CLOSED",
                  items=[("p1", 100, 1)], update="2024-01-01 11:00:00")
    kwargs.update(changes)
    assert oid in base
    return rows + [fx.order(**kwargs)]


def test_other_status_sharing_a_closed_second_enters_orders(spark):
    orders = replace_order("o5", rid="r1", uid="u1", date="2024-01-01 09:00:00", status="CANCELLED")
    load = FullLoad(fx.golden_feeds(spark, order_docs=orders))
    keys = {r[0] for r in load.orders.select("order_key").collect()}
    assert "o5" in keys
    assert load.settlement.count() == 3


def test_tiers_with_decimal_rates(spark):
    df = spark.createDataFrame([(D("4.5"), D("3000")), (D("4.9"), D("3000")), (D("3.99"), D("3000"))],
                               "rate decimal(3,2), total decimal(20,2)")
    pays = [r[0] for r in df.select(courier_order_pay(F.col("rate"), F.col("total")).cast("decimal(15,2)"))
            .collect()]
    assert pays == [D("240.00"), D("300.00"), D("150.00")]


def test_repeated_product_lines_multiply(spark):
    orders = replace_order("o2", rid="r1", uid="u2", date="2023-12-31 11:00:00",
                           items=[("p2", 250, 5), ("p2", 250, 5)], update="2023-12-31 12:00:00")
    events = [e for e in fx.GOLDEN_EVENTS if e[0] != 2] + [
        fx.bonus_event(2, "o2", "2023-12-31 11:00:00", [("p2", 50, 60), ("p2", 50, 60)])]
    load = FullLoad(fx.golden_feeds(spark, order_docs=orders, bonus_outbox=events))
    assert load.fact.where(F.col("order_key") == "o2").count() == 4


def test_orders_in_the_same_second_share_one_timestamp(spark):
    orders = replace_order("o2", rid="r1", uid="u2", date="2023-12-31 10:00:00", items=[("p2", 250, 10)],
                           update="2023-12-31 12:00:00")
    load = FullLoad(fx.golden_feeds(spark, order_docs=orders))
    assert load.timestamps.where(F.col("ts") == dt.datetime(2023, 12, 31, 10)).count() == 1
    assert load.orders.count() == 5


def test_restaurant_resent_later_gives_new_product_versions(spark):
    rests = fx.GOLDEN_RESTAURANTS + [fx.restaurant("r1", "Alpha", [("p1", 100), ("p2", 250)],
                                                   "2023-12-01 00:00:00")]
    load = FullLoad(fx.golden_feeds(spark, restaurant_docs=rests))
    versions = load.products.where(F.col("product_id") == "p1").orderBy("active_from").collect()
    assert [v["active_to"] for v in versions] == [dt.datetime(2023, 12, 1), dt.datetime(2099, 12, 31)]
    assert load.settlement.agg(F.sum("orders_total_sum")).first()[0] == D("6950.00")


def test_numeric_text_prices_and_quantities(spark):
    orders = replace_order("o6", rid="r1", uid="u2", date="2024-01-01 11:00:00", items=[("p1", "60.5", "2")],
                           update="2024-01-01 12:00:00")
    events = fx.GOLDEN_EVENTS + [fx.bonus_event(6, "o6", "2024-01-01 11:00:00", [("p1", 0, 1)])]
    load = FullLoad(fx.golden_feeds(spark, order_docs=orders, bonus_outbox=events))
    row = load.fact.where(F.col("order_key") == "o6").first()
    assert (row["count"], row["price"], row["total_sum"]) == (2, D("60.50"), D("121.00"))


def test_malformed_documents_are_set_aside(spark):
    # A truncated document, made up for the test.
    broken = ("o9", '{"_id": "o9", "restaurant": {"id"', fx.ts("2024-01-02 00:00:00"))
    load = FullLoad(fx.golden_feeds(spark, order_docs=fx.GOLDEN_ORDERS + [broken]))
    assert load.staged_orders.where(F.col("object_id") == "o9").count() == 0
    reasons = {(r[0], r[1]) for r in load.quarantine().select("load", "reason").collect()}
    assert ("stage_order_docs", "malformed_json") in reasons
    assert load.settlement.count() == 3


def test_undelivered_rows_are_staged_but_not_modelled(spark):
    rows = fx.GOLDEN_DELIVERIES + [fx.delivery("d7", "o5", "c2", "2024-01-01 10:00:00", 5, 0,
                                               "2024-01-02 00:00:00", delivered=None)]
    load = FullLoad(fx.golden_feeds(spark, delivery_feed=rows))
    assert load.staged_deliveries.where(F.col("delivery_id") == "d7").count() == 1
    assert load.deliveries.where(F.col("delivery_id") == "d7").count() == 0


def test_cancelling_later_removes_the_month_and_replay_changes_nothing(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tiffin-edge-"), buckets=4)
    warehouse.load(fx.golden_feeds(spark))
    cancelled = fx.order("o4", "r2", "u2", "2024-01-01 09:00:00", "CANCELLED", [("p3", 1000, 1)],
                         "2024-01-05 00:00:00")
    second = fx.make_feeds(spark, order_docs=[cancelled])
    warehouse.load(second)
    months = {r[0] for r in warehouse.settlement_report().select(F.date_format("settlement_date", "yyyy-MM"))
              .collect()}
    assert months == {"2023-12"}
    ledger_months = {(r[0], r[1]) for r in warehouse.courier_ledger().select("settlement_year", "settlement_month")
                     .collect()}
    assert ledger_months == {(2023, 12)}
    before = sorted(tuple(r) for r in warehouse.settlement_report().collect())
    warehouse.load(second)
    assert sorted(tuple(r) for r in warehouse.settlement_report().collect()) == before
