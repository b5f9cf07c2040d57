"""Staging tables merged on read: loads append to the months they concern. All feeds are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

import feeds as fx
from test_splits import rows, table, warehouse_after
from tiffin.plans.warehouse import Warehouse, _digest

ORDERS = "stg.ordersystem_orders"


def files(df) -> set[str]:
    return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}


def test_a_batch_for_one_month_writes_and_reads_that_month(spark):
    warehouse = warehouse_after(spark, fx.golden_feeds(spark))
    tables = warehouse.tables
    before = {name: files(tables.versions(name)) for name in (ORDERS, "stg.bonussystem_events", "cdm.dm_settlement_report")}
    changed = fx.order("o4", "r2", "u2", "2024-01-01 09:00:00", "CANCELLED", [("p3", 1000, 1)], "2024-01-05 00:00:00")
    warehouse.load(fx.make_feeds(spark, order_docs=[changed]))
    added = files(tables.versions(ORDERS)) - before[ORDERS]
    assert before[ORDERS] < files(tables.versions(ORDERS)) and all("_month=2024-01" in name for name in added)
    assert files(tables.versions("stg.bonussystem_events")) == before["stg.bonussystem_events"]
    kept = {name for name in before["cdm.dm_settlement_report"] if "2023-12" in name}
    assert kept and kept <= files(tables.versions("cdm.dm_settlement_report"))
    read = tables.read(ORDERS, ["2024-01"])
    assert all("_month=2024-01" in name for name in read.inputFiles())
    assert {r.object_id for r in read.collect()} == {"o4", "o5", "o6"}


def test_orders_that_change_month_and_older_versions_end_as_in_one_load(spark):
    moved = fx.order("o1", "r1", "u1", "2024-01-03 10:00:00", "CLOSED", [("p1", 100, 2)], "2024-01-03 11:00:00")
    older = fx.order("o4", "r2", "u2", "2023-11-30 09:00:00", "CLOSED", [("p3", 1000, 7)], "2023-11-30 10:00:00")
    # Two texts of one time: the greater counts, whichever comes first.
    tie = [fx.order("o6", "r1", "u2", day, "CLOSED", [("p1", 100, 3)], "2024-01-01 12:00:00")
           for day in ("2023-12-30 11:00:00", "2024-02-01 11:00:00")]
    full = warehouse_after(spark, fx.golden_feeds(spark, order_docs=[*fx.GOLDEN_ORDERS, moved, older, *tie]))
    split = warehouse_after(spark, fx.golden_feeds(spark, order_docs=[*fx.GOLDEN_ORDERS, tie[1]]),
                            fx.make_feeds(spark, order_docs=[moved, older, tie[0]]))
    for name in (ORDERS, "dds.dm_orders", "dds.fct_product_sales", "cdm.dm_settlement_report", "cdm.dm_courier_ledger"):
        assert table(split, name) == table(full, name), name
    assert len(rows(split.tables.read(ORDERS))) == 6


def test_a_bonus_event_sent_again_with_its_first_content_counts(spark):
    first, second = (fx.bonus_event(1, "o1", "2023-12-31 10:00:00", [("p1", paid, 9)]) for paid in (20, 30))
    warehouse = warehouse_after(spark, *[fx.make_feeds(spark, bonus_outbox=[event]) for event in (first, second, first)])
    assert [r[3] for r in table(warehouse, "stg.bonussystem_events")] == [first[3]]


def test_only_months_with_a_key_sent_again_are_merged(spark):
    warehouse = warehouse_after(spark, fx.golden_feeds(spark))

    def merges(*months):
        return "Aggregate" in warehouse.tables.read(ORDERS, months or None)._jdf.queryExecution().optimizedPlan().toString()

    assert not merges()
    changed = fx.order("o4", "r2", "u2", "2024-01-01 09:00:00", "CANCELLED", [("p3", 1000, 1)], "2024-01-05 00:00:00")
    warehouse.load(fx.make_feeds(spark, order_docs=[changed]))
    assert merges("2024-01") and not merges("2023-12")
    assert len(rows(warehouse.tables.read(ORDERS))) == 6


def test_a_first_load_looks_up_no_earlier_orders(spark, monkeypatch):
    def fail(*_):
        raise AssertionError("joined all orders to find which of them are new")

    for name in ("_months_of", "_changed_delivery_orders"):
        monkeypatch.setattr(Warehouse, name, fail)
    warehouse = warehouse_after(spark, fx.golden_feeds(spark))
    assert rows(warehouse.settlement_report()) and rows(warehouse.courier_ledger())


def test_a_digest_tells_nulls_and_neighbouring_values_apart(spark):
    frame = spark.createDataFrame([("a", None), (None, "a"), ("", "a"), ("a", ""), ("1:a", ""), ("1", ":a")], "x string, y string")
    assert frame.select(_digest(frame.dtypes)).distinct().count() == 6
