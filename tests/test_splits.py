"""However rows are split into loads, and whichever process loads them, the
warehouse ends with the tables of one full load. All feeds are made up."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

import feeds as fx
from tiffin.plans.warehouse import Warehouse

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def warehouse_after(spark, *batches, buckets: int = 8) -> Warehouse:
    """A warehouse that loaded the batches one by one; it has more buckets than keys."""
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tiffin-split-"), buckets=buckets)
    for batch in batches:
        warehouse.load(batch)
    return warehouse


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def table(warehouse: Warehouse, name: str) -> list[tuple]:
    df = warehouse.tables.read(name)
    return rows(df.select(*[c for c in df.columns if not c.startswith("_")]))


LOAD_IN_NEW_PROCESS = """
import sys
sys.path[:0] = [{repo!r}, {tests!r}]
from pyspark.sql import SparkSession
import feeds as fx
from tiffin.plans.warehouse import Warehouse
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.sql.session.timeZone", "UTC").getOrCreate())
warehouse = Warehouse(spark, {root!r})
part = slice(*{part!r})
couriers = [(f"c{{i}}", f"name {{i}}", fx.ts(f"2024-01-{{i // 10 + 1:02d}} 00:00:00")) for i in range(60)][part]
warehouse.load(fx.make_feeds(spark, courier_feed=couriers), ("dds_couriers",))
print("RESULT", warehouse.tables.row_count("stg.api_couriers"), warehouse.tables.row_count("dds.dm_couriers"),
      warehouse.cursor("stg", "stage_couriers")["last_loaded_ts"], warehouse.buckets)
"""


def test_a_second_process_finds_every_row_and_cursor(tmp_path):
    def load(part):
        code = LOAD_IN_NEW_PROCESS.format(repo=REPO, tests=os.path.join(REPO, "tests"), root=str(tmp_path / "w"), part=part)
        out = subprocess.run([sys.executable, "-c", code], check=True, capture_output=True, text=True, cwd=tmp_path)
        return out.stdout.split("RESULT ")[1].strip()

    assert load((0, 40)) == "40 40 2024-01-04 00:00:00.000000 16"
    assert load((35, 60)) == "60 60 2024-01-06 00:00:00.000000 16"


def test_another_bucket_count_is_refused(spark):
    warehouse = warehouse_after(spark, buckets=4)
    root = warehouse.tables.root
    assert Warehouse(spark, root).buckets == 4
    with pytest.raises(ValueError, match="4 buckets"):
        Warehouse(spark, root, buckets=5)


def test_first_run_reads_rows_of_any_age(spark, tmp_path):
    old = fx.order("o1", "r1", "u1", "2021-03-04 10:00:00", "CLOSED", [("p1", 100, 2)], "2021-03-04 11:00:00")
    events = [fx.bonus_event(-5, "o1", "2021-03-04 10:00:00", [("p1", 20, 9)])]
    feeds = fx.golden_feeds(spark, order_docs=[old], bonus_outbox=events)
    for name, df in vars(feeds).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    warehouse = warehouse_after(spark)
    warehouse.scheduled_run(str(tmp_path))
    assert [r.settlement_date for r in warehouse.settlement_report().collect()] == [dt.date(2021, 3, 4)]


def test_documents_of_one_restaurant_pay_once(spark):
    menu = [("p1", 100), ("p2", 250)]
    twin = fx.restaurant("r1", "Alpha again", menu, "2023-11-02 00:00:00")
    docs = [*fx.GOLDEN_RESTAURANTS, ("another document", *twin[1:])]
    full = warehouse_after(spark, fx.golden_feeds(spark, restaurant_docs=docs))
    report = full.settlement_report().where("restaurant_id = 'r1'").collect()
    assert [(r.restaurant_name, float(r.orders_total_sum), r.orders_count) for r in report] == [("Alpha again", 2950.0, 2)]


def test_older_restaurant_version_arriving_late_brings_its_products(spark):
    late = fx.restaurant("r1", "Alpha", [("p1", 90), ("p9", 70)], "2023-10-01 00:00:00")
    orders = [*fx.GOLDEN_ORDERS, fx.order("o9", "r1", "u1", "2023-12-31 15:00:00", "CLOSED", [("p9", 70, 1)], "2023-12-31 16:00:00")]
    events = [*fx.GOLDEN_EVENTS, fx.bonus_event(9, "o9", "2023-12-31 15:00:00", [("p9", 1, 1)])]
    full = warehouse_after(spark, fx.golden_feeds(spark, order_docs=orders, bonus_outbox=events,
                                                  restaurant_docs=[*fx.GOLDEN_RESTAURANTS, late]))
    split = warehouse_after(spark, fx.golden_feeds(spark, order_docs=orders, bonus_outbox=events),
                            fx.make_feeds(spark, restaurant_docs=[late]))
    assert rows(split.settlement_report()) == rows(full.settlement_report())
    assert table(split, "dds.dm_products") == table(full, "dds.dm_products")


def test_renamed_to_null_courier_and_moved_delivery_leave(spark):
    couriers = [("c1", None, fx.ts("2024-01-05 00:00:00"))]
    moved = [fx.delivery("d6", "o5", "c2", "2024-01-01 10:00:00", 5, 50, "2024-01-05 00:00:00")]
    full = warehouse_after(spark, fx.golden_feeds(spark, courier_feed=fx.GOLDEN_COURIERS + couriers,
                                                  delivery_feed=fx.GOLDEN_DELIVERIES + moved))
    split = warehouse_after(spark, fx.golden_feeds(spark), fx.make_feeds(spark, courier_feed=couriers, delivery_feed=moved))
    for name in ("dds.dm_couriers", "dds.dm_deliveries", "cdm.dm_courier_ledger"):
        assert table(split, name) == table(full, name), name
    assert [r[0] for r in table(split, "dds.dm_couriers")] == ["c2"]


def test_later_row_of_a_user_map_wins_and_a_resent_one_changes_nothing(spark):
    first, second = ([(1, name)] for name in ("zz", "aa"))
    warehouse = warehouse_after(spark, *[fx.make_feeds(spark, bonus_users=part) for part in (first, second)])
    assert table(warehouse, "stg.bonussystem_users") == [(1, "aa")]
    stamp = warehouse.tables.read("stg.bonussystem_users").select("_batch").collect()
    warehouse.load(fx.make_feeds(spark, bonus_users=second))
    assert warehouse.tables.read("stg.bonussystem_users").select("_batch").collect() == stamp


def test_resent_orders_rebuild_no_month(spark):
    warehouse = warehouse_after(spark, fx.golden_feeds(spark))
    files = {r[0] for r in warehouse.tables.read("cdm.dm_settlement_report").select(F.input_file_name()).collect()}
    warehouse.load(fx.make_feeds(spark, order_docs=fx.GOLDEN_ORDERS, bonus_outbox=fx.GOLDEN_EVENTS))
    assert {r[0] for r in warehouse.tables.read("cdm.dm_settlement_report").select(F.input_file_name()).collect()} == files
