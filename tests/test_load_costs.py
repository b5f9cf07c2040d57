"""Loads do their work once. All feeds are made up."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql.classic.dataframe import DataFrame

import feeds as fx
from test_splits import rows, warehouse_after
from tiffin.plans import model
from tiffin.plans.refresh import new_warehouse
from tiffin.sources.catalog import WarehouseTables
from tiffin.streaming.ingest import refresh_from_streams


def forbid(monkeypatch, name):
    def fail(*_, **__):
        raise AssertionError(f"called {name}")

    monkeypatch.setattr(DataFrame, name, fail)


def test_replaced_partitions_are_not_cached_and_emptied_ones_are_cleared(spark, tmp_path, monkeypatch):
    tables = WarehouseTables(spark, str(tmp_path / "warehouse"))
    tables.create_layers()
    forbid(monkeypatch, "persist")
    users = spark.createDataFrame([("u1", "Ann", "ann", 1, 0), ("u2", "Bob", "bob", 1, 1), ("u3", "Cy", "cy", 1, 2)],
                                  "user_id string, user_name string, user_login string, _batch bigint, _bucket int")
    tables.rewrite("dds.dm_users", users, [{"_bucket": 0}])
    tables.rewrite("dds.dm_users", users.where("user_id = 'u1'"), [{"_bucket": 0}, {"_bucket": 1}])
    assert sorted(r.user_id for r in tables.read("dds.dm_users").collect()) == ["u1", "u3"]


def test_orders_are_staged_into_an_empty_table_without_a_join(spark, monkeypatch):
    warehouse = new_warehouse(spark, "test")
    forbid(monkeypatch, "join")
    warehouse.load(fx.make_feeds(spark, order_docs=fx.GOLDEN_ORDERS), ())
    assert warehouse.tables.row_count("stg.ordersystem_orders") == 6


def test_texts_are_stored_without_a_dictionary(spark):
    warehouse = new_warehouse(spark, "test")
    warehouse.load(fx.make_feeds(spark, order_docs=fx.GOLDEN_ORDERS), ())
    for file in warehouse.tables.versions("stg.ordersystem_orders").inputFiles():
        group = pq.ParquetFile(file.removeprefix("file://")).metadata.row_group(0)
        kept = {group.column(i).path_in_schema for i in range(group.num_columns) if group.column(i).has_dictionary_page}
        assert "_restaurant_id" in kept and not kept & {"object_id", "object_value", "_digest"}


def test_streams_build_the_sales_once(spark, tmp_path, monkeypatch):
    feeds = fx.golden_feeds(spark)
    for name, df in feeds.items():
        df.coalesce(1).write.parquet(str(tmp_path / "feeds" / f"{name}.parquet"))
    built, build = [], model.dds_product_sales_with_month
    monkeypatch.setattr(model, "dds_product_sales_with_month", lambda *args: built.append(1) or build(*args))
    warehouse = new_warehouse(spark, "test")
    refresh_from_streams(warehouse, str(tmp_path / "feeds"), str(tmp_path / "checkpoints"))
    assert len(built) == 1
    full = warehouse_after(spark, feeds)
    assert rows(warehouse.settlement_report()) == rows(full.settlement_report())
    assert rows(warehouse.courier_ledger()) == rows(full.courier_ledger())
