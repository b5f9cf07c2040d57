"""A second batch as large as the first costs no search for what to keep. All feeds are made up."""

from __future__ import annotations

import feeds as fx
from test_splits import table, warehouse_after
from tiffin.plans import warehouse as module
from tiffin.plans.warehouse import Warehouse


def test_a_large_second_batch_builds_all_deliveries_at_once(spark, monkeypatch):
    moved = fx.delivery("d1", "o5", "c2", "2024-01-01 10:00:00", 5, 50, "2024-01-05 00:00:00")
    unknown = fx.delivery("d7", "o2", "c9", "2023-12-31 11:00:00", 5, 50, "2024-01-05 00:00:00")
    couriers = [("c1", "Carla", fx.ts("2024-01-05 00:00:00"))]
    late = [*fx.GOLDEN_DELIVERIES[3:], moved, unknown]
    full = warehouse_after(spark, fx.golden_feeds(spark, courier_feed=fx.GOLDEN_COURIERS + couriers,
                                                  delivery_feed=fx.GOLDEN_DELIVERIES[:3] + late))
    monkeypatch.setattr(Warehouse, "_holding_months", forbid_deliveries(Warehouse._holding_months))
    split = warehouse_after(spark, fx.golden_feeds(spark, delivery_feed=fx.GOLDEN_DELIVERIES[:3]),
                            fx.make_feeds(spark, courier_feed=couriers, delivery_feed=late))
    for name in ("dds.dm_deliveries", "cdm.dm_courier_ledger"):
        assert table(split, name) == table(full, name), name


def forbid_deliveries(find):
    def checked(self, name, *args, **options):
        assert name != module.STAGED_TABLE["stage_deliveries"], "looked for the deliveries to keep"
        return find(self, name, *args, **options)
    return checked
