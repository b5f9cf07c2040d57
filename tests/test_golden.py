"""The hand-computed golden case: both marts to the cent, for a full load,
a persisted load and loads split into batches."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from feeds import golden_feeds
from tiffin.plans.pipeline import FullLoad
from tiffin.plans.warehouse import Warehouse

SETTLEMENT = {
    ("r1", dt.date(2023, 12, 31)): ("Alpha", 2, D("2950.00"), D("120.00"), D("141.50"), D("737.50"), D("2092.50")),
    ("r2", dt.date(2023, 12, 31)): ("Beta", 1, D("3000.00"), D("50.00"), D("147.50"), D("750.00"), D("2200.00")),
    ("r2", dt.date(2024, 1, 1)): ("Beta", 1, D("1000.00"), D("10.01"), D("0.01"), D("250.00"), D("739.99")),
}
LEDGER = {
    ("c1", 2023, 12): ("Carl", 16, D("5950.00"), D("3.67"), D("1487.50"), D("485.00"), D("111.00"), D("590.45")),
    ("c1", 2024, 1): ("Carl", 1, D("1000.00"), D("5.00"), D("250.00"), D("200.00"), D("33.00"), D("231.35")),
}


def as_settlement(df):
    return {(r[0], r[1]): tuple(r[2:]) for r in df.collect()}


def as_ledger(df):
    return {(r[0], r[1], r[2]): tuple(r[3:]) for r in df.collect()}


def test_full_load_marts(spark):
    load = FullLoad(golden_feeds(spark))
    assert load.timestamps.count() == 5
    assert load.orders.count() == 5
    assert load.fact.count() == 5
    assert as_settlement(load.settlement) == SETTLEMENT
    assert as_ledger(load.ledger) == LEDGER


@pytest.mark.parametrize("cuts", [[], [dt.datetime(2024, 1, 1)],
                                  [dt.datetime(2023, 12, 31, 11, 30), dt.datetime(2024, 1, 1, 10, 30)]])
def test_persisted_loads_in_batches(spark, cuts):
    feeds = golden_feeds(spark)
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tiffin-golden-"), buckets=4)
    bounds = [None, *cuts, dt.datetime(9999, 1, 1)]
    for start, end in zip(bounds, bounds[1:]):
        warehouse.load(feeds.between(start, end))
    assert as_settlement(warehouse.settlement_report()) == SETTLEMENT
    assert as_ledger(warehouse.courier_ledger()) == LEDGER
