"""The marts at several moments against full loads of the rows known then, and pay runs on top.
All feeds are made up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import feeds as fx
from test_splits import rows
from tiffin.plans.history import MartHistory
from tiffin.plans.marts import LEDGER_COLUMNS, SETTLEMENT_COLUMNS
from tiffin.plans.payouts import PayoutLog
from tiffin.plans.pipeline import FullLoad

MOMENTS = [dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), None]


@pytest.fixture(scope="module")
def feeds(spark):
    """The golden case, and later a new name, a cancellation, a late bonus event, a nameless restaurant and a new rating."""
    return fx.golden_feeds(
        spark,
        restaurant_docs=fx.GOLDEN_RESTAURANTS + [
            fx.restaurant("r1", "Alpha & Sons", [("p1", 110)], "2024-01-05 00:00:00"),
            fx.restaurant("r2", None, [("p3", 1000)], "2024-02-05 00:00:00")],
        order_docs=fx.GOLDEN_ORDERS + [
            fx.order("o2", "r1", "u2", "2023-12-31 11:00:00", "CANCELLED", [("p2", 250, 10)], "2024-01-10 12:00:00"),
            ("other", *fx.order("o1", "r1", "u1", "2023-12-31 10:00:00", "CLOSED", [("p1", 100, 1)], "2024-02-10 00:00:00")[1:])],
        bonus_outbox=fx.GOLDEN_EVENTS + [fx.bonus_event(5, "o6", "2024-02-20 00:00:00", [("p1", 1, 1)])],
        delivery_feed=fx.GOLDEN_DELIVERIES + [fx.delivery("d3", "o3", "c1", "2023-12-31 12:00:00", 1, 101, "2024-02-03 00:00:00")])


def test_each_moment_equals_a_load_of_what_was_known(spark, feeds):
    history = MartHistory(feeds, MOMENTS)
    settlement, ledger = history.settlement_report().checkpoint(), history.courier_ledger().checkpoint()
    for at, moment in enumerate(MOMENTS):
        known = FullLoad(feeds if moment is None else feeds.before(moment))
        for got, columns, mart in ((settlement, SETTLEMENT_COLUMNS, known.settlement), (ledger, LEDGER_COLUMNS, known.ledger)):
            assert rows(got.where(F.col("moment") == at).select(*columns)) == rows(mart.select(*columns))
    assert {r.restaurant_name for r in settlement.collect()} == {"Alpha", "Beta", "Alpha & Sons"}


def test_runs_pay_the_difference_once(spark, feeds, tmp_path):
    dates = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    log, at_once = PayoutLog(spark, str(tmp_path / "a")), PayoutLog(spark, str(tmp_path / "b"))
    log.run(feeds.before(dt.datetime(2024, 2, 1)), dates[:2])  # knows nothing of what comes later
    log.run(feeds, dates)
    before = rows(log.payments())
    log.run(feeds, dates)
    assert rows(log.payments()) == before
    at_once.run(feeds, dates, last_knows_all=True)
    assert rows(at_once.payments()) == before
    paid, owed = defaultdict(int), {}
    for run_date, kind, payee, now, earlier, amount in sorted(before):
        assert (earlier, now) == (paid[kind, payee], paid[kind, payee] + amount) and amount != 0
        paid[kind, payee] += amount
        owed[kind, payee] = now
    assert dict(paid) == owed
    assert any(amount < 0 for *_, amount in before)  # the cancelled order is taken back
