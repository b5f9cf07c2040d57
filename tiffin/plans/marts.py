"""Marts: the daily restaurant settlement and the monthly courier ledger.

Both roll sales up to one row per order first, then join that to the order
and dimension rows. The per-order step shuffles on the order key, which has no
hot values, and shrinks the data before the grouping by restaurant or
courier, where one key may hold a large share of all orders; that grouping is
then combined partially on the map side before its shuffle.

Sums are exact decimals; each stored figure is rounded once, half away from
zero, to two places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.money import (COURIER_TIP_SHARE, courier_order_pay, money, processing_fee, restaurant_reward,
                                    tier_floor, tier_share)
from tiffin.functions.timefields import month_key
from tiffin.plans.model import CLOSED, quarantine_rows

RESTAURANT_NAME_WIDTH = 50

SETTLEMENT_COLUMNS = ["restaurant_id", "settlement_date", "restaurant_name", "orders_count", "orders_total_sum",
                      "orders_bonus_payment_sum", "orders_bonus_granted_sum", "order_processing_fee",
                      "restaurant_reward_sum"]
LEDGER_COLUMNS = ["courier_id", "settlement_year", "settlement_month", "courier_name", "orders_count",
                  "orders_total_sum", "rate_avg", "order_processing_fee", "courier_order_sum", "courier_tips_sum",
                  "courier_reward_sum"]


def closed_order_sales(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Per CLOSED order: restaurant, time, and exact sums of its fact rows.

    One row per order, so counting rows downstream counts orders.
    """
    per_order = fact.groupBy("order_key").agg(
        F.sum("total_sum").alias("_t"), F.sum("bonus_payment").alias("_p"), F.sum("bonus_grant").alias("_g"),
        F.sum("count").alias("_units"))
    closed = orders.where(F.col("order_status") == F.lit(CLOSED)).select("order_key", "restaurant_id", "order_ts")
    return per_order.join(closed, "order_key")


def settlement_groups(fact: DataFrame, orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Exact sums per restaurant and day, whatever the restaurant's name."""
    sales = closed_order_sales(fact, orders).join(
        restaurants.select("restaurant_id", "restaurant_name"), "restaurant_id")
    return sales.groupBy("restaurant_id", "restaurant_name", F.to_date("order_ts").alias("settlement_date")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_t").alias("_t"), F.sum("_p").alias("_p"),
        F.sum("_g").alias("_g"))


def _long_name():
    return F.char_length("restaurant_name") > F.lit(RESTAURANT_NAME_WIDTH)


def settlement_report_with_month(groups: DataFrame) -> DataFrame:
    """Settlement rows plus their ``settlement_month`` partition value."""
    return groups.where(~_long_name()).select(
        "restaurant_id",
        "settlement_date",
        "restaurant_name",
        F.col("_n").cast("int").alias("orders_count"),
        money(F.col("_t")).alias("orders_total_sum"),
        money(F.col("_p")).alias("orders_bonus_payment_sum"),
        money(F.col("_g")).alias("orders_bonus_granted_sum"),
        money(processing_fee(F.col("_t"))).alias("order_processing_fee"),
        money(restaurant_reward(F.col("_t"), F.col("_p"))).alias("restaurant_reward_sum"),
        month_key(F.col("settlement_date")).alias("settlement_month"),
    )


def settlement_report(fact: DataFrame, orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Daily payout per restaurant from the sales of its CLOSED orders."""
    return settlement_report_with_month(settlement_groups(fact, orders, restaurants)).select(*SETTLEMENT_COLUMNS)


def settlement_quarantine(groups: DataFrame) -> DataFrame:
    """Settlement rows set aside because the restaurant name is too long."""
    long_rows = groups.where(_long_name())
    key = F.concat_ws("@", "restaurant_id", F.col("settlement_date").cast("string"))
    return quarantine_rows(long_rows, "settlement_report", "long_restaurant_name", key, F.col("restaurant_name"))


def settlement_reconciliation(report: DataFrame) -> DataFrame:
    """Settlement rows whose stored parts do not add back to the sales.

    Sales split exactly into fee, reward and bonuses paid, but each figure is
    rounded on its own when stored, so a day can be a cent out. Lists those
    days with the sum of the parts and the difference.
    """
    parts = F.col("order_processing_fee") + F.col("restaurant_reward_sum") + F.col("orders_bonus_payment_sum")
    return report.select(
        "restaurant_id", "settlement_date", "orders_total_sum", parts.cast("decimal(16,2)").alias("parts_sum"),
        (F.col("orders_total_sum") - parts).cast("decimal(16,2)").alias("difference"),
    ).where(F.col("difference") != 0)


def negative_settlement_sums(report: DataFrame) -> DataFrame:
    """Settlement rows with a negative figure (each must be >= 0)."""
    measures = SETTLEMENT_COLUMNS[4:]
    return report.where(reduce(lambda a, b: a | b, [F.col(c) < F.lit(0) for c in measures]))


# ------------------------------------------------------------------ ledger

def ledger_lines(deliveries: DataFrame, couriers: DataFrame, orders: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per delivery that reaches the ledger, with its order's totals.

    The courier's month is the order's month, whatever its status.
    """
    with_order = deliveries.select("order_id", "courier_id", "rate", "tip_sum").join(
        orders.select(F.col("order_key").alias("order_id"), "order_ts"), "order_id")
    with_totals = with_order.join(
        totals.select(F.col("order_key").alias("order_id"), "units", F.col("total_sum").alias("order_total")),
        "order_id")
    lines = with_totals.join(couriers.select("courier_id", "courier_name"), "courier_id")
    return lines.select(
        "order_id", "courier_id", "courier_name",
        F.year("order_ts").cast("int").alias("settlement_year"),
        F.month("order_ts").cast("int").alias("settlement_month"),
        "rate", "units", "order_total", "tip_sum",
        tier_share(F.col("rate")).alias("share"),
        tier_floor(F.col("rate")).alias("floor"),
        courier_order_pay(F.col("rate"), F.col("order_total")).cast("decimal(24,4)").alias("order_pay"),
    )


def courier_ledger_detail(deliveries: DataFrame, couriers: DataFrame, orders: DataFrame,
                          totals: DataFrame) -> DataFrame:
    """Per-delivery pay lines behind the ledger, exact and unrounded."""
    return ledger_lines(deliveries, couriers, orders, totals).select(
        "order_id", "courier_id", "settlement_year", "settlement_month", "rate", "order_total", "share", "floor",
        "order_pay")


def _rounded_mean(total: str, n: str):
    """Mean of integers rounded half away from zero to 2 places, in exact
    integer arithmetic (a decimal average would round twice)."""
    s = F.col(total).cast("bigint")
    count = F.col(n).cast("bigint")
    hundredths = F.floor((F.abs(s) * F.lit(200) + count) / (count * F.lit(2)))
    signed = F.when(s < 0, -hundredths).otherwise(hundredths)
    return (signed.cast("decimal(20,0)") / F.lit(100)).cast("decimal(3,2)")


def courier_ledger(deliveries: DataFrame, couriers: DataFrame, orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Monthly payout per courier.

    ``orders_count`` sums the units of the delivered orders (not the number of
    orders). The pay tier of each delivery is chosen by that delivery's own
    rating; the sum of tier pay and the tip share is the courier's reward.
    """
    lines = ledger_lines(deliveries, couriers, orders, totals)
    groups = lines.groupBy("courier_id", "courier_name", "settlement_year", "settlement_month").agg(
        F.sum("units").alias("_q"), F.sum("order_total").alias("_t"), F.sum("rate").alias("_rate_sum"),
        F.count(F.lit(1)).alias("_n"), F.sum("order_pay").alias("_c"), F.sum("tip_sum").alias("_s"))
    c = F.col("_c")
    s = F.col("_s").cast("decimal(20,0)")
    return groups.select(
        "courier_id", "settlement_year", "settlement_month", "courier_name",
        F.col("_q").cast("int").alias("orders_count"),
        money(F.col("_t"), 15).alias("orders_total_sum"),
        _rounded_mean("_rate_sum", "_n").alias("rate_avg"),
        money(processing_fee(F.col("_t")), 15).alias("order_processing_fee"),
        money(c, 15).alias("courier_order_sum"),
        money(s, 15).alias("courier_tips_sum"),
        money(c + s * F.lit(COURIER_TIP_SHARE), 15).alias("courier_reward_sum"),
    )
