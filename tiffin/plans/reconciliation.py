"""Do the systems and the layers agree on what orders are worth?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.jsonfields import is_json_object, parse_json, to_number
from tiffin.functions.money import money
from tiffin.operators.latest import latest_by_key
from tiffin.plans.model import CLOSED, order_lines, whole_quantity

LOYALTY_COSTS = "order_id STRING, product_payments ARRAY<STRUCT<product_cost: STRING>>"


def settlement_coverage(parsed_orders: DataFrame, orders: DataFrame, bonus_lines: DataFrame, products: DataFrame,
                        fact: DataFrame) -> DataFrame:
    """Per restaurant and month, the sales of closed orders and where they went.

    The settlement pays on fact rows. ``waiting_sales`` belong to orders that lack a
    restaurant, customer or time, ``unmatched_sales`` to lines without a fact row, and
    ``repeated_sales`` to the fact rows of a line beyond its first. So ``settled_sales``,
    taken from the fact itself, is closed - waiting - unmatched + repeated sales.
    """
    closed = parsed_orders.where(F.col("status") == CLOSED)
    modelled = orders.select("order_key", F.lit(True).alias("_modelled"))
    matches = bonus_lines.groupBy(F.col("order_id").alias("order_key"), "product_id").agg(F.count(F.lit(1)).alias("_matches")).join(
        products.select("product_id").distinct(), "product_id", "left_semi")
    value = F.coalesce(F.col("price") * F.col("quantity"), F.lit(0))
    lines = (order_lines(closed, keep=("restaurant_id",)).join(modelled, "order_key", "left")
             .join(matches, ["order_key", "product_id"], "left")
             .withColumn("_rows", F.when(whole_quantity(), F.coalesce("_matches", F.lit(0))).otherwise(0)))
    waiting, missing = F.col("_modelled").isNull(), F.col("_rows") == 0
    settled = fact.join(closed.select("order_key", "restaurant_id", "order_ts"), "order_key")
    measures = ["closed_orders", "closed_sales", "waiting_sales", "unmatched_sales", "repeated_sales", "settled_sales"]
    parts = [
        closed.select("restaurant_id", "order_ts", F.lit(1).alias("closed_orders")),
        lines.select("restaurant_id", "order_ts", value.alias("closed_sales"), F.when(waiting, value).alias("waiting_sales"),
                     F.when(~waiting & missing, value).alias("unmatched_sales"),
                     F.when(~waiting & ~missing, value * (F.col("_rows") - 1)).alias("repeated_sales")),
        settled.select("restaurant_id", "order_ts", F.col("total_sum").alias("settled_sales")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
    grouped = rows.groupBy("restaurant_id", F.year("order_ts").alias("year"), F.month("order_ts").alias("month")).agg(*sums)
    return grouped.select("restaurant_id", "year", "month", F.col("closed_orders").cast("bigint").alias("closed_orders"),
                          *[money(F.col(name), 20).alias(name) for name in measures[1:]])


def order_system_reconciliation(parsed_orders: DataFrame, events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders on whose amount the order, loyalty and delivery systems disagree.

    A closed order must be known to all three at one amount; deliveries carry it
    without cents. Any other order must be unknown to the loyalty and delivery
    systems. An amount is null where its system lacks the order. All three are
    brought together in one grouping by order.
    """
    cents = "decimal(20,2)"
    documents = parsed_orders.select(F.col("order_key").alias("order_id"), F.col("status").alias("final_status"),
                                     to_number(F.col("cost_text")).cast(cents).alias("order_cost"))
    paid = F.aggregate("p.product_payments", F.lit(0).cast(cents), lambda total, line: (
        total + F.coalesce(to_number(line["product_cost"]).cast(cents), F.lit(0).cast(cents))).cast(cents))
    loyalty = events.where(is_json_object("event_value")).select(
        "id", parse_json("event_value", LOYALTY_COSTS).alias("p")).where("p.product_payments is not null").select(
        F.col("p.order_id").alias("order_id"), F.struct("id", paid.alias("cost")).alias("event"))
    state = ["fetched_at", "delivery_ts", "rate", "tip_sum", "courier_id", "order_id", "sum"]
    delivered = latest_by_key(deliveries.select("delivery_id", *state), ["delivery_id"], state).select(
        "order_id", F.coalesce("sum", F.lit(0)).cast("bigint").alias("delivery_sum"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [documents, loyalty, delivered])
    amounts = rows.where("order_id is not null").groupBy("order_id").agg(
        F.max("final_status").alias("final_status"), F.max("order_cost").alias("order_cost"),
        F.max("event")["cost"].alias("loyalty_cost"), F.sum("delivery_sum").alias("delivery_sum"))
    same = (F.col("loyalty_cost") == F.col("order_cost")) & (F.col("delivery_sum") == F.floor("order_cost"))
    unknown = F.col("loyalty_cost").isNull() & F.col("delivery_sum").isNull()
    agrees = F.when(F.col("final_status") == CLOSED, F.coalesce(same, F.lit(False))).otherwise(unknown)
    return amounts.where(~agrees)
