"""Audit reports: rows that never reach the marts, multiplied fact rows, rows
a time cursor would drop, and canonical document text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.jsonfields import JSON_STRING
from tiffin.functions.timefields import whole_seconds_between
from tiffin.operators.ordering import prior_high_water
from tiffin.plans.staging import valid_documents


def unmatched_order_lines(lines: DataFrame, orders: DataFrame, bonus_lines: DataFrame) -> DataFrame:
    """Lines of modelled orders with no bonus line for the same order and
    product; they never reach the fact or either mart."""
    bonus_keys = bonus_lines.select(F.col("order_id").alias("order_key"), "product_id").distinct()
    missing = lines.join(bonus_keys, ["order_key", "product_id"], "left_anti")
    return missing.join(orders.select("order_key", "order_status"), "order_key").select(
        "order_key", "line_no", "product_id", "order_status")


def duplicate_fact_lines(fact: DataFrame, lines: DataFrame, bonus_lines: DataFrame) -> DataFrame:
    """Order-product pairs with several fact rows, and the repeated order
    lines and bonus lines that multiply them."""
    multiplied = fact.groupBy("order_key", "product_id").agg(F.count(F.lit(1)).alias("fact_rows")).where(
        F.col("fact_rows") > 1)
    line_counts = lines.groupBy("order_key", "product_id").agg(F.count(F.lit(1)).alias("order_lines"))
    bonus_counts = bonus_lines.groupBy(F.col("order_id").alias("order_key"), "product_id").agg(
        F.count(F.lit(1)).alias("bonus_lines"))
    return (multiplied.join(line_counts, ["order_key", "product_id"], "left")
            .join(bonus_counts, ["order_key", "product_id"], "left")
            .select("order_key", "product_id", F.col("fact_rows").cast("bigint"),
                    F.coalesce("order_lines", F.lit(0)).cast("bigint").alias("order_lines"),
                    F.coalesce("bonus_lines", F.lit(0)).cast("bigint").alias("bonus_lines")))


LEDGER_MISS_REASONS = ("no_delivery_ts", "unknown_courier", "superseded", "unknown_order", "no_sales")


def deliveries_missing_from_ledger(staged_deliveries: DataFrame, couriers: DataFrame, deliveries: DataFrame,
                                   orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Staged deliveries the ledger never counts, with the first reason."""
    flags = (
        staged_deliveries.select("delivery_id", "order_id", "courier_id", "delivery_ts")
        .join(couriers.select("courier_id").distinct().withColumn("_courier", F.lit(True)), "courier_id", "left")
        .join(deliveries.select(F.col("delivery_id").alias("_winner_id"), "order_id").distinct(), "order_id", "left")
        .join(orders.select(F.col("order_key").alias("order_id")).distinct().withColumn("_order", F.lit(True)),
              "order_id", "left")
        .join(totals.select(F.col("order_key").alias("order_id")).distinct().withColumn("_sales", F.lit(True)),
              "order_id", "left")
    )
    reason = (
        F.when(F.col("delivery_ts").isNull(), "no_delivery_ts")
        .when(F.col("_courier").isNull(), "unknown_courier")
        .when(F.col("_winner_id").isNull() | (F.col("_winner_id") != F.col("delivery_id")), "superseded")
        .when(F.col("_order").isNull(), "unknown_order")
        .when(F.col("_sales").isNull(), "no_sales")
    )
    return flags.select("delivery_id", "order_id", "courier_id", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def late_events_report(events: DataFrame) -> DataFrame:
    """Outbox events at or behind the time high-water mark of all events with
    smaller ids: the rows a cursor on ``event_ts`` would skip for good."""
    marked = prior_high_water(events.select("id", "event_type", "event_ts"), "id", "event_ts")
    late = marked.where(F.col("high_water").isNotNull() & (F.col("event_ts") <= F.col("high_water")))
    return late.select("id", "event_type", "event_ts", "high_water",
                       whole_seconds_between(F.col("event_ts"), F.col("high_water")).alias("lag_seconds"))


def late_deliveries_report(delivery_feed: DataFrame) -> DataFrame:
    """Delivery rows whose delivery time is at or behind the greatest delivery
    time of rows fetched strictly earlier."""
    rows = delivery_feed.where(F.col("delivery_ts").isNotNull()).select(
        "delivery_id", "fetched_at", "delivery_ts").distinct()
    marked = prior_high_water(rows, "fetched_at", "delivery_ts")
    late = marked.where(F.col("high_water").isNotNull() & (F.col("delivery_ts") <= F.col("high_water")))
    return late.select("delivery_id", "fetched_at", "delivery_ts", "high_water",
                       whole_seconds_between(F.col("delivery_ts"), F.col("high_water")).alias("lag_seconds"))


# A string value that is a time with a fraction of a second, as it appears in
# serialised JSON: the quote, the time to the second, the fraction, the quote.
_FRACTIONAL_TIME = r'"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\.\d+"'
# A JSON string, or a number outside strings.
_STRING_OR_NUMBER = f"({JSON_STRING})|(-?[0-9][0-9.eE+-]*)"
# Control characters never stand unescaped in JSON, so they can mark numbers.
_OPEN, _CLOSE = "\x01", "\x02"


def canonical_documents(docs: DataFrame) -> DataFrame:
    """Every distinct valid document version as canonical JSON text: keys
    sorted at every depth, no white space, non-ASCII text unescaped, and time
    strings cut to whole seconds. Equal documents get equal text.

    Numbers travel through the parser as marked strings, so 100.0 and 1e3 keep their
    spelling. A document that repeats a key cannot be sorted and stays as sent.
    """
    valid = valid_documents(docs).select("object_id", "update_ts", "object_value").distinct()
    marked = F.regexp_replace("object_value", _STRING_OR_NUMBER, f"$1{_OPEN}$2{_CLOSE}")
    marked = F.regexp_replace(F.replace(marked, F.lit(_OPEN + _CLOSE)), f"{_OPEN}([^{_CLOSE}]*){_CLOSE}", r'"\\u0001$1"')
    canonical = F.regexp_replace(F.to_json(F.try_parse_json(marked)), r'"\\u0001([^"]*)"', "$1")
    return valid.select("object_id", "update_ts",
                        F.regexp_replace(F.coalesce(canonical, "object_value"), _FRACTIONAL_TIME, '"$1"').alias("canonical"))
