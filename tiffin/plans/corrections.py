"""Later corrections of delivery data, found in the log of all API pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.timefields import micros_text, month_key
from tiffin.operators.latest import latest_by_key
from tiffin.schemas import RAW_FEEDS
from tiffin.sources.batchlog import BatchLog

# What a courier's pay depends on.
PAY_FIELDS = ["order_id", "courier_id", "delivery_ts", "rate", "tip_sum"]


def delivery_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(spark, path, RAW_FEEDS["delivery_feed"])


def append_months(log: BatchLog, feed: DataFrame) -> None:
    """Add each month of a feed as a batch. The feed must hold whole months: a month is never added to."""
    month = month_key(F.col("fetched_at"))
    for row in feed.select(month.alias("month")).distinct().orderBy("month").collect():
        log.append(f"pulls-{row.month}", feed.where(month == row.month))


def delivery_corrections(pulls: DataFrame) -> DataFrame:
    """One row per pay field that differs from the delivery's previous pull.

    Rows of one pull that differ count as the one with the latest delivery
    time, then the highest rate and tip. A value that changes back is a new correction.
    """
    order = ["delivery_ts", "rate", "tip_sum", "courier_id", "order_id"]
    states = latest_by_key(pulls.select("delivery_id", "fetched_at", *order), ["delivery_id", "fetched_at"], order)
    values = [micros_text(F.col(name)) if name == "delivery_ts" else F.col(name).cast("string") for name in PAY_FIELDS]
    text = states.select("delivery_id", "fetched_at", F.struct(*[value.alias(name) for name, value in zip(PAY_FIELDS, values)]).alias("new"))
    pull = Window.partitionBy("delivery_id").orderBy("fetched_at")
    changes = text.withColumns({"old": F.lag("new").over(pull), "previous_fetched_at": F.lag("fetched_at").over(pull)}).where(
        "previous_fetched_at is not null and not (new <=> old)")
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"old.{name}").alias("old_value"), F.col(f"new.{name}").alias("new_value"))
                       for name in PAY_FIELDS])
    return (changes.select("delivery_id", "fetched_at", "previous_fetched_at", F.inline(fields))
            .where("not (old_value <=> new_value)")
            .select("delivery_id", "fetched_at", "field", "previous_fetched_at", "old_value", "new_value"))
