"""Live views kept current from feed streams.

``restaurant_daily_sales`` and ``courier_hourly_deliveries`` depend on the
latest version of each order or delivery, so a later version must retract the
earlier one. Each micro-batch merges its rows into a per-key state table
(latest version wins, as in staging) and recomputes only the months that hold
a group an old or new version belongs to. No lateness cut-off applies: a row
arriving days late still lands in its group.

``bonus_flow`` only ever adds events, so it is a plain stateful streaming
aggregation; each micro-batch's updated days overwrite their partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.jsonfields import is_json_object, parse_json, to_bonus_5, to_number
from tiffin.functions.timefields import month_key, parse_doc_time
from tiffin.operators.latest import latest_by_key
from tiffin.plans import staging
from tiffin.plans.model import CANCELLED, CLOSED
from tiffin.schemas import BONUS_PAYLOAD, ORDER_DOC, TableSpec
from tiffin.sources.catalog import WarehouseTables, bucket_of
from tiffin.streaming.sources import feed_stream, run_batches

STATE_BUCKETS = 16

LIVE_TABLES: tuple[TableSpec, ...] = (
    TableSpec("live", "order_state",
              "object_id STRING, update_ts TIMESTAMP_NTZ, object_value STRING, restaurant_id STRING, "
              "order_date DATE, status STRING, cost DECIMAL(38,18), _bucket INT", ("_bucket",)),
    TableSpec("live", "restaurant_daily_sales",
              "restaurant_id STRING, order_date DATE, closed_orders BIGINT, cancelled_orders BIGINT, "
              "closed_cost DECIMAL(20,2), _month STRING", ("_month",)),
    TableSpec("live", "delivery_state",
              "delivery_id STRING, fetched_at TIMESTAMP_NTZ, delivery_ts TIMESTAMP_NTZ, rate INT, order_id STRING, "
              "order_ts TIMESTAMP_NTZ, courier_id STRING, address STRING, sum INT, tip_sum INT, _bucket INT",
              ("_bucket",)),
    TableSpec("live", "courier_hourly_deliveries",
              "courier_id STRING, window_start TIMESTAMP_NTZ, deliveries BIGINT, tips BIGINT, rate_sum BIGINT, "
              "_month STRING", ("_month",)),
    TableSpec("live", "bonus_flow",
              "events BIGINT, bonus_payment DECIMAL(30,5), bonus_grant DECIMAL(30,5), event_date DATE",
              ("event_date",)),
    # Months of a view that a batch has touched and not finished rebuilding.
    TableSpec("live", "pending_months", "month STRING, view STRING", ("view",)),
)


class LiveViews:
    """The live views and their state, under one root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = STATE_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.tables = WarehouseTables(spark, self.root, specs=LIVE_TABLES)
        self.tables.create_layers()

    def _merge_state(self, table: str, rows: DataFrame, key: str, order: list[str], time: str, view: str) -> list[str]:
        """Merge rows into a state table; return the months of ``view`` to rebuild:
        those of every replaced and every new version, by ``time``.

        The months are written down before the state changes. A batch that is
        replayed after a stop no longer sees the replaced versions, but finds these.
        """
        months = {r.month for r in self.tables.read("live.pending_months").where(F.col("view") == view).collect()}
        rows = rows.withColumn("_bucket", bucket_of(F.col(key), self.buckets)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [r[0] for r in rows.select("_bucket").distinct().collect()]
            if not touched:
                return sorted(months)
            current = self.tables.read(table).where(F.col("_bucket").isin(touched))
            before = current.join(rows.select(key), key, "left_semi").select(month_key(F.col(time)))
            months |= {r[0] for r in before.union(rows.select(month_key(F.col(time)))).distinct().collect() if r[0] is not None}
            self.tables.write("live.pending_months", self.spark.createDataFrame(
                [(month, view) for month in sorted(months)], "month string, view string"))
            cols = current.columns
            merged = latest_by_key(current.unionByName(rows.select(*cols)), [key], order)
            self.tables.write(table, merged.select(*cols))
            return sorted(months)
        finally:
            rows.unpersist()

    def _rebuild(self, view: str, rows: DataFrame, months: list[str]) -> None:
        """Replace the months of a view and forget that they were pending."""
        self.tables.rewrite(view, rows, [{"_month": month} for month in months])
        self.tables.clear("live.pending_months", [{"view": view}])

    # -------------------------------------------------- restaurant sales
    def apply_orders(self, docs: DataFrame) -> None:
        latest = staging.stage_documents(docs)
        doc = parse_json("object_value", ORDER_DOC)
        rows = latest.select(
            "object_id", "update_ts", "object_value",
            doc["restaurant"]["id"].alias("restaurant_id"),
            F.to_date(parse_doc_time(doc["date"])).alias("order_date"),
            doc["final_status"].alias("status"),
            to_number(doc["cost"]).alias("cost"))
        view = "live.restaurant_daily_sales"
        months = self._merge_state("live.order_state", rows, "object_id", ["update_ts", "object_value"], "order_date", view)
        if not months:
            return
        state = self.tables.read("live.order_state").where(month_key(F.col("order_date")).isin(months))
        self._rebuild(view, restaurant_daily_sales(state), months)

    def restaurant_daily_sales(self) -> DataFrame:
        return self.tables.read("live.restaurant_daily_sales").drop("_month")

    # ---------------------------------------------------- courier hours
    def apply_deliveries(self, feed: DataFrame) -> None:
        latest = staging.stage_deliveries_with_pull(feed).withColumn(
            "_month", month_key(F.col("delivery_ts")))
        view = "live.courier_hourly_deliveries"
        months = self._merge_state(
            "live.delivery_state", latest.drop("_month"), "delivery_id",
            ["fetched_at", "delivery_ts", "rate", "order_id", "order_ts", "courier_id", "address", "sum", "tip_sum"],
            "delivery_ts", view)
        if not months:
            return
        state = self.tables.read("live.delivery_state").where(month_key(F.col("delivery_ts")).isin(months))
        self._rebuild(view, courier_hourly_deliveries(state), months)

    def courier_hourly_deliveries(self) -> DataFrame:
        return self.tables.read("live.courier_hourly_deliveries").drop("_month")

    # -------------------------------------------------------- bonus flow
    def bonus_flow(self) -> DataFrame:
        return self.tables.read("live.bonus_flow").select("event_date", "events", "bonus_payment", "bonus_grant")


def restaurant_daily_sales(order_state: DataFrame) -> DataFrame:
    """Closed and cancelled orders and closed order cost per restaurant and
    day (orders without a readable date have no day and are left out)."""
    closed = F.col("status") == F.lit(CLOSED)
    grouped = order_state.where(F.col("order_date").isNotNull()).groupBy("restaurant_id", "order_date").agg(
        F.count_if(closed).cast("bigint").alias("closed_orders"),
        F.count_if(F.col("status") == F.lit(CANCELLED)).cast("bigint").alias("cancelled_orders"),
        F.sum(F.when(closed, F.col("cost"))).alias("_cost"))
    return grouped.where((F.col("closed_orders") + F.col("cancelled_orders")) > 0).select(
        "restaurant_id", "order_date", "closed_orders", "cancelled_orders",
        F.coalesce(F.col("_cost"), F.lit(0)).cast("decimal(20,2)").alias("closed_cost"),
        month_key(F.col("order_date")).alias("_month"))


def courier_hourly_deliveries(delivery_state: DataFrame) -> DataFrame:
    """Delivered orders, tips and rating sum per courier in hourly event-time windows."""
    done = delivery_state.where(F.col("delivery_ts").isNotNull())
    hourly = done.groupBy("courier_id", F.window(F.col("delivery_ts"), "1 hour").alias("w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"), F.sum("tip_sum").cast("bigint").alias("tips"),
        F.sum("rate").cast("bigint").alias("rate_sum"))
    start = F.col("w.start").cast("timestamp_ntz")
    return hourly.select("courier_id", start.alias("window_start"), "deliveries", "tips", "rate_sum",
                         month_key(start).alias("_month"))


def bonus_events_per_day(events: DataFrame) -> DataFrame:
    """Bonus events per day of ``event_ts``, with their payments and grants
    rounded to 5 places per value (NULL as 0). Each event is summed on its
    own row first, so one aggregation suffices (a stream allows one)."""
    payload = parse_json("event_value", BONUS_PAYLOAD)
    parsed = (events.where(is_json_object("event_value")).select("id", "event_ts", payload.alias("p"))
              .where(F.col("p.product_payments").isNotNull()))
    zero = F.lit(0).cast("decimal(30,5)")

    def total(field: str):
        return F.aggregate("p.product_payments", zero,
                           lambda acc, x: (acc + F.coalesce(to_bonus_5(x[field]), zero)).cast("decimal(30,5)"))

    per_event = parsed.select(F.to_date("event_ts").alias("event_date"), total("bonus_payment").alias("_p"),
                              total("bonus_grant").alias("_g"))
    return per_event.groupBy("event_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.sum("_p").cast("decimal(30,5)").alias("bonus_payment"),
        F.sum("_g").cast("decimal(30,5)").alias("bonus_grant"))


def run_order_sales(views: LiveViews, folder: str, checkpoint: str, max_files_per_trigger: int | None = None):
    stream = feed_stream(views.spark, folder, "order_docs", max_files_per_trigger)
    return run_batches(stream, lambda batch, epoch: views.apply_orders(batch), checkpoint)


def run_courier_hours(views: LiveViews, folder: str, checkpoint: str, max_files_per_trigger: int | None = None):
    stream = feed_stream(views.spark, folder, "delivery_feed", max_files_per_trigger)
    return run_batches(stream, lambda batch, epoch: views.apply_deliveries(batch), checkpoint)


def run_bonus_flow(views: LiveViews, folder: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Stateful aggregation per day; each micro-batch emits the days it
    changed with their running totals, which overwrite those partitions."""
    stream = feed_stream(views.spark, folder, "bonus_outbox", max_files_per_trigger)

    def upsert(updated: DataFrame, epoch_id: int) -> None:
        views.tables.write("live.bonus_flow", updated)

    return run_batches(bonus_events_per_day(stream), upsert, checkpoint, output_mode="update")
