"""Every staged, detail and mart frame of a full load, derived from the feeds.

``FullLoad`` wires the staging, model and mart functions together in
dependency order. Frames are built lazily and only once per instance, so a
job that needs the ledger does not plan the settlement report. Nothing here
writes; ``tiffin.plans.warehouse`` persists the same frames incrementally.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.timefields import micros_text
from tiffin.plans import marts, model, staging
from tiffin.session import shared_folder
from tiffin.sources.feeds import Feeds


class FullLoad:
    """A full load of the feeds through staging, detail and marts.

    The parsed current orders and the restaurant dimension feed several
    branches of the same plan (time dimension, order lookups, order lines,
    the marts), so each is checkpointed once to the shared folder instead of
    re-reading and re-parsing the documents in every branch.
    """

    def __init__(self, feeds: Feeds):
        self.feeds = feeds
        if feeds.order_docs is not None:
            shared_folder(feeds.order_docs.sparkSession)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "FullLoad":
        return cls(Feeds.read(spark, folder))

    # ----------------------------------------------------------- staging
    @cached_property
    def staged_orders(self) -> DataFrame:
        return staging.stage_documents(self.feeds.order_docs)

    @cached_property
    def staged_users(self) -> DataFrame:
        return staging.stage_documents(self.feeds.user_docs)

    @cached_property
    def staged_restaurants(self) -> DataFrame:
        return staging.stage_documents(self.feeds.restaurant_docs)

    @cached_property
    def staged_events(self) -> DataFrame:
        return staging.stage_bonus_events(self.feeds.bonus_outbox)

    @cached_property
    def staged_ranks(self) -> DataFrame:
        return staging.stage_bonus_ranks(self.feeds.bonus_ranks)

    @cached_property
    def staged_bonus_users(self) -> DataFrame:
        return staging.stage_bonus_users(self.feeds.bonus_users)

    @cached_property
    def staged_couriers(self) -> DataFrame:
        return staging.stage_couriers_with_pull(self.feeds.courier_feed)

    @cached_property
    def staged_deliveries(self) -> DataFrame:
        return staging.stage_deliveries_with_pull(self.feeds.delivery_feed)

    # ------------------------------------------------------------ detail
    @cached_property
    def parsed_orders(self) -> DataFrame:
        return model.parse_orders(model.latest_orders(self.staged_orders)).checkpoint(eager=True)

    @cached_property
    def users(self) -> DataFrame:
        return model.dds_users(self.staged_users)

    @cached_property
    def restaurants(self) -> DataFrame:
        return model.dds_restaurants(self.staged_restaurants).checkpoint(eager=True)

    @cached_property
    def timestamps(self) -> DataFrame:
        return model.dds_timestamps(self.parsed_orders)

    @cached_property
    def products(self) -> DataFrame:
        return model.dds_products(self.feeds.restaurant_docs, self.restaurants)

    @cached_property
    def orders(self) -> DataFrame:
        return model.dds_orders(self.parsed_orders, self.restaurants, self.users, self.timestamps)

    @cached_property
    def bonus_lines(self) -> DataFrame:
        return model.bonus_payment_lines(self.feeds.bonus_outbox)

    @cached_property
    def fact_with_month(self) -> DataFrame:
        return model.dds_product_sales_with_month(self.parsed_orders, self.orders, self.bonus_lines, self.products)

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_with_month.select(*model.FACT_COLUMNS)

    @cached_property
    def totals(self) -> DataFrame:
        return model.order_totals(self.fact)

    @cached_property
    def couriers(self) -> DataFrame:
        return model.dds_couriers(self.staged_couriers)

    @cached_property
    def deliveries_with_pull(self) -> DataFrame:
        return model.dds_deliveries_with_pull(self.staged_deliveries, self.couriers)

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.deliveries_with_pull.select(*model.DELIVERY_COLUMNS)

    # ------------------------------------------------------------- marts
    @cached_property
    def settlement(self) -> DataFrame:
        return marts.settlement_report(self.fact, self.orders, self.restaurants)

    @cached_property
    def ledger(self) -> DataFrame:
        return marts.courier_ledger(self.deliveries, self.couriers, self.orders, self.totals)

    # -------------------------------------------------------- quarantine
    def quarantine(self) -> DataFrame:
        """Every row a full load sets aside, with its load and reason."""
        parts = [
            malformed_rows(self.feeds.restaurant_docs, "stage_restaurant_docs"),
            malformed_rows(self.feeds.user_docs, "stage_user_docs"),
            malformed_rows(self.feeds.order_docs, "stage_order_docs"),
            model.restaurants_quarantine(self.staged_restaurants),
            model.products_quarantine(self.feeds.restaurant_docs, self.restaurants),
            model.product_sales_quarantine(self.parsed_orders, self.orders),
            model.couriers_quarantine(self.staged_couriers),
            model.deliveries_quarantine(self.staged_deliveries, self.couriers),
            marts.settlement_quarantine(marts.settlement_groups(self.fact, self.orders, self.restaurants)),
        ]
        return reduce(DataFrame.unionByName, parts)


def malformed_rows(docs: DataFrame, load: str) -> DataFrame:
    """Documents that are no JSON object, as quarantine rows keyed by id and change time."""
    key = F.concat_ws("@", "object_id", micros_text(F.col("update_ts")))
    return model.quarantine_rows(staging.malformed_documents(docs), load, "malformed_json", key, F.col("object_value"))
