"""What the marts said at each of several moments, worked out in one pass.

Every feed row arrives at some time, and later versions replace earlier ones. So
each row gets ``seen``, a number with one bit per moment at which it counts: after
its arrival and before a newer version's. A sale counts at the moments at which
all rows that it needs do, which a bitwise AND finds. Only order sums are then
repeated for each of their moments. The moment becomes part of every key, so
the ordinary mart plans compute all moments side by side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.jsonfields import parse_json
from tiffin.functions.timefields import ntz_literal
from tiffin.operators.latest import latest_by_key
from tiffin.plans import marts, model, staging
from tiffin.schemas import RESTAURANT_DOC
from tiffin.session import shared_folder
from tiffin.sources.feeds import Feeds

MOST_MOMENTS = 62  # bits of a positive long


def _both(*columns: str) -> Column:
    return reduce(Column.bitwiseAND, [F.col(name) for name in columns])


class MartHistory:
    """The marts at each of ``moments``, given in rising order.

    A moment knows the rows that arrived before it; None, as the last moment, knows
    all rows. With ``any_name`` a restaurant or courier counts whatever its name is,
    also without one; names are then empty.
    """

    def __init__(self, feeds: Feeds, moments: Sequence[dt.datetime | None], any_name: bool = False):
        if len(moments) > MOST_MOMENTS:
            raise ValueError(f"at most {MOST_MOMENTS} moments at once")
        self.feeds, self.moments, self.any_name = feeds, list(moments), any_name
        shared_folder(feeds.order_docs.sparkSession)

    def _since(self, arrived: str) -> Column:
        """A bit for each moment after an arrival; more bits for earlier ones."""
        bits = [F.lit(1 << at) if moment is None else F.when(F.col(arrived) < ntz_literal(moment), F.lit(1 << at)).otherwise(F.lit(0))
                for at, moment in enumerate(self.moments)]
        return reduce(lambda a, b: a + b, bits).cast("long")

    def _versions(self, rows: DataFrame, key: str, arrived: str, order: list[str]) -> DataFrame:
        """Rows with the moments at which each is the latest of its key; rows that never are, go."""
        known = rows.withColumn("since", self._since(arrived)).where("since <> 0")
        latest = latest_by_key(known, [key, "since"], order)
        # One row per key and moment at most, so these windows are small.
        newer = F.lead("since", 1, 0).over(Window.partitionBy(key).orderBy(F.desc("since")))
        return latest.withColumn("seen", F.col("since") - newer).drop("since")

    def _documents(self, docs: DataFrame) -> DataFrame:
        """Staged versions with their ``key``, the ``_id`` inside; of documents that share it, the latest counts."""
        staged = self._versions(staging.valid_documents(docs), "object_id", "update_ts", ["update_ts", "object_value"])
        newer = Window.partitionBy("key").orderBy(F.desc("update_ts"), F.desc("object_value")).rowsBetween(Window.unboundedPreceding, -1)
        hidden = F.coalesce(F.bit_or("seen").over(newer), F.lit(0))
        return (staged.withColumn("key", model.document_key()).withColumn("hidden", hidden)
                .withColumn("seen", F.col("seen").bitwiseAND(F.bitwise_not("hidden"))).drop("hidden").where("seen <> 0"))

    def _at_each(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Rows once for each moment at which they count, with the moment in their ``keys``."""
        moment = F.explode(F.expr(f"filter(sequence(0, {len(self.moments) - 1}), at -> shiftright(seen, at) % 2 = 1)"))
        repeated = rows.withColumn("moment", moment)
        return repeated.withColumns({key: F.struct("moment", F.col(key).alias("id")) for key in keys}).drop("moment", "seen")

    @cached_property
    def restaurants(self) -> DataFrame:
        """Each restaurant's name and the moments at which it has it."""
        name = F.lit("") if self.any_name else parse_json("object_value", RESTAURANT_DOC)["name"]
        named = self._documents(self.feeds.restaurant_docs).select(F.col("key").alias("restaurant_id"), name.alias("restaurant_name"), "seen")
        return named.where(F.col("restaurant_name").isNotNull()).checkpoint()

    def _known(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        return rows.groupBy(key).agg(F.bit_or("seen").alias(name))

    @cached_property
    def _known_restaurants(self) -> DataFrame:
        return self._known(self.restaurants, "restaurant_id", "restaurant_seen")

    @cached_property
    def _known_products(self) -> DataFrame:
        listed = model.dds_products(self.feeds.restaurant_docs, self._every_restaurant()).select(
            "product_id", "restaurant_id", self._since("active_from").alias("listed"))
        return (listed.join(self._known_restaurants, "restaurant_id").withColumn("seen", _both("listed", "restaurant_seen"))
                .transform(self._known, "product_id", "product_seen"))

    def _every_restaurant(self) -> DataFrame:
        return self._known_restaurants.select("restaurant_id")

    @cached_property
    def orders(self) -> DataFrame:
        """Order versions and the moments at which the order dimension has them."""
        docs = self._documents(self.feeds.order_docs)
        parsed = model.parse_orders(docs, keep=("seen",)).checkpoint()
        users = self._documents(self.feeds.user_docs).withColumnRenamed("key", "user_id")
        seconds = self._known(parsed.where(F.col("status") == model.CLOSED), "order_ts", "second_seen")
        known = (parsed.join(self._known(users, "user_id", "user_seen"), "user_id")
                 .join(self._known_restaurants, "restaurant_id").join(seconds, "order_ts"))
        return (known.withColumn("seen", _both("seen", "user_seen", "restaurant_seen", "second_seen"))
                .drop("user_seen", "restaurant_seen", "second_seen").where("seen <> 0").checkpoint())

    @cached_property
    def sales(self) -> DataFrame:
        """Sums of the sales fact by order and the moments at which its lines count."""
        lines = model.order_lines(self.orders, keep=("seen",)).where(model.whole_quantity())
        bonus = model.bonus_payment_lines(
            staging.stage_bonus_events(self.feeds.bonus_outbox).withColumn("bonus_seen", self._since("event_ts")), keep=("bonus_seen",))
        paired = lines.join(bonus.select("bonus_seen", F.col("order_id").alias("order_key"), "product_id", "bonus_payment", "bonus_grant"),
                            ["order_key", "product_id"]).join(self._known_products, "product_id")
        fact = paired.select("order_key", _both("seen", "bonus_seen", "product_seen").alias("seen"),
                             *model.fact_measures(F.col("bonus_payment"), F.col("bonus_grant"))).where("seen <> 0")
        sums = [F.sum(name).alias(name) for name in ("count", "total_sum", "bonus_payment", "bonus_grant")]
        return fact.groupBy("order_key", "seen").agg(*sums).checkpoint()

    def _orders_at_each(self) -> DataFrame:
        orders = self.orders.select("order_key", F.col("status").alias("order_status"), "restaurant_id", "order_ts", "seen")
        return self._at_each(orders, "order_key", "restaurant_id")

    def settlement_report(self) -> DataFrame:
        """The settlement at each moment: its number and the report's columns."""
        report = marts.settlement_report(self._at_each(self.sales, "order_key"), self._orders_at_each(),
                                         self._at_each(self.restaurants, "restaurant_id"))
        return report.select("restaurant_id.moment", *report.drop("restaurant_id").columns, F.col("restaurant_id.id").alias("restaurant_id"))

    def courier_ledger(self) -> DataFrame:
        """The courier ledger at each moment: its number and the ledger's columns."""
        couriers = self._versions(self.feeds.courier_feed.withColumnRenamed("_id", "courier_id"), "courier_id", "fetched_at",
                                  ["fetched_at", "name"])
        if self.any_name:
            couriers = couriers.withColumn("name", F.lit(""))
        pull = ["fetched_at", "delivery_ts", "rate", "order_id", "order_ts", "courier_id", "address", "sum", "tip_sum"]
        deliveries = self._versions(self.feeds.delivery_feed.select("delivery_id", *pull), "delivery_id", "fetched_at", pull)
        named = model.dds_couriers(self._at_each(couriers, "courier_id"))
        finished = model.dds_deliveries(self._at_each(deliveries, "order_id", "courier_id"), named)
        ledger = marts.courier_ledger(finished, named, self._orders_at_each(), model.order_totals(self._at_each(self.sales, "order_key")))
        return ledger.select("courier_id.moment", *ledger.drop("courier_id").columns, F.col("courier_id.id").alias("courier_id"))
