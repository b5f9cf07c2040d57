"""Detail layer: dimensions, the sales fact and the delivery table.

Functions take staged DataFrames and return the modelled rows. Rows that break
a rule are not dropped silently: ``*_quarantine`` functions return them with a
reason, in the shape of the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.jsonfields import (is_json_object, is_integer_text, parse_json, to_bonus_5,
                                         to_number, to_price)
from tiffin.functions.money import processing_fee
from tiffin.functions.timefields import micros_text, month_key, open_end, parse_doc_time
from tiffin.operators.latest import latest_by_key
from tiffin.schemas import BONUS_PAYLOAD, ORDER_DOC, RESTAURANT_DOC, USER_DOC

CLOSED = "CLOSED"
CANCELLED = "CANCELLED"
COURIER_NAME_WIDTH = 100

QUARANTINE_COLUMNS = ["load", "reason", "record_key", "payload"]


def quarantine_rows(df: DataFrame, load: str, reason: str, record_key: Column, payload: Column) -> DataFrame:
    return df.select(F.lit(load).alias("load"), F.lit(reason).alias("reason"),
                     record_key.cast("string").alias("record_key"), payload.cast("string").alias("payload"))


# ------------------------------------------------------------------ orders

def document_key() -> Column:
    """The ``_id`` inside a document, or the id it was sent under when it has none."""
    return F.coalesce(parse_json("object_value", "_id STRING")["_id"], "object_id")


def latest_orders(staged_orders: DataFrame) -> DataFrame:
    """One document per order: staged documents that share an ``_id`` are one order, as the latest has it."""
    keyed = staged_orders.select(document_key().alias("_order_id"), "update_ts", "object_value", "object_id")
    return latest_by_key(keyed, ["_order_id"], ["update_ts", "object_value"], ["object_id"])


def parse_orders(staged_orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fields of the current order documents, parsed once with a narrow schema.
    ``keep`` carries extra staged columns along."""
    doc = parse_json("object_value", ORDER_DOC)
    return staged_orders.select("object_id", "update_ts", doc.alias("doc"), *keep).select(
        *keep,
        "object_id",
        "update_ts",
        F.col("doc._id").alias("order_key"),
        F.col("doc.restaurant.id").alias("restaurant_id"),
        F.col("doc.user.id").alias("user_id"),
        F.col("doc.final_status").alias("status"),
        F.col("doc.date").alias("date_text"),
        parse_doc_time(F.col("doc.date")).alias("order_ts"),
        F.col("doc.cost").alias("cost_text"),
        F.col("doc.order_items").alias("items"),
    )


def dds_timestamps(parsed_orders: DataFrame) -> DataFrame:
    """One row per distinct second at which a current order is CLOSED."""
    ts = (parsed_orders.where((F.col("status") == F.lit(CLOSED)) & F.col("order_ts").isNotNull())
          .select("order_ts").distinct())
    return ts.select(
        F.col("order_ts").alias("ts"),
        F.year("order_ts").cast("smallint").alias("year"),
        F.month("order_ts").cast("smallint").alias("month"),
        F.dayofmonth("order_ts").cast("smallint").alias("day"),
        F.date_format("order_ts", "HH:mm:ss").alias("time"),
        F.to_date("order_ts").alias("date"),
    )


def dds_orders(parsed_orders: DataFrame, restaurants: DataFrame, users: DataFrame,
               timestamps: DataFrame) -> DataFrame:
    """Orders whose restaurant, user and timestamp are all in the dimensions.

    Lookups are semi-joins, so a repeated dimension key never multiplies an
    order. Adaptive execution broadcasts a side that turns out small.
    """
    rest_keys = restaurants.select("restaurant_id").distinct()
    matched = (
        parsed_orders
        .join(rest_keys, "restaurant_id", "left_semi")
        .join(users.select("user_id"), "user_id", "left_semi")
        .join(timestamps.select(F.col("ts").alias("order_ts")), "order_ts", "left_semi")
    )
    return matched.select("order_key", F.col("status").alias("order_status"), "restaurant_id", "user_id", "order_ts")


def orders_waiting(parsed_orders: DataFrame, orders: DataFrame, restaurants: DataFrame, users: DataFrame,
                   timestamps: DataFrame) -> DataFrame:
    """Current orders absent from the order dimension, with the lookups they fail."""
    rest = restaurants.select("restaurant_id").distinct().withColumn("_r", F.lit(True))
    usr = users.select("user_id").distinct().withColumn("_u", F.lit(True))
    tss = timestamps.select(F.col("ts").alias("order_ts")).distinct().withColumn("_t", F.lit(True))
    absent = parsed_orders.join(orders.select("order_key"), "order_key", "left_anti")
    flagged = (absent.join(rest, "restaurant_id", "left").join(usr, "user_id", "left")
               .join(tss, "order_ts", "left"))
    return flagged.select(
        "order_key",
        F.col("status").alias("final_status"),
        F.col("_r").isNull().alias("no_restaurant"),
        F.col("_u").isNull().alias("no_user"),
        F.col("_t").isNull().alias("no_timestamp"),
    )


def order_lines(parsed_orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``order_items``, numbered from 1, with the ``keep`` columns of its order."""
    lines = parsed_orders.select("order_key", "order_ts", *keep, F.posexplode("items").alias("pos", "item"))
    return lines.select(
        *keep,
        "order_key",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("item.id").alias("product_id"),
        F.col("item.name").alias("product_name"),
        to_price(F.col("item.price")).alias("price"),
        to_number(F.col("item.quantity")).cast("decimal(19,5)").alias("quantity"),
        F.col("item.quantity").alias("quantity_text"),
        "order_ts",
    )


# ------------------------------------------------------------------- users

def dds_users(staged_users: DataFrame) -> DataFrame:
    """One row per current user document; text kept exactly as sent."""
    doc = parse_json("object_value", USER_DOC)
    return staged_users.select(doc.alias("d")).select(
        F.col("d._id").alias("user_id"), F.col("d.name").alias("user_name"), F.col("d.login").alias("user_login"))


# ------------------------------------------------------------- restaurants

def parse_restaurants(staged_restaurants: DataFrame) -> DataFrame:
    doc = parse_json("object_value", RESTAURANT_DOC)
    return staged_restaurants.select("object_id", "object_value", "update_ts", doc.alias("d"))


def dds_restaurants(staged_restaurants: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Restaurants with a name: active from the document's own update time,
    open-ended. Documents that share a restaurant id are one restaurant, as its
    latest document has it. ``keep`` carries extra staged columns along."""
    doc = parse_json("object_value", RESTAURANT_DOC)
    named = staged_restaurants.select(doc["_id"].alias("restaurant_id"), "update_ts", "object_value", *keep)
    latest = latest_by_key(named, ["restaurant_id"], ["update_ts", "object_value"])
    parsed = latest.select("restaurant_id", doc.alias("d"), *keep)
    return parsed.where(F.col("d.name").isNotNull()).select(
        "restaurant_id",
        F.col("d.name").alias("restaurant_name"),
        parse_doc_time(F.col("d.update_ts")).alias("active_from"),
        open_end().alias("active_to"),
        *keep,
    )


def restaurants_quarantine(staged_restaurants: DataFrame) -> DataFrame:
    parsed = parse_restaurants(staged_restaurants)
    return quarantine_rows(parsed.where(F.col("d.name").isNull()), "dds_restaurants", "null_name",
                           F.col("object_id"), F.col("object_value"))


def _restaurant_versions(restaurant_docs: DataFrame) -> DataFrame:
    """Distinct valid versions. Two texts of one time are two versions, since
    each may list products that the other lacks."""
    return restaurant_docs.where(is_json_object("object_value")).select("object_id", "update_ts", "object_value").distinct()


def _menu_elements(restaurant_docs: DataFrame, restaurants: DataFrame) -> DataFrame:
    versions = _restaurant_versions(restaurant_docs)
    parsed = versions.select("object_id", "update_ts", "object_value", parse_json("object_value", RESTAURANT_DOC).alias("d"))
    known = restaurants.select(F.col("restaurant_id").alias("_rid")).distinct()
    parsed = parsed.join(known, F.col("d._id") == F.col("_rid"), "left_semi")
    elements = parsed.select("object_id", "update_ts", "object_value", F.col("d._id").alias("restaurant_id"),
                             F.posexplode("d.menu").alias("pos", "item"))
    return elements.select(
        "object_id", "update_ts", "object_value", "restaurant_id", "pos",
        F.col("item._id").alias("product_id"),
        F.col("item.name").alias("product_name"),
        F.col("item.price").alias("price_text"),
        to_price(F.col("item.price")).alias("product_price"),
    )


def _bad_menu_item() -> Column:
    return (F.col("product_id").isNull() | F.col("product_price").isNull()
            | (F.col("product_price") < F.lit(0)))


def dds_products(restaurant_docs: DataFrame, restaurants: DataFrame) -> DataFrame:
    """One version per menu item per restaurant version; of versions with the same
    time, the greatest text that lists the product counts.

    ``active_to`` is the next version's ``active_from`` for the same product,
    or the open end. The window is partitioned by product, so each group holds
    only that product's few versions.
    """
    elements = _menu_elements(restaurant_docs, restaurants).where(~_bad_menu_item())
    latest_in_version = latest_by_key(elements, ["product_id", "update_ts"], ["object_value", "pos"],
                                      ["product_name", "product_price", "restaurant_id"])
    nxt = Window.partitionBy("product_id").orderBy("update_ts")
    return latest_in_version.select(
        "product_id",
        F.col("update_ts").alias("active_from"),
        "product_name",
        "product_price",
        "restaurant_id",
        F.coalesce(F.lead("update_ts").over(nxt), open_end()).alias("active_to"),
    )


def products_quarantine(restaurant_docs: DataFrame, restaurants: DataFrame) -> DataFrame:
    bad = _menu_elements(restaurant_docs, restaurants).where(_bad_menu_item())
    key = F.concat_ws("/", "object_id", (F.col("pos") + 1).cast("string"), micros_text(F.col("update_ts")))
    payload = F.to_json(F.struct("product_id", "product_name", "price_text"))
    return quarantine_rows(bad, "dds_products", "bad_menu_item", key, payload)


def current_menus(staged_restaurants: DataFrame) -> DataFrame:
    """Each restaurant's current menu; a product listed twice keeps its later entry."""
    parsed = parse_restaurants(staged_restaurants)
    items = parsed.select(F.col("object_id").alias("restaurant_id"), F.posexplode("d.menu").alias("pos", "item"))
    items = items.select("restaurant_id", "pos", F.col("item._id").alias("product_id"),
                         F.col("item.name").alias("product_name"), to_price(F.col("item.price")).alias("price"),
                         F.col("item.category").alias("category"))
    latest = latest_by_key(items, ["restaurant_id", "product_id"], ["pos"], ["product_name", "price", "category"])
    return latest.select("restaurant_id", "product_id", "product_name", "price", "category")


# ------------------------------------------------------------------- bonus

def bonus_payment_lines(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``product_payments`` element of every event whose payload
    is a JSON object with that array, whatever the event type. ``keep`` carries
    columns of the event along."""
    payload = parse_json("event_value", BONUS_PAYLOAD)
    parsed = (events.where(is_json_object("event_value"))
              .select("id", payload.alias("p"), *keep)
              .where(F.col("p.product_payments").isNotNull()))
    lines = parsed.select("id", *keep, F.col("p.order_id").alias("order_id"), F.col("p.user_id").alias("user_text"),
                          F.posexplode("p.product_payments").alias("pos", "pp"))
    return lines.select(
        *keep,
        F.col("id").alias("event_id"),
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "order_id",
        F.when(is_integer_text(F.col("user_text")), F.col("user_text").cast("bigint")).alias("user_id"),
        F.col("pp.product_id").alias("product_id"),
        to_bonus_5(F.col("pp.bonus_payment")).alias("bonus_payment"),
        to_bonus_5(F.col("pp.bonus_grant")).alias("bonus_grant"),
    )


# -------------------------------------------------------------------- fact

def whole_quantity() -> Column:
    q = F.col("quantity")
    return q.isNotNull() & (q == F.floor(q))


def fact_lines(parsed_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines of modelled orders."""
    return order_lines(parsed_orders.join(orders.select("order_key"), "order_key", "left_semi"))


def dds_product_sales_with_month(parsed_orders: DataFrame, orders: DataFrame, bonus_lines: DataFrame,
                                 products: DataFrame) -> DataFrame:
    """The sales fact with the order month, for writing by month partition.

    Each (order line, bonus line) pair of one order and product gives a row,
    so repeated lines multiply, as the source systems report them. Lines
    without a bonus line, or of unknown products, do not reach the fact.
    """
    lines = fact_lines(parsed_orders, orders).where(whole_quantity())
    bonus = bonus_lines.select(F.col("order_id").alias("order_key"), "product_id",
                               F.col("bonus_payment").alias("bp"), F.col("bonus_grant").alias("bg"))
    known = products.select("product_id").distinct()
    pairs = lines.join(bonus, ["order_key", "product_id"]).join(known, "product_id", "left_semi")
    return pairs.select(
        "order_key",
        "product_id",
        *fact_measures(F.col("bp"), F.col("bg")),
        month_key(F.col("order_ts")).alias("_month"),
    )


def fact_measures(bonus_payment: Column, bonus_grant: Column) -> list[Column]:
    """Count, price, total and bonuses of an order line with its bonus line, as the fact stores them."""
    count = F.col("quantity").cast("int")
    bonuses = {"bonus_payment": bonus_payment, "bonus_grant": bonus_grant}
    return [count.alias("count"), F.col("price"), (F.col("price") * count).cast("decimal(14,2)").alias("total_sum"),
            *(F.coalesce(value.cast("decimal(14,2)"), F.lit(0).cast("decimal(14,2)")).alias(name) for name, value in bonuses.items())]


FACT_COLUMNS = ["order_key", "product_id", "count", "price", "total_sum", "bonus_payment", "bonus_grant"]


def dds_product_sales(parsed_orders: DataFrame, orders: DataFrame, bonus_lines: DataFrame,
                      products: DataFrame) -> DataFrame:
    return dds_product_sales_with_month(parsed_orders, orders, bonus_lines, products).select(*FACT_COLUMNS)


def product_sales_quarantine(parsed_orders: DataFrame, orders: DataFrame) -> DataFrame:
    bad = order_lines(parsed_orders).where(~whole_quantity()).join(orders.select("order_key"), "order_key", "left_semi")
    key = F.concat_ws("/", "order_key", F.col("line_no").cast("string"))
    return quarantine_rows(bad, "dds_product_sales", "non_whole_quantity", key, F.col("quantity_text"))


def order_totals(fact: DataFrame) -> DataFrame:
    """Units, sales and processing fee per order that has fact rows."""
    agg = fact.groupBy("order_key").agg(F.sum("count").cast("bigint").alias("units"),
                                        F.sum("total_sum").alias("_t"))
    return agg.select(
        "order_key",
        "units",
        F.col("_t").cast("decimal(20,2)").alias("total_sum"),
        processing_fee(F.col("_t")).cast("decimal(22,4)").alias("order_processing_fee"),
    )


# ---------------------------------------------------------------- couriers

def _courier_name_ok() -> Column:
    return F.col("name").isNotNull() & (F.char_length("name") <= F.lit(COURIER_NAME_WIDTH))


def dds_couriers(staged_couriers: DataFrame) -> DataFrame:
    """Couriers with a name that fits the column; the staged name unchanged."""
    return staged_couriers.where(_courier_name_ok()).select("courier_id", F.col("name").alias("courier_name"))


def couriers_quarantine(staged_couriers: DataFrame) -> DataFrame:
    bad = staged_couriers.where(~_courier_name_ok())
    return quarantine_rows(bad, "dds_couriers", "null_or_long_name", F.col("courier_id"), F.col("name"))


DELIVERY_COLUMNS = ["order_id", "order_ts", "delivery_id", "courier_id", "delivery_ts", "rate", "sum", "tip_sum"]


def dds_deliveries_with_pull(staged_deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """Finished deliveries of known couriers, one per order: the delivery of
    the latest pull wins, ties to the greater delivery id."""
    done = staged_deliveries.where(F.col("delivery_ts").isNotNull())
    known = done.join(couriers.select("courier_id").distinct(), "courier_id", "left_semi")
    return latest_by_key(known, ["order_id"], ["fetched_at", "delivery_id"],
                         ["order_ts", "courier_id", "delivery_ts", "rate", "sum", "tip_sum"])


def dds_deliveries(staged_deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    return dds_deliveries_with_pull(staged_deliveries, couriers).select(*DELIVERY_COLUMNS)


def deliveries_quarantine(staged_deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    done = staged_deliveries.where(F.col("delivery_ts").isNotNull())
    unknown = done.join(couriers.select("courier_id").distinct(), "courier_id", "left_anti")
    return quarantine_rows(unknown, "dds_deliveries", "unknown_courier", F.col("delivery_id"), F.col("courier_id"))
