"""Declared schemas: raw feeds, JSON payloads and the warehouse tables.

Nothing is inferred. Feeds are read with these schemas, payloads are parsed
with them, and the warehouse layers are created from ``WAREHOUSE_TABLES``.
"""

from __future__ import annotations

from dataclasses import dataclass

# ---------------------------------------------------------------- raw feeds

RAW_FEEDS: dict[str, str] = {
    "bonus_ranks": "id BIGINT, name STRING, bonus_percent DECIMAL(19,5), min_payment_threshold DECIMAL(19,5)",
    "bonus_users": "id BIGINT, order_user_id STRING",
    "bonus_outbox": "id BIGINT, event_ts TIMESTAMP_NTZ, event_type STRING, event_value STRING",
    "restaurant_docs": "object_id STRING, object_value STRING, update_ts TIMESTAMP_NTZ",
    "user_docs": "object_id STRING, object_value STRING, update_ts TIMESTAMP_NTZ",
    "order_docs": "object_id STRING, object_value STRING, update_ts TIMESTAMP_NTZ",
    "courier_feed": "_id STRING, name STRING, fetched_at TIMESTAMP_NTZ",
    "delivery_feed": (
        "order_id STRING, order_ts TIMESTAMP_NTZ, delivery_id STRING, courier_id STRING, address STRING, "
        "delivery_ts TIMESTAMP_NTZ, rate INT, sum INT, tip_sum INT, fetched_at TIMESTAMP_NTZ"
    ),
}

# Column that tells when a row arrived, per feed.
ARRIVAL_COLUMN: dict[str, str] = {
    "bonus_ranks": "id",
    "bonus_users": "id",
    "bonus_outbox": "event_ts",
    "restaurant_docs": "update_ts",
    "user_docs": "update_ts",
    "order_docs": "update_ts",
    "courier_feed": "fetched_at",
    "delivery_feed": "fetched_at",
}


# ----------------------------------------------------------- JSON payloads
# Numbers inside documents arrive either as JSON numbers or as numeric text
# ("60.5", "2"), so they are read as text and converted with try_cast. A bad
# number then spoils only its own field, never the rest of the document.

USER_DOC = "_id STRING, name STRING, login STRING, update_ts STRING"

MENU_ITEM = "_id: STRING, name: STRING, price: STRING, category: STRING"
RESTAURANT_DOC = f"_id STRING, name STRING, update_ts STRING, menu ARRAY<STRUCT<{MENU_ITEM}>>"

ORDER_ITEM = "id: STRING, name: STRING, price: STRING, quantity: STRING"
ORDER_DOC = (
    "_id STRING, restaurant STRUCT<id: STRING>, user STRUCT<id: STRING>, date STRING, "
    f"final_status STRING, cost STRING, update_ts STRING, order_items ARRAY<STRUCT<{ORDER_ITEM}>>"
)

# What the detail loads use of an order. A number read as text is slow to parse, so those not needed are left out.
ORDER_FIELDS = (
    "_id STRING, restaurant STRUCT<id: STRING>, user STRUCT<id: STRING>, date STRING, "
    f"final_status STRING, order_items ARRAY<STRUCT<{ORDER_ITEM}>>"
)

PRODUCT_PAYMENT = "product_id: STRING, bonus_payment: STRING, bonus_grant: STRING"
BONUS_PAYLOAD = f"user_id STRING, order_id STRING, product_payments ARRAY<STRUCT<{PRODUCT_PAYMENT}>>"

PAYMENT_FIELDS = f"order_id STRING, product_payments ARRAY<STRUCT<{PRODUCT_PAYMENT}>>"

RANK_PAYLOAD = "user_id STRING, rank_id STRING, rank_name STRING"

# ------------------------------------------------------- warehouse tables


@dataclass(frozen=True)
class TableSpec:
    """One warehouse table: its layer, columns and partition columns.

    Partition columns come last in ``columns``. Upserted tables are partitioned
    by a hash bucket of their key, time-based tables by month, so a load
    rewrites only the partitions it touches. Staged rows carry ``_batch``, the
    load run that last changed them, which the detail loads use as their
    cursor.

    A table with ``keys`` is merged on read. Loads only append versions to it,
    and the current row of a key is its greatest by ``order``. All versions of
    a key lie in the ``_month`` in which the key was first seen. ``_revises`` marks
    versions of keys that were there before; months without them need no merging.
    """

    layer: str
    name: str
    columns: str
    partitions: tuple[str, ...]
    keys: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    @property
    def qualified(self) -> str:
        return f"{self.layer}.{self.name}"


_DOC = "object_id STRING, object_value STRING, update_ts TIMESTAMP_NTZ"

# Columns of texts and ids that hardly repeat. Parquet would collect a dictionary of them and then give it up.
DISTINCT_COLUMNS = ("object_id", "object_value", "event_value", "delivery_id", "order_id", "order_key", "_order_id",
                    "_order_key", "_digest")

WAREHOUSE_TABLES: tuple[TableSpec, ...] = (
    # staging
    TableSpec("stg", "srv_wf_settings", "workflow_settings STRING, workflow_key STRING", ("workflow_key",)),
    TableSpec("stg", "bonussystem_ranks",
              "id BIGINT, name STRING, bonus_percent DECIMAL(19,5), min_payment_threshold DECIMAL(19,5), "
              "_digest BINARY, _batch BIGINT, _bucket INT", ("_bucket",)),
    TableSpec("stg", "bonussystem_users", "id BIGINT, order_user_id STRING, _digest BINARY, _batch BIGINT, _bucket INT",
              ("_bucket",)),
    TableSpec("stg", "bonussystem_events",
              "id BIGINT, event_ts TIMESTAMP_NTZ, event_type STRING, event_value STRING, _order_id STRING, "
              f"_payments ARRAY<STRUCT<{PRODUCT_PAYMENT}>>, _revises BOOLEAN, _digest BINARY, _batch BIGINT, _month STRING", ("_month",), keys=("id",), order=("_batch",)),
    TableSpec("stg", "ordersystem_restaurants", f"{_DOC}, _digest BINARY, _batch BIGINT, _bucket INT", ("_bucket",)),
    # Every distinct valid restaurant version, for the product versions.
    TableSpec("stg", "ordersystem_restaurant_versions", f"{_DOC}, _digest BINARY, _batch BIGINT, _bucket INT", ("_bucket",)),
    TableSpec("stg", "ordersystem_users", f"{_DOC}, _digest BINARY, _batch BIGINT, _bucket INT", ("_bucket",)),
    TableSpec("stg", "ordersystem_orders",
              f"{_DOC}, _order_id STRING, _order_month STRING, _restaurant_id STRING, _user_id STRING, "
              f"_order_key STRING, _order_ts TIMESTAMP_NTZ, _status STRING, _items ARRAY<STRUCT<{ORDER_ITEM}>>, "
              "_revises BOOLEAN, _digest BINARY, _batch BIGINT, _month STRING", ("_month",),
              keys=("object_id",), order=("update_ts", "object_value")),
    TableSpec("stg", "api_couriers",
              "courier_id STRING, name STRING, fetched_at TIMESTAMP_NTZ, _digest BINARY, _batch BIGINT, _bucket INT", ("_bucket",)),
    TableSpec("stg", "api_deliveries",
              "delivery_id STRING, order_id STRING, order_ts TIMESTAMP_NTZ, courier_id STRING, address STRING, "
              "delivery_ts TIMESTAMP_NTZ, rate INT, sum INT, tip_sum INT, fetched_at TIMESTAMP_NTZ, "
              "_revises BOOLEAN, _digest BINARY, _batch BIGINT, _month STRING", ("_month",), keys=("delivery_id",),
              order=("fetched_at", "delivery_ts", "rate", "order_id", "order_ts", "courier_id", "address", "sum", "tip_sum")),
    TableSpec("stg", "srv_quarantine",
              "reason STRING, record_key STRING, payload STRING, quarantined_at TIMESTAMP_NTZ, load STRING",
              ("load",)),
    # detail
    TableSpec("dds", "srv_wf_settings", "workflow_settings STRING, workflow_key STRING", ("workflow_key",)),
    # Dimension rows carry ``_batch``, the run that first added their key.
    TableSpec("dds", "dm_users", "user_id STRING, user_name STRING, user_login STRING, _batch BIGINT, _bucket INT",
              ("_bucket",)),
    TableSpec("dds", "dm_restaurants",
              "restaurant_id STRING, restaurant_name STRING, active_from TIMESTAMP_NTZ, active_to TIMESTAMP_NTZ, "
              "_batch BIGINT, _bucket INT", ("_bucket",)),
    TableSpec("dds", "dm_timestamps",
              "ts TIMESTAMP_NTZ, year SMALLINT, month SMALLINT, day SMALLINT, time STRING, date DATE, _month STRING",
              ("_month",)),
    TableSpec("dds", "dm_products",
              "product_id STRING, active_from TIMESTAMP_NTZ, product_name STRING, product_price DECIMAL(14,2), "
              "restaurant_id STRING, active_to TIMESTAMP_NTZ, _batch BIGINT, _bucket INT", ("_bucket",)),
    TableSpec("dds", "dm_orders",
              "order_key STRING, order_status STRING, restaurant_id STRING, user_id STRING, "
              "order_ts TIMESTAMP_NTZ, _month STRING", ("_month",)),
    TableSpec("dds", "fct_product_sales",
              "order_key STRING, product_id STRING, count INT, price DECIMAL(14,2), total_sum DECIMAL(14,2), "
              "bonus_payment DECIMAL(14,2), bonus_grant DECIMAL(14,2), _month STRING", ("_month",)),
    TableSpec("dds", "dm_couriers", "courier_id STRING, courier_name STRING, _bucket INT", ("_bucket",)),
    TableSpec("dds", "dm_deliveries",
              "order_id STRING, order_ts TIMESTAMP_NTZ, delivery_id STRING, courier_id STRING, "
              "delivery_ts TIMESTAMP_NTZ, rate INT, sum INT, tip_sum INT, fetched_at TIMESTAMP_NTZ, _bucket INT",
              ("_bucket",)),
    TableSpec("dds", "order_key_map", "order_key STRING, order_id BIGINT, _bucket INT", ("_bucket",)),
    # marts
    TableSpec("cdm", "srv_wf_settings", "workflow_settings STRING, workflow_key STRING", ("workflow_key",)),
    TableSpec("cdm", "dm_settlement_report",
              "restaurant_id STRING, settlement_date DATE, restaurant_name STRING, orders_count INT, "
              "orders_total_sum DECIMAL(14,2), orders_bonus_payment_sum DECIMAL(14,2), "
              "orders_bonus_granted_sum DECIMAL(14,2), order_processing_fee DECIMAL(14,2), "
              "restaurant_reward_sum DECIMAL(14,2), settlement_month STRING", ("settlement_month",)),
    TableSpec("cdm", "dm_courier_ledger",
              "courier_id STRING, courier_name STRING, orders_count INT, orders_total_sum DECIMAL(15,2), "
              "rate_avg DECIMAL(3,2), order_processing_fee DECIMAL(15,2), courier_order_sum DECIMAL(15,2), "
              "courier_tips_sum DECIMAL(15,2), courier_reward_sum DECIMAL(15,2), settlement_year INT, "
              "settlement_month INT", ("settlement_year", "settlement_month")),
)


def split_columns(ddl: str) -> list[str]:
    """Split a column list at its top-level commas (not those inside types)."""
    parts, depth, current = [], 0, []
    for ch in ddl:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(current).strip())
            current = []
        else:
            current.append(ch)
    parts.append("".join(current).strip())
    return parts


def table_columns(spec: TableSpec) -> list[str]:
    """Column names of a table, in declared order."""
    return [part.split(" ", 1)[0] for part in split_columns(spec.columns)]
