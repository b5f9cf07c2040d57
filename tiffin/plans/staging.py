"""Staging loads: raw feeds to one current row per source key.

Each function reduces a feed (or a batch of it) to the row a last-write-wins
upsert would leave. Because the reduction is a per-key maximum, loading a feed
in one batch, in several, or twice gives the same staged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.jsonfields import is_json_object
from tiffin.operators.latest import latest_by_key

DOC_COLUMNS = ["object_id", "object_value", "update_ts"]
RANK_COLUMNS = ["id", "name", "bonus_percent", "min_payment_threshold"]
EVENT_COLUMNS = ["id", "event_ts", "event_type", "event_value"]
COURIER_COLUMNS = ["courier_id", "name"]
DELIVERY_COLUMNS = ["delivery_id", "order_id", "order_ts", "courier_id", "address", "delivery_ts", "rate", "sum",
                    "tip_sum"]


def valid_documents(docs: DataFrame) -> DataFrame:
    """Document rows whose text is a JSON object."""
    return docs.where(is_json_object("object_value"))


def malformed_documents(docs: DataFrame) -> DataFrame:
    """Distinct document rows whose text is not a JSON object (quarantined)."""
    return docs.where(~is_json_object("object_value")).select(*DOC_COLUMNS).distinct()


def stage_documents(docs: DataFrame) -> DataFrame:
    """Latest valid version per ``object_id``: greatest ``update_ts`` (full
    microsecond precision), ties to the greatest text in byte order."""
    latest = latest_by_key(valid_documents(docs).select(*DOC_COLUMNS), ["object_id"], ["update_ts", "object_value"])
    return latest.select(*DOC_COLUMNS)


def stage_bonus_ranks(ranks: DataFrame) -> DataFrame:
    """Loyalty ranks, one row per id, values exactly as given."""
    return latest_by_key(ranks.select(*RANK_COLUMNS), ["id"], RANK_COLUMNS[1:])


def stage_bonus_users(users: DataFrame) -> DataFrame:
    """Loyalty user to order-system user map, one row per loyalty id."""
    return latest_by_key(users.select("id", "order_user_id"), ["id"], ["order_user_id"])


def stage_bonus_events(events: DataFrame) -> DataFrame:
    """Every outbox event, one row per id, payload kept as unparsed text."""
    return latest_by_key(events.select(*EVENT_COLUMNS), ["id"], EVENT_COLUMNS[1:])


def stage_couriers_with_pull(feed: DataFrame) -> DataFrame:
    """One row per courier: the name of its latest pull (ties to the greatest
    non-NULL name), with that pull's time."""
    renamed = feed.select(F.col("_id").alias("courier_id"), "name", "fetched_at")
    return latest_by_key(renamed, ["courier_id"], ["fetched_at", "name"])


def stage_couriers(feed: DataFrame) -> DataFrame:
    return stage_couriers_with_pull(feed).select(*COURIER_COLUMNS)


def stage_deliveries_with_pull(feed: DataFrame) -> DataFrame:
    """One row per delivery id from its latest pull; ties on the pull time go
    to the later delivery time (NULL lowest), then the higher rate."""
    order = ["fetched_at", "delivery_ts", "rate", "order_id", "order_ts", "courier_id", "address", "sum", "tip_sum"]
    return latest_by_key(feed.select("delivery_id", *order), ["delivery_id"], order)


def stage_deliveries(feed: DataFrame) -> DataFrame:
    return stage_deliveries_with_pull(feed).select(*DELIVERY_COLUMNS)
