"""The persisted warehouse and its incremental refresh.

A refresh run takes a batch of raw feed rows and carries it through three
layers:

1. **Staging.** Each feed's batch is reduced to one row per source key. Orders,
   bonus events and deliveries are appended to the month in which their key was
   first seen, and merged when they are read, so a load writes as much as
   arrived, and reads the texts of the months it works on. The small feeds are
   merged into the key buckets the batch touches. Every staged row carries
   ``_batch``, the run that brought it.
   The load's cursor (its high-water mark in the source) is saved only after
   the rows are written, so a run stopped in between simply repeats the
   idempotent merge.
2. **Detail.** Each detail load keeps its own cursor: the last staging batch
   it consumed. Dimensions are upserted by bucket. The sales model (time
   dimension, orders, fact) is rebuilt for the *months touched* by the new
   staged rows: the months of changed orders (old and new), of orders named by
   new bonus events, and of waiting orders whose missing restaurant, user or
   product has now arrived.
3. **Marts.** The settlement is rewritten for the touched months and the
   ledger for those months plus the months of orders whose delivery or courier
   changed. A month left without rows is dropped.

Recomputing whole months from the layer below keeps retractions right (an
order cancelled later leaves its day, a moved order leaves its old month)
without tracking deltas, and leaves untouched months as they are.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Callable, Collection, Iterable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.jsonfields import is_json_object, parse_json, to_bonus_5
from tiffin.functions.timefields import micros_between, micros_text, month_key, ntz_literal, open_end, parse_doc_time
from tiffin.operators.keys import duplicate_ids, new_surrogate_keys
from tiffin.operators.latest import latest_by_key
from tiffin.plans import marts, model, staging
from tiffin.schemas import ORDER_FIELDS, PAYMENT_FIELDS, USER_DOC
from tiffin.session import shared_folder
from tiffin.sources.catalog import WarehouseTables, bucket_of
from tiffin.sources.feeds import Feeds, read_feed

DEFAULT_BUCKETS = 16
_EPOCH = dt.datetime(1970, 1, 1)
# Partition of rows without a readable date.
NO_MONTH = "none"
# Deliveries are built anew when more than this share of the staged rows has changed.
REBUILD_SHARE = 0.25

_LOG = logging.getLogger(__name__)

STAGE_LOADS = ("stage_bonus_ranks", "stage_bonus_users", "stage_bonus_events", "stage_restaurant_docs",
               "stage_user_docs", "stage_order_docs", "stage_couriers", "stage_deliveries")
DETAIL_LOADS = ("dds_users", "dds_restaurants", "dds_products", "dds_couriers", "dds_deliveries", "dds_sales")
ALL_LOADS = STAGE_LOADS + DETAIL_LOADS + ("settlement_report", "courier_ledger")
MART_LOADS = ("settlement_report", "courier_ledger")

# Feed read by each staging load, its cursor field and the source column the
# cursor is compared with.
STAGE_SOURCES = {
    "stage_bonus_ranks": ("bonus_ranks", "last_loaded_id", "id"),
    "stage_bonus_users": ("bonus_users", "users_loaded_id", "id"),
    "stage_bonus_events": ("bonus_outbox", "events_loaded_id", "id"),
    "stage_restaurant_docs": ("restaurant_docs", "last_loaded_ts", "update_ts"),
    "stage_user_docs": ("user_docs", "last_loaded_ts", "update_ts"),
    "stage_order_docs": ("order_docs", "last_loaded_ts", "update_ts"),
    "stage_couriers": ("courier_feed", "last_loaded_ts", "fetched_at"),
    "stage_deliveries": ("delivery_feed", "last_loaded_ts", "fetched_at"),
}

# Staging table each detail load consumes.
STAGED_TABLE = {
    "stage_bonus_ranks": "stg.bonussystem_ranks",
    "stage_bonus_users": "stg.bonussystem_users",
    "stage_bonus_events": "stg.bonussystem_events",
    "stage_restaurant_docs": "stg.ordersystem_restaurants",
    "stage_user_docs": "stg.ordersystem_users",
    "stage_order_docs": "stg.ordersystem_orders",
    "stage_couriers": "stg.api_couriers",
    "stage_deliveries": "stg.api_deliveries",
}


SALES_SOURCES = ("stage_order_docs", "stage_bonus_events", "stage_user_docs", "stage_restaurant_docs")

# Staging loads whose changes each detail and mart load works from.
LOAD_SOURCES = {
    "dds_users": ("stage_user_docs",),
    "dds_restaurants": ("stage_restaurant_docs",),
    "dds_products": ("stage_restaurant_docs",),
    "dds_couriers": ("stage_couriers",),
    "dds_deliveries": ("stage_deliveries", "stage_couriers"),
    "dds_sales": SALES_SOURCES,
    "settlement_report": SALES_SOURCES,
    "courier_ledger": SALES_SOURCES + ("stage_deliveries", "stage_couriers"),
}


class LoadInterrupted(RuntimeError):
    """Raised by a load told to stop after writing its rows, before its cursor."""


def _time_text(value) -> str:
    return value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, dt.datetime) else str(value)


def _is_time_cursor(field: str) -> bool:
    return field.endswith("_ts")


class Warehouse:
    """The warehouse under ``root``; see the module docstring for the flow.

    ``buckets`` sets how many key buckets the upserted tables are split into
    (more for larger tables, so a batch rewrites a smaller share of each). The
    number is kept with a new warehouse; an existing one can't be opened with another.
    ``stop_after_write`` names loads that should stop once, after writing
    their rows and before saving their cursor, as a crash would.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None, name: str | None = None,
                 stop_after_write: Iterable[str] = ()):
        self.spark = spark
        self.tables = WarehouseTables(spark, root, name)
        self.tables.create_layers()
        self.stop_after_write = set(stop_after_write)
        self._check_counts: dict[str, dict[str, int]] = {}
        self._cursor_cache: dict[str, dict[str, dict]] = {}
        self._months_cache: dict[tuple, set[str]] = {}
        self.buckets = self._settle_buckets(buckets)
        shared_folder(spark)

    def _settle_buckets(self, wanted: int | None) -> int:
        """The bucket count the tables were made with; rows would double under another."""
        saved = self.cursor("stg", "warehouse").get("buckets")
        if saved is None:
            saved = wanted or DEFAULT_BUCKETS
            self._save_cursor("stg", "warehouse", {"buckets": saved})
        if wanted not in (None, saved):
            raise ValueError(f"this warehouse has {saved} buckets, not {wanted}")
        return saved

    # ------------------------------------------------------------ cursors
    def _cursor_table(self, layer: str) -> str:
        return f"{layer}.srv_wf_settings"

    def cursors(self, layer: str = "stg") -> dict[str, dict]:
        """Saved cursors of a layer, read once per run and kept in step with commits."""
        if layer not in self._cursor_cache:
            rows = self.tables.read(self._cursor_table(layer)).collect()
            self._cursor_cache[layer] = {r["workflow_key"]: json.loads(r["workflow_settings"]) for r in rows}
        return self._cursor_cache[layer]

    def cursor(self, layer: str, workflow: str) -> dict:
        return self.cursors(layer).get(workflow, {})

    def _commit(self, layer: str, workflow: str, settings: dict) -> None:
        """Save a load's cursor after its rows are written (or stop there)."""
        if workflow in self.stop_after_write:
            self.stop_after_write.discard(workflow)
            raise LoadInterrupted(workflow)
        self._save_cursor(layer, workflow, settings)

    def _save_cursor(self, layer: str, workflow: str, settings: dict) -> None:
        if self.cursor(layer, workflow) == settings:
            return
        row = self.spark.createDataFrame([(json.dumps(settings, sort_keys=True), workflow)],
                                         "workflow_settings string, workflow_key string")
        self.tables.write(self._cursor_table(layer), row)
        self.cursors(layer)[workflow] = settings

    def begin_batch(self) -> int:
        """Number a new load run; staged rows it changes carry this number."""
        return self._next_batch()

    def _next_batch(self) -> int:
        """Number the run; staged rows it changes carry this number."""
        self._cursor_cache.clear()
        self._months_cache.clear()
        batch = self.cursor("stg", "load_batch").get("last_batch", 0) + 1
        self._save_cursor("stg", "load_batch", {"last_batch": batch})
        return batch

    # ----------------------------------------------------------- entries
    def scheduled_run(self, folder: str) -> None:
        """One scheduled run: read each feed past its saved cursor, then load."""
        self.load(self.pending_feeds(folder))

    def pending_feeds(self, folder: str) -> Feeds:
        """Feed rows beyond each staging load's saved cursor (pushed to the scan)."""
        saved = self.cursors("stg")
        picked = {}
        for load, (feed, field, column) in STAGE_SOURCES.items():
            df = read_feed(self.spark, folder, feed)
            value = saved.get(load, {}).get(field)
            if value is not None:
                if _is_time_cursor(field):
                    value = dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S.%f")
                df = df.where(F.col(column) > ntz_literal(value))
            picked[feed] = df
        return Feeds(**picked)

    def load(self, feeds: Feeds, loads: Collection[str] = DETAIL_LOADS + MART_LOADS) -> None:
        """Carry one batch of feed rows through staging and the named detail and mart loads."""
        batch = self._next_batch()
        self.stage(feeds, batch)
        self.model(loads)

    # ----------------------------------------------------------- staging
    def _bucketed(self, df: DataFrame, key: str) -> DataFrame:
        return df.withColumn("_bucket", bucket_of(F.col(key), self.buckets))

    def _merge(self, table: str, batch_rows: DataFrame, keys: list[str], order: list[str]) -> None:
        """Merge batch rows into the touched buckets of a staging table.

        Rows the table already holds are left out first, so what is sent again
        rewrites nothing and does not count as a change.
        """
        batch_rows = self._unseen(table, batch_rows).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [r[0] for r in batch_rows.select("_bucket").distinct().collect()]
            if not touched:
                return
            current = self.tables.read(table).where(F.col("_bucket").isin(touched))
            cols = current.columns
            merged = latest_by_key(current.unionByName(batch_rows.select(*cols)), keys, order)
            self.tables.write(table, merged.select(*cols))
        finally:
            batch_rows.unpersist()

    def _unseen(self, table: str, batch_rows: DataFrame) -> DataFrame:
        """Batch rows that differ from every row of the table, with their ``_digest``.

        The digest stands for all columns that came with the feed, nulls included.
        The table keeps it, so only two narrow columns of what is held are read.
        """
        held = self.tables.read(table)
        return batch_rows.withColumn("_digest", _digest(held.dtypes)).join(
            held.select("_bucket", "_digest"), ["_bucket", "_digest"], "left_anti")

    def _append(self, table: str, batch_rows: DataFrame, month: Column, sent: DataFrame,
                parse: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Add the versions that a table merged on read does not hold yet.

        A new key goes to ``month``, a known one to the month that holds its other
        versions. Only the key, month and digest of what is held are read for that, of the
        keys in ``sent``; an empty table is not looked into.
        ``parse`` adds the columns that are worked out from a text; rows sent again are
        left out before.
        """
        spec, held = self.tables.specs[table], self.tables.versions(table)
        keys = list(spec.keys)
        rows = batch_rows.withColumn("_digest", _digest(held.dtypes))
        if held.isEmpty():
            fresh = rows.withColumn("_home", F.lit(None).cast("string"))
        else:
            # Where the last load wins, a value that returns is a change; otherwise the row's own time decides.
            seen = F.array(F.max_by("_digest", "_batch")) if spec.order == ("_batch",) else F.collect_set("_digest")
            known = held.join(sent.select(*keys), keys, "left_semi").groupBy(*keys).agg(
                F.min("_month").alias("_home"), seen.alias("_seen"))
            fresh = rows.join(known, keys, "left").where(
                ~F.coalesce(F.array_contains("_seen", F.col("_digest")), F.lit(False)))
        fresh = parse(fresh.withColumn("_revises", F.col("_home").isNotNull()))
        self.tables.append(table, fresh.withColumn("_month", F.coalesce("_home", month, F.lit(NO_MONTH))))

    def _high_water(self, df: DataFrame, column: str):
        return df.agg(F.max(column)).first()[0]

    def _save_stage_cursor(self, load: str, batch_max) -> None:
        _, field, _ = STAGE_SOURCES[load]
        previous = self.cursor("stg", load).get(field)
        if batch_max is None:
            if previous is None:
                return
            value = previous
        elif _is_time_cursor(field):
            value = _time_text(batch_max)
            if previous is not None and previous > value:
                value = previous
        else:
            value = int(batch_max) if previous is None else max(int(batch_max), int(previous))
        self._commit("stg", load, {field: value})

    def stage(self, feeds: Feeds, batch: int) -> None:
        """Merge feed rows into staging. A feed without rows leaves its table and cursor alone."""
        feeds = Feeds(**{name: df for name, df in feeds.items() if not df.isEmpty()})
        stamp = F.lit(batch).cast("bigint").alias("_batch")
        if feeds.bonus_ranks is not None:
            rows = self._bucketed(staging.stage_bonus_ranks(feeds.bonus_ranks).select("*", stamp), "id")
            self._merge("stg.bonussystem_ranks", rows, ["id"], ["_batch"])
            self._save_stage_cursor("stage_bonus_ranks", self._high_water(feeds.bonus_ranks, "id"))
        if feeds.bonus_users is not None:
            rows = self._bucketed(staging.stage_bonus_users(feeds.bonus_users).select("*", stamp), "id")
            self._merge("stg.bonussystem_users", rows, ["id"], ["_batch"])
            self._save_stage_cursor("stage_bonus_users", self._high_water(feeds.bonus_users, "id"))
        if feeds.bonus_outbox is not None:
            events = staging.stage_bonus_events(feeds.bonus_outbox)
            self._append("stg.bonussystem_events", events.select("*", stamp), month_key(F.col("event_ts")),
                         feeds.bonus_outbox, _parsed_events)
            self._save_stage_cursor("stage_bonus_events", self._high_water(feeds.bonus_outbox, "id"))
        if feeds.restaurant_docs is not None:
            self._stage_documents(feeds.restaurant_docs, "stage_restaurant_docs", "stg.ordersystem_restaurants",
                                  stamp, versions_table="stg.ordersystem_restaurant_versions")
        if feeds.user_docs is not None:
            self._stage_documents(feeds.user_docs, "stage_user_docs", "stg.ordersystem_users", stamp)
        if feeds.order_docs is not None:
            self._stage_orders(feeds.order_docs, stamp)
        if feeds.courier_feed is not None:
            rows = self._bucketed(staging.stage_couriers_with_pull(feeds.courier_feed).select("*", stamp),
                                  "courier_id")
            self._merge("stg.api_couriers", rows, ["courier_id"], ["fetched_at", "name"])
            self._save_stage_cursor("stage_couriers", self._high_water(feeds.courier_feed, "fetched_at"))
        if feeds.delivery_feed is not None:
            self._append("stg.api_deliveries", staging.stage_deliveries_with_pull(feeds.delivery_feed).select("*", stamp),
                         month_key(F.col("order_ts")), feeds.delivery_feed)
            self._save_stage_cursor("stage_deliveries", self._high_water(feeds.delivery_feed, "fetched_at"))

    def _flagged(self, docs: DataFrame) -> DataFrame:
        """The batch with its JSON validity worked out once and kept, since
        quarantine, merge and cursor all read it."""
        return _with_validity(docs).persist(StorageLevel.MEMORY_AND_DISK)

    def _quarantine_malformed(self, flagged: DataFrame, load: str) -> None:
        bad = flagged.where(~F.col("_valid")).select(*staging.DOC_COLUMNS).distinct()
        key = F.concat_ws("@", "object_id", micros_text(F.col("update_ts")))
        self.quarantine(model.quarantine_rows(bad, load, "malformed_json", key, F.col("object_value")), [load])

    @staticmethod
    def _latest_valid(flagged: DataFrame) -> DataFrame:
        valid = flagged.where(F.col("_valid")).select(*staging.DOC_COLUMNS)
        return latest_by_key(valid, ["object_id"], ["update_ts", "object_value"]).select(*staging.DOC_COLUMNS)

    def _stage_documents(self, docs: DataFrame, load: str, table: str, stamp: Column,
                         versions_table: str | None = None) -> None:
        flagged = self._flagged(docs)
        try:
            self._quarantine_malformed(flagged, load)
            latest = self._bucketed(self._latest_valid(flagged).select("*", stamp), "object_id")
            self._merge(table, latest, ["object_id"], ["update_ts", "object_value"])
            if versions_table is not None:
                versions = flagged.where(F.col("_valid")).select(*staging.DOC_COLUMNS).distinct()
                self._merge(versions_table, self._bucketed(versions.select("*", stamp), "object_id"),
                            ["object_id", "update_ts", "object_value"], [])
            self._save_stage_cursor(load, self._high_water(flagged.where(F.col("_valid")), "update_ts"))
        finally:
            flagged.unpersist()

    def _stage_orders(self, docs: DataFrame, stamp: Column) -> None:
        """Stage order documents with their parsed fields, from which the detail loads
        find the months a change touches and build the sales model."""
        load, table = "stage_order_docs", "stg.ordersystem_orders"
        # Keeping all texts at hand costs more than checking them twice.
        flagged = _with_validity(docs)
        self._quarantine_malformed(flagged, load)
        self._append(table, self._latest_valid(flagged).select("*", stamp), F.col("_order_month"), docs, _parsed_orders)
        # The latest valid document of each order is held now, so its time need not be looked for among the texts.
        self._save_stage_cursor(load, self._high_water(self.tables.versions(table), "update_ts"))

    # ------------------------------------------------------------ detail
    def _consumed(self, load: str, source: str) -> int:
        return int(self.cursor("dds" if load.startswith("dds") else "cdm", load).get(source, 0))

    def _changed(self, load: str, source: str) -> DataFrame:
        """Staged rows of ``source`` that came since ``load`` last consumed it."""
        return self.tables.versions(STAGED_TABLE[source]).where(F.col("_batch") > F.lit(self._consumed(load, source)))

    def _latest_batches(self) -> dict[str, int]:
        """The last run that changed each staging table."""
        # A version older than the restaurant's latest is a change too: it has products.
        tables = {**STAGED_TABLE, "stage_restaurant_docs": "stg.ordersystem_restaurant_versions"}
        found = reduce(DataFrame.union, [self.tables.versions(table).agg(F.max("_batch")).select(F.lit(source), "*")
                                         for source, table in tables.items()])
        return {source: int(batch or 0) for source, batch in found.collect()}

    def _commit_load(self, load: str, latest: dict[str, int]) -> None:
        layer = "dds" if load.startswith("dds") else "cdm"
        settings = {source: latest[source] for source in LOAD_SOURCES[load]}
        if self._check_counts.get(load):
            settings["checks"] = self._check_counts.pop(load)
        self._commit(layer, load, settings)

    def _check(self, load: str, rule: str, violations: DataFrame) -> None:
        """Count rows breaking a declared range rule. The rows are kept (the
        figures are what the sources say) and the count is logged and saved
        with the load's cursor, so a breach is visible without stopping the
        whole refresh."""
        found = violations.count()
        if found:
            _LOG.warning("%s: %d rows break rule %s", load, found, rule)
            self._check_counts.setdefault(load, {})[rule] = found

    def model(self, loads: Collection[str] = DETAIL_LOADS + MART_LOADS) -> None:
        """Bring the named detail and mart loads up to date with staging.

        Every load works from the staged rows changed since its own cursor and
        from the current tables, so a run stopped anywhere is completed by the
        next one.
        """
        if not loads:
            return
        latest = self._latest_batches()
        steps = {"dds_users": self._users, "dds_restaurants": self._restaurants, "dds_products": self._products,
                 "dds_couriers": self._couriers, "dds_deliveries": self._deliveries, "dds_sales": self._sales,
                 "settlement_report": self._settlement, "courier_ledger": self._ledger}
        for load, step in steps.items():
            if load in loads and any(latest[source] > self._consumed(load, source) for source in LOAD_SOURCES[load]):
                step(latest)

    @staticmethod
    def _keys(values) -> list:
        return [r[0] for r in values.collect()]

    def _touched_buckets(self, changed: DataFrame, col: str = "_bucket") -> list[int]:
        return self._keys(changed.select(col).distinct())

    def _users(self, latest) -> None:
        """Upsert users of changed staged documents, by bucket; a user keeps
        the batch in which it first appeared."""
        load, source = "dds_users", "stage_user_docs"
        touched = self._touched_buckets(self._changed(load, source))
        if touched:
            staged = self.tables.read(STAGED_TABLE[source]).where(F.col("_bucket").isin(touched))
            doc = parse_json("object_value", USER_DOC)
            users = staged.select(doc["_id"].alias("user_id"), doc["name"].alias("user_name"),
                                  doc["login"].alias("user_login"), "_batch", "_bucket")
            before = self.tables.read("dds.dm_users").where(F.col("_bucket").isin(touched)).groupBy(
                "user_id").agg(F.min("_batch").alias("_first"))
            users = users.join(before, "user_id", "left").withColumn("_batch", F.coalesce("_first", "_batch"))
            self.tables.write("dds.dm_users", users)
        self._commit_load(load, latest)

    def _restaurants(self, latest) -> None:
        """Insert restaurants not yet present; an existing one keeps its row."""
        load, source = "dds_restaurants", "stage_restaurant_docs"
        changed = self._changed(load, source)
        self.quarantine(model.restaurants_quarantine(changed), ["dds_restaurants"])
        rows = model.dds_restaurants(changed, keep=("_batch",))
        existing = self.tables.read("dds.dm_restaurants")
        fresh = self._bucketed(rows.join(existing.select("restaurant_id"), "restaurant_id", "left_anti"),
                               "restaurant_id").checkpoint()
        touched = self._touched_buckets(fresh)
        if touched:
            kept = existing.where(F.col("_bucket").isin(touched))
            self.tables.write("dds.dm_restaurants", kept.unionByName(fresh.select(*kept.columns)))
        self._commit_load(load, latest)

    def _products(self, latest) -> None:
        """Rebuild the product versions of every restaurant with a changed
        document, from all of that restaurant's staged versions."""
        load, source = "dds_products", "stage_restaurant_docs"
        # An older version that arrives late is no change of the latest document, but has products too.
        every = self.tables.read("stg.ordersystem_restaurant_versions")
        changed_ids = every.where(F.col("_batch") > self._consumed(load, source)).select("object_id").distinct()
        versions = every.join(changed_ids, "object_id", "left_semi")
        restaurants = self.tables.read("dds.dm_restaurants")
        docs = versions.select(*staging.DOC_COLUMNS)
        self.quarantine(model.products_quarantine(docs, restaurants), ["dds_products"])
        version_batch = versions.groupBy(
            F.col("update_ts").alias("active_from"),
            parse_json("object_value", "_id STRING")["_id"].alias("restaurant_id")).agg(
            F.min("_batch").alias("_version_batch"))
        rows = model.dds_products(docs, restaurants).join(version_batch, ["active_from", "restaurant_id"], "left")
        rows = self._bucketed(rows.withColumnRenamed("_version_batch", "_batch"), "product_id").checkpoint()
        touched = self._touched_buckets(rows)
        if touched:
            current = self.tables.read("dds.dm_products").where(F.col("_bucket").isin(touched))
            # What was built from all versions of a restaurant replaces what is held.
            both = current.withColumn("_fresh", F.lit(0)).unionByName(rows.select(*current.columns, F.lit(1).alias("_fresh")))
            merged = latest_by_key(both, ["product_id", "active_from"],
                                   ["_fresh", "product_name", "product_price", "restaurant_id"], ["_batch"])
            first_batch = Window.partitionBy("product_id")
            nxt = Window.partitionBy("product_id").orderBy("active_from")
            rebuilt = merged.select(
                "product_id", "active_from", "product_name", "product_price", "restaurant_id",
                F.coalesce(F.lead("active_from").over(nxt), open_end()).alias(
                    "active_to"),
                F.min("_batch").over(first_batch).alias("_batch"))
            self.tables.write("dds.dm_products", self._bucketed(rebuilt, "product_id"))
        self._commit_load(load, latest)

    def _couriers(self, latest) -> None:
        load, source = "dds_couriers", "stage_couriers"
        touched = self._touched_buckets(self._changed(load, source))
        if touched:
            staged = self.tables.read(STAGED_TABLE[source]).where(F.col("_bucket").isin(touched))
            self.quarantine(model.couriers_quarantine(staged), ["dds_couriers"])
            self.tables.rewrite("dds.dm_couriers", self._bucketed(model.dds_couriers(staged), "courier_id"),
                                [{"_bucket": bucket} for bucket in touched])
        self._commit_load(load, latest)

    def _holding_months(self, table: str, where: Column | None = None, join: tuple[DataFrame, str] | None = None) -> list[str]:
        """Months of a table merged on read that hold a version meeting a condition, or named in ``join``."""
        rows = self.tables.versions(table)
        if where is not None:
            rows = rows.where(where)
        if join is not None:
            rows = rows.join(join[0], join[1], "left_semi")
        return self._keys(rows.select("_month").distinct())

    def _changed_delivery_orders(self, load: str) -> DataFrame:
        """Orders whose staged delivery, or whose courier, changed since the cursor,
        with the orders a changed delivery belonged to before."""
        versions = self.tables.versions(STAGED_TABLE["stage_deliveries"])
        couriers = self._changed(load, "stage_couriers").select("courier_id").distinct()
        changed = self._changed(load, "stage_deliveries").select("delivery_id").union(
            versions.join(couriers, "courier_id", "left_semi").select("delivery_id")).distinct()
        return versions.join(changed, "delivery_id", "left_semi").select("order_id").distinct()

    def _deliveries(self, latest) -> None:
        """Replace the deliveries of orders whose deliveries or couriers changed."""
        load, source = "dds_deliveries", STAGED_TABLE["stage_deliveries"]
        if not self._consumed(load, "stage_deliveries") or self._many_deliveries_changed(load):
            self._all_deliveries()
            self._commit_load(load, latest)
            return
        orders = self._changed_delivery_orders(load).checkpoint()
        touched = self._touched_buckets(orders.select(bucket_of(F.col("order_id"), self.buckets).alias("_bucket")))
        if touched:
            months = self._holding_months(source, join=(orders, "order_id"))
            rows = self.tables.read(source, months).join(orders, "order_id", "left_semi")
            couriers = self.tables.read("dds.dm_couriers")
            self.quarantine(model.deliveries_quarantine(rows, couriers), ["dds_deliveries"])
            winners = self._bucketed(model.dds_deliveries_with_pull(rows, couriers), "order_id")
            held = self.tables.read("dds.dm_deliveries").where(F.col("_bucket").isin(touched))
            kept = held.join(orders, "order_id", "left_anti")
            self.tables.rewrite("dds.dm_deliveries", kept.unionByName(winners.select(*kept.columns)).checkpoint(),
                                [{"_bucket": bucket} for bucket in touched])
        self._commit_load(load, latest)

    def _many_deliveries_changed(self, load: str) -> bool:
        """Whether so much is new that building all costs less than finding what to keep; every bucket is rewritten then."""
        changed = F.count_if(F.col("_batch") > self._consumed(load, "stage_deliveries"))
        new, held = self.tables.versions(STAGED_TABLE["stage_deliveries"]).agg(changed, F.count(F.lit(1))).first()
        return new > held * REBUILD_SHARE

    def _all_deliveries(self) -> None:
        """Build the deliveries of all orders at once; there is nothing to keep or to look up."""
        table = "dds.dm_deliveries"
        rows, couriers = self.tables.read(STAGED_TABLE["stage_deliveries"]), self.tables.read("dds.dm_couriers")
        self.quarantine(model.deliveries_quarantine(rows, couriers), ["dds_deliveries"])
        # An earlier run may have written some.
        written = [{"_bucket": bucket} for bucket in self._touched_buckets(self.tables.read(table))]
        self.tables.rewrite(table, self._bucketed(model.dds_deliveries_with_pull(rows, couriers), "order_id"), written)

    def _order_months(self, changed_since: int = 0) -> tuple[set[str], set[str]]:
        """Months of staged orders: those that a version came for after a batch, and the others."""
        changed = F.max(F.col("_batch") > changed_since)
        months = self.tables.versions("stg.ordersystem_orders").where("_order_month IS NOT NULL").groupBy(
            "_order_month").agg(changed).collect()
        return {m for m, new in months if new}, {m for m, new in months if not new}

    def _months_of(self, names: DataFrame, among: Collection[str], column: str = "_order_id") -> DataFrame:
        """Which of some months any version of the orders with these names belongs to; reads no texts."""
        staged = self.tables.versions("stg.ordersystem_orders").where(F.col("_order_month").isin(list(among)))
        return staged.join(names.distinct(), column, "left_semi").select(F.col("_order_month").alias("m"))

    def _sales_months(self, load: str) -> set[str]:
        """Months whose sales rows may differ from what ``load`` last built:
        months of changed orders (old and new), of orders named by changed
        bonus events, and of orders naming a restaurant, user or product
        that first appeared since."""
        since = {source: self._consumed(load, source) for source in SALES_SOURCES}
        key = tuple(sorted(since.items()))
        if key not in self._months_cache:
            self._months_cache[key] = self._find_sales_months(load, since)
        return set(self._months_cache[key])

    def _find_sales_months(self, load: str, since: dict[str, int]) -> set[str]:
        found, others = self._order_months(since["stage_order_docs"])
        if not others:
            return found
        staged = self.tables.versions("stg.ordersystem_orders").where(F.col("_order_month").isin(list(others)))
        changed_orders = self._changed(load, "stage_order_docs")
        events = self._changed(load, "stage_bonus_events").select("_order_id")
        new_users = self.tables.read("dds.dm_users").where(F.col("_batch") > since["stage_user_docs"]).select(
            F.col("user_id").alias("_user_id"))
        new_restaurants = self.tables.read("dds.dm_restaurants").where(
            F.col("_batch") > since["stage_restaurant_docs"]).select(F.col("restaurant_id").alias("_restaurant_id"))
        new_products = self.tables.read("dds.dm_products").where(
            F.col("_batch") > since["stage_restaurant_docs"]).select(F.col("product_id").alias("_pid")).distinct()
        more = reduce(DataFrame.unionByName, [
            # The months that a changed order has left.
            self._months_of(changed_orders.select("object_id"), others, "object_id"),
            # Another document of the same order may have counted until now. An event may have moved as well.
            self._months_of(changed_orders.select("_order_id").union(events), others),
            self._months_of(new_users, others, "_user_id"),
            self._months_of(new_restaurants, others, "_restaurant_id"),
            staged.select("_order_month", F.explode("_items.id").alias("_pid"))
            .join(new_products, "_pid", "left_semi").select(F.col("_order_month").alias("m")),
        ])
        return found | set(self._keys(more.distinct()))

    def _current_orders(self, months: list[str]) -> DataFrame:
        """Staged orders of some months, without documents that a later one of the same order replaces."""
        table = "stg.ordersystem_orders"
        in_months = F.col("_order_month").isin(months)
        held = self._holding_months(table, in_months)
        chosen = self.tables.read(table, held).where(in_months)
        if not self.tables.versions(table).where(F.col("_month").isin(held) & F.col("_revises")).isEmpty():
            # Choosing among versions compares texts, which is done once.
            chosen = chosen.drop("object_value").checkpoint()
        # Reads two narrow id columns alone. An order sent under two ids has one that is not its own.
        ids = self.tables.versions(table).select("_order_id", "object_id")
        other = ids.where("object_id <> _order_id").select("_order_id").distinct()
        shared = ids.join(other, "_order_id", "left_semi").groupBy("_order_id").agg(
            F.min("object_id").alias("_first"), F.max("object_id").alias("_last")).where("_first < _last").select(
            "_order_id").checkpoint()
        if shared.isEmpty():
            return chosen
        rivals = self.tables.read(table, self._holding_months(table, join=(shared, "_order_id"))).join(
            shared, "_order_id", "left_semi")
        latest = latest_by_key(rivals, ["_order_id"], ["update_ts", "object_value"], ["object_id"])
        replaced = rivals.select("object_id").join(latest, "object_id", "left_anti")
        return chosen.join(replaced, "object_id", "left_anti").drop("object_value").checkpoint()

    def _sales(self, latest) -> None:
        """Rebuild timestamps, orders, the key map and the fact for touched months."""
        load = "dds_sales"
        months = self._sales_months(load)
        if months:
            touched = sorted(months)
            parsed = self._current_orders(touched).select(
                F.col("_order_key").alias("order_key"), F.col("_restaurant_id").alias("restaurant_id"),
                F.col("_user_id").alias("user_id"), F.col("_status").alias("status"), F.col("_order_ts").alias("order_ts"),
                F.col("_items").alias("items"))
            restaurants = self.tables.read("dds.dm_restaurants")
            users = self.tables.read("dds.dm_users")
            timestamps = model.dds_timestamps(parsed).withColumn("_month", month_key(F.col("ts")))
            self.tables.rewrite("dds.dm_timestamps", timestamps, [{"_month": m} for m in touched])
            ts_now = self.tables.read("dds.dm_timestamps").where(F.col("_month").isin(touched))
            self._check(load, "ts_year", _year_out_of_range(ts_now))
            orders = model.dds_orders(parsed, restaurants, users, ts_now).withColumn(
                "_month", month_key(F.col("order_ts")))
            self.tables.rewrite("dds.dm_orders", orders, [{"_month": m} for m in touched])
            orders_now = self.tables.read("dds.dm_orders").where(F.col("_month").isin(touched))
            self._assign_keys(orders_now)
            months_of_events = None
            if self._order_months()[0] > months:
                order_ids = orders_now.select(F.col("order_key").alias("_order_id"))
                months_of_events = self._holding_months("stg.bonussystem_events", join=(order_ids, "_order_id"))
            bonus = _bonuses(self.tables.read("stg.bonussystem_events", months_of_events))
            products = self.tables.read("dds.dm_products")
            self.quarantine(model.product_sales_quarantine(parsed, orders_now), ["dds_product_sales"])
            fact = model.dds_product_sales_with_month(parsed, orders_now, bonus, products)
            self.tables.rewrite("dds.fct_product_sales", fact, [{"_month": m} for m in touched])
            fact_now = self.tables.read("dds.fct_product_sales").where(F.col("_month").isin(touched))
            self._check(load, "fact_measure", _negative_measures(fact_now))
        self._commit_load(load, latest)

    def _assign_keys(self, orders_now: DataFrame) -> None:
        """Give orders new to the key map ids above every existing id."""
        existing = self.tables.read("dds.order_key_map")
        added = new_surrogate_keys(existing, orders_now, "order_key", ["order_ts", "order_key"], "order_id")
        added = self._bucketed(added, "order_key").checkpoint()
        touched = self._touched_buckets(added)
        if touched:
            kept = existing.where(F.col("_bucket").isin(touched))
            self.tables.write("dds.order_key_map", kept.unionByName(added.select(*kept.columns)))
        if not duplicate_ids(self.tables.read("dds.order_key_map"), "order_id").isEmpty():
            raise ValueError("two orders have the same id")

    def _settlement(self, latest) -> None:
        load = "settlement_report"
        months = self._sales_months(load)
        if months:
            touched = sorted(months)
            fact = self.tables.read("dds.fct_product_sales").where(F.col("_month").isin(touched))
            orders = self.tables.read("dds.dm_orders").where(F.col("_month").isin(touched))
            restaurants = self.tables.read("dds.dm_restaurants")
            groups = marts.settlement_groups(fact, orders, restaurants).checkpoint()
            self.quarantine(marts.settlement_quarantine(groups), ["settlement_report"])
            report = marts.settlement_report_with_month(groups)
            self._check(load, "negative_sum", marts.negative_settlement_sums(report))
            self.tables.rewrite("cdm.dm_settlement_report", report, [{"settlement_month": m} for m in touched])
        self._commit_load(load, latest)

    def _ledger(self, latest) -> None:
        load = "courier_ledger"
        months = self._sales_months(load)
        others = self._order_months()[0] - months
        if others:
            changed = self._changed_delivery_orders(load).withColumnRenamed("order_id", "_order_id")
            months |= set(self._keys(self._months_of(changed, others).distinct()))
        if months:
            touched = sorted(months)
            orders = self.tables.read("dds.dm_orders").where(F.col("_month").isin(touched))
            fact = self.tables.read("dds.fct_product_sales").where(F.col("_month").isin(touched))
            totals = model.order_totals(fact)
            deliveries = self.tables.read("dds.dm_deliveries")
            couriers = self.tables.read("dds.dm_couriers")
            ledger = marts.courier_ledger(deliveries, couriers, orders, totals)
            parts = [{"settlement_year": int(m[:4]), "settlement_month": int(m[5:])} for m in touched]
            self.tables.rewrite("cdm.dm_courier_ledger", ledger, parts)
        self._commit_load(load, latest)

    # -------------------------------------------------------- quarantine
    def quarantine(self, rows: DataFrame, loads: list[str]) -> None:
        """Keep set-aside rows with their load, reason and first time seen."""
        table = "stg.srv_quarantine"
        now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
        fresh = rows.select("load", "reason", "record_key", "payload", now.alias("quarantined_at"))
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        # Mostly there are none, which takes all input to tell; a count reads it in parallel, a first row in turns.
        if not fresh.count():
            fresh.unpersist()
            return
        current = self.tables.read(table).where(F.col("load").isin(loads))
        merged = current.unionByName(fresh.select(*current.columns)).groupBy("load", "reason", "record_key").agg(
            F.min_by("payload", "quarantined_at").alias("payload"), F.min("quarantined_at").alias("quarantined_at"))
        out = merged.select("reason", "record_key", "payload", "quarantined_at", "load")
        self.tables.write(table, out)
        fresh.unpersist()

    # ------------------------------------------------------------ output
    def settlement_report(self) -> DataFrame:
        return self.tables.read("cdm.dm_settlement_report").select(*marts.SETTLEMENT_COLUMNS)

    def courier_ledger(self) -> DataFrame:
        return self.tables.read("cdm.dm_courier_ledger").select(*marts.LEDGER_COLUMNS)


def _with_validity(docs: DataFrame) -> DataFrame:
    return docs.select(*staging.DOC_COLUMNS, is_json_object("object_value").alias("_valid"))


def _parsed_orders(docs: DataFrame) -> DataFrame:
    """Order documents with the fields that the detail loads use."""
    # A column of its own is parsed once, not once for each field.
    parsed = docs.withColumn("_doc", parse_json("object_value", ORDER_FIELDS)).withColumn(
        "_order_ts", parse_doc_time(F.col("_doc.date")))
    return parsed.select(
        *docs.columns,
        F.coalesce("_doc._id", "object_id").alias("_order_id"),
        F.col("_doc._id").alias("_order_key"),
        "_order_ts",
        month_key(F.col("_order_ts")).alias("_order_month"),
        F.col("_doc.restaurant.id").alias("_restaurant_id"),
        F.col("_doc.user.id").alias("_user_id"),
        F.col("_doc.final_status").alias("_status"),
        F.col("_doc.order_items").alias("_items"))


def _parsed_events(events: DataFrame) -> DataFrame:
    """Bonus events with the order and the product payments of valid payloads."""
    payload = F.when(is_json_object("event_value"), parse_json("event_value", PAYMENT_FIELDS))
    return events.withColumn("_payload", payload).select(
        *events.columns, F.col("_payload.order_id").alias("_order_id"),
        F.col("_payload.product_payments").alias("_payments"))


def _bonuses(staged_events: DataFrame) -> DataFrame:
    """One row per product payment of staged events, as the sales fact takes them."""
    paid = staged_events.select(F.col("_order_id").alias("order_id"), F.explode("_payments").alias("pp"))
    return paid.select("order_id", F.col("pp.product_id").alias("product_id"),
                       to_bonus_5(F.col("pp.bonus_payment")).alias("bonus_payment"),
                       to_bonus_5(F.col("pp.bonus_grant")).alias("bonus_grant"))


def _digest(columns: Iterable[tuple[str, str]]) -> Column:
    """A digest of all columns (name and type) that came with the feed, nulls included.

    Each value is written with its length before it, so no two rows give one text.
    """
    parts = []
    for name, kind in columns:
        if not name.startswith("_"):
            value = micros_between(ntz_literal(_EPOCH), F.col(name)) if kind == "timestamp_ntz" else F.col(name)
            text = value.cast("string")
            parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _year_out_of_range(timestamps: DataFrame) -> DataFrame:
    return timestamps.where(~F.col("year").between(2022, 2499))


def _negative_measures(fact: DataFrame) -> DataFrame:
    measures = ["count", "price", "total_sum", "bonus_payment", "bonus_grant"]
    return fact.where(reduce(lambda a, b: a | b, [F.col(c) < 0 for c in measures]))

