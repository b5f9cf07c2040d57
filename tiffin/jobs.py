"""Job entry points: each takes a session and a feed folder and returns the
job's result as a DataFrame.

The feed folder holds the raw feeds as Parquet (see ``tiffin.sources.feeds``).
Jobs that persist the warehouse write it under the cluster's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.timefields import ntz_literal
from tiffin.plans import analytics, audits, checks, corrections, marts, model, profile, reconciliation, refresh, staging
from tiffin.plans.pipeline import FullLoad, malformed_rows
from tiffin.plans.warehouse import Warehouse
from tiffin.session import new_run_folder
from tiffin.sources import batches
from tiffin.sources.feeds import Feeds, read_feed
from tiffin.streaming import ingest, journal, live


def _load(spark: SparkSession, folder: str) -> FullLoad:
    return FullLoad.from_folder(spark, folder)


def _warehouse(spark: SparkSession, folder: str, feeds: tuple[str, ...], loads: tuple[str, ...] = ()) -> Warehouse:
    """A new warehouse that has staged the named feeds and run the named loads."""
    warehouse = refresh.new_warehouse(spark, "load")
    warehouse.load(Feeds(**{feed: read_feed(spark, folder, feed) for feed in feeds}), loads)
    return warehouse


def _written(warehouse: Warehouse, table: str) -> DataFrame:
    """A warehouse table without its bookkeeping columns."""
    rows = warehouse.tables.read(table)
    return rows.select(*[name for name in rows.columns if not name.startswith("_")])


SALES_FEEDS = ("order_docs", "bonus_outbox", "user_docs", "restaurant_docs")
SALES_LOADS = ("dds_users", "dds_restaurants", "dds_products", "dds_sales")
LEDGER_FEEDS = SALES_FEEDS + ("courier_feed", "delivery_feed")
LEDGER_LOADS = SALES_LOADS + ("dds_couriers", "dds_deliveries", "courier_ledger")


# ------------------------------------------------------------------ staging
# Each job runs its load into a new warehouse and returns the table it wrote.

def stage_bonus_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_warehouse(spark, folder, ("bonus_ranks",)), "stg.bonussystem_ranks")


def stage_bonus_users(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_warehouse(spark, folder, ("bonus_users",)), "stg.bonussystem_users")


def stage_bonus_events(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_warehouse(spark, folder, ("bonus_outbox",)), "stg.bonussystem_events")


def stage_restaurant_docs(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_warehouse(spark, folder, ("restaurant_docs",)), "stg.ordersystem_restaurants")


def stage_user_docs(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_warehouse(spark, folder, ("user_docs",)), "stg.ordersystem_users")


def stage_order_docs(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_warehouse(spark, folder, ("order_docs",)), "stg.ordersystem_orders")


def stage_couriers(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_warehouse(spark, folder, ("courier_feed",)), "stg.api_couriers").select(*staging.COURIER_COLUMNS)


def stage_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_warehouse(spark, folder, ("delivery_feed",)), "stg.api_deliveries").select(*staging.DELIVERY_COLUMNS)


# ------------------------------------------------------------------- detail

def dds_users(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_warehouse(spark, folder, ("user_docs",), ("dds_users",)), "dds.dm_users")


def dds_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_warehouse(spark, folder, SALES_FEEDS, SALES_LOADS), "dds.dm_timestamps")


def dds_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_warehouse(spark, folder, ("restaurant_docs",), ("dds_restaurants",)), "dds.dm_restaurants")


def dds_products(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_warehouse(spark, folder, ("restaurant_docs",), ("dds_restaurants", "dds_products")), "dds.dm_products")


def dds_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_warehouse(spark, folder, SALES_FEEDS, SALES_LOADS), "dds.dm_orders")


def dds_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_warehouse(spark, folder, SALES_FEEDS, SALES_LOADS), "dds.fct_product_sales")


def dds_couriers(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_warehouse(spark, folder, ("courier_feed",), ("dds_couriers",)), "dds.dm_couriers")


def dds_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    loaded = _warehouse(spark, folder, ("courier_feed", "delivery_feed"), ("dds_couriers", "dds_deliveries"))
    return _written(loaded, "dds.dm_deliveries").select(*model.DELIVERY_COLUMNS)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).totals


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = model.order_lines(_load(spark, folder).parsed_orders)
    return lines.select("order_key", "line_no", "product_id", "product_name", "price", "quantity")


def bonus_payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).bonus_lines


def current_menus(spark: SparkSession, folder: str) -> DataFrame:
    return model.current_menus(_load(spark, folder).staged_restaurants)


def surrogate_key_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Integer ids for the order dimension, in order of (order_ts, order_key)."""
    return _written(_warehouse(spark, folder, SALES_FEEDS, SALES_LOADS), "dds.order_key_map")


# -------------------------------------------------------------------- marts

def settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder, SALES_FEEDS, SALES_LOADS + ("settlement_report",)).settlement_report()


def courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder, LEDGER_FEEDS, LEDGER_LOADS).courier_ledger()


def settlement_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement days whose rounded fee, reward and bonuses do not add up to sales."""
    return marts.settlement_reconciliation(_load(spark, folder).settlement)


def settlement_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Closed sales that the settlement pays on, misses or counts again."""
    load = _load(spark, folder)
    return reconciliation.settlement_coverage(load.parsed_orders, load.orders, load.bonus_lines, load.products, load.fact)


def order_system_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose amount differs between the order, loyalty and delivery systems."""
    load = _load(spark, folder)
    return reconciliation.order_system_reconciliation(load.parsed_orders, load.feeds.bonus_outbox, load.feeds.delivery_feed)


def courier_ledger_detail(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return marts.courier_ledger_detail(load.deliveries, load.couriers, load.orders, load.totals)


# ---------------------------------------------------------------- analytics

def restaurant_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return analytics.restaurant_monthly_revenue(load.fact, load.orders)


def settlement_rollup(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return analytics.settlement_rollup(load.fact, load.orders)


def top_products_per_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return analytics.top_products_per_restaurant(load.fact, load.orders)


def cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cancellation_rate(_load(spark, folder).parsed_orders)


def delivery_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.delivery_time_percentiles(_load(spark, folder).deliveries)


def approx_delivery_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_delivery_time_quantiles(_load(spark, folder).deliveries)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_customers(_load(spark, folder).orders)


def user_bonus_balance(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return analytics.user_bonus_balance(load.bonus_lines, load.staged_bonus_users)


def user_current_rank(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return analytics.user_current_rank(load.feeds.bonus_outbox, load.staged_ranks)


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_retention_cohorts(_load(spark, folder).orders)


def courier_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.courier_rating_distribution(_load(spark, folder).deliveries)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every price change of each product, to explain what the price audit finds."""
    return analytics.product_price_history(_load(spark, folder).products)


def order_status_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long orders stay in each status, per restaurant and month."""
    return analytics.order_status_times(model.latest_orders(staging.stage_documents(read_feed(spark, folder, "order_docs"))))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products of a restaurant that customers order together, with the lift over chance."""
    return analytics.products_bought_together(_load(spark, folder).parsed_orders)


def order_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return analytics.order_price_audit(model.fact_lines(load.parsed_orders, load.orders), load.products)


# ------------------------------------------------------------------- audits

def unmatched_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return audits.unmatched_order_lines(model.fact_lines(load.parsed_orders, load.orders), load.orders,
                                        load.bonus_lines)


def duplicate_fact_lines(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return audits.duplicate_fact_lines(load.fact, model.order_lines(load.parsed_orders), load.bonus_lines)


def orders_waiting_for_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return model.orders_waiting(load.parsed_orders, load.orders, load.restaurants, load.users, load.timestamps)


def deliveries_missing_from_ledger(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return audits.deliveries_missing_from_ledger(load.staged_deliveries, load.couriers, load.deliveries,
                                                 load.orders, load.totals)


def late_events_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_events_report(read_feed(spark, folder, "bonus_outbox"))


def late_deliveries_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_deliveries_report(read_feed(spark, folder, "delivery_feed"))


def delivery_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections of delivery data between pulls, from an append-only log of all pulls."""
    log = corrections.delivery_log(spark, f"{new_run_folder(spark, 'delivery-log')}/pulls")
    corrections.append_months(log, read_feed(spark, folder, "delivery_feed"))
    return corrections.delivery_corrections(log.read())


def canonical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical text of every valid order document; malformed ones are set aside."""
    docs = read_feed(spark, folder, "order_docs")
    refresh.new_warehouse(spark, "canonical").quarantine(
        malformed_rows(docs, "stage_order_docs"), ["stage_order_docs"])
    return audits.canonical_documents(docs)


def document_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields in the raw documents and event payloads, to notice changes at the source."""
    return profile.document_field_profile(Feeds.read(spark, folder))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each load of a full load sets aside, counted by load and reason.

    The rows themselves go to the quarantine table with the time.
    """
    rows = _load(spark, folder).quarantine().checkpoint()
    counts = rows.groupBy("load", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    refresh.new_warehouse(spark, "quarantine").quarantine(rows, [row.load for row in counts.select("load").distinct().collect()])
    return counts


# ------------------------------------------------------------------- checks

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return checks.check_not_null(load.staged_restaurants, load.feeds.restaurant_docs, load.staged_couriers,
                                 load.parsed_orders)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return checks.check_unique(load.feeds.delivery_feed, load.feeds.courier_feed, load.feeds.order_docs)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return checks.check_foreign_key(load.parsed_orders, load.staged_restaurants, load.staged_users,
                                    load.staged_orders, load.staged_deliveries, load.staged_couriers,
                                    load.bonus_lines)


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return checks.check_range(load.staged_ranks, load.products, load.fact, load.timestamps)


def check_width(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return checks.check_width(load.staged_restaurants, load.staged_couriers)


def check_row_types(spark: SparkSession, folder: str) -> DataFrame:
    load = _load(spark, folder)
    return checks.check_row_types(load.feeds.restaurant_docs, load.feeds.user_docs, load.feeds.order_docs,
                                  load.feeds.bonus_outbox)


# ------------------------------------------------------------------ sources

def keyset_event_batch(spark: SparkSession, folder: str, threshold: int = batches.ID_CURSOR_START,
                       limit: int | None = None) -> DataFrame:
    return batches.keyset_batch(read_feed(spark, folder, "bonus_outbox"), threshold, limit)


def document_batch(spark: SparkSession, folder: str, threshold: dt.datetime = batches.TIME_CURSOR_START,
                   cap: int | None = None) -> DataFrame:
    return batches.time_cursor_batch(read_feed(spark, folder, "order_docs"), threshold, cap)


def paged_courier_read(spark: SparkSession, folder: str, page_size: int = batches.API_PAGE_SIZE) -> DataFrame:
    served = _load(spark, folder).staged_couriers.select("courier_id", "name")
    return batches.api_pages(served, "courier_id", page_size).select("courier_id", "page_no", "name")


def windowed_delivery_read(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Deliveries of the seven days before ``as_of`` as the API serves them at
    that time; by default ``as_of`` is the time of the latest pull."""
    feed = read_feed(spark, folder, "delivery_feed")
    if as_of is None:
        as_of = feed.agg(F.max("fetched_at")).first()[0] or batches.TIME_CURSOR_START
    pulled = feed.where(F.col("fetched_at") <= ntz_literal(as_of))
    latest = staging.stage_deliveries_with_pull(pulled)
    return batches.look_back_window(latest, as_of, "order_ts").select(*staging.DELIVERY_COLUMNS)


# ---------------------------------------------------------------- warehouse

def settlement_refresh_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily-settlement job: feeds through staging and detail to the mart."""
    return refresh.full_refresh(spark, folder).settlement_report()


def ledger_refresh_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The whole courier-payout job: feeds through staging and detail to the ledger."""
    return refresh.full_refresh(spark, folder).courier_ledger()


def incremental_settlement_refresh(spark: SparkSession, folder: str,
                                   cut: dt.datetime = refresh.DEFAULT_CUT) -> DataFrame:
    return refresh.two_batch_refresh(spark, folder, cut).settlement_report()


def incremental_ledger_refresh(spark: SparkSession, folder: str,
                               cut: dt.datetime = refresh.DEFAULT_CUT) -> DataFrame:
    return refresh.two_batch_refresh(spark, folder, cut).courier_ledger()


def settlement_monthly_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.monthly_restatement(spark, folder)


def payout_run(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly pay runs: what each restaurant and courier is owed beyond earlier payments."""
    return refresh.payout_runs(spark, folder)


def restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.restart_after_stop(spark, folder)


def cursor_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Saved staging cursors after a full scheduled run."""
    return refresh.cursor_positions(refresh.full_refresh(spark, folder))


def create_warehouse_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Create every layer and table in a fresh warehouse folder; the feed
    folder is not read."""
    return refresh.create_warehouse_layers(spark)


# ---------------------------------------------------------------- streaming

def _stream_ingest(spark: SparkSession, folder: str, feed: str, table: str, columns: list[str]) -> DataFrame:
    """Stream a feed into staging, then start the stream again from its
    checkpoint (as after a stop): the restart finds no new files and the
    staged table stays as the first run left it."""
    run = new_run_folder(spark, f"stream-{feed}")
    warehouse = Warehouse(spark, f"{run}/warehouse")
    for _ in range(2):
        ingest.ingest_feed(warehouse, folder, feed, f"{run}/checkpoints/{feed}")
    return warehouse.tables.read(table).select(*columns)


def stream_order_docs_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_ingest(spark, folder, "order_docs", "stg.ordersystem_orders", staging.DOC_COLUMNS)


def stream_bonus_events_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_ingest(spark, folder, "bonus_outbox", "stg.bonussystem_events", staging.EVENT_COLUMNS)


def stream_delivery_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_ingest(spark, folder, "delivery_feed", "stg.api_deliveries", staging.DELIVERY_COLUMNS)


def micro_batch_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed read as a stream, each micro-batch carried through staging,
    detail and both marts; returns the settlement mart."""
    run = new_run_folder(spark, "micro-batch")
    warehouse = Warehouse(spark, f"{run}/warehouse")
    ingest.refresh_from_streams(warehouse, folder, f"{run}/checkpoints")
    return warehouse.settlement_report()


def _live_views(spark: SparkSession) -> tuple[live.LiveViews, str]:
    run = new_run_folder(spark, "live")
    return live.LiveViews(spark, f"{run}/views"), f"{run}/checkpoints"


def restaurant_daily_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    views, checkpoints = _live_views(spark)
    live.run_order_sales(views, folder, f"{checkpoints}/order_docs")
    return views.restaurant_daily_sales()


def courier_hourly_deliveries_stream(spark: SparkSession, folder: str) -> DataFrame:
    views, checkpoints = _live_views(spark)
    live.run_courier_hours(views, folder, f"{checkpoints}/delivery_feed")
    return views.courier_hourly_deliveries()


def bonus_flow_stream(spark: SparkSession, folder: str) -> DataFrame:
    views, checkpoints = _live_views(spark)
    live.run_bonus_flow(views, folder, f"{checkpoints}/bonus_outbox")
    return views.bonus_flow()


def sales_journal_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Reversals and additions of closed sales, posted as order documents stream in."""
    sales = journal.SalesJournal(spark, new_run_folder(spark, "journal"))
    sales.run(folder)
    return sales.read()
