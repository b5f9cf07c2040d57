"""Scheduled and incremental runs of the persisted warehouse.

Each function builds a warehouse in a fresh folder under the cluster's shared
folder, runs loads against it, and returns what the run leaves in its tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.plans.history import MartHistory
from tiffin.plans.marts import SETTLEMENT_COLUMNS
from tiffin.plans.payouts import PayoutLog
from tiffin.plans.warehouse import ALL_LOADS, STAGE_SOURCES, LoadInterrupted, Warehouse
from tiffin.session import new_run_folder
from tiffin.sources.batches import ID_CURSOR_START, TIME_CURSOR_START
from tiffin.sources.feeds import Feeds

# A cut at the turn of the year, so the second batch crosses December-January.
DEFAULT_CUT = dt.datetime(2024, 1, 1)
# Monthly replay cuts: the first of each month, November to April.
RESTATEMENT_CUTS = tuple(dt.datetime(y, m, 1) for y, m in
                         ((2023, 11), (2023, 12), (2024, 1), (2024, 2), (2024, 3), (2024, 4)))

PAY_DATES = tuple(cut.date() for cut in RESTATEMENT_CUTS) + (dt.date(2024, 5, 1),)

# Warehouse table behind each load's output, for row counts.
LOAD_TABLES = {
    "stage_bonus_ranks": "stg.bonussystem_ranks",
    "stage_bonus_users": "stg.bonussystem_users",
    "stage_bonus_events": "stg.bonussystem_events",
    "stage_restaurant_docs": "stg.ordersystem_restaurants",
    "stage_user_docs": "stg.ordersystem_users",
    "stage_order_docs": "stg.ordersystem_orders",
    "stage_couriers": "stg.api_couriers",
    "stage_deliveries": "stg.api_deliveries",
    "dds_users": "dds.dm_users",
    "dds_timestamps": "dds.dm_timestamps",
    "dds_restaurants": "dds.dm_restaurants",
    "dds_products": "dds.dm_products",
    "dds_orders": "dds.dm_orders",
    "dds_product_sales": "dds.fct_product_sales",
    "dds_couriers": "dds.dm_couriers",
    "dds_deliveries": "dds.dm_deliveries",
    "settlement_report": "cdm.dm_settlement_report",
    "courier_ledger": "cdm.dm_courier_ledger",
}


def new_warehouse(spark: SparkSession, purpose: str, **options) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, purpose), **options)


def full_refresh(spark: SparkSession, folder: str) -> Warehouse:
    """One scheduled run over every feed into an empty warehouse."""
    warehouse = new_warehouse(spark, "refresh")
    warehouse.scheduled_run(folder)
    return warehouse


def two_batch_refresh(spark: SparkSession, folder: str, cut: dt.datetime = DEFAULT_CUT) -> Warehouse:
    """Load the rows that arrived before ``cut``, then the rest."""
    feeds = Feeds.read(spark, folder)
    warehouse = new_warehouse(spark, "incremental")
    warehouse.load(feeds.before(cut))
    warehouse.load(feeds.from_cut(cut))
    return warehouse


def monthly_restatement(spark: SparkSession, folder: str, cuts=RESTATEMENT_CUTS) -> DataFrame:
    """The settlement report as it stood at each cut, stamped with the cut's date."""
    report = MartHistory(Feeds.read(spark, folder), cuts).settlement_report()
    as_of = F.element_at(F.array(*[F.lit(cut.date()) for cut in cuts]), F.col("moment") + 1)
    return report.select(as_of.alias("as_of"), *SETTLEMENT_COLUMNS)


def payout_runs(spark: SparkSession, folder: str, dates=PAY_DATES) -> DataFrame:
    """The payments of monthly pay runs over the feeds; the last run knows all rows."""
    log = PayoutLog(spark, new_run_folder(spark, "payouts"))
    log.run(Feeds.read(spark, folder), dates, last_knows_all=True)
    return log.payments()


def restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Run the refresh so that every load stops once between writing its rows
    and saving its cursor, restarting after each stop, and report the row
    count of every table afterwards."""
    warehouse = new_warehouse(spark, "restart", stop_after_write=ALL_LOADS)
    while True:
        try:
            warehouse.scheduled_run(folder)
            break
        except LoadInterrupted:
            continue
    return table_counts(warehouse)


def table_counts(warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    rows = [(load, warehouse.tables.row_count(table)) for load, table in LOAD_TABLES.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def cursor_positions(warehouse: Warehouse) -> DataFrame:
    """Each staging load's saved cursor as text; the start value if it never ran."""
    saved = warehouse.cursors("stg")
    rows = []
    for load, (_, field, _) in STAGE_SOURCES.items():
        value = saved.get(load, {}).get(field)
        if value is None:
            value = (TIME_CURSOR_START.strftime("%Y-%m-%d %H:%M:%S.%f") if field.endswith("_ts")
                     else ID_CURSOR_START)
        rows.append((load, str(value)))
    return warehouse.spark.createDataFrame(rows, "workflow string, last_loaded string")


def create_warehouse_layers(spark: SparkSession) -> DataFrame:
    """Create the layers and tables twice over (the second pass changes
    nothing) and list them."""
    warehouse = new_warehouse(spark, "layers")
    return warehouse.tables.create_layers()
