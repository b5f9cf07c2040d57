"""Streams into the warehouse.

Every micro-batch is handed to the same load code as a scheduled run: the
staging merge for an ingest stream, or staging, detail and marts for the
micro-batch refresh. The merges are idempotent, so a micro-batch replayed
after a failure leaves the tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiffin.plans.warehouse import Warehouse
from tiffin.sources.feeds import Feeds
from tiffin.streaming.sources import feed_stream, run_batches

# Feeds read by the micro-batch refresh, in the order their streams run. Orders come last: sales and
# marts are built by the months of orders, and anything that came after them would build these again.
REFRESH_FEEDS = ("restaurant_docs", "user_docs", "bonus_outbox", "courier_feed", "delivery_feed", "order_docs")


def ingest_feed(warehouse: Warehouse, folder: str, feed: str, checkpoint: str,
                max_files_per_trigger: int | None = None, continuous: bool = False):
    """Stream one feed into its staging table."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        warehouse.stage(Feeds(**{feed: batch}), warehouse.begin_batch())

    stream = feed_stream(warehouse.spark, folder, feed, max_files_per_trigger)
    return run_batches(stream, merge, checkpoint, continuous)


def refresh_from_streams(warehouse: Warehouse, folder: str, checkpoint_root: str,
                         max_files_per_trigger: int | None = None, feeds=REFRESH_FEEDS) -> None:
    """Carry every feed's new files through staging, detail and both marts,
    one micro-batch at a time; each stream keeps its own checkpoint."""

    for feed in feeds:
        def refresh(batch: DataFrame, epoch_id: int, feed=feed) -> None:
            warehouse.load(Feeds(**{feed: batch}))

        stream = feed_stream(warehouse.spark, folder, feed, max_files_per_trigger)
        run_batches(stream, refresh, f"{checkpoint_root}/{feed}")

