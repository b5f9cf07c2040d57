"""Streams: a feed arriving as several files, with a stop and restart,
stages the same table as a batch load of the whole feed."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import feeds as fx
from tiffin.plans import staging
from tiffin.plans.warehouse import Warehouse
from tiffin.sources.feeds import read_feed
from tiffin.streaming.ingest import ingest_feed
from tiffin.streaming.live import LiveViews, run_bonus_flow


def _split_feed(spark, source_folder: str, feed: str, parts: int) -> tuple[str, list]:
    """Write the feed as ``parts`` files in a fresh folder (returned with the
    part frames so a test can add them one by one)."""
    df = read_feed(spark, source_folder, feed).withColumn("_part", F.pmod(F.xxhash64("update_ts"), F.lit(parts)))
    return tempfile.mkdtemp(prefix="tiffin-stream-"), [df.where(F.col("_part") == i).drop("_part")
                                                       for i in range(parts)]


def test_order_stream_with_restart_equals_batch_staging(spark, small_folder):
    folder, parts = _split_feed(spark, small_folder, "order_docs", 3)
    target = os.path.join(folder, "order_docs.parquet")
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tiffin-stream-wh-"), buckets=4)
    checkpoint = os.path.join(tempfile.mkdtemp(prefix="tiffin-stream-ckpt-"), "orders")
    parts[0].write.mode("append").parquet(target)
    ingest_feed(warehouse, folder, "order_docs", checkpoint, max_files_per_trigger=1)
    for part in parts[1:]:
        part.write.mode("append").parquet(target)
    ingest_feed(warehouse, folder, "order_docs", checkpoint, max_files_per_trigger=1)
    ingest_feed(warehouse, folder, "order_docs", checkpoint)
    got = sorted(tuple(r) for r in warehouse.tables.read("stg.ordersystem_orders")
                 .select(*staging.DOC_COLUMNS).collect())
    expected = sorted(tuple(r) for r in staging.stage_documents(read_feed(spark, small_folder, "order_docs"))
                      .collect())
    assert got == expected


def test_bonus_flow_stream_over_several_files(spark, small_folder):
    folder = tempfile.mkdtemp(prefix="tiffin-flow-")
    events = read_feed(spark, small_folder, "bonus_outbox")
    events.repartition(4).write.parquet(os.path.join(folder, "bonus_outbox.parquet"))
    views = LiveViews(spark, tempfile.mkdtemp(prefix="tiffin-flow-views-"))
    checkpoint = os.path.join(tempfile.mkdtemp(prefix="tiffin-flow-ckpt-"), "flow")
    run_bonus_flow(views, folder, checkpoint, max_files_per_trigger=1)
    total = views.bonus_flow().agg(F.sum("events")).first()[0]
    payloads = events.where(F.get_json_object("event_value", "$.product_payments").isNotNull()).count()
    assert total == payloads


def test_a_view_stopped_before_its_rebuild_is_completed_by_the_replay(spark, monkeypatch):
    # A made-up order that moves from December to January; the first try stops after the state is saved.
    views = LiveViews(spark, tempfile.mkdtemp(prefix="tiffin-live-"), buckets=2)
    old, new = (fx.make_feeds(spark, order_docs=[fx.order("o1", "r1", "u1", f"{day} 10:00:00", "CLOSED", [("p1", 1, 1)], f"{day} 11:00:00")]
                              ).order_docs for day in ("2023-12-31", "2024-01-02"))
    views.apply_orders(old)
    with monkeypatch.context() as patch:
        patch.setattr(views, "_rebuild", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            views.apply_orders(new)
    views.apply_orders(new)
    assert [str(r.order_date) for r in views.restaurant_daily_sales().collect()] == ["2024-01-02"]
