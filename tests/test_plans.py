"""Plan properties: built-in expressions only, no Cartesian products, cursor
filters pushed to the scan, and no work at import."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

from tiffin import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_use_built_in_operators_only(spark, small_folder):
    for name in ("settlement_report", "courier_ledger", "order_price_audit", "top_products_per_restaurant"):
        plan = _plan(getattr(jobs, name)(spark, small_folder))
        assert not [op for op in FORBIDDEN if op in plan], name


def test_cursor_filter_reaches_the_scan(spark, small_folder):
    plan = _plan(jobs.document_batch(spark, small_folder, dt.datetime(2024, 1, 1)))
    assert "PushedFilters: [IsNotNull(update_ts), GreaterThan(update_ts" in plan


def test_import_starts_no_session():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = ("import tiffin, tiffin.jobs, tiffin.plans.warehouse, tiffin.streaming.live\n"
            "from pyspark.sql import SparkSession\n"
            "assert SparkSession.getActiveSession() is None\n")
    subprocess.run([sys.executable, "-c", code], check=True, cwd=repo)
