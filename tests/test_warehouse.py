"""Warehouse laws over the small test tables: a restart after stops equals
an uninterrupted run, a rerun with no new rows changes nothing, and the
micro-batch refresh ends at the settlement report."""

from __future__ import annotations

import tempfile

from compare import diff, duckdb_rows
from tiffin import jobs
from tiffin.plans.reference_sql import REFERENCE_SQL
from tiffin.plans.warehouse import Warehouse


def test_restart_after_stop_matches_counts(spark, small_folder):
    result = jobs.restart_after_stop(spark, small_folder)
    cols, expected = duckdb_rows(small_folder, REFERENCE_SQL["restart_after_stop"])
    assert not diff([tuple(r) for r in result.select(*cols).collect()], expected)


def test_rerun_without_new_rows_changes_nothing(spark, small_folder):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tiffin-rerun-"), buckets=4)
    warehouse.scheduled_run(small_folder)
    first = sorted(tuple(r) for r in warehouse.settlement_report().collect())
    ledger = sorted(tuple(r) for r in warehouse.courier_ledger().collect())
    warehouse.scheduled_run(small_folder)
    assert sorted(tuple(r) for r in warehouse.settlement_report().collect()) == first
    assert sorted(tuple(r) for r in warehouse.courier_ledger().collect()) == ledger


def test_micro_batch_refresh_equals_report(spark, small_folder):
    result = jobs.micro_batch_refresh(spark, small_folder)
    cols, expected = duckdb_rows(small_folder, REFERENCE_SQL["micro_batch_refresh"])
    assert not diff([tuple(r) for r in result.select(*cols).collect()], expected)
