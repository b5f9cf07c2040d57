"""Each query with a DuckDB statement of its result gives the same rows."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows
from tiffin import jobs
from tiffin.plans.reference_sql import REFERENCE_SQL

# Jobs that replay the whole warehouse many times are covered in test_warehouse.
SLOW = {"restart_after_stop", "micro_batch_refresh"}


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - SLOW))
def test_matches_reference(spark, small_folder, name):
    result = getattr(jobs, name)(spark, small_folder)
    cols, expected = duckdb_rows(small_folder, REFERENCE_SQL[name])
    assert result.columns == cols
    got = [tuple(r) for r in result.collect()]
    assert not diff(got, expected), diff(got, expected)
