"""Operators checked against brute-force Python on small rows, with ties,
NULLs and repeats."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tiffin.operators.latest import latest_by_key
from tiffin.operators.ordering import global_positions, prior_high_water
from tiffin.sources.batches import api_pages, keyset_batch, time_cursor_batch


def test_latest_by_key_ties_and_nulls(spark):
    rows = [("a", 1, "x"), ("a", 2, None), ("a", 2, "b"), ("b", 5, None), ("b", 5, None), ("c", None, "z")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = {r[0]: (r[1], r[2]) for r in latest_by_key(df, ["k"], ["t", "v"]).collect()}
    assert got == {"a": (2, "b"), "b": (5, None), "c": (None, "z")}


def test_global_positions_match_sorting(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), f"k{i:04d}") for i in range(400)]
    df = spark.createDataFrame(rows, "t int, k string")
    got = {r["k"]: r["position"] for r in global_positions(df, ["t", "k"], partitions=5).collect()}
    expected = {k: i + 1 for i, (_, k) in enumerate(sorted(rows))}
    assert got == expected


def test_prior_high_water_matches_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    rows = [(rng.randint(0, 30), base + dt.timedelta(minutes=rng.randint(0, 500))) for _ in range(300)]
    df = spark.createDataFrame(rows, "o int, v timestamp_ntz")
    got = sorted((r["o"], r["v"], r["high_water"]) for r in prior_high_water(df, "o", "v", partitions=4).collect())
    expected = sorted((o, v, max((w for p, w in rows if p < o), default=None)) for o, v in rows)
    assert got == expected


def test_time_cursor_batch_never_splits_equal_times(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 2, 2, 3)]
    df = spark.createDataFrame([(f"id{i}", "{}", x) for i, x in enumerate(t)],
                               "object_id string, object_value string, update_ts timestamp_ntz")
    assert time_cursor_batch(df, dt.datetime(2023, 1, 1), cap=2).count() == 4
    assert time_cursor_batch(df, dt.datetime(2024, 1, 2), cap=1).count() == 1
    assert time_cursor_batch(df, dt.datetime(2023, 1, 1)).count() == 5


def test_api_pages_cover_every_row_once(spark):
    for n, pages in ((0, 0), (50, 1), (101, 3)):
        df = spark.createDataFrame([(f"c{i:03d}", "n") for i in range(n)], "courier_id string, name string")
        paged = api_pages(df, "courier_id").collect()
        assert len(paged) == n
        assert len({r["page_no"] for r in paged}) == pages


def test_keyset_batch_limit_takes_smallest_ids(spark):
    df = spark.createDataFrame([(i, "x") for i in (5, 1, 9, 3, 7)], "id bigint, v string")
    assert [r[0] for r in keyset_batch(df, 2, 2).collect()] == [3, 5]
    assert keyset_batch(df, -1).where(F.col("id") > 0).count() == 5
