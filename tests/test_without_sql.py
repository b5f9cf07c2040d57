"""Queries without a SQL statement, checked against brute-force Python over
the small test tables: canonical JSON, sketched quantiles and distinct
counts, surrogate keys and the current loyalty rank."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tiffin import jobs
from tiffin.functions.jsonfields import is_json_object
from tiffin.operators.keys import assign_surrogate_keys
from tiffin.plans.audits import canonical_documents
from tiffin.plans.pipeline import FullLoad
from tiffin.sources.feeds import read_feed

FRACTION = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\.\d+$")


def _strip_fractions(value):
    if isinstance(value, dict):
        return {k: _strip_fractions(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_strip_fractions(v) for v in value]
    if isinstance(value, str):
        match = FRACTION.match(value)
        return match.group(1) if match else value
    return value


def _keys_sorted(pairs):
    keys = [k for k, _ in pairs]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    return dict(pairs)


def test_canonical_documents(spark, small_folder):
    rows = jobs.canonical_documents(spark, small_folder).collect()
    originals = {(r[0], r[2]): r[1] for r in read_feed(spark, small_folder, "order_docs").collect()}
    assert rows
    for object_id, update_ts, canonical in rows:
        original = json.loads(originals[(object_id, update_ts)], parse_float=Decimal)
        parsed = json.loads(canonical, parse_float=Decimal, object_pairs_hook=_keys_sorted)
        assert parsed == _strip_fractions(original)
        outside_strings = re.sub(r'"(\\.|[^"\\])*"', '""', canonical)
        assert not re.search(r"\s", outside_strings)
        assert "\\u04" not in canonical


def test_equal_documents_get_equal_text(spark):
    # Two versions of one made-up document that differ only in key order and spacing.
    df = spark.createDataFrame([("a", '{"b": 1, "a": {"y": "2024-01-01 10:00:00.123", "x": [2, 1]}}', None),
                                ("a", '{"a":{"x":[2,1],"y":"2024-01-01 10:00:00"},"b":1}', None)],
                               "object_id string, object_value string, update_ts timestamp_ntz")
    texts = {r[0] for r in canonical_documents(df).select("canonical").collect()}
    assert texts == {'{"a":{"x":[2,1],"y":"2024-01-01 10:00:00"},"b":1}'}


def test_approx_quantiles_within_rank_error(spark, small_folder):
    load = FullLoad.from_folder(spark, small_folder)
    minutes = defaultdict(list)
    for r in load.deliveries.select(F.year("order_ts"), F.month("order_ts"),
                                    ((F.unix_micros(F.col("delivery_ts").cast("timestamp"))
                                      - F.unix_micros(F.col("order_ts").cast("timestamp"))) / 6e7)).collect():
        minutes[(r[0], r[1])].append(r[2])
    for row in jobs.approx_delivery_time_quantiles(spark, small_folder).collect():
        values = sorted(minutes[(row["year"], row["month"])])
        n = len(values)
        assert row["deliveries"] == n
        for p, got in ((0.5, row["p50_minutes"]), (0.9, row["p90_minutes"]), (0.99, row["p99_minutes"])):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            # Within 1% of n in rank; when no whole rank is that close to p n
            # (small groups), the nearest whole rank is the best possible.
            best = min(abs(r - p * n) for r in range(1, n + 1))
            assert ranks and min(abs(rank - p * n) for rank in ranks) <= max(0.01 * n, best) + 1e-9


def test_approx_distinct_customers(spark, small_folder):
    load = FullLoad.from_folder(spark, small_folder)
    users = defaultdict(set)
    for r in load.orders.where(F.col("order_status") == "CLOSED").select(
            "restaurant_id", F.year("order_ts"), F.month("order_ts"), "user_id").collect():
        users[(r[0], r[1], r[2])].add(r[3])
    for row in jobs.approx_distinct_customers(spark, small_folder).collect():
        exact = len(users[(row["restaurant_id"], row["year"], row["month"])])
        if exact < 100:
            assert row["customers"] == exact
        else:
            assert abs(row["customers"] - exact) <= 0.05 * exact


def test_surrogate_keys_follow_time_and_stay_stable(spark, small_folder):
    orders = FullLoad.from_folder(spark, small_folder).orders
    got = {r[0]: r[1] for r in jobs.surrogate_key_assign(spark, small_folder).collect()}
    ordered = sorted((r[1], r[0]) for r in orders.select("order_key", "order_ts").collect())
    assert got == {key: i + 1 for i, (_, key) in enumerate(ordered)}
    first = orders.where(F.col("order_ts") < "2024-01-01")
    existing = assign_surrogate_keys(None, first, "order_key", ["order_ts", "order_key"], "order_id")
    grown = {r[0]: r[1] for r in assign_surrogate_keys(existing, orders, "order_key", ["order_ts", "order_key"],
                                                       "order_id").collect()}
    kept = {r[0]: r[1] for r in existing.collect()}
    assert all(grown[k] == v for k, v in kept.items())
    assert min(v for k, v in grown.items() if k not in kept) > max(kept.values())
    assert len(set(grown.values())) == len(grown)


def test_user_current_rank(spark, small_folder):
    latest = {}
    for r in read_feed(spark, small_folder, "bonus_outbox").where(F.col("event_type") == "user_rank").collect():
        try:
            body = json.loads(r["event_value"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("user_id"), int) \
                or not isinstance(body.get("rank_id"), int):
            continue
        key = (r["event_ts"], r["id"])
        if body["user_id"] not in latest or key > latest[body["user_id"]][0]:
            latest[body["user_id"]] = (key, body["rank_id"])
    ranks = {r["id"]: r for r in read_feed(spark, small_folder, "bonus_ranks").collect()}
    got = {r["user_id"]: (r["rank_id"], r["rank_name"], r["since"])
           for r in jobs.user_current_rank(spark, small_folder).collect()}
    expected = {u: (rank, ranks[rank]["name"] if rank in ranks else None, key[0])
                for u, (key, rank) in latest.items()}
    assert got == expected


def test_only_whole_json_objects_are_valid(spark):
    # Text that a lenient parser accepts up to some point; made up for the test.
    texts = {'{"a":1}': True, ' {"a":"it\'s"} ': True, '{"a":1} x': False, '{"a":1}{"b":2}': False, "{'a':1}": False,
             "[1]": False, "null": False, "": False, '{"a":': False}
    df = spark.createDataFrame([(text,) for text in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", is_json_object("t")).collect()} == texts


def test_canonical_text_keeps_the_spelling_of_numbers(spark):
    text = '{"z": 100.0, "b": [60.50, -1e3, 1E-2], "a": "7.10 or \\"8.0\\"", "c": null, "d": true, "n1": 12345678901234567890}'
    df = spark.createDataFrame([("a", text, None)], "object_id string, object_value string, update_ts timestamp_ntz")
    assert canonical_documents(df).first().canonical == (
        '{"a":"7.10 or \\"8.0\\"","b":[60.50,-1e3,1E-2],"c":null,"d":true,"n1":12345678901234567890,"z":100.0}')
