"""Fields of any JSON text. All texts are made up."""

from __future__ import annotations

import json

import feeds as fx
from tiffin.plans.profile import document_field_profile, fields_of


def test_fields_of_nested_values():
    text = '{"a": [1, "x", [null], {"B.c": true, "b": {}}, 2.5], "a": null, "": {"é\\n": 1e400}, "n": ' + "9" * 5000 + "}"
    assert fields_of(text) == sorted([
        ("a", "array"), ("a", "null"), ("a[]", "number"), ("a[]", "string"), ("a[]", "array"), ("a[]", "object"),
        ("a[][]", "null"), ("a[].B.c", "boolean"), ("a[].b", "object"), ("", "object"), ("é\n", "number"), ("n", "number")])


def test_rows_sent_again_count_once(spark):
    early, late = fx.ts("2024-01-01 00:00:00"), fx.ts("2024-02-01 00:00:00")
    documents = [("1", '{"a": 1}', early), ("1", '{"a": 1}', early), ("2", '{"a": 2}', late), ("3", "[1]", late), ("4", None, None)]
    feeds = fx.make_feeds(spark, user_docs=documents, bonus_outbox=[(1, late, "rank", json.dumps({"A": {}}))])
    assert sorted(map(tuple, document_field_profile(feeds).collect())) == [
        ("bonus_outbox/rank", "A", "object", 1, late, late), ("user_docs", "a", "number", 2, early, late)]
