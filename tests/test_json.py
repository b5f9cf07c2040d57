"""What counts as a JSON object. All texts are made up, many of them broken on purpose."""

from __future__ import annotations

from tiffin.functions.jsonfields import is_json_object

OBJECTS = ["{}", ' {"a": 1}', '\n\t\r{"a": [1, {"b": 2}]} ', '{"a": "it\'s"}', '{"": 1}', '{"a": 1, "a": 2}']
OTHERS = ["", "  ", "null", "1", '"x"', "[]", "[{}]", "{} {}", "{},{}", "{} x", '{"a": 1', '{"a": 1,}', '{"a" 1}', "{a: 1}",
          "{'a': 1}", "{,}", "\x0b{}", None]


def test_only_whole_objects_are_valid(spark):
    rows = spark.createDataFrame([(text,) for text in OBJECTS + OTHERS], "text string")
    found = [row.text for row in rows.where(is_json_object("text")).collect()]
    assert sorted(found) == sorted(OBJECTS)
