"""Fields found in raw JSON, without a list of fields given beforehand."""

from __future__ import annotations

import json
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tiffin.functions.jsonfields import is_json_object
from tiffin.sources.feeds import Feeds

class _Members:
    """A JSON object's members, with names that occur twice."""

    def __init__(self, pairs: list[tuple]):
        self.pairs = pairs


JSON_TYPES = {_Members: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def fields_of(text: str) -> list[tuple[str, str]]:
    """Each path in a JSON text with the types found there, once. An array's elements share the path ``name[]``."""
    found, todo = set(), [("", json.loads(text, strict=False, parse_int=float, object_pairs_hook=_Members))]
    while todo:
        path, value = todo.pop()
        if isinstance(value, _Members):
            inner = [(f"{path}.{name}" if path else name, item) for name, item in value.pairs]
        elif isinstance(value, list):
            inner = [(f"{path}[]", item) for item in value]
        else:
            continue
        found.update((name, JSON_TYPES[type(item)]) for name, item in inner)
        todo += inner
    return sorted(found)


@F.pandas_udf(ArrayType(StructType().add("field", "string").add("json_type", "string")))
def json_fields(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [{"field": name, "json_type": kind} for name, kind in fields_of(text)])


def _source(rows: DataFrame, source: Column, text: str, time: str) -> DataFrame:
    # Rows sent again count once.
    return rows.distinct().where(is_json_object(text)).select(
        source.alias("source"), F.col(text).alias("text"), F.col(time).alias("seen"))


def document_field_profile(feeds: Feeds) -> DataFrame:
    """Fields of documents and event payloads, with their types, how many rows hold them, and when."""
    documents = [_source(getattr(feeds, name), F.lit(name), "object_value", "update_ts")
                 for name in ("restaurant_docs", "user_docs", "order_docs")]
    events = _source(feeds.bonus_outbox, F.concat_ws("/", F.lit("bonus_outbox"), "event_type"), "event_value", "event_ts")
    rows = reduce(DataFrame.unionByName, [*documents, events])
    return (rows.select("source", "seen", json_fields("text").alias("fields")).select("source", "seen", F.inline("fields"))
            .groupBy("source", "field", "json_type")
            .agg(F.count(F.lit(1)).alias("documents"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")))
