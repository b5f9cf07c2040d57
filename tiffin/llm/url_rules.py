"""Allow and block URLs by host and path rules with a sorted sweep.

A host is turned into a key by reversing its labels (``blog.example.org`` ->
``org.example.blog.``). A rule for ``example.org`` then covers exactly the keys
from ``org.example.`` to just before ``org.example/``: an interval, and rule
intervals are nested or apart, never crossing. Pages and rules are cut into
the same key ranges, each range is sorted, and one sweep keeps a stack of the
rules whose interval is open. A rule that spans several ranges is copied into
each. A host with very many pages is split over ranges by path and page.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (host, path, verdict): a rule holds for its host and every subdomain.
DEFAULT_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each ended by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _range_starts(keys: DataFrame, parts: int) -> list[str]:
    """First key of each of at most ``parts`` ranges of about equal row counts."""
    ranged = keys.repartitionByRange(parts, "place").groupBy(F.spark_partition_id().alias("part"))
    return sorted(row.first for row in ranged.agg(F.min("place").alias("first")).collect())[1:]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge the pages of sorted ranges; rules come before the pages they cover."""
    part, open_rules = None, []  # of (host key, {path: (verdict, rule text)})
    for batch in batches:
        rows = batch.to_pydict()
        out = {"page_id": [], "host": [], "path": [], "rule": [], "verdict": []}
        for at, key, path, verdict, host, page in zip(*(rows[name] for name in
                                                      ("part", "key", "path", "verdict", "host", "page_id"))):
            if at != part:
                part, open_rules = at, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if verdict is not None:
                if not open_rules or open_rules[-1][0] != key:
                    open_rules.append((key, {}))
                known = open_rules[-1][1].get(path)
                if known is None or verdict == "block":
                    open_rules[-1][1][path] = (verdict, host + path)
                continue
            found = None
            for _, by_path in reversed(open_rules):
                fitting = [rule for rule in by_path if path.startswith(rule)]
                if fitting:
                    found = by_path[max(fitting, key=len)]
                    break
            out["page_id"].append(page)
            out["host"].append(host)
            out["path"].append(path)
            out["verdict"].append(found and found[0])
            out["rule"].append(found and found[1])
        if out["host"]:
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("page_id", batch.schema.field("page_id").type), ("host", pa.string()), ("path", pa.string()),
                ("rule", pa.string()), ("verdict", pa.string())]))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", page: str = "page_id",
               url: str = "url") -> DataFrame:
    """One verdict for every page, by the most specific rule that fits its URL.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest fitting host
    wins, then the longest path; of two equal rules the one that blocks. Pages
    without a fitting rule get a null ``rule`` and the ``default`` verdict. A
    null URL or one without ``://`` has an empty host and path and fits no rule.
    Repeated pages are judged each. Columns: page_id, host, path, rule, verdict.
    """
    spark = pages.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parsed = pages.select(F.col(page).alias("page_id"), url_host(F.col(url)).alias("host"),
                          url_path(F.col(url)).alias("path"))
    keyed = parsed.withColumn("key", host_key(F.col("host")))
    # The tail only spreads the pages of one host over ranges.
    place = F.concat_ws("\x00", "key", "path", F.hex(F.xxhash64("page_id")))
    placed = keyed.withColumn("place", place)
    starts = _range_starts(placed.select("place"), parts)

    def page_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = pa.array([bisect_right(starts, value) for value in batch.column("place").to_pylist()], pa.int32())
            verdict = pa.nulls(len(batch), pa.string())
            yield pa.RecordBatch.from_arrays(
                [at, *(batch.column(name) for name in ("key", "path")), verdict, batch.column("host"),
                 batch.column("page_id")], ["part", "key", "path", "verdict", "host", "page_id"])

    def rule_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for rule in batch.to_pylist():
                first = bisect_right(starts, rule["key"])
                last = bisect_left(starts, rule["key"][:-1] + "/")
                rows += [{**rule, "part": at} for at in range(first, last + 1)]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("part", pa.int32()), ("key", pa.string()), ("path", pa.string()), ("verdict", pa.string()),
                    ("host", pa.string())]))

    page_type = placed.schema["page_id"].dataType.simpleString()
    page_rows = placed.mapInArrow(page_ranges, "part int, key string, path string, verdict string, host string, "
                                               f"page_id {page_type}")
    known_rules = rules.where("host is not null and path is not null and verdict is not null").select(
        host_key(F.translate("host", UPPER, LOWER)).alias("key"), "path", "verdict",
        F.translate("host", UPPER, LOWER).alias("host"))
    rule_rows = known_rules.mapInArrow(rule_ranges, "part int, key string, path string, verdict string, host string")
    both = page_rows.unionByName(rule_rows.withColumn("page_id", F.lit(None).cast(page_type)))
    ordered = both.repartitionById(len(starts) + 1, F.col("part")).sortWithinPartitions(
        "part", "key", F.col("verdict").isNull())
    judged = ordered.mapInArrow(_sweep, f"page_id {page_type}, host string, path string, rule string, verdict string")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of the default rules for the whole ``pages`` table."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)
