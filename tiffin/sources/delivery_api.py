"""The paged delivery API as a Spark data source, and a backfill of its history.

The API answers one request at a time: the deliveries of a time window, a page
from an offset on. How many pages there are is only known once one comes back
empty. Windows don't depend on each other, so each is read by a task of its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tiffin.functions.timefields import ntz_literal
from tiffin.schemas import RAW_FEEDS, split_columns
from tiffin.sources.batches import LOOK_BACK_DAYS
from tiffin.sources.batchlog import BatchLog

# (from, to, offset) -> the next deliveries with from <= order_ts < to, sorted by delivery_id; none past the end.
Request = Callable[[dt.datetime, dt.datetime, int], list[dict]]

DELIVERY = ", ".join(column for column in split_columns(RAW_FEEDS["delivery_feed"]) if not column.startswith("fetched_at"))
PAGED = f"{DELIVERY}, window_from TIMESTAMP_NTZ, page_no INT"
WINDOW = dt.timedelta(days=LOOK_BACK_DAYS)
STAMP = "%Y%m%dT%H%M%S"


@dataclass
class ApiWindow(InputPartition):
    start: dt.datetime
    end: dt.datetime


def delivery_api(request: Request) -> type[DataSource]:
    """A data source named ``delivery_api`` that sends its requests through ``request``.

    Its options ``from`` and ``to`` are ISO times; ``to`` is not included. A
    request that fails, after Spark's own retries of the task, fails the read.
    """
    names = [column.split()[0] for column in split_columns(DELIVERY)]

    class Reader(DataSourceReader):
        def __init__(self, start: dt.datetime, end: dt.datetime):
            self.start, self.end = start, end

        def partitions(self) -> list[ApiWindow]:
            count = -((self.start - self.end) // WINDOW)
            return [ApiWindow(self.start + i * WINDOW, min(self.start + (i + 1) * WINDOW, self.end)) for i in range(count)]

        def read(self, window: ApiWindow) -> Iterator[tuple]:
            offset = page_no = 0
            while page := request(window.start, window.end, offset):
                for delivery in page:
                    yield (*[delivery[name] for name in names], window.start, page_no)
                offset, page_no = offset + len(page), page_no + 1

    class DeliveryApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return "delivery_api"

        def schema(self) -> str:
            return PAGED

        def reader(self, schema) -> Reader:
            return Reader(*[dt.datetime.fromisoformat(self.options[name]) for name in ("from", "to")])

    return DeliveryApi


class DeliveryBackfill:
    """Loads the API's history into an append-only log, some windows at a time.

    A batch is in the log whole or not at all, and is named for the time it
    covers. A run starts where the log ends, so after a stop it asks only for
    what is missing.
    """

    def __init__(self, spark: SparkSession, path: str, request: Request, windows_at_once: int = 8):
        self.spark, self.windows_at_once = spark, windows_at_once
        self.log = BatchLog(spark, path, f"{PAGED}, fetched_at TIMESTAMP_NTZ")
        spark.dataSource.register(delivery_api(request))

    def run(self, since: dt.datetime, until: dt.datetime) -> None:
        """Read the seven-day windows from ``since`` on, up to the one that holds ``until``."""
        start = max((dt.datetime.strptime(name.split("-")[1], STAMP) for name in self.log.names()), default=since)
        while start <= until:
            weeks = min(self.windows_at_once, (until - start) // WINDOW + 1)
            end = start + weeks * WINDOW
            pages = self.spark.read.format("delivery_api").option("from", start.isoformat()).option("to", end.isoformat()).load()
            fetched_at = ntz_literal(dt.datetime.now(dt.timezone.utc))
            self.log.append(f"{start:{STAMP}}-{end:{STAMP}}", pages.withColumn("fetched_at", fetched_at))
            start = end

    def deliveries(self) -> DataFrame:
        """What was read, as rows of the delivery feed."""
        return self.log.read().drop("batch", "window_from", "page_no")

    def pages(self) -> DataFrame:
        """The pages read, with how many deliveries each holds, and the first and last of them."""
        return self.log.read().groupBy("window_from", "page_no").agg(
            F.count(F.lit(1)).cast("int").alias("deliveries"), F.min("delivery_id").alias("first_delivery_id"),
            F.max("delivery_id").alias("last_delivery_id"))
