"""An accounting journal of closed sales, posted while order documents stream in.

The versions seen of each order are kept in a log of their own. A micro-batch works
out the postings of the orders it names, with and without its versions, and only
those that changed go into the journal's log, each with a revision. A version that
arrives behind a newer one thus corrects what was posted, and files once written
stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.jsonfields import parse_json, to_number
from tiffin.functions.timefields import micros_text, parse_doc_time
from tiffin.operators.latest import latest_by_key
from tiffin.plans.model import CLOSED
from tiffin.plans.staging import valid_documents
from tiffin.schemas import ORDER_DOC
from tiffin.sources.batchlog import BatchLog
from tiffin.streaming.sources import feed_stream, run_batches

VERSION = ("order_key STRING, posted_at STRING, object_value STRING, closed BOOLEAN, restaurant_id STRING, "
           "order_date STRING, amount STRING")
CHANGE = ("order_key STRING, posted_at STRING, entry STRING, revision BIGINT, stands BOOLEAN, "
          "restaurant_id STRING, order_date STRING, amount STRING")


def order_versions(docs: DataFrame) -> DataFrame:
    """The sale, if any, that each version of an order leaves. Versions without an ``_id`` or a time are left out."""
    doc = parse_json("object_value", ORDER_DOC)
    amount = F.coalesce(to_number(F.col("doc.cost")), F.lit(0)).cast("decimal(20,2)")
    return (valid_documents(docs).select("object_value", "update_ts", doc.alias("doc"))
            .where("doc._id is not null and update_ts is not null")
            .select(F.col("doc._id").alias("order_key"), micros_text(F.col("update_ts")).alias("posted_at"), "object_value",
                    F.coalesce(F.col("doc.final_status") == CLOSED, F.lit(False)).alias("closed"),
                    F.col("doc.restaurant.id").alias("restaurant_id"),
                    F.to_date(parse_doc_time(F.col("doc.date"))).cast("string").alias("order_date"),
                    amount.cast("string").alias("amount")))


def _postings(versions: DataFrame) -> DataFrame:
    """What orders' versions post: a sale taken back or added, by order, time and entry."""
    # Of several texts at one time, the greatest counts.
    chosen = latest_by_key(versions, ["order_key", "posted_at"], ["object_value"],
                           ["closed", "restaurant_id", "order_date", "amount"])
    sale = F.when(F.col("closed"), F.struct("restaurant_id", "order_date", "amount"))
    steps = chosen.select("order_key", "posted_at", sale.alias("now")).withColumn(
        "before", F.lag("now").over(Window.partitionBy("order_key").orderBy("posted_at")))
    entries = F.array(F.struct(F.lit("reversal").alias("entry"), F.col("before").alias("sale")),
                      F.struct(F.lit("sale").alias("entry"), F.col("now").alias("sale")))
    return (steps.where(~F.col("now").eqNullSafe(F.col("before")))
            .select("order_key", "posted_at", F.explode(entries).alias("posting"))
            .where("posting.sale is not null").select("order_key", "posted_at", "posting.entry", "posting.sale"))


def changed_postings(held: DataFrame | None, added: DataFrame, revision: int) -> DataFrame:
    """The postings that ``added`` versions change, given the versions ``held`` of the same orders."""
    if held is None:
        return _postings(added).select("order_key", "posted_at", "entry", F.lit(revision).cast("long").alias("revision"),
                                       F.lit(True).alias("stands"), "sale.*")
    held = held.join(added.select("order_key").distinct(), "order_key", "left_semi")
    keys = ["order_key", "posted_at", "entry"]
    both = _postings(held).withColumnRenamed("sale", "old").join(
        _postings(held.unionByName(added)).withColumnRenamed("sale", "new"), keys, "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *keys, F.lit(revision).cast("long").alias("revision"), F.col("new").isNotNull().alias("stands"), "new.*")


class SalesJournal:
    """The journal under one root folder, with the progress of its stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.log = BatchLog(spark, f"{root}/postings", CHANGE)
        self.log.append("start", spark.createDataFrame([], CHANGE))
        self.versions = BatchLog(spark, f"{root}/versions", VERSION)

    def run(self, folder: str, max_files_per_trigger: int | None = None, continuous: bool = False):
        """Post the order documents that arrived since the last run.

        A micro-batch repeated after a stop is known to the logs by its number.
        """
        versions = order_versions(feed_stream(self.spark, folder, "order_docs", max_files_per_trigger))
        return run_batches(versions, self._post, f"{self.root}/progress", continuous)

    def _post(self, batch: DataFrame, number: int) -> None:
        self.versions.append(f"{number}", batch)
        kept = self.versions.read()
        # A repeated micro-batch starts from the same versions as the first time.
        held = kept.where(F.col("batch").cast("long") < number).drop("batch") if number else None
        added = kept.where(F.col("batch").cast("long") == number).drop("batch")
        self.log.append(f"{number}", changed_postings(held, added, number + 1))

    def read(self) -> DataFrame:
        """The postings that stand: of each, the latest revision."""
        latest = latest_by_key(self.log.read().drop("batch"), ["order_key", "posted_at", "entry"], ["revision"])
        amount = F.col("amount").cast("decimal(20,2)")
        return latest.where("stands").select(
            "order_key", F.col("posted_at").cast("timestamp_ntz").alias("posted_at"), "entry", "restaurant_id",
            F.col("order_date").cast("date").alias("order_date"),
            F.when(F.col("entry") == "reversal", -amount).otherwise(amount).cast("decimal(20,2)").alias("amount"))
