"""Pay runs: what restaurants and couriers are owed beyond what was paid before.

A run never changes the marts' past. It adds up what each payee is owed by all
that is known on its date, takes off what earlier runs paid, and pays the
difference, which is negative after a cancellation. Payments are kept by run date
and written once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.plans.history import MartHistory
from tiffin.sources.feeds import Feeds

PAYMENT = "payee_type string, payee_id string, owed decimal(20,2), paid_before decimal(20,2), amount decimal(20,2), run_date date"
MONEY = "decimal(20,2)"


def owed_at(feeds: Feeds, moments: Sequence[dt.datetime | None]) -> DataFrame:
    """(payee_type, payee_id, moment, owed): each payee's total over all periods known at a moment."""
    history = MartHistory(feeds, moments, any_name=True)
    parts = [(history.settlement_report(), "restaurant", "restaurant_id", "restaurant_reward_sum"),
             (history.courier_ledger(), "courier", "courier_id", "courier_reward_sum")]
    restaurants, couriers = (rows.groupBy(F.lit(kind).alias("payee_type"), F.col(payee).alias("payee_id"), "moment").agg(
        F.sum(reward).cast(MONEY).alias("owed")) for rows, kind, payee, reward in parts)
    return restaurants.union(couriers)


class PayoutLog:
    """The payments under ``path``, one partition per run date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        spark.createDataFrame([], PAYMENT).write.mode("ignore").partitionBy("run_date").parquet(path)

    def payments(self) -> DataFrame:
        paid = self.spark.read.schema(PAYMENT).parquet(self.path)
        return paid.select("run_date", *[name for name in paid.columns if name != "run_date"])

    def run(self, feeds: Feeds, dates: Sequence[dt.date], last_knows_all: bool = False) -> None:
        """Pay each of ``dates`` that comes after the last run paid so far.

        A run knows the rows that arrived before its date began; with
        ``last_knows_all`` the last one knows every row. A stop before the
        payments are written leaves none of a run's, and repeating a run pays nothing more.
        """
        paid = self.payments()
        last = paid.agg(F.max("run_date")).first()[0]
        due = [date for date in sorted(dates) if last is None or date > last]
        if not due:
            return
        moments = [dt.datetime.combine(date, dt.time()) for date in due]
        if last_knows_all:
            moments[-1] = None
        # What was paid before the first of these runs counts as owed at moment -1.
        before = paid.groupBy("payee_type", "payee_id").agg(F.lit(-1).alias("moment"), F.sum("amount").cast(MONEY).alias("owed"))
        known = owed_at(feeds, moments).union(before).groupBy("payee_type", "payee_id").agg(
            F.map_from_entries(F.collect_list(F.struct("moment", "owed"))).alias("owed"))  # one entry per run
        runs = known.withColumn("moment", F.explode(F.sequence(F.lit(0), F.lit(len(due) - 1))))
        owed, earlier = (F.coalesce(F.try_element_at("owed", F.col("moment") - back), F.lit(0).cast(MONEY)) for back in (0, 1))
        date = F.element_at(F.array(*[F.lit(date) for date in due]), F.col("moment") + 1)
        payments = runs.select("payee_type", "payee_id", owed.alias("owed"), earlier.alias("paid_before"),
                               (owed - earlier).cast(MONEY).alias("amount"), date.alias("run_date")).where("amount <> 0")
        (payments.repartition("run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_date").parquet(self.path))
