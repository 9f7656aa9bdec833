"""The whale mart kept current by daily batches instead of being rebuilt from the whole log.

The store is a folder of tables with one part per day, and a batch writes only its own
day's part of each:

* ``counts``: the day's events per user, category and product;
* ``totals``: the day's events per user;
* ``whales``: the day's users that are over the threshold by then;
* ``changes``: per category and product, what the day adds to the price statistics and to
  the whales' interactions. When a user passes the threshold, all their earlier events
  are added, too;
* ``mart``: the new rows of every category that the day has changed.

A day counts once it is in ``days``. A day that was stopped halfway is simply done again:
it replaces its own parts and reads committed days only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shopmart.operators.layout import MART_COLUMNS
from shopmart.operators.whales import MART_COLUMNS_OUT, interaction_counts, rank_products, top_products
from shopmart.sources.store import read_if_exists

PAIR = ("category_id", "product_id")


class MartStore:
    """A whale mart under ``root`` that takes clean events day by day, in date order."""

    def __init__(self, spark: SparkSession, root: str, threshold: int = 50, k: int = 5):
        self.spark, self.root, self.threshold, self.k = spark, root.rstrip("/"), threshold, k

    def last_day(self) -> date | None:
        """The last day whose events are in the mart."""
        days = read_if_exists(self.spark, f"{self.root}/days", "day date")
        return None if days is None else days.agg(F.max("day")).first()[0]

    def _write(self, table: DataFrame, name: str, day: date) -> DataFrame:
        path = f"{self.root}/{name}/day={day}"
        table.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _until(self, name: str, last: date | None, like: DataFrame) -> DataFrame:
        """The parts of a table that committed days have written; empty before the first one."""
        if last is None:
            return like.limit(0)
        schema = StructType([*like.schema, StructField("day", DateType())])
        return (self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
                .where(F.col("day") <= F.lit(last)).select(*like.columns))

    def add_day(self, events: DataFrame, day: date) -> bool:
        """Merge one day's clean events; False if the mart already holds that day."""
        last = self.last_day()
        if last is not None and day <= last:
            return False
        counts = self._write(interaction_counts(events.select(*MART_COLUMNS)), "counts", day)
        totals = self._write(counts.groupBy("user_id").agg(F.sum("n").alias("n")), "totals", day)
        earlier = (self._until("totals", last, totals).join(totals.select("user_id"), "user_id", "left_semi")
                   .groupBy("user_id").agg(F.sum("n").alias("before")))
        # Stored, so that Spark knows how few they are and leaves the counts of all earlier days in place.
        whales = self._write(totals.join(earlier, "user_id", "left")
                             .select("user_id", F.coalesce("before", F.lit(0)).alias("before"), "n")
                             .where(F.col("before") + F.col("n") > self.threshold), "whales", day)
        risen = whales.where(F.col("before") <= self.threshold).select("user_id")
        gained = (counts.join(whales.select("user_id"), "user_id", "left_semi")
                  .unionByName(self._until("counts", last, counts).join(risen, "user_id", "left_semi"))
                  .groupBy(*PAIR).agg(F.sum("n").alias("whale_interactions")))
        stats = counts.groupBy(*PAIR).agg(
            F.sum("n").alias("n"), F.sum("price_sum").alias("price_sum"),
            F.min("price_min").alias("price_min"), F.max("price_max").alias("price_max"))
        changes = self._write(stats.join(gained, list(PAIR), "full"), "changes", day)

        touched = changes.select("category_id").distinct()
        history = changes.unionByName(self._until("changes", last, changes).join(touched, "category_id", "left_semi"))
        self._write(self._mart_of(history), "mart", day)
        self.spark.createDataFrame([(day,)], "day date").write.mode("append").parquet(f"{self.root}/days")
        return True

    def _mart_of(self, changes: DataFrame) -> DataFrame:
        """Mart rows of the categories in ``changes``, which holds all that was ever added to them."""
        baseline = changes.groupBy("category_id").agg(
            (F.sum("price_sum") / F.sum("n")).alias("avg_price"), F.max("price_max").alias("max_price"),
            F.min("price_min").alias("min_price"), F.sum("n").alias("total_events"))
        products = (changes.groupBy(*PAIR).agg(F.sum("whale_interactions").alias("whale_interactions"))
                    .where("whale_interactions is not null"))
        top = top_products(rank_products(products), self.k)
        return top.join(baseline, "category_id").select(*MART_COLUMNS_OUT)

    def mart(self) -> DataFrame:
        """The mart as of the last committed day: each category's rows from the day that changed it last."""
        last = self.last_day()
        if last is None:
            raise ValueError(f"no day has been added to the mart under {self.root}")
        rows = self.spark.read.parquet(f"{self.root}/mart").where(F.col("day") <= F.lit(last))
        newest = rows.groupBy("category_id").agg(F.max("day").alias("day"))
        return rows.join(newest, ["category_id", "day"], "left_semi").select(*MART_COLUMNS_OUT)
