"""Whom to offer what: the mart turned into a marketing list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmart.functions.events import is_type
from shopmart.operators.whales import rank_products, top_products


def whale_offers(clean: DataFrame, threshold: int = 50, k: int = 5) -> DataFrame:
    """Per whale, the top products of their favourite category that they have not bought.

    The favourite has most of the whale's own events, the smallest id among ties. A
    product counts as bought whatever category the purchase was in. Events are reduced to
    one row per user, category and product before anything else.
    """
    counts = (clean.groupBy("user_id", "category_id", "product_id")
              .agg(F.count(F.lit(1)).alias("n"), F.max(is_type("purchase")).alias("bought"))
              .withColumn("total", F.sum("n").over(Window.partitionBy("user_id")))
              .where(F.col("total") > threshold))
    products = counts.groupBy("category_id", "product_id").agg(F.sum("n").alias("whale_interactions"))
    top = top_products(rank_products(products), k).select("category_id", "product_id", "rank")
    favourites = (counts.groupBy("user_id", "category_id").agg(F.sum("n").alias("n"))
                  .groupBy("user_id").agg(F.min_by("category_id", F.struct(-F.col("n"), "category_id")).alias("category_id")))
    bought = counts.where("bought").select("user_id", "product_id")
    return (favourites.join(top, "category_id").join(bought, ["user_id", "product_id"], "left_anti")
            .select("user_id", "category_id", "product_id", "rank"))
