"""Products that go together: co-occurrence pairs, frequent itemsets and association rules.

A basket is the set of distinct products a session viewed (or bought).
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.functions.events import is_type
from shopmart.sources.store import stored


def session_items(clean: DataFrame, event_type: str) -> DataFrame:
    """Distinct (user_session, product_id) of one event type, sessions present."""
    return (clean.where(F.col("user_session").isNotNull() & is_type(event_type))
            .select("user_session", "product_id").distinct())


def co_occurring_pairs(items: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Product pairs (a < b) found together in at least ``min_sessions`` sessions.

    Each product takes along the later ones of its session as one list, and pairs are
    listed where they are counted: only product ids move, not a row per pair and session.
    Products seen in fewer sessions cannot be in such a pair and get no list.
    """
    spark = items.sparkSession
    baskets = stored(items.groupBy("user_session")
                     .agg(F.array_sort(F.collect_list("product_id")).alias("_all")).select("_all"), "baskets")
    qualifying = (baskets.select(F.explode("_all").alias("product_a")).groupBy("product_a")
                  .agg(F.count(F.lit(1)).alias("_s")).where(F.col("_s") >= min_sessions).select("product_a"))
    later = (baskets.select("_all", F.posexplode("_all").alias("_at", "product_a"))
             .where(F.col("_at") < F.size("_all") - 1)
             .join(stored(qualifying, "paired-products"), "product_a", "left_semi")
             .select("product_a", F.slice("_all", F.col("_at") + 2, F.size("_all")).alias("_later")))
    # A fixed number of tasks: by the size of the lists, too many pairs would be counted in one.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (later.repartition(tasks, "product_a").select("product_a", F.explode("_later").alias("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions"))
            .where(F.col("sessions") >= min_sessions))


def purchase_baskets(clean: DataFrame) -> DataFrame:
    """One row per session with purchases: the distinct products bought."""
    return (session_items(clean, "purchase").groupBy("user_session")
            .agg(F.collect_list("product_id").alias("items")))


def min_support_count(baskets: int, share: float = 0.0002, floor: int = 3) -> int:
    """Minimum support as a basket count: max(floor, ceil(share * baskets))."""
    return max(floor, math.ceil(share * baskets))


def fit_fpgrowth(baskets: DataFrame, min_count: int, n_baskets: int,
                 min_confidence: float = 0.2):
    """Parallel FP-growth over the baskets with an absolute minimum support."""
    # FP-growth derives its count threshold as ceil(minSupport * baskets); aiming
    # half a basket below the wanted count keeps floating point from rounding up.
    min_support = (min_count - 0.5) / n_baskets if n_baskets else 1.0
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    return fp.fit(baskets)


def frequent_itemsets(baskets: DataFrame, share: float = 0.0002, floor: int = 3) -> DataFrame:
    """Itemsets (ascending product ids) contained in at least the minimum support of baskets."""
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<bigint>, size int, support bigint")
    model = fit_fpgrowth(baskets, min_support_count(n, share, floor), n)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.size("items").alias("size"),
        F.col("freq").cast("bigint").alias("support"))


def association_rules(baskets: DataFrame, share: float = 0.0002, floor: int = 3,
                      min_confidence: float = 0.2) -> DataFrame:
    """Rules antecedent -> single consequent from the frequent itemsets, with confidence and lift."""
    n = baskets.count()
    empty = ("antecedent array<bigint>, consequent bigint, support bigint, "
             "confidence double, lift double")
    if n == 0:
        return baskets.sparkSession.createDataFrame([], empty)
    model = fit_fpgrowth(baskets, min_support_count(n, share, floor), n, min_confidence)
    supports = model.freqItemsets.select(F.array_sort("items").alias("_all"),
                                         F.col("freq").cast("bigint").alias("support"))
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"), "confidence", "lift",
        F.array_sort(F.concat("antecedent", "consequent")).alias("_all"))
    return rules.join(supports, "_all").select(
        "antecedent", "consequent", "support", "confidence", "lift")
