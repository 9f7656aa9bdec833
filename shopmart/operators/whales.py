"""The whale mart: which products the most active users ("whales") touch most in each
category, next to that category's price statistics.

Two layers live here:

* step operators (``category_baseline`` ... ``order_mart``) that each do one
  step on clean events, usable on their own;
* ``whale_mart``, which composes the same semantics in a single scan: clean
  events are first reduced to one row per (user, category, product), and every
  later step (user totals, whale filter, product counts, category statistics)
  works on that much smaller table. Repeated rows and hot users collapse in the
  map-side partial aggregate, so a crawler that owns a large share of all rows
  costs one row per product it touched, not one row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmart.functions.events import utc_week_monday
from shopmart.operators.layout import MART_COLUMNS, cache_events, partition_by_user, row_count
from shopmart.session import checkpoint_root
from shopmart.sources.store import stored

MART_ORDER = ("total_events", "category_id", "rank", "product_id")
MART_COLUMNS_OUT = ("category_id", "product_id", "whale_interactions", "rank",
                    "avg_price", "max_price", "min_price", "total_events")


# ---------------------------------------------------------------------------
# Step operators
# ---------------------------------------------------------------------------

def category_baseline(events: DataFrame) -> DataFrame:
    """Mean, highest and lowest price and number of events per category, over all users."""
    return events.groupBy("category_id").agg(
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.count("product_id").alias("total_events"),
    )


def user_profiles(events: DataFrame) -> DataFrame:
    """Per user: events, exact number of distinct categories and mean price per event."""
    return events.groupBy("user_id").agg(
        F.count("product_id").alias("user_events"),
        F.count_distinct("category_id").alias("unique_categories"),
        F.avg("price").alias("avg_check"),
    )


def whale_users(profiles: DataFrame, threshold: int = 50) -> DataFrame:
    """IDs of users with strictly more than ``threshold`` events."""
    return profiles.where(F.col("user_events") > threshold).select("user_id")


def whale_activity(events: DataFrame, whales: DataFrame) -> DataFrame:
    """All events of the whales, unchanged.

    A left-semi join: each event appears once whatever the whale table holds.
    The whale set grows with the data, so no broadcast is forced. It is stored
    first: a small one is then sent to every task and no event moves. For a large
    one both sides are shuffled as they are, which lets adaptive execution split
    the events of a very active user; it cannot split next to an aggregate.
    """
    return events.join(stored(whales, "whales"), "user_id", "left_semi").select(*events.columns)


def whale_products(activity: DataFrame) -> DataFrame:
    """Whale events per (product, category) pair; events, not distinct users."""
    return activity.groupBy("product_id", "category_id").agg(
        F.count("user_id").alias("whale_interactions"))


def rank_products(products: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rank within category by descending interactions; ties share a rank and leave gaps.

    ``by`` names further columns that separate rankings, such as a week.
    """
    w = Window.partitionBy(*by, "category_id").orderBy(F.desc("whale_interactions"))
    return products.withColumn("rank", F.rank().over(w))


def top_products(ranked: DataFrame, k: int = 5) -> DataFrame:
    """Rows ranked ``k`` or better, ties included (planned as a per-group limit)."""
    return ranked.where(F.col("rank") <= k)


def strict_top_products(products: DataFrame, k: int = 5) -> DataFrame:
    """Exactly ``k`` products per category (fewer if it has fewer), ties broken by product id."""
    w = Window.partitionBy("category_id").orderBy(F.desc("whale_interactions"), F.asc("product_id"))
    return (
        products.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("category_id", "product_id", "whale_interactions", "position")
    )


def attach_baseline(top: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add each category's statistics to its top products; categories without whales drop out."""
    return top.join(baseline, "category_id", "inner").select(*MART_COLUMNS_OUT)


def order_mart(mart: DataFrame) -> DataFrame:
    """Busiest category first, then category id, rank and product id."""
    return mart.orderBy(F.desc("total_events"), F.asc("category_id"), F.asc("rank"),
                        F.asc("product_id"))


def preview_mart(mart: DataFrame, n: int = 10) -> DataFrame:
    """Print the first ``n`` ordered rows in full and return them.

    Sort and limit stay adjacent so Spark plans them as one top-n operator.
    """
    head = order_mart(mart).limit(n)
    head.show(n, truncate=False)
    return head


# ---------------------------------------------------------------------------
# Single-scan pipeline
# ---------------------------------------------------------------------------

def interaction_counts(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (user, category, product) and ``by``: events and price sum, min and max."""
    return clean.groupBy(*by, "user_id", "category_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
    )


def products_of_whales(clean: DataFrame, threshold: int = 50) -> DataFrame:
    """Whale events per (product, category) from one scan: events are counted before users are judged."""
    counts = interaction_counts(clean).select("user_id", "category_id", "product_id", "n")
    return (counts.withColumn("_total", F.sum("n").over(Window.partitionBy("user_id")))
            .where(F.col("_total") > threshold)
            .groupBy("product_id", "category_id").agg(F.sum("n").alias("whale_interactions")))


def mart_from_counts(counts: DataFrame, threshold: int = 50, k: int = 5,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """The mart from (user, category, product) counts, in one pass with no join.

    With ``by``, one mart for each value of those columns.

    1. a window over each user's rows gives the user's event total (whale or not);
    2. one aggregate per (category, product) gives all-user counts and price
       statistics and the whale-only count;
    3. windows over each category (one exchange on category, shared by both)
       give the category's statistics and the rank among products with whale
       events, limited to ``k`` per category.
    Every stage after the first aggregate works on one row per distinct
    (user, category, product) or (category, product), never per event.
    """
    user_total = F.sum("n").over(Window.partitionBy(*by, "user_id"))
    per_product = (
        counts.withColumn("_whale", user_total > threshold)
        .groupBy(*by, "category_id", "product_id")
        .agg(F.sum("n").alias("_n"), F.sum("price_sum").alias("_ps"),
             F.min("price_min").alias("_min"), F.max("price_max").alias("_max"),
             F.sum(F.when(F.col("_whale"), F.col("n"))).alias("_wn"))
    )
    cat = Window.partitionBy(*by, "category_id")
    with_stats = per_product.select(
        *by, "category_id", "product_id",
        (F.col("_wn")).cast("bigint").alias("whale_interactions"),
        (F.sum("_ps").over(cat) / F.sum("_n").over(cat)).alias("avg_price"),
        F.max("_max").over(cat).alias("max_price"),
        F.min("_min").over(cat).alias("min_price"),
        (F.sum("_n").over(cat)).cast("bigint").alias("total_events"),
    ).where(F.col("whale_interactions").isNotNull())
    ranked = top_products(rank_products(with_stats, by), k)
    return ranked.select(*by, *MART_COLUMNS_OUT)


def whale_mart(clean: DataFrame, threshold: int = 50, k: int = 5,
               optimized: bool = False, partitions: int | None = None) -> DataFrame:
    """The whale mart over clean events, in the project's plain or optimized mode.

    ``optimized=True`` partitions the (projected) clean events by user and
    caches them; the per-user steps then run without a further shuffle. The
    caller owns the cache: use :func:`whale_mart_partitioned` to get the
    cached-row report and release it.
    """
    events = clean.select(*MART_COLUMNS)
    if optimized:
        events = cache_events(partition_by_user(events, partitions))
    return mart_from_counts(interaction_counts(events), threshold, k)


def whale_mart_by_week(clean: DataFrame, threshold: int = 50, k: int = 5) -> DataFrame:
    """One whale mart per UTC week (``week_start``, a Monday), whales judged within the week."""
    weekly = clean.select(utc_week_monday().alias("week_start"), *MART_COLUMNS)
    by = ("week_start",)
    return mart_from_counts(interaction_counts(weekly, by), threshold, k, by)


def whale_mart_partitioned(clean: DataFrame, threshold: int = 50, k: int = 5,
                           partitions: int | None = None,
                           log=print) -> DataFrame:
    """Optimized mode end to end: partition by user, cache, report, compute, release.

    The user partitioning satisfies both the (user, category, product)
    aggregate and the per-user window, so neither shuffles. The mart (a few
    rows per category) is materialized before the cache is released, so the
    returned DataFrame no longer depends on it.
    """
    checkpoint_root(clean.sparkSession)
    events = cache_events(partition_by_user(clean.select(*MART_COLUMNS), partitions))
    try:
        cached = row_count(events)
        log(f"Rows loaded to cache: {cached}")
        mart = mart_from_counts(interaction_counts(events), threshold, k)
        return mart.checkpoint(eager=True)
    finally:
        events.unpersist()


def category_whale_share(clean: DataFrame, threshold: int = 50) -> DataFrame:
    """Per category: clean events, those by whales, and the whales' share."""
    counts = interaction_counts(clean.select(*MART_COLUMNS)).select(
        "user_id", "category_id", "n")
    user_total = F.sum("n").over(Window.partitionBy("user_id"))
    return (
        counts.withColumn("is_whale", user_total > threshold)
        .groupBy("category_id")
        .agg(F.sum("n").cast("bigint").alias("total_events"),
             F.sum(F.when(F.col("is_whale"), F.col("n")).otherwise(F.lit(0)))
             .cast("bigint").alias("whale_events"))
        .withColumn("whale_share", F.col("whale_events") / F.col("total_events"))
    )
