"""Brands, categories and products: funnels, cubes, price statistics and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmart.functions.events import (EVENT_TYPES, is_type, normalized_brand, normalized_type,
                                       utc_day)
from shopmart.sources.store import stored
from shopmart.sources.tables import EVENT_COLUMNS


def brand_event_counts(clean: DataFrame) -> DataFrame:
    """Per normalized brand (case and surrounding spaces merged): events, users, purchases, revenue."""
    purchase = is_type("purchase")
    return (
        clean.withColumn("brand", normalized_brand())
        .where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("events"),
             F.count_distinct("user_id").alias("users"),
             F.count_if(purchase).alias("purchases"),
             F.coalesce(F.sum(F.when(purchase, F.col("price"))), F.lit(0.0)).alias("revenue"))
    )


def category_funnel(clean: DataFrame) -> DataFrame:
    """Per category: views, carts, removals, purchases, viewers, buyers, purchases per view."""
    t = normalized_type()
    return (
        clean.groupBy("category_id")
        .agg(F.count_if(t == "view").alias("views"),
             F.count_if(t == "cart").alias("carts"),
             F.count_if(t == "remove_from_cart").alias("removals"),
             F.count_if(t == "purchase").alias("purchases"),
             F.count_distinct(F.when(t == "view", F.col("user_id"))).alias("viewers"),
             F.count_distinct(F.when(t == "purchase", F.col("user_id"))).alias("buyers"))
        .withColumn("purchases_per_view",
                    F.when(F.col("views") > 0, F.col("purchases") / F.col("views")))
    )


def event_type_pivot(clean: DataFrame) -> DataFrame:
    """Category by event type table of counts; one column per known type, 0 when absent."""
    return (
        clean.withColumn("_t", normalized_type())
        .groupBy("category_id").pivot("_t", list(EVENT_TYPES)).agg(F.count(F.lit(1)))
        .fillna(0, subset=list(EVENT_TYPES))
    )


def category_event_cube(clean: DataFrame) -> DataFrame:
    """Event counts for every subset of {category, event type, day}, subtotals and total.

    Events are first counted per (category, type, day) so the cube expands the
    small aggregate, not the raw rows.
    """
    cells = (
        clean.select("category_id", normalized_type().alias("event_type"),
                     utc_day().alias("day"))
        .groupBy("category_id", "event_type", "day").agg(F.count(F.lit(1)).alias("n"))
    )
    return (cells.cube("category_id", "event_type", "day")
            .agg(F.sum("n").cast("bigint").alias("events")))


def category_code_rollup(clean: DataFrame) -> DataFrame:
    """Events and distinct users along the dotted category path, by depth 1, 2 and 3."""
    parts = F.split(F.col("category_code"), r"\.", 3)
    per_user = (
        clean.where(F.col("category_code").isNotNull())
        .groupBy("category_code", "user_id").agg(F.count(F.lit(1)).alias("n"))
        .select(F.get(parts, 0).alias("level_1"), F.get(parts, 1).alias("level_2"),
                F.get(parts, 2).alias("level_3"), "user_id", "n")
    )
    rolled = (
        per_user.rollup("level_1", "level_2", "level_3")
        .agg(F.sum("n").cast("bigint").alias("events"),
             F.count_distinct("user_id").alias("users"),
             F.grouping_id().alias("_g"))
        .where(F.col("_g") < 7)
    )
    depth = F.when(F.col("_g") == 0, 3).when(F.col("_g") == 1, 2).otherwise(1).cast("int")
    return rolled.select(depth.alias("depth"), "level_1", "level_2", "level_3", "events", "users")


def product_category_conflicts(clean: DataFrame) -> DataFrame:
    """Products seen under more than one category, with those categories ascending."""
    pairs = clean.groupBy("product_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("product_id")
        .agg(F.sort_array(F.collect_list("category_id")).alias("categories"),
             F.sum("n").cast("bigint").alias("events"))
        .where(F.size("categories") > 1)
    )


def product_price_history(clean: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Each product's price periods: maximal runs of equal price in (time, price) order.

    Two levels, so a product with a huge share of events is never ordered in
    one task: events (repeats collapsed) are ordered only within (product,
    hour) groups into local runs of equal price; the runs -- bounded by the
    number of price changes and active hours, not by events -- are then
    ordered per product and joined where a run continues the previous one's
    price across an hour boundary.
    """
    width = bucket_minutes * 60_000_000
    points = (clean.groupBy("product_id", "event_time", "price")
              .agg(F.count(F.lit(1)).alias("c"))
              .withColumn("_b", F.floor(F.unix_micros("event_time") / F.lit(width))))
    inner = Window.partitionBy("product_id", "_b").orderBy("event_time", "price")
    local = (points
             .withColumn("_new", F.when(F.lag("price").over(inner).eqNullSafe(F.col("price")), 0)
                         .otherwise(1))
             .withColumn("_run", F.sum("_new").over(
                 inner.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    runs = local.groupBy("product_id", "_b", "_run").agg(
        F.min("event_time").alias("_from"), F.min("price").alias("price"),
        F.sum("c").alias("_events"))
    across = Window.partitionBy("product_id").orderBy("_b", "_run")
    periods = (runs
               .withColumn("_new", F.when(F.lag("price").over(across).eqNullSafe(F.col("price")), 0)
                           .otherwise(1))
               .withColumn("_period", F.sum("_new").over(
                   across.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .groupBy("product_id", "_period")
               .agg(F.min("_from").alias("valid_from"), F.min("price").alias("price"),
                    F.sum("_events").cast("bigint").alias("events")))
    wp = Window.partitionBy("product_id").orderBy("_period")
    return periods.select("product_id", "valid_from", "price",
                          F.lead("valid_from").over(wp).alias("valid_to"), "events")


def category_price_percentiles(clean: DataFrame) -> DataFrame:
    """Exact price quartiles and 95th percentile per category (linear interpolation)."""
    pct = F.percentile("price", [0.25, 0.5, 0.75, 0.95])
    return (clean.groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("events"), pct.alias("_p"))
            .select("category_id", "events",
                    *[F.col("_p")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p95"))]))


def price_outliers(clean: DataFrame, k: float = 3.0) -> DataFrame:
    """Clean events priced outside [p25 - k*IQR, p75 + k*IQR] of their category.

    The fences are stored first. There are few, so they go to the events; the events of a
    large category need not come together in one task.
    """
    fences = stored(
        clean.groupBy("category_id")
        .agg(F.percentile("price", [0.25, 0.75]).alias("_q"))
        .select("category_id",
                (F.col("_q")[0] - F.lit(k) * (F.col("_q")[1] - F.col("_q")[0])).alias("low_fence"),
                (F.col("_q")[1] + F.lit(k) * (F.col("_q")[1] - F.col("_q")[0])).alias("high_fence")),
        "price-fences")
    return (
        clean.select(*EVENT_COLUMNS).join(fences, "category_id")
        .where((F.col("price") < F.col("low_fence")) | (F.col("price") > F.col("high_fence")))
        .select(*EVENT_COLUMNS, "low_fence", "high_fence")
    )


def brand_revenue_rank(clean: DataFrame, top: int = 3) -> DataFrame:
    """The best-selling brands per category by purchase revenue (dense rank, ties share).

    Revenue is rounded far below a cent, so equal revenues tie in whatever order prices were added.
    """
    sales = (
        clean.where(is_type("purchase"))
        .withColumn("brand", normalized_brand())
        .where(F.col("brand").isNotNull())
        .groupBy("category_id", "brand")
        .agg(F.count(F.lit(1)).alias("purchases"), F.round(F.sum("price"), 6).alias("revenue"))
    )
    w = Window.partitionBy("category_id").orderBy(F.desc("revenue"))
    return (sales.withColumn("brand_rank", F.dense_rank().over(w))
            .where(F.col("brand_rank") <= top))


def products_never_bought(clean: DataFrame) -> DataFrame:
    """Products with views and no purchase in any category: views and distinct viewers."""
    t = normalized_type()
    return (
        clean.groupBy("product_id")
        .agg(F.count_if(t == "view").alias("views"),
             F.count_distinct(F.when(t == "view", F.col("user_id"))).alias("viewers"),
             F.count_if(t == "purchase").alias("_bought"))
        .where((F.col("views") > 0) & (F.col("_bought") == 0)).drop("_bought")
    )


def latest_attributes_key() -> F.Column:
    """Ordering key whose minimum is a product's latest event.

    Latest time first, then highest price, highest category id, smallest brand
    and smallest code, nulls before text (struct ordering puts nulls first).
    """
    return F.struct(
        (-F.unix_micros("event_time")).alias("t"), (-F.col("price")).alias("p"),
        (-F.col("category_id")).alias("c"), F.col("brand").alias("b"),
        F.col("category_code").alias("cc"))


def latest_attributes(clean: DataFrame) -> DataFrame:
    """Per product: the latest event's time, category, code, brand and price, and event count."""
    best = F.min(F.struct(latest_attributes_key().alias("k"), "event_time", "category_id",
                          "category_code", "brand", "price"))
    return (
        clean.groupBy("product_id")
        .agg(best.alias("b"), F.count(F.lit(1)).alias("events"))
        .select("product_id", F.col("b.event_time").alias("last_seen"),
                F.col("b.category_id").alias("category_id"),
                F.col("b.category_code").alias("category_code"),
                F.col("b.brand").alias("brand"), F.col("b.price").alias("price"), "events")
    )


def merge_latest_attributes(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch's per-product latest attributes into the stored ones.

    A stored row is replaced only by a later event (same ordering as
    :func:`latest_attributes`); event counts add up. The result does not depend
    on how events were split into batches.
    """
    if current is None:
        return batch
    both = current.unionByName(batch).withColumnRenamed("last_seen", "event_time")
    best = F.min(F.struct(latest_attributes_key().alias("k"), "event_time", "category_id",
                          "category_code", "brand", "price"))
    return (
        both.groupBy("product_id")
        .agg(best.alias("b"), F.sum("events").cast("bigint").alias("events"))
        .select("product_id", F.col("b.event_time").alias("last_seen"),
                F.col("b.category_id").alias("category_id"),
                F.col("b.category_code").alias("category_code"),
                F.col("b.brand").alias("brand"), F.col("b.price").alias("price"), "events")
    )


def category_daily_price(clean: DataFrame) -> DataFrame:
    """Mean, lowest and highest price per category and UTC day.

    Days are reduced first; the category's overall mean then comes from its few days.
    """
    days = clean.groupBy("category_id", utc_day().alias("day")).agg(
        F.sum("price").alias("_sum"), F.count(F.lit(1)).alias("_n"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    category = Window.partitionBy("category_id")
    return days.select(
        "category_id", "day", (F.col("_sum") / F.col("_n")).alias("avg_price"), "min_price",
        "max_price", (F.sum("_sum").over(category) / F.sum("_n").over(category))
        .alias("baseline_avg_price"))
