"""Who is active when: per-user and per-day activity over clean events.

Inputs are clean events (see ``cleaning.clean_events``). Event types are
compared after trimming and lower-casing, so 'VIEW' and ' cart' count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmart.functions.events import (is_type, normalized_type, seconds_between, utc_day,
                                       utc_week_monday)
from shopmart.operators.ranking import global_rank
from shopmart.session import checkpoint_root


def daily_activity(clean: DataFrame) -> DataFrame:
    """Per UTC day: events, users, sessions, purchases and purchase revenue."""
    purchase = is_type("purchase")
    return (
        clean.withColumn("day", utc_day())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("events"),
             F.count_distinct("user_id").alias("users"),
             F.count_distinct("user_session").alias("sessions"),
             F.count_if(purchase).alias("purchases"),
             F.coalesce(F.sum(F.when(purchase, F.col("price"))), F.lit(0.0)).alias("revenue"))
    )


def skewed_users(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Users owning more than ``share`` of all clean events (crawlers and the like)."""
    per_user = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    total = clean.select(F.count(F.lit(1))).scalar()
    return (per_user.where(F.col("events") > total * F.lit(share))
            .select("user_id", "events", (F.col("events") / total).alias("share")))


def users_without_purchase(clean: DataFrame) -> DataFrame:
    """Users with clean events and no purchase among them."""
    return (
        clean.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"),
             F.max("event_time").alias("last_seen"),
             F.count_if(is_type("purchase")).alias("_p"))
        .where(F.col("_p") == 0).drop("_p")
    )


def returning_users(clean: DataFrame, split: str = "2026-03-16 00:00:00") -> DataFrame:
    """Users active both before and after ``split`` (UTC), with events in each half."""
    split_ts = F.to_timestamp(F.lit(split + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    before = F.col("event_time") < split_ts
    return (
        clean.groupBy("user_id")
        .agg(F.count_if(before).alias("events_before"),
             F.count_if(~before).alias("events_after"))
        .where((F.col("events_before") > 0) & (F.col("events_after") > 0))
    )


def user_top_category(clean: DataFrame) -> DataFrame:
    """Each user's category with most events (smallest id on ties) and its share."""
    per_cat = clean.groupBy("user_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("category_id"), F.col("n")))
    return (
        per_cat.groupBy("user_id")
        .agg(best.alias("b"), F.sum("n").alias("total"))
        .select("user_id", F.col("b.category_id").alias("category_id"),
                F.col("b.n").alias("events"), (F.col("b.n") / F.col("total")).alias("share"))
    )


def user_first_last_seen(clean: DataFrame) -> DataFrame:
    """Per user: first and last event, active UTC days, events, first purchase."""
    return (
        clean.groupBy("user_id")
        .agg(F.min("event_time").alias("first_seen"),
             F.max("event_time").alias("last_seen"),
             F.count_distinct(utc_day()).alias("active_days"),
             F.count(F.lit(1)).alias("events"),
             F.min(F.when(is_type("purchase"), F.col("event_time"))).alias("first_purchase"))
    )


def weekly_retention_cohorts(clean: DataFrame) -> DataFrame:
    """Users by week of first activity, and how many are active in each later week."""
    user_weeks = clean.select("user_id", utc_week_monday().alias("week")).distinct()
    cohorts = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        user_weeks.join(cohorts, "user_id")
        .withColumn("week_offset",
                    (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return (active.join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "cohort_size", "active_users",
                    (F.col("active_users") / F.col("cohort_size")).alias("retention")))


def rfm_scores(clean: DataFrame, bins: int = 5) -> DataFrame:
    """Recency, frequency and monetary value per buying user, each scored 1..``bins``.

    score = 1 + floor(bins * (r - 1) / n), r = 1 + users with a strictly worse
    value. Ranks come from :func:`global_rank`, so no step sorts all users in
    one task. Buyers are stored once, so every rank sees the same sums; these are
    rounded far below a cent, so equal spending ties.
    """
    checkpoint_root(clean.sparkSession)
    latest = clean.select(F.max("event_time")).scalar()
    buyers = (
        clean.where(is_type("purchase"))
        .groupBy("user_id")
        .agg(F.max("event_time").alias("_last"),
             F.count(F.lit(1)).alias("frequency"),
             F.round(F.sum("price"), 6).alias("monetary"))
        .withColumn("recency_days", seconds_between(latest, F.col("_last")) / F.lit(86400.0))
        .withColumn("_neg_recency", -F.col("recency_days"))
    ).checkpoint()
    n = buyers.select(F.count(F.lit(1))).scalar()
    ranked = global_rank(buyers, "_neg_recency", "_rr")
    ranked = global_rank(ranked, "frequency", "_fr")
    ranked = global_rank(ranked, "monetary", "_mr")

    def score(r):
        return (F.lit(1) + F.floor(F.lit(bins) * (F.col(r) - 1) / n)).cast("int")

    return ranked.select("user_id", "recency_days", "frequency", "monetary",
                         score("_rr").alias("r_score"), score("_fr").alias("f_score"),
                         score("_mr").alias("m_score"))


def user_event_gaps(clean: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Per user with two or more events: mean and longest gap between consecutive events.

    Skew-resistant in two levels: events are ordered only inside (user, hour
    bucket) groups, which spreads a very active user over its hours; each
    bucket reports its first and last time and longest inner gap, and a
    window over a user's buckets (at most one row per active hour) adds the
    gaps across bucket boundaries. A repeated timestamp is a gap of 0.
    """
    width = bucket_minutes * 60_000_000
    bucket = F.floor(F.unix_micros("event_time") / F.lit(width))
    times = (clean.select("user_id", "event_time", bucket.alias("_b"))
             .groupBy("user_id", "_b", "event_time").agg(F.count(F.lit(1)).alias("c")))
    inner = Window.partitionBy("user_id", "_b").orderBy("event_time")
    per_bucket = (
        times.withColumn("_gap", seconds_between(F.col("event_time"),
                                                 F.lag("event_time").over(inner)))
        .groupBy("user_id", "_b")
        .agg(F.sum("c").alias("_n"), F.min("event_time").alias("_first"),
             F.max("event_time").alias("_last"), F.max("_gap").alias("_inner_gap"))
    )
    across = Window.partitionBy("user_id").orderBy("_b")
    with_edges = per_bucket.withColumn(
        "_edge_gap", seconds_between(F.col("_first"), F.lag("_last").over(across)))
    return (
        with_edges.groupBy("user_id")
        .agg(F.sum("_n").cast("bigint").alias("events"),
             F.min("_first").alias("_first"), F.max("_last").alias("_last"),
             F.max("_inner_gap").alias("_gi"), F.max("_edge_gap").alias("_ge"))
        .where(F.col("events") >= 2)
        .select("user_id", "events",
                (seconds_between(F.col("_last"), F.col("_first"))
                 / (F.col("events") - 1)).alias("mean_gap_seconds"),
                F.greatest(F.coalesce("_gi", F.lit(0.0)), F.coalesce("_ge", F.lit(0.0)))
                .alias("max_gap_seconds"))
    )


def running_spend(clean: DataFrame) -> DataFrame:
    """Each buyer's purchases and cumulative spend at every moment they bought."""
    per_time = (
        clean.where(is_type("purchase"))
        .groupBy("user_id", "event_time")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("spend"))
    )
    w = Window.partitionBy("user_id").orderBy("event_time").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_time.withColumn("cumulative_spend", F.sum("spend").over(w))


def event_type_counts(clean: DataFrame, by: list[str]) -> DataFrame:
    """Counts of the four event types per group (helper for funnels)."""
    t = normalized_type()
    return clean.groupBy(*by).agg(
        F.count_if(t == "view").alias("views"),
        F.count_if(t == "cart").alias("carts"),
        F.count_if(t == "remove_from_cart").alias("removals"),
        F.count_if(t == "purchase").alias("purchases"),
    )
