"""Jobs over the shop event table: data quality, activity, sessions, catalog statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.events import utc_week_monday
from shopmart.operators import activity, catalog, cleaning, sessions
from shopmart.session import fresh_work_dir
from shopmart.sources import store
from shopmart.sources.tables import read_shop_events


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_events(read_shop_events(spark, base_dir))


def event_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.event_quality_report(read_shop_events(spark, base_dir))


def dedup_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.dedup_events(_clean(spark, base_dir))


def brand_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.brand_event_counts(_clean(spark, base_dir))


def category_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.category_funnel(_clean(spark, base_dir))


def event_type_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.event_type_pivot(_clean(spark, base_dir))


def daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.daily_activity(_clean(spark, base_dir))


def category_event_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.category_event_cube(_clean(spark, base_dir))


def category_code_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.category_code_rollup(_clean(spark, base_dir))


def product_category_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.product_category_conflicts(_clean(spark, base_dir))


def skewed_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.skewed_users(_clean(spark, base_dir))


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.product_price_history(_clean(spark, base_dir))


def category_price_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.category_price_percentiles(_clean(spark, base_dir))


def price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.price_outliers(_clean(spark, base_dir))


def brand_revenue_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.brand_revenue_rank(_clean(spark, base_dir))


def users_without_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.users_without_purchase(_clean(spark, base_dir))


def products_never_bought(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.products_never_bought(_clean(spark, base_dir))


def returning_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.returning_users(_clean(spark, base_dir))


def user_top_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.user_top_category(_clean(spark, base_dir))


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions.session_summary(_clean(spark, base_dir))


def sessionize_by_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions.sessionize_by_gap(_clean(spark, base_dir))


def daily_cart_abandonment(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions.daily_cart_abandonment(_clean(spark, base_dir))


def cart_to_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions.cart_to_purchase(_clean(spark, base_dir))


def purchase_vs_last_view_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions.purchase_vs_last_view_price(_clean(spark, base_dir))


def user_first_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.user_first_last_seen(_clean(spark, base_dir))


def weekly_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.weekly_retention_cohorts(_clean(spark, base_dir))


def rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.rfm_scores(_clean(spark, base_dir))


def user_event_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.user_event_gaps(_clean(spark, base_dir))


def running_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.running_spend(_clean(spark, base_dir))


def next_category_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions.next_category_transitions(_clean(spark, base_dir))


def merge_product_attributes(spark: SparkSession, events: DataFrame, table_dir: str) -> DataFrame:
    """Merge a batch of clean events into the stored product table at ``table_dir``."""
    current = store.read_current(spark, table_dir)
    merged = catalog.merge_latest_attributes(current, catalog.latest_attributes(events))
    return store.commit_version(spark, merged, table_dir)


def product_latest_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the clean events, one UTC week at a time, into a fresh stored product table.

    The week list is a handful of dates; each merge is a distributed job.
    """
    clean = _clean(spark, base_dir)
    table_dir = fresh_work_dir(spark, "product_latest_attributes")
    weeks = [r[0] for r in clean.select(utc_week_monday().alias("week")).distinct()
             .orderBy("week").collect()]
    result = None
    for week in weeks:
        # A range of plain values, so that the scan skips other weeks.
        start = F.to_timestamp(F.lit(f"{week} 00:00:00+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
        within = F.col("event_time").isNull() if week is None else (
            (F.col("event_time") >= start)
            & (F.col("event_time") < start + F.expr("INTERVAL 168 HOURS")))
        result = merge_product_attributes(spark, clean.where(within), table_dir)
    return catalog.latest_attributes(clean) if result is None else result
