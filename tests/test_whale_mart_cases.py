"""Hand-computed whale mart cases: strict threshold, ties, products in two categories,
replication, empty input, mode and partition invariance, and plan shape."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from shopmart.operators import cleaning, layout, whales
from shopmart.operators.layout import replicate_events
from shopmart.sources.tables import EVENT_SCHEMA

# (user_id, product_id, category_id, price, copies): users 1 (51 events) and 5 (52)
# are whales, user 2 has exactly 50 and is not.
CASE = [
    (1, 1, 10, 1.0, 12), (1, 2, 10, 2.0, 10), (1, 3, 10, 3.0, 10), (1, 4, 10, 4.0, 6),
    (1, 5, 10, 5.0, 5), (1, 6, 10, 6.0, 5), (1, 7, 10, 7.0, 3), (2, 7, 10, 7.0, 49),
    (2, 8, 20, 8.0, 1), (3, 9, 30, 9.0, 17), (4, 9, 30, 9.0, 16), (5, 1, 40, -2.0, 52),
]

EXPECTED = [
    (10, 1, 12, 1, 5.05, 7.0, 1.0, 100),
    (10, 2, 10, 2, 5.05, 7.0, 1.0, 100),
    (10, 3, 10, 2, 5.05, 7.0, 1.0, 100),
    (10, 4, 6, 4, 5.05, 7.0, 1.0, 100),
    (10, 5, 5, 5, 5.05, 7.0, 1.0, 100),
    (10, 6, 5, 5, 5.05, 7.0, 1.0, 100),
    (40, 1, 52, 1, -2.0, -2.0, -2.0, 52),
]

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def events_df(spark, case=CASE, extra=()):
    rows = []
    for user, product, category, price, copies in case:
        rows += [(T0, "view", product, category, None, None, price, user, "s")] * copies
    rows += list(extra)
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def as_tuples(df):
    out = []
    for r in df.collect():
        out.append((r.category_id, r.product_id, r.whale_interactions, r.rank,
                    round(r.avg_price, 9), r.max_price, r.min_price, r.total_events))
    return sorted(out)


def test_mart_matches_hand_computed_rows(spark):
    assert as_tuples(whales.whale_mart(events_df(spark))) == sorted(EXPECTED)


def test_order_is_busiest_category_first(spark):
    ordered = whales.order_mart(whales.whale_mart(events_df(spark))).collect()
    assert [(r.category_id, r.rank, r.product_id) for r in ordered] == [
        (10, 1, 1), (10, 2, 2), (10, 2, 3), (10, 4, 4), (10, 5, 5), (10, 5, 6), (40, 1, 1)]


def test_unclean_rows_are_dropped_before_counting(spark):
    # Made-up dirty rows: a missing product, a NaN price and a missing user.
    dirty = [
        (T0, "view", None, 10, None, None, 1.0, 2, "s"),
        (T0, "view", 7, 10, None, None, float("nan"), 2, "s"),
        (T0, "view", 7, 10, None, None, 1.0, None, "s"),
    ]
    clean = cleaning.clean_events(events_df(spark, extra=dirty))
    assert clean.count() == sum(c for *_, c in CASE)
    assert as_tuples(whales.whale_mart(clean)) == sorted(EXPECTED)


def test_replication_changes_the_whales(spark):
    rows = as_tuples(whales.whale_mart(replicate_events(events_df(spark), 3)))
    assert len(rows) == 8
    top = [r for r in rows if r[0] == 10 and r[3] == 1]
    assert top == [(10, 7, 156, 1, 5.05, 7.0, 1.0, 300)]
    union = whales.whale_mart(cleaning.clean_events(
        events_df(spark).unionByName(events_df(spark)).unionByName(events_df(spark))))
    assert as_tuples(union) == rows


def test_empty_and_whaleless_inputs_give_no_rows(spark):
    assert whales.whale_mart(events_df(spark, case=[])).count() == 0
    assert whales.whale_mart(events_df(spark, case=[(1, 1, 10, 1.0, 50)])).count() == 0


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_optimized_mode_and_partition_count_do_not_change_rows(spark, partitions):
    logs = []
    mart = whales.whale_mart_partitioned(events_df(spark), partitions=partitions, log=logs.append)
    assert as_tuples(mart) == sorted(EXPECTED)
    assert logs == [f"Rows loaded to cache: {sum(c for *_, c in CASE)}"]


def test_step_operators_compose_to_the_same_mart(spark):
    clean = events_df(spark)
    baseline = whales.category_baseline(clean)
    profiles = whales.user_profiles(clean)
    top = whales.top_products(whales.rank_products(whales.whale_products(
        whales.whale_activity(clean, whales.whale_users(profiles)))))
    assert as_tuples(whales.attach_baseline(top, baseline)) == sorted(EXPECTED)


def test_strict_top5_breaks_ties_by_product(spark):
    products = whales.whale_products(whales.whale_activity(
        events_df(spark), whales.whale_users(whales.user_profiles(events_df(spark)))))
    rows = sorted((r.category_id, r.position, r.product_id)
                  for r in whales.strict_top_products(products).collect())
    assert rows == [(10, 1, 1), (10, 2, 2), (10, 3, 3), (10, 4, 4), (10, 5, 5), (40, 1, 1)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_scans_once_limits_per_group_and_runs_no_python(spark, sf001):
    from shopmart.plans import mart_jobs
    mart = whales.whale_mart(mart_jobs.clean_events(spark, sf001))
    physical = _plan(mart)
    assert physical.count("FileScan parquet") == 1
    assert "BroadcastHashJoin" not in physical and "SortMergeJoin" not in physical
    assert "WindowGroupLimit" in physical
    assert "EvalPython" not in physical and "ArrowEval" not in physical


def test_optimized_mode_shuffles_only_after_the_user_steps(spark, sf001):
    from shopmart.plans import mart_jobs
    from shopmart.operators.layout import MART_COLUMNS, partition_by_user
    events = partition_by_user(mart_jobs.clean_events(spark, sf001).select(*MART_COLUMNS), 8)
    mart = whales.mart_from_counts(whales.interaction_counts(events))
    physical = _plan(mart)
    # One exchange places rows by user; the next ones are keyed by category.
    assert physical.count("hashpartitioning(user_id") == 1


def test_optimized_mode_splits_a_hot_user(spark):
    """A crawler with most of the rows is spread over several cached partitions."""
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    usual = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        events = spark.range(0, 200_000, 1, 8).selectExpr(
            "if(id % 10 < 7, 1, id) as user_id", "id as product_id", "id % 5 as category_id",
            "cast(id % 90 as double) as price")
        cached = layout.cache_events(layout.partition_by_user(events, 8))
        assert layout.row_count(cached) == 200_000
        parts = cached.where("user_id = 1").select(F.spark_partition_id()).distinct().count()
        mart = whales.mart_from_counts(whales.interaction_counts(cached))
        plain = whales.whale_mart(events)
        assert parts > 1
        assert mart.exceptAll(plain).isEmpty() and plain.exceptAll(mart).isEmpty()
        cached.unpersist()
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)


def test_preview_is_a_top_n(spark):
    head = whales.order_mart(whales.whale_mart(events_df(spark))).limit(10)
    assert "TakeOrderedAndProject" in _plan(head)
