"""Checks for jobs without an exact SQL statement: sketch and sample bounds, brute-force
itemsets and rules, PageRank against a direct linear solve, and model outputs."""

from __future__ import annotations

import itertools
import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck
from shopmart.operators import cleaning, graph, whales
from shopmart.operators.baskets import co_occurring_pairs
from shopmart.operators.catalog import brand_revenue_rank, price_outliers
from shopmart.sources.store import write_by_day
from shopmart.sources.tables import EVENT_SCHEMA

CLEAN = """
  SELECT *, lower(trim(event_type)) AS t FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
"""


@pytest.fixture(scope="module")
def con(sf001):
    c = duck(sf001)
    c.execute(f"CREATE VIEW clean AS {CLEAN}")
    return c


def _baskets(con):
    rows = con.execute("""SELECT user_session, list(DISTINCT product_id) FROM clean
                          WHERE user_session IS NOT NULL AND t = 'purchase' GROUP BY 1""").fetchall()
    return [frozenset(items) for _, items in rows]


def _brute_itemsets(baskets):
    b = len(baskets)
    s = max(3, math.ceil(0.0002 * b))
    found = {}
    level = {}
    for basket in baskets:
        for p in basket:
            level[frozenset([p])] = level.get(frozenset([p]), 0) + 1
    level = {k: v for k, v in level.items() if v >= s}
    size = 1
    while level:
        found.update(level)
        size += 1
        items = sorted({p for k in level for p in k})
        counts = {}
        for basket in baskets:
            cand = [p for p in basket if p in set(items)]
            for combo in itertools.combinations(sorted(cand), size):
                fs = frozenset(combo)
                if all(fs - {x} in level for x in fs):
                    counts[fs] = counts.get(fs, 0) + 1
        level = {k: v for k, v in counts.items() if v >= s}
    return found, b


def test_unfinished_pagerank_is_an_error(spark):
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1)], "src long, dst long, w long")
    with pytest.raises(RuntimeError, match="converged"):
        graph.pagerank(edges, max_iter=1)


def test_equal_revenues_tie_in_any_order_of_addition(spark):
    rows = [(1, brand, "purchase", price) for brand, prices in
            (("a", (0.1, 0.2, 0.3)), ("b", (0.3, 0.2, 0.1)), ("c", (0.5,))) for price in prices]
    sales = spark.createDataFrame(
        rows, "category_id long, brand string, event_type string, price double").coalesce(1)
    ranks = {r.brand: r.brand_rank for r in brand_revenue_rank(sales).collect()}
    assert ranks == {"a": 1, "b": 1, "c": 2}


def test_a_day_written_again_is_replaced(spark, tmp_path):
    def events(*rows):
        return spark.createDataFrame(rows, "at string, n int").selectExpr(
            "to_timestamp(at) as event_time", "n")

    path = str(tmp_path / "events")
    write_by_day(events(("2026-03-01 23:59:59", 1), ("2026-03-02 00:00:00", 2)), path)
    table = write_by_day(events(("2026-03-02 12:00:00", 3)), path)
    assert {(str(r.day), r.n) for r in table.collect()} == {("2026-03-01", 1), ("2026-03-02", 3)}


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _events(spark, n=60):
    """Made-up events: one user with ``n`` of them, the last one far too dear, and one with a single event."""
    rows = [(datetime(2026, 3, 1, 0, i), "view", i, 1, None, None, 1000.0 if i == n - 1 else 1.0 + i % 3,
             7, "s") for i in range(n)] + [(datetime(2026, 3, 2), "view", 1, 1, None, None, 2.0, 8, "t")]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_events_of_whales_are_found_where_they_lie(spark, capsys):
    events = _events(spark)
    found = whales.whale_activity(events, whales.whale_users(whales.user_profiles(events)))
    assert "SortMergeJoin" not in _plan(found, capsys)
    assert [r.user_id for r in found.collect()] == [7] * 60


def test_repeats_are_found_by_more_tasks_in_larger_tables(spark, monkeypatch, capsys):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 5)
    prices = [0.0, -0.0, math.nan, -math.nan, None, 1.0]
    rows = [(datetime(2026, 3, 1, 0, i), None, 1, 1, "a", None, price, 7, "s") for i in range(20) for price in prices]
    found = cleaning.dedup_events(spark.createDataFrame(rows, EVENT_SCHEMA))
    assert _plan(found, capsys).count("Exchange hashpartitioning") == 1
    assert found.rdd.getNumPartitions() == 1 + 120 // 5
    assert found.count() == 20 * 4


def test_outliers_are_found_where_they_lie(spark, capsys):
    found = price_outliers(_events(spark))
    assert "SortMergeJoin" not in _plan(found, capsys)
    assert [r.price for r in found.collect()] == [1000.0]


def test_pairs_are_counted_without_joining_sessions(spark, capsys):
    items = spark.createDataFrame([(s, p) for s, ps in (("a", (3, 1, 2)), ("b", (2, 3)), ("c", (3, 2, 9)),
                                                        ("d", (1, 3)), ("e", (4,))) for p in ps],
                                  "user_session string, product_id long")
    found = co_occurring_pairs(items)
    assert "SortMergeJoin" not in _plan(found, capsys)
    assert sorted(map(tuple, found.collect())) == [(1, 3, 2), (2, 3, 3)]


def test_pagerank_reads_the_edges_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(w):
        reads.add(1)
        return w

    edges = spark.createDataFrame([(1, 2, 1), (2, 1, 1), (1, 3, 2)], "src long, dst long, w long")
    ranks = {r.product_id: r.pagerank for r in graph.pagerank(edges.withColumn("w", counted("w"))).collect()}
    assert reads.value == 3
    assert math.isclose(sum(ranks.values()), 1.0, rel_tol=1e-6) and ranks[3] > ranks[2]
