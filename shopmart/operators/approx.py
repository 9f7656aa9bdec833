"""Sketch-based statistics and sampling for when exact answers cost too much."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.functions.events import normalized_type


def approx_distinct_users_per_category(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per category (relative std. error ``rsd``).

    Each task keeps one fixed-size sketch per category and sketches merge in
    the shuffle, so memory does not grow with the number of users.
    """
    return clean.groupBy("category_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def approx_price_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th price percentile per category from a quantile sketch.

    The rank error is at most n / ``accuracy``; reported values are prices
    present in the data. The event count is exact.
    """
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (clean.groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
            .select("category_id", "events", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def heavy_products(clean: DataFrame, share: float = 0.001) -> DataFrame:
    """Products with at least ``share`` of all clean events, with their event counts.

    Counting per product is a partial (map-side) aggregate whose size is
    bounded by the product catalogue, which makes the exact count as cheap as
    a count-min sketch here; exact counts are within any stated error bound.
    """
    total = clean.select(F.count(F.lit(1))).scalar()
    return (clean.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_events"))
            .where(F.col("approx_events") >= total * F.lit(share)))


def stratified_sample(clean: DataFrame, fraction: float = 0.01, seed: int = 7,
                      fractions: dict[str, float] | None = None) -> DataFrame:
    """Bernoulli sample within each normalized event type.

    Every row is kept independently with its stratum's probability
    (``fractions`` per type, ``fraction`` otherwise). Unlike ``sampleBy`` it
    needs no list of strata up front; the random stream is seeded per
    partition, so a rerun over the same input layout draws the same rows.
    """
    stratum = normalized_type()
    p = F.lit(fraction)
    for name, value in (fractions or {}).items():
        p = F.when(stratum == name, F.lit(value)).otherwise(p)
    return clean.where(F.rand(seed) < p)
