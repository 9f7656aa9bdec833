"""Physical layout of the event table: replication, partitioning by user and caching."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns the whale mart reads; projecting to them before a shuffle or cache
# keeps both small.
MART_COLUMNS = ("user_id", "product_id", "category_id", "price")


def replicate_events(events: DataFrame, factor: int = 1) -> DataFrame:
    """Bag union of ``factor`` copies of the events, produced in one scan.

    Identity for ``factor <= 1``. Each input row is exploded into ``factor``
    rows inside the scan's code-generated stage instead of re-reading the
    source once per copy.
    """
    if factor <= 1:
        return events
    cols = events.columns
    return (
        events.select(F.explode(F.sequence(F.lit(1), F.lit(int(factor)))).alias("_copy"), *cols)
        .drop("_copy")
    )


def default_partitions(spark) -> int:
    """Four partitions per core of the cluster, as the job's optimized mode uses."""
    return 4 * spark.sparkContext.defaultParallelism


def partition_by_user(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition events on user_id so per-user aggregates need no further shuffle.

    Adaptive execution splits a partition that one very active user makes too
    large (for cached events, in sessions from ``build_session``); later per-user
    steps then shuffle their partial results again.
    """
    n = partitions or default_partitions(events.sparkSession)
    return events.hint("rebalance", n, "user_id")


def cache_events(events: DataFrame) -> DataFrame:
    """Keep the events for reuse by several steps, spilling to disk when memory runs out."""
    return events.persist(StorageLevel.MEMORY_AND_DISK)


def row_count(events: DataFrame) -> int:
    """Number of rows; on a freshly cached table this also fills the cache."""
    return events.count()
