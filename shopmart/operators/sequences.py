"""Consecutive pairs within long ordered sequences, without ordering a whole key in one task.

A session (or any key) can hold a large share of all rows. Its rows are cut
into time buckets; successors are found by an ordered window inside each
(key, bucket) group, and the one pair that crosses from a bucket to the next
non-empty bucket comes from a window over per-bucket first and last rows,
which number at most one per active bucket. Bucket order agrees with time
order, so the pairs are exactly those of the fully ordered sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def successor_pairs(df: DataFrame, key: str, order: list[str], values: list[str],
                    time_col: str = "event_time", bucket_minutes: int = 60) -> DataFrame:
    """Rows (key, <v>_from..., <v>_to...) for each row and its successor in ``order``.

    ``order`` must start with ``time_col``; ``values`` are carried to both ends.
    """
    width = bucket_minutes * 60_000_000
    cols = list(dict.fromkeys([*order, *values]))
    rows = df.select(key, *cols, F.floor(F.unix_micros(time_col) / F.lit(width)).alias("_b"))
    inner = Window.partitionBy(key, "_b").orderBy(*order)
    within = rows.select(
        key, *[F.col(v).alias(f"{v}_from") for v in values],
        *[F.lead(v).over(inner).alias(f"{v}_to") for v in values],
        F.lead(F.lit(1)).over(inner).alias("_has_next"))
    within = within.where(F.col("_has_next").isNotNull()).drop("_has_next")
    ordering = F.struct(*[F.col(c) for c in order])
    ends = rows.groupBy(key, "_b").agg(
        F.min(F.struct(ordering.alias("o"), *[F.col(v) for v in values])).alias("_first"),
        F.max(F.struct(ordering.alias("o"), *[F.col(v) for v in values])).alias("_last"))
    across = Window.partitionBy(key).orderBy("_b")
    boundary = (ends.withColumn("_prev_last", F.lag("_last").over(across))
                .where(F.col("_prev_last").isNotNull())
                .select(key, *[F.col(f"_prev_last.{v}").alias(f"{v}_from") for v in values],
                        *[F.col(f"_first.{v}").alias(f"{v}_to") for v in values]))
    return within.unionByName(boundary)
