"""Positions of rows in their group, however large the group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.session import fresh_work_dir


def with_ranks(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows``, stored, with ``rank`` (from 0, by ``order`` within ``group``) and ``size`` of the group.

    Rows are dealt out by ranges of group and order, so a group may span any number of
    tasks. Numbers within a range are handed out while it is written; a table with one
    row per range and group then tells where each range starts. ``group`` must not be null.
    """
    path = fresh_work_dir(rows.sparkSession, "ranked")
    (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    stored = rows.sparkSession.read.parquet(path)
    part = F.shiftright("_row", 33)
    pieces = (stored.groupBy(group, part.alias("_part"))
              .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .groupBy(group).agg(F.array_sort(F.collect_list(F.struct("_part", "_first", "_n")))
                                  .alias("_pieces")))
    before = F.aggregate(F.slice("_pieces", F.lit(1), F.col("_at")), F.lit(0).cast("long"),
                         lambda total, piece: total + piece["_n"])
    starts = (pieces.select(group, "_pieces", F.posexplode("_pieces").alias("_at", "_piece"))
              .select(group, "_piece.*", before.alias("_before"),
                      F.aggregate("_pieces", F.lit(0).cast("long"), lambda total, piece:
                                  total + piece["_n"]).alias("size")).drop("_n"))
    return (stored.withColumn("_part", part).join(starts, [group, "_part"])
            .withColumn("rank", F.col("_row") - F.col("_first") + F.col("_before"))
            .select(*rows.columns, "rank", "size"))
