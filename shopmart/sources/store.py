"""Stored Parquet tables that jobs append to or merge into.

A table is a folder of Parquet files. Helpers here never delete anything they
did not write in the same call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType
from pyspark.sql.utils import AnalysisException

from shopmart.functions.events import utc_day
from shopmart.session import fresh_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Store an intermediate result in a folder of its own and read it back.

    Later steps read it instead of computing it again. Spark also knows its size then, and
    joins a small one without moving the rows of the other side.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def append_new_keys(spark: SparkSession, records: DataFrame, path: str,
                    keys: list[str]) -> DataFrame:
    """Append the records whose key is not in the table yet; return the whole table.

    Running the same job twice therefore adds no second record for a key.
    """
    existing = read_if_exists(spark, path)
    fresh = records if existing is None else records.join(
        existing.select(*keys).distinct(), keys, "left_anti")
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    return read_if_exists(spark, f"{path.rstrip('/')}/_versions")


def current_version(spark: SparkSession, path: str) -> int | None:
    """Number of the last committed snapshot of a versioned table, or None."""
    versions = _versions(spark, path)
    if versions is None:
        return None
    return versions.agg(F.max("version")).first()[0]


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The last committed snapshot of a versioned table, or None before the first commit."""
    v = current_version(spark, path)
    if v is None:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/v{v:06d}")


def commit_version(spark: SparkSession, df: DataFrame, path: str,
                   version: int | None = None) -> DataFrame:
    """Write ``df`` as a new snapshot, then record it; return the new snapshot.

    ``version`` defaults to the current one plus one and must grow. The
    snapshot is fully written before its number is appended to the
    ``_versions`` log, so a stop in between leaves the previous snapshot
    current and the half-written folder is overwritten by the next attempt.
    """
    v = version if version is not None else (current_version(spark, path) or 0) + 1
    target = f"{path.rstrip('/')}/v{v:06d}"
    df.write.mode("overwrite").parquet(target)
    spark.createDataFrame([(v,)], "version int").write.mode("append").parquet(
        f"{path.rstrip('/')}/_versions")
    return spark.read.parquet(target)


def write_by_day(events: DataFrame, path: str) -> DataFrame:
    """Write events into one folder per UTC day (``day=...``); return the whole table.

    Days that ``events`` holds are replaced, other days stay. Rows are dealt out by
    day, and adaptive execution splits days that are too large for one task.
    """
    dated = events.withColumn("day", utc_day())
    (dated.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return events.sparkSession.read.schema(events.schema.add("day", DateType())).parquet(path)
