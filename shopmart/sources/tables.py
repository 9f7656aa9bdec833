"""Readers for the stored tables: the shop event log, landed CSV lines and run telemetry.

Every table is one Parquet dataset ``<base_dir>/<name>.parquet``. Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The nine columns of a shop event, in file order.
EVENT_COLUMNS = [
    "event_time", "event_type", "product_id", "category_id", "category_code",
    "brand", "price", "user_id", "user_session",
]

EVENT_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

LANDED_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_shop_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw shop event log (nine columns, dirty)."""
    return read_table(spark, base_dir, "shop_events")


def read_event_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed CSV files, one row per physical line: file_name, line_no, line, landed_at."""
    return read_table(spark, base_dir, "event_lines")


def read_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "runs")


def read_run_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "run_stages")


def read_run_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "run_jobs")


def read_stage_timings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stage_timings")
