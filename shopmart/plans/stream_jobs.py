"""Streaming jobs run over the stored tables: each table streams file by file until
the stream has caught up, and the job returns its final stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmart.session import fresh_work_dir
from shopmart.streaming import event_streams, landing_streams
from shopmart.streaming.runtime import stream_table


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_table(spark, base_dir, "shop_events")


def stream_minute_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_streams.minute_counts_stream(
        _events(spark, base_dir), fresh_work_dir(spark, "stream_minute_counts"))


def stream_category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_streams.category_revenue_stream(
        _events(spark, base_dir), fresh_work_dir(spark, "stream_category_revenue"))


def stream_user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_streams.user_visits_stream(
        _events(spark, base_dir), fresh_work_dir(spark, "stream_user_sessions"))


def stream_dedup_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_streams.dedup_stream(
        _events(spark, base_dir), fresh_work_dir(spark, "stream_dedup_events"))


def stream_whale_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_streams.whale_alerts_stream(
        _events(spark, base_dir), fresh_work_dir(spark, "stream_whale_alerts"))


def stream_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing_streams.file_ingest_stream(
        stream_table(spark, base_dir, "event_lines"), fresh_work_dir(spark, "stream_file_ingest"))
