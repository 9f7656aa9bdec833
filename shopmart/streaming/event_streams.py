"""Streaming jobs over the shop event log.

Each ``*_stream`` function attaches to a streaming DataFrame of raw events,
runs it until it has caught up with the input and returns the stored result.
State lives under ``root``: ``root/checkpoint`` is the streaming checkpoint,
``root/table`` the stored rows or partial results; calling again with the same ``root`` after a stop
resumes without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmart.functions.events import is_clean, is_type, normalized_type
from shopmart.sources import store
from shopmart.sources.tables import EVENT_COLUMNS
from shopmart.streaming.runtime import (read_partials, reduce_stream, run_until_caught_up,
                                        store_partial)

WHALE_THRESHOLD = 50
VISIT_GAP_MICROS = 30 * 60 * 1_000_000
# State on disk. A batch stores what it changed, not all files, and rows are not looked up only to count them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _table(root: str) -> str:
    return f"{root.rstrip('/')}/table"


def _checkpoint(root: str) -> str:
    return f"{root.rstrip('/')}/checkpoint"


# --- minute counts ---------------------------------------------------------

def _minute_counts(batch: DataFrame) -> DataFrame:
    return (
        batch.select(F.window("event_time", "1 minute").alias("w"),
                     normalized_type().alias("event_type"))
        .groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                 "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def minute_counts_stream(events: DataFrame, root: str) -> DataFrame:
    """Events per one-minute window and event type; late rows are added, never dropped."""
    counts = reduce_stream(events, _table(root), _minute_counts, _checkpoint(root))
    return (counts.groupBy("window_start", "window_end", "event_type")
            .agg(F.sum("events").alias("events")))


# --- category revenue ------------------------------------------------------

def _category_revenue(batch: DataFrame) -> DataFrame:
    return (
        batch.where(is_clean() & is_type("purchase"))
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"))
    )


def category_revenue_stream(events: DataFrame, root: str) -> DataFrame:
    """Running purchase count and revenue per category, updated after every micro-batch."""
    revenue = reduce_stream(events, _table(root), _category_revenue, _checkpoint(root))
    return revenue.groupBy("category_id").agg(F.sum("purchases").alias("purchases"),
                                              F.sum("revenue").alias("revenue"))


# --- user visits -----------------------------------------------------------

def merge_visits(intervals: DataFrame) -> DataFrame:
    """Merge per-user time intervals (start, end, events) closer than the visit gap.

    Intervals sorted by start open a new visit when their start lies more than
    the gap after the latest end seen so far; a late point therefore joins,
    extends or bridges existing visits.
    """
    w = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    prev_end = F.max(F.unix_micros("visit_end")).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn(
        "_new", F.when(prev_end.isNull()
                       | (F.unix_micros("visit_start") - prev_end > VISIT_GAP_MICROS), 1)
        .otherwise(0))
    numbered = flagged.withColumn("_visit", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("user_id", "_visit").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("events").cast("bigint").alias("events")).drop("_visit")


def _user_visits(batch: DataFrame) -> DataFrame:
    # Events of a user within one gap-long time bucket are always one visit, so
    # the batch is first reduced to one interval per (user, bucket).
    bucket = F.floor(F.unix_micros("event_time") / F.lit(VISIT_GAP_MICROS))
    points = (
        batch.where(is_clean())
        .groupBy("user_id", bucket.alias("_bucket"))
        .agg(F.min("event_time").alias("visit_start"), F.max("event_time").alias("visit_end"),
             F.count(F.lit(1)).alias("events"))
        .drop("_bucket")
    )
    return merge_visits(points)


def user_visits_stream(events: DataFrame, root: str) -> DataFrame:
    """Visits per user with a 30-minute inactivity gap, kept exact under any lateness.

    Every micro-batch stores its own visits; visits of several batches that
    touch are one.
    """
    return merge_visits(reduce_stream(events, _table(root), _user_visits, _checkpoint(root)))


# --- dedup -----------------------------------------------------------------

def dedup_stream(events: DataFrame, root: str) -> DataFrame:
    """Pass each distinct event row on once, however late its repeat arrives.

    Streaming deduplication keeps every key seen in the state store (no
    watermark, so no repeat is ever let through), on disk rather than in memory. The price key maps every NaN
    to one NaN and -0.0 to 0.0 so equal rows have equal keys. Output goes to an
    append-only Parquet table whose commit log makes the sink exactly-once.
    """
    price_key = (F.when(F.isnan("price"), F.lit(float("nan")))
                 .when(F.col("price") == 0, F.lit(0.0)).otherwise(F.col("price")))
    keys = [c for c in EVENT_COLUMNS if c != "price"] + ["_price_key"]
    deduped = (events.withColumn("_price_key", price_key)
               .dropDuplicates(keys).select(*EVENT_COLUMNS))
    out = _table(root)
    spark = events.sparkSession
    # A query keeps the settings it started with.
    usual = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (deduped.writeStream.format("parquet").option("path", out)
                 .option("checkpointLocation", _checkpoint(root))
                 .outputMode("append").trigger(availableNow=True).start())
    finally:
        for name, value in usual.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    run_until_caught_up(query)
    return spark.read.parquet(out)


# --- whale alerts ----------------------------------------------------------

def _clean_event_counts(batch: DataFrame) -> DataFrame:
    """Per user: clean events and the 51 earliest event times (bounded)."""
    keep = WHALE_THRESHOLD + 1
    clean = batch.where(is_clean()).select("user_id", "event_time")
    w = Window.partitionBy("user_id").orderBy("event_time")
    earliest = (
        clean.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= keep)
        .groupBy("user_id").agg(F.array_sort(F.collect_list("event_time")).alias("earliest"))
    )
    counts = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    return counts.join(earliest, "user_id")


def _crossings(counts: DataFrame) -> DataFrame:
    """Users over the threshold in all batches together, and when they crossed it."""
    totals = counts.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.array_sort(F.flatten(F.collect_list("earliest"))).alias("earliest"))
    return (totals.where(F.col("events") > WHALE_THRESHOLD)
            .select("user_id", F.element_at("earliest", WHALE_THRESHOLD + 1)
                    .alias("crossing_time"), "events"))


def whale_alerts_stream(events: DataFrame, root: str) -> DataFrame:
    """One alert per user whose clean events exceed 50.

    After every micro-batch, those of its users who crossed the threshold are
    appended to ``root/alerts`` unless already there, so each user is alerted
    once, also across restarts. The returned table gives, per alerted user, the
    51st clean event in event-time order (independent of arrival order) and the
    user's clean events so far.
    """
    spark = events.sparkSession
    table, alerts = _table(root), f"{root.rstrip('/')}/alerts"

    def alert(batch: DataFrame, batch_id: int) -> None:
        active = store_partial(_clean_event_counts(batch), table, batch_id).select("user_id")
        counts = read_partials(batch.sparkSession, table).join(active, "user_id", "left_semi")
        store.append_new_keys(batch.sparkSession,
                              _crossings(counts).select("user_id", "crossing_time"),
                              alerts, ["user_id"])

    query = (events.writeStream.foreachBatch(alert)
             .option("checkpointLocation", _checkpoint(root))
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    alerted = spark.read.parquet(alerts).select("user_id")
    return _crossings(read_partials(spark, table)).join(alerted, "user_id", "left_semi")
