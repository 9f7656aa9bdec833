"""Streams that arrive in many files and micro-batches give the batch answer, and a
restart on the same folder neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from shopmart.operators import cleaning, sessions, whales
from shopmart.sources import landing
from shopmart.sources.tables import read_shop_events
from shopmart.streaming import event_streams, landing_streams
from shopmart.streaming.runtime import read_partials, store_partial, stream_folder, stream_table


@pytest.fixture(scope="module")
def landed(spark):
    """The odd-rows event table split, in stored order, into six files landed in two rounds."""
    src = read_shop_events(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    rows = src.withColumn("_i", F.monotonically_increasing_id())
    folder = tempfile.mkdtemp(prefix="landed-events-")
    staged = tempfile.mkdtemp(prefix="staged-events-")
    parts = rows.withColumn("_part", F.ntile(6).over(Window.orderBy("_i")))
    for p in range(1, 7):
        target = folder if p <= 3 else staged
        (parts.where(F.col("_part") == p).drop("_i", "_part").coalesce(1)
         .write.parquet(f"{target}/part{p}"))
    return src, folder, staged


def _stream(spark, folder, schema):
    return stream_folder(spark, f"{folder}/*", schema, files_per_trigger=1)


def _land_staged(folder, staged):
    for name in sorted(os.listdir(staged)):
        shutil.copytree(f"{staged}/{name}", f"{folder}/{name}")


def test_streams_match_batch_and_survive_restart(spark, landed):
    src, folder, staged = landed
    schema = src.schema
    roots = {k: tempfile.mkdtemp(prefix=f"stream-{k}-") for k in ("rev", "min", "vis", "dedup", "whale")}

    def run_all():
        return {
            "rev": event_streams.category_revenue_stream(_stream(spark, folder, schema), roots["rev"]),
            "min": event_streams.minute_counts_stream(_stream(spark, folder, schema), roots["min"]),
            "vis": event_streams.user_visits_stream(_stream(spark, folder, schema), roots["vis"]),
            "dedup": event_streams.dedup_stream(_stream(spark, folder, schema), roots["dedup"]),
            "whale": event_streams.whale_alerts_stream(_stream(spark, folder, schema), roots["whale"]),
        }

    run_all()                      # first three files
    _land_staged(folder, staged)   # three more land
    out = run_all()                # resumes from the checkpoints
    again = run_all()              # nothing new: same answer

    clean = cleaning.clean_events(src)
    from shopmart.functions.events import is_type, normalized_type
    want_rev = (clean.where(is_type("purchase")).groupBy("category_id")
                .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue")))
    want_min = (src.select(F.window("event_time", "1 minute").alias("w"),
                           normalized_type().alias("event_type"))
                .groupBy(F.col("w.start"), F.col("w.end"), "event_type").count())
    want_vis = sessions.sessionize_by_gap(clean).select(
        "user_id", "visit_start", "visit_end", "events")
    want_dedup = cleaning.dedup_events(src)
    per_user = whales.user_profiles(clean).where("user_events > 50")
    nth = (clean.select("user_id", "event_time")
           .withColumn("_n", F.row_number().over(Window.partitionBy("user_id").orderBy("event_time")))
           .where("_n = 51").drop("_n"))
    want_whale = nth.join(per_user.select("user_id", F.col("user_events").alias("events")), "user_id")

    for got in (out, again):
        assert_same_rows(spark_rows(got["rev"].select("category_id", "purchases", "revenue")),
                         spark_rows(want_rev))
        assert_same_rows(spark_rows(got["min"].select("window_start", "window_end", "event_type",
                                                      "events")), spark_rows(want_min))
        assert_same_rows(spark_rows(got["vis"].select("user_id", "visit_start", "visit_end",
                                                      "events")), spark_rows(want_vis))
        assert_same_rows(spark_rows(got["dedup"]), spark_rows(want_dedup))
        assert_same_rows(spark_rows(got["whale"].select("user_id", "crossing_time", "events")),
                         spark_rows(want_whale))


def test_folder_tables_stream_like_single_files(spark, sf001, tmp_path):
    """Part files that split the landed files must lose no line and no event."""
    from shopmart.plans import stream_jobs
    for table in ("event_lines", "shop_events"):
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(6000).coalesce(1).write.parquet(
            f"{tmp_path}/one/{table}.parquet")
        spark.read.parquet(f"{tmp_path}/one/{table}.parquet").repartition(3).write.parquet(
            f"{tmp_path}/many/{table}.parquet")
    for job in (stream_jobs.stream_file_ingest, stream_jobs.stream_minute_counts):
        one, many = (sorted(map(str, job(spark, f"{tmp_path}/{d}").collect())) for d in ("one", "many"))
        assert one == many and one
    for stream, table in ((landing_streams.file_ingest_stream, "event_lines"),
                          (event_streams.minute_counts_stream, "shop_events")):
        one, many = (sorted(map(str, stream(
            stream_table(spark, f"{tmp_path}/{d}", table, files_per_trigger=1),
            f"{tmp_path}/{d}-{table}").collect())) for d in ("one", "many"))
        assert one == many and one


def test_files_that_land_in_two_pieces_are_ingested_whole(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/event_lines.parquet")
    folder, root = f"{tmp_path}/lines", f"{tmp_path}/ingest"
    for name, piece in (("first", "line_no <= 5"), ("rest", "line_no > 5")):
        lines.where(piece).coalesce(1).write.parquet(f"{folder}/{name}")
        events = landing_streams.file_ingest_stream(_stream(spark, folder, lines.schema), root)
    counting = landing.counting_lines(lines)
    assert_same_rows(spark_rows(events), spark_rows(landing.kept_events(counting)))
    assert_same_rows(spark_rows(landing_streams.rejected_lines(lines, root)),
                     spark_rows(landing.quarantined_lines(counting)))


def test_a_repeated_batch_replaces_its_own_result(spark, tmp_path):
    path = f"{tmp_path}/table"
    for rows, batch_id in ((5, 0), (7, 1), (7, 1)):
        store_partial(spark.range(rows), path, batch_id)
    assert read_partials(spark, path).count() == 12


def test_a_batch_of_distinct_events_stores_only_what_changed(spark, sf001, tmp_path):
    name = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    usual = spark.conf.get(name, None)
    event_streams.dedup_stream(stream_table(spark, sf001, "shop_events"), str(tmp_path))
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    assert spark.conf.get(name, None) == usual
