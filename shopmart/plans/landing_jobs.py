"""Jobs over the landed event CSV files (table event_lines): parsing, landing lag,
restartable ingest with quarantine, the batch mart job and incremental profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators import whales
from shopmart.session import checkpoint_root, fresh_work_dir
from shopmart.sources import landing, store
from shopmart.sources.csv_files import read_events_csv
from shopmart.sources.tables import read_event_lines


def event_csv_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-blank, non-header landed line as a typed event row."""
    return landing.parse_event_lines(read_event_lines(spark, base_dir))


def file_landing_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.file_landing_lag(read_event_lines(spark, base_dir))


def ingest_into(spark: SparkSession, lines: DataFrame, root: str) -> landing.LandingIngest:
    """Ingest landed lines into the clean event table under ``root`` (restartable)."""
    checkpoint_root(spark)
    job = landing.LandingIngest(spark, root)
    job.ingest(lines)
    return job


def event_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest all landed files into a fresh clean event table and read it back."""
    job = ingest_into(spark, read_event_lines(spark, base_dir),
                      fresh_work_dir(spark, "event_csv_ingest"))
    return job.events()


def event_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of counting files that ingestion rejects, with the reason."""
    lines = read_event_lines(spark, base_dir)
    return landing.quarantined_lines(landing.counting_lines(lines))


def whale_mart_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch job end to end: landed CSV lines -> clean events -> mart -> stored table.

    Prints the first ten rows of the stored mart, busiest category first.
    """
    lines = read_event_lines(spark, base_dir)
    events = landing.kept_events(landing.counting_lines(lines))
    mart = whales.whale_mart(events)
    out = fresh_work_dir(spark, "whale_mart")
    mart.write.mode("overwrite").parquet(out)
    stored = spark.read.parquet(out)
    whales.preview_mart(stored, 10)
    return stored


PROFILE_STATE_KEYS = ("user_id", "category_id")


def _merge_profile_state(current: DataFrame | None, events: DataFrame) -> DataFrame:
    batch = events.groupBy(*PROFILE_STATE_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("price_sum"))
    if current is None:
        return batch
    return current.unionByName(batch).groupBy(*PROFILE_STATE_KEYS).agg(
        F.sum("n").alias("n"), F.sum("price_sum").alias("price_sum"))


def profiles_from_state(state: DataFrame) -> DataFrame:
    """User profiles from the stored (user, category) state."""
    return state.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("user_events"),
        F.count(F.lit(1)).alias("unique_categories"),
        (F.sum("price_sum") / F.sum("n")).alias("avg_check"))


def update_user_profiles(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Ingest newly landed files and merge their kept rows into the stored profile state.

    The state holds one row per (user, category) with event count and price
    sum, so distinct categories and means stay exact across batches. Its
    version number is the last ingest batch merged: after a stop, batches
    committed by the ingest but not yet merged are merged on the next call,
    and none twice.
    """
    job = ingest_into(spark, lines, f"{root}/ingest")
    state_path = f"{root}/profile_state"
    merged_upto = store.current_version(spark, state_path) or 0
    committed = job.committed_files()
    if committed is None:
        return profiles_from_state(_merge_profile_state(None, job.events().limit(0)))
    last_batch = committed.agg(F.max("batch_id")).first()[0]
    state = store.read_current(spark, state_path)
    if last_batch > merged_upto:
        events = store.read_if_exists(spark, job.events_path)
        # No table yet means that no line of any file was kept.
        new_rows = job.events().limit(0) if events is None else events.where(
            (F.col("batch_id") > merged_upto) & (F.col("batch_id") <= last_batch))
        state = store.commit_version(spark, _merge_profile_state(state, new_rows),
                                     state_path, version=last_batch)
    return profiles_from_state(state)


def user_profiles_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the files week by week (by landed_at) and keep the profiles up to date.

    The week list is a handful of dates; each step is a distributed ingest and
    merge. The final table equals the profiles computed at once over all kept
    rows.
    """
    lines = read_event_lines(spark, base_dir)
    root = fresh_work_dir(spark, "user_profiles_incremental")
    week = F.date_trunc("week", F.col("landed_at"))
    weeks = [r[0] for r in lines.select(week.alias("w")).distinct().orderBy("w").collect()]
    result = profiles_from_state(_merge_profile_state(None, landing.kept_events(lines.limit(0))))
    for w in weeks:
        # A range of plain values, so that the scan skips other weeks.
        landed = (F.col("landed_at") >= F.lit(w)) & (
            F.col("landed_at") < F.lit(w) + F.expr("INTERVAL 7 DAYS"))
        result = update_user_profiles(spark, lines.where(landed), root)
    return result


def infer_event_csv_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed files as CSV with column types inferred from all their lines.

    The lines are written out as CSV files again, each file's in one folder and in
    order, so that its header stays on top.
    """
    out = fresh_work_dir(spark, "landed_csv")
    lines = read_event_lines(spark, base_dir)
    (lines.select("file_name", "line_no", F.regexp_replace("line", "\r$", "").alias("line"))
     .repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.partitionBy("file_name").text(out))
    return read_events_csv(spark, out, infer=True)
