"""Run telemetry of the mart job: stage and job records, step timings and run reports.

The project kept these as JSON files summarised on one machine; here they are
tables of any number of runs, and every summary is a grouped Spark aggregate.
Labels repeat across runs, so everything is keyed by run_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmart.functions.events import seconds_between

_MIB = 1048576


def _mib(bytes_col) -> F.Column:
    """Bytes to MiB, rounded once to 2 places with halves up, in whole hundredths."""
    hundredths = F.floor((bytes_col.cast("decimal(30,0)") * 100 + _MIB // 2) / F.lit(_MIB))
    return hundredths.cast("double") / 100


def stage_totals(stages: DataFrame) -> DataFrame:
    """Per run: stage rows, completed ones and summed shuffle bytes (missing bytes as 0)."""
    return stages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("stages_count"),
        F.count_if(F.col("status") == "COMPLETE").alias("stages_completed"),
        F.sum(F.coalesce("shuffle_read_bytes", F.lit(0))).alias("read_bytes"),
        F.sum(F.coalesce("shuffle_write_bytes", F.lit(0))).alias("write_bytes"),
    )


def job_totals(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("jobs_count"),
        F.count_if(F.col("status") == "SUCCEEDED").alias("jobs_succeeded"),
    )


SUMMARY_COLUMNS = ("jobs_count", "jobs_succeeded", "stages_count", "stages_completed",
                   "shuffle_read_mb", "shuffle_write_mb")


def run_summary(stages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per run present in either table: job and stage counts and shuffle volume in MiB."""
    joined = stage_totals(stages).join(job_totals(jobs), "run_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "run_id",
        F.coalesce("jobs_count", zero).alias("jobs_count"),
        F.coalesce("jobs_succeeded", zero).alias("jobs_succeeded"),
        F.coalesce("stages_count", zero).alias("stages_count"),
        F.coalesce("stages_completed", zero).alias("stages_completed"),
        _mib(F.coalesce("read_bytes", zero)).alias("shuffle_read_mb"),
        _mib(F.coalesce("write_bytes", zero)).alias("shuffle_write_mb"),
    )


def last_step_seconds(timings: DataFrame) -> DataFrame:
    """One row per (run, step): the seconds recorded last (largest seq)."""
    return timings.groupBy("run_id", "stage").agg(F.max_by("seconds", "seq").alias("seconds"))


def stage_time_matrix(timings: DataFrame, stages: list[str] | None = None) -> DataFrame:
    """Run by step matrix of seconds; absent steps are 0, repeated steps keep the last value.

    Without ``stages`` the step names are discovered (sorted) by a small
    distinct query first; pass them when known to skip it.
    """
    last = last_step_seconds(timings)
    pivoted = last.groupBy("run_id").pivot("stage", stages).agg(F.first("seconds"))
    cols = [c for c in pivoted.columns if c != "run_id"]
    return pivoted.fillna(0.0, subset=cols)


def timings_map(timings: DataFrame) -> DataFrame:
    """Per run: map of step name to its last recorded seconds (a handful of entries)."""
    return last_step_seconds(timings).groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("stage", "seconds"))).alias("stages_timing"))


RUN_COLUMNS = ("run_id", "experiment", "nodes", "optimized", "multiply",
               "execution_time_sec", "memory_used_mb")


def run_report(runs: DataFrame, stages: DataFrame, jobs: DataFrame,
               timings: DataFrame) -> DataFrame:
    """The per-run report record: run facts, totals, shuffle volume and step timings."""
    summary = run_summary(stages, jobs)
    empty_map = F.expr("cast(map() as map<string,double>)")
    out = (
        runs.select(*RUN_COLUMNS)
        .join(summary, "run_id", "left")
        .join(timings_map(timings), "run_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        *RUN_COLUMNS,
        *[F.coalesce(c, zero).alias(c) for c in SUMMARY_COLUMNS[:4]],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in SUMMARY_COLUMNS[4:]],
        F.coalesce("stages_timing", empty_map).alias("stages_timing"),
    )


def experiment_speedup(runs: DataFrame) -> DataFrame:
    """Plain against optimized mean run time per (nodes, multiply)."""
    opt = F.col("optimized")
    t = F.col("execution_time_sec")
    return (
        runs.where(F.col("multiply").isNotNull())
        .groupBy("nodes", "multiply")
        .agg(F.count_if(~opt).alias("plain_runs"),
             F.count_if(opt).alias("optimized_runs"),
             F.avg(F.when(~opt, t)).alias("plain_mean_sec"),
             F.avg(F.when(opt, t)).alias("optimized_mean_sec"))
        .withColumn("speedup", F.col("plain_mean_sec") / F.col("optimized_mean_sec"))
    )


def failed_stages(stages: DataFrame) -> DataFrame:
    """Stages with a failed attempt: attempts, failures, final status and whether a retry recovered."""
    failed = F.col("status") == "FAILED"
    return (
        stages.groupBy("run_id", "stage_id")
        .agg(F.count(F.lit(1)).alias("attempts"),
             F.count_if(failed).alias("failed_attempts"),
             F.max_by("status", "attempt_id").alias("final_status"))
        .where(F.col("failed_attempts") > 0)
        .withColumn("recovered", F.col("final_status") == "COMPLETE")
    )


def latest_attempts(stages: DataFrame) -> DataFrame:
    """The row of each (run, stage) with the largest attempt_id."""
    latest = F.max_by(
        F.struct("status", "shuffle_read_bytes", "shuffle_write_bytes"), "attempt_id")
    return stages.groupBy("run_id", "stage_id").agg(latest.alias("s")).select(
        "run_id", "stage_id",
        F.col("s.status").alias("stage_status"),
        F.col("s.shuffle_read_bytes").alias("shuffle_read_bytes"),
        F.col("s.shuffle_write_bytes").alias("shuffle_write_bytes"),
    )


def job_stage_links(jobs: DataFrame, stages: DataFrame) -> DataFrame:
    """Each job's distinct stages with the stage's final status and shuffle bytes."""
    links = jobs.select(
        "run_id", "job_id", F.col("status").alias("job_status"),
        F.explode(F.array_distinct("stage_ids")).alias("stage_id"))
    return links.join(latest_attempts(stages), ["run_id", "stage_id"], "left").select(
        "run_id", "job_id", "stage_id", "job_status", "stage_status",
        "shuffle_read_bytes", "shuffle_write_bytes")


def longest_step_per_run(timings: DataFrame) -> DataFrame:
    """The slowest step row of each run; ties to the smallest stage name, then seq.

    A single min over a struct (-seconds, stage, seq) keeps it one partial
    aggregate per run instead of a sort of all rows.
    """
    best = F.min(F.struct((-F.col("seconds")).alias("neg"), "stage", "seq",
                          F.col("seconds").alias("seconds")))
    return timings.groupBy("run_id").agg(best.alias("b")).select(
        "run_id", F.col("b.stage").alias("stage"), F.col("b.seconds").alias("seconds"))


def experiment_shuffle_stats(runs: DataFrame, stages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per experiment label, over its runs that have stage rows: runs and mean shuffle and time."""
    with_stages = run_summary(stages, jobs).join(
        stages.select("run_id").distinct(), "run_id", "left_semi")
    return (
        runs.select("run_id", "experiment", "execution_time_sec")
        .join(with_stages, "run_id", "inner")
        .groupBy("experiment")
        .agg(F.count(F.lit(1)).alias("runs"),
             F.avg("shuffle_read_mb").alias("mean_shuffle_read_mb"),
             F.avg("shuffle_write_mb").alias("mean_shuffle_write_mb"),
             F.avg("execution_time_sec").alias("mean_execution_time_sec"))
    )


def telemetry_orphans(runs: DataFrame, stages: DataFrame, jobs: DataFrame,
                      timings: DataFrame) -> DataFrame:
    """Run ids missing from at least one of the four telemetry tables, with where they appear."""
    flags = ("in_runs", "has_stages", "has_jobs", "has_timings")

    def marks(df: DataFrame, flag: str) -> DataFrame:
        return df.select("run_id").distinct().select(
            "run_id", *[F.lit(f == flag).alias(f) for f in flags])

    allruns = (marks(runs, "in_runs").unionByName(marks(stages, "has_stages"))
               .unionByName(marks(jobs, "has_jobs")).unionByName(marks(timings, "has_timings")))
    return (
        allruns.groupBy("run_id").agg(*[F.max(f).alias(f) for f in flags])
        .where(~(F.col("in_runs") & F.col("has_stages") & F.col("has_jobs")
                 & F.col("has_timings")))
    )


def step_time_stats(runs: DataFrame, timings: DataFrame) -> DataFrame:
    """Per (experiment, multiply, step): recordings, mean, exact median and max seconds."""
    return (
        timings.join(runs.select("run_id", "experiment", "multiply"), "run_id", "inner")
        .groupBy("experiment", "multiply", "stage")
        .agg(F.count(F.lit(1)).alias("recordings"),
             F.avg("seconds").alias("mean_seconds"),
             F.median("seconds").alias("median_seconds"),
             F.max("seconds").alias("max_seconds"))
    )


def stage_durations(stages: DataFrame) -> DataFrame:
    """Per run: stages that ran, their total and longest duration, and tasks completed."""
    dur = F.when(F.col("submitted_at").isNotNull() & F.col("completed_at").isNotNull(),
                 seconds_between(F.col("completed_at"), F.col("submitted_at")))
    return stages.groupBy("run_id").agg(
        F.count_if(F.col("submitted_at").isNotNull()).alias("stages_run"),
        F.coalesce(F.sum(dur), F.lit(0.0)).alias("total_stage_seconds"),
        F.max(dur).alias("longest_stage_seconds"),
        F.sum("num_complete_tasks").cast("bigint").alias("tasks_completed"),
    )


def run_step_regressions(runs: DataFrame, timings: DataFrame, factor: int = 2) -> DataFrame:
    """Steps that took more than ``factor`` times their label's median time.

    A repeated step counts with its last time. Times are compared as decimals, so
    exactly ``factor`` times the median is no regression.
    """
    last = timings.groupBy("run_id", "stage").agg(F.max_by("seconds", "seq").alias("seconds"))
    known = last.join(runs.select("run_id", "experiment", "multiply"), "run_id")
    medians = known.groupBy("experiment", "stage").agg(F.median("seconds").alias("median_seconds"))
    exact = "decimal(20,3)"
    return (known.join(medians, ["experiment", "stage"])
            .where(F.col("seconds").cast(exact) > factor * F.col("median_seconds").cast(exact))
            .select("run_id", "stage", "experiment", "multiply", "seconds", "median_seconds"))


def stage_concurrency(stages: DataFrame) -> DataFrame:
    """Per run: most stage attempts running at once, and seconds with and without any of them.

    A sweep over the times at which attempts start and end. Both at the same time don't
    overlap; attempts without a positive duration never ran. Idle time lies between the
    first start and the last end.
    """
    begin, end = F.unix_micros("submitted_at"), F.unix_micros("completed_at")
    moment = "array<struct<at: bigint, change: int>>"
    moments = F.when(end > begin, F.array(F.struct(begin.alias("at"), F.lit(1).alias("change")),
                                          F.struct(end.alias("at"), F.lit(-1).alias("change")))).otherwise(
        F.array(F.struct(F.lit(None).alias("at"), F.lit(0).alias("change"))).cast(moment))
    order = Window.partitionBy("run_id").orderBy("at")
    levels = (stages.select("run_id", F.explode(moments).alias("moment"))
              .groupBy("run_id", "moment.at").agg(F.sum("moment.change").alias("change"))
              .select("run_id", "at", F.sum("change").over(order).alias("running"),
                      (F.lead("at").over(order) - F.col("at")).alias("micros")))
    busy = F.coalesce(F.sum(F.when(F.col("running") > 0, F.col("micros"))), F.lit(0))
    span = F.coalesce(F.max("at") - F.min("at"), F.lit(0))
    return levels.groupBy("run_id").agg(F.max("running").alias("max_parallel"), (busy / 1e6).alias("busy_seconds"),
                                        ((span - busy) / 1e6).alias("idle_seconds"))
