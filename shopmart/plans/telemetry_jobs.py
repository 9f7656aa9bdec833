"""Jobs over the mart job's run telemetry (runs, run_stages, run_jobs, stage_timings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmart.operators import telemetry as tm
from shopmart.session import fresh_work_dir
from shopmart.sources.tables import (read_run_jobs, read_run_stages, read_runs,
                                     read_stage_timings)
from shopmart.sources.store import append_new_keys


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return tm.run_summary(read_run_stages(spark, base_dir), read_run_jobs(spark, base_dir))


def stage_time_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return tm.stage_time_matrix(read_stage_timings(spark, base_dir))


def build_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return tm.run_report(read_runs(spark, base_dir), read_run_stages(spark, base_dir),
                         read_run_jobs(spark, base_dir), read_stage_timings(spark, base_dir))


def store_run_report(spark: SparkSession, base_dir: str, report_dir: str) -> DataFrame:
    """Append one record per run not yet in the report table at ``report_dir``."""
    return append_new_keys(spark, build_run_report(spark, base_dir), report_dir, ["run_id"])


def run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the report records and store them in a fresh report table, read back."""
    return store_run_report(spark, base_dir, fresh_work_dir(spark, "run_report"))


def experiment_speedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return tm.experiment_speedup(read_runs(spark, base_dir))


def failed_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    return tm.failed_stages(read_run_stages(spark, base_dir))


def job_stage_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return tm.job_stage_links(read_run_jobs(spark, base_dir), read_run_stages(spark, base_dir))


def longest_step_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return tm.longest_step_per_run(read_stage_timings(spark, base_dir))


def experiment_shuffle_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return tm.experiment_shuffle_stats(read_runs(spark, base_dir),
                                       read_run_stages(spark, base_dir),
                                       read_run_jobs(spark, base_dir))


def telemetry_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    return tm.telemetry_orphans(read_runs(spark, base_dir), read_run_stages(spark, base_dir),
                                read_run_jobs(spark, base_dir),
                                read_stage_timings(spark, base_dir))


def step_time_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return tm.step_time_stats(read_runs(spark, base_dir), read_stage_timings(spark, base_dir))


def stage_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return tm.stage_durations(read_run_stages(spark, base_dir))


def run_step_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs with a step that took more than twice its usual time."""
    return tm.run_step_regressions(read_runs(spark, base_dir),
                                   read_stage_timings(spark, base_dir))


def run_stage_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many stages of a run overlapped at most, and how long the cluster stood idle between them."""
    return tm.stage_concurrency(read_run_stages(spark, base_dir))
