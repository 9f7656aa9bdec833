"""The mart experiment: the same steps in plain and in optimized mode, each measured as it runs."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopmart.operators import whales
from shopmart.operators.layout import MART_COLUMNS, cache_events, partition_by_user, replicate_events

REPORT_SCHEMA = ("optimized boolean, multiply int, started_at timestamp, "
                 "steps array<struct<stage: string, row_count: bigint, seconds: double>>")


def measure(table: DataFrame) -> tuple[int, float]:
    """Rows and seconds of computing a table in full, all columns included."""
    rows = Observation()
    start = time.perf_counter()
    table.observe(rows, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    return rows.get["n"], time.perf_counter() - start


def run_steps(clean: DataFrame, optimized: bool, multiply: int,
              threshold: int = 50, k: int = 5) -> Iterator[tuple[str, int, float]]:
    """Carry out the mart step by step: name, rows and seconds of each.

    In optimized mode the events are partitioned by user and cached for all later steps;
    the cache is released at the end. Steps are recomputed from the events, as each of
    them would be on its own.
    """
    events = replicate_events(clean.select(*MART_COLUMNS), multiply)
    yield "0_load_data", *measure(events)
    if optimized:
        events = cache_events(partition_by_user(events))
    try:
        if optimized:
            yield "0_optimization_overhead", *measure(events)
        baseline = whales.category_baseline(events)
        yield "1_category_baseline", *measure(baseline)
        profiles = whales.user_profiles(events)
        yield "2_user_profiling", *measure(profiles)
        products = whales.whale_products(whales.whale_activity(events, whales.whale_users(profiles, threshold)))
        yield "3_whale_products", *measure(products)
        top = whales.top_products(whales.rank_products(products), k)
        yield "4_window_ranking", *measure(top)
        yield "5_final_aggregation", *measure(whales.order_mart(whales.attach_baseline(top, baseline)))
    finally:
        if optimized:
            events.unpersist()


def sweep(clean: DataFrame, report_dir: str, multiples: tuple[int, ...] = (1, 3),
          log: Callable[[str], None] = print) -> DataFrame:
    """Run every mode on every input size and append one record per run to the report table.

    Returns the steps of all runs in the table: optimized, multiply, stage, row_count, seconds.
    """
    spark = clean.sparkSession
    for optimized in (False, True):
        for multiply in multiples:
            started = datetime.now(timezone.utc)
            steps = list(run_steps(clean, optimized, multiply))
            log(f"optimized={optimized} multiply={multiply}: {sum(s for _, _, s in steps):.2f} s")
            (spark.createDataFrame([(optimized, multiply, started, steps)], REPORT_SCHEMA)
             .write.mode("append").parquet(report_dir))
    report = spark.read.schema(REPORT_SCHEMA).parquet(report_dir)
    return report.select("optimized", "multiply", F.explode("steps").alias("step")).select(
        "optimized", "multiply", "step.*")
