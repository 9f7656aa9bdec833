"""Cleaning the raw event log: dropping incomplete events, removing repeats, profiling dirt."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopmart.functions.events import EVENT_TYPES, REQUIRED_COLUMNS, is_clean
from shopmart.sources.tables import EVENT_COLUMNS

# Rows that one task compares with each other, on average.
ROWS_PER_TASK = 200_000


def clean_events(events: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep events whose required columns are present and whose price is not NaN.

    Nothing else is touched: repeated rows, zero or negative prices, odd event
    types and missing brands or sessions all stay. The null tests reach the
    Parquet scan as pushed filters.
    """
    if tuple(required) == REQUIRED_COLUMNS:
        return events.where(is_clean())
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    if "price" in required:
        cond = cond & ~F.isnan("price")
    return events.where(cond)


def _equal_rows_together(events: DataFrame) -> DataFrame:
    """The nine columns of the events, equal rows in one partition.

    The number of partitions follows the number of rows, so that what a task has to keep in
    memory does not grow with the table. The price takes no part in choosing the partition:
    its equal values can differ in their bits.
    """
    keys = [name for name in EVENT_COLUMNS if name != "price"]
    return events.select(*EVENT_COLUMNS).repartition(1 + events.count() // ROWS_PER_TASK, *keys)


def dedup_events(events: DataFrame) -> DataFrame:
    """Each distinct event once; rows are equal when all nine columns are (null equals null)."""
    return _equal_rows_together(events).dropDuplicates(EVENT_COLUMNS)


def event_quality_report(events: DataFrame) -> DataFrame:
    """One-row summary of the dirt in the raw event table.

    Rows are first grouped by all nine columns (Spark groups null with null and
    NaN with NaN); the report is then one pass of weighted conditional sums over the groups, whose count is the number of
    distinct rows.
    """
    grouped = _equal_rows_together(events).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    price = F.col("price")
    clean = is_clean()
    copies = F.col("copies")

    def rows_where(cond):
        return F.sum(F.when(cond, copies).otherwise(F.lit(0))).cast("bigint")

    valid_type = F.col("event_type").isin(*EVENT_TYPES)
    return grouped.agg(
        F.coalesce(F.sum(copies), F.lit(0)).cast("bigint").alias("total_rows"),
        rows_where(F.col("product_id").isNull()).alias("missing_product_id"),
        rows_where(F.col("category_id").isNull()).alias("missing_category_id"),
        rows_where(F.col("user_id").isNull()).alias("missing_user_id"),
        rows_where(F.col("user_session").isNull()).alias("missing_session"),
        rows_where(price.isNull()).alias("missing_price"),
        rows_where(F.isnan(price)).alias("nan_price"),
        rows_where(clean).alias("clean_rows"),
        rows_where(clean & (price == 0)).alias("zero_price"),
        rows_where(clean & (price < 0)).alias("negative_price"),
        (F.coalesce(F.sum(copies), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        rows_where(~valid_type | F.col("event_type").isNull()).alias("odd_event_type"),
    ).fillna(0)


# Outcomes of cleaning; an event counts under the first column that it lacks.
DROP_REASONS = ("product_id", "user_id", "category_id", "price")


def write_clean_events(events: DataFrame, path: str) -> dict[str, int]:
    """Write the clean events to ``path``; return how many rows were kept and dropped, by reason.

    The counts come from the pass that writes. Spark leaves them out for a table that it
    knows to be empty; they are 0 then.
    """
    reason = F.lit("kept")
    for name in reversed(DROP_REASONS):
        missing = F.col(name).isNull() | (F.isnan(name) if name == "price" else F.lit(False))
        reason = F.when(missing, f"missing_{name}").otherwise(reason)
    outcomes = ["kept", *[f"missing_{name}" for name in DROP_REASONS]]
    seen = Observation()
    (events.observe(seen, *[F.count_if(reason == outcome).alias(outcome) for outcome in outcomes])
     .where(is_clean()).write.parquet(path))
    return {outcome: seen.get.get(outcome, 0) for outcome in outcomes}
