"""Jobs over the shop event table that build the whale mart and its intermediate steps.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is computed until the caller acts on it, except where a job
must print or store something as part of its work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.events import utc_day
from shopmart.operators import catalog, cleaning, experiment, offers, whales
from shopmart.operators.layout import replicate_events
from shopmart.operators.mart_updates import MartStore
from shopmart.session import checkpoint_root, fresh_work_dir
from shopmart.sources.csv_files import read_events_csv, write_events_csv
from shopmart.sources.store import write_by_day
from shopmart.sources.tables import read_shop_events


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_events(read_shop_events(spark, base_dir))


def clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events with product, category, price and user present and price not NaN."""
    return _clean(spark, base_dir)


def category_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return whales.category_baseline(_clean(spark, base_dir))


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return whales.user_profiles(_clean(spark, base_dir))


def _whales(clean: DataFrame, threshold: int = 50) -> DataFrame:
    return whales.whale_users(whales.user_profiles(clean.select("user_id", "product_id",
                                                                "category_id", "price")),
                              threshold)


def whale_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with more than 50 clean events."""
    return _whales(_clean(spark, base_dir))


def whale_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = _clean(spark, base_dir)
    return whales.whale_activity(clean, _whales(clean))


def whale_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return whales.products_of_whales(_clean(spark, base_dir))


def ranked_whale_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return whales.rank_products(whale_products(spark, base_dir))


def top_whale_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return whales.top_products(ranked_whale_products(spark, base_dir))


def whale_top5_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    return whales.strict_top_products(whale_products(spark, base_dir), k=5)


def _print_and_keep(mart: DataFrame) -> DataFrame:
    """Materialize the (small) mart once, print its first ten ordered rows, return it."""
    checkpoint_root(mart.sparkSession)
    stored = mart.checkpoint(eager=True)
    whales.preview_mart(stored, 10)
    return whales.order_mart(stored)


def whale_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart in plain mode, ordered, with its first ten rows printed."""
    return _print_and_keep(whales.whale_mart(_clean(spark, base_dir)))


def whale_mart_x3(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart over the clean events taken three times over."""
    return whales.whale_mart(replicate_events(_clean(spark, base_dir), 3))


def whale_mart_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart of every UTC week, to see whether the whales' favourite products shift."""
    return whales.whale_mart_by_week(_clean(spark, base_dir))


def events_by_day_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean events into one folder per UTC day and read them back."""
    path = fresh_work_dir(spark, "events-by-day")
    return write_by_day(_clean(spark, base_dir), path)


def load_test_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The load test's input: every clean event three times over."""
    return replicate_events(_clean(spark, base_dir), 3)


def category_daily_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price range per category and UTC day, next to the category's overall mean."""
    return catalog.category_daily_price(_clean(spark, base_dir))


def whale_mart_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart in optimized mode: partitioned by user, cached, reported, released."""
    return whales.whale_mart_partitioned(_clean(spark, base_dir))


def mart_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten rows of the mart the job prints: busiest categories first."""
    return whales.order_mart(whales.whale_mart(_clean(spark, base_dir))).limit(10)


def category_whale_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return whales.category_whale_share(_clean(spark, base_dir))


def whale_mart_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart after merging in the events of every UTC day as a batch of its own."""
    by_day = fresh_work_dir(spark, "mart-events")
    events = write_by_day(_clean(spark, base_dir), by_day)
    store = MartStore(spark, fresh_work_dir(spark, "mart-store"))
    # One value per calendar day comes to the driver.
    days = [row.day for row in events.select("day").distinct().orderBy("day").collect()]
    for day in days:
        store.add_day(events.where(F.col("day") == F.lit(day)), day)
    return store.mart() if days else whales.whale_mart(events)


def event_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """All events written as CSV files with a header and read back with their types."""
    path = fresh_work_dir(spark, "event-csv")
    write_events_csv(read_shop_events(spark, base_dir), path)
    return read_events_csv(spark, path, written=True)


def clean_events_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the clean events and report the rows kept and dropped, by reason, from the same pass."""
    counts = cleaning.write_clean_events(read_shop_events(spark, base_dir), fresh_work_dir(spark, "clean-events"))
    return spark.createDataFrame(list(counts.items()), "outcome string, row_count bigint")


def whale_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per whale, top products of their favourite category that they have not bought yet."""
    return offers.whale_offers(_clean(spark, base_dir))


def mart_experiment_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and time of every mart step, plain and optimized, on the events once and three times over."""
    return experiment.sweep(_clean(spark, base_dir), fresh_work_dir(spark, "mart-experiment"))
