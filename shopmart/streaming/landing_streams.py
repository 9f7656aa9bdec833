"""Continuous ingest of landed event CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.session import checkpoint_root
from shopmart.sources import landing
from shopmart.sources.store import read_if_exists
from shopmart.streaming.runtime import run_until_caught_up


def file_ingest_stream(lines: DataFrame, root: str) -> DataFrame:
    """Ingest landed files from a stream of their lines; return the clean events so far.

    Each micro-batch appends its kept rows to ``<root>/events``, its rejected lines to
    ``<root>/quarantine`` and the fingerprints of its lines to ``<root>/files``, in
    folders of its own that a repeated batch overwrites. Only new lines are read, and a
    file may arrive in any number of pieces, even over several runs: fingerprints are
    sums, so those of its pieces add up to the file's. Rows of files that repeat an
    earlier one are left out on reading.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    root = root.rstrip("/")

    def take(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for name, rows in (("events", landing.kept_events(batch)),
                           ("quarantine", landing.quarantined_lines(batch)),
                           ("files", landing.file_fingerprints(batch))):
            rows.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
        batch.unpersist()

    query = (lines.writeStream.foreachBatch(take)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return _of_counting_files(landing.kept_events(_no_lines(lines)), root, "events")


def rejected_lines(lines: DataFrame, root: str) -> DataFrame:
    """The lines that the ingest under ``root`` has rejected so far, with their reasons.

    ``lines`` is the stream that is ingested; only its columns matter here.
    """
    return _of_counting_files(landing.quarantined_lines(_no_lines(lines)), root.rstrip("/"), "quarantine")


def _no_lines(lines: DataFrame) -> DataFrame:
    return lines.sparkSession.createDataFrame([], lines.schema)


def _of_counting_files(none: DataFrame, root: str, name: str) -> DataFrame:
    """Stored rows of files that repeat no earlier one; ``none`` before anything has landed."""
    pieces = read_if_exists(none.sparkSession, f"{root}/files")
    if pieces is None:
        return none
    files = pieces.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        *(F.sum(part).alias(part) for part in landing.FINGERPRINT))
    counting = landing.mark_repeats(files).where("not repeat").select("file_name")
    return (none.sparkSession.read.parquet(f"{root}/{name}")
            .join(counting, "file_name", "left_semi").select(*none.columns))
