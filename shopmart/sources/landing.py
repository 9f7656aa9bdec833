"""Landed event CSV files, kept as one row per physical line (file_name, line_no, line,
landed_at): parsing, repeat-file detection, validation, quarantine and a restartable
ingest into a clean event table.

Repeat files. A file counts once: a file whose lines (in order) equal those of
a file that landed earlier -- on equal landed_at the smaller file_name is
earlier -- contributes nothing. Files are compared by an order-sensitive
fingerprint: the line count plus three independent sums of per-line hashes of
(line_no, line). Sums combine map-side, so no file's lines are ever gathered
into one task, however large the file. Two different files share a
fingerprint only on a ~2^-90 hash collision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions import csv_fields as cf
from shopmart.functions.events import seconds_between
from shopmart.sources import store
from shopmart.sources.tables import EVENT_COLUMNS

_MASK31 = 0x7FFFFFFF
FINGERPRINT = ("fp_lines", "fp_a", "fp_b", "fp_c")
PARSED_COLUMNS = ["file_name", "line_no", *EVENT_COLUMNS]


def _with_fields(lines: DataFrame) -> DataFrame:
    text = cf.without_cr(F.col("line"))
    return (lines.withColumn("_text", text)
            .where(~cf.is_blank(F.col("_text")) & ~cf.is_header(F.col("_text")))
            .withColumn("_fields", cf.split_fields(F.col("_text"))))


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Typed events from landed lines: one row per line that is neither blank nor a header."""
    return _with_fields(lines).select("file_name", "line_no",
                                      *cf.typed_columns(F.col("_fields")))


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: landed_at and an order-sensitive fingerprint of its lines."""
    h = F.xxhash64("line_no", "line")
    m = F.hash("line_no", "line")
    return lines.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("fp_lines"),
        F.sum(h.bitwiseAND(F.lit(_MASK31))).alias("fp_a"),
        F.sum(F.shiftrightunsigned(h, 33)).alias("fp_b"),
        F.sum(m.bitwiseAND(F.lit(_MASK31))).alias("fp_c"),
    )


def mark_repeats(files: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Add ``repeat``: the file's fingerprint belongs to an earlier-landed file.

    ``earlier`` optionally holds fingerprints of files processed before (for
    example by a previous ingest run); they all count as earlier.
    """
    first = files.groupBy(*FINGERPRINT).agg(
        F.min(F.struct("landed_at", "file_name")).alias("_first"))
    marked = files.join(first, list(FINGERPRINT), "left").withColumn(
        "repeat", F.col("_first.file_name") != F.col("file_name")).drop("_first")
    if earlier is None:
        return marked
    seen = earlier.select(*FINGERPRINT).distinct().withColumn("_seen", F.lit(True))
    return (marked.join(seen, list(FINGERPRINT), "left")
            .withColumn("repeat", F.col("repeat") | F.coalesce("_seen", F.lit(False)))
            .drop("_seen"))


def counting_lines(lines: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The lines of files that are not repeats."""
    files = mark_repeats(file_fingerprints(lines), earlier)
    originals = files.where(~F.col("repeat")).select("file_name")
    return lines.join(originals, "file_name", "left_semi")


def _required_ok() -> F.Column:
    cond = F.lit(True)
    for name in cf.REQUIRED_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return cond & ~F.isnan("price")


def kept_events(lines: DataFrame) -> DataFrame:
    """Parsed rows whose product, category, price and user are present and price not NaN."""
    return parse_event_lines(lines).where(_required_ok())


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not blank, not a header and not kept, with the first reason that applies."""
    fields = F.col("_fields")
    parsed = _with_fields(lines).select(
        "file_name", "line_no", "line", "_fields", *cf.typed_columns(fields))
    reason = (F.when(F.size(fields) != len(EVENT_COLUMNS), F.lit("field_count"))
              .when(cf.bad_value(fields), F.lit("bad_value"))
              .otherwise(F.lit("missing_required")))
    return parsed.where(~_required_ok()).select("file_name", "line_no", "line",
                                                reason.alias("reason"))


def file_landing_lag(lines: DataFrame) -> DataFrame:
    """Per file: data lines, event time range, landing time, lag in hours and repeat flag."""
    per_file = (
        _with_fields(lines)
        .select("file_name", cf.parse_time(cf.field(F.col("_fields"), 0)).alias("t"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("data_lines"),
             F.min("t").alias("min_event_time"), F.max("t").alias("max_event_time"))
    )
    files = mark_repeats(file_fingerprints(lines)).select("file_name", "landed_at", "repeat")
    zero = F.lit(0).cast("bigint")
    return (
        files.join(per_file, "file_name", "left")
        .select("file_name", F.coalesce("data_lines", zero).alias("data_lines"),
                "min_event_time", "max_event_time", "landed_at",
                (seconds_between(F.col("landed_at"), F.col("max_event_time"))
                 / F.lit(3600.0)).alias("lag_hours"),
                "repeat")
    )


# ---------------------------------------------------------------------------
# Restartable ingest
# ---------------------------------------------------------------------------

class LandingIngest:
    """Ingest landed lines into ``<root>/events`` and ``<root>/quarantine``.

    Every call of :meth:`ingest` takes the files not yet recorded in
    ``<root>/files`` as one batch with the next batch number. Kept rows and
    quarantined lines are written into that batch's partition (overwriting it,
    so a batch interrupted before its commit is redone cleanly), then the
    batch's files are appended to ``<root>/files`` -- the commit. A restart
    therefore ingests every file exactly once and misses none. Readers only see
    committed batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files_path = f"{self.root}/files"
        self.events_path = f"{self.root}/events"
        self.quarantine_path = f"{self.root}/quarantine"

    def committed_files(self) -> DataFrame | None:
        return store.read_if_exists(self.spark, self.files_path)

    def _next_batch(self, committed: DataFrame | None) -> int:
        if committed is None:
            return 1
        last = committed.agg(F.max("batch_id")).first()[0]
        return (last or 0) + 1

    def ingest(self, lines: DataFrame) -> int:
        """Ingest all files of ``lines`` not committed yet; return the number of new files."""
        committed = self.committed_files()
        fingerprints = file_fingerprints(lines)
        if committed is not None:
            fingerprints = fingerprints.join(committed.select("file_name"), "file_name",
                                             "left_anti")
        files = mark_repeats(fingerprints, committed).checkpoint(eager=True)
        new_files = files.count()
        if new_files == 0:
            return 0
        batch = self._next_batch(committed)
        counting = files.where(~F.col("repeat")).select("file_name")
        batch_lines = lines.join(counting, "file_name", "left_semi")
        overwrite = {"partitionOverwriteMode": "dynamic"}
        (kept_events(batch_lines).withColumn("batch_id", F.lit(batch))
         .write.mode("overwrite").options(**overwrite).partitionBy("batch_id")
         .parquet(self.events_path))
        (quarantined_lines(batch_lines).withColumn("batch_id", F.lit(batch))
         .write.mode("overwrite").options(**overwrite).partitionBy("batch_id")
         .parquet(self.quarantine_path))
        (files.withColumn("batch_id", F.lit(batch))
         .write.mode("append").parquet(self.files_path))
        return new_files

    def _committed(self, path: str, schema_cols: list[str]) -> DataFrame:
        committed = self.committed_files()
        data = store.read_if_exists(self.spark, path)
        if committed is None or data is None:
            return self.spark.createDataFrame([], _empty_schema(self.spark, schema_cols))
        batches = committed.select("batch_id").distinct()
        return data.join(batches, "batch_id", "left_semi").select(*schema_cols)

    def events(self) -> DataFrame:
        return self._committed(self.events_path, PARSED_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._committed(self.quarantine_path, ["file_name", "line_no", "line", "reason"])


def _empty_schema(spark: SparkSession, cols: list[str]):
    from pyspark.sql import types as T
    from shopmart.sources.tables import EVENT_SCHEMA
    fields = {f.name: f for f in EVENT_SCHEMA.fields}
    fields.update({"file_name": T.StructField("file_name", T.StringType()),
                   "line_no": T.StructField("line_no", T.LongType()),
                   "line": T.StructField("line", T.StringType()),
                   "reason": T.StructField("reason", T.StringType())})
    return T.StructType([fields[c] for c in cols])
