"""Shared plumbing for the streaming jobs: sources, exactly-once storage of partial results, runs.

Jobs that must never drop a late row keep their running result in a stored
table instead of in watermark-bounded streaming state. Each micro-batch is
reduced to a small partial result in a folder of its own, and readers combine
the partial results. A batch repeated after a stop overwrites its own folder:
nothing is lost, nothing is counted twice, and no batch rewrites earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopmart.sources.tables import table_path

# Files of a stored table that one micro-batch takes.
FILES_PER_TRIGGER = 256


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream the files of table ``name`` under ``base_dir`` in file order.

    The table may be one file or a folder of part files. Each trigger takes
    up to ``files_per_trigger`` new files, so a large table streams in many
    micro-batches.
    """
    path = table_path(base_dir, name)
    table = spark.read.parquet(path)
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files_per_trigger)
    if any(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        # A file source reads folders only, so a single file is picked out of its folder.
        return stream.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return stream.parquet(path)


def stream_folder(spark: SparkSession, folder: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """Stream every Parquet file dropped into ``folder``."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def store_partial(partial: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store a micro-batch's partial result under ``path``, replacing an earlier try; read it back."""
    target = f"{path}/batch={batch_id}"
    partial.write.mode("overwrite").parquet(target)
    return partial.sparkSession.read.parquet(target)


def read_partials(spark: SparkSession, path: str) -> DataFrame:
    """The partial results of all micro-batches so far."""
    return spark.read.parquet(path).drop("batch")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present, then stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def reduce_stream(stream: DataFrame, path: str, reduce: Callable[[DataFrame], DataFrame],
                  checkpoint: str) -> DataFrame:
    """Run ``stream`` to the end of its input; return the partial results of all micro-batches."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        store_partial(reduce(batch), path, batch_id)

    query = (stream.writeStream.foreachBatch(keep)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return read_partials(stream.sparkSession, path)
