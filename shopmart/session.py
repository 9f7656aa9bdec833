"""Session helpers: building a tuned session and locating the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Work folders made so far within :func:`passing_work`; every thread has its own list.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def build_session(app_name: str = "shopmart", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    On a cluster leave ``master`` unset and let spark-submit decide; size
    ``shuffle_partitions`` to the input (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Lets adaptive execution split large partitions of cached tables, too.
        .config("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh temporary folder,
    because there the machine's disk is the only disk; a cluster session must name
    a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) "
                "for checkpoints and stored tables")
        configured = tempfile.mkdtemp(prefix="shopmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/shopmart/{purpose}/{uuid.uuid4().hex}"
    made = _passing.get()
    if made is not None:
        made.append(path)
    return path


def _remove(spark: SparkSession, paths: list[str]) -> None:
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def passing_work_dirs(spark: SparkSession, *purposes: str) -> Iterator[list[str]]:
    """New work folders that are removed at the end, for tables that nothing reads later."""
    paths = [fresh_work_dir(spark, purpose) for purpose in purposes]
    try:
        yield paths
    finally:
        _remove(spark, paths)


@contextmanager
def passing_work(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end, all work folders made within; what is needed later must be stored elsewhere."""
    made: list[str] = []
    outer = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(outer)
        _remove(spark, made)
