"""Session construction and shared-folder helpers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and
# partition counts at runtime from measured shuffle sizes (a small side becomes a
# broadcast only after its real size is known), splits skewed join partitions,
# and the session time zone is pinned so hour windows and dates are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied.

    On a cluster the master and resource settings come from the submitter; pass
    ``master`` only for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put staged tables, streaming checkpoints and report folders below it,
    so every executor can read them and they survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all "
            "executors (for example on HDFS or object storage)")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder name under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/tidewater/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within it, every query's shuffle files go as soon as the query ends.

    Spark otherwise keeps them until the driver collects garbage, which may take longer
    than the disks last. Meant for writes, whose result no longer needs them.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stage(df, label: str, rows_per_file: int = 0):
    """Write ``df`` once to a new folder under the checkpoint root and read it back.

    Later passes (model folds, iterations, several reports) then read the
    stored columns instead of recomputing ``df``; the lineage is cut, so a lost
    executor costs a re-read, not a recomputation.

    Parquet is written and read many rows at a time. Where a row takes megabytes,
    ``rows_per_file`` bounds how many of them a task holds; 0 sets no bound.
    """
    path = run_folder(df.sparkSession, label)
    with shuffles_dropped(df.sparkSession):
        (df.write.option("maxRecordsPerFile", rows_per_file).option("compression", "zstd")
         .parquet(path))
    return df.sparkSession.read.parquet(path)
