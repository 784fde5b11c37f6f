"""Hourly change counts from a change stream that tolerates late rows.

A row is dropped as too late when its ``logged_at`` lies more than the allowed
lateness before the latest ``logged_at`` of any row earlier in the log. The
rule is applied per row, whatever the micro-batch boundaries, so the result
never depends on batch sizes:

* the latest ``logged_at`` of all earlier batches is carried in a small
  progress table (one row per batch);
* inside a batch, the latest ``logged_at`` of the earlier rows is a running
  maximum in ``seq`` order, computed chunk-wise (no single-task window);
* kept rows are counted per (hour, method) and committed under the batch id
  (see ``tidewater.sources.committed``), so a retried batch is counted once;
* an hour is final once its end lies more than the allowed lateness before the
  latest ``logged_at`` seen: every later row for it would be dropped. Each
  batch writes the hours that became final in it to the ``final`` table.

The stream must deliver the log in ``seq`` order (batches in ``seq`` order).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.dates import utc_hour_start
from tidewater.operators.ordered import running_aggregate
from tidewater.sources.committed import read_committed, write_version

COUNT_SCHEMA = "window_start timestamp, method string, changes long"
PROGRESS_SCHEMA = "batch_max timestamp"
_BATCH = ("batch_id",)


def process_batch(batch: DataFrame, batch_id: int, state_dir: str,
                  lateness: timedelta) -> None:
    """Count one micro-batch of change rows (idempotent per ``batch_id``).

    The batch is read several times (running maximum, counts, latest time), so
    it is persisted for the duration of the call.
    """
    batch = batch.persist()
    try:
        _count_batch(batch, batch_id, state_dir, lateness)
    finally:
        batch.unpersist()


def _count_batch(batch: DataFrame, batch_id: int, state_dir: str,
                 lateness: timedelta) -> None:
    spark = batch.sparkSession
    late_by = F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")
    progress = read_committed(spark, f"{state_dir}/progress", PROGRESS_SCHEMA, _BATCH)
    carried = progress.where(F.col("batch_id") < batch_id).agg(F.max("batch_max")).first()[0]
    timed = batch.where(F.col("logged_at").isNotNull()).select("seq", "logged_at", "method")
    prior = running_aggregate(timed, "seq", "logged_at", "max", "prior_max", inclusive=False)
    if carried is not None:
        prior = prior.withColumn("prior_max", F.greatest("prior_max", F.lit(carried)))
    kept = prior.where(F.col("prior_max").isNull()
                       | (F.col("logged_at") >= F.col("prior_max") - late_by))
    counts = (kept.groupBy(utc_hour_start("logged_at").alias("window_start"), "method")
              .agg(F.count(F.lit(1)).alias("changes")))
    write_version(counts, f"{state_dir}/counts", {"batch_id": batch_id})
    batch_max = timed.agg(F.max("logged_at")).first()[0]
    write_version(spark.range(1).select(F.lit(batch_max).cast("timestamp").alias("batch_max")),
                  f"{state_dir}/progress", {"batch_id": batch_id})
    newest = max([t for t in (carried, batch_max) if t is not None], default=None)
    if newest is None:
        return
    horizon = newest - lateness
    before = None if carried is None else carried - lateness
    window_end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    newly_final = window_end <= F.lit(horizon)
    counts_so_far = read_committed(spark, f"{state_dir}/counts", COUNT_SCHEMA, _BATCH)
    if before is not None:
        newly_final = newly_final & (window_end > F.lit(before))
        # only batches whose latest row reaches the hour before ``before`` can
        # hold rows of the hours that become final now
        recent = [r.batch_id for r in progress.where(
            (F.col("batch_id") < batch_id)
            & (F.col("batch_max") >= F.lit(before - timedelta(hours=1)))).select("batch_id")
            .collect()]
        counts_so_far = counts_so_far.where(F.col("batch_id").isin(recent + [batch_id]))
    all_counts = counts_so_far.where(F.col("batch_id") <= batch_id)
    final = (all_counts.where(newly_final).groupBy("window_start", "method")
             .agg(F.sum("changes").cast("long").alias("changes")))
    write_version(final, f"{state_dir}/final", {"batch_id": batch_id})


def hourly_counts_batch(changes: DataFrame,
                        lateness: timedelta = timedelta(hours=7)) -> DataFrame:
    """The same counts over a whole log at once (for backfills and checks)."""
    late_by = F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")
    timed = changes.where(F.col("logged_at").isNotNull()).select("seq", "logged_at", "method")
    prior = running_aggregate(timed, "seq", "logged_at", "max", "prior_max", inclusive=False)
    kept = prior.where(F.col("prior_max").isNull()
                       | (F.col("logged_at") >= F.col("prior_max") - late_by))
    return (kept.groupBy(utc_hour_start("logged_at").alias("window_start"), "method")
            .agg(F.count(F.lit(1)).alias("changes")))


def start_hourly_counts(changes: DataFrame, state_dir: str, checkpoint: str,
                        lateness: timedelta = timedelta(hours=7)) -> StreamingQuery:
    """Start counting a change stream per hour of ``logged_at`` and method."""
    return (changes.writeStream
            .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, state_dir,
                                                                lateness))
            .option("checkpointLocation", checkpoint).start())


def hourly_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """All counts so far (final and still open hours): ``window_start, method, changes``."""
    counts = read_committed(spark, f"{state_dir}/counts", COUNT_SCHEMA, _BATCH)
    return (counts.groupBy("window_start", "method")
            .agg(F.sum("changes").cast("long").alias("changes")))


def final_hours(spark: SparkSession, state_dir: str) -> DataFrame:
    """The hours emitted as final so far."""
    return read_committed(spark, f"{state_dir}/final", COUNT_SCHEMA, _BATCH).drop("batch_id")


# Check SQL (DuckDB dialect): the same counts computed over the whole log at once.
INVENTORY_CHANGES_HOURLY_SQL = """
SELECT date_trunc('hour', timezone('UTC', logged_at)) AS window_start, method,
       count(*) AS changes
FROM (SELECT seq, logged_at, method,
             max(logged_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS prior_max
      FROM inventory_changes WHERE logged_at IS NOT NULL)
WHERE prior_max IS NULL OR logged_at >= prior_max - INTERVAL 7 HOUR
GROUP BY 1, 2
"""
