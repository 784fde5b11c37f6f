"""Append-only Parquet tables with commit records.

Writers never delete anything. Each write lands in a new partition named by a
fresh attempt id under ``<root>/data``; once the data is complete a one-row
commit record is appended under ``<root>/commits``. Readers see, for each
logical key (for example a batch id), only the newest committed attempt. An
attempt that crashed half-way is never committed and so never read, and a
retried write simply commits a newer attempt: replacing a table or re-running a
micro-batch gives exactly one copy of the rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _new_attempt(spark: SparkSession, root: str) -> str:
    """The number after the last committed one, whatever any machine's clock says."""
    done = commits(spark, root)
    last = None if done is None else done.agg(F.max("attempt")).first()[0]
    number = int(last.split("-")[0]) + 1 if last else 1
    return f"{number:020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, key: dict[str, int] | None = None) -> str:
    """Append ``df`` as a new attempt for ``key`` and commit it; return the attempt id."""
    key = key or {}
    attempt = _new_attempt(df.sparkSession, root)
    tagged = df.withColumns({k: F.lit(v).cast("long") for k, v in key.items()}) \
        .withColumn("attempt", F.lit(attempt))
    tagged.write.mode("append").partitionBy(*key, "attempt").parquet(f"{root}/data")
    commit = df.sparkSession.range(1).select(
        *[F.lit(v).cast("long").alias(k) for k, v in key.items()],
        F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at"))
    commit.write.mode("append").parquet(f"{root}/commits")
    return attempt


def commits(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit records, or None when nothing was committed yet."""
    try:
        return spark.read.parquet(f"{root}/commits")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_committed(spark: SparkSession, root: str, schema: T.StructType | str,
                   key_cols: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the newest committed attempt of every key (key columns kept).

    ``schema`` is the schema of the written rows; it is given explicitly so a
    committed attempt with no rows still reads back.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    fields = list(schema.fields) + [T.StructField(k, T.LongType()) for k in key_cols] + \
        [T.StructField("attempt", T.StringType())]
    done = commits(spark, root)
    if done is None:
        return spark.createDataFrame([], T.StructType(fields)).drop("attempt")
    if not key_cols:  # a plain filter on the partition column leaves old versions unread
        return read_attempt(spark, root, schema, done.agg(F.max("attempt")).first()[0])
    latest = done.groupBy(*key_cols).agg(F.max("attempt").alias("attempt"))
    data = spark.read.schema(T.StructType(fields)).parquet(f"{root}/data")
    return data.join(latest, [*key_cols, "attempt"], "left_semi").drop("attempt")


def read_attempt(spark: SparkSession, root: str, schema: T.StructType | str, attempt: str,
                 key_cols: tuple[str, ...] = ()) -> DataFrame:
    """Rows of one known attempt (for a writer reading back what it just committed)."""
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    fields = list(schema.fields) + [T.StructField(k, T.LongType()) for k in key_cols] + \
        [T.StructField("attempt", T.StringType())]
    data = spark.read.schema(T.StructType(fields)).parquet(f"{root}/data")
    return data.where(F.col("attempt") == attempt).drop("attempt", *key_cols)
