"""Block files arriving as a stream, appended to a songs table exactly once.

The stream's source records which input files it has read in the query's
checkpoint, and the Parquet sink commits each micro-batch in its own log, so
after a restart no file is read or written twice. Block files are also
de-duplicated by path in the stream's state, so a file delivered twice (for
example re-uploaded into another batch) is appended once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.sources.blocks import TRACK_KEYS, parse_block_files

BLOCK_FILE_SCHEMA = T.StructType([T.StructField("path", T.StringType()),
                                  T.StructField("body", T.BinaryType())])

# The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True)])


def block_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 100) -> DataFrame:
    """Raw block files landing in ``folder`` as ``(path, body)`` rows.

    Spark's file listing skips names starting with ``_`` or ``.``; land files
    under plain names.
    """
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .load(folder).select("path", F.col("content").alias("body")))


def block_table_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet parts of ``(path, body)`` rows landing in ``folder``, each part once."""
    return (spark.readStream.schema(BLOCK_FILE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def songs_from_files(files: DataFrame, dedupe_paths: bool = True) -> DataFrame:
    """``path, block_no`` and the nine song keys as text, one row per kept block.

    With ``dedupe_paths`` the stream remembers every path it has seen (one
    small state row per file, checkpointed with the query), so a re-delivered
    file is skipped. Without it, each landed input part is still read exactly
    once by the file source.
    """
    if dedupe_paths:
        files = files.dropDuplicates(["path"])
    return parse_block_files(files).select("path", "block_no", *TRACK_KEYS)


def start_ingest(files: DataFrame, table_path: str, checkpoint: str,
                 dedupe_paths: bool = True) -> StreamingQuery:
    """Start appending the songs of arriving files to the Parquet table at ``table_path``."""
    return (songs_from_files(files, dedupe_paths).writeStream.format("parquet")
            .outputMode("append").option("checkpointLocation", checkpoint).start(table_path))


def ingested_songs(spark: SparkSession, table_path: str) -> DataFrame:
    """The songs table as committed by the stream."""
    return spark.read.parquet(table_path)
