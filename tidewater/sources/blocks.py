"""``key::value`` block files.

A block file is text made of blocks separated by ``=====``. Each block holds
``key::value`` lines. The files are parsed with built-in expressions only, so
the whole parse runs inside generated code on the executors, one file per row:

* the body is decoded as UTF-8, either dropping undecodable bytes or failing;
* it is split at every ``=====`` (even inside a line);
* in each piece, lines containing ``::`` are split at the first ``::`` and key
  and value are trimmed; a later repeated key wins;
* pieces without such a line are skipped but still count for ``block_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import (
    decode_utf8_lenient,
    decode_utf8_strict,
    key_value_pairs,
    last_value_of,
    pairs_to_map,
)
from tidewater.session import stage
from tidewater.sources.files import check_visible

BLOCK_SEPARATOR = "====="

# A piece has pairs exactly if it holds "::" anywhere. A filter on the parsed pairs instead
# would be moved below the parse and so parse every piece twice.
_has_pairs = "contains(piece, '::')"

# The keys of a song block, in output order.
TRACK_KEYS = ("artist", "song", "duration_ms", "year", "tempo", "genre",
              "instrumentalness", "explicit", "loudness")


def read_block_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read a folder of block files as ``(path, body)`` rows, one per file.

    Spark's listing skips names starting with ``_`` or ``.`` inside the folder;
    a ``path`` that itself has such a name is refused with an error.
    """
    check_visible(path)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", F.col("content").alias("body"))


def read_block_text(spark: SparkSession, path: str, lenient: bool = True) -> DataFrame:
    """Split block files into pieces at ``=====`` with a splittable reader.

    For files too large to hold as one value: the text source cuts each file
    at the separator and Hadoop splits large files across tasks, finishing a
    piece that crosses a split boundary in the split where it starts. The
    piece number inside each file is rebuilt without one task per file: pieces
    are counted per split, a prefix sum over the (few) splits of each file gives
    each split's first number, and a window inside each split numbers the rest.

    Returns ``path, block_no, pairs`` like ``explode_blocks``.
    """
    check_visible(path)
    decode = decode_utf8_lenient if lenient else decode_utf8_strict
    pieces = (spark.read.option("lineSep", BLOCK_SEPARATOR).text(path)
              .select(F.col("_metadata.file_path").alias("path"),
                      F.col("_metadata.file_block_start").alias("split"),
                      F.monotonically_increasing_id().alias("pos"),
                      decode(F.col("value").cast("binary")).alias("piece")))
    pieces = stage(pieces, "block-pieces")
    per_split = pieces.groupBy("path", "split").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_split.select("path", "split",
                               F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("path", "split").orderBy("pos")
    numbered = (pieces.join(offsets, ["path", "split"])
                .withColumn("block_no", (F.col("offset") + F.row_number().over(inside))
                            .cast("long")))
    return (numbered.where(_has_pairs)
            .select("path", "block_no", key_value_pairs(F.col("piece")).alias("pairs")))


def explode_blocks(files: DataFrame, path_col: str = "path", body_col: str = "body",
                   lenient: bool = True) -> DataFrame:
    """One row per kept block: ``path, block_no, pairs``.

    ``pairs`` is the ordered array of ``(k, v)`` structs of the block. The split
    and explode are narrow, so no shuffle is involved.
    """
    decode = decode_utf8_lenient if lenient else decode_utf8_strict
    pieces = files.select(
        F.col(path_col).alias("path"),
        F.split(decode(F.col(body_col)), BLOCK_SEPARATOR, -1).alias("pieces"),
    )
    blocks = pieces.select("path", F.posexplode("pieces").alias("pos", "piece"))
    return blocks.where(_has_pairs).select(
        "path", (F.col("pos") + 1).cast("long").alias("block_no"),
        key_value_pairs(F.col("piece")).alias("pairs"))


def blocks_as_maps(blocks: DataFrame) -> DataFrame:
    """``path, block_no, fields``: every key of the block mapped to its last value."""
    return blocks.select("path", "block_no", pairs_to_map(F.col("pairs")).alias("fields"))


def blocks_with_keys(blocks: DataFrame, keys=TRACK_KEYS) -> DataFrame:
    """``path, block_no`` plus one text column per key (absent keys are NULL)."""
    return blocks.select(
        "path", "block_no",
        *[last_value_of(F.col("pairs"), k).alias(k) for k in keys])


def parse_block_files(files: DataFrame, keys=TRACK_KEYS, lenient: bool = True,
                      path_col: str = "path", body_col: str = "body") -> DataFrame:
    """Block files to one row per kept block with the given keys as text columns."""
    return blocks_with_keys(explode_blocks(files, path_col, body_col, lenient), keys)
