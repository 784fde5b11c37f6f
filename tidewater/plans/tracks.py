"""Songs: merging CSV rows with block files, and the track reports.

Song rows arrive from two sources: a CSV export (text columns) and block files
of ``key::value`` lines. The merge keeps every row and every block (repeats
included), parses four numeric columns and keeps the rest as text. Both sides
are read and parsed with narrow operations, so the union needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import is_decimal_text, parse_decimal, strip_spaces
from tidewater.functions.text import strip_text
from tidewater.operators.aggregates import value_counts
from tidewater.operators.cleaning import drop_empty_rows
from tidewater.operators.neighbours import nearest
from tidewater.operators.relational import top_k, union_aligned
from tidewater.operators.sketches import heavy_hitters
from tidewater.session import run_folder, stage
from tidewater.sources import sinks
from tidewater.sources.blocks import (
    TRACK_KEYS,
    blocks_as_maps,
    blocks_with_keys,
    explode_blocks,
)
from tidewater.sources.tables import read_table, replace_table

TRACK_COLUMNS = ["artist", "song", "duration_ms", "year", "tempo", "genre", "loudness",
                 "instrumentalness", "explicit"]
CSV_COLUMNS = ["artist", "song", "duration_ms", "year", "tempo", "genre", "loudness"]
TRACK_NUMERIC = ["duration_ms", "year", "tempo", "loudness"]


def csv_rows(tracks_csv: DataFrame) -> DataFrame:
    """CSV song rows that are not wholly NULL or empty, tagged with source 'csv'."""
    kept = drop_empty_rows(tracks_csv, CSV_COLUMNS)
    return kept.select(F.lit("csv").alias("source"), *CSV_COLUMNS)


def block_rows(track_files: DataFrame) -> DataFrame:
    """One row per kept block of every file, tagged with its file path as source."""
    parsed = blocks_with_keys(explode_blocks(track_files), TRACK_KEYS)
    return parsed.select(F.col("path").alias("source"), *TRACK_KEYS)


def raw_tracks(tracks_csv: DataFrame, track_files: DataFrame) -> DataFrame:
    """The merged rows before number parsing: ``source`` plus the nine text columns."""
    return union_aligned([csv_rows(tracks_csv), block_rows(track_files)],
                         ["source", *TRACK_COLUMNS])


def type_tracks(raw: DataFrame) -> DataFrame:
    """Parse the numeric columns; text that is not a decimal number becomes NULL."""
    return raw.select(*[parse_decimal(F.col(c)).alias(c) if c in TRACK_NUMERIC else F.col(c)
                        for c in TRACK_COLUMNS])


def merge_tracks(tracks_csv: DataFrame, track_files: DataFrame) -> DataFrame:
    """CSV rows and block songs as one typed table."""
    return type_tracks(raw_tracks(tracks_csv, track_files))


def load_merged(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_tracks(read_table(spark, base_dir, "tracks_csv"),
                        read_table(spark, base_dir, "track_files"))


# Reports over merged tracks --------------------------------------------------

_TIES = [("artist", "asc"), ("song", "asc")]


def shortest(tracks: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` shortest tracks, NULL durations last, ties by artist and song."""
    return top_k(tracks, [("duration_ms", "asc"), *_TIES], k)


def duration_stats(tracks: DataFrame) -> DataFrame:
    """One row: sum, minimum, maximum and mean of the known durations."""
    d = F.col("duration_ms")
    return tracks.agg(F.sum(d).alias("sum"), F.min(d).alias("min"), F.max(d).alias("max"),
                      F.avg(d).alias("mean"))


def genre_frequency(tracks: DataFrame) -> DataFrame:
    """Rows per whole genre label, most frequent first."""
    return value_counts(tracks, "genre", "count")


def recent_slowest(tracks: DataFrame, after_year: float = 2010, k: int = 20) -> DataFrame:
    """The ``k`` slowest tracks released after ``after_year``, ties by artist and song."""
    return top_k(tracks.where(F.col("year") > after_year), [("tempo", "asc"), *_TIES], k)


def artist_stats(tracks: DataFrame) -> DataFrame:
    """Per artist: tracks and mean tempo and duration."""
    return (tracks.where(F.col("artist").isNotNull()).groupBy("artist")
            .agg(F.count(F.lit(1)).alias("tracks"), F.avg("tempo").alias("avg_tempo"),
                 F.avg("duration_ms").alias("avg_duration_ms")))


def distinct_tracks(tracks: DataFrame) -> DataFrame:
    """Each distinct nine-column row once with its number of copies (NULLs group together)."""
    return tracks.groupBy(*TRACK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def genre_tags(tracks: DataFrame) -> DataFrame:
    """Tracks per single genre tag; comma-joined labels are split and trimmed."""
    tags = F.transform(F.split(F.col("genre"), ",", -1), lambda t: strip_text(t))
    kept = F.array_distinct(F.filter(tags, lambda t: (t != "") & (t != "set()")))
    return (tracks.where(F.col("genre").isNotNull())
            .select(F.explode(kept).alias("tag"))
            .groupBy("tag").agg(F.count(F.lit(1)).alias("tracks")))


def year_stats(tracks: DataFrame) -> DataFrame:
    """Per release year: tracks, mean loudness and the share of explicit songs."""
    labelled = F.col("explicit").isin("True", "False")
    return (tracks.where(F.col("year").isNotNull()).groupBy("year")
            .agg(F.count(F.lit(1)).alias("tracks"), F.avg("loudness").alias("avg_loudness"),
                 F.try_divide(F.count_if(F.col("explicit") == "True"),
                              F.count_if(labelled)).cast("double").alias("explicit_share")))


def bad_numbers(raw: DataFrame) -> DataFrame:
    """One row per (row, numeric field) whose non-blank text is not a decimal number."""
    entries = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("raw_value"))
                        for c in TRACK_NUMERIC])
    fields = raw.select("source", "artist", "song", F.inline(entries))
    v = F.col("raw_value")
    return fields.where(v.isNotNull() & (strip_spaces(v) != "") & ~is_decimal_text(v))


def genre_heavy_hitters(tracks: DataFrame, support: float = 0.01,
                        error: float = 0.001) -> DataFrame:
    """Whole genre labels holding at least ``support`` of the rows, in bounded memory."""
    return heavy_hitters(tracks.select("genre"), "genre", support, error)


# How much of each measure counts as one unit of unlikeness between songs.
SIMILAR_SCALE = {"tempo": 10.0, "loudness": 3.0, "duration_ms": 30000.0}


def similar(tracks: DataFrame, k: int = 10) -> DataFrame:
    """For each song the ``k`` songs most like it in tempo, loudness and duration.

    A song is a pair of artist and title; its measures are the means over its rows. Songs
    that lack a measure, or have one that is not finite, are left out.
    """
    axes = list(SIMILAR_SCALE)
    means = [(F.avg(a) / scale).alias(a) for a, scale in SIMILAR_SCALE.items()]
    songs = (tracks.where("artist is not null and song is not null")
             .groupBy("artist", "song").agg(*means))
    for a in axes:  # also false where the mean is missing
        songs = songs.where(F.abs(a) < float("inf"))
    songs = stage(songs.withColumn("id", F.monotonically_increasing_id()), "songs")
    other = songs.select(F.col("id").alias("other"), F.col("artist").alias("similar_artist"),
                         F.col("song").alias("similar_song"))
    return (nearest(songs.select("id", *axes), axes, k).join(songs.select("id", "artist", "song"), "id")
            .join(other, "other").select("artist", "song", F.col("rank").cast("long").alias("rank"),
                                         "similar_artist", "similar_song", "distance"))


def block_keys(track_files: DataFrame) -> DataFrame:
    """Every key used in the block files: blocks carrying it and files with such a block."""
    blocks = explode_blocks(track_files)
    keys = blocks.select("path", "block_no",
                         F.explode(F.array_distinct(F.transform("pairs", lambda p: p["k"])))
                         .alias("key"))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("blocks"),
                                   F.count_distinct("path").alias("files"))


# Entry points over the stored tables ---------------------------------------

def tracks_shortest(spark: SparkSession, base_dir: str) -> DataFrame:
    return shortest(load_merged(spark, base_dir))


def tracks_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return duration_stats(load_merged(spark, base_dir))


def tracks_genre_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_frequency(load_merged(spark, base_dir))


def tracks_recent_slowest(spark: SparkSession, base_dir: str) -> DataFrame:
    return recent_slowest(load_merged(spark, base_dir))


def tracks_artist_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return artist_stats(load_merged(spark, base_dir))


def tracks_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_tracks(load_merged(spark, base_dir))


def tracks_genre_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_tags(load_merged(spark, base_dir))


def tracks_year_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return year_stats(load_merged(spark, base_dir))


def tracks_genre_heavy_hitters_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_heavy_hitters(load_merged(spark, base_dir))


def tracks_bad_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return bad_numbers(raw_tracks(read_table(spark, base_dir, "tracks_csv"),
                                  read_table(spark, base_dir, "track_files")))


def tracks_similar(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar(load_merged(spark, base_dir))


def track_block_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return block_keys(read_table(spark, base_dir, "track_files"))


def track_blocks_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return blocks_as_maps(explode_blocks(read_table(spark, base_dir, "track_files")))


def merge_job(tracks_csv: DataFrame, track_files: DataFrame, table_path: str,
              report_dir: str) -> DataFrame:
    """The tracks job: persist the merged table, then write the four reports from it."""
    table = replace_table(merge_tracks(tracks_csv, track_files), table_path)
    sinks.write_all([
        lambda: sinks.write_json_lines(shortest(table), f"{report_dir}/shortest"),
        lambda: sinks.write_document(sinks.json_object_document(duration_stats(table)),
                                     f"{report_dir}/duration_stats"),
        lambda: sinks.write_document(
            sinks.json_map_document(genre_frequency(table), "genre", "count",
                                    [sinks.desc_key("count"), sinks.asc_key("genre")]),
            f"{report_dir}/genre_frequency"),
        lambda: sinks.write_json_lines(recent_slowest(table), f"{report_dir}/recent_slowest"),
    ])
    return table


def tracks_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "tracks_merge")
    return merge_job(read_table(spark, base_dir, "tracks_csv"),
                     read_table(spark, base_dir, "track_files"),
                     f"{out}/tracks", f"{out}/reports")
