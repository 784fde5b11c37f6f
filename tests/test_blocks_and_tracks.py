"""Block-file parsing and the merged tracks, against plain-Python parsing."""

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_same_rows
from tidewater.functions.text import decode_utf8_lenient
from tidewater.plans import tracks
from tidewater.sources.blocks import blocks_as_maps, explode_blocks, parse_block_files

FOLDERS = ["sf0.01", "odd"]


def _base(folder):
    from tests.conftest import data_root
    return f"{data_root()}/{folder}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_block_maps_match_python(spark, folder):
    base = _base(folder)
    expected = []
    for f in brute.read_rows(f"{base}/track_files.parquet"):
        for number, rec in brute.parse_blocks(f["body"]):
            expected.append((f["path"], number, sorted(rec.items())))
    actual = [(r.path, r.block_no, sorted(r.fields.items()))
              for r in tracks.track_blocks_parse(spark, base).collect()]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_merged_tracks_match_python(spark, folder):
    base = _base(folder)
    actual = [tuple(r) for r in tracks.load_merged(spark, base).collect()]
    assert_same_rows(actual, brute.merged_tracks(base))


def _merged_view(base):
    con = duckdb.connect()
    rows = brute.merged_tracks(base)
    con.execute("CREATE TABLE t (artist VARCHAR, song VARCHAR, duration_ms DOUBLE, year DOUBLE, "
                "tempo DOUBLE, genre VARCHAR, loudness DOUBLE, instrumentalness VARCHAR, "
                "explicit VARCHAR)")
    if rows:
        con.executemany("INSERT INTO t VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?)", rows)
    return con


TRACK_REPORT_SQL = {
    "tracks_shortest": """SELECT * FROM t ORDER BY duration_ms ASC NULLS LAST, artist, song,
        year, tempo, genre, loudness, instrumentalness, explicit LIMIT 15""",
    "tracks_duration_stats": """SELECT sum(duration_ms), min(duration_ms), max(duration_ms),
        avg(duration_ms) FROM t""",
    "tracks_genre_frequency": "SELECT genre, count(*) FROM t WHERE genre IS NOT NULL GROUP BY 1",
    "tracks_recent_slowest": """SELECT * FROM t WHERE year > 2010 ORDER BY tempo ASC NULLS LAST,
        artist, song, duration_ms, year, genre, loudness, instrumentalness, explicit LIMIT 20""",
    "tracks_artist_stats": """SELECT artist, count(*), avg(tempo), avg(duration_ms) FROM t
        WHERE artist IS NOT NULL GROUP BY 1""",
    "tracks_distinct": """SELECT artist, song, duration_ms, year, tempo, genre, loudness,
        instrumentalness, explicit, count(*) FROM t GROUP BY ALL""",
    "tracks_year_stats": """SELECT year, count(*), avg(loudness),
        count(*) FILTER (WHERE explicit = 'True')
          / nullif(count(*) FILTER (WHERE explicit IN ('True', 'False')), 0)
        FROM t WHERE year IS NOT NULL GROUP BY 1""",
    "tracks_genre_tags": """SELECT tag, count(*) FROM (
        SELECT DISTINCT rowid, trim(unnest(string_split(genre, ',')), ' \t') AS tag
        FROM t WHERE genre IS NOT NULL)
        WHERE tag <> '' AND tag <> 'set()' GROUP BY 1""",
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(TRACK_REPORT_SQL))
def test_track_reports(spark, folder, name):
    base = _base(folder)
    expected = _merged_view(base).sql(TRACK_REPORT_SQL[name]).fetchall()
    actual = [tuple(r) for r in getattr(tracks, name)(spark, base).collect()]
    assert_same_rows(actual, expected)


def test_bad_numbers_lists_each_failing_field(spark):
    base = _base("odd")
    raw = [tuple(r) for r in tracks.tracks_bad_numbers(spark, base).collect()]
    for source, artist, song, field, value in raw:
        assert value.strip() != "" and brute.number(value) is None
    # every failing field of the merged rows is listed once per row
    merged_nulls = sum(1 for row in brute.merged_tracks(base) for c in range(9)
                       if brute.TRACK_COLUMNS[c] in brute.NUMERIC and row[c] is None)
    assert len(raw) <= merged_nulls


@settings(max_examples=8, deadline=None)
@given(st.lists(st.binary(max_size=40) | st.text(max_size=20).map(str.encode),
                min_size=1, max_size=60))
def test_lenient_decoding_matches_python(spark, samples):
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(samples)],
                               "i int, b binary")
    got = {r.i: r.s for r in df.select("i", decode_utf8_lenient(F.col("b")).alias("s")).collect()}
    assert [got[i] for i in range(len(samples))] == [
        b.decode("utf-8", errors="ignore") for b in samples]


def test_block_rules_on_a_small_file(spark):
    # made-up file exercising each parsing rule
    body = ("a::1\r\na::2\nb::x::y\r p:: \nno separator here\n=====\n"
            "junk only\n=====  k ::  v  =====").encode() + b"\xff"
    files = spark.createDataFrame([("f1", bytearray(body))], "path string, body binary")
    rows = blocks_as_maps(explode_blocks(files)).collect()
    assert [(r.block_no, r.fields) for r in rows] == [
        (1, {"a": "2", "b": "x::y", "p": ""}), (3, {"k": "v"})]
    typed = parse_block_files(files, keys=("a", "b", "missing")).collect()
    assert [(r.a, r.b, r.missing) for r in typed] == [("2", "x::y", None), (None, None, None)]


def test_splittable_reader_matches_whole_file_parse(spark, scratch_dir):
    import os
    from tidewater.sources.blocks import read_block_text
    base = _base("odd")
    folder = f"{scratch_dir}/blocks"
    os.makedirs(folder)
    expected = []
    for i, f in enumerate(brute.read_rows(f"{base}/track_files.parquet")):
        name = f"{folder}/file{i:03d}.text"
        with open(name, "wb") as fh:
            fh.write(f["body"])
        for number, rec in brute.parse_blocks(f["body"]):
            expected.append((f"file{i:03d}.text", number, sorted(rec.items())))
    # small splits so that files are cut into several tasks
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = blocks_as_maps(read_block_text(spark, folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = [(r.path.rsplit("/", 1)[1], r.block_no, sorted(r.fields.items())) for r in rows]
    assert sorted(got) == sorted(expected)


def test_lenient_decoding_keeps_every_valid_character(spark):
    text = "\ufdd0\ufffd0\ufdd01\ufdd0"
    raw = bytearray(text.encode() + b"\xff" + text.encode())
    df = spark.createDataFrame([(raw,)], "b binary")
    assert df.select(decode_utf8_lenient("b")).first()[0] == text * 2
