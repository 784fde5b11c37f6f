"""Streaming jobs on small made-up change logs and block files."""

import datetime as dt

from tidewater.operators import replay as rp
from tidewater.streaming import track_ingest

T0 = dt.datetime(2026, 3, 1)


def _log_rows():
    # made-up change rows: hours advance, some rows arrive late, one far too late
    rows = []
    for seq in range(1, 121):
        t = T0 + dt.timedelta(minutes=37 * seq)
        if seq % 17 == 0:
            t -= dt.timedelta(hours=5)        # late but within 7 hours
        if seq == 100:
            t -= dt.timedelta(hours=30)       # dropped: far too late
        rows.append((seq, None if seq == 50 else t, f"item-{seq % 4}",
                     ["quantity_sub", "price_percent", "available", " remove", None][seq % 5],
                     ["-2", "0.1", "true", "", None][seq % 5]))
    return rows


def _run(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def test_block_ingest_appends_each_file_once(spark, scratch_dir):
    run = f"{scratch_dir}/ingest"
    # made-up block files; the second part re-delivers file f1
    files = [("f1", bytearray(b"artist::A\r\nsong::S1\r\n=====\r\nartist::B\r\n")),
             ("f2", bytearray(b"song::S2\nyear::2011\n=====\n"))]
    schema = track_ingest.BLOCK_FILE_SCHEMA
    spark.createDataFrame(files, schema).coalesce(1).write.parquet(f"{run}/landing/p0")
    for _ in range(2):
        _run(track_ingest.start_ingest(track_ingest.block_table_stream(spark, f"{run}/landing/*"),
                                       f"{run}/songs", f"{run}/ck"))
    spark.createDataFrame(files[:1], schema).coalesce(1).write.parquet(f"{run}/landing/p1")
    _run(track_ingest.start_ingest(track_ingest.block_table_stream(spark, f"{run}/landing/*"),
                                   f"{run}/songs", f"{run}/ck"))
    got = sorted((r.path, r.block_no, r.artist, r.song, r.year)
                 for r in track_ingest.ingested_songs(spark, f"{run}/songs").collect())
    assert got == [("f1", 1, "A", "S1", None), ("f1", 2, "B", None, None),
                   ("f2", 1, None, "S2", "2011")]


def test_block_files_landing_in_a_folder(spark, scratch_dir):
    import os
    run = f"{scratch_dir}/files"
    os.makedirs(f"{run}/landing")
    # made-up block files landing one after another
    with open(f"{run}/landing/a.text", "wb") as fh:
        fh.write(b"artist::A\r\nsong::One\r\n=====\r\nartist::B\r\nsong::Two\r\n")
    _run(track_ingest.start_ingest(track_ingest.block_file_stream(spark, f"{run}/landing"),
                                   f"{run}/songs", f"{run}/ck"))
    with open(f"{run}/landing/b.text", "wb") as fh:
        fh.write(b"artist::C\nsong::Three\n")
    _run(track_ingest.start_ingest(track_ingest.block_file_stream(spark, f"{run}/landing"),
                                   f"{run}/songs", f"{run}/ck"))
    got = sorted((r.path.rsplit("/", 1)[1], r.block_no, r.artist, r.song)
                 for r in track_ingest.ingested_songs(spark, f"{run}/songs").collect())
    assert got == [("a.text", 1, "A", "One"), ("a.text", 2, "B", "Two"),
                   ("b.text", 1, "C", "Three")]
