"""Readers on small files the tests write, including awkward ones."""

import json

import pytest

from tidewater.operators.cleaning import drop_empty_rows
from tidewater.sources import sinks
from tidewater.sources.files import read_delimited, read_json_records


def _write(path, data: bytes):
    with open(path, "wb") as fh:
        fh.write(data)


def test_semicolon_csv_blank_and_separator_only_lines(spark, scratch_dir):
    # made-up listing rows with CRLF endings, a blank line and a line of separators
    text = ('id;name;city\r\n1;"a ""b""; c";Москва\r\n\r\n;;\r\n2;plain;Café\r\n').encode()
    _write(f"{scratch_dir}/rows.csv", text)
    df = read_delimited(spark, f"{scratch_dir}/rows.csv", sep=";")
    kept = drop_empty_rows(df).collect()
    assert [tuple(r) for r in kept] == [("1", 'a "b"; c', "Москва"), ("2", "plain", "Café")]


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    rows = [("x", 'quote "inside"; and semicolon'), ("y", "  padded  "), ("z", "Ёлка\r\nдва")]
    df = spark.createDataFrame(rows, "k string, v string")
    sinks.write_csv(df, f"{scratch_dir}/out")
    back = read_delimited(spark, f"{scratch_dir}/out", sep=";", schema="k string, v string",
                          multiline=True)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_json_array_with_absent_keys(spark, scratch_dir):
    # made-up product snapshot
    items = [{"name": "a", "price": 1.5, "quantity": 3},
             {"name": "b", "price": 2, "category": "tools"}]
    _write(f"{scratch_dir}/snapshot.json", json.dumps(items, ensure_ascii=False).encode())
    df = read_json_records(spark, f"{scratch_dir}/snapshot.json",
                           schema="name string, price double, quantity long, category string")
    assert [tuple(r) for r in df.collect()] == [("a", 1.5, 3, None), ("b", 2.0, None, "tools")]


def test_hidden_file_names_fail_loudly(spark, scratch_dir):
    _write(f"{scratch_dir}/_product_data.json", b'[{"name": "a"}]')
    with pytest.raises(ValueError, match="skips file names"):
        read_json_records(spark, f"{scratch_dir}/_product_data.json")
    with pytest.raises(ValueError, match="skips file names"):
        read_delimited(spark, f"{scratch_dir}/_part_1.csv")


def test_block_files_from_a_folder(spark, scratch_dir):
    import os
    from tidewater.sources.blocks import parse_block_files, read_block_files
    os.makedirs(f"{scratch_dir}/blocks/sub")
    # made-up block files, one in a subfolder
    _write(f"{scratch_dir}/blocks/a.text", b"artist::A\r\n=====\r\nartist::B\r\n")
    _write(f"{scratch_dir}/blocks/sub/b.text", b"song::S\n")
    rows = parse_block_files(read_block_files(spark, f"{scratch_dir}/blocks"),
                             keys=("artist", "song")).collect()
    got = sorted((r.path.rsplit("/", 1)[1], r.block_no, r.artist, r.song) for r in rows)
    assert got == [("a.text", 1, "A", None), ("a.text", 2, "B", None), ("b.text", 1, None, "S")]


def test_document_sinks(spark, scratch_dir):
    df = spark.createDataFrame([("b", 2, None), ("a", 5, 1.5), ("c", 2, 0.5)],
                               "k string, n long, x double")
    array_doc = sinks.json_array_document(df, [sinks.desc_key("n"), sinks.asc_key("k")])
    assert json.loads(array_doc.first().json) == [
        {"k": "a", "n": 5, "x": 1.5}, {"k": "b", "n": 2, "x": None},
        {"k": "c", "n": 2, "x": 0.5}]
    map_doc = sinks.json_map_document(df, "k", "n", [sinks.desc_key("n"), sinks.asc_key("k")])
    assert list(json.loads(map_doc.first().json).items()) == [("a", 5), ("b", 2), ("c", 2)]
    table_doc = json.loads(sinks.json_table_document(df, ["k"], [sinks.asc_key("k")])
                           .first().json)
    assert table_doc["schema"]["primaryKey"] == ["k"]
    assert [f["name"] for f in table_doc["schema"]["fields"]] == ["k", "n", "x"]
    assert [r["k"] for r in table_doc["data"]] == ["a", "b", "c"]
    objects = [json.loads(r.json) for r in sinks.json_object_document(df).collect()]
    assert {"k": "b", "n": 2, "x": None} in objects
    sinks.write_document(array_doc, f"{scratch_dir}/doc")
    assert json.loads(spark.read.text(f"{scratch_dir}/doc").first().value)[0]["k"] == "a"
    with pytest.raises(Exception):
        sinks.write_document(array_doc, f"{scratch_dir}/doc")  # never replaced


def test_strip_helpers_match_python(spark):
    from pyspark.sql import functions as F
    from tidewater.functions.numeric import strip_spaces
    from tidewater.functions.text import strip_text
    samples = ["  a b  ", "\t\r\nx\x0b\x0c", " 　y  ", "\x1c z \x1f", "​q​",
               "", "   ", "é\u0085", None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, s string")
    got = {r.i: (r.u, r.a) for r in df.select(
        "i", strip_text("s").alias("u"), strip_spaces("s").alias("a")).collect()}
    for i, s in enumerate(samples):
        if s is None:
            assert got[i] == (None, None)
            continue
        assert got[i][0] == s.strip()
        assert got[i][1] == s.strip(" \t\n\x0b\x0c\r")
