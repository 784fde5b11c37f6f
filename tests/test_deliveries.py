"""Delivered files against Python's own CSV and JSON readers."""

import csv
import io
import json
import math
from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import data_root
from tidewater.plans import catalog, deliveries
from tidewater.sources.delivered import csv_records, json_rows

FOLDERS = ["sf0.01", "odd"]


def table(folder: str, name: str) -> list[dict]:
    return brute.read_rows(f"{data_root()}/{folder}/{name}.parquet")


def read_csv(body: bytes, sep: str) -> tuple[list[str], list[list[str]]]:
    text = body.decode("utf-8-sig")
    if text.count('"') % 2:
        raise ValueError("open quote")
    # csv.reader takes any line end between records when lines keep theirs
    header, *rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=sep) if r]
    return header, rows


def quarantined(spark, out: str) -> list:
    return spark.read.json(f"{out}/quarantine").collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_review_files_match_python(spark, folder, scratch_dir):
    expected, bad = [], 0
    for file in table(folder, "review_files"):
        try:
            header, rows = read_csv(file["body"], ";")
        except ValueError:
            bad += 1
            continue
        for number, row in enumerate(rows, 1):
            if len(row) > len(header):
                bad += 1
                continue
            values = {h: None if v == "" or v in deliveries.REVIEW_NULLS else v
                      for h, v in zip(header, row)}
            expected.append((file["path"], number, values.get("name"), *[
                brute.number(values.get(c)) for c in deliveries.REVIEW_SCORES], values.get("comment")))
    files = spark.read.parquet(f"{data_root()}/{folder}/review_files.parquet")
    found = deliveries.load_reviews(files, scratch_dir)
    assert_same_rows([tuple(r) for r in found.collect()], expected)
    assert len(quarantined(spark, scratch_dir)) == bad > 0


def catalog_value(column: str, text: str | None):
    if text in (None, "", *deliveries.CATALOG_NULLS):
        return None
    number = brute.number(text)
    if column in ("user_id", "product_id", "price"):
        return int(number) if number is not None and number == math.floor(number) else None
    return number if column == "rating" else text


def delivered_records(folder: str) -> list[tuple]:
    """``(delivery_no, position, row)`` of every good record, in order."""
    found = []
    for file in table(folder, "catalog_files"):
        header, rows = read_csv(file["body"], ",")
        for number, row in enumerate(rows):
            values = dict(zip(header, row))
            record = tuple(catalog_value(c, values.get(name))
                           for c, name in deliveries.CATALOG_HEADERS.items())
            if len(row) <= len(header) and record[1] is not None:
                found.append((file["delivery_no"], number, record))
    return sorted(found, key=lambda r: r[:2])


@pytest.mark.parametrize("folder", FOLDERS)
def test_merged_catalog_and_history_match_python(spark, folder, scratch_dir):
    own = {r["product_id"]: tuple(r[c] for c in catalog.CATALOG_COLUMNS)
           for r in table(folder, "fashion_products")}
    merged = {p: (*row, None) for p, row in own.items()}
    versions = {p: [[row, None, None]] for p, row in own.items()}
    last = defaultdict(dict)
    for delivery, _, record in delivered_records(folder):
        merged[record[1]] = (*record, delivery)
        last[delivery][record[1]] = record
    for delivery in sorted(last):
        for product, record in last[delivery].items():
            known = versions.setdefault(product, [])
            if not known or known[-1][0] != record:
                if known:
                    known[-1][2] = delivery
                known.append([record, delivery, None])
    base = f"{data_root()}/{folder}"
    found = deliveries.catalog_files_merge(spark, base)
    assert_same_rows([tuple(r) for r in found.collect()], list(merged.values()))
    files = spark.read.parquet(f"{base}/catalog_files.parquet")
    again = deliveries.merge_catalog(found, deliveries.catalog_records(files, scratch_dir))
    assert_same_rows([tuple(r) for r in again.collect()], list(merged.values()))
    assert {r.reason for r in quarantined(spark, scratch_dir)} == {
        "no product id", "more fields than the header"}
    history = deliveries.catalog_product_history(spark, base)
    assert_same_rows([tuple(r) for r in history.collect()],
                     [(*row, start, end) for found in versions.values() for row, start, end in found])


@pytest.mark.parametrize("folder", FOLDERS)
def test_compared_products_match_python(spark, folder, scratch_dir):
    columns = ["name", "price", "quantity", "category", "fromCity", "isAvailable", "views"]
    sides = [defaultdict(list), defaultdict(list)]
    for row in table(folder, "inventory"):
        sides[0][row["name"]].append(tuple(None if brute.isnan(row[c]) else row[c] for c in columns))
    bad = []
    for file in table(folder, "product_files"):
        try:
            for row in json.loads(file["body"]):
                if row.get("name") is not None:
                    sides[1][row["name"]].append(tuple(row.get(c) for c in columns))
        except ValueError:
            bad.append(file["path"])
    expected = []
    for name in sides[0].keys() | sides[1].keys():
        rows = [side.get(name, []) for side in sides]
        if Counter(rows[0]) == Counter(rows[1]):
            continue
        values = [[[r[n] for r in side if r[n] is not None] for side in rows] for n in (2, 1)]
        expected.append((
            name, "new" if not rows[0] else "changed" if rows[1] else "missing", *map(len, rows),
            *[sum(v) if v else None for v in values[0]],
            *[sum(v) / len(v) if v else None for v in values[1]]))
    found = deliveries.product_files_compare(spark, f"{data_root()}/{folder}")
    assert_same_rows([tuple(r) for r in found.collect()], expected)
    deliveries.load_products(
        spark.read.parquet(f"{data_root()}/{folder}/product_files.parquet"), scratch_dir)
    assert sorted(r.path for r in quarantined(spark, scratch_dir)) == sorted(bad)


def test_quotes_and_line_ends(spark):
    # made-up file with every kind of quoting, noncharacters and blank lines
    body = ('\ufeffa;b\r\n\r\n"x;""y""\r\nz";1\n;\r"";"\ufdd1\ufdd2\ufdd30"\n\nonly\n1;2;3\n')
    files = spark.createDataFrame([("f", body.encode()), ("g", b'a\n"x'), ("h", b"\xff"), ("i", b""),
                                   ("j", None)], "path string, body binary")
    rows = csv_records(files, ";").orderBy("path", "record_no").collect()
    assert [(r.path, r.record_no, r.fields, r.reason) for r in rows] == [
        ("f", 1, ['x;"y"\r\nz', "1"], None), ("f", 2, ["", ""], None),
        ("f", 3, ["", "\ufdd1\ufdd2\ufdd30"], None), ("f", 4, ["only"], None),
        ("f", 5, ["1", "2", "3"], "more fields than the header"),
        ("g", None, None, "open quote"), ("h", None, None, "not valid UTF-8"),
        ("j", None, None, "no content")]


@pytest.mark.parametrize("body,rows", [
    ('[{"a": 1, "x": []}, {}]', [1, None]), (" [] \n", []), ("[null]", []), ('[{"a": 1}, {"a', None),
    ('{"a": 1}', None), ("[1]", None), ('[{"a": 1}] x', None), ('[{"a": 1}]}', None), ("", None),
    ("null", None), (None, None)])
def test_only_complete_json_arrays_are_read(spark, body, rows):
    files = spark.createDataFrame([("f", None if body is None else body.encode())], "path string, body binary")
    found = json_rows(files, "a long").collect()
    if rows is None:
        assert [(r.row, r.reason) for r in found] == [(None, "not a JSON array of objects")]
    else:
        assert [r.row.a for r in found] == rows
