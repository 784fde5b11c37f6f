"""Pickled uploads, the review CSV round trip and the review bundle."""

import math
import pickle

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_same_rows
from tidewater.plans import reviews
from tidewater.sources.files import read_delimited
from tidewater.sources.pickles import decode_records, decode_review_dumps


class Widget:
    pass


def test_decode_records_rules():
    good = pickle.dumps([{"name": "a", "rating": 4}, {"comment": "x"}])
    assert decode_records(good) == [{"name": "a", "rating": 4}, {"comment": "x"}]
    with pytest.raises(ValueError, match="not a list"):
        decode_records(pickle.dumps({"name": "a"}))
    with pytest.raises(ValueError, match="undecodable"):
        decode_records(good[:-5])
    with pytest.raises(ValueError, match="not a record"):
        decode_records(pickle.dumps([{"name": "a"}, "stray"]))
    with pytest.raises(ValueError, match="refused"):
        decode_records(pickle.dumps([{"name": Widget()}]))
    with pytest.raises(ValueError, match="refused"):
        decode_records(pickle.dumps([{"when": __import__("datetime").date(2026, 1, 1)}]))


def _python_decode(payload: bytes):
    try:
        return decode_records(payload)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoded_rows_match_python(spark, folder):
    from tests.conftest import data_root
    base = f"{data_root()}/{folder}"
    expected, bad = [], 0
    for row in brute.read_rows(f"{base}/review_dumps.parquet"):
        records = _python_decode(row["payload"])
        if records is None:
            bad += 1
            continue
        for rec in records:
            def num(v):
                return None if v is None or not isinstance(v, (int, float)) else float(v)
            expected.append((row["dump_id"], rec.get("name"), num(rec.get("rating")),
                             num(rec.get("convenience")), num(rec.get("security")),
                             num(rec.get("functionality")), rec.get("comment")))
    decoded = decode_review_dumps(spark.read.parquet(f"{base}/review_dumps.parquet"))
    good, quarantine = reviews.split_decoded(decoded)
    assert_same_rows([tuple(r) for r in good.collect()], expected)
    assert quarantine.count() == bad


def test_convert_writes_csv_that_reads_back(spark, scratch_dir):
    # made-up review rows with separators, quotes, line breaks, empty and null text
    comments = ['plain', 'semi; colon', 'say "hi"', 'two\nlines', '', None, ' padded ']
    payload = pickle.dumps([{"name": f"n{i}", "rating": 4.5, "comment": c}
                            for i, c in enumerate(comments)])
    dumps = spark.createDataFrame([(1, "x.pkl", bytearray(payload))],
                                  "dump_id long, path string, payload binary")
    good = reviews.convert_dumps(dumps, f"{scratch_dir}/out")
    schema = ("dump_id long, name string, rating double, convenience double, security double, "
              "functionality double, comment string")
    back = read_delimited(spark, f"{scratch_dir}/out/reviews_csv", sep=";", schema=schema,
                          multiline=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, good.collect()),
                                                                 key=str)
    assert {r.comment for r in back.collect()} == set(comments)


def test_bundle_parts_equal_reports(spark, sf001):
    doc = reviews.listing_reviews_bundle(spark, sf001).first()
    q1 = [tuple(r) for r in reviews.reviews_top_rated(spark, sf001).collect()]
    assert [tuple(r) for r in doc.q1] == q1
    q2 = reviews.reviews_convenient(spark, sf001).collect()
    assert sorted(map(tuple, doc.q2), key=str) == sorted(map(tuple, q2), key=str)
    conv = [r.convenience for r in doc.q2]
    assert conv == sorted(conv, reverse=True)
    q3 = {tuple(r) for r in reviews.reviews_per_city(spark, sf001).collect()}
    assert {tuple(r) for r in doc.q3} == q3


def test_bundle_repeats_reviews_only_where_it_gathers_them(spark):
    # made-up reviews
    rows = spark.createDataFrame([("a", 5.0, 4.6, "x"), ("a", 3.0, 4.9, None), ("b", 1.0, 5.0, "y"),
                                  ("a", 1.0, 1.0, "z")],
                                 "name string, rating double, convenience double, comment string"
                                 ).selectExpr("*", "rating AS security", "rating AS functionality")
    held = spark.createDataFrame([("a", "r"), ("a", "s"), ("a", "s")], "name string, city string")
    doc = reviews.bundle(rows, held)
    assert [tuple(r) for r in doc.first().q2] == [("a", 4.9, None)] * 3 + [("a", 4.6, "x")] * 3
    assert "Generate" not in doc._jdf.queryExecution().optimizedPlan().toString()


def test_all_sources_adds_decoded_uploads(spark, sf001):
    ranked = reviews.reviews_all_sources(spark, sf001).collect()
    assert len(ranked) == 10
    avgs = [r.avg_rating for r in ranked]
    assert all(a is not None and not math.isnan(a) for a in avgs)
    assert avgs == sorted(avgs, reverse=True)


def test_sql_helpers_bind_parameters(spark, sf001, scratch_dir):
    from tidewater.sources.tables import create_table, register_tables, run_sql
    register_tables(spark, sf001, ["fashion_products"])
    got = run_sql(spark, "SELECT count(*) AS n FROM fashion_products WHERE price > :p",
                  p=50).first().n
    assert got == spark.read.parquet(f"{sf001}/fashion_products.parquet") \
        .where("price > 50").count()
    table = create_table(spark, "empty_catalog", "product_id BIGINT, price DOUBLE",
                         f"{scratch_dir}/empty_catalog")
    assert table.count() == 0 and table.columns == ["product_id", "price"]


def test_pickle_files_from_a_folder(spark, scratch_dir):
    import os
    # made-up upload files
    os.makedirs(f"{scratch_dir}/up")
    with open(f"{scratch_dir}/up/a.pkl", "wb") as fh:
        fh.write(pickle.dumps([{"name": "x", "rating": 3.0}]))
    with open(f"{scratch_dir}/up/b.pkl", "wb") as fh:
        fh.write(pickle.dumps({"name": "single record"}))
    from tidewater.sources.pickles import read_pickle_files
    decoded = decode_review_dumps(read_pickle_files(spark, f"{scratch_dir}/up")).collect()
    got = sorted(((r.name or "", r.error is None) for r in decoded))
    assert got == [("", False), ("x", True)]


def test_rerun_replaces_the_table(spark, sf0001, scratch_dir):
    from tidewater.plans import listings
    from tidewater.sources.tables import read_current
    raw = listings.load_raw_listings(spark, sf0001)
    first = listings.ingest_listings(raw, f"{scratch_dir}/listings", f"{scratch_dir}/r1").count()
    again = listings.ingest_listings(raw, f"{scratch_dir}/listings", f"{scratch_dir}/r2")
    assert again.count() == first
    stored = read_current(spark, f"{scratch_dir}/listings", again.schema)
    assert stored.count() == first
    report = spark.read.text(f"{scratch_dir}/r2/top_viewed").first().value
    assert report.startswith("[") and report.count('"id"') == 17


def test_values_no_column_can_hold_are_quarantined(spark):
    # made-up uploads: a good one, a number beyond any double, half of a surrogate pair
    uploads = [[{"name": "a", "rating": 4}], [{"name": "b", "rating": 10 ** 400}],
               [{"name": "c"}, {"name": "\ud800"}]]
    dumps = spark.createDataFrame([(n, bytearray(pickle.dumps(u))) for n, u in enumerate(uploads)],
                                  "dump_id long, payload binary")
    rows = {(r.dump_id, r.name, r.error) for r in decode_review_dumps(dumps).collect()}
    assert rows == {(0, "a", None), (1, None, "rating is too large a number"),
                    (2, None, "name is not valid text")}
