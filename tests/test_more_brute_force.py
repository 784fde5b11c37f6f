"""More reports recomputed in plain Python, and generated block text."""

import collections
import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute
from tests.compare import assert_same_rows
from tidewater.plans import reviews, tracks
from tidewater.sources.blocks import blocks_as_maps, explode_blocks
from tidewater.sources.pickles import decode_records

FOLDERS = ["sf0.01", "odd"]


def _base(folder):
    from tests.conftest import data_root
    return f"{data_root()}/{folder}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_block_keys_match_python(spark, folder):
    base = _base(folder)
    blocks, files = collections.Counter(), collections.defaultdict(set)
    for f in brute.read_rows(f"{base}/track_files.parquet"):
        for _, rec in brute.parse_blocks(f["body"]):
            for key in rec:
                blocks[key] += 1
                files[key].add(f["path"])
    expected = [(k, blocks[k], len(files[k])) for k in blocks]
    assert_same_rows([tuple(r) for r in tracks.track_block_keys(spark, base).collect()], expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bad_numbers_match_python(spark, folder):
    base = _base(folder)
    expected = []
    for r in brute.read_rows(f"{base}/tracks_csv.parquet"):
        if all(r[c] is None or r[c] == "" for c in brute.TRACK_COLUMNS[:7]):
            continue
        for c in brute.NUMERIC:
            v = r[c]
            if v is not None and v.strip() != "" and not brute.DECIMAL.match(v):
                expected.append(("csv", r["artist"], r["song"], c, v))
    for f in brute.read_rows(f"{base}/track_files.parquet"):
        for _, rec in brute.parse_blocks(f["body"]):
            for c in brute.NUMERIC:
                v = rec.get(c)
                if v is not None and v.strip() != "" and not brute.DECIMAL.match(v):
                    expected.append((f["path"], rec.get("artist"), rec.get("song"), c, v))
    got = [tuple(r) for r in tracks.tracks_bad_numbers(spark, base).collect()]
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_all_sources_ranking_matches_python(spark, folder):
    base = _base(folder)
    ratings = collections.defaultdict(list)
    counts = collections.Counter()

    def add(name, rating):
        if name is None:
            return
        counts[name] += 1
        if isinstance(rating, (int, float)) and not isinstance(rating, bool) \
                and not math.isnan(rating):
            ratings[name].append(float(rating))

    for r in brute.read_rows(f"{base}/listing_reviews.parquet", ["name", "rating"]):
        add(r["name"], r["rating"])
    for d in brute.read_rows(f"{base}/review_dumps.parquet"):
        try:
            records = decode_records(d["payload"])
        except ValueError:
            continue
        for rec in records:
            add(rec.get("name"), rec.get("rating"))
    cols = ["id", "name", "street", "city", "zipcode", "floors", "year", "parking",
            "prob_price", "views"]
    names = {r["name"] for r in brute.read_rows(f"{base}/listings.parquet")
             if not all(r[c] is None or r[c] == "" for c in cols) and r["name"] is not None}
    rows = [(n, counts[n], sum(ratings[n]) / len(ratings[n]) if ratings[n] else None)
            for n in counts if n in names]
    rows.sort(key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
    got = [tuple(r) for r in reviews.reviews_all_sources(spark, base).collect()]
    assert [g[0] for g in got] == [r[0] for r in rows[:10]]
    assert_same_rows(got, rows[:10], ordered=True)


_key = st.text(alphabet="abk \t", min_size=0, max_size=4)
_value = st.text(alphabet="xy: = ", min_size=0, max_size=6)
_line = st.one_of(st.builds(lambda k, v: f"{k}::{v}", _key, _value),
                  st.text(alphabet="ab =", max_size=5))
_piece = st.lists(_line, max_size=4).map(lambda ls: "\r\n".join(ls))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(_piece, max_size=5).map("=====".join), min_size=1, max_size=25))
def test_generated_block_text_matches_python(spark, bodies):
    files = spark.createDataFrame([(f"f{i}", bytearray(b.encode())) for i, b in enumerate(bodies)],
                                  "path string, body binary")
    got = sorted((r.path, r.block_no, sorted(r.fields.items()))
                 for r in blocks_as_maps(explode_blocks(files)).collect())
    expected = sorted((f"f{i}", n, sorted(rec.items()))
                      for i, b in enumerate(bodies) for n, rec in brute.parse_blocks(b.encode()))
    assert got == expected


def test_command_line_writes_a_report(spark, sf0001, scratch_dir):
    from tidewater.__main__ import main
    main(["report", "catalog_category_counts", sf0001, f"{scratch_dir}/counts"])
    written = spark.read.json(f"{scratch_dir}/counts")
    assert written.count() == spark.read.parquet(f"{sf0001}/fashion_products.parquet") \
        .select("category").distinct().count()
    assert os.path.isdir(f"{scratch_dir}/counts")
