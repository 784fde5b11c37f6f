"""The export and the register of buildings against plain Python over the same rows."""

import json
from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import data_root
from tidewater.plans import buildings, listings
from tidewater.sources import json_parts

FOLDERS = ["sf0.001", "odd"]
REVIEW = ("rating", "convenience", "security", "functionality", "comment")


def review_rows(folder: str) -> list[dict]:
    return [{k: None if brute.isnan(v) else v for k, v in row.items()}
            for row in brute.read_rows(f"{data_root()}/{folder}/listing_reviews.parquet")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_parts_form_the_whole_document(spark, folder, monkeypatch):
    monkeypatch.setattr(json_parts, "PART_BYTES", 20_000)
    base = f"{data_root()}/{folder}"
    parts = buildings.listings_reviews_export(spark, base).orderBy("part").collect()
    assert [p.part for p in parts] == list(range(1, len(parts) + 1)) and len(parts) > 3
    assert max(len(p.text.encode()) for p in parts) <= 20_000
    said = defaultdict(list)
    for row in review_rows(folder):
        if row["name"] is not None:
            said[row["name"]].append({c: row[c] for c in REVIEW})
    expected = Counter()
    for row in listings.listings_clean(spark, base).collect():
        own = sorted(json.dumps(r, sort_keys=True) for r in said[row.name])
        expected[json.dumps(row.asDict(), sort_keys=True), *own] += 1
    found = Counter()
    for row in json.loads("".join(p.text for p in parts)):
        own = sorted(json.dumps(r, sort_keys=True) for r in row.pop("reviews"))
        found[json.dumps(row, sort_keys=True), *own] += 1
    assert found == expected


def test_export_of_no_listings_is_an_empty_array(spark, sf0001, scratch_dir):
    clean, reviews = listings.listings_clean(spark, sf0001), buildings.load_reviews(spark, sf0001)
    parts = buildings.export_reviews(clean.limit(0), reviews, f"{scratch_dir}/document").collect()
    assert json.loads("".join(p.text for p in sorted(parts))) == []


@pytest.mark.parametrize("folder", FOLDERS)
def test_register_matches_python(spark, folder):
    base = f"{data_root()}/{folder}"
    group = {r.id: r.group_id for r in listings.listing_duplicate_groups(spark, base).collect()}
    rows = defaultdict(list)
    for row in brute.read_rows(f"{base}/listings.parquet"):
        if row["id"] is not None:
            rows[group[row["id"]]].append(row)
    ratings = defaultdict(list)
    for row in review_rows(folder):
        ratings[row["name"]].append(row["rating"])
    expected = []
    for building, own in rows.items():
        usual = []
        for column in (*buildings.REGISTER_TEXTS, *buildings.REGISTER_NUMBERS):
            values = [brute.number(r[column]) if column in buildings.REGISTER_NUMBERS
                      else r[column] or None for r in own]
            counts = Counter(v for v in values if v is not None)
            usual.append(min(counts, key=lambda v: (-counts[v], v)) if counts else None)
        prices = [p for p in (brute.number(r["prob_price"]) for r in own) if p is not None]
        heard = [x for name in {r["name"] for r in own if r["name"]} for x in ratings[name]]
        rated = [x for x in heard if x is not None]
        expected.append((building, len({r["id"] for r in own}), *usual, min(prices, default=None),
                         max(prices, default=None), len(heard),
                         sum(rated) / len(rated) if rated else None))
    found = buildings.listings_building_register(spark, base)
    assert_same_rows([tuple(r) for r in found.collect()], expected)
