"""Every standing report: its file holds the rows that the report returns."""

import glob
import json
import math
import os

import pytest

from tests.conftest import data_root
from tidewater.plans import catalog, inventory, listings, reports, tracks
from tidewater.session import checkpoint_root

LINES = ["tracks_shortest", "tracks_recent_slowest", "inventory_most_updated",
         "inventory_costly_stocked", "catalog_top_priced", "catalog_category_counts",
         "catalog_price_stats", "catalog_priced_and_rated", "patients_age_by_gender",
         "shop_reviews_high_rated"]
ARRAYS = {"listings_top_viewed": "views", "listings_city_frequency": "frequency",
          "listings_top_priced": "prob_price"}
OBJECTS = ["listings_price_stats", "tracks_duration_stats"]
TABLES = ["inventory_price_stats", "inventory_quantity_stats"]


def text_of(folder: str) -> str:
    return "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{folder}/part-*")))


def plain(row) -> dict:
    return json.loads(json.dumps(row.asDict() if hasattr(row, "asDict") else row, default=str))


def same(found: list, expected: list) -> bool:
    """Equal rows in any order; numbers may be written with fewer digits."""
    def key(row):
        return sorted((k, f"{v:.6g}" if isinstance(v, (int, float)) else str(v))
                      for k, v in plain(row).items())
    return sorted(map(key, found)) == sorted(map(key, expected))


@pytest.fixture(params=["sf0.001", "odd"])
def published(spark, request):
    def run(name: str):
        rows = getattr(reports, name)(spark, f"{data_root()}/{request.param}").collect()
        root = checkpoint_root(spark).removeprefix("file://")
        folder = max(glob.glob(f"{root}/tidewater/{name}-*"), key=os.path.getmtime)
        return rows, text_of(f"{folder}/report")
    return run


@pytest.mark.parametrize("name", LINES)
def test_json_lines(published, name):
    rows, text = published(name)
    assert same([json.loads(line) for line in text.splitlines()], rows)


@pytest.mark.parametrize("name", ARRAYS)
def test_json_arrays_are_in_order(published, name):
    rows, text = published(name)
    found = json.loads(text)
    assert same(found, rows)
    values = [r[ARRAYS[name]] for r in found]
    assert values == sorted(values, reverse=True)


@pytest.mark.parametrize("name", OBJECTS)
def test_json_objects(published, name):
    (row,), text = published(name)
    found = json.loads(text)
    assert all(math.isclose(found[k], v) for k, v in row.asDict().items())


@pytest.mark.parametrize("name", TABLES)
def test_json_tables_carry_their_schema(published, name):
    rows, text = published(name)
    found = json.loads(text)
    assert same(found["data"], rows) and found["schema"]["primaryKey"] == ["category"]
    assert [f["name"] for f in found["schema"]["fields"]] == list(rows[0].asDict())


def test_genres_map_to_their_counts(published):
    rows, text = published("tracks_genre_frequency")
    found = json.loads(text)
    assert found == {r.genre: r["count"] for r in rows}
    assert list(found.values()) == sorted(found.values(), reverse=True)


def test_files_of_the_large_jobs(spark, sf0001, scratch_dir):
    listings.ingest_listings(listings.load_raw_listings(spark, sf0001), f"{scratch_dir}/l/table",
                             f"{scratch_dir}/l")
    assert len(json.loads(text_of(f"{scratch_dir}/l/top_viewed"))) == 17
    assert len(json.loads(text_of(f"{scratch_dir}/l/top_priced"))) == 17
    assert "avg_prob_price" in json.loads(text_of(f"{scratch_dir}/l/price_stats"))
    assert sum(r["frequency"] for r in json.loads(text_of(f"{scratch_dir}/l/city_frequency"))) \
        == listings.listings_clean(spark, sf0001).count()

    tracks.merge_job(*[spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("tracks_csv", "track_files")],
                     f"{scratch_dir}/t/table", f"{scratch_dir}/t")
    lines = {n: text_of(f"{scratch_dir}/t/{n}").splitlines() for n in ("shortest", "recent_slowest")}
    assert len(lines["shortest"]) == 15 and 0 < len(lines["recent_slowest"]) <= 20
    assert all(len(json.loads(line)) == 9 for found in lines.values() for line in found)

    log = inventory.load_changes(spark, sf0001)
    inventory.replay_job(inventory.load_snapshot(spark, sf0001), log, f"{scratch_dir}/i")
    assert len(text_of(f"{scratch_dir}/i/quarantine").splitlines()) == inventory.rp.bad_params(log).count()
    assert {r["category"] for r in json.loads(text_of(f"{scratch_dir}/i/reports/price_stats"))["data"]}

    catalog.refresh_job(catalog.load_catalog(spark, sf0001), *[
        spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("patients", "shop_reviews")],
        f"{scratch_dir}/c")
    dearest = [json.loads(line) for line in text_of(f"{scratch_dir}/c/reports/top_priced").splitlines()]
    assert len(dearest) == 10 and min(r["price"] for r in dearest) > 50
    assert len(text_of(f"{scratch_dir}/c/reports/age_by_gender").splitlines()) > 1
