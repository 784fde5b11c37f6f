"""Duplicate groups against union-find; sketches against exact counts."""

import bisect
import collections
import random

import pytest

from tests import brute
from tidewater.operators.sketches import frequent_items, heavy_hitters
from tidewater.plans import inventory, listings, tracks

FOLDERS = ["sf0.01", "odd"]


def _base(folder):
    from tests.conftest import data_root
    return f"{data_root()}/{folder}"


def _union_find_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_key = {}
    for r in rows:
        if r["id"] is None:
            continue
        parent.setdefault(r["id"], r["id"])
        keys = []
        if r["name"]:
            keys.append(("n", r["name"]))
        if r["street"] and r["city"]:
            keys.append(("a", r["street"], r["city"]))
        for k in keys:
            if k in first_by_key:
                union(first_by_key[k], r["id"])
            else:
                first_by_key[k] = r["id"]
    groups = collections.defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    return {node: min(members) for members in groups.values() for node in members}


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_groups_match_union_find(spark, folder):
    base = _base(folder)
    expected = _union_find_groups(brute.read_rows(f"{base}/listings.parquet"))
    actual = {r.id: r.group_id for r in listings.listing_duplicate_groups(spark, base).collect()}
    assert actual == expected


def test_duplicate_groups_follow_chains(spark):
    # made-up listings: 1-2 share a name, 2-3 share an address, 4 stands alone
    raw = spark.createDataFrame(
        [(3, "c", "Main 1", "X"), (1, "a", "s1", "Y"), (2, "a", "Main 1", "X"),
         (2, "a", "Main 1", "X"), (4, "", "Main 1", ""), (None, "a", "q", "q")],
        "id long, name string, street string, city string")
    got = {r.id: r.group_id for r in listings.duplicate_groups(raw).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4}


@pytest.mark.parametrize("folder", FOLDERS)
def test_genre_heavy_hitters_bounds(spark, folder):
    base = _base(folder)
    genres = [row[5] for row in brute.merged_tracks(base) if row[5] is not None]
    exact = collections.Counter(genres)
    n = len(genres)
    got = {r.genre: r["count"] for r in tracks.tracks_genre_heavy_hitters_approx(spark, base)
           .collect()}
    for genre, c in exact.items():
        if c >= 0.01 * n:
            assert genre in got
    for genre, est in got.items():
        assert exact[genre] >= 0.005 * n
        assert abs(est - exact[genre]) <= 0.001 * n


def test_frequent_items_error_bound_with_few_counters(spark):
    rng = random.Random(7)
    values = [f"v{min(int(rng.expovariate(0.05)), 400)}" for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "g string").repartition(6)
    k = 20
    exact = collections.Counter(values)
    got = {r.item: r["count"] for r in frequent_items(df, "g", k).collect()}
    bound = len(values) / (k + 1)
    for item, c in exact.items():
        est = got.get(item, 0)
        assert c - bound <= est <= c
    hh = {r.g for r in heavy_hitters(df, "g", support=0.1, error=0.05).collect()}
    assert {i for i, c in exact.items() if c >= 0.1 * len(values)} <= hh


def test_tasks_without_values_add_nothing(spark):
    df = spark.range(12).selectExpr("if(id < 3, 'pop', null) AS g").repartition(20)
    assert [tuple(r) for r in heavy_hitters(df, "g").collect()] == [("pop", 3)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantiles_within_one_percent_of_rank(spark, folder):
    base = _base(folder)
    clean = listings.listings_clean(spark, base)
    values = collections.defaultdict(list)
    for r in clean.select("city", "prob_price").collect():
        values[r.city].append(r.prob_price)
    for r in listings.listings_price_quantiles_approx(spark, base).collect():
        vs = sorted(values[r.city])
        n = len(vs)
        assert r.listings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = bisect.bisect_left(vs, v), bisect.bisect_right(vs, v)
            # some rank holding value v lies within 1% of n (at least one rank) of q*n
            assert lo <= q * n + max(0.01 * n, 1) and hi >= q * n - max(0.01 * n, 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_names_within_five_percent(spark, folder):
    base = _base(folder)
    exact = collections.defaultdict(set)
    counts = collections.Counter()
    for r in brute.read_rows(f"{base}/inventory_changes.parquet", ["name", "method"]):
        counts[r["method"]] += 1
        if r["name"] is not None:
            exact[r["method"]].add(r["name"])
    got = inventory.inventory_changes_distinct_names_approx(spark, base).collect()
    assert {r.method for r in got} == set(counts)
    for r in got:
        assert r.changes == counts[r.method]
        assert abs(r.names - len(exact[r.method])) <= 0.05 * len(exact[r.method])


def test_long_chain_collapses_to_one_group(spark):
    # made-up listings forming one long chain: i and i+1 share a name or an address
    rows = []
    for i in range(1, 81):
        name = f"n{i // 2}" if i % 2 == 0 else f"n{(i - 1) // 2}"
        street = f"s{(i + 1) // 2}"
        rows.append((i, name, street, "C"))
    raw = spark.createDataFrame(rows, "id long, name string, street string, city string")
    expected = _union_find_groups([dict(zip(["id", "name", "street", "city"], r)) for r in rows])
    got = {r.id: r.group_id for r in listings.duplicate_groups(raw).collect()}
    assert got == expected
    assert set(got.values()) == {1}
