"""Stock over time against DuckDB statements and against logs read row by row."""

import random
from collections import defaultdict

import pytest

from tests import brute
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_root
from tidewater.operators import ordered_replay
from tidewater.plans import stock
from tidewater.sources.tables import read_table

SNAPSHOT = ("name string, price double, quantity long, category string, fromCity string, "
            "isAvailable boolean, views long")
LOG = "seq long, logged_at timestamp, name string, method string, param string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (stock.inventory_replay_all_methods, stock.INVENTORY_REPLAY_ALL_METHODS_SQL),
    (stock.inventory_daily_stock, stock.INVENTORY_DAILY_STOCK_SQL)])
def test_matches_sql(spark, query, sql, folder):
    base = f"{data_root()}/{folder}"
    columns, expected = duck_rows(sql, base, ["inventory", "inventory_changes"])
    found = query(spark, base)
    assert found.columns == columns
    assert_same_rows([tuple(r) for r in found.collect()], expected, rel=1e-7)


@pytest.mark.parametrize("stretch", [1, 7, 1 << 20])
def test_adding_and_scaling_alternate(spark, monkeypatch, stretch):
    monkeypatch.setattr(ordered_replay, "STRETCH", stretch)
    rng = random.Random(stretch)
    log = [(seq, None, rng.choice("ab"), rng.choice(["price_abs", " price_percent", "quantity_add"]),
            rng.choice(["2", "-1", "-0.5", "3.25", "x", None])) for seq in range(150)]
    rows = [(name, price, 5, None, None, True, 1) for name in "abc" for price in (10.0, None)]
    expected = []
    for name, price, quantity, *rest in rows:
        count = 0
        for _, _, target, method, param in log:
            whole = param in ("2", "-1")
            if target != name or param in ("x", None) or method == "quantity_add" and not whole:
                continue
            count += 1
            if method == "quantity_add":
                quantity += int(param)
            elif price is not None:
                price = price + float(param) if method == "price_abs" else price * (1 + float(param))
        expected.append((name, price, quantity, *rest, count))
    found = ordered_replay.replay(spark.createDataFrame(rows, SNAPSHOT),
                                  spark.createDataFrame(log, LOG).repartition(4))
    assert_same_rows([tuple(r) for r in found.collect()], expected)


def shortages_by_loop(inventory: list[dict], log: list[dict]) -> list[tuple]:
    held = defaultdict(list)
    for row in inventory:
        if row["quantity"] is not None:
            held[row["name"]].append(row["quantity"])
    changes = defaultdict(list)
    for row in sorted(log, key=lambda r: r["seq"]):
        changes[row["name"]].append(row)
    found = []
    for name, quantities in held.items():
        level = sum(quantities)
        now = [None, None, level] if level <= 0 else None
        for row in changes[name]:
            method = (row["method"] or "").strip()
            if method == "remove":
                if now:
                    found.append((name, now[0], row["seq"], now[1], row["logged_at"], now[2]))
                now = None
                break
            text = (row["param"] or "").strip()
            if method not in stock.STOCK_METHODS or not text.lstrip("+-").isdigit():
                continue
            level += int(text) * len(quantities)
            if level > 0 and now:
                found.append((name, now[0], row["seq"], now[1], row["logged_at"], now[2]))
                now = None
            elif level <= 0:
                now = now or [row["seq"], row["logged_at"], level]
                now[2] = min(now[2], level)
        if now:
            found.append((name, now[0], None, now[1], None, now[2]))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shortages_match_a_loop_over_the_log(spark, folder):
    base = f"{data_root()}/{folder}"
    expected = shortages_by_loop(*[brute.read_rows(f"{base}/{t}.parquet")
                                   for t in ("inventory", "inventory_changes")])
    assert_same_rows([tuple(r) for r in stock.inventory_shortages(spark, base).collect()], expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_sizes_lie_at_their_shares(spark, folder):
    base = f"{data_root()}/{folder}"
    sizes = defaultdict(list)
    for row in brute.read_rows(f"{base}/inventory_changes.parquet"):
        method, size = (row["method"] or "").strip(), brute.number(row["param"])
        if row["logged_at"] and method in stock.SIZED_METHODS and size is not None:
            sizes[row["logged_at"].date().replace(day=1), method].append(size)
    rows = stock.inventory_change_sizes(spark, base).collect()
    assert {(r.month, r.method): r.changes for r in rows} == {k: len(v) for k, v in sizes.items()}
    for r in rows:
        group = sizes[r.month, r.method]
        for share in (0.1, 0.5, 0.9):
            value = r[f"p{share * 100:.0f}"]
            assert value in group
            assert sum(x < value for x in group) <= (share + 0.02) * len(group)
            assert sum(x <= value for x in group) >= (share - 0.02) * len(group)


def test_empty_tables(spark):
    snapshot, log = spark.createDataFrame([], SNAPSHOT), spark.createDataFrame([], LOG)
    assert stock.daily_stock(snapshot, log).count() == 0
    assert stock.shortages(snapshot, log).count() == 0
    assert stock.sizes_per_month(stock.size_summaries(log)).count() == 0
    assert ordered_replay.replay(snapshot, log).count() == 0


def test_names_survive_in_the_tables(spark, sf0001):
    inventory = read_table(spark, sf0001, "inventory")
    assert {r.name for r in stock.inventory_shortages(spark, sf0001).select("name").collect()} <= {
        r.name for r in inventory.select("name").collect()}
