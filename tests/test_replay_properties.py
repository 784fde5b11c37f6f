"""The set-based replay against a sequential model, and chunked running aggregates."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidewater.operators import replay as rp
from tidewater.operators.ordered import running_aggregate
from tidewater.plans.replay_state import replay_until, resume_replay

SNAP_SCHEMA = ("name string, price double, quantity long, category string, fromCity string, "
               "isAvailable boolean, views long")
LOG_SCHEMA = "seq long, name string, method string, param string"
NAMES = ["a", "b", "c", " a", None]
METHODS = ["quantity_sub", "price_percent", "available", "remove", "quantity_add",
           "price_abs", " available", "Price_Percent", None]
PARAMS = ["-3", " 7 ", "0.1", "-0.2", "True", "true ", "yes", "abc", "", None, "1e-1", "-4.5"]


def sequential(snapshot, log):
    """Apply the log one row at a time, the way a plain loop over the file would."""
    rows = [dict(r, update_count=0) for r in snapshot]
    for seq, name, method, param in sorted(log, key=lambda r: r[0]):
        m = method.strip() if method is not None else None
        if name is None or m is None:
            continue
        p = param.strip() if param is not None else None
        if m == "remove":
            rows = [r for r in rows if r["name"] != name]
            continue
        for r in rows:
            if r["name"] != name:
                continue
            if m == "quantity_sub":
                if p is None or not p.lstrip("+-").isdigit() or p.count("-") + p.count("+") > 1:
                    continue
                if r["quantity"] is not None:
                    r["quantity"] += int(p)
                r["update_count"] += 1
            elif m == "price_percent":
                try:
                    if p is None or p.lower() in ("nan", "inf", "-inf", "infinity"):
                        raise ValueError
                    rate = float(p)
                except ValueError:
                    continue
                if r["price"] is not None:
                    r["price"] *= 1 + rate
                r["update_count"] += 1
            elif m == "available":
                r["isAvailable"] = p is not None and p.lower() == "true"
                r["update_count"] += 1
    return [tuple(r.values()) for r in rows]


snapshots = st.lists(st.tuples(
    st.sampled_from(["a", "b", "c", "d"]),
    st.one_of(st.none(), st.floats(1, 1000)),
    st.one_of(st.none(), st.integers(-50, 500)),
    st.sampled_from(["tools", None]), st.just("X"),
    st.one_of(st.none(), st.booleans()), st.integers(0, 9)), max_size=8)
logs = st.lists(st.tuples(st.sampled_from(NAMES), st.sampled_from(METHODS),
                          st.sampled_from(PARAMS)), max_size=25)


@settings(max_examples=12, deadline=None)
@given(snapshots, logs, st.integers(1, 4))
def test_replay_matches_sequential_model(spark, snapshot, log, parts):
    cols = ["name", "price", "quantity", "category", "fromCity", "isAvailable", "views"]
    snap = [dict(zip(cols, r)) for r in snapshot]
    seq_log = [(i * 3 + 1, *r) for i, r in enumerate(log)]
    snap_df = spark.createDataFrame(snapshot, SNAP_SCHEMA).repartition(parts)
    log_df = spark.createDataFrame(seq_log, LOG_SCHEMA).repartition(parts)
    got = [tuple(r) for r in rp.replay(snap_df, log_df).collect()]
    assert_same_rows(got, sequential(snap, seq_log))


def test_resume_from_any_point_equals_one_replay(spark, scratch_dir):
    rng = random.Random(3)
    snapshot = [(n, float(rng.randint(1, 99)), rng.randint(0, 50), "tools", "X", True, 1)
                for n in "abcde" for _ in range(2)]
    log = [(s, rng.choice("abcdef"), rng.choice(METHODS[:4]), rng.choice(PARAMS))
           for s in range(1, 80)]
    snap_df = spark.createDataFrame(snapshot, SNAP_SCHEMA)
    log_df = spark.createDataFrame(log, LOG_SCHEMA)
    full = [tuple(r) for r in rp.replay(snap_df, log_df).collect()]
    for stop in (0, 17, 79):
        state_dir = f"{scratch_dir}/state-{stop}"
        replay_until(snap_df, log_df, state_dir, stop)
        resumed = resume_replay(snap_df, log_df, state_dir)
        again = resume_replay(snap_df, log_df, state_dir)
        assert_same_rows([tuple(r) for r in resumed.collect()], full)
        assert_same_rows([tuple(r) for r in again.collect()], full)


@pytest.mark.parametrize("span", [1, 7, 1 << 20])
def test_running_aggregates_across_chunks(spark, span):
    rng = random.Random(span)
    rows = [(s, rng.choice("xyz"), rng.choice([None, rng.uniform(0.5, 1.5)]))
            for s in rng.sample(range(1, 500), 120)]
    df = spark.createDataFrame(rows, "seq long, k string, v double").repartition(3)
    prod = running_aggregate(df, "seq", "v", "product", "out", keys=["k"], chunk_span=span)
    mx = running_aggregate(df, "seq", "v", "max", "out", inclusive=False, chunk_span=span)
    got_prod = {r.seq: r.out for r in prod.collect()}
    got_max = {r.seq: r.out for r in mx.collect()}
    ordered = sorted(rows)
    for i, (s, k, v) in enumerate(ordered):
        same = [w for (t, kk, w) in ordered[:i + 1] if kk == k and w is not None]
        want = math.prod(same) if same else None
        assert (got_prod[s] is None and want is None) or math.isclose(got_prod[s], want)
        earlier = [w for (_, _, w) in ordered[:i] if w is not None]
        assert got_max[s] == (max(earlier) if earlier else None)


def test_late_rows_with_small_chunks(spark):
    from tidewater.plans.inventory import late_rows
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    rows = [(1, t0), (2, t0 + dt.timedelta(hours=3)), (3, t0 + dt.timedelta(hours=1)),
            (4, None), (5, t0 + dt.timedelta(hours=2)), (6, t0 + dt.timedelta(hours=5))]
    df = spark.createDataFrame(rows, "seq long, logged_at timestamp")
    got = sorted((r.seq, r.lateness_seconds) for r in late_rows(df).collect())
    assert got == [(3, 7200.0), (5, 3600.0)]
    chunked = running_aggregate(df.where(F.col("logged_at").isNotNull()), "seq", "logged_at",
                                "max", "m", inclusive=False, chunk_span=2)
    assert {r.seq: r.m for r in chunked.collect()}[5] == t0 + dt.timedelta(hours=3)


def test_custom_method_mapping(spark):
    import pytest as _pytest
    methods = {**rp.DEFAULT_METHODS, "quantity_add": rp.Change("add", "quantity"),
               "recolour": rp.Change("set", "category", parse="text")}
    snap = spark.createDataFrame([("a", 10.0, 5, "tools", "X", True, 1)], SNAP_SCHEMA)
    log = spark.createDataFrame(
        [(1, "a", "quantity_add", "7"), (2, "a", "quantity_sub", "-2"),
         (3, "a", "recolour", " garden "), (4, "a", "price_abs", "3")], LOG_SCHEMA)
    row = rp.replay(snap, log, methods=methods).first()
    assert (row.quantity, row.category, row.update_count) == (10, "garden", 3)
    default = rp.replay(snap, log).first()
    assert (default.quantity, default.category, default.update_count) == (3, "tools", 1)
    with _pytest.raises(ValueError, match="order would matter"):
        rp.check_methods({"a": rp.Change("add", "price"), "b": rp.Change("scale", "price")})


def test_as_of_extremes(spark, sf0001):
    from tidewater.plans import inventory
    snapshot = inventory.load_snapshot(spark, sf0001)
    changes = inventory.load_changes(spark, sf0001)
    lo, hi = changes.agg(F.min("seq"), F.max("seq")).first()
    full = [tuple(r) for r in rp.replay(snapshot, changes).collect()]
    assert_same_rows([tuple(r) for r in inventory.as_of(snapshot, changes, hi + 10).collect()],
                     full)
    before = [tuple(r) for r in inventory.as_of(snapshot, changes, lo - 1).collect()]
    assert_same_rows(before, [tuple(r) + (0,) for r in snapshot.collect()])


def test_price_rise_rerun_does_not_compound(spark, sf0001, scratch_dir):
    from tidewater.plans import catalog
    from tidewater.sources.tables import read_current
    loaded = catalog.load_catalog(spark, sf0001)
    catalog.price_rise_job(loaded, f"{scratch_dir}/catalog")
    changed = catalog.price_rise_job(loaded, f"{scratch_dir}/catalog")
    table = read_current(spark, f"{scratch_dir}/catalog", catalog.raise_prices(loaded).schema)
    assert table.count() == loaded.count()
    risen = {r.product_id: r.price for r in table.collect()}
    for r in changed.collect():
        assert math.isclose(risen[r.product_id], r.old_price * 1.1)
