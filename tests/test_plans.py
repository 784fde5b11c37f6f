"""Physical plan shapes that keep the reports scalable."""

import contextlib
import io

from tidewater.plans import catalog, inventory, listings, reviews, tracks


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_top_k_is_a_bounded_merge(spark, sf001):
    plan = plan_of(listings.listings_top_viewed(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(listings.listings_top_viewed_per_city(spark, sf001))
    first_limit = plan.index("WindowGroupLimit")
    exchange = plan.index("Exchange")
    # the tree is printed root first: a group limit sits on both sides of the exchange
    assert plan.count("WindowGroupLimit") >= 2 and first_limit < exchange


def test_replay_aggregates_partially_and_prunes(spark, sf001):
    plan = plan_of(inventory.inventory_price_stats(spark, sf001))
    assert "partial_product" in plan and "partial_sum" in plan
    assert "PushedFilters: [IsNotNull(category)]" in plan
    assert "ReadSchema: struct<name:string,method:string,param:string>" in plan


def test_reports_stay_in_the_jvm(spark, sf001):
    for df in (reviews.reviews_per_city(spark, sf001), tracks.tracks_genre_frequency(spark, sf001),
               catalog.catalog_user_activity(spark, sf001),
               inventory.inventory_price_path(spark, sf001)):
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "MapInPandas" not in plan and "BatchEvalPython" \
            not in plan


def test_review_reports_aggregate_before_joining(spark, sf001):
    plan = plan_of(reviews.reviews_per_city(spark, sf001))
    join = plan.index("Join")
    partial = plan.index("partial_count")
    assert partial > join   # printed below the join, so it runs before it
