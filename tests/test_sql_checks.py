"""Each report against its check SQL, run by DuckDB over the same tables."""

import pytest

from tests.compare import assert_same_rows, duck_rows
from tidewater.plans import catalog, inventory, listings, patients, reviews, shop_reviews

CASES = [
    (listings.listings_ingest, listings.LISTINGS_INGEST_SQL, ["listings"]),
    (listings.listings_top_viewed, listings.LISTINGS_TOP_VIEWED_SQL, ["listings"]),
    (listings.listings_price_stats, listings.LISTINGS_PRICE_STATS_SQL, ["listings"]),
    (listings.listings_city_frequency, listings.LISTINGS_CITY_FREQUENCY_SQL, ["listings"]),
    (listings.listings_top_priced, listings.LISTINGS_TOP_PRICED_SQL, ["listings"]),
    (listings.listings_city_price_stats, listings.LISTINGS_CITY_PRICE_STATS_SQL, ["listings"]),
    (listings.listings_top_viewed_per_city, listings.LISTINGS_TOP_VIEWED_PER_CITY_SQL,
     ["listings"]),
    (listings.listings_bad_numbers, listings.LISTINGS_BAD_NUMBERS_SQL, ["listings"]),
    (reviews.reviews_name_variants, reviews.REVIEWS_NAME_VARIANTS_SQL,
     ["listings", "listing_reviews"]),
    (inventory.inventory_name_variants, inventory.INVENTORY_NAME_VARIANTS_SQL,
     ["inventory", "inventory_changes"]),
    (inventory.inventory_category_variants, inventory.INVENTORY_CATEGORY_VARIANTS_SQL,
     ["inventory"]),
    (catalog.catalog_category_variants, catalog.CATALOG_CATEGORY_VARIANTS_SQL,
     ["fashion_products"]),
    (shop_reviews.shop_reviews_currency_variants, shop_reviews.SHOP_REVIEWS_CURRENCY_VARIANTS_SQL,
     ["shop_reviews"]),
    (reviews.reviews_top_rated, reviews.REVIEWS_TOP_RATED_SQL, ["listings", "listing_reviews"]),
    (reviews.reviews_convenient, reviews.REVIEWS_CONVENIENT_SQL,
     ["listings", "listing_reviews"]),
    (reviews.reviews_per_city, reviews.REVIEWS_PER_CITY_SQL, ["listings", "listing_reviews"]),
    (reviews.reviews_unmatched, reviews.REVIEWS_UNMATCHED_SQL, ["listings", "listing_reviews"]),
    (reviews.listing_review_scores, reviews.LISTING_REVIEW_SCORES_SQL,
     ["listings", "listing_reviews"]),
    (reviews.reviews_profile, reviews.REVIEWS_PROFILE_SQL, ["listing_reviews"]),
    (inventory.inventory_replay, inventory.INVENTORY_REPLAY_SQL,
     ["inventory", "inventory_changes"]),
    (inventory.inventory_most_updated, inventory.INVENTORY_MOST_UPDATED_SQL,
     ["inventory", "inventory_changes"]),
    (inventory.inventory_price_stats, inventory.INVENTORY_PRICE_STATS_SQL,
     ["inventory", "inventory_changes"]),
    (inventory.inventory_quantity_stats, inventory.INVENTORY_QUANTITY_STATS_SQL,
     ["inventory", "inventory_changes"]),
    (inventory.inventory_costly_stocked, inventory.INVENTORY_COSTLY_STOCKED_SQL,
     ["inventory", "inventory_changes"]),
    (inventory.inventory_value_by_city, inventory.INVENTORY_VALUE_BY_CITY_SQL,
     ["inventory", "inventory_changes"]),
    (inventory.inventory_change_impact, inventory.INVENTORY_CHANGE_IMPACT_SQL,
     ["inventory", "inventory_changes"]),
    (inventory.inventory_as_of, inventory.INVENTORY_AS_OF_SQL,
     ["inventory", "inventory_changes"]),
    (inventory.inventory_changes_by_method, inventory.INVENTORY_CHANGES_BY_METHOD_SQL,
     ["inventory_changes"]),
    (inventory.inventory_changes_per_name, inventory.INVENTORY_CHANGES_PER_NAME_SQL,
     ["inventory_changes"]),
    (inventory.inventory_unknown_changes, inventory.INVENTORY_UNKNOWN_CHANGES_SQL,
     ["inventory", "inventory_changes"]),
    (inventory.inventory_removed, inventory.INVENTORY_REMOVED_SQL,
     ["inventory", "inventory_changes"]),
    (inventory.inventory_bad_params, inventory.INVENTORY_BAD_PARAMS_SQL, ["inventory_changes"]),
    (inventory.inventory_price_path, inventory.INVENTORY_PRICE_PATH_SQL, ["inventory_changes"]),
    (inventory.inventory_changes_late_rows, inventory.INVENTORY_CHANGES_LATE_ROWS_SQL,
     ["inventory_changes"]),
    (catalog.catalog_top_priced, catalog.CATALOG_TOP_PRICED_SQL, ["fashion_products"]),
    (catalog.catalog_category_counts, catalog.CATALOG_CATEGORY_COUNTS_SQL, ["fashion_products"]),
    (catalog.catalog_price_stats, catalog.CATALOG_PRICE_STATS_SQL, ["fashion_products"]),
    (catalog.catalog_refresh, catalog.CATALOG_REFRESH_SQL,
     ["fashion_products", "patients", "shop_reviews"]),
    (catalog.catalog_priced_and_rated, catalog.CATALOG_PRICED_AND_RATED_SQL,
     ["fashion_products"]),
    (catalog.catalog_price_rise, catalog.CATALOG_PRICE_RISE_SQL, ["fashion_products"]),
    (catalog.catalog_brand_stats, catalog.CATALOG_BRAND_STATS_SQL, ["fashion_products"]),
    (catalog.catalog_top_rated_per_category, catalog.CATALOG_TOP_RATED_PER_CATEGORY_SQL,
     ["fashion_products"]),
    (catalog.catalog_user_activity, catalog.CATALOG_USER_ACTIVITY_SQL, ["fashion_products"]),
    (patients.patients_age_by_gender, patients.PATIENTS_AGE_BY_GENDER_SQL, ["patients"]),
    (patients.patients_hospital_benchmark, patients.PATIENTS_HOSPITAL_BENCHMARK_SQL,
     ["patients"]),
    (patients.patients_outcome_by_unittype, patients.PATIENTS_OUTCOME_BY_UNITTYPE_SQL,
     ["patients"]),
    (patients.patients_stay_length, patients.PATIENTS_STAY_LENGTH_SQL, ["patients"]),
    (patients.patients_multi_unit_stays, patients.PATIENTS_MULTI_UNIT_STAYS_SQL, ["patients"]),
    (shop_reviews.shop_reviews_high_rated, shop_reviews.SHOP_REVIEWS_HIGH_RATED_SQL,
     ["shop_reviews"]),
    (shop_reviews.shop_reviews_by_category, shop_reviews.SHOP_REVIEWS_BY_CATEGORY_SQL,
     ["shop_reviews"]),
    (shop_reviews.shop_reviews_monthly, shop_reviews.SHOP_REVIEWS_MONTHLY_SQL, ["shop_reviews"]),
    (shop_reviews.shop_reviews_sku_ratings, shop_reviews.SHOP_REVIEWS_SKU_RATINGS_SQL,
     ["shop_reviews"]),
    (shop_reviews.shop_reviews_latest, shop_reviews.SHOP_REVIEWS_LATEST_SQL, ["shop_reviews"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, fn, sql, tables, folder):
    from tests.conftest import data_root
    base = f"{data_root()}/{folder}"
    df = fn(spark, base)
    actual = [tuple(r) for r in df.collect()]
    columns, expected = duck_rows(sql, base, tables)
    assert df.columns == columns
    assert_same_rows(actual, expected)
