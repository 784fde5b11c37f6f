"""Fashion catalog: price reports before and after a price rise, and the refresh job.

The catalog job reports on the loaded prices, raises the price of well-rated
products by 10%, keeps the risen table and reports on it again. The rise is
computed from the loaded rows, never from the stored table, so a rerun starts
from the loaded prices and the rise never compounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import name_key
from tidewater.operators.aggregates import loose_variants
from tidewater.operators.cleaning import update_where
from tidewater.operators.relational import top_k, top_k_per_group
from tidewater.session import run_folder
from tidewater.sources import sinks
from tidewater.sources.tables import read_table, replace_table

CATALOG_COLUMNS = ["user_id", "product_id", "product_name", "brand", "category", "price",
                   "rating", "color", "size"]
RISE_FACTOR = 1.1
RISE_MIN_RATING = 4.0


def load_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fashion_products").select(*CATALOG_COLUMNS)


def rises(rating: Column) -> Column:
    """Products rated strictly above 4.0 get the rise; NULL ratings never do."""
    return F.coalesce(rating > RISE_MIN_RATING, F.lit(False))


def raise_prices(catalog: DataFrame) -> DataFrame:
    """All rows with ``price`` as a double, multiplied by 1.1 where the rating qualifies."""
    as_double = catalog.withColumn("price", F.col("price").cast("double"))
    return update_where(as_double, "price", F.col("rating") > RISE_MIN_RATING,
                        F.col("price") * F.lit(RISE_FACTOR))


def price_changes(catalog: DataFrame) -> DataFrame:
    """One row per risen product: old and new price."""
    return catalog.where(rises(F.col("rating"))).select(
        "product_id", F.col("price").alias("old_price"),
        (F.col("price").cast("double") * F.lit(RISE_FACTOR)).alias("new_price"))


def top_priced(catalog: DataFrame, min_price: float = 50, k: int = 10) -> DataFrame:
    """The ``k`` most expensive products priced above ``min_price``, ties by product id."""
    return top_k(catalog.where(F.col("price") > min_price),
                 [("price", "desc"), ("product_id", "asc")], k)


def category_counts(catalog: DataFrame) -> DataFrame:
    """Products per category text as stored (NULL is its own group)."""
    return catalog.groupBy("category").agg(F.count(F.lit(1)).alias("count"))


def price_stats(catalog: DataFrame) -> DataFrame:
    """Per category: total, minimum, maximum and mean price as loaded."""
    p = F.col("price")
    return catalog.groupBy("category").agg(
        F.sum(p).cast("long").alias("total_price"), F.min(p).alias("min_price"),
        F.max(p).alias("max_price"), F.avg(p).alias("avg_price"))


def priced_and_rated(risen: DataFrame, min_price: float = 30, min_rating: float = 3) -> DataFrame:
    """Products (after the rise) priced above ``min_price`` and rated above ``min_rating``."""
    return risen.where((F.col("price") > min_price) & (F.col("rating") > min_rating))


def brand_stats(catalog: DataFrame) -> DataFrame:
    """Per brand: products, mean price and mean of the non-NULL ratings."""
    return catalog.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"), F.avg("price").alias("avg_price"),
        F.avg("rating").alias("avg_rating"))


def top_rated_per_category(catalog: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-rated products of each category (rated rows only), ties by product id."""
    rated = catalog.where(F.col("rating").isNotNull())
    ranked = top_k_per_group(rated, ["category"], [("rating", "desc"), ("product_id", "asc")], k)
    return ranked.select("category", "rank", "product_id", "rating")


def user_activity(catalog: DataFrame) -> DataFrame:
    """Per user: products, distinct brands and mean price.

    Distinct brands per user are found by first reducing to distinct
    (user, brand) pairs, which also shrinks a very active user's rows before
    the per-user shuffle.
    """
    pairs = (catalog.groupBy("user_id", "brand")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("s"),
                  F.count("price").alias("priced")))
    return pairs.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("products"),
        F.count("brand").alias("brands"),
        F.try_divide(F.sum("s"), F.sum("priced")).cast("double").alias("avg_price"))


# Entry points over the stored tables ---------------------------------------

def catalog_top_priced(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_priced(load_catalog(spark, base_dir))


def catalog_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_counts(load_catalog(spark, base_dir))


def catalog_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_stats(load_catalog(spark, base_dir))


def catalog_priced_and_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    return priced_and_rated(raise_prices(load_catalog(spark, base_dir)))


def catalog_brand_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_stats(load_catalog(spark, base_dir))


def catalog_top_rated_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_rated_per_category(load_catalog(spark, base_dir))


def catalog_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_activity(load_catalog(spark, base_dir))


def catalog_category_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category spellings that differ only in case, spaces or Unicode form."""
    return loose_variants(load_catalog(spark, base_dir), "category", name_key("category"))


def price_rise_job(catalog: DataFrame, table_path: str) -> DataFrame:
    """Replace the catalog table with risen prices; return the changed prices."""
    replace_table(raise_prices(catalog), table_path)
    return price_changes(catalog)


def catalog_price_rise(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "catalog_price_rise")
    return price_rise_job(load_catalog(spark, base_dir), f"{out}/catalog")


def refresh_job(catalog: DataFrame, patients: DataFrame, shop_reviews: DataFrame,
                out_dir: str) -> DataFrame:
    """Reports before the rise, the risen table, and the reports after it."""
    from tidewater.plans.patients import age_by_gender
    from tidewater.plans.shop_reviews import high_rated

    reports = f"{out_dir}/reports"
    sinks.write_all([
        lambda: sinks.write_json_lines(top_priced(catalog), f"{reports}/top_priced"),
        lambda: sinks.write_json_lines(category_counts(catalog), f"{reports}/category_counts"),
        lambda: sinks.write_json_lines(price_stats(catalog), f"{reports}/price_stats"),
    ])
    risen = replace_table(raise_prices(catalog), f"{out_dir}/catalog")
    sinks.write_all([
        lambda: sinks.write_json_lines(priced_and_rated(risen), f"{reports}/priced_and_rated"),
        lambda: sinks.write_json_lines(age_by_gender(patients), f"{reports}/age_by_gender"),
        lambda: sinks.write_json_lines(high_rated(shop_reviews),
                                       f"{reports}/shop_reviews_high_rated"),
    ])
    return risen


def catalog_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh_job(load_catalog(spark, base_dir), read_table(spark, base_dir, "patients"),
                       read_table(spark, base_dir, "shop_reviews"),
                       run_folder(spark, "catalog_refresh"))


# Check SQL (DuckDB dialect) over the raw ``fashion_products`` table ------

CATALOG_TOP_PRICED_SQL = """
SELECT user_id, product_id, product_name, brand, category, price, rating, color, size
FROM fashion_products WHERE price > 50 ORDER BY price DESC, product_id ASC LIMIT 10
"""

CATALOG_CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS "count" FROM fashion_products GROUP BY category
"""

CATALOG_PRICE_STATS_SQL = """
SELECT category, CAST(sum(price) AS BIGINT) AS total_price, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS avg_price
FROM fashion_products GROUP BY category
"""

_RISEN_SQL = """
WITH risen AS (
  SELECT user_id, product_id, product_name, brand, category,
         CASE WHEN rating > 4.0 THEN CAST(price AS DOUBLE) * 1.1 ELSE CAST(price AS DOUBLE) END
           AS price,
         rating, color, size
  FROM fashion_products)
"""

CATALOG_REFRESH_SQL = _RISEN_SQL + "SELECT * FROM risen"

CATALOG_PRICED_AND_RATED_SQL = _RISEN_SQL + "SELECT * FROM risen WHERE price > 30 AND rating > 3"

CATALOG_PRICE_RISE_SQL = """
SELECT product_id, price AS old_price, CAST(price AS DOUBLE) * 1.1 AS new_price
FROM fashion_products WHERE rating > 4.0
"""

CATALOG_BRAND_STATS_SQL = """
SELECT brand, count(*) AS products, avg(price) AS avg_price, avg(rating) AS avg_rating
FROM fashion_products GROUP BY brand
"""

CATALOG_TOP_RATED_PER_CATEGORY_SQL = """
SELECT category, "rank", product_id, rating FROM (
  SELECT category, product_id, rating,
         row_number() OVER (PARTITION BY category ORDER BY rating DESC, product_id ASC) AS "rank"
  FROM fashion_products WHERE rating IS NOT NULL)
WHERE "rank" <= 3
"""

CATALOG_USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS products, count(DISTINCT brand) AS brands, avg(price) AS avg_price
FROM fashion_products GROUP BY user_id
"""

CATALOG_CATEGORY_VARIANTS_SQL = r"""
WITH spellings AS (
  SELECT category AS value, count(*) AS "rows",
         lower(regexp_replace(nfc_normalize(category), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS key
  FROM fashion_products WHERE category IS NOT NULL GROUP BY category)
SELECT key, value, "rows", count(*) OVER (PARTITION BY key) AS spellings FROM spellings
QUALIFY count(*) OVER (PARTITION BY key) > 1
"""
