"""Scraped shop reviews: filters, re-scrape removal and rating reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import parse_date_any
from tidewater.functions.text import name_key
from tidewater.operators.aggregates import loose_variants
from tidewater.session import run_folder
from tidewater.sources.tables import read_table, replace_table

SHOP_COLUMNS = ["id", "url", "name", "sku", "price", "currency", "primary_category",
                "reviewer_name", "review_title", "description", "rating", "published_at",
                "scraped_at"]
COPY_KEY = ["url", "reviewer_name", "review_title", "description"]


def load_shop_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_reviews").select(*SHOP_COLUMNS)


def high_rated(reviews: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Reviews rated strictly above ``min_rating``, re-scrapes included."""
    return reviews.where(F.col("rating") > min_rating)


def by_category(reviews: DataFrame) -> DataFrame:
    """Per product category: reviews, rated reviews and mean rating."""
    return reviews.groupBy("primary_category").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"))


def latest_scrapes(reviews: DataFrame) -> DataFrame:
    """Keep the latest scrape of each review (greatest scraped_at, then greatest id).

    Copies share url, reviewer, title and description (NULLs equal). ``max_by``
    is reduced partially in every task, so a copy group of any size sends one
    row per task to the shuffle.
    """
    newest = F.struct(F.col("scraped_at").isNotNull(), F.col("scraped_at"), F.col("id"))
    return (reviews.groupBy(*COPY_KEY)
            .agg(F.max_by(F.struct(*SHOP_COLUMNS), newest).alias("kept"))
            .select("kept.*"))


def monthly(reviews: DataFrame) -> DataFrame:
    """Reviews and mean rating per publication month (any of the three date layouts)."""
    month = F.date_format(parse_date_any(F.col("published_at")), "yyyy-MM")
    return reviews.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"))


def sku_ratings(reviews: DataFrame) -> DataFrame:
    """Per SKU: reviews, distinct reviewers, mean rating and latest publication date."""
    return reviews.groupBy("sku").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("reviewer_name").alias("reviewers"),
        F.avg("rating").alias("avg_rating"),
        F.max(parse_date_any(F.col("published_at"))).alias("last_published"))


def shop_reviews_high_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    return high_rated(load_shop_reviews(spark, base_dir))


def shop_reviews_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return by_category(load_shop_reviews(spark, base_dir))


def shop_reviews_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly(load_shop_reviews(spark, base_dir))


def shop_reviews_sku_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return sku_ratings(load_shop_reviews(spark, base_dir))


def shop_reviews_currency_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Currency spellings that differ only in case, spaces or Unicode form."""
    return loose_variants(load_shop_reviews(spark, base_dir), "currency", name_key("currency"))


def latest_job(reviews: DataFrame, table_path: str) -> DataFrame:
    """Write the table of reviews without re-scraped copies."""
    return replace_table(latest_scrapes(reviews), table_path)


def shop_reviews_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "shop_reviews_latest")
    return latest_job(load_shop_reviews(spark, base_dir), f"{out}/shop_reviews")


# Check SQL (DuckDB dialect) over the raw ``shop_reviews`` table -----------

_PUBLISHED_SQL = """coalesce(try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ'),
         try_strptime(published_at, '%d.%m.%Y %H:%M'),
         try_strptime(published_at, '%Y-%m-%d'))"""

SHOP_REVIEWS_HIGH_RATED_SQL = "SELECT * FROM shop_reviews WHERE rating > 4.0"

SHOP_REVIEWS_BY_CATEGORY_SQL = """
SELECT primary_category, count(*) AS reviews, count(rating) AS rated, avg(rating) AS avg_rating
FROM shop_reviews GROUP BY primary_category
"""

SHOP_REVIEWS_MONTHLY_SQL = f"""
SELECT strftime({_PUBLISHED_SQL}, '%Y-%m') AS month, count(*) AS reviews,
       avg(rating) AS avg_rating
FROM shop_reviews GROUP BY 1
"""

SHOP_REVIEWS_SKU_RATINGS_SQL = f"""
SELECT sku, count(*) AS reviews, count(DISTINCT reviewer_name) AS reviewers,
       avg(rating) AS avg_rating, CAST(max({_PUBLISHED_SQL}) AS DATE) AS last_published
FROM shop_reviews GROUP BY sku
"""

SHOP_REVIEWS_LATEST_SQL = """
SELECT id, url, name, sku, price, currency, primary_category, reviewer_name, review_title,
       description, rating, published_at, scraped_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY url, reviewer_name, review_title, description
        ORDER BY scraped_at DESC NULLS LAST, id DESC) AS rn
      FROM shop_reviews)
WHERE rn = 1
"""

SHOP_REVIEWS_CURRENCY_VARIANTS_SQL = r"""
WITH spellings AS (
  SELECT currency AS value, count(*) AS "rows",
         lower(regexp_replace(nfc_normalize(currency), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS key
  FROM shop_reviews WHERE currency IS NOT NULL GROUP BY currency)
SELECT key, value, "rows", count(*) OVER (PARTITION BY key) AS spellings FROM spellings
QUALIFY count(*) OVER (PARTITION BY key) > 1
"""
