"""Building listings: cleaning, the listing reports and the ingest job.

Raw listing rows arrive as text. Cleaning drops all-empty rows, parses the four
numeric columns and fills every missing value with zero; repeated rows stay.
The reports are computed from the cleaned rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.aggregates import numeric_stats
from tidewater.operators.components import connected_components
from tidewater.functions.numeric import is_decimal_text, strip_spaces
from tidewater.operators.cleaning import coerce_numeric, drop_empty_rows, fill_missing
from tidewater.operators.relational import top_k, top_k_per_group
from tidewater.session import run_folder
from tidewater.sources import sinks
from tidewater.sources.tables import read_table, replace_table

LISTING_COLUMNS = ["id", "name", "street", "city", "zipcode", "floors", "year", "parking",
                   "prob_price", "views"]
LISTING_NUMERIC = ["floors", "year", "prob_price", "views"]


def load_raw_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listings")


def clean_listings(raw: DataFrame) -> DataFrame:
    """Drop all-empty rows, parse numbers, fill missing values with zero."""
    kept = drop_empty_rows(raw, LISTING_COLUMNS)
    return fill_missing(coerce_numeric(kept, LISTING_NUMERIC)).select(*LISTING_COLUMNS)


def top_viewed(clean: DataFrame, k: int = 17) -> DataFrame:
    """The ``k`` most viewed listings, views descending, ties by id."""
    return top_k(clean, [("views", "desc"), ("id", "asc")], k)


def price_stats(clean: DataFrame) -> DataFrame:
    """One row: sum, mean, min and max asking price over all cleaned rows."""
    p = F.col("prob_price")
    return clean.agg(F.sum(p).alias("sum_prob_price"), F.avg(p).alias("avg_prob_price"),
                     F.min(p).alias("min_prob_price"), F.max(p).alias("max_prob_price"))


def city_frequency(clean: DataFrame) -> DataFrame:
    """Cleaned rows per city, most frequent first."""
    return (clean.groupBy("city").agg(F.count(F.lit(1)).alias("frequency"))
            .orderBy(F.col("frequency").desc(), F.col("city").asc()))


def top_priced(clean: DataFrame, min_price: float = 1000, k: int = 17) -> DataFrame:
    """The ``k`` most expensive listings priced strictly above ``min_price``."""
    return top_k(clean.where(F.col("prob_price") > min_price),
                 [("prob_price", "desc"), ("id", "asc")], k)


def city_price_stats(clean: DataFrame) -> DataFrame:
    """Per city: rows and min, max and mean asking price."""
    return numeric_stats(clean, "prob_price", ["city"],
                         names={"min": "min_price", "max": "max_price", "mean": "avg_price",
                                "count": "listings"}) \
        .select("city", F.col("listings"), "min_price", "max_price", "avg_price")


def price_quantiles_approx(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city: exact row count and approximate median and 90th percentile price.

    The percentile sketch is merged across tasks, so a large city needs no
    sort; the rank error is at most ``1/accuracy`` of the city's rows.
    """
    q = F.percentile_approx(F.col("prob_price"), [0.5, 0.9], accuracy)
    return (clean.groupBy("city")
            .agg(F.count(F.lit(1)).alias("listings"), q.alias("q"))
            .select("city", "listings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def top_viewed_per_city(clean: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most viewed listings of each city (ties by id)."""
    ranked = top_k_per_group(clean, ["city"], [("views", "desc"), ("id", "asc")], k)
    return ranked.select("city", "rank", "id", "name", "views")


def bad_numbers(raw: DataFrame) -> DataFrame:
    """One row per (listing row, numeric field) whose non-blank text is not a number.

    These values become 0 when the listings are cleaned; the report lets data
    owners fix them at the source.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("raw_value"))
                        for c in LISTING_NUMERIC])
    fields = raw.select("id", F.inline(entries))
    v = F.col("raw_value")
    return fields.where(v.isNotNull() & (strip_spaces(v) != "") & ~is_decimal_text(v))


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Group listing ids that share a name, or share both street and city.

    Links are transitive: the groups are the connected components of the ids
    over those shared keys. ``group_id`` is the smallest id of each group;
    ids without links form their own group.
    """
    rows = raw.where(F.col("id").isNotNull())
    def present(c):
        return F.col(c).isNotNull() & (F.col(c) != "")
    by_name = rows.where(present("name")).select(
        "id", F.concat(F.lit("n"), F.col("name")).alias("key"))
    by_address = rows.where(present("street") & present("city")).select(
        "id", F.concat(F.lit("a"), F.to_json(F.array("street", "city"))).alias("key"))
    comps = connected_components(rows.select(F.col("id").alias("node")).distinct(),
                                 by_name.unionByName(by_address).withColumnRenamed("id", "node"))
    return comps.select(F.col("node").alias("id"), F.col("component").alias("group_id"))


# Entry points over the stored tables ---------------------------------------

def listings_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_listings(load_raw_listings(spark, base_dir))


def listings_top_viewed(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_viewed(listings_clean(spark, base_dir))


def listings_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_stats(listings_clean(spark, base_dir))


def listings_city_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_frequency(listings_clean(spark, base_dir))


def listings_top_priced(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_priced(listings_clean(spark, base_dir))


def listings_city_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_price_stats(listings_clean(spark, base_dir))


def listings_price_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_quantiles_approx(listings_clean(spark, base_dir))


def listings_top_viewed_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_viewed_per_city(listings_clean(spark, base_dir))


def listing_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_groups(load_raw_listings(spark, base_dir))


def listings_bad_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return bad_numbers(load_raw_listings(spark, base_dir))


def ingest_listings(raw: DataFrame, table_path: str, report_dir: str) -> DataFrame:
    """The listings job: clean, replace the listings table, write the four reports.

    The cleaned table is written once and every report reads the stored table,
    so the raw rows are scanned and cleaned a single time.
    """
    table = replace_table(clean_listings(raw), table_path)
    sinks.write_all([
        lambda: sinks.write_document(
            sinks.json_array_document(top_viewed(table),
                                      [sinks.desc_key("views"), sinks.asc_key("id")]),
            f"{report_dir}/top_viewed"),
        lambda: sinks.write_document(sinks.json_object_document(price_stats(table)),
                                     f"{report_dir}/price_stats"),
        lambda: sinks.write_document(
            sinks.json_array_document(city_frequency(table),
                                      [sinks.desc_key("frequency"), sinks.asc_key("city")]),
            f"{report_dir}/city_frequency"),
        lambda: sinks.write_document(
            sinks.json_array_document(top_priced(table),
                                      [sinks.desc_key("prob_price"), sinks.asc_key("id")]),
            f"{report_dir}/top_priced"),
    ])
    return table


def listings_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the listings job into a fresh folder under the checkpoint root."""
    out = run_folder(spark, "listings_ingest")
    return ingest_listings(load_raw_listings(spark, base_dir), f"{out}/listings",
                           f"{out}/reports")


# Check SQL (DuckDB dialect) over the raw ``listings`` table --------------
# These statements restate each report directly from its definition; the tests
# compare them with the DataFrame plans above.

CLEAN_LISTINGS_SQL = r"""
WITH kept AS (
  SELECT * FROM listings
  WHERE NOT (id IS NULL AND coalesce(name, '') = '' AND coalesce(street, '') = ''
             AND coalesce(city, '') = '' AND coalesce(zipcode, '') = ''
             AND coalesce(floors, '') = '' AND coalesce("year", '') = ''
             AND coalesce(parking, '') = '' AND coalesce(prob_price, '') = ''
             AND coalesce(views, '') = '')
),
clean AS (
  SELECT coalesce(id, 0) AS id,
         CASE WHEN coalesce(name, '') = '' THEN '0' ELSE name END AS name,
         CASE WHEN coalesce(street, '') = '' THEN '0' ELSE street END AS street,
         CASE WHEN coalesce(city, '') = '' THEN '0' ELSE city END AS city,
         CASE WHEN coalesce(zipcode, '') = '' THEN '0' ELSE zipcode END AS zipcode,
         coalesce(CASE WHEN regexp_matches(floors, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                  THEN CAST(regexp_replace(floors, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0) AS floors,
         coalesce(CASE WHEN regexp_matches("year", '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                  THEN CAST(regexp_replace("year", '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0) AS "year",
         CASE WHEN coalesce(parking, '') = '' THEN '0' ELSE parking END AS parking,
         coalesce(CASE WHEN regexp_matches(prob_price, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                  THEN CAST(regexp_replace(prob_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0) AS prob_price,
         coalesce(CASE WHEN regexp_matches(views, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                  THEN CAST(regexp_replace(views, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0) AS views
  FROM kept
)
"""

LISTINGS_INGEST_SQL = CLEAN_LISTINGS_SQL + "SELECT * FROM clean"

LISTINGS_TOP_VIEWED_SQL = CLEAN_LISTINGS_SQL + """
SELECT * FROM clean
ORDER BY views DESC, id, name, street, city, zipcode, floors, "year", parking, prob_price
LIMIT 17
"""

LISTINGS_PRICE_STATS_SQL = CLEAN_LISTINGS_SQL + """
SELECT sum(prob_price) AS sum_prob_price, avg(prob_price) AS avg_prob_price,
       min(prob_price) AS min_prob_price, max(prob_price) AS max_prob_price
FROM clean
"""

LISTINGS_CITY_FREQUENCY_SQL = CLEAN_LISTINGS_SQL + """
SELECT city, count(*) AS frequency FROM clean GROUP BY city ORDER BY frequency DESC
"""

LISTINGS_TOP_PRICED_SQL = CLEAN_LISTINGS_SQL + """
SELECT * FROM clean WHERE prob_price > 1000
ORDER BY prob_price DESC, id, name, street, city, zipcode, floors, "year", parking, views
LIMIT 17
"""

LISTINGS_CITY_PRICE_STATS_SQL = CLEAN_LISTINGS_SQL + """
SELECT city, count(*) AS listings, min(prob_price) AS min_price, max(prob_price) AS max_price,
       avg(prob_price) AS avg_price
FROM clean GROUP BY city
"""

LISTINGS_TOP_VIEWED_PER_CITY_SQL = CLEAN_LISTINGS_SQL + """
SELECT city, "rank", id, name, views FROM (
  SELECT city, id, name, views,
         row_number() OVER (PARTITION BY city ORDER BY views DESC, id, name, street, zipcode,
                            floors, "year", parking, prob_price) AS "rank"
  FROM clean)
WHERE "rank" <= 3
"""

LISTINGS_BAD_NUMBERS_SQL = r"""
SELECT id, field, raw_value FROM (
  SELECT id, 'floors' AS field, floors AS raw_value FROM listings
  UNION ALL SELECT id, 'year', "year" FROM listings
  UNION ALL SELECT id, 'prob_price', prob_price FROM listings
  UNION ALL SELECT id, 'views', views FROM listings)
WHERE raw_value IS NOT NULL AND regexp_replace(raw_value, '^\s+|\s+$', '', 'g') <> ''
  AND NOT regexp_matches(raw_value, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
"""
