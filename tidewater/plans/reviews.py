"""Listing reviews: joins of reviews to cleaned listings and the review reports.

Reviews link to listings by exact name; a name held by several listings
multiplies its reviews. Rather than materialising every (review, listing) pair,
the reports aggregate reviews per name first and join the per-name results to
per-name listing facts: a name with a third of all reviews then becomes one
row before any join, and only the report that must list pairs builds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import nan_to_null
from tidewater.functions.text import name_key
from tidewater.operators.aggregates import profile_columns
from tidewater.operators.cleaning import drop_empty_rows
from tidewater.operators.relational import top_k
from tidewater.plans.listings import (
    CLEAN_LISTINGS_SQL,
    LISTING_COLUMNS,
    clean_listings,
    load_raw_listings,
)
from tidewater.session import run_folder, stage
from tidewater.sources import sinks
from tidewater.sources.pickles import decode_review_dumps
from tidewater.sources.tables import read_table, replace_table

SCORES = ["rating", "convenience", "security", "functionality"]
REVIEW_COLUMNS = ["name", *SCORES, "comment"]


def load_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review rows with NaN scores read as missing."""
    raw = read_table(spark, base_dir, "listing_reviews")
    return raw.withColumns({s: nan_to_null(F.col(s)) for s in SCORES})


def listing_names(listings: DataFrame) -> DataFrame:
    """Per listing name (NULL left out): how many listings hold it."""
    return (listings.where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.count(F.lit(1)).alias("listings")))


def review_stats_per_name(reviews: DataFrame) -> DataFrame:
    """Per non-NULL review name: review rows and sum and count of each score."""
    aggs = [F.count(F.lit(1)).alias("reviews")]
    for s in SCORES:
        aggs += [F.sum(s).alias(f"sum_{s}"), F.count(s).alias(f"n_{s}")]
    return reviews.where(F.col("name").isNotNull()).groupBy("name").agg(*aggs)


def top_rated(reviews: DataFrame, listings: DataFrame, k: int = 10) -> DataFrame:
    """Names with the highest mean rating over their (review, listing) pairs.

    Every listing holding a name repeats the same reviews, so the mean over
    pairs equals the mean over the name's reviews.
    """
    stats = review_stats_per_name(reviews).join(listing_names(listings).select("name"), "name")
    rated = stats.select(
        "name", F.try_divide(F.col("sum_rating"), F.col("n_rating")).alias("avg_rating"))
    return top_k(rated, [("avg_rating", "desc"), ("name", "asc")], k)


def convenient(reviews: DataFrame, listings: DataFrame, threshold: float = 4.5) -> DataFrame:
    """One row per (review, listing) pair whose convenience exceeds ``threshold``.

    The filter runs before the join; each passing review is repeated once per
    listing that holds its name.
    """
    return convenient_pairs(reviews, listings, threshold).orderBy(F.col("convenience").desc())


def convenient_pairs(reviews: DataFrame, listings: DataFrame, threshold: float = 4.5) -> DataFrame:
    """The rows of ``convenient`` in no order."""
    return (convenient_reviews(reviews, listings, threshold).select("name", "convenience", "comment",
                          F.explode(F.array_repeat(F.lit(1), F.col("listings").cast("int")))
                          .alias("_copy"))
            .drop("_copy"))


def convenient_reviews(reviews: DataFrame, listings: DataFrame,
                       threshold: float = 4.5) -> DataFrame:
    """Each passing review once, with the number of ``listings`` that hold its name."""
    passing = reviews.where(F.col("convenience") > threshold) \
        .select("name", "convenience", "comment")
    return passing.join(listing_names(listings), "name")


def per_city(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Pairs per listing city: the review count of each listing's name, summed."""
    return city_counts(reviews, listings).orderBy(F.col("review_count").desc(), F.col("city").asc())


def city_counts(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """The rows of ``per_city`` in no order."""
    counts = (reviews.where(F.col("name").isNotNull()).groupBy("name")
              .agg(F.count(F.lit(1)).alias("reviews")))
    return (listings.select("name", "city").join(counts, "name")
            .groupBy("city").agg(F.sum("reviews").cast("long").alias("review_count")))


def unmatched(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Review names equal to no listing name, with their review counts."""
    counts = (reviews.where(F.col("name").isNotNull()).groupBy("name")
              .agg(F.count(F.lit(1)).alias("review_count")))
    return counts.join(listing_names(listings).select("name"), "name", "left_anti")


def name_variants(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Review names with no exact listing match that match one loosely.

    Loosely means ignoring case, surrounding white space and Unicode form.
    """
    names = listing_names(listings).select(F.col("name").alias("listing_name"))
    return (unmatched(reviews, listings).withColumn("_k", name_key("name"))
            .join(names.withColumn("_k", name_key("listing_name")), "_k")
            .select("name", "listing_name", F.col("review_count").alias("reviews")))


def scores_per_name(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Per listing name with reviews: review rows and the mean of each score."""
    stats = review_stats_per_name(reviews).join(listing_names(listings).select("name"), "name")
    return stats.select(
        "name", "reviews",
        *[F.try_divide(F.col(f"sum_{s}"), F.col(f"n_{s}")).alias(f"avg_{s}") for s in SCORES])


def bundle(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """One row holding the three review reports as arrays ``q1``, ``q2``, ``q3``.

    One task has to gather ``q2``. It reads every review once and repeats it for each
    listing of its name only there.
    """
    q1 = top_rated(reviews, listings)
    q3 = city_counts(reviews, listings)
    small = sinks.json_bundle_parts({
        "q1": (q1, [sinks.desc_key("avg_rating"), sinks.asc_key("name")]),
        "q3": (q3, [sinks.desc_key("review_count"), sinks.asc_key("city")]),
    })
    gathered = convenient_reviews(reviews, listings).agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("convenience")).alias("below"), "name", "comment", "listings"))).alias("found"))
    q2 = F.flatten(F.transform("found", lambda r: F.array_repeat(
        F.struct(r["name"].alias("name"), (-r["below"]).alias("convenience"),
                 r["comment"].alias("comment")), r["listings"].cast("int"))))
    return gathered.crossJoin(F.broadcast(small)).select("q1", q2.alias("q2"), "q3")


# Entry points over the stored tables ---------------------------------------

def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_reviews(spark, base_dir), clean_listings(load_raw_listings(spark, base_dir))


def reviews_top_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_rated(*_inputs(spark, base_dir))


def reviews_convenient(spark: SparkSession, base_dir: str) -> DataFrame:
    return convenient(*_inputs(spark, base_dir))


def reviews_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return per_city(*_inputs(spark, base_dir))


def reviews_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    return unmatched(*_inputs(spark, base_dir))


def reviews_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_variants(*_inputs(spark, base_dir))


def listing_review_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores_per_name(*_inputs(spark, base_dir))


def reviews_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_columns(read_table(spark, base_dir, "listing_reviews"))


def review_bundle_job(reviews: DataFrame, raw_listings: DataFrame, table_path: str,
                      report_path: str) -> DataFrame:
    """Store the cleaned listings, then write the three reports as one document.

    The reports are computed once and kept as a table row, which is far smaller to read
    than the document.
    """
    listings = replace_table(clean_listings(raw_listings), table_path)
    doc = stage(bundle(reviews, listings), "review-bundle")
    sinks.write_document(doc.select(F.to_json(F.struct("q1", "q2", "q3"),
                                              {"ignoreNullFields": "false"}).alias("json")),
                         report_path)
    return doc


def listing_reviews_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "listing_reviews_bundle")
    return review_bundle_job(load_reviews(spark, base_dir), load_raw_listings(spark, base_dir),
                             f"{out}/listings", f"{out}/bundle")


# Pickled uploads -------------------------------------------------------------

def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded dump rows into (review rows, quarantine rows)."""
    good = decoded.where(F.col("error").isNull()).select("dump_id", *REVIEW_COLUMNS)
    bad = decoded.where(F.col("error").isNotNull()) \
        .select("dump_id", F.col("error").alias("reason"))
    return good, bad


def convert_dumps(dumps: DataFrame, out_dir: str) -> DataFrame:
    """Decode uploads once, then write the review CSV and the quarantine.

    The decoded rows are staged as Parquet so the Python decoding runs a single
    time for the CSV, the quarantine and the returned rows.
    """
    spark = dumps.sparkSession
    decode_review_dumps(dumps).write.mode("errorifexists").parquet(f"{out_dir}/decoded")
    good, bad = split_decoded(spark.read.parquet(f"{out_dir}/decoded"))
    sinks.write_csv(good, f"{out_dir}/reviews_csv")
    sinks.write_json_lines(bad, f"{out_dir}/quarantine")
    return good


def review_dumps_convert(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "review_dumps_convert")
    return convert_dumps(read_table(spark, base_dir, "review_dumps"), out)


def all_sources_top_rated(reviews: DataFrame, dumps: DataFrame, raw_listings: DataFrame,
                          k: int = 10) -> DataFrame:
    """Rank listing names by mean rating over table reviews plus decoded uploads."""
    good, _ = split_decoded(decode_review_dumps(dumps))
    good = good.withColumn("rating", nan_to_null(F.col("rating")))
    combined = reviews.select("name", "rating").unionByName(good.select("name", "rating"))
    names = drop_empty_rows(raw_listings, LISTING_COLUMNS).where(F.col("name").isNotNull()) \
        .select("name").distinct()
    stats = (combined.where(F.col("name").isNotNull()).groupBy("name")
             .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"))
             .join(names, "name"))
    return top_k(stats, [("avg_rating", "desc"), ("name", "asc")], k)


def reviews_all_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return all_sources_top_rated(load_reviews(spark, base_dir),
                                 read_table(spark, base_dir, "review_dumps"),
                                 load_raw_listings(spark, base_dir))


# Check SQL (DuckDB dialect) over the raw tables ----------------------------
# Unlike the plans above, these build every (review, listing) pair explicitly.

_PAIRS_SQL = CLEAN_LISTINGS_SQL + """,
reviews AS (
  SELECT name,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         CASE WHEN isnan(convenience) THEN NULL ELSE convenience END AS convenience,
         CASE WHEN isnan(security) THEN NULL ELSE security END AS security,
         CASE WHEN isnan(functionality) THEN NULL ELSE functionality END AS functionality,
         comment
  FROM listing_reviews
),
pairs AS (
  SELECT r.*, l.city FROM reviews r JOIN clean l ON r.name = l.name
)
"""

REVIEWS_TOP_RATED_SQL = _PAIRS_SQL + """
SELECT name, avg(rating) AS avg_rating FROM pairs GROUP BY name
ORDER BY avg_rating DESC NULLS LAST, name ASC LIMIT 10
"""

REVIEWS_CONVENIENT_SQL = _PAIRS_SQL + """
SELECT name, convenience, comment FROM pairs WHERE convenience > 4.5 ORDER BY convenience DESC
"""

REVIEWS_PER_CITY_SQL = _PAIRS_SQL + """
SELECT city, count(*) AS review_count FROM pairs GROUP BY city ORDER BY review_count DESC
"""

REVIEWS_UNMATCHED_SQL = _PAIRS_SQL + """
SELECT name, count(*) AS review_count FROM reviews r
WHERE name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean l WHERE l.name = r.name)
GROUP BY name
"""

LISTING_REVIEW_SCORES_SQL = _PAIRS_SQL + """
SELECT name, count(*) AS reviews, avg(rating) AS avg_rating,
       avg(convenience) AS avg_convenience, avg(security) AS avg_security,
       avg(functionality) AS avg_functionality
FROM reviews r WHERE EXISTS (SELECT 1 FROM clean l WHERE l.name = r.name)
GROUP BY name
"""

REVIEWS_PROFILE_SQL = """
SELECT 'name' AS "column", 'string' AS data_type, count(name) AS non_null, count(*) AS "rows"
  FROM listing_reviews
UNION ALL SELECT 'rating', 'double', count(*) FILTER (WHERE NOT isnan(rating)), count(*)
  FROM listing_reviews
UNION ALL SELECT 'convenience', 'double', count(*) FILTER (WHERE NOT isnan(convenience)), count(*)
  FROM listing_reviews
UNION ALL SELECT 'security', 'double', count(*) FILTER (WHERE NOT isnan(security)), count(*)
  FROM listing_reviews
UNION ALL SELECT 'functionality', 'double', count(*) FILTER (WHERE NOT isnan(functionality)),
  count(*) FROM listing_reviews
UNION ALL SELECT 'comment', 'string', count(comment), count(*) FROM listing_reviews
"""

REVIEWS_NAME_VARIANTS_SQL = _PAIRS_SQL + r"""
, unknown AS (
  SELECT name, count(*) AS reviews FROM reviews r
  WHERE name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean l WHERE l.name = r.name)
  GROUP BY name),
names AS (SELECT DISTINCT name AS listing_name FROM clean)
SELECT u.name, n.listing_name, u.reviews FROM unknown u JOIN names n
  ON lower(regexp_replace(nfc_normalize(u.name), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
   = lower(regexp_replace(nfc_normalize(n.listing_name), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
"""
