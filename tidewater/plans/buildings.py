"""Listings together with their reviews: one JSON document, and a register of buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import parse_decimal
from tidewater.plans.listings import clean_listings, duplicate_groups, load_raw_listings
from tidewater.plans.reviews import SCORES, load_reviews
from tidewater.session import run_folder, stage
from tidewater.sources.json_parts import read_parts, write_parts
from tidewater.sources.tables import replace_table

_KEEP_NULLS = {"ignoreNullFields": "false"}
REGISTER_TEXTS = ("name", "street", "city", "zipcode")
REGISTER_NUMBERS = ("floors", "year")


def review_fragments(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """An array of all listings, each with the array of its reviews, as ordered fragments.

    A listing opens with its own columns and closes after its reviews, which are fragments
    of their own: a listing with a third of all reviews is spread like all others.
    """
    listings = stage(listings.withColumn("listing", F.monotonically_increasing_id()), "listings")
    reviews = stage(reviews.where("name is not null")
                    .withColumn("review", F.monotonically_increasing_id()), "reviews")
    first = listings.agg(F.min("listing")).first()[0]
    columns = [c for c in listings.columns if c != "listing"]
    opened = F.concat(F.when(F.col("listing") == first, "").otherwise(","),
                      F.regexp_replace(F.to_json(F.struct(*columns), _KEEP_NULLS), r"\}$", ""),
                      F.lit(',"reviews":['))
    firsts = reviews.groupBy("name").agg(F.min("review").alias("first"))
    body = F.to_json(F.struct(*SCORES, "comment"), _KEEP_NULLS)
    written = reviews.join(firsts, "name").select("name", "review", F.concat(
        F.when(F.col("review") == F.col("first"), "").otherwise(","), body).alias("fragment"))
    pairs = listings.select("listing", "name").join(written, "name")

    def fragments(rows: DataFrame, section: int, listing, review, text) -> DataFrame:
        return rows.select(F.lit(section).alias("section"), listing.alias("listing"),
                           review.alias("review"), text.alias("fragment"))

    one, none, last = listings.sparkSession.range(1), F.lit(-1).cast("long"), F.lit((1 << 63) - 1)
    parts = [fragments(one, 0, none, none, F.lit("[")), fragments(one, 2, none, none, F.lit("]")),
             fragments(listings, 1, F.col("listing"), none, opened),
             fragments(pairs, 1, F.col("listing"), F.col("review"), F.col("fragment")),
             fragments(listings, 1, F.col("listing"), last, F.lit("]}"))]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def export_reviews(listings: DataFrame, reviews: DataFrame, path: str) -> DataFrame:
    """Write all listings with their reviews as one document; return its parts."""
    write_parts(review_fragments(listings, reviews), path, ["section", "listing", "review"])
    return read_parts(listings.sparkSession, path)


def building_register(raw: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per building: what most of its listings say, its prices and its reviews.

    A building is a group of listings linked by name or address. Values are counted before
    they meet, and reviews are added up per name, so neither a large building nor a popular
    name is one task. On a tie the smallest value counts.
    """
    groups = duplicate_groups(raw)
    rows = stage(raw.join(groups, "id").select(
        F.col("group_id").alias("building_id"), "id", parse_decimal("prob_price").alias("price"),
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in REGISTER_TEXTS],
        *[parse_decimal(c).alias(c) for c in REGISTER_NUMBERS]), "building-rows")
    facts = rows.groupBy("building_id", "id").agg(
        F.min("price").alias("low"), F.max("price").alias("high")).groupBy("building_id").agg(
        F.count(F.lit(1)).alias("listings"), F.min("low").alias("min_price"),
        F.max("high").alias("max_price"))
    entries = F.array(*[F.struct(
        F.lit(c).alias("field"), (F.col(c) if c in REGISTER_TEXTS else F.lit(None)).cast("string")
        .alias("text"), (F.col(c) if c in REGISTER_NUMBERS else F.lit(None)).cast("double")
        .alias("number")) for c in (*REGISTER_TEXTS, *REGISTER_NUMBERS)])
    counted = (rows.select("building_id", F.inline(entries)).where("text is not null or number is not null")
               .groupBy("building_id", "field", "text", "number").agg(F.count(F.lit(1)).alias("n")))
    usual = F.struct(-F.col("n"), "text", "number")
    chosen = counted.groupBy("building_id").agg(*[
        F.min(F.when(F.col("field") == c, usual))["text" if c in REGISTER_TEXTS else "number"].alias(c)
        for c in (*REGISTER_TEXTS, *REGISTER_NUMBERS)])
    said = reviews.groupBy("name").agg(F.count(F.lit(1)).alias("reviews"),
                                       F.sum("rating").alias("total"), F.count("rating").alias("rated"))
    heard = (rows.select("building_id", "name").distinct().join(said, "name").groupBy("building_id")
             .agg(F.sum("reviews").alias("reviews"),
                  F.try_divide(F.sum("total"), F.sum("rated")).alias("avg_rating")))
    return (facts.join(chosen, "building_id", "left").join(heard, "building_id", "left").select(
        "building_id", "listings", *REGISTER_TEXTS, *REGISTER_NUMBERS, "min_price", "max_price",
        F.coalesce("reviews", F.lit(0)).alias("reviews"), "avg_rating"))


# Entry points over the stored tables ---------------------------------------

def listings_reviews_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_reviews(clean_listings(load_raw_listings(spark, base_dir)),
                          load_reviews(spark, base_dir),
                          f"{run_folder(spark, 'listings_reviews_export')}/document")


def listings_building_register(spark: SparkSession, base_dir: str) -> DataFrame:
    return replace_table(
        building_register(load_raw_listings(spark, base_dir), load_reviews(spark, base_dir)),
        f"{run_folder(spark, 'listings_building_register')}/buildings")
