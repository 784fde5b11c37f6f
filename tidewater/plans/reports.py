"""The standing reports, each written as a JSON file and returned as rows.

A report is computed once: its rows are stored next to the file in a new folder below the
checkpoint root, the file is written from them, and they are what the caller gets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import catalog, inventory, listings, patients, shop_reviews, tracks
from tidewater.session import run_folder
from tidewater.sources import sinks

Writer = Callable[[DataFrame, str], None]


def publish(report: DataFrame, name: str, write: Writer = sinks.write_json_lines) -> DataFrame:
    """Store the rows of ``report``, write its file and return the stored rows."""
    out = run_folder(report.sparkSession, name)
    report.write.parquet(f"{out}/rows")
    rows = report.sparkSession.read.schema(report.schema).parquet(f"{out}/rows")
    write(rows, f"{out}/report")
    return rows


def json_array(*order) -> Writer:
    """One array of all rows, for reports of bounded length."""
    return lambda rows, path: sinks.write_document(sinks.json_array_document(rows, list(order)), path)


def json_object(rows: DataFrame, path: str) -> None:
    """The only row as an object."""
    sinks.write_document(sinks.json_object_document(rows), path)


def category_table(rows: DataFrame, path: str) -> None:
    """Rows per category together with their schema."""
    sinks.write_document(sinks.json_table_document(rows, ["category"], [sinks.asc_key("category")]),
                         path)


def listings_top_viewed(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(listings.listings_top_viewed(spark, base_dir), "listings_top_viewed",
                   json_array(sinks.desc_key("views"), sinks.asc_key("id")))


def listings_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(listings.listings_price_stats(spark, base_dir), "listings_price_stats",
                   json_object)


def listings_city_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(listings.listings_city_frequency(spark, base_dir), "listings_city_frequency",
                   json_array(sinks.desc_key("frequency"), sinks.asc_key("city")))


def listings_top_priced(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(listings.listings_top_priced(spark, base_dir), "listings_top_priced",
                   json_array(sinks.desc_key("prob_price"), sinks.asc_key("id")))


def tracks_shortest(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(tracks.tracks_shortest(spark, base_dir), "tracks_shortest")


def tracks_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(tracks.tracks_duration_stats(spark, base_dir), "tracks_duration_stats",
                   json_object)


def tracks_genre_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Written as one object that maps each genre to its count, the most frequent first."""
    def genre_map(rows: DataFrame, path: str) -> None:
        order = [sinks.desc_key("count"), sinks.asc_key("genre")]
        sinks.write_document(sinks.json_map_document(rows, "genre", "count", order), path)
    return publish(tracks.tracks_genre_frequency(spark, base_dir), "tracks_genre_frequency", genre_map)


def tracks_recent_slowest(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(tracks.tracks_recent_slowest(spark, base_dir), "tracks_recent_slowest")


def inventory_most_updated(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(inventory.inventory_most_updated(spark, base_dir), "inventory_most_updated")


def inventory_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(inventory.inventory_price_stats(spark, base_dir), "inventory_price_stats",
                   category_table)


def inventory_quantity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(inventory.inventory_quantity_stats(spark, base_dir), "inventory_quantity_stats",
                   category_table)


def inventory_costly_stocked(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(inventory.inventory_costly_stocked(spark, base_dir), "inventory_costly_stocked")


def catalog_top_priced(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(catalog.catalog_top_priced(spark, base_dir), "catalog_top_priced")


def catalog_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(catalog.catalog_category_counts(spark, base_dir), "catalog_category_counts")


def catalog_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(catalog.catalog_price_stats(spark, base_dir), "catalog_price_stats")


def catalog_priced_and_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(catalog.catalog_priced_and_rated(spark, base_dir), "catalog_priced_and_rated")


def patients_age_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(patients.patients_age_by_gender(spark, base_dir), "patients_age_by_gender")


def shop_reviews_high_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(shop_reviews.shop_reviews_high_rated(spark, base_dir), "shop_reviews_high_rated")
