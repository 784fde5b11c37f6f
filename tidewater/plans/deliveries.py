"""Loading delivered files into the tables that the reports read.

Each job parses its files once into a staged table. Usable rows go on from there, and the
others go to a quarantine folder with the reason. Tables are replaced as a whole, so the
same delivery can be loaded again without changing anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.numeric import nan_to_null, parse_decimal, parse_integer
from tidewater.plans.catalog import CATALOG_COLUMNS, load_catalog
from tidewater.plans.inventory import load_snapshot
from tidewater.session import run_folder, stage
from tidewater.sources import sinks
from tidewater.sources.delivered import csv_records, json_rows, named_field
from tidewater.sources.tables import read_table, replace_table

REVIEW_NULLS = ("NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")
REVIEW_SCORES = ("rating", "convenience", "security", "functionality")
CATALOG_NULLS = ("NaN", "n/a")
# Column of the catalog -> its name in delivered files
CATALOG_HEADERS = {"user_id": "User ID", "product_id": "Product ID", "product_name": "Product Name",
                   "brand": "Brand", "category": "Category", "price": "Price", "rating": "Rating",
                   "color": "Color", "size": "Size"}
PRODUCT_FIELDS = ("name string, price double, quantity decimal(38,6), category string, "
                  "fromCity string, isAvailable boolean, views decimal(38,6)")


# Reviews ---------------------------------------------------------------------

def load_reviews(files: DataFrame, out_dir: str) -> DataFrame:
    """Replace the reviews table by the good records of ``;`` files; quarantine the others."""
    read = stage(csv_records(files.select("path", "body"), ";"), "review-records")
    good, bad = read.where("reason is null"), read.where("reason is not null")
    sinks.write_json_lines(bad.select("path", "record_no", "reason"), f"{out_dir}/quarantine")
    columns = {c: named_field(c, REVIEW_NULLS) for c in ("name", *REVIEW_SCORES, "comment")}
    return replace_table(good.select("path", "record_no", *[
        (parse_decimal(value) if c in REVIEW_SCORES else value).alias(c)
        for c, value in columns.items()]), f"{out_dir}/reviews")


# Catalog ---------------------------------------------------------------------

def whole_number(text: Column) -> Column:
    """The whole number a text stands for, also as ``12.0`` or ``1e3``; else NULL."""
    number = parse_decimal(text)
    return F.coalesce(parse_integer(text), F.when(F.floor(number) == number, number.try_cast("long")))


def catalog_records(files: DataFrame, out_dir: str) -> DataFrame:
    """Good records of delivered ``,`` files as catalog rows with ``delivery_no, record_no``.

    Records without a product id or with more fields than the header are quarantined.
    """
    fields = {c: named_field(name, CATALOG_NULLS) for c, name in CATALOG_HEADERS.items()}
    for c in ("user_id", "product_id", "price"):
        fields[c] = whole_number(fields[c])
    fields["rating"] = parse_decimal(fields["rating"])
    read = csv_records(files.select("path", "delivery_no", "body"), ",").select(
        "path", "delivery_no", "record_no", "reason", *[v.alias(c) for c, v in fields.items()])
    read = stage(read.withColumn("reason", F.coalesce(
        "reason", F.when(F.col("product_id").isNull(), "no product id"))), "catalog-records")
    sinks.write_json_lines(read.where("reason is not null").select(
        "path", "delivery_no", "record_no", "reason"), f"{out_dir}/quarantine")
    return read.where("reason is null").drop("path", "reason")


def merge_catalog(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """One row per product: its last delivered record, or else its row in the catalog.

    ``catalog`` may be the result of an earlier merge; its deliveries then still count, so
    merging the same records again, or older ones late, changes nothing.
    """
    if "delivery_no" not in catalog.columns:
        catalog = catalog.withColumn("delivery_no", F.lit(None).cast("long"))
    known = catalog.select(*CATALOG_COLUMNS, "delivery_no", F.lit(None).cast("long").alias("record_no"))
    row = F.struct("delivery_no", "record_no", *CATALOG_COLUMNS)
    return (known.unionByName(records).groupBy("product_id").agg(F.max(row).alias("last"))
            .select(*[F.col("last")[c].alias(c) for c in (*CATALOG_COLUMNS, "delivery_no")]))


def product_history(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Every version of each product with the deliveries that brought and replaced it.

    Of a delivery only the last record of a product counts, and only if it differs from the
    version before.
    """
    version = F.struct(*CATALOG_COLUMNS)
    own = catalog.select("product_id", F.lit(None).cast("long").alias("from_delivery"),
                         version.alias("version"))
    delivered = (records.groupBy("product_id", F.col("delivery_no").alias("from_delivery"))
                 .agg(F.max_by(version, "record_no").alias("version")))
    order = Window.partitionBy("product_id").orderBy("from_delivery")
    seen = own.distinct().unionByName(delivered).withColumn("before", F.lag("version").over(order))
    changed = seen.where(~F.col("version").eqNullSafe(F.col("before")))
    return changed.withColumn("to_delivery", F.lead("from_delivery").over(order)).select(
        "version.*", "from_delivery", "to_delivery")


# Products --------------------------------------------------------------------

def load_products(files: DataFrame, out_dir: str) -> DataFrame:
    """Write the products of JSON array files as a table and quarantine unreadable files."""
    read = stage(json_rows(files.select("path", "body"), PRODUCT_FIELDS), "product-rows")
    sinks.write_json_lines(read.where("reason is not null").select("path", "reason"),
                           f"{out_dir}/quarantine")
    rows = read.where("reason is null and row.name is not null").select("row.*")
    return replace_table(rows.withColumns({c: F.col(c).try_cast("long") for c in ("quantity", "views")}),
                         f"{out_dir}/products")


def compare_products(old: DataFrame, new: DataFrame) -> DataFrame:
    """Products that are new, missing or changed between two tables of the same columns.

    Both are bags of rows: equal rows are counted per table, and a name differs where any of
    its counts do. Order does not matter, NaN is NULL, and NULLs are equal.
    """
    columns = new.columns
    both = None
    for table, side in ((old, "old"), (new, "new")):
        part = table.select(*columns).withColumns({
            "price": nan_to_null("price"), "was": F.lit(int(side == "old")).cast("long"),
            "is": F.lit(int(side == "new")).cast("long")})
        both = part if both is None else both.unionByName(part)
    rows = both.where("name is not null").groupBy(*columns).agg(
        F.sum("was").alias("was"), F.sum("is").alias("is"))
    stats = {}
    for side, n in (("old", F.col("was")), ("new", F.col("is"))):
        present = F.when(n > 0, n)
        stats |= {
            f"{side}_rows": F.sum(n), f"{side}_quantity": F.sum(F.col("quantity") * present),
            f"{side}_price": F.try_divide(F.sum(F.col("price") * present),
                                          F.sum(F.when(F.col("price").isNotNull(), present)))}
    names = rows.groupBy("name").agg(F.bool_or(F.col("was") != F.col("is")).alias("differs"),
                                     *[value.alias(c) for c, value in stats.items()])
    status = (F.when(F.col("old_rows") == 0, "new").when(F.col("new_rows") == 0, "missing")
              .otherwise("changed"))
    return names.where("differs").select(
        "name", status.alias("status"), "old_rows", "new_rows", "old_quantity", "new_quantity",
        "old_price", "new_price")


# Entry points over the stored tables ---------------------------------------

def review_files_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_reviews(read_table(spark, base_dir, "review_files"),
                        run_folder(spark, "review_files_load"))


def catalog_files_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "catalog_files_merge")
    records = catalog_records(read_table(spark, base_dir, "catalog_files"), out)
    return replace_table(merge_catalog(load_catalog(spark, base_dir), records), f"{out}/catalog")


def catalog_product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "catalog_product_history")
    records = catalog_records(read_table(spark, base_dir, "catalog_files"), out)
    return replace_table(product_history(load_catalog(spark, base_dir), records), f"{out}/history")


def product_files_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    new = load_products(read_table(spark, base_dir, "product_files"),
                        run_folder(spark, "product_files_compare"))
    return compare_products(load_snapshot(spark, base_dir), new)
