"""Command line: run a job or write one report.

    python -m tidewater job inventory_replay TABLES_DIR OUT_DIR
    python -m tidewater report listings_city_frequency TABLES_DIR OUT_DIR

``TABLES_DIR`` holds the input tables as ``<name>.parquet``; ``OUT_DIR`` must
not exist yet (nothing is overwritten). Under ``spark-submit`` the master and
resources come from the submit command.
"""

from __future__ import annotations

import argparse
import inspect

from tidewater.plans import (
    catalog,
    inventory,
    learning,
    listings,
    patients,
    reviews,
    shop_reviews,
    tracks,
)
from tidewater.session import build_session
from tidewater.sources import sinks
from tidewater.sources.tables import read_table

REPORT_MODULES = (listings, reviews, tracks, inventory, catalog, patients, shop_reviews,
                  learning)


def _jobs():
    return {
        "listings_ingest": lambda s, src, out: listings.ingest_listings(
            listings.load_raw_listings(s, src), f"{out}/listings", f"{out}/reports"),
        "listing_reviews_bundle": lambda s, src, out: reviews.review_bundle_job(
            reviews.load_reviews(s, src), listings.load_raw_listings(s, src),
            f"{out}/listings", f"{out}/bundle"),
        "review_dumps_convert": lambda s, src, out: reviews.convert_dumps(
            read_table(s, src, "review_dumps"), out),
        "tracks_merge": lambda s, src, out: tracks.merge_job(
            read_table(s, src, "tracks_csv"), read_table(s, src, "track_files"),
            f"{out}/tracks", f"{out}/reports"),
        "inventory_replay": lambda s, src, out: inventory.replay_job(
            inventory.load_snapshot(s, src), inventory.load_changes(s, src), out),
        "catalog_refresh": lambda s, src, out: catalog.refresh_job(
            catalog.load_catalog(s, src), read_table(s, src, "patients"),
            read_table(s, src, "shop_reviews"), out),
        "shop_reviews_latest": lambda s, src, out: shop_reviews.latest_job(
            shop_reviews.load_shop_reviews(s, src), f"{out}/shop_reviews"),
    }


def _reports():
    """Every ``name(spark, base_dir)`` report function of the plan modules."""
    found = {}
    for module in REPORT_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the job or report it names."""
    parser = argparse.ArgumentParser(prog="tidewater")
    parser.add_argument("kind", choices=["job", "report"])
    parser.add_argument("name")
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.kind == "job":
        _jobs()[args.name](spark, args.tables_dir, args.out_dir)
    else:
        sinks.write_json_lines(_reports()[args.name](spark, args.tables_dir), args.out_dir)


if __name__ == "__main__":
    main()
